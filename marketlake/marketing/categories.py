"""Category seasonality, regional penetration and price distribution."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.functions.exact import cents, percent
from marketlake.functions.geography import STATES, normalize_state
from marketlake.functions.orders import PURCHASED_AT
from marketlake.operators.joins import join_dimension
from marketlake.operators.ordered import VALUES_PER_BLOCK, with_prefix_sums
from marketlake.operators.summaries import rank_by, total_of
from marketlake.silver.shop import CATEGORY, Shop
from marketlake.silver.totals import build_category_baskets
from marketlake.sources.scratch import materialize

STATE = "customer_state"
TOP_CATEGORIES = 5
GAP_STANDARD_ERRORS = 3
PRICE_PERCENTILES = (50, 90, 99)


def _compute_seasonality(df: DataFrame, volume: Column) -> DataFrame:
    return (
        df.groupBy(CATEGORY, F.month(PURCHASED_AT).alias("mois"))
        .agg(volume.alias("nb_commandes"))
        .withColumn("all_months", total_of("nb_commandes", CATEGORY))
        .withColumn("is_top5", rank_by("all_months", CATEGORY) <= TOP_CATEGORIES)
        .filter(F.col(CATEGORY).isNotNull())
        .drop("all_months")
        .orderBy(CATEGORY, "mois")
    )


def compute_seasonality(weighted_facts: DataFrame) -> DataFrame:
    """Count wide-table rows by category and calendar month. The top-five ranking includes the null category."""
    return _compute_seasonality(weighted_facts, F.sum("wide_rows"))


def compute_seasonality_safe(category_sales: DataFrame) -> DataFrame:
    """Count distinct orders by category and calendar month, and flag the top five categories."""
    return _compute_seasonality(
        category_sales.filter(F.col(CATEGORY).isNotNull()), F.count("*")
    )


def _aggregate_by_state_and_category(weighted_facts: DataFrame) -> DataFrame:
    return (
        weighted_facts.groupBy(STATE, CATEGORY)
        .agg(
            F.sum("wide_rows").alias("nb_commandes"),
            F.sum("wide_price_cents").alias("revenue"),
        )
        .withColumn("total_commandes_etat", total_of("nb_commandes", STATE))
    )


def _compute_state_shares(counts: DataFrame) -> DataFrame:
    share = percent("nb_commandes", "total_commandes_etat").alias("part_de_marche_pct")
    return counts.dropna(subset=[STATE, CATEGORY]).select(
        STATE, CATEGORY, "nb_commandes", "total_commandes_etat", share
    )


def compute_penetration(weighted_facts: DataFrame) -> DataFrame:
    """Compute each category's share of a state's wide-table rows. State totals include uncategorized rows."""
    return _compute_state_shares(
        _aggregate_by_state_and_category(weighted_facts)
    ).orderBy(STATE, F.desc("nb_commandes"), CATEGORY)


def _explode_order_categories(shop: Shop) -> DataFrame:
    """Explode each delivered order into (state, category) rows, plus a null-category row for order totals."""
    orders = shop.with_customer(
        shop.delivered_orders.join(build_category_baskets(shop), "order_id", "left")
    )
    categories_and_total = F.array_append("categories", F.lit(None).cast("string"))
    return orders.select(STATE, F.explode_outer(categories_and_total).alias(CATEGORY))


def _total_orders(count_col: str, *partition_cols: str) -> Column:
    return total_of(F.when(F.col(CATEGORY).isNull(), F.col(count_col)), *partition_cols)


def compute_penetration_safe(shop: Shop) -> DataFrame:
    """Compute the share of each state's delivered orders that contain each category."""
    counts = (
        _explode_order_categories(shop)
        .groupBy(STATE, CATEGORY)
        .agg(F.count("*").alias("nb_commandes"))
        .withColumn("total_commandes_etat", _total_orders("nb_commandes", STATE))
    )
    return _compute_state_shares(counts).orderBy(
        STATE, F.desc("nb_commandes"), CATEGORY
    )


def compute_regional_gaps(
    shop: Shop, standard_errors: float = GAP_STANDARD_ERRORS
) -> DataFrame:
    """Compare orders per category and valid state, including zeros, with the count expected from the national share.

    ``is_underserved`` is true when the shortfall exceeds the given number of Poisson standard errors.
    """
    order_categories = (
        _explode_order_categories(shop)
        .withColumn(STATE, normalize_state(STATE))
        .dropna(subset=[STATE])
    )
    dense_counts = (
        order_categories.groupBy(CATEGORY)
        .pivot(STATE, list(STATES))
        .count()
        .unpivot(CATEGORY, None, STATE, "orders")
    )
    actual = F.zeroifnull("orders")
    expected = F.col("expected_orders")
    national_share = total_of("orders", CATEGORY) / _total_orders("orders")
    return (
        dense_counts.withColumn(
            "expected_orders", _total_orders("orders", STATE) * national_share
        )
        .dropna(subset=[CATEGORY, "expected_orders"])
        .select(
            STATE,
            CATEGORY,
            actual.alias("order_count"),
            expected,
            (actual / expected).alias("penetration_index"),
            (expected - actual > standard_errors * F.sqrt(expected)).alias(
                "is_underserved"
            ),
        )
    )


def get_top_categories_per_state(
    weighted_facts: DataFrame, max_states: int = 8, max_categories: int = 10
) -> DataFrame:
    """Return the top categories by penetration in the top states by revenue. The null state is also ranked."""
    top_states = (
        _aggregate_by_state_and_category(weighted_facts)
        .withColumn("state_revenue", total_of("revenue", STATE))
        .withColumn("state_rank", rank_by("state_revenue", STATE))
        .filter(F.col("state_rank") <= max_states)
    )
    shares = _compute_state_shares(top_states)
    ranked = shares.select(
        STATE,
        rank_by("nb_commandes", CATEGORY, STATE).alias("rang"),
        *shares.columns[1:],
    )
    return ranked.filter(F.col("rang") <= max_categories).orderBy(STATE, "rang")


def price_counts(shop: Shop) -> DataFrame:
    """Count lines by known product and price, and add the category. High-volume products reduce to one row per price."""
    counts = (
        shop.lines.filter(F.col("price").isNotNull())
        .groupBy("product_id", "price")
        .count()
    )
    return join_dimension(
        counts,
        shop.products.select("product_id", "product_category_name"),
        "product_id",
        how="inner",
    )


def compute_price_percentiles(shop: Shop) -> DataFrame:
    """Compute the priced line count and nearest-rank p50, p90 and p99 prices per source category.

    Percentiles are derived from line counts per price, which avoids shuffling or sorting individual lines.
    """
    category_col = "product_category_name"
    prices = (
        price_counts(shop)
        .groupBy(category_col, "price")
        .agg(F.sum("count").alias("count"))
    )
    prices = materialize(
        prices.withColumn("block", F.floor(cents("price") / VALUES_PER_BLOCK)),
        "price-counts",
    )
    cumulative = with_prefix_sums(
        prices,
        {"cheaper": "count"},
        block="block",
        order="price",
        within=[category_col],
    )
    totals = prices.groupBy(category_col).agg(F.sum("count").alias("line_count"))

    def percentile(pct: int) -> Column:
        return F.max(
            F.when(F.col("cheaper") * 100 < F.col("line_count") * pct, F.col("price"))
        ).alias(f"p{pct}")

    return (
        join_dimension(cumulative, totals, category_col)
        .groupBy(category_col, "line_count")
        .agg(*map(percentile, PRICE_PERCENTILES))
    )
