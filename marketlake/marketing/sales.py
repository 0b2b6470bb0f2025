"""Revenue, volume and rating by category, location and month."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.functions import ColumnOrName
from marketlake.functions.dates import month_label
from marketlake.functions.exact import amount, ratio
from marketlake.functions.orders import PURCHASED_AT
from marketlake.marketing import facts
from marketlake.operators.summaries import rank_by
from marketlake.silver.enrichment import with_price_flags
from marketlake.silver.shop import CATEGORY, Shop


def _weighted_measures() -> list[Column]:
    return [
        F.sum("wide_rows").alias("nombre_commandes"),
        amount(F.sum("wide_price_cents")).alias("chiffre_affaires"),
        ratio(F.sum("wide_score_sum"), F.sum("wide_scored")).alias("note_moyenne"),
    ]


def _aggregate_weighted(weighted_df: DataFrame, group_key: ColumnOrName) -> DataFrame:
    return weighted_df.groupBy(group_key).agg(*_weighted_measures())


def _safe_measures() -> list[Column]:
    """Return aggregate expressions that assume at most one row per order in each group."""
    return [
        amount(F.zeroifnull(F.sum("price_cents"))).alias("revenue"),
        F.count("*").alias("order_count"),
        F.avg("order_score").alias("avg_rating"),
    ]


def by_category(weighted_df: DataFrame) -> DataFrame:
    """Rank translated categories by wide-table revenue."""
    totals = _aggregate_weighted(
        weighted_df.filter(F.col(CATEGORY).isNotNull()), CATEGORY
    )
    rank = rank_by("chiffre_affaires", CATEGORY).alias("rang")
    return totals.select(
        CATEGORY, "chiffre_affaires", "nombre_commandes", "note_moyenne", rank
    ).orderBy("rang")


def aggregate_by_state(weighted_df: DataFrame) -> DataFrame:
    """Rank customer states by wide-table revenue. Unknown customers are grouped under a null state."""
    totals = _aggregate_weighted(weighted_df, "customer_state")
    return totals.withColumn(
        "rang", rank_by("chiffre_affaires", "customer_state")
    ).orderBy("rang")


def aggregate_by_month(weighted_df: DataFrame) -> DataFrame:
    """Aggregate wide-table row count, revenue and mean score by purchase month."""
    return _aggregate_weighted(
        weighted_df, month_label(PURCHASED_AT).alias("mois")
    ).orderBy("mois")


def aggregate_by_state_and_by_month(weighted_df: DataFrame) -> DataFrame:
    """Compute the ``aggregate_by_state`` and ``aggregate_by_month`` totals in one aggregation, tagged by ``level``."""
    keys = ("customer_state", "mois")
    level = F.when(F.grouping("mois") == 1, "state").otherwise("month").alias("level")
    grouped = weighted_df.withColumn("mois", month_label(PURCHASED_AT)).groupingSets(
        [[key] for key in keys], *keys
    )
    totals = grouped.agg(*_weighted_measures(), level)
    return totals.select("level", *totals.columns[:-1])


def aggregate_by_category_safe(reviewed_categories: DataFrame) -> DataFrame:
    """Aggregate revenue, distinct orders and mean order score by translated category."""
    return (
        reviewed_categories.filter(F.col(CATEGORY).isNotNull())
        .groupBy(CATEGORY)
        .agg(*_safe_measures())
    )


def aggregate_by_location_safe(shop: Shop) -> DataFrame:
    """Aggregate revenue, orders and mean order score by state and by (state, city), tagged by ``level``."""
    state, city = "customer_state", "customer_city"
    agg_exprs = {
        "price_cents": F.sum("price_cents"),
        "orders": F.count("*"),
        "score_sum": F.sum("order_score"),
        "scored": F.count("order_score"),
    }
    orders = facts.with_reviews(facts.build_order_sales(shop), shop)
    return (
        shop.per_customer(
            orders, *(expr.alias(name) for name, expr in agg_exprs.items())
        )
        .groupingSets([[state], [state, city]], state, city)
        .agg(
            F.when(F.grouping(city) == 1, "state").otherwise("city").alias("level"),
            amount(F.zeroifnull(F.sum("price_cents"))).alias("revenue"),
            F.sum("orders").alias("order_count"),
            F.try_divide(F.sum("score_sum"), F.sum("scored")).alias("avg_rating"),
        )
        .select("level", state, city, "revenue", "order_count", "avg_rating")
    )


def aggregate_by_month_safe(reviewed_orders: DataFrame) -> DataFrame:
    """Aggregate order count, revenue and mean order score by purchase month."""
    totals = reviewed_orders.groupBy(month_label(PURCHASED_AT).alias("mois")).agg(
        *_safe_measures()
    )
    return totals.select(
        "mois",
        F.col("order_count").alias("nombre_commandes"),
        F.col("revenue").alias("chiffre_affaires"),
        F.col("avg_rating").alias("note_moyenne"),
    ).orderBy("mois")


def aggregate_by_category_standardised(shop: Shop) -> DataFrame:
    """Apply ``aggregate_by_category_safe`` to reviewed orders, excluding unpriced lines and prices above p99."""
    inlier_lines = with_price_flags(shop.lines).filter(
        F.col("price") <= F.col("p99_price")
    )
    return aggregate_by_category_safe(
        facts.with_reviews(
            facts.build_category_sales(shop, inlier_lines), shop, how="inner"
        )
    )
