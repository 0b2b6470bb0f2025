"""Revenue reports. Revenue is the sum of line prices and is recognised once the order is delivered."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.functions.dates import month_label
from marketlake.functions.exact import amount, mean_amount, percent
from marketlake.functions.labels import bucketize
from marketlake.functions.orders import (
    ORDER_STATUSES,
    PURCHASED_AT,
    SEGMENT_STATUSES,
    revenue_segment,
)
from marketlake.operators.frames import sum_by, with_placeholder_rows
from marketlake.operators.joins import join_dimension
from marketlake.operators.ordered import with_global_rank, with_global_prefix_sums
from marketlake.operators.summaries import total_of
from marketlake.silver.shop import CATEGORY, Shop
from marketlake.silver.totals import aggregate_order_lines
from marketlake.sources.scratch import materialize

# Top products up to 80% of cumulative revenue are class A; the next ones up to 95% are class B.
ABC_CUTS_PCT = (80, 95)
ABC_CLASSES = ("A", "B", "C")

_MEASURES = ("line_count", "priced_count", "price_cents", "freight_cents")


def _segmented_orders(shop: Shop, *extra_cols: Column) -> DataFrame:
    orders = shop.table("shop_orders", F.col("order_status").isin(*ORDER_STATUSES))
    return orders.select(
        "order_id",
        revenue_segment().alias("segment"),
        "customer_id",
        PURCHASED_AT,
        *extra_cols,
    )


def turnover_columns() -> list[Column]:
    """Return expressions for product revenue, freight and their sum, computed from line totals."""
    return [
        amount("price_cents").alias("ca_produits"),
        amount("freight_cents").alias("total_frais_livraison"),
        amount(F.col("price_cents") + F.col("freight_cents")).alias("ca_total"),
    ]


def _share_columns() -> list[Column]:
    return [
        amount("price_cents").alias("valeur_totale"),
        F.col("line_count").alias("nb_items"),
        mean_amount("price_cents", "priced_count").alias("prix_moyen"),
        percent("price_cents", total_of("price_cents")).alias("pourcentage_valeur"),
    ]


def segmented_lines(shop: Shop, *extra_cols: Column) -> DataFrame:
    """Return the lines of orders with a known status, enriched with the order's segment, customer and purchase time.

    Any ``extra_cols`` are selected from the order and appended.
    """
    lines = join_dimension(
        shop.lines, _segmented_orders(shop, *extra_cols), "order_id", how="inner"
    )
    return lines.select("segment", *lines.drop("segment").columns)


def by_segment(shop: Shop) -> DataFrame:
    """Return turnover for each of the three segments. Amounts are null for a segment with no lines."""
    order_totals = (
        aggregate_order_lines(shop.lines, "order_id")
        .join(_segmented_orders(shop), "order_id")
        .select("segment", *_MEASURES)
    )
    segment_totals = sum_by(
        with_placeholder_rows(order_totals, "segment", SEGMENT_STATUSES), "segment"
    )
    return segment_totals.select("segment", *turnover_columns())


def monthly_totals(lines: DataFrame, delivered_orders: DataFrame) -> DataFrame:
    """Aggregate delivered order lines by purchase ``month``. Totals are additive across disjoint sets of lines."""
    order_totals = aggregate_order_lines(lines, "order_id").join(
        delivered_orders, "order_id"
    )
    return sum_by(
        order_totals.select(month_label(PURCHASED_AT).alias("month"), *_MEASURES),
        "month",
    )


def monthly_line_totals(dated_lines: DataFrame) -> DataFrame:
    """Compute ``monthly_totals`` for lines that already include the purchase timestamp."""
    return aggregate_order_lines(
        dated_lines.withColumn("month", month_label(PURCHASED_AT)), "month"
    )


def by_month(totals: DataFrame) -> DataFrame:
    """Return turnover from ``monthly_totals``, sorted by month. Months without sales are not filled in."""
    return totals.select("month", *turnover_columns()).orderBy("month")


def monthly_summary(totals: DataFrame) -> DataFrame:
    """Return one row with the mean revenue across ``monthly_totals`` groups and the count of non-null months."""
    return totals.agg(
        mean_amount(F.sum("price_cents"), F.count("price_cents")).alias(
            "ca_mensuel_moyen"
        ),
        F.count("month").alias("nb_mois"),
    )


def by_seller_state(shop: Shop) -> DataFrame:
    """Return revenue by seller state across all order statuses. The share denominator includes unmatched sellers."""
    seller_states = shop.sellers.select(
        "seller_id", "seller_state", F.lit(True).alias("is_known")
    )
    seller_totals = aggregate_order_lines(shop.lines, "seller_id").join(
        seller_states, "seller_id", "left"
    )
    return (
        sum_by(seller_totals.drop("seller_id"), "seller_state", "is_known")
        .select("seller_state", "is_known", *_share_columns())
        .filter("is_known")
        .drop("is_known")
        .orderBy(F.desc("valeur_totale"), "seller_state")
    )


def by_category(shop: Shop) -> DataFrame:
    """Return revenue by category across all order statuses.

    Category names are in English where a translation exists, and null for unmatched products.
    """
    product_totals = shop.with_category(aggregate_order_lines(shop.lines, "product_id"))
    category_name = F.coalesce(CATEGORY, "product_category_name").alias("categorie")
    return (
        sum_by(product_totals.select(category_name, *_MEASURES), "categorie")
        .select("categorie", *_share_columns())
        .orderBy(F.desc("valeur_totale"), "categorie")
    )


def recognised_lines(shop: Shop) -> DataFrame:
    """Return the lines of delivered orders."""
    return join_dimension(
        shop.lines,
        shop.delivered_orders.select("order_id"),
        "order_id",
        how="left_semi",
    )


def rank_sellers(
    lines: DataFrame, sellers: DataFrame, sales: DataFrame | None = None
) -> DataFrame:
    """Rank the known sellers in ``lines`` by descending revenue, breaking ties by id.

    If the sellers are already joined to their ``aggregate_order_lines`` totals, pass that result as ``sales``.
    """
    if sales is None:
        sales = aggregate_order_lines(lines, "seller_id").join(sellers, "seller_id")
    report = sales.select(
        "seller_id",
        "seller_city",
        "seller_state",
        amount("price_cents").alias("ca_genere"),
        F.col("line_count").alias("nb_items_vendus"),
        mean_amount("price_cents", "priced_count").alias("prix_moyen"),
    )
    return with_global_rank(
        report, "rang", F.desc_nulls_last("ca_genere"), F.asc("seller_id")
    )


def classify_products_abc(lines: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Return the revenue rank, cumulative share and ABC class of every product in ``catalogue`` or ``lines``.

    A product that crosses a threshold stays in the higher class. Products with zero or negative
    revenue do not contribute to the shares and are class C.
    """
    sales = aggregate_order_lines(lines, "product_id").join(
        catalogue.select("product_id"), "product_id", "full"
    )
    product_revenue = materialize(
        sales.select("product_id", F.zeroifnull("price_cents").alias("cents")),
        "product-revenue",
    )
    clamped_cents = F.greatest("cents", F.lit(0))
    total_cents = product_revenue.agg(F.sum(clamped_cents)).scalar()
    abc_class = F.when(
        clamped_cents > 0,
        bucketize(
            F.try_divide(F.col("before") * 100.0, total_cents),
            ABC_CUTS_PCT,
            ABC_CLASSES,
        ),
    )
    prefix_sum_inputs = {"better": F.lit(1), "before": clamped_cents}
    return with_global_prefix_sums(
        product_revenue, prefix_sum_inputs, F.desc("cents"), F.asc("product_id")
    ).select(
        "product_id",
        (F.col("better") + 1).alias("rang"),
        amount("cents").alias("revenue"),
        percent(F.col("before") + clamped_cents, total_cents).alias(
            "cumulative_share_pct"
        ),
        abc_class.otherwise(ABC_CLASSES[-1]).alias("abc_class"),
    )
