"""Order lines, payments and reviews aggregated to one row per order.

Joining these aggregates to orders avoids double counting and skew from very large orders, and
the join reuses the aggregation's partitioning. Spark prunes any measures that a job does not use.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.functions.exact import cents
from marketlake.silver.shop import CATEGORY, Shop

# Valid review scores. For the net promoter score proxy, 5 is a promoter and 2 or less is a detractor.
SCORE_RANGE = (1, 5)
PROMOTER_SCORE = 5
MAX_DETRACTOR_SCORE = 2


def aggregate_order_lines(
    lines_df: DataFrame, *keys: str, further: Sequence[Column] = ()
) -> DataFrame:
    """Compute total and priced line counts, price and freight in cents, and any ``further`` aggregates by ``keys``."""
    return lines_df.groupBy(*keys).agg(
        F.count("*").alias("line_count"),
        F.count("price").alias("priced_count"),
        F.sum(cents("price")).alias("price_cents"),
        F.sum(cents("freight_value")).alias("freight_cents"),
        *further,
    )


def compute_order_costs(lines_df: DataFrame) -> DataFrame:
    """Compute ``cost_cents`` (price plus freight) for each order with lines, treating null prices as 0."""
    cost = F.zeroifnull("price_cents") + F.col("freight_cents")
    return aggregate_order_lines(lines_df, "order_id").select(
        "order_id", cost.alias("cost_cents")
    )


def build_category_baskets(shop: Shop) -> DataFrame:
    """Collect the sorted, distinct English ``categories`` for each order ID that has at least one.

    Basket size is bounded by the translation table, regardless of the number of order lines.
    """
    lines_df = shop.with_category(shop.lines).filter(F.col(CATEGORY).isNotNull())
    return lines_df.groupBy("order_id").agg(
        F.sort_array(F.collect_set(CATEGORY)).alias("categories")
    )


def payment_totals(payments_df: DataFrame) -> DataFrame:
    """Compute the payment count, cents paid, maximum installments and sorted distinct payment types per order."""
    return payments_df.groupBy("order_id").agg(
        F.count("*").alias("payment_count"),
        F.sum(cents("payment_value")).alias("paid_cents"),
        F.max("payment_installments").alias("max_installments"),
        F.array_join(F.sort_array(F.collect_set("payment_type")), ",").alias(
            "payment_types"
        ),
    )


def aggregate_reviews(reviews_df: DataFrame) -> DataFrame:
    """Compute review counts, the score sum and mean, and promoters minus detractors per order."""
    score = F.col("review_score")
    has_id = F.col("review_id").isNotNull()
    return reviews_df.groupBy("order_id").agg(
        F.count("*").alias("review_count"),
        F.count_if(has_id).alias("identified_count"),
        F.count(score).alias("scored_count"),
        F.count_if(has_id & score.isNotNull()).alias("identified_scored_count"),
        F.sum(score).alias("score_sum"),
        F.avg(score).alias("order_score"),
        (
            F.count_if(score == PROMOTER_SCORE)
            - F.count_if(score <= MAX_DETRACTOR_SCORE)
        ).alias("net_promoters"),
    )
