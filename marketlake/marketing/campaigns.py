"""Campaign targeting: audience segmentation and market classification by state."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.functions.exact import amount, percent, ratio, wide
from marketlake.functions.geography import normalize_state
from marketlake.functions.orders import is_revenue_eligible
from marketlake.marketing import facts
from marketlake.marketing.customers import PERSON_KEY, aggregate_by_person
from marketlake.operators.frames import sum_by
from marketlake.operators.summaries import total_of
from marketlake.silver.shop import Shop
from marketlake.sources.scratch import materialize

VIP_MIN_ORDERS = 5
REACTIVATION_DAYS = 30


def assign_audiences(shop: Shop, as_of_date: date | None = None) -> DataFrame:
    """Assign an ``audience`` to each person with a revenue-eligible order, delivered or not.

    Five or more such orders give ``vip``, and two to four give ``loyalty_offer``. One-time buyers are
    ``newcomer`` for thirty days and ``reactivation`` afterwards, or ``undated`` without a purchase timestamp.
    ``as_of_date`` defaults to the latest purchase date.
    """
    persons = aggregate_by_person(
        shop, shop.table("shop_orders", is_revenue_eligible())
    )
    if as_of_date is None:
        persons = materialize(persons, "persons")
    recency_days = F.datediff(
        (
            F.lit(as_of_date)
            if as_of_date
            else persons.agg(F.max("last_purchase")).scalar()
        ),
        "last_purchase",
    )
    audience = (
        F.when(F.col("order_count") >= VIP_MIN_ORDERS, "vip")
        .when(F.col("order_count") > 1, "loyalty_offer")
        .when(F.col("days_since_purchase") < REACTIVATION_DAYS, "newcomer")
        .when(F.col("days_since_purchase").isNotNull(), "reactivation")
        .otherwise("undated")
    )
    return persons.select(
        PERSON_KEY,
        "order_count",
        amount("price_cents").alias("ordered_total"),
        recency_days.alias("days_since_purchase"),
    ).withColumn("audience", audience)


def classify_states(shop: Shop) -> DataFrame:
    """Classify each valid state by order volume and rating, and include its delivery metrics for context.

    States with at least the average order count are ``high_potential`` if their rating is at least the
    overall average, otherwise ``at_risk``. Lower-volume states are ``underserved`` or ``marginal``, respectively.
    """
    aggregations = {
        "order_count": F.count("*"),
        "late": F.sum("is_late"),
        "days": F.sum("actual_delivery_days"),
        "dated": F.count("actual_delivery_days"),
        "score_sum": F.sum("score_sum"),
        "scored": F.sum("scored_count"),
    }
    orders = facts.with_reviews(shop.delivered_orders, shop)
    customers = shop.per_customer(
        orders, *(expr.alias(name) for name, expr in aggregations.items()), how="inner"
    )
    normalized = customers.select(
        normalize_state("customer_state").alias("customer_state"), *aggregations
    )

    is_high_volume = F.col("order_count") * total_of(F.lit(1)) >= total_of(
        "order_count"
    )
    is_well_rated = wide("score_sum") * total_of("scored") >= wide("scored") * total_of(
        "score_sum"
    )
    high_volume_position = F.when(is_well_rated, "high_potential").otherwise("at_risk")
    low_volume_position = F.when(is_well_rated, "underserved").otherwise("marginal")
    return sum_by(
        normalized.dropna(subset=["customer_state"]), "customer_state"
    ).select(
        "customer_state",
        "order_count",
        ratio("score_sum", "scored").alias("avg_rating"),
        ratio("days", "dated").alias("avg_delivery_days"),
        percent("late", "order_count").alias("late_rate_pct"),
        F.when(
            F.col("scored") > 0,
            F.when(is_high_volume, high_volume_position).otherwise(low_volume_position),
        ).alias("position"),
    )
