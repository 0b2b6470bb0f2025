"""Which orders will arrive late, and which will get a bad review.

Every seller and every category of an order is rated, since one slow seller or poor product spoils it all.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.functions import ColumnOrName, as_column
from marketlake.functions.addresses import normalize_zip
from marketlake.functions.geography import distance_km
from marketlake.functions.orders import (
    DELIVERED_AT,
    ESTIMATED_DELIVERY_AT,
    PURCHASED_AT,
    SHIPPED_AT,
    is_in_transit,
)
from marketlake.models.classifier import predict_outcome
from marketlake.operators.joins import join_dimension
from marketlake.silver.addresses import ZIP, select_party_coordinates, with_coordinates
from marketlake.silver.shop import Shop
from marketlake.silver.totals import MAX_DETRACTOR_SCORE, SCORE_RANGE

# Orders bought before this day train the models; the others are held out.
TRAINING_CUTOFF = date(2024, 1, 1)


def _log_scale(value: ColumnOrName) -> Column:
    """A logarithmic scale that tames outliers. Negative and missing values give 0."""
    return F.log1p(F.greatest(as_column(value), F.lit(0)))


def _purchased_before(cutoff: date) -> Column:
    return F.col(PURCHASED_AT).cast("date") < cutoff


def _geocode_parties(parties: DataFrame, party: str, points: DataFrame) -> DataFrame:
    return select_party_coordinates(
        with_coordinates(
            parties.withColumn(ZIP, normalize_zip(f"{party}_{ZIP}")), points
        ),
        party,
    )


def _join_line_aggregates(orders: DataFrame, shop: Shop, *part: str) -> DataFrame:
    """Each ``part`` of an order with its lines and highest price, freight and deadline. Empty orders keep a row."""
    parts = shop.lines.groupBy("order_id", *part).agg(
        F.count("*").alias("line_count"),
        *(
            F.max(name).alias(name)
            for name in ("price", "freight_value", "shipping_limit_date")
        ),
    )
    # Unlike a left join, these two can split the partition of an order with very many parts.
    without_lines = orders.join(
        shop.lines.select("order_id").distinct(), "order_id", "left_anti"
    )
    return join_dimension(parts, orders, "order_id", how="inner").unionByName(
        without_lines, allowMissingColumns=True
    )


def _label_deliveries(shop: Shop) -> DataFrame:
    timed = shop.delivered_orders.dropna(
        subset=[PURCHASED_AT, DELIVERED_AT, ESTIMATED_DELIVERY_AT]
    )
    return timed.withColumn("outcome", F.col("is_late"))


def predict_late_delivery(
    shop: Shop, points: DataFrame, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """The risk that a delivered order bought from ``cutoff`` on came after its promised day.

    Only what was known at purchase is used. ``points`` is the bronze geolocation table, which gives
    the distance that the parcels travel.
    """
    known_at_purchase = _label_deliveries(shop).select(
        "order_id", "outcome", "customer_id", PURCHASED_AT, ESTIMATED_DELIVERY_AT
    )
    return _predict_lateness(known_at_purchase, _purchased_before(cutoff), shop, points)


def predict_late_delivery_for_open_orders(
    shop: Shop, points: DataFrame, as_of: date | None = None
) -> DataFrame:
    """The risk for each open order with a promise, on the morning of ``as_of``, with its ``days_left``.

    By default that is the day after the last purchase. An order whose promised day has passed is late for
    certain. The others are judged by their days left and whether they were dispatched, besides what was known
    at purchase. The model learns that from past orders, each seen on one day of its promise if still open then.
    """
    as_of = (
        as_of
        or shop.orders.agg(F.date_add(F.max(PURCHASED_AT).cast("date"), 1)).first()[0]
    )
    promised_days = F.greatest(
        F.datediff(ESTIMATED_DELIVERY_AT, PURCHASED_AT), F.lit(1)
    )
    some_day = F.date_add(
        F.col(PURCHASED_AT).cast("date"), F.pmod(F.hash("order_id"), promised_days) + 1
    )
    past = (
        _label_deliveries(shop)
        .withColumn("seen_on", some_day)
        .filter(F.col(DELIVERED_AT) >= F.col("seen_on"))
    )
    waiting = shop.table("shop_orders", is_in_transit()).dropna(
        subset=[ESTIMATED_DELIVERY_AT]
    )
    waiting = waiting.withColumn("seen_on", F.lit(as_of).cast("date"))

    days_left = F.datediff(ESTIMATED_DELIVERY_AT, "seen_on")
    promise_used = F.greatest(1 - days_left / promised_days, F.lit(0.0))
    at_seller = ~F.coalesce(F.col(SHIPPED_AT) < F.col("seen_on"), F.lit(False))
    progress = {
        "days_left": _log_scale(days_left),
        "promise_used": promise_used,
        "at_seller": at_seller,
        "promise_used_at_seller": F.when(at_seller, promise_used),
    }
    orders = past.unionByName(waiting.filter(days_left >= 0), allowMissingColumns=True)
    predicted = _predict_lateness(
        orders, F.col("outcome").isNotNull(), shop, points, **progress
    )
    probability = F.when(days_left < 0, 1.0).otherwise(F.col("probability"))
    return waiting.join(predicted, "order_id", "left").select(
        "order_id", days_left.alias("days_left"), probability.alias("probability")
    )


def _predict_lateness(
    orders: DataFrame,
    is_training: Column,
    shop: Shop,
    points: DataFrame,
    **progress: Column,
) -> DataFrame:
    addressed = join_dimension(
        orders, _geocode_parties(shop.customers, "customer", points), "customer_id"
    )
    parts = join_dimension(
        _join_line_aggregates(addressed, shop, "seller_id"),
        _geocode_parties(shop.sellers, "seller", points),
        "seller_id",
    )
    km = distance_km("seller_lat", "seller_lng", "customer_lat", "customer_lng")
    features = {
        "promised_days": _log_scale(F.datediff(ESTIMATED_DELIVERY_AT, PURCHASED_AT)),
        "distance": F.sqrt(km),
        "distance_unknown": km.isNull(),
        "interstate": F.col("seller_state") != F.col("customer_state"),
        "dispatch_allowance": _log_scale(
            F.datediff("shipping_limit_date", PURCHASED_AT)
        ),
        "freight": _log_scale("freight_value"),
    }
    traits = {
        "seller": F.col("seller_id"),
        "destination": F.col("customer_state"),
        "season": F.month(PURCHASED_AT),
    }
    return predict_outcome(parts, is_training, features | progress, traits)


def predict_bad_review(shop: Shop, cutoff: date = TRAINING_CUTOFF) -> DataFrame:
    """The risk that a delivered order bought from ``cutoff`` on got a 1 or 2, from its delivery and its contents."""
    outcomes = (
        shop.reviews.filter(F.col("review_score").between(*SCORE_RANGE))
        .groupBy("order_id")
        .agg(
            (F.min("review_score") <= MAX_DETRACTOR_SCORE).cast("int").alias("outcome")
        )
    )
    orders = shop.delivered_orders.dropna(subset=[PURCHASED_AT]).join(
        outcomes, "order_id"
    )
    parts = join_dimension(
        _join_line_aggregates(orders, shop, "product_id", "seller_id"),
        shop.products,
        "product_id",
    )
    features = {
        "late": F.col("is_late"),
        "days_late": _log_scale("delivery_delay_days"),
        "delivery_days": _log_scale("actual_delivery_days"),
        "delivery_unknown": F.col(DELIVERED_AT).isNull(),
        "lines": _log_scale("line_count"),
        "price_level": _log_scale("price"),
        "freight": _log_scale("freight_value"),
        "photos": _log_scale("product_photos_qty"),
    }
    traits = {"seller": F.col("seller_id"), "category": F.col("product_category_name")}
    return predict_outcome(parts, _purchased_before(cutoff), features, traits)
