"""Freight cost and shipping distance metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.functions.exact import amount, mean_amount
from marketlake.functions.geography import distance_km
from marketlake.logistics.delivery import delivery_times
from marketlake.operators.frames import union_all
from marketlake.operators.joins import join_dimension
from marketlake.operators.profiling import describe_numeric_columns
from marketlake.silver.addresses import (
    POINT_ZIP,
    ZIP,
    select_party_coordinates,
    zip_centres,
)
from marketlake.silver.shop import Shop
from marketlake.silver.totals import aggregate_order_lines
from marketlake.sources.scratch import materialize


def aggregate_by_order(shop: Shop) -> DataFrame:
    """Aggregate order lines by order id into total freight, line count and mean freight per line."""
    return aggregate_order_lines(shop.lines, "order_id").select(
        "order_id",
        amount("freight_cents").alias("total_freight_cost"),
        F.col("line_count").alias("item_count"),
        mean_amount("freight_cents", "line_count").alias("avg_freight_per_item"),
    )


def compute_statistics(shop: Shop) -> DataFrame:
    """Compute the count, mean, standard deviation and range of delivery time and the per-order freight metrics."""
    stats = union_all(
        describe_numeric_columns(df)
        for df in (delivery_times(shop), aggregate_by_order(shop))
    )
    return stats.withColumnRenamed("column_name", "measure")


def _with_coordinates(df: DataFrame, party: str, centroids: DataFrame) -> DataFrame:
    return select_party_coordinates(
        join_dimension(df.withColumnRenamed(f"{party}_{ZIP}", ZIP), centroids, ZIP),
        party,
    )


def summarize_routes(shop: Shop, geolocation: DataFrame) -> DataFrame:
    """Return shipment count, mean distance and mean delivery time by seller state and customer state.

    A shipment is a distinct (order, seller) pair for a delivered order with a known customer and seller. Distance is
    measured between the centroids of the two raw zip codes, computed from the bronze ``geolocation`` table.
    """
    # Materialize the centroids so that Spark knows their size and can join them without shuffling the customers.
    centroids = materialize(zip_centres(geolocation, F.col(POINT_ZIP)), "zip-centres")
    orders = join_dimension(
        shop.delivered_orders,
        _with_coordinates(shop.customers, "customer", centroids),
        "customer_id",
        how="inner",
    )
    shipments = join_dimension(
        shop.lines.select("order_id", "seller_id").distinct(),
        orders,
        "order_id",
        how="inner",
    )
    return (
        join_dimension(
            shipments,
            _with_coordinates(shop.sellers, "seller", centroids),
            "seller_id",
            how="inner",
        )
        .groupBy("seller_state", "customer_state")
        .agg(
            F.count("*").alias("shipment_count"),
            F.avg(
                distance_km("seller_lat", "seller_lng", "customer_lat", "customer_lng")
            ).alias("avg_distance_km"),
            F.avg("actual_delivery_days").alias("avg_delivery_days"),
        )
    )
