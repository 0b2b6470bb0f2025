"""Standardise and geocode customer and seller addresses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.functions.addresses import normalize_text, normalize_zip
from marketlake.functions.geography import is_inside_country
from marketlake.operators.frames import union_all
from marketlake.silver.shop import Shop

ZIP = "zip_code_prefix"
POINT_ZIP = "geolocation_zip_code_prefix"


def standardise_addresses(shop: Shop) -> DataFrame:
    """Return one row per customer record and per seller, with a five-digit zip code and normalized city and state."""
    return union_all(
        df.select(
            F.lit(party).alias("party"),
            F.col(f"{party}_id").alias("party_id"),
            normalize_zip(f"{party}_{ZIP}").alias(ZIP),
            normalize_text(f"{party}_city").alias("city"),
            normalize_text(f"{party}_state").alias("state"),
        )
        for party, df in (("customer", shop.customers), ("seller", shop.sellers))
    )


def zip_centres(points: DataFrame, zip_code: Column) -> DataFrame:
    """Compute each zip code's centroid (mean ``lat`` and ``lng``) and point count from points inside the country.

    ``points`` is the bronze geolocation table; silver keeps only one point per zip code.
    """
    return (
        points.filter(is_inside_country("geolocation_lat", "geolocation_lng"))
        .groupBy(zip_code.alias(ZIP))
        .agg(
            F.avg("geolocation_lat").alias("lat"),
            F.avg("geolocation_lng").alias("lng"),
            F.count("*").alias("point_count"),
        )
    )


def with_coordinates(df: DataFrame, points: DataFrame) -> DataFrame:
    """Add the centroid and ``point_count`` for each row's normalized ``zip_code_prefix``."""
    # Safe to broadcast: five-digit zip codes give at most 100,000 centroids, a few megabytes regardless of input size.
    centroids = F.broadcast(zip_centres(points, normalize_zip(POINT_ZIP)))
    return df.join(centroids, ZIP, "left").select(
        *df.columns, "lat", "lng", F.zeroifnull("point_count").alias("point_count")
    )


def select_party_coordinates(geocoded: DataFrame, party: str) -> DataFrame:
    """Select ID, state, ``lat`` and ``lng``, prefixed with ``customer`` or ``seller`` to avoid collisions in joins."""
    lat, lng = (F.col(axis).alias(f"{party}_{axis}") for axis in ("lat", "lng"))
    return geocoded.select(f"{party}_id", f"{party}_state", lat, lng)


def geocode_addresses(shop: Shop, points: DataFrame) -> DataFrame:
    """Return one row per customer record and per seller, geocoded to its zip code centroid."""
    return with_coordinates(
        standardise_addresses(shop).select("party", "party_id", ZIP), points
    )
