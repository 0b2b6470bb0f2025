"""A strict alternative to cleaning order lines: accept valid, deduplicated lines and quarantine the rest."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.functions.exact import amount, cents
from marketlake.operators.duplicates import COPIES, count_copies, explode_copies
from marketlake.operators.joins import join_dimension
from marketlake.quality.rules import is_freight_out_of_range, is_price_out_of_range
from marketlake.silver.cleaning import CLEANING_SPECS
from marketlake.sources.lake import Lake
from marketlake.sources.scratch import materialize, scratch_scope
from marketlake.sources.tables import Tables
from marketlake.threads import run_concurrently

ACCEPTED = "accepted"
ACCEPTED_LINES = "accepted_order_items"
REJECTED_LINES = "rejected_order_items"


def validate_lines(bronze: Tables) -> DataFrame:
    """Return each distinct line with its ``copies`` count and ``verdict``: the first failed rule, or ``accepted``."""
    lines = count_copies(bronze["order_items"])
    for table, key in (("products", "product_id"), ("sellers", "seller_id")):
        lines = join_dimension(
            lines,
            bronze[table].select(key, F.lit(True).alias(f"in_{table}")).distinct(),
            key,
        )
    verdict = (
        F.when(~CLEANING_SPECS["order_items"].has_keys(), "null_key")
        .when(F.col("price").isNull() | is_price_out_of_range(), "bad_price")
        .when(is_freight_out_of_range(), "bad_freight")
        .when(F.col("in_products").isNull(), "unknown_product")
        .when(F.col("in_sellers").isNull(), "unknown_seller")
        .otherwise(ACCEPTED)
    )
    return lines.withColumn("verdict", verdict).drop("in_products", "in_sellers")


def _get_rejected_lines(validated: DataFrame) -> DataFrame:
    """Return every copy of each invalid line, and all but one copy of each valid line."""
    is_valid = F.col("verdict") == ACCEPTED
    verdict = F.when(is_valid, "duplicate").otherwise(F.col("verdict"))
    return explode_copies(
        validated.withColumns(
            {"verdict": verdict, COPIES: F.col(COPIES) - is_valid.cast("int")}
        )
    )


def apply_line_quality_gate(bronze: Tables, lake: Lake) -> DataFrame:
    """Write accepted lines to silver and rejected lines to quarantine, overwriting both tables.

    Returns the number of lines written and their total price for each verdict.
    """
    with scratch_scope(lake.spark):
        validated = materialize(validate_lines(bronze), "assessed-lines")
        valid_lines = validated.filter(F.col("verdict") == ACCEPTED).drop(
            "verdict", COPIES
        )
        accepted, rejected = run_concurrently(
            lake.spark,
            lambda: lake.silver.write(ACCEPTED_LINES, valid_lines),
            lambda: lake.quarantine.write(
                REJECTED_LINES, _get_rejected_lines(validated)
            ),
        )
    return (
        accepted.withColumn("verdict", F.lit(ACCEPTED))
        .unionByName(rejected)
        .groupBy("verdict")
        .agg(
            F.count("*").alias("row_count"),
            amount(F.zeroifnull(F.sum(cents("price")))).alias("price_total"),
        )
    )
