"""Dry runs of the batch jobs: each writes to a temporary lake and returns the job's report.

They preview how a CSV source or a set of exports would affect the lake before it is loaded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.plans import bronze, orders
from marketlake.plans.batch import run_batch
from marketlake.plans.enrichment import build_enrichments
from marketlake.plans.gold import (
    build_gold,
    build_mart,
    refresh_gold,
    get_required_silver_tables,
)
from marketlake.plans.marts import MARTS
from marketlake.plans.silver import build_silver, write_silver
from marketlake.silver.shop import Shop
from marketlake.sources.csv_fields import PARSE_ERROR_COLUMN
from marketlake.sources.delivery import open_csv_source
from marketlake.sources.lake import Lake
from marketlake.sources.scratch import materialize
from marketlake.sources.tables import load_exports


def raw_to_gold_run(spark: SparkSession, folder: str) -> DataFrame:
    """Run the full pipeline on a raw folder, and return the row counts of the 44 datasets."""
    return run_batch(spark, folder, Lake.temporary(spark).root, accept_incomplete=True)


def bronze_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load a raw folder into bronze, and report counts of rows, nulls and malformed records."""
    return bronze.arrivals(
        bronze.load_bronze(open_csv_source(spark, folder), Lake.temporary(spark))
    )


def bronze_reviews_from_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the raw reviews, preserving their file ID and comment text and flagging malformed records."""
    reviews_df = bronze.parse_dataset(open_csv_source(spark, folder), "order_reviews")
    return reviews_df.withColumn(
        "is_malformed", F.col(PARSE_ERROR_COLUMN).isNotNull()
    ).drop(PARSE_ERROR_COLUMN)


def csv_malformed_records(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine malformed CSV records and list them with the reason, so they can be fixed upstream."""
    return bronze.quarantine_malformed(
        open_csv_source(spark, folder), Lake.temporary(spark)
    ).drop("raw_record")


def csv_schema_inference(spark: SparkSession, folder: str) -> DataFrame:
    """Infer each source column's type from its values to detect schema drift."""
    return bronze.infer_schemas(open_csv_source(spark, folder))


def silver_build(spark: SparkSession, folder: str) -> DataFrame:
    """Clean a folder of exports into silver, and return the audit of dropped rows and defaulted values."""
    return build_silver(load_exports(spark, folder), Lake.temporary(spark))


def silver_enrichment_build(spark: SparkSession, folder: str) -> DataFrame:
    """Write the enriched orders, lines, products and addresses, and return their control totals."""
    return build_enrichments(
        load_exports(spark, folder), Shop.open(spark, folder), Lake.temporary(spark)
    )


def orders_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Write the exported orders, upsert the later updates, and return the resulting table."""
    exports = load_exports(spark, folder)
    lake = Lake.temporary(spark)
    orders.write_orders(Shop(exports).orders, lake)
    orders.merge_updates(exports["order_updates"], lake)
    return orders.read_current_orders(lake)


def _build_mart_from_exports(
    spark: SparkSession, folder: str, mart: str, total_type: str
) -> DataFrame:
    lake = Lake.temporary(spark)
    write_silver(load_exports(spark, folder), lake, MARTS[mart].needs)
    return build_mart(lake, mart).withColumn(
        "control_total", F.col("control_total").cast(total_type)
    )


def gold_accounting_build(spark: SparkSession, folder: str) -> DataFrame:
    """Build the eleven accounting datasets from a folder of exports, and return their control totals."""
    return _build_mart_from_exports(spark, folder, "account", "double")


def gold_logistics_build(spark: SparkSession, folder: str) -> DataFrame:
    """Build the four logistics datasets from a folder of exports, and return their control totals."""
    return _build_mart_from_exports(spark, folder, "logistique", "double")


def gold_marketing_build(spark: SparkSession, folder: str) -> DataFrame:
    """Build the eleven marketing datasets from a folder of exports, and return their control totals."""
    return _build_mart_from_exports(spark, folder, "marketing", "bigint")


def gold_refresh_from_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Build the marts, refresh them with the order updates, and return each dataset's totals before and after."""
    exports = load_exports(spark, folder)
    lake = Lake.temporary(spark)

    def format_totals(totals_df: DataFrame, suffix: str) -> DataFrame:
        totals_df = totals_df.withColumn(
            "control_total", F.col("control_total").cast("double")
        )
        return totals_df.toDF("mart", "dataset", f"rows_{suffix}", f"total_{suffix}")

    write_silver(exports, lake, get_required_silver_tables(MARTS))
    before_df = materialize(format_totals(build_gold(lake), "before"), "control-totals")
    return before_df.join(
        format_totals(refresh_gold(exports["order_updates"], lake), "after"),
        ["mart", "dataset"],
    )
