"""Bronze to silver: clean the tables and reconcile their input and output row counts."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.operators.census import (
    count_nulls_by_column,
    count_duplicates_by_table,
    count_rows_where,
)
from marketlake.operators.profiling import count_table_rows
from marketlake.plans.orders import write_orders
from marketlake.quality import audits, rules
from marketlake.silver.cleaning import CLEANING_SPECS
from marketlake.silver.shop import Shop
from marketlake.sources.catalog import SOURCE_TABLES
from marketlake.sources.lake import Lake
from marketlake.sources.scratch import materialize, scratch_scope
from marketlake.sources.tables import Tables
from marketlake.threads import run_concurrently

NULL_AUDIT = "bronze_nulls"
DUPLICATE_AUDIT = "bronze_repeated_rows"
INCOHERENT_VALUES = "silver_incoherent_values"
CLEANING_AUDIT = "silver_ledger"


def write_silver(
    bronze: Tables, lake: Lake, tables: Sequence[str] = SOURCE_TABLES
) -> None:
    """Clean the given bronze tables and overwrite the corresponding silver tables."""

    def write_table(table: str) -> None:
        cleaned_df = CLEANING_SPECS[table].apply(bronze[table])
        if table == "shop_orders":
            write_orders(cleaned_df, lake)
        else:
            lake.silver.write(table, cleaned_df)

    with lake.silver.rebuilding():
        run_concurrently(lake.spark, *(partial(write_table, table) for table in tables))


def build_silver(bronze: Tables, lake: Lake) -> DataFrame:
    """Overwrite the nine silver tables and the pre- and post-cleaning reports. Returns the stored cleaning audit."""
    with scratch_scope(lake.spark):
        profile_df, _ = run_concurrently(
            lake.spark,
            lambda: materialize(audits.profile_source_tables(bronze), "census"),
            lambda: write_silver(bronze, lake),
        )
        silver = Shop.from_silver(lake)
        audit_df, *_ = run_concurrently(
            lake.spark,
            lambda: lake.reports.write(
                CLEANING_AUDIT, build_cleaning_audit(profile_df, silver)
            ),
            lambda: lake.reports.write(
                NULL_AUDIT,
                audits.with_null_check_status(count_nulls_by_column(profile_df)),
            ),
            lambda: lake.reports.write(
                DUPLICATE_AUDIT, count_duplicates_by_table(profile_df)
            ),
            lambda: lake.reports.write(
                INCOHERENT_VALUES, rules.check_value_consistency(silver)
            ),
        )
    return audit_df


def _count_null_columns(columns_by_table: Mapping[str, Iterable[str]]) -> Column:
    """For each profile row, count how many of the columns listed for its table are null."""
    return sum(
        (
            (F.col("table_name") == table) & F.array_contains("null_columns", column)
        ).cast("int")
        for table, columns in columns_by_table.items()
        for column in columns
    )


def build_cleaning_audit(profile_df: DataFrame, silver: Shop) -> DataFrame:
    """Count each table's input rows, rows dropped for a null key or as duplicates, output rows and defaulted values.

    Input counts come from the bronze profile; output counts come from the stored silver tables.
    """
    has_null_key = (
        _count_null_columns(
            {table: spec.required for table, spec in CLEANING_SPECS.items()}
        )
        > 0
    )
    defaults_per_row = _count_null_columns(
        {table: spec.defaults for table, spec in CLEANING_SPECS.items()}
    )
    is_deduplicated = F.col("table_name").isin(
        [table for table, spec in CLEANING_SPECS.items() if spec.key]
    )
    retained_count = (
        F.when(has_null_key, 0)
        .when(is_deduplicated, F.col("distinct_rows"))
        .otherwise(F.col("row_count"))
    )
    input_counts_df = profile_df.groupBy("table_name").agg(
        F.sum("row_count").alias("rows_in"),
        count_rows_where(has_null_key).alias("dropped_null_key"),
        F.sum(retained_count * defaults_per_row).alias("values_defaulted"),
    )
    return input_counts_df.join(
        count_table_rows({table: silver.table(table) for table in CLEANING_SPECS}),
        "table_name",
    ).select(
        "table_name",
        "rows_in",
        "dropped_null_key",
        (F.col("rows_in") - F.col("dropped_null_key") - F.col("row_count")).alias(
            "dropped_duplicate"
        ),
        F.col("row_count").alias("rows_out"),
        "values_defaulted",
    )
