"""Raw to bronze: ingest CSV files into typed tables without cleaning their values."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.operators.frames import create_literal_df, union_all
from marketlake.operators.profiling import count_nulls, count_table_rows
from marketlake.quality.rules import check_referential_integrity
from marketlake.sources import storage
from marketlake.sources.catalog import SOURCE_SCHEMAS, SOURCE_TABLES
from marketlake.sources.csv_fields import (
    PARSE_ERROR_COLUMN,
    find_malformed,
    infer_types,
    parse_records,
)
from marketlake.sources.delivery import CsvSource
from marketlake.sources.lake import Lake
from marketlake.sources.scratch import materialize, scratch_scope
from marketlake.sources.tables import LazyTables, Tables
from marketlake.threads import run_concurrently

MALFORMED_RECORDS = "csv_records"
ORPHAN_LINES = "bronze_orphan_lines"

log = logging.getLogger(__name__)


class IncompleteDeliveryError(RuntimeError):
    """Raised when a source is missing datasets, since loading it would overwrite their tables with empty ones."""


def parse_dataset(source: CsvSource, dataset: str) -> DataFrame:
    """Parse one dataset into ``file_id``, the declared columns, and a ``defect`` column set on malformed records."""
    return parse_records(source.records([dataset]), SOURCE_SCHEMAS[dataset])


def parse_delivery(
    source: CsvSource, datasets: Sequence[str] = SOURCE_TABLES
) -> Tables:
    """Parse several datasets like ``parse_dataset``, reading each file only once."""
    records = source.records_by_dataset(datasets)
    return LazyTables(
        datasets,
        lambda dataset: parse_records(records[dataset], SOURCE_SCHEMAS[dataset]),
    )


def malformed_records(tables: Tables) -> DataFrame:
    """Return the malformed records of parsed or stored tables, with their file, dataset, reason and raw text."""
    return union_all(
        df.filter(F.col(PARSE_ERROR_COLUMN).isNotNull()).select(
            "file_id", F.lit(dataset).alias("dataset"), f"{PARSE_ERROR_COLUMN}.*"
        )
        for dataset, df in tables.items()
    )


def quarantine_malformed(source: CsvSource, lake: Lake) -> DataFrame:
    """Overwrite only the quarantine, to validate a source without loading it. Returns the quarantined records."""
    return lake.quarantine.write(
        MALFORMED_RECORDS, find_malformed(source.records(SOURCE_TABLES), SOURCE_SCHEMAS)
    )


def write_bronze(
    source: CsvSource,
    lake: Lake,
    datasets: Sequence[str] = SOURCE_TABLES,
    subfolder: str = "",
) -> Tables:
    """Overwrite the bronze tables and the quarantine, or only ``subfolder`` of each. Returns the stored tables.

    Malformed records stay in their table and are copied from there to the quarantine, so nothing is parsed twice.
    """
    with scratch_scope(lake.spark):
        parsed_tables = parse_delivery(source, datasets)

        def write_dataset(dataset: str) -> tuple[str, DataFrame]:
            return dataset, lake.bronze.write(
                f"{dataset}/{subfolder}", parsed_tables[dataset]
            )

        with lake.bronze.rebuilding():
            tables = dict(
                run_concurrently(
                    lake.spark,
                    *(partial(write_dataset, dataset) for dataset in datasets),
                )
            )
            lake.quarantine.write(
                f"{MALFORMED_RECORDS}/{subfolder}", malformed_records(tables)
            )
    return tables


def load_bronze(source: CsvSource, lake: Lake) -> Tables:
    """Overwrite the nine bronze tables, the quarantine and the orphan lines report. Returns the stored tables."""
    tables = write_bronze(source, lake)
    lake.reports.write(ORPHAN_LINES, check_referential_integrity(tables, "order_items"))
    return tables


def require_all_datasets(file_counts: Mapping[str, int]) -> None:
    """Raise an error listing any datasets that have no file. A header-only file counts as present."""
    if missing := [dataset for dataset in SOURCE_TABLES if dataset not in file_counts]:
        raise IncompleteDeliveryError(
            f"the delivery has no file for {', '.join(missing)}"
        )


def load_delivery_if_complete(source: CsvSource, lake: Lake) -> DataFrame:
    """Load the source if it contains every dataset; otherwise leave the lake unchanged.

    Returns one row per ``dataset`` with its ``file_count``, whether the source was ``accepted``, and the
    ``stored_rows`` of its bronze table afterwards (null if the table does not exist).
    """
    spark = lake.spark
    file_counts = source.file_counts()
    try:
        require_all_datasets(file_counts)
    except IncompleteDeliveryError as error:
        log.warning("refused: %s", error)
        accepted = False
    else:
        load_bronze(source, lake)
        accepted = True
    file_count_rows = [
        (dataset, file_counts.get(dataset, 0)) for dataset in SOURCE_TABLES
    ]
    report_df = create_literal_df(spark, ("dataset", "file_count"), file_count_rows)
    report_df = report_df.withColumns(
        {"file_count": F.col("file_count").cast("long"), "accepted": F.lit(accepted)}
    )
    existing_schemas = {
        name: schema
        for name, schema in SOURCE_SCHEMAS.items()
        if storage.exists(spark, lake.bronze.path(name))
    }
    if not existing_schemas:
        return report_df.withColumn("stored_rows", F.lit(None).cast("long"))
    row_counts_df = count_table_rows(lake.bronze.tables(existing_schemas)).toDF(
        "dataset", "stored_rows"
    )
    return materialize(report_df.join(row_counts_df, "dataset", "left"), "offer")


def arrivals(tables: Tables) -> DataFrame:
    """Count rows, nulls and malformed records for each declared column of the tables returned by ``load_bronze``."""
    return union_all(
        count_nulls(
            df,
            SOURCE_SCHEMAS[dataset].names,
            malformed_records=F.count(f"{PARSE_ERROR_COLUMN}.reason"),
        ).select(F.lit(dataset).alias("dataset"), "*")
        for dataset, df in tables.items()
    )


def read_bronze_tables(lake: Lake) -> Tables:
    """Read the bronze tables, failing if any is incomplete."""
    lake.bronze.require(SOURCE_SCHEMAS)
    return lake.bronze.tables(SOURCE_SCHEMAS)


def infer_schemas(source: CsvSource) -> DataFrame:
    """Infer each source column's type from its values and compare it with the declared type."""
    inferred_df = infer_types(source.records(SOURCE_TABLES), SOURCE_SCHEMAS)
    return inferred_df.filter(F.col("dataset").isin(list(source.file_counts())))
