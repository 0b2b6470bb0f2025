"""Test helpers for building small tables and comparing results."""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import cache
from pathlib import Path
from typing import NamedTuple

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from marketlake.sources.catalog import SCHEMAS
from marketlake.specifications import load_specifications

Row = Sequence | Mapping

SPECIFICATIONS = load_specifications()

# Disable AQE partition coalescing so that small inputs span multiple partitions, as large ones would.
NO_COALESCE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def make_arrow_table(schema: StructType, rows: Iterable[Row]) -> pa.Table:
    """Build an Arrow table from tuples or dicts. Columns missing from a dict are null."""
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_dataframe(
    spark: SparkSession, schema: str | StructType, rows: Iterable[Row]
) -> DataFrame:
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(spark_schema, rows), spark_schema)


def tables(spark: SparkSession, **rows: Iterable[Row]) -> dict[str, DataFrame]:
    """Build an in-memory DataFrame for every source table. Omitted tables are empty."""
    return {
        name: make_dataframe(spark, schema, rows.get(name, ()))
        for name, schema in SCHEMAS.items()
    }


def write_exports(folder: Path, rows: Mapping[str, Iterable[Row]]) -> str:
    """Write every export table as Parquet and return the folder path. Omitted tables are empty."""
    folder.mkdir(exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, rows.get(name, ())), folder / f"{name}.parquet"
        )
    return str(folder)


def append_part_file(folder: Path, table: str, rows: Iterable[Row]) -> None:
    """Add a Parquet part file to an export table's directory."""
    table_dir = folder / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(SCHEMAS[table], rows),
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet",
    )


def write_csv_files(folder: Path, files: Iterable[tuple[int, str, str]]) -> str:
    """Write packed CSV files to a raw folder with one subfolder per dataset."""
    for file_id, dataset, text in files:
        (folder / dataset).mkdir(parents=True, exist_ok=True)
        (folder / dataset / f"export {file_id}.csv").write_bytes(text.encode())
    return str(folder)


def run_sql(sql: str, folder: str) -> pa.Table:
    """Run a DuckDB query against a folder of Parquet exports."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(folder, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
            )
        return pa.table(connection.sql(sql))


@cache
def specified(report: str, folder: str) -> pa.Table:
    """Return a report's expected output by running its SQL specification."""
    return run_sql(SPECIFICATIONS[report], folder)


def collect_sorted_rows(
    result: DataFrame | pa.Table | Iterable[Sequence],
) -> list[tuple]:
    """Collect rows as tuples in a deterministic order, with nulls last."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*(column.to_pylist() for column in result.columns), strict=True)

    def sort_key(row: Sequence) -> list[tuple]:
        return [
            (
                value is None,
                float(f"{value:.9g}") if isinstance(value, float) else value,
            )
            for value in row
        ]

    return sorted(map(tuple, result), key=sort_key)


def _same_value(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-11, abs_tol=1e-9)
    return actual == expected


def assert_same_table(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order.

    Doubles are compared with a tolerance because they can vary with summation order.
    """
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    columns = [
        [(field.name, field.type) for field in table.schema]
        for table in (actual, expected)
    ]
    assert columns[0] == columns[1], f"columns {columns[0]} instead of {columns[1]}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    for actual_row, expected_row in zip(
        collect_sorted_rows(actual), collect_sorted_rows(expected), strict=True
    ):
        assert all(
            map(_same_value, actual_row, expected_row)
        ), f"{actual_row} instead of {expected_row}"


def get_file_mtimes(folder: str) -> dict[str, int]:
    """Return the modification time of each Parquet file under a folder, keyed by relative path."""
    return {
        str(path.relative_to(folder)): path.stat().st_mtime_ns
        for path in Path(folder).rglob("*.parquet")
    }


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


class StageMetrics(NamedTuple):
    rows_read: int
    rows_shuffled: int
    bytes_shuffled: int


def collect_stage_metrics(
    spark: SparkSession, action: Callable[[], object]
) -> list[StageMetrics]:
    """Run an action and return the input and shuffle write metrics for each of its stages."""
    jvm_context = spark.sparkContext._jsc.sc()
    spark.sparkContext.setJobGroup(job_group := f"measured-{uuid.uuid4().hex}", "")
    try:
        action()
    finally:
        jvm_context.clearJobGroup()
    jvm_context.listenerBus().waitUntilEmpty()
    tracker = spark.sparkContext.statusTracker()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    attempts = map(
        jvm_context.statusStore().lastStageAttempt,
        filter(tracker.getStageInfo, stage_ids),
    )
    return [
        StageMetrics(
            stage.inputRecords(), stage.shuffleWriteRecords(), stage.shuffleWriteBytes()
        )
        for stage in attempts
    ]


def physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text. Once the DataFrame has been collected, this is the final executed plan."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
