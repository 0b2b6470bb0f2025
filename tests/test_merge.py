"""Tests for KeyedTable upserts, covering arrival order, batching and recovery from interrupted runs."""

import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from marketlake.operators.merge import KeyedTable
from marketlake.sources import storage
from marketlake.sources.catalog import INT, TEXT, build_schema
from tests.support import get_file_mtimes, make_dataframe, collect_sorted_rows

SCHEMA = build_schema(id=TEXT, version=INT, text=TEXT, month=TEXT)
EXISTING_ROWS = [
    ("a", None, "first", "2024-01"),
    ("b", 5, "first", "2024-01"),
    ("c", 1, "first", "2024-02"),
]
UPSERT_ROWS = [
    ("a", 1, "second", "2024-01"),
    ("a", 2, None, "2024-01"),
    ("b", 4, "older", "2024-01"),
    ("d", 1, "new", "2024-03"),
    ("d", 1, "new", "2024-03"),
]
EXPECTED_MERGED_ROWS = [
    ("a", 2, None, "2024-01"),
    *EXISTING_ROWS[1:],
    ("d", 1, "new", "2024-03"),
]


@pytest.fixture
def table(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path / "table"), SCHEMA, "id", ("version",), "month"
    )
    make_dataframe(spark, SCHEMA, EXISTING_ROWS).write.partitionBy("month").parquet(
        table.path
    )
    return table


@pytest.mark.parametrize(
    "batches",
    [[UPSERT_ROWS, UPSERT_ROWS], [UPSERT_ROWS[1:], [], UPSERT_ROWS[:1]]],
    ids=["repeated", "late"],
)
def test_merge_keeps_latest_version_with_replayed_or_late_batches(
    spark, table, batches
):
    for batch in batches:
        table.merge(make_dataframe(spark, SCHEMA, batch))
    assert collect_sorted_rows(table.read()) == EXPECTED_MERGED_ROWS


def stored_rows(table):
    return sum(
        pq.read_metadata(path).num_rows for path in Path(table.path).rglob("*.parquet")
    )


def test_merge_is_idempotent_and_writes_only_new_or_updated_rows(spark, table):
    mtimes_before = get_file_mtimes(table.path)
    for _ in range(2):
        table.merge(make_dataframe(spark, SCHEMA, UPSERT_ROWS))
    assert mtimes_before.items() <= get_file_mtimes(table.path).items()
    assert stored_rows(table) == len(EXISTING_ROWS) + 2


def test_partial_merge_can_be_retried(spark, table):
    table.merge(make_dataframe(spark, SCHEMA, UPSERT_ROWS[-1:]))
    table.merge(make_dataframe(spark, SCHEMA, UPSERT_ROWS))
    assert collect_sorted_rows(table.read()) == EXPECTED_MERGED_ROWS


def test_compaction_writes_plain_parquet_clears_journal_and_skips_unchanged_partitions(
    spark, table
):
    mtimes_before = get_file_mtimes(f"{table.path}/month=2024-02")
    table.merge(
        make_dataframe(spark, SCHEMA, [*UPSERT_ROWS, ("c", 0, "older", "2024-02")])
    )
    table.compact()
    assert get_file_mtimes(f"{table.path}/month=2024-02") == mtimes_before
    assert (
        collect_sorted_rows(spark.read.schema(SCHEMA).parquet(table.path))
        == EXPECTED_MERGED_ROWS
    )
    table.merge(make_dataframe(spark, SCHEMA, UPSERT_ROWS[:1]))
    assert collect_sorted_rows(
        table.read()
    ) == EXPECTED_MERGED_ROWS and not get_file_mtimes(f"{table.path}/_journal")


def test_updated_key_stays_in_original_partition(spark, table):
    table.merge(make_dataframe(spark, SCHEMA, [("c", 2, "corrected", "2023-12")]))
    table.compact()
    assert collect_sorted_rows(table.read()) == [
        *EXISTING_ROWS[:2],
        ("c", 2, "corrected", "2024-02"),
    ]


@pytest.mark.parametrize(
    "loses_partition", [False, True], ids=["before the copy", "during the copy"]
)
def test_interrupted_compaction_can_be_retried(
    spark, table, monkeypatch, loses_partition
):
    def simulate_interruption(self, _journal):
        if loses_partition:
            with storage.work_in_progress(spark, self.path):
                shutil.rmtree(Path(self.path, "month=2024-01"))
                raise InterruptedError
        raise InterruptedError

    table.merge(make_dataframe(spark, SCHEMA, UPSERT_ROWS))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(KeyedTable, "_apply_journal", simulate_interruption)
        table.compact()
    assert storage.is_complete(spark, table.path) != loses_partition

    table.compact()
    assert (
        collect_sorted_rows(table.read()) == EXPECTED_MERGED_ROWS
        and collect_sorted_rows(spark.read.schema(SCHEMA).parquet(table.path))
        == EXPECTED_MERGED_ROWS
    )
    assert storage.is_complete(spark, table.path)


def test_append_new_skips_keys_present_in_any_partition(spark, table):
    new_row = ("e", None, "new", "2024-01")
    for _ in range(2):
        table.append_new(
            make_dataframe(
                spark,
                SCHEMA,
                [EXISTING_ROWS[0], ("c", None, "superseded", "2024-01"), new_row],
            )
        )
    assert collect_sorted_rows(table.read()) == [*EXISTING_ROWS, new_row]
