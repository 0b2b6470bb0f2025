"""Streaming jobs match their batch equivalents regardless of micro-batch boundaries and restarts."""

import gzip
import random
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from marketlake.plans import orders as stored_orders
from marketlake.plans.bronze import load_bronze
from marketlake.silver.queries import silver_orders
from marketlake.silver.shop import Shop
from marketlake.silver.stored import PARTITION_COLUMN
from marketlake.sources import storage
from marketlake.sources.catalog import SOURCE_SCHEMAS
from marketlake.sources.delivery import open_csv_source
from marketlake.sources.lake import Lake
from marketlake.sources.tables import load_exports
from marketlake.streaming import bronze, orders, runner, silver
from marketlake.streaming.monthly import MONTHLY_REVENUE, MONTHLY_SATISFACTION
from tests.awkward_shop import generate_edge_case_tables
from tests.support import (
    append_part_file,
    assert_same_table,
    collect_sorted_rows,
    specified,
    write_csv_files,
    write_exports,
)

TABLES = generate_edge_case_tables(seed=5, orders=120)


@pytest.fixture(scope="module")
def exports(tmp_path_factory):
    return write_exports(tmp_path_factory.mktemp("exports"), TABLES)


def make_streaming_jobs(spark, exports):
    """Map each report name to a tuple of (source table, start function, result reader)."""

    def make_monthly_job(table, report):
        open_shop = partial(Shop.open, spark, exports)
        return (
            table,
            lambda stream_df, lake: report.start(stream_df, open_shop, lake),
            report.read,
        )

    def read_statuses(lake):
        return orders.get_status_table(lake).read().drop(PARTITION_COLUMN)

    return {
        "stream_bronze_load": (
            "csv_files",
            bronze.start_bronze_load,
            bronze.loaded_so_far,
        ),
        "stream_silver_orders": (
            "shop_orders",
            orders.start_silver_orders,
            lambda lake: Shop.from_silver(lake).orders,
        ),
        "stream_latest_order_status": (
            "order_updates",
            orders.start_order_status,
            read_statuses,
        ),
        "stream_monthly_revenue": make_monthly_job("order_items", MONTHLY_REVENUE),
        "stream_monthly_satisfaction": make_monthly_job(
            "order_reviews", MONTHLY_SATISFACTION
        ),
    }


def inject_failure_after_write(patch, stopping_batch):
    """Fail a micro-batch after its write but before its checkpoint commit, so that it is replayed on restart."""
    original_start = runner.start

    def start_with_failure(stream_df, apply_batch, state, interval):
        def apply_and_fail(batch_df, batch_id):
            apply_batch(batch_df, batch_id)
            if batch_id == stopping_batch:
                raise InterruptedError("stopped on purpose")

        return original_start(stream_df, apply_and_fail, state, interval)

    patch.setattr(runner, "start", start_with_failure)


@pytest.mark.parametrize("report", make_streaming_jobs(None, None))
def test_micro_batching_and_restarts_do_not_change_result(
    spark, exports, lake, tmp_path, monkeypatch, report
):
    table, start_job, read_result = make_streaming_jobs(spark, exports)[report]
    rows = random.Random(1).sample(TABLES[table], len(TABLES[table]))

    def process_available():
        start_job(
            runner.read_export_stream(spark, str(tmp_path), table, files_per_batch=1),
            lake,
        ).awaitTermination()

    append_part_file(tmp_path, table, rows[0::3])
    append_part_file(tmp_path, table, rows[1::3])
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped on purpose"
    ):
        inject_failure_after_write(patch, stopping_batch=1)
        process_available()

    append_part_file(tmp_path, table, [])
    append_part_file(tmp_path, table, rows[2::3])
    process_available()
    process_available()
    assert_same_table(read_result(lake), specified(report, exports))


def test_raw_csv_files_are_loaded_incrementally_exactly_once(
    spark, exports, lake, tmp_path
):
    for files in (TABLES["csv_files"][0::2], TABLES["csv_files"][1::2]):
        raw_dir = write_csv_files(tmp_path / "raw", files)
        bronze.start_bronze_load(
            bronze.read_raw_stream(spark, raw_dir), lake
        ).awaitTermination()
    assert_same_table(
        bronze.loaded_so_far(lake), specified("stream_bronze_load", exports)
    )


def test_stream_rejects_bronze_layer_written_by_batch_job(spark, exports, lake):
    storage.mark_complete(spark, lake.bronze.path("sellers"))
    with pytest.raises(FileExistsError, match="not written by this stream"):
        bronze.start_bronze_load(bronze.read_raw_stream(spark, exports), lake)


def test_late_arriving_order_does_not_overwrite_its_update(spark, exports, lake):
    stored_orders.merge_updates(load_exports(spark, exports)["order_updates"], lake)
    orders.start_silver_orders(
        runner.read_export_stream(spark, exports, "shop_orders"), lake
    ).awaitTermination()
    assert_same_table(
        stored_orders.read_current_orders(lake), specified("orders_upsert", exports)
    )


def test_stream_and_batch_load_same_files(spark, lake, tmp_path):
    expected_files = [
        "sellers/a.csv",
        "sellers/b.csv.gz",
        "sellers/2024/c",
        "sellers_2024.csv",
        "old_sellers.csv.gz",
    ]
    for name in (
        *expected_files,
        "sellers.txt",
        "notes/sellers.csv",
        "_sellers/d.csv",
        "sellers/.e.csv",
    ):
        path = tmp_path / "raw files" / name
        content = f"id,zip,city,state\n{name},,,".encode()
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(gzip.compress(content) if name.endswith(".gz") else content)
    raw_dir = str(tmp_path / "raw files")
    bronze.start_bronze_load(
        bronze.read_raw_stream(spark, raw_dir), lake
    ).awaitTermination()
    batch_tables = load_bronze(open_csv_source(spark, raw_dir), Lake.temporary(spark))
    for sellers_df in (lake.bronze.read("sellers"), batch_tables["sellers"]):
        assert collect_sorted_rows(
            sellers_df.select("seller_id")
        ) == collect_sorted_rows(zip(expected_files))


def test_bronze_to_silver_streaming_recovers_from_failures_in_both_jobs(
    spark, exports, lake, tmp_path, monkeypatch
):
    def run_bronze_load():
        bronze.start_bronze_load(
            runner.read_export_stream(spark, str(tmp_path), "csv_files"), lake
        ).awaitTermination()

    def run_silver_load():
        silver.start_silver_load(lake).awaitTermination()

    for batch_id in range(2):
        append_part_file(tmp_path, "csv_files", TABLES["csv_files"][batch_id::2])
        for job in (run_bronze_load, run_silver_load):
            with monkeypatch.context() as patch, pytest.raises(
                StreamingQueryException, match="stopped on purpose"
            ):
                inject_failure_after_write(patch, stopping_batch=batch_id)
                job()
    run_bronze_load()
    run_silver_load()

    batch_lake = Lake.temporary(spark)
    load_bronze(open_csv_source(spark, exports), batch_lake)
    bronze_tables = batch_lake.bronze.tables(SOURCE_SCHEMAS)
    streamed_shop = Shop.open(spark, lake.root)
    summary = {
        row.dataset: row[1:] for row in silver.summarize_silver_load(lake).collect()
    }
    for table in SOURCE_SCHEMAS:
        expected_df = Shop(bronze_tables).table(table)
        columns = (
            expected_df.columns[:1] if table == "geolocation" else expected_df.columns
        )
        assert_same_table(
            streamed_shop.table(table).select(columns), expected_df.select(columns)
        )
        control_column = silver.CONTROL_COLUMNS.get(table)
        control_total = control_column and pytest.approx(
            sum(row[control_column] or 0 for row in expected_df.collect())
        )
        assert summary[table] == (
            bronze_tables[table].count(),
            expected_df.count(),
            control_total,
        )


def test_report_requires_only_silver_tables_it_reads(spark, exports, lake):
    orders.start_silver_orders(
        runner.read_export_stream(spark, exports, "shop_orders"), lake
    ).awaitTermination()
    assert_same_table(
        silver_orders(spark, lake.root), specified("silver_orders", exports)
    )
