"""End-to-end tests of the batch pipeline from CSV files to marts, including reruns, failures and missing input."""

import csv
import io
import re
import shutil
from datetime import datetime
from pathlib import Path

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from marketlake.plans import batch
from marketlake.plans.batch import LayerFailedError, run_batch
from marketlake.plans.bronze import (
    MALFORMED_RECORDS,
    ORPHAN_LINES,
    load_bronze,
    load_delivery_if_complete,
    read_bronze_tables,
)
from marketlake.plans.enrichment import build_enrichments
from marketlake.plans.gold import refresh_gold
from marketlake.plans.marts import MARTS
from marketlake.plans.orders import merge_updates
from marketlake.plans.queries import raw_to_gold_run
from marketlake.plans.silver import (
    INCOHERENT_VALUES,
    CLEANING_AUDIT,
    NULL_AUDIT,
    DUPLICATE_AUDIT,
)
from marketlake.quality.gate import (
    ACCEPTED_LINES,
    REJECTED_LINES,
    apply_line_quality_gate,
)
from marketlake.quality.reconciliation import (
    RECONCILIATION_RULES,
    reconcile_marts,
    require_reconciled,
)
from marketlake.quality.scorecard import QualityError
from marketlake.silver.shop import Shop
from marketlake.sources.catalog import SCHEMAS, SOURCE_SCHEMAS
from marketlake.sources.delivery import open_csv_source
from marketlake.sources.lake import IncompleteLayerError, Lake, Layer
from tests.awkward_shop import generate_edge_case_tables
from tests.support import (
    assert_same_table,
    get_file_mtimes,
    make_dataframe,
    collect_sorted_rows,
    specified,
    write_csv_files,
    write_exports,
)

FILES = [
    file
    for file in generate_edge_case_tables(seed=3)["csv_files"]
    if file[1] in SOURCE_SCHEMAS
]

# Maps each marketing dataset to its report. In the other marts, dataset names match the report names.
MARKETING_REPORTS = {
    "satisfaction_globale": "satisfaction_overall",
    "retard_satisfaction": "lateness_vs_satisfaction",
    "geo_clients": "customer_geography",
    "evolution_mensuelle": "monthly_evolution",
    "fidelite_clients": "loyalty_by_person",
    "acquisition_mensuelle": "monthly_acquisition",
    "nps_par_categorie": "nps_by_category",
    "saisonnalite_categories": "category_seasonality",
    "penetration_geo_categorie": "geo_category_penetration",
    "affinite_produit": "category_affinity",
}


def parse_value(text, type_name):
    if type_name == "int":
        return (
            int(text)
            if re.fullmatch(r"[+-]?[0-9]+", text) and -(2**31) <= int(text) < 2**31
            else None
        )
    if type_name == "double":
        return (
            float(text)
            if re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)", text)
            else None
        )
    if type_name == "timestamp_ntz":
        try:
            return datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
        except ValueError:
            return None
    return text or None


@pytest.fixture(scope="module")
def exports(tmp_path_factory):
    """Export reference tables parsed with Python's CSV reader, along with the packed CSV files."""
    rows = {dataset: [] for dataset in SOURCE_SCHEMAS}
    for _, dataset, text in FILES:
        for fields in filter(None, list(csv.reader(io.StringIO(text, newline="")))[1:]):
            column_values = zip(SOURCE_SCHEMAS[dataset], fields, strict=False)
            rows[dataset].append(
                {
                    column.name: parse_value(value, column.dataType.simpleString())
                    for column, value in column_values
                }
            )
    return write_exports(
        tmp_path_factory.mktemp("exports"), rows | {"csv_files": FILES}
    )


@pytest.fixture(scope="module")
def finished_run(spark, tmp_path_factory):
    lake = Lake(spark, str(tmp_path_factory.mktemp("finished")))
    return lake, collect_sorted_rows(
        run_batch(
            spark, write_csv_files(tmp_path_factory.mktemp("raw"), FILES), lake.root
        )
    )


@pytest.fixture
def built(finished_run, lake):
    """Return a copy of the fully built lake that a test can safely modify."""
    shutil.copytree(finished_run[0].root, lake.root)
    return lake


def assert_gold_matches_specifications(lake, exports):
    dataset_paths = [path for path in Path(lake.root).glob("gold/*/*") if path.is_dir()]
    assert len(dataset_paths) == 26
    for path in dataset_paths:
        if segment_match := re.fullmatch(
            "revenue_(delivered|in_transit|excluded)", path.name
        ):
            revenue_lines = specified("revenue_lines_by_segment", exports)
            expected = revenue_lines.filter(
                pc.field("segment") == segment_match[1]
            ).drop_columns("segment")
        else:
            expected = specified(MARKETING_REPORTS.get(path.name, path.name), exports)
        assert_same_table(lake.gold(path.parent.name).read(path.name), expected)


def test_bronze_preserves_source_values(built, exports):
    for name, df in read_bronze_tables(built).items():
        assert_same_table(df, built.spark.read.parquet(f"{exports}/{name}.parquet"))


def test_malformed_records_are_quarantined_with_source_file_and_raw_text(
    built, exports
):
    quarantined_df = built.quarantine.read(MALFORMED_RECORDS)
    expected = specified("csv_malformed_records", exports).drop_columns("file_id")
    assert_same_table(quarantined_df.drop("file_id", "raw_record"), expected)
    text_by_file_id = {file_id: text for file_id, _, text in FILES}
    for row in quarantined_df.collect():
        assert (
            row.raw_record
            in text_by_file_id[
                int(re.search(r"(?: |%20)([0-9]+)\.csv", row.file_id)[1])
            ]
        )


def test_silver_tables_and_audit_reports_match_specifications(built, exports):
    silver = Shop.from_silver(built)
    actual_by_report = {
        "silver_orders": silver.orders,
        "silver_order_items": silver.lines,
        "silver_reviews": silver.reviews,
        "silver_build": built.reports.read(CLEANING_AUDIT),
        "audit_nulls": built.reports.read(NULL_AUDIT),
        "audit_duplicate_rows": built.reports.read(DUPLICATE_AUDIT),
        "audit_incoherent_values": built.reports.read(INCOHERENT_VALUES),
    }
    for report, df in actual_by_report.items():
        assert_same_table(df, specified(report, exports))
    expected_orphans = specified("quality_referential_integrity", exports).filter(
        pc.field("child_table") == "order_items"
    )
    assert_same_table(built.reports.read(ORPHAN_LINES), expected_orphans)


def test_packed_and_raw_csv_files_produce_same_row_counts(spark, finished_run, exports):
    lake, row_counts = finished_run
    assert len(row_counts) == 44
    assert all(
        spark.read.parquet(f"{lake.root}/{layer}/{name}").count() == count
        for layer, name, count in row_counts
    )
    assert collect_sorted_rows(raw_to_gold_run(spark, exports)) == row_counts


def test_marts_reconcile_with_silver_until_updates_are_merged(spark, built):
    assert [row.status for row in reconcile_marts(built, list(MARTS)).collect()] == [
        "ok"
    ] * len(RECONCILIATION_RULES)

    delivered_orders = (
        Shop.from_silver(built)
        .delivered_orders.select(SOURCE_SCHEMAS["shop_orders"].names)
        .collect()
    )
    cancellation = {
        "update_id": 1,
        "exported_at": datetime(2024, 7, 2),
        "order_status": "canceled",
    }
    merge_updates(
        make_dataframe(
            spark,
            SCHEMAS["order_updates"],
            [row.asDict() | cancellation for row in delivered_orders],
        ),
        built,
    )
    reconciliation_df = reconcile_marts(built, ["account", "logistique"])
    failed_datasets = {
        row.dataset for row in reconciliation_df.collect() if row.status == "failed"
    }
    assert failed_datasets == {
        "revenue_delivered",
        "monthly_revenue",
        "delivery_delays",
    }
    with pytest.raises(QualityError, match="silver: account, logistique"):
        require_reconciled(reconciliation_df)


def test_refresh_can_be_retried_after_post_merge_failure(spark, built, monkeypatch):
    def fail_write(*_args):
        raise OSError("disk full")

    updates_df = make_dataframe(
        spark,
        SCHEMAS["order_updates"],
        generate_edge_case_tables(seed=3)["order_updates"],
    )
    with monkeypatch.context() as patch, pytest.raises(OSError, match="disk full"):
        patch.setattr(Layer, "write", fail_write)
        refresh_gold(updates_df, built, ["logistique"])
    with pytest.raises(IncompleteLayerError, match="did not finish"):
        built.gold("logistique").require([])
    refresh_gold(updates_df, built, ["logistique"])
    require_reconciled(reconcile_marts(built, ["logistique"]))


def test_enrichment_writes_reports_without_modifying_other_layers(built, exports):
    mtimes_before = get_file_mtimes(built.root)
    for _ in range(2):
        totals_df = build_enrichments(
            read_bronze_tables(built), Shop.from_silver(built), built
        )
    assert_same_table(totals_df, specified("silver_enrichment_build", exports))
    for dataset in ("orders_enriched", "products_enriched"):
        assert_same_table(built.enriched.read(dataset), specified(dataset, exports))
    assert mtimes_before.items() <= get_file_mtimes(built.root).items()


def test_incomplete_delivery_is_rejected_without_modifying_lake(spark, built, tmp_path):
    raw_folder = write_csv_files(
        tmp_path / "raw",
        [file for file in FILES if file[1] not in ("order_payments", "sellers")],
    )
    Path(raw_folder, "sellers").mkdir()
    mtimes_before = get_file_mtimes(built.root)
    with pytest.raises(LayerFailedError, match="no file for order_payments, sellers"):
        run_batch(spark, raw_folder, built.root)
    report = {
        row.dataset: row[1:]
        for row in load_delivery_if_complete(
            open_csv_source(spark, raw_folder), built
        ).collect()
    }
    assert (
        report["sellers"] == (0, False, built.bronze.read("sellers").count())
        and report["products"][0] == 3
    )
    assert get_file_mtimes(built.root) == mtimes_before


def test_missing_silver_table_blocks_only_dependent_marts(spark, built):
    shutil.rmtree(built.silver.path("order_payments"))
    gold_mtimes_before = get_file_mtimes(f"{built.root}/gold")
    with pytest.raises(
        LayerFailedError, match=r"the gold layer failed: missing .* order_payments"
    ):
        run_batch(spark, None, built.root, start_at="gold")
    assert get_file_mtimes(f"{built.root}/gold") == gold_mtimes_before
    assert (
        run_batch(
            spark, None, built.root, start_at="gold", marts=["logistique"]
        ).count()
        == 4
    )


def test_failed_layer_aborts_run_and_blocks_downstream_layers(
    spark, built, monkeypatch
):
    def fail_during_rebuild(_bronze, lake):
        with lake.silver.rebuilding():
            raise OSError("disk full")

    monkeypatch.setattr(batch, "build_silver", fail_during_rebuild)
    gold_mtimes_before = get_file_mtimes(f"{built.root}/gold")
    with pytest.raises(LayerFailedError, match="the silver layer failed: disk full"):
        run_batch(spark, None, built.root, start_at="silver")
    with pytest.raises(LayerFailedError, match="did not finish"):
        run_batch(spark, None, built.root, start_at="gold")
    assert get_file_mtimes(f"{built.root}/gold") == gold_mtimes_before


def test_bronze_load_overwrites_previous_delivery(spark, built, tmp_path):
    raw_folder = write_csv_files(
        tmp_path / "raw",
        [(1, "category_translation", "name,english\nredes,hammocks\n")],
    )
    load_bronze(open_csv_source(spark, raw_folder), built)
    row_counts = {name: df.count() for name, df in read_bronze_tables(built).items()}
    assert row_counts == dict.fromkeys(SOURCE_SCHEMAS, 0) | {"category_translation": 1}
    assert built.quarantine.read(MALFORMED_RECORDS).isEmpty()


def test_quality_gate_rerun_does_not_drop_or_duplicate_lines(built):
    bronze_tables = read_bronze_tables(built)
    for _ in range(2):
        apply_line_quality_gate(bronze_tables, built)
    accepted_df = built.silver.read(ACCEPTED_LINES)
    rejected_df = built.quarantine.read(REJECTED_LINES)
    assert_same_table(
        accepted_df.unionByName(rejected_df.drop("verdict")),
        bronze_tables["order_items"],
    )
    assert_same_table(accepted_df.distinct(), accepted_df)


@pytest.mark.parametrize(
    ("options", "complaint"),
    [
        ({}, "needs a raw folder"),
        ({"start_at": "tin"}, "start_at"),
        ({"start_at": "gold", "marts": ["hr"]}, "marts"),
    ],
)
def test_rejects_invalid_run_options(spark, lake, options, complaint):
    with pytest.raises(ValueError, match=complaint):
        run_batch(spark, None, lake.root, **options)
