"""End-to-end CLI tests on a small data lake. All rows are synthetic."""

import re
from datetime import datetime
from pathlib import Path

import pytest

from marketlake.cli import main
from marketlake.models.evaluation import LATE_DELIVERY_QUALITY
from marketlake.reports import get_all_reports
from marketlake.sources.catalog import SOURCE_SCHEMAS
from marketlake.streaming.monthly import MONTHLY_REVENUE
from tests.support import append_part_file, collect_sorted_rows, write_csv_files

RECORDS = {
    "shop_orders": "o1,c1,shipped,2024-05-02 10:00:00,,,,2024-05-09 00:00:00",
    "customers": "c1,u1,01037,vila nova,SP",
    "order_items": "o1,1,p1,s1,,10.50,2.25",
    "products": "p1,redes,1,1,1,900,10,10,10",
    "sellers": "s1,20040,porto velho,RO",
}


def write_raw_records(folder, records):
    csv_by_dataset = {
        dataset: f"{','.join(SOURCE_SCHEMAS[dataset].names)}\n{text}"
        for dataset, text in records.items()
    }
    return write_csv_files(
        folder, [(1, dataset, text) for dataset, text in csv_by_dataset.items()]
    )


def test_build_check_update_and_stream_commands_end_to_end(
    spark, lake, tmp_path, capsys
):
    lake_args = ["--lake", lake.root]
    run_args = [
        "run",
        "--raw",
        write_raw_records(tmp_path / "raw", RECORDS),
        "--marts",
        "logistique",
        *lake_args,
    ]
    assert main(run_args) == 1
    assert "no file for order_payments" in capsys.readouterr().err
    assert main([*run_args, "--accept-incomplete"]) == 0
    assert "gold/logistique|freight_costs" in capsys.readouterr().out
    assert main(["check", *lake_args]) == 0
    assert main(["gate", *lake_args]) == 0
    assert main(["enrich", *lake_args]) == 0

    delivered_order = {
        "order_id": "o1",
        "customer_id": "c1",
        "order_status": "delivered",
    }
    timestamps = {
        "exported_at": datetime(2024, 5, 8),
        "order_purchase_timestamp": datetime(2024, 5, 2),
    }
    append_part_file(
        tmp_path, "order_updates", [{"update_id": 1} | delivered_order | timestamps]
    )
    append_part_file(
        tmp_path,
        "order_items",
        [{"order_id": "o1", "product_id": "p1", "price": 10.5, "freight_value": 2.25}],
    )
    assert main(["merge-orders", "--exports", str(tmp_path), *lake_args]) == 0
    assert (
        main(["stream", "monthly-revenue", "--source", str(tmp_path), *lake_args]) == 0
    )
    assert collect_sorted_rows(MONTHLY_REVENUE.read(lake)) == [
        ("2024-05", 1, 10.5, 2.25, 12.75)
    ]

    assert main(["compact", *lake_args]) == 0
    assert (
        main(
            ["refresh", "--exports", str(tmp_path), "--marts", "logistique", *lake_args]
        )
        == 0
    )
    assert collect_sorted_rows(lake.gold("logistique").read("delivery_delays")) == [
        ("o1", None)
    ]

    assert (
        main(
            [
                "report",
                "monthly_revenue",
                lake.root,
                "--output",
                str(tmp_path / "revenue"),
            ]
        )
        == 0
    )
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path / "revenue"))) == [
        ("2024-05", 10.5, 2.25, 12.75)
    ]
    assert main(["report", "audit_duplicate_rows", lake.root]) == 0
    assert re.search(r"sellers +\|1 +\|0", capsys.readouterr().out)
    assert main(["inspect", lake.root, "--tables", "sellers"]) == 0
    assert re.search(
        r"seller_city: string.*porto velho", capsys.readouterr().out, re.DOTALL
    )

    lake.bronze.write("sellers", lake.bronze.read("sellers").limit(0))
    assert main(["check", *lake_args]) == 1
    assert (
        "broken quality rules: integrity of order_items.sellers"
        in capsys.readouterr().err
    )


def test_batch_jobs_run_on_lake_built_by_streaming(spark, lake, tmp_path):
    lake_args = ["--lake", lake.root]
    assert main(["stream", "silver", *lake_args]) == 1
    assert (
        main(
            [
                "stream",
                "bronze",
                "--source",
                write_raw_records(tmp_path / "raw", RECORDS),
                *lake_args,
            ]
        )
        == 0
    )
    assert main(["stream", "silver", *lake_args]) == 0
    assert main(["run", "--start-at", "gold", "--marts", "logistique", *lake_args]) == 0
    assert collect_sorted_rows(lake.gold("logistique").read("freight_costs")) == [
        ("o1", 2.25, 1, 2.25)
    ]
    assert main(["evaluate", *lake_args]) == 0
    assert collect_sorted_rows(lake.reports.read(LATE_DELIVERY_QUALITY)) == [
        (0, None, None, None, None)
    ]


def test_missing_layer_is_reported_without_traceback(lake, capsys):
    assert main(["run", "--start-at", "gold", "--lake", lake.root]) == 1
    assert "the gold layer failed: missing or half-written" in capsys.readouterr().err


def test_full_run_requires_raw_folder(capsys):
    with pytest.raises(SystemExit):
        main(["run", "--lake", "anywhere"])
    assert "needs --raw" in capsys.readouterr().err


def test_list_command_shows_every_report_with_description(capsys):
    assert main(["list"]) == 0
    listed_reports = dict(
        line.split(maxsplit=1)
        for line in capsys.readouterr().out.splitlines()
        if line.startswith(" ")
    )
    assert listed_reports.keys() == get_all_reports().keys()


def test_documentation_lists_every_report():
    reports_doc = (Path(__file__).parents[1] / "docs" / "reports.md").read_text(
        encoding="utf-8"
    )
    assert re.findall(r"^\| `(\w+)` \|", reports_doc, re.MULTILINE) == list(
        get_all_reports()
    )
