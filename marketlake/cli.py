"""Take marketplace exports to accounting, logistics and marketing marts."""

from __future__ import annotations

import argparse
import logging
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from marketlake.models import evaluation
from marketlake.plans.batch import LAYERS, LayerFailedError, run_batch
from marketlake.plans.bronze import read_bronze_tables
from marketlake.plans.enrichment import build_enrichments
from marketlake.plans.gold import refresh_gold
from marketlake.plans.marts import MARTS
from marketlake.plans.orders import merge_updates
from marketlake.quality.audits import show_tables
from marketlake.quality.gate import apply_line_quality_gate
from marketlake.quality.reconciliation import reconcile_marts, require_reconciled
from marketlake.quality.scorecard import QualityError, require_quality, write_scorecard
from marketlake.reports import AREAS, get_all_reports, get_area_reports
from marketlake.session import build_session
from marketlake.silver.shop import Shop
from marketlake.silver.stored import ORDERS, get_orders_table
from marketlake.sources import storage
from marketlake.sources.catalog import SOURCE_TABLES
from marketlake.sources.lake import IncompleteLayerError, Lake
from marketlake.sources.tables import load_exports
from marketlake.streaming.bronze import read_raw_stream, start_bronze_load
from marketlake.streaming.monthly import (
    MONTHLY_REVENUE,
    MONTHLY_SATISFACTION,
    IncrementalReport,
)
from marketlake.streaming.orders import (
    start_order_status,
    start_silver_orders,
    get_status_table,
)
from marketlake.streaming.runner import read_export_stream
from marketlake.streaming.silver import start_silver_load

MAX_DISPLAY_ROWS = 1000

StartStream = Callable[[Lake, str, str | None], StreamingQuery]


def _make_monthly_stream_starter(report: IncrementalReport) -> StartStream:
    def start_stream(lake: Lake, source: str, interval: str | None) -> StreamingQuery:
        lake.silver.require([ORDERS])
        stream_df = read_export_stream(lake.spark, source, report.source)
        return report.start(stream_df, lambda: Shop.from_silver(lake), lake, interval)

    return start_stream


STREAMS: dict[str, StartStream] = {
    "bronze": lambda lake, source, interval: start_bronze_load(
        read_raw_stream(lake.spark, source), lake, interval
    ),
    "silver": lambda lake, _source, interval: start_silver_load(lake, interval),
    "silver-orders": lambda lake, source, interval: start_silver_orders(
        read_export_stream(lake.spark, source, ORDERS), lake, interval
    ),
    "order-status": lambda lake, source, interval: start_order_status(
        read_export_stream(lake.spark, source, "order_updates"), lake, interval
    ),
    "monthly-revenue": _make_monthly_stream_starter(MONTHLY_REVENUE),
    "monthly-satisfaction": _make_monthly_stream_starter(MONTHLY_SATISFACTION),
}


def _parse_conf_entry(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


def _create_session(args: argparse.Namespace) -> SparkSession:
    return build_session(settings=dict(args.conf))


def _open_lake(args: argparse.Namespace) -> Lake:
    return Lake(_create_session(args), args.lake)


def _cmd_run(args: argparse.Namespace) -> None:
    summary_df = run_batch(
        _create_session(args),
        args.raw,
        args.lake,
        args.start_at,
        args.marts,
        args.accept_incomplete,
    )
    summary_df.orderBy("layer", "dataset").show(MAX_DISPLAY_ROWS, truncate=False)


def _cmd_merge_orders(args: argparse.Namespace) -> None:
    lake = _open_lake(args)
    merge_updates(load_exports(lake.spark, args.exports)["order_updates"], lake)


def _cmd_refresh(args: argparse.Namespace) -> None:
    lake = _open_lake(args)
    totals_df = refresh_gold(
        load_exports(lake.spark, args.exports)["order_updates"], lake, args.marts
    )
    totals_df.orderBy("mart", "dataset").show(MAX_DISPLAY_ROWS, truncate=False)


def _cmd_compact(args: argparse.Namespace) -> None:
    lake = _open_lake(args)
    for table in (get_orders_table(lake), get_status_table(lake)):
        if storage.exists(lake.spark, table.path):
            table.compact()


def _cmd_enrich(args: argparse.Namespace) -> None:
    lake = _open_lake(args)
    build_enrichments(read_bronze_tables(lake), Shop.from_silver(lake), lake).show(
        MAX_DISPLAY_ROWS, truncate=False
    )


def _cmd_evaluate(args: argparse.Namespace) -> None:
    lake = _open_lake(args)
    shop = Shop.from_silver(lake)
    evaluation.evaluate_late_delivery(
        shop, read_bronze_tables(lake)["geolocation"], lake
    )
    evaluation.evaluate_bad_review(shop, lake)
    evaluation.evaluate_demand_forecast(shop, lake)


def _cmd_check(args: argparse.Namespace) -> None:
    lake = _open_lake(args)
    scorecard_df = write_scorecard(read_bronze_tables(lake), lake)
    scorecard_df.orderBy("dimension", "table_name", "rule_name").show(
        MAX_DISPLAY_ROWS, truncate=False
    )
    require_quality(scorecard_df)


def _cmd_reconcile(args: argparse.Namespace) -> None:
    reconciliation_df = reconcile_marts(_open_lake(args), args.marts)
    reconciliation_df.orderBy("mart", "dataset").show(MAX_DISPLAY_ROWS, truncate=False)
    require_reconciled(reconciliation_df)


def _cmd_gate(args: argparse.Namespace) -> None:
    lake = _open_lake(args)
    apply_line_quality_gate(read_bronze_tables(lake), lake).show(truncate=False)


def _cmd_stream(args: argparse.Namespace) -> None:
    STREAMS[args.job](_open_lake(args), args.source, args.interval).awaitTermination()


def _cmd_report(args: argparse.Namespace) -> None:
    report_df = get_all_reports()[args.name](_create_session(args), args.folder)
    if args.output:
        report_df.write.parquet(args.output)
    else:
        report_df.show(args.rows, truncate=False)


def _cmd_inspect(args: argparse.Namespace) -> None:
    show_tables(
        load_exports(_create_session(args), args.folder),
        args.tables,
        sys.stdout,
        args.rows,
    )


def _cmd_list(_args: argparse.Namespace) -> None:
    for area in AREAS:
        print(area)
        for name, report in get_area_reports(area).items():
            print(f"  {name:<32}{report.__doc__.splitlines()[0]}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="marketlake", description=__doc__)
    parser.add_argument(
        "--conf",
        type=_parse_conf_entry,
        action="append",
        default=[],
        help="a Spark setting as NAME=VALUE",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str,
        handler: Callable[[argparse.Namespace], None],
        summary: str,
        *,
        lake: bool = True,
    ):
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(action=handler)
        if lake:
            subparser.add_argument(
                "--lake", required=True, help="the output folder that holds the layers"
            )
        return subparser

    run = add_command(
        "run",
        _cmd_run,
        "build bronze, silver and the gold marts, replacing an earlier run",
    )
    run.add_argument("--raw", help="the folder of CSV files; needed only for bronze")
    run.add_argument(
        "--start-at",
        choices=LAYERS,
        default=LAYERS[0],
        help="keep the layers before this one",
    )
    run.add_argument(
        "--marts",
        choices=MARTS,
        nargs="+",
        default=list(MARTS),
        help="build only these marts",
    )
    run.add_argument(
        "--accept-incomplete",
        action="store_true",
        help="store a data set without files as empty",
    )

    refresh = add_command(
        "refresh",
        _cmd_refresh,
        "apply later order exports to silver and bring the marts up to date",
    )
    refresh.add_argument(
        "--exports", required=True, help="the folder that holds order_updates.parquet"
    )
    refresh.add_argument(
        "--marts",
        choices=MARTS,
        nargs="+",
        default=list(MARTS),
        help="refresh only these marts",
    )

    merge = add_command(
        "merge-orders",
        _cmd_merge_orders,
        "apply later order exports to the silver orders",
    )
    merge.add_argument(
        "--exports", required=True, help="the folder that holds order_updates.parquet"
    )

    add_command(
        "compact",
        _cmd_compact,
        "fold merged order updates into the partitions of their tables",
    )
    add_command(
        "enrich",
        _cmd_enrich,
        "store orders, lines, products and addresses with their flags, totals and coordinates",
    )
    add_command(
        "evaluate",
        _cmd_evaluate,
        "test the models on held-out orders, and store how well they do",
    )
    add_command(
        "check",
        _cmd_check,
        "judge the bronze tables by all quality rules, and fail if any is broken",
    )
    add_command(
        "gate",
        _cmd_gate,
        "split the bronze order lines into accepted and quarantined ones",
    )

    reconcile = add_command(
        "reconcile",
        _cmd_reconcile,
        "compare the marts' totals with silver, and fail if any differs",
    )
    reconcile.add_argument(
        "--marts",
        choices=MARTS,
        nargs="+",
        default=list(MARTS),
        help="compare only these marts",
    )

    stream = add_command("stream", _cmd_stream, "start or resume a streaming job")
    stream.add_argument("job", choices=STREAMS)
    stream.add_argument(
        "--source",
        help="the folder in which files arrive; the silver job follows bronze instead",
    )
    stream.add_argument(
        "--interval", help="keep running and look this often, e.g. '5 minutes'"
    )

    report = add_command("report", _cmd_report, "compute one report", lake=False)
    report.add_argument(
        "name", choices=get_all_reports(), metavar="name", help="see the list command"
    )
    report.add_argument("folder", help="a lake, or a folder of Parquet exports")
    report.add_argument("--rows", type=int, default=50, help="how many rows to print")
    report.add_argument(
        "--output", help="write all rows as Parquet to this new folder instead"
    )

    inspect = add_command(
        "inspect",
        _cmd_inspect,
        "print the schemas and first rows of the uncleaned tables",
        lake=False,
    )
    inspect.add_argument("folder", help="a lake, or a folder of Parquet exports")
    inspect.add_argument(
        "--tables", choices=SOURCE_TABLES, nargs="+", default=SOURCE_TABLES
    )
    inspect.add_argument(
        "--rows", type=int, default=5, help="how many rows of each to print"
    )

    add_command("list", _cmd_list, "list the reports and what they are for", lake=False)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit status."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.action is _cmd_run and args.start_at == LAYERS[0] and args.raw is None:
        parser.error("run needs --raw unless it starts at a later layer")
    if args.action is _cmd_stream and args.job != "silver" and args.source is None:
        parser.error(f"the {args.job} stream needs --source")
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("marketlake").setLevel(logging.INFO)
    try:
        args.action(args)
    except (
        LayerFailedError,
        IncompleteLayerError,
        QualityError,
        FileExistsError,
        FileNotFoundError,
    ) as error:
        print(f"marketlake: {error}", file=sys.stderr)
        return 1
    return 0
