"""Incremental refresh rejoins only the changed orders and matches a full build regardless of prior state."""

import shutil
from datetime import datetime
from pathlib import Path

import pytest

from marketlake.plans import facts
from marketlake.plans.gold import build_gold, refresh_gold, get_required_silver_tables
from marketlake.plans.marts import MARTS
from marketlake.plans.orders import merge_updates
from marketlake.plans.silver import write_silver
from marketlake.silver.shop import Shop
from marketlake.silver.stored import get_orders_table
from marketlake.sources.catalog import SCHEMAS
from marketlake.sources.lake import Lake
from marketlake.sources.tables import load_exports
from tests.support import (
    assert_same_table,
    get_file_mtimes,
    make_dataframe,
    session_settings,
    collect_stage_metrics,
    tables,
)


def count_shuffled_rows(spark, action):
    return sum(stage.rows_shuffled for stage in collect_stage_metrics(spark, action))


def test_build_shares_line_joins_and_refresh_does_not_repeat_them(spark, lake):
    order_ids = [f"o{i}" for i in range(50)]
    orders = [
        {"order_id": order_id, "customer_id": "c", "order_status": "delivered"}
        for order_id in order_ids
    ]
    lines = [
        {"order_id": order_id, "product_id": "p", "seller_id": "s", "price": 1.0}
        for order_id in order_ids
    ] * 400
    cancellation = orders[0] | {
        "update_id": 1,
        "exported_at": datetime(2024, 7, 2),
        "order_status": "canceled",
    }
    updates_df = make_dataframe(spark, SCHEMAS["order_updates"], [cancellation])
    write_silver(
        tables(spark, shop_orders=orders, order_items=lines),
        lake,
        get_required_silver_tables(MARTS),
    )

    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        build_shuffled_rows = count_shuffled_rows(spark, lambda: build_gold(lake))
        refresh_shuffled_rows = count_shuffled_rows(
            spark, lambda: refresh_gold(updates_df, lake)
        )
    assert 0 < refresh_shuffled_rows < 0.2 * len(lines)
    # Lines are shuffled twice: once for the orders join and once for the products join.
    assert 2 * len(lines) <= build_shuffled_rows < 2.2 * len(lines)
    counts = [
        lake.gold("account").read(f"revenue_{segment}").count()
        for segment in ("delivered", "excluded")
    ]
    assert counts == [19_600, 400]


def test_refresh_scans_silver_once_for_both_fact_tables_without_shuffling_unchanged_orders(
    spark, lake
):
    orders = [
        {"order_id": f"o{i}", "customer_id": "c", "order_status": "delivered"}
        for i in range(5000)
    ]
    lines = [
        {
            "order_id": order["order_id"],
            "product_id": "p",
            "seller_id": "s",
            "price": 1.0,
        }
        for order in orders
    ]
    cancellation = orders[0] | {
        "update_id": 1,
        "exported_at": datetime(2024, 7, 2),
        "order_status": "canceled",
    }
    updates_df = make_dataframe(spark, SCHEMAS["order_updates"], [cancellation])
    write_silver(
        tables(spark, shop_orders=orders, order_items=lines),
        lake,
        get_required_silver_tables(MARTS),
    )
    build_gold(lake)

    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert count_shuffled_rows(
            spark, lambda: refresh_gold(updates_df, lake)
        ) < 0.1 * len(orders)
        stage_metrics = collect_stage_metrics(
            spark, lambda: facts.build_facts(lake, facts.FACT_TABLES, reuse=True)
        )
    # Each order and line is read twice: once from silver and once from its fact table.
    assert (
        2
        <= sum(stage.rows_read for stage in stage_metrics) / (len(orders) + len(lines))
        < 2.1
    )
    assert lake.gold("logistique").read("delivery_delays").count() == len(orders) - 1


@pytest.mark.parametrize("changed_ids", [[], [None], ["old", "old", "new", None]])
def test_reused_facts_handle_empty_null_key_and_duplicate_updates(
    spark, lake, changed_ids
):
    orders = [
        {"order_id": key, "customer_id": "c", "order_status": "shipped"}
        for key in ("old", "other", None)
    ]
    lines = [
        {"order_id": key, "product_id": "p"}
        for key in ("old", "other", "new", "orphan", None)
    ]
    write_silver(
        tables(spark, shop_orders=orders * 2, order_items=lines * 2),
        lake,
        get_required_silver_tables(MARTS),
    )
    facts.build_facts(lake, facts.FACT_TABLES)
    update = {
        "update_id": 1,
        "exported_at": datetime(2024, 7, 2),
        "customer_id": "d",
        "order_status": "delivered",
    }
    merge_updates(
        make_dataframe(
            spark,
            SCHEMAS["order_updates"],
            [update | {"order_id": key} for key in changed_ids],
        ),
        lake,
    )
    assert_reused_facts_are_current(lake)


@pytest.fixture(scope="module")
def merged_once(spark, awkward_folder, tmp_path_factory):
    lake = Lake(spark, str(tmp_path_factory.mktemp("merged")))
    exports = load_exports(spark, awkward_folder)
    write_silver(exports, lake, get_required_silver_tables(MARTS))
    facts.build_facts(lake, facts.FACT_TABLES)
    merge_updates(exports["order_updates"], lake)
    return lake


@pytest.fixture
def merged(merged_once, lake):
    """Return a lake whose orders were updated after its fact tables were written."""
    shutil.copytree(merged_once.root, lake.root)
    return lake


def assert_reused_facts_are_current(lake):
    for name, fact_df in facts.build_facts(lake, facts.FACT_TABLES, reuse=True).items():
        actual_and_expected = fact_df, facts.FACT_TABLES[name].derive(
            Shop.from_silver(lake)
        )
        if name == facts.ORDER_FACTS:
            explode_expr = "inline_outer(by_category) AS (category, category_lines, category_cents)"
            actual_and_expected = (
                df.selectExpr("*", explode_expr).drop("by_category")
                for df in actual_and_expected
            )
        assert_same_table(*actual_and_expected)


def test_order_updates_are_applied_without_rewriting_stored_facts(merged):
    mtimes_before = get_file_mtimes(merged.facts.folder)
    assert_reused_facts_are_current(merged)
    assert get_file_mtimes(merged.facts.folder) == mtimes_before


def test_facts_include_updates_after_change_log_compaction(merged):
    get_orders_table(merged).compact()
    assert_reused_facts_are_current(merged)
    mtimes_before = get_file_mtimes(merged.facts.folder)
    assert_reused_facts_are_current(merged)
    assert get_file_mtimes(merged.facts.folder) == mtimes_before


def test_facts_include_late_arriving_lines(merged):
    merged.silver.read("order_items").write.mode("append").parquet(
        merged.silver.path("order_items")
    )
    assert_reused_facts_are_current(merged)


def test_missing_or_incomplete_fact_tables_are_rebuilt(merged):
    shutil.rmtree(merged.facts.path(facts.ORDER_FACTS))
    next(Path(merged.facts.path(facts.LINE_FACTS)).glob("*.parquet")).unlink()
    assert_reused_facts_are_current(merged)


def test_line_facts_are_reused_when_order_facts_are_rebuilt(merged):
    shutil.rmtree(merged.facts.path(facts.ORDER_FACTS))
    mtimes_before = get_file_mtimes(merged.facts.path(facts.LINE_FACTS))
    assert_reused_facts_are_current(merged)
    assert get_file_mtimes(merged.facts.path(facts.LINE_FACTS)) == mtimes_before


def test_facts_are_rebuilt_when_changes_exceed_broadcast_limit(merged, monkeypatch):
    monkeypatch.setattr(facts, "MAX_BROADCAST_ORDERS", 1)
    mtimes_before = get_file_mtimes(merged.facts.folder)
    assert_reused_facts_are_current(merged)
    assert mtimes_before.keys().isdisjoint(get_file_mtimes(merged.facts.folder))
