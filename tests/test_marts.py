"""Tests that mart datasets share fact table scans and match the equivalent standalone reports."""

from datetime import datetime

import pytest

from marketlake.accounting import payments
from marketlake.logistics import delivery
from marketlake.marketing import customers, facts, sales
from marketlake.plans.gold import build_gold, get_required_silver_tables
from marketlake.plans.marts import (
    MARTS,
    PAYMENT_TOTALS,
    UNAFFECTED_BY_ORDERS,
    with_shared_totals,
)
from marketlake.plans.silver import write_silver
from marketlake.silver.shop import Shop
from marketlake.sources.tables import load_exports
from tests.support import assert_same_table, specified, collect_stage_metrics, tables


def test_datasets_share_scans_of_orders_items_and_payments(spark, lake):
    order = {
        "customer_id": "c",
        "order_status": "delivered",
        "order_purchase_timestamp": datetime(2024, 5, 1),
    }
    orders = [order | {"order_id": f"o{i}"} for i in range(2000)]
    order_items = [
        {
            "order_id": order["order_id"],
            "product_id": "p",
            "seller_id": "s",
            "price": 1.0,
        }
        for order in orders
    ] * 3
    for i in range(0, len(orders), 100):
        orders[i]["order_status"], orders[i + 1]["order_status"] = "shipped", "canceled"
    order_payments = [
        {"order_id": order["order_id"], "payment_type": "boleto", "payment_value": 1.5}
        for order in orders
    ] * 2
    source = tables(
        spark,
        shop_orders=orders,
        order_items=order_items,
        order_payments=order_payments,
        sellers=[{"seller_id": "s"}],
    )
    write_silver(source, lake, get_required_silver_tables(MARTS))

    rows_read = [
        stage.rows_read
        for stage in collect_stage_metrics(spark, lambda: build_gold(lake))
    ]
    # Orders: two scans in silver, plus fact scans for three summaries, baskets and delays.
    assert 2 < rows_read.count(len(orders)) <= 7
    # Payments: one scan to aggregate by order and one by payment type.
    assert rows_read.count(len(order_payments)) == 2
    # Order items: five scans in silver, plus fact scans for delivered items, other items, months and sellers.
    assert 5 < rows_read.count(len(order_items)) <= 9


def test_payment_totals_are_skipped_for_reused_datasets(spark):
    assert PAYMENT_TOTALS not in with_shared_totals(
        Shop(tables(spark)), {}, ["account"], UNAFFECTED_BY_ORDERS
    )


def test_marts_match_standalone_reports_with_null_keys_duplicates_and_unpaid_orders(
    spark, lake
):
    customer_values = [
        ("known", "p", "SP"),
        ("stateless", "p", None),
        ("nameless", None, "SP"),
        ("unpaid", "q", "RJ"),
    ]
    customer_rows = [
        dict(zip(("customer_id", "customer_unique_id", "customer_state"), values))
        for values in customer_values
    ]
    orders = [
        {
            "order_id": f"{customer_id}-{status}",
            "customer_id": customer_id,
            "order_status": status,
        }
        for customer_id in ("known", "stateless", "nameless", "unpaid", "unknown", None)
        for status in ("delivered", "canceled", None)
    ]
    orders[0]["order_purchase_timestamp"] = datetime(2024, 5, 1)
    order_ids = [
        None,
        "orphan",
        *(order["order_id"] for order in orders if order["customer_id"] != "unpaid"),
    ]
    order_items = [
        {"order_id": order_id, "product_id": "p", "price": 2.0}
        for order_id in order_ids[1:]
    ]
    voucher = {
        "payment_type": "voucher",
        "payment_value": 1.25,
        "payment_installments": 3,
    }
    order_payments = [{"order_id": order_id} for order_id in order_ids] + [
        voucher | {"order_id": order_id} for order_id in order_ids[::2]
    ]
    source = tables(
        spark,
        shop_orders=orders * 2,
        customers=customer_rows * 2,
        order_items=order_items * 2,
        order_payments=order_payments * 2,
    )
    write_silver(source, lake, get_required_silver_tables(MARTS))
    build_gold(lake)

    shop = Shop.from_silver(lake)
    order_facts = facts.build_shared_facts(shop).orders
    reports = {
        ("account", "payment_breakdown"): payments.by_type(shop),
        ("account", "installments_by_type"): payments.installments(shop),
        ("account", "payments_by_customer_state"): payments.by_customer_state(
            payments.customer_state_totals(shop)
        ),
        ("logistique", "performance_by_state"): delivery.by_customer_state(shop),
        ("marketing", "geo_clients"): sales.aggregate_by_state(order_facts),
        ("marketing", "fidelite_clients"): customers.compute_loyalty(order_facts),
        ("marketing", "acquisition_mensuelle"): customers.compute_monthly_acquisition(
            order_facts
        ),
    }
    for (mart, dataset), expected in reports.items():
        assert_same_table(lake.gold(mart).read(dataset), expected)
