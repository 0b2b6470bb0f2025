"""Test reports on small synthetic datasets against hand-calculated results."""

from datetime import date, datetime

import pytest

from marketlake.reports import get_all_reports
from tests.support import collect_sorted_rows, write_exports


def day(text):
    return text and datetime.fromisoformat(text)


def order(
    name,
    purchased,
    status="delivered",
    customer="c",
    approved=None,
    sent=None,
    arrived=None,
    promised=None,
):
    return (
        name,
        customer,
        status,
        day(purchased),
        day(approved),
        day(sent),
        day(arrived),
        day(promised),
    )


def line(name, price=None, product="p"):
    return {"order_id": name, "product_id": product, "seller_id": "s", "price": price}


def persons(*customer_ids):
    return [
        {"customer_id": customer_id, "customer_unique_id": customer_id}
        for customer_id in customer_ids
    ]


def make_customers(*states):
    return [{"customer_id": state, "customer_state": state} for state in states]


def reviews(name, scores):
    return [{"order_id": name, "review_score": score} for score in scores]


def make_product_tables(*names):
    products = [{"product_id": name, "product_category_name": name} for name in names]
    return {
        "products": products,
        "category_translation": [(name, name) for name in names],
    }


@pytest.fixture
def report(spark, tmp_path):
    return lambda name, **tables: collect_sorted_rows(
        get_all_reports()[name](spark, write_exports(tmp_path, tables))
    )


def test_36_installments_are_scheduled_over_36_months(report):
    payment = {"order_id": "o", "payment_installments": 36, "payment_value": 3600.05}
    schedule = report(
        "installment_cash_schedule",
        shop_orders=[order("o", "2023-01-31")],
        order_payments=[payment],
    )
    assert len(schedule) == 36
    assert schedule[:2] == [
        ("2023-01", 3600.05, 100.05, 3500.0),
        ("2023-02", 0.0, 100.0, 3400.0),
    ]
    assert schedule[-1] == ("2025-12", 0.0, 100.0, 0.0)


def test_products_without_positive_revenue_are_class_c(report):
    lines = [
        line("o", 85.0, "star"),
        line("o", 11.0, "fair"),
        line("o", 4.0, "unlisted"),
        line("o", -3.0, "refund"),
    ]
    tables = make_product_tables("star", "fair", "refund", "unsold") | {
        "shop_orders": [order("o", None)],
        "order_items": lines,
    }
    assert report("product_abc_classes", **tables) == [
        ("fair", 2, 11.0, 96.0, "B"),
        ("refund", 5, -3.0, 100.0, "C"),
        ("star", 1, 85.0, 85.0, "A"),
        ("unlisted", 3, 4.0, 100.0, "C"),
        ("unsold", 4, 0.0, 100.0, "C"),
    ]


def test_backlog_includes_every_day_and_order(report):
    orders = [
        order("whole", "2024-03-01", sent="2024-03-03", arrived="2024-03-05"),
        order("waiting", "2024-03-01", "approved"),
        order("disordered", "2024-03-03", sent="2024-03-02", arrived="2024-03-09"),
        order("lost", "2024-03-03", "canceled"),
        order("undated", None),
    ]
    assert report("daily_order_backlog", shop_orders=orders) == [
        (date(2024, 3, 1), 2, 0, 0, 0, 2, 0),
        (date(2024, 3, 2), 0, 0, 0, 0, 2, 0),
        (date(2024, 3, 3), 2, 2, 1, 0, 1, 1),
        (date(2024, 3, 4), 0, 0, 0, 0, 1, 1),
        (date(2024, 3, 5), 0, 0, 0, 1, 1, 0),
        (None, 1, 1, 0, 0, 0, 0),
    ]


def test_cohort_activity_fills_inactive_months_with_zero(report):
    purchases = [
        ("ana", "2024-01-05"),
        ("bia", "2024-01-31"),
        ("ana", "2024-03-01"),
        ("caio", "2024-02-10"),
    ]
    orders = [
        order(str(i), timestamp, customer=customer)
        for i, (customer, timestamp) in enumerate(purchases)
    ]
    assert report(
        "cohort_monthly_activity",
        shop_orders=orders,
        customers=persons("ana", "bia", "caio"),
    ) == [
        ("2024-01", 0, 2, 100.0),
        ("2024-01", 1, 0, 0.0),
        ("2024-01", 2, 1, 50.0),
        ("2024-02", 0, 1, 100.0),
        ("2024-02", 1, 0, 0.0),
    ]


def test_reactivation_excludes_customers_with_recent_order_or_no_order_date(report):
    orders = [
        order("1", "2024-01-01", customer="back"),
        order("2", "2024-03-31", "shipped", customer="back"),
        order("3", "2024-03-01", customer="idle"),
        order("4", "2024-03-30", "canceled", customer="idle"),
        order("5", "2024-03-02", "approved", customer="new"),
        order("6", None, customer="unknown"),
    ]
    assert report(
        "campaign_audiences",
        shop_orders=orders,
        customers=persons("back", "idle", "new", "unknown"),
    ) == [
        ("back", 2, 0.0, 0, "loyalty_offer"),
        ("idle", 1, 0.0, 30, "reactivation"),
        ("new", 1, 0.0, 29, "newcomer"),
        ("unknown", 1, 0.0, None, "undated"),
    ]


def test_vat_uses_corrected_rate_effective_on_purchase_date(report):
    timestamps = ["2024-01-09 23:59:59", "2024-01-10", "2024-01-20"]
    rate_history = [
        (1, timestamps[1], 1800),
        (2, timestamps[2], 2000),
        (3, timestamps[1], 1700),
    ]
    rows = report(
        "vat_by_rates_in_force",
        shop_orders=[order(timestamp, timestamp) for timestamp in timestamps],
        order_items=[line(timestamp, 100.0) for timestamp in timestamps],
        customers=[{"customer_id": "c", "customer_state": "BA"}],
        sellers=[{"seller_id": "s", "seller_state": "sp"}],
        tax_rates=[
            (rate_id, "SP", "BA", day(valid_from), rate, 700)
            for rate_id, valid_from, rate in rate_history
        ],
    )
    assert [row[5:] for row in rows] == [
        (100.0, 17.0, 17.0, 7.0, 10.0, 83.0, 3),
        (100.0, 20.0, 20.0, 7.0, 13.0, 80.0, 2),
        (100.0, *[None] * 6),
    ]


def test_abandoned_orders_are_counted_at_last_stage_reached(report):
    timestamp = "2024-01-01"
    orders = [
        order("kept", timestamp),
        order("early", timestamp, "unavailable"),
        *[order("paid", timestamp, "canceled", approved=timestamp)] * 2,
        order("sent", timestamp, "canceled", arrived=timestamp),
    ]
    payments = [
        {"order_id": order_id, "payment_value": 10.1}
        for order_id in ("kept", "paid", "paid")
    ]
    rows = report("order_abandonment", shop_orders=orders, order_payments=payments)
    assert rows == [("2024-01", 4, 3, 75.0, 1, 1, 1, 20.2)]


def test_repeat_revenue_is_attributed_to_acquisition_month_and_channel(report):
    purchases = [
        ("ana", "2024-01-05"),
        ("ana", "2024-02-05"),
        ("bia", "2024-01-06"),
        ("caio", None),
    ]
    assert report(
        "channel_acquisition_value",
        shop_orders=[
            order(str(i), timestamp, customer=customer)
            for i, (customer, timestamp) in enumerate(purchases)
        ],
        order_items=[line(str(i), 10.0) for i in range(4)],
        customers=persons("ana", "bia", "caio"),
        customer_channels=[("ana", "ads"), ("ana", "ads"), ("bia", "ads")],
        marketing_spend=[
            *[(1, day("2024-01-31"), "ads", 7.01)] * 2,
            (2, day("2024-02-01"), "ads", -1.0),
        ],
    ) == [
        ("2024-01", "ads", 2, 7.01, 30.0, 3.51, 15.0, 4.28),
        ("2024-02", "ads", 0, -1.0, 0.0, None, None, None),
        (None, None, 1, 0.0, 10.0, 0.0, 10.0, None),
    ]


def test_score_drop_is_classified_by_volume_change(report):
    scores = {"01": "5", "02": "44", "04": "2", "05": "1", "06": "33", "07": "3"}
    reviewed_orders = [
        (f"{month}-{i}", month, score)
        for month in scores
        for i, score in enumerate(scores[month])
    ]
    rows = report(
        "satisfaction_diagnosis",
        shop_orders=[
            order(order_id, f"2024-{month}-01")
            for order_id, month, _ in reviewed_orders
        ],
        order_reviews=[
            {"order_id": order_id, "review_score": score}
            for order_id, _, score in reviewed_orders
        ],
    )
    expected_diagnoses = [
        None,
        "growth_strain",
        "product_or_service_problem",
        "flat",
        "growth",
        "decline",
    ]
    assert [row[-1] for row in rows[:-1]] == expected_diagnoses
    assert rows[-1] == ("state", None, None, 8, 3.13, "Moyen", None)


def test_complaint_words_are_counted_once_per_review_and_category(report):
    comments = [
        ("1", "Veio QUEBRADO, quebrado!"),
        ("5", "veio bem"),
        ("4", "ótimo"),
        ("1", "123 !"),
        ("9", "quebrado"),
    ]
    review_rows = [
        {"order_id": "o", "review_score": score, "review_comment_message": text}
        for score, text in comments
    ]
    rows = report(
        "review_complaint_words",
        order_reviews=review_rows,
        order_items=[line("o")] * 2,
        **make_product_tables("p"),
    )
    assert rows == [
        ("p", "quebrado", 1, 1, 3.0, False),
        ("p", "veio", 2, 1, 1.5, False),
    ]


def test_stage_times_exclude_orders_with_out_of_sequence_timestamps(report):
    stages = {
        "approved": "2024-01-01 12:00",
        "sent": "2024-01-03",
        "arrived": "2024-01-07",
        "promised": "2024-01-06",
    }
    orders = [
        order("late", "2024-01-01", **stages),
        order("disordered", "2024-01-02", **stages),
    ]
    assert report("delivery_stage_times", shop_orders=orders) == [
        ("2024-01", 1, 1, 0.5, 1.5, 4.0)
    ]


def test_dispatch_compliance_uses_latest_shipping_deadline(report):
    deadlines = [
        ("kept", "2024-01-02"),
        ("kept", "2024-01-04"),
        ("missed", "2024-01-02"),
    ]
    timestamps = {
        "sent": "2024-01-03",
        "arrived": "2024-01-09",
        "promised": "2024-01-08",
    }
    assert report(
        "seller_dispatch_compliance",
        shop_orders=[
            order(order_id, None, **timestamps) for order_id in ("kept", "missed")
        ],
        order_items=[
            line(order_id) | {"shipping_limit_date": day(deadline)}
            for order_id, deadline in deadlines
        ],
    ) == [("s", 2, 1, 50.0, 2, 1)]


def test_calibrated_promise_is_95th_percentile_of_delivery_time(report):
    orders = [
        order(
            str(days),
            "2024-01-01",
            customer="BA",
            arrived=f"2024-01-{1 + days:02}",
            promised="2024-01-11",
        )
        for days in range(1, 21)
    ]
    rows = report(
        "delivery_promise_calibration",
        shop_orders=orders,
        customers=make_customers("BA"),
    )
    assert rows == [("BA", 20, 10.0, 10.5, 50.0, 19)]


def test_order_update_moves_revenue_between_segments(report):
    assert report(
        "revenue_update_bridge",
        shop_orders=[
            order("stays", "2024-01-01"),
            order("arrives", "2024-01-02", "shipped"),
        ],
        order_items=[line("stays", 10.0), line("arrives", 5.0)],
        order_updates=[(1, day("2024-02-01"), *order("arrives", "2024-01-02"))],
    ) == [
        ("2024-01", "delivered", 10.0, 5.0, 0.0, 15.0),
        ("2024-01", "in_transit", 5.0, 0.0, 5.0, 0.0),
    ]


def test_score_drop_over_three_standard_errors_triggers_alert(report):
    orders = [
        order("good", "2024-01-01"),
        order("bad", "2024-02-01"),
        order("silent", "2024-02-01"),
    ]
    review_rows = reviews("good", "345") + reviews("bad", "111")
    rows = report("satisfaction_alerts", shop_orders=orders, order_reviews=review_rows)
    z_score = pytest.approx(-3 / (2 / 3) ** 0.5)
    assert rows == [
        ("2024-01", 1, 100.0, 4.0, None, None, False),
        ("2024-02", 2, 50.0, 1.0, 4.0, z_score, True),
    ]


def test_states_are_classified_by_volume_and_rating(report):
    state_scores = list(
        enumerate(
            [
                ("SP", "5"),
                ("SP", "4"),
                ("RJ", "1"),
                ("RJ", "2"),
                ("BA", "5"),
                ("AM", "1"),
            ]
        )
    )
    rows = report(
        "state_market_positions",
        shop_orders=[
            order(str(i), None, customer=state) for i, (state, _) in state_scores
        ],
        order_reviews=[
            {"order_id": str(i), "review_score": score}
            for i, (_, score) in state_scores
        ],
        customers=make_customers("SP", "RJ", "BA", "AM"),
    )
    assert [row[-1] for row in rows] == [
        "marginal",
        "underserved",
        "at_risk",
        "high_potential",
    ]


def test_rating_gap_from_late_delivery_is_not_attributed_to_products(report):
    rows = report(
        "category_score_drivers",
        shop_orders=[
            order("fast", None),
            order("slow", None, arrived="2024-01-09", promised="2024-01-01"),
        ],
        order_items=[line(name, product=name) for name in ("fast", "slow")],
        order_reviews=reviews("fast", "5") + reviews("slow", "1"),
        **make_product_tables("fast", "slow"),
    )
    assert rows == [
        ("fast", 1, 5.0, 0.0, 2.0, 2.0, 0.0),
        ("slow", 1, 1.0, 100.0, -2.0, -2.0, 0.0),
    ]


def test_state_without_orders_in_common_category_is_underserved(report):
    sales = list(enumerate([("SP", "teas")] * 20 + [("BA", "pots")] * 20))
    rows = report(
        "regional_category_gaps",
        shop_orders=[order(str(i), None, customer=state) for i, (state, _) in sales],
        order_items=[line(str(i), product=product) for i, (_, product) in sales],
        customers=make_customers("SP", "BA"),
        **make_product_tables("teas"),
    )
    assert rows == [
        ("BA", "teas", 0, 10.0, 0.0, True),
        ("SP", "teas", 20, 10.0, 2.0, False),
    ]


def test_data_quality_reports_on_sample_sellers(report):
    sellers = [
        ("a", "01037", " vila", "SP"),
        ("b", None, "", None),
        ("b", None, "", None),
        ("c", "1", None, "SP"),
    ]
    assert report("audit_null_patterns", sellers=sellers) == [
        ("sellers", "seller_city", 1, 25.0),
        ("sellers", "seller_zip_code_prefix,seller_state", 2, 50.0),
    ]
    expected_city_profile = (
        "sellers",
        "seller_city",
        "string",
        3,
        "",
        " vila",
        2,
        1,
        5,
    )
    assert expected_city_profile in report("profile_text_columns", sellers=sellers)
    assert [
        row
        for row in report("quality_scorecard", sellers=sellers)
        if row[5] == "failed"
    ] == [
        ("uniqueness", "sellers", "seller_id", 4, 1, "failed", 75.0),
        ("validity", "sellers", "seller_state", 4, 2, "failed", 50.0),
        ("validity", "sellers", "seller_zip_code_prefix", 4, 3, "failed", 25.0),
    ]
