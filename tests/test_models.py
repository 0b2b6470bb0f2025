"""Tests for model accuracy on held-out data, data leakage and output completeness on edge-case inputs."""

from datetime import datetime, timedelta

import numpy as np
import pytest

from marketlake.models import evaluation, queries, risk
from marketlake.silver.shop import Shop
from tests.awkward_shop import generate_edge_case_tables
from tests.support import assert_same_table, collect_sorted_rows, run_sql, write_exports
from tests.support import tables as source_tables

CUTOFF = datetime(2024, 1, 1)

DELIVERED_ORDERS_SQL = """(
    SELECT DISTINCT * FROM shop_orders
    WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND order_status = 'delivered'
)"""
HELD_OUT_OUTCOME_QUERIES = {
    "late_delivery_risk": f"""
        SELECT order_id, (order_delivered_customer_date::DATE > order_estimated_delivery_date::DATE)::INT AS outcome
        FROM {DELIVERED_ORDERS_SQL} WHERE order_purchase_timestamp >= '2024-01-01' AND outcome IS NOT NULL""",
    "detractor_risk": f"""
        SELECT order_id, (min(try_cast(review_score AS INT)) <= 2)::INT
        FROM {DELIVERED_ORDERS_SQL} JOIN order_reviews USING (order_id)
        WHERE order_purchase_timestamp >= '2024-01-01' AND regexp_full_match(review_score, ' *[+]?0*[1-5] *')
        GROUP BY order_id""",
}
SELLER_METRICS_SQL = f"""
    SELECT seller_id, count(*) AS nb_items_vendus, avg(price) AS prix_moyen
    FROM order_items JOIN {DELIVERED_ORDERS_SQL} USING (order_id)
    WHERE price > 0 AND product_id IS NOT NULL AND seller_id IN (SELECT seller_id FROM sellers)
    GROUP BY seller_id"""
DEMAND_SQL = f"""
    SELECT product_category_name_english, strftime(order_purchase_timestamp, '%Y-%m') AS mois, count(DISTINCT order_id)
    FROM {DELIVERED_ORDERS_SQL} JOIN order_items USING (order_id) JOIN products AS p USING (product_id)
    JOIN category_translation AS t ON t.product_category_name = coalesce(p.product_category_name, 'unknown')
    WHERE mois IS NOT NULL GROUP BY ALL"""


def score_held_out_orders(spark, model, folder):
    """Assert that the model scores exactly the held-out orders, and return their outcomes and probabilities."""
    scored = collect_sorted_rows(getattr(queries, model)(spark, folder))
    assert [row[:2] for row in scored] == collect_sorted_rows(
        run_sql(HELD_OUT_OUTCOME_QUERIES[model], folder)
    )
    assert all(0 <= row[2] <= 1 for row in scored)
    return np.array([row[1] for row in scored]), np.array([row[2] for row in scored])


def area_under_roc(outcomes, probabilities):
    pairwise_diffs = (
        probabilities[outcomes == 1][:, None] - probabilities[outcomes == 0]
    )
    return (np.sign(pairwise_diffs).mean() + 1) / 2


@pytest.mark.parametrize(
    ("model", "min_area", "max_bias"),
    [("late_delivery_risk", 0.68, 0.03), ("detractor_risk", 0.62, 0.04)],
)
def test_risk_models_meet_auc_and_calibration_thresholds(
    spark, sample_data, model, min_area, max_bias
):
    outcomes, probabilities = score_held_out_orders(
        spark, model, str(sample_data / "sf0.1")
    )
    assert area_under_roc(outcomes, probabilities) >= min_area
    assert abs(probabilities.mean() - outcomes.mean()) <= max_bias


@pytest.mark.parametrize(
    ("model", "report"),
    [
        ("late_delivery_risk", evaluation.LATE_DELIVERY_QUALITY),
        ("detractor_risk", evaluation.BAD_REVIEW_QUALITY),
    ],
)
def test_stored_metrics_match_held_out_predictions(
    spark, sample_folder, lake, model, report
):
    predictions = getattr(queries, model)(spark, sample_folder, lake)
    _, outcomes, probabilities = map(
        np.array, zip(*collect_sorted_rows(predictions), strict=True)
    )
    (metrics,) = lake.reports.read(report).collect()
    assert metrics.held_out_orders == len(outcomes)
    assert metrics.brier_score == pytest.approx(
        np.mean((probabilities - outcomes) ** 2)
    )
    assert metrics.area_under_roc == pytest.approx(
        area_under_roc(outcomes, probabilities), abs=0.002
    )


def test_stored_forecast_error_matches_held_out_quarter(spark, sample_folder, lake):
    forecast = queries.category_demand_forecast(spark, sample_folder, lake).collect()
    (errors,) = lake.reports.read(evaluation.FORECAST_ERRORS).collect()
    assert errors.forecast_error == pytest.approx(
        sum(abs(row.forecast_orders - row.actual_orders) for row in forecast)
    )


def make_shop(spark, orders):
    """Build source tables from (order ID, purchase time, sellers, days to dispatch, days to delivery) tuples.

    The estimated delivery date is always ten days after purchase.
    """

    def add_days(timestamp, days):
        return None if days is None else timestamp + timedelta(days=days)

    return source_tables(
        spark,
        shop_orders=[
            (
                order_id,
                "c",
                "delivered" if delivery_days else "shipped",
                *(
                    add_days(purchased_at, offset)
                    for offset in (0, 0, dispatch_days, delivery_days, 10)
                ),
            )
            for order_id, purchased_at, _, dispatch_days, delivery_days in orders
        ],
        order_items=[
            {
                "order_id": order_id,
                "product_id": seller,
                "seller_id": seller,
                "price": 100.0 - 90 * position,
            }
            for order_id, _, sellers, _, _ in orders
            for position, seller in enumerate(sellers)
        ],
        order_reviews=[
            {"order_id": order[0], "review_score": "1" if "bad" in order[2] else "5"}
            for order in orders
        ],
    )


def test_high_risk_secondary_seller_increases_order_risk(spark):
    orders = [
        (
            f"{second_seller}{i}",
            datetime(2023 + (i == 0), 5, 1),
            ["main", second_seller],
            2,
            5 + 9 * (second_seller == "bad"),
        )
        for second_seller in ("good", "bad")
        for i in range(100)
    ]
    orders = [(*order[:4], 5) if order[1] >= CUTOFF else order for order in orders]
    source = make_shop(spark, orders)
    for predictions in (
        risk.predict_late_delivery(Shop(source), source["geolocation"]),
        risk.predict_bad_review(Shop(source)),
    ):
        risk_by_order = dict(predictions.drop("outcome").collect())
        assert risk_by_order["bad0"] > 10 * risk_by_order["good0"]


def test_open_order_risk_is_one_when_overdue_and_increases_with_dispatch_delay(spark):
    today = datetime(2024, 7, 1)
    delivered_orders = [
        (f"o{i}", datetime(2024, 1, 5), ["s"], i % 12, i % 12 + 4) for i in range(600)
    ]
    scenarios = {
        "overdue": (11, 2),
        "stuck": (9, None),
        "on its way": (4, 1),
        "new": (1, None),
    }
    open_orders = [
        (order_id, today - timedelta(age_days), ["s"], dispatch_days, None)
        for order_id, (age_days, dispatch_days) in scenarios.items()
    ]
    source = make_shop(spark, delivered_orders + open_orders)
    predictions = risk.predict_late_delivery_for_open_orders(
        Shop(source), source["geolocation"]
    )
    scored = {row[0]: row[1:] for row in predictions.collect()}
    assert [scored[order_id][0] for order_id in scenarios] == [-1, 1, 6, 9]
    assert (
        1.0
        == scored["overdue"][1]
        > scored["stuck"][1]
        > 0.8
        > scored["new"][1]
        > scored["on its way"][1]
    )


@pytest.mark.parametrize("model", HELD_OUT_OUTCOME_QUERIES)
def test_held_out_outcomes_do_not_leak_into_predictions(spark, tmp_path, model):
    tables = generate_edge_case_tables(seed=7)
    held_out_ids = {
        order[0] for order in tables["shop_orders"] if order[3] and order[3] >= CUTOFF
    }

    def delay_order(order):
        return (
            *order[:4],
            *(timestamp and timestamp + timedelta(days=40) for timestamp in order[4:7]),
            order[7],
        )

    def lower_review_score(review):
        return (
            *review[:2],
            "1" if review[2] in ("3", "4", "5") else review[2],
            *review[3:],
        )

    if model == "late_delivery_risk":
        changes = {
            "shop_orders": [
                delay_order(row) if row[0] in held_out_ids else row
                for row in tables["shop_orders"]
            ]
        }
    else:
        changes = {
            "order_reviews": [
                lower_review_score(row) if row[1] in held_out_ids else row
                for row in tables["order_reviews"]
            ]
        }
    outcomes, probabilities = score_held_out_orders(
        spark, model, write_exports(tmp_path / "before", tables)
    )
    new_outcomes, new_probabilities = score_held_out_orders(
        spark, model, write_exports(tmp_path / "after", tables | changes)
    )
    assert new_outcomes.sum() > outcomes.sum()
    assert new_probabilities == pytest.approx(probabilities, abs=1e-6)


@pytest.mark.parametrize("model", HELD_OUT_OUTCOME_QUERIES)
def test_orders_are_scored_without_training_data(spark, tmp_path, model):
    tables = generate_edge_case_tables(seed=7)
    held_out_orders = [
        order for order in tables["shop_orders"] if order[3] and order[3] >= CUTOFF
    ]
    _, probabilities = score_held_out_orders(
        spark, model, write_exports(tmp_path, tables | {"shop_orders": held_out_orders})
    )
    assert set(probabilities) == {0.5}


def test_seller_segments_are_compact(spark, sample_folder):
    segments = queries.seller_segments(spark, sample_folder).toArrow()
    assert_same_table(
        segments.drop_columns("segment"), run_sql(SELLER_METRICS_SQL, sample_folder)
    )

    features = np.log(
        np.column_stack([segments["nb_items_vendus"], segments["prix_moyen"]])
    )
    features, labels = (features - features.mean(axis=0)) / features.std(
        axis=0
    ), segments["segment"].to_numpy()
    assert set(labels) == {0, 1, 2, 3}
    centroids = np.array([features[labels == label].mean(axis=0) for label in range(4)])
    nearest_centroid = ((features[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert np.mean(nearest_centroid == labels) >= 0.95
    assert ((features - centroids[labels]) ** 2).sum() <= (features**2).sum() / 2


@pytest.mark.parametrize("prices", [[5.0], [5.0, 5.0, 5.0], [5.0, 900.0]])
def test_small_input_yields_one_segment_per_distinct_feature_vector(
    spark, tmp_path, prices
):
    sellers = [{"seller_id": str(i)} for i in range(len(prices))]
    base_item = {"order_id": "o", "product_id": "p"}
    tables = {
        "shop_orders": [
            {"order_id": "o", "customer_id": "c", "order_status": "delivered"}
        ],
        "order_items": [
            base_item | seller | {"price": price}
            for seller, price in zip(sellers, prices, strict=True)
        ],
        "sellers": sellers,
    }
    segments = [
        row[-1]
        for row in collect_sorted_rows(
            queries.seller_segments(spark, write_exports(tmp_path, tables))
        )
    ]
    assert segments == [sorted(set(prices)).index(price) for price in prices]


def test_forecast_outperforms_historical_mean_baseline(spark, sample_data):
    folder = str(sample_data / "sf0.1")
    demand = {
        (category, month): order_count
        for category, month, order_count in collect_sorted_rows(
            run_sql(DEMAND_SQL, folder)
        )
    }
    training_totals = {}
    for (category, month), order_count in demand.items():
        if "2022" <= month < "2024":
            training_totals[category] = training_totals.get(category, 0) + order_count

    forecast = collect_sorted_rows(queries.category_demand_forecast(spark, folder))
    expected_keys = [
        (category, f"2024-0{month}")
        for category in sorted(training_totals)
        for month in (1, 2, 3)
    ]
    assert [row[:3] for row in forecast] == [
        (*key, demand.get(key, 0)) for key in expected_keys
    ]
    forecast_error = sum(
        abs(predicted - actual) for _, _, actual, predicted in forecast
    )
    assert forecast_error < sum(
        abs(training_totals[category] / 24 - actual)
        for category, _, actual, _ in forecast
    )


def test_forecast_captures_seasonality_per_category(spark, tmp_path):
    def compute_demand(product, month):
        return 20 + round(
            (10 if product == "hammocks" else -10) * np.cos((month - 2) * np.pi / 6)
        )

    products = ("hammocks", "teas")
    months = [
        datetime(year, month, 1) for year in (2022, 2023) for month in range(1, 13)
    ]
    sales = list(
        enumerate(
            (product, month_start)
            for product in products
            for month_start in months
            for _ in range(compute_demand(product, month_start.month))
        )
    )
    tables = {
        "shop_orders": [
            (str(i), "c", "delivered", month_start, None, None, None, None)
            for i, (_, month_start) in sales
        ],
        "order_items": [
            {"order_id": str(i), "product_id": product} for i, (product, _) in sales
        ],
        "products": [
            {"product_id": product, "product_category_name": product}
            for product in products
        ],
        "category_translation": [(product, product) for product in products],
    }
    forecast = collect_sorted_rows(
        queries.category_demand_forecast(spark, write_exports(tmp_path, tables))
    )
    expected = [
        compute_demand(product, month) for product in products for month in (1, 2, 3)
    ]
    assert [row[-1] for row in forecast] == pytest.approx(expected, abs=1.5)


def test_held_out_quarter_does_not_leak_into_forecast(spark, tmp_path, awkward_folder):
    tables = generate_edge_case_tables(seed=7)
    training_orders = [
        order for order in tables["shop_orders"] if order[3] and order[3] < CUTOFF
    ]
    training_only_forecast = queries.category_demand_forecast(
        spark, write_exports(tmp_path, tables | {"shop_orders": training_orders})
    )
    full_data_forecast = queries.category_demand_forecast(spark, awkward_folder)
    assert_same_table(
        training_only_forecast.drop("actual_orders"),
        full_data_forecast.drop("actual_orders"),
    )
    assert all(
        0 <= row.forecast_orders < np.inf for row in full_data_forecast.collect()
    )


@pytest.mark.parametrize(
    "model", [*HELD_OUT_OUTCOME_QUERIES, "seller_segments", "category_demand_forecast"]
)
def test_empty_input_returns_no_rows(spark, empty_folder, model):
    assert getattr(queries, model)(spark, empty_folder).isEmpty()
