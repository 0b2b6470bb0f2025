"""Tests that approximate and nondeterministic reports satisfy their error bounds and invariants."""

from collections import defaultdict

import pytest

from marketlake.marketing.queries import approx_price_percentiles
from marketlake.quality.queries import approx_key_cardinality
from marketlake.silver.queries import silver_geolocation
from tests.support import collect_sorted_rows, run_sql


@pytest.fixture(params=["large", "awkward", "empty"])
def folder(request, sample_data, awkward_folder, empty_folder):
    return {
        "large": str(sample_data / "sf0.1"),
        "awkward": awkward_folder,
        "empty": empty_folder,
    }[request.param]


def test_approx_distinct_counts_are_within_five_percent(spark, folder):
    estimates = collect_sorted_rows(approx_key_cardinality(spark, folder))
    assert len({row[:2] for row in estimates}) == 11
    for table, column, non_null_count, estimate in estimates:
        exact = run_sql(
            f"SELECT count({column}), count(DISTINCT {column}) FROM {table}", folder
        )
        ((exact_count, exact_distinct),) = collect_sorted_rows(exact)
        assert non_null_count == exact_count
        assert abs(estimate - exact_distinct) <= (
            max(0.05 * exact_distinct, 2) if exact_distinct else 0
        )


def test_approx_percentiles_are_observed_prices_within_rank_error_bound(spark, folder):
    category_prices_sql = """
        SELECT coalesce(product_category_name, 'unknown'), price
        FROM order_items JOIN (SELECT DISTINCT * FROM products) USING (product_id)
        WHERE order_id IS NOT NULL AND price IS NOT NULL"""
    prices = defaultdict(list)
    for category, price in collect_sorted_rows(run_sql(category_prices_sql, folder)):
        prices[category].append(price)

    estimates = collect_sorted_rows(approx_price_percentiles(spark, folder))
    assert [row[:2] for row in estimates] == [
        (category, len(prices[category])) for category in sorted(prices)
    ]
    for category, count, *percentiles in estimates:
        assert percentiles == sorted(percentiles)
        for quantile, estimate in zip((0.5, 0.9, 0.99), percentiles, strict=True):
            ranks = (
                rank
                for rank, price in enumerate(prices[category], start=1)
                if price == estimate
            )
            assert any(
                abs(rank - quantile * count) <= 0.001 * count + 1 for rank in ranks
            )


def test_geolocation_keeps_one_observed_point_per_zip(spark, folder):
    observed = set(collect_sorted_rows(run_sql("SELECT * FROM geolocation", folder)))
    deduplicated = collect_sorted_rows(silver_geolocation(spark, folder))
    assert set(deduplicated) <= observed
    assert collect_sorted_rows(row[:1] for row in deduplicated) == collect_sorted_rows(
        {row[:1] for row in observed}
    )
