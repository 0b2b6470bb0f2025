"""Tests for DataFrame operators against brute-force results, using small blocks and chunks to exercise boundaries."""

import random
from fractions import Fraction
from itertools import accumulate, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlake.operators.census import (
    count_nulls_by_column,
    count_duplicates_by_table,
    profile_tables,
)
from marketlake.operators.duplicates import (
    deduplicate_by_key,
    count_copies,
    explode_copies,
)
from marketlake.operators.joins import (
    crowded_keys,
    join_children,
    join_dimension,
    filter_by_batch_keys,
)
from marketlake.operators.ordered import (
    exact_percentile,
    top_n_per_key,
    with_global_rank,
    with_global_prefix_sums,
    with_prefix_sums,
)
from marketlake.operators.profiling import (
    count_duplicate_keys,
    count_orphans,
    count_table_rows,
)
from marketlake.operators.summaries import equal_width_histogram
from tests.support import (
    NO_COALESCE_SETTINGS,
    make_dataframe,
    collect_sorted_rows,
    session_settings,
)


def test_deduplicate_by_key_is_independent_of_row_order(spark):
    rows = [
        ("a", 1, "x"),
        ("a", 2, "y"),
        ("a", 2, "z"),
        ("a", None, "zz"),
        (None, None, None),
        (None, 0, "n"),
    ]
    for input_rows in (rows, rows[::-1]):
        deduplicated = deduplicate_by_key(
            make_dataframe(spark, "key string, version int, text string", input_rows),
            "key",
            "version",
        )
        assert collect_sorted_rows(deduplicated) == [("a", 2, "z"), (None, 0, "n")]


def test_count_and_explode_copies_round_trip(spark):
    rows = [("a", 1)] * 23 + [("b", None)] * 10 + [(None, None)] * 5 + [("c", 2)]
    counts = count_copies(make_dataframe(spark, "name string, number int", rows))
    assert collect_sorted_rows(
        explode_copies(counts, copies_per_chunk=5)
    ) == collect_sorted_rows(rows)


@pytest.mark.parametrize(
    ("how", "expected"),
    [
        ("left", [("a", 1), ("a", 1), ("b", None), (None, None)]),
        ("inner", [("a", 1), ("a", 1)]),
        ("left_semi", [("a",), ("a",)]),
        ("left_anti", [("b",), (None,)]),
    ],
)
def test_join_dimension_does_not_match_null_keys(spark, how, expected):
    df = make_dataframe(spark, "key string", zip(["a", "a", "b", None]))
    dimension = make_dataframe(
        spark, "key string, value int", [("a", 1), (None, 2), ("", 3)]
    )
    assert (
        collect_sorted_rows(join_dimension(df, dimension, "key", how=how)) == expected
    )


def test_filter_by_batch_keys_keeps_only_matching_rows(spark):
    df = make_dataframe(
        spark, "id int, key string", [(1, "a"), (1, "a"), (2, "b"), (3, "c"), (4, None)]
    )
    batch = make_dataframe(spark, "key string", zip(["a", "a", "c", "d", None]))
    assert collect_sorted_rows(filter_by_batch_keys(df, batch, "key")) == [
        (1, "a"),
        (1, "a"),
        (3, "c"),
    ]


@pytest.mark.parametrize("per_task", [1, 12, 10_000])
def test_salting_does_not_change_join_results(spark, per_task):
    child_counts = {
        "hot": (40, 3),
        "wide": (2, 30),
        "left": (25, 0),
        "right": (0, 25),
        "plain": (1, 1),
        "childless": (0, 0),
    }
    values = {
        key: [[i % 7 for i in range(count)] for count in counts]
        for key, counts in child_counts.items()
    }
    orphan_rows = [("orphan", 0), (None, 0)] * 20
    children = [
        make_dataframe(
            spark,
            f"key string, {column} int",
            orphan_rows
            + [(key, value) for key in child_counts for value in values[key][side]],
        )
        for side, column in enumerate("ab")
    ]
    parents = make_dataframe(spark, "key string", zip(child_counts))
    joined = join_children(
        parents, children, "key", crowded_keys(children, "key", per_task)
    )
    expected = [
        (key, *pair)
        for key, (a, b) in values.items()
        for pair in product(a or [None], b or [None])
    ]
    assert collect_sorted_rows(joined) == collect_sorted_rows(expected)


def test_top_rows_are_kept_for_each_key(spark):
    df = make_dataframe(
        spark, "key string, value int", [("a", 3), ("a", 1), ("a", 2), (None, 9)]
    )
    assert collect_sorted_rows(top_n_per_key(df, "key", 2, F.desc("value"))) == [
        ("a", 2, 2),
        ("a", 3, 1),
        (None, 9, 1),
    ]


def test_prefix_sums_accumulate_across_blocks(spark):
    values = [random.Random(position).randint(-5, 9) for position in range(60)]
    rows = [
        (group, position // 7, position, value)
        for group in "ab"
        for position, value in enumerate(values)
    ]
    df = make_dataframe(
        spark, "grp string, block int, position int, value int", rows[::-1]
    )
    totals = with_prefix_sums(
        df, {"before": "value"}, block="block", order="position", within=["grp"]
    )
    assert [row[-1] for row in collect_sorted_rows(totals)] == [
        0,
        *accumulate(values[:-1]),
    ] * 2


def test_global_prefix_sums_accumulate_across_partitions(spark):
    with session_settings(spark, NO_COALESCE_SETTINGS):
        totals = with_global_prefix_sums(
            spark.range(300), {"rows": F.lit(1), "sum": "id"}, F.desc("id")
        )
    assert collect_sorted_rows(totals) == [
        (i, 299 - i, sum(range(i + 1, 300))) for i in range(300)
    ]


def test_global_ranks_are_consecutive_across_partitions(spark):
    rng = random.Random(3)
    rows = [(i, rng.choice([None, 5, 5, 5, rng.randrange(100)])) for i in range(500)]
    with session_settings(spark, NO_COALESCE_SETTINGS):
        ranked = with_global_rank(
            make_dataframe(spark, "id int, value int", rows),
            "rank",
            F.desc("value"),
            F.asc("id"),
        )
    sorted_rows = sorted(rows, key=lambda row: (row[1] is None, -(row[1] or 0), row[0]))
    assert collect_sorted_rows(ranked) == collect_sorted_rows(
        (*row, rank) for rank, row in enumerate(sorted_rows, start=1)
    )


@pytest.mark.parametrize(
    ("values", "pct"),
    [
        ([7], 99),
        ([1, 2], 99),
        ([5] * 300 + [900], 99),
        (list(range(-50, 51)), 99),
        ([i**2 % 1009 for i in range(777)], 37),
        ([3, 1, 2], 100),
    ],
)
def test_percentiles_are_interpolated_exactly(spark, values, pct):
    sorted_values = sorted(values)
    lower_index, weight = divmod(Fraction(pct * (len(values) - 1), 100), 1)
    expected = sorted_values[lower_index] + weight * (
        sorted_values[min(lower_index + 1, len(values) - 1)]
        - sorted_values[lower_index]
    )
    result = exact_percentile(
        make_dataframe(spark, "x bigint", zip([*values, None])),
        F.col("x"),
        pct,
        values_per_block=16,
    )
    assert Fraction(result.first().percentile) == expected


@pytest.mark.parametrize("values", [[4, 4], [0, 1, 2, 3, 4, 8, 8], [1, 10, 100, 1000]])
def test_histogram_matches_numpy(spark, values):
    counts, edges = np.histogram(values, bins=4)
    bins = (
        equal_width_histogram(
            make_dataframe(spark, "x bigint", zip([*values, None])), "x", 4
        )
        .orderBy("bin")
        .collect()
    )
    assert [row["count"] for row in bins] == list(counts)
    assert [bins[0].lower_edge, *(row.upper_edge for row in bins)] == pytest.approx(
        list(edges)
    )


def test_count_duplicate_keys_distinguishes_exact_duplicates_from_conflicts(spark):
    rows = [
        ("copy", None),
        ("copy", None),
        ("conflict", 1),
        ("conflict", None),
        ("single", 1),
        (None, 1),
        (None, 2),
    ]
    assert collect_sorted_rows(
        count_duplicate_keys(
            make_dataframe(spark, "key string, value int", rows), "key"
        )
    ) == [(5, 2, 2, 1)]


def test_profile_tables_distinguishes_rows_by_table_and_null_position(spark):
    rows = [
        ("x", None),
        ("x", None),
        (None, "x"),
        ("x", ""),
        ("", "x"),
        (None, None),
        (None, None),
        (None, None),
    ]
    pairs = make_dataframe(spark, "a string, b string", rows)
    profile = profile_tables(
        {
            "pairs": pairs,
            "same": pairs.distinct(),
            "empty": make_dataframe(spark, "c int", []),
        }
    )
    assert collect_sorted_rows(count_duplicates_by_table(profile)) == [
        ("empty", 0, 0),
        ("pairs", 8, 3),
        ("same", 5, 0),
    ]
    assert collect_sorted_rows(count_nulls_by_column(profile)) == [
        ("empty", "c", 0, 0),
        ("pairs", "a", 8, 4),
        ("pairs", "b", 8, 5),
        ("same", "a", 5, 2),
        ("same", "b", 5, 2),
    ]


def test_null_keys_count_as_orphans_even_with_null_parent_key(spark):
    children = make_dataframe(spark, "key string", zip(["a", "a", "b", None]))
    parents = make_dataframe(spark, "key string", zip(["a", "a", "c", None]))
    assert collect_sorted_rows(count_orphans(children, parents, "key")) == [(4, 2)]


def test_count_table_rows_includes_empty_tables(spark):
    counts = count_table_rows({"some": spark.range(3), "none": spark.range(0)})
    assert dict(counts.collect()) == {"some": 3, "none": 0}
