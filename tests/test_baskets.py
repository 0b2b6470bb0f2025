"""Test co-purchase pairs and their connected components against brute-force pair enumeration."""

import random
from collections import Counter, defaultdict
from itertools import combinations, permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlake.baskets.categories import cross_sell_rules, find_frequent_bundles
from marketlake.operators.components import connected_components
from marketlake.operators.cooccurrence import find_cooccurrence
from marketlake.silver.shop import Shop
from marketlake.silver.totals import build_category_baskets
from marketlake.threads import run_concurrently
from tests.support import make_dataframe, collect_sorted_rows, session_settings, tables


def reference_components(edges):
    """Map each node to the minimum node in its connected component, ignoring self-loops."""
    components = {}
    for a, b in edges:
        if a != b:
            merged = components.get(a, {a}) | components.get(b, {b})
            components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


def generate_skewed_baskets(seed):
    """Generate two very large baskets, a repeated bulk basket, medium baskets, and small baskets with a hot item."""
    rng = random.Random(seed)
    items = range(90)
    repeated_basket = rng.sample(items, 12)
    baskets = [
        rng.sample(items, 60),
        rng.sample(items, 25),
        repeated_basket,
        repeated_basket,
        repeated_basket,
        [90] * 9,
        [90, 91] * 5,
    ]
    baskets += [rng.sample(items, rng.randint(6, 9)) for _ in range(5)]
    baskets += [
        rng.choices(range(100), k=rng.randint(1, 4)) + [50] * rng.randint(0, 1)
        for _ in range(70)
    ]
    return baskets + [[200, 201], [200, 201, 202], [201, 202], [90, 91]]


@pytest.mark.parametrize(
    ("seed", "min_shared", "small_rows"),
    [(1, 2, 1000), (2, 2, 6), (3, 3, 6), (4, 2, 0)],
)
def test_top_partners_and_components_are_exact_for_any_bulk_threshold(
    spark, seed, min_shared, small_rows
):
    baskets = generate_skewed_baskets(seed)
    pair_counts = Counter(
        pair for basket in baskets for pair in permutations(set(basket), 2)
    )
    edges = {pair: count for pair, count in pair_counts.items() if count >= min_shared}
    ranked_partners = defaultdict(list)
    for (item, partner), count in sorted(
        edges.items(), key=lambda edge: (-edge[1], edge[0])
    ):
        ranked_partners[item].append(
            (item, partner, count, len(ranked_partners[item]) + 1)
        )

    basket_items_df = make_dataframe(
        spark,
        "basket int, item int",
        [
            (basket_id, item)
            for basket_id, basket in enumerate(baskets)
            for item in basket
        ],
    )
    cooccurrence = find_cooccurrence(basket_items_df, min_shared, small_rows)
    top_partners, spanning_edges, basket_counts = run_concurrently(
        spark,
        cooccurrence.best_partners(3).collect,
        cooccurrence.spanning_links().collect,
        cooccurrence.basket_counts.collect,
    )
    assert collect_sorted_rows(top_partners) == collect_sorted_rows(
        row for ranking in ranked_partners.values() for row in ranking[:3]
    )
    assert reference_components(spanning_edges) == reference_components(edges)
    assert dict(basket_counts) == Counter(
        item for basket in baskets for item in set(basket)
    )


def test_very_large_baskets_avoid_pair_enumeration(spark):
    """Enumerating three baskets of 100,000 items each would produce five billion distinct pairs."""
    num_items = 100_000
    basket_items_df = spark.range(3 * num_items).select(
        (F.col("id") % 3).alias("basket"), F.floor(F.col("id") / 3).alias("item")
    )
    cooccurrence = find_cooccurrence(basket_items_df)
    partner_counts_df = (
        cooccurrence.best_partners(2).groupBy("partner", "shared").count()
    )
    assert collect_sorted_rows(partner_counts_df) == [
        (0, 3, num_items - 1),
        (1, 3, num_items - 1),
        (2, 3, 2),
    ]
    assert cooccurrence.spanning_links().count() == num_items


def test_pairs_from_large_overlapping_baskets_are_balanced_across_partitions(spark):
    incidence_matrix = np.random.default_rng(0).permuted(
        np.tile(np.arange(3200) < 1600, (20, 1)), axis=1
    )
    distinct_item_vectors = np.unique(incidence_matrix, axis=1).astype(np.int32)
    shared_counts = np.triu(distinct_item_vectors.T @ distinct_item_vectors, 1)
    with session_settings(spark, {"spark.sql.shuffle.partitions": "32"}):
        cooccurrence = find_cooccurrence(
            make_dataframe(
                spark, "basket int, item int", np.argwhere(incidence_matrix).tolist()
            )
        )
        partition_stats = (
            cooccurrence.twins.links.groupBy(F.spark_partition_id())
            .agg(F.count("*"), F.sum("shared"))
            .collect()
        )
    _, pair_counts, shared_totals = np.array(partition_stats).T
    assert (pair_counts.sum(), shared_totals.sum()) == (
        (shared_counts > 1).sum(),
        shared_counts[shared_counts > 1].sum(),
    )
    assert shared_totals.max() < 0.1 * shared_totals.sum()
    assert cooccurrence.spanning_links().count() < 0.02 * pair_counts.sum()


def test_cross_sell_rules_cover_all_category_pairs_and_flag_low_support(spark):
    baskets_df = make_dataframe(
        spark,
        "categories array<string>",
        zip([["a", "b"]] * 5 + [["a", "c"], ["b"], ["c"]]),
    )
    assert collect_sorted_rows(cross_sell_rules(baskets_df)) == [
        ("a", "b", 5, 5 / 6, pytest.approx(10 / 9), True),
        ("a", "c", 1, 1 / 6, pytest.approx(2 / 3), False),
        ("b", "a", 5, 5 / 6, pytest.approx(10 / 9), True),
        ("c", "a", 1, 1 / 2, pytest.approx(2 / 3), False),
    ]


def test_rejects_min_shared_below_two(spark):
    with pytest.raises(ValueError, match="at least 2"):
        find_cooccurrence(
            make_dataframe(spark, "basket int, item int", []), min_shared=1
        )


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(5)
    shuffled_nodes = rng.sample(range(1000, 1200), 200)
    edges = [
        *zip(range(200), range(1, 201), strict=True),
        *zip(shuffled_nodes, shuffled_nodes[1:], strict=False),
        *((2500, leaf) for leaf in range(2400, 2600)),
        *((rng.randrange(3000, 3200), rng.randrange(3000, 3200)) for _ in range(150)),
        *[(4000, 4001), (4001, 4000), (4002, 4002)],
    ]
    components_df = connected_components(
        make_dataframe(spark, "a int, b int", [*edges, (4003, None)]), "a", "b"
    )
    assert collect_sorted_rows(components_df) == collect_sorted_rows(
        reference_components(edges).items()
    )


def test_finds_bundles_of_any_size_that_meet_min_support(spark):
    baskets = ["abcdef"] * 5 + ["abg"] * 4 + ["ag", "h", "hh"]
    shop = Shop(
        tables(
            spark,
            order_items=[
                {"order_id": str(n), "product_id": name}
                for n, basket in enumerate(baskets)
                for name in basket
            ],
            products=[
                {"product_id": name, "product_category_name": name}
                for name in "abcdefgh"
            ],
            category_translation=[(name, name) for name in "abcdefgh"],
        )
    )
    bundle_counts = Counter(
        bundle
        for basket in baskets
        for size in range(2, 7)
        for bundle in combinations(sorted(set(basket)), size)
    )
    expected = [
        (" + ".join(bundle), len(bundle), n, n / len(baskets))
        for bundle, n in bundle_counts.items()
        if n >= 5
    ]
    assert collect_sorted_rows(
        find_frequent_bundles(build_category_baskets(shop))
    ) == collect_sorted_rows(expected)
