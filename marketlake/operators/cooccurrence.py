"""Exact counts of repeated item co-occurrence, without enumerating every pair in a large basket.

Only *small* baskets are exploded into pairs, which bounds the work per row. In the remaining
*bulk* baskets, items that occur in exactly the same baskets form an *equivalence class*, and the
minimum item is its *representative* (the ``leader`` column). This reduces a basket with a third of all
rows, or a weekly wholesale order, to a few representatives. If many representatives remain, their
pairs are generated and counted in tiles distributed across all tasks, and are never shuffled.

A pair's count is its shared small baskets plus the bulk baskets shared by its representatives.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.operators.frames import spread
from marketlake.operators.joins import join_dimension, join_dimension_size_aware
from marketlake.operators.ordered import top_n_per_key
from marketlake.session import SHUFFLE_PARTITIONS
from marketlake.sources.scratch import materialize

MAX_SMALL_BASKET_ROWS = 100
ITEMS_PER_BLOCK = 2000
TILES_PER_PARTITION = 8

_TILE_KEYS = ("block_a", "block_b")


@dataclass(frozen=True)
class ItemEquivalenceClasses:
    """Items grouped by the set of bulk baskets they occur in.

    ``items`` maps each ``item`` to its representative (``leader``) and its number of bulk ``baskets``.
    ``links`` holds the pairs of representatives ``item_a`` and ``item_b`` that meet the co-occurrence
    threshold, with their ``shared`` count and the tile keys they are partitioned by.
    """

    items: DataFrame
    links: DataFrame


@dataclass(frozen=True)
class Cooccurrence:
    """A co-occurrence graph in which items are linked if they share at least ``min_shared`` baskets.

    ``pairs`` holds the edges ``item_a`` < ``item_b`` that involve a small basket, with their total ``shared``
    count. Bulk-only edges can be too numerous to list, so the equivalence classes in ``twins`` encode them.
    """

    min_shared: int
    basket_counts: DataFrame
    pairs: DataFrame
    twins: ItemEquivalenceClasses | None

    def best_partners(self, n: int) -> DataFrame:
        """Return the top ``n`` ``partner`` rows per ``item``, with a ``rank`` by ``shared`` descending, then id."""
        partners = _symmetrise_pairs(self.pairs)
        if self.twins:
            candidates = partners.unionByName(self._bulk_partners(n))
            partners = candidates.groupBy("item", "partner").agg(
                F.max("shared").alias("shared")
            )
        return _best(partners, n)

    def spanning_links(self) -> DataFrame:
        """Return a reduced set of edges (``item_a``, ``item_b``) with the same connected components."""
        edges = self.pairs.select("item_a", "item_b")
        if not self.twins:
            return edges
        class_edges = self._linked_twins().select(
            F.col("leader").alias("item_a"), F.col("item").alias("item_b")
        )
        return edges.unionByName(class_edges).unionByName(
            _sparsify_edges(self.twins.links)
        )

    def _linked_twins(self) -> DataFrame:
        return self.twins.items.filter(F.col("baskets") >= self.min_shared)

    def _bulk_partners(self, n: int) -> DataFrame:
        """Return top partners by bulk baskets. Each class shares one list of ``n + 1``, allowing for a self-match."""
        members = self._linked_twins()
        self_pairs = members.filter(F.col("item") == F.col("leader")).select(
            "item", "leader", "baskets"
        )
        top_reps = _best(
            _symmetrise_pairs(self.twins.links).union(self_pairs), n + 1
        ).withColumnRenamed("partner", "leader")
        top_members = top_n_per_key(members, "leader", n + 1, "item").select(
            "leader", F.col("item").alias("partner")
        )
        class_partners = _best(
            join_dimension(top_reps, top_members, "leader"), n + 1
        ).select(F.col("item").alias("leader"), "partner", "shared")
        candidates = join_dimension_size_aware(
            members, class_partners, "leader"
        ).select("item", "partner", "shared")
        return candidates.filter(F.col("item") != F.col("partner"))


def find_cooccurrence(
    df: DataFrame, min_shared: int = 2, max_small_rows: int = MAX_SMALL_BASKET_ROWS
) -> Cooccurrence:
    """Compute item co-occurrence from rows of non-null ``basket`` and ``item``. Duplicate rows count once."""
    if min_shared < 2:
        raise ValueError(
            "min_shared must be at least 2: a single shared basket links all of its items"
        )

    sizes = df.groupBy("basket").count()
    bulk_ids = materialize(
        sizes.filter(F.col("count") > max_small_rows).select("basket"), "bulk-baskets"
    )
    is_frequent = F.col("shared") >= min_shared
    if bulk_ids.isEmpty():
        small_items, pairs = _explode_small_baskets(df)
        return Cooccurrence(
            min_shared,
            _count_baskets_per_item(small_items),
            pairs.filter(is_frequent),
            None,
        )

    small_items, pairs = _explode_small_baskets(
        join_dimension(df, bulk_ids, "basket", how="left_anti")
    )
    bulk_items = materialize(
        join_dimension(df, bulk_ids, "basket", how="left_semi").distinct(), "bulk-items"
    )
    classes = materialize(_find_equivalent_items(bulk_items), "twins")
    rep_rows = materialize(
        _filter_to_representatives(bulk_items, classes), "bulk-leaders"
    )
    rep_pairs = _count_representative_pairs(rep_rows)
    edges = _add_bulk_basket_counts(pairs, classes, rep_rows, rep_pairs).filter(
        is_frequent
    )
    counts = _count_baskets_per_item(small_items.unionByName(bulk_items.select("item")))
    return Cooccurrence(
        min_shared,
        counts,
        edges,
        ItemEquivalenceClasses(classes, rep_pairs.filter(is_frequent)),
    )


def explode_pairs(
    df: DataFrame, array_col: str, first_col: str, second_col: str
) -> DataFrame:
    """Return one row per pair of array elements, ``first_col`` before ``second_col``. Arrays must be short."""
    later_elements = F.slice(array_col, F.col("_index") + 2, F.size(array_col))
    return (
        df.select("*", F.posexplode(array_col).alias("_index", first_col))
        .withColumn(second_col, F.explode(later_elements))
        .drop("_index", array_col)
    )


def _explode_small_baskets(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return one ``item`` row per small basket containing it, and each pair's ``shared`` basket count."""
    baskets = df.groupBy("basket").agg(
        F.sort_array(F.collect_set("item")).alias("items")
    )
    pairs = explode_pairs(baskets, "items", "item_a", "item_b").groupBy(
        "item_a", "item_b"
    )
    return baskets.select(F.explode("items").alias("item")), pairs.agg(
        F.count("*").alias("shared")
    )


def _count_baskets_per_item(basket_items: DataFrame) -> DataFrame:
    return basket_items.groupBy("item").agg(F.count("*").alias("baskets"))


def _find_equivalent_items(bulk_items: DataFrame) -> DataFrame:
    """Map items to their representatives. Basket sets are unbounded, so they are compared by a 128-bit fingerprint."""
    hashes = (F.bit_xor(F.xxhash64(F.lit(seed), "basket")) for seed in (1, 2))
    items = bulk_items.groupBy("item").agg(
        F.count("*").alias("baskets"), F.concat_ws(" ", *hashes).alias("fingerprint")
    )
    representatives = items.groupBy("fingerprint").agg(F.min("item").alias("leader"))
    return join_dimension_size_aware(items, representatives, "fingerprint").drop(
        "fingerprint"
    )


def _filter_to_representatives(bulk_items: DataFrame, classes: DataFrame) -> DataFrame:
    """Keep only the rows of representatives, adding each item's ``largest`` basket."""
    df = join_dimension(
        bulk_items,
        classes.filter(F.col("item") == F.col("leader")).select("item"),
        "item",
        how="left_semi",
    )
    with_sizes = join_dimension_size_aware(df, df.groupBy("basket").count(), "basket")
    return join_dimension(
        df,
        with_sizes.groupBy("item").agg(
            F.max(F.struct("count", "basket")).alias("largest")
        ),
        "item",
    )


def _count_representative_pairs(rep_rows: DataFrame) -> DataFrame:
    """Count the bulk baskets ``shared`` by each pair of representatives, unless the only one is the largest of both.

    As in prefix filtering for set-similarity joins (Chaudhuri, Ganti and Kaushik, 2006), no pair is generated
    in a basket that is the largest for both items, so the largest basket overall yields no pairs. An item hashes
    to the same block in every basket, so all occurrences of a pair fall in one tile and are counted locally.
    """
    is_probe = F.col("basket") != F.col("largest.basket")
    sizes = rep_rows.groupBy("basket").agg(
        F.count("*").alias("items"), F.bool_or(is_probe).alias("is_probed")
    )
    probed = materialize(sizes.filter("is_probed"), "probed-baskets")
    num_tiles = TILES_PER_PARTITION * int(
        rep_rows.sparkSession.conf.get(SHUFFLE_PARTITIONS)
    )
    num_blocks = math.ceil(
        max(
            math.sqrt(num_tiles),
            (probed.agg(F.max("items")).first()[0] or 0) / ITEMS_PER_BLOCK,
        )
    )
    items = join_dimension(rep_rows, probed, "basket", how="left_semi")

    def assign_tiles(df: DataFrame, side: str, other_side: str) -> DataFrame:
        return df.select(
            "basket",
            F.struct("largest", "item").alias(side),
            F.pmod(F.xxhash64("item"), F.lit(num_blocks))
            .cast("int")
            .alias(f"block_{side}"),
            F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1))).alias(
                f"block_{other_side}"
            ),
        )

    tiled = assign_tiles(items.filter(is_probe), "a", "b").unionByName(
        assign_tiles(items, "b", "a"), allowMissingColumns=True
    )
    return (
        spread(tiled, *_TILE_KEYS)
        .groupBy(*_TILE_KEYS, "basket")
        .agg(F.collect_list("a").alias("a"), F.collect_list("b").alias("b"))
        .withColumn("a", F.explode("a"))
        .withColumn("b", F.explode("b"))
        .filter(F.col("a") > F.col("b"))
        .groupBy(
            *_TILE_KEYS,
            F.col("a.item").alias("item_a"),
            F.col("b.item").alias("item_b"),
        )
        .agg((F.count("*") + F.max(_same_largest_basket())).alias("shared"))
    )


def _sparsify_edges(edges: DataFrame) -> DataFrame:
    """Reduce the edges between representatives while preserving connectivity, without shuffling the tiles.

    Within a tile, each node keeps the edge to its minimum neighbour and reconnects its other neighbours to that
    one. In a dense tile most nodes share a minimum neighbour, so most of the resulting edges are duplicates.
    """
    min_neighbour = F.col("least")
    neighbour = F.col("item_b")
    return (
        edges.withColumn(
            "least", F.min(neighbour).over(Window.partitionBy(*_TILE_KEYS, "item_a"))
        )
        .select(
            min_neighbour,
            F.when(neighbour == min_neighbour, F.col("item_a")).otherwise(neighbour),
        )
        .toDF("item_a", "item_b")
        .distinct()
    )


def _same_largest_basket() -> Column:
    return (F.col("a.largest") == F.col("b.largest")).cast("int")


def _add_bulk_basket_counts(
    pairs: DataFrame, classes: DataFrame, rep_rows: DataFrame, rep_pairs: DataFrame
) -> DataFrame:
    """Add the bulk baskets shared by each pair's representatives to its ``shared`` count."""
    largest_baskets = rep_rows.select(
        F.col("item").alias("leader"), "largest"
    ).distinct()
    profiles = materialize(
        join_dimension_size_aware(classes, largest_baskets, "leader"), "bulk-profiles"
    )
    for side in "ab":
        profile = F.struct("largest", "leader", "baskets").alias(side)
        pairs = join_dimension(
            pairs,
            profiles.select(F.col("item").alias(f"item_{side}"), profile),
            f"item_{side}",
        )
    rep_keys = {
        "first": F.greatest("a", "b")["leader"],
        "second": F.least("a", "b")["leader"],
    }
    pairs = materialize(pairs.withColumns(rep_keys), "pairs")

    is_cross_class = F.coalesce(F.col("first") != F.col("second"), F.lit(False))
    cross_class = pairs.filter(is_cross_class)
    others = pairs.filter(~is_cross_class)
    lookup_keys = materialize(cross_class.select(*rep_keys).distinct(), "leader-pairs")
    counts = (
        rep_pairs.drop(*_TILE_KEYS)
        .toDF(*rep_keys, "counted")
        .join(lookup_keys, list(rep_keys), "left_semi")
    )
    enriched = others.unionByName(
        join_dimension_size_aware(cross_class, counts, *rep_keys),
        allowMissingColumns=True,
    )
    same_class_count = F.when(
        F.col("a.leader") == F.col("b.leader"), F.col("a.baskets")
    )
    bulk_count = F.coalesce(
        "counted", same_class_count, _same_largest_basket(), F.lit(0)
    )
    return enriched.select(
        "item_a", "item_b", (F.col("shared") + bulk_count).alias("shared")
    )


def _symmetrise_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.select(
        F.stack(F.lit(2), "item_a", "item_b", "item_b", "item_a").alias(
            "item", "partner"
        ),
        "shared",
    )


def _best(partners: DataFrame, n: int) -> DataFrame:
    return top_n_per_key(partners, "item", n, F.desc("shared"), "partner")
