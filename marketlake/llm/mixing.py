"""Mix sources to target weights, meeting each source's budget with a subset sum over its document sizes.

Each source is repeated in full as many times as its target allows. To fill the remaining budget, documents are
stratified by exact size, a bounded knapsack sets a quota per stratum, and a seeded hash order selects them.
Only the stratum counts go to a single task: a source of n words has fewer than sqrt(2n) + 1 distinct sizes.
Neither sources nor documents are collected to the driver, so there may be any number of them.

Each stratum is hash-partitioned into slices, and its quota is filled with whole slices up to a cutoff slice. Only
documents in the cutoff slice are ranked. The rest are resolved by a lookup table with one row per source and size.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.llm.workers import prepare_workers
from marketlake.operators.joins import join_dimension
from marketlake.operators.ordered import with_global_rank
from marketlake.sources.scratch import materialize

MAX_REPEATS = 3
# Hash slices per (source, size) stratum, so that no task sorts an entire skewed stratum.
NUM_SLICES = 1024
# Budget reserved for the knapsack on each attempt, in words, from smallest to largest.
RESERVES = (2**10, 2**14, 2**18)
# Broadcast plans up to this size to avoid shuffling the documents.
BROADCAST_BYTES = 2**25

WeightFunction = Callable[[DataFrame], DataFrame]

_STRATUM_COLUMNS = ("origin", "size")
_PLAN_ROW_BYTES = 96


def word_count(text: Column | str) -> Column:
    """Count words delimited by ASCII whitespace. Return 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast(
        "long"
    )


def round_robin_weights(weights: Sequence[float]) -> WeightFunction:
    """Assign weights round-robin to the sources in code point order, with the null source last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        ranked = with_global_rank(sources, "rank", F.col("source").asc_nulls_last())
        weight_idx = ((F.col("rank") - 1) % len(weights)).cast("int")
        return ranked.withColumn(
            "weight", F.lit([float(weight) for weight in weights])[weight_idx]
        ).drop("rank")

    return assign_weights


def named_weights(weights: dict[str, float], default: float = 0.0) -> WeightFunction:
    """Assign weights by source name. Unlisted sources, including the null source, get ``default``."""
    cases = [
        F.when(F.col("source") == source, float(weight))
        for source, weight in weights.items()
    ]
    return lambda sources: sources.withColumn(
        "weight", F.coalesce(*cases, F.lit(float(default)))
    )


def compute_source_targets(
    sources: DataFrame, share: float, max_repeats: int
) -> DataFrame:
    """Add a ``target`` column that allocates ``share`` times the total ``source_size`` in proportion to ``weight``.

    Targets are capped at ``max_repeats`` times the source size, and the excess is redistributed by weight until
    none exceeds its cap (water-filling). Each iteration runs one aggregation, and words per unit weight only increase.
    """
    sources = materialize(sources, "sources")
    size = F.col("source_size")
    weight = F.col("weight")
    level = 0.0
    while True:
        is_capped = (weight > 0) & (size * max_repeats <= weight * level)
        budget = F.sum(size) * share - F.sum(
            F.when(is_capped, size * max_repeats).otherwise(0)
        )
        (next_level,) = sources.agg(
            F.try_divide(budget, F.sum(F.when(~is_capped, weight)))
        ).first()
        if next_level is None or next_level <= level:
            return sources.withColumn(
                "target", F.least(weight * level, size * max_repeats).cast("double")
            )
        level = next_level


def nearest_subset_sum(
    sizes: np.ndarray, counts: np.ndarray, budget: int
) -> np.ndarray:
    """Return how many items of each size to select for the sum closest to the budget. Ties prefer the smaller sum.

    Items of each size are split into bundles of 1, 2, 4 and so on (binary splitting), and each sum stores a
    backpointer to the bundle that first reached it. Sizes earlier in the list are preferred.
    """
    limit = budget + min(budget, int(sizes.max(initial=0)))
    reachable = np.zeros(limit + 1, bool)
    reachable[0] = True
    backpointers = np.zeros(limit + 1, np.int32)
    bundles: list[tuple[int, int]] = []
    for size_idx, (size, remaining) in enumerate(
        zip(sizes.tolist(), np.minimum(counts, limit // sizes).tolist())
    ):
        num_items = 1
        while remaining and not reachable[budget]:
            num_items = min(num_items, remaining)
            new_sums = (
                np.flatnonzero(
                    reachable[: -num_items * size] & ~reachable[num_items * size :]
                )
                + num_items * size
            )
            reachable[new_sums], backpointers[new_sums] = True, len(bundles)
            bundles.append((size_idx, num_items))
            remaining = remaining - num_items
            num_items = 2 * num_items

    sums = np.flatnonzero(reachable)
    total = sums[np.abs(sums - budget).argmin()]
    quotas = np.zeros(len(sizes), np.int64)
    while total:
        size_idx, num_items = bundles[backpointers[total]]
        quotas[size_idx] += num_items
        total -= num_items * sizes[size_idx]
    return quotas


def _allocate_proportionally(
    sizes: np.ndarray, counts: np.ndarray, budget: int
) -> np.ndarray:
    """Select the same fraction of each size within the budget, carrying remainders to the next smaller size."""
    total = int(sizes @ counts)
    quotas = np.zeros(len(sizes), np.int64)
    carry = 0
    for size_idx in np.argsort(-sizes):
        size = int(sizes[size_idx])
        count = int(counts[size_idx])
        carry += size * count * budget
        quotas[size_idx] = min(count, carry // (size * total))
        carry -= int(quotas[size_idx]) * size * total
    return quotas


def fit_budget(sizes: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """Return how many documents of each size to select to match the budget as closely as possible.

    Most of a large budget is allocated proportionally, which preserves the source's size distribution and bounds
    the knapsack table. If the knapsack cannot match the remainder exactly, it is retried with a larger reserve.
    """
    solutions = []
    for reserve in RESERVES:
        quotas = _allocate_proportionally(sizes, counts, max(budget - reserve, 0))
        solutions.append(
            quotas
            + nearest_subset_sum(sizes, counts - quotas, budget - int(sizes @ quotas))
        )
        if sizes @ solutions[-1] == budget or reserve >= budget:
            break
    return min(solutions, key=lambda solution: abs(sizes @ solution - budget))


def _compute_source_quotas(classes: pa.Table) -> pa.Table:
    classes = classes.sort_by([("draw", "ascending"), ("size", "ascending")])
    quotas = fit_budget(
        classes["size"].to_numpy(),
        classes["documents"].to_numpy(),
        classes["rest"][0].as_py(),
    )
    return classes.select(["origin", "size"]).append_column("quota", pa.array(quotas))


def _plan_strata(
    counts: DataFrame,
    weight_fn: WeightFunction,
    share: float,
    max_repeats: int,
    seed: int,
) -> DataFrame:
    """Return each stratum's sampling plan: its source's size, target and full ``passes``, and its sampling cutoff.

    All documents in slices before ``cut``, plus ``extra`` documents from that slice, get one additional copy.
    """
    strata = counts.groupBy(*_STRATUM_COLUMNS).agg(
        F.sum("documents").alias("documents")
    )
    sources = counts.groupBy("origin").agg(
        F.sum(F.col("size") * F.col("documents")).alias("source_size")
    )
    budget = F.round("target").cast("long")
    passes = F.coalesce(F.floor(F.try_divide(budget, F.col("source_size"))), F.lit(0))
    sources = compute_source_targets(
        weight_fn(sources.withColumn("source", F.col("origin.source"))),
        share,
        max_repeats,
    )
    sources = sources.withColumns(
        {"passes": passes, "rest": budget - passes * F.col("source_size")}
    )

    quotas = (
        strata.filter(F.col("size") > 0)
        .join(sources.select("origin", "rest"), "origin")
        .withColumn("draw", F.xxhash64("size", F.lit(seed)))
        .groupBy("origin")
        .applyInArrow(
            _compute_source_quotas,
            "origin struct<source: string>, size long, quota long",
        )
    )
    running_total = F.sum("documents").over(
        Window.partitionBy(*_STRATUM_COLUMNS).orderBy("slice")
    )
    remaining_quota = F.coalesce("quota", F.lit(0)) - (
        running_total - F.col("documents")
    )
    slices = counts.join(quotas, list(_STRATUM_COLUMNS), "left").withColumn(
        "extra", remaining_quota
    )
    cutoff_slice = F.min(F.when(F.col("extra") < F.col("documents"), F.col("slice")))
    cutoff_quota = F.max(F.when(F.col("extra") < F.col("documents"), F.col("extra")))
    cutoffs = slices.groupBy(*_STRATUM_COLUMNS).agg(
        F.coalesce(cutoff_slice, F.lit(NUM_SLICES)).alias("cut"),
        F.coalesce(cutoff_quota, F.lit(0)).alias("extra"),
    )
    return join_dimension(
        cutoffs, sources.select("origin", "source_size", "target", "passes"), "origin"
    )


def _join_plans(rows: DataFrame, plans: DataFrame, counts: DataFrame) -> DataFrame:
    """Join each row to its stratum's plan. If too large to broadcast, add the slice to the join key to reduce skew."""
    plans = materialize(plans, "mix-plan")
    (plan_bytes,) = plans.agg(
        F.sum(F.zeroifnull(F.octet_length("origin.source")) + _PLAN_ROW_BYTES)
    ).first()
    if (plan_bytes or 0) <= BROADCAST_BYTES:
        return rows.join(F.broadcast(plans), list(_STRATUM_COLUMNS))
    slice_plans = join_dimension(counts.drop("documents"), plans, *_STRATUM_COLUMNS)
    return join_dimension(rows, slice_plans, *_STRATUM_COLUMNS, "slice")


def _with_sample_rank(rows: DataFrame) -> DataFrame:
    """Add ``place``, the row's rank by ``draw`` in its stratum. Ties are numbered per input partition to avoid skew."""
    rows = materialize(
        rows.withColumn("part", F.spark_partition_id()), "cut-slice-rows"
    )
    tie_keys = [*_STRATUM_COLUMNS, "draw", "part"]
    running_total = F.sum("count").over(
        Window.partitionBy(*_STRATUM_COLUMNS).orderBy("draw", "part")
    )
    offsets = (
        rows.groupBy(*tie_keys)
        .count()
        .select(*tie_keys, (running_total - F.col("count")).alias("before"))
    )
    local_rank = F.row_number().over(Window.partitionBy(*tie_keys).orderBy("draw"))
    return rows.join(offsets, tie_keys).withColumn(
        "place", F.col("before") + local_rank
    )


def plan_mix(
    docs: DataFrame,
    size: Column,
    weight_fn: WeightFunction,
    share: float = 1.0,
    max_repeats: int = MAX_REPEATS,
    seed: int = 42,
    id_column: str = "doc_id",
    source_column: str = "source",
) -> DataFrame:
    """Return each input ``row`` as a struct with its ``size``, ``source_size``, source ``target`` and ``copies``.

    ``weight_fn`` adds a ``weight`` for each ``source`` in a DataFrame. A null source is treated as its own source.
    Null or negative sizes count as zero; such documents are included once per full pass of their source. Duplicate
    rows and rows with a null id count as separate documents. The result is deterministic up to the order of rows
    with the same id, source and size. Empty input produces empty output. ``docs`` is scanned three times.
    """
    prepare_workers(docs.sparkSession)
    # Wrap the source in a struct to make grouping and joins null-safe.
    keyed = docs.select(
        F.struct("*").alias("row"),
        F.struct(F.col(source_column).cast("string").alias("source")).alias("origin"),
        F.greatest(size.cast("long"), F.lit(0)).alias("size"),
        F.xxhash64(id_column, F.lit(seed)).alias("draw"),
    ).withColumn("slice", F.pmod("draw", F.lit(NUM_SLICES)))
    counts = materialize(
        keyed.groupBy(*_STRATUM_COLUMNS, "slice").agg(F.count("*").alias("documents")),
        "size-counts",
    )
    planned = _join_plans(
        keyed, _plan_strata(counts, weight_fn, share, max_repeats, seed), counts
    )

    def with_copies(rows: DataFrame, is_sampled: Column) -> DataFrame:
        copies = F.col("passes") + is_sampled.cast("long")
        return rows.select(
            "row", "size", "source_size", "target", copies.alias("copies")
        )

    needs_rank = (F.col("slice") == F.col("cut")) & (F.col("extra") > 0)
    unranked = with_copies(planned.filter(~needs_rank), F.col("slice") < F.col("cut"))
    return unranked.union(
        with_copies(
            _with_sample_rank(planned.filter(needs_rank)),
            F.col("place") <= F.col("extra"),
        )
    )


def apply_mix(plan: DataFrame) -> DataFrame:
    """Repeat each row of the plan ``copies`` times and restore its original columns."""
    return plan.select(
        "row", F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))
    ).select("row.*")
