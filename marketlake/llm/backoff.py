"""N-gram language model scoring with stupid backoff (Brants et al., 2007), implemented as a count, join and sum.

1. Count the n-grams of all orders into a single table, partitioned by n-gram hash.
2. Explode the documents into n-grams, partition them the same way, and join them to the count table.
3. Score each word using its longest matching n-gram, and sum the log scores per document.

Each word produces several n-grams, so they are batched for the shuffle instead of sent as one row each.
Documents are packed into blocks. Each block emits its distinct n-grams as one array per hash bucket and
receives the counts in the same order. Deduplicating within a block also eliminates skew: the most frequent
n-gram costs the same as one that occurs once per block. N-grams are keyed by 63-bit hashes, so counts are
exact except for hash collisions.

When scoring the training documents, step 1 has already shuffled their n-grams to the buckets. Each bucket
can then be joined as soon as it is counted, so the n-grams are shuffled only once.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from marketlake.llm.waves import materialize_in_waves
from marketlake.llm.word_blocks import WordBlock
from marketlake.operators.frames import spread
from marketlake.session import SHUFFLE_PARTITIONS

NGRAM_ORDER = 3
DISCOUNT = 0.4
NGRAMS_PER_BUCKET = 2**21
# With only one or two buckets per task, some tasks would by chance get several times the work of others.
# To balance the load on a small corpus, split each bucket into at most MAX_BUCKET_PARTS smaller buckets.
BUCKETS_PER_TASK, MAX_BUCKET_PARTS = 4, 8
NUM_WAVES = 4

_COUNTS_SCHEMA = "bucket long, ngram long, count long"
_SCORES_SCHEMA = "id long, n_words long, log10_score double, words_by_order array<long>"


@dataclass(frozen=True)
class JoinedCounts:
    """Materialized join of ``blocks`` to the count table.

    ``rows`` holds the ``counts`` for each block and bucket, partitioned by the block's ``wave``.
    """

    blocks: DataFrame
    rows: DataFrame
    waves: int


@dataclass(frozen=True)
class NgramModel:
    """N-gram model backed by a materialized count table.

    ``counts`` has columns ``bucket``, ``ngram`` and ``count``. ``words`` is the training corpus's total word count.
    """

    counts: DataFrame
    order: int
    buckets: int
    words: int
    min_count: int
    joined: JoinedCounts | None = None


def _explode_ngrams(
    blocks_df: DataFrame, order: int, n_buckets: int, wave: int, waves: int
) -> DataFrame:
    """Return a row per ``block`` and ``bucket`` in the wave, with sorted distinct ``ngrams`` and their ``counts``."""
    start_bucket, end_bucket = _bucket_range(wave, waves, n_buckets)
    width = 2**63 // n_buckets + 1

    def explode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in WordBlock.read(batches):
            wave_hashes = [
                np.compress(
                    is_complete
                    & (hashes >= start_bucket * width)
                    & (hashes < end_bucket * width),
                    hashes,
                )
                for hashes, is_complete in block.ngrams(order)
            ]
            ngrams, counts = np.unique(np.concatenate(wave_hashes), return_counts=True)
            bucket_ids = (ngrams.view(np.uint64) // width).view(np.int64)
            offsets = np.flatnonzero(np.diff(bucket_ids, prepend=-1))
            packed_columns = [
                _pack_int64(values, np.append(offsets, len(ngrams)))
                for values in (ngrams, counts)
            ]
            columns = [
                np.full(len(offsets), block.number),
                bucket_ids[offsets],
                *packed_columns,
            ]
            yield pa.record_batch(columns, ["block", "bucket", "ngrams", "counts"])

    return blocks_df.mapInArrow(
        explode, "block long, bucket long, ngrams binary, counts binary"
    )


def _num_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get(SHUFFLE_PARTITIONS))


def _bucket_range(wave: int, waves: int, n_buckets: int) -> tuple[int, int]:
    return wave * n_buckets // waves, (wave + 1) * n_buckets // waves


def _num_salts(
    n_ngrams: int, n_blocks: int, n_buckets: int, ngrams_per_bucket: int
) -> int:
    """Return the number of salts to split each bucket across.

    Salting prevents oversized groups when the input is much larger than the model or has very many blocks.
    """
    return max(1, math.ceil(max(n_ngrams / n_buckets, n_blocks) / ngrams_per_bucket))


def _num_block_waves(waves: int, n_blocks: int, n_tasks: int) -> int:
    """Cap the number of waves based on the number of blocks.

    Each block runs in a single task, so a wave with fewer blocks than tasks would underutilize the cluster.
    """
    return max(1, min(waves, math.ceil(n_blocks / n_tasks)))


def _wave_of_block(waves: int) -> Column:
    return F.pmod(F.xxhash64("block"), F.lit(waves))


def _pack_int64(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack slices of an int64 array into binary values, which Spark shuffles without per-element overhead."""
    buffers = [None, pa.py_buffer(offsets * values.itemsize), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def _unpack_int64(cells: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(cells.to_numpy(zero_copy_only=False)), np.int64)


def count_ngrams(
    blocks_df: DataFrame,
    order: int = NGRAM_ORDER,
    min_count: int = 1,
    waves: int = NUM_WAVES,
    ngrams_per_bucket: int = NGRAMS_PER_BUCKET,
    *,
    join_blocks: bool = False,
) -> NgramModel:
    """Count all n-grams of up to ``order`` words and materialize those that occur at least ``min_count`` times.

    ``blocks_df`` is the output of ``build_word_blocks``. With ``join_blocks``, the blocks are joined to the counts
    in the same pass, so ``score_blocks`` can skip that join for them.
    """
    n_blocks, n_words = blocks_df.agg(
        F.count("*"), F.zeroifnull(F.sum("n_words"))
    ).first()
    n_buckets = max(1, math.ceil(n_words * order / ngrams_per_bucket))
    waves = min(waves, n_buckets)
    n_buckets = max(
        n_buckets,
        min(
            waves * BUCKETS_PER_TASK * _num_shuffle_partitions(blocks_df),
            n_buckets * MAX_BUCKET_PARTS,
        ),
    )

    def sum_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ngrams = counts = np.empty(0, np.int64)
        for batch in batches:
            ngrams, inverse = np.unique(
                np.append(ngrams, _unpack_int64(batch["ngrams"])), return_inverse=True
            )
            counts = np.bincount(
                inverse, np.append(counts, _unpack_int64(batch["counts"]))
            ).astype(np.int64)
        bucket_ids = np.full(len(ngrams), batch["bucket"][0].as_py())
        yield pa.record_batch(
            {"bucket": bucket_ids, "ngram": ngrams, "count": counts}
        ).filter(counts >= min_count)

    def sum_and_join_counts(cells: pa.Table) -> pa.Table:
        table = pa.Table.from_batches(sum_counts(iter(cells.to_batches())))
        return pa.concat_tables(
            [table, _join_counts(cells, table)], promote_options="default"
        )

    def group_by_bucket(wave: int) -> GroupedData:
        # Buckets are equal in size, so assign them round-robin. Hash partitioning would double some tasks' load.
        ngrams_df = _explode_ngrams(
            blocks_df, order, n_buckets, wave, waves
        ).withColumn("turn", F.col("bucket").cast("int"))
        return ngrams_df.repartitionById(
            _num_shuffle_partitions(blocks_df), "turn"
        ).groupBy("turn")

    if (
        not join_blocks
        or _num_salts(n_words * order, n_blocks, n_buckets, ngrams_per_bucket) > 1
    ):
        wave_dfs = (
            group_by_bucket(wave).applyInArrow(sum_counts, _COUNTS_SCHEMA)
            for wave in range(waves)
        )
        return NgramModel(
            materialize_in_waves(wave_dfs, "ngram-counts"),
            order,
            n_buckets,
            n_words,
            min_count,
        )

    block_waves = _num_block_waves(waves, n_blocks, _num_shuffle_partitions(blocks_df))

    def count_and_join(wave: int) -> DataFrame:
        # Count table rows have a null block and wave, so they are written to a separate partition.
        combined_df = group_by_bucket(wave).applyInArrow(
            sum_and_join_counts, f"{_COUNTS_SCHEMA}, block long, counts array<long>"
        )
        return combined_df.withColumn(
            "wave", F.when(F.col("block").isNotNull(), _wave_of_block(block_waves))
        )

    materialized_df = materialize_in_waves(
        map(count_and_join, range(waves)), "ngram-counts", "wave"
    )
    counts_df = materialized_df.filter(F.col("wave").isNull()).select(
        "bucket", "ngram", "count"
    )
    joined_df = materialized_df.filter(F.col("wave").isNotNull()).select(
        "block", "bucket", "counts", "wave"
    )
    return NgramModel(
        counts_df,
        order,
        n_buckets,
        n_words,
        min_count,
        JoinedCounts(blocks_df, joined_df, block_waves),
    )


def _join_counts(cells: pa.Table, table: pa.Table) -> pa.Table:
    """Left-join the exploded n-grams of one bucket to the same bucket of the count table."""
    match_indices = pc.index_in(
        _unpack_int64(cells["ngrams"]), table["ngram"].combine_chunks()
    )
    counts = table["count"].take(match_indices).fill_null(0).to_numpy()
    offsets = np.append(
        0, np.cumsum(pc.binary_length(cells["ngrams"]).to_numpy() // counts.itemsize)
    )
    return cells.select(["block", "bucket"]).append_column(
        "counts", pa.ListArray.from_arrays(offsets, counts)
    )


def _join_blocks(
    blocks_df: DataFrame, model: NgramModel, waves: int, ngrams_per_bucket: int
) -> JoinedCounts:
    """Join the n-grams of arbitrary blocks to the model's count table by bucket and materialize the result."""
    n_blocks, n_words = blocks_df.agg(F.count("*"), F.sum("n_words")).first()
    n_ngrams = (n_words or 0) * model.order
    n_salts = _num_salts(n_ngrams, n_blocks, model.buckets, ngrams_per_bucket)
    waves = max(1, min(waves, math.ceil(n_ngrams / ngrams_per_bucket)))

    def join_wave(wave: int) -> DataFrame:
        start_bucket, end_bucket = _bucket_range(wave, waves, model.buckets)
        ngrams_df = _explode_ngrams(
            blocks_df, model.order, model.buckets, wave, waves
        ).drop("counts")
        ngrams_df = ngrams_df.withColumn(
            "salt", F.pmod(F.hash("block"), F.lit(n_salts))
        )
        counts_df = model.counts.filter(
            (F.col("bucket") >= start_bucket) & (F.col("bucket") < end_bucket)
        )
        counts_df = counts_df.withColumn(
            "salt", F.explode(F.sequence(F.lit(0), F.lit(n_salts - 1)))
        )
        left, right = (
            spread(df, "bucket", "salt").groupBy("bucket", "salt")
            for df in (ngrams_df, counts_df)
        )
        return left.cogroup(right).applyInArrow(
            _join_counts, "block long, bucket long, counts array<long>"
        )

    block_waves = _num_block_waves(waves, n_blocks, _num_shuffle_partitions(blocks_df))
    wave_dfs = (
        join_wave(wave).withColumn("wave", _wave_of_block(block_waves))
        for wave in range(waves)
    )
    return JoinedCounts(
        blocks_df, materialize_in_waves(wave_dfs, "joined-counts", "wave"), block_waves
    )


def score_blocks(
    blocks_df: DataFrame,
    model: NgramModel,
    leave_own_out: bool = False,
    discount: float = DISCOUNT,
    waves: int = NUM_WAVES,
    ngrams_per_bucket: int = NGRAMS_PER_BUCKET,
) -> DataFrame:
    """Score each document with stupid backoff.

    Returns ``id``, ``n_words``, ``log10_score`` (summed over the words) and ``words_by_order`` (the number of
    words matched at each n-gram order, starting at 0 for unknown words).

    A word's score is the count of its longest matching n-gram divided by the count of that n-gram's context,
    multiplied by ``discount`` for each backoff step. An out-of-vocabulary word gets a count of one and one extra
    discount. The first words of a document use shorter contexts without penalty. Empty documents score zero.

    If the model was trained on the same blocks, ``leave_own_out`` subtracts each document's own n-grams from
    the counts (leave-one-out), so it cannot inflate its own score. Singleton n-grams then have no effect and
    can be pruned.
    """
    if leave_own_out and model.min_count > 2:
        raise ValueError("leaving documents out needs all n-grams that were seen twice")
    order, n_train_words, joined = model.order, model.words, model.joined
    if joined is None or joined.blocks is not blocks_df:
        joined = _join_blocks(blocks_df, model, waves, ngrams_per_bucket)

    def score_group(block_table: pa.Table, counts_table: pa.Table) -> pa.Table:
        (block,) = WordBlock.read(block_table.to_batches())
        counts = pc.list_flatten(counts_table.sort_by("bucket")["counts"]).to_numpy()
        return _score_block(
            block, counts, order, n_train_words, leave_own_out, discount
        )

    def score_wave(wave: int) -> DataFrame:
        input_dfs = (
            blocks_df.filter(_wave_of_block(joined.waves) == wave),
            joined.rows.filter(F.col("wave") == wave),
        )
        grouped_blocks, grouped_counts = (
            spread(df, "block").groupBy("block") for df in input_dfs
        )
        return grouped_blocks.cogroup(grouped_counts).applyInArrow(
            score_group, _SCORES_SCHEMA
        )

    return materialize_in_waves(map(score_wave, range(joined.waves)), "backoff-scores")


def _occurrences(block: WordBlock, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each n-gram occurrence's dense rank by hash and its flat index into an ``(order, n_words)`` array.

    Results are sorted by rank, then index. The ranks index into the block's joined counts.
    """
    hashes = np.concatenate(
        [
            np.where(is_complete, hashes, -1)
            for hashes, is_complete in block.ngrams(order)
        ]
    )
    flat_indices = np.argsort(hashes)[np.count_nonzero(hashes < 0) :]
    keys = np.cumsum(np.diff(hashes[flat_indices], prepend=-1) > 0) - 1
    keys <<= 32
    keys |= flat_indices
    keys.sort()
    return (keys >> 32).astype(np.int32), keys.astype(np.int32)


def _counts_by_word(
    block: WordBlock, ngram_counts: np.ndarray, order: int, leave_own_out: bool
) -> np.ndarray:
    """Return the count of the n-gram ending at each word, per order, or zero if it would start before the document."""
    ranks, flat_indices = _occurrences(block, order)
    matched_counts = ngram_counts[ranks]
    if leave_own_out:
        doc_indices = block.document_of_word[flat_indices % max(len(block.words), 1)]
        is_run_start = (np.diff(ranks, prepend=-1) != 0) | (
            np.diff(doc_indices, prepend=-1) != 0
        )
        run_ids = np.cumsum(is_run_start, dtype=np.int32)
        matched_counts -= np.bincount(run_ids).astype(np.int32)[run_ids]
    counts = np.zeros((order, len(block.words)), np.int64)
    counts.ravel()[flat_indices] = np.maximum(matched_counts, 0, out=matched_counts)
    return counts


def _score_block(
    block: WordBlock,
    ngram_counts: np.ndarray,
    order: int,
    n_train_words: int,
    leave_own_out: bool,
    discount: float,
) -> pa.Table:
    counts_by_order = _counts_by_word(block, ngram_counts, order, leave_own_out)
    doc_indices = block.document_of_word
    n_docs = len(block.lengths)
    context_counts = np.maximum(
        n_train_words - leave_own_out * block.lengths[doc_indices], 1
    )
    relative_freq = 1 / context_counts
    matched_order = np.zeros(len(doc_indices), np.int64)
    for ngram_order, counts in enumerate(counts_by_order, start=1):
        is_known = (counts > 0) & (context_counts > 0)
        np.divide(counts, context_counts, out=relative_freq, where=is_known)
        matched_order[is_known] = ngram_order
        context_counts = np.roll(counts, 1)
    backoff_steps = np.minimum(block.place_in_document + 1, order) - matched_order
    scores = np.bincount(
        doc_indices,
        np.log10(relative_freq) + backoff_steps * math.log10(discount),
        n_docs,
    )
    order_histogram = np.bincount(
        doc_indices * (order + 1) + matched_order, minlength=n_docs * (order + 1)
    )
    words_by_order = pa.ListArray.from_arrays(
        np.arange(n_docs + 1) * (order + 1), order_histogram
    )
    columns = [block.ids, block.lengths, scores.astype(np.float64), words_by_order]
    return pa.table(columns, ["id", "n_words", "log10_score", "words_by_order"])
