"""Queries that run each operator on a full table in a corpus folder, with production settings."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm import (
    backoff,
    byte_pairs,
    corpus,
    embedding_dedup,
    mixing,
    pii,
    pivot_search,
    secret_scan,
    simhash,
    spans,
    toxicity,
)
from marketlake.llm.word_blocks import build_word_blocks
from marketlake.sources.scratch import materialize

CONTEXT_TOKENS = 512
QUERY_SPACING = 50
NUM_NEIGHBOURS = 5


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each embedding's matches at cosine similarity >= 0.95, its duplicate group, and whether to keep it."""
    return embedding_dedup.find_near_duplicate_vectors(
        corpus.read(spark, folder, "embeddings")
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Compute how many words the training mix samples from each document so that every source meets its target."""
    sizes_df = corpus.documents(spark, folder).select(
        "doc_id", "source", mixing.word_count("text").alias("words")
    )
    plan_df = corpus.mix_plan(materialize(sizes_df, "sizes"), F.col("words"))
    return plan_df.select(
        "row.doc_id",
        "size",
        "source_size",
        "target",
        (F.col("size") * F.col("copies")).alias("taken"),
    )


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed a 512-token context window."""
    tokenizer = corpus.tokenizer_file(corpus.BYTE_PAIR_TOKENIZER)
    counts_df = byte_pairs.count_tokens(corpus.documents(spark, folder), tokenizer)
    return counts_df.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def piece_segmentations(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's top three SentencePiece segmentations, validated by round-trip decoding."""
    return corpus.piece_encodings(corpus.documents(spark, folder))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the exact-format spans."""
    docs = corpus.documents(spark, folder)
    return _build_span_report(
        pii.find_personal_data(docs, pii.fit_span_classifier(docs)), pii.BASE_KINDS
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity score and prediction, and whether its label was held out from training."""
    scores_df = toxicity.score_toxicity(
        corpus.documents(spark, folder), corpus.toxicity_model(spark, folder)
    )
    predicted = (F.col("score") >= toxicity.THRESHOLD).cast("int")
    return scores_df.select(
        "doc_id",
        corpus.is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def backoff_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document with a leave-one-out trigram model. Low-quality text has high perplexity."""
    blocks = build_word_blocks(corpus.documents(spark, folder))
    model = backoff.count_ngrams(blocks, min_count=2, join_blocks=True)
    scores_df = backoff.score_blocks(blocks, model, leave_own_out=True)
    count_columns = ("n_unknown", "n_unigram", "n_bigram", "n_trigram")
    return scores_df.select(
        F.col("id").alias("doc_id"),
        "n_words",
        "log10_score",
        F.pow(10.0, F.try_divide(-F.col("log10_score"), F.col("n_words"))).alias(
            "perplexity"
        ),
        *(
            F.col("words_by_order")[order].alias(name)
            for order, name in enumerate(count_columns)
        ),
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Find the five nearest neighbours of every 50th embedding by quantized inner product."""
    table = pivot_search.build_pivot_table(corpus.read(spark, folder, "embeddings"))
    query_ids = table.rows.select("id").filter(F.col("id") % QUERY_SPACING == 0)
    return pivot_search.top_inner_products(
        table, query_ids, NUM_NEIGHBOURS
    ).withColumnRenamed("id", "vec_id")


def simhash_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash and near-duplicate group, linking fingerprints within Hamming distance 4."""
    groups_df = simhash.find_near_duplicate_groups(corpus.documents(spark, folder))
    return groups_df.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def leaked_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's secret spans, with counts and a digest of the known-format spans."""
    return _build_span_report(
        secret_scan.scan_for_secrets(corpus.documents(spark, folder)),
        secret_scan.BASE_KINDS,
    )


def _build_span_report(spans_df: DataFrame, base_kinds: Iterable[str]) -> DataFrame:
    return spans_df.select(
        "doc_id",
        *(
            spans.count_spans("base_spans", kind).alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(spans.format_spans("base_spans"), 256).alias("base_sha256"),
        spans.format_spans("spans").alias("spans"),
    )
