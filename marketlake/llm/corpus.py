"""Readers for a corpus stored as Parquet tables, and production settings shared by its reports and pipeline."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm import mixing, pieces, toxicity
from marketlake.sources.tables import export_path

SOURCE_WEIGHTS = (5, 2, 1)
FOLDS = 5
ROW_GROUP_BYTES = 128 * 2**20
BYTE_PAIR_TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"


def read(spark: SparkSession, corpus_dir: str, table_name: str) -> DataFrame:
    """Read the ``documents``, ``labels`` or ``embeddings`` table."""
    return spark.read.parquet(export_path(corpus_dir, table_name))


def documents(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Read the documents table for text processing.

    A single small file may contain only one row group, so it is repartitioned for parallelism.
    """
    docs_df = read(spark, corpus_dir, "documents")
    is_small_file = docs_df.metadataColumn("_metadata")["file_size"] <= ROW_GROUP_BYTES
    if len(docs_df.inputFiles()) > 1 or docs_df.filter(is_small_file).isEmpty():
        return docs_df
    return docs_df.repartition(spark.sparkContext.defaultParallelism)


def tokenizer_file(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path to a tokenizer file. The directory defaults to the ``TOKENIZER_DIR`` environment variable."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise RuntimeError(f"set TOKENIZER_DIR to the folder that holds {filename}")
    return str(Path(tokenizer_dir, filename))


def is_held_out(id_column: str = "doc_id") -> Column:
    """Return whether a document is in the holdout fold, whose labels are excluded from training."""
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % FOLDS == 0


def toxicity_model(spark: SparkSession, corpus_dir: str) -> toxicity.ToxicityModel:
    """Fit a toxicity model on the corpus labels, excluding the holdout fold."""
    train_labels_df = read(spark, corpus_dir, "labels").filter(~is_held_out())
    return toxicity.fit_toxicity(documents(spark, corpus_dir), train_labels_df)


def mix_plan(docs_df: DataFrame, word_count: Column) -> DataFrame:
    """Plan a data mix with as many words as ``docs_df``, assigning ``SOURCE_WEIGHTS`` to sources round-robin."""
    return mixing.plan_mix(
        docs_df, word_count, mixing.round_robin_weights(SOURCE_WEIGHTS)
    )


def piece_encodings(docs_df: DataFrame) -> DataFrame:
    """Return each document's best segmentation, its next-best ``alternatives``, and whether they all round-trip."""
    encoded_df = pieces.encode(
        docs_df.select("doc_id", "text"), tokenizer_file(PIECE_MODEL)
    )
    best_segmentation = F.col("segmentations")[0]
    return encoded_df.select(
        "doc_id",
        F.size(best_segmentation["piece_ids"]).cast("long").alias("n_pieces"),
        best_segmentation["piece_ids"].alias("piece_ids"),
        best_segmentation["score"].alias("score"),
        F.slice("segmentations", 2, pieces.N_BEST).alias("alternatives"),
        (~F.array_contains("segmentations.round_trip", False)).alias("round_trip"),
    )
