"""From raw documents to token ids: drop toxic texts and near copies, scrub personal data, mix, and encode.

    spark-submit corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER

Each stage takes the session, the previous stage's output, and the corpus folder. All stages except the last
preserve their input columns, and empty input produces empty output. Intermediate results are written to
Parquet on shared storage, so losing an executor only requires rerunning its tasks.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm import corpus, mixing, pii, simhash, toxicity
from marketlake.session import build_session
from marketlake.sources.scratch import create_scratch_dir, scratch_scope


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by the toxicity model trained on the corpus labels.

    Null text is scored as empty text, and duplicate rows get the same result.
    """
    return toxicity.drop_toxic(docs, corpus.toxicity_model(spark, sf_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash group, keeping a single row with the lowest id.

    Null and empty texts form one group. Rows with a null id are retained.
    """
    return simhash.drop_near_duplicates(docs)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with tags and adjust ``n_chars`` by the change in length. All rows and nulls are preserved."""
    classifier = pii.fit_span_classifier(docs)
    rows = docs.select(F.struct("*").alias("row"), "text")
    redacted = pii.redact_personal_data(rows, classifier)
    length_delta = F.coalesce(F.length("text") - F.length("row.text"), F.lit(0))
    updates = {"text": F.col("text"), "n_chars": F.col("row.n_chars") + length_delta}
    return redacted.select(
        *(updates.get(name, F.col("row")[name]).alias(name) for name in docs.columns)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match the target source mix, treating null as its own source.

    Each row appears up to three times and keeps its original id.
    """
    return mixing.apply_mix(corpus.mix_plan(docs, mixing.word_count("text")))


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the best subword segmentations per row, including duplicates. Null and empty texts yield no pieces."""
    return corpus.piece_encodings(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", redact_personal_data),
    ("source_mix", mix_sources),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus ``documents`` table, cleaning up scratch tables after each stage."""
    docs = corpus.documents(spark, sf_dir)
    for name, stage in STAGES:
        output_path = f"{create_scratch_dir(spark, name)}/rows"
        with scratch_scope(spark):
            stage(spark, docs, sf_dir).write.parquet(output_path)
        docs = spark.read.parquet(output_path)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "output", help="folder for the encoded documents, which must not exist yet"
    )
    arguments = parser.parse_args()
    run(build_session("corpus-pipeline"), arguments.corpus).write.parquet(
        arguments.output
    )
