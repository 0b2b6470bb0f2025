"""Helpers for building small test corpora. All texts in these tests are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_dataframe

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMN_NAMES = """
id row size count score spans base_spans fingerprint bucket block place origin slice draw copies target label terms
vector node component_id n_tokens segmentations candidate col salt words _metadata
""".split()


def generate_text(seed: int, num_words: int, vocab_size: int = 300) -> str:
    rng = random.Random(seed)
    word_ids = (int(vocab_size ** rng.random()) for _ in range(num_words))
    return " ".join(
        "w" + "".join(chr(ord("k") + int(digit)) for digit in str(word_id))
        for word_id in word_ids
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two  WORDS\n",
    "  leading and trailing  ",
    "ÉCOLE école İstanbul ß ﬁ ǅ",
    "no\u00a0break\u2003em\x1cseparator\x85next\u2028line",
    "\ufeff漢字かな 😀👩\u200d👩\u200d👧 \x00 \uffff \U0010ffff",
    "x" * 20_000,
    " " * 3_000 + "end",
    generate_text(1, 30_000),
]


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    rows = [
        (doc_id, text, "en", f"s{doc_id % 3}", text and len(text) or 0)
        for doc_id, text in enumerate(texts)
    ]
    return make_dataframe(spark, DOCUMENTS_SCHEMA, rows).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit("theirs") for name in [*CONFLICTING_COLUMN_NAMES, "dotted.name"]}
    )


def awkward_documents(spark: SparkSession) -> DataFrame:
    """Build documents with nulls, a duplicate row, an id shared by two texts and conflicting column names."""
    text = generate_text(2, 40)
    rows = [
        (1, text, "en", "a", len(text)),
        (1, text, "en", "a", len(text)),
        (2, generate_text(3, 30), None, None, None),
        (2, generate_text(4, 30), None, "b", None),
        (3, None, "en", "a", 5),
        (4, "", "en", "b", 0),
        (None, generate_text(5, 20), "en", "a", None),
        (None, None, None, None, None),
    ]
    return with_conflicting_columns(make_dataframe(spark, DOCUMENTS_SCHEMA, rows))


def run_duckdb_query(sql: str, **tables: DataFrame) -> pa.Table:
    with duckdb.connect() as connection:
        for name, df in tables.items():
            connection.register(name, df.toArrow())
        return pa.table(connection.sql(sql))


def write_corpus(folder, **tables: DataFrame) -> str:
    for name, df in tables.items():
        df.write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)
