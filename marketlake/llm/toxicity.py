"""Toxicity scoring with a factorization machine over hashed terms.

In addition to per-term weights, the model learns pairwise interactions, such as an insult combined with the
mention of a group. It is trained on a bounded sample of labelled documents; scoring is a projection over
the full text and needs no shuffle. Each score depends only on the document's text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from marketlake.llm.factorization import (
    FactorizationMachine,
    TrainingConfig,
    fit_factorization_machine,
)
from marketlake.llm.sampling import seeded_sample
from marketlake.llm.workers import map_text_chunks
from marketlake.sources.scratch import materialize

MAX_EXAMPLES = 50_000
# The vocabulary holds the terms most predictive of toxicity, plus frequent ones that may matter only in interactions.
NUM_DISCRIMINATIVE_TERMS = 8192
NUM_COMMON_TERMS = 1024
STEM_LENGTH = 5
THRESHOLD = 0.5

_WORD = re.compile(r"\w+")


def hashed_terms(text: bytes) -> np.ndarray:
    """Return the sorted, distinct 31-bit hashes of a text's case-folded words and their prefix stems."""
    words = set(_WORD.findall(text.decode(errors="replace").casefold()))
    stems = {word[:STEM_LENGTH] + "*" for word in words if len(word) > STEM_LENGTH}
    hashes = np.fromiter(
        map(xxh3_64_intdigest, map(str.encode, [*words, *stems])), np.uint64
    )
    terms = np.sort((hashes >> 33).astype(np.int32))
    return terms[np.diff(terms, prepend=-1) > 0]


def _feature_indices(terms: np.ndarray, vocabulary: np.ndarray) -> np.ndarray:
    indices = np.searchsorted(vocabulary, terms)
    indices = indices[indices < len(vocabulary)]
    return indices[vocabulary[indices] == terms[: len(indices)]].astype(np.int16)


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted factorization machine and its vocabulary of hashed terms, in feature order."""

    vocabulary: np.ndarray
    machine: FactorizationMachine

    def score(self, text: Column | str) -> Column:
        """Return the probability that the full text is toxic. Null is scored as an empty string."""
        broadcast_model = SparkSession.active().sparkContext.broadcast(self)

        def score_chunk(texts: list[bytes]) -> pa.Array:
            rows = [
                _feature_indices(hashed_terms(text), broadcast_model.value.vocabulary)
                for text in texts
            ]
            return pa.array(broadcast_model.value.machine.probabilities(rows))

        return map_text_chunks(text, "double", score_chunk)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    config: TrainingConfig = TrainingConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
) -> ToxicityModel:
    """Train on a seeded sample of at most ``max_examples`` binary (0 or 1) labels, joined to the documents by id.

    Other labels and null ids are ignored, and an id with both labels counts as toxic. Examples are deduplicated by
    terms and label, so duplicates cannot dominate training. A model trained without toxic examples rejects nothing.
    """
    valid_labels = labels.select(
        F.col(id_column).alias("id"), F.col(label_column).cast("int").alias("label")
    )
    valid_labels = valid_labels.filter(
        F.col("id").isNotNull() & F.col("label").isin(0, 1)
    )
    sample = seeded_sample(
        valid_labels.groupBy("id").agg(F.max("label").alias("label")),
        max_examples,
        config.seed,
    )
    texts = docs.select(
        F.col(id_column).alias("id"), F.col(text_column).alias("text")
    ).join(F.broadcast(sample), "id")
    terms = map_text_chunks(
        "text",
        "array<int>",
        lambda chunk: pa.array(map(hashed_terms, chunk), pa.list_(pa.int32())),
    )
    examples = materialize(
        texts.select("label", terms.alias("terms")).distinct(), "toxicity-examples"
    )
    vocabulary, prior_scales = _select_terms(examples)

    def encode_features(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array(
                [_feature_indices(row.values.to_numpy(), vocabulary) for row in batch],
                pa.list_(pa.int16()),
            )

    features = F.arrow_udf(encode_features, "array<short>")("terms")
    table = examples.select(
        "label", F.xxhash64("terms", "label").alias("draw"), features.alias("features")
    )
    table = table.toArrow().sort_by("draw")
    feature_lists = table["features"].combine_chunks()
    flat_features = feature_lists.values.to_numpy()
    rows = [
        flat_features[start:stop]
        for start, stop in pairwise(feature_lists.offsets.to_pylist())
    ]
    return ToxicityModel(
        vocabulary,
        fit_factorization_machine(
            rows, table["label"].to_numpy(), prior_scales, config
        ),
    )


def _select_terms(examples: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the vocabulary and a prior scale for each term's weight (larger means weaker regularization).

    As in Wang and Manning (2012), the scale is based on the term's log-count ratio between the classes. Here
    the ratio is shrunk for terms that occur in few toxic examples.
    """
    num_examples, num_toxic = examples.agg(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).first()
    prior = (num_toxic + 1) / (num_examples + 2)
    counts = examples.select("label", F.explode("terms").alias("term")).groupBy("term")
    counts = counts.agg(
        F.count("*").alias("texts"), F.sum("label").alias("toxic")
    ).filter(F.col("texts") > 1)
    toxic = F.col("toxic")
    clean = F.col("texts") - F.col("toxic")
    log_ratio = (
        F.greatest(F.log((toxic / prior + 2) / (clean / (1 - prior) + 2)), F.lit(0.0))
        * toxic
        / (toxic + 5)
    )
    scored = materialize(counts.withColumn("evidence", log_ratio), "term-counts")
    discriminative = scored.orderBy(
        F.desc(F.col("evidence") * F.sqrt(toxic)), "term"
    ).limit(NUM_DISCRIMINATIVE_TERMS)
    common = scored.orderBy(F.desc("texts"), "term").limit(NUM_COMMON_TERMS)
    selected = discriminative.union(common).distinct().toArrow().sort_by("term")
    return selected["term"].to_numpy(), 0.02 + selected["evidence"].to_numpy() ** 2 / 8


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text_column: str = "text"
) -> DataFrame:
    """Add a toxicity ``score`` column, replacing any existing column of that name.

    Null and empty texts are scored by the model's bias alone. Duplicate rows are kept; empty input gives empty output.
    """
    return docs.withColumn("score", model.score(text_column))


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = THRESHOLD,
    text_column: str = "text",
) -> DataFrame:
    """Return the rows that score below the threshold, unchanged."""
    return docs.filter(model.score(text_column) < threshold)
