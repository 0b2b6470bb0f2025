"""PII detection and redaction using exact formats plus a weakly supervised span classifier.

Regex, gazetteer and context labelers vote on every candidate span in the corpus. Spark counts the
distinct combinations of votes and features, whose cardinality is bounded. Expectation-maximisation over
those counts estimates each labeler's accuracy and produces soft labels, which are used to train a logistic
regression span classifier. The classifier is then applied as a Spark column expression.

Text is processed only in projections of Spark's built-in functions and is never shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.llm import spans, weak_labels
from marketlake.llm.pii_labelers import (
    BASE_FORMATS,
    MASK_CHAR,
    CANDIDATE_PATTERN,
    LABELERS,
    PII_PATTERNS,
    Labeler,
    candidate_kind,
)
from marketlake.llm.spans import let

BASE_KINDS = tuple(BASE_FORMATS)

# Soft label used when every labeler abstains: a loose pattern match alone is weak evidence.
PRIOR_PROBABILITY = 0.1
# Together with the candidate features, this caps the feature vectors collected to the driver at 2**20.
MAX_LABELERS = 15

# Classifier features in addition to the votes, so it can learn signals that no labeler encodes.
CANDIDATE_FEATURES: Mapping[str, Callable[[Column], Column]] = {
    "has_three_parts": lambda candidate: F.size(F.split(candidate["value"], "[ .-]"))
    >= 3,
    "opens_sentence": lambda candidate: candidate["before"].rlike(
        r"(?:^|[.!?]\s+|\n)\z"
    ),
    **{
        f"is_{spec.kind}": lambda candidate, kind=spec.kind: candidate["kind"] == kind
        for spec in PII_PATTERNS
    },
}


@dataclass(frozen=True)
class SpanClassifier:
    """A fitted span classifier, with estimated labeler accuracies and a weight per labeler and feature."""

    labelers: Sequence[Labeler]
    accuracies: Mapping[str, float]
    weights: Mapping[str, float]

    def log_odds(self, candidate: Column) -> Column:
        """Return the log-odds that a candidate is PII. Positive means more likely than not."""
        weights = F.lit(list(self.weights.values()))
        terms = F.zip_with(
            _extract_features(candidate, self.labelers),
            weights,
            lambda feature, weight: feature.cast("int") * weight,
        )
        return F.aggregate(terms, F.lit(0.0), lambda acc, term: acc + term)


def _extract_features(candidate: Column, labelers: Sequence[Labeler]) -> Column:
    return F.array(
        *(labeler.fires(candidate) for labeler in labelers),
        *(feature_fn(candidate) for feature_fn in CANDIDATE_FEATURES.values()),
    )


def base_spans(text: Column) -> Column:
    """Find email addresses, IP addresses, card numbers and international phone numbers, ordered by kind, then start."""
    spans_by_kind = [
        spans.find_spans(text, kind, pattern, is_valid)
        for kind, (pattern, is_valid) in BASE_FORMATS.items()
    ]
    # Every format requires a digit or an at sign, and one prefilter scan is cheaper than four format scans.
    return F.when(text.rlike("[0-9@]"), F.concat(*spans_by_kind)).otherwise(F.array())


def _find_candidates(text: Column, exact_spans: Column) -> Column:
    masked_text = spans.replace_spans(
        text, exact_spans, lambda _, length: F.repeat(F.lit(MASK_CHAR), length)
    )
    return F.transform(
        let(masked_text, lambda masked: spans.find_matches(masked, CANDIDATE_PATTERN)),
        lambda match: match.withField("kind", candidate_kind(match["value"])),
    )


def fit_span_classifier(
    docs: DataFrame, labelers: Sequence[Labeler] = LABELERS, text_column: str = "text"
) -> SpanClassifier:
    """Fit a classifier on the votes for all candidates in ``docs``. Labelers that never vote keep their prior weight."""
    if len(labelers) > MAX_LABELERS:
        raise ValueError(f"at most {MAX_LABELERS} labelers can be combined")
    text = F.coalesce(text_column, F.lit(""))
    candidates_df = docs.select(
        F.explode(_find_candidates(text, base_spans(text))).alias("candidate")
    )
    feature_counts = candidates_df.groupBy(
        _extract_features(F.col("candidate"), labelers).alias("features")
    ).count()
    feature_counts = sorted(feature_counts.collect())

    feature_names = [*(labeler.name for labeler in labelers), *CANDIDATE_FEATURES]
    features = np.array([row["features"] for row in feature_counts], float).reshape(
        -1, len(feature_names)
    )
    counts = np.array([row["count"] for row in feature_counts], float)
    signs = np.array([labeler.vote for labeler in labelers])
    votes = features[:, : len(labelers)] * signs
    prior_accuracies = np.array(
        [weak_labels.PRIOR_ACCURACY[labeler.vote] for labeler in labelers]
    )
    accuracies = weak_labels.estimate_accuracies(votes, counts, prior_accuracies)
    soft_labels = np.where(
        votes.any(axis=1), weak_labels.posterior(votes, accuracies), PRIOR_PROBABILITY
    )

    prior_log_odds = weak_labels.log_odds(PRIOR_PROBABILITY)
    labeler_priors = signs * (weak_labels.log_odds(accuracies) - prior_log_odds)
    feature_priors = [
        prior_log_odds if name.startswith("is_") else 0.0 for name in CANDIDATE_FEATURES
    ]
    weights = weak_labels.fit_logistic(
        features, soft_labels, counts, np.append(labeler_priors, feature_priors)
    )
    return SpanClassifier(
        labelers,
        dict(zip(feature_names, accuracies.tolist())),
        dict(zip(feature_names, weights.tolist())),
    )


def _all_spans(text: Column, exact_spans: Column, classifier: SpanClassifier) -> Column:
    accepted = F.filter(
        _find_candidates(text, exact_spans),
        lambda candidate: classifier.log_odds(candidate) > 0,
    )
    predicted_spans = F.transform(
        accepted, lambda match: spans.span(match["kind"], match["start"], match["end"])
    )
    return F.concat(exact_spans, F.sort_array(predicted_spans))


def find_personal_data(
    docs: DataFrame, classifier: SpanClassifier, text_column: str = "text"
) -> DataFrame:
    """Scan each row's full text for PII and add or overwrite the ``base_spans`` and ``spans`` columns.

    ``spans`` holds the base spans followed by the predicted spans, which are ordered by kind, then start, and never
    overlap a base span. Null and empty texts have no spans, duplicate rows are preserved, and empty input returns no rows.
    """
    text = F.coalesce(text_column, F.lit(""))
    spans_df = docs.withColumn("base_spans", base_spans(text))
    return spans_df.withColumn(
        "spans", _all_spans(text, F.col("base_spans"), classifier)
    )


def redact_personal_data(
    docs: DataFrame, classifier: SpanClassifier, text_column: str = "text"
) -> DataFrame:
    """Replace each PII span with a tag such as ``[EMAIL]``. Nulls and texts without PII are unchanged."""
    text = F.coalesce(text_column, F.lit(""))
    pii_spans = let(
        base_spans(text), lambda exact_spans: _all_spans(text, exact_spans, classifier)
    )
    return docs.withColumn(text_column, spans.redact(F.col(text_column), pii_spans))
