"""Secret detection using known formats and sliding-window Shannon entropy.

The scan is a projection of Spark's built-in functions: no Python runs on the executors, nothing is
shuffled, and failed tasks can safely be retried.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.llm import spans
from marketlake.llm.spans import let

BASE_KINDS = ("assign", "access", "hex")
ENTROPY_WINDOW = 20

ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']? *+[:=] *+["']?([A-Za-z0-9+/_.=-]+)"""
MIN_ASSIGNED_VALUE_LENGTH = 6
ACCESS_KEY_PATTERN = r"AKIA[A-Z0-9]{16,}"
HEX_PATTERN = r"[0-9a-f]{24,}"

_CANDIDATE_PATTERN = (
    rf"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{{{ENTROPY_WINDOW},}}+={{0,2}}"
)


@dataclass(frozen=True)
class CharacterClass:
    """An alphabet used by secrets, and the entropy threshold in bits per character at which a window is flagged."""

    name: str
    alphabet: str
    min_entropy: float


# Ordered by alphabet size. About 97% of random 24-character strings reach their class's threshold in some window.
CHARACTER_CLASSES = (
    CharacterClass("hex", digits + "abcdef", 3.1),
    CharacterClass("hex", digits + "ABCDEF", 3.1),
    CharacterClass("base36", digits + ascii_lowercase, 3.6),
    CharacterClass("base36", digits + ascii_uppercase, 3.6),
    CharacterClass("base64", digits + ascii_letters + "+/_-=", 3.85),
)

# High-entropy false positives: identifiers and paths made of words, numbers, UUIDs,
# integrity hashes, placeholders and keyboard sequences.
ALLOWED_VALUES = (
    r"^(?:[A-Z]?[a-z]{2,}+|[A-Z]{2,}+(?![a-z])|[vV]?[0-9]{1,4}+(?![A-Za-z0-9])|[/_+-])++=*$",
    r"^[0-9/_+=-]+$",
    r"(?i)^[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}$",
    r"^sha(?:1|256|384|512)-",
    r"(?i)example|placeholder|changeme|redacted|dummy|x{6}",
    r"(?i)0123456789|abcdefghij|qwertyuiop",
)
# Prefixes that immediately precede embedded files, checksums and public keys.
ALLOWED_CONTEXTS = (
    r";base64,\z",
    r"(?i)\b(?:commit|checksum|md5|sha-?(?:1|256|512))\W{1,3}\z",
    r"\bssh-(?:rsa|ed25519) \z",
)


def peak_entropy(
    value: Column, alphabet: Column, window: int = ENTROPY_WINDOW
) -> Column:
    """Return the maximum sliding-window Shannon entropy, in bits per character, of a string over ``alphabet``.

    The entropy is log2(window) - sum(c * log2(c)) / window over the character counts c. Each step changes
    only two counts, so the sum is updated incrementally. Strings shorter than ``window`` return null.
    """
    entropy_terms = [
        count * math.log2(count) if count else 0.0 for count in range(window + 2)
    ]
    term_deltas = F.lit(
        [curr - prev for prev, curr in zip(entropy_terms, entropy_terms[1:])]
    )

    def slide_window(state: Column, step: Column) -> Column:
        counts = state["counts"]
        entering = step["entering"]
        leaving = step["leaving"]
        increment = term_deltas[counts[entering]]
        decrement = F.when(leaving >= 0, term_deltas[counts[leaving] - 1]).otherwise(
            0.0
        )
        total = state["total"] + F.when(entering == leaving, 0.0).otherwise(
            increment - decrement
        )
        updated_counts = F.transform(
            counts,
            lambda count, symbol: count
            + (symbol == entering).cast("int")
            - (symbol == leaving).cast("int"),
        )
        min_total = F.least(state["least"], F.when(step["is_full"], total))
        return F.struct(
            updated_counts.alias("counts"),
            total.alias("total"),
            min_total.alias("least"),
        )

    def build_steps(symbols: Column) -> Column:
        return F.transform(
            symbols,
            lambda symbol, index: F.struct(
                symbol.alias("entering"),
                F.coalesce(F.get(symbols, index - window), F.lit(-1)).alias("leaving"),
                (index >= window - 1).alias("is_full"),
            ),
        )

    symbols = F.transform(
        F.split(value, ""), lambda character: F.position(character, alphabet) - 1
    )
    initial_state = F.struct(
        F.array_repeat(F.lit(0), F.length(alphabet)).alias("counts"),
        F.lit(0.0).alias("total"),
        F.lit(None).cast("double").alias("least"),
    )
    return F.aggregate(
        let(symbols, build_steps),
        initial_state,
        slide_window,
        lambda state: math.log2(window) - state["least"] / window,
    )


def base_spans(text: Column) -> Column:
    """Find secret assignments (name and value), access key ids and long hex strings, ordered by start offset."""

    def has_long_value(assignment: Column) -> Column:
        return (
            F.length(F.regexp_extract(assignment, ASSIGNMENT_PATTERN, 2))
            >= MIN_ASSIGNED_VALUE_LENGTH
        )

    assignments = spans.find_spans(text, "assign", ASSIGNMENT_PATTERN, has_long_value)
    access_keys = spans.find_spans(text, "access", ACCESS_KEY_PATTERN)
    hex_strings = spans.find_spans(text, "hex", HEX_PATTERN)
    return spans.sort_by_start(F.concat(assignments, access_keys, hex_strings))


def entropy_spans(
    text: Column,
    allowed_values: Sequence[str] = ALLOWED_VALUES,
    allowed_contexts: Sequence[str] = ALLOWED_CONTEXTS,
) -> Column:
    """Find strings that reach the entropy threshold of their narrowest character class and are not allow-listed."""

    def is_not_allowlisted(match: Column) -> Column:
        allowlist_checks = [
            *map(match["value"].rlike, allowed_values),
            *map(match["before"].rlike, allowed_contexts),
        ]
        return F.coalesce(
            *(F.when(is_allowed, False) for is_allowed in allowlist_checks), F.lit(True)
        )

    def detect_char_class(value: Column) -> Column:
        def match_char_class(char_class: CharacterClass) -> Column:
            fields = (
                F.lit(constant).alias(name)
                for name, constant in vars(char_class).items()
            )
            return F.when(
                F.translate(value, char_class.alphabet, "") == "", F.struct(*fields)
            )

        return F.coalesce(*map(match_char_class, CHARACTER_CLASSES))

    def to_entropy_span(match: Column) -> Column:
        def apply_threshold(char_class: Column) -> Column:
            span = spans.span(
                F.concat(F.lit("entropy_"), char_class["name"]),
                match["start"],
                match["end"],
            )
            return F.when(
                peak_entropy(match["value"], char_class["alphabet"])
                >= char_class["min_entropy"],
                span,
            )

        return let(detect_char_class(match["value"]), apply_threshold)

    return F.array_compact(
        F.transform(
            F.filter(spans.find_matches(text, _CANDIDATE_PATTERN), is_not_allowlisted),
            to_entropy_span,
        )
    )


def scan_for_secrets(
    docs: DataFrame,
    allowed_values: Sequence[str] = ALLOWED_VALUES,
    allowed_contexts: Sequence[str] = ALLOWED_CONTEXTS,
    text_column: str = "text",
) -> DataFrame:
    """Scan each row's full text for secrets and add or overwrite ``base_spans`` (known formats) and ``spans`` (all).

    Spans of different kinds may overlap, and the allow-lists never suppress a base span. Null and empty
    texts have no spans, duplicate rows are preserved, and empty input returns no rows.
    """
    text = F.coalesce(text_column, F.lit(""))
    spans_df = docs.withColumns(
        {
            "base_spans": base_spans(text),
            "spans": entropy_spans(text, allowed_values, allowed_contexts),
        }
    )
    return spans_df.withColumn(
        "spans", spans.sort_by_start(F.concat("base_spans", "spans"))
    )
