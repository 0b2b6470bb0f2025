"""Find, format and replace text spans using only Spark's built-in functions.

A span is a struct of ``kind``, ``start`` and ``end``, with zero-based, end-exclusive code point offsets.
The spans of a text are stored in one array in the same row, so no shuffle is needed. No function here rescans
the text for each span, so the cost stays close to linear in the text length even with very many spans.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

CONTEXT_CHARACTERS = 40


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and bind it in ``body``. Spark does not eliminate common subexpressions in lambdas."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an array with an associative function (Hillis and Steele, 1986)."""

    def scan_step(acc: Column, step: Column) -> Column:
        offset = F.pow(F.lit(2), step).cast("int")
        return F.transform(
            acc,
            lambda x, i: F.when(i < offset, x).otherwise(combine(acc[i - offset], x)),
        )

    def scan(array: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(0), F.length(F.bin(F.size(array))) - 1), array, scan_step
        )

    return let(values, scan)


def find_matches(text: Column, pattern: str) -> Column:
    """Return the leftmost, non-overlapping matches of ``pattern``, which must not match the empty string.

    Each match has ``start``, ``end`` and ``value``, plus ``before`` and ``after`` context cut off at adjacent matches.
    """

    def build_matches(values: Column, gaps: Column) -> Column:
        def build_match(end: Column, i: Column) -> Column:
            return F.struct(
                (end - F.length(values[i])).alias("start"),
                end.alias("end"),
                values[i].alias("value"),
                F.right(gaps[i], F.lit(CONTEXT_CHARACTERS)).alias("before"),
                F.left(gaps[i + 1], F.lit(CONTEXT_CHARACTERS)).alias("after"),
            )

        segment_lengths = F.transform(
            values, lambda value, i: F.length(gaps[i]) + F.length(value)
        )
        return F.transform(
            prefix_scan(segment_lengths, lambda acc, x: acc + x), build_match
        )

    def locate_matches(values: Column) -> Column:
        gaps = F.when(F.size(values) > 0, F.split(text, pattern))
        return let(gaps, lambda bound_gaps: build_matches(values, bound_gaps))

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), locate_matches)


def span(kind: Column, start: Column, end: Column) -> Column:
    """Build a span struct."""
    return F.struct(kind.alias("kind"), start.alias("start"), end.alias("end"))


def find_spans(
    text: Column,
    kind: str,
    pattern: str,
    is_valid: Callable[[Column], Column] | None = None,
) -> Column:
    """Return a span for each valid match from ``find_matches``. The text of a rejected match is not rescanned."""
    matches = find_matches(text, pattern)
    if is_valid:
        matches = F.filter(matches, lambda match: is_valid(match["value"]))
    return F.transform(
        matches, lambda match: span(F.lit(kind), match["start"], match["end"])
    )


def sort_by_start(spans: Column) -> Column:
    """Sort spans by start offset. The sort is stable."""
    keyed = F.transform(
        spans, lambda s, i: F.struct(s["start"], i.alias("place"), s.alias("span"))
    )
    return F.transform(F.sort_array(keyed), lambda entry: entry["span"])


def count_spans(spans: Column | str, kind: str) -> Column:
    """Count the spans of the given kind."""
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def format_spans(spans: Column | str) -> Column:
    """Format spans as a comma-separated list of ``kind:start:end``."""
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])),
        ",",
    )


def replace_spans(
    text: Column, spans: Column, replacement: Callable[[Column, Column], Column]
) -> Column:
    """Replace each span in the text with ``replacement(kind, length)``.

    A span that overlaps earlier spans replaces only the characters they do not already cover.
    """

    def build_output(utf32: Column, sorted_spans: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            # The decoder strips one byte order mark, so prepend one to preserve a leading U+FEFF in the slice.
            code_points = F.substring(
                utf32, 4 * start + 1, 4 * F.greatest(end - start, F.lit(0))
            )
            return F.decode(F.concat(F.unhex(F.lit("0000FEFF")), code_points), "UTF-32")

        def build_segment(s: Column, i: Column) -> Column:
            prev_end = F.coalesce(F.get(max_ends, i - 1), F.lit(0))
            length = s["end"] - F.greatest(s["start"], prev_end)
            return F.when(
                length > 0,
                F.concat(
                    slice_text(prev_end, s["start"]), replacement(s["kind"], length)
                ),
            )

        suffix = slice_text(
            F.element_at(max_ends, -1), (F.length(utf32) / 4).cast("int")
        )
        return F.concat(
            F.array_join(F.transform(sorted_spans, build_segment), ""), suffix
        )

    def apply_replacements(sorted_spans: Column) -> Column:
        # A fixed-width encoding allows constant-time access by offset.
        utf32 = F.encode(F.make_valid_utf8(text), "UTF-32")
        max_ends = prefix_scan(
            F.transform(sorted_spans, lambda s: s["end"]), F.greatest
        )
        replaced = let(
            utf32,
            lambda encoded: let(
                max_ends, lambda ends: build_output(encoded, sorted_spans, ends)
            ),
        )
        return F.when(F.size(sorted_spans) > 0, replaced).otherwise(text)

    return let(sort_by_start(spans), apply_replacements)


def redact(text: Column, spans: Column) -> Column:
    """Replace each span with a tag such as ``[EMAIL]``. Null text stays null."""
    return replace_spans(
        text, spans, lambda kind, _: F.concat(F.lit("["), F.upper(kind), F.lit("]"))
    )
