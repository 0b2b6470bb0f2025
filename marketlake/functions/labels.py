"""Helpers for mapping codes and numeric ranges to labels."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketlake.functions import ColumnOrName, as_column


def map_code_to_label(
    code: ColumnOrName, codes_by_label: Mapping[str, Sequence[str]]
) -> Column:
    """Map a code to its label by exact match. Return null if there is no match."""
    return F.coalesce(
        *(
            F.when(as_column(code).isin(*codes), label)
            for label, codes in codes_by_label.items()
        )
    )


def bucketize(
    value: ColumnOrName, boundaries: Sequence[float], labels: Sequence[str]
) -> Column:
    """Return the label of the bucket that contains the value, or null if the value is null.

    ``boundaries`` must be ascending, and each is the inclusive lower bound of the next bucket.
    ``labels`` must have one more element than ``boundaries``.
    """
    col = as_column(value)
    cases = (
        F.when(col < boundary, label)
        for boundary, label in zip(boundaries, labels[:-1], strict=True)
    )
    return F.coalesce(*cases, F.when(col.isNotNull(), labels[-1]))


def is_true(condition: Column) -> Column:
    """Convert a condition to a non-nullable boolean, treating null as false."""
    return F.coalesce(condition, F.lit(False))
