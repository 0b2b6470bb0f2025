"""Strict string parsing. Malformed input returns null instead of raising an error.

Spark's casts are lenient: they trim control characters and accept ``NaN``, ``1e3`` or a bare year.
Each parser validates the format before casting, so that such values are reported as invalid.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketlake.functions import ColumnOrName, as_column

# Regex for the accepted format of each type, ordered from narrowest type to widest.
TYPE_PATTERNS = {
    "int": r"[+-]?[0-9]+",
    "bigint": r"[+-]?[0-9]+",
    "double": r"[+-]?(?:[0-9]++\.?[0-9]*|\.[0-9]+)",
    "timestamp_ntz": r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}",
}

# The source types that each target type accepts.
COMPATIBLE_TYPES = {
    "int": ("int",),
    "bigint": ("int", "bigint"),
    "double": ("int", "bigint", "double"),
    "timestamp_ntz": ("timestamp_ntz",),
}


def is_full_match(text: ColumnOrName, pattern: str) -> Column:
    """Return whether the entire string matches ``pattern``. Unlike ``$``, this rejects a trailing newline."""
    return as_column(text).rlike(rf"\A(?:{pattern})\z")


def parse_as(text: ColumnOrName, type_name: str) -> Column:
    """Parse text as ``type_name``, which must be ``string`` or a key of ``TYPE_PATTERNS``."""
    if type_name == "string":
        return as_column(text)
    return F.when(
        is_full_match(text, TYPE_PATTERNS[type_name]),
        as_column(text).try_cast(type_name),
    )


def infer_type(text: ColumnOrName) -> Column:
    """Return the name of the first type in ``TYPE_PATTERNS`` that the text parses as, falling back to ``string``."""
    col = as_column(text)
    integer_types = (
        F.when(col.try_cast(name).isNotNull(), name) for name in ("int", "bigint")
    )
    numeric_type = F.coalesce(
        F.when(col.contains("."), "double"), *integer_types, F.lit("double")
    )
    return (
        F.when(is_full_match(col, TYPE_PATTERNS["double"]), numeric_type)
        .when(parse_as(col, "timestamp_ntz").isNotNull(), "timestamp_ntz")
        .otherwise("string")
    )


def parse_review_score(text: ColumnOrName) -> Column:
    """Parse a review score as an integer, ignoring leading and trailing spaces. The range is not validated."""
    return parse_as(F.trim(text), "int")
