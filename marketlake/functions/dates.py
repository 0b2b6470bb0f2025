"""Month, duration and formatting helpers for wall-clock timestamps, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketlake.functions import ColumnOrName, as_column


def month_label(timestamp: ColumnOrName) -> Column:
    """Format a timestamp as ``yyyy-MM``."""
    return F.substring_index(as_column(timestamp).cast("date").cast("string"), "-", 2)


def month_start(timestamp: ColumnOrName) -> Column:
    """Return the first day of the timestamp's month."""
    return F.trunc(as_column(timestamp).cast("date"), "month")


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the wall-clock duration from ``start`` to ``end`` in whole seconds."""
    return (as_column(end) - as_column(start)).cast("bigint")


def format_timestamp(timestamp: ColumnOrName) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss``.

    Avoids ``date_format``, which converts through the session time zone and shifts times in a daylight-saving gap.
    """
    return F.substring_index(as_column(timestamp).cast("string"), ".", 1)
