"""Limit disk usage for jobs whose shuffle data is several times larger than their input."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame

from marketlake.operators.frames import union_all
from marketlake.sources.scratch import materialize, shuffles_freed


def materialize_in_waves(
    parts: Iterable[DataFrame], label: str, partition_by: str | None = None
) -> DataFrame:
    """Materialize the parts sequentially and union them, keeping only one part's shuffle files on disk at a time."""

    def materialize_part(part: DataFrame) -> DataFrame:
        with shuffles_freed(part.sparkSession):
            return materialize(part, label, partition_by)

    return union_all(map(materialize_part, parts))
