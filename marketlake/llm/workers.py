"""Helpers for processing text in Spark's Python workers with bounded memory."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from pathlib import Path
from threading import Lock
from typing import Any
from zipfile import ZipFile

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 2**22
CHUNK_BYTES = 2**20
MAX_CACHE_KEY_LENGTH = 48

_ARCHIVE = "marketlake-tasks.zip"
_ship_lock = Lock()


def prepare_workers(spark: SparkSession) -> None:
    """Configure a session to run the library's Python tasks.

    Sets a small Arrow batch size unless one is already configured. Spark's default allows tens of
    megabytes of text per batch, and each task keeps several copies of it outside the JVM heap.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)
    _ship_library(spark)


def _ship_library(spark: SparkSession) -> None:
    """Distribute the library's source files to all current and future executors, once per application."""
    package_dir = Path(__file__).parents[1]
    sc = spark.sparkContext
    with _ship_lock:
        if not package_dir.is_dir() or any(
            path.endswith(_ARCHIVE) for path in sc.listFiles
        ):
            return
        archive_path = Path(SparkFiles.getRootDirectory(), "outgoing", _ARCHIVE)
        archive_path.parent.mkdir(exist_ok=True)
        with ZipFile(archive_path, "w", strict_timestamps=False) as archive:
            for source in package_dir.rglob("*.py"):
                archive.write(source, source.relative_to(package_dir.parent))
        sc.addPyFile(str(archive_path))


def utf8(text: Column | str) -> Column:
    """Cast text to UTF-8 bytes, treating null as an empty string."""
    return F.coalesce(text, F.lit("")).cast("binary")


def iter_chunks(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Split a batch into slices of complete texts. Each exceeds ``chunk_bytes`` by at most its last text's size."""
    lengths = pc.binary_length(texts).to_numpy().astype(np.int64)
    chunk_ids = (np.cumsum(lengths) - lengths) // chunk_bytes
    starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist()
    return (slice(start, stop) for start, stop in pairwise([*starts, len(texts)]))


def map_text_chunks(
    text: Column | str, return_type: str, func: Callable[[list[bytes]], pa.Array]
) -> Column:
    """Apply ``func`` to the UTF-8 bytes of a text column in an Arrow UDF, one chunk at a time."""
    prepare_workers(SparkSession.active())

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for chunk in iter_chunks(texts):
                yield func(texts[chunk].to_pylist())

    return F.arrow_udf(process_batches, return_type)(utf8(text))


class BoundedCache(dict):
    """Cache of ``compute`` results for up to ``capacity`` short keys (words or tuples of words).

    When full, it evicts the most recently added entries, because frequent words tend to be seen first.
    """

    def __init__(self, compute: Callable[[Sequence[str]], Any], capacity: int):
        super().__init__()
        self._compute = compute
        self._capacity = capacity

    def __missing__(self, key: Sequence[str]) -> Any:
        result = self._compute(key)
        if len(key) <= MAX_CACHE_KEY_LENGTH:
            if len(self) >= self._capacity:
                for _ in range(1 + self._capacity // 4):
                    self.popitem()
            self[key] = result
        return result
