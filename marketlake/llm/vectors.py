"""Shared helpers for embedding operators: vector validation in Spark and matrix conversion in tasks."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.llm.sampling import seeded_sample


def deduplicate_by_id(df: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """Return one ``vector`` per ``id``, keeping the maximum among duplicates. Rows with a null id are dropped."""
    vectors = df.select(
        F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("vector")
    )
    return (
        vectors.dropna(subset=["id"]).groupBy("id").agg(F.max("vector").alias("vector"))
    )


def is_finite(vector: Column | str) -> Column:
    """Check that the vector is non-null and all its components are finite numbers."""
    return F.coalesce(
        F.forall(vector, lambda component: F.abs(component.cast("double")) < math.inf),
        F.lit(False),
    )


def get_matrix_shape(vectors: DataFrame) -> tuple[int, int]:
    """Return the number of vectors and the matrix width needed to hold them."""
    num_rows, width = vectors.agg(F.count("*"), F.max(F.size("vector"))).first()
    return num_rows, width or 1


def as_matrix(
    vectors: pa.Array | pa.ChunkedArray, width: int, dtype: type = np.float64
) -> np.ndarray:
    """Convert Arrow vectors to a matrix with one row per vector, zero-padding shorter vectors."""
    matrix = np.zeros((len(vectors), width), dtype)
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix[np.arange(width) < lengths[:, None]] = pc.list_flatten(vectors).to_numpy()
    return matrix


def as_lists(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )


def sample_matrix(
    vectors: DataFrame, max_rows: int, width: int, seed: int
) -> np.ndarray:
    """Collect a deterministic sample of at most ``max_rows`` vectors as a matrix, independent of partitioning."""
    sample = seeded_sample(vectors, max_rows, seed).select("vector")
    return as_matrix(
        pa.array([row.vector for row in sample.collect()], pa.list_(pa.float64())),
        width,
    )
