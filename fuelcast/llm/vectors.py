"""Helpers for validating embedding columns and converting them to NumPy matrices."""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F


def is_valid_vector(column: str = "embedding") -> Column:
    """Check that a vector is non-null, non-zero and has only finite components. The result is never null."""
    all_finite = F.forall(column, lambda value: F.abs(value) < math.inf)
    return F.coalesce(
        all_finite & F.exists(column, lambda value: value != 0), F.lit(False)
    )


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty array of equal-length vectors to a float64 matrix with one row per vector."""
    return (
        pc.list_flatten(vectors).to_numpy().astype(np.float64).reshape(len(vectors), -1)
    )


def l2_normalize(matrix: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm. Rows must be non-zero."""
    # Rescale first so that squaring very large or very small components does not overflow or underflow.
    scaled = matrix / np.abs(matrix).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def group_by_dimension(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Split each batch by ``embedding`` dimension and yield each group with its embedding matrix."""
    for batch in batches:
        dimensions = pc.list_value_length(batch["embedding"])
        for dimension in pc.unique(dimensions):
            rows = batch.filter(pc.equal(dimensions, dimension))
            yield rows, as_matrix(rows["embedding"])
