"""Preparation of vector columns that may hold nulls, odd values and mixed lengths."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_whole(vector: Column) -> Column:
    """True if the vector and all its components are there and finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & (F.size(vector) > 0), F.lit(False))


def padded(vectors: DataFrame, column: str) -> tuple[DataFrame, int]:
    """All vectors with zeros appended up to the longest one's length, and that length."""
    width = vectors.agg(F.max(F.size(column))).first()[0] or 0
    zeros = F.array_repeat(F.element_at(F.col(column), 1) * 0, F.lit(width) - F.size(column))
    return vectors.withColumn(column, F.when(F.size(column) < width, F.concat(F.col(column), zeros)).otherwise(F.col(column))), width


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """A list column of equally long vectors as rows of a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), width)
