"""Helpers for tables of vectors."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def finite_vectors(rows: DataFrame, column: str = "embedding", limit: float = float("inf")) -> DataFrame:
    """``rows`` with the vectors in ``column`` as doubles, without those that cannot be compared.

    Left out are vectors that are null, of another length than most, or hold a component that is
    null, not finite, or not below ``limit`` in size.
    """
    usable = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < limit)
    rows = rows.withColumn(column, F.col(column).cast("array<double>")).where(F.forall(column, usable))
    length = rows.agg(F.mode(F.size(column), True)).first()[0]
    return rows.where(F.size(column) == F.lit(length or 0))


def matrix(vectors: pa.Array) -> np.ndarray:
    """A list column of equal lengths as rows of a matrix."""
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)
