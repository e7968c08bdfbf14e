"""Shared steps of the operators on embedding columns."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F


def usable(df: DataFrame, vector: str) -> DataFrame:
    """The rows whose vector is not null, not all zero and holds neither null nor non-finite components."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return df.where(F.forall(vector, finite) & F.exists(vector, lambda x: x != 0))


def matrix(column: pa.Array) -> np.ndarray:
    """A list column as a matrix in double precision; all its vectors have one length."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
