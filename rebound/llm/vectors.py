"""Shared steps of the vector operators: usable rows, bounded samples and packed vectors."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rebound.llm.tables import bounded_sample


def usable(vector: Column) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vector.isNotNull() & ~F.coalesce(bad, F.lit(True))


def unpack(column: pd.Series, kind: type = np.float64) -> np.ndarray:
    """A matrix from a column of packed rows of equal length."""
    return np.frombuffer(b"".join(column), kind).reshape(len(column), -1)


def pack(matrix: np.ndarray) -> list[bytes]:
    return [row.tobytes() for row in matrix]


def sample_by_length(df: DataFrame, id_col: str, vector_col: str, rows: int) -> dict[int, np.ndarray]:
    """At most this many vectors as one matrix for each vector length."""
    found = bounded_sample(df, rows, id_col).select(vector_col).toPandas()[vector_col]
    lengths = found.map(len)
    return {n: np.stack(found[lengths == n].tolist()).astype(np.float64) for n in sorted(lengths.unique())}
