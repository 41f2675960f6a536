"""Tables of vectors: which rows count, and their components as NumPy arrays."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable_vectors(rows: DataFrame, key: str, vector: str) -> DataFrame:
    """The rows whose ``vector`` is of the most usual length and holds finite numbers only.

    A null key takes no part, and of several rows with one key only one does.
    """
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    usual = rows.where(finite).groupBy(F.size(vector).alias("size")).count().orderBy(F.desc("count"), "size").first()
    return rows.where(finite & (F.size(vector) == (usual["size"] if usual else 0)) & F.col(key).isNotNull()).dropDuplicates([key])


def as_matrix(column: pa.Array) -> np.ndarray:
    """A column of lists of equal length as rows of doubles."""
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(column), -1)
