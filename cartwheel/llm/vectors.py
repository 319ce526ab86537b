"""Embedding vectors as whole numbers, and in tasks as matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SCALE = 256


def whole_vectors(df: DataFrame, column: str = "embedding", scale: int = SCALE) -> DataFrame:
    """Turn the vectors into long values, each floor(scale * component).

    Rows whose vector is null or holds a null, NaN or infinite component are left out.
    """
    value = F.col(column).cast("array<double>")
    finite = F.forall(value, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))), F.lit(False)))
    return df.where(finite).withColumn(column, F.transform(value, lambda x: F.floor(x * scale).cast("long")))


def matrix(column: pa.Array, dtype=np.int64) -> np.ndarray:
    """A list column as a matrix with one row per vector; shorter vectors end in zeros."""
    sizes = column.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    values = column.flatten().to_numpy(zero_copy_only=False).astype(dtype, copy=False)
    width = int(sizes.max(initial=0))
    if (sizes == width).all():
        return values.reshape(len(sizes), width)
    out = np.zeros((len(sizes), width), dtype)
    out[np.arange(width) < sizes[:, None]] = values
    return out
