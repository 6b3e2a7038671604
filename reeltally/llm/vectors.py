"""Vectors of whole Arrow list columns as numpy matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(vector: Column) -> Column:
    """True for vectors that are there and hold numbers only: no null, NaN or infinity."""
    return vector.isNotNull() & F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < F.lit(float("inf"))))


def matrix(column: pa.Array, size: int) -> np.ndarray:
    """A list column as a matrix of doubles; vectors shorter than ``size`` end in zeros."""
    lengths = pc.list_value_length(column).to_numpy(zero_copy_only=False).astype(np.int64)
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    if (lengths == size).all():
        return values.reshape(len(column), size)
    rows = np.zeros((len(column), size))
    rows[np.arange(size) < lengths[:, None]] = values
    return rows
