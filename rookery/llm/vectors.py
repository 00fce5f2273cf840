"""Vectors as whole numbers, so that scores and distances are exact on every machine."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Components stay below this, so that sums of their products over hundreds of places fit into 64 bits.
LARGEST = 2**27


def whole(vector: Column, scale: int = 256) -> Column:
    """``floor(scale * x)`` of each component as ``array<int>``.

    NULL for a vector that is missing or has a component that is null, not
    finite, or beyond ``LARGEST`` when scaled.
    """
    fits = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double") * scale) < LARGEST, F.lit(False)))
    return F.when(fits, F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("int")))


def matrix(column: pa.Array, dims: int) -> np.ndarray:
    """An Arrow column of vectors with ``dims`` components each as one row per vector."""
    return np.asarray(column.flatten(), np.int64).reshape(len(column), dims)
