"""Embedding vectors as whole numbers, whose sums and products are exact in any order."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# With components below this, squared distances and products of up to 256 components fit 64 bits.
LARGEST = 1 << 26


def usable(vector: str) -> Column:
    """Whether a vector is there and has neither missing nor infinite components nor NaN."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return F.coalesce(F.forall(F.col(vector).cast("array<double>"), finite), F.lit(False))


def whole(vector: str, scale: int) -> Column:
    """Each component x as floor(scale * x). Sizes of ``LARGEST`` and more end the job with an error."""
    scaled = F.transform(F.col(vector).cast("array<double>"), lambda x: F.floor(x * float(scale)))
    fits = F.forall(scaled, lambda x: F.abs(x) < LARGEST)
    return F.when(fits, scaled.cast("array<int>")).otherwise(
        F.raise_error(F.lit(f"vector components must stay below {LARGEST // scale}")))


def matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """A column of integer lists as rows of a matrix; shorter lists end in zeros."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    sizes = column.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    out = np.zeros((len(column), int(sizes.max(initial=0))), np.int64)
    out[np.arange(out.shape[1]) < sizes[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return out
