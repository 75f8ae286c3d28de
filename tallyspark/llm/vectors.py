"""Embedding vectors as whole numbers."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SCALE = 256
#: Scaled components are cut to this size, so that sums of their products stay exact in 64 bits.
LARGEST = 1 << 26


def whole_vectors(embeddings: DataFrame, scale: int = SCALE) -> DataFrame:
    """Rows with ``vector``, floor(scale * x) of every component of ``embedding``, as array<int>.

    Left out are rows without a vec_id or a vector, and vectors that hold a
    null, NaN or infinite component. Results beyond ``LARGEST`` are cut to it;
    embeddings are far smaller.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(F.greatest(F.least(x.cast("double") * scale, F.lit(float(LARGEST))), F.lit(-float(LARGEST)))).cast("int"))
    return embeddings.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & finite).withColumn("vector", whole)


def matrix(vectors: pa.Array, width: int = 0) -> np.ndarray:
    """Vectors as the rows of a matrix; short ones, and all up to ``width``, are filled up with zeros."""
    sizes = vectors.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    width = max(width, int(sizes.max(initial=0)))
    filled = np.zeros((len(sizes), width), np.int64)
    filled[np.arange(width) < sizes[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return filled
