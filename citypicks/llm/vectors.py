"""Helpers for tables of embedding vectors (vec_id, embedding)."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable(vectors: DataFrame) -> tuple[DataFrame, int, int]:
    """The rows that can be compared, all of one dimension; their number and that dimension.

    Vectors that are null, empty, zero, or hold null or non-finite components are
    left out, as are rows without vec_id.  Shorter vectors are filled up with zeros.
    """
    e = F.col("embedding")
    fine = (F.forall(e, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
            & F.exists(e, lambda x: F.coalesce(x != 0, F.lit(False))) & F.col("vec_id").isNotNull())
    kept = vectors.filter(fine)
    rows, dim = kept.agg(F.count("*"), F.max(F.size("embedding"))).first()
    dim = dim or 1
    filled = F.concat(e, F.array_repeat(F.lit(0).cast(vectors.schema["embedding"].dataType.elementType), F.lit(dim) - F.size(e)))
    return kept.withColumn("embedding", filled).withColumn("vec_id", F.col("vec_id").cast("long")), rows, dim


def matrix(column: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    """The vectors of an Arrow column, as rows in double precision."""
    return _flat(column).astype(np.float64).reshape(-1, dim)


def _flat(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    chunks = column.chunks if isinstance(column, pa.ChunkedArray) else [column]
    return np.concatenate([c.flatten().to_numpy(zero_copy_only=False) for c in chunks] or [np.zeros(0)])
