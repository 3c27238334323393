"""Vectors of a table as numpy matrices."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def finite(column: str | Column = "embedding") -> Column:
    """Whether a vector is there and has finite components only."""
    vector = F.col(column) if isinstance(column, str) else column
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))), F.lit(False))


def usable(column: str | Column = "embedding") -> Column:
    """Whether a vector is there, not zero, and has finite components only."""
    vector = F.col(column) if isinstance(column, str) else column
    return finite(vector) & F.coalesce(F.exists(vector, lambda x: x != 0), F.lit(False))


def packed(embeddings: DataFrame) -> DataFrame:
    """Distinct (vec_id, vector) of the usable rows; a vector is the bytes of its doubles."""

    def pack(frames):
        for frame in frames:
            vectors = [np.asarray(v, np.float64).tobytes() for v in frame["embedding"]]
            yield pd.DataFrame({"vec_id": frame["vec_id"], "vector": vectors})

    rows = embeddings.where(usable() & F.col("vec_id").isNotNull()).select(F.col("vec_id").cast("long"), "embedding")
    return rows.distinct().mapInPandas(pack, "vec_id long, vector binary")


def matrix(vectors: pd.Series, kind: type = np.float64) -> np.ndarray:
    """Packed vectors as the rows of a matrix."""
    return np.frombuffer(b"".join(vectors), kind).reshape(len(vectors), -1) if len(vectors) else np.zeros((0, 0), kind)
