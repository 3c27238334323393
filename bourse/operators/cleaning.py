"""Keep one current row per key of a feed that repeats and revises rows.

Feeds deliver exact repeats and later revisions of the same key. The current row
is the one with the greatest ordering tuple (for daily bars: latest ``fetched_at``,
then larger close, then larger volume, NULL lowest). All remaining columns join
the ordering tuple as a final tie-break so the choice never depends on row order.

This is an aggregation, not a window: ``max`` over a struct runs a partial
aggregate on each input partition before the shuffle, so exact repeats are
collapsed map-side and a hot key never gathers its raw rows in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DAILY_ORDER = ("fetched_at", "close", "volume")


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per ``keys``: the row with the greatest ``order`` tuple (NULL lowest)."""
    keys, order = list(keys), list(order)
    rest = [c for c in df.columns if c not in keys and c not in order]
    packed = F.max(F.struct(*[F.col(c) for c in order + rest])).alias("_row")
    out = df.groupBy(*keys).agg(packed)
    return out.select(*[F.col(c) if c in keys else F.col(f"_row.{c}").alias(c) for c in df.columns])


def clean_daily(df: DataFrame, key: str) -> DataFrame:
    """Current daily bar per (key, trade_date): latest fetched_at, then larger close, then larger volume."""
    return latest_per_key(df, [key, "trade_date"], DAILY_ORDER)


def rank_current(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Add ``_version``: 1 for the current row of each key, 2, 3, ... for the rows it supersedes.

    Exact repeats share a version number, so ``_version > 1`` rows are true revisions
    once deduplicated. Used by ingest jobs that also keep the superseded rows.
    """
    from pyspark.sql import Window

    keys, order = list(keys), list(order)
    rest = [c for c in df.columns if c not in keys and c not in order]
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).desc_nulls_last() for c in order + rest])
    return df.withColumn("_version", F.dense_rank().over(w))
