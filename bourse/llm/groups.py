"""Bringing the rows of groups together, also of groups too large for one task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pair_cells(rows: DataFrame, keys: list[str], item: str, size: int) -> DataFrame:
    """``rows`` that share their ``keys`` with others, dealt into cells so that every two of a group meet.

    A group is dealt into parts of about ``size`` rows by a hash of ``item``, and every two parts meet in a cell. Added
    columns: cell; part; own, whether the cell is that of one part alone, where its rows meet each other.
    """
    shared = rows.groupBy(*keys).agg(F.count("*").alias("_size")).where("_size > 1")
    parts = F.ceil(F.col("_size") / size).cast("int")
    return (
        rows.join(shared, keys)
        .withColumn("part", F.pmod(F.xxhash64(item), parts).cast("int"))
        .withColumn("_with", F.explode(F.sequence(F.lit(0), parts - 1)))
        .withColumn("cell", F.xxhash64(*keys, F.least("part", "_with"), F.greatest("part", "_with")))
        .withColumn("own", F.col("part") == F.col("_with"))
        .drop("_size", "_with")
    )


def whole_groups(batches: Iterable[pa.RecordBatch], column: str, rows: int = 20_000) -> Iterator[pa.Table]:
    """Sorted batches put together to tables of at least ``rows`` rows, if there are, that end where a group ends."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        if sum(b.num_rows for b in held) >= rows:
            ends = (batch[column].to_numpy() != held[-1][column][-1].as_py()).nonzero()[0]
            if len(ends):
                yield pa.Table.from_batches([*held, batch.slice(0, ends[0])])
                held, batch = [], batch.slice(ends[0])
        held.append(batch)
    if held:
        yield pa.Table.from_batches(held)
