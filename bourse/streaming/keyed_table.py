"""A bar table that streaming jobs write batch by batch, with one current row per key.

A micro-batch is a folder ``batch=<id>``, so a batch replayed after a restart replaces its own rows. The current row of a
key has the greatest ``order`` tuple, ties going by the remaining columns, so it does not depend on how rows were cut into
batches; without ``order`` the latest batch wins. :func:`fold` writes the current rows of whole years as a table of its own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bourse.operators.cleaning import latest_per_key
from bourse.plans.rankings import write_partitions


def batch_writer(path: str, columns: Sequence[str] | None = None):
    """``foreachBatch`` function writing a micro-batch to its own folder of the table at ``path``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        out = batch.select(*columns) if columns else batch
        out.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")

    return write


def read_current(spark: SparkSession, path: str, keys: Sequence[str], order: Sequence[str] = ()) -> DataFrame:
    """Current row per key: greatest ``order`` tuple, or the latest batch without one."""
    rows = spark.read.parquet(path)
    return latest_per_key(rows.drop("batch"), keys, order) if order else latest_per_key(rows, keys, ["batch"]).drop("batch")


def fold(spark: SparkSession, path: str, into: str, keys: Sequence[str], order: Sequence[str], day: str, since: int = 0) -> DataFrame:
    """Write the current rows to the table ``into``, with ``superseded``, the number of other distinct rows of their key.

    Only years of ``day`` (one of ``keys``) that batches from ``since`` on have touched are written anew, each from all its
    batches. So a fold repeated after a stop gives the same table, and later batches go on replacing rows.
    """
    year = F.year(day).alias("year")
    rows = spark.read.parquet(path)
    touched = rows.where(F.col("batch") >= since).select(year).distinct()
    rows = rows.drop("batch").withColumn("year", F.coalesce(year, F.lit(0))).join(touched.na.fill(0), "year", "left_semi")
    rows = rows.repartition(*keys).distinct()  # one shuffle for this and for both aggregations
    count = rows.groupBy(*keys).agg((F.count("*") - 1).alias("superseded"))
    current = latest_per_key(rows, keys, order)
    same = [current[k].eqNullSafe(count[k]) for k in keys]
    write_partitions(current.join(count, same).select(current["*"], "superseded"), into, "year")
    return spark.read.parquet(into).drop("year")
