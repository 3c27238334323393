"""Connected components of a graph too large for one machine."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bourse.session import ensure_checkpoint_dir


def look_up(rows: DataFrame, table: DataFrame, key: str, size: int) -> DataFrame:
    """``rows`` joined with ``table``, which has one row for each ``key`` and, as ``_rows``, how many of ``rows`` have it.

    ``size`` is the number of ``rows``. A key that holds a thousandth of them or more goes to every task, so its rows stay
    where they are; there are a thousand such keys at most. All other rows meet their key by a shuffle.
    """
    often = F.col("_rows") * 1000 >= size
    hot = F.broadcast(table.where(often).drop("_rows"))
    usual = rows.join(hot.select(key), key, "left_anti").join(table.where(~often).drop("_rows"), key)
    return rows.join(hot, key).unionByName(usual)


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b), whole numbers; a component is named by its smallest node.

    Large-star and small-star steps by turns hang all neighbours of a node on the smallest one, until nothing moves.
    Minima are found before rows meet, and those of nodes with very many edges are sent to all tasks, so no task has to
    take all edges of one node. Each turn is a checkpoint in the shared folder, which keeps the plan short and survives
    lost executors.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    pairs = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    size, before = pairs.count(), None
    while True:
        both = pairs.union(pairs.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m"), F.count("*").alias("_rows")).select("a", F.least("a", "m").alias("m"), "_rows")
        large = look_up(both, least, "a", 2 * size).where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct().checkpoint()
        least = large.groupBy("a").agg(F.min("b").alias("m"), F.count("*").alias("_rows"))
        small = look_up(large, least, "a", large.count()).select(F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
        pairs = small.select("e.a", "e.b").where("a <> b").distinct().checkpoint()
        now = pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return pairs.select(F.col("a").alias("node"), F.col("b").alias("component")).union(pairs.select("b", "b").distinct())
        size, before = now[0], now


def spanning_links(a: np.ndarray, b: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Of nodes 0 to n - 1 linked by (a, b): those that are not the first of their component, and that first one."""
    root = np.arange(n)
    while True:
        least = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, root[a], least)
        np.minimum.at(new, root[b], least)
        new = new[new]
        if np.array_equal(new, root):
            break
        root = new
    node = np.flatnonzero(root != np.arange(n))
    return node, root[node]
