"""Near-duplicate vectors by cosine similarity, through a neighbour graph refined by NN-descent.

The graph starts from random cuts of the space: vectors on the same side of all planes are neighbours. Then neighbours
of a vector are compared with each other, as they are likely close, and every vector keeps the nearest that it has met.
Lists that are full of near-duplicates grow, and further random cuts bring together pairs that nothing leads to. A sample
compared with all vectors tells what share of its links a vector has found, so that lone pairs count as much as large
groups. The turns end when hardly any is missing and hardly any is new. Within the groups that the graph connects, all
vectors are compared.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from bourse.llm.components import connected_components, spanning_links
from bourse.llm.groups import pair_cells, whole_groups
from bourse.llm.vectors import matrix, packed
from bourse.session import ensure_checkpoint_dir

SIMILARITY = 0.95
SLACK = 0.01  # the graph connects a little below the threshold; the exact comparison follows
NEIGHBOURS = 8
CUTS = 5  # random cuts of the space
LEAF = 256  # vectors of one cut, about
HUB = 512  # neighbours of a vector that are compared in one piece
AUDITED = 1024  # vectors compared with all others at a time to measure recall, until so many have links
DRAWS = 16  # at most; where links are so rare, the turns end by the links that are new
RECALL = 0.995
LONGEST = 512  # neighbours of a vector that are kept
CELL = 1024

_LIST = "id long, near long, cosine float"


def unit(vectors: Iterable[bytes]) -> np.ndarray:
    x = matrix(vectors)
    return (x / np.linalg.norm(x, axis=1, keepdims=True)).astype(np.float32)


def nearest_within(ids: np.ndarray, x: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """(id, near, cosine): for each vector the k nearest of the others."""
    cosine = x @ x.T
    np.fill_diagonal(cosine, -2)
    k = min(k, len(ids) - 1)
    near = np.argpartition(-cosine, k - 1, axis=1)[:, :k] if k else np.zeros((len(ids), 0), np.int64)
    return np.repeat(ids, k), ids[near].ravel(), np.take_along_axis(cosine, near, 1).ravel()


def _lists(found: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
    columns = [np.concatenate(c) for c in zip(*found)] if found else [np.zeros(0, np.int64)] * 2 + [np.zeros(0, np.float32)]
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["id", "near", "cosine"])


def random_neighbours(nodes: DataFrame, n: int, turn: int) -> DataFrame:
    """Neighbour lists from random cuts of the space into leaves, other cuts in each turn."""
    planes = max(1, int(np.log2(max(2, n / LEAF))))

    def cut(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            x = unit(frame["vector"])
            normal = np.random.default_rng(5 + turn).normal(size=(x.shape[1], CUTS, planes + 1))
            side = np.einsum("nd,dcp->ncp", x, normal)
            leaf = ((side[:, :, :-1] > 0) << np.arange(planes)).sum(2) * CUTS + np.arange(CUTS)
            for c in range(CUTS):
                yield pd.DataFrame({"leaf": leaf[:, c], "place": side[:, c, -1], "id": frame["id"], "unit": [r.tobytes() for r in x]})

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "leaf"):
            leaf, ids, x = table["leaf"].to_numpy(), table["id"].to_numpy(), matrix(table["unit"].to_pylist(), np.float32)
            begin = np.flatnonzero(np.diff(leaf, prepend=leaf[0] - 1))
            found = []
            for i, j in zip(begin, np.append(begin[1:], len(leaf))):
                pieces = -(-(j - i) // (2 * LEAF))  # a large leaf is cut along one more direction
                bounds = np.linspace(i, j, pieces + 1).astype(int)
                found += [nearest_within(ids[a:b], x[a:b], NEIGHBOURS) for a, b in zip(bounds, bounds[1:])]
            yield _lists(found)

    leaves = nodes.mapInPandas(cut, "leaf long, place double, id long, unit binary")
    return leaves.repartitionByRange("leaf", "place").sortWithinPartitions("leaf", "place").mapInArrow(compare, _LIST)


def keep_nearest(lists: DataFrame, longest: int) -> DataFrame:
    """The nearest neighbours of each vector; near-duplicates beyond them stay up to ``longest``."""
    order = Window.partitionBy("id").orderBy(F.desc("cosine"), "near")
    ranked = lists.dropDuplicates(["id", "near"]).withColumn("_rank", F.row_number().over(order))
    close = (F.col("cosine") >= SIMILARITY - SLACK) & (F.col("_rank") <= longest)
    return ranked.where((F.col("_rank") <= NEIGHBOURS) | close).drop("_rank")


def neighbours_of_neighbours(lists: DataFrame, nodes: DataFrame) -> DataFrame:
    """Neighbours of the same vector, in either direction, compared with each other: for each the two nearest."""
    pairs = lists.select(F.col("id").alias("of"), F.col("near").alias("id")).union(lists.select("near", "id")).distinct()
    hubs = pairs.groupBy("of").agg(F.count("*").alias("n")).where(F.col("n") > HUB)
    parts = F.coalesce(F.ceil(F.col("n") / HUB), F.lit(1))
    met = pairs.join(hubs, "of", "left").select("id", F.xxhash64("of", F.pmod(F.xxhash64("id"), parts)).alias("cell"))

    def units(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield pd.DataFrame({"id": frame["id"], "unit": [r.tobytes() for r in unit(frame["vector"])]})

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "cell"):
            cell, ids, x = table["cell"].to_numpy(), table["id"].to_numpy(), matrix(table["unit"].to_pylist(), np.float32)
            begin = np.append(np.flatnonzero(np.diff(cell, prepend=cell[0] - 1)), len(cell))
            yield _lists([nearest_within(ids[i:j], x[i:j], 2) for i, j in zip(begin, begin[1:]) if j > i + 1])

    with_unit = met.join(nodes.mapInPandas(units, "id long, unit binary"), "id")
    return with_unit.repartition("cell").sortWithinPartitions("cell").mapInArrow(compare, _LIST)


def true_links(nodes: DataFrame, n: int) -> DataFrame:
    """All links (id, near) of a sample of vectors, by comparison with every vector."""

    def links_of(draw: int) -> DataFrame:
        sample = nodes.orderBy(F.xxhash64("id"), "id").offset(draw * AUDITED).limit(AUDITED).toPandas()  # bounded
        sent = nodes.sparkSession.sparkContext.broadcast((sample["id"].to_numpy(), unit(sample["vector"])))

        def compare(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            ids, x = sent.value
            for frame in frames:
                i, j = np.nonzero(x @ unit(frame["vector"]).T >= SIMILARITY)
                found = pd.DataFrame({"id": ids[i], "near": frame["id"].to_numpy()[j]})
                yield found[found["id"] != found["near"]]

        return nodes.mapInPandas(compare, "id long, near long").checkpoint()

    links = links_of(0)
    for draw in range(1, min(DRAWS, -(-n // AUDITED))):
        if links.select("id").distinct().count() >= AUDITED:
            break
        links = links.union(links_of(draw))
    return links


def recall(wanted: DataFrame, groups: DataFrame) -> float:
    """The share of its links that a vector is connected by, on average over the vectors that have any."""
    ends = wanted.join(groups.withColumnRenamed("node", "id"), "id", "left").join(
        groups.select(F.col("node").alias("near"), F.col("component").alias("other")), "near", "left"
    )
    found = F.coalesce(F.col("component") == F.col("other"), F.lit(False)).cast("double")
    share = ends.groupBy("id").agg(F.avg(found).alias("share")).agg(F.avg("share")).first()[0]
    return 1.0 if share is None else share


def link_vectors(embeddings: DataFrame) -> DataFrame:
    """Per row of ``embeddings`` (vec_id, embedding): vec_id, n_links, component_id, kept.

    Vectors link at a cosine of 0.95 or more, in double precision; component_id is the smallest vec_id that links lead
    to, the vector's own included, and kept tells whether the two are the same. Vectors that are null, zero or hold null
    or non-finite components link with nothing. Rows that repeat count as one vector; other columns are ignored.
    """
    ensure_checkpoint_dir(embeddings.sparkSession)
    rows = packed(embeddings).checkpoint()
    nodes = rows.groupBy("vector").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")).checkpoint()
    n = nodes.count()
    wanted = true_links(nodes, n)
    lists = keep_nearest(random_neighbours(nodes, n, 0), NEIGHBOURS).checkpoint()
    connected, new, turn = 0, 1, 0
    while new > (1 - RECALL) * connected or recall(wanted, groups) < RECALL:
        met = lists.union(neighbours_of_neighbours(lists, nodes))
        if turn:
            met = met.union(random_neighbours(nodes, n, turn))
        turn += 1
        lists = keep_nearest(met, min(LONGEST, NEIGHBOURS << turn)).checkpoint()
        close = lists.where(F.col("cosine") >= SIMILARITY - SLACK)
        groups = connected_components(close.select(F.col("id").alias("a"), F.col("near").alias("b"))).checkpoint()
        before, connected = connected, groups.where("node <> component").count()
        new = connected - before

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Links of each vector within a cell, and one that leads to the first vector it is connected with there."""
        for table in whole_groups(batches, "cell", 1):
            cells = table["cell"].to_numpy()
            begin = np.append(np.flatnonzero(np.diff(cells, prepend=cells[0] - 1)), len(cells))
            for i, j in zip(begin, begin[1:]):
                some = table.slice(i, j - i)
                ids, part, own, copies = (some[c].to_numpy() for c in ("id", "part", "own", "copies"))
                x = matrix(some["vector"].to_pylist())
                x = x / np.linalg.norm(x, axis=1, keepdims=True)
                near = x @ x.T >= SIMILARITY
                near &= (part[:, None] != part) | own[:, None]
                np.fill_diagonal(near, False)
                root = np.arange(len(ids))
                node, first = spanning_links(*np.nonzero(near), len(ids))
                root[node] = first
                yield pa.RecordBatch.from_arrays([ids, near @ copies, ids[root]], ["id", "links", "root"])

    grouped = groups.select(F.col("node").alias("id"), "component").join(nodes, "id")
    cells = pair_cells(grouped, ["component"], "id", CELL).select("cell", "id", "part", "own", "copies", "vector")
    found = cells.repartition("cell").sortWithinPartitions("cell").mapInArrow(compare, "id long, links long, root long").checkpoint()
    component = connected_components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    of_node = (
        nodes.join(links, "id", "left").join(component, F.col("id") == F.col("node"), "left")
        .select("vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
    )
    linked = rows.join(of_node, "vector").groupBy("vec_id").agg(F.max("n_links").alias("n_links"), F.min("component_id").alias("component_id"))
    every = embeddings.select(F.col("vec_id").cast("long")).distinct().join(linked, "vec_id", "left")
    component_id = F.coalesce("component_id", "vec_id")
    return every.select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component_id.alias("component_id"),
        (F.col("vec_id") == component_id).alias("kept"),
    )


def embedding_near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every vector's near-duplicates: vec_id, n_links, component_id, kept."""
    return link_vectors(spark.read.parquet(f"{base_dir}/embeddings.parquet"))
