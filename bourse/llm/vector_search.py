"""Nearest neighbours by largest inner product, through an inverted multi-index.

Both halves of a vector are quantised on their own, so two small codebooks make a fine grid of cells. A query takes the
cells in order of their summed distance, from a heap, until they hold a set share of all vectors; what they hold is
ranked by the exact inner product.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from bourse.llm.vectors import matrix, packed

CENTROIDS = 32  # of each half; 32 * 32 cells
TRAINING_ROWS = 16_384  # the codebooks are fitted on at most so many vectors; all vectors are indexed
SHARE = 0.7  # of all vectors that the visited cells of a query hold; sets recall
ROWS, QUERIES = 100_000, 8_192  # of one task at most, about
TOP = 20


def fit_centroids(points: np.ndarray, k: int = CENTROIDS, rounds: int = 15) -> np.ndarray:
    """Centroids of the points by k-means; always k of them."""
    random = np.random.default_rng(3)
    centres = points[random.choice(len(points), k, replace=len(points) < k)].copy()
    for _ in range(rounds):
        nearest = distances(points, centres).argmin(1)
        count = np.bincount(nearest, minlength=k)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, points)
        centres[count > 0] = sums[count > 0] / count[count > 0, None]
    return centres


def distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distances (point, centre)."""
    return (points**2).sum(1)[:, None] - 2 * points @ centres.T + (centres**2).sum(1)


def visited_cells(first: np.ndarray, second: np.ndarray, held: np.ndarray, enough: int) -> np.ndarray:
    """Cells (i, j) by ascending first[i] + second[j] until they hold ``enough`` vectors, as a matrix of booleans."""
    one, two = np.argsort(first), np.argsort(second)
    a, b = first[one].tolist(), second[two].tolist()
    count = held[np.ix_(one, two)].tolist()
    taken = np.zeros(held.shape, bool)
    heap, found = [(a[0] + b[0], 0, 0)], 0
    while heap and found < enough:
        _, i, j = heapq.heappop(heap)
        taken[one[i], two[j]] = True
        found += count[i][j]
        if j + 1 < len(b):
            heapq.heappush(heap, (a[i] + b[j + 1], i, j + 1))
        if j == 0 and i + 1 < len(a):
            heapq.heappush(heap, (a[i + 1] + b[0], i + 1, 0))
    return taken


def best_rows(scores: np.ndarray, queries: np.ndarray, rows: np.ndarray, ids: np.ndarray, top: int) -> tuple[np.ndarray, ...]:
    """(query, id, score) of the best rows of each query, given scores (query, row) with -inf for rows that don't count.

    Scores of chosen rows are computed anew one by one, so equal vectors tie exactly.
    """
    out = []
    for q, line in enumerate(scores):
        least = np.partition(line, -top)[-top] if len(line) > top else -np.inf
        near = np.flatnonzero((line >= least - 1e-9) & (line > -np.inf))
        exact = (rows[near] * queries[q]).sum(1)
        order = np.lexsort((ids[near], -exact))[:top]
        out.append((np.full(len(order), q), ids[near][order], exact[order]))
    return tuple(np.concatenate(part) for part in zip(*out)) if out else (np.zeros(0, np.int64), ids[:0], np.zeros(0))


def nearest(embeddings: DataFrame, queries: DataFrame, top: int = TOP, share: float = SHARE) -> DataFrame:
    """(query_id, rank, vec_id, score): for each query its ``top`` nearest rows of ``embeddings``, itself excluded.

    Both have vec_id and embedding, vectors of one length. Ties go to the smaller vec_id. Vectors that are null, zero or
    hold null or non-finite components take no part; rows that repeat count once; other columns are ignored.
    """
    spark = embeddings.sparkSession
    schema = "query_id long, vec_id long, score double"
    rows = packed(embeddings)
    sample = matrix(rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(TRAINING_ROWS).toPandas()["vector"])  # bounded
    if not len(sample):
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    half = sample.shape[1] // 2
    books = spark.sparkContext.broadcast((fit_centroids(sample[:, :half]), fit_centroids(sample[:, half:])))

    def place(frames):
        for frame in frames:
            x = matrix(frame["vector"])
            codes = [distances(part, book).argmin(1) for part, book in zip((x[:, :half], x[:, half:]), books.value)]
            yield frame.assign(one=codes[0], two=codes[1])

    entries = rows.mapInPandas(place, "vec_id long, vector binary, one int, two int")
    counts = entries.groupBy("one", "two").count().collect()  # one row a cell
    held = np.zeros((CENTROIDS, CENTROIDS), np.int64)
    for cell in counts:
        held[cell["one"], cell["two"]] = cell["count"]
    size, enough = held.sum(1), int(np.ceil(share * held.sum())) + top
    parts = np.maximum(1, -(-size // ROWS))  # large rows of the grid are dealt into parts

    def route(frames):
        """A query goes to each row of the grid that it visits, with the cells there as bits."""
        for frame in frames:
            x = matrix(frame["vector"])
            a, b = (distances(part, book) for part, book in zip((x[:, :half], x[:, half:]), books.value))
            for i in range(len(frame)):
                taken = visited_cells(a[i], b[i], held, enough)
                line = np.flatnonzero((taken & (held > 0)).any(1))
                line = np.repeat(line, parts[line])
                part = np.concatenate([np.arange(n) for n in parts[np.unique(line)]]) if len(line) else line
                bits = np.packbits(taken[line], axis=1)
                yield pd.DataFrame({"query_id": frame["vec_id"].iloc[i], "query": frame["vector"].iloc[i], "one": line, "part": part, "cells": [r.tobytes() for r in bits]})

    asked = packed(queries)
    blocks = max(1, -(-asked.count() // QUERIES))
    routed = asked.mapInPandas(route, "query_id long, query binary, one int, part int, cells binary").withColumn("block", F.pmod(F.hash("query_id"), F.lit(blocks)))
    of_row = F.element_at(F.array(*[F.lit(int(n)) for n in parts]), F.col("one") + 1)
    dealt = entries.withColumn("part", F.pmod(F.hash("vec_id"), of_row)).withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))

    def rank(asked: pd.DataFrame, there: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(asked) and len(there):
            x, ids, cell = matrix(there["vector"]), there["vec_id"].to_numpy(), there["two"].to_numpy()
            for i in range(0, len(asked), 256):
                some = asked.iloc[i : i + 256]
                q = matrix(some["query"])
                taken = np.unpackbits(np.frombuffer(b"".join(some["cells"]), np.uint8).reshape(len(some), -1), axis=1)[:, cell]
                scores = np.where((taken == 0) | (some["query_id"].to_numpy()[:, None] == ids), -np.inf, q @ x.T)
                at, vec, score = best_rows(scores, q, x, ids, top)
                found.append(pd.DataFrame({"query_id": some["query_id"].to_numpy()[at], "vec_id": vec, "score": score}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    keys = ("one", "part", "block")
    found = routed.groupBy(*keys).cogroup(dealt.groupBy(*keys)).applyInPandas(rank, schema)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 nearest vectors of every vector whose id is divisible by 20: query_id, rank, vec_id, score."""
    embeddings = spark.read.parquet(f"{base_dir}/embeddings.parquet").select("vec_id", "embedding")
    return nearest(embeddings, embeddings.where("vec_id % 20 = 0"))
