"""Quality scores from a small convolutional network over bytes, written in numpy.

A text is cut into overlapping chunks of 16 bytes, one every 4 bytes up to its end. Learned filters answer to each
chunk; the highest answers of each region of 512 bytes are kept, and the mean and the maximum over all regions are
combined into one probability. A byte that belongs to a repetition of the word before counts as a symbol of its own.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from bourse.llm.labelled import fold, training_rows
from bourse.llm.text import hash_words, split_words, text_slices

STEP, STEPS = 4, 4  # a chunk has STEP * STEPS bytes
REGION = 128  # chunks of a region
SYMBOLS, WIDTH, FILTERS = 513, 6, 16  # bytes, repeated bytes and the filling; numbers of each symbol; filters
SHAPES = ((SYMBOLS, WIDTH), (STEPS, STEP * WIDTH, FILTERS), (FILTERS,), (2 * FILTERS + 1,))
TRAINING_ROWS = 3_000  # at most so many labelled documents are learned from
PASSES, BATCH, RATE = 4, 16, 0.01
KEEP = 0.3  # documents with a lower score are of low quality


class Network(NamedTuple):
    symbols: np.ndarray  # (SYMBOLS, WIDTH)
    filters: np.ndarray  # (STEPS, STEP * WIDTH, FILTERS)
    offset: np.ndarray  # (FILTERS,)
    output: np.ndarray  # (2 * FILTERS + 1,): for means, maxima and the intercept


class Laid(NamedTuple):
    """Texts as rows of STEP symbols, each text in whole regions."""

    rows: np.ndarray
    valid: np.ndarray  # whether a text's chunk starts at the row
    region: np.ndarray  # the first region of each text, one entry more than texts


def lay_out(texts: pa.Array) -> Laid:
    """Symbols of several texts; every text has at least one region, and filling after its end."""
    words = split_words(texts)
    value = hash_words(words)
    again = np.zeros(len(value), bool)
    again[1:] = value[1:] == value[:-1]
    _, offsets, data = texts.buffers()
    offset = np.frombuffer(offsets, np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    symbols = np.frombuffer(data or b"", np.uint8)[offset[0] : offset[-1]].astype(np.int16)
    offset = offset - offset[0]
    # Words were found with one space after each text, so their places move by the texts before.
    mark = np.zeros(len(symbols) + 1, np.int8)
    before = np.repeat(np.arange(len(texts)), np.diff(words.first))
    mark[(words.start - before)[again]] += 1
    mark[(words.end - before)[again]] -= 1
    symbols += 256 * np.cumsum(mark[:-1], dtype=np.int8).astype(np.int16)
    size = np.diff(offset)
    chunks = np.maximum(1, -(-size // STEP))
    region = np.concatenate([[0], np.cumsum(-(-(chunks + STEPS - 1) // REGION))])
    rows = np.full(region[-1] * REGION * STEP, SYMBOLS - 1, np.int16)
    rows[np.arange(len(symbols)) + np.repeat(region[:-1] * REGION * STEP - offset[:-1], size)] = symbols
    valid = np.arange(region[-1] * REGION) < np.repeat(region[:-1] * REGION + chunks, np.diff(region) * REGION)
    return Laid(rows.reshape(-1, STEP), valid, region)


def regions(net: Network, laid: Laid) -> np.ndarray:
    """The filters' answers, zero at least: (region, chunk, filter)."""
    rows = net.symbols[laid.rows].reshape(len(laid.rows), -1)
    answer = rows @ net.filters[0] + net.offset
    for k in range(1, STEPS):
        answer[:-k] += rows[k:] @ net.filters[k]
    np.maximum(answer, 0, out=answer)
    answer[~laid.valid] = 0
    return answer.reshape(-1, REGION, FILTERS)


def pooled(top: np.ndarray, region: np.ndarray) -> np.ndarray:
    """Per text the mean and maximum of its regions' highest answers, and a one."""
    mean = np.add.reduceat(top, region[:-1]) / np.diff(region)[:, None]
    return np.hstack([mean, np.maximum.reduceat(top, region[:-1]), np.ones((len(mean), 1), np.float32)])


def score_texts(net: Network, texts: pa.Array) -> np.ndarray:
    """The probability that each text is of good quality."""
    laid = lay_out(texts)
    total = pooled(regions(net, laid).max(1), laid.region) @ net.output
    return 1 / (1 + np.exp(-np.clip(total.astype(np.float64), -30, 30)))


def gradients(net: Network, texts: pa.Array, label: np.ndarray) -> list[np.ndarray]:
    """Of the mean logistic loss, by back-propagation through the highest answers alone."""
    laid = lay_out(texts)
    answer = regions(net, laid)
    best = answer.argmax(1)
    top = np.take_along_axis(answer, best[:, None], 1)[:, 0]
    inputs = pooled(top, laid.region)
    error = (1 / (1 + np.exp(-np.clip(inputs @ net.output, -30, 30))) - label) / len(label)
    text = np.repeat(np.arange(len(label)), np.diff(laid.region))
    by_mean, by_max = net.output[:FILTERS], net.output[FILTERS:-1]
    is_top = top == inputs[text, FILTERS:-1]
    down = error[text, None] * (by_mean / np.diff(laid.region)[text, None] + by_max * is_top) * (top > 0)
    at = best + np.arange(len(best))[:, None] * REGION
    chunk = laid.rows[np.minimum(at[..., None] + np.arange(STEPS), len(laid.rows) - 1)].reshape(*at.shape, -1)
    vectors = net.symbols[chunk]  # (region, filter, byte of the chunk, WIDTH)
    filters = np.einsum("gf,gfbw->bwf", down, vectors)
    whole = net.filters.reshape(STEPS * STEP, WIDTH, FILTERS)
    symbols = np.zeros_like(net.symbols)
    np.add.at(symbols, chunk, np.einsum("gf,bwf->gfbw", down, whole))
    return [symbols, filters.reshape(net.filters.shape), down.sum(0), inputs.T @ error]


def fit_network(texts: pa.Array, label: np.ndarray, passes: int = PASSES) -> Network:
    """Learn a network from whole texts, in small batches."""
    random = np.random.default_rng(1)
    net = Network(*(random.normal(0, s, shape).astype(np.float32) for s, shape in zip((0.5, 0.1, 0.0, 0.1), SHAPES)))
    first, second, step = [np.zeros_like(p) for p in net], [np.zeros_like(p) for p in net], 0
    steps = passes * -(-len(label) // BATCH)
    for _ in range(passes):
        order = random.permutation(len(label))
        for i in range(0, len(order), BATCH):
            some = order[i : i + BATCH]
            step += 1
            rate = RATE * (1 - step / (steps + 1))
            for p, g, m, v in zip(net, gradients(net, texts.take(pa.array(some)), label[some]), first, second):
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                p -= (rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-7)).astype(np.float32)
    return net


def learn_quality(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> Network:
    """A network learned from at most ``rows`` labelled documents."""

    def fit(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [row for batch in batches for row in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())]
        found.sort()  # a fixed order, to learn the same each time
        net = fit_network(pa.array([text for text, _ in found], pa.string()), np.array([label for _, label in found], np.float32))
        yield pa.RecordBatch.from_arrays([pa.array([p.tobytes() for p in net], pa.binary()), pa.array(range(4), pa.int32())], ["part", "place"])

    sample = training_rows(docs, labels, "quality", rows).repartition(1)  # a bounded sample
    parts = [bytes(row.part) for row in sorted(sample.mapInArrow(fit, "part binary, place int").collect(), key=lambda row: row.place)]
    if not parts:  # nothing is known, so every text scores one half
        return Network(*(np.zeros(shape, np.float32) for shape in SHAPES))
    return Network(*(np.frombuffer(part, np.float32).reshape(shape) for part, shape in zip(parts, SHAPES)))


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, held_out, score, predicted.

    Learns from ``labels`` (doc_id, quality) outside the held-out fold. A null text counts as empty. Without any label
    every score is one half. Repeated rows stay repeated; other columns are ignored.
    """
    net = docs.sparkSession.sparkContext.broadcast(learn_quality(docs, labels))

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_slices(batches, 1 << 20):
            value = score_texts(net.value, texts)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pc.fill_null(batch.column(2), False), value, (value >= KEEP).astype(np.int32)],
                ["doc_id", "held_out", "score", "predicted"],
            )

    rows = docs.selectExpr("cast(doc_id as long) doc_id", "text").withColumn("held_out", fold() == 0)
    return rows.mapInArrow(score, "doc_id long, held_out boolean, score double, predicted int")


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the rows of low quality; all columns stay."""
    net = docs.sparkSession.sparkContext.broadcast(learn_quality(docs, labels))

    def keep(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_slices(batches, 1 << 20):
            yield batch.filter(pa.array(score_texts(net.value, texts) >= KEEP))

    return docs.mapInArrow(keep, docs.schema)


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's quality: doc_id, held_out, score, predicted."""
    return score_quality(spark.read.parquet(f"{base_dir}/documents.parquet"), spark.read.parquet(f"{base_dir}/labels.parquet"))
