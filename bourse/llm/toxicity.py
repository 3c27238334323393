"""Toxicity scores from a sparse logistic regression over hashed word n-grams.

Features are words, pairs of neighbours, pairs with one word between, and the stems (first letters) of words, which
catch compounds never seen; all are hashed to a fixed number of places. A text has a feature or not, however often. The weights are learned by follow-the-regularised-leader: every coordinate has a rate
of its own, and the L1 penalty leaves few weights other than zero, which are sent to all tasks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from bourse.llm.labelled import fold, training_rows
from bourse.llm.text import hash_spans, hash_words, mix, split_words, text_slices

BITS = 22  # features are hashed to 2 ** BITS places
TRAINING_ROWS = 10_000  # at most so many labelled documents are learned from
PASSES = 3
HARMLESS = -1.0  # the intercept before anything is learned
ALPHA, BETA, L1, L2 = 1.0, 1.0, 3.0, 0.1
STEMS = (4, 5)  # bytes

# Words are runs of lower-case letters and of bytes outside ASCII.
_APART = np.ones(256, bool)
_APART[97:123] = _APART[128:] = False


def hashed_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Places of all features of several texts, repeats included, and the text that each belongs to, unordered."""
    words = split_words(texts, _APART)
    value = hash_words(words)
    text = np.repeat(np.arange(len(texts)), np.diff(words.first))
    places, owners = [value], [text]
    for gap, factor in ((1, 3), (2, 5)):
        same = text[gap:] == text[:-gap]
        places.append(mix(value[:-gap][same] * np.uint64(factor) + value[gap:][same]))
        owners.append(text[gap:][same])
    for size in STEMS:
        long = words.end - words.start >= size
        start = words.start[long]
        places.append(mix(hash_spans(words.data, start, start + size)))
        owners.append(text[long])
    return (np.concatenate(places) >> np.uint64(64 - BITS)).astype(np.int32), np.concatenate(owners)


def fit_ftrl(rows: list[tuple[np.ndarray, int]], passes: int = PASSES) -> tuple[np.ndarray, np.ndarray, float]:
    """Places and values of the weights other than zero, and the intercept, from (feature places, label) rows."""
    z, n = np.zeros(2**BITS), np.zeros(2**BITS)
    bias, bias_n = HARMLESS, 0.0
    for _ in range(passes):
        for places, label in rows:
            zi, ni = z[places], n[places]
            weight = np.where(np.abs(zi) <= L1, 0.0, (np.sign(zi) * L1 - zi) / ((BETA + np.sqrt(ni)) / ALPHA + L2))
            error = 1 / (1 + np.exp(-np.clip(bias + weight.sum(), -30, 30))) - label
            rate = (np.sqrt(ni + error * error) - np.sqrt(ni)) / ALPHA
            z[places] = zi + error - rate * weight
            n[places] = ni + error * error
            bias_n += error * error
            bias -= ALPHA * error / (BETA + np.sqrt(bias_n))
    places = np.flatnonzero(np.abs(z) > L1)
    weight = (np.sign(z[places]) * L1 - z[places]) / ((BETA + np.sqrt(n[places])) / ALPHA + L2)
    return places, weight, bias


def score_texts(texts: pa.Array, weights: np.ndarray, bias: float) -> np.ndarray:
    """The probability that each text is toxic."""
    places, text = hashed_features(texts)
    used = np.flatnonzero(weights[places])
    each = np.unique(text[used].astype(np.int64) << BITS | places[used])
    total = bias + np.bincount(each >> BITS, weights[each & (2**BITS - 1)], len(texts))
    return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def learn_toxicity(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> tuple[np.ndarray, np.ndarray, float]:
    """Sparse weights from at most ``rows`` labelled documents; see :func:`fit_ftrl`."""

    def features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_slices(batches):
            places, text = hashed_features(texts)
            each = np.unique(text.astype(np.int64) << BITS | places)
            offsets = np.searchsorted(each, np.arange(len(texts) + 1) << BITS).astype(np.int32)
            lists = pa.ListArray.from_arrays(offsets, (each & (2**BITS - 1)).astype(np.int32))
            yield pa.RecordBatch.from_arrays([lists, batch.column(1)], ["places", "label"])

    def fit(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [(p.values.to_numpy(), y.as_py()) for b in batches for p, y in zip(b.column(0), b.column(1)) if len(p)]
        found.sort(key=lambda row: (int(row[0].sum()) * 40503 % 65521, len(row[0])))  # a fixed order, as if shuffled
        places, weight, bias = fit_ftrl(found)
        yield pa.RecordBatch.from_arrays([np.append(places, -1), np.append(weight, bias)], ["place", "weight"])

    sample = training_rows(docs, labels, "toxic", rows).mapInArrow(features, "places array<int>, label int")
    model = sample.repartition(1).mapInArrow(fit, "place long, weight double").toPandas()  # a bounded sample
    if model.empty:
        return np.zeros(0, np.int64), np.zeros(0), HARMLESS
    intercept = model["place"] < 0
    return model["place"][~intercept].to_numpy(), model["weight"][~intercept].to_numpy(), float(model["weight"][intercept].sum())


def toxicity_scorer(docs: DataFrame, labels: DataFrame):
    """A function that scores an Arrow array of texts, for use in tasks."""
    places, weight, bias = learn_toxicity(docs, labels)
    sent = docs.sparkSession.sparkContext.broadcast((places, weight.astype(np.float32), bias))  # at most 2 ** BITS weights

    def scorer():
        places, weight, bias = sent.value
        weights = np.zeros(2**BITS, np.float32)
        weights[places] = weight
        return lambda texts: score_texts(texts, weights, bias)

    return scorer


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, held_out, score, predicted.

    Learns from ``labels`` (doc_id, toxic) outside the held-out fold. A null or empty text gets the intercept's score.
    Without any label no text is toxic. Repeated rows stay repeated; other columns are ignored.
    """
    scorer = toxicity_scorer(docs, labels)

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of = scorer()
        for batch, texts in text_slices(batches):
            value = of(texts)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pc.fill_null(batch.column(2), False), value, (value >= 0.5).astype(np.int32)],
                ["doc_id", "held_out", "score", "predicted"],
            )

    rows = docs.selectExpr("cast(doc_id as long) doc_id", "text").withColumn("held_out", fold() == 0)
    return rows.mapInArrow(score, "doc_id long, held_out boolean, score double, predicted int")


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the rows scored one half or more; all columns stay."""
    scorer = toxicity_scorer(docs, labels)

    def keep(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of = scorer()
        for batch, texts in text_slices(batches):
            yield batch.filter(pa.array(of(texts) < 0.5))

    return docs.mapInArrow(keep, docs.schema)


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's toxicity: doc_id, held_out, score, predicted."""
    return score_toxicity(spark.read.parquet(f"{base_dir}/documents.parquet"), spark.read.parquet(f"{base_dir}/labels.parquet"))
