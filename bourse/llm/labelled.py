"""Labelled documents to learn from, and the folds that are held out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(doc_id: str | Column = "doc_id") -> Column:
    """The fold of a document, 0 to 4, from its id alone."""
    return F.crc32(F.col(doc_id).cast("string") if isinstance(doc_id, str) else doc_id.cast("string")) % 5


def training_rows(docs: DataFrame, labels: DataFrame, label: str, rows: int) -> DataFrame:
    """(text, label) of at most ``rows`` labelled documents outside fold 0, picked by a hash of their ids.

    Ids without a label, or with contradicting ones, are left out. Null texts count as empty.
    """
    agreed = labels.where(F.col("doc_id").isNotNull() & (fold() != 0)).groupBy("doc_id").agg(
        F.min(label).alias("label"), F.max(label).alias("other"), F.xxhash64("doc_id").alias("place")
    )
    picked = agreed.where(F.col("label") == F.col("other")).orderBy("place", "doc_id").limit(rows)
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    # At most ``rows`` ids, so small enough to send to every task.
    return texts.join(F.broadcast(picked.select("doc_id", F.col("label").cast("int").alias("label"))), "doc_id").select("text", "label")
