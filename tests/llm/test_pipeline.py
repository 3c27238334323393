"""The corpus pipeline as a whole, on given and on made-up documents."""

import os

import corpus_pipeline
from pyspark.sql import functions as F


def test_whole_pipeline(spark, sf_dir):
    base = os.path.join(os.path.dirname(sf_dir), "sf0.001")
    docs = spark.read.parquet(f"{base}/documents.parquet")
    pieces = corpus_pipeline.run(spark, base)
    ids = pieces.select("doc_id").distinct()
    assert 0 < ids.count() < docs.count() and ids.join(docs, "doc_id", "left_anti").isEmpty()
    whole = pieces.groupBy("doc_id").agg(F.sum("length").alias("length"), F.max("doc_tokens").alias("tokens"))
    assert whole.where("length <> tokens").isEmpty()


def test_empty_and_odd_documents(spark, tmp_path):
    labels = spark.createDataFrame([(i, i % 2, 0) for i in range(20)], "doc_id long, quality int, toxic int")
    rows = [(None, None, None), (1, "", "x"), (1, "one", None), (2, "one", "x"), (2, "one", "x"), (3, "word " * 200_000, "x")]
    for name, some in (("empty", []), ("odd", rows)):
        base = str(tmp_path / name)
        spark.createDataFrame(some, "doc_id long, text string, source string").write.parquet(f"{base}/documents.parquet")
        labels.write.parquet(f"{base}/labels.parquet")
        pieces = corpus_pipeline.run(spark, base)
        assert (pieces.count() > 0) == (name == "odd")
