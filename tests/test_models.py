"""Model jobs on made-up boards and stocks with small tree settings; rerun laws of the writers."""

from __future__ import annotations

import datetime
import tempfile

import numpy as np
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.linalg import Vectors

from bourse.plans import evaluation, ingest
from tests.helpers import day, new_base, write_table


def made_up_series(rng, n, start=100.0):
    price, out = start, []
    for _ in range(n):
        price *= 1 + rng.normal(0, 0.01)
        out.append(price)
    return out


def daily_rows(key, name, closes, rng):
    return [
        {key: name, "trade_date": day(i), "open": c * 0.999, "close": c, "high": c * 1.01, "low": c * 0.99,
         "volume": float(rng.integers(1000, 2000)), "amount": c * 1000, "amplitude": 2.0 + rng.random(),
         "pct_change": float(rng.normal(0, 1)), "change_amt": 0.1, "turnover": float(rng.random()),
         "fetched_at": datetime.datetime(2024, 6, 1)}
        for i, c in enumerate(closes)
    ]


def test_first_rounds_of_a_boosted_model_equal_a_shorter_model(spark):
    rng = np.random.default_rng(5)
    rows = [(Vectors.dense(rng.normal(size=4).tolist()), float(rng.integers(0, 2))) for _ in range(80)]
    df = spark.createDataFrame(rows, ["features", "label"])
    long = GBTClassifier(maxIter=5, maxDepth=3, stepSize=0.1, seed=7).fit(df)
    short = GBTClassifier(maxIter=3, maxDepth=3, stepSize=0.1, seed=7).fit(df)
    def body(tree):
        return tree.toDebugString.split("\n", 1)[1]

    assert [body(t) for t in long.trees[:3]] == [body(t) for t in short.trees]
    assert long.treeWeights[:3] == short.treeWeights


def test_industry_model_evaluation_reports_each_board(spark):
    rng = np.random.default_rng(2)
    rows = []
    for name in ("Alpha", "Beta"):
        for i, c in enumerate(made_up_series(rng, 160)):
            rows.append({"board_name": name, "trade_date": day(i).isoformat(), "open": f"{c:.2f}", "high": f"{c * 1.01:.2f}",
                         "low": f"{c * 0.99:.2f}", "close": f"{c:.2f}", "volume": "1000", "amount": f"{c * 1000:.1f}"})
    base = new_base()
    write_table(base, "board_index_text", rows)
    out = evaluation.industry_model_evaluation(spark, base, out_dir=tempfile.mkdtemp()).collect()
    assert {r["industry"] for r in out} == {"alpha", "beta"}
    for r in out:
        assert 0 <= r["accuracy"] <= 1 and 0 <= r["f1"] <= 1 and r["pred"] in (0.0, 1.0)
        assert r["score"] == r["f1"] * r["pred"]
    assert [r["score"] for r in out] == sorted((r["score"] for r in out), reverse=True)


def board_feed(rng):
    rows = []
    for name in ("Board A", "Board B", "Board C"):
        rows += daily_rows("board_name", name, made_up_series(rng, 90), rng)
    return rows


def test_ingest_twice_changes_nothing(spark, odd_dir):
    out = tempfile.mkdtemp(prefix="bourse-ingest-")
    first = ingest.board_daily_ingest(spark, odd_dir, out_dir=out).collect()
    again = ingest.board_daily_ingest(spark, odd_dir, out_dir=out).collect()
    assert sorted(first) == sorted(again)
