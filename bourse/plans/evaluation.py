"""Evaluation of a boosted-tree direction model of its own for each board, on the exploratory feature set.

For every board of the second provider, 225 settings of a gradient-boosted tree classifier are compared by 5-fold
cross-validated accuracy on its train rows (the first three quarters of its complete rows). The chosen one, fitted on all
train rows, gives accuracy and F1 of class 1 on the validation rows, the 0/1 call for the board's latest row and the
composite score F1 x call. One Spark job compares all boards; a task takes one board, whose rows are bounded by the
trading calendar, and one depth of trees.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bourse.operators.boosting import boost, into_bins
from bourse.operators.models import fold_column
from bourse.plans.draft import DRAFT_FEATURES, KEY, draft_features, with_chronological_split
from bourse.session import run_path

ROUNDS = (3, 4, 5, 6, 7)
RATES = (0.02, 0.01, 0.007)
DEPTHS = (3, 4, 5, 6, 7)
MIN_GAINS = (0.02, 0.01, 0.007)
FOLDS = 5

_FOUND = f"{KEY} string, rounds int, rate double, depth int, min_gain double, cv_accuracy double, tp long, fp long, fn long, tn long, pred double"


def evaluation_rows(flat: DataFrame) -> DataFrame:
    """Train and valid rows of every board, and its latest row as split 'latest': pos, fold, y and an array of features."""
    last = F.max("pos").over(Window.partitionBy(KEY))
    latest = flat.withColumn("_last", last).where(F.col("pos") == F.col("_last")).withColumn("split", F.lit("latest"))
    both = with_chronological_split(flat).unionByName(latest.drop("_last"))
    features = F.array(*[F.col(c) for c in DRAFT_FEATURES])
    return both.select(KEY, "pos", "split", fold_column(KEY, folds=FOLDS).alias("fold"), "y", features.alias("features"))


def compare_settings(
    rows: DataFrame, rounds: Sequence[int] = ROUNDS, rates: Sequence[float] = RATES, depths: Sequence[int] = DEPTHS,
    min_gains: Sequence[float] = MIN_GAINS,
) -> DataFrame:
    """Per board of ``rows`` (as from :func:`evaluation_rows`) and setting: mean accuracy over the folds, and of the model
    fitted on all train rows its hits and misses on the validation rows and its call for the latest row.

    A model of few rounds is the beginning of one of many. Boards without train or validation rows have no result.
    """

    def search(key: tuple, frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values(["split", "pos"])
        split, fold = frame["split"].to_numpy(), frame["fold"].to_numpy()
        train, valid, latest = (split == s for s in ("train", "valid", "latest"))
        if not train.any() or not valid.any():
            return pd.DataFrame(columns=[c.split()[0] for c in _FOUND.split(", ")], dtype=object)
        label = np.nan_to_num(frame["y"].to_numpy(float))
        values = np.array(frame["features"].tolist(), float)
        folds = [k for k in range(FOLDS) if (train & (fold == k)).any()]
        fits = np.array([*(train & (fold != k) for k in folds), train])
        settings = list(product(rates, min_gains))
        rate, gain = (np.repeat(v, len(fits)) for v in zip(*settings))
        odds = boost(into_bins(values, train), label, np.tile(fits, (len(settings), 1)), rate, gain, key[1], max(rounds))
        calls = odds.reshape(len(odds), len(settings), len(fits), -1) > 0
        out = []
        for n, (i, (own_rate, own_gain)) in product(rounds, enumerate(settings)):
            right = calls[n - 1, i] == (label == 1)
            accuracy = np.mean([right[j, train & (fold == k)].mean() for j, k in enumerate(folds)])
            up, hit = calls[n - 1, i, -1], right[-1]
            counts = [int((valid & a & b).sum()) for a, b in ((up, hit), (up, ~hit), (~up, ~hit), (~up, hit))]
            out.append((key[0], n, own_rate, key[1], own_gain, accuracy, *counts, float(up[latest].any())))
        return pd.DataFrame(out, columns=[c.split()[0] for c in _FOUND.split(", ")])

    dealt = rows.withColumn("depth", F.explode(F.array(*map(F.lit, depths))))
    # A number of partitions of its own keeps adaptive execution from putting all boards into one task, small as they are.
    dealt = dealt.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), KEY, "depth")
    return dealt.groupBy(KEY, "depth").applyInPandas(search, _FOUND)


def industry_model_evaluation(spark: SparkSession, base_dir: str, out_dir: str | None = None, **settings: Sequence) -> DataFrame:
    """Per board: validation accuracy and F1 of its chosen model, next-day call and score F1 x call, best first.

    ``settings`` are those of :func:`compare_settings`. Of settings with equal accuracy the one with the fewest and
    shallowest trees counts, then the largest least gain and learning rate. The table is written and read back.
    """
    path = out_dir or run_path(spark, base_dir, "industry_model_evaluation")
    draft_features(spark, base_dir).write.mode("overwrite").parquet(f"{path}/features")
    found = compare_settings(evaluation_rows(spark.read.parquet(f"{path}/features")), **settings)
    order = Window.partitionBy(KEY).orderBy(F.desc("cv_accuracy"), "rounds", "depth", F.desc("min_gain"), F.desc("rate"))
    best = found.withColumn("_place", F.row_number().over(order)).where("_place = 1")
    called = 2 * F.col("tp") + F.col("fp") + F.col("fn")
    f1 = F.when(called > 0, 2 * F.col("tp") / called).otherwise(F.lit(0.0))
    accuracy = (F.col("tp") + F.col("tn")) / (F.col("tp") + F.col("fp") + F.col("fn") + F.col("tn"))
    best.select(F.col(KEY).alias("industry"), accuracy.alias("accuracy"), f1.alias("f1"), "pred", (f1 * F.col("pred")).alias("score")).write.mode("overwrite").parquet(f"{path}/boards")
    return spark.read.parquet(f"{path}/boards").orderBy(F.col("score").desc(), F.col("industry"))
