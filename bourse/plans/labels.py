"""Next-day direction labels of boards and the naive baseline they are judged against.

Two labels exist. The raw label compares closing prices. The nightly job's label
compares the *robust-scaled* close with the separately scaled previous close, so
its sign can differ from the price move wherever the scaled close is negative;
``label_balance`` measures how often.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bourse.functions.numbers import direction_flag
from bourse.operators.features import quartiles_over, scaled, series_window
from bourse.operators.metrics import classification_metrics
from bourse.plans.bars import series_bars


def board_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per cleaned board bar: today's raw flag ``f``, raw label ``y_raw`` and scaled label ``y_scaled``."""
    bars = series_bars(spark, base_dir, "board").select("board_name", "trade_date", "close")
    w = series_window("board_name")
    df = bars.select(
        "board_name", "trade_date", "close",
        F.lag("close", 1).over(w).alias("close_t1"),
        F.lead("close", 1).over(w).alias("close_next"),
        F.lead(F.lit(True), 1).over(w).isNotNull().alias("has_next"),
    )
    q_close = quartiles_over("close", "board_name")
    q_prev = quartiles_over("close_t1", "board_name")
    has_next = F.col("has_next")
    return df.select(
        "board_name",
        "trade_date",
        direction_flag("close", "close_t1").alias("f"),
        F.when(has_next, direction_flag("close_next", "close")).alias("y_raw"),
        F.when(has_next, direction_flag(scaled(F.col("close_next"), q_close), scaled(F.col("close"), q_prev))).alias(
            "y_scaled"
        ),
    )


def direction_labels_raw(spark: SparkSession, base_dir: str) -> DataFrame:
    """Next-day direction of every board bar from raw closes; NULL on the last bar."""
    return board_labels(spark, base_dir).select("board_name", "trade_date", F.col("y_raw").alias("y"))


def direction_labels_scaled(spark: SparkSession, base_dir: str) -> DataFrame:
    """Next-day direction as the nightly job labels it: from robust-scaled close and previous close."""
    return board_labels(spark, base_dir).select("board_name", "trade_date", F.col("y_scaled").alias("y"))


def label_balance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per board: labelled rows, rises under each label and rows where the labels disagree."""
    df = board_labels(spark, base_dir)
    return df.groupBy("board_name").agg(
        F.count("y_raw").alias("labelled"),
        F.count(F.when(F.col("y_scaled") == 1, 1)).alias("up_scaled"),
        F.count(F.when(F.col("y_raw") == 1, 1)).alias("up_raw"),
        F.count(F.when(F.col("y_scaled") != F.col("y_raw"), 1)).alias("disagree"),
    )


def naive_direction_baseline(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predict tomorrow's raw direction as today's; accuracy, F1 and macro F1 per board."""
    df = board_labels(spark, base_dir).where(F.col("y_raw").isNotNull())
    return classification_metrics(df, "f", "y_raw", by=["board_name"])
