"""Cleaned daily bars of stocks and boards: the input of every daily job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bourse.operators.cleaning import clean_daily
from bourse.operators.features import by_series
from bourse.sources.tables import read_table

# Daily feed table and series key of each level.
LEVELS = {"stock": ("stock_daily", "symbol"), "board": ("board_daily", "board_name")}


def clean_bars(spark: SparkSession, base_dir: str, level: str = "stock") -> DataFrame:
    """One current bar per series and trade_date (latest delivery, then larger close, then larger volume)."""
    table, key = LEVELS[level]
    return clean_daily(read_table(spark, base_dir, table), key)


def series_bars(spark: SparkSession, base_dir: str, level: str = "stock") -> DataFrame:
    """:func:`clean_bars` partitioned by series: one shuffle serves the cleaning and any window over a series."""
    table, key = LEVELS[level]
    return clean_daily(by_series(read_table(spark, base_dir, table), key), key)


def latest_row_per_symbol(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each stock's most recent cleaned daily bar -- the row the nightly jobs score.

    A max over a (trade_date, bar) struct per symbol: partial aggregation, one
    shuffle, no per-symbol sort.
    """
    from pyspark.sql import functions as F

    bars = clean_bars(spark, base_dir, "stock")
    metrics = ["open", "close", "high", "low", "volume", "amount", "amplitude", "pct_change", "change_amt", "turnover"]
    last = bars.groupBy("symbol").agg(F.max(F.struct("trade_date", *metrics)).alias("_r"))
    return last.select("symbol", "_r.trade_date", *[f"_r.{m}" for m in metrics])
