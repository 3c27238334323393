"""Jobs over accepted one-minute bars: resampling, daily roll-up and completeness."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bourse.operators.bars import expected_minute_stamp, ohlc_aggs, resample_bars
from bourse.plans.ingest import accepted_minute_bars

MINUTES_PER_DAY = 240


def minute_resample(spark: SparkSession, base_dir: str, minutes: int = 5) -> DataFrame:
    """Bars of ``minutes`` (default 5) from the accepted one-minute bars of every stock."""
    return resample_bars(accepted_minute_bars(spark, base_dir), minutes)


def daily_from_minute_bars(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily bars per stock rolled up from its accepted one-minute bars."""
    bars = accepted_minute_bars(spark, base_dir)
    return bars.groupBy("symbol", F.to_date("time").alias("trade_date")).agg(
        *ohlc_aggs(F.col("time"), "open", "close", "high", "low"),
        F.sum("volumn").alias("volume"),
        F.sum("amount").alias("amount"),
        F.count(F.lit(1)).alias("bars"),
    )


def minute_bar_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per stock and day: accepted bars at the 240 session stamps, stamps missing, zero-volume bars."""
    bars = accepted_minute_bars(spark, base_dir)
    df = bars.groupBy("symbol", F.to_date("time").alias("trade_date")).agg(
        F.count(F.when(expected_minute_stamp("time"), 1)).alias("bars"),
        F.count(F.when(F.col("volumn") == 0, 1)).alias("zero_volume"),
    )
    return df.select("symbol", "trade_date", "bars", (F.lit(MINUTES_PER_DAY) - F.col("bars")).alias("missing"), "zero_volume")
