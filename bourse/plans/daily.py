"""Daily-bar analytics and audits over the cleaned stock bars.

Per-stock series work runs in windows partitioned by symbol (a daily series is
bounded by the trading calendar); cross-sectional work runs in windows or
aggregates partitioned by trade_date (bounded by the number of listed stocks).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bourse.operators.features import quartiles_over, scaled, series_window
from bourse.plans.bars import clean_bars, series_bars
from bourse.sources.schemas import BAR_METRICS
from bourse.sources.tables import read_table


def amplitude_recompute(spark: SparkSession, base_dir: str) -> DataFrame:
    """Audit the feed's amplitude against (high - low) / previous close x 100."""
    bars = series_bars(spark, base_dir, "stock")
    df = bars.withColumn("prev_close", F.lag("close", 1).over(series_window("symbol")))
    df = df.where(
        F.col("high").isNotNull() & F.col("low").isNotNull() & F.col("amplitude").isNotNull()
        & F.col("prev_close").isNotNull() & (F.col("prev_close") != 0)
    )
    rec = (F.col("high") - F.col("low")) / F.col("prev_close") * 100
    return df.select(
        "symbol", "trade_date", "amplitude", rec.alias("recomputed"),
        (F.abs(F.col("amplitude") - rec) > 0.01).alias("mismatch"),
    )


def turnover_recompute(spark: SparkSession, base_dir: str) -> DataFrame:
    """Audit the feed's turnover against volume (lots) x 100 / float shares x 100."""
    bars = clean_bars(spark, base_dir, "stock").where(F.col("turnover").isNotNull() & F.col("volume").isNotNull())
    sec = read_table(spark, base_dir, "securities").select("symbol", "float_shares")
    df = bars.join(sec, "symbol", "inner")
    fs = F.col("float_shares")
    rec = F.when(fs.isNotNull() & (fs != 0), F.col("volume") * 100 / fs * 100)
    return df.select(
        "symbol", "trade_date", "turnover", rec.alias("recomputed"),
        (F.abs(F.col("turnover") - rec) > 0.01).alias("mismatch"),
    )


def rolling_volatility(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sample standard deviation of daily percent change over the current and 19 previous rows."""
    bars = series_bars(spark, base_dir, "stock")
    frame = series_window("symbol").rowsBetween(-19, 0)
    full = F.count("pct_change").over(frame) == 20
    return bars.select("symbol", "trade_date", F.when(full, F.stddev_samp("pct_change").over(frame)).alias("vol_20"))


def momentum_cross_rank(spark: SparkSession, base_dir: str) -> DataFrame:
    """20-row momentum per stock and its percent rank among all stocks of the same day."""
    bars = series_bars(spark, base_dir, "stock")
    earlier = F.lag("close", 20).over(series_window("symbol"))
    df = bars.select("symbol", "trade_date", F.when(earlier != 0, F.col("close") / earlier - 1).alias("ret_20"))
    df = df.where(F.col("ret_20").isNotNull())
    day = Window.partitionBy("trade_date").orderBy("ret_20")
    return df.withColumn("pct_rank", F.percent_rank().over(day))


def max_drawdown(spark: SparkSession, base_dir: str) -> DataFrame:
    """Largest peak-to-trough fall of each stock's close, with the peak and trough dates."""
    bars = series_bars(spark, base_dir, "stock").where(F.col("close") > 0).select("symbol", "trade_date", "close")
    run = series_window("symbol").rowsBetween(Window.unboundedPreceding, 0)
    df = bars.select(
        "symbol",
        "trade_date",
        (1 - F.col("close") / F.max("close").over(run)).alias("dd"),
        # date of the running maximum: highest close so far, earliest date on ties
        F.min_by("trade_date", F.struct(-F.col("close"), F.col("trade_date"))).over(run).alias("peak_date"),
    )
    worst = df.groupBy("symbol").agg(F.min(F.struct(-F.col("dd"), "trade_date", "peak_date")).alias("w"))
    return worst.select(
        "symbol",
        (-F.col("w.col1")).alias("max_drawdown"),
        F.col("w.peak_date").alias("peak_date"),
        F.col("w.trade_date").alias("trough_date"),
    )


def symbol_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per stock: bars, first and last day, and market trading days missing in between."""
    bars = clean_bars(spark, base_dir, "stock")
    per = bars.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("bars"), F.min("trade_date").alias("first_date"), F.max("trade_date").alias("last_date")
    )
    # The market calendar: one row per trading day, numbered in order (bounded by the calendar).
    days = bars.select("trade_date").distinct()
    days = days.withColumn("day_no", F.row_number().over(Window.orderBy("trade_date")))
    first = days.select(F.col("trade_date").alias("first_date"), F.col("day_no").alias("first_no"))
    last = days.select(F.col("trade_date").alias("last_date"), F.col("day_no").alias("last_no"))
    df = per.join(first, "first_date").join(last, "last_date")
    return df.select(
        "symbol", "bars", "first_date", "last_date",
        (F.col("last_no") - F.col("first_no") + 1 - F.col("bars")).alias("missing_days"),
    )


def robust_scaler_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per stock and bar metric: count, lower quartile, median and upper quartile."""
    bars = clean_bars(spark, base_dir, "stock")
    pairs = ", ".join(f"'{m}', {m}" for m in BAR_METRICS)
    long = bars.selectExpr("symbol", f"stack({len(BAR_METRICS)}, {pairs}) as (metric, value)")
    stats = long.groupBy("symbol", "metric").agg(
        F.count("value").alias("n"), F.percentile("value", [0.25, 0.5, 0.75]).alias("q")
    )
    return stats.select(
        "symbol", "metric", "n",
        F.col("q").getItem(0).alias("q1"), F.col("q").getItem(1).alias("median"), F.col("q").getItem(2).alias("q3"),
    )


def robust_scaled_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bar metrics of every stock as (x - median) / IQR of that stock (divisor 1 when the IQR is 0)."""
    bars = series_bars(spark, base_dir, "stock")
    return bars.select(
        "symbol", "trade_date", *[scaled(F.col(m), quartiles_over(m, "symbol")).alias(m) for m in BAR_METRICS]
    )


def approx_return_quantiles(spark: SparkSession, base_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate 5th, 50th and 95th percentile of daily percent change across stocks, per day.

    Mergeable quantile sketches (partial aggregation), so a day with very many
    stocks never gathers its raw values in one task.
    """
    bars = clean_bars(spark, base_dir, "stock").where(F.col("pct_change").isNotNull())
    q = F.percentile_approx("pct_change", [0.05, 0.5, 0.95], accuracy)
    df = bars.groupBy("trade_date").agg(F.count(F.lit(1)).alias("stocks"), q.alias("q"))
    return df.select(
        "trade_date", "stocks",
        F.col("q").getItem(0).alias("p05"), F.col("q").getItem(1).alias("p50"), F.col("q").getItem(2).alias("p95"),
    )
