"""Trade (tick) analytics: bars from trades, daily VWAP, activity, delays, order flow.

The tick table is the largest input and one stock holds a tenth of it. Every job
here shuffles the raw trades exactly once, hashed by (symbol, minute stamp): the
repeated deliveries of a trade share that key, so de-duplication by trade_id is
local, and a minute of one stock is a small group even for the busiest stock.
Per-minute aggregates are then rolled up to days, so no task ever holds a whole
day of the busiest stock's raw trades.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bourse.operators.bars import bar_price, minute_floor, trade_minute_stamp
from bourse.sources.tables import read_table

TASK_TRADES = 500_000  # trades that one task sorts, about


def trade_tasks(ticks: DataFrame) -> int:
    """Tasks to deal trades to, so that the memory of one does not grow with the table.

    Adaptive execution would merge partitions by their compressed size, and sorted trades compress to a twentieth.
    """
    return max(ticks.sparkSession.sparkContext.defaultParallelism, -(-ticks.count() // TASK_TRADES))


def trades_by_minute(spark: SparkSession, base_dir: str, usable_only: bool = True) -> DataFrame:
    """One row per trade with its bar stamp ``time`` and ``trade_date``, partitioned by (symbol, time).

    ``usable_only`` leaves out trades without a price or with no lots.
    """
    ticks = read_table(spark, base_dir, "ticks")
    tasks = trade_tasks(ticks)
    if usable_only:
        ticks = ticks.where(F.col("price").isNotNull() & (F.col("lots") > 0))
    df = ticks.withColumn("time", trade_minute_stamp("ts")).repartition(tasks, "symbol", "time")
    return df.dropDuplicates(["symbol", "time", "trade_id"]).withColumn("trade_date", F.to_date("ts"))


def minute_stats(trades: DataFrame) -> DataFrame:
    """Per (symbol, minute stamp): trade count, lots, amount, first/last trade and price extremes."""
    return trades.groupBy("symbol", "trade_date", "time").agg(
        F.count(F.lit(1)).alias("trades"),
        F.sum("lots").alias("lots"),
        F.sum("amount").alias("amount"),
        F.min(F.struct("ts", "trade_id", "price")).alias("first"),
        F.max(F.struct("ts", "trade_id", "price")).alias("last"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
    )


def ticks_to_minute_bars(spark: SparkSession, base_dir: str) -> DataFrame:
    """One-minute bars of every stock built from its trades, in the minute-bar schema."""
    m = minute_stats(trades_by_minute(spark, base_dir))
    return m.select(
        "symbol",
        "time",
        F.col("first.price").alias("open"),
        F.col("last.price").alias("close"),
        "high",
        "low",
        F.col("lots").cast("double").alias("volumn"),
        "amount",
        bar_price("amount", "lots").alias("price"),
    )


def daily_vwap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per stock and day: trades, lots, volume-weighted average price, first and last price."""
    m = minute_stats(trades_by_minute(spark, base_dir))
    d = m.groupBy("symbol", "trade_date").agg(
        F.sum("trades").alias("trades"),
        F.sum("lots").alias("lots"),
        F.sum("amount").alias("amount"),
        F.min("first").alias("first"),
        F.max("last").alias("last"),
    )
    return d.select(
        "symbol", "trade_date", "trades", "lots",
        (F.col("amount") / (F.col("lots") * 100)).alias("vwap"),
        F.col("first.price").alias("first_price"),
        F.col("last.price").alias("last_price"),
    )


def _daily_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    trades = trades_by_minute(spark, base_dir, usable_only=False)
    delay = F.timestamp_diff("MICROSECOND", F.col("ts"), F.col("recv_ts")) / F.lit(1e6)
    per_min = trades.groupBy("symbol", "trade_date", "time").agg(
        F.count(F.lit(1)).alias("trades"),
        F.count(F.when(delay > 60, 1)).alias("late"),
        F.max(delay).alias("max_delay_s"),
    )
    return per_min.groupBy("symbol", "trade_date").agg(
        F.sum("trades").alias("trades"), F.sum("late").alias("late"), F.max("max_delay_s").alias("max_delay_s")
    )


def late_arrival_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per stock and day: trades, trades that arrived over a minute late, and the worst delay in seconds."""
    return _daily_counts(spark, base_dir)


def heavy_tick_symbols(spark: SparkSession, base_dir: str, top: int = 10) -> DataFrame:
    """Per day the ten stocks with most trades, with their share of the day's trades."""
    d = _daily_counts(spark, base_dir).select("symbol", "trade_date", "trades")
    day = Window.partitionBy("trade_date")
    ranked = d.select(
        "trade_date",
        F.row_number().over(day.orderBy(F.col("trades").desc(), F.col("symbol"))).alias("rank"),
        "symbol",
        "trades",
        (F.col("trades") / F.sum("trades").over(day)).alias("share"),
    )
    return ranked.where(F.col("rank") <= top)


def order_flow_imbalance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per stock and minute: buyer- and seller-initiated lots and their imbalance."""
    t = trades_by_minute(spark, base_dir)
    side = F.upper("side")
    lots = F.col("lots")
    m = t.groupBy("symbol", "time").agg(
        F.coalesce(F.sum(F.when(side == "B", lots)), F.lit(0)).alias("buy_lots"),
        F.coalesce(F.sum(F.when(side == "S", lots)), F.lit(0)).alias("sell_lots"),
        F.coalesce(F.sum(F.when(side.isNull() | ~side.isin("B", "S"), lots)), F.lit(0)).alias("neutral_lots"),
    )
    b, s = F.col("buy_lots"), F.col("sell_lots")
    return m.withColumn("imbalance", F.when(b + s != 0, (b - s) / (b + s)))


def intraday_volume_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per stock and minute of the session: average share of the day's lots traded in that minute."""
    m = trades_by_minute(spark, base_dir).groupBy("symbol", "trade_date", "time").agg(F.sum("lots").alias("lots"))
    # A stock's minutes are few, and everything below is by stock.
    m = m.repartition(trade_tasks(read_table(spark, base_dir, "ticks")), "symbol")
    day = Window.partitionBy("symbol", "trade_date")
    m = m.select(
        "symbol",
        F.date_format("time", "HH:mm").alias("minute"),
        (F.col("lots") / F.sum("lots").over(day)).alias("ratio"),
        (F.col("time") == F.min("time").over(day)).cast("long").alias("opens_day"),
    )
    per = m.groupBy("symbol", "minute").agg(F.sum("ratio").alias("total"), F.sum("opens_day").alias("opened"))
    # Each day has one first minute, so these add up to the stock's days: one row per session minute to add.
    days = F.sum("opened").over(Window.partitionBy("symbol"))
    return per.select("symbol", "minute", days.alias("days"), (F.col("total") / days).alias("share"))


def approx_distinct_active_symbols(spark: SparkSession, base_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate number of distinct stocks trading in each clock minute (mergeable HyperLogLog++)."""
    ticks = read_table(spark, base_dir, "ticks")
    return ticks.groupBy(minute_floor("ts").alias("minute")).agg(
        F.approx_count_distinct("symbol", rsd).alias("active")
    )
