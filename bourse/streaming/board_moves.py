"""Boards through the trading day: how their members stand against the previous close, minute by minute.

The trade stream gives minute bars, which go to a keyed table. A late trade corrects its minute and all later ones of the
day, so each micro-batch computes anew the days of the boards whose members it touched, and writes these rows to a second
keyed table. Both tables have one folder per micro-batch, which a batch replayed after a stop overwrites.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from bourse.operators.cleaning import clean_daily
from bourse.operators.membership import members_by_day
from bourse.streaming.jobs import minute_bars_from_trades, start
from bourse.streaming.keyed_table import batch_writer, read_current


def previous_closes(days: DataFrame, daily: DataFrame) -> DataFrame:
    """``days`` (symbol, trade_date) with ``previous``, the stock's latest positive close before that date; others are left out."""
    closes = clean_daily(daily, "symbol").where(F.col("close") > 0).select("symbol", F.col("trade_date").alias("day"), "close")
    earlier = days.join(closes, "symbol").where(F.col("day") < F.col("trade_date"))
    return earlier.groupBy("symbol", "trade_date").agg(F.max_by("close", "day").alias("previous"))


def board_moves(bars: DataFrame, members: DataFrame) -> DataFrame:
    """Per board and minute with a member's bar: members seen so far that day, rising, falling, and their mean change in percent.

    ``bars`` has symbol, trade_date, time, close and previous. Each bar replaces what its stock added to the board's sums
    before, so a day is one running sum over its minutes. Changes are summed as decimals, whose order doesn't matter.
    """
    moves = {
        "stocks": F.lit(1),
        "rising": (F.col("close") > F.col("previous")).cast("int"),
        "falling": (F.col("close") < F.col("previous")).cast("int"),
        "change": ((F.col("close") / F.col("previous") - 1) * 100).cast("decimal(26,14)"),
    }
    stock = Window.partitionBy("symbol", "trade_date").orderBy("time")
    bars = bars.select("symbol", "trade_date", "time", *[v.alias(n) for n, v in moves.items()])
    bars = bars.select("symbol", "trade_date", "time", *[(F.col(n) - F.coalesce(F.lag(n).over(stock), F.lit(0))).alias(n) for n in moves])
    day = bars.groupBy("symbol", "trade_date").agg(F.collect_list(F.struct("time", *moves)).alias("minutes"))  # 240 at most
    minutes = members_by_day(members, day).select("board_name", "trade_date", F.inline("minutes"))
    minutes = minutes.groupBy("board_name", "trade_date", "time").agg(*[F.sum(n).alias(n) for n in moves])
    so_far = Window.partitionBy("board_name", "trade_date").orderBy("time")
    sums = minutes.select("board_name", "time", *[F.sum(n).over(so_far).alias(n) for n in moves])
    return sums.select("board_name", "time", "stocks", "rising", "falling", (F.col("change").cast("double") / F.col("stocks")).alias("mean_change"))


def streaming_board_moves(trades: DataFrame, members: DataFrame, daily: DataFrame, table: str, checkpoint: str, **kw) -> StreamingQuery:
    """Keep the board table at ``table`` current from the trade stream; read it with :func:`read_board_moves`."""

    def merge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch_writer(f"{table}/bars", ["symbol", "time", "close"])(batch, batch_id)
        new = spark.read.parquet(f"{table}/bars/batch={batch_id}").withColumn("trade_date", F.to_date("time"))
        touched = new.select("symbol", "trade_date").distinct()
        boards = members_by_day(members, touched).select("board_name", "trade_date").distinct()
        since = new.agg(F.min("trade_date")).first()[0]
        bars = read_current(spark, f"{table}/bars", ["symbol", "time"]).where(F.col("time") >= F.lit(since).cast("timestamp_ntz"))
        bars = bars.withColumn("trade_date", F.to_date("time")).join(touched.select("trade_date").distinct(), "trade_date", "left_semi")
        known = previous_closes(bars.select("symbol", "trade_date").distinct(), daily)
        moves = board_moves(bars.join(known, ["symbol", "trade_date"]), members).withColumn("trade_date", F.to_date("time"))
        batch_writer(f"{table}/moves")(moves.join(boards, ["board_name", "trade_date"], "left_semi").drop("trade_date"), batch_id)

    return start(minute_bars_from_trades(trades), "board_moves", checkpoint, merge, **kw)


def read_board_moves(spark: SparkSession, table: str) -> DataFrame:
    """One row per (board_name, time)."""
    return read_current(spark, f"{table}/moves", ["board_name", "time"])
