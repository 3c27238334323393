"""Streaming jobs over the trade feed and the minute-bar feed.

Sources are streaming DataFrames (for example a folder the feed keeps dropping
parquet files into, read with :func:`bourse.sources.tables.read_feed_stream`).
Every job checkpoints its progress and state, so a stopped job restarts where it
left off, and every sink is idempotent per micro-batch, so nothing is written twice.

* Trades delivered more than once are dropped by ``dropDuplicates(trade_id)``;
  its state keeps every trade id seen, however late a repeat arrives. On a
  cluster this state belongs in the RocksDB state store (see :func:`use_rocksdb_state`).
* Bars and sliding windows are streaming aggregations in update mode: each
  micro-batch emits the complete new value of every bar it touched, and
  ``foreachBatch`` upserts those rows into a keyed table.
* The watermarked variant bounds state: bars are emitted once, when the
  watermark (event time minus ten minutes) passes the end of their minute.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from bourse.operators.bars import bar_price, trade_minute_stamp
from bourse.plans.ingest import MINUTE_COLUMNS, TICK_COLUMNS
from bourse.streaming.keyed_table import batch_writer

BAR_COLUMNS = ["symbol", "time", "open", "close", "high", "low", "volumn", "amount", "price"]


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (on local disk, checkpointed), not on the JVM heap."""
    spark.conf.set(
        "spark.sql.streaming.stateStore.providerClass",
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    )


def _usable(trades: DataFrame) -> DataFrame:
    return trades.where(F.col("price").isNotNull() & (F.col("lots") > 0))


def _bar_values(df: DataFrame) -> DataFrame:
    return df.select(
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


def minute_bars_from_trades(trades: DataFrame) -> DataFrame:
    """Streaming one-minute bars (update mode): every trade counted once, late ones included."""
    t = _usable(trades).dropDuplicates(["trade_id"]).withColumn("time", trade_minute_stamp("ts"))
    agg = t.groupBy("symbol", "time").agg(
        F.min(F.struct("ts", "trade_id", "price")).alias("first"),
        F.max(F.struct("ts", "trade_id", "price")).alias("last"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.sum("lots").alias("lots"),
        F.sum("amount").alias("amount"),
    )
    return _bar_values(agg)


def sliding_vwap(trades: DataFrame, length: str = "5 minutes", step: str = "1 minute") -> DataFrame:
    """Streaming sliding-window trades, lots and VWAP per stock (update mode)."""
    t = _usable(trades).dropDuplicates(["trade_id"])
    agg = t.groupBy("symbol", F.window("ts", length, step).alias("w")).agg(
        F.count(F.lit(1)).alias("trades"), F.sum("lots").alias("lots"), F.sum("amount").alias("amount")
    )
    return agg.select(
        "symbol",
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        "trades",
        "lots",
        (F.col("amount") / (F.col("lots") * 100)).alias("vwap"),
    )


def watermarked_minute_bars(trades: DataFrame, lateness: str = "10 minutes") -> DataFrame:
    """Streaming one-minute bars emitted once, when the watermark passes the minute (append mode).

    Trades later than the lateness limit are dropped; repeats within it count once.
    Bars are clock minutes stamped with their end. Watermarks need a zoned timestamp,
    so event time is read in the session time zone and the stamp converted back.
    """
    t = _usable(trades).withColumn("event_ts", F.col("ts").cast("timestamp"))
    t = t.withWatermark("event_ts", lateness).dropDuplicatesWithinWatermark(["trade_id"])
    agg = t.groupBy("symbol", F.window("event_ts", "1 minute").alias("w")).agg(
        F.min(F.struct("ts", "trade_id", "price")).alias("first"),
        F.max(F.struct("ts", "trade_id", "price")).alias("last"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.sum("lots").alias("lots"),
        F.sum("amount").alias("amount"),
    )
    return _bar_values(agg.withColumn("time", F.col("w.end").cast("timestamp_ntz")))


def start(
    df: DataFrame,
    name: str,
    checkpoint: str,
    sink=None,
    path: str | None = None,
    output_mode: str = "update",
    available_now: bool = True,
) -> StreamingQuery:
    """Start a streaming query with a checkpoint; either ``foreachBatch(sink)`` or a parquet sink at ``path``."""
    use_rocksdb_state(df.sparkSession)
    w = df.writeStream.queryName(name).option("checkpointLocation", checkpoint).outputMode(output_mode)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    if sink is not None:
        return w.foreachBatch(sink).start()
    return w.format("parquet").option("path", path).start()


def streaming_minute_bars(trades: DataFrame, table: str, checkpoint: str, **kw) -> StreamingQuery:
    """Keep the minute-bar table at ``table`` current from the trade stream."""
    return start(minute_bars_from_trades(trades), "minute_bars", checkpoint, batch_writer(table, BAR_COLUMNS), **kw)


def streaming_tick_dedup(trades: DataFrame, path: str, checkpoint: str, **kw) -> StreamingQuery:
    """Append each trade once to the trade table at ``path`` (exactly-once file sink)."""
    clean = trades.dropDuplicates(["trade_id"]).select(*TICK_COLUMNS)
    return start(clean, "tick_dedup", checkpoint, path=path, output_mode="append", **kw)


def streaming_vwap_sliding(trades: DataFrame, table: str, checkpoint: str, **kw) -> StreamingQuery:
    """Keep sliding five-minute VWAP rows per stock at ``table`` current from the trade stream."""
    return start(sliding_vwap(trades), "vwap_sliding", checkpoint, batch_writer(table), **kw)


def streaming_minute_bars_watermarked(trades: DataFrame, path: str, checkpoint: str, **kw) -> StreamingQuery:
    """Append each closed minute bar once to the parquet table at ``path``."""
    bars = watermarked_minute_bars(trades)
    return start(bars, "minute_bars_watermarked", checkpoint, path=path, output_mode="append", **kw)


def streaming_minute_bar_upsert(bars: DataFrame, table: str, checkpoint: str, **kw) -> StreamingQuery:
    """Upsert the bar feed stream into the keyed bar table at ``table`` (one folder per micro-batch).

    Read with ``read_current(keys=["symbol", "time"], order=["ingested_at", "close"])``:
    a later delivery of a minute, or an equal one with a larger close, replaces earlier ones.
    """
    return start(bars, "minute_bar_upsert", checkpoint, batch_writer(table, MINUTE_COLUMNS + ["ingested_at"]), output_mode="append", **kw)


def daily_bar_upsert(feed: DataFrame, table: str, checkpoint: str, **kw) -> StreamingQuery:
    """Merge the daily stock feed into the bar table batch by batch, recording each batch's last fetched_at.

    Read with ``read_current(keys=["symbol", "trade_date"], order=DAILY_ORDER)``.
    """
    write_rows = batch_writer(table)

    def merge(batch: DataFrame, batch_id: int) -> None:
        write_rows(batch, batch_id)
        log = batch.agg(F.max("fetched_at").alias("last_fetched_at"), F.count(F.lit(1)).alias("rows"))
        log.withColumn("batch", F.lit(batch_id)).write.mode("overwrite").parquet(f"{table}_log/batch={batch_id}")

    return start(feed, "daily_bar_upsert", checkpoint, merge, output_mode="append", **kw)


def last_merged_fetched_at(spark: SparkSession, table: str):
    """The latest ``fetched_at`` merged so far by :func:`daily_bar_upsert` into ``table`` (None before any batch)."""
    try:
        log = spark.read.parquet(f"{table}_log")
    except Exception:
        return None
    return log.agg(F.max("last_fetched_at")).first()[0]
