"""Ingest jobs: raw feeds to clean, typed, deduplicated tables plus quarantines.

Each job reads its feed with an explicit schema, resolves repeats and revisions
per natural key, writes the clean table (partitioned by a date part so later
readers prune), writes rejected rows with a reason to a quarantine table, and
returns the clean table as read back from storage -- a cut in the lineage that
also proves the write.

All writes use ``overwrite`` of whole tables (or of the partitions present), so a
rerun of the same input gives the same tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bourse.functions.names import name_key
from bourse.functions.numbers import coerce_number
from bourse.operators.cleaning import DAILY_ORDER, latest_per_key, rank_current
from bourse.plans.trades import ticks_to_minute_bars
from bourse.session import run_path
from bourse.sources.schemas import DAILY_COLUMNS
from bourse.sources.tables import read_table


def _write(df: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Overwrite the table at ``path`` and read it back; a partitioned table is rebalanced by its partition
    columns first, so each partition gets a few right-sized files (adaptive execution splits skewed ones)."""
    if partition_by:
        df.hint("rebalance", *partition_by).write.mode("overwrite").partitionBy(*partition_by).parquet(path)
    else:
        df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _daily_ingest(spark: SparkSession, base_dir: str, table: str, key: str, out_dir: str | None) -> DataFrame:
    root = out_dir or run_path(spark, base_dir, f"{table}_ingest")
    feed = read_table(spark, base_dir, table)
    cols = [key, "trade_date", *DAILY_COLUMNS, "fetched_at"]
    versions = rank_current(feed, [key, "trade_date"], DAILY_ORDER).select(
        *cols,
        F.when(F.col("_version") == 1, "current").otherwise("superseded").alias("status"),
        F.year("trade_date").alias("trade_year"),
    )
    written = _write(versions.distinct(), f"{root}/bars", "status", "trade_year")
    return written.where(F.col("status") == "current").select(*cols)


def stock_daily_ingest(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean daily stock bar table: one current row per (symbol, trade_date), late revisions applied.

    Writes one table partitioned by status (current, or superseded by a revision) and trade year.
    """
    return _daily_ingest(spark, base_dir, "stock_daily", "symbol", out_dir)


def board_daily_ingest(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean daily board bar table: one current row per (board_name, trade_date)."""
    return _daily_ingest(spark, base_dir, "board_daily", "board_name", out_dir)


# ------------------------------------------------------------------ minute bars

MINUTE_COLUMNS = ["symbol", "time", "open", "close", "high", "low", "volumn", "amount", "price"]


def minute_bar_reject_reason():
    """Why a minute bar is inconsistent, or NULL when it is accepted."""
    o, c, h, lo = F.col("open"), F.col("close"), F.col("high"), F.col("low")
    any_null = F.lit(False)
    for name in ["open", "close", "high", "low", "volumn", "price"]:
        any_null = any_null | F.col(name).isNull()
    return (
        F.when(any_null, F.lit("null_field"))
        .when(h < lo, F.lit("high_below_low"))
        .when(h < F.greatest(o, c), F.lit("high_below_open_close"))
        .when(lo > F.least(o, c), F.lit("low_above_open_close"))
    )


def latest_minute_bars(bars: DataFrame) -> DataFrame:
    """Per (symbol, time) the latest delivery (then the larger close)."""
    return latest_per_key(bars, ["symbol", "time"], ["ingested_at", "close"])


def accepted_minute_bars(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest delivery of each (symbol, minute) that passes the consistency checks (not written)."""
    latest = latest_minute_bars(read_table(spark, base_dir, "minute_bars"))
    return latest.where(minute_bar_reject_reason().isNull()).select(*MINUTE_COLUMNS)


def minute_bars_ingest(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load one-minute bars: collapse repeats, keep the latest delivery per stock and minute,
    mark inconsistent bars as rejected with a reason; one table partitioned by status and date."""
    root = out_dir or run_path(spark, base_dir, "minute_bars_ingest")
    latest = latest_minute_bars(read_table(spark, base_dir, "minute_bars"))
    judged = latest.withColumn("reason", minute_bar_reject_reason()).select(
        "*",
        F.when(F.col("reason").isNull(), "accepted").otherwise("rejected").alias("status"),
        F.to_date("time").alias("trade_date"),
    )
    written = _write(judged, f"{root}/bars", "status", "trade_date")
    return written.where(F.col("status") == "accepted").select(*MINUTE_COLUMNS)


def minute_bars_backfill(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Complete the minute-bar table: the delivered bar where it is usable, else the bar that the trades give.

    ``source`` says which ('feed' or 'trades'); a row never mixes the two. Written partitioned by date.
    """
    delivered = accepted_minute_bars(spark, base_dir).withColumn("source", F.lit("feed"))
    bars = delivered.unionByName(ticks_to_minute_bars(spark, base_dir).withColumn("source", F.lit("trades")))
    bars = bars.withColumn("delivered", F.col("source") == "feed").withColumn("trade_date", F.to_date("time"))
    best = latest_per_key(bars, ["symbol", "time"], ["delivered"]).drop("delivered")
    path = f"{out_dir or run_path(spark, base_dir, 'minute_bars_backfill')}/bars"
    return _write(best, path, "trade_date").select(*MINUTE_COLUMNS, "source")


# ------------------------------------------------------------------------ ticks

TICK_COLUMNS = ["trade_id", "symbol", "ts", "price", "lots", "amount", "side", "recv_ts"]


def tick_reject_reason():
    return F.when(F.col("price").isNull(), F.lit("null_price")).when(F.col("lots") <= 0, F.lit("non_positive_lots"))


def ticks_ingest(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load the trade feed: one row per trade, side codes upper-cased, unusable trades
    (no price, no lots) quarantined with a reason; accepted trades partitioned by trade date."""
    root = out_dir or run_path(spark, base_dir, "ticks_ingest")
    # Repeats are identical copies, so rejects can be told apart at the scan, before the shuffle.
    feed = read_table(spark, base_dir, "ticks").select(*TICK_COLUMNS).withColumn("side", F.upper("side"))
    judged = feed.withColumn("reason", tick_reject_reason())
    accepted = feed.where(tick_reject_reason().isNull()).dropDuplicates(["trade_id"])
    _write(judged.where(F.col("reason").isNotNull()).dropDuplicates(["trade_id"]), f"{root}/quarantine")
    written = _write(accepted.withColumn("trade_date", F.to_date("ts")), f"{root}/trades", "trade_date")
    return written.select(*TICK_COLUMNS)


# ------------------------------------------------------- second provider's text quotes

TEXT_METRICS = ["open", "high", "low", "close", "volume", "amount"]


def parse_trade_date(c):
    """'YYYY-MM-DD' or 'YYYYMMDD' to a date; any other text (or an impossible date) to NULL."""
    s = F.col(c)
    return (
        F.when(s.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(s, "yyyy-MM-dd"))
        .when(s.rlike(r"^[0-9]{8}$"), F.try_to_date(s, "yyyyMMdd"))
    )


def typed_board_quotes(raw: DataFrame) -> DataFrame:
    """Typed second-provider quotes keyed by normalised board name; ``trade_date`` NULL when unreadable."""
    return raw.select(
        name_key("board_name").alias("board_name"),
        parse_trade_date("trade_date").alias("trade_date"),
        *[coerce_number(m).alias(m) for m in TEXT_METRICS],
        F.col("trade_date").alias("trade_date_text"),
    )


def dedup_board_quotes(typed: DataFrame) -> DataFrame:
    """One row per (board_name, trade_date): exact repeats once, then the larger close."""
    rows = typed.where(F.col("trade_date").isNotNull()).select("board_name", "trade_date", *TEXT_METRICS)
    return latest_per_key(rows, ["board_name", "trade_date"], ["close"])


def coerced_board_quotes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Second-provider quotes as typed rows (not written)."""
    return dedup_board_quotes(typed_board_quotes(read_table(spark, base_dir, "board_index_text")))


def board_index_text_coercion(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Turn the second provider's all-text quotes into typed rows; unreadable numbers become NULL,
    rows with an unreadable date go to a quarantine table."""
    root = out_dir or run_path(spark, base_dir, "board_index_text_coercion")
    raw = read_table(spark, base_dir, "board_index_text")
    typed = typed_board_quotes(raw)
    rejected = raw.where(parse_trade_date("trade_date").isNull()).withColumn("reason", F.lit("unreadable_trade_date"))
    _write(rejected, f"{root}/quarantine")
    _write(dedup_board_quotes(typed), f"{root}/quotes")
    return spark.read.parquet(f"{root}/quotes")


def feed_revision_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """How the daily stock feed revises bars, per stock.

    bars = distinct (symbol, trade_date) keys; revised = keys delivered with more than one
    distinct row (exact repeats are not revisions); repeats = surplus exact copies;
    max_revision_hours = longest time between the first and the last delivery of a key.
    """
    feed = read_table(spark, base_dir, "stock_daily")
    copies = feed.groupBy(*feed.columns).agg(F.count(F.lit(1)).alias("_n"))
    per_key = copies.groupBy("symbol", "trade_date").agg(
        F.count(F.lit(1)).alias("versions"),
        F.sum(F.col("_n") - 1).alias("repeats"),
        F.min("fetched_at").alias("first"),
        F.max("fetched_at").alias("last"),
    )
    hours = F.timestamp_diff("MICROSECOND", F.col("first"), F.col("last")) / F.lit(3.6e9)
    return per_key.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("bars"),
        F.count(F.when(F.col("versions") > 1, 1)).alias("revised"),
        F.sum("repeats").alias("repeats"),
        F.max(hours).alias("max_revision_hours"),
    )
