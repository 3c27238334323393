"""Board-level jobs: membership on a day, breadth, index versus members, provider reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bourse.functions.names import name_key
from bourse.operators.membership import member_on, members_by_day, trimmed_members
from bourse.plans.bars import clean_bars
from bourse.plans.features import complete_training_rows
from bourse.plans.ingest import coerced_board_quotes
from bourse.sources.tables import read_table


def board_members_asof(spark: SparkSession, base_dir: str, day=None) -> DataFrame:
    """Stocks belonging to each board on ``day`` (default: the latest in_date), with the start of membership."""
    members = trimmed_members(read_table(spark, base_dir, "board_members"))
    if day is None:
        # One scalar: the latest in_date. As a literal it also prunes the scan by in_date.
        day = members.agg(F.max("in_date")).first()[0]
    on = F.lit(day).cast("date")
    return members.where(member_on(on)).groupBy("board_name", "symbol").agg(F.min("in_date").alias("since"))


def _member_moves(spark: SparkSession, base_dir: str) -> DataFrame:
    members = read_table(spark, base_dir, "board_members")
    bars = clean_bars(spark, base_dir, "stock").where(F.col("pct_change").isNotNull())
    return members_by_day(members, bars.select("symbol", "trade_date", "pct_change"))


def board_breadth(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per board and day: member stocks rising, falling and unchanged."""
    pct = F.col("pct_change")
    return _member_moves(spark, base_dir).groupBy("board_name", "trade_date").agg(
        F.count(F.when(pct > 0, 1)).alias("advancers"),
        F.count(F.when(pct < 0, 1)).alias("decliners"),
        F.count(F.when(pct == 0, 1)).alias("unchanged"),
    )


def board_index_from_members(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each board bar's percent change next to the equal-weighted change of its members that day."""
    per = _member_moves(spark, base_dir).groupBy("board_name", "trade_date").agg(
        F.count(F.lit(1)).alias("members_traded"), F.avg("pct_change").alias("member_mean_pct")
    )
    boards = clean_bars(spark, base_dir, "board").select("board_name", "trade_date", F.col("pct_change").alias("board_pct"))
    df = boards.join(per, ["board_name", "trade_date"], "left")
    return df.select(
        "board_name", "trade_date", F.coalesce("members_traded", F.lit(0)).alias("members_traded"),
        "member_mean_pct", "board_pct",
    )


def board_universe(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which boards each provider carries, matched by normalised name."""
    primary = read_table(spark, base_dir, "boards").groupBy(name_key("board_name").alias("name_key")).agg(
        F.min("board_code").alias("board_code")
    )
    second = read_table(spark, base_dir, "board_index_text").select(name_key("board_name").alias("name_key")).distinct()
    df = primary.withColumn("in_primary", F.lit(True)).join(
        second.withColumn("in_second", F.lit(True)), "name_key", "full_outer"
    )
    return df.select(
        "name_key",
        F.coalesce("in_primary", F.lit(False)).alias("in_primary"),
        F.coalesce("in_second", F.lit(False)).alias("in_second"),
        "board_code",
    )


def provider_close_reconcile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Board closes of both providers side by side for the boards and days both carry."""
    primary = clean_bars(spark, base_dir, "board").select(
        name_key("board_name").alias("name_key"), "trade_date", F.col("close").alias("close_primary")
    )
    second = coerced_board_quotes(spark, base_dir).select(
        F.col("board_name").alias("name_key"), "trade_date", F.col("close").alias("close_second")
    )
    df = primary.join(second, ["name_key", "trade_date"], "inner")
    cp = F.col("close_primary")
    return df.select(
        "name_key", "trade_date", "close_primary", "close_second",
        F.when(cp != 0, F.col("close_second") / cp).alias("ratio"),
    )


def usable_series_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every listed board with whether the nightly job can train on it, only score it, or must skip it."""
    boards = read_table(spark, base_dir, "boards").select("board_code", "board_name")
    rows = complete_training_rows(spark, base_dir)
    df = boards.join(rows, "board_name", "left")
    bars = F.coalesce("bars", F.lit(0))
    train = F.coalesce("training_rows", F.lit(0))
    status = F.when(bars == 0, "no_bars").when(train == 0, "score_only").otherwise("ok")
    return df.select("board_code", "board_name", bars.alias("bars"), train.alias("training_rows"), status.alias("status"))


def board_relative_strength(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each board's daily change against the equal-weighted change of all stocks that day, ranked per day.

    relative = board pct_change - mean stock pct_change of the date; rank 1 is the strongest board
    (missing changes last, then name). Days without stock changes give a NULL market change.
    """
    market = (
        clean_bars(spark, base_dir, "stock")
        .where(F.col("pct_change").isNotNull())
        .groupBy("trade_date")
        .agg(F.avg("pct_change").alias("market_pct"))
    )
    boards = clean_bars(spark, base_dir, "board").select("board_name", "trade_date", F.col("pct_change").alias("board_pct"))
    df = boards.join(market, "trade_date", "left").withColumn("relative", F.col("board_pct") - F.col("market_pct"))
    day = Window.partitionBy("trade_date").orderBy(F.col("relative").desc_nulls_last(), F.col("board_name"))
    return df.select(
        "board_name", "trade_date", "board_pct", "market_pct", "relative", F.row_number().over(day).alias("rank")
    )
