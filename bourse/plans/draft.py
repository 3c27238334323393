"""The exploratory board feature set over the second provider's quotes.

Per board (keyed by normalised name) in trade_date order: the six raw metrics,
an exponential moving average of close as of the previous day, trailing means of
close over 5..30 rows, ten lags of five metrics, one-day changes of three trailing
means, and the raw next-day direction label; then a chronological split that keeps
the first three quarters of each board's complete rows for training.

The exponential average with smoothing 0.1 and adjusted weights is
``sum 0.9^(i-1-j) close_j / sum 0.9^(i-1-j)`` over earlier non-NULL closes. It equals
the average "as of" the last non-NULL close before row i. Both sums run over the rows
of a block, with weights rebased per block so that they never overflow, and carry on
the totals of the block before. Finite closes of older blocks weigh less than 1e-22 of
the newest, far under double precision; infinite ones are carried on for good.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bourse.functions.numbers import all_present, direction_flag
from bourse.operators.features import by_series, lag_col, series_window, trailing_mean, trailing_mean_rate, with_lags
from bourse.plans.ingest import coerced_board_quotes

KEY = "board_name"
METRICS = ["close", "open", "high", "low", "volume", "amount"]
SMOOTHING_DECAY = 0.9
EMA_BLOCK = 500  # rows over which weights are summed before they are rebased
DRAFT_SMA = (5, 10, 12, 15, 20, 30)
DRAFT_RATE_SMA = (10, 5, 15)
RATES = 5
LAGGED = ["volume", "close", "high", "low", "amount"]
LAGS = 10
TRAIN_SHARE = 0.75


def with_ema(df: DataFrame, close: str = "close", key: str = KEY, out: str = "EMA_9") -> DataFrame:
    """Add ``out``: the exponential average of ``close`` over earlier rows (NULL before any close)."""
    w = series_window(key)
    df = df.withColumn("_pos", F.row_number().over(w))
    df = df.withColumn("_block", F.floor(F.col("_pos") / EMA_BLOCK)).withColumn("_at", F.col("_pos") % EMA_BLOCK)
    weight = F.when(F.col(close).isNotNull(), F.pow(F.lit(SMOOTHING_DECAY), -F.col("_at")))
    endless = F.when(F.abs(close) == float("inf"), F.col(close))
    finite = F.when(endless.isNull(), F.col(close))
    inside = Window.partitionBy(key, "_block").orderBy("_pos").rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy(key).orderBy("_block").rangeBetween(-1, -1)

    def total(value):
        earlier = F.coalesce(F.sum(value).over(before), F.lit(0.0)) * SMOOTHING_DECAY**EMA_BLOCK
        return F.coalesce(F.sum(value).over(inside), F.lit(0.0)) + earlier

    # EMA "as of" this row, defined on rows with a close; carried forward to later rows.
    seen = F.coalesce(F.sum(endless).over(w.rowsBetween(Window.unboundedPreceding, 0)), F.lit(0.0))
    df = df.withColumn("_ema_here", F.when(F.col(close).isNotNull(), total(weight * finite) / total(weight) + seen))
    prev = F.last("_ema_here", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, -1))
    return df.withColumn(out, prev).drop("_pos", "_block", "_at", "_ema_here")


def draft_flat(quotes: DataFrame) -> DataFrame:
    """Flat draft features per quote row, plus ``y`` (raw next-day direction) and ``pos``."""
    df = by_series(quotes.select(KEY, "trade_date", *METRICS), KEY)
    df = with_lags(df, KEY, ["close"], max(max(DRAFT_SMA), max(DRAFT_RATE_SMA) + RATES))
    df = with_lags(df, KEY, [m for m in LAGGED if m != "close"], LAGS)
    w = series_window(KEY)
    df = df.withColumn("_next_close", F.lead("close", 1).over(w)).withColumn(
        "_has_next", F.lead(F.lit(True), 1).over(w).isNotNull()
    ).withColumn("pos", F.row_number().over(w) - 1)
    df = with_ema(df)
    cols = [KEY, "trade_date", "pos", *METRICS, "EMA_9"]
    cols += [trailing_mean("close", n).alias(f"SMA_{n}") for n in DRAFT_SMA]
    cols += [lag_col(m, k).alias(f"{m}_t{k}") for m in LAGGED for k in range(1, LAGS + 1)]
    cols += [trailing_mean_rate("close", n, k).alias(f"SMA_{n}_rate_{k}") for n in DRAFT_RATE_SMA for k in range(1, RATES + 1)]
    cols += [F.when(F.col("_has_next"), direction_flag(F.col("_next_close"), F.col("close"))).alias("y")]
    return df.select(*cols)


DRAFT_FEATURES = (
    METRICS
    + ["EMA_9"]
    + [f"SMA_{n}" for n in DRAFT_SMA]
    + [f"{m}_t{k}" for m in LAGGED for k in range(1, LAGS + 1)]
    + [f"SMA_{n}_rate_{k}" for n in DRAFT_RATE_SMA for k in range(1, RATES + 1)]
)


def draft_features(spark: SparkSession, base_dir: str) -> DataFrame:
    return draft_flat(coerced_board_quotes(spark, base_dir))


def ema_close(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exponential moving average of board close (decay 0.9, adjusted weights) as of the previous day."""
    quotes = coerced_board_quotes(spark, base_dir).select(KEY, "trade_date", "close")
    return with_ema(quotes).select(KEY, "trade_date", "EMA_9")


def sma_rates_draft(spark: SparkSession, base_dir: str) -> DataFrame:
    """Five successive one-day changes of the 5, 10 and 15 row trailing means of board close."""
    quotes = coerced_board_quotes(spark, base_dir).select(KEY, "trade_date", "close")
    df = with_lags(quotes, KEY, ["close"], 15 + RATES)
    cols = [KEY, "trade_date"]
    for n in (5, 10, 15):
        cols.append(trailing_mean("close", n).alias(f"SMA_{n}"))
        cols += [trailing_mean_rate("close", n, k).alias(f"SMA_{n}_rate_{k}") for k in range(1, RATES + 1)]
    return df.select(*cols)


def draft_feature_set(spark: SparkSession, base_dir: str) -> DataFrame:
    """The exploratory 78-feature set with raw next-day label, in array layout."""
    df = draft_features(spark, base_dir)
    return df.select(
        KEY, "trade_date", *METRICS, "EMA_9",
        F.array(*[F.col(f"SMA_{n}") for n in DRAFT_SMA]).alias("sma"),
        *[F.array(*[F.col(f"{m}_t{k}") for k in range(1, LAGS + 1)]).alias(f"{m}_lags") for m in LAGGED],
        *[F.array(*[F.col(f"SMA_{n}_rate_{k}") for k in range(1, RATES + 1)]).alias(f"sma_{n}_rates") for n in DRAFT_RATE_SMA],
        "y",
    )


def with_chronological_split(df: DataFrame) -> DataFrame:
    """Complete rows only, with ``split``: 'train' for positions up to floor(complete rows x 0.75)."""
    rows = df.where(all_present(DRAFT_FEATURES) & F.col("y").isNotNull())
    n = F.count(F.lit(1)).over(Window.partitionBy(KEY))
    cut = F.floor(n * TRAIN_SHARE)
    return rows.withColumn("split", F.when(F.col("pos") <= cut, "train").otherwise("valid"))


def chronological_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per board, first three quarters of the complete draft rows train, the rest validate."""
    return with_chronological_split(draft_features(spark, base_dir)).select(KEY, "trade_date", "split")
