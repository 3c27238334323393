"""Feature jobs of the nightly models.

Per series (stock or board) and cleaned bar: 30 lags of each of the eight bar
metrics, trailing means over 5..30 rows (today excluded), the shipped "rate" of
each mean, robust scaling per series and position, and the next-day direction
label computed from the *scaled* closes -- which is how the nightly job labels.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bourse.functions.numbers import all_present, direction_flag
from bourse.operators.features import (
    LAGS,
    MAX_LAG,
    RATE_SHIFT,
    SMA_WINDOWS,
    by_series,
    columns_of,
    in_order,
    lag_col,
    matrix_quartiles,
    series_features,
    shipped_feature_names,
    trailing_mean,
    trailing_mean_rate,
    with_columns,
    with_lags,
)
from bourse.plans.bars import LEVELS, series_bars
from bourse.session import run_path
from bourse.sources.schemas import BAR_METRICS


def lag_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Thirty daily lags of each bar metric per stock, as arrays (element K = K rows earlier)."""
    bars = series_bars(spark, base_dir, "stock").select("symbol", "trade_date", *BAR_METRICS)
    df = with_lags(bars, "symbol", BAR_METRICS, LAGS)
    return df.select(
        "symbol",
        "trade_date",
        *[F.array(*[lag_col(m, k) for k in range(1, LAGS + 1)]).alias(f"{m}_lags") for m in BAR_METRICS],
    )


def sma_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trailing simple moving averages (5..30 rows, today excluded) of each bar metric per stock."""
    bars = series_bars(spark, base_dir, "stock").select("symbol", "trade_date", *BAR_METRICS)
    df = with_lags(bars, "symbol", BAR_METRICS, max(SMA_WINDOWS))
    return df.select(
        "symbol",
        "trade_date",
        *[trailing_mean(m, n).alias(f"{m}_SMA_{n}") for m in BAR_METRICS for n in SMA_WINDOWS],
    )


def sma_rate_shipped(spark: SparkSession, base_dir: str) -> DataFrame:
    """The nightly jobs' moving-average rates: each trailing mean 4 rows back minus 5 rows back."""
    bars = series_bars(spark, base_dir, "stock").select("symbol", "trade_date", *BAR_METRICS)
    df = with_lags(bars, "symbol", BAR_METRICS, MAX_LAG)
    return df.select(
        "symbol",
        "trade_date",
        *[
            trailing_mean_rate(m, n, RATE_SHIFT + 1).alias(f"{m}_SMA_{n}_rate")
            for m in BAR_METRICS
            for n in SMA_WINDOWS
        ],
    )


FEATURES = shipped_feature_names(BAR_METRICS)


def _unscaled(series: pa.Table) -> pa.Table:
    """Bars of one series to its features, ``close__next`` and ``_has_next``."""
    series = in_order(series)
    bars, missing = columns_of(series, BAR_METRICS)

    def made(metrics: np.ndarray) -> np.ndarray:
        return np.concatenate([series_features(metrics), np.append(metrics[BAR_METRICS.index("close"), 1:], np.nan)[None]])

    out = with_columns(series.select([0, 1]), [*FEATURES, "close__next"], made(bars), np.isnan(made(np.where(missing, np.nan, 0.0))))
    return out.append_column("_has_next", pa.array(np.arange(len(series)) < len(series) - 1))


def _scaled(series: pa.Table, known: np.ndarray | None = None) -> pa.Table:
    """Features of one series to scaled ones; ``_now`` and ``_next`` are the closes that the label compares."""
    values, missing = columns_of(series, [*FEATURES, "close__next"])
    known = slice(None) if known is None else known
    seen = missing[:-1, known]
    low, middle, high = matrix_quartiles(values[:-1, known], seen) if seen.size else np.zeros((3, len(FEATURES)))
    # The next close is scaled like a close, and this one like the close of the day before.
    source, scale = np.arange(len(FEATURES) + 2), np.arange(len(FEATURES) + 2)
    source[-2:] = FEATURES.index("close"), len(FEATURES)
    scale[-2:] = FEATURES.index("close_t1"), FEATURES.index("close")
    low, middle, high, unknown = low[scale, None], middle[scale, None], high[scale, None], seen.all(1)[scale, None]
    with np.errstate(invalid="ignore"):
        values = (values[source] - middle) / np.where(high == low, 1.0, high - low)
    out = with_columns(series.select([0, 1]), [*FEATURES, "_now", "_next"], values, missing[source] | unknown)
    return out.append_column("_has_next", series["_has_next"])


def _listed(series: pa.Table) -> pa.Table:
    """The features of each row as one list, and whether none is missing or no number."""
    values, missing = columns_of(series, FEATURES)
    lists = pa.ListArray.from_arrays(np.arange(len(series) + 1, dtype=np.int32) * len(FEATURES), pa.array(values.T.ravel(), mask=missing.T.ravel()))
    rest = series.select([0, 1, *range(2 + len(FEATURES), series.num_columns)])
    return rest.add_column(2, "complete", pa.array(~np.isnan(values).any(0))).add_column(2, "features", lists)


def _columns(df: DataFrame, key: str, *more: str, listed: bool = False) -> str:
    types = dict(df.dtypes)
    features = ["features array<double>", "complete boolean"] if listed else [f"`{n}` double" for n in FEATURES]
    return ", ".join([f"`{key}` {types[key]}", f"trade_date {types['trade_date']}", *features, *[f"{n} double" for n in more], "_has_next boolean"])


def _labelled(df: DataFrame, key: str) -> DataFrame:
    y = F.when(F.col("_has_next"), direction_flag("_next", "_now")).alias("y")
    features = ["features", "complete"] if "features" in df.columns else FEATURES
    return df.select(key, "trade_date", *features, y, (~F.col("_has_next")).alias("is_latest"))


def _bars_by_series(bars: DataFrame, key: str) -> DataFrame:
    return by_series(bars.select(key, "trade_date", *BAR_METRICS), key)


def unscaled_flat(bars: DataFrame, key: str) -> DataFrame:
    """The 344 features of every bar before scaling, with ``close__next`` and ``_has_next`` of the series' next bar."""
    return _bars_by_series(bars, key).groupBy(key).applyInArrow(_unscaled, _columns(bars, key, "close__next"))


def scale_flat(df: DataFrame, key: str, known: str = "true", listed: bool = False) -> DataFrame:
    """Unscaled features to scaled ones with ``y`` and ``is_latest``; quartiles are those of the rows where ``known`` holds.

    ``listed`` as in :func:`scaled_flat`.
    """

    def scale(series: pa.Table) -> pa.Table:
        scaled = _scaled(series, series["_known"].to_numpy())
        return _listed(scaled) if listed else scaled

    known = F.coalesce(F.expr(known), F.lit(False))
    return _labelled(df.withColumn("_known", known).groupBy(key).applyInArrow(scale, _columns(df, key, "_now", "_next", listed=listed)), key)


def scaled_flat(bars: DataFrame, key: str, listed: bool = False) -> DataFrame:
    """Scaled feature matrix in flat form: ``key, trade_date``, the 344 scaled features,
    ``y`` (scaled next-day direction, NULL on the last row) and ``is_latest``.

    Each series is made and scaled as one matrix, after one shuffle by series. Models read all features at once: ``listed``
    gives them as one array ``features``, and ``complete`` where none is missing, which spares Spark hundreds of columns.
    """

    def scale(series: pa.Table) -> pa.Table:
        scaled = _scaled(_unscaled(series))
        return _listed(scaled) if listed else scaled

    return _labelled(_bars_by_series(bars, key).groupBy(key).applyInArrow(scale, _columns(bars, key, "_now", "_next", listed=listed)), key)


def layout(df: DataFrame, key: str, with_label: bool = True, fill_zero: bool = False) -> DataFrame:
    """Flat features to the published layout: per metric the value and three arrays."""
    def v(name):
        c = F.col(name)
        return F.coalesce(c, F.lit(0.0)) if fill_zero else c

    out = [key, "trade_date"]
    for m in BAR_METRICS:
        out += [
            v(m).alias(m),
            F.array(*[v(f"{m}_t{k}") for k in range(1, LAGS + 1)]).alias(f"{m}_lags"),
            F.array(*[v(f"{m}_SMA_{n}") for n in SMA_WINDOWS]).alias(f"{m}_sma"),
            F.array(*[v(f"{m}_SMA_{n}_rate") for n in SMA_WINDOWS]).alias(f"{m}_sma_rate"),
        ]
    if with_label:
        out.append("y")
    return df.select(*out)


def scaled_dataset(spark: SparkSession, base_dir: str, level: str = "stock", listed: bool = False) -> DataFrame:
    """Flat scaled, labelled features of every stock or board (not written)."""
    key = LEVELS[level][1]
    return scaled_flat(series_bars(spark, base_dir, level), key, listed)


def complete_rows(flat: DataFrame) -> DataFrame:
    """Training rows: no NULL among the features and the label."""
    if "complete" in flat.columns:
        return flat.where(F.col("complete") & F.col("y").isNotNull())
    return flat.na.drop("any", subset=FEATURES + ["y"])


def scaled_feature_dataset(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build and write the scaled, labelled feature table of all stocks; return the written table."""
    path = out_dir or run_path(spark, base_dir, "scaled_feature_dataset")
    layout(scaled_dataset(spark, base_dir, "stock"), "symbol").write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def scoring_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each board's latest day with all 344 scaled features, missing values set to 0."""
    flat = scaled_dataset(spark, base_dir, "board").where("is_latest")
    return layout(flat, "board_name", with_label=False, fill_zero=True)


def complete_training_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per board: cleaned bars and complete training rows it adds to the pooled model."""
    flat = scaled_dataset(spark, base_dir, "board")
    complete = all_present(FEATURES) & F.col("y").isNotNull()
    return flat.groupBy("board_name").agg(
        F.count(F.lit(1)).alias("bars"), F.count(F.when(complete, 1)).alias("training_rows")
    )
