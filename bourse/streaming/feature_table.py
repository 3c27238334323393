"""The stocks' unscaled features, kept current while daily bars, late rows and revisions arrive.

A bar's features reach back ``MAX_LAG`` bars of its series. So a bar that is new or has new values changes its own features
and those of the ``MAX_LAG`` bars after it, and only these rows are computed and written. Bars and features are keyed tables
of one folder per micro-batch (see :mod:`bourse.streaming.keyed_table`). A batch looks only at itself and at earlier ones, so
one that is replayed after a stop writes the same rows again in the same place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from bourse.operators.cleaning import DAILY_ORDER
from bourse.operators.features import MAX_LAG, by_series, shipped_feature_columns, with_lags
from bourse.plans.features import layout
from bourse.sources.schemas import BAR_METRICS
from bourse.streaming.jobs import start
from bourse.streaming.keyed_table import batch_writer

FEW_KEYS = 500_000  # keys that every task may get a copy of


def changed_features(bars: DataFrame, batch_id: int) -> DataFrame:
    """Features that differ from before the batch, from all deliveries of ``bars`` with their ``batch``.

    Of the history of the batch's stocks only the bar values are read; features are computed around changed bars alone.
    """
    stocks = bars.where(F.col("batch") == batch_id).select("symbol").distinct()
    rows = by_series(bars.where(F.col("batch") <= batch_id).join(stocks, "symbol", "left_semi"), "symbol")
    rest = [c for c in rows.columns if c not in ("symbol", "trade_date", "batch", *DAILY_ORDER)]
    bar = F.struct(*DAILY_ORDER, *rest)
    days = rows.groupBy("symbol", "trade_date").agg(
        F.max(bar).alias("now"), F.max(F.when(F.col("batch") < batch_id, bar)).alias("before")
    )
    same = [F.col(f"now.{m}").eqNullSafe(F.col(f"before.{m}")) for m in BAR_METRICS]
    days = days.select("symbol", "trade_date", *[f"now.{m}" for m in BAR_METRICS], (F.col("before").isNull() | ~F.array_min(F.array(*same))).alias("changed"))
    series = Window.partitionBy("symbol").orderBy("trade_date")
    near = days.withColumns({
        "affected": F.max("changed").over(series.rowsBetween(-MAX_LAG, 0)),
        "needed": F.max("changed").over(series.rowsBetween(-MAX_LAG, MAX_LAG)),
    }).where("needed")
    flat = with_lags(near, "symbol", BAR_METRICS, MAX_LAG).where("affected")
    features = {name: value for m in BAR_METRICS for name, value in shipped_feature_columns(m).items()}
    return layout(flat.select("symbol", "trade_date", *[c.alias(n) for n, c in features.items()]), "symbol", with_label=False)


def feature_table_upsert(feed: DataFrame, table: str, checkpoint: str, **kw) -> StreamingQuery:
    """Merge the daily stock feed into the feature table at ``table``; read it with :func:`read_features`."""

    def merge(batch: DataFrame, batch_id: int) -> None:
        batch_writer(f"{table}/bars")(batch, batch_id)
        bars = batch.sparkSession.read.parquet(f"{table}/bars")
        batch_writer(f"{table}/features")(changed_features(bars, batch_id), batch_id)

    return start(feed, "feature_table_upsert", checkpoint, merge, output_mode="append", **kw)


def read_features(spark: SparkSession, table: str) -> DataFrame:
    """One row per (symbol, trade_date): each metric with its lags, trailing means and their rates.

    A batch has a bar once, and the latest batch counts. Rows are wide and mostly written once, so only the keys of bars that
    several batches wrote are looked up; rows themselves are shuffled if these keys are many.
    """
    rows = spark.read.parquet(f"{table}/features")
    key = [F.col("symbol").alias("_symbol"), F.col("trade_date").alias("_date")]
    again = rows.groupBy(*key).agg(F.max("batch").alias("_last"), F.count("*").alias("_times")).where("_times > 1").drop("_times")
    again = F.broadcast(again) if again.count() <= FEW_KEYS else again
    found = rows.join(again, F.expr("symbol <=> _symbol and trade_date <=> _date"), "left").where("_last is null or batch = _last")
    return found.select(*[c for c in rows.columns if c != "batch"])
