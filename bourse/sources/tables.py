"""Readers of the feeds stored as parquet tables below one base folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bourse.sources.schemas import MINUTE_BARS, SCHEMAS


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name``: a parquet file or folder ``<base_dir>/<name>.parquet``."""
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one feed with its explicit schema (no inference, no sampling pass)."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


def read_feed_stream(spark: SparkSession, folder: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """Read a folder that a feed keeps dropping parquet files into as a stream.

    Files are taken oldest first; ``files_per_batch`` bounds one micro-batch.
    """
    reader = spark.readStream.schema(SCHEMAS[name]).option("latestFirst", "false")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


# Column headers of the market-data provider's frames and the names the jobs use.
DAILY_HEADERS = {
    "日期": "date", "开盘": "open", "最高": "high", "最低": "low", "收盘": "close",
    "成交量": "volume", "成交额": "amount", "振幅": "amplitude", "换手率": "turnover",
}
# Headers of the second provider's board index frames.
INDEX_HEADERS = {
    "日期": "date", "开盘价": "open", "最高价": "high", "最低价": "low", "收盘价": "close",
    "成交量": "volume", "成交额": "amount",
}
# Minute-bar frames arrive with eight columns in this order; "volumn" is the service's spelling.
MINUTE_FRAME_COLUMNS = ["time", "open", "close", "high", "low", "volumn", "amount", "price"]


def rename_provider_columns(df: DataFrame, headers: dict[str, str] = DAILY_HEADERS) -> DataFrame:
    """Provider headers to job column names; other columns keep their names."""
    return df.withColumnsRenamed({k: v for k, v in headers.items() if k in df.columns})


def minute_bars_from_frame(spark: SparkSession, frame, symbol: str) -> DataFrame:
    """Minute bars of one symbol from a provider frame (pandas or rows) whose eight columns are
    positional: time, open, close, high, low, volume, amount, average price."""
    positional = T.StructType(
        [T.StructField(f"c{i}", MINUTE_BARS[name].dataType) for i, name in enumerate(MINUTE_FRAME_COLUMNS)]
    )
    df = spark.createDataFrame(frame, schema=positional).toDF(*MINUTE_FRAME_COLUMNS)
    return df.select(F.lit(symbol).alias("symbol"), *MINUTE_FRAME_COLUMNS)
