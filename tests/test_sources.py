"""Provider frames: header renaming and positional minute-bar frames feeding the query service."""

from __future__ import annotations

import datetime

import pandas as pd

from bourse.plans.adhoc import query_bars
from bourse.sources.tables import INDEX_HEADERS, minute_bars_from_frame, rename_provider_columns


def test_rename_provider_columns(spark):
    df = spark.createDataFrame([("2024-01-02", 1.0, 2.0, 0.5, 1.5, 10.0, 15.0, 3.0, 0.2, "x")],
                               ["日期", "开盘", "最高", "最低", "收盘", "成交量", "成交额", "振幅", "换手率", "extra"])
    assert rename_provider_columns(df).columns == [
        "date", "open", "high", "low", "close", "volume", "amount", "amplitude", "turnover", "extra"]
    idx = spark.createDataFrame([("2024-01-02", 1.0)], ["日期", "收盘价"])
    assert rename_provider_columns(idx, INDEX_HEADERS).columns == ["date", "close"]


def test_positional_minute_frame_feeds_the_query_service(spark):
    # A made-up provider frame with arbitrary headers; only the column order carries meaning.
    t = datetime.datetime(2024, 1, 2, 9, 31)
    frame = pd.DataFrame({"a": [t, t + datetime.timedelta(minutes=1)], "b": [10.0, 10.2], "c": [10.1, 10.1],
                          "d": [10.2, 10.3], "e": [9.9, 10.0], "f": [100.0, 0.0], "g": [101000.0, 0.0],
                          "h": [10.1, 10.1]})
    bars = minute_bars_from_frame(spark, frame, "700000")
    assert bars.columns == ["symbol", "time", "open", "close", "high", "low", "volumn", "amount", "price"]
    rows = query_bars(spark, bars, "time, close", ["close > open"], symbol="700000").collect()
    assert [r["close"] for r in rows] == [10.1]
