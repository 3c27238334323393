"""Hand-built edge cases: direction flag branches, metric corner cases, warm-up length."""

from __future__ import annotations

import datetime

import pytest

from bourse.functions.numbers import direction_flag
from bourse.plans import features
from tests.helpers import day, new_base, write_table


@pytest.mark.parametrize(
    "cur,prev,flag",
    [
        (10.0, 9.0, 1),     # rise
        (10.0, 10.0, 1),    # flat counts as rise (ratio 0 >= 0)
        (9.0, 10.0, 0),     # fall
        (0.0, -1.0, 1),     # zero close: 1 only when above the previous value
        (0.0, 1.0, 0),
        (0.0, 0.0, 0),
        (-2.0, -1.0, 1),    # negative close: the ratio's sign flips the direction
        (-1.0, -2.0, 0),
        (None, 1.0, 0),     # any missing value gives 0
        (1.0, None, 0),
    ],
)
def test_direction_flag(spark, cur, prev, flag):
    df = spark.createDataFrame([(cur, prev)], "c double, p double")
    assert df.select(direction_flag("c", "p").alias("f")).first()["f"] == flag


@pytest.mark.parametrize("n,train", [(36, 0), (37, 1), (40, 4)])
def test_warm_up_leaves_n_minus_36_training_rows(spark, n, train):
    base = new_base()
    rows = [
        {"symbol": "700009", "trade_date": day(i), "open": 10.0 + i, "close": 10.5 + (i % 3), "high": 12.0 + i,
         "low": 9.0 + i, "volume": 100.0 + i * i, "amount": 1e5 + i, "amplitude": 1.0 + i % 4, "pct_change": 0.1,
         "change_amt": 0.01, "turnover": 0.5 + i % 5, "fetched_at": datetime.datetime(2024, 6, 1)}
        for i in range(n)
    ]
    write_table(base, "stock_daily", rows)
    flat = features.scaled_dataset(spark, base, "stock")
    assert features.complete_rows(flat).count() == train
    assert flat.where("is_latest").count() == 1


def test_monotone_series_lags_and_means(spark):
    base = new_base()
    rows = [
        {"symbol": "700008", "trade_date": day(i), "open": float(i + 1), "close": float(i + 1), "high": float(i + 1),
         "low": float(i + 1), "volume": float(i + 1), "amount": float(i + 1), "amplitude": float(i + 1),
         "pct_change": 0.0, "change_amt": 0.0, "turnover": float(i + 1), "fetched_at": datetime.datetime(2024, 6, 1)}
        for i in range(40)
    ]
    write_table(base, "stock_daily", rows)
    last = features.sma_features(spark, base).orderBy("trade_date").collect()[-1]
    # close = 1..40; the mean of the N rows before the last row (close 40) is 40 - (N + 1) / 2
    for n in (5, 10, 30):
        assert last[f"close_SMA_{n}"] == pytest.approx(40 - (n + 1) / 2)
    rates = features.sma_rate_shipped(spark, base).orderBy("trade_date").collect()[-1]
    assert rates["close_SMA_5_rate"] == pytest.approx(1.0)
    lags = features.lag_features(spark, base).orderBy("trade_date").collect()
    assert lags[-1]["close_lags"][:3] == [39.0, 38.0, 37.0]
    assert lags[0]["close_lags"] == [None] * 30


def _board_rows(n, close_of):
    return [
        {"board_name": "Only Board", "trade_date": day(i), "open": 10.0, "close": close_of(i), "high": 11.0, "low": 9.0,
         "volume": 100.0 + i, "amount": 1000.0 + i, "amplitude": 1.0 + i % 3, "pct_change": 0.1, "change_amt": 0.01,
         "turnover": 0.2 + i % 4, "fetched_at": datetime.datetime(2024, 6, 1)}
        for i in range(n)
    ]
