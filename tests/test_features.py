"""Feature jobs against a plain pandas restatement on made-up series with odd rows."""

from __future__ import annotations

import datetime
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from bourse.plans import draft, features
from tests.helpers import day, new_base, write_table

METRICS = ["open", "high", "close", "low", "volume", "amount", "amplitude", "turnover"]


def made_up_daily(n_long=60, n_short=36):
    """Made-up daily bars: one long series with a hole, a constant metric and a revised row,
    one short series, rows shuffled."""
    rng = np.random.default_rng(3)
    rows = []
    fetched = datetime.datetime(2024, 6, 1, 16, 0)
    for sym, n in (("700001", n_long), ("700002", n_short)):
        for i in range(n):
            base = 10 + math.sin(i / 5) * 3 + rng.normal(0, 0.2)
            r = {"symbol": sym, "trade_date": day(i), "open": base, "close": base + 0.1 * (-1) ** i, "high": base + 1,
                 "low": base - 1, "volume": float(1000 + 10 * i), "amount": float(1e6 + i), "amplitude": 7.0,
                 "pct_change": 0.5, "change_amt": 0.1, "turnover": float(rng.uniform(0.1, 2.0)),
                 "fetched_at": fetched}
            if sym == "700001" and i == 20:
                r["volume"] = None
            rows.append(r)
    revised = dict(rows[10], close=rows[10]["close"] + 5, fetched_at=fetched + datetime.timedelta(days=1))
    rows.append(revised)
    rows.append(dict(rows[3]))
    rng.shuffle(rows)
    return rows


def pandas_scaled(rows):
    df = pd.DataFrame(rows).sort_values(["symbol", "trade_date", "fetched_at", "close"])
    df = df.groupby(["symbol", "trade_date"], as_index=False).last()
    out = []
    for sym, g in df.groupby("symbol"):
        g = g.sort_values("trade_date").reset_index(drop=True)
        f = pd.DataFrame({"symbol": sym, "trade_date": g["trade_date"]})
        for m in METRICS:
            s = g[m].astype(float)
            f[m] = s
            for k in range(1, 31):
                f[f"{m}_t{k}"] = s.shift(k)
            for n in (5, 10, 15, 20, 25, 30):
                f[f"{m}_SMA_{n}"] = s.rolling(n).mean().shift()
            for n in (5, 10, 15, 20, 25, 30):
                f[f"{m}_SMA_{n}_rate"] = f[f"{m}_SMA_{n}"].shift(4) - f[f"{m}_SMA_{n}"].shift(5)
        cols = [c for c in f.columns if c not in ("symbol", "trade_date")]
        raw_close, raw_t1 = f["close"].copy(), f["close_t1"].copy()
        for c in cols:
            v = f[c].dropna().to_numpy()
            if len(v):
                q1, med, q3 = np.percentile(v, [25, 50, 75])
                f[c] = (f[c] - med) / (1.0 if q3 == q1 else q3 - q1)
        s, p = f["close"], f["close_t1"]
        flag = np.where(s.isna() | p.isna(), 0, np.where(s == 0, (s > p).astype(int), ((s - p) / s.replace(0, np.nan) >= 0).astype(int)))
        f["y"] = pd.Series(flag, dtype="float").shift(-1)
        out.append(f)
    return pd.concat(out, ignore_index=True)


def test_scaled_features_match_pandas(spark):
    rows = made_up_daily()
    base = new_base()
    write_table(base, "stock_daily", rows)
    got = features.scaled_dataset(spark, base, "stock").toPandas().sort_values(["symbol", "trade_date"]).reset_index(drop=True)
    want = pandas_scaled(rows).sort_values(["symbol", "trade_date"]).reset_index(drop=True)
    assert len(got) == len(want) == 60 + 36
    for c in features.FEATURES + ["y"]:
        a, b = got[c].astype(float).to_numpy(), want[c].astype(float).to_numpy()
        assert np.array_equal(np.isnan(a), np.isnan(b)), c
        assert np.allclose(a[~np.isnan(a)], b[~np.isnan(b)], rtol=1e-9, atol=1e-9), c
    # the short series has no complete training row but keeps its latest row for scoring
    complete = features.complete_rows(features.scaled_dataset(spark, base, "stock"))
    assert complete.where("symbol = '700002'").count() == 0
    assert features.scaled_dataset(spark, base, "stock").where("is_latest").count() == 2


def test_listed_features_are_those_of_the_columns(spark):
    base = new_base()
    write_table(base, "stock_daily", made_up_daily())
    flat, listed = (features.scaled_dataset(spark, base, "stock", listed=way) for way in (False, True))
    assert len(listed.columns) == 6
    flat = flat.select("symbol", "trade_date", F.array(*features.FEATURES).alias("features"), "y", "is_latest")
    assert sorted(map(str, flat.collect())) == sorted(map(str, listed.drop("complete").collect()))
    assert features.complete_rows(listed).count() == features.complete_rows(features.scaled_dataset(spark, base, "stock")).count() > 0


def test_constant_metric_scales_to_zero(spark):
    base = new_base()
    write_table(base, "stock_daily", made_up_daily())
    df = features.scaled_dataset(spark, base, "stock").select("amplitude").distinct().collect()
    assert [r[0] for r in df] == [0.0]


def made_up_quotes(n=80):
    """Made-up second-provider text quotes with junk numbers and padded, upper-cased names."""
    rows = []
    for i in range(n):
        close = f"{100 + i % 7 + i / 10:.2f}"
        if i in (5, 6, 40):
            close = "--"
        name = "Alpha Board" if i % 3 else "ALPHA BOARD　"
        rows.append({"board_name": name, "trade_date": day(i).strftime("%Y%m%d" if i % 2 else "%Y-%m-%d"),
                     "open": " 1 ", "high": "2", "low": "0.5", "close": close, "volume": "1e3", "amount": "inf"})
    rows.append({"board_name": "Alpha Board", "trade_date": "2024/01/01", "open": "1", "high": "1", "low": "1",
                 "close": "1", "volume": "1", "amount": "1"})
    return rows


def test_ema_matches_pandas(spark):
    base = new_base()
    write_table(base, "board_index_text", made_up_quotes())
    got = draft.ema_close(spark, base).orderBy("trade_date").toPandas()
    assert set(got["board_name"]) == {"alpha board"}
    closes = draft.coerced_board_quotes(spark, base).orderBy("trade_date").toPandas()["close"].astype(float)
    want = closes.ewm(com=9).mean().shift()
    a, b = got["EMA_9"].astype(float).to_numpy(), want.to_numpy()
    assert np.array_equal(np.isnan(a), np.isnan(b))
    assert np.allclose(a[~np.isnan(a)], b[~np.isnan(b)], rtol=1e-12)


def test_chronological_split_counts_positions_before_dropping(spark):
    base = new_base()
    write_table(base, "board_index_text", made_up_quotes(100))
    flat = draft.draft_features(spark, base)
    split = draft.with_chronological_split(flat).toPandas()
    n = len(split)
    cut = math.floor(n * 0.75)
    assert (split[split["split"] == "train"]["pos"] <= cut).all()
    assert (split[split["split"] == "valid"]["pos"] > cut).all()
    assert split["y"].notna().all()


@pytest.mark.parametrize("text,value", [(" 1 ", 1.0), ("1e3", 1000.0), ("inf", float("inf")), ("-inf", float("-inf")),
                                        ("--", None), ("", None), ("N/A", None), ("nan", None), ("1,000", None),
                                        ("1.5d", None), ("-", None), (".5", 0.5)])
def test_number_coercion(spark, text, value):
    from bourse.functions.numbers import coerce_number

    got = spark.createDataFrame([(text,)], "s string").select(coerce_number("s").alias("v")).first()["v"]
    assert got == value
