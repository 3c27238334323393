"""The feature table kept by a stream equals features computed from all bars at once."""

import datetime
import math
import random
import re
import tempfile

from bourse.operators.cleaning import clean_daily
from bourse.plans.features import layout, unscaled_flat
from bourse.sources.schemas import DAILY_COLUMNS, SCHEMAS
from bourse.streaming import feature_table
from bourse.streaming.feature_table import changed_features, feature_table_upsert, read_features
from tests.helpers import day


def made_up_feed() -> list[tuple]:
    """Made-up bars of 3 stocks: most in order, some late, revised, repeated or with a missing value."""
    rng = random.Random(5)
    start = datetime.datetime(2024, 1, 1, 16)

    def bar(symbol, i, delay=0):
        values = [round(rng.uniform(1, 100), 2) if rng.random() > 0.01 else None for _ in DAILY_COLUMNS]
        return {"symbol": symbol, "trade_date": day(i), **dict(zip(DAILY_COLUMNS, values)), "fetched_at": start + datetime.timedelta(days=i + delay)}

    rows = [bar(s, i, delay=60 if i == 20 else 0) for s, n in (("700000", 100), ("700001", 90), ("700002", 3)) for i in range(n)]
    rows += [bar("700000", 10, 75), bar("700001", 89, 0), dict(rows[5]), dict(rows[40], fetched_at=start + datetime.timedelta(days=95))]
    rows.sort(key=lambda r: r["fetched_at"])
    return [tuple(r[f.name] for f in SCHEMAS["stock_daily"].fields) for r in rows]


def by_key(df):
    return {(r["symbol"], r["trade_date"]): r.asDict() for r in df.collect()}


def assert_same(got, want):
    assert got.keys() == want.keys()
    for key, row in want.items():
        for name, value in row.items():
            pairs = zip(got[key][name], value, strict=True) if isinstance(value, list) else [(got[key][name], value)]
            for a, b in pairs:
                assert a == b or (None not in (a, b) and math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)), (key, name)


def test_every_batch_leaves_the_features_of_the_bars_so_far(spark):
    schema = SCHEMAS["stock_daily"]
    root = tempfile.mkdtemp(prefix="bourse-features-")
    rows = made_up_feed()
    for begin, end in ((0, 110), (110, 165), (165, len(rows))):
        spark.createDataFrame(rows[begin:end], schema).coalesce(1).write.mode("append").parquet(f"{root}/feed")
        feed = spark.readStream.schema(schema).parquet(f"{root}/feed")
        feature_table_upsert(feed, f"{root}/table", f"{root}/checkpoint").awaitTermination()
        bars = clean_daily(spark.createDataFrame(rows[:end], schema), "symbol")
        assert_same(by_key(read_features(spark, f"{root}/table")), by_key(layout(unscaled_flat(bars, "symbol"), "symbol", with_label=False)))


def test_only_rows_within_reach_of_a_change_are_written(spark):
    names = [f.name for f in SCHEMAS["stock_daily"].fields]
    at = datetime.datetime(2024, 1, 1)

    def bar(i, close, batch, hours=0):
        values = {"symbol": "700000", "trade_date": day(i), "close": close, "fetched_at": at + datetime.timedelta(hours=hours)}
        return tuple(values.get(n) for n in names) + (batch,)

    rows = [bar(i, 1.0 + i, 0) for i in range(100)]
    rows += [bar(30, 99.0, 1, 5), bar(80, 81.0, 1, 5), bar(90, 5.0, 1, -5)]  # a revision, a repeat, an outdated copy
    bars = spark.createDataFrame(rows, SCHEMAS["stock_daily"].simpleString()[7:-1].replace(":", " ") + ", batch int")
    assert sorted(r.trade_date for r in changed_features(bars, 1).collect()) == [day(i) for i in range(30, 66)]
    assert changed_features(bars, 0).count() == 100
    assert changed_features(bars, 2).count() == 0


def test_wide_rows_are_read_without_being_grouped(spark, monkeypatch):
    root = tempfile.mkdtemp(prefix="bourse-features-")
    for batch, rows in enumerate(([("700000", day(i), 1.0 * i) for i in range(5)], [("700000", day(3), 33.0), (None, day(3), 7.0)], [(None, day(3), 8.0)])):
        spark.createDataFrame(rows, "symbol string, trade_date date, open double").write.parquet(f"{root}/features/batch={batch}")
    want = [(None, day(3), 8.0), *[("700000", day(i), 33.0 if i == 3 else 1.0 * i) for i in range(5)]]
    for few in (10, 0):  # keys that were written again are sent to all tasks, or joined
        monkeypatch.setattr(feature_table, "FEW_KEYS", few)
        got = read_features(spark, root)
        assert sorted(map(tuple, got.collect()), key=str) == sorted(want, key=str)
        assert not re.search(r"Aggregate.*open#", got._jdf.queryExecution().toString())
