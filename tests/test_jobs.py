"""Jobs without an exact SQL statement: tolerances, laws, round trips and side outputs."""

from __future__ import annotations

import datetime
import json
import os
import tempfile

import duckdb
import numpy as np
import pytest

from bourse.plans import adhoc, daily, ingest, minutes, trades
from tests.helpers import new_base, write_table


def duck(base, sql):
    con = duckdb.connect()
    for t in ("ticks", "stock_daily", "minute_bars"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    return con.execute(sql).fetchall()


def test_approx_distinct_active_symbols_within_error(spark, sf_dir):
    got = {r["minute"]: r["active"] for r in trades.approx_distinct_active_symbols(spark, sf_dir).collect()}
    exact = dict(duck(sf_dir, "SELECT date_trunc('minute', ts), count(DISTINCT symbol) FROM ticks GROUP BY 1"))
    assert set(got) == set(exact)
    assert all(abs(got[m] - exact[m]) <= max(1, 0.05 * exact[m]) for m in exact)


def test_approx_return_quantiles_within_rank_error(spark, sf_dir):
    got = daily.approx_return_quantiles(spark, sf_dir).collect()
    clean = ingest.stock_daily_ingest(spark, sf_dir).where("pct_change IS NOT NULL")
    values = {}
    for r in clean.select("trade_date", "pct_change").collect():
        values.setdefault(r[0], []).append(r[1])
    for r in got:
        v = sorted(values[r["trade_date"]])
        assert r["stocks"] == len(v)

        def lower(q):
            q = min(max(q, 0.0), 1.0)
            return v[max(0, int(np.ceil(q * len(v))) - 1)]

        for q, name in ((0.05, "p05"), (0.5, "p50"), (0.95, "p95")):
            assert lower(q - 0.01) <= r[name] <= lower(q + 0.01)


def test_minute_result_json_round_trip(spark, sf_dir):
    text = adhoc.minute_result_json(spark, sf_dir).first()["result"]
    parsed = json.loads(text)
    rows = adhoc.adhoc_minute_query(spark, sf_dir).orderBy("time", "open", "close", "volumn").collect()
    assert set(parsed) == {"time", "open", "close", "volumn"}
    assert len(parsed["time"]) == len(rows)
    epoch = datetime.datetime(1970, 1, 1)
    for i, r in enumerate(rows):
        assert parsed["time"][str(i)] == int((r["time"] - epoch).total_seconds() * 1000)
        assert parsed["close"][str(i)] == r["close"]


def test_query_service_laws(spark, sf_dir):
    bars = adhoc.minute_bars(spark, sf_dir)
    t = "symbol, time, close"
    none = adhoc.query_bars(spark, bars, t, None).count()
    empty = adhoc.query_bars(spark, bars, t, []).count()
    one = adhoc.query_bars(spark, bars, t, ["volumn > 500"]).count()
    two = adhoc.query_bars(spark, bars, t, ["volumn > 500", "close > open"]).count()
    swapped = adhoc.query_bars(spark, bars, t, ["close > open", "volumn > 500"]).count()
    assert none == empty >= one >= two == swapped
    # an element containing 'or' is one unit
    unit = adhoc.query_bars(spark, bars, t, ["volumn > 500 or close > open", "price > 0"]).count()
    assert unit <= none
    with pytest.raises(Exception):
        adhoc.query_bars(spark, bars, t, ["close > 0 group by symbol"]).count()
    # division by zero in caller text gives NULL rather than an error
    assert adhoc.query_bars(spark, bars, "close / (volumn - volumn) as r").where("r IS NOT NULL").count() == 0


def test_ingest_writes_quarantine_and_side_tables(spark, odd_dir):
    out = tempfile.mkdtemp(prefix="bourse-ingest-")
    bars = ingest.stock_daily_ingest(spark, odd_dir, out_dir=out)
    assert bars.groupBy("symbol", "trade_date").count().where("count > 1").count() == 0
    assert spark.read.parquet(f"{out}/bars/status=superseded").count() > 0
    assert any(p.startswith("trade_year=") for p in os.listdir(f"{out}/bars/status=current"))
    out2 = tempfile.mkdtemp(prefix="bourse-ticks-")
    t = ingest.ticks_ingest(spark, odd_dir, out_dir=out2)
    q = spark.read.parquet(f"{out2}/quarantine")
    assert q.where("reason IS NULL").count() == 0 and q.count() > 0
    assert t.where("price IS NULL OR lots <= 0").count() == 0
    assert t.where("side IS NOT NULL AND side <> upper(side)").count() == 0


def test_streaming_bars_equal_batch_bars_with_late_and_repeated_trades(spark):
    """Made-up trades: a repeat delivered late and a trade arriving after its minute closed."""
    from bourse.sources.tables import read_feed_stream
    from bourse.streaming import jobs
    from bourse.streaming.keyed_table import read_current

    t0 = datetime.datetime(2024, 1, 2, 9, 30, 5)
    sec = datetime.timedelta(seconds=1)
    trades_rows = [
        {"trade_id": i, "symbol": "700000", "ts": t0 + i * 20 * sec, "price": 10.0 + i / 100, "lots": 3,
         "amount": (10.0 + i / 100) * 300, "side": "b", "recv_ts": t0 + i * 20 * sec + sec}
        for i in range(12)
    ]
    late = dict(trades_rows[1], recv_ts=t0 + 3600 * sec)
    bad = dict(trades_rows[2], trade_id=99, price=None)
    feed = trades_rows[:6] + [late] + trades_rows[6:] + [bad]
    base = new_base()
    write_table(base, "ticks", feed)
    landing = tempfile.mkdtemp(prefix="bourse-landing-")
    for i, chunk in enumerate((feed[:4], feed[4:9], feed[9:])):
        os.makedirs(f"{landing}/c{i}", exist_ok=True)
        write_table(f"{landing}/c{i}", "ticks", chunk)
    run = tempfile.mkdtemp(prefix="bourse-stream-")
    for i in range(3):
        os.replace(f"{landing}/c{i}/ticks.parquet", f"{landing}/part-{i}.parquet")
        q = jobs.streaming_minute_bars(read_feed_stream(spark, landing, "ticks", 1), f"{run}/bars", f"{run}/ckpt")
        q.awaitTermination()
    got = read_current(spark, f"{run}/bars", ["symbol", "time"]).collect()
    want = trades.ticks_to_minute_bars(spark, base).collect()
    assert sorted(got) == sorted(want)


@pytest.mark.parametrize(
    "job",
    [trades.ticks_to_minute_bars, trades.daily_vwap, trades.approx_distinct_active_symbols, trades.late_arrival_report,
     trades.intraday_volume_profile, adhoc.minute_result_json, minutes.minute_resample, minutes.minute_bar_gaps],
)
def test_results_do_not_depend_on_session_time_zone(spark, sf_dir, job):
    """Feed times are zone-less local exchange times; no job may read them through the session zone."""
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        utc = sorted(tuple(r) for r in job(spark, sf_dir).collect())
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        other = sorted(tuple(r) for r in job(spark, sf_dir).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert utc == other


def test_keyed_table_resolves_and_folds(spark):
    """Made-up deliveries of two minutes written by three batches: later or larger-close rows win."""
    from bourse.streaming.keyed_table import batch_writer, fold, read_current

    t = datetime.datetime(2024, 1, 2, 9, 31)
    cols = "symbol string, time timestamp_ntz, close double, ingested_at timestamp_ntz"
    batches = [
        [("700000", t, 10.0, t), ("700001", t, 5.0, t)],
        [("700000", t, 11.0, t + datetime.timedelta(minutes=3))],
        [("700000", t, 12.0, t + datetime.timedelta(minutes=1)), ("700001", t, 6.0, t)],
    ]
    path = tempfile.mkdtemp(prefix="bourse-keyed-")
    write = batch_writer(path)
    for i, rows in enumerate(batches):
        write(spark.createDataFrame(rows, cols), i)
    write(spark.createDataFrame(batches[1], cols), 1)  # a replayed batch replaces its own folder
    current = {r["symbol"]: r["close"] for r in read_current(spark, path, ["symbol", "time"], ["ingested_at", "close"]).collect()}
    assert current == {"700000": 11.0, "700001": 6.0}
    into = tempfile.mkdtemp(prefix="bourse-folded-")
    for _ in range(2):  # folding again changes nothing
        folded = fold(spark, path, into, ["symbol", "time"], ["ingested_at", "close"], "time")
        assert sorted((r["symbol"], r["close"], r["superseded"]) for r in folded.collect()) == [("700000", 11.0, 2), ("700001", 6.0, 1)]
    later = t.replace(year=2025)
    write(spark.createDataFrame([("700001", later, 7.0, later)], cols), 3)
    old = {f.name for f in os.scandir(f"{into}/year=2024")}
    assert fold(spark, path, into, ["symbol", "time"], ["ingested_at", "close"], "time", since=3).count() == 3
    assert {f.name for f in os.scandir(f"{into}/year=2024")} == old  # a year without new rows stays unwritten


def test_stream_continues_beside_a_folded_table(spark):
    """Made-up bars: folding between two runs of one stream leaves the same table as never folding."""
    from bourse.streaming.jobs import streaming_minute_bar_upsert
    from bourse.streaming.keyed_table import fold, read_current

    t = datetime.datetime(2024, 1, 2, 9, 31)
    keys, order = ["symbol", "time"], ["ingested_at", "close"]
    cols = "symbol string, time timestamp_ntz, open double, close double, high double, low double, volumn double, amount double, price double, ingested_at timestamp_ntz"

    def bar(symbol, close, minutes):
        return (symbol, t, 1.0, close, 1.0, 1.0, 1.0, 1.0, 1.0, t + datetime.timedelta(minutes=minutes))

    runs = [[bar("700000", 10.0, 5), bar("700001", 5.0, 0)], [bar("700000", 9.0, 1), bar("700001", 6.0, 2), bar("700002", 7.0, 0)]]
    tables = []
    for folded in (False, True):
        root = tempfile.mkdtemp(prefix="bourse-fold-")
        for since, rows in enumerate(runs):
            spark.createDataFrame(rows, cols).write.mode("append").parquet(f"{root}/feed")
            feed = spark.readStream.schema(cols).parquet(f"{root}/feed")
            streaming_minute_bar_upsert(feed, f"{root}/bars", f"{root}/checkpoint").awaitTermination()
            if folded:
                before = sorted(read_current(spark, f"{root}/bars", keys, order).collect())
                table = fold(spark, f"{root}/bars", f"{root}/folded", keys, order, "time", since)
                assert sorted(table.select(*cols.replace(" timestamp_ntz", "").replace(" string", "").replace(" double", "").split(", ")).collect()) == before
        tables.append(sorted((r["symbol"], r["close"]) for r in read_current(spark, f"{root}/bars", keys, order).collect()))
    assert tables[0] == tables[1] == [("700000", 10.0), ("700001", 6.0), ("700002", 7.0)]


def test_daily_upsert_applies_late_revisions_across_restarts(spark):
    """Made-up daily feed in three files: a bar, its late revision, and a replayed copy."""
    from bourse.operators.cleaning import DAILY_ORDER
    from bourse.plans.bars import clean_bars
    from bourse.sources.tables import read_feed_stream
    from bourse.streaming import jobs
    from bourse.streaming.keyed_table import read_current

    f0 = datetime.datetime(2024, 1, 2, 16, 0)
    base_row = {"symbol": "700000", "trade_date": datetime.date(2024, 1, 2), "open": 10.0, "close": 10.5, "high": 11.0,
                "low": 9.5, "volume": 100.0, "amount": 1000.0, "amplitude": 1.0, "pct_change": 0.5,
                "change_amt": 0.05, "turnover": 0.1, "fetched_at": f0}
    other = dict(base_row, symbol="700001", close=20.0)
    revised = dict(base_row, close=10.7, volume=120.0, fetched_at=f0 + datetime.timedelta(days=2))
    files = [[base_row, other], [revised], [base_row]]
    landing = tempfile.mkdtemp(prefix="bourse-daily-landing-")
    table, ckpt = tempfile.mkdtemp(prefix="bourse-daily-") + "/bars", tempfile.mkdtemp(prefix="bourse-ckpt-")
    assert jobs.last_merged_fetched_at(spark, table) is None
    for i, rows in enumerate(files):
        sub = tempfile.mkdtemp(prefix="bourse-file-")
        write_table(sub, "stock_daily", rows)
        os.replace(f"{sub}/stock_daily.parquet", f"{landing}/part-{i}.parquet")
        jobs.daily_bar_upsert(read_feed_stream(spark, landing, "stock_daily", 1), table, ckpt).awaitTermination()
    got = read_current(spark, table, ["symbol", "trade_date"], list(DAILY_ORDER)).collect()
    base = new_base()
    write_table(base, "stock_daily", [r for f in files for r in f])
    assert sorted(got) == sorted(clean_bars(spark, base, "stock").collect())
    assert jobs.last_merged_fetched_at(spark, table) == revised["fetched_at"]
