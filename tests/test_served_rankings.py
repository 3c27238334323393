"""Completed minute bars, served rankings and answered requests against the jobs they build on."""

import json

import pytest

from bourse.plans import adhoc, ingest, trades


@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_trades_fill_only_missing_minutes(spark, request, which):
    base = request.getfixturevalue(which)
    keyed = lambda df: {(r.symbol, r.time): tuple(r)[2:9] for r in df.collect()}
    feed, made = keyed(ingest.accepted_minute_bars(spark, base)), keyed(trades.ticks_to_minute_bars(spark, base).select(*ingest.MINUTE_COLUMNS))
    got = ingest.minute_bars_backfill(spark, base).collect()
    assert len(got) == len(feed.keys() | made.keys())
    for row in got:
        key = row.symbol, row.time
        assert row.source == ("feed" if key in feed else "trades")
        assert tuple(row)[2:9] == pytest.approx((feed if key in feed else made)[key], nan_ok=True)


def test_every_request_is_answered(spark, sf_dir):
    rows = {r.request: json.loads(r.result) for r in adhoc.query_requests_json(spark, sf_dir).collect()}
    assert [list(rows[i]) for i in (1, 2, 3)] == [["max(high)", "min(low)"], ["time", "(close - open)"], ["time", "close", "mark"]]
    times = rows[3]["time"]
    assert times and [times[str(i)] for i in range(len(times))] == sorted(times.values()) and set(rows[3]["mark"].values()) == {";"}
