"""Plan shape: filters and column pruning reach the scan, and heavy jobs shuffle as few times as designed."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from bourse.plans import adhoc, daily, features, trades


def physical(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.fixture()
def static_plans(spark):
    before = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield
    spark.conf.set("spark.sql.adaptive.enabled", before)


def test_adhoc_query_predicates_reach_the_scan(spark, sf_dir, static_plans):
    plan = physical(adhoc.adhoc_minute_query(spark, sf_dir))
    pushed = re.search(r"PushedFilters: \[([^\]]*)\]", plan).group(1)
    for part in ("EqualTo(symbol,700000)", "GreaterThanOrEqual(time,", "LessThanOrEqual(time,", "GreaterThanOrEqual(volumn,100.0)"):
        assert part in pushed


def test_minute_bars_from_trades_shuffle_once_and_prune(spark, sf_dir, static_plans):
    plan = physical(trades.ticks_to_minute_bars(spark, sf_dir))
    assert len(re.findall(r"Arguments: hashpartitioning", plan)) == 1
    schema = re.search(r"ReadSchema: struct<([^>]*)>", plan).group(1)
    assert "side" not in schema and "recv_ts" not in schema


def test_series_jobs_shuffle_once(spark, sf_dir, static_plans):
    for df in (features.scaled_dataset(spark, sf_dir, "stock"), daily.rolling_volatility(spark, sf_dir)):
        assert len(re.findall(r"Arguments: hashpartitioning", physical(df))) == 1


def test_scaled_features_need_no_window_for_each_column(spark, sf_dir, static_plans):
    plan = physical(features.scaled_dataset(spark, sf_dir, "stock"))
    assert "percentile" not in plan and not re.search(r"(?m)^\(\d+\) Window", plan)


def test_volume_profile_reads_trades_once(spark, sf_dir, static_plans):
    plan = physical(trades.intraday_volume_profile(spark, sf_dir))
    assert len(re.findall(r"(?m)^\(\d+\) Scan parquet", plan)) == 1


@pytest.mark.parametrize("job", [trades.daily_vwap, trades.ticks_to_minute_bars, trades.intraday_volume_profile])
def test_large_trade_tables_are_dealt_to_more_tasks(spark, sf_dir, static_plans, monkeypatch, job):
    whole = sorted(map(tuple, job(spark, sf_dir).collect()), key=str)
    monkeypatch.setattr(trades, "TASK_TRADES", 2_000)  # of 42,185
    spread = job(spark, sf_dir)
    assert re.search(r"hashpartitioning\(symbol\S*, time\S*, 22\)", physical(spread))
    assert [r[:3] for r in whole] == [tuple(r)[:3] for r in sorted(spread.collect(), key=lambda r: str(tuple(r)))]


@pytest.mark.parametrize("job", [trades.ticks_to_minute_bars, trades.intraday_volume_profile])
def test_partitions_of_trades_are_not_merged_again(spark, sf_dir, monkeypatch, job):
    monkeypatch.setattr(trades, "TASK_TRADES", 3_000)  # 15 tasks for 42,185 trades, which compress to far less than a partition
    assert job(spark, sf_dir).rdd.getNumPartitions() == 15
