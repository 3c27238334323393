"""Laws of the query service, the exponential average, upserts and output folders, on made-up rows."""

import json
import tempfile
from datetime import datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from bourse.functions.numbers import coerce_number, direction_flag
from bourse.operators.bars import resample_bars
from bourse.plans import adhoc, draft, features
from bourse.session import output_path
from bourse.streaming.keyed_table import batch_writer, read_current


@pytest.fixture(scope="module")
def bars(spark):
    rows = [("700000", datetime(2026, 1, 5, 9, 31 + i), 10.0 + i, 10.5 + i, 100.0 * i) for i in range(5)]
    frame = spark.createDataFrame(rows, "symbol string, time timestamp_ntz, open double, close double, volumn double")
    return frame


def test_any_projection_is_answered_as_json(spark, bars):
    answer = json.loads(adhoc.query_bars_json(spark, bars, "max(close), count(*)"))
    assert answer == {"max(close)": {"0": 14.5}, "count(1)": {"0": 5}}
    answer = json.loads(adhoc.query_bars_json(spark, bars, "close - open, ';' as mark", ["volumn > 300"]))
    assert list(answer.values()) == [{"0": 0.5}, {"0": ";"}]


@pytest.mark.parametrize("target", ["1 from other --", "close from x", "(select 1)", "( /* */ SELECT 1)", "close; close"])
def test_other_tables_are_refused(spark, bars, target):
    with pytest.raises(Exception):
        adhoc.query_bars(spark, bars, target).count()
    with pytest.raises(Exception):
        adhoc.query_bars(spark, bars, "close", [target]).count()


@pytest.mark.parametrize("text", [
    r"r'\' || (select max(s) from other) || 'x'",
    "'a' -- it's\r || (select max(s) from other)",
    "close in (select 1)",
    "exists(select 1 from other)",
    "java_method('java.lang.Math', 'abs', 1)",
    "`reflect`('java.lang.Math', 'abs', 1)",
    "identifier('java_' || 'method')('java.lang.Math', 'abs', 1)",
])
def test_no_text_reads_anything_but_the_bars(spark, bars, text):
    spark.createDataFrame([("made up",)], "s string").createOrReplaceTempView("other")
    with pytest.raises(Exception):
        adhoc.query_bars(spark, bars, text)
    with pytest.raises(Exception):
        adhoc.query_bars(spark, bars, "close", [f"({text}) is not null"])
    spark.catalog.dropTempView("other")


def test_text_that_only_looks_like_a_subquery_is_answered(spark, bars):
    assert adhoc.query_bars(spark, bars, "'(select 1)' as quoted, close", ["'(table x)' <> ''"]).count() == 5


def test_coarser_bar_without_volume_takes_its_close(spark):
    rows = [("700000", datetime(2026, 1, 5, 9, 31 + i), 10.0, 10.5 + i, 11.0, 9.0, 100.0 * (i > 4), 1e5 * (i > 4)) for i in range(10)]
    minutes = spark.createDataFrame(rows, "symbol string, time timestamp_ntz, open double, close double, high double, low double, volumn double, amount double")
    got = {r.time.minute: r.price for r in resample_bars(minutes, 5).collect()}
    assert got == {35: 14.5, 40: 10.0}


def test_callers_do_not_meet(spark, bars):
    first = adhoc.query_bars(spark, bars, "close", ["close > 13"])
    second = adhoc.query_bars(spark, bars, "close", ["close < 11"])
    assert (first.count(), second.count()) == (2, 1)


@pytest.mark.parametrize("rows", [1000, 9000])
def test_exponential_average_of_long_series(spark, rows):
    close = np.random.default_rng(rows).normal(50, 5, rows)
    close[[3, 700]] = np.nan
    days = pd.date_range("1990-01-01", periods=rows)
    table = spark.createDataFrame(pd.DataFrame({"board_name": "made up", "trade_date": days, "close": close}))
    table = table.withColumn("close", F.when(~F.isnan("close"), F.col("close")))
    got = draft.with_ema(table).orderBy("trade_date").toPandas()["EMA_9"]
    want = pd.Series(close).ewm(com=9, ignore_na=False).mean().shift()
    assert np.allclose(got[1:], want[1:], rtol=1e-12)
    endless = table.withColumn("close", F.when(F.col("trade_date") == F.lit(days[20]), float("inf")).otherwise(F.col("close")))
    got = draft.with_ema(endless).orderBy("trade_date").toPandas()["EMA_9"]
    assert np.isfinite(got[1:21]).all() and np.isinf(got[21:]).all()


def test_numbers_at_the_edges(spark):
    rows = spark.createDataFrame([("+inf",), ("inf",), ("-inf",)], "v string").select(coerce_number("v").alias("v")).collect()
    assert [r.v for r in rows] == [None, float("inf"), float("-inf")]
    pair = spark.createDataFrame([(float("inf"), 1.0), (2.0, 1.0), (1.0, 2.0)], "a double, b double")
    assert [r.f for r in pair.select(direction_flag("a", "b").alias("f")).collect()] == [0, 1, 0]


def test_aggregates_on_top_of_wide_null_tests(spark, sf_dir):
    assert features.complete_training_rows(spark, sf_dir).agg(F.sum("training_rows")).first()[0] >= 0
    assert draft.chronological_split(spark, sf_dir).agg(F.count("*")).first()[0] >= 0


def test_upserts_do_not_depend_on_batches(spark):
    rows = [("a", 1, 5.0, i) for i in range(6)] + [("b", 1, 1.0, 3), ("b", 2, 0.5, 1)]
    tables = []
    for split in ([0, 8], [0, 3, 8], [0, 1, 5, 8]):
        path = tempfile.mkdtemp(prefix="bourse-upsert-") + "/table"
        write = batch_writer(path)
        pieces = list(zip(split, split[1:]))
        for i, (a, b) in enumerate(reversed(pieces)):
            write(spark.createDataFrame(rows[a:b], "key string, seen int, close double, other int"), i)
        write(spark.createDataFrame(rows[pieces[0][0] : pieces[0][1]], "key string, seen int, close double, other int"), len(pieces) - 1)
        tables.append(sorted(map(tuple, read_current(spark, path, ["key"], ["seen", "close"]).collect())))
    assert tables[0] == tables[1] == tables[2] == [("a", 1, 5.0, 5), ("b", 2, 0.5, 1)]


def test_inputs_have_their_own_folders(spark):
    assert output_path(spark, "/data/a", "x") == output_path(spark, "/data/a/", "x") != output_path(spark, "/data/b", "x")
