"""The ad-hoc minute query service.

A caller names a stock, a time range, a bar size, a projection (``target``: any
select-list text -- columns, expressions, aggregates, window expressions) and a
list of condition texts. The bars are read with an explicit schema, narrowed by
symbol and time (these predicates reach the parquet scan), filtered by the
conditions, registered as a view of the call's own and queried with ``SELECT <target>``.

The projection must parse as the arguments of one expression, and the analysed query may
read nothing but the bars: one with a subquery or another table is refused, however its text
is written. So are functions that call Java methods or take names from text.

Each condition is parsed on its own and the parsed conditions are AND-ed, so an
element containing ``or`` stays one unit, and text that is not a single
expression (``1=1 group by x``) is rejected by the parser. A condition on a NULL
value is not satisfied. Arithmetic in caller text follows NULL-on-error rules: a
division by zero gives NULL instead of failing the whole query.

Repeated deliveries of the same bar (identical rows) count once.
"""

from __future__ import annotations

import re
import threading
import uuid
from collections.abc import Sequence
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bourse.operators.bars import resample_bars
from bourse.plans.ingest import latest_minute_bars
from bourse.sources.tables import read_table

_FOREIGN_CALL = re.compile(r"\b(try_reflect|reflect|java_method|identifier)\b", re.IGNORECASE)
_ANALYSIS = threading.Lock()  # callers share the session's settings


def _checked(text: str) -> str:
    """Caller text that calls no Java methods and no functions named by text; quoted text is looked at as well."""
    if _FOREIGN_CALL.search(text):
        raise ValueError("the request calls a function that is not allowed")
    return text


def _only_reads(query: DataFrame, bars: DataFrame) -> DataFrame:
    """``query``, if its analysed plan has no subquery and no other source than ``bars``."""
    plan, own = (df._jdf.queryExecution().analyzed() for df in (query, bars))
    patterns = getattr(query.sparkSession._jvm, "org.apache.spark.sql.catalyst.trees.TreePattern$")
    subquery = getattr(patterns, "MODULE$").PLAN_EXPRESSION()
    if plan.containsPattern(subquery) or plan.collectLeaves().size() != own.collectLeaves().size():
        raise ValueError("the request may only read the bars")
    return query


@contextmanager
def _null_on_error(spark: SparkSession):
    """Analyse caller SQL with non-ANSI arithmetic (x / 0 is NULL); the setting is restored after."""
    with _ANALYSIS:
        old = spark.conf.get("spark.sql.ansi.enabled")
        spark.conf.set("spark.sql.ansi.enabled", "false")
        try:
            yield
        finally:
            spark.conf.set("spark.sql.ansi.enabled", old)


def query_bars(
    spark: SparkSession,
    bars: DataFrame,
    target: str,
    conditions: Sequence[str] | None = None,
    symbol: str | None = None,
    start: str | None = None,
    end: str | None = None,
    period: int = 1,
) -> DataFrame:
    """Run one ad-hoc query over minute bars; ``start`` and ``end`` are inclusive."""
    if not target or not target.strip():
        raise ValueError("target must be one select list")
    df = bars.distinct()
    if symbol is not None:
        df = df.where(F.col("symbol") == F.lit(symbol))
    if start is not None:
        df = df.where(F.col("time") >= F.lit(start).cast("timestamp_ntz"))
    if end is not None:
        df = df.where(F.col("time") <= F.lit(end).cast("timestamp_ntz"))
    if period != 1:
        # Coarser bars are built from the latest delivery of each one-minute bar.
        df = resample_bars(latest_minute_bars(df), period)
    with _null_on_error(spark):
        F.expr(f"struct({_checked(target)}\n)")  # refuses anything but a select list
        source = df
        conds = [F.expr(_checked(c)) for c in (conditions or [])]
        if conds:
            df = _only_reads(df.where(reduce(lambda a, b: a & b, conds)), source)
        view = f"minute_bars_{uuid.uuid4().hex}"
        df.createOrReplaceTempView(view)
        try:
            return _only_reads(spark.sql(f"SELECT {target}\nFROM {view}"), source)
        finally:
            spark.catalog.dropTempView(view)


def minute_bars(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "minute_bars")


def adhoc_minute_query(
    spark: SparkSession,
    base_dir: str,
    symbol: str = "700000",
    start: str = "2000-09-01 00:00:00",
    end: str = "2026-12-31 15:00:00",
    target: str = "time, open, close, volumn",
    conditions: Sequence[str] | None = ("close > open", "volumn >= 100"),
) -> DataFrame:
    """One stock's rising, traded one-minute bars within a time range."""
    return query_bars(spark, minute_bars(spark, base_dir), target, list(conditions or []), symbol, start, end)


def adhoc_query_service(spark: SparkSession, base_dir: str) -> DataFrame:
    """The service with a coarser bar size: one stock's five-minute bars whose range is not flat."""
    return query_bars(
        spark,
        minute_bars(spark, base_dir),
        "time, open, high, low, close, volumn, amount, price",
        ["high > low"],
        symbol="700000",
        period=5,
    )


def minute_projection(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-bar return in percent over all stocks' one-minute bars (NULL when open is 0 or missing)."""
    return query_bars(spark, minute_bars(spark, base_dir), "symbol, time, (close - open) / open * 100 as ret_pct")


def minute_condition_filter(spark: SparkSession, base_dir: str) -> DataFrame:
    """Busy bars of all stocks whose average price lies inside the bar's range."""
    return query_bars(
        spark,
        minute_bars(spark, base_dir),
        "symbol, time, close, volumn, price",
        ["volumn > 500", "price between low and high"],
    )


def minute_global_aggregate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bar count, price range, volume and value of one stock's minute bars."""
    return query_bars(
        spark,
        minute_bars(spark, base_dir),
        "count(*) as bars, max(high) as high, min(low) as low, sum(volumn) as volumn, sum(amount) as amount",
        symbol="700000",
    )


def minute_window_expression(spark: SparkSession, base_dir: str) -> DataFrame:
    """Five-bar moving average of one stock's minute close (equal times: earlier delivery first)."""
    return query_bars(
        spark,
        minute_bars(spark, base_dir),
        "time, close, avg(close) over (partition by symbol order by time, ingested_at "
        "rows between 4 preceding and current row) as ma5",
        symbol="700000",
    )


def column_json(df: DataFrame, order: Sequence[str] = ()) -> DataFrame:
    """A result as one row holding column-oriented JSON text: {"col": {"0": v, "1": v, ...}, ...}.

    Rows are numbered 0, 1, ... in ``order``, or by all columns without one; timestamps become milliseconds since
    1970-01-01 00:00 read as UTC; NaN and infinities, which JSON lacks, become null. The answer is a single text by definition, so this
    is for bounded results (one stock and range), never for whole tables.
    """
    names = df.columns
    cols = [f"_c{i}" for i in range(len(names))]
    places = [names.index(c) for c in order] or range(len(names))
    plain = df.toDF(*cols)
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    values = [
        F.timestamp_diff("MILLISECOND", epoch, F.col(c).cast("timestamp_ntz")) if kind.startswith("timestamp")
        else F.when(F.abs(c) < float("inf"), F.col(c)) if kind in ("double", "float")
        else F.col(c)
        for c, kind in plain.dtypes
    ]
    number = (F.row_number().over(Window.orderBy(*[cols[i] for i in places])) - 1).cast("string")
    numbered = plain.select(number.alias("_i"), *[v.alias(c) for v, c in zip(values, cols)])
    maps = numbered.agg(*[F.map_from_entries(F.collect_list(F.struct("_i", c))).alias(c) for c in cols])
    return maps.select(F.to_json(F.struct(*[F.col(c).alias(n) for c, n in zip(cols, names)])).alias("result"))


def query_bars_json(spark: SparkSession, bars: DataFrame, target: str, *args, **options) -> str:
    """The answer to one request as JSON text, for any projection; see :func:`query_bars` and :func:`column_json`."""
    return column_json(query_bars(spark, bars, target, *args, **options)).first()["result"]


def minute_result_json(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ad-hoc minute query's answer as column-oriented JSON text, as the service returns it."""
    rows = adhoc_minute_query(spark, base_dir)
    return column_json(rows, ["time", "open", "close", "volumn"])


REQUESTS = (
    ("max(high), min(low)", ()),
    ("time, close - open", ("close > open or volumn = 0", "price > 0")),
    ("time, close, ';' as mark", ("volumn >= 100",)),
)


def query_requests_json(
    spark: SparkSession,
    base_dir: str,
    requests: Sequence[tuple[str, Sequence[str]]] = REQUESTS,
    symbol: str = "700000",
    start: str = "2000-09-01 00:00:00",
    end: str = "2026-12-31 15:00:00",
) -> DataFrame:
    """Answers to several requests (target, conditions) over one stock's bars, numbered from 1, each as JSON text."""
    bars = minute_bars(spark, base_dir)
    answers = [column_json(query_bars(spark, bars, target, conditions, symbol, start, end)) for target, conditions in requests]
    return reduce(DataFrame.unionByName, [a.select(F.lit(i).alias("request"), "result") for i, a in enumerate(answers, 1)])
