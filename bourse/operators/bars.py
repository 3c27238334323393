"""Bar building: minute stamps of trades, bar aggregates, coarser bars from finer ones.

Session times of the exchange (local time): the opening call at 09:25, continuous
trading 09:30-11:30 and 13:00-15:00. A one-minute bar is stamped with the *end* of
its minute, so the 240 bars of a day are 09:31..11:30 and 13:01..15:00.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Minute of day of the session bounds: 09:30, 11:30, 13:00, 15:00.
OPEN_MIN, NOON_MIN, AFTERNOON_MIN, CLOSE_MIN = 9 * 60 + 30, 11 * 60 + 30, 13 * 60, 15 * 60


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def day_start(ts) -> Column:
    """Midnight of the timestamp's day as a zone-less timestamp.

    Built from the date, never with ``date_trunc``: that returns a zoned timestamp
    and would read the wall-clock time in the session time zone.
    """
    return F.to_date(_c(ts)).cast("timestamp_ntz")


def minute_floor(ts) -> Column:
    """The timestamp truncated to its minute, zone-less."""
    return F.timestamp_add("MINUTE", minute_of_day(ts), day_start(ts))


def minute_of_day(ts) -> Column:
    return F.hour(_c(ts)) * 60 + F.minute(_c(ts))


def trade_minute_stamp(ts) -> Column:
    """Stamp of the one-minute bar a trade at ``ts`` belongs to.

    One minute after ``ts`` truncated to the minute; trades of the opening call join
    09:31, trades of the 11:30 minute (and the lunch break) join 11:30, trades from
    15:00 on join 15:00.
    """
    m = minute_of_day(ts)
    stamp = (
        F.when(m < OPEN_MIN, F.lit(OPEN_MIN + 1))
        .when((m >= NOON_MIN) & (m < AFTERNOON_MIN), F.lit(NOON_MIN))
        .when(m >= CLOSE_MIN, F.lit(CLOSE_MIN))
        .otherwise(m + 1)
    )
    return F.timestamp_add("MINUTE", stamp, day_start(ts))


def expected_minute_stamp(time) -> Column:
    """True when ``time`` is one of the 240 bar stamps of a trading day."""
    m = minute_of_day(time)
    whole = F.second(_c(time)) == 0
    morning = (m > OPEN_MIN) & (m <= NOON_MIN)
    afternoon = (m > AFTERNOON_MIN) & (m <= CLOSE_MIN)
    return whole & (morning | afternoon)


def ceil_stamp(time, minutes: int) -> Column:
    """The first multiple of ``minutes`` (counted from midnight) at or after ``time``."""
    t = _c(time)
    secs = F.hour(t) * 3600 + F.minute(t) * 60 + F.second(t)
    step = minutes * 60
    up = F.ceil(secs / F.lit(step)).cast("int") * step
    return F.timestamp_add("SECOND", up, day_start(t))


def ohlc_aggs(order: Column, price_open: str, price_close: str, high: str, low: str) -> list[Column]:
    """open/close by ``order`` (first/last), highest high and lowest low."""
    return [
        F.min_by(price_open, order).alias("open"),
        F.max_by(price_close, order).alias("close"),
        F.max(high).alias("high"),
        F.min(low).alias("low"),
    ]


def bar_price(amount: str = "amount", volumn: str = "volumn") -> Column:
    """Average price of a bar: value over shares (volume is in lots of 100); NULL without volume."""
    v = F.col(volumn)
    return F.when(v != 0, F.col(amount) / (v * 100))


def resample_bars(bars: DataFrame, minutes: int) -> DataFrame:
    """Coarser bars of ``minutes`` from one-minute bars, stamped at the end of their span.

    The price of a bar without volume is its close, as in the one-minute feed.
    """
    df = bars.withColumn("_stamp", ceil_stamp("time", minutes))
    out = df.groupBy("symbol", F.col("_stamp").alias("time")).agg(
        *ohlc_aggs(F.col("time"), "open", "close", "high", "low"),
        F.sum("volumn").alias("volumn"),
        F.sum("amount").alias("amount"),
        F.count(F.lit(1)).alias("bars"),
    )
    price = F.when(F.col("volumn") == 0, F.col("close")).otherwise(bar_price())
    return out.select("symbol", "time", "open", "close", "high", "low", "volumn", "amount", price.alias("price"), "bars")
