"""Explicit schemas of the feeds, so no job depends on schema inference."""

from __future__ import annotations

from pyspark.sql import types as T

_S = T.StringType()
_D = T.DoubleType()
_DATE = T.DateType()
_TS = T.TimestampNTZType()
_L = T.LongType()


def _fields(*pairs) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in pairs])


# The eight bar metrics the feature jobs use, in the order the features are laid out.
BAR_METRICS = ["open", "high", "close", "low", "volume", "amount", "amplitude", "turnover"]

# Metric columns of a daily bar as delivered by the feed.
DAILY_COLUMNS = [
    "open", "close", "high", "low", "volume", "amount", "amplitude", "pct_change", "change_amt", "turnover",
]

SECURITIES = _fields(
    ("symbol", _S), ("name", _S), ("exchange", _S), ("list_date", _DATE), ("delist_date", _DATE),
    ("total_shares", _D), ("float_shares", _D),
)

BOARDS = _fields(("board_code", _S), ("board_name", _S), ("listed_date", _DATE), ("category", _S))

BOARD_MEMBERS = _fields(("board_name", _S), ("symbol", _S), ("in_date", _DATE), ("out_date", _DATE))


def daily_schema(key: str) -> T.StructType:
    """Daily bar schema keyed by ``key`` (``symbol`` for stocks, ``board_name`` for boards)."""
    return _fields((key, _S), ("trade_date", _DATE), *[(c, _D) for c in DAILY_COLUMNS], ("fetched_at", _TS))


STOCK_DAILY = daily_schema("symbol")
BOARD_DAILY = daily_schema("board_name")

BOARD_INDEX_TEXT = _fields(
    ("board_name", _S), ("trade_date", _S), ("open", _S), ("high", _S), ("low", _S), ("close", _S),
    ("volume", _S), ("amount", _S),
)

MINUTE_BARS = _fields(
    ("symbol", _S), ("time", _TS), ("open", _D), ("close", _D), ("high", _D), ("low", _D),
    ("volumn", _D), ("amount", _D), ("price", _D), ("ingested_at", _TS),
)

TICKS = _fields(
    ("trade_id", _L), ("symbol", _S), ("ts", _TS), ("price", _D), ("lots", _L), ("amount", _D),
    ("side", _S), ("recv_ts", _TS),
)

RANK_HISTORY = _fields(("run_date", _DATE), ("board_name", _S), ("score", _D), ("written_at", _TS))

SCHEMAS: dict[str, T.StructType] = {
    "securities": SECURITIES,
    "boards": BOARDS,
    "board_members": BOARD_MEMBERS,
    "stock_daily": STOCK_DAILY,
    "board_daily": BOARD_DAILY,
    "board_index_text": BOARD_INDEX_TEXT,
    "minute_bars": MINUTE_BARS,
    "ticks": TICKS,
    "rank_history": RANK_HISTORY,
}
