"""Boards through the day from a trade stream, on made-up trades with a late one, a repeat and a change of members."""

import datetime
import os
import random
import tempfile

from bourse.sources.tables import read_feed_stream, read_table
from bourse.streaming.board_moves import read_board_moves, streaming_board_moves
from tests.helpers import day, new_base, write_table

CLOSES = {"700000": 10.0, "700001": 20.0, "700002": 5.0, "700003": None}


def plain_moves(trades, members):
    """Every board and minute from the definition: latest price so far of each member."""
    prices = {}
    for t in sorted(trades, key=lambda t: (t["ts"], t["trade_id"])):
        stamp = t["ts"].replace(second=0) + datetime.timedelta(minutes=1)
        prices.setdefault(t["symbol"], {})[stamp] = t["price"]
    out = {}
    for board, held in members.items():
        held = [s for s in held if CLOSES[s] and s in prices]
        for time in {stamp for s in held for stamp in prices[s]}:
            seen = [(prices[s][max(x for x in prices[s] if x <= time)], CLOSES[s]) for s in held if min(prices[s]) <= time]
            out[board, time] = (len(seen), sum(p > c for p, c in seen), sum(p < c for p, c in seen), sum((p / c - 1) * 100 for p, c in seen) / len(seen))
    return out


def test_board_moves_follow_late_and_repeated_trades(spark):
    rng = random.Random(2)
    open_at = datetime.datetime(2024, 1, 3, 9, 30)
    trades = []
    for i in range(60):
        symbol = rng.choice(list(CLOSES))
        ts = open_at + datetime.timedelta(seconds=11 * i)
        price = round((CLOSES[symbol] or 1.0) * rng.uniform(0.9, 1.1), 2)
        trades.append({"trade_id": i, "symbol": symbol, "ts": ts, "price": price, "lots": 1, "amount": price * 100, "side": "b", "recv_ts": ts})
    arrivals = trades[:10] + trades[13:40] + [trades[5]] + trades[10:13] + trades[40:]
    base = new_base()
    write_table(base, "stock_daily", [
        *[{"symbol": s, "trade_date": day(0), "close": c, "fetched_at": open_at} for s, c in CLOSES.items()],
        {"symbol": "700000", "trade_date": day(1), "close": 0.0, "fetched_at": open_at},  # no close; the day before counts
        {"symbol": "700001", "trade_date": day(2), "close": 99.0, "fetched_at": open_at},  # the day itself doesn't
    ])
    write_table(base, "board_members", [
        *[{"board_name": name, "symbol": s, "in_date": day(0)} for name in ("Alpha", "Alpha ") for s in ("700000", "700001", "700003")],
        {"board_name": "Beta", "symbol": "700002", "in_date": day(0)},
        {"board_name": "Beta", "symbol": "700000", "in_date": day(0), "out_date": day(2)},
    ])
    members, daily = read_table(spark, base, "board_members"), read_table(spark, base, "stock_daily")
    landing, run = tempfile.mkdtemp(prefix="bourse-landing-"), tempfile.mkdtemp(prefix="bourse-stream-")
    for i, chunk in enumerate((arrivals[:30], arrivals[30:])):
        part = new_base()
        write_table(part, "ticks", chunk)
        os.replace(f"{part}/ticks.parquet", f"{landing}/part-{i}.parquet")
        feed = read_feed_stream(spark, landing, "ticks", 1)
        streaming_board_moves(feed, members, daily, f"{run}/table", f"{run}/checkpoint").awaitTermination()
    got = {(r.board_name, r.time): tuple(r)[2:] for r in read_board_moves(spark, f"{run}/table").collect()}
    want = plain_moves(trades, {"Alpha": ["700000", "700001", "700003"], "Beta": ["700002"]})
    assert got.keys() == want.keys()
    for key, row in want.items():
        assert got[key][:3] == row[:3] and abs(got[key][3] - row[3]) < 1e-9, key
