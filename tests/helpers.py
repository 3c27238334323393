"""Small made-up feed tables written as parquet for tests."""

from __future__ import annotations

import datetime
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq

from bourse.sources.schemas import SCHEMAS

_ARROW = {"string": pa.string(), "double": pa.float64(), "date": pa.date32(), "timestamp_ntz": pa.timestamp("us"),
          "bigint": pa.int64()}


def write_table(base: str, name: str, rows: list[dict]) -> None:
    fields = [(f.name, _ARROW[f.dataType.simpleString()]) for f in SCHEMAS[name].fields]
    cols = {n: [r.get(n) for r in rows] for n, _ in fields}
    table = pa.table({n: pa.array(cols[n], type=t) for n, t in fields})
    pq.write_table(table, os.path.join(base, f"{name}.parquet"))


def new_base() -> str:
    return tempfile.mkdtemp(prefix="bourse-feed-")


def day(i: int) -> datetime.date:
    return datetime.date(2024, 1, 1) + datetime.timedelta(days=i)
