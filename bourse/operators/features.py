"""Per-series features of daily bars: lags, trailing averages, their rates, labels.

Every series (one stock or one board) is one window partition ordered by
``trade_date``. A single ``Window`` pass produces all lags; the trailing averages
are then plain arithmetic over lag columns: the mean of the N rows before the
current one is ``(lag_1 + ... + lag_N) / N``, and because ``+`` propagates NULL it
is NULL unless all N rows exist and are non-NULL -- exactly the rolling-mean rule.
The average "k rows earlier" is the same sum shifted by k lags, so rates need no
second window pass. Missing calendar days are not filled: lags count rows.

Series of daily bars are bounded by the trading calendar (about 250 rows per
year), so one series per task is safe even for the most traded stock. The full set of
344 features is therefore made series by series, as one matrix.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LAGS = 30
SMA_WINDOWS = (5, 10, 15, 20, 25, 30)
# The shipped rate feature compares the trailing average 4 rows back with 5 rows back.
RATE_SHIFT = 4
MAX_LAG = max(SMA_WINDOWS) + RATE_SHIFT + 1


def series_window(key: str, order: str = "trade_date") -> Window:
    return Window.partitionBy(key).orderBy(order)


def by_series(df: DataFrame, key: str) -> DataFrame:
    """Hash-partition by series key into ``spark.sql.shuffle.partitions`` parts.

    This is the shuffle the series windows need anyway; giving its size explicitly
    keeps adaptive execution from merging small inputs into one task, which would
    run every series' window work serially.
    """
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(n, key)


def lag_name(metric: str, k: int) -> str:
    return f"{metric}__lag{k}"


def with_lags(df: DataFrame, key: str, metrics: Sequence[str], max_lag: int, order: str = "trade_date") -> DataFrame:
    """Add ``<metric>__lag<k>`` for k = 1..max_lag: the value k rows earlier in the series."""
    over = f"OVER (PARTITION BY `{key}` ORDER BY `{order}`)"
    return df.withColumns(
        {lag_name(m, k): F.expr(f"lag(`{m}`, {k}) {over}") for m in metrics for k in range(1, max_lag + 1)}
    )


def lag_col(metric: str, k: int) -> Column:
    return F.col(metric) if k == 0 else F.col(lag_name(metric, k))


def _lag_sql(metric: str, k: int) -> str:
    return f"`{metric}`" if k == 0 else f"`{lag_name(metric, k)}`"


def _mean_sql(metric: str, n: int, shift: int) -> str:
    terms = " + ".join(_lag_sql(metric, k) for k in range(shift + 1, shift + n + 1))
    return f"(({terms}) / {float(n)})"


def trailing_mean(metric: str, n: int, shift: int = 0) -> Column:
    """Mean of ``metric`` over the n rows before the row ``shift`` rows earlier; NULL unless all exist.

    Written as one SQL expression so building hundreds of features stays cheap.
    """
    return F.expr(_mean_sql(metric, n, shift))


def trailing_mean_rate(metric: str, n: int, i: int) -> Column:
    """Change of the n-row trailing mean between i-1 and i rows earlier."""
    return F.expr(f"{_mean_sql(metric, n, i - 1)} - {_mean_sql(metric, n, i)}")


def shipped_feature_columns(metric: str) -> dict[str, Column]:
    """The 43 features of one metric used by the nightly jobs, in layout order.

    The metric itself, its 30 lags, the six trailing means (5..30) and the six
    "rates": trailing mean 4 rows back minus trailing mean 5 rows back.
    """
    cols: dict[str, Column] = {metric: F.col(metric)}
    for k in range(1, LAGS + 1):
        cols[f"{metric}_t{k}"] = lag_col(metric, k)
    for n in SMA_WINDOWS:
        cols[f"{metric}_SMA_{n}"] = trailing_mean(metric, n)
    for n in SMA_WINDOWS:
        cols[f"{metric}_SMA_{n}_rate"] = trailing_mean_rate(metric, n, RATE_SHIFT + 1)
    return cols


def shipped_feature_names(metrics: Sequence[str]) -> list[str]:
    names: list[str] = []
    for m in metrics:
        names.append(m)
        names += [f"{m}_t{k}" for k in range(1, LAGS + 1)]
        names += [f"{m}_SMA_{n}" for n in SMA_WINDOWS]
        names += [f"{m}_SMA_{n}_rate" for n in SMA_WINDOWS]
    return names


# ---------------------------------------------------------------- robust scaling

QUARTILES = [0.25, 0.5, 0.75]


def quartiles_over(col: str, key: str) -> Column:
    """[q1, median, q3] of a column over its series (linear interpolation, NULLs ignored)."""
    return F.percentile(F.col(col), QUARTILES).over(Window.partitionBy(key))


def scaled(value: Column, quartiles: Column) -> Column:
    """(x - median) / (q3 - q1); the divisor is 1 when q3 = q1; NULL stays NULL."""
    q1, med, q3 = quartiles.getItem(0), quartiles.getItem(1), quartiles.getItem(2)
    iqr = F.when(q3 == q1, F.lit(1.0)).otherwise(q3 - q1)
    return (value - med) / iqr


def series_features(metrics: np.ndarray) -> np.ndarray:
    """The shipped features (feature, row) of one series from its metrics (metric, row); NaN where one of the rows is missing."""
    rows, sizes, found = metrics.shape[1], np.array(SMA_WINDOWS), []
    for metric in metrics:
        lags = np.full((MAX_LAG + 1, rows), np.nan)
        for k in range(min(MAX_LAG + 1, rows)):
            lags[k, k:] = metric[: rows - k]
        now, late, later = (
            np.add.accumulate(lags[shift + 1 : shift + 1 + max(SMA_WINDOWS)])[sizes - 1] / sizes[:, None] for shift in (0, RATE_SHIFT, RATE_SHIFT + 1)
        )
        found += [lags[: LAGS + 1], now, late - later]
    return np.concatenate(found)


def matrix_quartiles(values: np.ndarray, missing: np.ndarray) -> np.ndarray:
    """(quartile, feature): q1, median and q3 of each feature's rows that are not missing, by linear interpolation."""
    ordered = np.sort(np.where(missing, np.nan, values), axis=1)
    place = np.maximum((~missing).sum(1) - 1, 0) * np.array(QUARTILES)[:, None]
    below, above = np.floor(place).astype(int), np.ceil(place).astype(int)
    each = np.arange(len(values))
    low, high = ordered[each, below], ordered[each, above]
    return np.where((below == above) | (low == high), low, (above - place) * low + (place - below) * high)


def columns_of(series: pa.Table, names: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Columns as one matrix (column, row), and where they are NULL."""
    return np.stack([series[n].to_numpy() for n in names]), np.stack([series[n].is_null().to_numpy() for n in names])


def with_columns(series: pa.Table, names: Sequence[str], values: np.ndarray, missing: np.ndarray) -> pa.Table:
    """``series`` and the rows of a matrix as columns, NULL where ``missing``."""
    columns = [pa.array(v, mask=m) for v, m in zip(values, missing)]
    return pa.table([*series.columns, *columns], [*series.column_names, *names])


def in_order(series: pa.Table, order: str = "trade_date") -> pa.Table:
    return series.take(pc.sort_indices(series[order], null_placement="at_start"))
