"""Calendar, lag and rolling features of the regional series, warm-up removal and the two split rules.

All features come from one window specification per region ordered by time, so Spark computes
them in a single Window operator after a single shuffle on the region key. Lags count rows; they
are time lags because the series is gap-free.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regioncast import config
from regioncast.functions import weekday_monday0

TS = "tpep_pickup_datetime"
LAG_COLUMNS = tuple(f"lag_{k}" for k in config.LAGS)
ROLLING_COLUMNS = ("rolling_mean_3", "rolling_std_3", "rolling_mean_6", "rolling_std_6")
CAUSAL_SHIFTED = ("avg_pickups",) + ROLLING_COLUMNS

FEATURE_COLUMNS = (
    TS, "region", "total_pickups", "avg_pickups",
    "lag_1", "lag_2", "lag_3", "lag_4",
    "day_of_week", "month",
    "rolling_mean_3", "rolling_std_3", "rolling_mean_6", "rolling_std_6",
)


def _w(key: str, ts: str) -> Window:
    return Window.partitionBy(key).orderBy(ts)


def lag_columns(value: str = "total_pickups", key: str = "region", ts: str = TS, lags=config.LAGS) -> dict:
    w = _w(key, ts)
    return {f"lag_{k}": F.lag(F.col(value), k).over(w).cast("double") for k in lags}


def rolling_columns(value: str = "total_pickups", key: str = "region", ts: str = TS, windows=config.ROLLING_WINDOWS) -> dict:
    """Trailing mean and sample deviation over the current row and the n-1 before; null until n rows."""
    out = {}
    for n in windows:
        f = _w(key, ts).rowsBetween(1 - n, 0)
        full = F.count(F.col(value)).over(f) == n
        out[f"rolling_mean_{n}"] = F.when(full, F.avg(F.col(value).cast("double")).over(f))
        out[f"rolling_std_{n}"] = F.when(full, F.stddev_samp(F.col(value).cast("double")).over(f))
    return out


def calendar_columns(ts: str = TS) -> dict:
    return {"day_of_week": weekday_monday0(ts).cast("int"), "month": F.month(ts).cast("int")}


def add_lags(series: DataFrame, **kw) -> DataFrame:
    return series.withColumns(lag_columns(**kw))


def add_rolling(series: DataFrame, **kw) -> DataFrame:
    return series.withColumns(rolling_columns(**kw))


def add_calendar(series: DataFrame, ts: str = TS) -> DataFrame:
    return series.withColumns(calendar_columns(ts))


def feature_rows(smoothed: DataFrame, causal: bool = False, key: str = "region", ts: str = TS) -> DataFrame:
    """The feature table before the split: calendar, lags and rolling statistics, warm-up rows dropped.

    With ``causal=True`` the smoothed value and the rolling statistics of a row are those of the
    previous row of the region, so no feature of a row depends on that row's count.
    """
    cols = {**calendar_columns(ts), **lag_columns(key=key, ts=ts), **rolling_columns(key=key, ts=ts)}
    df = smoothed.withColumns(cols)
    if causal:
        w = _w(key, ts)
        df = df.withColumns({c: F.lag(F.col(c), 1).over(w) for c in CAUSAL_SHIFTED})
    return df.select(*FEATURE_COLUMNS).dropna()


def month_split(rows: DataFrame, train_months=config.TRAIN_MONTHS, test_months=config.TEST_MONTHS, month: str = "month") -> DataFrame:
    """Label rows 'train' or 'test' by month number of any year; rows of other months are dropped."""
    split = (
        F.when(F.col(month).isin(list(train_months)), F.lit("train"))
        .when(F.col(month).isin(list(test_months)), F.lit("test"))
    )
    return rows.withColumn("split", split).where(F.col("split").isNotNull())


def cutoff_split(rows: DataFrame, cutoff: str = config.TREE_CUTOFF, ts: str = TS) -> DataFrame:
    """Rows strictly before a naive cutoff time."""
    return rows.where(F.col(ts) < F.to_timestamp_ntz(F.lit(cutoff)))
