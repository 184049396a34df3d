"""Regular per-key time series: bucket counts, gap-free grids, imputation, hourly rollups, backfill.

After ``bucket_counts`` the data is bounded by keys x time grid (30 regions x 96 buckets a day),
whatever the number of trips: the trip volume is folded away by a partial aggregate before the
only shuffle of trip-sized data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regioncast import config
from regioncast.functions import floor_to_bucket, floor_to_hour

TS = "tpep_pickup_datetime"


def bucket_counts(events: DataFrame, key: str = "region", ts: str = TS, width: str = config.BUCKET, out: str = "total_pickups") -> DataFrame:
    """Rows per key and non-empty wall-clock bucket ``[t, t + width)``, labelled by ``t``."""
    return (
        events.where(F.col(ts).isNotNull())
        .groupBy(F.col(key), floor_to_bucket(ts, width).alias(ts))
        .agg(F.count(F.lit(1)).alias(out))
        .select(ts, key, out)
    )


def densify(
    counts: DataFrame,
    key: str = "region",
    ts: str = TS,
    value: str = "total_pickups",
    step: str = config.BUCKET,
    fill: int = 0,
) -> DataFrame:
    """Gap-free series per key from its own first to last bucket; missing buckets get ``fill``.

    One window pass: each row emits itself and the empty buckets up to the key's next non-empty
    bucket (``lead``), so the counts are read once, shuffled once by key, and the result stays
    partitioned by key for the window features that follow.
    """
    interval = F.expr(f"INTERVAL {step}")
    w = Window.partitionBy(key).orderBy(ts)
    nxt = F.lead(F.col(ts)).over(w)
    last = F.coalesce(nxt - interval, F.col(ts))
    spans = counts.select(key, F.col(ts).alias("_at"), F.col(value).alias("_n"), last.alias("_last"))
    filled = spans.select(key, "_at", "_n", F.explode(F.sequence(F.col("_at"), F.col("_last"), interval)).alias(ts))
    fill_value = F.lit(fill).cast(counts.schema[value].dataType)
    return filled.select(ts, key, F.when(F.col(ts) == F.col("_at"), F.col("_n")).otherwise(fill_value).alias(value))


def impute_empty(series: DataFrame, value: str = "total_pickups", fill: int = config.EMPTY_FILL) -> DataFrame:
    """A count of exactly 0 becomes ``fill``; every other count stays."""
    return series.withColumn(value, F.when(F.col(value) == 0, F.lit(fill).cast("long")).otherwise(F.col(value)))


def hourly_rollup(rows: DataFrame, key: str = "region", ts: str = TS, value: str = "total_pickups") -> DataFrame:
    """Sum of ``value`` per key and hour on a gap-free hourly grid (0 for hours without rows): region, ds, y."""
    hourly = rows.groupBy(key, floor_to_hour(ts).alias("ds")).agg(F.sum(value).cast("long").alias("y"))
    dense = densify(hourly, key=key, ts="ds", value="y", step="1 hour", fill=0)
    return dense.select(key, "ds", "y")


def backfill(df: DataFrame, column: str, key: str = "region", ts: str = TS) -> DataFrame:
    """A null takes the next later non-null value of the same key; trailing nulls stay null."""
    w = Window.partitionBy(key).orderBy(F.col(ts).desc()).rowsBetween(Window.unboundedPreceding, 0)
    return df.withColumn(column, F.last(F.col(column), ignorenulls=True).over(w))
