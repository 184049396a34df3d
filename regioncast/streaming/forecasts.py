"""Keeps every region's features current as trips arrive and forecasts its next 15 minutes with saved models.

Streaming state holds each region's counts and their smoothed values, one of each for every bucket. A micro-batch sends it only
numbers of new trips by region and bucket. The features of a bucket depend on earlier buckets alone, so the forecast for the next
bucket leaves with the trips of the one before. A trip that arrives late changes its bucket's count, and every row after it is
made anew and replaces the stored one. The final rows are the same in whatever order and grouping the trips arrive.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from regioncast import config
from regioncast.functions import floor_to_bucket, floor_to_hour
from regioncast.operators import boosting, regions, seasonal
from regioncast.operators.ahead import WINDOW, deviation
from regioncast.operators.smoothing import ewma
from regioncast.streaming.trips import CLEANED_SCHEMA, TS, read_by_month, upsert_by_month

BUCKET = np.timedelta64(config.BUCKET_SECONDS, "s")
FEATURES = ("lag_1 double, lag_2 double, lag_3 double, lag_4 double, avg_pickups double, day_of_week int, "
            "rolling_mean_3 double, rolling_std_3 double, rolling_mean_6 double, rolling_std_6 double")
ROWS_SCHEMA = f"region int, {TS} timestamp_ntz, {FEATURES}"
FORECASTS_SCHEMA = f"{ROWS_SCHEMA}, prophet_trend double, prediction double"


def partial_counts(trips: DataFrame) -> DataFrame:
    """Trips by region and bucket, counted within each partition, so that a busy region sends few rows over the shuffle."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            # Sums may be null to Arrow, while the ones of the next batch may not.
            rows = rows if held is None else pa.concat_tables([held, rows], promote_options="default")
            held = rows.group_by(["region", TS]).aggregate([("trips", "sum")]).rename_columns(["region", TS, "trips"])
        if held is not None:
            yield from held.to_batches()

    rows = trips.where(F.col(TS).isNotNull()).select("region", floor_to_bucket(TS).alias(TS), F.lit(1).cast("long").alias("trips"))
    return rows.mapInArrow(count, f"region int, {TS} timestamp_ntz, trips long")


def add_counts(start: int, trips: np.ndarray, buckets: np.ndarray, added: np.ndarray) -> tuple[int, np.ndarray, int]:
    """(first bucket, trips by bucket, place of the first count that changed) after ``added`` trips in ``buckets``."""
    first = min(start, int(buckets.min())) if len(trips) else int(buckets.min())
    size = max(start + len(trips), int(buckets.max()) + 1) - first if len(trips) else int(buckets.max()) + 1 - first
    out = np.zeros(size, np.int64)
    out[start - first:start - first + len(trips)] = trips
    np.add.at(out, buckets - first, added)
    changed = 0 if first < start or not len(trips) else min(int(buckets.min()) - first, len(trips))
    return first, out, changed


def feature_rows(region: int, first: int, counts: np.ndarray, smoothed: np.ndarray, changed: int) -> pd.DataFrame:
    """Features of every bucket after place ``changed``, the one after the last count included; six earlier counts are needed."""
    places = np.arange(max(WINDOW, changed + 1), len(counts) + 1)
    if not len(places):
        return pd.DataFrame({name.split()[0]: [] for name in ROWS_SCHEMA.split(", ")}).astype({TS: "datetime64[ns]"})
    past = np.lib.stride_tricks.sliding_window_view(counts, WINDOW)[places - WINDOW]
    times = np.datetime64(0, "s") + (first + places) * BUCKET
    return pd.DataFrame({
        "region": region, TS: times.astype("datetime64[ns]"),
        **{f"lag_{back}": past[:, -back] for back in config.LAGS},
        "avg_pickups": smoothed[places - 1], "day_of_week": pd.DatetimeIndex(times).dayofweek,
        "rolling_mean_3": past[:, -3:].sum(axis=1) / 3, "rolling_std_3": deviation(past[:, -3:]),
        "rolling_mean_6": past.sum(axis=1) / 6, "rolling_std_6": deviation(past)})


def live_features(trips: DataFrame, alphas: dict[int, float]) -> DataFrame:
    """A stream of feature rows, new and revised, from a stream of trips with their regions.

    ``alphas`` holds the smoothing factor of each region; regions without one give no rows.
    """
    def advance(key: tuple, parts: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        region, new = int(key[0]), pd.concat(parts)
        buckets = new[TS].to_numpy("datetime64[s]").astype(np.int64) // config.BUCKET_SECONDS
        start, trips, smoothed = state.get if state.exists else (0, b"", b"")
        first, trips, changed = add_counts(start, np.frombuffer(trips, np.int64), buckets, new["trips"].to_numpy(np.int64))
        counts = np.where(trips == 0, config.EMPTY_FILL, trips).astype(np.float64)
        smoothed = np.frombuffer(smoothed, np.float64)[:changed]
        smoothed = np.concatenate([smoothed, ewma(counts[changed:], alphas[region], smoothed[-1] if changed else None)])
        state.update((first, trips.tobytes(), smoothed.tobytes()))
        yield feature_rows(region, first, counts, smoothed, changed)

    known = partial_counts(trips.where(F.col("region").isin(list(alphas))))
    return known.groupBy("region").applyInPandasWithState(
        advance, ROWS_SCHEMA, "first long, trips binary, smoothed binary", "update", GroupStateTimeout.NoTimeout)


def next_forecasts_stream(
    spark: SparkSession,
    cleaned_dir: str,
    centres: DataFrame,
    scaler: DataFrame,
    alphas: DataFrame,
    prophet: DataFrame,
    trees: DataFrame,
    table_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Run (or resume) the forecasts over the cleaned-trips folder into ``table_dir``; returns the query.

    ``alphas``, ``prophet`` and ``trees`` are saved; nothing is fitted. Regions that lack one of them get no forecasts. Progress and
    counts lie in ``checkpoint_dir``. Rows are stored by region and bucket, so a micro-batch that is repeated after a stop changes nothing.
    """
    both = prophet.select("region").intersect(trees.select("region"))
    factors = {r["region"]: r["best_alpha"] for r in alphas.join(both, "region").select("region", "best_alpha").collect()}
    columns = [name.split()[0] for name in FORECASTS_SCHEMA.split(", ")]

    def store(batch: DataFrame, batch_id: int) -> None:
        hours = batch.withColumn("_hour", floor_to_hour(TS))
        rows = seasonal.forecast(hours, prophet, ds="_hour", out="prophet_trend", how="inner").drop("_hour")
        scored = boosting.score_trees(rows, trees, keep=tuple(c for c in columns if c not in ("region", "prediction")))
        upsert_by_month(scored.select(*columns), table_dir, FORECASTS_SCHEMA)

    reader = spark.readStream.schema(CLEANED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    rows = live_features(regions.assign_regions(reader.parquet(cleaned_dir), centres, scaler), factors)
    writer = rows.writeStream.outputMode("update").option("checkpointLocation", checkpoint_dir).foreachBatch(store)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def read_forecasts(spark: SparkSession, table_dir: str) -> DataFrame:
    """The stored features and forecasts, one row per region and bucket."""
    return read_by_month(spark, table_dir, FORECASTS_SCHEMA)
