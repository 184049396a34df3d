"""Live features equal those of the batch tables, in whatever order the trips arrive, and a restart counts nothing twice."""

import datetime as dt

import numpy as np
import pandas as pd
from tests.compare import assert_same_rows
from pyspark.sql import functions as F

from regioncast.functions import floor_to_hour
from regioncast.operators import boosting, features, regions, seasonal, series, smoothing
from regioncast.streaming import forecasts
from regioncast.streaming.trips import CLEANED_SCHEMA, TS


def test_late_and_early_counts_move_the_first_change():
    start, trips, changed = forecasts.add_counts(0, np.array([], np.int64), np.array([10, 12, 10]), np.array([1, 2, 3]))
    assert (start, trips.tolist(), changed) == (10, [4, 0, 2], 0)
    start, trips, changed = forecasts.add_counts(start, trips, np.array([15]), np.array([7]))
    assert (start, trips.tolist(), changed) == (10, [4, 0, 2, 0, 0, 7], 3)
    start, trips, changed = forecasts.add_counts(start, trips, np.array([11]), np.array([1]))
    assert (start, trips.tolist(), changed) == (10, [4, 1, 2, 0, 0, 7], 1)
    start, trips, changed = forecasts.add_counts(start, trips, np.array([9]), np.array([1]))
    assert (start, trips.tolist(), changed) == (9, [1, 4, 1, 2, 0, 0, 7], 0)


def test_trips_of_many_arrow_batches_are_counted_together(spark):
    begin = dt.datetime(2016, 1, 30)
    trips = spark.createDataFrame([(i % 2, begin + dt.timedelta(minutes=i % 45)) for i in range(90)], f"region int, {TS} timestamp_ntz").coalesce(1)
    size = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(size)
    spark.conf.set(size, "7")
    try:
        found = forecasts.partial_counts(trips).collect()
    finally:
        spark.conf.set(size, before)
    assert sorted(map(tuple, found)) == [(r, begin + dt.timedelta(minutes=15 * b), 15) for r in (0, 1) for b in range(3)]


def test_live_forecasts_equal_batch_features_and_models(spark, tmp_path):
    rng = np.random.default_rng(3)
    begin = dt.datetime(2016, 1, 30, 22, 0)
    trips = [(begin + dt.timedelta(minutes=float(m)), float(x), 40.75)
             for m, x in zip(rng.uniform(0, 60 * 60, 900), rng.choice([-73.99, -73.96, -73.90], 900), strict=True)]
    rng.shuffle(trips)
    centres = spark.createDataFrame([(0, -73.99, 40.75), (1, -73.96, 40.75), (2, -73.90, 40.75)], regions.CENTRES_SCHEMA)
    scaler = spark.createDataFrame([("pickup_longitude", -73.97, 0.04, 1), ("pickup_latitude", 40.75, 0.03, 1)], regions.SCALER_SCHEMA)
    # Region 2 has a smoothing factor but no models, so it gets no forecasts.
    alphas = spark.createDataFrame([(0, 0.3), (1, 0.05), (2, 0.5)], "region int, best_alpha double")

    everything = spark.createDataFrame(trips, CLEANED_SCHEMA)
    demand = series.impute_empty(series.densify(series.bucket_counts(regions.assign_regions(everything, centres, scaler))))
    known = demand.where("region < 2")
    prophet = seasonal.fit_seasonal(series.hourly_rollup(known)).checkpoint()
    after = known.groupBy("region").agg((F.max(TS) + F.expr("interval 15 minutes")).alias(TS)).select(TS, "region", F.lit(0).cast("long").alias("total_pickups"))
    rows = features.feature_rows(smoothing.smooth(known.unionByName(after), alphas), causal=True)
    # The smoothed value and the rolling columns need six earlier rows, as live rows do.
    rows = seasonal.forecast(rows.withColumn("_hour", floor_to_hour(TS)), prophet, ds="_hour", out="prophet_trend").drop("_hour").checkpoint()
    settings = spark.createDataFrame([(r, 5, 0.3, 3) for r in (0, 1)], "region int, n_estimators int, learning_rate double, max_depth int")
    trees = boosting.fit_trees(rows, settings).checkpoint()
    columns = [name.split()[0] for name in forecasts.FORECASTS_SCHEMA.split(", ")]
    expected = boosting.score_trees(rows, trees, keep=tuple(columns[1:-1])).select(*columns).toPandas()

    landing, stored, progress = (str(tmp_path / name) for name in ("cleaned", "forecasts", "progress"))
    for low in (0, 300, 600):
        spark.createDataFrame(trips[low:low + 300], CLEANED_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        for _ in range(2):
            forecasts.next_forecasts_stream(spark, landing, centres, scaler, alphas, prophet, trees, stored, progress, max_files_per_trigger=1)
    found = forecasts.read_forecasts(spark, stored)
    assert set(pd.unique(found.toPandas()["region"])) == {0, 1}
    assert_same_rows(found, expected, key=["region", TS])
