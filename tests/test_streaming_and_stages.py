"""Streams restart without loss or repeats; incremental merges are idempotent and order-free; the
staged run resumes after a stop and publishes whole tables only."""

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from regioncast.operators import cleaning, regions, series
from regioncast.plans import incremental
from regioncast.plans.stages import StageRun
from regioncast.sources import tables
from regioncast.sources.trips import STREAM_SCHEMA, read_raw_trips, typed_trips
from regioncast.streaming import trips as stream_trips

TS = "tpep_pickup_datetime"


def _landing_rows(n, day, late=False):
    base = dt.datetime(2016, 1, day, 8, 0)
    rows = []
    for i in range(n):
        pickup = base + dt.timedelta(minutes=7 * i)
        received = pickup + dt.timedelta(days=5 if late else 0, minutes=30)
        fare = -2.0 if i % 5 == 0 else 12.5
        rows.append((pickup.strftime("%Y-%m-%d %H:%M:%S"), 2.0, -73.98 + 0.001 * i, 40.75, -73.95, 40.76, fare,
                     f"trips-2016-0{1 + (received.month - 1)}.csv", received))
    return rows


def _centres_and_scaler(spark):
    centres = spark.createDataFrame([(0, -73.99, 40.75), (1, -73.96, 40.75)], regions.CENTRES_SCHEMA)
    scaler = spark.createDataFrame([("pickup_longitude", -73.97, 0.04, 1), ("pickup_latitude", 40.75, 0.03, 1)], regions.SCALER_SCHEMA)
    return centres, scaler


def test_an_update_leaves_other_months_as_they_are(spark, tmp_path):
    apply = stream_trips._upsert_counts(str(tmp_path))
    batch = lambda *rows: spark.createDataFrame([(dt.datetime(2016, m, 1), r, n) for m, r, n in rows], stream_trips.COUNTS_SCHEMA)
    apply(batch((1, 0, 5), (2, 0, 6), (2, 1, 7)), 0)
    before = tables.latest_manifest(spark, str(tmp_path))["months"]
    for _ in range(2):
        apply(batch((2, 0, 9)), 0)
    after = tables.latest_manifest(spark, str(tmp_path))["months"]
    assert after["2016-01"] == before["2016-01"] and after["2016-02"] != before["2016-02"]
    found = {(r.month, r.region): r.total_pickups for r in stream_trips.read_counts(spark, str(tmp_path)).collect()}
    assert found == {("2016-01", 0): 5, ("2016-02", 0): 9, ("2016-02", 1): 7}


def test_stream_restart_neither_loses_nor_repeats(spark):
    work = tempfile.mkdtemp(prefix="stream-test-")
    landing, sink, ck = f"{work}/landing", f"{work}/cleaned", f"{work}/ck"
    first = spark.createDataFrame(_landing_rows(20, 4), STREAM_SCHEMA)
    first.coalesce(1).write.mode("append").parquet(landing)
    stream_trips.ingest_stream(spark, landing, sink, ck, max_files_per_trigger=1)
    # a second file arrives, holding records that are days late
    late = spark.createDataFrame(_landing_rows(15, 2, late=True), STREAM_SCHEMA)
    late.coalesce(1).write.mode("append").parquet(landing)
    stream_trips.ingest_stream(spark, landing, sink, ck, max_files_per_trigger=1)
    stream_trips.ingest_stream(spark, landing, sink, ck, max_files_per_trigger=1)
    got = stream_trips.read_cleaned(spark, sink)
    expected = cleaning.clean_trips(typed_trips(first.unionByName(late)))
    assert got.count() == expected.count() == 28
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0

    centres, scaler = _centres_and_scaler(spark)
    counts_dir, counts_ck = f"{work}/counts", f"{work}/counts_ck"
    stream_trips.demand_counts_stream(spark, sink, centres, scaler, counts_dir, counts_ck, max_files_per_trigger=1)
    stream_trips.demand_counts_stream(spark, sink, centres, scaler, counts_dir, counts_ck, max_files_per_trigger=1)
    live = stream_trips.read_counts(spark, counts_dir).drop("month")
    batch = series.bucket_counts(regions.assign_regions(expected, centres, scaler))
    assert live.exceptAll(batch).count() == 0 and batch.exceptAll(live).count() == 0


def test_incremental_merge_is_idempotent_and_order_free(spark, small_dir):
    trips_path = f"{small_dir}/trips.parquet"
    centres = spark.read.parquet(f"{small_dir}/region_centers.parquet")
    scaler = spark.read.parquet(f"{small_dir}/coord_scaler.parquet")
    files = incremental.source_files(spark, trips_path)
    a, b = tempfile.mkdtemp(prefix="inc-a-"), tempfile.mkdtemp(prefix="inc-b-")
    assert incremental.merge_files(spark, trips_path, files[:2], centres, scaler, a) == files[:2]
    assert incremental.merge_files(spark, trips_path, files, centres, scaler, a) == files[2:]
    assert incremental.merge_files(spark, trips_path, files, centres, scaler, a) == []
    for f in reversed(files):
        incremental.merge_file(spark, trips_path, f, centres, scaler, b)
    ca, cb = incremental.merged_counts(spark, a), incremental.merged_counts(spark, b)
    assert ca.exceptAll(cb).count() == 0 and cb.exceptAll(ca).count() == 0
    batch = series.bucket_counts(regions.assign_regions(
        cleaning.clean_trips(read_raw_trips(spark, trips_path, None)), centres, scaler))
    assert ca.exceptAll(batch).count() == 0 and batch.exceptAll(ca).count() == 0


def test_published_table_replaces_whole_versions(spark):
    path = tempfile.mkdtemp(prefix="pub-")
    tables.publish_parquet(spark.range(3), path)
    assert tables.read_published(spark, path).count() == 3
    tables.publish_parquet(spark.range(5), path)
    assert tables.read_published(spark, path).count() == 5


def test_staged_run_resumes_and_registers_once(spark, small_dir):
    work = tempfile.mkdtemp(prefix="stages-")
    run = StageRun(spark, small_dir, work)
    run.run(stop_after="extract")
    assert run.ran == ["ingest", "extract"]
    resumed = StageRun(spark, small_dir, work)
    metrics = resumed.run()
    assert resumed.skipped == ["ingest", "extract"] and resumed.ran[-1] == "log_preprocessors"
    again = StageRun(spark, small_dir, work)
    metrics2 = again.run()
    assert again.ran == []
    assert sorted(map(tuple, metrics.collect())) == sorted(map(tuple, metrics2.collect()))
    store_rows = resumed._catalog().read()
    seed = spark.read.parquet(f"{small_dir}/model_registry.parquet").count()
    registered = again.table("register", "registered").count()
    assert store_rows.count() == seed + registered + 2
    assert metrics.where(F.col("mape") < 0).count() == 0
