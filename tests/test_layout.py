"""Trips stored by place and time: look-ups are exact and read few files."""

from pyspark.sql import functions as F

from regioncast.plans import forecast as fc
from regioncast.sources import layout

TS = "tpep_pickup_datetime"


def test_look_ups_are_exact_and_read_few_files(spark, data_root, tmp_path):
    trips = fc.cleaned_trips(spark, f"{data_root}/sf0.01")
    layout.store_by_place_and_time(trips, str(tmp_path), trips_per_file=100)
    for lon, lat, period in (((-73.88, -73.85), (40.75, 40.78), ("2016-02-08 00:00:00", "2016-02-15 00:00:00")),
                             ((-74.0, -73.97), (40.74, 40.76), ("2016-03-01 00:00:00", "2016-03-04 00:00:00"))):
        files, stored = layout.files_within(spark, str(tmp_path), lon, lat, period)
        assert stored >= 100 and len(files) <= stored / 10
        plain = trips.where(F.col("pickup_longitude").between(*lon) & F.col("pickup_latitude").between(*lat)
                            & (F.col(TS) >= F.lit(period[0]).cast("timestamp_ntz")) & (F.col(TS) < F.lit(period[1]).cast("timestamp_ntz")))
        found = layout.trips_within(spark, str(tmp_path), lon, lat, period)
        assert sorted(map(tuple, found.collect())) == sorted(map(tuple, plain.collect())) != []


def test_storing_again_replaces_the_table(spark, small_dir, tmp_path):
    trips = fc.cleaned_trips(spark, small_dir)
    everything = ((-180.0, 180.0), (-90.0, 90.0), ("2000-01-01 00:00:00", "2030-01-01 00:00:00"))
    for rows in (trips, trips.where("pickup_latitude > 40.75"), trips.limit(0)):
        layout.store_by_place_and_time(rows, str(tmp_path))
        assert layout.trips_within(spark, str(tmp_path), *everything).count() == rows.count()
