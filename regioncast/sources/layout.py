"""Trips stored by place and time, so that a look at one area and period reads few files.

Trips are sorted along a space-filling curve over longitude, latitude and time, and cut into files of about equal size. Trips close in all
three then share files, also at a crowded spot, whose files split by time. An index holds the bounds of every file; a look-up asks it
which files can hold matching trips and reads only those.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from regioncast import config
from regioncast.sources import tables

log = logging.getLogger("regioncast")

TS = "tpep_pickup_datetime"
BOUNDED = {"lon": "pickup_longitude", "lat": "pickup_latitude", "time": TS}
BITS = 10


def curve_place(shares: list[Column], bits: int = BITS) -> Column:
    """Place on the Z-order curve of a point given by its share (0 to 1) of each axis: the bits of all axes in turn."""
    cells = [F.least(F.greatest(F.floor(s * (1 << bits)), F.lit(0)), F.lit((1 << bits) - 1)) for s in shares]
    place = F.lit(0).cast("long")
    for bit in range(bits):
        for axis, cell in enumerate(cells):
            place = place.bitwiseOR(F.shiftleft(F.shiftright(cell, bit).bitwiseAND(F.lit(1)), bit * len(cells) + axis))
    return place


def store_by_place_and_time(trips: DataFrame, path: str, trips_per_file: int = 2_000_000, lon_bounds=config.LON_BOUNDS, lat_bounds=config.LAT_BOUNDS) -> None:
    """Store ``trips`` (pickup time and point) under ``path``; storing again replaces the table for new look-ups at once.

    The bounds only shape the layout: trips outside them are stored as well.
    """
    spark, seconds = trips.sparkSession, F.col(TS).cast("timestamp").cast("double")
    span = trips.agg(F.count("*").alias("n"), F.min(seconds).alias("low"), F.max(seconds).alias("high")).first()
    shares = [(F.col(BOUNDED[axis]) - low) / (high - low) for axis, (low, high) in (("lon", lon_bounds), ("lat", lat_bounds))]
    shares.append((seconds - (span.low or 0.0)) / max((span.high or 0.0) - (span.low or 0.0), 1.0))
    files, folder = max(1, -(-span.n // trips_per_file)), f"{path}/trips-{uuid.uuid4().hex[:12]}"
    placed = trips.withColumn("_place", F.coalesce(curve_place(shares), F.lit(-1)))
    # Equal places, as at a crowded spot, are still cut by time.
    placed.repartitionByRange(files, "_place", TS).drop("_place").write.parquet(folder)
    bounds = [f(c).alias(f"{name}_{axis}") for axis, c in BOUNDED.items() for name, f in (("least", F.min), ("most", F.max))]
    index = spark.read.parquet(folder).groupBy(F.col("_metadata.file_name").alias("file")).agg(*bounds)
    tables.publish_parquet(index, f"{path}/index", folder=folder)


def files_within(spark: SparkSession, path: str, lon: tuple[float, float], lat: tuple[float, float], period: tuple[str, str]) -> tuple[list[str], int]:
    """The files that can hold trips within the bounds, and how many files are stored."""
    index, folder = tables.read_published(spark, f"{path}/index"), tables.latest_manifest(spark, f"{path}/index")["folder"]
    start, end = (F.lit(t).cast("timestamp_ntz") for t in period)
    near = index.where((F.col("most_lon") >= lon[0]) & (F.col("least_lon") <= lon[1]) & (F.col("most_lat") >= lat[0]) & (F.col("least_lat") <= lat[1])
                       & (F.col("most_time") >= start) & (F.col("least_time") < end))
    return sorted(f"{folder}/{r.file}" for r in near.select("file").collect()), index.count()


def trips_within(spark: SparkSession, path: str, lon: tuple[float, float], lat: tuple[float, float], period: tuple[str, str]) -> DataFrame:
    """Stored trips with their pickup inside the box, bounds included, from the start of ``period`` up to but not including its end."""
    files, stored = files_within(spark, path, lon, lat, period)
    log.info("reading %d of %d files of %s", len(files), stored, path)
    folder = tables.latest_manifest(spark, f"{path}/index")["folder"]
    start, end = (F.lit(t).cast("timestamp_ntz") for t in period)
    found = spark.read.parquet(*files) if files else spark.read.parquet(folder).limit(0)
    return found.where(F.col("pickup_longitude").between(*lon) & F.col("pickup_latitude").between(*lat) & (F.col(TS) >= start) & (F.col(TS) < end))
