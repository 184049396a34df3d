"""Trip cleaning: service-area box, plausible fare and distance, and rejection counts per file."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regioncast import config
from regioncast.functions import in_bounds, within


def pickup_inside(lat_bounds=config.LAT_BOUNDS, lon_bounds=config.LON_BOUNDS, check=within) -> Column:
    return check("pickup_latitude", lat_bounds) & check("pickup_longitude", lon_bounds)


def dropoff_inside(lat_bounds=config.LAT_BOUNDS, lon_bounds=config.LON_BOUNDS, check=within) -> Column:
    return check("dropoff_latitude", lat_bounds) & check("dropoff_longitude", lon_bounds)


def fare_plausible(bounds=config.FARE_BOUNDS, check=within) -> Column:
    return check("fare_amount", bounds)


def distance_plausible(bounds=config.DISTANCE_BOUNDS, check=within) -> Column:
    return check("trip_distance", bounds)


def bbox_filter(trips: DataFrame, lat_bounds=config.LAT_BOUNDS, lon_bounds=config.LON_BOUNDS) -> DataFrame:
    """Trips whose pickup and drop-off both lie in the box; null or NaN coordinates fail."""
    return trips.where(pickup_inside(lat_bounds, lon_bounds, in_bounds) & dropoff_inside(lat_bounds, lon_bounds, in_bounds))


def fare_distance_filter(trips: DataFrame, fare_bounds=config.FARE_BOUNDS, distance_bounds=config.DISTANCE_BOUNDS) -> DataFrame:
    """Trips whose fare and distance lie in their bounds; null or NaN fails."""
    return trips.where(fare_plausible(fare_bounds, in_bounds) & distance_plausible(distance_bounds, in_bounds))


def clean_trips(trips: DataFrame) -> DataFrame:
    """Cleaned trips: both filters, cut to pickup time and point. Repeated records stay repeated."""
    return fare_distance_filter(bbox_filter(trips)).select(
        "tpep_pickup_datetime", "pickup_longitude", "pickup_latitude"
    )


def rejection_counts(trips: DataFrame, by: str = "source_file") -> DataFrame:
    """Per source file: rows, rows kept, and rows failing each check (a row counts in every check it fails).

    One aggregation pass; the partial aggregate runs before the shuffle, so only one row per file
    and task crosses the network.
    """
    checks = {
        "pickup_out": pickup_inside(),
        "dropoff_out": dropoff_inside(),
        "fare_out": fare_plausible(),
        "distance_out": distance_plausible(),
    }
    kept = checks["pickup_out"] & checks["dropoff_out"] & checks["fare_out"] & checks["distance_out"]
    aggs = [F.count(F.lit(1)).alias("rows"), F.count(F.when(kept, 1)).alias("kept")]
    aggs += [F.count(F.when(~ok, 1)).alias(name) for name, ok in checks.items()]
    return trips.groupBy(by).agg(*aggs)
