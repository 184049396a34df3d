"""Incremental regional demand: each monthly trip file is counted once and merged into the stored bucket counts.

The stored counts are kept in parts, one for each file, so a merge writes that file's counts alone. The manifest records
which edition of each file is merged. A file merged before is skipped, so a rerun after a stop goes on where it stopped; a
corrected edition replaces all that the earlier one contributed, without reading the other files. Counts add by
region and bucket, so the result does not depend on the merge order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regioncast import config
from regioncast.operators import cleaning, regions, series
from regioncast.sources.parts import parts, put_parts, read_parts
from regioncast.sources.trips import read_raw_trips

TS = "tpep_pickup_datetime"
COUNTS_SCHEMA = f"{TS} timestamp_ntz, region int, total_pickups long"
FIRST = "first"


def merged_files(spark: SparkSession, table_dir: str) -> dict[str, str]:
    """The edition merged of each file."""
    return {name: facts["edition"] for name, facts in parts(spark, table_dir).items()}


def merge_file(spark: SparkSession, trips_path: str, source_file: str, centres: DataFrame, scaler: DataFrame, table_dir: str,
               edition: str = FIRST) -> bool:
    """Merge one file's counts in place of those of its earlier edition; False if this edition is the one merged already."""
    if merged_files(spark, table_dir).get(source_file) == edition:
        return False
    trips = cleaning.clean_trips(read_raw_trips(spark, trips_path, [source_file]))
    counts = series.bucket_counts(regions.assign_regions(trips, centres, scaler))
    put_parts(counts.withColumn("part", F.lit(source_file)), table_dir, [source_file], edition=edition)
    return True


def merge_files(spark: SparkSession, trips_path: str, files: list[str], centres: DataFrame, scaler: DataFrame, table_dir: str) -> list[str]:
    """Merge those of ``files`` of which no edition is merged yet, in name order; returns them."""
    new = sorted(set(files) - set(merged_files(spark, table_dir)))
    for file in new:
        merge_file(spark, trips_path, file, centres, scaler, table_dir)
    return new


def merged_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Trips by region and bucket over all merged files."""
    return read_parts(spark, table_dir, COUNTS_SCHEMA).groupBy(TS, "region").agg(F.sum("total_pickups").alias("total_pickups"))


def source_files(spark: SparkSession, trips_path: str) -> list[str]:
    """Names of the monthly files present in the landing table (a handful of rows)."""
    return sorted(r[0] for r in spark.read.parquet(trips_path).select("source_file").distinct().collect())


def demand_from_counts(counts: DataFrame, fill: int = config.EMPTY_FILL) -> DataFrame:
    return series.impute_empty(series.densify(counts.select(TS, "region", "total_pickups")), fill=fill)
