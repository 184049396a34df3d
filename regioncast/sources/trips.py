"""Raw trip records: read the used columns by name and type them.

The landing zone keeps one table of trip records with a ``source_file`` column naming the monthly
file each record arrived in. Columns are always bound by name: the readers declare only the
columns they use, so wider files or reordered columns change nothing.
"""

from __future__ import annotations

import csv
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from regioncast import config
from regioncast.functions import parse_pickup_time

# Columns the forecasting jobs use, as stored in the landing table.
LANDING_SCHEMA = T.StructType(
    [
        T.StructField("tpep_pickup_datetime", T.StringType()),
        T.StructField("trip_distance", T.DoubleType()),
        T.StructField("pickup_longitude", T.DoubleType()),
        T.StructField("pickup_latitude", T.DoubleType()),
        T.StructField("dropoff_longitude", T.DoubleType()),
        T.StructField("dropoff_latitude", T.DoubleType()),
        T.StructField("fare_amount", T.DoubleType()),
        T.StructField("source_file", T.StringType()),
    ]
)

# The seven typed columns every later stage reads.
TRIP_COLUMNS = (
    "tpep_pickup_datetime",
    "trip_distance",
    "pickup_longitude",
    "pickup_latitude",
    "dropoff_longitude",
    "dropoff_latitude",
    "fare_amount",
)

STREAM_SCHEMA = T.StructType(list(LANDING_SCHEMA.fields) + [T.StructField("received_at", T.TimestampNTZType())])


def typed_trips(df: DataFrame, keep_source: bool = False) -> DataFrame:
    """Select the seven used columns by name and cast them (pickup text to a naive timestamp)."""
    cols = [parse_pickup_time("tpep_pickup_datetime").alias("tpep_pickup_datetime")]
    cols += [F.col(c).cast("double").alias(c) for c in TRIP_COLUMNS[1:]]
    if keep_source:
        cols.append(F.col("source_file"))
    return df.select(*cols)


def read_landing(spark: SparkSession, path: str, source_files: Iterable[str] | None = config.MONTHLY_FILES) -> DataFrame:
    """The landing table's used columns, restricted to ``source_files`` (all files when None).

    The file filter is a plain predicate on ``source_file``, so it reaches the Parquet scan, and
    only the declared columns are read.
    """
    df = spark.read.schema(LANDING_SCHEMA).parquet(path)
    if source_files is not None:
        df = df.where(F.col("source_file").isin(list(source_files)))
    return df


def read_raw_trips(
    spark: SparkSession,
    path: str,
    source_files: Iterable[str] | None = config.MONTHLY_FILES,
    keep_source: bool = False,
) -> DataFrame:
    """Every record of the chosen monthly files as the seven typed columns; nothing filtered or deduplicated."""
    return typed_trips(read_landing(spark, path, source_files), keep_source=keep_source)


def read_trip_csv(spark: SparkSession, paths: str | list[str], keep_source: bool = False) -> DataFrame:
    """Monthly trip CSV files with a header, or folders of them, bound to the used columns by header name.

    Each file is read by its own header: files with the same column order share one scan, and all scans run as one job. A path
    without files, or a file whose header lacks a used column, fails with a clear error.
    """
    orders: dict[tuple[str, ...], list[str]] = {}
    for file in csv_files(spark, [paths] if isinstance(paths, str) else paths):
        header = _header(spark, file)
        missing = [c for c in TRIP_COLUMNS if c not in header]
        if missing:
            raise ValueError(f"trip file {file} lacks columns: {missing}")
        orders.setdefault(header, []).append(file)
    parts = []
    for header, files in orders.items():
        names = [c if c in TRIP_COLUMNS else f"unused_{i}" for i, c in enumerate(header)]
        raw = spark.read.schema(T.StructType([T.StructField(c, T.StringType()) for c in names])).option("header", True).option("escape", '"').csv(files)
        parts.append(typed_trips(raw.withColumn("source_file", F.col("_metadata.file_name")) if keep_source else raw, keep_source=keep_source))
    return reduce(DataFrame.unionByName, parts)


def _header(spark: SparkSession, file: str) -> tuple[str, ...]:
    """The column names in the first line of ``file``."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(file)
    source = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).open(path)
    line = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(source, "UTF-8")).readLine()
    source.close()
    return tuple(next(csv.reader([(line or "").removeprefix("\ufeff")]), []))


def csv_files(spark: SparkSession, paths: list[str]) -> list[str]:
    """The files that each of ``paths`` names, directly, by pattern or as the visible files of a folder."""
    files = []
    for name in paths:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(name)
        fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        found = []
        for place in fs.globStatus(path) or []:
            inside = fs.listStatus(place.getPath()) if place.isDirectory() else [place]
            found += [s.getPath().toString() for s in inside if not s.getPath().getName().startswith(("_", "."))]
        if not found:
            raise FileNotFoundError(f"no trip files at {name}")
        files += found
    return sorted(files)
