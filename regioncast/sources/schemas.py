"""Declared schemas of the stage tables."""

from __future__ import annotations

from pyspark.sql import types as T

TS = "tpep_pickup_datetime"

SERIES_SCHEMA = T.StructType(
    [
        T.StructField(TS, T.TimestampNTZType()),
        T.StructField("region", T.IntegerType()),
        T.StructField("total_pickups", T.LongType()),
        T.StructField("avg_pickups", T.DoubleType()),
    ]
)

FEATURE_SCHEMA = T.StructType(
    [
        T.StructField(TS, T.TimestampNTZType()),
        T.StructField("region", T.IntegerType()),
        T.StructField("total_pickups", T.LongType()),
        T.StructField("avg_pickups", T.DoubleType()),
        T.StructField("lag_1", T.DoubleType()),
        T.StructField("lag_2", T.DoubleType()),
        T.StructField("lag_3", T.DoubleType()),
        T.StructField("lag_4", T.DoubleType()),
        T.StructField("day_of_week", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("rolling_mean_3", T.DoubleType()),
        T.StructField("rolling_std_3", T.DoubleType()),
        T.StructField("rolling_mean_6", T.DoubleType()),
        T.StructField("rolling_std_6", T.DoubleType()),
        T.StructField("split", T.StringType()),
    ]
)
