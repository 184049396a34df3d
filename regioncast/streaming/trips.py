"""Streaming ingest of trip records from a landing folder.

``ingest_stream`` cleans records as files land and appends them to the cleaned-trips folder with
the file sink, whose commit log and the query checkpoint make the append exactly once across
restarts. ``demand_counts_stream`` keeps per-region 15-minute counts of the cleaned stream in a
stateful aggregation without a watermark, so a record arriving days late still revises its
bucket. Every micro-batch upserts the revised buckets into a counts table stored by month, and writes only
the months it touches. Buckets are stored as totals, so applying a batch again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from regioncast.functions import floor_to_bucket
from regioncast.operators import cleaning, regions
from regioncast.sources import tables
from regioncast.sources.trips import STREAM_SCHEMA, typed_trips

TS = "tpep_pickup_datetime"
CLEANED_SCHEMA = T.StructType(
    [
        T.StructField(TS, T.TimestampNTZType()),
        T.StructField("pickup_longitude", T.DoubleType()),
        T.StructField("pickup_latitude", T.DoubleType()),
    ]
)
COUNTS_SCHEMA = f"{TS} timestamp_ntz, region int, total_pickups long"


def read_landing_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Trip records as they land, with the declared schema (a stream never infers one)."""
    reader = spark.readStream.schema(STREAM_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(landing_dir)


def cleaned(stream: DataFrame) -> DataFrame:
    """The batch cleaning rules applied to a stream of landing records."""
    return cleaning.clean_trips(typed_trips(stream))


def ingest_stream(
    spark: SparkSession,
    landing_dir: str,
    sink_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Run (or resume) the cleaning stream into ``sink_dir``; returns the finished query."""
    stream = cleaned(read_landing_stream(spark, landing_dir, max_files_per_trigger))
    writer = stream.writeStream.format("parquet").option("checkpointLocation", checkpoint_dir).outputMode("append")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    query = writer.start(sink_dir)
    if available_now:
        query.awaitTermination()
    return query


def read_cleaned(spark: SparkSession, sink_dir: str) -> DataFrame:
    """The cleaned trips the stream has committed."""
    return spark.read.schema(CLEANED_SCHEMA).parquet(sink_dir)


def _month_folders(table_dir: str, manifest: dict | None) -> dict[str, str]:
    """Where the rows of each month lie."""
    return {month: f"{table_dir}/{version}/month={month}" for month, version in (manifest or {}).get("months", {}).items()}


def upsert_by_month(updated: DataFrame, table_dir: str, schema: str) -> None:
    """Replace or add the rows of ``updated`` by region and bucket in a table stored by month; other months stay as they are."""
    spark, month = updated.sparkSession, F.substring(F.col(TS).cast("string"), 1, 7).alias("month")
    updated = updated.select(month, "*").persist()
    months = [r.month for r in updated.select("month").distinct().collect()]
    if months:
        manifest = tables.latest_manifest(spark, table_dir)
        stored = _month_folders(table_dir, manifest)
        touched, merged = [stored[m] for m in months if m in stored], updated
        if touched:
            old = spark.read.schema(schema).parquet(*touched).join(updated.select(TS, "region"), [TS, "region"], "left_anti")
            merged = updated.unionByName(old.select(month, "*"))
        version = tables.new_version()
        kept = (manifest or {}).get("months", {})
        tables.publish_parquet(merged.repartition("month"), table_dir, partition_by=["month"], version=version,
                               months=kept | dict.fromkeys(months, version))
    updated.unpersist()


def _upsert_counts(table_dir: str):
    def apply(batch: DataFrame, batch_id: int) -> None:
        upsert_by_month(batch.select(TS, "region", F.col("total_pickups").cast("long")), table_dir, COUNTS_SCHEMA)

    return apply


def demand_counts_stream(
    spark: SparkSession,
    cleaned_dir: str,
    centres: DataFrame,
    scaler: DataFrame,
    table_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Run (or resume) the live bucket counts over the cleaned-trips folder into ``table_dir``."""
    reader = spark.readStream.schema(CLEANED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    trips = regions.assign_regions(reader.parquet(cleaned_dir), centres, scaler)
    counts = trips.where(F.col(TS).isNotNull()).groupBy(
        "region", floor_to_bucket(TS).alias(TS)
    ).agg(F.count(F.lit(1)).alias("total_pickups"))
    writer = (
        counts.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(_upsert_counts(table_dir))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def read_by_month(spark: SparkSession, table_dir: str, schema: str) -> DataFrame:
    """The rows of a table stored by month."""
    folders = _month_folders(table_dir, tables.latest_manifest(spark, table_dir)).values()
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def read_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    """The live counts: month, bucket start, region and pickups."""
    counts = read_by_month(spark, table_dir, COUNTS_SCHEMA)
    return counts.select(F.substring(F.col(TS).cast("string"), 1, 7).alias("month"), TS, "region", "total_pickups")
