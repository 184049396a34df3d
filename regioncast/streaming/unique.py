"""Cleans trip messages as they arrive and counts each trip record once, however late it is sent again.

A meter numbers its records and may send one several times, days apart and with other values. The record's first message, the one with the lowest
message id, is the one that counts. Two steps find it: each micro-batch keeps the lowest message of every record in it, and
Spark's streaming state then lets a record pass only the first time it appears. The state holds one id for each record, split by
that id over the shuffle partitions, and never expires.

For state beyond executor memory choose the RocksDB state store (``spark.sql.streaming.stateStore.providerClass``).
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from regioncast.functions import parse_pickup_time
from regioncast.operators import cleaning

TS = "tpep_pickup_datetime"
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("message_id", T.LongType()),
        T.StructField("record_id", T.LongType()),
        T.StructField(TS, T.StringType()),
        T.StructField("trip_distance", T.DoubleType()),
        T.StructField("pickup_longitude", T.DoubleType()),
        T.StructField("pickup_latitude", T.DoubleType()),
        T.StructField("dropoff_longitude", T.DoubleType()),
        T.StructField("dropoff_latitude", T.DoubleType()),
        T.StructField("fare_amount", T.DoubleType()),
    ]
)
TRIPS_SCHEMA = f"record_id long, {TS} timestamp_ntz, pickup_longitude double, pickup_latitude double"


def read_message_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Messages as their files land, oldest file first."""
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(landing_dir)


def lowest_messages(messages: DataFrame) -> DataFrame:
    """Of each partition's rows, the message of lowest id for every record.

    Works on streams, where Spark neither sorts nor ranks rows. At most about twice as many rows as there are records are held at a time.
    """
    def lowest(held: list[pa.Table]) -> pa.Table:
        rows = pa.concat_tables(held).sort_by([("record_id", "ascending"), ("message_id", "ascending")])
        records = rows["record_id"].combine_chunks()
        return rows.filter(pa.concat_arrays([pa.array([True] * min(len(rows), 1), pa.bool_()), pc.not_equal(records[1:], records[:-1])]))

    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, limit = [], 0, 1 << 16
        for batch in batches:
            held.append(pa.Table.from_batches([batch]))
            size += len(batch)
            if size > limit:
                held = [lowest(held)]
                size = len(held[0])
                limit = max(limit, 2 * size)
        if held:
            yield from lowest(held).to_batches()

    return messages.mapInArrow(first, messages.schema)


def unique_trips(messages: DataFrame) -> DataFrame:
    """Cleaned trips of a stream of messages, one for each record whose first message passes the cleaning rules.

    A record whose first message fails stays out even if a later one would pass. Messages without a record id are left out.
    """
    known = messages.where("record_id is not null")
    # The first pass keeps a record that is sent very often from filling one task of the second.
    first = lowest_messages(lowest_messages(known).repartition("record_id")).dropDuplicates(["record_id"])
    kept = cleaning.fare_distance_filter(cleaning.bbox_filter(first))
    return kept.select("record_id", parse_pickup_time(TS).alias(TS), "pickup_longitude", "pickup_latitude")


def unique_trips_stream(
    spark: SparkSession,
    landing_dir: str,
    sink_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Run (or resume) the stream that appends each new record's trip to ``sink_dir``; returns the query.

    Progress and the ids seen so far lie in ``checkpoint_dir``, so a restart neither loses nor repeats a record. Files must land in
    order of message id.
    """
    trips = unique_trips(read_message_stream(spark, landing_dir, max_files_per_trigger))
    writer = trips.writeStream.format("parquet").option("checkpointLocation", checkpoint_dir).outputMode("append")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    query = writer.start(sink_dir)
    if available_now:
        query.awaitTermination()
    return query


def read_unique_trips(spark: SparkSession, sink_dir: str) -> DataFrame:
    """The trips that the stream has committed."""
    return spark.read.schema(TRIPS_SCHEMA).parquet(sink_dir)
