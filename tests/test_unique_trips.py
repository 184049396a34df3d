"""Each trip record counts once, by its first message, across batches and restarts. All messages are made up for the tests."""

from regioncast.streaming import unique


def _message(message, record, fare=12.5, lon=-73.98, minute=0):
    return (message, record, f"2016-01-04 08:{minute:02d}:00", 2.0, lon, 40.75, -73.95, 40.76, fare)


def _land(spark, folder, *messages):
    spark.createDataFrame(list(messages), unique.MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def _run(spark, work):
    unique.unique_trips_stream(spark, f"{work}/landing", f"{work}/trips", f"{work}/progress", max_files_per_trigger=1)
    return sorted((r.record_id, round(r.pickup_longitude, 3)) for r in unique.read_unique_trips(spark, f"{work}/trips").collect())


def test_records_sent_again_change_nothing(spark, tmp_path):
    landing = f"{tmp_path}/landing"
    _land(spark, landing, _message(2, 7, lon=-73.97), _message(1, 7, lon=-73.96), _message(3, 8), _message(4, 9, fare=-3.0))
    first = _run(spark, tmp_path)
    assert first == [(7, -73.96), (8, -73.98)]
    # Days later: both records again with other values, the rejected one with a good fare, and a new record equal to an old one.
    _land(spark, landing, _message(90, 7, lon=-73.99), _message(91, 8, fare=20.0), _message(92, 9), _message(93, 10))
    assert _run(spark, tmp_path) == [*first, (10, -73.98)]
    assert _run(spark, tmp_path) == [*first, (10, -73.98)]


def test_one_record_may_hold_most_messages(spark):
    rows = [_message(i, 5 if i % 3 else i, minute=i % 60) for i in range(1, 400)]
    found = unique.lowest_messages(spark.createDataFrame(rows, unique.MESSAGE_SCHEMA).repartition(3, "record_id")).collect()
    assert sorted((r.record_id, r.message_id) for r in found) == sorted([(5, 1), *((i, i) for i in range(3, 400, 3))])


def test_no_messages_give_no_trips(spark):
    assert unique.lowest_messages(spark.createDataFrame([], unique.MESSAGE_SCHEMA)).count() == 0
