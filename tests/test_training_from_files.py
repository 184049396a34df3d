"""Training from monthly CSV files gives what training from the tables gives, whatever the order of columns."""

import pytest
from pyspark.sql import functions as F

from regioncast.operators import boosting
from regioncast.plans import forecast as fc
from regioncast.plans import training
from regioncast.plans.files import train_from_files
from regioncast.sources.trips import TRIP_COLUMNS

MONTHS = ("trips-2016-01.csv", "trips-2016-02.csv", "trips-2016-03.csv")


def _write(df, path):
    df.write.option("header", True).option("escape", '"').csv(path)


@pytest.fixture(scope="module")
def settings(spark):
    """Small trees for all regions, so that the test is quick; made up for the test."""
    return spark.createDataFrame([(i, i, "{'n_estimators': 4, 'learning_rate': 0.3, 'max_depth': 3}", "kept, not used") for i in range(30)],
                                 "row_index long, region int, best_params string, note string")


def test_files_and_tables_train_alike(spark, small_dir, settings, tmp_path):
    trips = fc.table(spark, small_dir, "trips")
    for i, name in enumerate([*MONTHS, "trips-2016-04.csv"]):
        columns = [*TRIP_COLUMNS[2 * i:], "vendor_id", *TRIP_COLUMNS[:2 * i]]
        _write(trips.where(F.col("source_file") == name).orderBy(F.rand(i)).select(*columns), f"{tmp_path}/landing/{name}")
    _write(settings.select("note", "best_params", "region", "row_index"), f"{tmp_path}/tuning.csv")
    centres, scaler = fc.saved_regions(spark, small_dir)
    found = {r.region: r for r in train_from_files(f"{tmp_path}/landing", f"{tmp_path}/tuning.csv", centres, scaler, f"{tmp_path}/out").collect()}

    splits = fc.features_for(spark, small_dir)
    training.train_models(splits, boosting.resolve_params(settings), f"{tmp_path}/models")
    expected = training.evaluate_models(splits, f"{tmp_path}/models").collect()
    assert {(r.region, r.mape, r.rank) for r in expected} == {(r.region, r.mape, r.rank) for r in found.values()}
    assert {r.trees for r in found.values()} == {4}
    counted = {r.region: r["count"] for r in fc.assigned_trips(spark, small_dir).groupBy("region").count().collect()}
    assert all(r.trips == counted[r.region] for r in found.values())


def test_missing_files_and_columns_fail(spark, small_dir, settings, tmp_path):
    centres, scaler = fc.saved_regions(spark, small_dir)
    trips = fc.table(spark, small_dir, "trips").limit(5)
    for name in MONTHS[:2]:
        _write(trips.select(*TRIP_COLUMNS), f"{tmp_path}/landing/{name}")
    _write(settings, f"{tmp_path}/tuning.csv")
    with pytest.raises(FileNotFoundError, match="2016-03"):
        train_from_files(f"{tmp_path}/landing", f"{tmp_path}/tuning.csv", centres, scaler, f"{tmp_path}/out")
    _write(trips.select(*TRIP_COLUMNS[1:]), f"{tmp_path}/landing/{MONTHS[2]}")
    with pytest.raises(ValueError, match=TRIP_COLUMNS[0]):
        train_from_files(f"{tmp_path}/landing", f"{tmp_path}/tuning.csv", centres, scaler, f"{tmp_path}/out")
    _write(settings.drop("best_params"), f"{tmp_path}/short.csv")
    with pytest.raises(ValueError, match="best_params"):
        boosting.read_tuning_csv(spark, f"{tmp_path}/short.csv")
