"""Models, catalogue entries and trip files that outlast the run that wrote them."""

import numpy as np
import pandas as pd

from regioncast.operators import booster, regions
from regioncast.plans import jobs, stages
from regioncast.sources.tables import path_exists
from regioncast.sources.trips import TRIP_COLUMNS, read_trip_csv


def test_saved_models_are_scored_as_they_are(spark, small_dir, tmp_path, monkeypatch):
    model_dir = str(tmp_path / "models")
    jobs.train_region_models(spark, small_dir, model_dir)
    first = jobs.evaluate_region_models(spark, small_dir, model_dir, str(tmp_path / "one")).collect()
    monkeypatch.setattr(jobs.training, "train_models", None)
    again = jobs.evaluate_region_models(spark, small_dir, model_dir, str(tmp_path / "two")).collect()
    assert first and first == again
    mean = spark.read.option("header", True).csv(str(tmp_path / "two-mean")).first()["mean_mape"]
    assert abs(float(mean) - np.mean([r.mape for r in again])) < 1e-12
    scored = jobs.score_region_trees(spark, small_dir, model_dir).toPandas()
    errors = ((scored.total_pickups - scored.prediction).abs() / scored.total_pickups).groupby(scored.region).mean()
    assert all(abs(errors[r.region] - r.mape) < 1e-9 for r in again)


def test_logging_twice_adds_four_rows(spark, small_dir, tmp_path):
    found = [jobs.log_preprocessors(spark, small_dir, str(tmp_path)).collect() for _ in range(2)]
    assert len({r.run_id for rows in found for r in rows}) == 4
    assert all(path_exists(spark, r.location) for rows in found for r in rows)


def test_stages_redo_only_what_reads_a_changed_parameter(spark, small_dir, tmp_path):
    stages.run_forecast_stages(spark, small_dir, str(tmp_path))
    run = stages.StageRun(spark, small_dir, str(tmp_path), {"tree_cutoff": "2016-02-20"})
    run.run()
    assert run.skipped == ["ingest", "extract", "features", "log_preprocessors"]
    locations = [r.location for r in run.table("register", "registered").collect()]
    assert locations and all(path_exists(spark, place) for place in locations)


def test_each_trip_file_is_read_by_its_own_header(spark, tmp_path):
    row = {c: i + 1.5 for i, c in enumerate(TRIP_COLUMNS)} | {"tpep_pickup_datetime": "2016-01-02 03:04:05"}
    pd.DataFrame([row]).to_csv(tmp_path / "a.csv", index=False)
    pd.DataFrame([row])[list(reversed(TRIP_COLUMNS))].to_csv(tmp_path / "b.csv", index=False)
    one, two = read_trip_csv(spark, str(tmp_path)).collect()
    assert one == two and one["fare_amount"] == row["fare_amount"]


def test_loss_never_rises_on_sampled_rows():
    random = np.random.default_rng(0)
    x = random.normal(size=(400, 4))
    y = x[:, 0] * 3 + random.normal(size=400)
    *_, losses = booster.fit(x, y, n_estimators=80, learning_rate=0.3, subsample=0.4, track_loss=True)
    assert all(b <= a + 1e-12 for a, b in zip(losses, losses[1:]))


def test_many_centres_label_as_few_do(spark):
    random = np.random.default_rng(1)
    centres, points = random.normal(size=(300, 2)), random.normal(size=(500, 2))
    frame = spark.createDataFrame(points.tolist(), "x double, y double")
    label = regions.nearest_centre([(i, *map(float, c)) for i, c in enumerate(centres)], frame.x, frame.y)
    wanted = ((points[:, None] - centres) ** 2).sum(axis=2).argmin(axis=1)
    assert [r.n for r in frame.select(label.alias("n")).collect()] == wanted.tolist()
