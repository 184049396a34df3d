"""Forecasts that rest on earlier predictions, and the comparison of registered model versions."""

import datetime

import numpy as np
import pytest

from regioncast.operators import ahead, booster
from regioncast.plans import jobs


@pytest.fixture(scope="module")
def causal_models(spark, small_dir, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("models") / "causal")
    return folder, {r.region: r.mape for r in jobs.causal_forecast_evaluation(spark, small_dir, folder).collect()}


def test_one_step_error_is_the_evaluated_error(spark, small_dir, causal_models):
    folder, errors = causal_models
    found = jobs.multi_step_forecast_error(spark, small_dir, folder).collect()
    first = {r.region: r.mape for r in found if r.step == 1}
    assert first.keys() == errors.keys() and all(abs(first[k] - errors[k]) < 1e-9 for k in errors)
    assert {r.step for r in found} == set(range(1, 9))


def test_next_day_follows_the_last_bucket(spark, small_dir, causal_models):
    folder, errors = causal_models
    last = {r.region: r.last for r in jobs.demand_series(spark, small_dir).groupBy("region").agg({"tpep_pickup_datetime": "max"})
            .toDF("region", "last").collect()}
    rows = jobs.forecast_next_day(spark, small_dir, folder).collect()
    assert len(rows) == 96 * len(errors)
    assert all(r.tpep_pickup_datetime == last[r.region] + datetime.timedelta(minutes=15 * r.step) for r in rows)
    assert all(np.isfinite(r.prediction) for r in rows)


def test_side_by_side_trees_predict_as_one_by_one():
    random = np.random.default_rng(3)
    x = random.normal(size=(700, 5))
    nodes, _, _ = booster.fit(x, x[:, 0] * 2 - x[:, 3], n_estimators=30)
    assert np.array_equal(ahead.Trees(nodes).predict(x), booster.predict(nodes, x))


def test_versions_are_compared_without_fitting(spark, small_dir, tmp_path, causal_models):
    rows = jobs.compare_model_versions(spark, small_dir, str(tmp_path)).collect()
    assert rows and all(r.new_version == r.old_version + 1 for r in rows)
    assert all(abs(r.new_mape - causal_models[1][r.region]) < 1e-9 for r in rows)
    assert all(r.improved == (r.new_mape < r.old_mape) for r in rows)
