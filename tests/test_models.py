"""Invariants of the two fitted models and their saved tables."""

import datetime as dt
import math

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from regioncast.operators import booster, boosting, seasonal

TS = "tpep_pickup_datetime"


def _step_data(n=600, seed=0):
    rng = np.random.default_rng(seed)
    X = rng.uniform(0, 10, (n, 3))
    y = np.where(X[:, 0] < 5, 10.0, 30.0) + np.where(X[:, 1] < 3, 0.0, 5.0)
    return X, y


def test_boosting_loss_never_rises_and_is_repeatable():
    X, y = _step_data()
    nodes, pred, losses = booster.fit(X, y, n_estimators=30, learning_rate=0.3, max_depth=3, subsample=0.8,
                                      colsample_bytree=0.67, seed=42, track_loss=True)
    assert losses[-1] < 0.05 * np.var(y)
    again, _, _ = booster.fit(X, y, n_estimators=30, learning_rate=0.3, max_depth=3, subsample=0.8,
                              colsample_bytree=0.67, seed=42)
    pd.testing.assert_frame_equal(nodes, again)
    full, _, full_losses = booster.fit(X, y, n_estimators=30, learning_rate=0.3, max_depth=3, track_loss=True)
    assert all(b <= a + 1e-12 for a, b in zip(full_losses, full_losses[1:]))


def test_saved_trees_predict_what_training_saw():
    X, y = _step_data()
    X[::7, 2] = np.nan
    nodes, pred, _ = booster.fit(X, y, n_estimators=20, max_depth=4)
    assert np.array_equal(booster.predict(nodes, X), pred)


def test_trees_respect_depth_and_beat_the_mean():
    X, y = _step_data()
    nodes, pred, _ = booster.fit(X, y, n_estimators=10, max_depth=2)
    depth = {}
    for _, tr in nodes.groupby("tree"):
        d = {0: 0}
        for r in tr.sort_values("node").itertuples():
            if r.feature >= 0:
                d[r.left] = d[r.right] = d[r.node] + 1
        depth[_] = max(d.values())
    assert max(depth.values()) <= 2
    assert np.mean((y - pred) ** 2) < np.var(y)


def test_regularisation_and_min_child_weight_limit_splits():
    X, y = _step_data(n=50)
    nodes, _, _ = booster.fit(X, y, n_estimators=1, max_depth=6, min_child_weight=30)
    assert (nodes[nodes.tree == 1].feature >= 0).sum() == 0
    nodes, _, _ = booster.fit(X, y, n_estimators=1, max_depth=6, gamma=1e9)
    assert (nodes[nodes.tree == 1].feature >= 0).sum() == 0


def test_grouped_fit_and_cogroup_scoring_match_local_fit(spark):
    X, y = _step_data(n=200)
    t0 = dt.datetime(2016, 1, 1)
    feats = ["a", "b", "c"]
    rows = [(r, t0 + dt.timedelta(minutes=15 * i), float(y[i]) + r, *map(float, X[i])) for r in (0, 1) for i in range(len(y))]
    df = spark.createDataFrame(rows, f"region int, {TS} timestamp_ntz, total_pickups double, a double, b double, c double")
    params = spark.createDataFrame([(0, 5, 0.3, 3), (1, 7, 0.3, 2)], "region int, n_estimators int, learning_rate double, max_depth int")
    trees = boosting.fit_trees(df, params, features=feats)
    scored = boosting.score_trees(df, trees, features=feats).toPandas()
    local, pred0, _ = booster.fit(X, y + 0, n_estimators=5, learning_rate=0.3, max_depth=3, seed=42)
    s0 = scored[scored.region == 0].sort_values(TS)
    assert np.allclose(s0.prediction.to_numpy(), pred0)
    counts = trees.where("tree > 0").groupBy("region").agg(F.countDistinct("tree").alias("n")).orderBy("region").collect()
    assert [r["n"] for r in counts] == [5, 7]


def _planted(days=67, noise=2.0, seed=1):
    rng = np.random.default_rng(seed)
    ds = np.arange(np.datetime64("2016-01-01T00:00"), np.datetime64("2016-01-01T00:00") + np.timedelta64(days * 24, "h"), np.timedelta64(1, "h"))
    d = (ds - ds[0]).astype("timedelta64[s]").astype(float) / 86400
    y = 200 + 0.5 * d + 40 * np.sin(2 * np.pi * d) + 15 * np.cos(2 * np.pi * d / 7) + rng.normal(0, noise, len(d))
    return ds, d, y


def test_seasonal_model_recovers_planted_cycles(spark):
    ds, d, y = _planted()
    pdf = pd.DataFrame({"region": 0, "ds": ds, "y": np.round(y).astype(np.int64)})
    hist = spark.createDataFrame(pdf[d < 60])
    models = seasonal.fit_seasonal(hist)
    future = spark.createDataFrame(pdf[d >= 60])
    out = seasonal.forecast(future, models).toPandas()
    mape = np.mean(np.abs(out.y - out.yhat) / out.y)
    assert mape < 0.015


def test_spark_forecast_equals_the_model_formula(spark):
    ds, d, y = _planted(days=30)
    m = seasonal.fit_series(ds, y)
    pdf = pd.DataFrame({"region": 0, "ds": ds, "y": y})
    models = spark.createDataFrame([{"region": 0, **m}], seasonal.MODEL_SCHEMA)
    got = seasonal.forecast(spark.createDataFrame(pdf), models).toPandas().sort_values("ds")
    td = seasonal.epoch_days(ds)
    t = (td - m["t0_days"]) / m["t_span_days"]
    trend = m["k"] * t + m["m"] + np.maximum(t[:, None] - np.array(m["changepoints"])[None, :], 0) @ np.array(m["deltas"])
    seas = sum(b * (np.sin if s else np.cos)(2 * math.pi * h * td / p)
               for b, p, h, s in zip(m["betas"], m["f_period"], m["f_harmonic"], m["f_sin"]))
    assert np.allclose(got.yhat.to_numpy(), m["y_scale"] * (trend + seas), rtol=1e-9)
    assert len(m["changepoints"]) == 25 and len(m["betas"]) == 34


def test_a_seasonal_forecast_does_not_depend_on_the_rows_beside_it():
    hours = np.datetime64("2016-01-01", "ns") + np.arange(1000) * np.timedelta64(1, "h")
    model = seasonal.fit_series(hours, 50 + 20 * np.sin(np.arange(1000) / 24 * 2 * np.pi) + np.random.default_rng(1).normal(size=1000))
    together = seasonal.predict_series(model, hours)
    for size in (1, 3, 7, 64):
        apart = np.concatenate([seasonal.predict_series(model, hours[low:low + size]) for low in range(0, 1000, size)])
        assert (apart == together).all()


def test_reloaded_models_predict_exactly_as_the_originals(spark, small_dir):
    from regioncast.plans import jobs

    out = jobs.model_table_roundtrip(spark, small_dir).toPandas()
    assert set(out.kind) == {"scaler", "kmeans", "prophet", "xgboost"}
    assert (out.rows_checked > 0).all()
    assert (out.max_abs_diff == 0).all(), out[out.max_abs_diff != 0]
    assert out[out.kind.isin(["scaler", "kmeans"])].region.isna().all()


def test_residual_hybrid_scores_every_eligible_region(spark, small_dir):
    from regioncast.plans import jobs

    out = jobs.seasonal_residual_evaluation(spark, small_dir).toPandas()
    eligible = jobs.eligible_regions(spark, small_dir).toPandas()
    assert sorted(out.region) == sorted(eligible[eligible.eligible].region)
    assert (out.mape >= 0).all() and sorted(out["rank"]) == list(range(1, len(out) + 1))
