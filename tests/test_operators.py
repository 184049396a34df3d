"""Hand-worked cases for the operators, on small frames built here."""

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from regioncast.operators import catalog, cleaning, features, metrics, refinement, regions, series, smoothing
from regioncast.operators.boosting import resolve_params
from regioncast.sources.trips import TRIP_COLUMNS

TS = "tpep_pickup_datetime"
TRIP_SCHEMA = ", ".join([f"{TS} timestamp_ntz"] + [f"{c} double" for c in TRIP_COLUMNS[1:]])


def t(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)


def series_frame(spark, values, region=0, start="2016-01-04 00:00:00"):
    t0 = t(start)
    rows = [(t0 + dt.timedelta(minutes=15 * i), region, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, f"{TS} timestamp_ntz, region int, total_pickups bigint")


def good_trip(**over):
    row = dict(
        tpep_pickup_datetime=t("2016-01-04 10:00:00"), trip_distance=2.0, pickup_longitude=-73.9, pickup_latitude=40.7,
        dropoff_longitude=-73.95, dropoff_latitude=40.75, fare_amount=10.0,
    )
    row.update(over)
    return tuple(row[c] for c in TRIP_COLUMNS)


# ---- cleaning ---------------------------------------------------------------------------------

@pytest.mark.parametrize(
    "column,lo,hi",
    [("pickup_latitude", 40.60, 40.85), ("dropoff_latitude", 40.60, 40.85),
     ("pickup_longitude", -74.05, -73.70), ("dropoff_longitude", -74.05, -73.70),
     ("fare_amount", 0.50, 81.0), ("trip_distance", 0.25, 24.43)],
)
def test_bounds_are_inclusive_and_missing_fails(spark, column, lo, hi):
    values = [lo, hi, lo - 1e-9, hi + 1e-9, None, float("nan")]
    rows = [good_trip(**{column: v}) for v in values]
    df = spark.createDataFrame(rows, TRIP_SCHEMA)
    kept = cleaning.clean_trips(df)
    assert kept.count() == 2


def test_zero_point_fails_box(spark):
    df = spark.createDataFrame([good_trip(pickup_longitude=0.0, pickup_latitude=0.0), good_trip()], TRIP_SCHEMA)
    assert cleaning.bbox_filter(df).count() == 1


def test_rejection_counts_count_every_failed_check(spark):
    rows = [good_trip(), good_trip(fare_amount=-3.0, trip_distance=0.0), good_trip(pickup_latitude=None)]
    df = spark.createDataFrame(rows, TRIP_SCHEMA).withColumn("source_file", F.lit("trips-2016-01.csv"))
    r = cleaning.rejection_counts(df).first().asDict()
    assert r == {"source_file": "trips-2016-01.csv", "rows": 3, "kept": 1, "pickup_out": 1, "dropoff_out": 0,
                 "fare_out": 1, "distance_out": 1}


# ---- regions ----------------------------------------------------------------------------------

def test_scaler_uses_population_deviation_and_unit_scale_for_constants(spark):
    df = spark.createDataFrame([(1.0, 2.0), (3.0, 2.0)], "pickup_longitude double, pickup_latitude double")
    got = {r["feature"]: (r["mean"], r["scale"], r["n_samples_seen"]) for r in regions.fit_scaler(df).collect()}
    assert got == {"pickup_longitude": (2.0, 1.0, 2), "pickup_latitude": (2.0, 1.0, 2)}
    z = regions.standardized(df, regions.fit_scaler(df)).orderBy("pickup_longitude").select("z_lon", "z_lat").collect()
    assert [tuple(r) for r in z] == [(-1.0, 0.0), (1.0, 0.0)]


def _unit_scaler(spark):
    return spark.createDataFrame(
        [("pickup_longitude", 0.0, 1.0, 1), ("pickup_latitude", 0.0, 1.0, 1)], regions.SCALER_SCHEMA
    )


def test_equidistant_point_goes_to_lower_region(spark):
    centres = spark.createDataFrame([(0, -1.0, 0.0), (1, 1.0, 0.0)], regions.CENTRES_SCHEMA)
    pts = spark.createDataFrame([(t("2016-01-01 00:00:00"), 0.0, 0.0), (t("2016-01-01 00:00:00"), 0.9, 0.0)],
                                f"{TS} timestamp_ntz, pickup_longitude double, pickup_latitude double")
    got = [r["region"] for r in regions.assign_regions(pts, centres, _unit_scaler(spark)).orderBy("pickup_longitude").collect()]
    assert got == [0, 1]


def test_fit_regions_recovers_planted_clouds_numbered_by_position(spark):
    rng = np.random.default_rng(7)
    planted = [(-73.96, 40.66), (-73.96, 40.79), (-73.79, 40.66), (-73.79, 40.79)]
    pts = [(float(x + rng.normal(0, 0.002)), float(y + rng.normal(0, 0.002))) for x, y in planted for _ in range(200)]
    df = spark.createDataFrame(pts, "pickup_longitude double, pickup_latitude double")
    scaler = regions.fit_scaler(df)
    got = regions.fit_regions(df, scaler, k=4, seed=42).orderBy("region").collect()
    assert [r["region"] for r in got] == [0, 1, 2, 3]
    fitted = [(r["center_lon"], r["center_lat"]) for r in got]
    assert fitted == sorted(fitted)
    for x, y in planted:
        assert min(abs(cx - x) + abs(cy - y) for cx, cy in fitted) < 0.001
    again = regions.fit_regions(df, scaler, k=4, seed=42).orderBy("region").collect()
    assert [tuple(r) for r in again] == [tuple(r) for r in got]


def test_refinement_never_raises_cost_and_keeps_ids(spark):
    rng = np.random.default_rng(3)
    pts = [(float(x), float(y)) for x, y in rng.normal(0, 1, (400, 2))]
    df = spark.createDataFrame(pts, "pickup_longitude double, pickup_latitude double")
    scaler = _unit_scaler(spark)
    start = spark.createDataFrame([(0, -0.5, 0.0), (1, 0.5, 0.1), (2, 0.0, 2.0)], regions.CENTRES_SCHEMA)
    costs = [regions.kmeans_cost(df, start, scaler)]
    for steps in (1, 2, 3, 5):
        out = refinement.refine_centres(df, start, scaler, max_steps=steps)
        costs.append(regions.kmeans_cost(df, out.select("region", "center_lon", "center_lat"), scaler))
    assert all(b <= a + 1e-9 for a, b in zip(costs, costs[1:]))
    final = refinement.refine_centres(df, start, scaler)
    rows = final.orderBy("region").collect()
    assert [r["region"] for r in rows] == [0, 1, 2] and sum(r["trips"] for r in rows) == 400
    assert len({r["steps"] for r in rows}) == 1 and rows[0]["steps"] < 100


def test_refinement_takes_the_steps_of_plain_k_means(spark):
    """Crowded cells, empty regions, repeated points and points on a border, against a plain loop over all points."""
    rng = np.random.default_rng(5)
    pts = np.round(np.concatenate([rng.normal(0, 1, (500, 2)), rng.normal(1, 0.05, (500, 2)), [[0.5, 0.5]] * 40]), 2)
    start = [(0, 0.0, 0.0), (1, 1.0, 1.0), (2, 0.1, 0.0), (3, -1.0, 2.0), (4, 90.0, 90.0)]
    now, labels, steps = np.array([c[1:] for c in start]), None, 0
    while True:
        steps += 1
        new = np.argmin(((pts[:, None] - now) ** 2).sum(axis=2), axis=1)
        if labels is not None and (new == labels).all():
            break
        labels = new
        now = np.array([pts[labels == i].mean(axis=0) if (labels == i).any() else now[i] for i in range(len(now))])
    df = spark.createDataFrame(pts.tolist(), "pickup_longitude double, pickup_latitude double")
    for cell in (0.002, 0.2):
        got = refinement.refine_centres(df, spark.createDataFrame(start, regions.CENTRES_SCHEMA), _unit_scaler(spark), cell_degrees=cell).orderBy("region").collect()
        assert {r.steps for r in got} == {steps} and [r.trips for r in got] == np.bincount(labels, minlength=5).tolist()
        assert np.allclose([(r.center_lon, r.center_lat) for r in got], now)


def test_refinement_looks_only_at_trips_beside_a_border(spark, monkeypatch):
    looked_at, sums = [], refinement._sums_by_trip
    monkeypatch.setattr(refinement, "_sums_by_trip", lambda trips, *now: looked_at.append(trips.count()) or sums(trips, *now))
    pts = [(0.0005, 0.0005)] * 50 + [(0.2505, 0.0005)] * 50 + [(0.1244, 0.0005), (0.1246, 0.0005)]
    df = spark.createDataFrame(pts, "pickup_longitude double, pickup_latitude double")
    start = spark.createDataFrame([(0, 0.0, 0.0), (1, 0.249, 0.0)], regions.CENTRES_SCHEMA)
    got = refinement.refine_centres(df, start, _unit_scaler(spark)).orderBy("region").collect()
    assert [r.trips for r in got] == [52, 50] and looked_at[0] == 2 and max(looked_at) <= 2


def test_fitting_regions_equals_k_means_but_looks_only_at_trips_beside_borders(spark, monkeypatch):
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    looked_at, sums = [], refinement._sums_by_trip
    monkeypatch.setattr(refinement, "_sums_by_trip", lambda trips, *now: looked_at.append(trips.count()) or sums(trips, *now))
    rng = np.random.default_rng(11)
    df = spark.createDataFrame(rng.normal(0, 0.05, (3000, 2)).tolist(), "pickup_longitude double, pickup_latitude double")
    got = regions.fit_regions(df, _unit_scaler(spark), k=5, seed=42, max_iter=8).orderBy("region").collect()
    vectors = VectorAssembler(inputCols=df.columns, outputCol="features").transform(df)
    plain = [KMeans(k=5, seed=42 + i, maxIter=8, tol=1e-6).fit(vectors) for i in range(3)]
    best = min(plain, key=lambda model: model.summary.trainingCost)
    assert np.allclose([(r.center_lon, r.center_lat) for r in got], sorted(map(tuple, best.clusterCenters())), atol=1e-9)
    assert looked_at and max(looked_at) < 600


# ---- series -----------------------------------------------------------------------------------

def _events(spark, rows):
    return spark.createDataFrame([(t(s), r) for s, r in rows], f"{TS} timestamp_ntz, region int")


def test_buckets_fill_and_impute(spark):
    ev = _events(spark, [("2016-01-01 00:00:00", 0), ("2016-01-01 00:14:59", 0), ("2016-01-01 00:15:00", 0),
                         ("2016-01-01 00:50:00", 0), ("2016-01-01 00:30:00", 1), ("2016-01-01 00:45:00", 1)])
    dense = series.impute_empty(series.densify(series.bucket_counts(ev)))
    got = sorted((r["region"], r[TS].strftime("%H:%M"), r["total_pickups"]) for r in dense.collect())
    assert got == [(0, "00:00", 2), (0, "00:15", 1), (0, "00:30", 10), (0, "00:45", 1), (1, "00:30", 1), (1, "00:45", 1)]


def test_clock_change_hour_stays_on_the_grid(spark):
    ev = _events(spark, [("2016-03-13 01:50:00", 0), ("2016-03-13 03:05:00", 0)])
    dense = series.impute_empty(series.densify(series.bucket_counts(ev))).orderBy(TS)
    assert [r["total_pickups"] for r in dense.collect()] == [1, 10, 10, 10, 10, 1]


def test_backfill_takes_next_later_value(spark):
    df = series_frame(spark, [0, 0, 0, 0, 0]).withColumn("x", F.lit(None).cast("double"))
    vals = {0: None, 1: 5.0, 2: None, 3: 7.0, 4: None}
    rows = [(r[TS], r["region"], vals[i]) for i, r in enumerate(df.orderBy(TS).collect())]
    df = spark.createDataFrame(rows, f"{TS} timestamp_ntz, region int, x double")
    got = [r["x"] for r in series.backfill(df, "x").orderBy(TS).collect()]
    assert got == [5.0, 5.0, 7.0, 7.0, None]


def test_hourly_rollup_is_dense_and_keeps_totals(spark):
    df = series_frame(spark, [1, 2, 3], start="2016-01-04 00:30:00").unionByName(series_frame(spark, [4], start="2016-01-04 03:00:00"))
    out = series.hourly_rollup(df).orderBy("ds").collect()
    assert [r["y"] for r in out] == [3, 3, 0, 4]


# ---- smoothing --------------------------------------------------------------------------------

Y = [4, 10, 2, 8, 6, 12, 3]


def test_ewma_values():
    assert np.allclose(smoothing.ewma(np.array(Y, float), 0.5), [4, 7, 4.5, 6.25, 6.125, 9.0625, 6.03125])
    assert np.allclose(smoothing.ewma(np.array(Y, float), 0.55), [4, 7.3, 4.385, 6.37325, 6.1679625, 9.375583125, 5.86901240625])


def test_alpha_scores_and_search(spark):
    scores = {round(r["alpha"], 2): r["mape"] for r in smoothing.alpha_scores(series_frame(spark, Y)).collect()}
    assert len(scores) == 11
    assert math.isclose(scores[0.05], 0.591777, abs_tol=1e-6)
    assert math.isclose(scores[0.5], 0.507465, abs_tol=1e-6)
    assert math.isclose(scores[0.55], 0.478146, abs_tol=1e-6)


def test_single_bucket_region_gets_no_alpha(spark):
    df = series_frame(spark, Y).unionByName(series_frame(spark, [5], region=1))
    best = smoothing.best_alpha(smoothing.alpha_scores(df))
    assert [r["region"] for r in best.collect()] == [0]


def test_alpha_tie_goes_to_smallest(spark):
    scores = spark.createDataFrame([(0, 0.3, 0.0), (0, 0.1, 0.0), (0, 0.2, 0.5)], "region int, alpha double, mape double")
    assert smoothing.best_alpha(scores).first()["best_alpha"] == 0.1


def test_causal_scores_compare_with_previous_smoothed_value(spark):
    s = smoothing.ewma(np.array(Y, float), 0.5)
    expected = np.mean(np.abs(np.array(Y[1:]) - s[:-1]) / np.array(Y[1:]))
    got = {round(r["alpha"], 2): r["mape"] for r in smoothing.alpha_scores(series_frame(spark, Y), causal=True).collect()}
    assert math.isclose(got[0.5], expected, rel_tol=1e-12)


# ---- features ---------------------------------------------------------------------------------

def test_feature_rows_after_warm_up(spark):
    smoothed = series_frame(spark, Y).withColumn("avg_pickups", F.lit(1.0))
    rows = features.feature_rows(smoothed).orderBy(TS).collect()
    assert len(rows) == 2
    a, b = rows
    assert (a["total_pickups"], a["lag_1"], a["lag_2"], a["lag_3"], a["lag_4"]) == (12, 6, 8, 2, 10)
    assert math.isclose(a["rolling_mean_3"], 8.666667, abs_tol=1e-6) and math.isclose(a["rolling_std_3"], 3.055050, abs_tol=1e-6)
    assert math.isclose(a["rolling_mean_6"], 7.0, abs_tol=1e-9) and math.isclose(a["rolling_std_6"], 3.741657, abs_tol=1e-6)
    assert math.isclose(b["rolling_std_3"], 4.582576, abs_tol=1e-6) and math.isclose(b["rolling_std_6"], 3.920034, abs_tol=1e-6)
    assert a["day_of_week"] == 0


def test_warm_up_drops_five_rows_per_region(spark):
    df = series_frame(spark, [1] * 5, region=0).unionByName(series_frame(spark, [1] * 6, region=1)).withColumn("avg_pickups", F.lit(1.0))
    assert [r["region"] for r in features.feature_rows(df).collect()] == [1]


def test_causal_features_do_not_see_the_current_count(spark):
    base = series_frame(spark, Y + [5, 9]).withColumn("avg_pickups", F.lit(1.0))
    changed = series_frame(spark, Y + [5, 99]).withColumn("avg_pickups", F.lit(1.0))
    cols = [c for c in features.FEATURE_COLUMNS if c not in ("total_pickups", "avg_pickups")]
    a = features.feature_rows(base, causal=True).orderBy(TS).select(*cols).collect()
    b = features.feature_rows(changed, causal=True).orderBy(TS).select(*cols).collect()
    assert a == b


def test_month_split_ignores_year(spark):
    df = spark.createDataFrame([(1,), (2,), (3,), (12,)], "month int")
    got = sorted((r["month"], r["split"]) for r in features.month_split(df).collect())
    assert got == [(1, "train"), (2, "train"), (3, "test")]


# ---- metrics and catalogue --------------------------------------------------------------------

def test_mape_and_unweighted_mean(spark):
    scored = spark.createDataFrame([(0, 10, 11.0), (0, 20, 16.0)], "region int, total_pickups bigint, prediction double")
    assert math.isclose(metrics.mape_by_region(scored).first()["mape"], 0.15)
    m = spark.createDataFrame([(0, 0.1), (1, 0.3)], "region int, mape double")
    r = metrics.macro_mape(m).first()
    assert math.isclose(r["mean_mape"], 0.2) and (r["best_region"], r["worst_region"], r["regions"]) == (0, 1, 2)


def test_default_tree_settings_for_a_region_without_row(spark):
    tuning = spark.createDataFrame([(0, 1, "{'n_estimators': 12, \"max_depth\": 4.0}")], "row_index bigint, region int, best_params string")
    rows = {r["region"]: r for r in resolve_params(tuning, n_regions=3).collect()}
    assert (rows[0]["source"], rows[0]["n_estimators"], rows[0]["max_depth"]) == ("default", 300, 6)
    assert math.isclose(rows[0]["learning_rate"], 0.05)
    assert (rows[1]["source"], rows[1]["n_estimators"], rows[1]["max_depth"], rows[1]["learning_rate"]) == ("tuned", 12, 4, None)


@pytest.mark.parametrize("cell", ["not a dict", "{'n_estimators': 10, 'booster': 1}"])
def test_bad_tree_settings_fail(spark, cell):
    tuning = spark.createDataFrame([(0, 1, cell)], "row_index bigint, region int, best_params string")
    with pytest.raises(Exception):
        resolve_params(tuning, n_regions=3).collect()


def _registry(spark, rows):
    return spark.createDataFrame(rows, catalog.CATALOG_SCHEMA)


def test_latest_versions_and_pairs_by_region(spark):
    now = t("2016-04-30 00:00:00")
    reg = _registry(spark, [
        ("a", "prophet_region_1", "prophet", 1, 1, "x", now), ("b", "prophet_region_1", "prophet", 1, 3, "x", now),
        ("b", "prophet_region_1", "prophet", 1, 3, "x", now), ("c", "prophet_region_2", "prophet", 2, 1, "x", now),
        ("d", "prophet_region_3", "prophet", 3, 1, "x", now), ("e", "xgboost_region_1", "xgboost", 1, 1, "x", now),
        ("f", "xgboost_region_3", "xgboost", 3, 2, "x", now), ("g", "scaler_preprocessor", "scaler", None, None, "x", now),
    ])
    latest = {r["name"]: r for r in catalog.latest_versions(reg).collect()}
    assert (latest["prophet_region_1"]["version"], latest["prophet_region_1"]["versions"], latest["prophet_region_1"]["run_id"]) == (3, 2, "b")
    assert "scaler_preprocessor" not in latest
    pairs = sorted(tuple(r) for r in catalog.model_pairs(catalog.latest_versions(reg)).collect())
    assert pairs == [(1, 3, "b", 1, "e"), (3, 1, "d", 2, "f")]


def test_registering_twice_gives_next_versions(spark):
    now = t("2016-04-30 00:00:00")
    reg = _registry(spark, [("a", "prophet_region_0", "prophet", 0, 1, "x", now)])
    trained = spark.createDataFrame([(0, "prophet"), (0, "xgboost"), (1, "prophet")], "region int, kind string")
    locs = {"prophet": "/m/prophet", "xgboost": "/m/xgboost"}
    first = catalog.registration_rows(reg, trained, locs, "b1")
    got = sorted((r["name"], r["version"]) for r in first.collect())
    assert got == [("prophet_region_0", 2), ("xgboost_region_0", 1)]
    second = catalog.registration_rows(reg.unionByName(first), trained, locs, "b2")
    assert sorted((r["name"], r["version"]) for r in second.collect()) == [("prophet_region_0", 3), ("xgboost_region_0", 2)]
    ids = [r["run_id"] for r in first.unionByName(second).collect()]
    assert len(set(ids)) == 4 and all(len(i) == 32 for i in ids)
    assert [r["region"] for r in catalog.incomplete_regions(trained).collect()] == [1]


def test_trip_csv_is_bound_by_header_name(spark, tmp_path):
    from regioncast.sources.trips import read_trip_csv

    # made-up rows: two files whose headers put the columns in different orders and add others
    a = tmp_path / "trips-2016-01.csv"
    a.write_text(
        "vendor_id,fare_amount,tpep_pickup_datetime,pickup_latitude,pickup_longitude,trip_distance,dropoff_latitude,dropoff_longitude,tip_amount\n"
        "1,12.5,2016-01-04 10:00:00,40.75,-73.98,2.0,40.76,-73.95,1.0\n"
    )
    b = tmp_path / "trips-2016-02.csv"
    b.write_text(
        "tpep_pickup_datetime,trip_distance,pickup_longitude,pickup_latitude,dropoff_longitude,dropoff_latitude,fare_amount\n"
        "2016-02-01 08:30:00,3.5,-73.99,40.70,-73.90,40.80,20.0\n"
    )
    got = read_trip_csv(spark, str(a)).unionByName(read_trip_csv(spark, str(b))).orderBy(TS).collect()
    assert [tuple(r) for r in got] == [
        (t("2016-01-04 10:00:00"), 2.0, -73.98, 40.75, -73.95, 40.76, 12.5),
        (t("2016-02-01 08:30:00"), 3.5, -73.99, 40.70, -73.90, 40.80, 20.0),
    ]
    c = tmp_path / "short.csv"
    c.write_text("tpep_pickup_datetime,fare_amount\n2016-01-04 10:00:00,3.0\n")
    with pytest.raises(ValueError):
        read_trip_csv(spark, str(c))


def test_stage_text_header_must_hold_declared_columns(spark, tmp_path):
    from regioncast.sources import tables
    from regioncast.sources.schemas import SERIES_SCHEMA

    df = series_frame(spark, [1, 2]).withColumn("avg_pickups", F.lit(None).cast("double"))
    tables.write_stage_csv(df, str(tmp_path / "s"))
    back = tables.read_stage_csv(spark, str(tmp_path / "s"), SERIES_SCHEMA).orderBy(TS).collect()
    assert [tuple(r) for r in back] == [tuple(r) for r in df.orderBy(TS).collect()]
    tables.write_stage_csv(df.drop("avg_pickups"), str(tmp_path / "short"))
    with pytest.raises(ValueError):
        tables.read_stage_csv(spark, str(tmp_path / "short"), SERIES_SCHEMA)


def test_a_series_cut_into_stretches_is_smoothed_as_a_whole(spark):
    rng = np.random.default_rng(5)
    counts = {0: rng.integers(1, 40, 700), 1: rng.integers(1, 9, 130), 2: np.array([5])}
    df = None
    for region, y in counts.items():
        one = series_frame(spark, y.tolist(), region=region)
        df = one if df is None else df.unionByName(one)
    for causal in (False, True):
        scores = {(r["region"], r["alpha"]): r["mape"] for r in smoothing.alpha_scores(df, causal=causal, days=1).collect()}
        best = smoothing.best_alpha(smoothing.alpha_scores(df, causal=causal, days=1))
        chosen = {r["region"]: r["best_alpha"] for r in best.collect()}
        assert {region for region, _ in scores} == set(chosen) == {0, 1}
        smoothed = smoothing.smooth(df, best, days=1).toPandas().sort_values(["region", TS])
        assert set(smoothed["region"]) == {0, 1}
        for region, alpha in chosen.items():
            y = counts[region].astype(float)
            for tried in (0.05, 0.3, 0.55):
                whole = smoothing.ewma(y, tried)
                wanted = (np.abs(y[1:] - (whole[:-1] if causal else whole[1:])) / y[1:]).mean()
                assert math.isclose(next(m for (r, a), m in scores.items() if r == region and math.isclose(a, tried)), wanted, rel_tol=1e-12)
            assert np.allclose(smoothed.loc[smoothed["region"] == region, "avg_pickups"], smoothing.ewma(y, alpha), rtol=1e-12)
