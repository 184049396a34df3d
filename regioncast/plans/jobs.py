"""One function per job, each taking (spark, data_dir) and returning its result DataFrame.

``data_dir`` is a folder of Parquet tables named ``trips``, ``region_centers``, ``coord_scaler``,
``tuning_results`` and ``model_registry``. Jobs that publish tables or model rows write them under a
new folder of the shared checkpoint root and return what they wrote, read back.
"""

from __future__ import annotations

import hashlib
import logging
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from regioncast import config
from regioncast.functions import abs_pct_error
from regioncast.operators import ahead, boosting, catalog, cleaning, features, metrics, monthly_seasonal, refinement, regions, seasonal, series, smoothing
from regioncast.plans import forecast as fc
from regioncast.plans import accuracy, incremental, monthly_models, training, tuning
from regioncast.plans.stages import run_forecast_stages as run_stages
from regioncast.session import checkpoint_root, cut_lineage, new_work_dir
from regioncast.sources import layout, tables
from regioncast.sources.catalog_store import CatalogStore
from regioncast.sources.models import KEYED_KINDS, load_model_table, load_registered, save_model_table
from regioncast.sources.schemas import FEATURE_SCHEMA, SERIES_SCHEMA

log = logging.getLogger("regioncast")

TS = "tpep_pickup_datetime"


# ---- ingest -----------------------------------------------------------------------------------

def read_raw_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record of the three monthly files as the seven typed columns."""
    return fc.raw_trips(spark, data_dir)


def bbox_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records whose pickup and drop-off both lie in the service-area box."""
    return cleaning.bbox_filter(fc.raw_trips(spark, data_dir))


def fare_distance_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records with a plausible fare and distance."""
    return cleaning.fare_distance_filter(fc.raw_trips(spark, data_dir))


def ingest_clean_trips(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean the three monthly files and publish the cleaned trips atomically; returns the published table."""
    out_dir = out_dir or new_work_dir(spark, "cleaned_trips")
    tables.publish_parquet(fc.cleaned_trips(spark, data_dir), out_dir)
    return tables.read_published(spark, out_dir)


def trips_by_area_and_week(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store the cleaned trips by place and time, then look up those around the hub in the week from 8 February 2016."""
    out_dir = out_dir or new_work_dir(spark, "placed_trips")
    layout.store_by_place_and_time(fc.cleaned_trips(spark, data_dir), out_dir)
    return layout.trips_within(spark, out_dir, (-73.88, -73.85), (40.75, 40.78), ("2016-02-08 00:00:00", "2016-02-15 00:00:00"))


def ingest_rejection_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per monthly file: rows, rows kept and rows failing each cleaning check."""
    return cleaning.rejection_counts(fc.raw_trips(spark, data_dir, keep_source=True))


# ---- regions ----------------------------------------------------------------------------------

def standardize_coords(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Fit the coordinate scaler on all cleaned trips and save it as the scaler model table."""
    model_dir = model_dir or new_work_dir(spark, "models")
    scaler = regions.fit_scaler(fc.cleaned_trips(spark, data_dir))
    save_model_table(scaler, model_dir, "scaler")
    return spark.read.parquet(f"{model_dir}/scaler")


def fit_regions(spark: SparkSession, data_dir: str, model_dir: str | None = None, k: int = config.N_REGIONS, seed: int = config.SEED) -> DataFrame:
    """Fit a scaler and k region centres on all cleaned trips; save both model tables together."""
    model_dir = model_dir or new_work_dir(spark, "models")
    trips = fc.cleaned_trips(spark, data_dir)
    save_model_table(regions.fit_scaler(trips), model_dir, "scaler")
    scaler = spark.read.parquet(f"{model_dir}/scaler")
    save_model_table(regions.fit_regions(trips, scaler, k=k, seed=seed), model_dir, "kmeans")
    return spark.read.parquet(f"{model_dir}/kmeans")


def assign_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every cleaned trip with its region from the saved centres and scaler."""
    return fc.assigned_trips(spark, data_dir)


def hub_share_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each region's trips and its share of all cleaned trips, per day of pickup."""
    counts = fc.assigned_trips(spark, data_dir).groupBy(F.to_date(TS).alias("day"), "region").agg(F.count(F.lit(1)).alias("trips"))
    return counts.withColumn("share", F.col("trips") / F.sum("trips").over(Window.partitionBy("day")))


def refine_region_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lloyd refinement of the saved centres on the cleaned trips, keeping region ids."""
    centres, scaler = fc.saved_regions(spark, data_dir)
    out = refinement.refine_centres(fc.cleaned_trips(spark, data_dir), centres, scaler)
    return out.select("region", "center_lon", "center_lat", "trips", "steps")


# ---- series -----------------------------------------------------------------------------------

def bucket_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned trips per region and non-empty 15-minute bucket."""
    return series.bucket_counts(fc.assigned_trips(spark, data_dir))


def dense_bucket_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gap-free per-region 15-minute counts, zeros for empty buckets."""
    return series.densify(series.bucket_counts(fc.assigned_trips(spark, data_dir)))


def demand_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """The regional demand series: gap-free 15-minute counts with empty buckets imputed."""
    return fc.demand_series(spark, data_dir)


def ewma_alpha_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """MAPE of the smoothed series for every alpha of the grid, per region."""
    return smoothing.alpha_scores(fc.demand_series(spark, data_dir))


def ewma_alpha_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per region, the alpha with the lowest score."""
    return smoothing.best_alpha(smoothing.alpha_scores(fc.demand_series(spark, data_dir)))


def ewma_smoothing(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The demand series with its EWMA at the region's best alpha, written as a text stage table."""
    out_dir = out_dir or new_work_dir(spark, "series")
    smoothed, _ = fc.smoothed_series(fc.demand_series(spark, data_dir))
    tables.write_stage_csv(smoothed.select(TS, "region", "total_pickups", "avg_pickups"), out_dir, order_by=[TS, "region"])
    return tables.read_stage_csv(spark, out_dir, SERIES_SCHEMA)


def series_preview(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The first five rows of the smoothed series by time, then region."""
    smoothed, _ = fc.smoothed_series(fc.demand_series(spark, data_dir))
    return smoothed.orderBy(TS, "region").limit(n).select(TS, "region", "total_pickups", "avg_pickups")


# ---- features ---------------------------------------------------------------------------------

def lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The demand series with the four previous counts of its region."""
    return features.add_lags(fc.demand_series(spark, data_dir)).select(TS, "region", "total_pickups", *features.LAG_COLUMNS)


def rolling_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """The demand series with trailing 3- and 6-bucket means and sample deviations."""
    return features.add_rolling(fc.demand_series(spark, data_dir)).select(TS, "region", "total_pickups", *features.ROLLING_COLUMNS)


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day of week (Monday 0) and month of every series row."""
    return features.add_calendar(fc.demand_series(spark, data_dir)).select(TS, "region", "day_of_week", "month")


def build_feature_splits(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Feature table split into train (months 1-2) and test (month 3); written as two text tables."""
    out_dir = out_dir or new_work_dir(spark, "features")
    splits = fc.features_for(spark, data_dir)
    for name in ("train", "test"):
        tables.write_stage_csv(splits.where(F.col("split") == name), f"{out_dir}/{name}")
    return splits


def causal_alpha_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per region, the alpha whose smoothed value best forecasts the next count."""
    return smoothing.best_alpha(smoothing.alpha_scores(fc.demand_series(spark, data_dir), causal=True))


def causal_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature table without target leakage (smoothing and rolling shifted one bucket)."""
    return fc.features_for(spark, data_dir, causal=True)


def month_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature rows labelled by month number: train months 1-2, test month 3."""
    smoothed, _ = fc.smoothed_series(fc.demand_series(spark, data_dir))
    rows = features.feature_rows(smoothed)
    return features.month_split(rows).select(TS, "region", "month", "split")


def cutoff_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature rows before the tree cutoff time."""
    return features.cutoff_split(fc.features_for(spark, data_dir)).select(TS, "region", "split")


def eligible_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per region, its train and test row counts and whether it can be trained and evaluated."""
    return metrics.split_sizes(fc.features_for(spark, data_dir))


def hourly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly sums of each region's training counts on a gap-free hourly grid."""
    splits = fc.features_for(spark, data_dir)
    return series.hourly_rollup(splits.where(F.col("split") == "train"))


def stage_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of each stage's output, from raw records to the train and test sets."""
    raw = fc.raw_trips(spark, data_dir)
    cleaned = cleaning.clean_trips(raw)
    centres, scaler = fc.saved_regions(spark, data_dir)
    demand = fc.demand_from_assigned(regions.assign_regions(cleaned, centres, scaler))
    smoothed, _ = fc.smoothed_series(demand)
    rows = features.feature_rows(smoothed)
    splits = features.month_split(rows)
    return metrics.stage_counts(
        spark,
        {"raw": raw, "cleaned": cleaned, "series": demand, "features": rows},
        splits,
    )


# ---- models -----------------------------------------------------------------------------------

def resolve_tree_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per region 0-29, its boosted-tree settings from the tuning results, or the fixed defaults."""
    return boosting.resolve_params(fc.table(spark, data_dir, "tuning_results"))


def tune_region_trees(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Search each region's tree settings on January and February; trials and winners are saved under ``work_dir``."""
    return tuning.tune_trees(fc.features_for(spark, data_dir), work_dir or new_work_dir(spark, "tuning"))


def _trained(spark: SparkSession, data_dir: str, model_dir: str, causal: bool = False):
    """(splits, summary) after training both models of every eligible region into ``model_dir``."""
    splits = fc.features_for(spark, data_dir, causal=causal)
    params = boosting.resolve_params(fc.table(spark, data_dir, "tuning_results"))
    summary = cut_lineage(training.train_models(splits, params, model_dir))
    return splits, summary, params


def _splits_to_score(spark: SparkSession, data_dir: str, model_dir: str) -> DataFrame:
    """The feature rows; models are trained into ``model_dir`` only if it holds none yet."""
    if all(tables.path_exists(spark, f"{model_dir}/{kind}") for kind in ("prophet", "xgboost")):
        return fc.features_for(spark, data_dir)
    return _trained(spark, data_dir, model_dir)[0]


def fit_seasonal_models(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Fit the hourly seasonal model of every eligible region, save it, and give its in-sample fit."""
    model_dir = model_dir or new_work_dir(spark, "models")
    history = training.seasonal_history(fc.features_for(spark, data_dir))
    save_model_table(seasonal.fit_seasonal(history), model_dir, "prophet")
    models = load_model_table(spark, model_dir, "prophet")
    return seasonal.forecast(history, models, ds="ds", out="yhat", how="inner").select("region", "ds", "y", "yhat")


def seasonal_hourly_forecast(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Every train and test row of the eligible regions with its hour's seasonal forecast."""
    model_dir = model_dir or new_work_dir(spark, "models")
    splits = fc.features_for(spark, data_dir)
    save_model_table(seasonal.fit_seasonal(training.seasonal_history(splits)), model_dir, "prophet")
    models = load_model_table(spark, model_dir, "prophet")
    rows = splits.join(F.broadcast(models.select("region")), "region", "left_semi")
    return training.with_trend(rows, models).select(TS, "region", "split", "prophet_trend")


def fit_region_trees(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Fit and save the boosted trees of every eligible region: trees, rows fitted, in-sample MAPE."""
    model_dir = model_dir or new_work_dir(spark, "models")
    _, summary, _ = _trained(spark, data_dir, model_dir)
    return training.fit_summary(spark, summary, model_dir)


def score_region_trees(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Every scored test row with the prediction of its region's saved trees, those in ``model_dir`` if it has any."""
    model_dir = model_dir or new_work_dir(spark, "models")
    splits = _splits_to_score(spark, data_dir, model_dir)
    return training.test_predictions(splits, model_dir).select(TS, "region", "total_pickups", "prediction")


def train_region_models(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Fit and save both models of every region with train and test rows: rows fitted and in-sample MAPE per kind."""
    model_dir = model_dir or new_work_dir(spark, "models")
    splits, summary, _ = _trained(spark, data_dir, model_dir)
    skipped = [r["region"] for r in training.skipped_regions(splits).collect()]
    if skipped:
        log.warning("regions skipped for lacking train or test rows: %s", sorted(skipped))
    return summary


def evaluate_region_models(spark: SparkSession, data_dir: str, model_dir: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Test-month MAPE per region from the saved models, ranked best first.

    Models in ``model_dir`` are scored as they are. Writes the metrics table to ``out_dir``, and the
    unweighted mean beside it under the same name with ``-mean``.
    """
    model_dir = model_dir or new_work_dir(spark, "models")
    out_dir = out_dir or new_work_dir(spark, "metrics")
    splits = _splits_to_score(spark, data_dir, model_dir)
    result = training.evaluate_models(splits, model_dir)
    result.orderBy("mape", "region").coalesce(1).write.mode("errorifexists").option("header", True).csv(out_dir)
    written = spark.read.schema("region int, mape double, rank int").option("header", True).csv(out_dir)
    metrics.macro_mape(written).coalesce(1).write.option("header", True).csv(f"{out_dir}-mean")
    return written


def macro_mape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unweighted mean of the per-region test MAPE, with the best and worst regions."""
    return metrics.macro_mape(evaluate_region_models(spark, data_dir))


def causal_forecast_evaluation(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Train and evaluate on the leakage-free features; models are saved apart from the leaky ones."""
    model_dir = model_dir or new_work_dir(spark, "causal_models")
    splits, _, _ = _trained(spark, data_dir, model_dir, causal=True)
    return training.evaluate_models(splits, model_dir)


def forecast_bands(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Test-month forecasts with the range that the real count falls into nine times in ten."""
    params = boosting.resolve_params(fc.table(spark, data_dir, "tuning_results"))
    return accuracy.forecast_ranges(fc.features_for(spark, data_dir, causal=True), params, model_dir or new_work_dir(spark, "band_models"))


def feature_group_ablation(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Test-month error per region when the trees do without one group of features."""
    params = boosting.resolve_params(fc.table(spark, data_dir, "tuning_results"))
    return accuracy.errors_without(fc.features_for(spark, data_dir, causal=True), params, model_dir or new_work_dir(spark, "ablation_models"))


def _causal_forecasts(spark: SparkSession, data_dir: str, model_dir: str | None):
    """(demand series, causal feature rows, function adding what forecasts need, trees); fits only if ``model_dir`` has no models."""
    model_dir = model_dir or new_work_dir(spark, "causal_models")
    demand = fc.demand_series(spark, data_dir)
    splits = fc.feature_table(demand, causal=True)
    if not all(tables.path_exists(spark, f"{model_dir}/{kind}") for kind in ("prophet", "xgboost")):
        training.train_models(splits, boosting.resolve_params(fc.table(spark, data_dir, "tuning_results")), model_dir)
    alphas = smoothing.best_alpha(smoothing.alpha_scores(demand, causal=True))
    prophet = load_model_table(spark, model_dir, "prophet")
    return demand, splits, lambda rows: training.series_to_forecast(rows, alphas, prophet), load_model_table(spark, model_dir, "xgboost")


def forecast_next_day(spark: SparkSession, data_dir: str, model_dir: str | None = None, out_dir: str | None = None, steps: int = 96) -> DataFrame:
    """Each region's pickups for the ``steps`` buckets after its last one, from saved models; written to ``out_dir``."""
    out_dir = out_dir or new_work_dir(spark, "next_day")
    demand, _, prepare, trees = _causal_forecasts(spark, data_dir, model_dir)
    bucket = F.expr(f"interval {config.BUCKET}")
    later = demand.groupBy("region").agg(F.max(TS).alias("last")).select(
        "region", F.explode(F.sequence(F.col("last") + bucket, F.col("last") + bucket * steps, bucket)).alias(TS))
    rows = demand.select("region", TS, "total_pickups", F.lit(False).alias("wanted")).unionByName(
        later.withColumn("wanted", F.lit(True)), allowMissingColumns=True)
    ahead.forecast_ahead(prepare(rows), trees, steps, only_last=True).write.parquet(out_dir)
    return spark.read.parquet(out_dir).select("region", TS, "step", "prediction")


def multi_step_forecast_error(spark: SparkSession, data_dir: str, model_dir: str | None = None, steps: int = 8) -> DataFrame:
    """Per region and number of buckets ahead, the test-month error of forecasts that rest on earlier predictions."""
    demand, splits, prepare, trees = _causal_forecasts(spark, data_dir, model_dir)
    test = splits.where("split = 'test'").select("region", TS, F.lit(True).alias("tested"))
    rows = demand.join(test, ["region", TS], "left").withColumn("wanted", F.coalesce("tested", F.lit(False)))
    found = ahead.forecast_ahead(prepare(rows), trees, steps).join(demand.select("region", TS, "total_pickups"), ["region", TS])
    return found.groupBy("region", "step").agg(
        F.count(F.lit(1)).alias("rows"), F.avg(abs_pct_error(F.col("total_pickups").cast("double"), "prediction")).alias("mape"))


# ---- catalogue --------------------------------------------------------------------------------

def latest_model_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per registered name, its latest version and the run that registered it."""
    return catalog.latest_versions(fc.table(spark, data_dir, "model_registry"))


def region_model_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per region, the latest seasonal and tree model entries, paired on the region."""
    return catalog.model_pairs(catalog.latest_versions(fc.table(spark, data_dir, "model_registry")))


def _registry_dir(spark: SparkSession, data_dir: str) -> str:
    return f"{checkpoint_root(spark)}/regioncast/registry-{hashlib.sha256(data_dir.encode()).hexdigest()[:12]}"


def register_region_models(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Train, then append each region's two new models to the catalogue; returns the appended rows.

    The catalogue in ``work_dir`` lasts across calls; by default each data folder has one under the shared folder.
    """
    work_dir = work_dir or _registry_dir(spark, data_dir)
    model_dir = f"{work_dir}/models-{uuid.uuid4().hex[:12]}"
    _, summary, _ = _trained(spark, data_dir, model_dir)
    return _register(spark, data_dir, work_dir, summary, model_dir)


def _register(spark: SparkSession, data_dir: str, work_dir: str, summary: DataFrame, model_dir: str) -> DataFrame:
    """Append the models in ``model_dir`` to the catalogue in ``work_dir``; returns the appended rows."""
    missing = [r["region"] for r in catalog.incomplete_regions(summary).collect()]
    if missing:
        log.warning("regions lacking a seasonal or tree model, not registered: %s", sorted(missing))
    store = CatalogStore(spark, f"{work_dir}/catalog", seed=fc.table(spark, data_dir, "model_registry"))
    batch = uuid.uuid4().hex
    rows = catalog.registration_rows(store.read(), summary, {"prophet": f"{model_dir}/prophet", "xgboost": f"{model_dir}/xgboost"}, batch)
    store.append(rows, batch)
    return store.batch(batch)


def compare_model_versions(spark: SparkSession, data_dir: str, work_dir: str | None = None, retrained: str = "2016-02-01 00:00:00") -> DataFrame:
    """Test-month error of each region's previous and latest registered models, after training before ``retrained`` and on all rows.

    Scoring loads both versions from the places that the catalogue records and fits nothing.
    """
    work_dir = work_dir or new_work_dir(spark, "model_versions")
    splits = fc.features_for(spark, data_dir, causal=True)
    params = boosting.resolve_params(fc.table(spark, data_dir, "tuning_results"))
    early = splits.where((F.col("split") == "test") | (F.col(TS) < F.lit(retrained).cast("timestamp_ntz")))
    takes_part = training.eligible_set(early)
    for rows in (early, splits.join(takes_part, "region", "left_semi")):
        model_dir = f"{work_dir}/models-{uuid.uuid4().hex[:12]}"
        _register(spark, data_dir, work_dir, cut_lineage(training.train_models(rows, params, model_dir)), model_dir)
    registry = CatalogStore(spark, f"{work_dir}/catalog", seed=fc.table(spark, data_dir, "model_registry")).read()
    return score_recent_versions(spark, splits.join(takes_part, "region", "left_semi"), registry)


def score_recent_versions(spark: SparkSession, splits: DataFrame, registry: DataFrame) -> DataFrame:
    """Per region, the error of the latest and the version before on the test rows of ``splits``; a row per region in both."""
    entries = catalog.recent_versions(registry.join(splits.select("region").distinct(), "region", "left_semi")).collect()
    errors = []
    for age, name in ((2, "old"), (1, "new")):
        models = {kind: load_registered(spark, [e.location for e in entries if (e.age, e.kind) == (age, kind)]) for kind in ("prophet", "xgboost")}
        versions = spark.createDataFrame([(e.region, e.version) for e in entries if (e.age, e.kind) == (age, "xgboost")], f"region int, {name}_version int")
        scored = metrics.mape_by_region(training.predict_test_rows(splits, models["prophet"], models["xgboost"]))
        errors.append(versions.join(scored.withColumnRenamed("mape", f"{name}_mape"), "region"))
    return errors[0].join(errors[1], "region").select(
        "region", "old_version", "new_version", "old_mape", "new_mape", (F.col("new_mape") < F.col("old_mape")).alias("improved"))


def log_preprocessors(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Record the scaler and centre tables in the catalogue as unversioned artifacts."""
    work_dir = work_dir or _registry_dir(spark, data_dir)
    artifact_dir = f"{work_dir}/artifacts-{uuid.uuid4().hex[:12]}"
    centres, scaler = fc.saved_regions(spark, data_dir)
    for name, df in (("coord_scaler", scaler), ("region_centers", centres)):
        if df.limit(1).count() == 0:
            raise ValueError(f"{name} is empty; nothing is logged")
    save_model_table(scaler, artifact_dir, "scaler")
    save_model_table(centres, artifact_dir, "kmeans")
    store = CatalogStore(spark, f"{work_dir}/catalog", seed=fc.table(spark, data_dir, "model_registry"))
    batch = uuid.uuid4().hex
    rows = catalog.preprocessor_rows(spark, {"scaler": f"{artifact_dir}/scaler", "kmeans": f"{artifact_dir}/kmeans"}, batch)
    store.append(rows, batch)
    return store.batch(batch)


# ---- whole-series jobs ------------------------------------------------------------------------

def extract_region_series(spark: SparkSession, data_dir: str, work_dir: str | None = None, k: int = config.N_REGIONS, seed: int = config.SEED) -> DataFrame:
    """Fit scaler and k regions on the cleaned trips, then build the smoothed regional series.

    Saves the scaler and centre model tables under ``work_dir/models`` and writes the series as a
    text stage table ordered by time (``work_dir/series``); returns the series read back.
    """
    work_dir = work_dir or new_work_dir(spark, "extract")
    trips = fc.cleaned_trips(spark, data_dir)
    save_model_table(regions.fit_scaler(trips), f"{work_dir}/models", "scaler")
    scaler = spark.read.parquet(f"{work_dir}/models/scaler")
    save_model_table(regions.fit_regions(trips, scaler, k=k, seed=seed), f"{work_dir}/models", "kmeans")
    centres = spark.read.parquet(f"{work_dir}/models/kmeans")
    smoothed, _ = fc.smoothed_series(fc.demand_from_assigned(regions.assign_regions(trips, centres, scaler)))
    tables.write_stage_csv(smoothed.select(TS, "region", "total_pickups", "avg_pickups"), f"{work_dir}/series", order_by=[TS, "region"])
    return tables.read_stage_csv(spark, f"{work_dir}/series", SERIES_SCHEMA)


def monthly_incremental_series(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Merge every monthly file, in name order, into stored bucket counts; return the demand series."""
    table_dir = table_dir or new_work_dir(spark, "incremental_counts")
    trips_path = f"{data_dir.rstrip('/')}/trips.parquet"
    centres, scaler = fc.saved_regions(spark, data_dir)
    incremental.merge_files(spark, trips_path, incremental.source_files(spark, trips_path), centres, scaler, table_dir)
    return incremental.demand_from_counts(incremental.merged_counts(spark, table_dir))


def monthly_seasonal_refit(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Add the months of the demand series one by one; forecast every month's hours from the months before it."""
    store = store or new_work_dir(spark, "monthly_models")
    hours = series.hourly_rollup(fc.demand_series(spark, data_dir)).withColumn("month", monthly_seasonal.month_of("ds"))
    hours.write.partitionBy("month").parquet(f"{store}/hours")
    hours = spark.read.schema("region int, ds timestamp_ntz, y long, month string").parquet(f"{store}/hours")
    for month in sorted(r["month"] for r in hours.select("month").distinct().collect()):
        monthly_models.add_month(hours.where(F.col("month") == month), month, store)
    return monthly_seasonal.forecast_hours(hours, monthly_models.saved_models(spark, store))


def stage_csv_roundtrip(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the series, train and test tables as text and read them back by header with declared schemas."""
    out_dir = out_dir or new_work_dir(spark, "stage_text")
    demand = fc.demand_series(spark, data_dir)
    smoothed, _ = fc.smoothed_series(demand)
    splits = fc.feature_splits(smoothed)
    tables.write_stage_csv(smoothed.select(TS, "region", "total_pickups", "avg_pickups"), f"{out_dir}/series")
    for name in ("train", "test"):
        tables.write_stage_csv(splits.where(F.col("split") == name), f"{out_dir}/{name}")
    tables.read_stage_csv(spark, f"{out_dir}/series", SERIES_SCHEMA)
    train = tables.read_stage_csv(spark, f"{out_dir}/train", FEATURE_SCHEMA)
    test = tables.read_stage_csv(spark, f"{out_dir}/test", FEATURE_SCHEMA)
    return train.unionByName(test)


def model_table_roundtrip(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Save every fitted model kind as table rows, reload it, and compare the outputs of both copies.

    One row per region and kind (region null for the scaler and the clusterer): the number of
    inputs scored and the largest absolute difference between original and reloaded outputs.
    """
    work_dir = work_dir or new_work_dir(spark, "roundtrip")
    saved = f"{work_dir}/saved"
    trips = cut_lineage(fc.cleaned_trips(spark, data_dir))
    scaler = cut_lineage(regions.fit_scaler(trips))
    centres = cut_lineage(regions.fit_regions(trips, scaler))
    outputs = regions.standardized(regions.assign_regions(trips, centres, scaler, out="label"), scaler)
    save_model_table(scaler, saved, "scaler")
    save_model_table(centres, saved, "kmeans")
    scaler, centres = load_model_table(spark, saved, "scaler"), load_model_table(spark, saved, "kmeans")
    both = regions.standardized(regions.assign_regions(outputs, centres, scaler, out="label_again"), scaler, out=("lon_again", "lat_again"))
    apart = {
        "scaler": F.greatest(F.abs(F.col("z_lon") - F.col("lon_again")), F.abs(F.col("z_lat") - F.col("lat_again"))),
        "kmeans": F.abs(F.col("label") - F.col("label_again")).cast("double"),
    }
    unkeyed = both.withColumn("region", F.lit(None).cast("int"))

    # Predictions are made before the models are saved, so a fault in saving or loading shows.
    splits = fc.features_for(spark, data_dir)
    prophet = cut_lineage(training.fit_seasonal_models(splits))
    rows = cut_lineage(training.with_trend(splits.join(F.broadcast(prophet.select("region")), "region", "left_semi"), prophet))
    params = boosting.resolve_params(fc.table(spark, data_dir, "tuning_results"))
    trees = cut_lineage(boosting.fit_trees(features.cutoff_split(rows), params))
    before = cut_lineage(boosting.score_trees(rows.where("split = 'test'"), trees, keep=(TS, "prophet_trend")))
    save_model_table(prophet, saved, "prophet")
    save_model_table(trees, saved, "xgboost")
    rows = training.with_trend(rows.where("split = 'test'").drop("prophet_trend"), load_model_table(spark, saved, "prophet"))
    after = boosting.score_trees(rows, load_model_table(spark, saved, "xgboost"), out="again", keep=(TS, "prophet_trend"))
    keyed = before.join(after.withColumnRenamed("prophet_trend", "trend_again"), ["region", TS])
    apart |= {"prophet": F.abs(F.col("prophet_trend") - F.col("trend_again")), "xgboost": F.abs(F.col("prediction") - F.col("again"))}

    compared = [(keyed if kind in KEYED_KINDS else unkeyed).groupBy("region").agg(F.count("*").alias("rows_checked"), F.max(difference).alias("max_abs_diff"))
                .select("region", F.lit(kind).alias("kind"), "rows_checked", "max_abs_diff") for kind, difference in apart.items()]
    return reduce(DataFrame.unionByName, compared)


def run_forecast_stages(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run every stage from raw trip files to registered models (resuming in ``work_dir``); per-region metrics."""
    work_dir = work_dir or new_work_dir(spark, "forecast_stages")
    return run_stages(spark, data_dir, work_dir)


def seasonal_residual_evaluation(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Test-month MAPE per region of the additive hybrid (seasonal share + tree residual), ranked."""
    model_dir = model_dir or new_work_dir(spark, "residual_models")
    splits = fc.features_for(spark, data_dir)
    params = boosting.resolve_params(fc.table(spark, data_dir, "tuning_results"))
    return training.residual_evaluation(splits, params, model_dir)
