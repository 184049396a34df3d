"""Training and evaluation of the two regional models over the split feature table.

Per region: an hourly seasonal model of the training counts, whose forecast for a row's hour
becomes the ``prophet_trend`` feature, and boosted trees of the 15-minute count on the eleven
features, trained on rows before the cutoff. Models are saved as region-keyed model tables; every
reported number is computed from the saved tables, so it can be reproduced from them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regioncast import config
from regioncast.functions import abs_pct_error, floor_to_hour
from regioncast.operators import boosting, features, metrics, seasonal, series
from regioncast.sources.models import load_model_table, save_model_table

TS = "tpep_pickup_datetime"


def eligible_set(splits: DataFrame) -> DataFrame:
    """Regions with both train and test rows."""
    return metrics.split_sizes(splits).where("eligible").select("region")


def seasonal_history(splits: DataFrame) -> DataFrame:
    """Hourly training totals of the eligible regions."""
    train = splits.where(F.col("split") == "train").join(F.broadcast(eligible_set(splits)), "region", "left_semi")
    return series.hourly_rollup(train)


def fit_seasonal_models(splits: DataFrame) -> DataFrame:
    return seasonal.fit_seasonal(seasonal_history(splits))


def with_trend(rows: DataFrame, models: DataFrame) -> DataFrame:
    """Add ``prophet_trend``: the region's hourly forecast at the row's hour (not divided by 4);
    a row without one takes the next later present value of its region."""
    hourly = rows.withColumn("_hour", floor_to_hour(TS))
    out = seasonal.forecast(hourly, models, ds="_hour", out="prophet_trend").drop("_hour")
    return series.backfill(out, "prophet_trend")


def train_models(splits: DataFrame, params: DataFrame, model_dir: str, cutoff: str = config.TREE_CUTOFF, seed: int = config.SEED) -> DataFrame:
    """Fit and save both models of every eligible region; returns one row per region and kind:
    region, kind, train_rows, train_mape (in-sample, from the saved tables)."""
    spark = splits.sparkSession
    history = seasonal_history(splits)
    save_model_table(seasonal.fit_seasonal(history), model_dir, "prophet")
    prophet = load_model_table(spark, model_dir, "prophet")

    rows = splits.join(F.broadcast(prophet.select("region")), "region", "left_semi")
    train_rows = features.cutoff_split(with_trend(rows, prophet), cutoff)
    save_model_table(boosting.fit_trees(train_rows, params, seed=seed), model_dir, "xgboost")
    trees = load_model_table(spark, model_dir, "xgboost")

    fitted_hours = seasonal.forecast(history, prophet, ds="ds", out="yhat", how="inner")
    prophet_summary = fitted_hours.groupBy("region").agg(
        F.count(F.lit(1)).alias("train_rows"), F.avg(abs_pct_error(F.col("y").cast("double"), "yhat")).alias("train_mape")
    ).withColumn("kind", F.lit("prophet"))
    scored = boosting.score_trees(train_rows, trees)
    tree_summary = scored.groupBy("region").agg(
        F.count(F.lit(1)).alias("train_rows"), F.avg(abs_pct_error(F.col("total_pickups").cast("double"), "prediction")).alias("train_mape")
    ).withColumn("kind", F.lit("xgboost"))
    return prophet_summary.unionByName(tree_summary).select(
        F.col("region").cast("int"), "kind", F.col("train_rows").cast("long"), "train_mape"
    )


def skipped_regions(splits: DataFrame) -> DataFrame:
    """Regions present in the feature table that lack train or test rows, with their sizes."""
    return metrics.split_sizes(splits).where(~F.col("eligible"))


def test_predictions(splits: DataFrame, model_dir: str) -> DataFrame:
    """Test rows of regions with test rows and both saved models, with the tree prediction."""
    spark = splits.sparkSession
    return predict_test_rows(splits, load_model_table(spark, model_dir, "prophet"), load_model_table(spark, model_dir, "xgboost"))


def predict_test_rows(splits: DataFrame, prophet: DataFrame, trees: DataFrame) -> DataFrame:
    """Test rows of the regions that have both models, with the tree prediction."""
    have_trees = trees.select("region").distinct()
    test = (
        splits.where(F.col("split") == "test")
        .join(prophet.select("region"), "region", "left_semi")
        .join(have_trees, "region", "left_semi")
    )
    return boosting.score_trees(with_trend(test, prophet), trees)


def series_to_forecast(series: DataFrame, alphas: DataFrame, prophet: DataFrame) -> DataFrame:
    """``series`` with what a forecast needs besides counts: the region's alpha, weekday and hourly seasonal forecast."""
    rows = series.join(alphas.select("region", "best_alpha"), "region").withColumns(
        {"day_of_week": features.calendar_columns()["day_of_week"], "_hour": floor_to_hour(TS)})
    return seasonal.forecast(rows, prophet, ds="_hour", out="prophet_trend", how="inner").drop("_hour")


def evaluate_models(splits: DataFrame, model_dir: str) -> DataFrame:
    """MAPE per scored region on the test rows, ranked best first: region, mape, rank."""
    scored = test_predictions(splits, model_dir)
    return metrics.ranked(metrics.mape_by_region(scored)).select(F.col("region").cast("int"), "mape", "rank")


def fit_summary(spark: SparkSession, summary: DataFrame, model_dir: str) -> DataFrame:
    """Per region: trees fitted (without the starting leaf), rows fitted and in-sample MAPE."""
    trees = load_model_table(spark, model_dir, "xgboost")
    counts = trees.where(F.col("tree") > 0).groupBy("region").agg(F.countDistinct("tree").cast("int").alias("trees"))
    s = summary.where(F.col("kind") == "xgboost").select("region", "train_rows", "train_mape")
    return counts.join(s, "region").select("region", "trees", "train_rows", "train_mape")


def residual_evaluation(splits: DataFrame, params: DataFrame, model_dir: str, cutoff: str = config.TREE_CUTOFF, seed: int = config.SEED) -> DataFrame:
    """The additive hybrid: forecast = seasonal share of the bucket + tree-predicted residual.

    The hourly seasonal forecast is spread evenly over its four 15-minute buckets
    (``prophet_trend / 4``); trees learn the residual ``total_pickups - prophet_trend / 4`` from the
    same eleven features, on rows before the cutoff. Returns region, mape, rank on the test rows.
    """
    spark = splits.sparkSession
    save_model_table(seasonal.fit_seasonal(seasonal_history(splits)), model_dir, "prophet")
    prophet = load_model_table(spark, model_dir, "prophet")
    rows = with_trend(splits.join(F.broadcast(prophet.select("region")), "region", "left_semi"), prophet)
    share = F.col("prophet_trend") / F.lit(4.0)
    rows = rows.withColumn("residual", F.col("total_pickups").cast("double") - share)
    train = features.cutoff_split(rows, cutoff)
    save_model_table(boosting.fit_trees(train, params, target="residual", seed=seed), model_dir, "xgboost")
    trees = load_model_table(spark, model_dir, "xgboost")
    test = rows.where(F.col("split") == "test")
    scored = boosting.score_trees(test, trees, out="residual_hat", keep=(TS, "total_pickups", "prophet_trend"))
    scored = scored.withColumn("prediction", F.col("prophet_trend") / F.lit(4.0) + F.col("residual_hat"))
    return metrics.ranked(metrics.mape_by_region(scored)).select(F.col("region").cast("int"), "mape", "rank")
