"""Accuracy and size reports: MAPE per region, the unweighted mean, leaderboard ranks, split sizes
and stage row counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from regioncast.functions import abs_pct_error


def mape_by_region(scored: DataFrame, y: str = "total_pickups", p: str = "prediction", key: str = "region") -> DataFrame:
    """Mean absolute percentage error per region, as a fraction."""
    return scored.groupBy(key).agg(F.avg(abs_pct_error(F.col(y).cast("double"), p)).alias("mape"))


def ranked(metrics: DataFrame, key: str = "region") -> DataFrame:
    """Add rank 1.. by mape, then region (best first). One row per region, so one small sort."""
    w = Window.orderBy(F.col("mape").asc(), F.col(key).asc())
    return metrics.withColumn("rank", F.row_number().over(w).cast("int"))


def macro_mape(metrics: DataFrame, key: str = "region") -> DataFrame:
    """Unweighted mean over regions, with the best and worst region (ties to the lower id)."""
    return metrics.agg(
        F.count(F.lit(1)).alias("regions"),
        F.avg("mape").alias("mean_mape"),
        F.min(F.struct(F.col("mape"), F.col(key)))[key].alias("best_region"),
        F.min(F.struct((-F.col("mape")).alias("m"), F.col(key)))[key].alias("worst_region"),
    )


def split_sizes(splits: DataFrame, key: str = "region") -> DataFrame:
    """Per region: train_rows, test_rows and eligible (both above 0)."""
    out = splits.groupBy(key).agg(
        F.count(F.when(F.col("split") == "train", 1)).alias("train_rows"),
        F.count(F.when(F.col("split") == "test", 1)).alias("test_rows"),
    )
    return out.withColumn("eligible", (F.col("train_rows") > 0) & (F.col("test_rows") > 0))


def stage_counts(spark: SparkSession, stages: dict[str, DataFrame], splits: DataFrame) -> DataFrame:
    """One row per stage with its row count; 'train' and 'test' come from the split column."""
    parts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("stage"), "rows") for name, df in stages.items()]
    split_counts = splits.agg(
        F.count(F.when(F.col("split") == "train", 1)).alias("train"),
        F.count(F.when(F.col("split") == "test", 1)).alias("test"),
    ).select(F.explode(F.array(
        F.struct(F.lit("train").alias("stage"), F.col("train").alias("rows")),
        F.struct(F.lit("test").alias("stage"), F.col("test").alias("rows")),
    )).alias("s")).select("s.*")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.unionByName(split_counts).select("stage", F.col("rows").cast("long").alias("rows"))
