"""Model tables: every fitted model is stored as rows of a Parquet table, one table per kind.

Kinds and their rows:

* ``scaler``    feature, mean, scale, n_samples_seen (unkeyed, two rows)
* ``kmeans``    region, center_lon, center_lat (unkeyed, k rows; tied to the scaler saved with it)
* ``prophet``   one coefficient row per region
* ``xgboost``   one row per tree node per region

Region-keyed kinds are partitioned by region, so loading one region's model reads only its folder.
A model table is written once: saving into a folder that already holds one fails rather than
replacing it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

KEYED_KINDS = ("prophet", "xgboost")


def model_path(root: str, kind: str) -> str:
    return f"{root.rstrip('/')}/{kind}"


def save_model_table(df: DataFrame, root: str, kind: str) -> str:
    path = model_path(root, kind)
    if kind in KEYED_KINDS:
        writer = df.write.mode("errorifexists").partitionBy("region")
    else:
        # Unkeyed kinds hold a handful of rows (two scaler rows, k centres): one ordered file.
        order = [c for c in ("region", "feature") if c in df.columns]
        writer = df.orderBy(*order).coalesce(1).write.mode("errorifexists")
    writer.parquet(path)
    return path


def load_model_table(spark: SparkSession, root: str, kind: str, region: int | None = None) -> DataFrame:
    """A model table; with ``region``, only that region's rows (a partition-pruned read)."""
    df = spark.read.parquet(model_path(root, kind))
    if kind in KEYED_KINDS:
        cols = [c for c in df.columns if c != "region"]
        df = df.select(F.col("region").cast("int").alias("region"), *cols)
        if region is not None:
            df = df.where(F.col("region") == F.lit(int(region)))
    return df


def load_registered(spark: SparkSession, locations: list[str]) -> DataFrame:
    """The model rows stored at region-keyed ``locations``, as the catalogue records them; one read for each model table."""
    tables: dict[str, list[str]] = {}
    for location in locations:
        tables.setdefault(location.rsplit("/region=", 1)[0], []).append(location)
    parts = [spark.read.option("basePath", table).parquet(*places) for table, places in sorted(tables.items())]
    return reduce(DataFrame.unionByName, parts).withColumn("region", F.col("region").cast("int"))
