"""The model catalogue: an append-only table of registered models.

Rows: run_id, name, kind, region, version, location, created_at. Regional models are named
``<kind>_region_<id>`` and versioned per name; the scaler and the clusterer are logged unversioned.
The catalogue has a single writer, which appends a new batch of rows; existing rows never change.
"""

from __future__ import annotations

import hashlib
import time
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from regioncast.functions import model_name

CATALOG_SCHEMA = (
    "run_id string, name string, kind string, region int, version int, location string, created_at timestamp_ntz"
)
CATALOG_COLUMNS = ("run_id", "name", "kind", "region", "version", "location", "created_at")


def latest_versions(catalog: DataFrame) -> DataFrame:
    """Per versioned name: its highest version, how many distinct versions it has, and the run that
    registered the highest (latest created_at, then greatest run_id, among rows holding it)."""
    rows = catalog.where(F.col("version").isNotNull()).dropDuplicates()
    best = F.max(F.struct("version", "created_at", "run_id", "kind", "region")).alias("b")
    return rows.groupBy("name").agg(best, F.countDistinct("version").alias("versions")).select(
        "name",
        F.col("b.kind").alias("kind"),
        F.col("b.region").cast("int").alias("region"),
        F.col("b.version").cast("int").alias("version"),
        F.col("versions").cast("long").alias("versions"),
        F.col("b.run_id").alias("run_id"),
        F.col("b.created_at").alias("created_at"),
    )


def recent_versions(catalog: DataFrame, versions: int = 2) -> DataFrame:
    """The entries of each regional name's latest ``versions`` versions, with age 1 for the latest."""
    newest = Window.partitionBy("name").orderBy(F.desc("version"), F.desc("created_at"), F.desc("run_id"))
    single = catalog.where("version is not null and region is not null").groupBy("name", "version").agg(
        F.max_by(F.struct("region", "kind", "location", "created_at", "run_id"), F.struct("created_at", "run_id")).alias("entry"))
    return single.select("name", "version", "entry.*").withColumn("age", F.row_number().over(newest)).where(F.col("age") <= versions)


def model_pairs(latest: DataFrame) -> DataFrame:
    """Per region with both kinds: the latest seasonal and tree entries, paired on the region key."""
    def pick(kind: str):
        return F.max(F.when(F.col("kind") == kind, F.struct("version", "created_at", "run_id"))).alias(kind)

    pairs = latest.where(F.col("region").isNotNull()).groupBy(F.col("region").cast("int").alias("region")).agg(
        pick("prophet"), pick("xgboost")
    )
    return pairs.where(F.col("prophet").isNotNull() & F.col("xgboost").isNotNull()).select(
        "region",
        F.col("prophet.version").alias("prophet_version"),
        F.col("prophet.run_id").alias("prophet_run_id"),
        F.col("xgboost.version").alias("xgboost_version"),
        F.col("xgboost.run_id").alias("xgboost_run_id"),
    )


def _run_id(batch: str, name: str) -> str:
    return hashlib.md5(f"{batch}/{name}".encode()).hexdigest()


def registration_rows(
    catalog: DataFrame,
    trained: DataFrame,
    locations: dict[str, str],
    batch_id: str | None = None,
    kinds=("prophet", "xgboost"),
) -> DataFrame:
    """Rows to append for every region of ``trained`` (region, kind) that has all ``kinds``.

    Each gets version 1 + the highest version already recorded under exactly its name (repeated
    rows count once; gaps are not filled), a new run id and the registration time.
    """
    batch_id = batch_id or uuid.uuid4().hex
    complete = (
        trained.groupBy("region").agg(F.collect_set("kind").alias("kinds"))
        .where(F.size(F.array_intersect("kinds", F.array(*[F.lit(k) for k in kinds]))) == len(kinds))
        .select(F.col("region").cast("int").alias("region"))
    )
    wanted = complete.select("region", F.explode(F.array(*[F.lit(k) for k in kinds])).alias("kind"))
    wanted = wanted.withColumn("name", model_name(F.col("kind"), F.col("region")))
    current = catalog.where(F.col("version").isNotNull()).groupBy("name").agg(F.max("version").alias("top"))
    loc = F.create_map(*[x for k, v in locations.items() for x in (F.lit(k), F.lit(v))])
    out = wanted.join(current, "name", "left").select(
        F.md5(F.concat(F.lit(batch_id + "/"), F.col("name"))).alias("run_id"),
        "name",
        "kind",
        "region",
        (F.coalesce(F.col("top"), F.lit(0)) + 1).cast("int").alias("version"),
        F.concat(loc[F.col("kind")], F.lit("/region="), F.col("region").cast("string")).alias("location"),
        F.lit(time.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz").alias("created_at"),
    )
    return out


def incomplete_regions(trained: DataFrame, kinds=("prophet", "xgboost")) -> DataFrame:
    """Regions with some but not all model kinds; they are reported and not registered."""
    got = trained.groupBy("region").agg(F.collect_set("kind").alias("kinds"))
    return got.where(F.size(F.array_intersect("kinds", F.array(*[F.lit(k) for k in kinds]))) < len(kinds))


def preprocessor_rows(spark: SparkSession, locations: dict[str, str], batch_id: str | None = None) -> DataFrame:
    """Two unversioned rows recording the scaler and the clusterer."""
    batch_id = batch_id or uuid.uuid4().hex
    now = time.strftime("%Y-%m-%d %H:%M:%S")
    rows = [
        (_run_id(batch_id, "scaler_preprocessor"), "scaler_preprocessor", "scaler", None, None, locations["scaler"], now),
        (_run_id(batch_id, "kmeans_cluster_model"), "kmeans_cluster_model", "kmeans", None, None, locations["kmeans"], now),
    ]
    df = spark.createDataFrame(rows, "run_id string, name string, kind string, region int, version int, location string, created_at string")
    return df.withColumn("created_at", F.col("created_at").cast("timestamp_ntz"))
