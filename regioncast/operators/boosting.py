"""Boosted regression trees per region: settings from tuning results, grouped fitting, scoring.

Fitting runs ``regioncast.operators.booster`` in one grouped task per region (a region's training
rows are bounded by its time span, 96 a day). The fitted trees are rows of a node table keyed by
region; scoring co-groups rows and trees by region, so the trees of one region meet only that
region's rows.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from regioncast import config
from regioncast.operators import booster

PARAM_COLUMNS = tuple(config.TREE_PARAM_TYPES)
TUNING_COLUMNS = {"row_index": "long", "region": "int", "best_params": "string"}
NODE_SCHEMA = (
    "region int, tree int, node int, feature int, threshold double, left int, right int, "
    "default_left boolean, value double"
)


def _spread(df: DataFrame) -> int:
    """Partitions for per-region grouped work: enough that regions rarely share a task."""
    return max(df.sparkSession.sparkContext.defaultParallelism * 4, config.N_REGIONS)


def resolve_params(tuning: DataFrame, n_regions: int = config.N_REGIONS, defaults=config.DEFAULT_TREE_PARAMS) -> DataFrame:
    """One settings row per region 0..n_regions-1.

    A region's row with the lowest row_index wins (source 'tuned'); each setting is the cell's value
    for that key, null when absent. A region without rows gets ``defaults`` (source 'default').
    A cell that does not parse, or holds an unknown key, fails the job when the result is computed.
    """
    spark = tuning.sparkSession
    parsed = tuning.where(F.col("region").between(0, n_regions - 1)).select(
        "region", "row_index", "best_params",
        F.from_json(F.col("best_params").cast("string"), T.MapType(T.StringType(), T.DoubleType())).alias("p"),
    )
    known = F.array(*[F.lit(k) for k in PARAM_COLUMNS])
    unknown = F.filter(F.map_keys("p"), lambda k: ~F.array_contains(known, k))
    checked = parsed.withColumn(
        "p",
        F.when(F.col("p").isNull(), F.raise_error(F.concat(F.lit("unparseable tree settings: "), F.col("best_params"))))
        .when(F.size(unknown) > 0, F.raise_error(F.concat(F.lit("unknown tree setting in: "), F.col("best_params"))))
        .otherwise(F.col("p")),
    )
    first = checked.groupBy("region").agg(F.min_by("p", "row_index").alias("p"))
    regions = spark.range(n_regions).select(F.col("id").cast("int").alias("region"))
    out = regions.join(F.broadcast(first), "region", "left")
    cols = [F.col("region"), F.when(F.col("p").isNull(), F.lit("default")).otherwise(F.lit("tuned")).alias("source")]
    for name, typ in config.TREE_PARAM_TYPES.items():
        tuned = F.col("p")[name]
        if typ == "int":
            tuned = F.round(tuned).cast("int")
        default = F.lit(defaults.get(name)).cast(typ)
        cols.append(F.when(F.col("p").isNull(), default).otherwise(tuned).alias(name))
    return out.select(*cols)


def read_tuning_csv(spark: SparkSession, path: str) -> DataFrame:
    """The tuning study's export: region, row_index and best_params, bound by header name; a missing column fails.

    Fields are quoted where they hold commas, and quotes inside them are doubled.
    """
    raw = spark.read.option("header", True).option("escape", '"').csv(path)
    missing = [c for c in TUNING_COLUMNS if c not in raw.columns]
    if missing:
        raise ValueError(f"tuning file {path} lacks columns: {missing}")
    return raw.select(*[F.col(c).cast(t).alias(c) for c, t in TUNING_COLUMNS.items()])


def booster_settings(row: dict) -> dict:
    """Settings for the booster: absent ones take the booster's own defaults."""
    out = {}
    for name in PARAM_COLUMNS:
        v = row.get(name)
        if v is None or (isinstance(v, float) and np.isnan(v)):
            v = config.BOOSTER_DEFAULTS[name]
        out[name] = int(v) if config.TREE_PARAM_TYPES[name] == "int" else float(v)
    return out


def fit_trees(
    rows: DataFrame,
    params: DataFrame,
    features=config.TREE_FEATURES,
    target: str = config.TARGET,
    key: str = "region",
    ts: str = "tpep_pickup_datetime",
    seed: int = config.SEED,
) -> DataFrame:
    """Tree nodes per region fitted to ``rows`` (one group per region, rows ordered by time).

    The settings table has one row per region, so it is collected (bounded by the region count)
    and handed to the tasks with the function.
    """
    settings = {int(r[key]): booster_settings(r.asDict()) for r in params.collect()}
    feats = list(features)

    def fit_group(pdf: pd.DataFrame) -> pd.DataFrame:
        region = int(pdf[key].iloc[0])
        pdf = pdf.sort_values(ts, kind="stable")
        X = pdf[feats].to_numpy(dtype=np.float64)
        y = pdf[target].to_numpy(dtype=np.float64)
        opts = settings.get(region) or booster_settings(config.DEFAULT_TREE_PARAMS)
        nodes, _, _ = booster.fit(X, y, seed=seed, **opts)
        nodes.insert(0, key, np.int32(region))
        return nodes

    # A fixed partition count is never coalesced by adaptive execution, and range bounds give each
    # region its own task, so regions fit in parallel instead of sharing one or two merged tasks.
    spread = rows.select(key, ts, target, *feats).repartitionByRange(_spread(rows), key)
    return spread.groupBy(key).applyInPandas(fit_group, schema=NODE_SCHEMA)


def score_trees(
    rows: DataFrame,
    trees: DataFrame,
    features=config.TREE_FEATURES,
    key: str = "region",
    out: str = "prediction",
    keep: tuple[str, ...] = ("tpep_pickup_datetime", "total_pickups"),
) -> DataFrame:
    """Each row's prediction by its region's saved trees; regions without trees give no rows."""
    feats = list(features)
    keep = [c for c in keep if c != key]
    row_cols = [key, *keep, *[f for f in feats if f not in keep]]
    n = _spread(rows)
    left = rows.select(*row_cols).repartition(n, key)
    right = trees.select(F.col(key).alias("_tree_region"), "tree", "node", "feature", "threshold", "left", "right", "default_left", "value")
    right = right.repartition(n, "_tree_region")
    schema_fields = [left.schema[c] for c in [key, *keep]] + [T.StructField(out, T.DoubleType())]
    schema = T.StructType(schema_fields)

    def score(lp: pd.DataFrame, tp: pd.DataFrame) -> pd.DataFrame:
        if lp.empty or tp.empty:
            return pd.DataFrame({f.name: pd.Series([], dtype=object) for f in schema_fields})
        pred = booster.predict(tp, lp[feats].to_numpy(dtype=np.float64))
        res = lp[[key, *keep]].copy()
        res[out] = pred
        return res

    return left.groupBy(key).cogroup(right.groupBy("_tree_region")).applyInPandas(score, schema=schema)
