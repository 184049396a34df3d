"""Pickup regions: coordinate scaler, k-means centres and nearest-centre labelling.

Only model-sized data reaches Spark's driver here: the two scaler rows and the k centres. Labelling is
one function over Arrow batches that holds the centres as data (no join, no shuffle), so a hot pickup
spot never concentrates rows in one task.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from multiprocessing.pool import ThreadPool

import numpy as np
import pandas as pd
from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from regioncast import config

POINT_COLUMNS = ("pickup_longitude", "pickup_latitude")

SCALER_SCHEMA = T.StructType(
    [
        T.StructField("feature", T.StringType()),
        T.StructField("mean", T.DoubleType()),
        T.StructField("scale", T.DoubleType()),
        T.StructField("n_samples_seen", T.LongType()),
    ]
)
CENTRES_SCHEMA = T.StructType(
    [
        T.StructField("region", T.IntegerType()),
        T.StructField("center_lon", T.DoubleType()),
        T.StructField("center_lat", T.DoubleType()),
    ]
)


def fit_scaler(points: DataFrame, columns=POINT_COLUMNS) -> DataFrame:
    """Mean and population standard deviation per column (scale 1 for a constant column), one pass."""
    aggs = [F.count(F.lit(1)).alias("n")]
    for i, c in enumerate(columns):
        aggs += [F.avg(c).alias(f"m{i}"), F.stddev_pop(c).alias(f"s{i}")]
    stats = points.agg(*aggs)
    rows = [
        F.struct(
            F.lit(c).alias("feature"),
            F.col(f"m{i}").alias("mean"),
            F.when(F.col(f"s{i}") == 0, F.lit(1.0)).otherwise(F.col(f"s{i}")).alias("scale"),
            F.col("n").cast("long").alias("n_samples_seen"),
        )
        for i, c in enumerate(columns)
    ]
    return stats.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def scaler_params(scaler: DataFrame, columns=POINT_COLUMNS) -> list[tuple[float, float]]:
    """(mean, scale) per column from a scaler table (two rows)."""
    got = {r["feature"]: (float(r["mean"]), float(r["scale"])) for r in scaler.select("feature", "mean", "scale").collect()}
    missing = [c for c in columns if c not in got]
    if missing:
        raise ValueError(f"scaler table lacks features {missing}")
    return [got[c] for c in columns]


def standardized(points: DataFrame, scaler: DataFrame, columns=POINT_COLUMNS, out=("z_lon", "z_lat")) -> DataFrame:
    """Add z-score columns (x - mean) / scale."""
    params = scaler_params(scaler, columns)
    return points.withColumns({o: (F.col(c) - F.lit(m)) / F.lit(s) for o, c, (m, s) in zip(out, columns, params)})


def centres_in_z(centres: DataFrame, scaler: DataFrame) -> list[tuple[int, float, float]]:
    """Centres as (region, z_lon, z_lat) in order of region, collected: one row per region."""
    (m_lon, s_lon), (m_lat, s_lat) = scaler_params(scaler)
    rows = centres.select("region", "center_lon", "center_lat").collect()
    return sorted(
        (int(r["region"]), (float(r["center_lon"]) - m_lon) / s_lon, (float(r["center_lat"]) - m_lat) / s_lat)
        for r in rows
    )


def nearest_centre(zc: list[tuple[int, float, float]], z_lon: Column, z_lat: Column) -> Column:
    """Id of the nearest centre in z-space; an exact tie goes to the lower id.

    The centres are data of one function over Arrow batches, so no generated code grows with their number.
    """
    ids, x, y = (np.array(v) for v in zip(*sorted(zc)))

    @F.pandas_udf("int")
    def nearest(lon: pd.Series, lat: pd.Series) -> pd.Series:
        out = np.empty(len(lon), np.int32)
        step = max(1, (1 << 20) // len(ids))
        for low in range(0, len(lon), step):
            dx = lon.to_numpy()[low:low + step, None] - x
            dy = lat.to_numpy()[low:low + step, None] - y
            out[low:low + step] = ids[np.argmin(dx * dx + dy * dy, axis=1)]
        return pd.Series(out)

    return nearest(z_lon, z_lat)


def assign_regions(trips: DataFrame, centres: DataFrame, scaler: DataFrame, out: str = "region") -> DataFrame:
    """Label each trip with its nearest region centre, in z-space of the scaler."""
    zc = centres_in_z(centres, scaler)
    (m_lon, s_lon), (m_lat, s_lat) = scaler_params(scaler)
    z_lon = (F.col("pickup_longitude") - F.lit(m_lon)) / F.lit(s_lon)
    z_lat = (F.col("pickup_latitude") - F.lit(m_lat)) / F.lit(s_lat)
    return trips.withColumn(out, nearest_centre(zc, z_lon, z_lat).cast("int"))


def _centres_frame(spark: SparkSession, rows: list[tuple[int, float, float]]) -> DataFrame:
    return spark.createDataFrame(rows, CENTRES_SCHEMA)


def degrees(z: list[tuple[float, float]], scaler: DataFrame) -> list[tuple[float, float]]:
    (m_lon, s_lon), (m_lat, s_lat) = scaler_params(scaler)
    return [(x * s_lon + m_lon, y * s_lat + m_lat) for x, y in z]


def number_by_position(spark: SparkSession, centres_deg: list[tuple[float, float]]) -> DataFrame:
    """Number centres 0..k-1 by (lon, lat) ascending, so ids are stable across fits."""
    ordered = sorted(centres_deg)
    return _centres_frame(spark, [(i, float(lon), float(lat)) for i, (lon, lat) in enumerate(ordered)])


def _at_once(spark: SparkSession, tasks: list[Callable]) -> list:
    """Results of independent tasks whose Spark jobs run side by side."""
    with ThreadPool(len(tasks)) as pool:
        return pool.map(lambda task: task(), [inheritable_thread_target(spark)(task) for task in tasks])


def fit_regions(
    trips: DataFrame,
    scaler: DataFrame,
    k: int = config.N_REGIONS,
    seed: int = config.SEED,
    n_init: int = 3,
    max_iter: int = 40,
    tol: float = 1e-6,
) -> DataFrame:
    """Learn k centres under the k-means objective on the standardised pickup points.

    MLlib's k-means|| chooses ``n_init`` starts among all points (seeds ``seed``, ``seed + 1``, ...). Each settles by Lloyd
    steps over map cells, which look at single trips only beside borders. The fit with the lowest cost wins, the first on a tie.
    The result is returned in degrees and numbered by (lon, lat).
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    from regioncast.operators import refinement

    z = standardized(trips.select(*POINT_COLUMNS), scaler).select("z_lon", "z_lat")
    vec = VectorAssembler(inputCols=["z_lon", "z_lat"], outputCol="features").transform(z).select("features")
    vec = vec.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        choose = lambda i: np.array(KMeans(k=k, seed=seed + i, maxIter=0, initMode="k-means||").fit(vec).clusterCenters())
        starts = _at_once(trips.sparkSession, [partial(choose, i) for i in range(max(1, n_init))])
    finally:
        vec.unpersist()
    points = refinement.by_cell(trips, scaler).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        cells = refinement.cell_sums(points).toPandas()
        fits = _at_once(trips.sparkSession, [partial(refinement.settle, points, cells, start, max_iter, tol) for start in starts])
    finally:
        points.unpersist()
    best = min(fits, key=lambda fit: fit[3])
    return number_by_position(trips.sparkSession, degrees(best[0].tolist(), scaler))


def kmeans_cost(trips: DataFrame, centres: DataFrame, scaler: DataFrame) -> float:
    """Sum of squared z-space distances of the trips to their nearest centre."""
    zc = centres_in_z(centres, scaler)
    z = standardized(trips.select(*POINT_COLUMNS), scaler)
    d = F.array_min(
        F.array(*[(F.col("z_lon") - cx) ** 2 + (F.col("z_lat") - cy) ** 2 for _, cx, cy in zc])
    )
    return float(z.agg(F.sum(d)).first()[0] or 0.0)
