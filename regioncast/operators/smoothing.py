"""Exponential smoothing per region and the search for each region's smoothing factor.

The recurrence s0 = y0, st = a*yt + (1-a)*s(t-1) has no window-frame form, but it can be cut anywhere: over a stretch of n rows
it is the linear map s -> end + (1-a)^n * (s - first), where end is what the rows alone lead to from their first value.
A series is therefore cut into stretches of four weeks, which many tasks work on at once. A first pass finds every stretch's
map, the maps are applied in order of time to find where each stretch starts, and a second pass runs the recurrence inside
the stretches. A task never holds more than one stretch, however long the series is. All smoothing factors of the grid go
through together as a vector.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regioncast import config
from regioncast.functions import alpha_grid

TS = "tpep_pickup_datetime"
STRETCH_DAYS = 28


def ewma_matrix(y: np.ndarray, alphas: np.ndarray, before: np.ndarray | None = None) -> np.ndarray:
    """EWMA of ``y`` for every alpha at once: shape (len(y), len(alphas)).

    ``before`` holds the smoothed values of the row before ``y``; without it the series starts at its first value.
    """
    out = np.empty((len(y), len(alphas)), dtype=np.float64)
    keep = 1.0 - alphas
    for t, value in enumerate(y):
        before = np.full(len(alphas), float(value)) if before is None else alphas * value + keep * before
        out[t] = before
    return out


def ewma(y: np.ndarray, alpha: float, before: float | None = None) -> np.ndarray:
    start = None if before is None else np.array([before])
    return ewma_matrix(np.asarray(y, dtype=np.float64), np.array([alpha]), start)[:, 0]


def ape(y: np.ndarray, p: np.ndarray, eps: float = config.APE_EPS) -> np.ndarray:
    return np.abs(y - p) / np.maximum(np.abs(y), eps)


def _stretches(series: DataFrame, key: str, ts: str, days: int) -> DataFrame:
    """``series`` with the number of each row's stretch of time, partitioned by key and stretch.

    The partition count is fixed, so adaptive execution does not merge the stretches of a small series into one Python task.
    """
    number = F.floor(F.datediff(F.col(ts), F.lit("1970-01-01")) / F.lit(days)).cast("int")
    return series.withColumn("_stretch", number).repartition(series.sparkSession.sparkContext.defaultParallelism * 2, key, "_stretch")


def _starts(stretches: DataFrame, alphas: np.ndarray, key: str, ts: str, value: str) -> DataFrame:
    """Per key and stretch: the smoothed values of the row before it, one for each alpha; null for a key's first stretch."""

    def as_map(rows: pd.DataFrame) -> pd.DataFrame:
        y = rows.sort_values(ts)[value].to_numpy(np.float64)
        return pd.DataFrame({key: rows[key].iloc[:1], "_stretch": rows["_stretch"].iloc[:1], "first": y[:1], "size": [len(y)],
                             "end": [ewma_matrix(y, alphas)[-1]]})

    def in_order(maps: pd.DataFrame) -> pd.DataFrame:
        maps = maps.sort_values("_stretch")
        before, starts = np.full(len(alphas), maps["first"].iloc[0]), []
        for first, size, end in zip(maps["first"], maps["size"], maps["end"], strict=True):
            starts.append(before if starts else None)
            before = end + (1.0 - alphas) ** size * (before - first)
        return maps[[key, "_stretch"]].assign(before=starts)

    maps = stretches.select(key, "_stretch", ts, value).groupBy(key, "_stretch").applyInPandas(
        as_map, f"{key} int, _stretch int, first double, size long, end array<double>")
    return maps.groupBy(key).applyInPandas(in_order, f"{key} int, _stretch int, before array<double>")


def alpha_scores(
    series: DataFrame,
    alphas: list[float] | None = None,
    causal: bool = False,
    key: str = "region",
    ts: str = TS,
    value: str = "total_pickups",
    days: int = STRETCH_DAYS,
) -> DataFrame:
    """MAPE of the smoothed series for every alpha and key, the first row of each key skipped.

    With ``causal=False`` each count is compared with the smoothed value at its own row (the value
    that has just absorbed it); with ``causal=True`` with the smoothed value of the row before,
    a one-step-ahead forecast. Keys with a single row get no scores.
    """
    grid = np.array(alphas or alpha_grid(), dtype=np.float64)
    stretches = _stretches(series.select(key, ts, value), key, ts, days)

    def errors(rows: pd.DataFrame, start: pd.DataFrame) -> pd.DataFrame:
        y = rows.sort_values(ts)[value].to_numpy(np.float64)
        before = start["before"].iloc[0]
        smoothed = ewma_matrix(y, grid, before)
        if before is None:
            y, earlier, smoothed = y[1:], smoothed[:-1], smoothed[1:]
        else:
            earlier = np.vstack([before, smoothed[:-1]])
        total = ape(y[:, None], earlier if causal else smoothed).sum(axis=0)
        return pd.DataFrame({key: rows[key].iloc[0], "alpha": grid, "total": total, "compared": len(y)})

    parts = stretches.groupBy(key, "_stretch").cogroup(_starts(stretches, grid, key, ts, value).groupBy(key, "_stretch")).applyInPandas(
        errors, f"{key} int, alpha double, total double, compared long")
    return (parts.groupBy(key, "alpha").agg(F.sum("total").alias("total"), F.sum("compared").alias("compared"))
            .where("compared > 0").select(key, "alpha", (F.col("total") / F.col("compared")).alias("mape")))


def best_alpha(scores: DataFrame, key: str = "region") -> DataFrame:
    """Per key the alpha with the lowest mape; a tie goes to the smallest alpha."""
    best = F.min(F.struct(F.col("mape"), F.col("alpha"))).alias("b")
    return scores.groupBy(key).agg(best).select(key, F.col("b.alpha").alias("best_alpha"), F.col("b.mape").alias("best_mape"))


def smooth(
    series: DataFrame,
    alphas: DataFrame,
    key: str = "region",
    ts: str = TS,
    value: str = "total_pickups",
    out: str = "avg_pickups",
    days: int = STRETCH_DAYS,
) -> DataFrame:
    """Add the EWMA of ``value`` with each key's ``best_alpha`` (keys without one drop).

    The alpha table has one row per key, so it is collected and travels with the functions.
    """
    chosen = {r[key]: r["best_alpha"] for r in alphas.select(key, "best_alpha").collect()}
    grid = np.array(sorted(set(chosen.values())), dtype=np.float64)
    stretches = _stretches(series.where(F.col(key).isin(list(chosen))), key, ts, days)
    names = series.columns

    def run(rows: pd.DataFrame, start: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(ts)
        alpha, before = chosen[rows[key].iloc[0]], start["before"].iloc[0]
        known = None if before is None else before[np.searchsorted(grid, alpha)]
        return rows[names].assign(**{out: ewma(rows[value].to_numpy(np.float64), alpha, known)})

    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in series.schema.fields] + [f"{out} double"])
    return stretches.groupBy(key, "_stretch").cogroup(_starts(stretches, grid, key, ts, value).groupBy(key, "_stretch")).applyInPandas(run, schema)
