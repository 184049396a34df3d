"""Forecasts several buckets ahead: each prediction stands in for the count that the next one needs.

One grouped task holds a region's series and trees, which the time span bounds. All starting points of a region are
forecast together, step by step.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from regioncast.operators.smoothing import ewma

TS = "tpep_pickup_datetime"
WINDOW = 6


def deviation(window: np.ndarray) -> np.ndarray:
    """Sample deviation of each row of ``window``, updated value by value as the feature table's is."""
    mean, squares = np.zeros(len(window)), np.zeros(len(window))
    for i, value in enumerate(window.T, start=1):
        step = value - mean
        mean = mean + step / i
        squares = squares + step * (step - step / i)
    return np.sqrt(squares / (window.shape[1] - 1))


class Trees:
    """All trees of a region side by side, so that a few rows pass through every tree at once."""

    def __init__(self, nodes: pd.DataFrame):
        nodes = nodes.sort_values(["tree", "node"])
        tree = nodes["tree"].to_numpy()
        self.roots = np.flatnonzero(np.r_[True, tree[1:] != tree[:-1]])
        base = np.repeat(self.roots, np.diff(np.r_[self.roots, len(tree)]))
        self.feature, self.threshold, self.value = (nodes[c].to_numpy() for c in ("feature", "threshold", "value"))
        self.left, self.right = base + nodes["left"].to_numpy(), base + nodes["right"].to_numpy()

    def predict(self, rows: np.ndarray) -> np.ndarray:
        """The trees' summed output for every row; no feature may be missing."""
        out = np.empty(len(rows))
        for low in range(0, len(rows), 512):
            part = rows[low:low + 512]
            at = np.tile(self.roots, (len(part), 1))
            while (self.feature[at] >= 0).any():
                feature = self.feature[at]
                below = np.take_along_axis(part, np.maximum(feature, 0), axis=1) < self.threshold[at]
                at = np.where(feature < 0, at, np.where(below, self.left[at], self.right[at]))
            out[low:low + 512] = np.cumsum(self.value[at], axis=1)[:, -1]
        return out


def steps_ahead(trees: Trees, counts: np.ndarray, alpha: float, weekday: np.ndarray, trend: np.ndarray, starts: np.ndarray, steps: int) -> np.ndarray:
    """Predictions [step, start] for the buckets after each of ``starts``, the places of the last known counts.

    ``weekday`` and ``trend`` also cover buckets without a count. Steps beyond their end stay NaN.
    """
    recent = np.stack([counts[starts - back] for back in range(WINDOW - 1, -1, -1)], axis=1)
    smoothed = ewma(counts, alpha)[starts]
    found = np.full((steps, len(starts)), np.nan)
    for step in range(steps):
        at = starts + step + 1
        inside = np.flatnonzero(at < len(trend))
        at, last = at[inside], recent[inside]
        rows = np.column_stack([
            last[:, -1], last[:, -2], last[:, -3], last[:, -4], smoothed[inside], weekday[at],
            last[:, -3:].sum(axis=1) / 3, last.sum(axis=1) / 6, deviation(last[:, -3:]), deviation(last), trend[at]])
        found[step, inside] = trees.predict(rows)
        recent = np.column_stack([recent[:, 1:], found[step]])
        smoothed = alpha * found[step] + (1.0 - alpha) * smoothed
    return found


def forecast_ahead(series: DataFrame, trees: DataFrame, steps: int, only_last: bool = False) -> DataFrame:
    """(region, bucket start, step, prediction) for the wanted buckets of ``series``, from 1 to ``steps`` buckets ahead.

    ``series`` has a row per region and bucket, without gaps: total_pickups (null for buckets to come), best_alpha,
    day_of_week, prophet_trend and wanted. With ``only_last`` the forecasts start at the last count alone. A start needs
    six counts. Regions without trees give no rows.
    """
    n = series.sparkSession.sparkContext.defaultParallelism * 4
    columns = ["region", TS, "total_pickups", "best_alpha", "day_of_week", "prophet_trend", "wanted"]

    def run(rows: pd.DataFrame, nodes: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(TS)
        counts = rows["total_pickups"].dropna().to_numpy(np.float64)
        starts = np.arange(WINDOW - 1, len(counts))
        wanted = np.flatnonzero(rows["wanted"].to_numpy(bool))
        if only_last:
            starts = starts[-1:]
        elif len(wanted):
            starts = starts[(starts >= wanted[0] - steps) & (starts < wanted[-1])]
        if nodes.empty or not len(wanted) or not len(starts):
            return pd.DataFrame({"region": [], TS: pd.Series([], dtype="datetime64[ns]"), "step": [], "prediction": []})
        found = steps_ahead(Trees(nodes), counts, float(rows["best_alpha"].iloc[0]), rows["day_of_week"].to_numpy(np.float64),
                            rows["prophet_trend"].to_numpy(np.float64), starts, steps)
        step, start = np.nonzero(~np.isnan(found))
        at = starts[start] + step + 1
        keep = np.isin(at, wanted)
        return pd.DataFrame({"region": rows["region"].iloc[0], TS: rows[TS].to_numpy()[at[keep]], "step": step[keep] + 1,
                             "prediction": found[step[keep], start[keep]]})

    left = series.select(*columns).repartition(n, "region")
    return left.groupBy("region").cogroup(trees.repartition(n, "region").groupBy("region")).applyInPandas(
        run, f"region int, {TS} timestamp_ntz, step int, prediction double")
