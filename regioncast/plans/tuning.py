"""Searches each region's boosted-tree settings on past months and exports the winners as the table that training reads.

A trial is one choice of settings. All regions try the same seeded choices, and every pair of region and trial is a group of its own, so that
the search spreads over as many tasks as there are pairs. Test rows take no part.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regioncast import config
from regioncast.operators import booster, boosting, seasonal, series
from regioncast.plans import training

TS = "tpep_pickup_datetime"
#: Ranges that trials draw from; the learning rate is drawn evenly on a logarithmic scale.
TREES, DEPTHS, RATES = (80, 260), (4, 8), (0.04, 0.2)
OPTIONAL = {"subsample": (0.7, 1.0), "colsample_bytree": (0.7, 1.0), "min_child_weight": (1.0, 5.0), "reg_lambda": (0.1, 2.0)}


def draw_trials(count: int, seed: int = config.SEED) -> list[dict]:
    """``count`` choices of settings: first the defaults, then seeded draws, each of which leaves about half of OPTIONAL as it is."""
    rng = np.random.default_rng(seed)
    trials = [dict(config.DEFAULT_TREE_PARAMS)]
    while len(trials) < count:
        own = {
            "n_estimators": int(rng.integers(TREES[0], TREES[1] + 1)),
            "learning_rate": round(math.exp(rng.uniform(*np.log(RATES))), 4),
            "max_depth": int(rng.integers(DEPTHS[0], DEPTHS[1] + 1)),
        }
        draws = {name: round(rng.uniform(*span), 3) for name, span in OPTIONAL.items()}
        trials.append(own | {name: value for name, value in draws.items() if rng.random() < 0.5})
    return trials[:count]


def rows_to_search(splits: DataFrame, cutoff: str) -> DataFrame:
    """Train rows of the regions that have some before and some from ``cutoff`` on, with the seasonal forecast fitted to the early ones.

    ``early`` marks the rows to fit.
    """
    rows = splits.where("split = 'train'").withColumn("early", F.col(TS) < F.lit(cutoff).cast("timestamp_ntz"))
    both = rows.groupBy("region").agg(F.count_distinct("early").alias("kinds")).where("kinds = 2").select("region")
    rows = rows.join(F.broadcast(both), "region", "left_semi")
    return training.with_trend(rows, seasonal.fit_seasonal(series.hourly_rollup(rows.where("early"))))


def score_trials(rows: DataFrame, trials: list[dict], seed: int = config.SEED) -> DataFrame:
    """(region, trial, value): the mean absolute percentage error on later rows of trees fitted to the early ones."""
    features = list(config.TREE_FEATURES)

    def score(group: pd.DataFrame) -> pd.DataFrame:
        region, trial = int(group["region"].iloc[0]), int(group["trial"].iloc[0])
        group = group.sort_values(TS, kind="stable")
        early = group["early"].to_numpy(bool)
        x, y = group[features].to_numpy(np.float64), group[config.TARGET].to_numpy(np.float64)
        nodes, _, _ = booster.fit(x[early], y[early], seed=seed, **boosting.booster_settings(trials[trial]))
        error = np.abs(y[~early] - booster.predict(nodes, x[~early])) / np.maximum(np.abs(y[~early]), config.APE_EPS)
        return pd.DataFrame({"region": [region], "trial": [trial], "value": [float(error.mean())]})

    tried = rows.select("region", TS, "early", config.TARGET, *features).withColumn("trial", F.explode(F.sequence(F.lit(0), F.lit(len(trials) - 1))))
    # A fixed number of partitions is never coalesced, so that the groups, small in bytes but slow to fit, stay spread out.
    spread = tried.repartition(config.N_REGIONS * len(trials) // 4 + 1, "region", "trial")
    return spread.groupBy("region", "trial").applyInPandas(score, "region int, trial int, value double")


def tune_trees(splits: DataFrame, work_dir: str, cutoff: str = "2016-02-01 00:00:00", n_trials: int = 20, seed: int = config.SEED) -> DataFrame:
    """Per region, the best of ``n_trials`` settings: region, best_params, best_value, n_trials and the value of the defaults.

    Every trial is kept in the table ``work_dir/trials``. The winners are exported as ``work_dir/tuning_results``, with the columns that
    training reads. Of equally good trials the earlier wins. No region with rows on both sides of ``cutoff`` gives no rows.
    """
    spark, trials = splits.sparkSession, draw_trials(n_trials, seed)
    names = spark.createDataFrame([(i, str(trial)) for i, trial in enumerate(trials)], "trial int, params string")
    score_trials(rows_to_search(splits, cutoff), trials, seed).join(F.broadcast(names), "trial").write.parquet(f"{work_dir}/trials")
    best = spark.read.parquet(f"{work_dir}/trials").groupBy("region").agg(
        F.min(F.struct("value", "trial", "params")).alias("best"), F.min_by("value", "trial").alias("default_value"))
    found = best.select("region", F.col("best.params").alias("best_params"), F.col("best.value").alias("best_value"), F.lit(len(trials)).alias("n_trials"), "default_value")
    export = found.select(F.col("region").cast("long").alias("row_index"), "region", "best_params", "best_value", "n_trials",
                          F.current_timestamp().cast("timestamp_ntz").alias("finished_at"))
    export.write.parquet(f"{work_dir}/tuning_results")
    return found
