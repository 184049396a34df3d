"""The forecasting dataflow from trip records to the split feature table, over a folder of tables.

``data_dir`` holds one Parquet table per name (``trips``, ``region_centers``, ``coord_scaler``,
``tuning_results``, ``model_registry``). Each function returns a lazy DataFrame; the demand series,
which several later stages read, is materialised once in the shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from regioncast import config
from regioncast.operators import cleaning, features, regions, series, smoothing
from regioncast.session import cut_lineage
from regioncast.sources.trips import read_raw_trips


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def raw_trips(spark: SparkSession, data_dir: str, source_files=config.MONTHLY_FILES, keep_source: bool = False) -> DataFrame:
    return read_raw_trips(spark, f"{data_dir.rstrip('/')}/trips.parquet", source_files, keep_source=keep_source)


def cleaned_trips(spark: SparkSession, data_dir: str, source_files=config.MONTHLY_FILES) -> DataFrame:
    return cleaning.clean_trips(raw_trips(spark, data_dir, source_files))


def saved_regions(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """(centres, scaler) saved by an earlier clustering run."""
    return table(spark, data_dir, "region_centers"), table(spark, data_dir, "coord_scaler")


def assigned_trips(spark: SparkSession, data_dir: str, centres: DataFrame | None = None, scaler: DataFrame | None = None) -> DataFrame:
    if centres is None or scaler is None:
        centres, scaler = saved_regions(spark, data_dir)
    return regions.assign_regions(cleaned_trips(spark, data_dir), centres, scaler)


def demand_from_assigned(assigned: DataFrame, fill: int = config.EMPTY_FILL, persist: bool = True) -> DataFrame:
    """Bucket counts -> gap-free grid -> imputation, materialised when ``persist``."""
    dense = series.densify(series.bucket_counts(assigned))
    out = series.impute_empty(dense, fill=fill)
    return cut_lineage(out) if persist else out


def demand_series(spark: SparkSession, data_dir: str, centres=None, scaler=None, fill: int = config.EMPTY_FILL) -> DataFrame:
    return demand_from_assigned(assigned_trips(spark, data_dir, centres, scaler), fill=fill)


def smoothed_series(demand: DataFrame, causal: bool = False) -> tuple[DataFrame, DataFrame]:
    """(series with avg_pickups at each region's best alpha, best alpha per region)."""
    best = cut_lineage(smoothing.best_alpha(smoothing.alpha_scores(demand, causal=causal)))
    return smoothing.smooth(demand, best), best


def feature_splits(smoothed: DataFrame, causal: bool = False, persist: bool = True) -> DataFrame:
    """Feature rows with the month split applied; materialised when ``persist``."""
    out = features.month_split(features.feature_rows(smoothed, causal=causal))
    return cut_lineage(out) if persist else out


def feature_table(demand: DataFrame, causal: bool = False, persist: bool = True) -> DataFrame:
    """The split feature table of a demand series."""
    return feature_splits(smoothed_series(demand, causal)[0], causal, persist)


def features_for(spark: SparkSession, data_dir: str, causal: bool = False) -> DataFrame:
    return feature_table(demand_series(spark, data_dir), causal=causal)
