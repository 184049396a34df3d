"""Training and evaluation straight from monthly trip CSV files and the tuning study's CSV export."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regioncast import config
from regioncast.operators import boosting, cleaning, metrics, regions, series
from regioncast.plans import forecast as fc
from regioncast.plans import training
from regioncast.session import cut_lineage
from regioncast.sources.trips import read_trip_csv


def train_from_files(folder: str, tuning_csv: str, centres: DataFrame, scaler: DataFrame, work_dir: str, months=config.MONTHLY_FILES) -> DataFrame:
    """Train both models of every region on the monthly files in ``folder`` and score them on the test month.

    Only the files named in ``months`` are read; one that is missing fails the job. Models are saved under ``work_dir/models`` and the
    result as the table ``work_dir/metrics``: per scored region its cleaned trips, train and test rows, trees, error and rank.
    """
    spark = centres.sparkSession
    params = boosting.resolve_params(boosting.read_tuning_csv(spark, tuning_csv))
    trips = cleaning.clean_trips(read_trip_csv(spark, [f"{folder.rstrip('/')}/{name}" for name in months]))
    counts = cut_lineage(series.bucket_counts(regions.assign_regions(trips, centres, scaler)))
    splits = fc.feature_table(cut_lineage(series.impute_empty(series.densify(counts))))
    fitted = training.fit_summary(spark, training.train_models(splits, params, f"{work_dir}/models"), f"{work_dir}/models")
    (training.evaluate_models(splits, f"{work_dir}/models")
     .join(counts.groupBy("region").agg(F.sum("total_pickups").alias("trips")), "region")
     .join(metrics.split_sizes(splits).select("region", "train_rows", "test_rows"), "region")
     .join(fitted.select("region", "trees"), "region")
     .select("region", "trips", "train_rows", "test_rows", "trees", "mape", "rank").write.parquet(f"{work_dir}/metrics"))
    return spark.read.parquet(f"{work_dir}/metrics")
