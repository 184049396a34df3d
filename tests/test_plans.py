"""Physical plans: filters and column pruning reach the scan, no row-at-a-time Python, windows are keyed."""

import re

import pytest

from regioncast.plans import forecast as fc
from regioncast.plans import jobs


def _plan(df) -> str:
    return df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_filters_and_columns_reach_the_parquet_scan(spark, small_dir):
    plan = _plan(jobs.bbox_filter(spark, small_dir))
    pushed = re.search(r"PushedFilters: \[(.*)\]", plan).group(1)
    assert "In(source_file" in pushed and "GreaterThanOrEqual(pickup_latitude,40.6)" in pushed
    assert "LessThanOrEqual(dropoff_longitude,-73.7)" in pushed
    read_schema = re.search(r"ReadSchema: struct<([^>]*)>", plan).group(1)
    assert "vendor_id" not in read_schema and "tip_amount" not in read_schema and "received_at" not in read_schema


@pytest.mark.parametrize("name", ["assign_regions", "bucket_counts", "demand_series", "lag_features",
                                  "rolling_stats", "ewma_alpha_search", "stage_row_counts"])
def test_no_row_at_a_time_python(spark, small_dir, name):
    plan = _plan(getattr(jobs, name)(spark, small_dir))
    assert "BatchEvalPython" not in plan


def test_trip_labelling_is_one_codegen_stage_with_partial_counts(spark, small_dir):
    plan = _plan(jobs.bucket_counts(spark, small_dir))
    assert "HashAggregate" in plan and "partial_count" in plan
    assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan


def _causal_feature_plan(spark, data_dir):
    demand = fc.demand_series(spark, data_dir)
    return fc.feature_table(demand, causal=True, persist=False)


@pytest.mark.parametrize("name", ["lag_features", "rolling_stats", "causal"])
def test_every_window_has_a_partition_key(spark, small_dir, name):
    df = _causal_feature_plan(spark, small_dir) if name == "causal" else getattr(jobs, name)(spark, small_dir)
    plan = _plan(df)
    specs = re.findall(r"windowspecdefinition\(([^,)]*)", plan)
    assert specs
    for first in specs:
        assert first.startswith("region"), first
