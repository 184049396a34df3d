"""Every deterministic job against its reference SQL in DuckDB, on the smallest tables and on the
copy with nulls, repeated rows and repeated keys."""

import pytest

from regioncast.plans import jobs
from regioncast.plans import reference_sql as ref
from tests.compare import assert_same_rows, duck_frame

CHECKED = [
    "read_raw_trips", "bbox_filter", "fare_distance_filter", "ingest_clean_trips", "ingest_rejection_counts",
    "standardize_coords", "assign_regions", "hub_share_by_day", "bucket_counts", "dense_bucket_counts", "demand_series",
    "ewma_alpha_scores", "ewma_alpha_search", "ewma_smoothing", "series_preview", "lag_features", "rolling_stats",
    "calendar_features", "build_feature_splits", "causal_alpha_search", "causal_features", "month_split",
    "cutoff_split", "eligible_regions", "hourly_rollup", "stage_row_counts", "resolve_tree_params",
    "latest_model_versions", "region_model_pairs", "monthly_incremental_series",
]
KEYS = {"hub_share_by_day": ["day", "region"], "ewma_alpha_scores": ["region", "alpha"]}


@pytest.mark.parametrize("name", CHECKED)
def test_small_tables(spark, small_dir, name):
    expected = duck_frame(small_dir, getattr(ref, name.upper() + "_SQL"))
    assert_same_rows(getattr(jobs, name)(spark, small_dir), expected, key=KEYS.get(name))


@pytest.mark.parametrize("name", ["ingest_clean_trips", "ingest_rejection_counts", "demand_series", "build_feature_splits",
                                  "resolve_tree_params", "latest_model_versions", "region_model_pairs"])
def test_odd_rows(spark, odd_dir, name):
    expected = duck_frame(odd_dir, getattr(ref, name.upper() + "_SQL"))
    assert_same_rows(getattr(jobs, name)(spark, odd_dir), expected, key=KEYS.get(name))


def test_stage_text_roundtrip_is_exact(spark, small_dir):
    expected = duck_frame(small_dir, ref.BUILD_FEATURE_SPLITS_SQL)
    assert_same_rows(jobs.stage_csv_roundtrip(spark, small_dir), expected, rtol=0, atol=0)
