"""The search for tree settings: the best of its trials wins, can be fitted again and never sees test rows."""

import pytest
from pyspark.sql import functions as F

from regioncast.operators import boosting, metrics
from regioncast.plans import forecast as fc
from regioncast.plans import tuning

CUTOFF = "2016-02-01 00:00:00"


@pytest.fixture(scope="module")
def splits(spark, small_dir):
    return fc.features_for(spark, small_dir).where("region in (3, 10)")


def test_first_trial_is_the_default_and_draws_repeat():
    trials = tuning.draw_trials(20)
    assert trials[0] == {"n_estimators": 300, "learning_rate": 0.05, "max_depth": 6}
    assert trials == tuning.draw_trials(20) and trials[:5] == tuning.draw_trials(5)


def test_winner_can_be_fitted_again(spark, splits, tmp_path):
    found = {r.region: r for r in tuning.tune_trees(splits, f"{tmp_path}/one", n_trials=3).collect()}
    trials = spark.read.parquet(f"{tmp_path}/one/trials").collect()
    assert len(trials) == 3 * len(found) == 6
    for region, best in found.items():
        assert best.best_value == min(t.value for t in trials if t.region == region) <= best.default_value

    rows = tuning.rows_to_search(splits, CUTOFF)
    settings = boosting.resolve_params(spark.read.parquet(f"{tmp_path}/one/tuning_results"))
    trees = boosting.fit_trees(rows.where("early"), settings)
    again = metrics.mape_by_region(boosting.score_trees(rows.where("not early"), trees)).collect()
    assert {r.region: r.mape for r in again} == pytest.approx({region: r.best_value for region, r in found.items()}, rel=1e-9)


def test_only_train_rows_of_regions_with_both_months_take_part(splits):
    bent = splits.withColumn("total_pickups", F.when(F.col("split") == "test", F.lit(7).cast("long")).otherwise(F.col("total_pickups")))
    late = bent.where(f"region = 10 or tpep_pickup_datetime >= timestamp_ntz'{CUTOFF}'")
    rows = tuning.rows_to_search(late, CUTOFF)
    assert [r.region for r in rows.select("region").distinct().collect()] == [10]
    assert rows.where("month(tpep_pickup_datetime) = 3").isEmpty()
