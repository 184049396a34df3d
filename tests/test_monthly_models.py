"""Seasonal models fitted from stored monthly sums equal fits to the full history. All counts are made up for the tests."""

import numpy as np
import pandas as pd
import pytest

from regioncast.operators import monthly_seasonal as ms
from regioncast.plans import jobs, monthly_models

HOURS = pd.date_range("2015-12-31 23:00", "2016-04-10 05:00", freq="h")


def full_fit(history: pd.DataFrame, ahead: pd.Series) -> np.ndarray:
    """Ridge regression on every earlier hour, written out plainly."""
    def columns(ds):
        x = (ds - pd.Timestamp("2016-01-01")).dt.total_seconds().to_numpy() / 86400
        bends = [np.maximum(x - (pd.Timestamp(m) - pd.Timestamp("2016-01-01")).days, 0) for m in ("2016-02-01", "2016-03-01", "2016-04-01")]
        waves = [f(2 * np.pi * k * x / p) for p, n in ((1, 4), (7, 3), (24, 10)) for k in range(1, n + 1) for f in (np.sin, np.cos)]
        return np.column_stack([np.ones(len(x)), x, *bends, *waves])

    a = columns(history["ds"])
    penalty = np.diag([0.0] + [1.0] * (a.shape[1] - 1))
    return columns(ahead) @ np.linalg.solve(a.T @ a + penalty, a.T @ history["y"].to_numpy(float))


def made(seed: int) -> pd.DataFrame:
    random = np.random.default_rng(seed)
    late = HOURS[HOURS >= "2016-02-20"]
    rows = [pd.DataFrame({"region": r, "ds": ds, "y": random.poisson(40 + 20 * np.sin(ds.hour / 4) + 5 * r)}) for r, ds in ((0, HOURS), (3, late))]
    return pd.concat(rows, ignore_index=True)


def check(found: pd.DataFrame, rows: pd.DataFrame) -> int:
    months, count = rows["ds"].dt.strftime("%Y-%m"), 0
    for (region, month), own in rows.groupby([rows["region"], months]):
        history = rows[(rows["region"] == region) & (months < month)]
        part = found[(found["region"] == region) & (found["ds"].dt.strftime("%Y-%m") == month)].sort_values("ds")
        if len(history) < 672:
            assert part.empty
            continue
        own, count = own.sort_values("ds"), count + len(own)
        assert part["ds"].tolist() == own["ds"].tolist() and part["y"].tolist() == own["y"].tolist()
        assert part["yhat"].to_numpy() == pytest.approx(full_fit(history, own["ds"]), rel=1e-6, abs=1e-6)
    assert len(found) == count
    return count


def test_months_added_in_any_order_or_again_give_the_full_fit(spark, tmp_path):
    schema = "region int, ds timestamp_ntz, y long"
    first, rows = made(1), made(2)
    month = lambda rows, m: spark.createDataFrame(rows[rows["ds"].dt.strftime("%Y-%m") == m], schema)
    for m, source in (("2016-02", first), ("2015-12", rows), ("2016-01", rows), ("2016-03", rows), ("2016-04", rows), ("2016-02", rows)):
        monthly_models.add_month(month(source, m), m, str(tmp_path))
    found = ms.forecast_hours(spark.createDataFrame(rows, schema), monthly_models.saved_models(spark, str(tmp_path))).toPandas()
    assert check(found, rows) > 0


def test_job_forecasts_each_month_from_earlier_ones(spark, small_dir):
    from regioncast.operators.series import hourly_rollup
    rows = hourly_rollup(jobs.demand_series(spark, small_dir)).toPandas()
    assert check(jobs.monthly_seasonal_refit(spark, small_dir).toPandas(), rows) > 0
