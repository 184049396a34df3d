"""Seasonal models that grow month by month, from stored sums of products.

Hourly counts are fitted by ridge regression on a trend that may bend at every month start, and on daily, weekly and
24-day waves. Inside one month every bend is a straight line, so a month's sums of products over (1, days into the month, waves)
hold all that any later fit needs: they are shifted to the later model's columns and added up. No earlier hour is read again.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regioncast.operators.seasonal import epoch_days, epoch_days_col

ORIGIN = np.datetime64("2016-01-01")
#: (period in days, number of harmonics)
WAVES = ((1, 4), (7, 3), (24, 10))
PACES = [2 * math.pi * k / period for period, most in WAVES for k in range(1, most + 1)]
MIN_HOURS = 672
SUMS_SCHEMA = "region int, month string, hours long, products array<double>, totals array<double>"
MODEL_SCHEMA = ("region int, month string, hours long, level double, slope double, bends array<struct<at:double,weight:double>>, "
                "waves array<struct<pace:double,sine:double,cosine:double>>")


def month_of(ds: str) -> Column:
    """The month of a time as yyyy-MM."""
    return F.date_format(ds, "yyyy-MM")


def _day(month: str) -> float:
    """Days from the origin to the start of a month."""
    return float((np.datetime64(month, "D") - ORIGIN).astype(int))


def next_month(month: str) -> str:
    return str(np.datetime64(month, "M") + 1)


def month_sums(hours: DataFrame) -> DataFrame:
    """Sums of products of ``hours`` (region, ds, y) by region and month; a group has at most the hours of one month."""
    origin = float(ORIGIN.astype(int))

    def add_up(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        days = epoch_days(rows["ds"].to_numpy()) - origin
        angles = days[:, None] * np.array(PACES)
        base = np.column_stack([np.ones(len(days)), days - _day(key[1]), np.sin(angles), np.cos(angles)])
        return pd.DataFrame({"region": [key[0]], "month": [key[1]], "hours": [len(rows)],
                             "products": [(base.T @ base).ravel()], "totals": [base.T @ rows["y"].to_numpy(float)]})

    return hours.select("region", "ds", "y", month_of("ds").alias("month")).groupBy("region", "month").applyInPandas(add_up, SUMS_SCHEMA)


def fit_months(sums: DataFrame, months: list[str], min_hours: int = MIN_HOURS) -> DataFrame:
    """For each of ``months`` and each region with ``min_hours`` earlier hours: the model fitted to all of these."""
    size = 2 + 2 * len(PACES)

    def fit(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        bends = [_day(str(m)) for m in np.arange(ORIGIN.astype("datetime64[M]") + 1, np.datetime64(key[1], "M"))]
        columns = 2 + len(bends) + size - 2
        products, totals = np.diag([0.0] + [1.0] * (columns - 1)), np.zeros(columns)
        for row in rows.itertuples():
            start, shift = _day(row.month), np.zeros((size, columns))
            shift[0, 0] = shift[1, 1] = 1
            shift[0, 1] = start
            for i, bend in enumerate(bends, 2):
                if start >= bend:
                    shift[:2, i] = start - bend, 1
            shift[2:, 2 + len(bends):] = np.eye(size - 2)
            products += shift.T @ np.reshape(row.products, (size, size)) @ shift
            totals += shift.T @ row.totals
        weights = np.linalg.solve(products, totals)
        sines, cosines = weights[2 + len(bends):].reshape(2, -1)
        return pd.DataFrame({
            "region": [key[0]], "month": [key[1]], "hours": [int(rows["hours"].sum())], "level": [weights[0]], "slope": [weights[1]],
            "bends": [[{"at": at, "weight": w} for at, w in zip(bends, weights[2:], strict=False)]],
            "waves": [[{"pace": p, "sine": s, "cosine": c} for p, s, c in zip(PACES, sines, cosines, strict=True)]]})

    earlier = F.filter(F.array(*map(F.lit, months)), lambda m: m > F.col("month"))
    pairs = sums.withColumn("later", F.explode(earlier))
    enough = pairs.groupBy("region", "later").agg(F.sum("hours").alias("known")).where(F.col("known") >= min_hours)
    return pairs.join(enough, ["region", "later"]).groupBy("region", "later").applyInPandas(fit, MODEL_SCHEMA)


def forecast_hours(hours: DataFrame, models: DataFrame) -> DataFrame:
    """(region, ds, y, yhat) for the ``hours`` whose region and month have a model."""
    x = F.col("x")
    bends = F.aggregate("bends", F.lit(0.0), lambda sum_, b: sum_ + b["weight"] * F.greatest(x - b["at"], F.lit(0.0)))
    waves = F.aggregate("waves", F.lit(0.0), lambda sum_, w: sum_ + w["sine"] * F.sin(w["pace"] * x) + w["cosine"] * F.cos(w["pace"] * x))
    days = epoch_days_col("ds") - F.lit(float(ORIGIN.astype(int)))
    return (hours.withColumns({"month": month_of("ds"), "x": days}).join(models.drop("hours"), ["region", "month"])
            .select("region", "ds", "y", (F.col("level") + F.col("slope") * x + bends + waves).alias("yhat")))
