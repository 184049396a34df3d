"""Seasonal models kept up to date as months arrive: each month is read once, when it is added.

The store holds two tables in parts of a month: ``sums`` (what later fits need of the month) and ``models`` (the fit that
forecasts the month, from all months before it).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from regioncast.operators import monthly_seasonal as ms
from regioncast.sources.parts import parts, put_parts, read_parts


def add_month(hours: DataFrame, month: str, store: str) -> None:
    """Add the hourly counts (region, ds, y) of ``month``, or replace them, and refit the models of all later months.

    These are the months stored so far and the one that follows ``month``.
    """
    spark = hours.sparkSession
    put_parts(ms.month_sums(hours).where(f"month = '{month}'").selectExpr("*", "month as part"), f"{store}/sums", [month])
    known = parts(spark, f"{store}/sums")
    later = sorted({ms.next_month(m) for m in known if m >= month} | {m for m in known if m > month})
    models = ms.fit_months(read_parts(spark, f"{store}/sums", ms.SUMS_SCHEMA), later)
    put_parts(models.selectExpr("*", "month as part"), f"{store}/models", later)


def saved_models(spark: SparkSession, store: str) -> DataFrame:
    """One model row per region and forecast month."""
    return read_parts(spark, f"{store}/models", ms.MODEL_SCHEMA)
