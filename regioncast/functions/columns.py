"""Scalar column expressions. All are built-in Spark expressions, so they stay inside codegen."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from regioncast import config


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_pickup_time(c, fmt: str = config.PICKUP_TIME_FORMAT) -> Column:
    """Text ``yyyy-MM-dd HH:mm:ss`` to a naive wall-clock timestamp (no time zone applied)."""
    return F.to_timestamp_ntz(_col(c), F.lit(fmt))


def in_bounds(c, bounds: tuple[float, float]) -> Column:
    """Inclusive range predicate for filters: null for null, false for NaN.

    Written as two plain comparisons so that Parquet scans receive them as pushed filters and can
    skip row groups by their min/max statistics.
    """
    x = _col(c)
    lo, hi = bounds
    return (x >= F.lit(float(lo))) & (x <= F.lit(float(hi))) & ~F.isnan(x)


def within(c, bounds: tuple[float, float]) -> Column:
    """Inclusive range check that is false (never null) for null or NaN, for counting failures."""
    return F.coalesce(in_bounds(c, bounds), F.lit(False))


def floor_to_bucket(c, width: str = config.BUCKET) -> Column:
    """Floor a naive timestamp to the start of its wall-clock bucket (``[t, t + width)``)."""
    return F.window(_col(c), width).start


def floor_to_hour(c) -> Column:
    """Floor a naive timestamp to the hour, keeping the naive type."""
    return F.window(_col(c), "1 hour").start


def weekday_monday0(c) -> Column:
    """Day of week, Monday = 0 ... Sunday = 6."""
    return F.weekday(_col(c))


def abs_pct_error(y, p, eps: float = config.APE_EPS) -> Column:
    """|y - p| / max(|y|, eps): the per-row term of the mean absolute percentage error."""
    y, p = _col(y), _col(p)
    return F.abs(y - p) / F.greatest(F.abs(y), F.lit(eps))


def alpha_grid(step: float = config.ALPHA_STEP, count: int = config.ALPHA_COUNT) -> list[float]:
    """The smoothing factors tried: step * i for i = 1..count."""
    return [step * i for i in range(1, count + 1)]


def model_name(kind, region) -> Column:
    """``<kind>_region_<region>``."""
    return F.format_string("%s_region_%d", _col(kind), _col(region))


def region_of_model_name(name) -> Column:
    """Recover the region id from ``<kind>_region_<id>``."""
    return F.substring_index(_col(name), "_", -1).cast("int")
