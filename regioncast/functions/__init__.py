"""Column expressions shared by the operators."""

from regioncast.functions.columns import (
    abs_pct_error,
    alpha_grid,
    floor_to_bucket,
    floor_to_hour,
    in_bounds,
    model_name,
    parse_pickup_time,
    region_of_model_name,
    weekday_monday0,
    within,
)

__all__ = [
    "abs_pct_error",
    "alpha_grid",
    "floor_to_bucket",
    "floor_to_hour",
    "in_bounds",
    "model_name",
    "parse_pickup_time",
    "region_of_model_name",
    "weekday_monday0",
    "within",
]
