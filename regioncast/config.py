"""Default parameters of the taxi-demand forecasting jobs.

Every operator takes these as keyword arguments; the values here are the defaults the jobs use.
"""

from __future__ import annotations

# Service-area box for pickup and drop-off points, inclusive bounds, in degrees.
LAT_BOUNDS = (40.60, 40.85)
LON_BOUNDS = (-74.05, -73.70)
# Plausible fare (dollars) and trip distance (miles), inclusive bounds.
FARE_BOUNDS = (0.50, 81.0)
DISTANCE_BOUNDS = (0.25, 24.43)

# The three monthly landing files the batch ingest reads.
MONTHLY_FILES = ("trips-2016-01.csv", "trips-2016-02.csv", "trips-2016-03.csv")

PICKUP_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

# Region clustering.
N_REGIONS = 30
SEED = 42

# Demand series grain and the value an empty bucket takes after imputation.
BUCKET = "15 minutes"
BUCKET_SECONDS = 15 * 60
EMPTY_FILL = 10

# Smoothing factors tried per region: 0.05 * i for i = 1..11.
ALPHA_STEP = 0.05
ALPHA_COUNT = 11

# Floor of the denominator in the absolute percentage error (double machine epsilon).
APE_EPS = 2.220446049250313e-16

# Feature windows.
LAGS = (1, 2, 3, 4)
ROLLING_WINDOWS = (3, 6)

# Split rules.
TRAIN_MONTHS = (1, 2)
TEST_MONTHS = (3,)
TREE_CUTOFF = "2016-03-01 00:00:00"

# The eleven tree features, in model order.
TREE_FEATURES = (
    "lag_1", "lag_2", "lag_3", "lag_4",
    "avg_pickups", "day_of_week",
    "rolling_mean_3", "rolling_mean_6",
    "rolling_std_3", "rolling_std_6",
    "prophet_trend",
)
TARGET = "total_pickups"

# Tree settings used when a region has no tuning row.
DEFAULT_TREE_PARAMS = {"n_estimators": 300, "learning_rate": 0.05, "max_depth": 6}
# Settings a tuning cell may hold, with their types.
TREE_PARAM_TYPES = {
    "n_estimators": "int",
    "learning_rate": "double",
    "max_depth": "int",
    "subsample": "double",
    "colsample_bytree": "double",
    "min_child_weight": "double",
    "gamma": "double",
    "reg_alpha": "double",
    "reg_lambda": "double",
}
# The booster's own defaults for a key a tuning cell leaves out.
BOOSTER_DEFAULTS = {
    "n_estimators": 100,
    "learning_rate": 0.3,
    "max_depth": 6,
    "subsample": 1.0,
    "colsample_bytree": 1.0,
    "min_child_weight": 1.0,
    "gamma": 0.0,
    "reg_alpha": 0.0,
    "reg_lambda": 1.0,
}

# Seasonal model: (period in days, Fourier order). The third cycle is configured with period 24,
# which the model reads as 24 days.
SEASONALITIES = ((1.0, 4), (7.0, 3), (24.0, 10))
N_CHANGEPOINTS = 25
CHANGEPOINT_RANGE = 0.8
CHANGEPOINT_PRIOR_SCALE = 0.05
SEASONALITY_PRIOR_SCALE = 10.0
TREND_PRIOR_SCALE = 5.0
NOISE_PRIOR_SCALE = 0.5
