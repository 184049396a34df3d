"""Reference SQL for the deterministic jobs, written for DuckDB over views named like the tables.

Each constant states in plain SQL what the job of the same name returns; ``tests/`` runs it next
to the Spark job and compares the rows. The recursive smoothing runs as a recursive CTE over the
row number of each region's series.
"""

# The three monthly files the batch jobs read.
_FILES = "('trips-2016-01.csv', 'trips-2016-02.csv', 'trips-2016-03.csv')"

def _raw(where: str) -> str:
    return f"""
raw AS (
  SELECT strptime(tpep_pickup_datetime, '%Y-%m-%d %H:%M:%S') AS tpep_pickup_datetime,
         CAST(trip_distance AS DOUBLE) AS trip_distance,
         CAST(pickup_longitude AS DOUBLE) AS pickup_longitude,
         CAST(pickup_latitude AS DOUBLE) AS pickup_latitude,
         CAST(dropoff_longitude AS DOUBLE) AS dropoff_longitude,
         CAST(dropoff_latitude AS DOUBLE) AS dropoff_latitude,
         CAST(fare_amount AS DOUBLE) AS fare_amount,
         source_file
  FROM trips {where}
)"""


_RAW = _raw(f"WHERE source_file IN {_FILES}")
_RAW_ALL_FILES = _raw("")


def _ok(c: str, lo: str, hi: str) -> str:
    return f"coalesce({c} >= {lo} AND {c} <= {hi} AND NOT isnan({c}), false)"


_PICKUP_OK = f"({_ok('pickup_latitude', '40.60e0', '40.85e0')} AND {_ok('pickup_longitude', '-74.05e0', '-73.70e0')})"
_DROPOFF_OK = f"({_ok('dropoff_latitude', '40.60e0', '40.85e0')} AND {_ok('dropoff_longitude', '-74.05e0', '-73.70e0')})"
_FARE_OK = _ok("fare_amount", "0.50e0", "81.0e0")
_DIST_OK = _ok("trip_distance", "0.25e0", "24.43e0")

_CLEAN = f"""
clean AS (
  SELECT tpep_pickup_datetime, pickup_longitude, pickup_latitude FROM raw
  WHERE {_PICKUP_OK} AND {_DROPOFF_OK} AND {_FARE_OK} AND {_DIST_OK}
)"""

_ASSIGNED = """
sc AS (
  SELECT max(CASE WHEN feature = 'pickup_longitude' THEN mean END) AS m_lon,
         max(CASE WHEN feature = 'pickup_longitude' THEN scale END) AS s_lon,
         max(CASE WHEN feature = 'pickup_latitude' THEN mean END) AS m_lat,
         max(CASE WHEN feature = 'pickup_latitude' THEN scale END) AS s_lat
  FROM coord_scaler
),
cz AS (
  SELECT region, (center_lon - m_lon) / s_lon AS cx, (center_lat - m_lat) / s_lat AS cy FROM region_centers, sc
),
tz AS (
  SELECT row_number() OVER () AS rid, c.*, (pickup_longitude - m_lon) / s_lon AS zx, (pickup_latitude - m_lat) / s_lat AS zy
  FROM clean c, sc
),
dist AS (
  SELECT rid, tpep_pickup_datetime, pickup_longitude, pickup_latitude, region,
         (zx - cx) * (zx - cx) + (zy - cy) * (zy - cy) AS d
  FROM tz, cz
),
assigned AS (
  SELECT tpep_pickup_datetime, pickup_longitude, pickup_latitude, CAST(region AS INTEGER) AS region
  FROM (SELECT *, row_number() OVER (PARTITION BY rid ORDER BY d, region) AS rn FROM dist) WHERE rn = 1
)"""

_COUNTS = """
counts AS (
  SELECT date_trunc('hour', tpep_pickup_datetime)
           + to_minutes(CAST(floor(minute(tpep_pickup_datetime) / 15) * 15 AS BIGINT)) AS tpep_pickup_datetime,
         region, CAST(count(*) AS BIGINT) AS total_pickups
  FROM assigned GROUP BY 1, 2
)"""

_DENSE = """
spans AS (SELECT region, min(tpep_pickup_datetime) AS f, max(tpep_pickup_datetime) AS l FROM counts GROUP BY region),
grid AS (SELECT region, unnest(generate_series(f, l, INTERVAL 15 MINUTE)) AS tpep_pickup_datetime FROM spans),
dense AS (
  SELECT g.tpep_pickup_datetime, g.region, CAST(coalesce(c.total_pickups, 0) AS BIGINT) AS total_pickups
  FROM grid g LEFT JOIN counts c USING (region, tpep_pickup_datetime)
)"""

_DEMAND = """
demand AS (
  SELECT tpep_pickup_datetime, region,
         CAST(CASE WHEN total_pickups = 0 THEN 10 ELSE total_pickups END AS BIGINT) AS total_pickups
  FROM dense
)"""

_SERIES_PREFIX = "WITH " + ",".join([_RAW, _CLEAN, _ASSIGNED, _COUNTS, _DENSE, _DEMAND])


def _ewma_ctes(alpha_source: str) -> str:
    """CTEs numbering each region's series and smoothing it for every (region, alpha) of ``alpha_source``."""
    return f"""
numbered AS (
  SELECT region, tpep_pickup_datetime, CAST(total_pickups AS DOUBLE) AS y,
         row_number() OVER (PARTITION BY region ORDER BY tpep_pickup_datetime) AS i
  FROM demand
),
alphas AS ({alpha_source}),
sm AS (
  WITH RECURSIVE rec(region, alpha, i, y, s, prev) AS (
    SELECT n.region, a.alpha, n.i, n.y, n.y, CAST(NULL AS DOUBLE)
    FROM numbered n JOIN alphas a ON a.region = n.region WHERE n.i = 1
    UNION ALL
    SELECT n.region, r.alpha, n.i, n.y, r.alpha * n.y + (1 - r.alpha) * r.s, r.s
    FROM rec r JOIN numbered n ON n.region = r.region AND n.i = r.i + 1
  )
  SELECT * FROM rec
)"""


_GRID = "SELECT DISTINCT region, CAST(g AS DOUBLE) * 0.05e0 AS alpha FROM demand, range(1, 12) t(g)"

_SCORES_TAIL = """
SELECT CAST(region AS INTEGER) AS region, alpha,
       avg(abs(y - {pred}) / greatest(abs(y), 2.220446049250313e-16)) AS mape
FROM sm WHERE i > 1 GROUP BY region, alpha"""

READ_RAW_TRIPS_SQL = f"""WITH {_RAW}
SELECT tpep_pickup_datetime, trip_distance, pickup_longitude, pickup_latitude, dropoff_longitude, dropoff_latitude, fare_amount
FROM raw"""

BBOX_FILTER_SQL = f"""WITH {_RAW}
SELECT tpep_pickup_datetime, trip_distance, pickup_longitude, pickup_latitude, dropoff_longitude, dropoff_latitude, fare_amount
FROM raw WHERE {_PICKUP_OK} AND {_DROPOFF_OK}"""

FARE_DISTANCE_FILTER_SQL = f"""WITH {_RAW}
SELECT tpep_pickup_datetime, trip_distance, pickup_longitude, pickup_latitude, dropoff_longitude, dropoff_latitude, fare_amount
FROM raw WHERE {_FARE_OK} AND {_DIST_OK}"""

INGEST_CLEAN_TRIPS_SQL = f"WITH {_RAW}, {_CLEAN} SELECT * FROM clean"

TRIPS_BY_AREA_AND_WEEK_SQL = f"""WITH {_RAW}, {_CLEAN}
SELECT * FROM clean WHERE pickup_longitude BETWEEN -73.88 AND -73.85 AND pickup_latitude BETWEEN 40.75 AND 40.78
  AND tpep_pickup_datetime >= TIMESTAMP '2016-02-08' AND tpep_pickup_datetime < TIMESTAMP '2016-02-15'"""

INGEST_REJECTION_COUNTS_SQL = f"""WITH {_RAW}
SELECT source_file,
       CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE {_PICKUP_OK} AND {_DROPOFF_OK} AND {_FARE_OK} AND {_DIST_OK}) AS BIGINT) AS kept,
       CAST(count(*) FILTER (WHERE NOT {_PICKUP_OK}) AS BIGINT) AS pickup_out,
       CAST(count(*) FILTER (WHERE NOT {_DROPOFF_OK}) AS BIGINT) AS dropoff_out,
       CAST(count(*) FILTER (WHERE NOT {_FARE_OK}) AS BIGINT) AS fare_out,
       CAST(count(*) FILTER (WHERE NOT {_DIST_OK}) AS BIGINT) AS distance_out
FROM raw GROUP BY source_file"""

STANDARDIZE_COORDS_SQL = f"""WITH {_RAW}, {_CLEAN}
SELECT 'pickup_longitude' AS feature, avg(pickup_longitude) AS mean,
       CASE WHEN stddev_pop(pickup_longitude) = 0 THEN 1.0e0 ELSE stddev_pop(pickup_longitude) END AS scale,
       CAST(count(*) AS BIGINT) AS n_samples_seen FROM clean
UNION ALL
SELECT 'pickup_latitude', avg(pickup_latitude),
       CASE WHEN stddev_pop(pickup_latitude) = 0 THEN 1.0e0 ELSE stddev_pop(pickup_latitude) END,
       CAST(count(*) AS BIGINT) FROM clean"""

ASSIGN_REGIONS_SQL = f"WITH {_RAW}, {_CLEAN}, {_ASSIGNED} SELECT * FROM assigned"

BUCKET_COUNTS_SQL = f"WITH {_RAW}, {_CLEAN}, {_ASSIGNED}, {_COUNTS} SELECT * FROM counts"

HUB_SHARE_BY_DAY_SQL = f"""WITH {_RAW}, {_CLEAN}, {_ASSIGNED}
SELECT CAST(tpep_pickup_datetime AS DATE) AS day, region, CAST(count(*) AS BIGINT) AS trips,
       count(*) / sum(count(*)) OVER (PARTITION BY CAST(tpep_pickup_datetime AS DATE)) AS share
FROM assigned GROUP BY 1, 2"""

DENSE_BUCKET_COUNTS_SQL = f"WITH {_RAW}, {_CLEAN}, {_ASSIGNED}, {_COUNTS}, {_DENSE} SELECT * FROM dense"

DEMAND_SERIES_SQL = f"{_SERIES_PREFIX} SELECT * FROM demand"

EWMA_ALPHA_SCORES_SQL = f"{_SERIES_PREFIX}, {_ewma_ctes(_GRID)} {_SCORES_TAIL.format(pred='s')}"

_BEST = "SELECT region, arg_min(alpha, (mape, alpha)) AS best_alpha, min(mape) AS best_mape FROM scores GROUP BY region"

EWMA_ALPHA_SEARCH_SQL = f"""{_SERIES_PREFIX}, {_ewma_ctes(_GRID)},
scores AS ({_SCORES_TAIL.format(pred='s')})
{_BEST}"""

CAUSAL_ALPHA_SEARCH_SQL = f"""{_SERIES_PREFIX}, {_ewma_ctes(_GRID)},
scores AS ({_SCORES_TAIL.format(pred='prev')})
{_BEST}"""


def _smoothed_prefix(pred: str) -> str:
    return f"""{_SERIES_PREFIX}, {_ewma_ctes(_GRID)},
scores AS ({_SCORES_TAIL.format(pred=pred)}),
best AS ({_BEST}),
smoothed AS (
  SELECT d.tpep_pickup_datetime, CAST(d.region AS INTEGER) AS region, d.total_pickups, sm.s AS avg_pickups
  FROM demand d
  JOIN (SELECT region, tpep_pickup_datetime, row_number() OVER (PARTITION BY region ORDER BY tpep_pickup_datetime) AS i FROM demand) n
    USING (region, tpep_pickup_datetime)
  JOIN best b ON b.region = d.region
  JOIN sm ON sm.region = d.region AND sm.alpha = b.best_alpha AND sm.i = n.i
)"""


EWMA_SMOOTHING_SQL = f"{_smoothed_prefix('s')} SELECT * FROM smoothed"

SERIES_PREVIEW_SQL = f"{_smoothed_prefix('s')} SELECT * FROM smoothed ORDER BY tpep_pickup_datetime, region LIMIT 5"

_W = "OVER (PARTITION BY region ORDER BY tpep_pickup_datetime"


def _lags(src: str) -> str:
    return ", ".join(f"CAST(lag(total_pickups, {k}) {_W}) AS DOUBLE) AS lag_{k}" for k in (1, 2, 3, 4))


def _rolling() -> str:
    out = []
    for n in (3, 6):
        frame = f"{_W} ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW)"
        full = f"count(total_pickups) {frame} = {n}"
        out.append(f"CASE WHEN {full} THEN avg(CAST(total_pickups AS DOUBLE)) {frame} END AS rolling_mean_{n}")
        out.append(f"CASE WHEN {full} THEN stddev_samp(CAST(total_pickups AS DOUBLE)) {frame} END AS rolling_std_{n}")
    return ", ".join(out)


_CAL = "CAST(isodow(tpep_pickup_datetime) - 1 AS INTEGER) AS day_of_week, CAST(month(tpep_pickup_datetime) AS INTEGER) AS month"

LAG_FEATURES_SQL = f"{_SERIES_PREFIX} SELECT tpep_pickup_datetime, CAST(region AS INTEGER) AS region, total_pickups, {_lags('demand')} FROM demand"

ROLLING_STATS_SQL = f"{_SERIES_PREFIX} SELECT tpep_pickup_datetime, CAST(region AS INTEGER) AS region, total_pickups, {_rolling()} FROM demand"

CALENDAR_FEATURES_SQL = f"{_SERIES_PREFIX} SELECT tpep_pickup_datetime, CAST(region AS INTEGER) AS region, {_CAL} FROM demand"

_FEATURE_COLS = (
    "tpep_pickup_datetime, region, total_pickups, avg_pickups, lag_1, lag_2, lag_3, lag_4, day_of_week, month, "
    "rolling_mean_3, rolling_std_3, rolling_mean_6, rolling_std_6"
)


def _features_prefix(causal: bool) -> str:
    pred = "prev" if causal else "s"
    base = f"""{_smoothed_prefix(pred)},
feat0 AS (SELECT tpep_pickup_datetime, region, total_pickups, avg_pickups, {_lags('smoothed')}, {_CAL}, {_rolling()} FROM smoothed)"""
    if causal:
        shifted = ", ".join(
            f"lag({c}, 1) {_W}) AS {c}"
            for c in ("avg_pickups", "rolling_mean_3", "rolling_std_3", "rolling_mean_6", "rolling_std_6")
        )
        base += f""",
feat1 AS (SELECT tpep_pickup_datetime, region, total_pickups, lag_1, lag_2, lag_3, lag_4, day_of_week, month, {shifted} FROM feat0)"""
    else:
        base += ", feat1 AS (SELECT * FROM feat0)"
    cond = " AND ".join(f"{c} IS NOT NULL" for c in _FEATURE_COLS.split(", "))
    return base + f""",
feat AS (SELECT {_FEATURE_COLS} FROM feat1 WHERE {cond}),
splits AS (
  SELECT *, CASE WHEN month IN (1, 2) THEN 'train' ELSE 'test' END AS split FROM feat WHERE month IN (1, 2, 3)
)"""


BUILD_FEATURE_SPLITS_SQL = f"{_features_prefix(False)} SELECT * FROM splits"

CAUSAL_FEATURES_SQL = f"{_features_prefix(True)} SELECT * FROM splits"

MONTH_SPLIT_SQL = f"{_features_prefix(False)} SELECT tpep_pickup_datetime, region, month, split FROM splits"

CUTOFF_SPLIT_SQL = f"""{_features_prefix(False)}
SELECT tpep_pickup_datetime, region, split FROM splits WHERE tpep_pickup_datetime < TIMESTAMP '2016-03-01 00:00:00'"""

ELIGIBLE_REGIONS_SQL = f"""{_features_prefix(False)}
SELECT region, CAST(count(*) FILTER (WHERE split = 'train') AS BIGINT) AS train_rows,
       CAST(count(*) FILTER (WHERE split = 'test') AS BIGINT) AS test_rows,
       count(*) FILTER (WHERE split = 'train') > 0 AND count(*) FILTER (WHERE split = 'test') > 0 AS eligible
FROM splits GROUP BY region"""

HOURLY_ROLLUP_SQL = f"""{_features_prefix(False)},
hours AS (
  SELECT region, date_trunc('hour', tpep_pickup_datetime) AS ds, CAST(sum(total_pickups) AS BIGINT) AS y
  FROM splits WHERE split = 'train' GROUP BY 1, 2
),
hspans AS (SELECT region, min(ds) AS f, max(ds) AS l FROM hours GROUP BY region),
hgrid AS (SELECT region, unnest(generate_series(f, l, INTERVAL 1 HOUR)) AS ds FROM hspans)
SELECT g.region, g.ds, CAST(coalesce(h.y, 0) AS BIGINT) AS y FROM hgrid g LEFT JOIN hours h USING (region, ds)"""

STAGE_ROW_COUNTS_SQL = f"""{_features_prefix(False)},
feat_all AS (SELECT count(*) AS n FROM feat)
SELECT 'raw' AS stage, CAST(count(*) AS BIGINT) AS rows FROM raw
UNION ALL SELECT 'cleaned', CAST(count(*) AS BIGINT) FROM clean
UNION ALL SELECT 'series', CAST(count(*) AS BIGINT) FROM demand
UNION ALL SELECT 'features', CAST(n AS BIGINT) FROM feat_all
UNION ALL SELECT 'train', CAST(count(*) FILTER (WHERE split = 'train') AS BIGINT) FROM splits
UNION ALL SELECT 'test', CAST(count(*) FILTER (WHERE split = 'test') AS BIGINT) FROM splits"""

# Over every landing file (the stream and incremental jobs read them all).
ALL_FILES_CLEAN_TRIPS_SQL = f"WITH {_RAW_ALL_FILES}, {_CLEAN} SELECT * FROM clean"

ALL_FILES_BUCKET_COUNTS_SQL = f"WITH {_RAW_ALL_FILES}, {_CLEAN}, {_ASSIGNED}, {_COUNTS} SELECT * FROM counts"

MONTHLY_INCREMENTAL_SERIES_SQL = (
    "WITH " + ",".join([_RAW_ALL_FILES, _CLEAN, _ASSIGNED, _COUNTS, _DENSE, _DEMAND]) + " SELECT * FROM demand"
)

# Tree settings a tuning cell may hold, with their SQL types, and the defaults of a region without a row.
_PARAM_KEYS = (
    ("n_estimators", "INTEGER"), ("learning_rate", "DOUBLE"), ("max_depth", "INTEGER"), ("subsample", "DOUBLE"),
    ("colsample_bytree", "DOUBLE"), ("min_child_weight", "DOUBLE"), ("gamma", "DOUBLE"), ("reg_alpha", "DOUBLE"),
    ("reg_lambda", "DOUBLE"),
)
_DEFAULTS = {"n_estimators": "300", "learning_rate": "0.05e0", "max_depth": "6"}


def _param(name: str, typ: str) -> str:
    v = f"CAST(json_extract(j, '$.{name}') AS DOUBLE)"
    tuned = f"CAST(round({v}) AS INTEGER)" if typ == "INTEGER" else v
    default = f"CAST({_DEFAULTS[name]} AS {typ})" if name in _DEFAULTS else f"CAST(NULL AS {typ})"
    return f"CASE WHEN j IS NULL THEN {default} ELSE {tuned} END AS {name}"


RESOLVE_TREE_PARAMS_SQL = f"""
WITH first_rows AS (
  SELECT region, arg_min(replace(best_params, chr(39), chr(34)), row_index) AS j
  FROM tuning_results WHERE region BETWEEN 0 AND 29 GROUP BY region
)
SELECT CAST(r.range AS INTEGER) AS region, CASE WHEN j IS NULL THEN 'default' ELSE 'tuned' END AS source,
       {", ".join(_param(n, t) for n, t in _PARAM_KEYS)}
FROM range(30) r LEFT JOIN first_rows f ON f.region = r.range"""

LATEST_MODEL_VERSIONS_SQL = """
WITH rows AS (SELECT DISTINCT * FROM model_registry WHERE version IS NOT NULL)
SELECT name,
       arg_max(kind, (version, created_at, run_id)) AS kind,
       CAST(arg_max(region, (version, created_at, run_id)) AS INTEGER) AS region,
       CAST(max(version) AS INTEGER) AS version,
       CAST(count(DISTINCT version) AS BIGINT) AS versions,
       arg_max(run_id, (version, created_at, run_id)) AS run_id,
       arg_max(created_at, (version, created_at, run_id)) AS created_at
FROM rows GROUP BY name"""

REGION_MODEL_PAIRS_SQL = f"""
WITH latest AS ({LATEST_MODEL_VERSIONS_SQL}),
p AS (SELECT region, arg_max(version, (version, created_at, run_id)) AS v, arg_max(run_id, (version, created_at, run_id)) AS r
      FROM latest WHERE kind = 'prophet' AND region IS NOT NULL GROUP BY region),
x AS (SELECT region, arg_max(version, (version, created_at, run_id)) AS v, arg_max(run_id, (version, created_at, run_id)) AS r
      FROM latest WHERE kind = 'xgboost' AND region IS NOT NULL GROUP BY region)
SELECT CAST(p.region AS INTEGER) AS region, CAST(p.v AS INTEGER) AS prophet_version, p.r AS prophet_run_id,
       CAST(x.v AS INTEGER) AS xgboost_version, x.r AS xgboost_run_id
FROM p JOIN x USING (region)"""
