"""Per-region seasonal model of hourly totals: piecewise-linear trend plus Fourier seasonalities.

The model follows Taylor and Letham, *Forecasting at Scale* (2018), additive form:

    yhat(ds) = y_scale * (k*t + m + sum_j delta_j * max(t - c_j, 0) + sum_s beta_s * f_s(ds))

with t the time scaled to [0, 1] over the training hours, y_scale = max |y|, changepoints c_j
spread evenly over the first 80% of the history, and f_s the sine and cosine terms of each
(period in days, order). Coefficients are the most probable values under the priors
k, m ~ N(0, 5), delta ~ Laplace(0, 0.05), beta ~ N(0, 10), noise ~ half-N(0, 0.5), found by
iteratively reweighted ridge regression (the Laplace prior as a reweighted quadratic) inside one
grouped task per region; a region's history is bounded by its time span (24 rows a day).

Prediction evaluates the same formula from the saved coefficient rows in Arrow batches, and
every forecast the library reports comes from that one function.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regioncast import config

MODEL_SCHEMA = (
    "region int, t0_days double, t_span_days double, y_scale double, k double, m double, "
    "changepoints array<double>, deltas array<double>, f_period array<double>, f_harmonic array<int>, "
    "f_sin array<boolean>, betas array<double>, sigma double, n_obs bigint"
)


def epoch_days(ds: np.ndarray) -> np.ndarray:
    """Days since 1970-01-01 of naive timestamps, as whole days plus the fraction of the day."""
    sec = np.asarray(ds).astype("datetime64[s]").astype(np.int64)
    days = np.floor_divide(sec, 86400)
    return days.astype(np.float64) + (sec - days * 86400).astype(np.float64) / 86400.0


def epoch_days_col(ds) -> Column:
    """The same quantity as a Spark expression over a naive timestamp column."""
    c = F.col(ds) if isinstance(ds, str) else ds
    secs = F.hour(c) * 3600 + F.minute(c) * 60 + F.second(c)
    return F.unix_date(F.to_date(c)).cast("double") + secs.cast("double") / F.lit(86400.0)


def fourier_terms(seasonalities=config.SEASONALITIES) -> list[tuple[float, int, bool]]:
    """(period_days, harmonic, is_sine) for every column, sine then cosine per harmonic."""
    out = []
    for period, order in seasonalities:
        for h in range(1, int(order) + 1):
            out += [(float(period), h, True), (float(period), h, False)]
    return out


def _fourier_matrix(td: np.ndarray, terms) -> np.ndarray:
    cols = []
    for period, h, is_sin in terms:
        arg = 2.0 * math.pi * h * td / period
        cols.append(np.sin(arg) if is_sin else np.cos(arg))
    return np.column_stack(cols) if cols else np.empty((len(td), 0))


def fit_series(
    ds: np.ndarray,
    y: np.ndarray,
    seasonalities=config.SEASONALITIES,
    n_changepoints: int = config.N_CHANGEPOINTS,
    changepoint_range: float = config.CHANGEPOINT_RANGE,
    changepoint_prior_scale: float = config.CHANGEPOINT_PRIOR_SCALE,
    seasonality_prior_scale: float = config.SEASONALITY_PRIOR_SCALE,
    trend_prior_scale: float = config.TREND_PRIOR_SCALE,
    noise_prior_scale: float = config.NOISE_PRIOR_SCALE,
    max_iter: int = 200,
    tol: float = 1e-10,
) -> dict:
    """Most probable coefficients for one series of (naive time, value)."""
    order = np.argsort(ds, kind="stable")
    td = epoch_days(np.asarray(ds)[order])
    y = np.asarray(y, dtype=np.float64)[order]
    n = len(y)
    t0 = float(td[0])
    span = float(td[-1] - td[0]) or 1.0
    t = (td - t0) / span
    y_scale = float(np.max(np.abs(y))) or 1.0
    ys = y / y_scale
    hist = int(math.floor(n * changepoint_range))
    ncp = min(n_changepoints, max(hist - 1, 0))
    if ncp > 0:
        idx = np.linspace(0, hist - 1, ncp + 1).round().astype(int)[1:]
        cps = t[idx]
    else:
        cps = np.empty(0)
    terms = fourier_terms(seasonalities)
    hinge = np.maximum(t[:, None] - cps[None, :], 0.0)
    X = np.column_stack([t, np.ones(n), hinge, _fourier_matrix(td, terms)])
    p = X.shape[1]
    XtX, Xty = X.T @ X, X.T @ ys
    cp_slice = slice(2, 2 + ncp)
    base_prec = np.empty(p)
    base_prec[:2] = 1.0 / trend_prior_scale**2
    base_prec[2 + ncp:] = 1.0 / seasonality_prior_scale**2
    theta = np.zeros(p)
    sigma2 = float(np.var(ys)) or 1.0
    delta_w = np.full(ncp, 1.0 / (changepoint_prior_scale * changepoint_prior_scale))
    for _ in range(max_iter):
        prec = base_prec.copy()
        prec[cp_slice] = delta_w
        new = np.linalg.solve(XtX + sigma2 * np.diag(prec), Xty)
        rss = float(np.sum((ys - X @ new) ** 2))
        # Most probable noise variance given the residuals, under the half-normal prior of scale s:
        # sigma^4 / s^2 + n sigma^2 - rss = 0.
        s2 = noise_prior_scale**2
        sigma2 = (-n + math.sqrt(n * n + 4.0 * rss / s2)) * s2 / 2.0
        sigma2 = max(sigma2, 1e-12)
        delta_w = 1.0 / (changepoint_prior_scale * np.maximum(np.abs(new[cp_slice]), 1e-8))
        done = np.max(np.abs(new - theta)) < tol
        theta = new
        if done:
            break
    return {
        "t0_days": t0,
        "t_span_days": span,
        "y_scale": y_scale,
        "k": float(theta[0]),
        "m": float(theta[1]),
        "changepoints": cps.tolist(),
        "deltas": theta[cp_slice].tolist(),
        "f_period": [a for a, _, _ in terms],
        "f_harmonic": [b for _, b, _ in terms],
        "f_sin": [c for _, _, c in terms],
        "betas": theta[2 + ncp:].tolist(),
        "sigma": math.sqrt(sigma2),
        "n_obs": n,
    }


def fit_seasonal(hourly: DataFrame, key: str = "region", ds: str = "ds", y: str = "y", **options) -> DataFrame:
    """One coefficient row per region, fitted to its hourly history (region, ds, y)."""

    def fit_group(pdf: pd.DataFrame) -> pd.DataFrame:
        model = fit_series(pdf[ds].to_numpy(), pdf[y].to_numpy(), **options)
        return pd.DataFrame([{key: int(pdf[key].iloc[0]), **model}])

    spread = hourly.select(key, ds, y).repartition(hourly.sparkSession.sparkContext.defaultParallelism * 4, key)
    return spread.groupBy(key).applyInPandas(fit_group, schema=MODEL_SCHEMA.replace("region", key, 1))


_COEF_COLUMNS = (
    "t0_days", "t_span_days", "y_scale", "k", "m", "changepoints", "deltas", "f_period", "f_harmonic", "f_sin", "betas",
)


def _weighted_sums(rows: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The weighted sum of each row; unlike that of a matrix product, its rounding does not depend on the rows beside it."""
    return (np.ascontiguousarray(rows) * weights).sum(axis=1)


def predict_series(model: dict, ds: np.ndarray) -> np.ndarray:
    """yhat at naive times ``ds`` from one coefficient row (a dict of its columns)."""
    td = epoch_days(ds)
    t = (td - model["t0_days"]) / model["t_span_days"]
    cps = np.asarray(model["changepoints"], dtype=np.float64)
    deltas = np.asarray(model["deltas"], dtype=np.float64)
    trend = model["k"] * t + model["m"] + _weighted_sums(np.maximum(t[:, None] - cps[None, :], 0.0), deltas)
    terms = list(zip(model["f_period"], model["f_harmonic"], model["f_sin"]))
    seas = _weighted_sums(_fourier_matrix(td, terms), np.asarray(model["betas"], dtype=np.float64)) if terms else 0.0
    return model["y_scale"] * (trend + seas)


def collect_models(models: DataFrame, key: str = "region") -> dict[int, dict]:
    """Coefficient rows by region, collected: one row per region."""
    rows = models.select(key, *_COEF_COLUMNS).collect()
    return {int(r[key]): r.asDict() for r in rows}


def forecast(rows: DataFrame, models: DataFrame, ds: str = "ds", out: str = "yhat", key: str = "region", how: str = "left") -> DataFrame:
    """Add the seasonal forecast at ``ds`` to each row, from its region's coefficient row.

    The coefficient table has one row per region, so it travels with the function; only the key
    and time columns cross to Python, in Arrow batches, and rows are not shuffled. With
    ``how="inner"`` rows of regions without a model are dropped, otherwise they get null.
    """
    table = collect_models(models, key)

    @F.pandas_udf("double")
    def yhat(region: pd.Series, when: pd.Series) -> pd.Series:
        res = np.full(len(region), np.nan)
        reg = region.to_numpy()
        times = when.to_numpy(dtype="datetime64[ns]")
        for r in np.unique(reg):
            model = table.get(int(r))
            if model is not None:
                sel = reg == r
                res[sel] = predict_series(model, times[sel])
        return pd.Series(res)

    if how == "inner":
        rows = rows.where(F.col(key).isin(list(table)))
    return rows.withColumn(out, F.when(F.col(key).isin(list(table)), yhat(F.col(key), F.col(ds))))
