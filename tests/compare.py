"""Helpers to compare a Spark result with a DuckDB reference query over the same Parquet tables."""

from __future__ import annotations

import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ("trips", "trip_messages", "region_centers", "coord_scaler", "tuning_results", "model_registry")


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1")
    return root


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = f"{data_dir}/{t}.parquet"
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def duck_frame(data_dir: str, sql: str) -> pd.DataFrame:
    return duck(data_dir).execute(sql).fetchdf(date_as_object=True)


def _normalise(df: pd.DataFrame, columns: list[str]) -> pd.DataFrame:
    df = df[columns].copy()
    for c in columns:
        if pd.api.types.is_datetime64_any_dtype(df[c]):
            df[c] = pd.to_datetime(df[c]).astype("datetime64[ns]")
        elif pd.api.types.is_float_dtype(df[c]):
            df[c] = df[c].astype("float64")
    return df


def assert_same_rows(spark_df, expected: pd.DataFrame, key: list[str] | None = None, rtol: float = 1e-9, atol: float = 1e-9) -> None:
    """Same multiset of rows; doubles equal within tolerance, NaN and null alike."""
    got = spark_df.toPandas()
    columns = list(spark_df.columns)
    assert sorted(columns) == sorted(expected.columns), (columns, list(expected.columns))
    got, exp = _normalise(got, columns), _normalise(expected, columns)
    assert len(got) == len(exp), f"row count {len(got)} != {len(exp)}"
    order = key or columns
    got = got.sort_values(order, na_position="first", kind="mergesort").reset_index(drop=True)
    exp = exp.sort_values(order, na_position="first", kind="mergesort").reset_index(drop=True)
    for c in columns:
        a, b = got[c], exp[c]
        if pd.api.types.is_float_dtype(a) or pd.api.types.is_float_dtype(b):
            a = a.astype("float64").to_numpy()
            b = b.astype("float64").to_numpy()
            both_nan = np.isnan(a) & np.isnan(b)
            ok = both_nan | np.isclose(a, b, rtol=rtol, atol=atol)
            bad = np.where(~ok)[0]
            assert len(bad) == 0, f"column {c}: {len(bad)} rows differ, first {got.iloc[bad[0]].to_dict()} vs {exp.iloc[bad[0]].to_dict()}"
        else:
            eq = (a.astype(object).where(a.notna(), None).tolist() == b.astype(object).where(b.notna(), None).tolist())
            if not eq:
                diff = [i for i, (x, y) in enumerate(zip(a.tolist(), b.tolist())) if not (x == y or (pd.isna(x) and pd.isna(y)))]
                assert not diff, f"column {c}: {len(diff)} rows differ, first {got.iloc[diff[0]].to_dict()} vs {exp.iloc[diff[0]].to_dict()}"
