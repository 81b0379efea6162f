"""Comparing a Spark result with a DuckDB reference query over the same Parquet tables."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import pandas as pd

TABLES = [
    "gps_user",
    "activity",
    "track_point",
    "user_dir",
    "labeled_id_line",
    "label_file",
    "trajectory_file",
]


def duckdb_frame(root: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if hasattr(v, "to_pydatetime"):
        return v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "item"):
        return v.item()
    if isinstance(v, datetime.date) and not isinstance(v, datetime.datetime):
        return datetime.datetime(v.year, v.month, v.day)
    return v


def rows_of(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _key(row):
    return tuple((v is None, round(v, 6) if isinstance(v, float) else v) for v in row)


def assert_same_rows(spark_df, expected: pd.DataFrame, rel: float = 1e-9, abs_tol: float = 1e-9) -> None:
    """Same multiset of rows, column by column, floats within tolerance."""
    columns = spark_df.columns
    got_pd = spark_df.toPandas()
    assert list(expected.columns) == columns, (list(expected.columns), columns)
    got = sorted(rows_of(got_pd, columns), key=_key)
    exp = sorted(rows_of(expected, columns), key=_key)
    assert len(got) == len(exp), f"{len(got)} rows, expected {len(exp)}"
    for g, e in zip(got, exp):
        for gv, ev, c in zip(g, e, columns):
            gv, ev = _norm(gv), _norm(ev)
            if isinstance(gv, float) or isinstance(ev, float):
                assert gv is not None and ev is not None or gv == ev, (c, g, e)
                if gv is not None:
                    assert math.isclose(gv, ev, rel_tol=rel, abs_tol=abs_tol), (c, g, e)
            else:
                assert gv == ev, (c, g, e)
