"""Compare a Spark DataFrame with reference SQL run by DuckDB on the same tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb
import pandas as pd


def run_duckdb(sql: str, tables_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.sql(sql).df()


def _norm_value(v, digits):
    if v is None or v is pd.NA or v is pd.NaT:
        return "\x00"
    if isinstance(v, bool):
        return str(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "\x00"
        return repr(round(v, digits) + 0.0)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.date().isoformat() if v.time() == dt.time(0) else v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return "[" + ",".join(_norm_value(x, digits) for x in v) + "]"
    if isinstance(v, dict):
        return "{" + ",".join(f"{k}:{_norm_value(x, digits)}" for k, x in v.items()) + "}"
    if isinstance(v, bool):
        return str(v)
    if isinstance(v, int) or (hasattr(v, "dtype") and getattr(v, "dtype").kind in "iuf"):
        return repr(round(float(v), digits) + 0.0)
    return str(v)


def normalized_rows(df: pd.DataFrame, digits: int = 6) -> list[tuple]:
    df = df.astype(object)
    return sorted(tuple(_norm_value(v if not (isinstance(v, float) and math.isnan(v)) else None, digits)
                        for v in row) for row in df.itertuples(index=False))


def assert_same_rows(spark_df, sql: str, tables_dir: str, digits: int = 6) -> int:
    left = spark_df.toPandas()
    right = run_duckdb(sql, tables_dir)
    missing = [c for c in left.columns if c not in right.columns]
    assert not missing, f"reference SQL lacks columns {missing}"
    right = right[list(left.columns)]
    a, b = normalized_rows(left, digits), normalized_rows(right, digits)
    if a != b:
        sa, sb = set(a), set(b)
        raise AssertionError(
            f"rows differ: spark {len(a)}, sql {len(b)}; only spark {sorted(sa - sb)[:5]}; "
            f"only sql {sorted(sb - sa)[:5]}")
    return len(a)
