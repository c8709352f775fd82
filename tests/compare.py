"""Order-insensitive comparison of a Spark result with a DuckDB reference query."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ["shoppers", "purchases", "channel_spend", "checkout_trial", "employees", "plan_subscriptions", "mrr_history"]


def data_dir(sf: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def duckdb_result(sql: str, tables_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT or (not isinstance(v, (str, bytes, list, tuple)) and pd.api.types.is_scalar(v) and pd.isna(v)):
        return None
    if hasattr(v, "isoformat") and not isinstance(v, str):
        return str(pd.Timestamp(v).date()) if getattr(v, "hour", 0) == 0 and getattr(v, "minute", 0) == 0 \
            and getattr(v, "second", 0) == 0 and getattr(v, "microsecond", 0) == 0 else str(pd.Timestamp(v))
    if isinstance(v, bool):
        return v
    try:
        import numpy as np
        if isinstance(v, np.generic):
            return _norm(v.item())
    except ImportError:
        pass
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, round(float(v), 6) if isinstance(v, (int, float)) else str(v)) for v in row)


def rows_of(df: pd.DataFrame, columns) -> list[tuple]:
    rows = [tuple(_norm(v) for v in r) for r in df[list(columns)].itertuples(index=False, name=None)]
    return sorted(rows, key=_key)


def close(a, b, rel=1e-6, abs_tol=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    return str(a) == str(b)


def assert_same(spark_df, sql: str, tables_dir: str, rel: float = 1e-6, abs_tol: float = 1e-9,
                columns=None) -> None:
    got = spark_df.toPandas()
    want = duckdb_result(sql, tables_dir)
    columns = list(columns or got.columns)
    missing = [c for c in columns if c not in want.columns]
    assert not missing, f"reference lacks columns {missing}"
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    g, w = rows_of(got, columns), rows_of(want, columns)
    for i, (rg, rw) in enumerate(zip(g, w)):
        for c, a, b in zip(columns, rg, rw):
            assert close(a, b, rel, abs_tol), f"row {i} column {c}: {a!r} != {b!r}\n got {rg}\nwant {rw}"
