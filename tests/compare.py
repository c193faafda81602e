"""Comparing a Spark result with a DuckDB statement of the same result."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ("photo_posts", "post_lines", "movie_ratings", "rating_lines", "movies")


def duckdb_result(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm_value(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if hasattr(v, "item"):
        v = v.item()
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, pd.Timestamp):
        return v.date().isoformat()
    if hasattr(v, "isoformat"):
        return v.isoformat()[:10] if not hasattr(v, "hour") else v.isoformat()
    return v


def _rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    df = df[columns].astype(object).where(df[columns].notna(), None)
    rows = [tuple(_norm_value(v) for v in r) for r in df.itertuples(index=False, name=None)]

    def key(r):
        return tuple((x is None, str(type(x)), x if x is not None else 0) for x in r)

    return sorted(rows, key=key)


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, rel: float = 1e-9) -> None:
    """Multiset equality of rows; floats compared with a relative tolerance."""
    assert list(actual.columns) == list(expected.columns), (
        f"columns differ: {list(actual.columns)} vs {list(expected.columns)}"
    )
    cols = list(actual.columns)
    a, e = _rows(actual, cols), _rows(expected, cols)
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    for ra, re_ in zip(a, e):
        for x, y in zip(ra, re_):
            if isinstance(x, float) or isinstance(y, float):
                if x is None or y is None:
                    assert x is None and y is None, f"{ra} != {re_}"
                else:
                    assert math.isclose(float(x), float(y), rel_tol=rel, abs_tol=1e-12), (
                        f"{ra} != {re_}"
                    )
            else:
                assert x == y, f"{ra} != {re_}"
