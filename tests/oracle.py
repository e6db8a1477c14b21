"""Compare a Spark query with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ("patent_archives", "patent_files", "word_vectors", "synonym_requests", "shape_vertices",
          "aircraft_positions", "geometry_kinds", "documents", "embeddings", "events", "pages")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v, digits: int = 6):
    if v is None:
        return None
    if isinstance(v, float | np.floating):
        if math.isnan(v):
            return "nan"
        return round(float(v), digits) + 0.0
    if isinstance(v, dict):
        return tuple((k, norm(x, digits)) for k, x in v.items())
    if hasattr(v, "asDict"):
        return tuple((k, norm(x, digits)) for k, x in v.asDict().items())
    if isinstance(v, list | tuple | np.ndarray):
        return tuple(norm(x, digits) for x in v)
    if isinstance(v, pd.Timestamp | dt.datetime):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ts.isoformat()
    if isinstance(v, np.integer):
        return int(v)
    if isinstance(v, np.bool_):
        return bool(v)
    if v is pd.NaT:
        return None
    return v


def rows_of_spark(df) -> list[tuple]:
    return sorted((tuple(norm(x) for x in r) for r in df.collect()), key=repr)


def rows_of_duck(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    cols = rel.columns
    rows = rel.fetchall()
    return cols, sorted((tuple(norm(x) for x in r) for r in rows), key=repr)


def close(a, b, rel: float = 1e-9, abs_tol: float = 1e-6) -> bool:
    """Equal, with floats compared to a relative tolerance (libm results differ in the last bit)."""
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y, rel, abs_tol) for x, y in zip(a, b))
    return a == b


def _coarse(v):
    if isinstance(v, float):
        return float(f"{v:.5g}")
    if isinstance(v, tuple):
        return tuple(_coarse(x) for x in v)
    return v


def compare(spark_df, con, sql: str) -> tuple[bool, str]:
    got = rows_of_spark(spark_df)
    cols, want = rows_of_duck(con, sql)
    if spark_df.columns != cols:
        return False, f"columns {spark_df.columns} != {cols}"
    if got == want:
        return True, f"{len(got)} rows equal"
    if len(got) == len(want):
        g = sorted(got, key=lambda r: repr(_coarse(r)))
        w = sorted(want, key=lambda r: repr(_coarse(r)))
        if all(close(a, b) for a, b in zip(g, w)):
            return True, f"{len(got)} rows equal within 1e-9 relative"
    missing = [r for r in want if r not in set(got)][:3]
    extra = [r for r in got if r not in set(want)][:3]
    return False, f"spark {len(got)} rows, duckdb {len(want)}; missing {missing!r:.600}; extra {extra!r:.600}"
