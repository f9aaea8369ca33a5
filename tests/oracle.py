"""Compare a Spark result with DuckDB reference SQL over the same parquet tables."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ["card_txns", "score_log", "score_requests", "model_registry", "model_trees", "model_coefficients", "whatif_overrides", "threshold_presets"]


def duck(base: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return "nan"
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, round(v, 6) if isinstance(v, float) else str(v)) for v in row)


def same_rows(spark_rows: list[tuple], duck_rows: list[tuple], rel: float = 1e-9, abs_tol: float = 1e-9) -> str | None:
    """None when equal as multisets (floats within tolerance), else a description."""
    if len(spark_rows) != len(duck_rows):
        return f"row counts differ: spark {len(spark_rows)} vs sql {len(duck_rows)}"
    a = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=_key)
    b = sorted((tuple(_norm(v) for v in r) for r in duck_rows), key=_key)
    for ra, rb in zip(a, b):
        if len(ra) != len(rb):
            return f"column counts differ: {ra} vs {rb}"
        for x, y in zip(ra, rb):
            if isinstance(x, float) or isinstance(y, float):
                if x is None or y is None:
                    if x is not y:
                        return f"{ra} vs {rb}"
                elif not math.isclose(float(x), float(y), rel_tol=rel, abs_tol=abs_tol):
                    return f"{ra} vs {rb}"
            elif x != y:
                return f"{ra} vs {rb}"
    return None


def check(spark, fn, sql: str, base: str, rel: float = 1e-9) -> None:
    df = fn(spark, base)
    got = [tuple(r) for r in df.collect()]
    want = duck(base).execute(sql).fetchall()
    problem = same_rows(got, [tuple(r) for r in want], rel=rel)
    assert problem is None, problem
