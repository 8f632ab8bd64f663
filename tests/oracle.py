"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import glob
import math
import os

import duckdb
import pandas as pd


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        v = v.astimezone(tz=None).replace(tzinfo=None) if False else v.replace(tzinfo=None) - v.utcoffset()
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, round(v, 6) if isinstance(v, float) else v) for v in row)


def rows_equal(spark_rows, duck_rows, rel: float = 1e-9, abs_tol: float = 1e-9) -> tuple[bool, str]:
    a = sorted([tuple(_norm(v) for v in r) for r in spark_rows], key=_key)
    b = sorted([tuple(_norm(v) for v in r) for r in duck_rows], key=_key)
    if len(a) != len(b):
        return False, f"row count {len(a)} != {len(b)}"
    for ra, rb in zip(a, b):
        if len(ra) != len(rb):
            return False, f"width {len(ra)} != {len(rb)}"
        for va, vb in zip(ra, rb):
            if isinstance(va, (int, float)) and isinstance(vb, (int, float)) and va is not None and vb is not None \
                    and not isinstance(va, bool):
                if not math.isclose(float(va), float(vb), rel_tol=rel, abs_tol=abs_tol):
                    return False, f"{ra} != {rb}"
            elif va != vb:
                return False, f"{ra} != {rb}"
    return True, ""


def check(spark_df, sql: str, tables_dir: str, **tol) -> None:
    got = [tuple(r) for r in spark_df.collect()]
    con = duck(tables_dir)
    want = con.execute(sql).fetchall()
    cols = [d[0] for d in con.description]
    assert list(spark_df.columns) == cols, f"columns {spark_df.columns} != {cols}"
    ok, msg = rows_equal(got, want, **tol)
    assert ok, msg
