"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import glob
import math
import os
from decimal import Decimal

import duckdb


def duckdb_rows(sql: str, source_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(source_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(value):
    if isinstance(value, Decimal):
        return float(value)
    if isinstance(value, float) and math.isnan(value):
        return "NaN"
    if isinstance(value, list):
        return tuple(_norm(v) for v in value)
    return value


def _key(row):
    return tuple((v is None, str(type(v).__name__) if v is not None else "", v if not isinstance(v, float) else round(v, 6)) for v in row)


def same_rows(left: list[tuple], right: list[tuple], rel: float = 1e-9) -> tuple[bool, str]:
    """Unordered equality of two row lists; floats equal within ``rel``."""
    a = sorted((tuple(_norm(v) for v in r) for r in left), key=_key)
    b = sorted((tuple(_norm(v) for v in r) for r in right), key=_key)
    if len(a) != len(b):
        return False, f"row counts differ: {len(a)} vs {len(b)}"
    for ra, rb in zip(a, b):
        for va, vb in zip(ra, rb):
            if isinstance(va, float) and isinstance(vb, (float, int)) or isinstance(vb, float) and isinstance(va, (float, int)):
                if not math.isclose(float(va), float(vb), rel_tol=rel, abs_tol=1e-9):
                    return False, f"{ra} != {rb}"
            elif va != vb:
                return False, f"{ra} != {rb}"
    return True, ""


def compare_with_sql(df, sql: str, source_dir: str) -> tuple[bool, str]:
    """Spark rows of ``df`` against the DuckDB rows of ``sql``; columns by name."""
    cols, expected = duckdb_rows(sql, source_dir)
    if [c.lower() for c in cols] != [c.lower() for c in df.columns]:
        return False, f"columns differ: {cols} vs {df.columns}"
    actual = [tuple(r) for r in df.collect()]
    return same_rows(actual, expected)
