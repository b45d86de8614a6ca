"""Comparison of a Spark result with a DuckDB reference statement."""

import math
from collections import Counter

import duckdb

from tidemark.sources.tables import EXPECTED_COLUMNS


def duckdb_rows(tables_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in EXPECTED_COLUMNS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(v, digits):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) + 0.0
    if hasattr(v, "as_tuple"):
        return round(float(v), digits) + 0.0
    return v


def assert_same_rows(spark_df, cols, rows, rel_tol=1e-9):
    """Multiset equality after ordering both sides by their non-float columns and
    comparing floats with a relative tolerance."""
    s_rows = [tuple(r[c] for c in cols) for r in spark_df.select(*cols).collect()]
    assert len(s_rows) == len(rows), f"row count {len(s_rows)} != {len(rows)}"

    def key(t):
        return tuple((x is None, str(x)) for x in t if not isinstance(x, float))

    def order(t):
        return tuple((x is None, f"{float(x):.6g}" if isinstance(x, float) else str(x)) for x in t)

    a = sorted(s_rows, key=order)
    b = sorted([tuple(r) for r in rows], key=order)
    keys_a = Counter(key(t) for t in a)
    keys_b = Counter(key(t) for t in b)
    assert keys_a == keys_b, "key columns differ"
    for x, y in zip(a, b):
        for u, v in zip(x, y):
            if isinstance(u, float) or isinstance(v, float):
                if u is None or v is None:
                    assert u is None and v is None, (x, y)
                else:
                    assert math.isclose(float(u), float(v), rel_tol=rel_tol, abs_tol=1e-6), (x, y)
            else:
                assert _norm(u, 9) == _norm(v, 9), (x, y)
