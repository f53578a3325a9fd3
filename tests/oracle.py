"""Compare a Spark result with DuckDB SQL run over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from decimal import Decimal

import duckdb


def duckdb_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for path in sorted(glob.glob(os.path.join(root, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def _norm(value):
    if isinstance(value, Decimal):
        return float(value)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def _close(a, b, rel=1e-9, abs_tol=1e-6) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, float) and math.isnan(a):
            return isinstance(b, float) and math.isnan(b)
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    return a == b


def assert_same_rows(spark_df, root: str, sql: str, key: list[str]):
    """Rows must match by key, with doubles equal to a relative 1e-9."""
    cols, expected = duckdb_rows(root, sql)
    got_cols = spark_df.columns
    assert [c.lower() for c in cols] == [c.lower() for c in got_cols], (cols, got_cols)
    got = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    expected = [tuple(_norm(v) for v in r) for r in expected]
    idx = [got_cols.index(k) for k in key]

    def keyed(rows):
        out = {}
        for r in rows:
            k = tuple(r[i] for i in idx)
            assert k not in out, f"repeated key {k}"
            out[k] = r
        return out

    g, e = keyed(got), keyed(expected)
    missing = set(e) - set(g)
    extra = set(g) - set(e)
    assert not missing and not extra, (f"missing {len(missing)} e.g. {list(missing)[:3]}; "
                                       f"extra {len(extra)} e.g. {list(extra)[:3]}")
    bad = [(k, g[k], e[k]) for k in e if not all(_close(a, b) for a, b in zip(g[k], e[k]))]
    assert not bad, f"{len(bad)} rows differ, e.g. {bad[:3]}"
    return len(got)
