"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import glob
import math
import os
from collections import Counter

import duckdb


def duckdb_rows(sql: str, base_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(base_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def normalized(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def assert_same_rows(df, sql: str, base_dir: str, min_rows: int = 1):
    """Spark rows of ``df`` equal DuckDB rows of ``sql`` as multisets (by column name)."""
    cols, expected = duckdb_rows(sql, base_dir)
    assert list(df.columns) == cols, (df.columns, cols)
    got = df.collect()
    exp_c, got_c = normalized(expected), normalized([tuple(r) for r in got])
    missing = exp_c - got_c
    extra = got_c - exp_c
    assert not missing and not extra, (
        f"{len(missing)} missing e.g. {list(missing)[:3]}, {len(extra)} extra e.g. {list(extra)[:3]}")
    assert len(got) >= min_rows, "result is empty"
