"""Compare a Spark result with a reference SQL query run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from collections import Counter

import duckdb


# DuckDB result types and the Spark simple type names they correspond to.
DUCK_TO_SPARK = {
    "BIGINT": "bigint", "INTEGER": "int", "VARCHAR": "string", "DOUBLE": "double", "DATE": "date",
    "BOOLEAN": "boolean", "TIMESTAMP": "timestamp_ntz", "VARCHAR[]": "array<string>",
}


def _connect(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def duck_rows(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    cur = _connect(folder).execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def duck_types(sql: str, folder: str) -> list[str]:
    return [DUCK_TO_SPARK.get(r[1], r[1]) for r in _connect(folder).execute(f"DESCRIBE {sql}").fetchall()]


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        if v == 0:
            return 0.0
        return float(f"{v:.{digits}g}")
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def normalized(rows, digits: int = 9) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in row) for row in rows)


def assert_same_rows(df, sql: str, folder: str, digits: int = 9) -> None:
    """Same columns in the same order and the same multiset of rows (floats to ``digits`` digits)."""
    cols, expected = duck_rows(sql, folder)
    assert df.columns == cols, (df.columns, cols)
    spark_types = [f.dataType.simpleString() for f in df.schema.fields]
    assert spark_types == duck_types(sql, folder), (spark_types, duck_types(sql, folder))
    got = [tuple(r) for r in df.collect()]
    g, e = normalized(got, digits), normalized(expected, digits)
    missing = e - g
    extra = g - e
    assert not missing and not extra, f"missing {list(missing.items())[:5]} extra {list(extra.items())[:5]} ({len(got)} vs {len(expected)} rows)"
