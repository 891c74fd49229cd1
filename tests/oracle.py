"""Compare a Spark result with a DuckDB statement over the same landed tables."""

from __future__ import annotations

import glob
import math
import os
from collections import Counter

import duckdb


def duckdb_rows(sql: str, root: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(root, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    cols = rel.columns
    return cols, rel.fetchall()


def _norm(v, places: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, places) + 0.0
    if hasattr(v, "isoformat"):
        return v.isoformat()
    return v


def normalised(rows, places: int = 6) -> Counter:
    return Counter(tuple(_norm(v, places) for v in r) for r in rows)


def compare(spark_df, sql: str, root: str, places: int = 6, limit: int = 5) -> list[str]:
    """Differences between the two results as a list of messages (empty when equal)."""
    cols, expected = duckdb_rows(sql, root)
    got = spark_df.select(*cols).collect()
    a, b = normalised([tuple(r) for r in got], places), normalised(expected, places)
    if a == b:
        return []
    only_spark = list((a - b).elements())[:limit]
    only_sql = list((b - a).elements())[:limit]
    return [f"spark rows {sum(a.values())} vs sql rows {sum(b.values())}",
            f"only in spark: {only_spark}", f"only in sql: {only_sql}"]
