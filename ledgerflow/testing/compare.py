"""Compare a Spark DataFrame with a DuckDB query as multisets of rows.

DuckDB reads the same Parquet files, each registered as a view named after
its table.  Rows are normalized (NaN to a marker, -0.0 to 0.0, lists to
tuples) and compared as multisets with exact float equality, so order
never matters and NaN equals NaN.
"""

from __future__ import annotations

import glob
import math
import os
from collections import Counter
from datetime import datetime

from pyspark.sql import DataFrame


def duckdb_views(data_dir: str):
    """A DuckDB connection with one view per ``<table>.parquet`` of ``data_dir``."""
    import duckdb

    con = duckdb.connect()
    for path in sorted(glob.glob(os.path.join(data_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return ("nan",)
        return 0.0 if value == 0 else value
    if isinstance(value, datetime) and value.tzinfo:  # Spark returns local times without naming the zone
        return value.astimezone().replace(tzinfo=None)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, _norm(v)) for k, v in value.items()))
    return value


def normalized_rows(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def spark_rows(df: DataFrame) -> Counter:
    return normalized_rows(tuple(r) for r in df.collect())


def duckdb_rows(con, sql: str) -> Counter:
    return normalized_rows(con.execute(sql).fetchall())


def diff(expected: Counter, actual: Counter, limit: int = 5) -> str:
    missing = list((expected - actual).elements())[:limit]
    extra = list((actual - expected).elements())[:limit]
    return f"missing={missing} extra={extra}"
