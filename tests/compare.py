"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import math
from collections import Counter
from decimal import Decimal

import duckdb
import numpy as np
import pandas as pd

TABLES = (
    "person_roster", "person_survey", "household_survey", "household_roster", "wave_registry",
    "file_layouts", "codebook_names", "codebook_labels", "published_sizes", "customer", "orders", "supplier",
)


def duckdb_result(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (float, np.floating, Decimal)):
        f = float(v)
        return float(f"{f:.9g}")
    if isinstance(v, (bool, np.bool_)):
        return bool(v)
    if isinstance(v, (int, np.integer)):
        return int(v)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def rows_of(values) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in values)


def spark_rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def diff(spark_values, duck_values, limit: int = 5) -> str:
    a, b = rows_of(spark_values), rows_of(duck_values)
    only_a, only_b = a - b, b - a
    if not only_a and not only_b:
        return ""
    return (
        f"spark-only {sum(only_a.values())}: {list(only_a.elements())[:limit]}\n"
        f"sql-only {sum(only_b.values())}: {list(only_b.elements())[:limit]}"
    )


def as_frame(cols, rows) -> pd.DataFrame:
    return pd.DataFrame(rows, columns=cols)
