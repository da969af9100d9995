"""Each job against its reference SQL (DuckDB over the same Parquet tables).

Run on the smallest scale and on the small copy with nulls, repeated rows and
repeated keys; results are compared as multisets with doubles rounded to nine
significant digits.
"""

from __future__ import annotations

import pytest
from compare import diff, duckdb_result, spark_rows

from rotapanel import jobs
from rotapanel.sql import oracle_queries

ORACLES = oracle_queries()
FOLDERS = ("sf0.001", "odd")


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(ORACLES))
def test_job_matches_reference_sql(spark, data_dir, folder, name):
    path = str(data_dir / folder)
    cols, expected = duckdb_result(path, ORACLES[name])
    df = getattr(jobs, name)(spark, path)
    assert df.columns == cols
    problem = diff(spark_rows(df), expected)
    assert not problem, problem
