"""The exact grouped median against numpy, including ties and one dominant group."""

from __future__ import annotations

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from rotapanel.operators.stats import grouped_median


def _expected(rows):
    groups: dict[str, list[float]] = {}
    for g, v in rows:
        if v is not None:
            groups.setdefault(g, []).append(v)
    return {g: float(np.median(vs)) for g, vs in groups.items()}


def test_skewed_group_with_ties(spark):
    rng = np.random.default_rng(7)
    hot = [("hot", float(v)) for v in rng.integers(0, 50, 30_000)]
    cold = [(f"g{i % 7}", float(v)) for i, v in enumerate(rng.normal(100, 30, 3_000).round(2))]
    rows = hot + cold + [("g1", None), ("empty", None)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(8)
    got = {r["g"]: r["median"] for r in grouped_median(df, ["g"], "v").collect()}
    assert got == _expected(rows)


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.sampled_from("abc"), st.one_of(st.none(), st.integers(-5, 5).map(float))), max_size=40))
def test_matches_numpy(spark, rows):
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r["g"]: r["median"] for r in grouped_median(df, ["g"], "v").collect()}
    assert got == _expected(rows)
