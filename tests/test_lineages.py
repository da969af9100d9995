"""Household lineages on made-up rows, against a plain search over the same links."""

from __future__ import annotations

import random

from rotapanel.operators.lineages import household_lineages

IDS = "individual_id string, household_id string"


def test_movers_tie_households_together(spark):
    rows = [("a", "h2"), ("a", "h 3"), ("b", "h3"), ("b", "h1"), ("b", "h1"), ("c", "h4"), (None, "h5"), (None, "h1"), ("d", None)]
    found = sorted(tuple(r) for r in household_lineages(spark.createDataFrame(rows, IDS)).collect())
    assert found == [("h1", "h1", 3, 2), ("h2", "h1", 3, 2), ("h3", "h1", 3, 2), ("h4", "h4", 1, 1), ("h5", "h5", 1, 0)]
    assert household_lineages(spark.createDataFrame([], IDS)).count() == 0


def test_long_chains_and_random_moves(spark):
    rng = random.Random(5)
    names = rng.sample(range(1000, 9999), 160)
    rows = [(f"chain{i}", str(names[i + k])) for i in range(59) for k in (0, 1)]
    rows += [(f"p{rng.randrange(70)}", str(rng.choice(names[60:]))) for _ in range(110)]
    root = {home: home for _, home in rows}
    changed = True
    while changed:
        changed = False
        for person in {p for p, _ in rows}:
            homes = [h for p, h in rows if p == person]
            lowest = min(root[h] for h in homes)
            for h in homes:
                changed |= root[h] != lowest
                root[h] = lowest
    found = {r["household_id"]: r["lineage_id"] for r in household_lineages(spark.createDataFrame(rows, IDS)).collect()}
    assert found == root
