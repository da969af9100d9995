"""Income figures, weights and histories of people, against hand-worked and brute-force results on made-up rows."""

from __future__ import annotations

import math
from itertools import product

import pytest

from rotapanel import jobs
from rotapanel.operators import histories, income, weighting

INCOME = (
    "wave string, survey_year smallint, household_id string, individual_id string, equivalence_weight float, "
    "cross_weight double, panel_weight_4y double, hh_total_disposable_income double"
)


def household(year, home, people, amount, wave="21222324"):
    """Rows of one household: each person's id, equivalence weight, cross-sectional and four-year weight."""
    return [(wave, year, home, person, units, cross, four, amount) for person, units, cross, four in people]


def test_income_is_shared_by_members(spark):
    rows = household(2024, "h1", [("a", 1.0, 2.0, None), ("b", 0.5, 1.0, None)], 300.0) * 2
    rows += household(2024, "h2", [("c", 1.0, 3.0, None), (None, None, None, None)], 60.0)
    rows += household(2024, "h3", [("d", None, 5.0, None), ("e", 1.0, 5.0, None)], 900.0)
    rows += household(2024, "h4", [("f", 1.0, 0.0, None)], 1.0) + household(2024, None, [("g", 1.0, 9.0, None)], 1.0)
    panel = spark.createDataFrame(rows, INCOME)
    row = income.income_indicators(panel).collect()
    assert [tuple(r)[:6] for r in row] == [("21222324", 2024, 3, 60.0, 36.0, 0.0)]
    # Three people at 200, 200 and 60: pairs apart are 2*(2+1)*3*140, over 2*6*(600+180).
    assert math.isclose(row[0]["gini"], 2 * 3 * 3 * 140 / (2 * 6 * 780))


def test_equal_and_zero_incomes(spark):
    rows = household(2023, "h", [("a", 1.0, 2.0, None), ("b", 1.0, 7.0, None)], 10.0) + household(2024, "h", [("a", 1.0, 2.0, None)], 0.0)
    found = {r["survey_year"]: (r["gini"], r["poverty_rate"]) for r in income.income_indicators(spark.createDataFrame(rows, INCOME)).collect()}
    assert found == {2023: (0.0, 0.0), 2024: (None, 0.0)}
    assert income.income_indicators(spark.createDataFrame([], INCOME)).count() == 0


def test_persistent_poverty_over_moves_and_missing_years(spark):
    rows = []
    for year in (2021, 2022, 2023, 2024):
        rows += household(year, "rich", [(f"r{i}", 1.0, 10.0, 1.0) for i in range(5)], 500.0)
        if year != 2022:
            rows += household(year, "gap", [("gap", 1.0, 1.0, 1.0)], 1.0)
        # Poor in 2021, 2023 and 2024; in 2023 only in the second of two households.
        rows += household(year, "first", [("moves", 1.0, 1.0, 3.0)], 1.0 if year in (2021, 2024) else 100.0)
        rows += household(year, "once", [("once", 1.0, 1.0, 1.0)], 1.0 if year == 2024 else 100.0)
    rows += household(2023, "second", [("moves", 1.0, 1.0, None)], 2.0)
    found = income.persistent_poverty(spark.createDataFrame(rows + rows[:7], INCOME)).collect()
    assert [tuple(r) for r in found] == [("21222324", 7, 1, 100 * 3.0 / 9.0)]


def test_precision_equals_leaving_out_each_sub_sample(spark):
    homes = [(f"h{i}", i % 3 if i % 5 else None, 10.0 + 7 * i % 50) for i in range(12)]
    rows = [r for name, _, amount in homes for r in household(2024, name, [(f"p{name}", 1.0, 1.0 + len(name), None)], amount)]
    groups = spark.createDataFrame(
        [("21222324", 2024, name, group) for name, group, _ in homes], "wave string, survey_year smallint, household_id string, sub_sample tinyint"
    )
    row = income.indicator_precision(spark.createDataFrame(rows, INCOME), groups).first()
    parts = []
    for left_out in range(3):
        names = {name for name, group, _ in homes if group != left_out}
        part = spark.createDataFrame([r for r in rows if r[2] in names], INCOME)
        parts.append(income.income_indicators(part).first())
    assert row["n_groups"] == 3
    for figure, error in (("median_income", "median_se"), ("poverty_rate", "poverty_se"), ("gini", "gini_se")):
        values = [p[figure] for p in parts]
        mean = sum(values) / 3
        assert math.isclose(row[error], math.sqrt(2 / 3 * sum((v - mean) ** 2 for v in values)), rel_tol=1e-9, abs_tol=1e-12)


def test_weights_match_both_margins(spark):
    people = [(f"p{i}", 1 + i % 2, (5, 30, 50, 80)[i % 4], 10.0 + i, (3.0 + i % 7) if i % 3 else None) for i in range(60)]
    people += [("nosex", None, 30, 9.0, 9.0), ("child", 1, 14, 4.0, 0.0)]
    panel = spark.createDataFrame(
        [("21222324", 2024, *p) for p in people] * 2,
        "wave string, survey_year smallint, individual_id string, sex tinyint, age tinyint, cross_weight double, panel_weight_4y double",
    )
    found = {r["individual_id"]: r["weight"] for r in weighting.attrition_weights(panel).collect()}
    band = {p[0]: sum(p[2] >= a for a in (15, 40, 65)) for p in people}
    known = [p for p in people if p[1] is not None]
    weight = {p[0]: p[4] for p in known if p[4]}
    for _ in range(100):
        for of in ({p[0]: p[1] for p in known}, band):
            now, goal = {}, {}
            for p in known:
                goal[of[p[0]]] = goal.get(of[p[0]], 0) + p[3]
                now[of[p[0]]] = now.get(of[p[0]], 0) + weight.get(p[0], 0)
            weight = {p: w * goal[of[p]] / now[of[p]] for p, w in weight.items()}
    assert found.keys() == weight.keys()
    assert all(math.isclose(found[p], weight[p], rel_tol=1e-9) for p in weight)


def test_spells_run_over_the_new_year_and_end_at_gaps(spark):
    calendar = ["m1", "m2", "m3"]
    rows = [
        ("w", "a", 2020, 1, 1, 2), ("w", "a", 2020, 1, 1, 2), ("w", "a", 2021, 2, None, 2), ("w", "a", 2023, 2, 2, 2),
        ("w", "b", 2020, 1, 1, 1), ("w", "b", 2020, 1, 3, 1), ("w", None, 2020, 1, 1, 1), ("w", "c", None, 1, 1, 1),
    ]
    schema = "wave string, individual_id string, survey_year smallint, m1 tinyint, m2 tinyint, m3 tinyint"
    found = histories.activity_spells(spark.createDataFrame(rows, schema), calendar).collect()
    # The calendar has three months, so the rest of each year is unknown.
    spells = {(r["individual_id"], r["start_month"], r["end_month"], r["activity"], r["start_seen"], r["end_seen"]) for r in found}
    assert spells == {
        ("a", "2020-01", "2020-02", 1, False, True), ("a", "2020-03", "2020-03", 2, True, False),
        ("a", "2021-01", "2021-01", 2, False, False), ("a", "2021-03", "2021-03", 2, False, False),
        ("a", "2023-01", "2023-03", 2, False, False), ("b", "2020-01", "2020-01", 1, False, False), ("b", "2020-03", "2020-03", 1, False, False),
    }
    months = [f"c{i}" for i in range(12)]
    schema = "wave string, individual_id string, survey_year smallint, " + ", ".join(f"{m} tinyint" for m in months)
    years = [("w", "a", 2020, *[1] * 6, *[2] * 6), ("w", "a", 2021, *[2] * 12), ("w", "a", 2022, 3, *[None] * 11)]
    found = histories.activity_spells(spark.createDataFrame(years, schema), months).collect()
    assert {tuple(r)[2:] for r in found} == {
        ("2020-01", "2020-06", 1, 6, False, True), ("2020-07", "2021-12", 2, 18, True, True), ("2022-01", "2022-01", 3, 1, True, False),
    }


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_revisions_equal_a_comparison_of_sets(spark, data_dir, folder):
    path = str(data_dir / folder)
    panel = jobs.panel(spark, path, lengths=False)
    kept = [c for c in panel.columns if c not in ("wave", "individual_id", "household_id", "survey_year")]
    values: dict = {}
    for r in panel.collect():
        key = tuple(r[c] for c in ("individual_id", "household_id", "survey_year"))
        sets = values.setdefault(r["wave"], {})
        if None not in key:
            mine = sets.setdefault(tuple(str(k).replace(" ", "") for k in key), {c: set() for c in kept})
            for c in kept:
                mine[c].add(r[c].replace(" ", "") if isinstance(r[c], str) else r[c])
    waves = sorted(values)
    expected = {}
    for (a, b), c in product(zip(waves, waves[1:]), kept):
        both = values[a].keys() & values[b].keys()
        if both:
            expected[a, b, c] = (len(both), sum(values[a][k][c] != values[b][k][c] for k in both))
    found = {tuple(r)[:3]: tuple(r)[3:] for r in jobs.overlap_revisions(spark, path).collect()}
    assert found == expected


def test_histories_move_each_row_once(spark):
    """Rows are moved to their person-year as they are; sets and newest values are found there."""
    schema = "wave string, individual_id string, household_id string, survey_year smallint, a int, b string"
    rows = [("w1", "p 1", "h", 2020, 1, "x"), ("w1", "p1", "h", 2020, None, "x"), ("w2", "p1", "h", 2020, 1, "x "), ("w2", "p1", "h", 2020, 2, "x")]
    panel = spark.createDataFrame(rows + [("w1", "p2", "h", 2020, None, "y"), ("w2", "p2", "h", 2020, None, "z")], schema)
    revisions = histories.overlap_revisions(panel, panel)
    for found in (revisions, histories.merged_history(panel)):
        plan = found._jdf.queryExecution().executedPlan().toString()
        moved = [line for line in plan.splitlines() if "Exchange hashpartitioning(individual_id" in line]
        assert len(moved) == 1 and "REPARTITION_BY_COL" in moved[0]
    assert {tuple(r) for r in revisions.collect()} == {("w1", "w2", "a", 2, 1), ("w1", "w2", "b", 2, 1)}
