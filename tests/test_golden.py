"""A hand-worked wave read from real CSV files, end to end.

The rows are invented for the test: wave 21222324 with seven people, two
households with members, one memberless household, a survey row without a
roster row, and a person listed in two households in the same year.
"""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from rotapanel.operators import counts, duplicates
from rotapanel.plans import checks
from rotapanel.plans.build import build_panel
from rotapanel.sources.csv_release import read_release_files

FILES = {
    "fk": """FKIMLIK,HKIMLIK,FK010,FK070,FK090,FK060_2,FK060_3,FK060_4
P1,H1,2021,40,1,.,.,.
P1,H1,2024,43,1,10.5,11.5,12.5
P2,H1,2024,38,2,9.5,9.75,.
P3,H1,2024,20,2,8.0,.,.
P3,H2,2024,20,2,8.0,.,.
P4,H2,2024,4,.,.,.,.
P5,H9,2024,50,1,7.0,.,.
P6,H2,2020,61,1,.,.,.
""",
    "f": """FKIMLIK,HKIMLIK,FB010,FG010
P1,H1,2021,1000.5
P1,H1,2024,2000
P7,H1,2024,5
""",
    "h": """HKIMLIK,HB010,HB020,HG110
H1,2021,1,100
H1,2024,1,300
H8,2024,2,900
""",
    "hk": """HKIMLIK,HK010,HK110
H1,2021,1
H1,2024,1
H2,2020,1
H2,2024,1
H7,2024,9
H8,2024,9
""",
}

NAMES = [
    ("FKIMLIK", "individual_id"), ("HKIMLIK", "household_id"), ("FB010", "survey_year"),
    ("FK070", "age"), ("FK090", "sex"), ("HB020", "urban_rural"), ("HG110", "hh_total_disposable_income"),
    ("FK060_2", "panel_weight_2y"), ("FK060_3", "panel_weight_3y"), ("FK060_4", "panel_weight_4y"),
]

EXPECTED = [
    ("P1", "H1", 2021, 4, 1000.5, 100.0, False),
    ("P1", "H1", 2024, 4, 2000.0, 300.0, False),
    ("P2", "H1", 2024, 3, None, 300.0, False),
    ("P3", "H1", 2024, 2, None, 300.0, True),
    ("P3", "H2", 2024, 2, None, None, True),
    ("P4", "H2", 2024, None, None, None, False),
    ("P6", "H2", 2020, None, None, None, False),
    (None, "H7", 2024, None, None, None, True),
    (None, "H8", 2024, None, None, None, True),
]


@pytest.fixture(scope="module")
def golden(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("golden")
    files = []
    for role, text in FILES.items():
        path = folder / f"pnl21222324_{role}.csv"
        path.write_text(text)
        files.append(("21222324", role, str(path), ","))
    raw, widths = read_release_files(spark, files)
    codebook = spark.createDataFrame([(i, c, n) for i, (c, n) in enumerate(NAMES)], "row_no bigint, variable_code string, variable_name string")
    panel = build_panel(raw, codebook).cache()
    return panel, raw, widths


def _key(row):
    return tuple("￿" if v is None else str(v) for v in row)


def test_panel_rows(golden):
    panel, _, _ = golden
    got = panel.select(
        "individual_id", "household_id", "survey_year", "max_panel_length", "FG010", "hh_total_disposable_income", "is_duplicate"
    )
    rows = sorted((tuple(r) for r in got.collect()), key=_key)
    assert rows == sorted(EXPECTED, key=_key)


def test_header_widths(golden):
    _, _, widths = golden
    assert widths == {("21222324", "fk"): 8, ("21222324", "f"): 4, ("21222324", "h"): 4, ("21222324", "hk"): 3}


def test_year_range(golden):
    panel, _, _ = golden
    rows = [tuple(r) for r in checks.year_range_check(panel).collect()]
    assert rows == [("21222324", 2021, 2024, 1)]


def test_raw_counts(golden):
    panel, raw, _ = golden
    rows = {(r["survey_year"]): (r["n_pooled"], r["n_raw"], r["mismatch"]) for r in checks.raw_count_check(panel, raw["fk"]).collect()}
    assert rows == {2020: (1, 1, False), 2021: (1, 1, False), 2024: (4, 5, True)}


def test_sizes(golden):
    panel, _, _ = golden
    assert [tuple(r) for r in counts.people_by_length(panel).collect()] == [("21222324", 1, 1, 1, 3)]
    assert counts.people_overall(panel).first()["n_people"] == 5
    cumulative = {r["min_length"]: r["n"] for r in counts.people_at_least(panel).collect()}
    assert cumulative == {2: 3, 3: 2, 4: 1}


def test_null_keys_and_duplicates(golden):
    panel, _, _ = golden
    nulls = {r["column"]: r["n_null"] for r in checks.null_key_check(panel).collect()}
    assert nulls == {"wave": 0, "max_panel_length": 4, "survey_year": 0, "individual_id": 2}
    assert tuple(duplicates.duplicate_key_check(panel).first()) == (4, 2, 1)


def test_shares_and_metrics(golden):
    panel, _, _ = golden
    shares = {r["max_panel_length"]: r["share"] for r in counts.length_shares(panel).collect()}
    assert shares == {2: 40.0, 3: 20.0, 4: 40.0}
    m = checks.wave_metrics(panel).first()
    assert math.isclose(m["pct_female"], 75.0) and math.isclose(m["mean_age"], 25.0) and math.isclose(m["pct_urban"], 100.0)


def test_household_only_rows(golden):
    panel, _, _ = golden
    assert [tuple(r) for r in counts.household_only_rows(panel).collect()] == [("21222324", 2, 2)]
    memberless = {r["household_id"] for r in counts.household_members(panel).where(F.col("memberless")).collect()}
    assert memberless == {"H7", "H8"}
