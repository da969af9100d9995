"""Small made-up panels and releases with results worked out by hand."""

from __future__ import annotations

import datetime as dt

from rotapanel import jobs
from rotapanel.plans import checks
from rotapanel.plans.build import build_panel, build_panel_columns
from rotapanel.sources.files import open_filesystem

PANEL = "wave string, individual_id string, survey_year int, sex int, age int, urban_rural int"


def test_column_of_null_tokens_still_clashes(spark):
    """ALTORN stands in both person files; in the survey it holds only the token for a missing value."""
    raw = {
        "fk": spark.createDataFrame(
            [("21222324", "P1", "H1", "2024", "7", ".", ".", ".")],
            "wave string, FKIMLIK string, HKIMLIK string, FK010 string, ALTORN string, FK060_2 string, FK060_3 string, FK060_4 string",
        ),
        "f": spark.createDataFrame(
            [("21222324", "P1", "H1", "2024", ".")], "wave string, FKIMLIK string, HKIMLIK string, FB010 string, ALTORN string"
        ),
        "h": spark.createDataFrame([("21222324", "H1", "2024")], "wave string, HKIMLIK string, HB010 string"),
        "hk": spark.createDataFrame([("21222324", "H1", "2024")], "wave string, HKIMLIK string, HK010 string"),
    }
    names = spark.createDataFrame([], "row_no bigint, variable_code string, variable_name string")
    panel = build_panel(raw, names)
    assert [tuple(r) for r in panel.select("ALTORN_x", "ALTORN_y").collect()] == [(None, 7)]
    assert panel.columns == build_panel_columns(raw, names)


def test_latest_year_figures(spark):
    panel = spark.createDataFrame(
        [
            ("18192021", "a", 2020, 1, 90, 2),
            ("18192021", "a", 2021, 2, 30, 1),
            ("18192021", "a", 2021, 2, 30, 1),
            ("18192021", "b", 2021, 1, 50, 1),
            ("18192021", "c", 2021, 1, 50, 1),
            ("19202122", "a", 2022, 2, 32, 1),
            ("19202122", None, 2022, None, None, 1),
            ("20212223", "d", None, 1, 20, 1),
        ],
        PANEL,
    )
    years = {r["wave"]: tuple(r)[1:] for r in checks.last_observed_year(panel).collect()}
    assert years == {"18192021": (2021, 4, 3), "19202122": (2022, 2, 1), "20212223": (None, 0, 0)}
    metrics = {r["wave"]: tuple(r)[1:] for r in checks.wave_metrics(panel).collect()}
    assert metrics == {"18192021": (50.0, 40.0, 100.0), "19202122": (100.0, 32.0, 100.0), "20212223": (None, None, None)}
    moves = {r["metric"]: tuple(r)[1:] for r in checks.metric_drift_check(panel, limits=[("pct_female", 5.0), ("mean_age", 10.0)]).collect()}
    assert moves == {
        "pct_female": ("18192021", "19202122", 50.0, True),
        "mean_age": ("18192021", "19202122", -8.0, False),
    }


def test_a_person_in_two_households_adds_one_weight(spark):
    panel = spark.createDataFrame(
        [("18192021", "a", 10.0), ("18192021", "a", 10.0), ("18192021", "b", 30.0), ("19202122", "a", 44.0), ("19202122", "b", None)],
        "wave string, individual_id string, panel_weight_2y double",
    )
    row = checks.weight_smoothness_check(panel).first().asDict()
    assert (row["n_from"], row["n_to"], row["total_from"], row["total_to"], row["mean_from"]) == (2, 1, 40.0, 44.0, 20.0)
    assert not row["flagged"]


def test_release_date_follows_the_release_instant():
    evening = dt.datetime(2026, 3, 1, 23, 30, tzinfo=dt.timezone(dt.timedelta(hours=-3)))
    assert jobs.release_facts(None, evening)["release_date"] == "2026-03-02"
    assert jobs.release_facts({"release_date": "2026-04-01"}, evening)["release_date"] == "2026-04-01"


def test_local_paths_and_uris(tmp_path):
    assert open_filesystem(str(tmp_path))[1] == open_filesystem(f"file://{tmp_path}")[1] == str(tmp_path)
