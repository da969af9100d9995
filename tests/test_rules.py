"""Edge cases of the pipeline's semantic rules, on small tables built here."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from rotapanel.functions.text import clean_text, value_label_map
from rotapanel.operators.assemble import assemble_panel
from rotapanel.operators.counts import length_shares
from rotapanel.operators.duplicates import duplicate_examples
from rotapanel.operators.rename import apply_rename, rename_map
from rotapanel.operators.typing import cast_failures, type_release_table
from rotapanel.plans import checks
from rotapanel.plans.build import build_panel, build_panel_rows, type_releases
from rotapanel.sources.csv_release import read_release_files
from rotapanel.sources.files import MISSING, hash_paths


def _raw(spark, rows, cols):
    return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in cols))


def _tables(spark, fk, f=None, h=None, hk=None):
    """Raw role tables from row lists; every column is text, as released."""
    fk_cols = ["wave", "FKIMLIK", "HKIMLIK", "FK010", "FK060_2", "FK060_3", "FK060_4"]
    return {
        "f": _raw(spark, f or [], ["wave", "FKIMLIK", "HKIMLIK", "FB010", "FG010"]),
        "fk": _raw(spark, fk, fk_cols),
        "h": _raw(spark, h or [], ["wave", "HKIMLIK", "HB010", "HB020"]),
        "hk": _raw(spark, hk or [], ["wave", "HKIMLIK", "HK010", "HK110"]),
    }


def test_headers_align_by_name_across_separators(spark, scratch):
    (scratch / "a.csv").write_text("FKIMLIK,HKIMLIK,FK010\nP1,H1,2021\n")
    (scratch / "b.csv").write_text("FK010;FKIMLIK;HKIMLIK;FK090\n2022;P2;H2;1\n")
    raw, widths = read_release_files(spark, [("w1", "fk", str(scratch / "a.csv"), ","), ("w2", "fk", str(scratch / "b.csv"), ";")])
    rows = {r["FKIMLIK"]: (r["HKIMLIK"], r["FK010"], r["FK090"]) for r in raw["fk"].collect()}
    assert rows == {"P1": ("H1", "2021", None), "P2": ("H2", "2022", "1")}
    assert widths == {("w1", "fk"): 3, ("w2", "fk"): 4}


def test_null_tokens_exact_and_ids_untouched(spark):
    raw = _raw(spark, [("w", ".", "007", ""), ("w", "NA", "12 34", " NA"), ("w", "na", "x", "nan")], ["wave", "FK070", "FKIMLIK", "FK220"])
    typed = type_release_table(raw.select("wave", "FKIMLIK", "FK220"), "fk")
    assert sorted(typed.collect(), key=str) == sorted(
        [("w", "007", None), ("w", "12 34", " NA"), ("w", "x", None)], key=str
    )
    bad = {(r["value"], r["n"]) for r in cast_failures({"fk": raw}).collect()}
    assert bad == {("na", 1)}


@pytest.mark.parametrize("value", ["3.5", "300", "1,5", " 7", "1e2"])
def test_unparseable_integer_stops_strict_load(spark, value):
    raw = _raw(spark, [("w", value)], ["wave", "FK070"])
    with pytest.raises(Exception, match="cannot parse fk.FK070 as tinyint"):
        type_release_table(raw, "fk").collect()
    assert [(r["value"], r["n"]) for r in cast_failures({"fk": raw}).collect()] == [(value, 1)]


def test_valid_numbers_parse(spark):
    raw = _raw(spark, [("w", "+5", "-0.5e1", "2021")], ["wave", "FK070", "FG010", "FB010"])
    row = type_release_table(raw, "f").first()
    assert (row["FK070"], row["FG010"], row["FB010"]) == (5, -5.0, 2021)
    assert cast_failures({"f": raw}).count() == 0


def test_null_household_keys_match(spark):
    t = _tables(spark, fk=[("w", "P1", ".", "2021", ".", ".", ".")], hk=[("w", ".", "2021", "1")])
    rows = [(r["FKIMLIK"], r["HKIMLIK"], r["HK110"]) for r in assemble_panel(type_releases(t)).collect()]
    assert rows == [("P1", None, 1)]


def test_column_in_two_files_is_suffixed_and_moved_column_pools(spark):
    t = _tables(
        spark,
        fk=[("w1", "P1", "H1", "2021", ".", ".", "."), ("w2", "P2", "H2", "2022", ".", ".", ".")],
        f=[("w1", "P1", "H1", "2021", "5"), ("w2", "P2", "H2", "2022", "6")],
        hk=[("w1", "H1", "2021", "1"), ("w2", "H2", "2022", "1")],
    )
    # ALTORN sits in both rosters in w2 only; FB100 moves from the person roster (w1) to the survey (w2).
    t["fk"] = t["fk"].withColumn("ALTORN", F.when(F.col("wave") == "w2", F.lit("7"))).withColumn(
        "FB100", F.when(F.col("wave") == "w1", F.lit("1"))
    )
    t["hk"] = t["hk"].withColumn("ALTORN", F.lit("9"))
    t["f"] = t["f"].withColumn("FB100", F.when(F.col("wave") == "w2", F.lit("2")))
    panel = assemble_panel(type_releases(t))
    assert {"ALTORN", "ALTORN_x", "ALTORN_y", "FB100"} <= set(panel.columns)
    assert "FB100_x" not in panel.columns
    rows = {r["wave"]: (r["ALTORN"], r["ALTORN_x"], r["ALTORN_y"], r["FB100"]) for r in panel.collect()}
    assert rows == {"w1": (9, None, None, 1), "w2": (None, 7, 9, 2)}


def test_panel_packed_for_its_joins_has_the_same_rows(spark):
    t = _tables(
        spark,
        fk=[("w1", "P1", "H1", "2021", "1", ".", "."), ("w1", "P1", "H1", "2021", ".", ".", "."), ("w2", ".", ".", "2022", ".", ".", "2.5")],
        f=[("w1", "P1", "H1", "2021", "5"), ("w2", "P9", "H2", "2022", "6")],
        hk=[("w1", "H1", "2021", "1"), ("w1", "H3", "2021", "."), ("w2", ".", "2022", "3")],
    )
    t["fk"] = t["fk"].withColumn("ALTORN", F.when(F.col("wave") == "w2", F.lit("7"))).withColumn("FB100", F.lit("1")).withColumn("FK250", F.lit("0.1"))
    t["hk"] = t["hk"].withColumn("ALTORN", F.lit("9"))
    panel, packed = (assemble_panel(type_releases(t), whole=whole) for whole in (False, True))
    assert packed.dtypes == panel.dtypes
    assert sorted(map(str, packed.collect())) == sorted(map(str, panel.collect()))
    # The plan's small numbers meet in arrays, before any join.
    assert "of_tinyint" in packed._jdf.queryExecution().optimizedPlan().toString()


def test_whole_panel_moves_each_row_once(spark):
    """Repeated lines in every table, and a household with answers but no people."""
    t = _tables(
        spark,
        fk=[("w1", "P1", "H1", "2021", "1", ".", "."), ("w1", "P1", "H1", "2021", ".", ".", "3"), ("w1", ".", "H1", "2021", ".", ".", "."), ("w1", "P2", "H9", "2021", ".", ".", ".")],
        f=[("w1", "P1", "H1", "2021", "5"), ("w1", "P1", "H1", "2021", "6"), ("w1", "P1", "H2", "2021", "7"), ("w1", ".", "H1", "2021", "8")],
        h=[("w1", "H1", "2021", "9"), ("w1", "H1", "2021", "8"), ("w1", "H2", "2021", "7"), ("w1", "H2", "2021", "6")],
        hk=[("w1", "H1", "2021", "1"), ("w1", "H1", "2021", "1"), ("w1", "H2", "2021", "3")],
    )
    panel, whole = (assemble_panel(type_releases(t), whole=whole) for whole in (False, True))
    assert sorted(map(str, whole.collect())) == sorted(map(str, panel.collect()))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        plan = assemble_panel(type_releases(t), lengths=False, whole=True)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    # People with their answers, household answers, households.
    assert plan.count("Exchange hashpartitioning") == 3


def test_chosen_columns_of_the_panel(spark):
    """They equal the whole panel's, also where two files of a wave have a column of that name."""
    t = _tables(
        spark,
        fk=[("w1", "P1", "H1", "2021", "1", ".", "."), ("w1", "P1", "H1", "2021", ".", ".", "3")],
        f=[("w1", "P1", "H1", "2021", "5"), ("w1", "P1", "H1", "2021", "6")],
        h=[("w1", "H1", "2021", "9")],
        hk=[("w1", "H1", "2021", "1"), ("w1", "H2", "2021", "3")],
    )
    t["fk"], t["hk"] = (t[role].withColumn("ALTORN", F.lit(value)) for role, value in (("fk", "7"), ("hk", "9")))
    codebook = spark.createDataFrame([(1, "FKIMLIK", "individual_id"), (2, "HB020", "home"), (3, "ALTORN_y", "sample")], "row_no bigint, variable_code string, variable_name string")
    columns = ["wave", "individual_id", "home", "sample"]
    rows = build_panel_rows(t, codebook, columns)
    assert sorted(map(str, rows.collect())) == sorted(map(str, build_panel(t, codebook).select(*columns).collect()))
    # Survey answers that nobody asked for are not even parsed.
    assert "f.FG010" not in rows._jdf.queryExecution().optimizedPlan().toString()


def test_duplicate_flag_spans_waves(spark):
    t = _tables(
        spark,
        fk=[("w1", "P1", "H1", "2021", ".", ".", "."), ("w1", "P1", "H2", "2021", ".", ".", "."), ("w2", "P1", "H3", "2022", ".", ".", ".")],
        hk=[("w1", "H1", "2021", "1"), ("w1", "H2", "2021", "1"), ("w2", "H3", "2022", "1")],
    )
    codebook = spark.createDataFrame([(1, "FKIMLIK", "individual_id"), (2, "FB010", "survey_year")], "row_no bigint, variable_code string, variable_name string")
    flags = {(r["wave"], r["HKIMLIK"]): r["is_duplicate"] for r in build_panel(t, codebook).collect()}
    assert flags == {("w1", "H1"): True, ("w1", "H2"): True, ("w2", "H3"): True}


def _panel(spark, rows):
    return spark.createDataFrame(
        rows,
        "wave string, individual_id string, household_id string, survey_year smallint, max_panel_length tinyint, "
        "sex tinyint, age tinyint, urban_rural tinyint, hh_total_disposable_income double",
    )


def test_shares_ignore_null_and_median_interpolates(spark):
    p = _panel(
        spark,
        [
            ("21222324", "A", "H", 2024, 2, 1, 30, 1, 1.0),
            ("21222324", "B", "H", 2024, 2, 2, 40, None, 2.0),
            ("21222324", "C", "H", 2024, 2, None, None, 2, 3.0),
            ("21222324", "D", "H", 2024, 2, None, None, None, 10.0),
        ],
    )
    row = checks.snapshot_profile(p).first()
    assert (row["pct_female"], row["mean_age"], row["pct_urban"], row["median_hh_income"]) == (50.0, 35.0, 50.0, 2.5)


def test_share_rounding_half_even_and_strict_limit(spark):
    # 1 of 16 rows is 6.25 % -> 6.2; shares moving 20 -> 30 are not above the limit.
    rows = [("10111213", f"p{i}", "H", 2012, 2 if i == 0 else 3, 1, 30, 1, 1.0) for i in range(16)]
    assert {r["max_panel_length"]: r["share"] for r in length_shares(_panel(spark, rows)).collect()}[2] == 6.2
    a = [("10111213", f"a{i}", "H", 2012, 2 if i < 2 else 3, 1, 30, 1, 1.0) for i in range(10)]
    b = [("12131415", f"b{i}", "H", 2014, 2 if i < 3 else 3, 1, 30, 1, 1.0) for i in range(10)]
    drift = {r["max_panel_length"]: (r["delta"], r["flagged"]) for r in checks.share_drift_check(_panel(spark, a + b)).collect()}
    assert drift[2][1] is False and abs(drift[2][0] - 10.0) < 1e-9


def test_metric_gap_is_not_bridged(spark):
    rows = [
        ("10111213", "a", "H", 2013, 2, 1, 50, 1, 1.0),
        ("12131415", "b", "H", 2015, 2, 1, None, 1, 1.0),
        ("14151617", "c", "H", 2017, 2, 1, 60, 1, 1.0),
    ]
    ages = [r for r in checks.metric_drift_check(_panel(spark, rows)).collect() if r["metric"] == "mean_age"]
    assert ages == []


def test_missing_published_wave_is_zero(spark):
    p = _panel(spark, [("21222324", "a", "H", 2024, 2, 1, 30, 1, 1.0)])
    published = spark.createDataFrame([("20212223", 2, 5)], "wave string, panel_length int, published bigint")
    assert [tuple(r) for r in checks.published_size_check(p, published).collect()] == [("20212223", 2, 5, 0, -5)]


def test_first_code_wins_and_renames_do_not_chain(spark):
    names = spark.createDataFrame(
        [(1, "a", "b"), (2, "b", "c"), (3, "a", "z"), (4, None, "q")], "row_no bigint, variable_code string, variable_name string"
    )
    mapping = {r["variable_code"]: r["variable_name"] for r in rename_map(names).collect()}
    assert mapping == {"a": "b", "b": "c"}
    df = spark.createDataFrame([(1, 2)], "a int, b int")
    assert apply_rename(df, mapping).columns == ["b", "c"]
    with pytest.raises(ValueError):
        apply_rename(spark.createDataFrame([(1, 2)], "a int, c int"), {"a": "c"})


def test_sample_returns_what_exists(spark):
    rows = [("21222324", p, h, 2024, 2, 1, 30, 1, 1.0) for p in ("x", "y", "z") for h in ("H1", "H2")]
    assert duplicate_examples(_panel(spark, rows), n=30).count() == 3


def test_value_labels(spark):
    df = spark.createDataFrame([("01 = a | 1 = b",), ("1 = x=y | junk | 2-5 = r",), ("free text",), (None,), (" +07 =\tSeven ",)], "v string")
    got = [r[0] for r in df.select(value_label_map(F.col("v"))).collect()]
    assert got == [{"1": "b"}, {"1": "x=y"}, None, None, {"7": "Seven"}]


def test_clean_text_strips_unicode_space(spark):
    df = spark.createDataFrame([("  name\t",), ("   ",), (None,)], "v string")
    assert [r[0] for r in df.select(clean_text(F.col("v"))).collect()] == ["name", None, None]


def test_file_hashes_missing_and_empty(spark, scratch):
    (scratch / "empty.csv").write_bytes(b"")
    (scratch / "data.csv").write_bytes(b"abc")
    paths = spark.createDataFrame([(str(scratch / n),) for n in ("empty.csv", "data.csv", "absent.csv")], "path string")
    got = {r["path"].rsplit("/", 1)[-1]: (r["sha256"], r["n_bytes"]) for r in hash_paths(paths).collect()}
    assert got == {
        "empty.csv": (hashlib.sha256(b"").hexdigest(), 0),
        "data.csv": (hashlib.sha256(b"abc").hexdigest(), 3),
        "absent.csv": (MISSING, None),
    }


def test_person_rows_drop_household_only_rows(spark):
    from rotapanel.plans.build import person_rows

    t = _tables(spark, fk=[("w", "P1", "H1", "2021", ".", ".", ".")], hk=[("w", "H1", "2021", "1"), ("w", "H2", "2021", "1")])
    codebook = spark.createDataFrame([(1, "FKIMLIK", "individual_id")], "row_no bigint, variable_code string, variable_name string")
    panel = build_panel(t, codebook)
    assert panel.count() == 2 and [r["individual_id"] for r in person_rows(panel).collect()] == ["P1"]
