"""Taking a new wave into a published panel, damaged release files, and replacing a release."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from rotapanel import jobs
from rotapanel.plans import release, update
from rotapanel.plans.ingest import salvage_release_files
from rotapanel.sources.csv_release import read_release_files
from rotapanel.sources.files import read_current
from rotapanel.sources.tables import read_release_tables, read_table


def contents(df, columns) -> Counter:
    return Counter(tuple(r) for r in df.select(*columns).collect())


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_added_wave_gives_the_panel_of_all_waves(spark, data_dir, scratch, folder):
    path, store = str(data_dir / folder), str(scratch)
    raw, names = read_release_tables(spark, path), read_table(spark, path, "codebook_names")
    waves = sorted(r["wave"] for r in raw["hk"].select("wave").distinct().collect())
    update.publish_panel(jobs.panel(spark, path, waves=waves[:-1]), store)
    before = update.read_panel(spark, store).groupBy("wave").count().collect()
    latest = {role: df.where(F.col("wave") == waves[-1]) for role, df in raw.items()}
    full = jobs.panel(spark, path)
    expected = contents(full, full.columns)
    for delivery in range(2):
        report = {r["wave"]: tuple(r)[1:] for r in update.add_wave(spark, store, latest, names).collect()}
        after = update.read_panel(spark, store)
        assert sorted(after.columns) == sorted(full.columns)
        assert contents(after, full.columns) == expected
        assert {w: n for w, (n, _, _) in report.items()} == {w: sum(k for r, k in expected.items() if r[0] == w) for w in waves}
        assert report[waves[-1]][1:] == (report[waves[-1]][0], 0)
        assert delivery == 0 or not any(n for _, _, n in report.values())
    assert len(before) == len(waves) - 1


def delivery(spark, wave, people, year):
    """Made-up raw tables of one wave: one household, one line for each name in ``people``."""
    weights = ["FK060_2", "FK060_3", "FK060_4"]
    text = lambda cols: ", ".join(f"{c} string" for c in cols)
    return {
        "f": spark.createDataFrame([], text(["wave", "FKIMLIK", "HKIMLIK", "FB010"])),
        "fk": spark.createDataFrame([(wave, p, "h", year, ".", ".", ".") for p in people], text(["wave", "FKIMLIK", "HKIMLIK", "FK010", *weights])),
        "h": spark.createDataFrame([], text(["wave", "HKIMLIK", "HB010"])),
        "hk": spark.createDataFrame([(wave, "h", year)], text(["wave", "HKIMLIK", "HK010"])),
    }


def test_flags_of_earlier_waves_follow_each_delivery(spark, scratch):
    names = spark.createDataFrame(
        [(1, "FKIMLIK", "individual_id"), (2, "HKIMLIK", "household_id"), (3, "FB010", "survey_year")],
        "row_no bigint, variable_code string, variable_name string",
    )
    from rotapanel.plans.build import build_panel

    store = str(scratch)
    update.publish_panel(build_panel(delivery(spark, "18192021", ["a", "b"], "2021"), names), store)
    untouched = read_current(store)["parts"]["18192021"]

    def flags():
        return {(r["wave"], r["individual_id"]): r["is_duplicate"] for r in update.read_panel(spark, store).collect()}

    repeated = update.add_wave(spark, store, delivery(spark, "19202122", ["a", "a", "c"], "2022"), names)
    assert {tuple(r) for r in repeated.collect()} == {("18192021", 2, 0, 1), ("19202122", 3, 3, 0)}
    assert flags() == {("18192021", "a"): True, ("18192021", "b"): False, ("19202122", "a"): True, ("19202122", "c"): False}
    assert read_current(store)["parts"]["18192021"] != untouched
    corrected = update.add_wave(spark, store, delivery(spark, "19202122", ["c"], "2022"), names)
    assert {tuple(r) for r in corrected.collect()} == {("18192021", 2, 0, 1), ("19202122", 1, 1, 0)}
    assert not any(flags().values())
    with pytest.raises(ValueError, match="one wave"):
        two = {k: v.unionByName(delivery(spark, "20212223", ["a"], "2023")[k]) for k, v in delivery(spark, "19202122", ["a"], "2022").items()}
        update.add_wave(spark, store, two, names)


def test_damaged_lines(spark, scratch):
    """Made-up lines: whole, short, overlong, and with separators and quotes inside quoted fields."""
    (scratch / "a.csv").write_text('HKIMLIK;HK010;NOTE;HK110\nh1;2021;"a;b";1\nh2;2021\nh3;2021;"x;""y";1;x\nh4;;.;\nh5;2021;"q;r"\n')
    (scratch / "b.csv").write_text("HK110,HKIMLIK,HK010\n3,h6,2022\n")
    files = [("w1", "hk", str(scratch / "a.csv"), ";"), ("w2", "hk", str(scratch / "b.csv"), ",")]
    loaded, aside, report = salvage_release_files(spark, files, str(scratch / "staged"))
    assert {tuple(r) for r in report.collect()} == {("w1", "hk", 5, 2, 1, 4, 6), ("w2", "hk", 1, 0, 0, 1, 0)}
    rows = {r["HKIMLIK"]: (r["wave"], r["HK010"], r["NOTE"], r["HK110"]) for r in loaded["hk"].collect()}
    assert rows == {
        "h1": ("w1", 2021, "a;b", 1), "h2": ("w1", 2021, None, None), "h4": ("w1", None, None, None),
        "h5": ("w1", 2021, "q;r", None), "h6": ("w2", 2022, None, 3),
    }
    assert [tuple(r) for r in aside["hk"].collect()] == [("w1", 'h3;2021;"x;""y";1;x')]
    with pytest.raises(Exception, match="more fields than its header"):
        read_release_files(spark, files[:1])[0]["hk"].select("HKIMLIK").collect()


def test_a_writer_that_loses_a_row_fails_the_audit(spark, scratch):
    df = spark.range(10).withColumnRenamed("id", "n")

    def lossy(rows, *rest):
        return release.write_annotated_parquet(rows.where("n <> 3"), *rest)

    _, n_rows = release.write_counted(df, str(scratch / "lossy"), {}, lossy)
    assert n_rows == 10
    with pytest.raises(AssertionError, match="read back 9 rows, expected 10"):
        release.readback_audit(spark, str(scratch / "lossy"), df.schema, {}, n_rows)


def test_a_release_is_replaced_whole_or_not_at_all(spark, scratch):
    store = str(scratch)
    assert release.current_release(store) is None

    def publishing(n, fails=False):
        def publish(target):
            spark.range(n).write.parquet(f"{target}/data")
            if fails:
                raise OSError("stopped halfway")
            return spark.range(n)

        return publish

    release.replace_release(store, publishing(3))
    first = release.current_release(store)
    with pytest.raises(OSError):
        release.replace_release(store, publishing(4, fails=True))
    assert release.current_release(store) == first
    release.replace_release(store, publishing(5))
    assert spark.read.parquet(f"{release.current_release(store)}/data").count() == 5
    assert spark.read.parquet(f"{first}/data").count() == 3
