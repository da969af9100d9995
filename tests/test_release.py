"""Publishing: annotated parts readable by Spark and PyArrow, manifest, fingerprints, ingest."""

from __future__ import annotations

import hashlib
import json
import shutil

import pyarrow.parquet as pq
import pytest
import yaml

from rotapanel import jobs
from rotapanel.plans.ingest import ingest_release_files
from rotapanel.plans.release import SPARK_SCHEMA_KEY, arrow_field_metadata
from rotapanel.sources.files import folder_fingerprint


@pytest.fixture(scope="module")
def release(spark, data_dir, tmp_path_factory):
    out = tmp_path_factory.mktemp("rel") / "release"
    summary = {r["artifact"]: r for r in jobs.publish_release(spark, str(data_dir / "sf0.001"), out_dir=str(out)).collect()}
    return out, summary


def test_parts_carry_metadata_for_both_readers(spark, release):
    out, summary = release
    data = out / "data"
    back = spark.read.parquet(str(data))
    assert back.count() == summary["data"]["n_rows"]
    sex = back.schema["sex"].metadata["codebook"]
    assert sex["source_code"] == "FK090" and sex["value_labels"]["2"]
    arrow = arrow_field_metadata(str(data))
    assert json.loads(arrow["sex"]) == sex
    assert "Hane halkı" in json.loads(arrow["hh_total_disposable_income"])["label"]
    first = sorted(data.glob("part-*.parquet"))[0]
    meta = pq.read_schema(first).metadata
    keys = {k.decode() for k in meta}
    assert {"dataset", "source_org", "waves", "created_at", "git_commit", "codebook_ref", "manifest_sidecar"} <= keys
    assert SPARK_SCHEMA_KEY in keys
    assert meta[b"created_at"] == b"2026-01-01T00:00:00Z"


def test_row_count_matches_panel(spark, data_dir, release):
    _, summary = release
    assert summary["data"]["n_rows"] == jobs.panel(spark, str(data_dir / "sf0.001")).count()


def test_manifest(release):
    out, summary = release
    manifest = yaml.safe_load((out / "manifest.yaml").read_text(encoding="utf-8"))
    assert set(manifest) == {"dataset", "provenance", "schema", "changelog", "quality"}
    assert manifest["schema"]["n_rows"] == summary["data"]["n_rows"]
    assert manifest["provenance"]["pipeline"]["output_sha256"] == summary["data"]["sha256"]
    validation = manifest["quality"]["validation"]
    assert validation["wave"] == "OK (0 nulls)" and validation["individual_id"].startswith("FLAG — ")
    hashes = [h for src in manifest["provenance"]["raw_sources"] for h in src["files_sha256"].values()]
    assert len(hashes) == 48 and set(hashes) == {"file-not-found"}


def test_fingerprint_ignores_names_and_sees_bytes(spark, release, scratch):
    out, summary = release
    copy = scratch / "copy"
    copy.mkdir()
    for i, part in enumerate(sorted((out / "data").glob("part-*.parquet"))):
        shutil.copy(part, copy / f"renamed-{i}.parquet")
    assert folder_fingerprint(spark, str(copy)).first()["fingerprint"] == summary["data"]["sha256"]
    victim = sorted(copy.glob("*.parquet"))[0]
    data = bytearray(victim.read_bytes())
    data[len(data) // 2] ^= 0xFF
    victim.write_bytes(bytes(data))
    assert folder_fingerprint(spark, str(copy)).first()["fingerprint"] != summary["data"]["sha256"]


def test_fingerprint_definition(spark, scratch):
    (scratch / "a.parquet").write_bytes(b"one")
    (scratch / "sub").mkdir()
    (scratch / "sub" / "b.parquet").write_bytes(b"two")
    (scratch / "_hidden.parquet").write_bytes(b"skip")
    (scratch / "note.txt").write_bytes(b"skip")
    digests = sorted(hashlib.sha256(b).hexdigest() for b in (b"one", b"two"))
    row = folder_fingerprint(spark, str(scratch)).first()
    assert row["n_files"] == 2
    assert row["fingerprint"] == hashlib.sha256("\n".join(digests).encode()).hexdigest()


def test_readback_audit_matches(spark, data_dir, scratch):
    rows = jobs.readback_audit(spark, str(data_dir / "sf0.001"), out_dir=str(scratch / "audit")).collect()
    assert rows and all(r["matches"] for r in rows)
    assert {r["column"]: r["data_type"] for r in rows}["max_panel_length"] == "tinyint"


def test_ingest_keeps_wave_labels_and_stops_on_bad_values(spark, scratch):
    (scratch / "x_fk.csv").write_text("FKIMLIK;HKIMLIK;FK010;FK070\nP1;H1;2006;.\nP1;H1;2006;.\n")
    summary_typed, summary = ingest_release_files(spark, [("06070809", "fk", str(scratch / "x_fk.csv"), ";")], str(scratch / "stage"))
    assert [tuple(r) for r in summary.collect()] == [("06070809", "fk", 2, 4)]
    assert {r["wave"] for r in summary_typed["fk"].collect()} == {"06070809"}
    (scratch / "y_fk.csv").write_text("FKIMLIK,FK070\nP1,3.5\n")
    with pytest.raises(Exception, match="cannot parse"):
        ingest_release_files(spark, [("08091011", "fk", str(scratch / "y_fk.csv"), ",")], str(scratch / "stage2"))


def test_manifest_names_known_issues_and_runtime(spark, data_dir):
    manifest = jobs.release_manifest(spark, str(data_dir / "sf0.001"), str(data_dir), facts={"runtime": {"image": "panel:1"}}).first()
    assert manifest["provenance"]["pipeline"]["runtime"] == {"image": "panel:1"}
    assert "household without any person" in manifest["quality"]["known_issues"][0]
