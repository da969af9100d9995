"""The corpus pipeline on a small copy of the tables with nulls and repeated rows."""

import corpus_pipeline


def test_stages_keep_columns_and_drop_only_what_they_should(spark, data_dir):
    folder = str(data_dir / "sf0.001")
    before = spark.read.parquet(f"{folder}/documents.parquet")
    after = corpus_pipeline.run(spark, folder)
    assert after.columns == ["doc_id", "n_tokens", "ids"]
    assert 0.6 * before.count() < after.count() < before.count()


def test_masking_needs_one_python_worker_for_each_task(spark, data_dir):
    """Workers stay for the next stage with all that they hold."""
    docs = spark.read.parquet(str(data_dir / "sf0.001" / "documents.parquet"))
    plan = corpus_pipeline.mask_secrets(spark, docs, "")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1
