"""Panel lengths beyond the usual two to four, number texts, and a household key held by most people."""

from pyspark.sql import functions as F

from rotapanel.functions.casting import INTEGER_TEXT, lenient_integer
from rotapanel.operators.assemble import key_skeleton
from rotapanel.operators.counts import length_shares, rows_by_length
from rotapanel.plans.checks import published_size_check

PANEL = "wave string, individual_id string, max_panel_length tinyint"


def test_published_lengths_one_and_five(spark):
    panel = spark.createDataFrame([("w", "a", 5), ("w", "a", 5), ("w", "b", 1), ("w", "c", 3), ("w", "d", None)], PANEL)
    published = spark.createDataFrame([("w", n, 1) for n in (1, 2, 5, 6)], "wave string, panel_length int, published long")
    found = {row.panel_length: row.observed for row in published_size_check(panel, published).collect()}
    assert found == {1: 3, 2: 2, 5: 1, 6: 0}


def test_length_grid_is_filled_and_may_be_empty(spark):
    panel = spark.createDataFrame([("v", "a", 2), ("w", "a", 4), ("w", "b", 4)], PANEL)
    found = {(row.wave, row.max_panel_length): row.n_rows for row in rows_by_length(panel).collect()}
    assert found == {("v", 2): 1, ("v", 4): 0, ("w", 2): 0, ("w", 4): 2}
    assert length_shares(panel.where("max_panel_length is null")).collect() == []


def test_number_texts(spark):
    texts = [("2021.0", 2021), ("7\n", None), ("2021d", None), ("0x7e5p0", None), ("-3", -3), (None, None)]
    rows = spark.createDataFrame([(t, n) for t, n in texts if t != "7\n"], "text string, number int")
    assert all(row.got == row.number for row in rows.select("number", lenient_integer(F.col("text")).alias("got")).collect())
    assert spark.range(1).select(F.lit("7\n").rlike(INTEGER_TEXT)).first()[0] is False


def test_hot_household_key_is_split(spark):
    """Most people share one household key; the join to households must be able to spread them."""
    keys = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    before = {key: spark.conf.get(key) for key in keys}
    home = F.when(F.col("id") % 10 < 6, F.lit("hot")).otherwise(F.col("id").cast("string"))
    people = spark.range(0, 40000, 1, 8).select(
        F.lit("w").alias("wave"), F.col("id").cast("string").alias("FKIMLIK"), home.alias("HKIMLIK"), F.lit(2021).alias("FB010")
    )
    weights = [F.lit(1.0).alias(c) for c in ("FK060_2", "FK060_3", "FK060_4")]
    homes = people.select("wave", "HKIMLIK", F.col("FB010").alias("HB010")).distinct()
    try:
        for key, value in keys.items():
            spark.conf.set(key, value)
        from rotapanel.operators.assemble import HOUSEHOLD_KEY

        homes = homes.toDF("wave", *HOUSEHOLD_KEY)
        joined = key_skeleton({"f": people, "fk": people.select("*", *weights), "h": homes, "hk": homes})
        assert len(joined.collect()) == 40000
        assert "skew=true" in joined._jdf.queryExecution().executedPlan().toString()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
