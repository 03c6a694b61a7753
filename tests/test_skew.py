"""Results stay exact when one key holds a third of all rows.

The test builds a skewed copy of the small extract: one notification number
on a third of the rows, no number on a tenth, and one vaccine code on half.
"""

import os

import pytest
from pyspark.sql import functions as F

from sentinela.operators.crowded import join_crowded


@pytest.fixture(scope="module")
def skewed(spark, tmp_path_factory):
    source = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    folder = tmp_path_factory.mktemp("skewed")
    raw = spark.read.parquet(os.path.join(source, "esavi_registros.parquet"))
    bucket = F.pmod(F.xxhash64(*[F.coalesce(F.col(c), F.lit("")) for c in raw.columns]), F.lit(30))
    key = (F.when(bucket < 10, F.lit("3199999999999"))
           .when(bucket < 13, F.lit(None).cast("string"))
           .otherwise(F.col("nu_notificacao")))
    vaccine = F.when(bucket >= 15, F.lit("999")).otherwise(F.col("co_imuno"))
    out = raw.withColumn("nu_notificacao", key).withColumn("co_imuno", vaccine).select(*raw.columns)
    out.coalesce(1).write.parquet(str(folder / "esavi_registros.parquet"))
    return str(folder)


def test_crowded_key_is_split(spark):
    rows = spark.range(0, 200_000, 1, 16).select(F.when(F.col("id") % 3 == 0, 7).otherwise(F.col("id")).alias("k"), "id")
    smallest = rows.groupBy("k").agg(F.min("id").alias("first"))
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
                "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        for how in ("inner", "left", "left_semi"):
            joined = join_crowded(rows, smallest, "k", how)
            assert len(joined.collect()) == 200_000
            assert "skew=true" in joined._jdf.queryExecution().executedPlan().toString()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def test_crowded_join_keeps_unmatched_rows(spark):
    left = spark.createDataFrame([(None, 1), (1, 2), (2, 3)], "k int, v int")
    right = spark.createDataFrame([(None, 9), (1, 8)], "k int, v int")
    assert {tuple(r) for r in join_crowded(left, right, "k", "left").collect()} == {(None, 1, None), (1, 2, 8), (2, 3, None)}
    assert [tuple(r) for r in join_crowded(left, right, "k").collect()] == [(1, 2, 8)]
