"""Dense ids, profiling against pandas, and the relationship audit."""

import math

import pandas as pd
from pyspark.sql import Window
from pyspark.sql import functions as F

from sentinela.operators.entities import attach_surrogate_keys, audit_relationships, dense_ids, surrogate_keys
from sentinela.operators.profiling import describe_numeric, describe_text


def test_dense_ids_match_a_global_row_number(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 1000).cast("string").alias("a"),
                                     (F.col("id") % 3).alias("b")).distinct()
    df = df.unionByName(spark.createDataFrame([(None, 1)], "a string, b long"))
    got = dense_ids(df, ["a", "b"], partitions=7)
    expected = df.select(F.row_number().over(Window.orderBy(F.col("a").asc_nulls_first(), "b")).alias("id"), "a", "b")
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, expected.collect()), key=str)


def test_surrogate_keys_map_every_row(spark):
    df = spark.createDataFrame([("x", None), ("x", None), ("y", "1"), (None, None)], "a string, b string")
    keys = surrogate_keys(df, ["a", "b"], "id")
    assert sorted(r.id for r in keys.collect()) == [1, 2, 3]
    mapped = attach_surrogate_keys(df, keys, ["a", "b"], "id")
    assert mapped.where(F.col("id").isNull()).count() == 0 and mapped.count() == 4


def test_describe_numeric_matches_pandas(spark):
    values = ["1", "2", "3", "10", "NA", " 4.5 ", None, "x"]
    df = spark.createDataFrame([(v,) for v in values], "n string")
    row = describe_numeric(df, ["n"]).collect()[0]
    s = pd.Series([1, 2, 3, 10, 4.5])
    assert row.contagem == 5 and math.isclose(row.media, s.mean()) and math.isclose(row.desvio, s.std())
    assert (row.q25, row.q50, row.q75) == (s.quantile(0.25), s.quantile(0.5), s.quantile(0.75))
    empty = describe_numeric(spark.createDataFrame([("NA",)], "n string"), ["n"]).collect()[0]
    assert empty.contagem == 0 and empty.media is None and empty.q50 is None


def test_describe_text_ties_and_empty_columns(spark):
    df = spark.createDataFrame([("b", None), ("a", None), ("b", None), ("a", None), ("", None)],
                               "x string, y string")
    rows = {r.coluna: tuple(r)[1:] for r in describe_text(df).collect()}
    assert rows["x"] == (5, 3, "a", 2)
    assert rows["y"] == (0, 0, None, None)


def test_audit_counts(spark):
    evento = spark.createDataFrame([("1",), ("1",), ("2",), (None,)], "nu_notificacao string")
    paciente = spark.createDataFrame([("1", "F"), ("1", "M"), ("3", "F"), (None, "F")],
                                     "nu_notificacao string, ds_sexo string")
    rows = {r.tabela: tuple(r)[1:] for r in audit_relationships({"evento": evento, "paciente": paciente}).collect()}
    assert rows["evento"] == (4, 1, 2, 1, 0, 0, None)
    assert rows["paciente"] == (4, 1, 2, 1, 1, 1, 1)


def test_describe_numeric_approximate_is_close(spark):
    df = spark.range(0, 1000).select((F.col("id") % 97).cast("string").alias("n"))
    exact = describe_numeric(df, ["n"]).collect()[0]
    approx = describe_numeric(df, ["n"], approximate=True).collect()[0]
    assert approx.contagem == exact.contagem == 1000
    for q in ["q25", "q50", "q75"]:
        assert abs(approx[q] - exact[q]) <= 1
