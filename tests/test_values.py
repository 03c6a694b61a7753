"""Date and number reading from text."""

import datetime as dt

from pyspark.sql import functions as F

from sentinela.functions.dates import monday_of, parse_dmy
from sentinela.functions.labels import percent_share, severity_label
from sentinela.functions.numbers import age_years, decimal_value, whole_number


def _one_column(spark, values, fn, kind="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {kind}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_dates(spark):
    values = ["15032021", "31022021", "1532021", "20210315", " 15032021", "00000000", "",
              None, "29022024", "29022023", "15032021 103000", "NaN", "15032021\n", "31122024"]
    got = _one_column(spark, values, parse_dmy)
    assert got == [dt.date(2021, 3, 15), None, None, None, None, None, None, None,
                   dt.date(2024, 2, 29), None, None, None, None, dt.date(2024, 12, 31)]


def test_whole_numbers(spark):
    values = ["34", "34.0", "-1", " 7 ", "NA", "1,5", "trinta", "", "34.5", "999", "+3",
              "99999999999", None, "7.", "0034"]
    got = _one_column(spark, values, whole_number)
    assert got == [34, 34, -1, 7, None, None, None, None, None, 999, 3, None, None, None, 34]


def test_decimal_and_age(spark):
    assert _one_column(spark, ["1.5", " -2 ", "1,5", "abc"], decimal_value) == [1.5, -2.0, None, None]
    assert _one_column(spark, ["34", "121", "-1", "120.0"], age_years) == [34, None, None, 120]


def test_severity_label(spark):
    values = ["Sim", "SIM", "sim ", "Sim  obito", "Assim", "Nao", "Ignorado", "", None]
    got = _one_column(spark, values, severity_label)
    assert got == ["grave"] * 5 + ["nao grave"] * 4


def test_percent_share_null_and_zero(spark):
    df = spark.createDataFrame([(1, 3), (0, 0), (None, 2)], "a long, b long")
    got = [r[0] for r in df.select(percent_share("a", "b")).collect()]
    assert abs(got[0] - 100 / 3) < 1e-9 and got[1] is None and got[2] is None


def test_monday(spark):
    got = _one_column(spark, [dt.date(2024, 3, 10), dt.date(2024, 3, 11)], monday_of, "date")
    assert got == [dt.date(2024, 3, 4), dt.date(2024, 3, 11)]
