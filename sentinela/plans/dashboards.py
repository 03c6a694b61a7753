"""Cheap approximate aggregates for dashboards over very large extracts.

Sketches keep memory per group fixed whatever the data size and merge
map-side: HyperLogLog for distinct counts, a quantile summary for ages and a
frequent-items sketch for the most common diagnoses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentinela import model
from sentinela.functions.numbers import age_years
from sentinela.functions.text import clean_text
from sentinela.operators.cleaning import drop_matching
from sentinela.plans.extract import JUNK_TOKENS, filtered_extract, read_extract

KEY = model.KEY


def approx_distinct_by(df: DataFrame, group: str, counted: str, name: str, rsd: float = 0.01) -> DataFrame:
    rows = df.where(F.col(group).isNotNull() & F.col(counted).isNotNull())
    return rows.groupBy(group).agg(F.approx_count_distinct(counted, rsd).alias(name))


def approx_age_quantiles(df: DataFrame, group: str = "co_imuno", accuracy: int = 10_000) -> DataFrame:
    """n and approximate quartiles of ages 0-120; each quartile is an observed age."""
    rows = df.select(group, age_years("nu_idade").alias("_age")).where(
        F.col(group).isNotNull() & F.col("_age").isNotNull())
    q = F.percentile_approx("_age", [0.25, 0.5, 0.75], accuracy)
    return rows.groupBy(group).agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        group, "n", *[F.col("_q")[i].cast("int").alias(n) for i, n in enumerate(["q25", "q50", "q75"])])


def approx_top_values(df: DataFrame, column: str, k: int = 20, tracked: int = 10_000,
                      name: str = "casos_aprox") -> DataFrame:
    """The ``k`` most frequent non-NULL values with estimated counts, one pass.

    A frequent-items sketch tracking ``tracked`` values per partition bounds
    each count's error by about 3.5 / (tracked / 0.75 rounded up to a power
    of two) of the rows: about 0.02% of N at the default.
    """
    top = df.where(F.col(column).isNotNull()).agg(
        F.call_function("approx_top_k", F.col(column), F.lit(k), F.lit(tracked)).alias("_top"))
    return top.select(F.inline("_top")).select(F.col("item").alias(column), F.col("count").alias(name))


def approx_distinct_notifications_by_vaccine_query(spark: SparkSession, source_dir: str) -> DataFrame:
    rows = filtered_extract(spark, source_dir).where(F.col(KEY).isNotNull())
    return approx_distinct_by(rows, "co_imuno", KEY, "notificacoes_aprox")


def approx_age_quantiles_by_vaccine_query(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = drop_matching(read_extract(spark, source_dir), KEY, JUNK_TOKENS)
    return approx_age_quantiles(raw.select(clean_text("co_imuno").alias("co_imuno"), "nu_idade"))


def approx_top_diagnoses_query(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx_top_values(filtered_extract(spark, source_dir), "ds_diagnostico")
