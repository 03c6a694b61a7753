"""Early warning: weeks in which a vaccine has more notifications than its own recent weeks suggest.

The limit of a week is that of the EARS C2 method, applied to weeks: the mean
of seven baseline weeks plus three standard deviations.  The two weeks before
the week itself are left out of the baseline, so that the beginning of an
outbreak does not raise its own limit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sentinela import model
from sentinela.functions.dates import monday_of, parse_dmy
from sentinela.plans.extract import DROP_JUNK_KEYS_SQL, duckdb_date, filtered_extract
from sentinela.plans.jobs import run_namespace
from sentinela.sources import catalog

#: The baseline: the seven weeks that end three weeks before the week in question.
FIRST_BEFORE, LAST_BEFORE = 9, 3
DEVIATIONS = 3


def weekly_notifications(extract: DataFrame) -> DataFrame:
    """Distinct notifications per vaccine code and week (its Monday)."""
    week = monday_of(parse_dmy("dt_notificacao"))
    rows = extract.select("co_imuno", week.alias("semana"), model.KEY).dropna()
    return rows.distinct().groupBy("co_imuno", "semana").agg(F.count(F.lit(1)).alias("notificacoes"))


def weekly_excess(counts: DataFrame) -> DataFrame:
    """Each week's count with the mean, standard deviation and limit of its baseline.

    A week without notifications has no row and counts as 0.  The window ranges
    over week numbers, not rows, and mean and deviation follow from the sums
    and the fixed number of weeks, so no row is made for an empty week.
    """
    weeks = FIRST_BEFORE - LAST_BEFORE + 1
    number = F.datediff("semana", F.lit("1970-01-05").cast("date")) / 7
    baseline = Window.partitionBy("co_imuno").orderBy("_numero").rangeBetween(-FIRST_BEFORE, -LAST_BEFORE)
    n = F.col("notificacoes")
    total, squares = (F.coalesce(F.sum(c).over(baseline), F.lit(0)) for c in (n, n * n))
    sums = counts.withColumn("_numero", number.cast("int")).select(
        "co_imuno", "semana", n, total.alias("_soma"), squares.alias("_quadrados"))
    variance = (weeks * F.col("_quadrados") - F.col("_soma") * F.col("_soma")) / F.lit(float(weeks * (weeks - 1)))
    mean, deviation = F.col("_soma") / F.lit(float(weeks)), F.sqrt(variance)
    return sums.select("co_imuno", "semana", "notificacoes", mean.alias("media"), deviation.alias("desvio"),
                       (mean + DEVIATIONS * deviation).alias("limite"))


def excess_weeks(weekly: DataFrame) -> DataFrame:
    """The alerts: weeks above their limit."""
    return weekly.where(F.col("notificacoes") > F.col("limite"))


def weekly_excess_by_vaccine_query(spark: SparkSession, source_dir: str, namespace: str | None = None) -> DataFrame:
    """All weeks with their limits, stored in ``semanas``; those above it are also in ``semanas_em_excesso``."""
    namespace = run_namespace(spark, "esavi_alertas", namespace)
    weekly = weekly_excess(weekly_notifications(filtered_extract(spark, source_dir)))
    catalog.overwrite_table(weekly, f"`{namespace}`.`semanas`")
    stored = spark.table(f"`{namespace}`.`semanas`")
    catalog.overwrite_table(excess_weeks(stored), f"`{namespace}`.`semanas_em_excesso`")
    return stored


# ---- DuckDB statement of the same result, used by the tests ------------------------

_DAY = duckdb_date("dt_notificacao")
WEEKLY_EXCESS_BY_VACCINE_SQL = f"""
WITH semanas AS (
  SELECT co_imuno, CAST(date_trunc('week', {_DAY}) AS DATE) AS semana, count(DISTINCT nu_notificacao) AS notificacoes
  FROM ({DROP_JUNK_KEYS_SQL})
  WHERE nu_notificacao IS NOT NULL AND co_imuno IS NOT NULL AND {_DAY} IS NOT NULL GROUP BY ALL),
base AS (
  SELECT s.co_imuno, s.semana, s.notificacoes, coalesce(b.notificacoes, 0) AS n
  FROM semanas s CROSS JOIN range(3, 10) atras(k)
  LEFT JOIN semanas b ON b.co_imuno = s.co_imuno AND b.semana = s.semana - CAST(7 * k AS INTEGER))
SELECT co_imuno, semana, notificacoes, avg(n) AS media, stddev_samp(n) AS desvio, avg(n) + 3 * stddev_samp(n) AS limite
FROM base GROUP BY ALL"""
