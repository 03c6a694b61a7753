"""The yearly reports: volume, severity, severe share and course of action.

Every report reads the cleaned extract without junk keys.  The notification
date is read once as ``ddMMyyyy``; a date that does not parse gives a NULL
year, which forms its own group in the volume report and is left out of the
2021-2024 reports.  Crosstabs are computed in one hash aggregation with
conditional sums, so no category-discovery job or pivot shuffle is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from sentinela import model
from sentinela.functions.dates import parse_dmy, year_of
from sentinela.functions.labels import NOT_SEVERE, SEVERE, percent_share, severity_label
from sentinela.plans.extract import DROP_JUNK_KEYS_SQL, duckdb_date, entity, filtered_extract

KEY = model.KEY
FIRST_YEAR, LAST_YEAR = 2021, 2024


def notification_year(df: DataFrame, date_column: str = "dt_notificacao") -> Column:
    """The notification year of each row, from whatever the table holds.

    A stored ``ano`` column (the year-partitioned table) is used as is, so a
    filter on the year prunes partitions; a date column gives its year; text
    is read as ``ddMMyyyy``.
    """
    if "ano" in df.columns:
        return F.col("ano")
    if isinstance(df.schema[date_column].dataType, DateType):
        return year_of(date_column)
    return year_of(parse_dmy(date_column))


def with_year(df: DataFrame, date_column: str = "dt_notificacao", name: str = "ano") -> DataFrame:
    return df.withColumn(name, notification_year(df, date_column))


def _dated(evento: DataFrame, *columns: str) -> DataFrame:
    """The given columns plus ``ano``, keeping a stored year column if any."""
    keep = [c for c in columns if c in evento.columns]
    if "ano" in evento.columns:
        return evento.select(*keep, "ano")
    return with_year(evento.select(*keep, "dt_notificacao")).drop("dt_notificacao")


def parse_notification_dates(df: DataFrame) -> DataFrame:
    date = parse_dmy("dt_notificacao")
    return df.select(KEY, "dt_notificacao", date.alias("dt_notificacao_date"),
                     year_of(date).alias("ano"))


def severity_labels(df: DataFrame) -> DataFrame:
    return df.select(KEY, "ds_encerramento_grave",
                     severity_label("ds_encerramento_grave").alias("condicao_grave"))


def count_by(df: DataFrame, keys: list[str], name: str = "count") -> DataFrame:
    """Rows per key combination; NULL keys form their own group."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def year_between(df: DataFrame, column: str = "ano", low: int = FIRST_YEAR,
                 high: int = LAST_YEAR) -> DataFrame:
    return df.where(F.col(column).between(low, high))


def annual_volume(evento: DataFrame) -> DataFrame:
    """Rows per notification year, all years, NULL year last."""
    years = _dated(evento)
    return count_by(years, ["ano"], "volume_casos").orderBy(F.col("ano").desc_nulls_last())


def _keyed_count_if(condition: Column) -> Column:
    """Rows meeting ``condition`` that have a key: NULL when no row meets it,
    0 when every such row lacks a key (the cell semantics of a pivot count)."""
    return F.sum(F.when(condition, F.col(KEY).isNotNull().cast("long")))


def severity_by_year(evento: DataFrame, low: int = FIRST_YEAR, high: int = LAST_YEAR) -> DataFrame:
    label = severity_label("ds_encerramento_grave")
    rows = year_between(_dated(evento, KEY, "ds_encerramento_grave"), low=low, high=high)
    return (rows.groupBy("ano")
            .agg(_keyed_count_if(label == SEVERE).alias("grave"),
                 _keyed_count_if(label == NOT_SEVERE).alias("nao_grave"))
            .orderBy(F.col("ano").desc()))


def severe_share_by_year(evento: DataFrame, low: int = FIRST_YEAR, high: int = LAST_YEAR) -> DataFrame:
    return (severity_by_year(evento, low, high)
            .withColumn("percentual_grave",
                        percent_share("grave", F.col("grave") + F.col("nao_grave"))))


def conduct_by_year(evento: DataFrame, low: int = FIRST_YEAR, high: int = LAST_YEAR) -> DataFrame:
    """Keyed rows per (year, course of action): the year-by-action table in long form."""
    rows = year_between(_dated(evento, KEY, "ds_conduta"), low=low, high=high)
    return (rows.groupBy("ano", "ds_conduta").agg(F.count(KEY).alias("casos"))
            .orderBy(F.col("ano").desc(), F.col("ds_conduta").asc_nulls_first()))


def pivot_column_names(values: list) -> list[str]:
    """Column names for pivot values: NULL becomes ``null``, and names that
    collide ignoring case get a numeric suffix."""
    names, seen = [], {}
    for v in values:
        base = "null" if v is None else str(v)
        n = seen.get(base.lower(), 0)
        seen[base.lower()] = n + 1
        names.append(base if n == 0 else f"{base}_{n + 1}")
    return names


def pivot_count(df: DataFrame, row: str, column: str, counted: str, values: list) -> DataFrame:
    """Wide crosstab: one row per ``row`` value, one count column per value.

    Values are given by the caller, so no discovery job runs.  A cell with no
    rows is NULL; one whose rows all have a NULL ``counted`` is 0.
    """
    aggs = []
    for value, name in zip(values, pivot_column_names(values)):
        match = F.col(column).isNull() if value is None else F.col(column) == F.lit(value)
        aggs.append(F.sum(F.when(match, F.col(counted).isNotNull().cast("long"))).alias(name))
    return df.groupBy(row).agg(*aggs).orderBy(F.col(row).desc_nulls_last())


def conduct_by_year_wide(evento: DataFrame, values: list, low: int = FIRST_YEAR,
                         high: int = LAST_YEAR) -> DataFrame:
    """The wide layout: one row per year, one column per course of action."""
    rows = year_between(_dated(evento, KEY, "ds_conduta"), low=low, high=high)
    return pivot_count(rows, "ano", "ds_conduta", KEY, values)


def key_null_check(df: DataFrame) -> DataFrame:
    nulls = F.count_if(F.col(KEY).isNull())
    return df.agg((nulls > 0).alias("tem_nulos"), nulls.alias("nulos"),
                  F.count(F.lit(1)).alias("linhas"))


def value_counts(df: DataFrame, column: str, name: str = "casos") -> DataFrame:
    """Rows per non-NULL value, most frequent first, ties by value."""
    return (df.where(F.col(column).isNotNull()).groupBy(column)
            .agg(F.count(F.lit(1)).alias(name))
            .orderBy(F.col(name).desc(), F.col(column)))


def key_frequencies(df: DataFrame) -> DataFrame:
    return value_counts(df, KEY, "n")


# ---- queries over a folder of tables -------------------------------------------------

def _evento(spark: SparkSession, source_dir: str) -> DataFrame:
    return entity(filtered_extract(spark, source_dir), "evento")


def parse_notification_dates_query(spark: SparkSession, source_dir: str) -> DataFrame:
    return parse_notification_dates(filtered_extract(spark, source_dir))


def severity_label_query(spark: SparkSession, source_dir: str) -> DataFrame:
    return severity_labels(filtered_extract(spark, source_dir))


def annual_volume_query(spark: SparkSession, source_dir: str) -> DataFrame:
    return annual_volume(_evento(spark, source_dir))


def severity_by_year_query(spark: SparkSession, source_dir: str) -> DataFrame:
    return severity_by_year(_evento(spark, source_dir))


def severe_share_by_year_query(spark: SparkSession, source_dir: str) -> DataFrame:
    return severe_share_by_year(_evento(spark, source_dir))


def conduct_by_year_query(spark: SparkSession, source_dir: str) -> DataFrame:
    return conduct_by_year(_evento(spark, source_dir))


def key_null_check_query(spark: SparkSession, source_dir: str) -> DataFrame:
    return key_null_check(filtered_extract(spark, source_dir))


def key_frequencies_query(spark: SparkSession, source_dir: str) -> DataFrame:
    return key_frequencies(filtered_extract(spark, source_dir))


def events_by_type_query(spark: SparkSession, source_dir: str) -> DataFrame:
    return value_counts(_evento(spark, source_dir), "ds_evento_adverso")


def cases_by_diagnosis_query(spark: SparkSession, source_dir: str) -> DataFrame:
    return value_counts(_evento(spark, source_dir), "ds_diagnostico")


# ---- DuckDB statements of the same results, used by the tests ----------------------

_DATED = (f"SELECT *, CAST(year({duckdb_date('dt_notificacao')}) AS INTEGER) AS ano "
          f"FROM ({DROP_JUNK_KEYS_SQL})")
_LABELLED = (f"SELECT *, CASE WHEN regexp_matches(ds_encerramento_grave, '(?i)sim') "
             f"THEN 'grave' ELSE 'nao grave' END AS condicao_grave FROM ({_DATED})")

PARSE_NOTIFICATION_DATES_SQL = (
    f"SELECT nu_notificacao, dt_notificacao, {duckdb_date('dt_notificacao')} AS dt_notificacao_date, "
    f"ano FROM ({_DATED})")

SEVERITY_LABEL_SQL = f"SELECT nu_notificacao, ds_encerramento_grave, condicao_grave FROM ({_LABELLED})"

ANNUAL_VOLUME_SQL = (f"SELECT ano, count(*) AS volume_casos FROM ({_DATED}) "
                     "GROUP BY ano ORDER BY ano DESC NULLS LAST")

SEVERITY_BY_YEAR_SQL = f"""
SELECT ano,
  CAST(sum(CASE WHEN condicao_grave = 'grave' THEN CAST(nu_notificacao IS NOT NULL AS INT) END) AS BIGINT) AS grave,
  CAST(sum(CASE WHEN condicao_grave = 'nao grave' THEN CAST(nu_notificacao IS NOT NULL AS INT) END) AS BIGINT) AS nao_grave
FROM ({_LABELLED}) WHERE ano BETWEEN 2021 AND 2024 GROUP BY ano ORDER BY ano DESC"""

SEVERE_SHARE_BY_YEAR_SQL = f"""
SELECT ano, grave, nao_grave,
  CASE WHEN grave + nao_grave <> 0 THEN CAST(grave AS DOUBLE) * 100.0 / CAST(grave + nao_grave AS DOUBLE) END AS percentual_grave
FROM ({SEVERITY_BY_YEAR_SQL}) ORDER BY ano DESC"""

CONDUCT_BY_YEAR_SQL = (f"SELECT ano, ds_conduta, count(nu_notificacao) AS casos FROM ({_DATED}) "
                       "WHERE ano BETWEEN 2021 AND 2024 GROUP BY ano, ds_conduta")

KEY_NULL_CHECK_SQL = (f"SELECT coalesce(count(*) FILTER (WHERE nu_notificacao IS NULL) > 0, false) AS tem_nulos, "
                      f"count(*) FILTER (WHERE nu_notificacao IS NULL) AS nulos, count(*) AS linhas "
                      f"FROM ({DROP_JUNK_KEYS_SQL})")

KEY_FREQUENCIES_SQL = (f"SELECT nu_notificacao, count(*) AS n FROM ({DROP_JUNK_KEYS_SQL}) "
                       "WHERE nu_notificacao IS NOT NULL GROUP BY 1 ORDER BY n DESC, nu_notificacao")

EVENTS_BY_TYPE_SQL = (f"SELECT ds_evento_adverso, count(*) AS casos FROM ({DROP_JUNK_KEYS_SQL}) "
                      "WHERE ds_evento_adverso IS NOT NULL GROUP BY 1 ORDER BY casos DESC, 1")

CASES_BY_DIAGNOSIS_SQL = (f"SELECT ds_diagnostico, count(*) AS casos FROM ({DROP_JUNK_KEYS_SQL}) "
                          "WHERE ds_diagnostico IS NOT NULL GROUP BY 1 ORDER BY casos DESC, 1")
