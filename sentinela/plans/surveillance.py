"""Surveillance reports over the cleaned extract.

These reports answer the usual questions about the register (event types,
vaccines with most reports, severity against pre-existing disease, sex, race,
diagnoses) and add the routine views of a pharmacovigilance team: monthly series, per-vaccine severity, lot clusters, disproportionality,
reporting delays and open investigations.

Counting rules: "rows" counts extract rows (a notification has one per
vaccine); "notificacoes" counts distinct notification numbers.  Distinct
counts are computed by Spark's two-level aggregation, so a vaccine or state
holding a large share of rows is pre-aggregated map-side instead of gathered
into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sentinela import model
from sentinela.functions.dates import parse_dmy, year_of
from sentinela.functions.labels import NOT_SEVERE, SEVERE, is_severe, percent_share
from sentinela.functions.numbers import age_years
from sentinela.functions.text import clean_text, strip_whitespace
from sentinela.operators.cleaning import drop_matching
from sentinela.plans.extract import (DROP_JUNK_KEYS_SQL, JUNK_TOKENS, duckdb_clean, duckdb_date, entity,
                                     filtered_extract, read_extract)
from sentinela.plans.reports import FIRST_YEAR, LAST_YEAR

KEY = model.KEY


def share_of_total(counts: DataFrame, count_column: str, name: str = "percentual") -> DataFrame:
    """Add each row's percentage of the column total.

    The total is a scalar subquery: computed once with partial sums and used
    as a value, so no step gathers the categories into one partition.
    """
    total = counts.agg(F.sum(count_column)).scalar()
    return counts.withColumn(name, percent_share(count_column, total))


def top_vaccines(vacina: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` vaccine names with most distinct notifications, ranked."""
    counts = (vacina.where(F.col("ds_imuno").isNotNull()).groupBy("ds_imuno")
              .agg(F.count_distinct(KEY).alias("notificacoes")))
    order = [F.col("notificacoes").desc(), F.col("ds_imuno").asc()]
    top = counts.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("posicao"),
                      "ds_imuno", "notificacoes")


def severe_by_preexisting(evento: DataFrame, paciente: DataFrame) -> DataFrame:
    """Notifications by (pre-existing disease present, closed as severe)."""
    ev = evento.where(F.col(KEY).isNotNull()).groupBy(KEY).agg(
        F.bool_or(is_severe("ds_encerramento_grave")).alias("_severe"))
    disease = F.col("ds_doencas_pre_existentes")
    pa = paciente.where(F.col(KEY).isNotNull()).groupBy(KEY).agg(
        F.bool_or(disease.isNotNull() & (disease != "")).alias("_disease"))
    joined = ev.join(pa, KEY, "left")
    return joined.groupBy(
        F.when(F.coalesce(F.col("_disease"), F.lit(False)), "com").otherwise("sem").alias("doenca"),
        F.when(F.col("_severe"), SEVERE).otherwise(NOT_SEVERE).alias("condicao_grave"),
    ).agg(F.count(F.lit(1)).alias("notificacoes"))


def cases_by(paciente: DataFrame, column: str) -> DataFrame:
    """Rows and their share per value of ``column`` (NULL is a group)."""
    counts = paciente.groupBy(column).agg(F.count(F.lit(1)).alias("casos"))
    return share_of_total(counts, "casos")


def _raw_keyed(raw: DataFrame) -> DataFrame:
    """Raw extract rows with a key that holds no junk token."""
    return drop_matching(raw, KEY, JUNK_TOKENS).where(F.col(KEY).isNotNull())


def split_list_counts(raw: DataFrame, column: str, separator: str, name: str) -> DataFrame:
    """Distinct notifications per item of a delimited list column.

    Items are split on the raw text, trimmed, emptied ones dropped, then
    cleaned, so separators that cleaning would delete still split.
    """
    items = (_raw_keyed(raw)
             .select(KEY, F.explode(F.split(F.col(column), separator)).alias("_item"))
             .select(KEY, strip_whitespace("_item").alias("_item"))
             .where(F.col("_item") != "")
             .select(KEY, clean_text("_item").alias(name)))
    return (items.groupBy(name).agg(F.count_distinct(KEY).alias("notificacoes"))
            .orderBy(F.col("notificacoes").desc(), F.col(name)))


def medications_in_use(medicamento: DataFrame) -> DataFrame:
    return (medicamento.where(F.col("ds_medicamento").isNotNull()).groupBy("ds_medicamento")
            .agg(F.count_distinct(KEY).alias("notificacoes"), F.count(F.lit(1)).alias("linhas"))
            .orderBy(F.col("notificacoes").desc(), F.col("ds_medicamento")))


def monthly_volume_by_vaccine(extract: DataFrame) -> DataFrame:
    date = parse_dmy("dt_notificacao")
    rows = extract.where(F.col(KEY).isNotNull() & F.col("co_imuno").isNotNull()).select(
        KEY, "co_imuno", F.trunc(date, "month").alias("mes")).where(F.col("mes").isNotNull())
    return rows.groupBy("mes", "co_imuno").agg(F.count_distinct(KEY).alias("notificacoes"))


def severe_share_by_vaccine_year(extract: DataFrame, low: int = FIRST_YEAR, high: int = LAST_YEAR) -> DataFrame:
    rows = (extract.where(F.col(KEY).isNotNull() & F.col("co_imuno").isNotNull())
            .select("co_imuno", year_of(parse_dmy("dt_notificacao")).alias("ano"),
                    is_severe("ds_encerramento_grave").alias("_severe"))
            .where(F.col("ano").between(low, high)))
    counts = rows.groupBy("ano", "co_imuno").agg(F.count(F.lit(1)).alias("linhas"),
                                                 F.count_if("_severe").alias("graves"))
    return counts.withColumn("percentual_grave", percent_share("graves", "linhas"))


def events_by_state_year(extract: DataFrame) -> DataFrame:
    rows = extract.where(F.col(KEY).isNotNull()).select(
        KEY, "no_estado", year_of(parse_dmy("dt_notificacao")).alias("ano"))
    return rows.groupBy("no_estado", "ano").agg(F.count_distinct(KEY).alias("notificacoes"))


AGE_BANDS = [("0-4", 0, 4), ("5-11", 5, 11), ("12-17", 12, 17), ("18-59", 18, 59), ("60+", 60, 120)]


def age_band(age: Column) -> Column:
    out = None
    for label, low, high in AGE_BANDS:
        cond = age.between(low, high)
        out = F.when(cond, label) if out is None else out.when(cond, label)
    return out


def _per_key(rows: DataFrame, groups: list[str], flag: str, *more: Column) -> DataFrame:
    """One row per group and notification, flagged if any of its rows is.

    Plain counts then do for several measures what distinct counts would need
    a copy of every row for.
    """
    return rows.groupBy(*groups, KEY).agg(F.bool_or(flag).alias(flag), *more)


def severity_by_age_band(raw: DataFrame) -> DataFrame:
    rows = _raw_keyed(raw).select(
        KEY, age_band(age_years("nu_idade")).alias("faixa"),
        is_severe(clean_text("ds_encerramento_grave")).alias("_severe"))
    counts = _per_key(rows, ["faixa"], "_severe").groupBy("faixa").agg(
        F.count(F.lit(1)).alias("notificacoes"), F.count_if("_severe").alias("graves"))
    return counts.withColumn("percentual_grave", percent_share("graves", "notificacoes"))


def lot_signal_counts(extract: DataFrame) -> DataFrame:
    rows = (extract.where(F.col(KEY).isNotNull() & F.col("co_imuno").isNotNull()
                          & F.col("ds_lote_imuno").isNotNull())
            .select(KEY, "co_imuno", F.upper(strip_whitespace("ds_lote_imuno")).alias("lote"),
                    is_severe("ds_encerramento_grave").alias("_severe"),
                    parse_dmy("dt_notificacao").alias("_date"))
            .where(F.col("lote") != ""))
    keyed = _per_key(rows, ["co_imuno", "lote"], "_severe", F.min("_date").alias("_date"))
    return keyed.groupBy("co_imuno", "lote").agg(
        F.count(F.lit(1)).alias("notificacoes"), F.count_if("_severe").alias("graves"),
        F.min("_date").alias("primeira_notificacao"))


def disproportionality(extract: DataFrame, drug: str = "co_imuno", event: str = "ds_evento_adverso") -> DataFrame:
    """Proportional reporting ratio of each (vaccine, event) pair.

    a: rows with both; b: rows of the vaccine with other events; c: rows of
    other vaccines with the event; d: all other rows.  Counts are built from
    the pair aggregate: per-vaccine and per-event totals are windows partitioned
    by vaccine and by event, and the grand total is a scalar subquery.
    """
    pairs = (extract.where(F.col(drug).isNotNull() & F.col(event).isNotNull())
             .groupBy(drug, event).agg(F.count(F.lit(1)).alias("a")))
    drug_total = F.sum("a").over(Window.partitionBy(drug))
    event_total = F.sum("a").over(Window.partitionBy(event))
    total = pairs.agg(F.sum("a")).scalar()
    t = pairs.select(drug, event, "a", drug_total.alias("_dt"), event_total.alias("_et"), total.alias("_n"))
    b = F.col("_dt") - F.col("a")
    c = F.col("_et") - F.col("a")
    d = F.col("_n") - F.col("_dt") - c
    out = t.select(drug, event, "a", b.alias("b"), c.alias("c"), d.alias("d"))
    rate_in = F.col("a").cast("double") / (F.col("a") + F.col("b"))
    rate_out = F.col("c").cast("double") / (F.col("c") + F.col("d"))
    prr = F.when((F.col("c") != 0) & ((F.col("c") + F.col("d")) != 0), F.try_divide(rate_in, rate_out))
    return out.withColumn("prr", prr)


def infinite_if_only_here(ratio: Column) -> Column:
    """A proportional reporting ratio is infinite where others have reports (c + d) but none of this event (c)."""
    return F.when((F.col("c") == 0) & (F.col("d") > 0), F.lit(float("inf"))).otherwise(ratio)


def lot_disproportionality(extract: DataFrame) -> DataFrame:
    """PRR of each event type for each lot against the other lots of the same
    vaccine, so a lot with an unusual mix of events stands out.

    a: rows of the lot with the event; b: rows of the lot with other events;
    c: rows of the vaccine's other lots with the event; d: the rest of the
    vaccine's rows.  An event that no other lot has gives an infinite PRR, so
    such lots rank first.  Lots are trimmed and upper-cased as in lot_signal_counts.
    Totals are windows over the (vaccine, lot, event) aggregate, whose size is
    bounded by distinct lots and events, not by rows.
    """
    lot = F.upper(strip_whitespace("ds_lote_imuno"))
    rows = (extract.where(F.col("co_imuno").isNotNull() & F.col("ds_evento_adverso").isNotNull())
            .select("co_imuno", lot.alias("lote"), "ds_evento_adverso")
            .where(F.col("lote").isNotNull() & (F.col("lote") != "")))
    cells = rows.groupBy("co_imuno", "lote", "ds_evento_adverso").agg(F.count(F.lit(1)).alias("a"))
    lot_total = F.sum("a").over(Window.partitionBy("co_imuno", "lote"))
    event_total = F.sum("a").over(Window.partitionBy("co_imuno", "ds_evento_adverso"))
    vaccine_total = F.sum("a").over(Window.partitionBy("co_imuno"))
    t = cells.select("co_imuno", "lote", "ds_evento_adverso", "a", lot_total.alias("_lt"),
                     event_total.alias("_et"), vaccine_total.alias("_vt"))
    b = F.col("_lt") - F.col("a")
    c = F.col("_et") - F.col("a")
    d = F.col("_vt") - F.col("_lt") - c
    out = t.select("co_imuno", "lote", "ds_evento_adverso", "a", b.alias("b"), c.alias("c"), d.alias("d"))
    rate_in = F.col("a").cast("double") / (F.col("a") + F.col("b"))
    rate_out = F.try_divide(F.col("c").cast("double"), (F.col("c") + F.col("d")).cast("double"))
    return out.withColumn("prr", infinite_if_only_here(F.try_divide(rate_in, rate_out)))


def prr_signals(pairs: DataFrame, min_cases: int = 3, min_prr: float = 2.0, min_chi2: float = 4.0) -> DataFrame:
    """Screen (vaccine, event) pairs for signals with the usual criteria:
    at least ``min_cases`` reports, PRR of at least ``min_prr`` and a
    Yates-corrected chi-square of at least ``min_chi2``.  Adds the 95% lower
    confidence bound of the PRR.  Input: the output of ``disproportionality``.
    An event reported for one vaccine only has an infinite PRR, without a bound.
    """
    pairs = pairs.withColumn("prr", infinite_if_only_here(F.col("prr")))
    a, b, c, d = (F.col(x).cast("double") for x in "abcd")
    n = a + b + c + d
    chi2 = F.try_divide(n * F.pow(F.greatest(F.abs(a * d - b * c) - n / 2, F.lit(0.0)), 2),
                        (a + b) * (c + d) * (a + c) * (b + d))
    one = F.lit(1.0)
    se = F.sqrt(F.try_divide(one, a) - F.try_divide(one, a + b) + F.try_divide(one, c) - F.try_divide(one, c + d))
    lower = F.when(F.col("prr") > 0, F.exp(F.log(F.col("prr")) - 1.96 * se))
    out = pairs.select("co_imuno", "ds_evento_adverso", "a", "prr", chi2.alias("qui_quadrado"),
                       lower.alias("prr_ic95_inferior"))
    signal = ((F.col("a") >= min_cases) & (F.col("prr") >= min_prr) & (F.col("qui_quadrado") >= min_chi2))
    return out.withColumn("sinal", F.coalesce(signal, F.lit(False)))


def interval_days(later: str, earlier: str) -> Column:
    return F.datediff(parse_dmy(later), parse_dmy(earlier))


def onset_interval_stats(extract: DataFrame) -> DataFrame:
    rows = (extract.where(F.col("co_imuno").isNotNull())
            .select("co_imuno", interval_days("dt_notificacao", "dt_aplicacao_imuno").alias("dias"))
            .where(F.col("dias").between(0, 365)))
    return rows.groupBy("co_imuno").agg(
        F.count(F.lit(1)).alias("n"), F.avg("dias").alias("media"),
        F.percentile("dias", 0.5).alias("mediana"), F.min("dias").alias("minimo"),
        F.max("dias").alias("maximo"))


def reporting_delay_by_year(evento: DataFrame, late_after_days: int = 30) -> DataFrame:
    rows = (evento.select(year_of(parse_dmy("dt_notificacao")).alias("ano"),
                          interval_days("dt_recebimento_notificacao", "dt_notificacao").alias("atraso"))
            .where(F.col("atraso") >= 0))
    return rows.groupBy("ano").agg(
        F.count(F.lit(1)).alias("n"), F.percentile("atraso", 0.5).alias("mediana"),
        F.percentile("atraso", 0.9).alias("p90"),
        F.count_if(F.col("atraso") > late_after_days).alias("atrasados"))


def closure_time_by_year(evento: DataFrame) -> DataFrame:
    rows = (evento.select(year_of(parse_dmy("dt_notificacao")).alias("ano"),
                          interval_days("dt_encerramento", "dt_notificacao").alias("dias"))
            .where(F.col("dias") >= 0))
    return rows.groupBy("ano").agg(F.count(F.lit(1)).alias("n"), F.avg("dias").alias("media"),
                                   F.percentile("dias", 0.5).alias("mediana"))


def open_investigations_backlog(extract: DataFrame) -> DataFrame:
    """Distinct open notifications (no row with a readable closure date) per
    notifying state and notification year.

    Rows are first reduced to one per (key, state, year); the key-level
    "closed" flag is then a window over that small per-key set.
    """
    groups = (extract.where(F.col(KEY).isNotNull())
              .select(KEY, "no_estado_notificacao",
                      year_of(parse_dmy("dt_notificacao")).alias("ano"),
                      parse_dmy("dt_encerramento").isNotNull().alias("_closed"))
              .groupBy(KEY, "no_estado_notificacao", "ano").agg(F.bool_or("_closed").alias("_closed")))
    flagged = groups.withColumn("_key_closed", F.bool_or("_closed").over(Window.partitionBy(KEY)))
    return (flagged.where(~F.col("_key_closed"))
            .groupBy("no_estado_notificacao", "ano").agg(F.count(F.lit(1)).alias("abertas")))


def dose_severity_by_vaccine(extract: DataFrame) -> DataFrame:
    rows = extract.where(F.col(KEY).isNotNull() & F.col("co_imuno").isNotNull()).select(
        "co_imuno", "ds_dose_imuno", is_severe("ds_encerramento_grave").alias("_severe"))
    counts = rows.groupBy("co_imuno", "ds_dose_imuno").agg(
        F.count(F.lit(1)).alias("linhas"), F.count_if("_severe").alias("graves"))
    return counts.withColumn("percentual_grave", percent_share("graves", "linhas"))


def notified_outside_residence(localidade: DataFrame) -> DataFrame:
    home = F.lower(strip_whitespace("no_municipio"))
    where = F.lower(strip_whitespace("no_mun_notificacao"))
    rows = localidade.where(F.col(KEY).isNotNull()).select(
        KEY, F.upper(strip_whitespace("no_estado")).alias("no_estado"),
        (home.isNotNull() & where.isNotNull() & (home != where)).alias("_outside"))
    return _per_key(rows, ["no_estado"], "_outside").groupBy("no_estado").agg(
        F.count(F.lit(1)).alias("notificacoes"), F.count_if("_outside").alias("fora"))


def deaths_by_vaccine_year(extract: DataFrame) -> DataFrame:
    death = F.lower(strip_whitespace("ds_evolucao_caso")) == "obito"
    rows = (extract.where(F.col(KEY).isNotNull() & F.col("co_imuno").isNotNull() & death)
            .select(KEY, "co_imuno", year_of(parse_dmy("dt_notificacao")).alias("ano")))
    return rows.groupBy("co_imuno", "ano").agg(F.count_distinct(KEY).alias("obitos"))


def pregnant_reports_by_vaccine(extract: DataFrame) -> DataFrame:
    text = F.lower(F.col("ds_gestante"))
    pregnant = text.contains("trimestre") | text.contains("idade gestacional")
    rows = (extract.where(F.col(KEY).isNotNull() & F.col("co_imuno").isNotNull() & pregnant)
            .select(KEY, "co_imuno", is_severe("ds_encerramento_grave").alias("_severe")))
    return _per_key(rows, ["co_imuno"], "_severe").groupBy("co_imuno").agg(
        F.count(F.lit(1)).alias("gestantes"), F.count_if("_severe").alias("graves"))


# ---- queries over a folder of tables -------------------------------------------------

def _entity(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return entity(filtered_extract(spark, source_dir), name)


def top_vaccines_query(spark: SparkSession, source_dir: str) -> DataFrame:
    return top_vaccines(_entity(spark, source_dir, "vacina"))


def severe_by_preexisting_query(spark: SparkSession, source_dir: str) -> DataFrame:
    filtered = filtered_extract(spark, source_dir)
    return severe_by_preexisting(entity(filtered, "evento"), entity(filtered, "paciente"))


def cases_by_sex_query(spark: SparkSession, source_dir: str) -> DataFrame:
    return cases_by(_entity(spark, source_dir, "paciente"), "ds_sexo")


def cases_by_race_query(spark: SparkSession, source_dir: str) -> DataFrame:
    return cases_by(_entity(spark, source_dir, "paciente"), "ds_raca_cor")


def diagnosis_symptom_counts_query(spark: SparkSession, source_dir: str) -> DataFrame:
    return split_list_counts(read_extract(spark, source_dir), "ds_diagnostico", ";", "sintoma")


def preexisting_condition_counts_query(spark: SparkSession, source_dir: str) -> DataFrame:
    return split_list_counts(read_extract(spark, source_dir), "ds_doencas_pre_existentes", ",", "doenca")


def medications_in_use_query(spark: SparkSession, source_dir: str) -> DataFrame:
    return medications_in_use(_entity(spark, source_dir, "medicamento"))


def monthly_volume_by_vaccine_query(spark: SparkSession, source_dir: str) -> DataFrame:
    return monthly_volume_by_vaccine(filtered_extract(spark, source_dir))


def severe_share_by_vaccine_year_query(spark: SparkSession, source_dir: str) -> DataFrame:
    return severe_share_by_vaccine_year(filtered_extract(spark, source_dir))


def events_by_state_year_query(spark: SparkSession, source_dir: str) -> DataFrame:
    return events_by_state_year(filtered_extract(spark, source_dir))


def severity_by_age_band_query(spark: SparkSession, source_dir: str) -> DataFrame:
    return severity_by_age_band(read_extract(spark, source_dir))


def lot_signal_counts_query(spark: SparkSession, source_dir: str) -> DataFrame:
    return lot_signal_counts(filtered_extract(spark, source_dir))


def disproportionality_by_vaccine_event_query(spark: SparkSession, source_dir: str) -> DataFrame:
    return disproportionality(filtered_extract(spark, source_dir))


def lot_disproportionality_query(spark: SparkSession, source_dir: str) -> DataFrame:
    return lot_disproportionality(filtered_extract(spark, source_dir))


def prr_signals_query(spark: SparkSession, source_dir: str) -> DataFrame:
    return prr_signals(disproportionality(filtered_extract(spark, source_dir)))


def onset_interval_stats_query(spark: SparkSession, source_dir: str) -> DataFrame:
    return onset_interval_stats(filtered_extract(spark, source_dir))


def reporting_delay_by_year_query(spark: SparkSession, source_dir: str) -> DataFrame:
    return reporting_delay_by_year(_entity(spark, source_dir, "evento"))


def closure_time_by_year_query(spark: SparkSession, source_dir: str) -> DataFrame:
    return closure_time_by_year(_entity(spark, source_dir, "evento"))


def open_investigations_backlog_query(spark: SparkSession, source_dir: str) -> DataFrame:
    return open_investigations_backlog(filtered_extract(spark, source_dir))


def dose_severity_by_vaccine_query(spark: SparkSession, source_dir: str) -> DataFrame:
    return dose_severity_by_vaccine(filtered_extract(spark, source_dir))


def notified_outside_residence_query(spark: SparkSession, source_dir: str) -> DataFrame:
    return notified_outside_residence(_entity(spark, source_dir, "localidade"))


def deaths_by_vaccine_year_query(spark: SparkSession, source_dir: str) -> DataFrame:
    return deaths_by_vaccine_year(filtered_extract(spark, source_dir))


def pregnant_reports_by_vaccine_query(spark: SparkSession, source_dir: str) -> DataFrame:
    return pregnant_reports_by_vaccine(filtered_extract(spark, source_dir))


# ---- DuckDB statements of the same results, used by the tests ----------------------

_B = f"({DROP_JUNK_KEYS_SQL})"
_WS = "chr(32)||chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)"
_SEV = "coalesce(regexp_matches(ds_encerramento_grave, '(?i)sim'), false)"
_ANO = f"CAST(year({duckdb_date('dt_notificacao')}) AS INTEGER)"
_RAW_KEYED = ("(SELECT * FROM esavi_registros WHERE nu_notificacao IS NOT NULL "
              "AND NOT contains(nu_notificacao, 'BELGIUM'))")


def _days(later: str, earlier: str) -> str:
    return f"date_diff('day', {duckdb_date(earlier)}, {duckdb_date(later)})"


TOP_VACCINES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY notificacoes DESC, ds_imuno) AS INTEGER) AS posicao, ds_imuno, notificacoes
FROM (SELECT ds_imuno, count(DISTINCT nu_notificacao) AS notificacoes FROM {_B}
      WHERE ds_imuno IS NOT NULL GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 10)"""

SEVERE_BY_PREEXISTING_SQL = f"""
WITH ev AS (SELECT nu_notificacao, bool_or({_SEV}) AS g FROM {_B} WHERE nu_notificacao IS NOT NULL GROUP BY 1),
pa AS (SELECT nu_notificacao, bool_or(ds_doencas_pre_existentes IS NOT NULL AND ds_doencas_pre_existentes <> '') AS d
       FROM {_B} WHERE nu_notificacao IS NOT NULL GROUP BY 1)
SELECT CASE WHEN coalesce(d, false) THEN 'com' ELSE 'sem' END AS doenca,
       CASE WHEN g THEN 'grave' ELSE 'nao grave' END AS condicao_grave, count(*) AS notificacoes
FROM ev LEFT JOIN pa USING (nu_notificacao) GROUP BY 1, 2"""

CASES_BY_SEX_SQL = (f"SELECT ds_sexo, count(*) AS casos, CAST(count(*) AS DOUBLE) * 100.0 / CAST(sum(count(*)) OVER () AS DOUBLE) AS percentual "
                    f"FROM {_B} GROUP BY 1")
CASES_BY_RACE_SQL = (f"SELECT ds_raca_cor, count(*) AS casos, CAST(count(*) AS DOUBLE) * 100.0 / CAST(sum(count(*)) OVER () AS DOUBLE) AS percentual "
                     f"FROM {_B} GROUP BY 1")


def _split_sql(column: str, sep: str, name: str) -> str:
    item = f"trim(unnest(string_split({column}, '{sep}')), {_WS})"
    return f"""
SELECT {name}, count(DISTINCT nu_notificacao) AS notificacoes FROM (
  SELECT nu_notificacao, {duckdb_clean('item')} AS {name} FROM (
    SELECT nu_notificacao, {item} AS item FROM {_RAW_KEYED} WHERE {column} IS NOT NULL) WHERE item <> '')
GROUP BY 1 ORDER BY 2 DESC, 1"""


DIAGNOSIS_SYMPTOM_COUNTS_SQL = _split_sql("ds_diagnostico", ";", "sintoma")
PREEXISTING_CONDITION_COUNTS_SQL = _split_sql("ds_doencas_pre_existentes", ",", "doenca")

MEDICATIONS_IN_USE_SQL = f"""
SELECT ds_medicamento, count(DISTINCT nu_notificacao) AS notificacoes, count(*) AS linhas
FROM {_B} WHERE ds_medicamento IS NOT NULL GROUP BY 1 ORDER BY 2 DESC, 1"""

MONTHLY_VOLUME_BY_VACCINE_SQL = f"""
SELECT CAST(date_trunc('month', d) AS DATE) AS mes, co_imuno, count(DISTINCT nu_notificacao) AS notificacoes
FROM (SELECT *, {duckdb_date('dt_notificacao')} AS d FROM {_B})
WHERE nu_notificacao IS NOT NULL AND co_imuno IS NOT NULL AND d IS NOT NULL GROUP BY 1, 2"""

SEVERE_SHARE_BY_VACCINE_YEAR_SQL = f"""
SELECT ano, co_imuno, count(*) AS linhas, count(*) FILTER (WHERE sev) AS graves,
  CAST(count(*) FILTER (WHERE sev) AS DOUBLE) * 100.0 / CAST(count(*) AS DOUBLE) AS percentual_grave
FROM (SELECT *, {_ANO} AS ano, {_SEV} AS sev FROM {_B})
WHERE nu_notificacao IS NOT NULL AND co_imuno IS NOT NULL AND ano BETWEEN 2021 AND 2024 GROUP BY 1, 2"""

EVENTS_BY_STATE_YEAR_SQL = f"""
SELECT no_estado, {_ANO} AS ano, count(DISTINCT nu_notificacao) AS notificacoes
FROM {_B} WHERE nu_notificacao IS NOT NULL GROUP BY 1, 2"""

SEVERITY_BY_AGE_BAND_SQL = f"""
WITH r AS (
  SELECT nu_notificacao, regexp_matches({duckdb_clean('ds_encerramento_grave')}, '(?i)sim') AS sev,
    CASE WHEN regexp_full_match(trim(nu_idade, ' '), '[+-]?[0-9]+(\\.0+)?')
         THEN TRY_CAST(regexp_extract(trim(nu_idade, ' '), '^([+-]?[0-9]+)', 1) AS INTEGER) END AS age
  FROM {_RAW_KEYED})
SELECT faixa, count(DISTINCT nu_notificacao) AS notificacoes,
  count(DISTINCT nu_notificacao) FILTER (WHERE sev) AS graves,
  CAST(count(DISTINCT nu_notificacao) FILTER (WHERE sev) AS DOUBLE) * 100.0 / CAST(count(DISTINCT nu_notificacao) AS DOUBLE) AS percentual_grave
FROM (SELECT *, CASE WHEN age BETWEEN 0 AND 4 THEN '0-4' WHEN age BETWEEN 5 AND 11 THEN '5-11'
                     WHEN age BETWEEN 12 AND 17 THEN '12-17' WHEN age BETWEEN 18 AND 59 THEN '18-59'
                     WHEN age BETWEEN 60 AND 120 THEN '60+' END AS faixa FROM r)
GROUP BY 1"""

LOT_SIGNAL_COUNTS_SQL = f"""
SELECT co_imuno, lote, count(DISTINCT nu_notificacao) AS notificacoes,
  count(DISTINCT nu_notificacao) FILTER (WHERE sev) AS graves, min(d) AS primeira_notificacao
FROM (SELECT *, upper(trim(ds_lote_imuno, {_WS})) AS lote, {_SEV} AS sev, {duckdb_date('dt_notificacao')} AS d
      FROM {_B} WHERE nu_notificacao IS NOT NULL AND co_imuno IS NOT NULL AND ds_lote_imuno IS NOT NULL)
WHERE lote <> '' GROUP BY 1, 2"""

DISPROPORTIONALITY_BY_VACCINE_EVENT_SQL = f"""
WITH r AS (SELECT co_imuno, ds_evento_adverso FROM {_B} WHERE co_imuno IS NOT NULL AND ds_evento_adverso IS NOT NULL),
p AS (SELECT co_imuno, ds_evento_adverso, count(*) AS a FROM r GROUP BY 1, 2),
t AS (SELECT *, sum(a) OVER (PARTITION BY co_imuno) AS dt, sum(a) OVER (PARTITION BY ds_evento_adverso) AS et,
             sum(a) OVER () AS n FROM p)
SELECT co_imuno, ds_evento_adverso, a, CAST(dt - a AS BIGINT) AS b, CAST(et - a AS BIGINT) AS c,
  CAST(n - dt - (et - a) AS BIGINT) AS d,
  CASE WHEN et - a <> 0 AND n - dt <> 0 THEN (a / dt) / ((et - a) / (n - dt)) END::DOUBLE AS prr
FROM t"""

LOT_DISPROPORTIONALITY_SQL = f"""
WITH r AS (SELECT co_imuno, upper(trim(ds_lote_imuno, {_WS})) AS lote, ds_evento_adverso FROM {_B}
           WHERE co_imuno IS NOT NULL AND ds_evento_adverso IS NOT NULL),
p AS (SELECT co_imuno, lote, ds_evento_adverso, count(*) AS a FROM r WHERE lote IS NOT NULL AND lote <> ''
      GROUP BY 1, 2, 3),
t AS (SELECT *, sum(a) OVER (PARTITION BY co_imuno, lote) AS lt,
             sum(a) OVER (PARTITION BY co_imuno, ds_evento_adverso) AS et,
             sum(a) OVER (PARTITION BY co_imuno) AS vt FROM p)
SELECT co_imuno, lote, ds_evento_adverso, a, CAST(lt - a AS BIGINT) AS b, CAST(et - a AS BIGINT) AS c,
  CAST(vt - lt - (et - a) AS BIGINT) AS d,
  CASE WHEN et - a <> 0 AND vt - lt <> 0 THEN (a / lt) / ((et - a) / (vt - lt))
       WHEN vt - lt > 0 THEN 'infinity'::DOUBLE END::DOUBLE AS prr
FROM t"""

PRR_SIGNALS_SQL = f"""
WITH p AS (SELECT * REPLACE (CASE WHEN c = 0 AND d > 0 THEN 'infinity'::DOUBLE ELSE prr END AS prr)
           FROM ({DISPROPORTIONALITY_BY_VACCINE_EVENT_SQL})),
q AS (SELECT co_imuno, ds_evento_adverso, a, prr, CAST(a AS DOUBLE) AS da, CAST(b AS DOUBLE) AS db,
             CAST(c AS DOUBLE) AS dc, CAST(d AS DOUBLE) AS dd FROM p),
s AS (
  SELECT co_imuno, ds_evento_adverso, a, prr,
    CASE WHEN (da + db) * (dc + dd) * (da + dc) * (db + dd) <> 0 THEN
      (da + db + dc + dd) * power(greatest(abs(da * dd - db * dc) - (da + db + dc + dd) / 2, 0.0), 2)
      / ((da + db) * (dc + dd) * (da + dc) * (db + dd)) END AS qui_quadrado,
    CASE WHEN prr > 0 AND dc <> 0 AND dc + dd <> 0 THEN
      exp(ln(prr) - 1.96 * sqrt(1.0 / da - 1.0 / (da + db) + 1.0 / dc - 1.0 / (dc + dd))) END
      AS prr_ic95_inferior
  FROM q)
SELECT *, coalesce(a >= 3 AND prr >= 2 AND qui_quadrado >= 4, false) AS sinal FROM s"""

ONSET_INTERVAL_STATS_SQL = f"""
SELECT co_imuno, count(*) AS n, avg(dias) AS media, quantile_cont(dias, 0.5) AS mediana,
  CAST(min(dias) AS INTEGER) AS minimo, CAST(max(dias) AS INTEGER) AS maximo
FROM (SELECT co_imuno, {_days('dt_notificacao', 'dt_aplicacao_imuno')} AS dias FROM {_B} WHERE co_imuno IS NOT NULL)
WHERE dias BETWEEN 0 AND 365 GROUP BY 1"""

REPORTING_DELAY_BY_YEAR_SQL = f"""
SELECT ano, count(*) AS n, quantile_cont(atraso, 0.5) AS mediana, quantile_cont(atraso, 0.9) AS p90,
  count(*) FILTER (WHERE atraso > 30) AS atrasados
FROM (SELECT {_ANO} AS ano, {_days('dt_recebimento_notificacao', 'dt_notificacao')} AS atraso FROM {_B})
WHERE atraso >= 0 GROUP BY 1"""

CLOSURE_TIME_BY_YEAR_SQL = f"""
SELECT ano, count(*) AS n, avg(dias) AS media, quantile_cont(dias, 0.5) AS mediana
FROM (SELECT {_ANO} AS ano, {_days('dt_encerramento', 'dt_notificacao')} AS dias FROM {_B})
WHERE dias >= 0 GROUP BY 1"""

OPEN_INVESTIGATIONS_BACKLOG_SQL = f"""
WITH r AS (SELECT nu_notificacao, no_estado_notificacao, {_ANO} AS ano,
                  {duckdb_date('dt_encerramento')} IS NOT NULL AS closed FROM {_B} WHERE nu_notificacao IS NOT NULL),
open_keys AS (SELECT nu_notificacao FROM r GROUP BY 1 HAVING NOT bool_or(closed))
SELECT no_estado_notificacao, ano, count(DISTINCT nu_notificacao) AS abertas
FROM r SEMI JOIN open_keys USING (nu_notificacao) GROUP BY 1, 2"""

DOSE_SEVERITY_BY_VACCINE_SQL = f"""
SELECT co_imuno, ds_dose_imuno, count(*) AS linhas, count(*) FILTER (WHERE {_SEV}) AS graves,
  CAST(count(*) FILTER (WHERE {_SEV}) AS DOUBLE) * 100.0 / CAST(count(*) AS DOUBLE) AS percentual_grave
FROM {_B} WHERE nu_notificacao IS NOT NULL AND co_imuno IS NOT NULL GROUP BY 1, 2"""

NOTIFIED_OUTSIDE_RESIDENCE_SQL = f"""
SELECT upper(trim(no_estado, {_WS})) AS no_estado, count(DISTINCT nu_notificacao) AS notificacoes,
  count(DISTINCT nu_notificacao) FILTER (WHERE no_municipio IS NOT NULL AND no_mun_notificacao IS NOT NULL
      AND lower(trim(no_municipio, {_WS})) <> lower(trim(no_mun_notificacao, {_WS}))) AS fora
FROM {_B} WHERE nu_notificacao IS NOT NULL GROUP BY 1"""

DEATHS_BY_VACCINE_YEAR_SQL = f"""
SELECT co_imuno, {_ANO} AS ano, count(DISTINCT nu_notificacao) AS obitos FROM {_B}
WHERE nu_notificacao IS NOT NULL AND co_imuno IS NOT NULL AND lower(trim(ds_evolucao_caso, {_WS})) = 'obito'
GROUP BY 1, 2"""

PREGNANT_REPORTS_BY_VACCINE_SQL = f"""
SELECT co_imuno, count(DISTINCT nu_notificacao) AS gestantes,
  count(DISTINCT nu_notificacao) FILTER (WHERE {_SEV}) AS graves FROM {_B}
WHERE nu_notificacao IS NOT NULL AND co_imuno IS NOT NULL
  AND (contains(lower(ds_gestante), 'trimestre') OR contains(lower(ds_gestante), 'idade gestacional'))
GROUP BY 1"""
