"""First looks at an extract: columns, inferred types, profiles, repeats.

These are the checks an analyst runs on a new extract before modelling it:
what columns it has, which hold numbers, how values are distributed, which
keys repeat and which notifications disagree with themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentinela import model
from sentinela.operators.cleaning import drop_matching, exact_duplicates
from sentinela.operators.profiling import describe_numeric, describe_text, infer_types, list_columns, preview
from sentinela.plans.extract import (DROP_JUNK_KEYS_SQL, JUNK_TOKENS, SPLIT_EVENTO_SQL, entity,
                                     filtered_extract, read_extract)

KEY = model.KEY
NUMERIC_COLUMNS = ["nu_idade", "nu_mes_gestante", "ds_dia_duracao_ea"]


def conflicting_values(df: DataFrame, column: str) -> DataFrame:
    """Keys whose rows hold more than one distinct value of ``column``
    (NULL counting as a value), with the sorted non-NULL values.

    The per-key set is bounded by the column's distinct spellings, and partial
    aggregation merges it map-side, so a hot key does not gather its rows.
    """
    per_key = (df.where(F.col(KEY).isNotNull()).groupBy(KEY).agg(
        F.array_sort(F.collect_set(column)).alias("valores"),
        F.bool_or(F.col(column).isNull()).alias("tem_nulo"),
        F.count(F.lit(1)).alias("linhas")))
    return per_key.where(F.size("valores") + F.col("tem_nulo").cast("int") > 1)


def list_extract_columns_query(spark: SparkSession, source_dir: str) -> DataFrame:
    return list_columns(spark, read_extract(spark, source_dir))


def infer_column_types_query(spark: SparkSession, source_dir: str) -> DataFrame:
    return infer_types(read_extract(spark, source_dir))


def profile_text_columns_query(spark: SparkSession, source_dir: str) -> DataFrame:
    return describe_text(filtered_extract(spark, source_dir))


def profile_numeric_columns_query(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = drop_matching(read_extract(spark, source_dir), KEY, JUNK_TOKENS)
    return describe_numeric(raw, NUMERIC_COLUMNS)


def preview_first_rows_query(spark: SparkSession, source_dir: str) -> DataFrame:
    return preview(entity(filtered_extract(spark, source_dir), "evento"), 10)


def exact_duplicate_rows_query(spark: SparkSession, source_dir: str) -> DataFrame:
    return exact_duplicates(read_extract(spark, source_dir))


def conflicting_severity_keys_query(spark: SparkSession, source_dir: str) -> DataFrame:
    return conflicting_values(filtered_extract(spark, source_dir), "ds_encerramento_grave")


# ---- DuckDB statements of the same results, used by the tests ----------------------

LIST_EXTRACT_COLUMNS_SQL = """
SELECT CAST(ordinal_position AS INTEGER) AS posicao, column_name AS coluna,
  CASE data_type WHEN 'VARCHAR' THEN 'string' ELSE lower(data_type) END AS tipo
FROM information_schema.columns WHERE table_name = 'esavi_registros' ORDER BY 1"""

_ALL = ", ".join(model.EXTRACT_COLUMNS)
_MISSING = ", ".join("'" + t.replace("'", "''") + "'" for t in
                     ["", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
                      "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null"])

INFER_COLUMN_TYPES_SQL = f"""
WITH cells AS (FROM esavi_registros UNPIVOT INCLUDE NULLS (valor FOR coluna IN ({_ALL}))),
marked AS (SELECT coluna, CASE WHEN valor IS NULL OR valor IN ({_MISSING}) THEN NULL ELSE valor END AS v,
                  valor IS NULL OR valor IN ({_MISSING}) AS missing FROM cells)
SELECT coluna,
  CASE WHEN count(v) = 0 THEN 'double'
       WHEN bool_and(regexp_full_match(v, '[+-]?[0-9]+')) THEN 'bigint'
       WHEN bool_and(regexp_full_match(v, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?')) THEN 'double'
       ELSE 'string' END AS tipo,
  count(*) FILTER (WHERE missing) AS faltantes
FROM marked GROUP BY coluna"""

PROFILE_TEXT_COLUMNS_SQL = f"""
WITH cells AS (FROM ({DROP_JUNK_KEYS_SQL}) UNPIVOT INCLUDE NULLS (valor FOR coluna IN ({_ALL}))),
freq AS (SELECT coluna, valor, count(*) AS n FROM cells GROUP BY coluna, valor),
ranked AS (SELECT *, row_number() OVER (PARTITION BY coluna ORDER BY n DESC, valor) AS r
           FROM freq WHERE valor IS NOT NULL)
SELECT c.coluna, coalesce(sum(f.n) FILTER (WHERE f.valor IS NOT NULL), 0)::BIGINT AS contagem,
  count(f.valor) AS distintos, max(r.valor) AS topo, max(r.n) AS freq
FROM (SELECT DISTINCT coluna FROM freq) c
LEFT JOIN freq f ON f.coluna = c.coluna
LEFT JOIN ranked r ON r.coluna = c.coluna AND r.r = 1
GROUP BY c.coluna"""

PROFILE_NUMERIC_COLUMNS_SQL = """
WITH raw AS (SELECT * FROM esavi_registros
             WHERE nu_notificacao IS NULL OR NOT contains(nu_notificacao, 'BELGIUM')),
cells AS (FROM raw UNPIVOT INCLUDE NULLS (valor FOR coluna IN (nu_idade, nu_mes_gestante, ds_dia_duracao_ea))),
vals AS (SELECT coluna, CASE WHEN regexp_full_match(trim(valor, ' '), '[+-]?[0-9]+(\\.[0-9]+)?')
                        THEN CAST(trim(valor, ' ') AS DOUBLE) END AS v FROM cells)
SELECT coluna, count(v) AS contagem, avg(v) AS media, stddev_samp(v) AS desvio, min(v) AS minimo,
  quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75,
  max(v) AS maximo
FROM vals GROUP BY coluna"""

PREVIEW_FIRST_ROWS_SQL = (f"SELECT * FROM ({SPLIT_EVENTO_SQL}) ORDER BY "
                          + ", ".join(f"{c} ASC NULLS FIRST" for c in model.entity_columns("evento"))
                          + " LIMIT 10")

EXACT_DUPLICATE_ROWS_SQL = (f"SELECT *, count(*) AS copias FROM esavi_registros GROUP BY ALL "
                            "HAVING count(*) > 1")

CONFLICTING_SEVERITY_KEYS_SQL = f"""
SELECT nu_notificacao,
  list_sort(list_distinct(list(ds_encerramento_grave) FILTER (WHERE ds_encerramento_grave IS NOT NULL))) AS valores,
  bool_or(ds_encerramento_grave IS NULL) AS tem_nulo, count(*) AS linhas
FROM ({DROP_JUNK_KEYS_SQL}) WHERE nu_notificacao IS NOT NULL GROUP BY nu_notificacao
HAVING count(DISTINCT ds_encerramento_grave) + CAST(bool_or(ds_encerramento_grave IS NULL) AS INT) > 1"""
