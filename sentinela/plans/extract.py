"""The extract as every report sees it: read, cleaned, junk keys dropped.

The order matters: cleaning touches keys and dates too, so the junk filter
runs on cleaned keys and dates are read as ``ddMMyyyy`` after the slashes are
gone.  The three counts held as text are not cleaned (cleaning would turn
``-1.5`` into ``15``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sentinela import model
from sentinela.operators.cleaning import clean_strings, distinct_rows, drop_matching, rows_matching
from sentinela.session import scratch_dir

EXTRACT_TABLE = "esavi_registros"
JUNK_TOKENS = ["BELGIUM"]


def table_path(source_dir: str, table: str) -> str:
    return f"{source_dir.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(source_dir, table))


def read_extract(spark: SparkSession, source_dir: str) -> DataFrame:
    """The raw wide extract: 48 nullable text columns."""
    return read_table(spark, source_dir, EXTRACT_TABLE)


def clean_extract(raw: DataFrame) -> DataFrame:
    """Every text value folded to ASCII and stripped of punctuation."""
    return clean_strings(raw, exclude=model.INTEGER_COLUMNS)


def drop_junk(cleaned: DataFrame) -> DataFrame:
    """Rows whose key holds no junk token; rows with a NULL key stay."""
    return drop_matching(cleaned, model.KEY, JUNK_TOKENS)


def junk_rows(cleaned: DataFrame) -> DataFrame:
    return rows_matching(cleaned, model.KEY, JUNK_TOKENS)


def filtered_extract(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned extract without junk keys: the input of the split and every report."""
    return drop_junk(clean_extract(read_extract(spark, source_dir)))


def entity(df: DataFrame, name: str) -> DataFrame:
    """Project the wide extract onto one entity table; every row is kept."""
    return df.select(*model.entity_columns(name))


# ---- queries over a folder of tables -------------------------------------------------

def clean_strings_query(spark: SparkSession, source_dir: str) -> DataFrame:
    return clean_extract(read_extract(spark, source_dir))


def drop_junk_keys_query(spark: SparkSession, source_dir: str) -> DataFrame:
    return filtered_extract(spark, source_dir)


def junk_key_rows_query(spark: SparkSession, source_dir: str) -> DataFrame:
    return junk_rows(clean_extract(read_extract(spark, source_dir)))


def split_evento_query(spark: SparkSession, source_dir: str) -> DataFrame:
    return entity(filtered_extract(spark, source_dir), "evento")


def split_vacina_query(spark: SparkSession, source_dir: str) -> DataFrame:
    return entity(filtered_extract(spark, source_dir), "vacina")


def split_medicamento_query(spark: SparkSession, source_dir: str) -> DataFrame:
    return entity(filtered_extract(spark, source_dir), "medicamento")


def split_paciente_query(spark: SparkSession, source_dir: str) -> DataFrame:
    return entity(filtered_extract(spark, source_dir), "paciente")


def split_localidade_query(spark: SparkSession, source_dir: str) -> DataFrame:
    return entity(filtered_extract(spark, source_dir), "localidade")


def distinct_extract_rows_query(spark: SparkSession, source_dir: str) -> DataFrame:
    folder = scratch_dir(spark, "cleaned-extract")
    filtered_extract(spark, source_dir).write.parquet(folder)
    return distinct_rows(spark.read.parquet(folder))


# ---- DuckDB statements of the same results, used by the tests ----------------------

# Latin-1 characters whose NFKD form DuckDB's strip_accents does not produce:
# no-break space, diaeresis, macron, acute accent and cedilla decompose to a
# space; the ordinal indicators to a and o; superscripts and fractions to digits.
DUCKDB_NFKD_EXTRAS = [
    ("\u00a0", " "), ("¨", " "), ("¯", " "), ("´", " "), ("¸", " "),
    ("ª", "a"), ("º", "o"), ("¹", "1"), ("²", "2"), ("³", "3"),
    ("¼", "14"), ("½", "12"), ("¾", "34"),
]


def duckdb_clean(expr: str) -> str:
    """DuckDB expression cleaning ``expr`` the way ``clean_text`` does for Latin-1 text."""
    for ch, out in DUCKDB_NFKD_EXTRAS:
        expr = f"replace({expr}, '{ch}', '{out}')"
    return (f"regexp_replace(strip_accents({expr}), "
            f"'[^A-Za-z0-9_\\s\\x0b\\x1c-\\x1f]', '', 'g')")


def _cleaned_select() -> str:
    return ",\n  ".join(
        c if c in model.INTEGER_COLUMNS else f"{duckdb_clean(c)} AS {c}"
        for c in model.EXTRACT_COLUMNS)


CLEAN_STRINGS_SQL = f"SELECT\n  {_cleaned_select()}\nFROM esavi_registros"

DROP_JUNK_KEYS_SQL = (f"SELECT * FROM ({CLEAN_STRINGS_SQL}) "
                      "WHERE nu_notificacao IS NULL OR NOT contains(nu_notificacao, 'BELGIUM')")

JUNK_KEY_ROWS_SQL = (f"SELECT * FROM ({CLEAN_STRINGS_SQL}) "
                     "WHERE contains(nu_notificacao, 'BELGIUM')")


def _split_sql(name: str) -> str:
    return f"SELECT {', '.join(model.entity_columns(name))} FROM ({DROP_JUNK_KEYS_SQL})"


SPLIT_EVENTO_SQL = _split_sql("evento")
SPLIT_VACINA_SQL = _split_sql("vacina")
SPLIT_MEDICAMENTO_SQL = _split_sql("medicamento")
SPLIT_PACIENTE_SQL = _split_sql("paciente")
SPLIT_LOCALIDADE_SQL = _split_sql("localidade")
DISTINCT_EXTRACT_ROWS_SQL = f"SELECT DISTINCT * FROM ({DROP_JUNK_KEYS_SQL})"


def duckdb_date(expr: str) -> str:
    """DuckDB expression reading ``ddMMyyyy`` text strictly, as ``parse_dmy``."""
    return (f"CASE WHEN regexp_full_match({expr}, '[0-9]{{8}}') "
            f"THEN CAST(try_strptime({expr}, '%d%m%Y') AS DATE) END")
