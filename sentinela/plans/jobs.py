"""Batch jobs that store tables: the entity-table load, typed storage,
report tables and delivery upserts.

Each job writes with Spark's table API and returns a DataFrame that reads the
stored result back, so what a caller sees is what storage holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentinela import model
from sentinela.functions.text import clean_text
from sentinela.operators.cleaning import drop_matching
from sentinela.operators.entities import conform_types
from sentinela.operators.merge import ORDER, apply_latest, with_no_delivery
from sentinela.plans import reports
from sentinela.plans.extract import (JUNK_TOKENS, clean_extract, drop_junk, entity, read_extract,
                                     read_table)
from sentinela.session import fresh_dir
from sentinela.sources import catalog
from sentinela.sources.archives import read_zipped_csv, zip_members
from sentinela.sources.deliveries import parse_deliveries

DEFAULT_NAMESPACE = "esavi"
DELIVERY_ORDER = ["recebido_em", "remessa_id", "nu_linha"]
DELIVERY_ORDER_TYPE = "struct<recebido_em:timestamp,remessa_id:bigint,nu_linha:int>"
CLEAN_TABLE = "extrato_limpo"


def _full(namespace: str, table: str) -> str:
    return f"`{namespace}`.`{table}`"


def store_entities(spark: SparkSession, filtered: DataFrame, namespace: str, fmt: str = "parquet",
                   stage: bool = False, buckets: int | None = None) -> DataFrame:
    """Store the five entity tables projected from the cleaned extract.

    The entities' columns are disjoint, so with column pruning each write
    reads and cleans only its own columns: cleaning runs once per column
    without a staged copy.  ``stage=True`` first stores the cleaned extract
    (as ``extrato_limpo``) for inputs that are expensive to recompute, such
    as parsed archives.  ``buckets`` stores every entity bucketed by the
    notification number, for shuffle-free joins between entities.
    """
    catalog.ensure_database(spark, namespace)
    source = filtered
    if stage:
        catalog.overwrite_table(filtered, _full(namespace, CLEAN_TABLE), fmt)
        source = spark.table(_full(namespace, CLEAN_TABLE))
    bucket_by = (buckets, [model.KEY]) if buckets else None
    for name in model.ENTITY_NAMES:
        catalog.overwrite_table(entity(source, name), _full(namespace, name), fmt, bucket_by=bucket_by)
    return catalog.row_counts(spark, {n: _full(namespace, n) for n in model.ENTITY_NAMES})


def load_entity_tables(spark: SparkSession, extract: DataFrame, namespace: str = DEFAULT_NAMESPACE,
                       fmt: str = "parquet", buckets: int | None = None) -> DataFrame:
    """Clean, drop junk keys, split into the five entity tables and store them."""
    return store_entities(spark, drop_junk(clean_extract(extract)), namespace, fmt, buckets=buckets)


def load_entity_tables_from_zip(spark: SparkSession, pacotes: DataFrame, namespace: str = DEFAULT_NAMESPACE,
                                fmt: str = "parquet") -> DataFrame:
    """The whole job from ZIP archives; unreadable archives are stored in
    ``pacotes_ilegiveis`` and records with a wrong field count in
    ``registros_rejeitados``."""
    rows, rejects, status = read_zipped_csv(pacotes)
    catalog.ensure_database(spark, namespace)
    catalog.overwrite_table(status.where(F.col("estado") != "completo"),
                            _full(namespace, "pacotes_ilegiveis"), fmt)
    catalog.overwrite_table(rejects, _full(namespace, "registros_rejeitados"), fmt)
    extract = rows.select(*model.EXTRACT_COLUMNS)
    return store_entities(spark, drop_junk(clean_extract(extract)), namespace, fmt, stage=True)


def create_entity_tables(spark: SparkSession, extract: DataFrame, namespace: str | None = None,
                         fmt: str = "parquet") -> DataFrame:
    """Create the namespace (a new one if none is given) and the typed entity tables when missing.

    Nothing is created when the extract lacks a modelled column; the result
    is then empty.
    """
    missing = [c for name in model.ENTITY_NAMES for c in model.entity_columns(name)
               if c not in extract.columns]
    if missing:
        return spark.createDataFrame([], "tabela string, posicao int, coluna string, tipo string")
    namespace = run_namespace(spark, "esavi_modelo", namespace)
    catalog.create_entity_tables(spark, namespace, fmt)
    return catalog.describe_tables(spark, namespace, model.ENTITY_NAMES)


def store_evento_by_year(spark: SparkSession, evento: DataFrame, table: str, fmt: str = "parquet") -> DataFrame:
    """Store the typed evento table partitioned by notification year.

    Yearly reports filtering on ``ano`` then read only their partitions.
    """
    typed = conform_types(evento)
    # Rebalancing by year gathers each year's rows in few files and still splits the large years.
    dated = typed.withColumn("ano", F.year("dt_notificacao")).hint("rebalance", "ano")
    catalog.overwrite_table(dated, table, fmt, ["ano"])
    return (spark.table(table).groupBy("ano").agg(F.count(F.lit(1)).alias("linhas"))
            .orderBy(F.col("ano").desc_nulls_last()))


REPORTS = {
    "annual_volume": reports.annual_volume,
    "severity_by_year": reports.severity_by_year,
    "severe_share_by_year": reports.severe_share_by_year,
    "conduct_by_year": reports.conduct_by_year,
}


def refresh_report_tables(spark: SparkSession, namespace: str, fmt: str = "parquet") -> DataFrame:
    """Recompute the four yearly reports from the stored evento table and store each."""
    evento = spark.table(_full(namespace, "evento"))
    for name, build in REPORTS.items():
        catalog.overwrite_table(build(evento), _full(namespace, name), fmt)
    return catalog.row_counts(spark, {n: _full(namespace, n) for n in REPORTS}, label="relatorio")


def clean_deliveries(records: DataFrame) -> DataFrame:
    """Delivered records cleaned like the extract; junk and NULL keys dropped."""
    cleaned = clean_extract(records)
    return drop_matching(cleaned, model.KEY, JUNK_TOKENS).where(F.col(model.KEY).isNotNull())


def upsert_deliveries(base: DataFrame, delivered: DataFrame) -> DataFrame:
    """The evento rows after applying delivered records, latest arrival winning."""
    cols = model.entity_columns("evento")
    state = with_no_delivery(base.select(*cols), DELIVERY_ORDER_TYPE)
    merged = apply_latest(state, delivered.select(*cols, *DELIVERY_ORDER), model.KEY, DELIVERY_ORDER)
    return merged.drop(ORDER)


def archive_extract_overlap(archive_rows: DataFrame, status: DataFrame, filtered: DataFrame) -> DataFrame:
    """Per readable archive: records, distinct keys and keys the extract holds; zeros for one without records."""
    keyed = archive_rows.select("pacote_id", clean_text(model.KEY).alias(model.KEY))
    known = filtered.where(F.col(model.KEY).isNotNull()).select(model.KEY).distinct() \
        .withColumn("_known", F.lit(True))
    per_key = (keyed.groupBy("pacote_id", model.KEY).agg(F.count(F.lit(1)).alias("n"))
               .join(known, model.KEY, "left"))
    counts = per_key.groupBy("pacote_id").agg(
        F.sum("n").alias("registros"), F.count(model.KEY).alias("chaves"),
        F.count_if(F.col(model.KEY).isNotNull() & F.col("_known").isNotNull()).alias("ja_no_extrato"))
    return status.where(F.col("estado") == "completo").select("pacote_id").join(counts, "pacote_id", "left").select(
        "pacote_id", *[F.coalesce(c, F.lit(0).cast("bigint")).alias(c) for c in ("registros", "chaves", "ja_no_extrato")])


# ---- queries over a folder of tables -------------------------------------------------

def run_namespace(spark: SparkSession, purpose: str, namespace: str | None = None) -> str:
    """The given namespace, or a new one for this run, stored under the checkpoint folder.

    Pass the same namespace again to replace what an earlier run stored there.
    """
    if namespace:
        catalog.ensure_database(spark, namespace)
        return namespace
    folder = fresh_dir(spark, purpose)
    name = f"{purpose}_{folder.rsplit('/', 1)[-1][:12]}"
    catalog.ensure_database(spark, name, folder)
    return name


def _pacotes(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "esavi_pacotes")


def _remessas(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "esavi_remessas")


def zip_members_query(spark: SparkSession, source_dir: str) -> DataFrame:
    return zip_members(_pacotes(spark, source_dir))


def store_rejects(rejects: DataFrame, namespace: str, table: str) -> DataFrame:
    """Keep records that could not be parsed in a table, so that none is lost."""
    catalog.overwrite_table(rejects, _full(namespace, table))
    return rejects.sparkSession.table(_full(namespace, table))


def read_zipped_csv_query(spark: SparkSession, source_dir: str, namespace: str | None = None) -> DataFrame:
    """The archives' records; those with a wrong field count are stored in ``registros_rejeitados``."""
    rows, rejects, _ = read_zipped_csv(_pacotes(spark, source_dir))
    store_rejects(rejects, run_namespace(spark, "esavi_zip", namespace), "registros_rejeitados")
    return rows


def parse_delivery_lines_query(spark: SparkSession, source_dir: str, namespace: str | None = None) -> DataFrame:
    """The delivered records; malformed ones are stored in ``remessas_quarentena``."""
    rows, quarantine = parse_deliveries(_remessas(spark, source_dir))
    store_rejects(quarantine, run_namespace(spark, "esavi", namespace), "remessas_quarentena")
    return rows


def delivery_quarantine_query(spark: SparkSession, source_dir: str, namespace: str | None = None) -> DataFrame:
    """The malformed records of all delivery files, read back from ``remessas_quarentena``."""
    quarantine = parse_deliveries(_remessas(spark, source_dir))[1]
    return store_rejects(quarantine, run_namespace(spark, "esavi", namespace), "remessas_quarentena")


def load_entity_tables_query(spark: SparkSession, source_dir: str, namespace: str | None = None) -> DataFrame:
    return load_entity_tables(spark, read_extract(spark, source_dir), run_namespace(spark, "esavi", namespace))


def load_entity_tables_from_zip_query(spark: SparkSession, source_dir: str, namespace: str | None = None) -> DataFrame:
    return load_entity_tables_from_zip(spark, _pacotes(spark, source_dir), run_namespace(spark, "esavi_zip", namespace))


def create_entity_tables_query(spark: SparkSession, source_dir: str, namespace: str | None = None) -> DataFrame:
    return create_entity_tables(spark, read_extract(spark, source_dir), namespace)


def store_evento_by_year_query(spark: SparkSession, source_dir: str, namespace: str | None = None) -> DataFrame:
    namespace = run_namespace(spark, "esavi", namespace)
    evento = entity(drop_junk(clean_extract(read_extract(spark, source_dir))), "evento")
    return store_evento_by_year(spark, evento, _full(namespace, "evento_por_ano"))


def refresh_report_tables_query(spark: SparkSession, source_dir: str, namespace: str | None = None) -> DataFrame:
    """The reports from the namespace's stored evento table, which is loaded only where it is missing."""
    namespace = run_namespace(spark, "esavi", namespace)
    if not spark.catalog.tableExists(_full(namespace, "evento")):
        evento = entity(drop_junk(clean_extract(read_extract(spark, source_dir))), "evento")
        catalog.overwrite_table(evento, _full(namespace, "evento"))
    return refresh_report_tables(spark, namespace)


def upsert_deliveries_query(spark: SparkSession, source_dir: str, namespace: str | None = None) -> DataFrame:
    base = entity(drop_junk(clean_extract(read_extract(spark, source_dir))), "evento")
    records, quarantine = parse_deliveries(_remessas(spark, source_dir))
    namespace = run_namespace(spark, "esavi", namespace)
    catalog.overwrite_table(quarantine, _full(namespace, "remessas_quarentena"))
    merged = upsert_deliveries(base, clean_deliveries(records))
    catalog.overwrite_table(merged, _full(namespace, "evento_atualizado"))
    return spark.table(_full(namespace, "evento_atualizado"))


def archive_extract_overlap_query(spark: SparkSession, source_dir: str) -> DataFrame:
    rows, _, status = read_zipped_csv(_pacotes(spark, source_dir))
    return archive_extract_overlap(rows, status, drop_junk(clean_extract(read_extract(spark, source_dir))))
