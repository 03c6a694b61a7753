"""One current register from the extract, the archives and the later deliveries.

The sources overlap.  Every notification takes its rows from one of them: from
its latest delivery if there is any, else from the extract, else from the newest
archive that holds it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentinela import model
from sentinela.operators.cleaning import part_by_keys
from sentinela.operators.merge import latest_per_key
from sentinela.plans.extract import clean_extract, drop_junk, filtered_extract, read_table
from sentinela.plans.jobs import (CLEAN_TABLE, DELIVERY_ORDER, clean_deliveries, run_namespace, store_entities,
                                  store_rejects)
from sentinela.session import materialize, scratch_dir
from sentinela.sources.archives import read_zipped_csv
from sentinela.sources.deliveries import parse_deliveries

KEY = model.KEY
DELIVERY, EXTRACT, ARCHIVE = "remessa", "extrato", "pacote"


def best_source(rows: DataFrame, key: str, rank: list[str]) -> DataFrame:
    """Keep, for each key, only the rows of its highest ``rank``; rows without a key stay.

    Ranks are compared in narrow rows with partial aggregation.  Only keys with
    several ranks can lose rows, so only their rows are exchanged.  ``rows`` is
    read three times, so store it first if it is expensive.
    """
    ranks = rows.where(F.col(key).isNotNull()).groupBy(key).agg(
        F.max(F.struct(*rank)).alias("_melhor"), F.min(F.struct(*rank)).alias("_pior"))
    contested = materialize(ranks.where(~F.col("_melhor").eqNullSafe(F.col("_pior"))).select(key, "_melhor"),
                            "keys of several sources")
    settled, compared = part_by_keys(rows, contested, key)
    kept = compared.join(contested, key, "left").where(
        F.col("_melhor").isNull() | F.col("_melhor").eqNullSafe(F.struct(*rank)))
    return settled.unionByName(kept.select(*rows.columns))


def consolidate_register(extract: DataFrame, archived: DataFrame, delivered: DataFrame) -> DataFrame:
    """The rows of the current register with their source in ``origem``.

    ``extract`` and ``archived`` (which has ``pacote_id``) are cleaned rows
    without junk keys, ``delivered`` cleaned records with keys.
    """
    columns = model.EXTRACT_COLUMNS
    latest = materialize(latest_per_key(delivered, KEY, DELIVERY_ORDER, [c for c in columns if c != KEY]), "latest deliveries")
    no_archive = F.lit(None).cast("long")
    sources = [(latest, 3, DELIVERY, no_archive), (extract, 2, EXTRACT, no_archive),
               (archived, 1, ARCHIVE, F.col("pacote_id"))]
    rows = None
    for source, rank, origin, archive in sources:
        part = source.select(*columns, F.lit(origin).alias("origem"), F.lit(rank).alias("_ordem"), archive.alias("_pacote"))
        rows = part if rows is None else rows.unionByName(part)
    return best_source(rows, KEY, ["_ordem", "_pacote"]).select(*columns, "origem")


def consolidate_register_query(spark: SparkSession, source_dir: str, namespace: str | None = None) -> DataFrame:
    """The current register, stored whole in ``extrato_limpo`` and split into the five entity tables.

    Archives that cannot be opened are listed in ``pacotes_ilegiveis``;
    malformed records go to ``registros_rejeitados`` and ``remessas_quarentena``.
    Running again with the same ``namespace`` leaves the same tables.
    """
    namespace = run_namespace(spark, "esavi_atual", namespace)
    archive_rows, rejects, status = read_zipped_csv(read_table(spark, source_dir, "esavi_pacotes"))
    records, quarantine = parse_deliveries(read_table(spark, source_dir, "esavi_remessas"))
    store_rejects(status.where(F.col("estado") != "completo"), namespace, "pacotes_ilegiveis")
    store_rejects(rejects, namespace, "registros_rejeitados")
    store_rejects(quarantine, namespace, "remessas_quarentena")
    archived = materialize(drop_junk(clean_extract(archive_rows)), "archived records")
    delivered = materialize(clean_deliveries(records), "delivered records")
    folder = scratch_dir(spark, "cleaned-extract")
    filtered_extract(spark, source_dir).write.parquet(folder)
    current = consolidate_register(spark.read.parquet(folder), archived, delivered)
    store_entities(spark, current, namespace, stage=True)
    return spark.table(f"`{namespace}`.`{CLEAN_TABLE}`")
