"""Every state that a notification has had, with the time for which it was valid.

Version 0 is what the extract holds, possibly several rows.  Every delivered
record that changes something begins a new version, which is valid until the
next one begins.  Reading the history as of some day gives the evento table as
it was then, so any report can be repeated.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sentinela import model
from sentinela.plans.extract import entity, filtered_extract, read_table
from sentinela.plans.jobs import DELIVERY_ORDER, clean_deliveries, run_namespace, store_rejects
from sentinela.sources import catalog
from sentinela.sources.deliveries import parse_deliveries

KEY = model.KEY
VALUES = model.ENTITIES["evento"]
HISTORY_COLUMNS = [KEY, "versao", "valido_desde", "valido_ate", *VALUES]


def delivered_versions(delivered: DataFrame) -> DataFrame:
    """The delivered records that changed their notification, numbered from 1, each valid until the next."""
    arrival = Window.partitionBy(KEY).orderBy(*DELIVERY_ORDER)
    state = F.struct(*VALUES)
    before = F.lag(F.struct(state.alias("estado"))).over(arrival)
    changed = delivered.withColumn("_antes", before).where(
        F.col("_antes").isNull() | ~F.col("_antes.estado").eqNullSafe(state))
    return changed.select(
        KEY, F.row_number().over(arrival).alias("versao"), F.col("recebido_em").alias("valido_desde"),
        F.lead("recebido_em").over(arrival).alias("valido_ate"), *VALUES)


def notification_history(evento: DataFrame, delivered: DataFrame) -> DataFrame:
    """One row per version of each notification; rows of ``evento`` without a key have no history.

    ``delivered`` holds cleaned delivery records with their arrival time, file and line.
    """
    first = delivered.groupBy(KEY).agg(F.min("recebido_em").alias("valido_ate"))
    base = evento.where(F.col(KEY).isNotNull()).select(KEY, *VALUES).distinct().join(first, KEY, "left").select(
        KEY, F.lit(0).alias("versao"), F.lit(None).cast("timestamp").alias("valido_desde"), "valido_ate", *VALUES)
    return base.unionByName(delivered_versions(delivered)).select(*HISTORY_COLUMNS)


def evento_as_of(history: DataFrame, moment: datetime | str | Column | None = None) -> DataFrame:
    """The evento rows that were valid at ``moment``, or the current ones."""
    if moment is None:
        valid = F.col("valido_ate").isNull()
    else:
        at = (moment if isinstance(moment, Column) else F.lit(moment)).cast("timestamp")
        valid = F.coalesce(F.col("valido_desde") <= at, F.lit(True)) & F.coalesce(F.col("valido_ate") > at, F.lit(True))
    return history.where(valid).select(KEY, *VALUES)


def notification_history_query(spark: SparkSession, source_dir: str, namespace: str | None = None) -> DataFrame:
    """The history, stored in ``historico_evento``; malformed records go to ``remessas_quarentena``."""
    namespace = run_namespace(spark, "esavi_historico", namespace)
    records, quarantine = parse_deliveries(read_table(spark, source_dir, "esavi_remessas"))
    store_rejects(quarantine, namespace, "remessas_quarentena")
    history = notification_history(entity(filtered_extract(spark, source_dir), "evento"), clean_deliveries(records))
    catalog.overwrite_table(history, f"`{namespace}`.`historico_evento`")
    return spark.table(f"`{namespace}`.`historico_evento`")
