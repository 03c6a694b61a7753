"""Delivery files as a stream: parse, count, flag late records, upsert.

The raw line table is read with Structured Streaming's file source.  Record
assembly needs ordered scans within each file, which streaming plans cannot
express, so each micro-batch is processed with ``foreachBatch`` as a static
DataFrame.

The lines of a delivery may arrive in several batches.  All lines are kept,
and a delivery is parsed again, whole, whenever more of them arrive; its new
output then takes the place of the old one.

Every sink is idempotent per batch id: what a batch writes carries the mark of
that attempt and counts only once the mark is in the ledger.  A batch replayed
after a restart finds its ledger rows and is skipped, or, if it never committed,
is written again under a new mark.  Running counts are sums of the counts of
each delivery, which is how a streaming aggregation keeps state, made durable
by the ledger.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sentinela import model
from sentinela.functions.dates import monday_of, parse_dmy, year_of
from sentinela.functions.labels import severity_label
from sentinela.operators.merge import ORDER, apply_latest, with_no_delivery
from sentinela.plans.extract import clean_extract, drop_junk, entity, filtered_extract
from sentinela.session import fresh_dir
from sentinela.plans.jobs import DELIVERY_ORDER, DELIVERY_ORDER_TYPE, clean_deliveries
from sentinela.sources.deliveries import parse_deliveries
from sentinela.sources.ledger import read_ledger, store_once

REMESSAS_SCHEMA = ("remessa_id bigint, nu_linha int, recebido_em timestamp, arquivo string, "
                   "conteudo binary")
LATE_AFTER_DAYS = 60


def delivery_stream(spark: SparkSession, path: str) -> DataFrame:
    """Raw delivery lines as a stream over a table's path, a single file or a folder of part files.

    A batch takes every file that has arrived, because the lines of one
    delivery may be spread over several.
    """
    # Spark streams from a plain path only if it is a folder, but from a
    # pattern whatever it matches; this one matches the path itself.
    return spark.readStream.schema(REMESSAS_SCHEMA).parquet(f"{path[:-1]}[{path[-1]}]")


LINES_SCHEMA = f"{REMESSAS_SCHEMA}, gravacao string, dia date"


class DeliverySink:
    """A foreachBatch target that keeps named outputs of every delivery, exactly once.

    ``build`` makes the outputs from the lines of whole deliveries; each has a
    column ``remessa_id``.
    """

    def __init__(self, root: str, build: Callable[[DataFrame], dict[str, DataFrame]]):
        self.root = root
        self.build = build

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        ledger = read_ledger(spark, f"{self.root}/ledger")
        if ledger is not None and not ledger.where(F.col("lote") == batch_id).isEmpty():
            return
        commit = uuid.uuid4().hex
        mark = F.lit(commit).alias("gravacao")
        batch.select("*", mark, utc_date("recebido_em").alias("dia")).write.mode("append").partitionBy("dia").parquet(
            f"{self.root}/linhas")
        stored = spark.read.schema(LINES_SCHEMA).parquet(f"{self.root}/linhas")
        new = stored.where(F.col("gravacao") == commit)
        touched = new.select("dia", "remessa_id").distinct()
        lines = new
        if ledger is not None:
            # The day prunes the stored lines to those of deliveries that arrived with this batch's.
            earlier = stored.join(touched, ["dia", "remessa_id"], "left_semi").join(
                ledger.select("gravacao").distinct(), "gravacao", "left_semi")
            lines = new.unionByName(earlier).dropDuplicates(["remessa_id", "nu_linha"])
        for name, df in self.build(lines.drop("gravacao", "dia")).items():
            df.select("*", mark).write.mode("append").parquet(f"{self.root}/{name}")
        touched.select(F.lit(batch_id).cast("long").alias("lote"), "remessa_id", mark).coalesce(1).write.mode(
            "append").parquet(f"{self.root}/ledger")

    def read(self, spark: SparkSession, name: str, schema: str) -> DataFrame:
        """The output's rows; a delivery whose lines came in several batches has those of the last one."""
        ledger = read_ledger(spark, f"{self.root}/ledger")
        if ledger is None:
            return spark.createDataFrame([], schema)
        current = ledger.groupBy("remessa_id").agg(F.max_by("gravacao", "lote").alias("gravacao"))
        rows = spark.read.schema(f"{schema}, gravacao string").parquet(f"{self.root}/{name}")
        return rows.join(current, ["remessa_id", "gravacao"], "left_semi").drop("gravacao")


def run(stream: DataFrame, sink: DeliverySink, checkpoint: str) -> None:
    """Process everything available now, then stop; progress lives in ``checkpoint``."""
    query: StreamingQuery = (stream.writeStream.foreachBatch(sink)
                             .option("checkpointLocation", checkpoint)
                             .trigger(availableNow=True).start())
    query.awaitTermination()


# ---- per-batch transformations --------------------------------------------------------

def utc_date(c: str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(F.col(c)) / 86_400_000_000).cast("int"))


def parsed_outputs(batch: DataFrame) -> dict[str, DataFrame]:
    records, quarantine = parse_deliveries(batch)
    return {"registros": records, "quarentena": quarantine}


def _cleaned_records(batch: DataFrame) -> tuple[DataFrame, DataFrame]:
    records, quarantine = parse_deliveries(batch)
    return clean_extract(records), quarantine


def annual_counts(batch: DataFrame) -> dict[str, DataFrame]:
    records, quarantine = _cleaned_records(batch)
    rows = drop_junk(records).select("remessa_id", year_of(parse_dmy("dt_notificacao")).alias("ano"))
    return {"contagens": rows.groupBy("remessa_id", "ano").agg(F.count(F.lit(1)).alias("registros")), "quarentena": quarantine}


def weekly_outputs(batch: DataFrame, late_after_days: int = LATE_AFTER_DAYS) -> dict[str, DataFrame]:
    records, quarantine = _cleaned_records(batch)
    rows = (records
            .withColumn("dt_notificacao_date", parse_dmy("dt_notificacao"))
            .where(F.col("dt_notificacao_date").isNotNull())
            .withColumn("atraso_dias", F.datediff(utc_date("recebido_em"), F.col("dt_notificacao_date"))))
    late = F.col("atraso_dias") > late_after_days
    counts = (rows.where(~late)
              .groupBy("remessa_id", monday_of("dt_notificacao_date").alias("semana"),
                       severity_label("ds_encerramento_grave").alias("condicao_grave"))
              .agg(F.count(F.lit(1)).alias("registros")))
    side = rows.where(late).select("remessa_id", "nu_linha", model.KEY, "dt_notificacao_date",
                                   "recebido_em", F.col("atraso_dias").cast("int"))
    return {"contagens": counts, "atrasados": side, "quarentena": quarantine}


# ---- jobs -------------------------------------------------------------------------------

PARSED_SCHEMA = ("remessa_id bigint, nu_linha int, recebido_em timestamp, "
                 + ", ".join(f"{c} string" for c in model.EXTRACT_COLUMNS)
                 + ", st_notificacao_retificada string")
QUARANTINE_SCHEMA = "remessa_id bigint, nu_linha int, motivo string, campos int, conteudo string"


def stream_parse_deliveries(spark: SparkSession, source: str, state_dir: str) -> tuple[DataFrame, DataFrame]:
    sink = DeliverySink(f"{state_dir}/saida", parsed_outputs)
    run(delivery_stream(spark, source), sink, f"{state_dir}/checkpoint")
    return sink.read(spark, "registros", PARSED_SCHEMA), sink.read(spark, "quarentena", QUARANTINE_SCHEMA)


def stream_annual_volume(spark: SparkSession, source: str, state_dir: str) -> DataFrame:
    sink = DeliverySink(f"{state_dir}/saida", annual_counts)
    run(delivery_stream(spark, source), sink, f"{state_dir}/checkpoint")
    parts = sink.read(spark, "contagens", "remessa_id bigint, ano int, registros bigint")
    return parts.groupBy("ano").agg(F.sum("registros").alias("registros"))


def stream_weekly_severe_counts(spark: SparkSession, source: str, state_dir: str) -> tuple[DataFrame, DataFrame]:
    sink = DeliverySink(f"{state_dir}/saida", weekly_outputs)
    run(delivery_stream(spark, source), sink, f"{state_dir}/checkpoint")
    parts = sink.read(spark, "contagens", "remessa_id bigint, semana date, condicao_grave string, registros bigint")
    counts = parts.groupBy("semana", "condicao_grave").agg(F.sum("registros").alias("registros"))
    late = sink.read(spark, "atrasados", "remessa_id bigint, nu_linha int, nu_notificacao string, "
                                         "dt_notificacao_date date, recebido_em timestamp, atraso_dias int")
    return counts, late


DELIVERED_COLUMNS = [*model.entity_columns("evento"), *DELIVERY_ORDER]
DELIVERED_SCHEMA = (", ".join(f"{c} string" for c in model.entity_columns("evento"))
                    + ", recebido_em timestamp, remessa_id bigint, nu_linha int")


def delivered_winners(batch: DataFrame) -> dict[str, DataFrame]:
    """The last record of each key in each delivery: all that has to be stored."""
    records, quarantine = parse_deliveries(batch)
    values = [F.col(c) for c in DELIVERED_COLUMNS]
    last = clean_deliveries(records).groupBy("remessa_id", model.KEY).agg(F.max_by(F.struct(*values), "nu_linha").alias("_v"))
    return {"entregues": last.select("_v.*"), "quarentena": quarantine}


def stream_upsert_current_state(spark: SparkSession, base_evento: DataFrame, source: str, state_dir: str) -> DataFrame:
    """The evento table with all streamed deliveries merged in.

    The base table is stored by the first run, so later runs do not depend on
    what the extract has become.
    """
    base = store_once(spark, f"{state_dir}/base", base_evento.select(*model.entity_columns("evento")))
    sink = DeliverySink(f"{state_dir}/saida", delivered_winners)
    run(delivery_stream(spark, source), sink, f"{state_dir}/checkpoint")
    return apply_latest(with_no_delivery(base, DELIVERY_ORDER_TYPE), sink.read(spark, "entregues", DELIVERED_SCHEMA),
                        model.KEY, DELIVERY_ORDER).drop(ORDER)


# ---- queries over a folder of tables -------------------------------------------------

def _source(source_dir: str) -> str:
    return f"{source_dir}/esavi_remessas.parquet"


def stream_parse_deliveries_query(spark: SparkSession, source_dir: str, state_dir: str | None = None) -> DataFrame:
    return stream_parse_deliveries(spark, _source(source_dir), state_dir or fresh_dir(spark, "fluxo-leitura"))[0]


def stream_annual_volume_query(spark: SparkSession, source_dir: str, state_dir: str | None = None) -> DataFrame:
    return stream_annual_volume(spark, _source(source_dir), state_dir or fresh_dir(spark, "fluxo-anual"))


def stream_weekly_severe_counts_query(spark: SparkSession, source_dir: str, state_dir: str | None = None) -> DataFrame:
    return stream_weekly_severe_counts(spark, _source(source_dir), state_dir or fresh_dir(spark, "fluxo-semanal"))[0]


def stream_late_records_query(spark: SparkSession, source_dir: str, state_dir: str | None = None) -> DataFrame:
    return stream_weekly_severe_counts(spark, _source(source_dir), state_dir or fresh_dir(spark, "fluxo-semanal"))[1]


def stream_upsert_current_state_query(spark: SparkSession, source_dir: str, state_dir: str | None = None) -> DataFrame:
    base = entity(filtered_extract(spark, source_dir), "evento")
    return stream_upsert_current_state(spark, base, _source(source_dir), state_dir or fresh_dir(spark, "fluxo-estado"))
