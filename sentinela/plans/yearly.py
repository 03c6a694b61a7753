"""Yearly reports that follow every delivery without a recount of the evento table.

The four yearly reports need only the number of rows per year, severity, course
of action and whether there is a notification number.  A delivered record adds
one row to such a cell and takes away the rows that it replaces, so a delivery
is a small table of changes.  The reports are sums over these tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sentinela import model
from sentinela.functions.dates import parse_dmy, year_of
from sentinela.functions.labels import NOT_SEVERE, SEVERE, percent_share, severity_label
from sentinela.operators.merge import ORDER
from sentinela.plans.extract import entity, filtered_extract, read_table
from sentinela.plans.incremental import current_state, resume_delivery_ingest
from sentinela.plans.jobs import DELIVERY_ORDER, run_namespace
from sentinela.plans.reports import year_between
from sentinela.session import fresh_dir, materialize
from sentinela.sources import catalog
from sentinela.sources.ledger import read_ledger, store_once

KEY = model.KEY
CELL = ["ano", "condicao_grave", "ds_conduta", "com_chave"]
CHANGES_SCHEMA = "remessa_id bigint, ano int, condicao_grave string, ds_conduta string, com_chave boolean, n bigint, lote string"


def with_cell(evento: DataFrame) -> DataFrame:
    """The cell that each evento row counts in, as struct ``celula``."""
    year = year_of(parse_dmy("dt_notificacao"))
    cell = [year, severity_label("ds_encerramento_grave"), F.col("ds_conduta"), F.col(KEY).isNotNull()]
    return evento.withColumn("celula", F.struct(*[c.alias(name) for c, name in zip(cell, CELL)]))


def count_cells(rows: DataFrame, *by: str) -> DataFrame:
    """The sum of ``n`` for every cell that occurs."""
    return rows.groupBy(*by, *[F.col(f"celula.{c}").alias(c) for c in CELL]).agg(F.sum("n").cast("long").alias("n"))


def changed_cells(state: DataFrame, records: DataFrame) -> DataFrame:
    """(remessa_id, cell, n): how many rows each delivery adds to and takes from every cell.

    ``state`` is the evento table before these deliveries, with the order of
    the delivery that each row came from; ``records`` are cleaned delivered
    records.  A record older than what the table holds changes nothing.
    """
    order = F.struct(*DELIVERY_ORDER)
    last = with_cell(records).groupBy("remessa_id", KEY).agg(
        F.max(order).alias("ordem"), F.max_by("celula", "nu_linha").alias("celula"))
    held = materialize(with_cell(state.join(last.select(KEY).distinct(), KEY, "left_semi")).select(
        KEY, "celula", F.col(ORDER).alias("ordem")), "rows that deliveries replace")
    newest = held.groupBy(KEY).agg(F.max("ordem").alias("_ate"))
    arrival = Window.partitionBy(KEY).orderBy("ordem")
    accepted = last.join(newest, KEY, "left").where(F.col("_ate").isNull() | (F.col("ordem") > F.col("_ate"))).select(
        "remessa_id", KEY, "celula", F.lag("celula").over(arrival).alias("_antes"))
    accepted = materialize(accepted, "records that change the table")
    first = accepted.where("_antes is null").select("remessa_id", KEY)
    added = accepted.select("remessa_id", "celula", F.lit(1).alias("n"))
    replaced = accepted.where("_antes is not null").select("remessa_id", F.col("_antes").alias("celula"), F.lit(-1).alias("n"))
    taken = held.join(first, KEY).select("remessa_id", "celula", F.lit(-1).alias("n"))
    return count_cells(added.unionByName(replaced).unionByName(taken), "remessa_id").where("n != 0")


def yearly_reports(cells: DataFrame) -> dict[str, DataFrame]:
    """The four yearly reports, from the number of rows in every cell."""
    cells = cells.groupBy(*CELL).agg(F.sum("n").alias("n")).where("n > 0")
    keyed = F.when(F.col("com_chave"), F.col("n")).otherwise(0)
    recent = year_between(cells)
    severity = recent.groupBy("ano").agg(*[F.sum(F.when(F.col("condicao_grave") == label, keyed)).alias(name)
                                           for label, name in ((SEVERE, "grave"), (NOT_SEVERE, "nao_grave"))])
    newest = F.col("ano").desc_nulls_last()
    share = percent_share("grave", F.col("grave") + F.col("nao_grave"))
    return {
        "annual_volume": cells.groupBy("ano").agg(F.sum("n").alias("volume_casos")).orderBy(newest),
        "severity_by_year": severity.orderBy(newest),
        "severe_share_by_year": severity.withColumn("percentual_grave", share).orderBy(newest),
        "conduct_by_year": recent.groupBy("ano", "ds_conduta").agg(F.sum(keyed).alias("casos")).orderBy(
            newest, F.col("ds_conduta").asc_nulls_first()),
    }


def figures_after_each_file(base: DataFrame, changes: DataFrame, files: DataFrame) -> DataFrame:
    """(remessa_id, ano, volume_casos, grave, nao_grave) of the evento table as it was after each applied file.

    A year's figures hold from a file that changes them until the next one that does.
    """
    keyed = lambda label: F.when(F.col("com_chave") & (F.col("condicao_grave") == label), F.col("n")).otherwise(0)
    amounts = {"volume_casos": F.col("n"), "grave": keyed(SEVERE), "nao_grave": keyed(NOT_SEVERE)}
    steps = base.select(F.lit(0).alias("ordem"), *CELL, "n").unionByName(
        changes.join(files.select("remessa_id", "ordem"), "remessa_id").select("ordem", *CELL, "n"))
    steps = steps.groupBy("ordem", "ano").agg(*[F.sum(amount).alias(name) for name, amount in amounts.items()])
    year = Window.partitionBy("ano").orderBy("ordem")
    after_last = files.agg(F.coalesce(F.max("ordem"), F.lit(0)) + 1).scalar()
    held = steps.select("ano", F.greatest("ordem", F.lit(1)).alias("_de"),
                        (F.coalesce(F.lead("ordem").over(year), after_last) - 1).alias("_ate"),
                        *[F.sum(name).over(year).alias(name) for name in amounts])
    spread = held.where("_ate >= _de and volume_casos > 0").select(
        "ano", *amounts, F.explode(F.sequence("_de", "_ate")).alias("ordem"))
    return spread.join(files.select("remessa_id", "ordem"), "ordem").select("remessa_id", "ano", *amounts)


def maintain_yearly_reports(spark: SparkSession, base_evento: DataFrame, remessas: DataFrame, state_dir: str,
                            namespace: str, **ingest) -> DataFrame:
    """Apply pending deliveries and bring the stored yearly reports up to date.

    Returns the yearly figures after each file applied so far.  Once a state
    folder serves these reports, its deliveries must always be applied here.
    ``ingest`` takes the options of ``resume_delivery_ingest``.
    """
    start = current_state(spark, state_dir, base_evento)
    base = store_once(spark, f"{state_dir}/contagens-iniciais", count_cells(with_cell(start).withColumn("n", F.lit(1))))

    def store_changes(records: DataFrame, commit: str) -> None:
        before = current_state(spark, state_dir, base_evento)
        changed_cells(before, records).withColumn("lote", F.lit(commit)).write.mode("append").parquet(f"{state_dir}/contagens")
    files = resume_delivery_ingest(spark, base_evento, remessas, state_dir, before_commit=store_changes, **ingest)
    ledger = read_ledger(spark, f"{state_dir}/ledger")
    changes = spark.createDataFrame([], CHANGES_SCHEMA) if ledger is None else spark.read.schema(CHANGES_SCHEMA).parquet(
        f"{state_dir}/contagens").join(ledger.select("lote").distinct(), "lote", "left_semi")
    cells = base.select(*CELL, "n").unionByName(changes.select(*CELL, "n"))
    for name, report in yearly_reports(cells).items():
        catalog.overwrite_table(report, f"`{namespace}`.`{name}`")
    return figures_after_each_file(base, changes, files)


def maintain_yearly_reports_query(spark: SparkSession, source_dir: str, state_dir: str | None = None,
                                  namespace: str | None = None) -> DataFrame:
    """Pass the same ``state_dir`` and ``namespace`` again to apply only the deliveries that arrived since."""
    evento = entity(filtered_extract(spark, source_dir), "evento")
    return maintain_yearly_reports(spark, evento, read_table(spark, source_dir, "esavi_remessas"),
                                   state_dir or fresh_dir(spark, "relatorios"),
                                   run_namespace(spark, "esavi_relatorios", namespace))
