"""Incremental loads that survive stops: delivery files and new archives.

Both jobs keep a ledger under a caller-given state folder.  Deliveries are
merged with the latest-arrival-wins rule, which commutes, so the table after
any sequence of stops and restarts equals one uninterrupted run.  A commit
stores only the winning record of each delivered key.  Readers merge them with
a stored table, and from time to time the commits are merged into a new one.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sentinela import model
from sentinela.operators.merge import ORDER, apply_latest, latest_rows, with_no_delivery
from sentinela.plans.extract import clean_extract, drop_junk, entity, read_extract, read_table
from sentinela.plans.jobs import DELIVERY_ORDER, DELIVERY_ORDER_TYPE, clean_deliveries
from sentinela.session import fresh_dir, materialize
from sentinela.sources.archives import read_zipped_csv
from sentinela.sources.deliveries import delivery_files, parse_deliveries
from sentinela.sources.ledger import append_ledger, read_ledger

EVENTO_VALUES = [c for c in model.entity_columns("evento") if c != model.KEY]
FILE_SCHEMA = "remessa_id bigint, recebido_em timestamp, registros bigint, rejeitados bigint"
#: Commits that readers merge before they are merged into the stored table for good.
COMPACT_AFTER = 20
ARCHIVE_LEDGER_SCHEMA = ("pacote_id bigint, arquivo string, estado string, registros bigint, "
                         "lote string, gravado_em timestamp")


def _now() -> datetime:
    return datetime.now(timezone.utc)


def base_state(base_evento: DataFrame) -> DataFrame:
    """The evento rows before any delivery, with the hidden column that later deliveries fill."""
    return with_no_delivery(base_evento.select(*model.entity_columns("evento")), DELIVERY_ORDER_TYPE)


def _uncovered(spark: SparkSession, state_dir: str) -> tuple[DataFrame | None, DataFrame | None]:
    """The newest stored state, and the commits that it does not hold yet (None before the first of either)."""
    snapshots, ledger = read_ledger(spark, f"{state_dir}/estados"), read_ledger(spark, f"{state_dir}/ledger")
    commits = None if ledger is None else ledger.select("lote").distinct()
    if snapshots is None:
        return None, commits
    newest = snapshots.orderBy(F.desc("gravado_em"), "pasta").first().pasta
    if commits is not None:
        held = read_ledger(spark, f"{state_dir}/{newest}/lotes")
        commits = commits if held is None else commits.join(held, "lote", "left_anti")
    return spark.read.parquet(f"{state_dir}/{newest}/evento"), commits


def current_state(spark: SparkSession, state_dir: str, base_evento: DataFrame | None = None) -> DataFrame:
    """The evento rows after all committed deliveries, with the order of the delivery that each came from."""
    state, commits = _uncovered(spark, state_dir)
    state = base_state(base_evento) if state is None else state
    if commits is None:
        return state
    delivered = spark.read.parquet(f"{state_dir}/entregues").join(commits, "lote", "left_semi")
    return apply_latest(state, delivered, model.KEY, DELIVERY_ORDER)


def stored_evento(spark: SparkSession, state_dir: str, base_evento: DataFrame | None = None) -> DataFrame:
    """The evento table after all committed deliveries.

    The first ingest stores the base table, so later changes of the extract do
    not alter what was loaded; ``base_evento`` is only read before that.
    """
    return current_state(spark, state_dir, base_evento).drop(ORDER)


def store_state(spark: SparkSession, state_dir: str, state: DataFrame) -> None:
    """Keep ``state`` as the table from which readers start; it must hold every commit made so far."""
    folder = f"estado-{uuid.uuid4().hex}"
    ledger = read_ledger(spark, f"{state_dir}/ledger")
    if ledger is not None:
        materialize(ledger.select("lote").distinct(), "commits held").write.parquet(f"{state_dir}/{folder}/lotes")
    state.write.parquet(f"{state_dir}/{folder}/evento")
    append_ledger(spark, f"{state_dir}/estados", [(folder, _now())], "pasta string, gravado_em timestamp")


def compact(spark: SparkSession, state_dir: str) -> None:
    """Merge all commits into a new stored table, so that readers need not merge them again."""
    store_state(spark, state_dir, current_state(spark, state_dir))


def delivery_file_report(ledger: DataFrame) -> DataFrame:
    """Per applied delivery file: arrival, position in application order, well-formed and set-aside record counts."""
    order = Window.orderBy("recebido_em", "remessa_id")
    return ledger.select("remessa_id", "recebido_em", F.row_number().over(order).cast("int").alias("ordem"),
                         "registros", "rejeitados")


def _counts(df: DataFrame, name: str) -> DataFrame:
    return df.groupBy("remessa_id").agg(F.count(F.lit(1)).alias(name))


def resume_delivery_ingest(spark: SparkSession, base_evento: DataFrame, remessas: DataFrame,
                           state_dir: str, max_files: int | None = None,
                           files_per_commit: int | None = None, compact_after: int = COMPACT_AFTER,
                           before_commit: Callable[[DataFrame, str], None] | None = None) -> DataFrame:
    """Apply pending delivery files in arrival order, committing after each
    group of ``files_per_commit`` files (all pending files by default).

    ``max_files`` stops the run early, as an interruption would.  Rerunning
    with the same ``state_dir`` continues where the last commit left off; only
    pending files are parsed.  ``before_commit(records, commit)`` may store more
    about a group's cleaned records, to be read only if the commit is in the
    ledger.  After ``compact_after`` commits they are merged into the stored table.
    Returns the report of all files applied so far.
    """
    ledger_path = f"{state_dir}/ledger"
    if read_ledger(spark, f"{state_dir}/estados") is None:
        store_state(spark, state_dir, base_state(base_evento))
    files, left = delivery_files(remessas), max_files
    while left is None or left > 0:
        ledger = read_ledger(spark, ledger_path)
        pending = files if ledger is None else files.join(ledger, "remessa_id", "left_anti")
        most = min((n for n in (left, files_per_commit) if n is not None), default=None)
        if most is not None:
            pending = pending.orderBy("recebido_em", "remessa_id").limit(most)
        group = materialize(pending.select("remessa_id", "recebido_em"), "pending deliveries")
        if group.isEmpty():
            break
        commit = uuid.uuid4().hex
        batch = F.lit(commit).alias("lote")
        records, quarantine = parse_deliveries(remessas.join(group.select("remessa_id"), "remessa_id", "left_semi"))
        records = materialize(records, "parsed deliveries")
        cleaned = clean_deliveries(records)
        latest_rows(cleaned, model.KEY, DELIVERY_ORDER, EVENTO_VALUES).select("*", batch).write.mode("append").parquet(
            f"{state_dir}/entregues")
        quarantine.select("*", batch).write.mode("append").parquet(f"{state_dir}/quarentena")
        if before_commit:
            before_commit(cleaned, commit)
        counted = group.join(_counts(records, "registros"), "remessa_id", "left").join(
            _counts(quarantine, "rejeitados"), "remessa_id", "left").fillna(0, ["registros", "rejeitados"])
        counted.select(batch, "*", F.current_timestamp().alias("gravado_em")).coalesce(1).write.mode(
            "append").parquet(ledger_path)
        left = None if left is None else left - most
    commits = _uncovered(spark, state_dir)[1]
    if commits is not None and commits.count() >= compact_after:
        compact(spark, state_dir)
    ledger = read_ledger(spark, ledger_path)
    return delivery_file_report(spark.createDataFrame([], FILE_SCHEMA) if ledger is None else ledger)


def stored_archive_entity(spark: SparkSession, state_dir: str, name: str) -> DataFrame:
    """An entity table as the union of every committed archive batch."""
    ledger = read_ledger(spark, f"{state_dir}/ledger")
    batches = sorted({r.lote for r in ledger.where(F.col("lote").isNotNull()).select("lote").collect()})
    return spark.read.parquet(*[f"{state_dir}/{name}/{b}" for b in batches])


def ingest_new_archives(spark: SparkSession, pacotes: DataFrame, state_dir: str) -> DataFrame:
    """Load archives not yet recorded, append them to the entity tables and
    record them.  Returns one row per archive with its state and records."""
    ledger_path = f"{state_dir}/ledger"
    ledger = read_ledger(spark, ledger_path)
    # An archive that could not be read is tried again: it may have been repaired.
    new = pacotes if ledger is None else pacotes.join(
        ledger.where(F.col("estado") == "carregado").select("pacote_id"), "pacote_id", "left_anti")
    names = new.select("pacote_id", "arquivo")
    if names.isEmpty():
        return _archive_report(spark, ledger_path)
    rows, rejects, status = read_zipped_csv(new)
    batch = f"lote-{uuid.uuid4().hex}"
    rejects.write.parquet(f"{state_dir}/rejeitados/{batch}")
    filtered = drop_junk(clean_extract(rows.select("pacote_id", *model.EXTRACT_COLUMNS)))
    staged = f"{state_dir}/extrato/{batch}"
    filtered.write.parquet(staged)
    staged_rows = spark.read.parquet(staged)
    for name in model.ENTITY_NAMES:
        entity(staged_rows, name).write.parquet(f"{state_dir}/{name}/{batch}")
    counts = staged_rows.groupBy("pacote_id").agg(F.count(F.lit(1)).alias("registros"))
    outcome = (names.join(status, "pacote_id", "left").join(counts, "pacote_id", "left")
               .select("pacote_id", "arquivo",
                       F.when(F.col("estado") == "completo", "carregado").otherwise("ilegivel").alias("estado"),
                       F.coalesce("registros", F.lit(0)).cast("long").alias("registros"))
               .collect())
    if outcome:
        append_ledger(spark, ledger_path, [(o.pacote_id, o.arquivo, o.estado, o.registros,
                                            batch, _now()) for o in outcome], ARCHIVE_LEDGER_SCHEMA)
    return _archive_report(spark, ledger_path)


def _archive_report(spark: SparkSession, ledger_path: str) -> DataFrame:
    final = read_ledger(spark, ledger_path)
    if final is None:
        return spark.createDataFrame([], "pacote_id bigint, arquivo string, estado string, registros bigint")
    # "carregado" sorts before "ilegivel": a later success outranks earlier failures.
    return final.groupBy("pacote_id").agg(F.min("arquivo").alias("arquivo"), F.min("estado").alias("estado"),
                                          F.sum("registros").alias("registros"))


# ---- queries over a folder of tables -------------------------------------------------

def resume_delivery_ingest_query(spark: SparkSession, source_dir: str, state_dir: str | None = None) -> DataFrame:
    """Pass the same ``state_dir`` again to go on where an earlier run stopped."""
    base = entity(drop_junk(clean_extract(read_extract(spark, source_dir))), "evento")
    remessas = read_table(spark, source_dir, "esavi_remessas")
    return resume_delivery_ingest(spark, base, remessas, state_dir or fresh_dir(spark, "entregas"))


def ingest_new_archives_query(spark: SparkSession, source_dir: str, state_dir: str | None = None) -> DataFrame:
    """Pass the same ``state_dir`` again to load only archives that arrived since."""
    return ingest_new_archives(spark, read_table(spark, source_dir, "esavi_pacotes"),
                               state_dir or fresh_dir(spark, "pacotes"))
