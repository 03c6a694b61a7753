"""Stored tables: load, rerun, typed storage, report tables, upserts and
resumable ingest."""

import os
import tempfile
import uuid

import pytest
from pyspark.sql import functions as F

from sentinela import model
from sentinela.operators.merge import ORDER
from sentinela.plans import incremental, jobs, reports
from sentinela.plans.extract import clean_extract, drop_junk, entity, read_extract, read_table
from sentinela.sources import catalog
from sentinela.sources.deliveries import parse_deliveries


def _multiset(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


@pytest.fixture(scope="module")
def small(spark):
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture()
def namespace(spark):
    name = f"t_{uuid.uuid4().hex[:10]}"
    catalog.ensure_database(spark, name, tempfile.mkdtemp(prefix="sentinela-ns-"))
    return name


def test_load_twice_gives_the_same_tables(spark, small, namespace):
    raw = read_extract(spark, small)
    filtered = drop_junk(clean_extract(raw))
    n = filtered.count()
    first = _multiset(jobs.load_entity_tables(spark, raw, namespace))
    second = _multiset(jobs.load_entity_tables(spark, raw, namespace))
    assert first == second == sorted((t, n) for t in model.ENTITY_NAMES)
    for name in model.ENTITY_NAMES:
        assert _multiset(spark.table(f"{namespace}.{name}")) == _multiset(entity(filtered, name))


def test_create_tables_is_idempotent_and_checks_columns(spark, small, namespace):
    raw = read_extract(spark, small)
    first = _multiset(jobs.create_entity_tables(spark, raw, namespace))
    second = _multiset(jobs.create_entity_tables(spark, raw, namespace))
    assert first == second and len(first) == 50
    types = {(r[0], r[2]): r[3] for r in first}
    assert types[("evento", "dt_notificacao")] == "date" and types[("paciente", "nu_idade")] == "int"
    assert types[("vacina", "co_imuno")] == "string"
    other = f"t_{uuid.uuid4().hex[:10]}"
    assert jobs.create_entity_tables(spark, raw.drop("co_imuno"), other).count() == 0
    assert not spark.catalog.databaseExists(other)


def test_store_by_year_matches_annual_volume_and_prunes(spark, small, namespace):
    evento = entity(drop_junk(clean_extract(read_extract(spark, small))), "evento")
    table = f"{namespace}.evento_por_ano"
    stored = {r.ano: r.linhas for r in jobs.store_evento_by_year(spark, evento, table).collect()}
    volume = {r.ano: r.volume_casos for r in reports.annual_volume(evento).collect()}
    assert stored == volume
    plan = spark.table(table).where(F.col("ano") == 2021)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(ano" in plan


def test_refresh_report_tables(spark, small, namespace):
    raw = read_extract(spark, small)
    jobs.load_entity_tables(spark, raw, namespace)
    counts = {r.relatorio: r.linhas for r in jobs.refresh_report_tables(spark, namespace).collect()}
    evento = spark.table(f"{namespace}.evento")
    for name, build in jobs.REPORTS.items():
        assert _multiset(spark.table(f"{namespace}.{name}")) == _multiset(build(evento))
        assert counts[name] == build(evento).count()


def _brute_upsert(base_rows, delivered_rows):
    winners = {}
    for r in delivered_rows:
        k = r["nu_notificacao"]
        order = (r["recebido_em"], r["remessa_id"], r["nu_linha"])
        if k not in winners or order > winners[k][0]:
            winners[k] = (order, r)
    cols = model.entity_columns("evento")
    out = [tuple(r[c] for c in cols) for r in base_rows if r["nu_notificacao"] not in winners]
    out += [tuple(w[1][c] for c in cols) for w in winners.values()]
    return sorted(out, key=str)


def test_upsert_matches_brute_force_and_is_idempotent(spark, small):
    base = entity(drop_junk(clean_extract(read_extract(spark, small))), "evento")
    records, _ = parse_deliveries(read_table(spark, small, "esavi_remessas"))
    delivered = jobs.clean_deliveries(records)
    once = jobs.upsert_deliveries(base, delivered)
    expected = _brute_upsert([r.asDict() for r in base.collect()], [r.asDict() for r in delivered.collect()])
    assert _multiset(once) == expected
    twice = jobs.upsert_deliveries(once, delivered)
    assert _multiset(twice) == expected


def test_resume_after_stops_equals_one_run(spark, small):
    base = entity(drop_junk(clean_extract(read_extract(spark, small))), "evento")
    remessas = read_table(spark, small, "esavi_remessas")
    records, _ = parse_deliveries(remessas)
    expected = _multiset(jobs.upsert_deliveries(base, jobs.clean_deliveries(records)))
    state = tempfile.mkdtemp(prefix="sentinela-resume-")
    files = remessas.select("remessa_id").distinct().count()
    for _ in range(files):
        report = incremental.resume_delivery_ingest(spark, base, remessas, state, max_files=1)
    again = incremental.resume_delivery_ingest(spark, base, remessas, state)
    assert _multiset(incremental.stored_evento(spark, state, base)) == expected
    # What was loaded does not follow later changes of the extract, also after the commits were merged.
    assert _multiset(incremental.stored_evento(spark, state, base.limit(0))) == expected
    incremental.compact(spark, state)
    assert incremental._uncovered(spark, state)[1].isEmpty()
    assert _multiset(incremental.stored_evento(spark, state)) == expected
    rows = again.collect()
    assert sorted(r.ordem for r in rows) == list(range(1, files + 1))
    assert _multiset(report) == _multiset(again)
    ledger = spark.read.parquet(f"{state}/ledger").where(F.col("remessa_id").isNotNull())
    assert ledger.count() == files == ledger.select("remessa_id").distinct().count()


def test_hidden_order_column_is_not_exposed(spark, small):
    state = tempfile.mkdtemp(prefix="sentinela-resume-")
    base = entity(drop_junk(clean_extract(read_extract(spark, small))), "evento")
    incremental.resume_delivery_ingest(spark, base, read_table(spark, small, "esavi_remessas"), state, max_files=0)
    unchanged = incremental.stored_evento(spark, state, base)
    assert ORDER not in unchanged.columns
    assert _multiset(unchanged) == _multiset(base)


def test_command_line_report(spark, small, tmp_path):
    from sentinela import cli
    out = tmp_path / "volume"
    cli.main(["report", "annual_volume", "--source", small, "--out", str(out)])
    stored = {r.ano: r.volume_casos for r in spark.read.parquet(str(out)).collect()}
    evento = entity(drop_junk(clean_extract(read_extract(spark, small))), "evento")
    assert stored == {r.ano: r.volume_casos for r in reports.annual_volume(evento).collect()}


def test_reports_read_the_year_partitioned_table(spark, small, namespace):
    evento = entity(drop_junk(clean_extract(read_extract(spark, small))), "evento")
    table = f"{namespace}.evento_por_ano"
    jobs.store_evento_by_year(spark, evento, table).collect()
    stored = spark.table(table)
    for name in ["annual_volume", "severity_by_year", "severe_share_by_year", "conduct_by_year"]:
        build = getattr(reports, name)
        assert _multiset(build(stored)) == _multiset(build(evento))
    plan = reports.severity_by_year(stored)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(ano" in plan and "(ano#" in plan
    typed = stored.drop("ano")
    assert _multiset(reports.annual_volume(typed)) == _multiset(reports.annual_volume(evento))


def test_bucketed_entities_join_without_a_shuffle(spark, small, namespace):
    from sentinela.plans import surveillance
    raw = read_extract(spark, small)
    jobs.load_entity_tables(spark, raw, namespace, buckets=8)
    evento, paciente = spark.table(f"{namespace}.evento"), spark.table(f"{namespace}.paciente")
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = evento.join(paciente, "nu_notificacao")
        plan = joined._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
    assert "SortMergeJoin" in plan and "Exchange" not in plan
    filtered = drop_junk(clean_extract(raw))
    got = surveillance.severe_by_preexisting(evento, paciente)
    expected = surveillance.severe_by_preexisting(entity(filtered, "evento"), entity(filtered, "paciente"))
    assert _multiset(got) == _multiset(expected)
