"""Streaming over delivery files: a stop and restart gives the batch result."""

import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from sentinela.functions.dates import monday_of, parse_dmy
from sentinela.functions.labels import severity_label
from sentinela.plans import jobs
from sentinela.plans.extract import clean_extract, drop_junk, entity, read_extract, read_table
from sentinela.sources.deliveries import parse_deliveries
from sentinela.streaming import deliveries as streaming


def _multiset(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


@pytest.fixture(scope="module")
def small():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def _split_files(small):
    """One parquet file per delivery file, in arrival order."""
    table = pq.read_table(os.path.join(small, "esavi_remessas.parquet"))
    frame = table.to_pandas()
    order = frame.groupby("remessa_id")["recebido_em"].min().sort_values().index
    return [(rid, frame[frame.remessa_id == rid]) for rid in order], table.schema


def _stage(parts, schema, folder, upto):
    import pyarrow as pa
    for i, (rid, part) in enumerate(parts[:upto]):
        path = os.path.join(folder, f"remessa-{i:04d}.parquet")
        if not os.path.exists(path):
            pq.write_table(pa.Table.from_pandas(part, schema=schema, preserve_index=False), path)


def test_stop_and_restart_give_the_batch_results(spark, small):
    parts, schema = _split_files(small)
    source = tempfile.mkdtemp(prefix="sentinela-source-")
    states = {k: tempfile.mkdtemp(prefix=f"sentinela-{k}-") for k in ["parse", "annual", "weekly", "upsert"]}
    base = entity(drop_junk(clean_extract(read_extract(spark, small))), "evento")
    for upto in (1, len(parts)):
        _stage(parts, schema, source, upto)
        parsed, quarantine = streaming.stream_parse_deliveries(spark, source, states["parse"])
        annual = streaming.stream_annual_volume(spark, source, states["annual"])
        weekly, late = streaming.stream_weekly_severe_counts(spark, source, states["weekly"])
        current = streaming.stream_upsert_current_state(spark, base, source, states["upsert"])

    remessas = read_table(spark, small, "esavi_remessas")
    records, expected_quarantine = parse_deliveries(remessas)
    assert _multiset(parsed) == _multiset(records)
    assert _multiset(quarantine) == _multiset(expected_quarantine)

    cleaned = drop_junk(clean_extract(records))
    expected_annual = cleaned.groupBy(F.year(parse_dmy("dt_notificacao")).alias("ano")).agg(
        F.count(F.lit(1)).alias("registros"))
    assert _multiset(annual) == _multiset(expected_annual)

    dated = clean_extract(records).withColumn("d", parse_dmy("dt_notificacao")).where(F.col("d").isNotNull())
    age = F.datediff(F.to_date(F.from_utc_timestamp("recebido_em", "UTC")), F.col("d"))
    expected_weekly = (dated.where(age <= 60).groupBy(monday_of("d").alias("semana"),
                                                      severity_label().alias("condicao_grave"))
                       .agg(F.count(F.lit(1)).alias("registros")))
    assert _multiset(weekly) == _multiset(expected_weekly)
    assert late.count() == dated.where(age > 60).count()
    assert late.where(F.col("atraso_dias") <= 60).count() == 0

    expected_state = jobs.upsert_deliveries(base, jobs.clean_deliveries(records))
    assert _multiset(current) == _multiset(expected_state)


def test_replayed_batch_is_not_applied_twice(spark, small):
    parts, schema = _split_files(small)
    source = tempfile.mkdtemp(prefix="sentinela-source-")
    _stage(parts, schema, source, len(parts))
    state = tempfile.mkdtemp(prefix="sentinela-replay-")
    sink = streaming.DeliverySink(f"{state}/saida", streaming.annual_counts)
    batch = spark.read.parquet(source)
    read = lambda: _multiset(sink.read(spark, "contagens", "remessa_id bigint, ano int, registros bigint"))
    sink(batch, 0)
    once = read()
    sink(batch, 0)
    assert read() == once != []
    sink(batch, 1)
    assert read() == once


def test_any_split_of_the_lines_gives_the_batch_result(spark, small):
    """Deliveries cut anywhere, also before their header and within a quoted field, and dealt over three batches."""
    remessas = read_table(spark, small, "esavi_remessas").select(
        "remessa_id", "nu_linha", "recebido_em", "arquivo", "conteudo")
    piece = F.pmod(F.xxhash64("remessa_id", F.floor(F.col("nu_linha") / 5)), F.lit(3))
    outputs = {
        "registros": (streaming.parsed_outputs, streaming.PARSED_SCHEMA),
        "contagens": (streaming.annual_counts, "remessa_id bigint, ano int, registros bigint"),
        "atrasados": (streaming.weekly_outputs, "remessa_id bigint, nu_linha int, atraso_dias int"),
        "entregues": (streaming.delivered_winners, streaming.DELIVERED_SCHEMA),
    }
    for name, (build, schema) in outputs.items():
        sink = streaming.DeliverySink(tempfile.mkdtemp(prefix="sentinela-pieces-"), build)
        for number in range(3):
            sink(remessas.where(piece == number), number)
        whole = build(remessas)
        got = sink.read(spark, name, schema)
        assert _multiset(got) == _multiset(whole[name].select(*got.columns)) != []
        assert _multiset(sink.read(spark, "quarentena", streaming.QUARANTINE_SCHEMA)) == _multiset(whole["quarentena"])
