"""Loading keeps every record: stray quotes, damaged archives, missing headers, reruns."""

import collections
import csv
import io
import random
import zipfile

import pytest
from pyspark.sql import functions as F

from sentinela.operators.entities import dense_ids
from sentinela.operators.graph import connected_components
from sentinela.plans.extract import filtered_extract
from sentinela.sources.deliveries import parse_deliveries
from sentinela.sources.delimited import assemble_records, split_fields
from sentinela.streaming import deliveries as streaming


@pytest.mark.parametrize("block_lines", [3, 7, 1 << 16])
def test_stray_quotes_are_read_as_the_csv_module_reads_them(spark, block_lines):
    rng = random.Random(5)
    pieces = ["a", "b", '"', '"', '""', "|", "|", "|", "\n", "\n", '"x"', '|"', '"|', "é", " "]
    files = {f: "".join(rng.choice(pieces) for _ in range(rng.randint(1, 120))) for f in range(60)}
    lines = spark.createDataFrame([(f, i + 1, line) for f, text in files.items()
                                   for i, line in enumerate(text.split("\n"))], "f long, l int, t string")
    records = assemble_records(lines.repartition(5), "f", "l", "t", block_lines=block_lines)
    got = collections.Counter((r.f, tuple(r.v)) for r in records.select("f", split_fields(F.col("t")).alias("v")).collect())
    want = collections.Counter((f, tuple(r)) for f, text in files.items()
                               for r in csv.reader(io.StringIO(text, newline=""), delimiter="|") if r)
    assert got == want


def zipped(text: str, damage: bool = False) -> bytes:
    """A made-up archive; ``damage`` flips bytes inside the compressed data."""
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as archive:
        archive.writestr("esavi.csv", text)
    data = bytearray(out.getvalue())
    if damage:
        start = 30 + len("esavi.csv") + 5
        data[start:start + 40] = bytes(b ^ 0xFF for b in data[start:start + 40])
    return bytes(data)


def delivered(spark, texts: dict[int, list[str]], first_line: int = 1):
    rows = [(f, i + first_line, f"2025-03-0{f} 00:00:00", f"r{f}.csv", line.encode())
            for f, lines in texts.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "remessa_id long, nu_linha int, t string, arquivo string, conteudo binary").select(
        "remessa_id", "nu_linha", F.to_timestamp("t").alias("recebido_em"), "arquivo", "conteudo")


def test_records_of_a_file_without_header_are_set_aside(spark):
    rows, quarantine = parse_deliveries(delivered(spark, {1: ["1|x", "2|y"]}, first_line=2))
    assert rows.count() == 0
    assert sorted((r.nu_linha, r.motivo) for r in quarantine.collect()) == [(2, "sem cabecalho"), (3, "sem cabecalho")]


def test_streams_read_a_table_held_in_one_file(spark, sf0001):
    sent = parse_deliveries(spark.read.parquet(f"{sf0001}/esavi_remessas.parquet"))[0]
    assert streaming.stream_parse_deliveries_query(spark, sf0001).count() == sent.count() > 0


def test_streams_read_a_table_whose_deliveries_span_part_files(spark, tmp_path):
    lines = ["nu_notificacao|dt_notificacao|ds_encerramento_grave"] + [f"{i}|03/03/2025|Sim" for i in range(30)]
    lines += ["x BELGIUM|03/03/2025|Sim"]
    folder = str(tmp_path)
    delivered(spark, {1: lines, 2: lines}).repartition(6).write.parquet(f"{folder}/esavi_remessas.parquet")
    state = f"{folder}/estado"
    for _ in range(2):
        annual = streaming.stream_annual_volume_query(spark, folder, f"{state}/ano")
        weekly = streaming.stream_weekly_severe_counts_query(spark, folder, f"{state}/semana")
        # The junk key leaves the yearly counts only.
        assert [tuple(r) for r in annual.collect()] == [(2025, 60)]
        assert [r.registros for r in weekly.collect()] == [62]


def test_a_long_chain_is_one_component(spark):
    pairs = [(i, j) for i in range(300) for j in (i, i + 1)]
    out = connected_components(spark.createDataFrame(pairs, "n long, a long"), "n", "a")
    assert {r.component for r in out.collect()} == {0}


def test_dense_ids_have_no_gaps_or_repeats(spark):
    df = spark.range(300_000, numPartitions=7).select(F.xxhash64("id").alias("v"), F.rand(3).alias("other"))
    ids = dense_ids(df, ["v"], partitions=5)
    assert tuple(ids.agg(F.min("id"), F.max("id"), F.count_distinct("id")).first()) == (1, 300_000, 300_000)
