"""Delimited records from lines and ZIP archives, against Python's csv module."""

import csv
import datetime as dt
import io
import os
import random
import zipfile

import pytest
from pyspark.sql import functions as F
from sentinela.sources.deliveries import parse_deliveries
from sentinela.sources.delimited import assemble_records, header_fields, map_by_header, split_fields

SAMPLE = 'a|b|c\n1|Não|"x|y"\n2|"l1\nl2"|"q""q"\n3|short\n4|a|b|extra\n\n5|NA|\n'


def _lines_df(spark, files):
    rows = []
    for fid, text in files.items():
        for i, line in enumerate(text.split("\n")[:-1] if text.endswith("\n") else text.split("\n"), 1):
            rows.append((fid, i, line))
    return spark.createDataFrame(rows, "f long, l long, t string")


def _parse(spark, files, columns, block_lines, strip_cr="each"):
    lines = _lines_df(spark, files)
    records = assemble_records(lines, "f", "l", "t", strip_cr=strip_cr, block_lines=block_lines)
    records = records.withColumn("_fields", split_fields(F.col("t")))
    return map_by_header(records, header_fields(lines, "f", "l", "t"), "f", "l", columns)


@pytest.mark.parametrize("block_lines", [1, 2, 3, 1 << 16])
def test_sample_file(spark, block_lines):
    rows, rejects = _parse(spark, {7: SAMPLE}, ["a", "b", "c"], block_lines)
    got = sorted((r.l, r.seq, r.a, r.b, r.c) for r in rows.collect())
    assert got == [(2, 2, "1", "Não", "x|y"), (3, 3, "2", "l1\nl2", 'q"q'), (8, 6, "5", "NA", None)]
    bad = sorted((r.l, r.campos, r._largura) for r in rejects.collect())
    assert bad == [(5, 2, 3), (6, 4, 3)]


def _random_file(rng, width, records):
    def field():
        kind = rng.random()
        if kind < 0.5:
            return "".join(rng.choice("abcãé 12") for _ in range(rng.randint(0, 6)))
        if kind < 0.8:
            body = "".join(rng.choice('ab|"\n;ç ') for _ in range(rng.randint(0, 8)))
            return '"' + body.replace('"', '""') + '"'
        return ""
    header = "|".join(f"c{i}" for i in range(width))
    lines = [header]
    for _ in range(records):
        if rng.random() < 0.05:
            lines.append("")
            continue
        n = width if rng.random() > 0.1 else rng.choice([width - 1, width + 1])
        lines.append("|".join(field() for _ in range(n)))
    return "\n".join(lines) + "\n"


def _python_parse(text, columns):
    reader = csv.reader(io.StringIO(text, newline=""), delimiter="|", quotechar='"')
    header, good, bad, count = None, [], [], 0
    for rec in reader:
        if not rec:
            continue
        if header is None:
            header = rec
            continue
        count += 1
        if len(rec) != len(header):
            bad.append(len(rec))
            continue
        m = dict(zip(header, rec))
        good.append((count + 1,) + tuple(m.get(c) or None for c in columns))
    return good, bad


@pytest.mark.parametrize("block_lines", [2, 5])
def test_random_files_match_csv_module(spark, block_lines):
    rng = random.Random(11)
    files = {fid: _random_file(rng, 4, 40) for fid in range(6)}
    columns = ["c0", "c1", "c2", "c3", "missing"]
    rows, rejects = _parse(spark, files, columns, block_lines)
    got = sorted((r.f, r.seq) + tuple(r[c] for c in columns) for r in rows.collect())
    expected, bad = [], []
    for fid, text in files.items():
        g, b = _python_parse(text, columns)
        expected += [(fid,) + x for x in g]
        bad += [(fid, n) for n in b]
    assert got == sorted(expected)
    assert sorted((r.f, r.campos) for r in rejects.collect()) == sorted(bad)


def _zip_bytes(members):
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as z:
        for name, data in members.items():
            z.writestr(name, data)
    return buf.getvalue()


def test_delivery_lines_with_carriage_returns(spark):
    text = SAMPLE.replace("a|b|c", "nu_notificacao|dt_notificacao|ds_conduta")
    lines = text.split("\n")[:-1]
    when = dt.datetime(2025, 3, 1, 12, 0)
    rows = [(9, i, when, "f.csv", (line + "\r").encode("latin-1")) for i, line in enumerate(lines, 1)]
    remessas = spark.createDataFrame(rows, "remessa_id long, nu_linha int, recebido_em timestamp, "
                                           "arquivo string, conteudo binary")
    records, quarantine = parse_deliveries(remessas)
    got = sorted((r.nu_linha, r.nu_notificacao, r.dt_notificacao, r.ds_conduta, r.st_notificacao_retificada)
                 for r in records.collect())
    assert got == [(2, "1", "Não", "x|y", None), (3, "2", "l1\nl2", 'q"q', None), (8, "5", "NA", None, None)]
    q = sorted((r.nu_linha, r.motivo, r.campos, r.conteudo) for r in quarantine.collect())
    assert q == [(5, "poucos campos", 2, "3|short"), (6, "campos demais", 4, "4|a|b|extra")]


def test_real_deliveries_match_csv_module(spark):
    import pyarrow.parquet as pq
    from sentinela.sources.deliveries import DELIVERY_COLUMNS
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    table = pq.read_table(os.path.join(folder, "esavi_remessas.parquet")).to_pandas()
    expected, bad = [], []
    for rid, g in table.groupby("remessa_id"):
        g = g.sort_values("nu_linha")
        numbers = list(g.nu_linha)
        texts = [b.decode("latin-1") for b in g.conteudo]
        texts = [t[:-1] if t.endswith("\r") else t for t in texts]
        reader = csv.reader((t + "\n" for t in texts), delimiter="|", quotechar='"')
        header, consumed = None, 0
        for rec in reader:
            first, consumed = numbers[consumed], reader.line_num
            if not rec:
                continue
            if header is None:
                header = rec
                continue
            if len(rec) != len(header):
                bad.append((rid, first))
                continue
            m = dict(zip(header, rec))
            expected.append((rid, first) + tuple(m.get(c) or None for c in DELIVERY_COLUMNS))
    records, quarantine = parse_deliveries(spark.read.parquet(os.path.join(folder, "esavi_remessas.parquet")))
    got = sorted((r.remessa_id, r.nu_linha) + tuple(r[c] for c in DELIVERY_COLUMNS) for r in records.collect())
    assert got == sorted(expected)
    assert sorted((r.remessa_id, r.nu_linha) for r in quarantine.collect()) == sorted(bad)


def test_plain_delimited_file(spark, tmp_path):
    from sentinela.sources.files import CORRUPT, read_delimited
    path = tmp_path / "amostra.csv"
    path.write_bytes(SAMPLE.encode("latin-1"))
    rows = read_delimited(spark, str(path)).collect()
    assert [(r.a, r.b, r.c) for r in rows] == [("1", "Não", "x|y"), ("2", "l1\nl2", 'q"q'), ("3", "short", None),
                                                ("4", "a", "b"), ("5", "NA", None)]
    assert [r[CORRUPT] is not None for r in rows] == [False, False, True, True, False]


def test_cast_inferred(spark):
    from sentinela.operators.profiling import cast_inferred
    long = "12345678901234567890123"
    df = spark.createDataFrame([("1", "1.5", "NA", "x", long), ("NA", "2", "", "1", "7")],
                               "a string, b string, c string, d string, e string")
    out = cast_inferred(df)
    assert [f.dataType.simpleString() for f in out.schema.fields] == ["bigint", "double", "double", "string", "string"]
    assert [tuple(r) for r in out.collect()] == [(1, 1.5, None, "x", long), (None, 2.0, None, "1", "7")]
