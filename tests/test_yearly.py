"""Yearly reports kept current by deliveries, against a recount after every file."""

import collections
import os
import tempfile

import pytest

from sentinela import model
from sentinela.plans import jobs, yearly
from sentinela.plans.extract import entity, filtered_extract, read_table
from sentinela.sources.deliveries import parse_deliveries

KEY = model.KEY


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_figures_equal_a_recount_after_every_file(spark, folder):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    evento = entity(filtered_extract(spark, folder), "evento").cache()
    remessas = read_table(spark, folder, "esavi_remessas")
    records = jobs.clean_deliveries(parse_deliveries(remessas)[0]).cache()
    count = lambda df: [(r[KEY], (r.celula.ano, r.celula.condicao_grave)) for r in df.collect()]
    table, keyless = collections.defaultdict(list), []
    for key, cell in count(yearly.with_cell(evento)):
        (keyless if key is None else table[key]).append(cell)
    by_file = collections.defaultdict(list)
    for r in yearly.with_cell(records).collect():
        by_file[r.remessa_id].append((r.nu_linha, r[KEY], (r.celula.ano, r.celula.condicao_grave)))
    want = set()
    files = remessas.select("recebido_em", "remessa_id").distinct().orderBy("recebido_em", "remessa_id").collect()
    for _, file in files:
        for _, key, cell in sorted(by_file[file], key=lambda r: r[0]):
            table[key] = [cell]
        keyed = [cell for cells in table.values() for cell in cells]
        volume = collections.Counter(year for year, _ in keyed + keyless)
        parts = collections.Counter(keyed)
        want |= {(file, year, n, parts[year, "grave"], parts[year, "nao grave"]) for year, n in volume.items()}

    state = tempfile.mkdtemp(prefix="sentinela-yearly-")
    spark.sql("DROP DATABASE IF EXISTS anuais_teste CASCADE")
    spark.sql("CREATE DATABASE anuais_teste")
    run = lambda **options: yearly.maintain_yearly_reports(spark, evento, remessas, state, "anuais_teste", **options)
    assert {tuple(r) for r in run(max_files=1).collect()} == {row for row in want if row[0] == files[0].remessa_id}
    got = run(files_per_commit=len(files) // 2 + 1, compact_after=2).collect()
    assert {tuple(r) for r in got} == want and len(got) == len(want)
    again = run().collect()
    assert {tuple(r) for r in again} == want

    current = jobs.upsert_deliveries(evento, records).cache()
    for name, report in jobs.REPORTS.items():
        stored = sorted(map(str, spark.table(f"anuais_teste.{name}").collect()))
        assert stored == sorted(map(str, report(current).collect()))
