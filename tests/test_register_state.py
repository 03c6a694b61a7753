"""The current register, its history, harmonised categories and early warnings, against plain Python."""

import collections
import os
import statistics
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from sentinela import model
from sentinela.functions.text import WHITESPACE
from sentinela.plans import consolidate, early_warning, harmonise, history, jobs, surveillance
from sentinela.plans.extract import  entity, filtered_extract, read_table
from sentinela.sources.deliveries import parse_deliveries

KEY, VALUES = model.KEY, model.ENTITIES["evento"]


def multiset(df):
    return collections.Counter(map(tuple, df.collect()))


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


@pytest.fixture(scope="module")
def delivered(spark, folder):
    return jobs.clean_deliveries(parse_deliveries(read_table(spark, folder, "esavi_remessas"))[0]).cache()


def test_history_equals_a_walk_through_the_records(spark, folder, delivered):
    evento = entity(filtered_extract(spark, folder), "evento")
    got = multiset(history.notification_history_query(spark, folder))
    by_key = collections.defaultdict(list)
    for r in sorted(delivered.collect(), key=lambda r: (r.recebido_em, r.remessa_id, r.nu_linha)):
        state = tuple(r[c] for c in VALUES)
        if not by_key[r[KEY]] or by_key[r[KEY]][-1][1] != state:
            by_key[r[KEY]].append((r.recebido_em, state))
    want = collections.Counter()
    for row in {tuple(r) for r in evento.collect() if r[KEY] is not None}:
        later = by_key.get(row[0])
        want[row[0], 0, None, later[0][0] if later else None, *row[1:]] += 1
    for key, versions in by_key.items():
        ends = [since for since, _ in versions[1:]] + [None]
        for number, ((since, state), until) in enumerate(zip(versions, ends), 1):
            want[key, number, since, until, *state] += 1
    assert got == want


def test_history_gives_the_table_of_any_day(spark, folder, delivered):
    evento = entity(filtered_extract(spark, folder), "evento")
    versions = history.notification_history(evento, delivered).cache()
    days = [r[0] for r in delivered.select("recebido_em").distinct().orderBy("recebido_em").collect()]
    for day in {days[0] - timedelta(days=1), days[0], days[len(days) // 2], None}:
        known = delivered if day is None else delivered.where(F.col("recebido_em") <= F.lit(day))
        want = jobs.upsert_deliveries(evento, known).where(F.col(KEY).isNotNull()).distinct()
        assert multiset(history.evento_as_of(versions, day).distinct()) == multiset(want)


def test_harmonised_extract_changes_spellings_only(spark, folder):
    spark.sql("DROP DATABASE IF EXISTS categorias_teste CASCADE")
    spellings = harmonise.harmonise_categories_query(spark, folder, "categorias_teste").collect()
    standard = {(r.coluna, r.valor): r.valor_padrao for r in spellings}
    fold = lambda text: " ".join("".join(" " if c in WHITESPACE else c for c in text).split(" ")).lower().split()
    assert all(fold(v) == fold(s) and standard[c, s] == s for (c, v), s in standard.items())
    assert any(v != s for (_, v), s in standard.items())
    want = collections.Counter()
    for row in filtered_extract(spark, folder).collect():
        want[tuple(standard.get((c, v), v) if c in harmonise.CATEGORY_COLUMNS else v for c, v in row.asDict().items())] += 1
    assert multiset(spark.table("categorias_teste.extrato_harmonizado")) == want


def test_weekly_limits_count_missing_weeks_as_zero(spark):
    monday = date(2024, 1, 1)
    counts = {0: 4, 3: 7, 5: 1, 9: 2, 10: 30, 12: 3, 40: 1}
    rows = [("x", monday + timedelta(weeks=w), n) for w, n in counts.items()] + [("y", monday + timedelta(weeks=9), 1)]
    df = spark.createDataFrame(rows, "co_imuno string, semana date, notificacoes long")
    for r in early_warning.weekly_excess(df).collect():
        week = (r.semana - monday).days // 7
        base = [counts.get(week - k, 0) if r.co_imuno == "x" else 0 for k in range(3, 10)]
        assert r.media == pytest.approx(statistics.mean(base)) and r.desvio == pytest.approx(statistics.stdev(base))
        assert r.limite == pytest.approx(r.media + 3 * r.desvio)
    alerts = early_warning.excess_weeks(early_warning.weekly_excess(df)).where("co_imuno = 'x'").collect()
    assert {(r.semana - monday).days // 7 for r in alerts} == {0, 3, 10, 40}


def test_event_of_one_vaccine_only_is_a_signal(spark):
    rows = [("1", "rash")] * 50 + [("1", "fever")] * 50 + [("2", "fever")] * 400
    pairs = surveillance.disproportionality(spark.createDataFrame(rows, "co_imuno string, ds_evento_adverso string"))
    found = {(r.co_imuno, r.ds_evento_adverso): r for r in surveillance.prr_signals(pairs).collect()}
    assert found["1", "rash"].sinal and found["1", "rash"].prr == float("inf")
    assert not found["1", "fever"].sinal


def test_best_source_compares_only_keys_of_several_sources(spark):
    rows = [(None if i % 50 == 0 else f"k{i % 900}", 1 + (i % 9 == 0 and i % 900 < 90), i) for i in range(2000)]
    rows += [(f"k{i}", 3, -i) for i in range(0, 900, 30)]
    df = spark.createDataFrame(rows, "k string, r int, v long")
    best = {}
    for k, r, _ in rows:
        best[k] = max(best.get(k, r), r)
    want = collections.Counter(row for row in rows if row[0] is None or best[row[0]] == row[1])
    assert multiset(consolidate.best_source(df, "k", ["r"])) == want
    keys = spark.createDataFrame([(f"k{i}",) for i in range(0, 900, 30)], "k string")
    stay, compared = map(multiset, consolidate.part_by_keys(df, keys, "k"))
    assert stay + compared == collections.Counter(rows)
    wanted = {f"k{i}" for i in range(0, 900, 30)}
    assert not wanted & {k for k, _, _ in stay} and {k for k, _, _ in compared} == wanted


def test_spellings_are_sent_to_the_rows_unless_too_many(spark, monkeypatch):
    df = spark.createDataFrame([("A", "x", 1), ("a", "X", 2), ("A", None, 3), (None, "X", 4), ("b", "y ", 5), ("b", "y", 6),
                                ("b", "y", 7)], "p string, q string, n int")
    spellings = harmonise.category_spellings(df, ["p", "q"]).cache()
    want = {("A", "X", 1), ("A", "X", 2), ("A", None, 3), (None, "X", 4), ("b", "y", 5), ("b", "y", 6), ("b", "y", 7)}
    for most in (0, 1):
        monkeypatch.setattr(harmonise, "MOST_SPELLINGS_SENT", most)
        assert set(multiset(harmonise.harmonise(df, spellings, ["p", "q"]))) == want
    monkeypatch.undo()
    monkeypatch.setattr(harmonise, "materialize", None)  # no copy of the rows is stored
    assert set(multiset(harmonise.harmonise(df, spellings, ["p", "q"]))) == want
