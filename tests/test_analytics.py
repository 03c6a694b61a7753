"""Connected components, sketches and the risk model."""

import os
import random

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from sentinela.operators.graph import connected_components
from sentinela.plans import dashboards, risk
from sentinela.plans.extract import clean_extract, drop_junk, read_extract


def _union_find(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_attr = {}
    for n, a in pairs:
        find(n)
        by_attr.setdefault(a, []).append(n)
    for nodes in by_attr.values():
        for other in nodes[1:]:
            ra, rb = find(nodes[0]), find(other)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in parent:
        groups.setdefault(find(n), []).append(n)
    return {n: min(members) for members in groups.values() for n in members}


def test_components_match_union_find(spark):
    rng = random.Random(3)
    pairs = [(f"k{rng.randint(0, 300):03d}", rng.randint(0, 200)) for _ in range(400)]
    chain = [(f"c{i:03d}", 1000 + i) for i in range(40)] + [(f"c{i + 1:03d}", 1000 + i) for i in range(40)]
    pairs += chain
    df = spark.createDataFrame(pairs, "n string, a long")
    got = {r.n: r.component for r in connected_components(df, "n", "a").collect()}
    assert got == _union_find(pairs)


@pytest.fixture(scope="module")
def extract(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    return drop_junk(clean_extract(read_extract(spark, folder)))


def test_approx_distinct_within_bounds(spark, extract):
    keyed = extract.where(F.col("nu_notificacao").isNotNull())
    approx = {r.co_imuno: r.notificacoes_aprox for r in
              dashboards.approx_distinct_by(keyed, "co_imuno", "nu_notificacao", "notificacoes_aprox").collect()}
    exact = {r.co_imuno: r.n for r in keyed.where(F.col("co_imuno").isNotNull()).groupBy("co_imuno")
             .agg(F.count_distinct("nu_notificacao").alias("n")).collect()}
    assert set(approx) == set(exact)
    errors = [abs(approx[k] - exact[k]) / exact[k] for k in exact]
    assert max(errors) <= 0.15 and sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_approx_quartiles_are_observed_and_close_in_rank(spark, extract):
    from sentinela.functions.numbers import age_years
    ages = extract.select("co_imuno", age_years("nu_idade").alias("a")).where(
        F.col("co_imuno").isNotNull() & F.col("a").isNotNull())
    groups = {}
    for r in ages.collect():
        groups.setdefault(r.co_imuno, []).append(r.a)
    for r in dashboards.approx_age_quantiles(extract).collect():
        values = sorted(groups[r.co_imuno])
        n = len(values)
        assert r.n == n
        for p, q in [(0.25, r.q25), (0.5, r.q50), (0.75, r.q75)]:
            assert q in values
            lo, hi = values.index(q) + 1, n - values[::-1].index(q)
            slack = max(1, 0.01 * n)
            assert lo - slack <= p * n <= hi + slack


def test_approx_top_values_within_bounds(spark, extract):
    got = {r.ds_diagnostico: r.casos_aprox for r in dashboards.approx_top_values(extract, "ds_diagnostico").collect()}
    counts = {r.ds_diagnostico: r.n for r in extract.where(F.col("ds_diagnostico").isNotNull())
              .groupBy("ds_diagnostico").agg(F.count(F.lit(1)).alias("n")).collect()}
    total = sum(counts.values())
    kth = sorted(counts.values(), reverse=True)[19]
    assert len(got) <= 20
    for v, c in got.items():
        assert abs(c - counts[v]) <= 0.001 * total
        assert counts[v] >= kth - 0.002 * total
    for v, c in counts.items():
        if c > kth + 0.002 * total:
            assert v in got


def test_risk_model_learns_a_planted_signal(spark):
    rng = random.Random(5)
    reports, forms = [], []
    for i in range(3000):
        vaccine, age = rng.choice(["A", "B", "C"]), rng.randint(0, 90)
        odds = 0.1 + (0.4 if vaccine == "A" else 0.0) + (0.35 if age >= 60 else 0.0)
        reports.append((f"N{i}", "01012023" if i % 2 else "01022024", vaccine, str(age)))
        forms.append((i, f"N{i}", "Sim" if rng.random() < odds else "Nao"))
    # Odd rows: no key, no fields, an unreadable age, an open case, and a later form that overrules an earlier one.
    reports += [(None, "01012024", "A", "70"), ("N-x", "01012024", None, "NA"), ("N-y", "01012024", "B", "trinta")]
    forms += [(9000, "N-x", None), (9001, "N-y", "Sim"), (9002, "N-y", "Nao"), (9003, None, "Sim")]
    df = spark.createDataFrame(reports, "nu_notificacao string, dt_notificacao string, co_imuno string, nu_idade string")
    for c in risk.CATEGORICAL:
        if c not in df.columns:
            df = df.withColumn(c, F.lit(None).cast("string"))
    forms = spark.createDataFrame(
        forms, "acompanhamento_id long, nu_notificacao string, ds_encerramento_confirmado string")
    scored = risk.severity_risk(df, forms).cache()
    known = scored.where("grave_confirmado IS NOT NULL").withColumn("rotulo", F.col("grave_confirmado").cast("double"))
    assert BinaryClassificationEvaluator(rawPredictionCol="risco", labelCol="rotulo").evaluate(known) > 0.75
    got = {r.nu_notificacao: r.grave_confirmado for r in scored.collect()}
    assert len(got) == scored.count() == 1502 and got["N-x"] is None and got["N-y"] is False
    assert risk.severity_risk(df, forms, "2000-01-01").where("risco IS NOT NULL").isEmpty()



def test_report_features_need_one_exchange(spark):
    rows = [("N1", "02012023", "A", "70"), ("N1", "01012023", " a", "70"), ("N1", None, "B", None), (None, "01012023", "A", "1")]
    df = spark.createDataFrame(rows, "nu_notificacao string, dt_notificacao string, co_imuno string, nu_idade string")
    df = df.withColumns({c: F.lit(None).cast("string") for c in risk.CATEGORICAL if c not in df.columns})
    features = risk.report_features(df)
    assert features._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    found, = features.collect()
    assert str(found.data) == "2023-01-01"
    assert [t for t in found.tokens if not t.startswith("faixa=")] == ["co_imuno=a", "co_imuno=b", "idade=14", "relato"]
