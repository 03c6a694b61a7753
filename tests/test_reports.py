"""The yearly reports on a small hand-made extract, including pivot-cell
NULL/0 semantics and ordering."""

import pytest

from sentinela.operators.cleaning import clean_strings, drop_matching
from sentinela.plans import reports

ROWS = [
    ("N-1", "15/03/2021", "Sim", "Contra-indicação"),
    ("N-2", "16/03/2021", "Não", "Esquema mantido"),
    ("N-3", "17/03/2021", None, None),
    ("N-4", "01/01/2022", "NÃO", "Esquema mantido"),
    ("N-5", "31/12/2024", "SIM", "Esquema mantido"),
    ("N-6", "02/02/2024", "Assim assim", "Contra-indicação"),
    ("N-7", "03/02/2024", "Não", "Esquema mantido"),
    (None, "04/02/2024", "Não", "Esquema mantido"),
    ("N-8", "31/12/2020", "Sim", "Esquema mantido"),
    ("N-9", "31/02/2021", "Sim", "Esquema mantido"),
    ("X-BELGIUM", "05/05/2021", "Sim", None),
    ("belgium", "01/01/2025", "Não", None),
]


@pytest.fixture(scope="module")
def evento(spark):
    df = spark.createDataFrame(ROWS, "nu_notificacao string, dt_notificacao string, "
                                     "ds_encerramento_grave string, ds_conduta string")
    return drop_matching(clean_strings(df), "nu_notificacao", ["BELGIUM"])


def test_annual_volume_ordered(evento):
    got = [tuple(r) for r in reports.annual_volume(evento).collect()]
    assert got == [(2025, 1), (2024, 4), (2022, 1), (2021, 3), (2020, 1), (None, 1)]


def test_severity_and_share(evento):
    got = [tuple(r) for r in reports.severe_share_by_year(evento).collect()]
    assert [g[:3] for g in got] == [(2024, 2, 1), (2022, None, 1), (2021, 1, 2)]
    assert got[0][3] == pytest.approx(66.6667, abs=1e-4)
    assert got[1][3] is None
    assert got[2][3] == pytest.approx(33.3333, abs=1e-4)


def test_conduct_long_and_wide(evento):
    long = {(r.ano, r.ds_conduta): r.casos for r in reports.conduct_by_year(evento).collect()}
    assert long == {(2024, "Contraindicacao"): 1, (2024, "Esquema mantido"): 2,
                    (2022, "Esquema mantido"): 1, (2021, None): 1, (2021, "Contraindicacao"): 1,
                    (2021, "Esquema mantido"): 1}
    wide = reports.conduct_by_year_wide(evento, [None, "Contraindicacao", "Esquema mantido"])
    assert wide.columns == ["ano", "null", "Contraindicacao", "Esquema mantido"]
    assert [tuple(r) for r in wide.collect()] == [(2024, None, 1, 2), (2022, None, None, 1), (2021, 1, 1, 1)]


def test_pivot_cell_with_only_null_keys_is_zero(spark):
    df = spark.createDataFrame([(None, "01012022", "Sim", "x")],
                               "nu_notificacao string, dt_notificacao string, ds_encerramento_grave string, "
                               "ds_conduta string")
    assert [tuple(r) for r in reports.severity_by_year(df).collect()] == [(2022, 0, None)]


def test_pivot_names_collide_ignoring_case():
    assert reports.pivot_column_names(["a", "A", None, "b"]) == ["a", "A_2", "null", "b"]


def test_key_null_check_on_empty(spark):
    df = spark.createDataFrame([], "nu_notificacao string")
    assert tuple(reports.key_null_check(df).collect()[0]) == (False, 0, 0)


@pytest.mark.parametrize("name", ["annual_volume", "severity_by_year", "severe_share_by_year", "conduct_by_year"])
def test_each_report_scans_the_extract_once(spark, name):
    import os
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    df = getattr(reports, f"{name}_query")(spark, folder)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == 1
    assert "ReadSchema: struct<nu_notificacao:string,dt_notificacao:string" in plan
