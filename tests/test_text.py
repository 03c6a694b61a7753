"""Cleaning: worked cases, laws over random text, and plan shape."""

import string

from hypothesis import given, settings
from hypothesis import strategies as st

from sentinela.functions.text import clean_text, clean_text_python
from sentinela.operators.cleaning import clean_strings, drop_matching, rows_matching

CASES = [
    ("São João d'Aliança", "Sao Joao dAlianca"),
    ("15/03/2021", "15032021"),
    ("1ª Dose", "1a Dose"),
    ("½ dose", "12 dose"),
    ("COVID-19", "COVID19"),
    ("Straße", "Strae"),
    ("5 µg", "5 g"),
    ("-1.5", "15"),
    ("a_b", "a_b"),
    ("A - B", "A  B"),
    ("!!!", ""),
    (None, None),
    ("tab\tand\x1cunit", "tab\tand\x1cunit"),
    ("č Ǆ ﬁ ㎏ Ωmega", "c DZ fi kg mega"),
]


def _clean(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    return [r.c for r in df.select(clean_text("s").alias("c")).collect()]


def test_worked_cases(spark):
    got = _clean(spark, [c[0] for c in CASES])
    assert got == [c[1] for c in CASES]


def test_python_definition_matches_cases():
    for raw, cleaned in CASES:
        assert clean_text_python(raw) == cleaned


latin1 = st.text(alphabet=st.characters(min_codepoint=0, max_codepoint=0xFF), max_size=40)
anything = st.text(max_size=40)


@settings(max_examples=30, deadline=None)
@given(st.lists(st.one_of(latin1, anything), min_size=1, max_size=30))
def test_spark_matches_python_and_is_idempotent_ascii(spark, values):
    got = _clean(spark, values)
    assert got == [clean_text_python(v) for v in values]
    again = _clean(spark, got)
    assert again == got
    assert all(set(g) <= set(string.printable) | set("\x1c\x1d\x1e\x1f") for g in got)


def test_clean_strings_keeps_shape_and_skips_excluded(spark):
    df = spark.createDataFrame([("Não", "-1.5", 3)], "a string, b string, c int")
    out = clean_strings(df, exclude=["b"])
    assert out.columns == ["a", "b", "c"]
    assert out.collect()[0] == ("Nao", "-1.5", 3)


def test_cleaning_plan_has_no_python_stage(spark):
    df = spark.createDataFrame([("São",)], "s string")
    plan = df.select(clean_text("s")).select("*")._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan


def test_junk_filters_partition_rows_and_keep_missing_keys(spark):
    df = spark.createDataFrame([("X-BELGIUM",), ("belgium",), (None,), ("N-1",), ("BELGIUMx",)], "k string")
    junk = {r.k for r in rows_matching(df, "k", ["BELGIUM"]).collect()}
    kept = [r.k for r in drop_matching(df, "k", ["BELGIUM"]).collect()]
    assert junk == {"X-BELGIUM", "BELGIUMx"}
    assert sorted(kept, key=str) == sorted(["belgium", None, "N-1"], key=str)
    assert drop_matching(df, "k", []).count() == 5
    assert rows_matching(df, "k", []).count() == 0
    assert rows_matching(df, "k", ["a.b"]).count() == 0


def test_documents_fold_like_python(spark):
    import os

    import pyarrow.parquet as pq

    from sentinela.plans.documents import fold_document_text_query
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = pq.read_table(os.path.join(folder, "documents.parquet")).to_pandas()
    expected = {i: clean_text_python(t) for i, t in zip(docs.doc_id, docs.text)}
    got = {r.doc_id: r.texto for r in fold_document_text_query(spark, folder).collect()}
    assert got == expected
