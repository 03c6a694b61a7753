"""Repeated rows are found by exchanging hashes, not whole rows."""

from collections import Counter

import pytest

from sentinela.operators import cleaning

ROWS = [("a", None), ("a", None), (None, "a"), ("b", "c"), ("b", "c"), ("b", "c"), ("b", "C"), (None, None), ("", None)]


def test_only_possible_copies_are_grouped(spark):
    once, again = cleaning.part_repeated(spark.createDataFrame([*ROWS, *[(str(i), "x") for i in range(1000)]], "x string, y string"))
    assert again.count() < 10 and once.count() + again.count() == len(ROWS) + 1000
    assert "Exchange hashpartitioning" not in once._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("most", [cleaning.MOST_HASHES_SENT, 0])
def test_copies_are_counted_and_removed(spark, monkeypatch, most):
    monkeypatch.setattr(cleaning, "MOST_HASHES_SENT", most)
    df = spark.createDataFrame(ROWS, "x string, y string")
    copies = Counter(ROWS)
    assert Counter(map(tuple, cleaning.distinct_rows(df).collect())) == Counter(set(ROWS))
    found = {(r.x, r.y): r.copias for r in cleaning.exact_duplicates(df).collect()}
    assert found == {row: n for row, n in copies.items() if n > 1}
