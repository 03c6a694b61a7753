"""Hard negatives against a full sort of all rows for every anchor."""

import math
import random

import pytest
from pyspark.sql import functions as F

from sentinela.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, rank string"


def expected(rows, every):
    ok = {i: ([math.floor(256 * x) for x in v], label) for i, v, label, _ in rows
          if None not in (i, v, label) and all(x is not None and math.isfinite(x) for x in v)}
    for anchor, (vector, label) in ok.items():
        if anchor % every:
            continue
        order = sorted((-sum(a * b for a, b in zip(vector, other)), i, kind) for i, (other, kind) in ok.items())
        for positive, i, _ in [r for r in order if r[2] == label and r[1] != anchor][:5]:
            fits = [r for r in order if r[2] != label and -50 * positive <= -100 * r[0] <= -95 * positive]
            yield from ((anchor, i, rank, n, -positive, -score) for rank, (score, n, _) in enumerate(fits[:3], 1))


@pytest.mark.parametrize("size,block,chunk", [(2**-3, 4096, 1024), (1.0, 20, 7), (2.0**15, 4096, 50)])
def test_equals_a_full_sort(spark, monkeypatch, size, block, chunk):
    monkeypatch.setattr(hard_negatives, "ANCHOR_BLOCK", block)
    monkeypatch.setattr(hard_negatives, "CHUNK", chunk)
    rng = random.Random(1)
    vector = lambda: [round(rng.gauss(0.5, 1) * 1000) * size / 1024 for _ in range(4)]
    rows = [(i, vector(), rng.choice((0, 0, 0, 1, 2)), "x") for i in range(400)]
    rows += [(400 + i, rows[i][1], rows[i][2], "x") for i in range(40)]
    rows += [(500, None, 1, "x"), (510, vector(), None, None), (520, [1.0, None], 0, "x"), (530, [math.nan], 0, "x"),
             (540, [math.inf, 1.0], 0, "x"), (550, [size, size], 1, "x"), (560, [], 2, "x"), (None, vector(), 0, "x")]
    df = spark.createDataFrame(rows, SCHEMA).repartition(3)
    got = hard_negatives.mine_hard_negatives(df, F.col("vec_id") % 10 == 0).collect()
    assert sorted(map(tuple, got)) == sorted(expected(rows, 10)) != []


def test_no_rows_or_no_anchor(spark):
    for rows in ([], [(1, [1.0], 0, None)], [(10, [1.0], 0, None)]):
        df = spark.createDataFrame(rows, SCHEMA)
        assert hard_negatives.mine_hard_negatives(df, F.col("vec_id") % 10 == 0).collect() == []
