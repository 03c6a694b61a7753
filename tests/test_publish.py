"""Archives written per year give back every record."""

import os
from collections import Counter

import pytest

from sentinela import model
from sentinela.plans.extract import read_extract
from sentinela.sources import delimited

COLUMNS = model.EXTRACT_COLUMNS


def test_records_are_placed_without_exchanging_texts(spark, monkeypatch):
    # Made-up records of one to three lines, with blank lines between, over several pages of lines.
    records = ['"' + "\n".join("x" * (i % 3 + 1)) + f'"|{i}' for i in range(300)]
    lines = "\n".join(r + "\n" * (i % 7 == 0) for i, r in enumerate(records)).split("\n")
    stored, keep = [], delimited.materialize
    monkeypatch.setattr(delimited, "materialize", lambda df, purpose: stored.append(df.columns) or keep(df, purpose))
    df = spark.createDataFrame([(1, n, t) for n, t in enumerate(lines, 1)], "f long, l long, t string").repartition(4)
    got = sorted((r.seq, r.l, r.t) for r in delimited.assemble_records(df, "f", "l", "t").collect())
    starts = [n for n, t in enumerate(lines, 1) if t.startswith('"x')]
    assert got == list(zip(range(1, 301), starts, records))
    assert stored and not any("_t" in columns for columns in stored)
