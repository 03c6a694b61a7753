"""The dataset manifest against trees built level by level in plain Python."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from sentinela.llm import manifest


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(*values):
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def tree(leaves):
    """The root, and for each leaf the siblings on its way there."""
    siblings, where, nodes = [[] for _ in leaves], list(range(len(leaves))), leaves
    while len(nodes) > 1:
        for i, at in enumerate(where):
            run = at // 2 * 2
            siblings[i] += [nodes[k] for k in range(run, min(run + 2, len(nodes))) if k != at]
            where[i] = at // 2
        nodes = [digest(*nodes[k:k + 2]) for k in range(0, len(nodes), 2)]
    return nodes[0], siblings


def expected(rows):
    """(doc, leaf, subroot, root, siblings) of (doc, text, source) rows grouped by source."""
    groups = {}
    for row in rows:
        groups.setdefault(row[2], []).append((row[0] is not None, row[0] or 0, leaf(*row), row[0]))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: tree([r[2] for r in sorted(groups[g], key=lambda r: r[:3])]) for g in names}
    root, tops = tree([trees[g][0] for g in names])
    return sorted((str(r[3]), r[2], trees[g][0], root, digest(*siblings, *top))
                  for g, top in zip(names, tops)
                  for r, siblings in zip(sorted(groups[g], key=lambda r: r[:3]), trees[g][1]))


@pytest.mark.parametrize("levels", [1, 3, 12])
def test_manifest_equals_plain_trees(spark, table, odd_texts, monkeypatch, levels):
    monkeypatch.setattr(manifest, "BLOCK_LEVELS", levels)
    rng = random.Random(levels)
    rows = [(i * 7 % 90, text, rng.choice([None, "", "a", "a", "a", "é", "Z"])) for i, text in enumerate(odd_texts * 9)]
    rows += [(None, "x", "a"), (3, "y", "a"), (3, "y", "a"), (3, "z", "a"), (1, None, "alone")]
    df = table(rows, clashes=True).withColumn("leaf", manifest.row_digest("doc_id", "text", "source")).withColumn(
        "root", F.lit("old"))
    built = manifest.build_manifest(df, group="source").select(
        "doc_id", "leaf", "subroot", "root", F.sha2(manifest.proof_text().cast("binary"), 256),
        manifest.root_from("leaf").alias("again"), manifest.root_from(F.sha2(F.lit(b"changed"), 256)).alias("changed"))
    got = built.collect()
    assert sorted((str(r[0]), *r[1:5]) for r in got) == expected(rows)
    assert all(r.again == r.root != r.changed for r in got)


def test_small_tables(table):
    build = lambda rows: manifest.build_manifest(
        table(rows).withColumn("leaf", manifest.row_digest("doc_id")), group="source").collect()
    assert build([]) == []
    (row,) = build([(5, "text")])
    assert row.leaf == row.subroot == row.root == leaf(5) and row.proof == []
