"""Repeated passages, the index behind them, and near duplicates against exhaustive search."""

import collections
import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from plain import lower, tokens
from sentinela.llm import near_duplicates, substrings
from sentinela.llm.fm_index import FMIndex


def test_index_finds_every_repeat():
    rng = np.random.default_rng(0)
    for n, symbols, length in ((200, 4, 3), (1000, 3, 6), (300, 50, 2), (3000, 900, 1)):
        text = np.append(rng.integers(1, symbols + 1, n), 0)
        index, ends = FMIndex(text, symbols + 1, length), np.arange(length, n + 1)
        places = collections.defaultdict(list)
        for end in ends:
            places[tuple(text[end - length:end])].append(end - length)
        found, low, high = index.repeats(ends, length)
        got = {ends[i]: sorted(index.suffixes[a:b]) for i, a, b in zip(found, low, high)}
        assert got == {e: p for e in ends if len(p := places[tuple(text[e - length:e])]) > 1}


@pytest.mark.parametrize("crowded", [0, 5_000])
def test_repeated_passages(table, odd_texts, monkeypatch, crowded):
    monkeypatch.setattr(substrings, "CROWDED", crowded)
    rng, length = random.Random(3), 8
    passages = [[f"{rng.choice('abc')}{rng.randint(0, 99)}" for _ in range(rng.randint(4, 30))] for _ in range(12)]
    texts = odd_texts + [" \n".join(w for _ in range(5) for w in rng.choice(passages)[rng.randint(0, 3):]) for _ in range(60)]
    rows = [(i // 2, text) for i, text in enumerate(texts)] + [(None, texts[-1]), (5, texts[-2]), (5, texts[-2])]
    first = {}
    order = lambda doc: float("inf") if doc is None else doc
    for doc, text in rows:
        w = tokens(text)
        for i in range(len(w) - length + 1):
            run = tuple(w[i:i + length])
            first[run] = min(first.get(run, float("inf")), order(doc))
    want = collections.Counter()
    for doc, text in rows:
        w = tokens(text)
        gone = {i + k for i in range(len(w) - length + 1) if first[tuple(w[i:i + length])] < order(doc) for k in range(length)}
        want[doc, len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone)] += 1
    got = substrings.remove_repeats(table(rows, clashes=True), length=length).collect()
    assert collections.Counter(map(tuple, got)) == want
    assert substrings.remove_repeats(table([])).count() == 0


def simhash(text):
    w = tokens(lower(text))
    runs = [" ".join(w[i:i + 3]).encode() for i in range(max(1, len(w) - 2))] if w else []
    hashes = [xxhash.xxh64_intdigest(run, 42) for run in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates(spark, table, odd_texts):
    rng = random.Random(4)
    base = [[rng.choice("abcdefgh") * rng.randint(1, 3) for _ in range(300)] for _ in range(8)]
    texts = odd_texts + [" ".join([*b[:k], "New", *b[k:]]) for b in base for k in range(0, 300, 25)]
    prints = {i: simhash(text) for i, text in enumerate(texts)}
    got = table(enumerate(texts)).select("doc_id", near_duplicates.simhash("text").alias("print")).collect()
    assert {r.doc_id: r.print % 2**64 for r in got} == prints
    group = {i: i for i in prints}
    for _ in prints:
        for a, b in combinations(prints, 2):
            if (prints[a] ^ prints[b]).bit_count() <= 2:
                group[a] = group[b] = min(group[a], group[b])
    assert 1 < len(set(group.values())) < len(texts)
    rows = [*enumerate(texts), (0, texts[0]), (None, texts[-1])]
    kept = near_duplicates.drop_near_duplicates(table(rows, clashes=True)).collect()
    assert sorted(r.doc_id for r in kept) == sorted(set(group.values()))
    assert near_duplicates.drop_near_duplicates(table([])).count() == 0


@pytest.mark.parametrize("clustered", [False, True])
def test_close_fingerprints_are_all_found(spark, clustered):
    """Also where most fingerprints agree in most bits, so that small partitions would be crowded."""
    rng = random.Random(6)
    prints = {sum(1 << b for b in rng.sample(range(10), 3)) << 20 if clustered else rng.getrandbits(64) for _ in range(300)}
    prints |= {p ^ 1 << rng.randrange(64) ^ 1 << rng.randrange(64) for p in list(prints)[:100]}
    sign = lambda p: p - 2**64 if p >> 63 else p
    df = spark.createDataFrame([(sign(p),) for p in prints], "print long")
    got = {(r.low, r.high) for r in near_duplicates.close_prints(df).collect()}
    assert got == {tuple(sorted((sign(a), sign(b)))) for a, b in combinations(prints, 2) if (a ^ b).bit_count() <= 2}
