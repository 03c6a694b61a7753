"""Quality rules and decontamination against plain Python versions."""

import collections
import random

from pyspark.sql import functions as F

from plain import tokens, words
from sentinela.llm.decontamination import mark_contamination
from sentinela.llm.quality import judge_quality


def expected_measures(text):
    all_words, lines = tokens(text), [line for line in (text or "").split("\n") if tokens(line)]
    runs = collections.Counter(tuple(all_words[i:i + 5]) for i in range(len(all_words) - 4))
    repeated = {i + k for i in range(len(all_words) - 4) if runs[tuple(all_words[i:i + 5])] > 1 for k in range(5)}
    n = len(all_words)
    return (n, sum(map(len, all_words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)),
            len(repeated), n < 10 or 100 * len(repeated) > 20 * n)


def test_quality_measures(table, odd_texts):
    rng = random.Random(1)
    texts = odd_texts + [" ".join(rng.choice("abcd#\n") for _ in range(rng.randint(1, 60))) for _ in range(150)]
    rows = judge_quality(table(enumerate(texts), clashes=True)).select(
        "doc_id", "quality.measures.*", (F.size("quality.base") > 0).alias("failed"), "n_words").collect()
    assert len(rows) == len(texts)
    for r in rows:
        got = r[2], r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.failed
        assert got == expected_measures(texts[r.doc_id]), texts[r.doc_id]


def test_quality_verdicts(table):
    good = "The river and the town are old. " + " ".join(f"name{i} of the hill{i}" for i in range(20))
    junk = {"symbols": good.replace(" ", "&&& "), "duplicate_lines": "one line of the old town here\n" * 4 + "a\nb",
            "stuttering": " ".join(f"{w} {w} {w}" for w in good.split()), "length": "too short"}
    df = judge_quality(table([(0, good), *[(i + 1, text) for i, text in enumerate(junk.values())]]))
    got = {r.doc_id: (r.kept, r.broken) for r in df.select(
        "doc_id", "quality.kept", F.concat("quality.base", "quality.others").alias("broken")).collect()}
    assert got.pop(0) == (True, [])
    for (kept, broken), rule in zip([got[i + 1] for i in range(len(junk))], junk):
        assert not kept and rule in broken
    assert judge_quality(table([])).count() == 0


def test_contamination(spark, table, odd_texts):
    rng = random.Random(2)
    some = lambda n: " ".join(rng.choice(["Red", "blue", "grün", "x1", "the"]) for _ in range(n))
    items = [(i, some(rng.choice([1, 4, 10, 14]) if i else 11)) for i in range(12)] + [(20, None), (21, "..."), (None, some(12))]
    texts = odd_texts + [some(80).replace(" ", ", ") for _ in range(60)] + [f"Zeile: {items[0][1]}! é"]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    windows = collections.defaultdict(set)
    for item, text in items:
        w = words(text)
        for i in range(max(1, len(w) - 9) if w else 0):
            windows[tuple(w[i:i + 10])].add("" if item is None else str(item))
    for block_bytes in (1 << 20, 100):
        marked = mark_contamination(table(enumerate(texts), clashes=True), benchmark, block_bytes=block_bytes)
        rows = marked.select("doc_id", "n_words", "n_hit", "spans").collect()
        assert len(rows) == len(texts)
        for r in rows:
            w, hit, found = words(texts[r.doc_id]), set(), set()
            for n in {len(k) for k in windows}:
                for i in range(len(w) - n + 1):
                    if names := windows.get(tuple(w[i:i + n])):
                        hit.update(range(i, i + n))
                        found |= names
            assert (r.n_words, r.n_hit, {s["item"] for s in r.spans}) == (len(w), len(hit), found)
            for s in r.spans:
                assert words(texts[r.doc_id][s.start:s.end]) == w[s.first_word:s.last_word + 1]
    assert mark_contamination(table([]), benchmark).count() == 0
    assert mark_contamination(table([(1, "a b")]), benchmark.limit(0)).first().n_hit == 0
