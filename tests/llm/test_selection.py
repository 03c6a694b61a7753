"""Mixing, sharding, language-model scores and the whole pipeline."""

import collections
import math
import pathlib
import random

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from plain import lower, tokens
from sentinela.llm import language_model, mixing, sharding
from sentinela.session import checkpoint_root


def shares(sizes, weights, most=3):
    """Share the total by weight, fixing sources at their limit until none is above it."""
    fixed = {}
    while True:
        left, weight = sum(sizes.values()) - sum(fixed.values()), sum(w for s, w in weights.items() if s not in fixed)
        out = fixed | {s: left * w / weight for s, w in weights.items() if s not in fixed}
        over = {s: most * sizes[s] for s in out if s not in fixed and out[s] > most * sizes[s] * (1 + 1e-12)}
        if not over:
            return out
        fixed |= over


def test_mix(table):
    rng = random.Random(1)
    rows = [(i, "w " * rng.randint(0, 40), rng.choice(["a", "b", "b", "b", "b", "c", None])) for i in range(4000)]
    rows += [(9000, "w w w", "tiny"), (9001, None, "empty")]
    mixed = mixing.mix_sources(table(rows, clashes=True), F.size(F.split(F.trim(F.coalesce("text", F.lit(""))), " ")) * (
        F.length(F.coalesce("text", F.lit(""))) > 0).cast("int"))
    got = mixed.select("doc_id", "source", "size", "source_size", "target", "copies").collect()
    assert len(got) == len(rows) and all(0 <= r.copies <= 3 for r in got)
    sizes, taken, target = collections.Counter(), collections.Counter(), {}
    for r in got:
        sizes[r.source] += r["size"]
        taken[r.source] += r["size"] * r.copies
        target[r.source] = r.target
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    want = shares(sizes, {s: i % 3 + 1 for i, s in enumerate(order)})
    for s in sizes:
        assert math.isclose(target[s], want[s], rel_tol=1e-9, abs_tol=1e-9) and abs(taken[s] - want[s]) <= 0.03 * want[s] + 40
    again = mixing.mix_sources(table(rows[::-1]), F.length(F.coalesce("text", F.lit(""))) / 2)
    assert again.count() == len(rows) and mixing.mix_sources(table([]), F.lit(1)).count() == 0
    assert mixing.repeat_rows(mixed).count() == sum(r.copies for r in got)


def test_permutation_is_invertible():
    for n in (1, 2, 3, 100, 4097):
        order = sharding.Permutation(n, 7)
        places = order.place(np.arange(n))
        assert sorted(places) == list(range(n)) and (order.row(places) == np.arange(n)).all()


def test_shards(table, odd_texts):
    rows = [(i % 50, odd_texts[i % len(odd_texts)]) for i in range(500)] + [(None, None)] * 30
    df = sharding.shard_rows(table(rows, clashes=True), shards=7)
    slots = collections.defaultdict(list)
    for r in df.select("shard", "slot").collect():
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert len(slots) == 7 and max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    place = lambda df: sorted((r.doc_id, r.shard, r.slot) for r in df.where("doc_id IS NOT NULL").collect())
    unique = [(i, "t") for i in range(200)]
    assert place(sharding.shard_rows(table(unique))) == place(sharding.shard_rows(table(unique[::-1])))
    assert sharding.shard_rows(table([])).count() == 0


def test_scores(table, odd_texts):
    rng = random.Random(2)
    syllables = ["ba", "ri", "to", "én", "lu"]
    word = lambda: "".join(rng.choice(syllables) for _ in range(rng.choice([1, 1, 2, 3, 4])))
    texts = odd_texts + [" ".join(word() for _ in range(60)).capitalize() for _ in range(200)] + ["xq zzk " * 20]
    held = lambda i: i % 5 == 0 or i == len(texts) - 1
    counts = collections.Counter(w for i, t in enumerate(texts) if not held(i) for w in [*tokens(lower(t)), ""])
    total = sum(counts.values())
    score = lambda **k: language_model.score_texts(
        table(enumerate(texts), clashes=True), ~((F.col("doc_id") % 5 == 0) | (F.col("doc_id") == len(texts) - 1)), **k)
    rows = {r.doc_id: r for r in score(bucket_bytes=20_000).collect()}
    assert len(rows) == len(texts)
    for i, r in rows.items():
        w = [*tokens(lower(texts[i])), ""]
        base = sum(math.log10((counts[x] + 0.1) / (total + 0.1 * (len(counts) + 1))) for x in w)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(w), sum(counts[x] > 0 for x in w), total)
        assert math.isclose(r.base_score, base, rel_tol=1e-9)
    # Held-out texts from the same source are likelier than the baseline has it, and nonsense is unlikely.
    fresh = [i for i in rows if held(i) and len(odd_texts) <= i < len(texts) - 1]
    assert sum(rows[i].score for i in fresh) > sum(rows[i].base_score for i in fresh)
    per_token = lambda i: rows[i].score / rows[i].n_tokens
    assert per_token(len(texts) - 1) < min(map(per_token, fresh))
    assert language_model.score_texts(table([]), F.lit(True)).count() == 0
    assert language_model.score_texts(table([(1, "a b")]), F.lit(False)).first().score < 0


def test_probabilities_add_up():
    words = [b"abc"] * 3 + [b"abd"] * 2 + [b""] * 4 + [b"b"]
    for prefix in (b"", b"a", b"ab", b"abc", b"zz", b"zzab"):
        # The byte 32 ends a word, so the prefix alone stands for it.
        asked = [prefix + bytes([byte] if byte != 32 else []) for byte in range(256)]
        line, sizes = language_model.word_bytes(words + asked)
        runs = language_model.Runs(line, sizes, 5)
        training = np.arange(len(line)) < sizes[:len(words)].sum()
        chance = np.exp(runs.read(runs.counts(training), np.full(len(line), -np.log(256)), np.full(len(line), training.sum())))
        at = (np.cumsum(sizes) - sizes)[len(words):] + len(prefix)
        assert math.isclose(chance[at].sum(), 1, rel_tol=1e-9)


def test_scores_depend_on_word_order(table):
    texts = ["the cat sat on the mat", "the dog sat on the rug"] * 20 + ["the cat sat on the rug", "rug the on sat cat the"]
    scores = {r.doc_id: r.score for r in language_model.score_texts(table(enumerate(texts)), F.col("doc_id") < 40).collect()}
    assert scores[40] > scores[41] + 3


def test_scores_of_held_out_texts_do_not_depend_on_each_other(table):
    texts = ["one two three four", "two three five"] * 10 + ["two zwei", "drei vier zweier", "qqq zwo"]
    score = lambda n: {r.doc_id: r.score for r in language_model.score_texts(
        table(enumerate(texts[:n])), F.col("doc_id") < 20, bucket_bytes=50).collect()}
    assert math.isclose(score(21)[20], score(23)[20], rel_tol=1e-9)


def test_rare_runs_of_bytes_count_in_a_large_vocabulary(table):
    rng = random.Random(3)
    common = " ".join("".join(rng.choices("abcdefgh", k=8)) for _ in range(30_000))
    # The same new word, with and without one rare word that is spelled like it.
    score = lambda rare: language_model.score_texts(
        table([(1, common + rare), (2, "xyzzyxo")]), F.col("doc_id") == 1).where("doc_id = 2").first().score
    assert score(" xyzzyxa") > score(" xoyxzyz") + 2


def test_pipeline(spark, odd_dir, tmp_path):
    documents = spark.read.parquet(f"{odd_dir}/documents.parquet").withColumn("kept", F.lit(1)).withColumn("size", F.lit("x"))
    columns, counts = documents.columns, [documents.count()]
    for number, (name, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, documents, odd_dir).write.parquet(f"{tmp_path}/{number}")
        documents = spark.read.parquet(f"{tmp_path}/{number}")
        counts.append(documents.count())
        assert documents.columns == columns + (["shard", "slot"] if name == "sharding" else [])
    assert counts[0] > counts[1] > counts[2] > counts[3] > 0 and counts[4] == counts[5] > 0


def test_pipeline_keeps_its_result_only(spark, odd_dir, tmp_path):
    stored = lambda: {str(p) for p in pathlib.Path(checkpoint_root(spark).removeprefix("file:")).glob("sentinela/*/*")}
    before = stored()
    got = corpus_pipeline.run(spark, odd_dir)
    (folder,) = stored() - before
    assert got.count() > 0 and all(folder in name for name in got.inputFiles())
    places = collections.defaultdict(list)
    for r in got.select("shard", "slot").collect():
        places[r.shard].append(r.slot)
    assert all(sorted(slots) == list(range(len(slots))) for slots in places.values())
    for table in ("documents", "benchmark"):
        spark.read.parquet(f"{odd_dir}/{table}.parquet").limit(0).write.parquet(f"{tmp_path}/{table}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
