"""Values that the queries over whole tables return, digests included, against plain Python."""

import hashlib
import os
import zlib
from collections import defaultdict
from itertools import combinations

import pytest
import xxhash

from plain import lower, tokens, words
from sentinela.llm import decontamination, mixing, near_duplicates, ngram_join, sharding
from sentinela.plans.extract import read_table


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


@pytest.fixture(scope="module")
def texts(spark, folder):
    return {r.doc_id: r.text for r in read_table(spark, folder, "documents").select("doc_id", "text").collect()}


def components(nodes, linked):
    group = {i: i for i in nodes}
    for a, b in combinations(sorted(nodes), 2):
        if group[a] != group[b] and linked(a, b):
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    return group


def test_contaminated_documents(spark, folder, texts):
    windows = defaultdict(set)
    for item in read_table(spark, folder, "benchmark").collect():
        found = words(item.text)
        for i in range(max(1, len(found) - 9) if found else 0):
            windows[tuple(found[i:i + 10])].add("" if item.item_id is None else str(item.item_id))
    lengths = {len(w) for w in windows}
    for r in decontamination.contaminated_documents_query(spark, folder).collect():
        found, hit, items = words(texts[r.doc_id]), set(), set()
        for n in lengths:
            for i in range(len(found) - n + 1):
                if names := windows.get(tuple(found[i:i + n])):
                    hit |= set(range(i, i + n))
                    items |= names
        assert (r.n_words, r.n_hit, r.n_items, r.contaminated) == (len(found), len(hit), len(items), bool(hit))
        assert r.items_sha256 == hashlib.sha256(",".join(sorted(items)).encode()).hexdigest()


def test_near_duplicates(spark, folder, texts):
    prints = {}
    for doc, text in texts.items():
        found = tokens(lower(text))
        runs = [" ".join(found[i:i + 3]) for i in range(max(1, len(found) - 2))] if found else []
        hashes = [xxhash.xxh64_intdigest(run.encode(), 42) for run in runs]
        prints[doc] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    group = components(prints, lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 2)
    got = near_duplicates.near_duplicates_query(spark, folder).collect()
    assert {(r.doc_id, r.fingerprint, r.component_id) for r in got} == {(d, f"{p:016x}", group[d]) for d, p in prints.items()}


def test_alike_documents(spark, folder, texts):
    sets = {}
    for doc, text in texts.items():
        found = tokens(lower(text))
        sets[doc] = {tuple(found[i:i + 4]) for i in range(max(1, len(found) - 3))} if found else set()
    group = components(sets, lambda a, b: sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]))
    got = ngram_join.alike_documents_query(spark, folder).collect()
    assert sorted(map(tuple, got)) == sorted((doc, len(s), group[doc]) for doc, s in sets.items())


def test_shards(spark, folder, texts):
    slots = defaultdict(list)
    for r in sharding.shard_documents_query(spark, folder).collect():
        text = (texts[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32) == (len(text) + 16, zlib.crc32(text))
        slots[r.shard].append(r.slot)
    assert all(sorted(found) == list(range(len(found))) for found in slots.values())
    assert set(slots) <= set(range(40)) and sum(map(len, slots.values())) == len(texts)


def test_mix_is_the_same_again(spark, folder, texts):
    first, second = (sorted(map(str, mixing.mix_documents_query(spark, folder).collect())) for _ in range(2))
    assert first == second and len(first) == len(texts)
