"""Documents alike by their word n-grams, against a comparison of all pairs."""

import random
from itertools import combinations

import numpy as np
import pytest

from plain import lower, tokens
from sentinela.llm import ngram_join


def ngrams(text, words=4):
    found = tokens(lower(text))
    return {tuple(found[i:i + words]) for i in range(max(1, len(found) - words + 1))} if found else set()


def alike(a, b, percent=85):
    return bool(a and b) and 100 * len(a & b) >= percent * len(a | b)


def expected(texts):
    sets, group = {i: ngrams(t) for i, t in texts.items()}, {i: i for i in texts}
    for a, b in combinations(texts, 2):
        if alike(sets[a], sets[b]) and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    return {(i, len(sets[i]), group[i]) for i in texts}


def changed_texts(rng, count):
    """Made-up texts of many lengths with changed copies, some just above and some just below the threshold."""
    passage = " ".join(rng.choice("abcdefghij") * rng.randint(1, 4) for _ in range(60))
    for _ in range(count):
        words = [rng.choice("klmnopqrst") * rng.randint(1, 5) for _ in range(rng.choice((3, 8, 12, 20, 60, 250)))]
        yield " ".join(words + [passage] * (rng.random() < 0.4))
        for _ in range(rng.randint(0, 6)):
            copy = list(words)
            for _ in range(rng.randint(1, 1 + len(words) // 40)):
                copy[rng.randrange(len(copy))] = rng.choice("uvw") * 3
            yield " \t".join(copy[rng.randint(0, len(copy) // 12):]).title()


@pytest.mark.parametrize("block", [1_000_000, 1_500])
def test_links_equal_a_comparison_of_all_pairs(table, odd_texts, monkeypatch, block):
    monkeypatch.setattr(ngram_join, "BLOCK_TOKENS", block)
    monkeypatch.setattr(ngram_join, "TASK_TOKENS", 5 * block)
    texts = dict(enumerate([*odd_texts, *changed_texts(random.Random(5), 60)]))
    want = expected(texts)
    assert 20 < len({group for _, _, group in want}) < len(texts) - 20
    got = ngram_join.link_alike(table([*texts.items(), (3, texts[3])], clashes=True)).collect()
    assert set(map(tuple, got)) == want and len(got) == len(texts) + 1
    assert ngram_join.link_alike(table([])).count() == 0


def test_rows_without_key(table):
    got = ngram_join.link_alike(table([(None, "a b c d e"), (7, "A b c  d e"), (None, "x"), (None, None)])).collect()
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, [(None, 2, 7), (7, 2, 7), (None, 1, None), (None, 0, None)]))


def test_alike_sets_share_a_key():
    """For sizes on both sides of every band's border, with as many differences as the threshold allows."""
    rng = np.random.default_rng(1)
    for percent in (60, 85, 95):
        for _ in range(1500):
            size = int(rng.integers(1, rng.choice((12, 40, 400))))
            universe = rng.integers(0, 2**64, 3 * size, np.uint64)
            shared = int(rng.integers(max(1, size // 2), size + 1))
            a = np.unique(universe[:size])
            b = np.unique(np.append(a[:shared], universe[size:size + int(rng.integers(0, 1 + size // 4))]))
            if alike(set(a), set(b), percent) and len(a) + len(b) > 2 * len(set(a) & set(b)):
                assert set(ngram_join.meeting_keys(a, percent)) & set(ngram_join.meeting_keys(b, percent))


def test_tree_finds_what_a_comparison_of_all_pairs_finds():
    rng = random.Random(2)
    for percent in (50, 85):
        base = [rng.sample(range(200), rng.randint(1, 40)) for _ in range(8)]
        picked = {tuple(sorted({*b, *rng.sample(range(200), rng.randint(0, 8))} - set(rng.sample(range(200), 20))))
                  for b in base for _ in range(15)} - {()}
        sets = {i: np.array(s, np.uint64) for i, s in enumerate(picked)}
        found = ngram_join.linked_sets(sets, {i: i for i in sets}, percent)
        group = {i: i for i in sets}
        for a, b in combinations(sets, 2):
            if alike(set(sets[a]), set(sets[b]), percent) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
        assert {frozenset(i for i in sets if group[i] == g) for g in group.values()} == \
            {frozenset(i for i in sets if found[i] == g) for g in found.values()}


def test_far_copies_of_one_text_are_not_compared_with_each_other(monkeypatch):
    """Copies with more than their share of own n-grams are like none; the others are found among them."""
    searched, search = [], ngram_join.PrefixTree.search
    monkeypatch.setattr(ngram_join.PrefixTree, "search", lambda tree, item, tokens: searched.append(item) or search(tree, item, tokens))
    common = np.arange(1000, 1100, dtype=np.uint64)
    sets = {i: np.sort(np.append(common[:88], np.arange(12, dtype=np.uint64) + np.uint64(2000 + 12 * i))) for i in range(200)}
    sets |= {200: common, 201: common[:99]}
    found = ngram_join.linked_sets(sets, {i: i for i in sets})
    assert len(set(found.values())) == 201 and found[200] == found[201]
    assert len(searched) == 2
