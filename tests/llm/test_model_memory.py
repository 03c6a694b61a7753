"""A bucket's tables of runs take a bounded multiple of its length."""

import tracemalloc

import numpy as np

from sentinela.llm.language_model import BYTE_ORDER, Runs, word_bytes


def test_runs_take_little_memory():
    letters = np.random.default_rng(1).integers(97, 123, (50_000, 8), dtype=np.uint8)
    line, sizes = word_bytes([row.tobytes() for row in letters])
    tracemalloc.start()
    try:
        runs = Runs(line, sizes, BYTE_ORDER)
        counts = runs.counts(np.ones(len(line), bool))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert counts.sum() == sum(map(len, runs.at))
    assert peak < 180 * len(line)
