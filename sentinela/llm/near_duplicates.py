"""Near-duplicate documents by SimHash, found with the general pigeonhole principle.

A fingerprint of 64 bits sums up the word shingles of a text.  To find all
fingerprints within a few bits of each other, the bits are cut into
partitions and each partition gets a distance threshold; if the thresholds
add up to (distance - partitions + 1), any close pair lies within the
threshold of one partition at least.  Correlated bits share a partition, and
dynamic programming picks the thresholds that cost least, estimated from how
crowded each partition is in the data.  Fingerprints then meet under equal keys
and their full distance is checked.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations
from math import prod

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sentinela.llm.columns import LOWER, UPPER, free_name, text_of
from sentinela.llm.numbering import row_hash
from sentinela.operators.graph import connected_components
from sentinela.plans.extract import read_table
from sentinela.session import materialize

BITS = 64
SHINGLE = 3
DISTANCE = 2
HASH_SEED = 42
CHUNK = 1 << 16
MOST_PARTITIONS = 3
FOLDED = bytes.maketrans((UPPER + "\t\n\x0b\x0c\r").encode(), (LOWER + " " * 5).encode())


def fingerprint(text: bytes, shingle: int = SHINGLE) -> int:
    """The SimHash of a text: a bit is set if most of its shingles' hashes set it; 0 without words."""
    words = [word for word in text.translate(FOLDED).split(b" ") if word]
    if not words:
        return 0
    count = max(1, len(words) - shingle + 1)
    votes = np.zeros(BITS, np.int64)
    for start in range(0, count, CHUNK):
        hashes = np.array([xxhash.xxh64_intdigest(b" ".join(words[i:i + shingle]), HASH_SEED)
                           for i in range(start, min(start + CHUNK, count))], np.uint64)
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * votes > count, bitorder="little").view(np.int64)[0])


def simhash(text: Column, shingle: int = SHINGLE) -> Column:
    @F.arrow_udf("long")
    def hashed(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(text.as_py(), shingle) for text in texts], pa.int64())
    return hashed(text_of(text).cast("binary"))


def bit_statistics(prints: DataFrame) -> tuple[int, np.ndarray]:
    """The number of fingerprints, and how many have each pair of bits set (64 x 64 sums)."""
    def together(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((BITS, BITS))
        for batch in batches:
            values = batch.column(0).to_numpy(zero_copy_only=False)
            for start in range(0, len(values), CHUNK):
                part = np.ascontiguousarray(values[start:start + CHUNK])
                bits = np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(np.float32)
                sums += bits.T @ bits
        yield pa.record_batch([pa.array(range(BITS * BITS), pa.int32()), pa.array(sums.ravel())], ["cell", "n"])

    sums = np.zeros(BITS * BITS)
    for row in prints.select("print").mapInArrow(together, "cell int, n double").groupBy("cell").agg(
            F.sum("n").alias("n")).collect():
        sums[row.cell] = row.n
    return prints.count(), sums.reshape(BITS, BITS)


def correlated_partitions(total: int, together: np.ndarray, parts: int) -> list[list[int]]:
    """Cut the bits into ``parts`` partitions of about equal width, each grown from its most correlated bits."""
    share = np.diag(together) / max(total, 1)
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-12))
    correlation = np.abs(together / max(total, 1) - np.outer(share, share)) / np.outer(spread, spread)
    np.fill_diagonal(correlation, 0)
    left, out = set(range(BITS)), []
    for part in range(parts):
        width = len(left) // (parts - part)
        group = [max(left, key=lambda b: correlation[b, sorted(left)].sum())]
        left.remove(group[0])
        while len(group) < width:
            group.append(max(left, key=lambda b: correlation[b, group].sum()))
            left.remove(group[-1])
        out.append(sorted(group))
    return out


def signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def mask_of(bits: list[int]) -> int:
    return signed(sum(1 << b for b in bits))


def crowding(prints: DataFrame, partitions: list[list[int]]) -> list[float]:
    """For each partition, the number of pairs of fingerprints that agree on all of its bits."""
    keys = F.array(*[F.struct(F.lit(i).alias("part"), F.col("print").bitwiseAND(F.lit(mask_of(bits))).alias("value"))
                     for i, bits in enumerate(partitions)])
    counts = prints.select(F.explode(keys).alias("key")).groupBy("key").count()
    pairs = {r.part: r.pairs for r in counts.groupBy("key.part").agg(
        F.sum(F.col("count").cast("double") * (F.col("count") - 1) / 2).alias("pairs")).collect()}
    return [pairs.get(i, 0.0) for i in range(len(partitions))]


@dataclass(frozen=True)
class Probe:
    """Look for fingerprints that differ in at most ``threshold`` of these bits."""
    bits: tuple[int, ...]
    threshold: int

    def keys(self, radius: int) -> Column:
        """The fingerprint's own value on these bits and all values within ``radius`` flips of it."""
        own = F.col("print").bitwiseAND(F.lit(mask_of(list(self.bits))))
        flips = [mask_of(list(c)) for r in range(radius + 1) for c in combinations(self.bits, r)]
        return F.transform(F.array(*map(F.lit, flips)), lambda flip: own.bitwiseXOR(flip))


def allocate_thresholds(partitions: list[list[int]], pairs: list[float], total: int, share: np.ndarray,
                        distance: int) -> tuple[float, list[Probe]]:
    """The cheapest thresholds that miss no pair within ``distance``, and their estimated cost in rows.

    A partition's cost is the keys it makes plus the candidates they find.
    Pairs that differ in some bits of it are estimated from those that agree
    and from how often each bit differs.  A threshold of -1 skips a partition.
    """
    agree = share ** 2 + (1 - share) ** 2

    def cost(i: int, threshold: int) -> float:
        if threshold < 0:
            return 0.0
        bits = partitions[i]
        odds = [(1 - agree[b]) / agree[b] for b in bits]
        equal = max(pairs[i], total * (total - 1) / 2 * prod(agree[b] for b in bits))
        within = [1.0, sum(odds), (sum(odds) ** 2 - sum(o * o for o in odds)) / 2]
        reach = sum(within[:threshold + 1]) * within[-1] ** max(0, threshold - 2)
        keys = sum(len(bits) ** r for r in (threshold // 2, threshold - threshold // 2))
        return total * keys + equal * reach

    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for i in range(len(partitions)):
        step: dict[int, tuple[float, list[int]]] = {}
        for spent, (so_far, chosen) in best.items():
            for threshold in range(-1, distance + 1):
                option = (so_far + cost(i, threshold), [*chosen, threshold])
                step[spent + threshold] = min(step.get(spent + threshold, option), option)
        best = step
    price, thresholds = best[distance - len(partitions) + 1]
    return price, [Probe(tuple(bits), t) for bits, t in zip(partitions, thresholds) if t >= 0]


def plan_probes(prints: DataFrame, distance: int = DISTANCE) -> list[Probe]:
    """Compare one to three partitions.

    A single partition of all bits makes many keys but few share one, however
    the data cluster, so crowded data fall back on it.
    """
    total, together = bit_statistics(prints)
    cuts = [correlated_partitions(total, together, parts) for parts in range(1, MOST_PARTITIONS + 1)]
    pairs = iter(crowding(prints, [bits for cut in cuts for bits in cut]))
    share = np.diag(together) / max(total, 1)
    plans = [allocate_thresholds(cut, [next(pairs) for _ in cut], total, share, distance) for cut in cuts]
    return min(plans, key=lambda plan: plan[0])[1]


def probe_keys(probe: Probe, number: int, radius: int) -> Column:
    return F.transform(probe.keys(radius), lambda value: F.struct(F.lit(number).alias("probe"), value.alias("value")))


def close_prints(prints: DataFrame, distance: int = DISTANCE) -> DataFrame:
    """All pairs (low, high) of distinct fingerprints that differ in at most ``distance`` bits.

    Half of a probe's threshold is spent on either side, so that no side makes
    more keys than it must.
    """
    probes = plan_probes(prints, distance)
    low = F.concat(*[probe_keys(p, i, p.threshold // 2) for i, p in enumerate(probes)])
    high = F.concat(*[probe_keys(p, i, p.threshold - p.threshold // 2) for i, p in enumerate(probes)])
    met = prints.select(F.col("print").alias("low"), F.explode(low).alias("key")).join(
        prints.select(F.col("print").alias("high"), F.explode(high).alias("key")), "key")
    close = F.bit_count(F.col("low").bitwiseXOR(F.col("high"))) <= distance
    return met.where((F.col("low") < F.col("high")) & close).select("low", "high").distinct()


def smallest_in_group(documents: DataFrame, distance: int = DISTANCE) -> DataFrame:
    """For each ``print``, the ``smallest`` key of any document linked to it, however indirectly.

    ``documents`` has ``print`` and ``key``.  Exact copies share a fingerprint
    and so count as one from the start.
    """
    by_print = documents.groupBy("print").agg(F.min("key").alias("key"))
    links = materialize(close_prints(by_print.select("print"), distance), "near-duplicate links")
    hubs = links.select(F.col("high").alias("print"), F.col("low").alias("hub")).union(
        links.select(F.col("low").alias("print"), F.col("low").alias("hub"))).distinct()
    linked = connected_components(hubs, "print", "hub", include_isolated=False)
    grouped = by_print.join(linked, "print", "left").withColumn("component", F.coalesce("component", "print"))
    return grouped.join(grouped.groupBy("component").agg(F.min("key").alias("smallest")), "component").select(
        "print", "smallest")


def drop_near_duplicates(df: DataFrame, text: str = "text", order: str = "doc_id", shingle: int = SHINGLE,
                         distance: int = DISTANCE) -> DataFrame:
    """Keep one row of each group of near duplicates: the one with the smallest ``order`` (NULL last).

    NULL texts and texts without words form one group.  Of rows that repeat in
    every column one is kept.
    """
    digest = free_name(df, "_digest")
    rows = df.withColumn(digest, row_hash(df))
    key = F.struct(F.col(order).isNull(), F.col(order), F.col(digest))
    prints = materialize(rows.select(simhash(F.col(text), shingle).alias("print"), key.alias("key")), "fingerprints")
    kept = smallest_in_group(prints, distance).select(F.col("smallest")[digest].alias(digest)).distinct()
    return rows.join(kept, digest, "left_semi").dropDuplicates([digest]).drop(digest)


def near_duplicates_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with its fingerprint and the smallest document id of its group of near duplicates."""
    documents = read_table(spark, source_dir, "documents")
    prints = materialize(documents.select(F.col("doc_id").alias("key"), simhash(F.col("text")).alias("print")),
                         "fingerprints")
    return prints.join(smallest_in_group(prints), "print").select(
        F.col("key").alias("doc_id"), F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"),
        F.col("smallest").alias("component_id"))
