"""Link documents whose sets of word n-grams are alike (Jaccard similarity), with a prefix-tree join.

An n-gram is a 64-bit hash, and the numeric order of the hashes is the global
order of n-grams.  Sets that may be alike meet in a group.  There they stand
in a prefix tree, so that sets with a common beginning share one path.  A
search walks the tree with the overlap found so far and leaves every branch
whose remaining length cannot reach the threshold any more.  Branches that hold
only documents already linked to the searching one are left too, so a large
group of near copies costs little more than one comparison each.

Two sets are alike only if they differ in few n-grams.  Cutting the n-grams
into more parts than that leaves some part equal in both, so documents meet by
the sums of their parts: no pair is missed, and a passage that many documents
share does not bring them together.

Equal sets count as one from the start.  Texts that are NULL or have no words
have an empty set, which is linked with nothing, not even another empty set.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sentinela.llm.columns import LOWER, UPPER, text_of
from sentinela.operators.graph import connected_components
from sentinela.plans.extract import read_table
from sentinela.session import scratch_dir, materialize

WORDS = 4
PERCENT = 85
BAND_GROWTH = 1.5
#: n-grams that a task compares, about; a group of more than a block is cut into blocks.
TASK_TOKENS = 1_000_000
BLOCK_TOKENS = 1_000_000
SEEN = 100_000
FOLDED = bytes.maketrans((UPPER + "\t\n\x0b\x0c\r").encode(), (LOWER + " " * 5).encode())
ODD, MIX = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)
HALF = np.uint64(32)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit number."""
    values = (values ^ (values >> HALF)) * MIX
    return (values ^ (values >> HALF)) * MIX


def ngram_set(text: bytes, words: int = WORDS) -> np.ndarray:
    """The sorted hashes of a text's distinct word n-grams; a shorter text is one n-gram."""
    found = text.translate(FOLDED).split()
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, found), np.uint64, len(found))
    if not len(hashes):
        return hashes
    length = min(words, len(hashes))
    rolled = np.zeros(len(hashes) - length + 1, np.uint64)
    for offset in range(length):
        rolled = rolled * ODD + hashes[offset:offset + len(rolled)]
    return np.unique(mixed(rolled))


def most_different(a: int, b: int, percent: int) -> int:
    """How many n-grams may be in only one of two alike sets of these sizes."""
    return (a + b) * (100 - percent) // (100 + percent)


def meeting_keys(tokens: np.ndarray, percent: int = PERCENT) -> np.ndarray:
    """Keys of which two alike, unequal sets share at least one.

    Sizes are cut into bands.  A set belongs to its own band and to that of the
    largest set it may be like, so both sides of a pair meet in the larger
    one's band.  A band's number of parts exceeds the most n-grams in which a
    pair may differ by ``spare``, so that many parts are equal.  Parts without
    n-grams say nothing; only a set with ``spare`` of them or more has keys for
    those too, as only two such sets can lack another equal part.
    """
    size, keys = len(tokens), []
    largest = size * 100 // percent
    if not most_different(size, largest, percent):
        return np.empty(0, np.uint64)
    band, top = 0, 8
    while top < size:
        band, top = band + 1, int(top * BAND_GROWTH)
    while True:
        differences = most_different(top, top, percent)
        spare = 2 + differences // 16
        sums = np.zeros(differences + spare, np.uint64)
        np.add.at(sums, (tokens % np.uint64(len(sums))).astype(np.int64), mixed(tokens))
        part = np.arange(len(sums), dtype=np.uint64) + np.uint64(band << 40)
        empty = sums == 0
        chosen = slice(None) if empty.sum() >= spare else ~empty
        keys.append(mixed(sums + mixed(part + ODD))[chosen])
        if top >= largest:
            return np.concatenate(keys)
        band, top = band + 1, int(top * BAND_GROWTH)


class Branch:
    """A run of n-grams in the prefix tree, with the sizes of the sets below it.

    ``one`` is any set below while all of them are linked together, else None.
    """
    __slots__ = ("run", "below", "least", "most", "one", "depth")

    def __init__(self, run: np.ndarray, depth: int, size: int, one: int | None):
        self.run, self.depth, self.least, self.most, self.one = run, depth, size, size, one
        self.below: dict[int, Branch] = {}


class PrefixTree:
    """Sets of n-grams in global order; ``group`` tells which of them are linked, however indirectly."""

    END = np.array([2**64 - 1], np.uint64)

    def __init__(self, percent: int):
        self.percent, self.root, self.group = percent, Branch(self.END[:0], 0, 0, None), {}

    def find(self, item: int) -> int:
        while self.group[item] != item:
            self.group[item] = self.group[self.group[item]]
            item = self.group[item]
        return item

    def link(self, a: int, b: int) -> None:
        a, b = self.find(a), self.find(b)
        self.group[max(a, b)] = min(a, b)

    def search(self, item: int, tokens: np.ndarray) -> None:
        """Link ``item`` to every group that holds a set like its own."""
        size, percent = len(tokens), self.percent
        stack = [(branch, 0, 0) for branch in self.root.below.values()]
        while stack:
            branch, overlap, passed = stack.pop()
            if branch.one is not None and self.find(branch.one) == self.find(item):
                continue
            at = np.searchsorted(tokens, branch.run)
            hits = tokens[np.minimum(at, size - 1)] == branch.run
            overlap, passed = overlap + int(hits.sum()), int(at[-1]) + int(hits[-1])
            if not branch.below:
                if overlap * (100 + percent) >= percent * (size + branch.most):
                    self.link(branch.one, item)
                continue
            left = size - passed
            best = min(max(branch.depth + left, branch.least), branch.most)
            if (overlap + min(left, best - branch.depth)) * (100 + percent) < percent * (size + best):
                continue
            following = int(tokens[passed]) if left else -1
            stack += [(b, overlap, passed) for first, b in branch.below.items() if first != following]
            if following in branch.below:
                stack.append((branch.below[following], overlap, passed))

    def insert(self, item: int, tokens: np.ndarray) -> None:
        size, rest, branch = len(tokens), np.append(tokens, self.END), self.root
        while True:
            following = branch.below.get(int(rest[0]))
            if following is None:
                branch.below[int(rest[0])] = Branch(rest, size, size, item)
                return
            run = following.run
            differs = np.flatnonzero(run[:len(rest)] != rest[:len(run)])
            shared = int(differs[0]) if len(differs) else len(run)
            if shared < len(run):
                upper = Branch(run[:shared], following.depth - len(run) + shared + (not following.below), 0, following.one)
                upper.least, upper.most = following.least, following.most
                following.run = run[shared:]
                upper.below[int(run[shared])] = following
                branch.below[int(rest[0])] = following = upper
            if following.one is not None and self.find(following.one) != self.find(item):
                following.one = None
            following.least, following.most = min(following.least, size), max(following.most, size)
            branch, rest = following, rest[shared:]


def comparable_sets(sets: dict[int, np.ndarray], percent: int) -> dict[int, np.ndarray]:
    """The sets that may be like another one, those with the most common n-grams first.

    A set with too many n-grams of its own is like no other.  Without it, more
    n-grams have a single holder, so this repeats until no set is left out.
    Typical sets link most of a family, whose branches later searches then leave.
    """
    while len(sets) > 1:
        sizes = np.array([len(tokens) for tokens in sets.values()])
        _, which, counts = np.unique(np.concatenate(list(sets.values())), return_inverse=True, return_counts=True)
        holders, owner = counts[which], np.repeat(np.arange(len(sizes)), sizes)
        shared, ordered = np.bincount(owner[holders > 1], minlength=len(sizes)), np.sort(sizes)
        least = ordered[np.searchsorted(ordered, -(-sizes * percent // 100))]
        stays = shared * (100 + percent) >= percent * (sizes + least)
        if stays.all():
            typical = np.bincount(owner, holders, len(sizes)) / sizes
            items = list(sets)
            return {items[i]: sets[items[i]] for i in np.argsort(-typical, kind="stable")}
        sets = {item: tokens for (item, tokens), stay in zip(sets.items(), stays) if stay}
    return {}


def linked_sets(sets: dict[int, np.ndarray], groups: dict[int, int], percent: int = PERCENT) -> dict[int, int]:
    """The group of each set: one of its members.  ``groups`` names what is known to be linked already."""
    tree = PrefixTree(percent)
    first: dict[int, int] = {}
    for item in sets:
        tree.group[item] = item
        tree.link(item, first.setdefault(groups[item], item))
    for item, tokens in comparable_sets(sets, percent).items():
        tree.search(item, tokens)
        tree.insert(item, tokens)
    return {item: tree.find(item) for item in sets}


def profiles(documents: DataFrame, percent: int, words: int) -> DataFrame:
    """(row, key, size, node, keys) of (row, key, text): set size, the set's own hash, and where it meets others.

    A task gives the keys of equal sets once, so that copies are reduced before they are exchanged.
    """
    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            sizes, nodes, keys = [], [], []
            for text in batch.column("text"):
                tokens = ngram_set(text.as_py(), words)
                node = xxhash.xxh64_intdigest(tokens.tobytes())
                sizes.append(len(tokens))
                nodes.append(node)
                keys.append([] if node in seen else meeting_keys(tokens, percent).view(np.int64))
                if len(seen) >= SEEN:
                    seen.clear()
                seen.add(node)
            columns = [batch.column("row"), batch.column("key"), pa.array(sizes, pa.int64()),
                       pa.array(np.array(nodes, np.uint64).view(np.int64)), pa.array(keys, pa.list_(pa.int64()))]
            yield pa.record_batch(columns, ["row", "key", "size", "node", "keys"])
    kind = documents.schema["key"].dataType.simpleString()
    return documents.mapInArrow(profile, f"row long, key {kind}, size long, node long, keys array<long>")


def meeting_groups(profiled: DataFrame) -> DataFrame:
    """(node, hub): all sets with a common key meet at the smallest of them, their hub."""
    keys = profiled.select("node", F.explode("keys").alias("key"))
    ordered = Window.partitionBy("key").orderBy("node")
    met = keys.select("node", F.first("node").over(ordered).alias("hub"), F.lead("node").over(ordered).alias("next"))
    return met.where("hub != node or next != node").select("node", "hub").distinct()


def blocks_of(size: Column) -> Column:
    """How many blocks a group with this many n-grams takes."""
    return F.floor(size / BLOCK_TOKENS) + 1


def numbers_below(count: str) -> Column:
    return F.sequence(F.lit(0).cast("long"), F.col(count) - 1)


def compare(documents: DataFrame, members: DataFrame, folder: str, percent: int, words: int) -> DataFrame:
    """(node, root) for every set linked within a cell; sets of one group have the same root.

    ``members`` has (row, node, size, cell, known): rows to fetch from
    ``documents``, the cell in which to compare them, and the group to which
    they are known to belong.  Small cells share a task.
    """
    spark = documents.sparkSession
    members.write.parquet(f"{folder}/members")
    members = spark.read.parquet(f"{folder}/members")
    tasks = members.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0] // TASK_TOKENS + 1
    placed = members.withColumn("task", F.pmod(F.xxhash64("cell"), F.lit(tasks))).drop("size")

    def linked(table: pa.Table) -> pa.Table:
        cells: dict[str, tuple[dict, dict]] = {}
        for cell, node, known, text in zip(*[table.column(c) for c in ("cell", "node", "known", "text")]):
            sets, groups = cells.setdefault(cell.as_py(), ({}, {}))
            if node.as_py() not in sets:
                sets[node.as_py()], groups[node.as_py()] = ngram_set(text.as_py(), words), known.as_py()
        found = {pair for sets, groups in cells.values() for pair in linked_sets(sets, groups, percent).items()}
        shared = {root for node, root in found if node != root}
        pairs = [pair for pair in found if pair[1] in shared]
        return pa.table([pa.array([pair[i] for pair in pairs], pa.int64()) for i in (0, 1)], ["node", "root"])

    texts = documents.select("row", "text").join(placed, "row").drop("row")
    texts.groupBy("task").applyInArrow(linked, "node long, root long").write.parquet(f"{folder}/links")
    return spark.read.parquet(f"{folder}/links")


def alike_groups(documents: DataFrame, profiled: DataFrame, folder: str, percent: int, words: int) -> DataFrame:
    """(node, component) of every set that is linked to another.

    A group too large for a task is cut into blocks, each compared within and
    with the hub.  Sets that are not linked to the hub by then are compared with
    every block, so the blocks do not change the result.
    """
    one_row = profiled.groupBy("node").agg(F.min("row").alias("row"), F.min("size").alias("size"))
    members = materialize(meeting_groups(profiled).join(one_row, "node"), "groups of texts to compare")
    weights = members.groupBy("hub").agg(blocks_of(F.sum("size")).alias("blocks"))
    block = F.pmod(F.xxhash64("node"), F.col("blocks"))
    blocks = F.when(F.col("node") == F.col("hub"), numbers_below("blocks")).otherwise(F.array(block))
    first = members.join(weights, "hub").select("*", F.explode(blocks).alias("i")).select(
        "row", "node", "size", F.concat_ws(":", "hub", "i").alias("cell"), F.col("node").alias("known"))
    links = compare(documents, first, f"{folder}/within", percent, words)
    groups = connected_components(links, "node", "root", include_isolated=False)
    large = weights.where("blocks > 1")
    if large.isEmpty():
        return groups

    known = members.join(large, "hub").join(groups, "node", "left").withColumn("known", F.coalesce("component", "node"))
    centre = known.where("node = hub").select("hub", F.col("known").alias("centre"))
    strays = known.join(centre, "hub").where("known != centre")
    stray_blocks = strays.groupBy("hub").agg(blocks_of(F.sum("size")).alias("stray_blocks"))
    stray_block = F.pmod(F.xxhash64("node"), F.col("stray_blocks"))
    columns = ["row", "node", "size", "known", "hub"]
    everyone = known.join(stray_blocks, "hub").select(
        *columns, block.alias("i"), F.explode(numbers_below("stray_blocks")).alias("j"))
    apart = strays.join(stray_blocks, "hub").select(
        *columns, stray_block.alias("j"), F.explode(numbers_below("blocks")).alias("i"))
    second = everyone.unionByName(apart).withColumn("cell", F.concat_ws(":", "hub", "i", "j")).drop("hub", "i", "j")
    more = compare(documents, second, f"{folder}/between", percent, words)
    return connected_components(links.unionByName(more), "node", "root", include_isolated=False)


def link_alike(df: DataFrame, text: str = "text", key: str = "doc_id", percent: int = PERCENT,
               words: int = WORDS) -> DataFrame:
    """One row for each row of ``df``: its key, ``n_shingles`` and ``component_id``.

    ``n_shingles`` is the size of the text's n-gram set.  Texts are linked when
    ``100 * intersection >= percent * union``; ``component_id`` is the smallest
    key that links lead to, however indirectly, the row's own included.  NULL
    keys are passed over where another row is linked.  Intermediate results go
    under the session's checkpoint folder.
    """
    folder = scratch_dir(df.sparkSession, "alike")
    documents = df.select(F.xxhash64(key, text).alias("row"), F.col(key).alias("key"),
                          text_of(text).cast("binary").alias("text"))
    profiles(documents, percent, words).write.parquet(f"{folder}/profiles")
    profiled = df.sparkSession.read.parquet(f"{folder}/profiles")
    groups = alike_groups(documents, profiled, folder, percent, words)
    by_node = profiled.where("size > 0").groupBy("node").agg(F.min("key").alias("key"))
    grouped = by_node.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    least = grouped.groupBy("component").agg(F.min("key").alias("least"))
    smallest = grouped.join(least, "component").select("node", "least")
    rows = profiled.select("key", "size", "node").join(smallest, "node", "left")
    return rows.select(F.col("key").alias(key), F.col("size").alias("n_shingles"),
                       F.when(F.col("size") > 0, F.col("least")).otherwise(F.col("key")).alias("component_id"))


def alike_documents_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with the size of its set of word 4-grams and the smallest id linked to it."""
    return link_alike(read_table(spark, source_dir, "documents"))
