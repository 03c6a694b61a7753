"""A Merkle manifest of a dataset: one digest for all rows, and for each row a proof that it belongs to them.

Rows are the leaves of one tree for each group, and the groups' roots are the
leaves of a last tree.  A node's digest is that of its children's digests, so a
changed, missing or moved row changes the root.

The trees are computed by time-forward processing: nodes are taken in the order
of their labels, children before parents, and a priority queue hands every
digest to the parent that needs it.  A second sweep runs backwards and hands
each node the siblings on its way to the root.  Spark's shuffle is the queue
between blocks of neighbouring nodes; within a block it is a heap.  Each round
of blocks leaves one node in thousands, so two or three rounds do for any table.
"""

from __future__ import annotations

import hashlib
from heapq import heappop, heappush
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sentinela.llm.columns import with_new
from sentinela.session import materialize

FANOUT = 2
#: Levels of a tree that one block covers; a block holds ``FANOUT ** BLOCK_LEVELS`` nodes at most.
BLOCK_LEVELS = 12
PROOF = "array<struct<before:string,after:string>>"


def row_digest(*columns: str | Column) -> Column:
    """SHA-256 over the values, each with its length in bytes before it; ``-`` stands for NULL."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def root_from(leaf: str | Column, proof: str | Column = "proof") -> Column:
    """The root to which a row's digest and its proof lead; it equals the manifest's root only for an unchanged row."""
    leaf, proof = (F.col(c) if isinstance(c, str) else c for c in (leaf, proof))
    return F.aggregate(proof, leaf, lambda digest, level: F.sha2(
        F.concat(level["before"], digest, level["after"]).cast("binary"), 256))


def proof_text(proof: str = "proof") -> Column:
    """All siblings' digests in one text, from the leaf's level to the root's, left to right."""
    return F.array_join(F.transform(proof, lambda level: F.concat(level["before"], level["after"])), "")


def sweep(digests: list[str], levels: int) -> tuple[str, list[tuple[tuple[int, int], list[str]]]]:
    """The digest ``levels`` above a block's nodes, and each inner node's label with its children's digests."""
    queue, inner = [(0, at, digest) for at, digest in enumerate(digests)], []
    while queue[0][0] < levels:
        level, parent, children = queue[0][0], queue[0][1] // FANOUT, []
        while queue and queue[0][0] == level and queue[0][1] // FANOUT == parent:
            children.append(heappop(queue)[2])
        inner.append(((level + 1, parent), children))
        heappush(queue, (level + 1, parent, hashlib.sha256("".join(children).encode()).hexdigest()))
    return queue[0][2], inner


def proofs(digests: list[str], levels: int, above: list[tuple[str, str]]) -> list[list[tuple[str, str]]]:
    """For each node of a block, its siblings (before, after) on every level up to the root."""
    suffixes = {(levels, 0): above}
    for (level, at), children in reversed(sweep(digests, levels)[1]):
        suffix = suffixes.pop((level, at))
        for slot in range(len(children)):
            sides = "".join(children[:slot]), "".join(children[slot + 1:])
            suffixes[level - 1, at * FANOUT + slot] = [sides, *suffix]
    return [suffixes[0, at] for at in range(len(digests))]


def levels_of(total: int) -> int:
    """Levels that a block adds: all of its own, or as many as lead to the root of a smaller tree."""
    levels = 0
    while levels < BLOCK_LEVELS and FANOUT ** levels < total:
        levels += 1
    return levels


def numbered(nodes: DataFrame, order: list[str]) -> DataFrame:
    """Add each node's place ``at`` in its ``tree`` and the tree's size ``total``, without gathering a tree in one task."""
    ranged = nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    # Bounds are drawn from a sample, so rows and counts must come from one stored partitioning.
    placed = materialize(ranged.withColumn("_row", F.monotonically_increasing_id()), "ordered nodes")
    placed = placed.withColumn("_part", F.shiftright("_row", 33))
    parts = placed.groupBy("tree", "_part").agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_rows"))
    tree = Window.partitionBy("tree")
    before = F.sum("_rows").over(tree.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    starts = parts.select("tree", "_part", (F.coalesce(before, F.lit(0)) - F.col("_first")).alias("_shift"),
                          F.sum("_rows").over(tree).alias("total"))
    return placed.join(starts, ["tree", "_part"]).withColumn("at", F.col("_row") + F.col("_shift")).drop(
        "_row", "_part", "_shift")


def in_order(table: pa.Table) -> tuple[pa.Table, list[str], int]:
    table = table.sort_by("at")
    return table, table.column("digest").to_pylist(), levels_of(table.column("total")[0].as_py())


def blocks(nodes: DataFrame) -> DataFrame:
    return nodes.withColumn("block", F.floor(F.col("at") / FANOUT ** BLOCK_LEVELS))


def with_proofs(nodes: DataFrame, above: DataFrame) -> DataFrame:
    """Add ``proof`` and ``subroot`` to nodes, from those of the nodes ``above`` that stand for their blocks."""
    rows = blocks(nodes)

    def proved(block: pa.Table, parent: pa.Table) -> pa.Table:
        block, digests, levels = in_order(block)
        suffix = [(level["before"], level["after"]) for level in parent.column("proof")[0].as_py()]
        found = proofs(digests, levels, suffix)
        ends = pa.array(accumulate(map(len, found), initial=0), pa.int32())
        sides = [pa.array([level[side] for proof in found for level in proof], pa.string()) for side in (0, 1)]
        column = pa.ListArray.from_arrays(ends, pa.StructArray.from_arrays(sides, ["before", "after"]))
        subroot = pa.repeat(parent.column("subroot")[0], len(found))
        return block.append_column("proof", column).append_column("subroot", subroot)
    parents = above.select("tree", F.col("at").alias("block"), "proof", "subroot")
    schema = StructType([*rows.schema.fields, *above.select("proof", "subroot").schema.fields])
    return rows.groupBy("tree", "block").cogroup(parents.groupBy("tree", "block")).applyInArrow(
        proved, schema).drop("block")


def rounds(nodes: DataFrame) -> list[DataFrame]:
    """The nodes of every round of blocks, from the given ones to the trees' roots."""
    def climbed(table: pa.Table) -> pa.Table:
        table, digests, levels = in_order(table)
        first, size = table.slice(0, 1), FANOUT ** BLOCK_LEVELS
        return pa.table({"tree": first.column("tree"), "at": first.column("block"), "digest": [sweep(digests, levels)[0]],
                         "total": [-(-first.column("total")[0].as_py() // size)]})
    found = [nodes]
    while not found[-1].where("total > 1").isEmpty():
        narrow = blocks(found[-1].select("tree", "at", "digest", "total"))
        found.append(materialize(narrow.groupBy("tree", "block").applyInArrow(
            climbed, "tree string, at long, digest string, total long"), "block roots"))
    return found


def build_manifest(df: DataFrame, group: str = "lang", order: str = "doc_id", leaf: str = "leaf") -> DataFrame:
    """Add ``subroot`` (the root of the row's group), ``root`` and ``proof`` to rows that have a digest ``leaf``.

    Leaves stand in ascending ``order`` (NULL first; equal ones by digest), and
    groups in that of their names' bytes (NULL first).  A node without a
    neighbour is hashed alone.  ``df`` should hold only narrow columns, as
    rows are sorted and exchanged.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    leaves = materialize(df.select(F.struct("*").alias("row"), tree.alias("tree"), F.col(order).alias("place"),
                                   F.col(leaf).alias("digest")), "leaves")
    trees = rounds(numbered(leaves, ["place", "digest"]).drop("place"))
    tops = trees[-1].select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest")
    last = rounds(numbered(tops, ["name"]))
    root = last[-1].first()

    above = last[-1].select("*", F.array().cast(PROOF).alias("proof"), F.col("digest").alias("subroot"))
    for nodes in reversed(last[:-1]):
        above = with_proofs(nodes, above)
    above = above.select(F.col("name").alias("tree"), F.lit(0).cast("long").alias("at"), "proof",
                         F.col("digest").alias("subroot"))
    for nodes in reversed(trees):
        above = with_proofs(nodes, above)
    return with_new(above.select("row.*", F.struct("proof", "subroot").alias("_found")), subroot=F.col("_found.subroot"),
                    root=F.lit(root and root.digest).cast("string"), proof=F.col("_found.proof")).drop("_found")
