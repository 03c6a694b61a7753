"""Hard negatives for contrastive training: rows of another label that score almost as high as a positive.

A row's score is its inner product with an anchor.  An anchor's positives are
the best rows of its own label, and each positive asks for the best rows of
other labels in a window of scores below its own.  These windows overlap, so
the positives' upper limits cut the scores into disjoint slots.  One pass over
the rows keeps the best few in every slot, in each task and then overall.  Going
down from a positive's own slot, the slots together hold the best rows below its
upper limit, whatever the other windows are.

Anchors are a stated query set, compared with all rows in blocks of bounded
size.  Only a block of anchors is ever sent to the tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sentinela.session import scratch_dir

POSITIVES, NEGATIVES = 5, 3
#: A negative scores at least LOWEST and at most HIGHEST percent of its positive.
LOWEST, HIGHEST = 50, 95
SCALE = 256
ANCHOR_BLOCK = 4096
CHUNK = 1024
BEST = "anchor long, slot int, score long, id long"
MINED = ("anchor_id long, positive_id long, rank int, negative_id long, positive_score long, "
         "negative_score long")


def usable(vectors: DataFrame, key: str, vector: str, label: str) -> DataFrame:
    """(id, label, vector) of the rows that take part: no NULL anywhere, and all components finite."""
    finite = F.forall(F.col(vector), lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    return vectors.where(F.col(key).isNotNull() & F.col(label).isNotNull() & F.coalesce(finite, F.lit(False))).select(
        F.col(key).cast("long").alias("id"), F.xxhash64(label).alias("label"),
        F.col(vector).cast("array<double>").alias("vector"))


def matrix(column: pa.ListArray, width: int, scale: int) -> np.ndarray:
    """Vectors as rows of whole numbers: components times ``scale``, rounded down; short vectors end in zeros."""
    lengths = column.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(lengths), width))
    out[np.arange(width) < lengths[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return np.floor(out * scale)


def products(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Inner products; in single precision where that is exact."""
    most = np.linalg.norm(anchors, axis=1).max(initial=0) * np.linalg.norm(rows, axis=1).max(initial=0)
    kind = np.float32 if most < 2**23 else np.float64
    return anchors.astype(kind) @ rows.astype(kind).T


class Best:
    """The ``most`` best (score, id) of every anchor in one slot; among equal scores the smaller id is better."""

    def __init__(self, anchors: int, most: int):
        self.scores, self.ids = np.full((anchors, most), -np.inf), np.zeros((anchors, most), np.int64)

    def add(self, scores: np.ndarray, allowed: np.ndarray, ids: np.ndarray) -> None:
        most = self.scores.shape[1]
        allowed &= scores >= self.scores[:, -1:].astype(scores.dtype)
        if np.count_nonzero(allowed) > 4 * self.scores.size and scores.shape[1] > most:
            # Mostly the first rows of a task: find the best scores before sorting out ties.
            allowed &= scores >= np.partition(np.where(allowed, scores, -np.inf), -most, axis=1)[:, -most, None]
        anchor, row = np.nonzero(allowed)
        if not len(anchor):
            return
        touched, at = np.unique(anchor, return_inverse=True)
        owner = np.append(np.repeat(np.arange(len(touched)), most), at)
        score = np.append(self.scores[touched].ravel(), scores[anchor, row])
        found = np.append(self.ids[touched].ravel(), ids[row])
        order = np.lexsort((found, -score, owner))
        starts = np.searchsorted(owner[order], np.arange(len(touched)))
        kept = order[starts[:, None] + np.arange(most)]
        self.scores[touched], self.ids[touched] = score[kept], found[kept]


def best_in_slots(rows: DataFrame, anchors: dict[str, np.ndarray], limits: np.ndarray, same_label: bool, most: int,
                  scale: int) -> DataFrame:
    """The ``most`` best rows of each anchor in each of its slots, as (anchor, slot, score, id).

    ``limits`` has one row per anchor: its slots' upper limits, falling.  A slot
    ends where the next one begins.
    """
    ids, labels, vectors = anchors["id"], anchors["label"], anchors["vector"]
    floors = np.append(limits[:, 1:], np.full((len(limits), 1), -np.inf), axis=1)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slots = [Best(len(ids), most) for _ in range(limits.shape[1])]
        for batch in batches:
            for start in range(0, batch.num_rows, CHUNK):
                part = batch.slice(start, CHUNK)
                row_ids, row_labels = (part.column(c).to_numpy() for c in ("id", "label"))
                scores = products(vectors, matrix(part.column("vector"), vectors.shape[1], scale))
                allowed = (labels[:, None] == row_labels) == same_label
                if same_label:
                    allowed &= ids[:, None] != row_ids
                upper, lower = limits.astype(scores.dtype), floors.astype(scores.dtype)
                for slot, best in enumerate(slots):
                    best.add(scores, allowed & (scores <= upper[:, slot, None]) & (scores > lower[:, slot, None]), row_ids)
        for slot, best in enumerate(slots):
            anchor, place = np.nonzero(best.scores > -np.inf)
            yield pa.record_batch([pa.array(anchor), pa.array(np.full(len(anchor), slot, np.int32)),
                                   pa.array(best.scores[anchor, place].astype(np.int64)),
                                   pa.array(best.ids[anchor, place])], ["anchor", "slot", "score", "id"])
    found = rows.mapInArrow(search, BEST)
    ranked = Window.partitionBy("anchor", "slot").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= most)


def windows(positives: DataFrame, slots: DataFrame, negatives: int, lowest: int) -> DataFrame:
    """For each of the ``positives`` (anchor, anchor_id, slot, score, id), the best rows from its slot downwards that reach its lower limit."""
    held = slots.groupBy("anchor").agg(F.array_sort(F.collect_list(F.struct(
        "slot", (-F.col("score")).alias("below"), "id"))).alias("held"))
    from_slot = F.slice(F.filter("held", lambda row: row["slot"] >= F.col("slot")), 1, negatives)
    near = F.filter(from_slot, lambda row: -100 * row["below"] >= lowest * F.col("score"))
    return positives.join(held, "anchor").select(
        "anchor_id", F.col("id").alias("positive_id"), F.col("score").alias("positive_score"),
        F.posexplode(near).alias("place", "row")).select(
        "anchor_id", "positive_id", (F.col("place") + 1).alias("rank"), F.col("row.id").alias("negative_id"),
        "positive_score", (-F.col("row.below")).alias("negative_score"))


def mine_block(rows: DataFrame, anchors: dict[str, np.ndarray], positives: int, negatives: int, lowest: int,
               highest: int, scale: int) -> DataFrame:
    """The hard negatives of one block of anchors."""
    count = len(anchors["id"])
    best = best_in_slots(rows, anchors, np.full((count, 1), np.inf), True, positives, scale).toPandas()
    best["upper"] = best["score"] * highest // 100
    best["slot"] = best.groupby("anchor")["upper"].rank(method="dense", ascending=False).astype("int32") - 1
    limits = np.full((count, positives), -np.inf)
    limits[best["anchor"], best["slot"]] = best["upper"]
    best["anchor_id"] = anchors["id"][best["anchor"]]
    wanted = rows.sparkSession.createDataFrame(
        pa.Table.from_pandas(best[["anchor", "anchor_id", "slot", "score", "id"]], preserve_index=False))
    return windows(wanted, best_in_slots(rows, anchors, limits, False, negatives, scale), negatives, lowest)


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, key: str = "vec_id", vector: str = "embedding",
                        label: str = "label", positives: int = POSITIVES, negatives: int = NEGATIVES,
                        lowest: int = LOWEST, highest: int = HIGHEST, scale: int = SCALE) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for all anchors.

    Rows with a NULL key, label or vector, or with a component that is NULL or
    not finite, take no part.  Components are multiplied by ``scale`` and
    rounded down; vectors shorter than others end in zeros.  Among equal scores
    the smaller key comes first.  An anchor is never its own positive.  Scores
    are exact below 2^53.  Results go under the session's checkpoint folder.
    """
    spark, folder = vectors.sparkSession, scratch_dir(vectors.sparkSession, "negatives")
    rows = usable(vectors, key, vector, label)
    asking = usable(vectors.where(is_anchor), key, vector, label).dropDuplicates()
    count = asking.count()
    if not count:
        return spark.createDataFrame([], MINED)
    blocks = count * 2 // ANCHOR_BLOCK + 1
    asking.withColumn("block", F.pmod(F.xxhash64("id", "label", "vector"), F.lit(blocks))).write.parquet(f"{folder}/anchors")
    width = rows.agg(F.coalesce(F.max(F.size("vector")), F.lit(0))).first()[0]
    for block in range(blocks):
        table = spark.read.parquet(f"{folder}/anchors").where(F.col("block") == block).toArrow()
        if table.num_rows:
            anchors = {c: table.column(c).to_numpy() for c in ("id", "label")}
            anchors["vector"] = matrix(table.column("vector").combine_chunks(), width, scale)
            mine_block(rows, anchors, positives, negatives, lowest, highest, scale).write.mode("append").parquet(
                f"{folder}/mined")
    return spark.read.schema(MINED).parquet(f"{folder}/mined")
