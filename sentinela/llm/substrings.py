"""Remove passages that already stand in an earlier document.

A passage counts when fifty consecutive words repeat.  Documents are cut into
pieces: neighbouring windows of fifty words that share an anchor, the run of
words with the smallest hash among them.  Equal windows always share their
anchor, so repeats can only lie among pieces with the same anchor.  Equal
pieces need only their hash.  Pieces that share an anchor but differ, as at the
edges of a copied passage, go to shards by anchor; each shard builds a
compressed FM-index of them and searches it backwards for every window.  An
anchor shared by very many different pieces would overfill its shard, so those
windows are grouped by hash instead, which Spark spreads over many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentinela.llm.columns import text_of
from sentinela.llm.fm_index import FMIndex
from sentinela.operators.crowded import join_crowded
from sentinela.plans.extract import read_table
from sentinela.session import scratch_dir

LENGTH = 50
ANCHOR = 20
SHARD_PIECES = 20_000
CROWDED = 5_000
MOST_CODES = 1 << 20
FACTOR = 0x9E3779B97F4A7C15
BLANKS = bytes.maketrans(b"\t\n\x0b\x0c\r", b" " * 5)
LAST = (1 << 63) - 1


class WordCodes(dict):
    """A 64-bit hash per word, remembered for as long as there is room."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= MOST_CODES:
            self.clear()
        self[word] = code = xxhash.xxh64_intdigest(word)
        return code

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def split_words(text: bytes) -> list[bytes]:
    return [word for word in text.translate(BLANKS).split(b" ") if word]


def run_hashes(codes: np.ndarray, length: int) -> np.ndarray:
    """A hash of each run of ``length`` codes, put together from runs of powers of two."""
    part, width, out, done = codes, 1, np.zeros(max(0, len(codes) - length + 1), np.uint64), 0
    while length - done:
        if length & width:
            out = out * np.uint64(pow(FACTOR, width, 1 << 64)) + part[done:done + len(out)]
            done += width
        part = part[:max(0, len(part) - width)] * np.uint64(pow(FACTOR, width, 1 << 64)) + part[width:]
        width *= 2
    out = (out ^ (out >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return out ^ (out >> np.uint64(29))


def cut_pieces(codes: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Pieces as arrays: anchor, digest, position of the first window, number of windows.

    A piece has fewer windows than a window has words, so its first and last
    window cover all of it and their hashes tell pieces apart.
    """
    anchor = min(ANCHOR, length)
    windows = run_hashes(codes, length)
    if not len(windows):
        return (np.zeros(0, np.int64),) * 4
    grams = run_hashes(codes, anchor)
    nearest = np.arange(len(windows)) + sliding_window_view(grams, length - anchor + 1).argmin(1)
    first = np.flatnonzero(np.concatenate([[True], nearest[1:] != nearest[:-1]]))
    count = np.diff(np.append(first, len(windows)))
    digest = windows[first] * np.uint64(FACTOR) + windows[first + count - 1] + count.astype(np.uint64)
    return grams[nearest[first]].view(np.int64), digest.view(np.int64), first, count


def find_pieces(texts: DataFrame, length: int) -> DataFrame:
    """The pieces of each text (``row``, ``doc``, ``text``)."""
    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = WordCodes()
        for batch in batches:
            row, doc = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(2))
            cut = [cut_pieces(codes.of(split_words(text.as_py())), length) for text in batch.column(2)]
            times = [len(c[0]) for c in cut]
            columns = [np.repeat(row, times), np.repeat(doc, times), *map(np.concatenate, zip(*cut))]
            if len(batch):
                yield pa.record_batch([pa.array(c) for c in columns], ["row", "doc", "anchor", "digest", "at", "windows"])
    return texts.mapInArrow(pieces, "row bigint, doc bigint, anchor bigint, digest bigint, at bigint, windows bigint")


def read_pieces(texts: DataFrame, pieces: DataFrame) -> DataFrame:
    """Add the word codes to pieces (``row``, ``doc``, ``anchor``, ``at``, ``windows``), read from the texts again."""
    by_row = pieces.groupBy("row").agg(F.collect_list(F.struct("anchor", "at", "size", "crowded")).alias("pieces"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = WordCodes()
        kind = pa.schema([("row", pa.int64()), ("doc", pa.int64()), ("anchor", pa.int64()), ("at", pa.int64()),
                          ("crowded", pa.bool_()), ("words", pa.list_(pa.int64()))])
        for batch in batches:
            for row, doc, text, wanted in zip(*[column for column in batch.columns]):
                words = codes.of(split_words(text.as_py())).view(np.int64)
                yield pa.RecordBatch.from_pylist([
                    {"row": row.as_py(), "doc": doc.as_py(), "anchor": p["anchor"], "at": p["at"],
                     "crowded": p["crowded"], "words": words[p["at"]:p["at"] + p["size"]]} for p in wanted.as_py()], kind)

    return texts.join(by_row, "row").select("row", "doc", "text", "pieces").mapInArrow(
        read, "row bigint, doc bigint, anchor bigint, at bigint, crowded boolean, words array<bigint>")


def search_shard(table: pa.Table, length: int) -> pa.Table:
    """Index the pieces of one shard and find their windows that stand in an earlier document."""
    row, doc, at = (table[name].to_numpy() for name in ("row", "doc", "at"))
    lists = table["words"].combine_chunks()
    sizes = lists.value_lengths().to_numpy().astype(np.int64)
    known, symbols = np.unique(lists.flatten().to_numpy(), return_inverse=True)
    piece = np.repeat(np.arange(len(sizes)), sizes)
    # Each piece is followed by a 0, which no window contains.
    text = np.zeros(len(symbols) + len(sizes), np.int64)
    text[np.arange(len(symbols)) + piece] = symbols + 1
    owner = np.repeat(np.arange(len(sizes)), sizes + 1)
    begin = np.cumsum(sizes + 1) - sizes - 1
    within = np.arange(len(text)) - begin[owner]
    ends = np.flatnonzero((within >= length) & (within <= sizes[owner]))
    index = FMIndex(text, len(known) + 1, length)
    found, low, high = index.repeats(ends, length)
    if len(found):
        ranges, which = np.unique(low, return_inverse=True)
        upto = np.zeros_like(ranges)
        upto[which] = high
        docs = np.append(doc[owner[index.suffixes]], LAST)
        earliest = np.minimum.reduceat(docs, np.stack([ranges, upto], 1).ravel())[::2][which]
        found = found[earliest < doc[owner[ends[found]]]]
    hit = ends[found]
    # Neighbouring windows make one span.
    new = np.flatnonzero(np.concatenate([[True], np.diff(hit) != 1])) if len(hit) else hit
    last = np.append(new[1:], len(hit)) - 1 if len(hit) else hit
    own = owner[hit[new]]
    shift = at[own] - begin[own]
    return pa.table({"row": row[own], "first": hit[new] - length + shift, "last": hit[last] - 1 + shift})


def repeated_spans(texts: DataFrame, length: int = LENGTH) -> DataFrame:
    """Spans of words (``row``, ``first``, ``last``) that repeat an earlier document, for texts by ``row`` and ``doc``."""
    spark = texts.sparkSession
    folder = scratch_dir(spark, "pieces")
    # Cutting texts costs more than reading the pieces again.
    find_pieces(texts, length).write.parquet(f"{folder}/all")
    pieces = spark.read.parquet(f"{folder}/all")
    shared = pieces.groupBy("anchor").agg(F.min("doc").alias("low"), F.max("doc").alias("high")).where("low < high")
    join_crowded(pieces, shared.select("anchor"), "anchor", "left_semi").write.parquet(f"{folder}/shared")
    pieces = spark.read.parquet(f"{folder}/shared")

    kinds = pieces.groupBy("digest").agg(F.min("doc").alias("earliest"), F.first("anchor").alias("anchor"))
    seen = join_crowded(pieces, kinds.select("digest", "earliest"), "digest")
    copies = seen.where("doc > earliest").select("row", F.col("at").alias("first"),
                                                 (F.col("at") + F.col("windows") + length - 2).alias("last"))
    mixed = kinds.groupBy("anchor").agg(F.count(F.lit(1)).alias("kinds")).where("kinds > 1")
    originals = join_crowded(seen.where("doc = earliest"), mixed, "anchor").select(
        "row", "anchor", "at", (F.col("windows") + length - 1).alias("size"), (F.col("kinds") > CROWDED).alias("crowded"))
    read_pieces(texts, originals).write.parquet(f"{folder}/differing")
    differing = spark.read.parquet(f"{folder}/differing")

    shards = differing.count() // SHARD_PIECES + 1
    searched = differing.where("NOT crowded").withColumn("shard", F.pmod("anchor", F.lit(shards))).groupBy(
        "shard").applyInArrow(lambda table: search_shard(table, length), "row bigint, first bigint, last bigint")
    runs = F.transform(F.sequence(F.lit(0), F.size("words") - length), lambda i: F.struct(
        (F.col("at") + i).alias("first"), F.xxhash64(F.slice("words", i + 1, length)).alias("window")))
    windows = differing.where("crowded").select("row", "doc", F.explode(runs).alias("run")).select("row", "doc", "run.*")
    earlier = windows.groupBy("window").agg(F.min("doc").alias("earliest"))
    grouped = windows.join(earlier, "window").where("doc > earliest").select(
        "row", "first", (F.col("first") + length - 1).alias("last"))
    return copies.union(searched).union(grouped)


def remove_repeats(df: DataFrame, text: str = "text", order: str = "doc_id", length: int = LENGTH) -> DataFrame:
    """Drop the words that repeat a document with a smaller ``order``; returns ``order``, n_words, n_removed and kept.

    ``kept`` holds the other words, joined by single spaces.  Repeats are judged
    on the input, not on what is left of it.  NULL texts have no words.  Rows
    without an ``order`` come last; rows that share one never remove words from
    each other.
    """
    rows = df.select(df[order], text_of(df[text]).cast("binary").alias("text")).select(
        F.xxhash64(order, "text").alias("row"), F.coalesce(F.col(order).cast("bigint"), F.lit(LAST)).alias("doc"),
        order, "text")
    spans = repeated_spans(rows.select("row", "doc", "text"), length).groupBy("row").agg(
        F.collect_list(F.struct("first", "last")).alias("spans"))

    @F.arrow_udf("n_words bigint, n_removed bigint, kept string")
    def strip(texts: pa.Array, removed: pa.Array) -> pa.Array:
        out = []
        for text, found in zip(texts, removed):
            words = split_words(text.as_py())
            keep = np.ones(len(words), bool)
            for span in found.as_py() or ():
                keep[span["first"]:span["last"] + 1] = False
            left = words if keep.all() else [words[i] for i in np.flatnonzero(keep)]
            out.append({"n_words": len(words), "n_removed": len(words) - len(left), "kept": b" ".join(left).decode()})
        return pa.array(out, pa.struct([("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept", pa.string())]))

    return rows.join(spans, "row", "left").select(order, strip("text", "spans").alias("result")).select(order, "result.*")


def repeated_passages_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document, how many words repeat an earlier document, and a digest of the words that are left."""
    return remove_repeats(read_table(spark, source_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
