"""Score documents with a language model: a weighted backoff automaton.

A text is a sequence of words, a word a sequence of bytes, and both are read by
the same kind of automaton.  Its states are the runs of symbols that training
saw.  An arc reads the next symbol at its smoothed probability; where a state
has no arc for it, a failure arc leads to the next shorter run at the weight of
backing off.  So a word counts as likely or unlikely after the word before it,
and a new word by its spelling.  The probabilities of all words that can follow
a word add up to one.

Counts cover the whole corpus and grow with it, so no task holds them all.
Documents are stored in buckets of limited size.  A bucket sends the counts of
its runs, added up, to the parts that own them, and gets back the totals of
just these runs.  Distinct words do the same with their runs of bytes.  Runs
are named by 64-bit hashes.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sentinela.llm.columns import LOWER, UPPER, text_of
from sentinela.plans.extract import read_table
from sentinela.session import scratch_dir

#: The longest runs: of words in a text, and of bytes in a word.
WORD_ORDER, BYTE_ORDER = 2, 5
BUCKET_BYTES = 16 << 20
#: Symbols whose probabilities are computed together; more would only take more memory.
READ_AT_ONCE = 1 << 18
#: Added to every word's count by the baseline, which knows single words only.
BASE_SMOOTHING = 0.1
#: What follows a run is about as varied as this power of the run's count.
VARIETY = 0.8
MIX = np.uint64(0x9E3779B97F4A7C15)
FOLDED = bytes.maketrans((UPPER + "\t\n\x0b\x0c\r").encode(), (LOWER + " " * 5).encode())
COUNTS = "home bigint, part bigint, keys binary, counts binary, words binary"
TOTALS = "home bigint, part bigint, totals binary, places binary, words binary, size bigint, total bigint, length bigint"
CHANCES = "home bigint, part bigint, totals binary, chances binary"


def tokens(text: bytes) -> list[bytes]:
    """Lower-case words, then one end token, the empty word."""
    return [word for word in text.translate(FOLDED).split(b" ") if word] + [b""]


def squeeze(data: bytes) -> bytes:
    return len(data).to_bytes(8, "little") + pa.compress(data, "zstd", asbytes=True)


def unsqueeze(data: bytes) -> bytes:
    return pa.decompress(data[8:], int.from_bytes(data[:8], "little"), "zstd", asbytes=True)


def pack(numbers: np.ndarray) -> bytes:
    """Eight-byte numbers with bytes of equal weight side by side, where small numbers take little space."""
    return squeeze(np.ascontiguousarray(numbers.view(np.uint8).reshape(-1, 8).T).tobytes())


def unpack(data: bytes, kind: type) -> np.ndarray:
    plain = unsqueeze(data)
    return np.ascontiguousarray(np.frombuffer(plain, np.uint8).reshape(8, len(plain) // 8).T).view(kind).ravel()


def pack_words(words: list[bytes]) -> bytes:
    return squeeze(b" ".join(words))


def unpack_words(data: bytes) -> list[bytes]:
    return unsqueeze(data).split(b" ")


def pack_table(table: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
        out.write_table(table)
    return sink.getvalue().to_pybytes()


def unpack_all(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    return np.concatenate([np.empty(0, kind), *(unpack(data, kind) for data in column.to_pylist())])


def mixed(n: np.ndarray, spread: np.ndarray | int, lower: np.ndarray) -> np.ndarray:
    """log(n + spread * exp(lower)), also where exp(lower) is too small for a number."""
    with np.errstate(divide="ignore"):
        return np.logaddexp(np.log(n), np.log(spread) + lower)


class Runs:
    """The runs of up to ``order`` symbols that end at each place of some sequences.

    Every sequence ends with the same symbol, which also stands before its
    first one.  ``keys`` are the distinct runs in order of their hashes.
    """

    def __init__(self, symbols: np.ndarray, sizes: np.ndarray, order: int, shortest: int = 1):
        since = 1 + np.arange(len(symbols)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        self.at, hashes, key = [], [], symbols
        for length in range(1, order + 1):
            if length > 1:
                key = np.roll(key, 1) * MIX + symbols
            if length >= shortest:
                self.at.append(np.flatnonzero(since >= length - 1).astype(np.int32))
                hashes.append(key[self.at[-1]])
        del symbols, since, key
        # Like np.unique with its inverse, in less than half the memory: a long text has millions of runs.
        every = np.concatenate(hashes) if len(hashes) > 1 else hashes[0]
        del hashes
        order = np.argsort(every)
        every = every[order]
        first = np.concatenate([[True], every[1:] != every[:-1]])[:len(every)]
        self.keys = every[first]
        del every
        places = np.empty(len(order), np.int32)
        places[order] = np.cumsum(first, dtype=np.int32) - np.int32(1)
        self.places = np.split(places, np.cumsum([len(at) for at in self.at])[:-1])

    def counts(self, training: np.ndarray) -> np.ndarray:
        """How often each run ends at a place that ``training`` marks."""
        counts = np.zeros(len(self.keys), np.int64)
        for at, places in zip(self.at, self.places):
            counts += np.bincount(places[training[at]], minlength=len(counts))
        return counts

    def read(self, totals: np.ndarray, chance: np.ndarray, context: np.ndarray) -> np.ndarray:
        """The log probability of every symbol, given the total counts of the runs in ``keys``.

        ``chance`` is what holds without these runs, and ``context`` how often
        the run that the shortest of them continue was seen.  A run without a
        count has no arc: the weight of the failure arc is added to what the
        shorter run gives.
        """
        for at, places in zip(self.at, self.places):
            chance, found = chance.copy(), np.zeros(len(chance))
            for start in range(0, len(at), READ_AT_ONCE):
                here, n = at[start:start + READ_AT_ONCE], totals[places[start:start + READ_AT_ONCE]]
                seen = context[here]
                spread = np.maximum(seen, 1) ** VARIETY
                chance[here] = mixed(n, spread, chance[here]) - np.log(seen + spread)
                found[here] = n
            context = np.roll(found, 1)
        return chance


def word_bytes(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of words, each ended by a space, and how many each has."""
    line = np.frombuffer(b" ".join(words) + b" ", np.uint8)
    ends = np.flatnonzero(line == 32)
    return (line.astype(np.uint64) + np.uint64(1)) * MIX, np.diff(ends, prepend=-1)


class Texts:
    """The words of a bucket's texts: ``words`` are distinct, in order of their hashes, and ``places`` point to them."""

    def __init__(self, texts: pa.ChunkedArray):
        number: defaultdict[bytes, int] = defaultdict()
        number.default_factory = number.__len__
        found = [np.fromiter(map(number.__getitem__, tokens(text.as_py())), np.int32) for text in texts]
        self.sizes = np.array([len(places) for places in found], np.int64)
        words = np.array([*number, None], object)[:-1]
        hashes = pd.util.hash_array(words, categorize=False)
        order = np.argsort(hashes)
        rank = np.empty(len(order), np.int32)
        rank[order] = np.arange(len(order))
        self.words, self.hashes, self.places = words[order], hashes[order], rank[np.concatenate(found)]
        self.runs = Runs(self.hashes[self.places], self.sizes, WORD_ORDER, shortest=2)


def deal(home: int, keys: np.ndarray, counts: np.ndarray, parts: int, first: int = 0,
         words: np.ndarray | None = None) -> Iterator[tuple]:
    """Rows of ``COUNTS``: sorted keys, as differences, cut by the part that owns them, numbered from ``first``."""
    owner = (keys >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)
    cuts = np.searchsorted(owner, np.arange(parts + 1, dtype=np.uint64))
    for part, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])):
        if a < b:
            yield (home, first + part, pack(np.diff(keys[a:b], prepend=np.uint64(0))), pack(counts[a:b]),
                   None if words is None else pack_words(words[a:b]))


def to_table(rows: Iterator[tuple], schema: str) -> pa.Table:
    fields = [field.split() for field in schema.split(", ")]
    columns = list(zip(*rows)) or [()] * len(fields)
    return pa.table([pa.array(column, {"bigint": pa.int64(), "binary": pa.binary()}[kind])
                     for column, (_, kind) in zip(columns, fields)], [name for name, _ in fields])


def add_up(counts: DataFrame) -> DataFrame:
    """Total the counts of each key and send them back: per home and part, the totals in the order of its keys.

    For words, a row without a home holds the distinct words of the part, and
    ``places`` tell which of them each home has.  ``size`` counts those that
    training saw, ``total`` how often it did, and ``length`` their bytes.
    """
    def merge(key: tuple, table: pa.Table) -> pa.Table:
        part, homes, words = key[0].as_py(), table["home"].to_pylist(), table["words"].to_pylist()
        keys = [np.cumsum(unpack(data, np.uint64)) for data in table["keys"].to_pylist()]
        distinct, first, places = np.unique(np.concatenate(keys), return_index=True, return_inverse=True)
        totals = np.bincount(places, unpack_all(table["counts"], np.int64)).astype(np.int64)
        named = words[0] is not None
        cuts = np.cumsum([len(own) for own in keys])[:-1]
        rows = [(home, part, pack(totals[at]), pack(at) if named else None, None, None, None, None)
                for home, at in zip(homes, np.split(places.astype(np.int64), cuts))]
        if named:
            every = [word for line in words for word in unpack_words(line)]
            every = [every[i] for i in first]
            length = sum(len(word) + 1 for word, n in zip(every, totals) if n)
            rows.append((None, part, pack(totals), None, pack_words(every), int((totals > 0).sum()), int(totals.sum()),
                         length))
        return to_table(rows, TOTALS)
    return counts.groupBy("part").applyInArrow(merge, TOTALS)


def spell_words(stored: DataFrame, parts: int, length: int) -> DataFrame:
    """Per home and part, the totals of its words and the log probability of their spelling.

    Every training word counts once, however frequent, because new words
    resemble rare ones.
    """
    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, words, totals in zip(*(batch[name].to_pylist() for name in ("part", "words", "totals"))):
                line, sizes = word_bytes(unpack_words(words))
                runs = Runs(line, sizes, BYTE_ORDER)
                counts = runs.counts(np.repeat(unpack(totals, np.int64) > 0, sizes))
                yield from to_table(deal(part, runs.keys, counts, parts), COUNTS).to_batches()

    def answer(own: pa.Table, replies: pa.Table) -> pa.Table:
        rows = own.to_pylist()
        words = next(row for row in rows if row["home"] is None)
        line, sizes = word_bytes(unpack_words(words["words"]))
        runs = Runs(line, sizes, BYTE_ORDER)
        totals = unpack_all(replies.sort_by("part")["totals"], np.int64)
        chance = runs.read(totals, np.full(len(line), -np.log(256)), np.full(len(line), float(length)))
        spelled = np.add.reduceat(chance, np.cumsum(sizes) - sizes)
        return to_table(((row["home"], row["part"], row["totals"], pack(spelled[unpack(row["places"], np.int64)]))
                         for row in rows if row["home"] is not None), CHANCES)

    replies = add_up(stored.where("words IS NOT NULL").select("part", "words", "totals").mapInArrow(ask, COUNTS))
    return stored.where("words IS NOT NULL OR places IS NOT NULL").groupBy("part").cogroup(
        replies.groupBy("home")).applyInArrow(answer, CHANCES)


def score_texts(df: DataFrame, training: Column, text: str = "text", key: str = "doc_id",
                bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """Learn from the rows where ``training`` holds and score all rows.

    Returns ``key``, n_tokens, n_known, train_tokens, base_score and score, one
    row per input row.  A score depends on the training texts and its own text
    only.  NULL and empty texts consist of the end token alone.  Without
    training texts all bytes are equally likely.
    """
    spark = df.sparkSession
    whole = text_of(df[text])
    texts = df.select(df[key].alias("key"), whole.cast("binary").alias("text"),
                      F.coalesce(training, F.lit(False)).alias("training"))

    def store(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        home, waiting, length = TaskContext.get().partitionId() << 32, [], 0
        for batch in batches:
            ends = np.cumsum(pc.binary_length(batch.column("text")).to_numpy(zero_copy_only=False).astype(np.int64))
            start = before = 0
            while start < len(ends):
                end = max(start + (not waiting), int(np.searchsorted(ends, before + bucket_bytes - length, "right")))
                if end > start:
                    waiting.append(batch.slice(start, end - start))
                    length, before, start = length + int(ends[end - 1]) - before, int(ends[end - 1]), end
                if start < len(ends):
                    yield bucket(home, waiting, length)
                    home, waiting, length = home + 1, [], 0
        if waiting:
            yield bucket(home, waiting, length)

    def bucket(home: int, batches: list[pa.RecordBatch], length: int) -> pa.RecordBatch:
        return pa.record_batch([pa.array([home]), pa.array([pack_table(pa.Table.from_batches(batches))], pa.binary()),
                                pa.array([length])], ["home", "texts", "length"])

    folder = scratch_dir(spark, "texts")
    texts.mapInArrow(store, "home bigint, texts binary, length bigint").write.parquet(folder)
    dealt = spark.read.schema("home bigint, texts binary, length bigint").parquet(folder)
    parts = (dealt.agg(F.sum("length")).first()[0] or 0) // bucket_bytes + 1

    def count_bucket(home: int, data: pa.Scalar) -> pa.Table:
        table = pa.ipc.open_stream(data.as_buffer()).read_all()
        found = Texts(table["text"])
        marks = np.repeat(table["training"].to_numpy(), found.sizes)
        words = np.bincount(found.places, marks, len(found.words)).astype(np.int64)
        return to_table((*deal(home, found.hashes, words, parts, words=found.words),
                         *deal(home, found.runs.keys, found.runs.counts(marks), parts, first=parts)), COUNTS)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for home, data in zip(batch["home"].to_pylist(), batch["texts"]):
                yield from count_bucket(home, data).to_batches()

    folder = scratch_dir(spark, "run-counts")
    add_up(dealt.select("home", "texts").mapInArrow(count, COUNTS)).write.parquet(folder)
    stored = spark.read.schema(TOTALS).parquet(folder)
    size, total, length = (n or 0 for n in stored.agg(F.sum("size"), F.sum("total"), F.sum("length")).first())

    def score(own: pa.Table, replies: pa.Table) -> pa.Table:
        documents = pa.ipc.open_stream(own["texts"][0].as_buffer()).read_all()
        found, replies = Texts(documents["text"]), replies.sort_by("part")
        named = pc.is_valid(replies["chances"])
        words, runs = replies.filter(named), replies.filter(pc.invert(named))
        counts, spelled = unpack_all(words["totals"], np.int64), unpack_all(words["chances"], np.float64)
        # Training met a new word as often as it has distinct ones; that much is shared out by spelling.
        alone = mixed(counts, max(size, 1), spelled) - np.log(total + max(size, 1))
        n = counts[found.places]
        chance = found.runs.read(unpack_all(runs["totals"], np.int64), alone[found.places], np.roll(n, 1))
        base = np.log10(n + BASE_SMOOTHING) - np.log10(total + BASE_SMOOTHING * (size + 1))
        starts = np.cumsum(found.sizes) - found.sizes
        return pa.table([documents["key"], found.sizes, np.add.reduceat((n > 0).astype(np.int64), starts),
                         np.full(len(starts), total), np.add.reduceat(base, starts),
                         np.add.reduceat(chance, starts) / np.log(10)],
                        [key, "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    replies = spell_words(stored, parts, length).unionByName(
        stored.where("words IS NULL AND places IS NULL").select("home", "part", "totals"), allowMissingColumns=True)
    kind = df.schema[key].dataType.simpleString()
    return dealt.select("home", "texts").groupBy("home").cogroup(replies.groupBy("home")).applyInArrow(
        score, f"`{key}` {kind}, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double")


def held_out(key: Column) -> Column:
    """A tenth of all documents, chosen by a checksum of their id."""
    return F.crc32(F.coalesce(key.cast("string"), F.lit("")).cast("binary")) % 10 == 0


def language_model_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's log10 probability, from a model trained on nine tenths of them."""
    documents = read_table(spark, source_dir, "documents").select("doc_id", "text")
    return score_texts(documents, ~held_out(F.col("doc_id"))).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score",
        "score")
