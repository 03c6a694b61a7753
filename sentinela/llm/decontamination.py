"""Find passages of test questions and answers in training documents.

Every run of ten consecutive words of a test item is a pattern (an item with
fewer words is one pattern).  All patterns form one Aho-Corasick automaton,
which reads each normalised document once; the hits are mapped back to
positions in the original text.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sentinela.llm.columns import LOWER, UPPER, text_of, with_new
from sentinela.plans.extract import read_table

WINDOW = 10
#: Test items in one automaton; it takes about 64 times their size.
BLOCK_BYTES = 16 << 20
#: Bytes as they compare: A-Z in lower case, everything in ASCII but letters and digits as a space.
FOLDED = bytes(ord(LOWER[UPPER.index(chr(b))]) if chr(b) in UPPER
               else b if chr(b).isalnum() or b > 127 else 32 for b in range(256))
SPANS = "array<struct<first_word:bigint,last_word:bigint,start:bigint,end:bigint,item:string>>"


class Windows:
    """The windows of test items as one automaton.

    It reads words by their numbers, so a window takes ten states at most,
    however long its words are.  Words of no item have number 0.
    """

    def __init__(self, items: list[tuple[str, bytes]], window: int):
        self.names = [name for name, _ in items]
        self.numbers: dict[bytes, int] = {}
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS, ahocorasick.KEY_SEQUENCE)
        self.lengths, found, owners = array("q"), array("q"), array("q")
        for owner, (_, text) in enumerate(items):
            words = [self.numbers.setdefault(word, len(self.numbers) + 1) for word in text.translate(FOLDED).split()]
            for i in range(max(1, len(words) - window + 1) if words else 0):
                key = tuple(words[i:i + window])
                number = self.automaton.get(key, len(self.lengths))
                if number == len(self.lengths):
                    self.automaton.add_word(key, number)
                    self.lengths.append(len(key))
                found.append(number)
                owners.append(owner)
        self.automaton.make_automaton()
        order = np.argsort(found, kind="stable")
        self.owners = np.asarray(owners)[order]
        self.starts = np.searchsorted(np.asarray(found)[order], np.arange(len(self.lengths) + 1))

    def find(self, words: list[bytes]) -> list[tuple[int, int, int]]:
        """First word, last word and number of each window that occurs, by first word."""
        if not self.lengths or not words:
            return []
        line = tuple([self.numbers.get(word, 0) for word in words])
        return sorted((last - self.lengths[number] + 1, last, number) for last, number in self.automaton.iter(line))

    def items(self, number: int) -> list[str]:
        return [self.names[owner] for owner in self.owners[self.starts[number]:self.starts[number + 1]]]


def scan_text(text: bytes, windows: Windows) -> tuple[int, list[dict]]:
    """The number of words, and for each item the spans that its windows cover (characters, end exclusive)."""
    folded = text.translate(FOLDED)
    words = folded.split()
    hits = windows.find(words)
    if not hits:
        return len(words), []
    covered: dict[str, list[list[int]]] = {}
    for first, last, number in hits:
        for name in windows.items(number):
            spans = covered.setdefault(name, [])
            if spans and first <= spans[-1][1] + 1:
                spans[-1][1] = max(spans[-1][1], last)
            else:
                spans.append([first, last])
    inside = np.concatenate([[False], np.frombuffer(folded, np.uint8) != 32, [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    characters = np.concatenate([[0], np.cumsum((np.frombuffer(text, np.uint8) & 0xC0) != 0x80)])
    return len(words), [
        {"first_word": first, "last_word": last, "start": int(characters[edges[2 * first]]),
         "end": int(characters[edges[2 * last + 1]]), "item": name}
        for name, spans in covered.items() for first, last in spans]


def scan_documents(text: Column, items: list[tuple[str, bytes]], window: int, spark: SparkSession) -> Column:
    shared = spark.sparkContext.broadcast({"items": items})
    kind = pa.struct([("n_words", pa.int64()), ("spans", pa.list_(pa.struct(
        [(n, pa.int64()) for n in ("first_word", "last_word", "start", "end")] + [("item", pa.string())])))])

    @F.arrow_udf(f"n_words bigint, spans {SPANS}")
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        held = shared.value
        if "windows" not in held:
            # A worker keeps what it built for its next tasks.
            held["windows"] = Windows(held.pop("items"), window)
        for texts in batches:
            found = [scan_text(text.as_py(), held["windows"]) for text in texts]
            yield pa.array([{"n_words": n, "spans": spans} for n, spans in found], kind)

    return scan(text.cast("binary"))


def item_blocks(items: DataFrame, item_id: str, text: str, block_bytes: int) -> Iterator[list[tuple[str, bytes]]]:
    """The test items in blocks of about ``block_bytes``, so that no automaton outgrows a worker."""
    pairs = items.select(text_of(F.col(item_id).cast("string")).alias("item"), text_of(text).cast("binary").alias("text"))
    total = pairs.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = total // block_bytes + 1
    for block in range(blocks):
        part = pairs.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block)
        yield [(row.item, bytes(row.text)) for row in part.toLocalIterator()]


def mark_contamination(df: DataFrame, items: DataFrame, text: str = "text", item_id: str = "item_id",
                       item_text: str = "text", window: int = WINDOW, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Add ``n_words``, ``n_hit`` (words inside a window of any item) and ``spans``.

    A span gives its first and last word, its start and end in the original
    text and the item.  NULL texts have no words; items without words match
    nothing; an item without an id goes by the empty string.  A large set of
    items is read in blocks, with one scan of the documents for each.  Columns
    that already have these names are replaced.
    """
    spark = df.sparkSession
    scans = [scan_documents(text_of(df[text]), block, window, spark)
             for block in item_blocks(items, item_id, item_text, block_bytes)]
    found = with_new(df, spans=F.array(*scans))
    spans = F.array_sort(F.flatten(F.transform("spans", lambda s: s["spans"])))
    found = with_new(found, n_words=F.get("spans", F.lit(0))["n_words"], spans=spans)
    start = F.struct(F.lit(0).cast("long").alias("hit"), F.lit(-1).cast("long").alias("upto"))
    covered = F.aggregate("spans", start, lambda a, s: F.struct(
        (a["hit"] + F.greatest(F.lit(0), s["last_word"] - F.greatest(a["upto"], s["first_word"] - 1))).alias("hit"),
        F.greatest(a["upto"], s["last_word"]).alias("upto")))["hit"]
    return with_new(found, n_hit=covered)


def contaminated_documents_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document, the words shared with test items in runs of ten, and which items they come from."""
    documents = read_table(spark, source_dir, "documents").select("doc_id", "text")
    marked = mark_contamination(documents, read_table(spark, source_dir, "benchmark"))
    items = F.array_sort(F.array_distinct(F.transform("spans", lambda s: s["item"])))
    return marked.select("doc_id", "n_words", "n_hit", items.alias("items")).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"), "items")
