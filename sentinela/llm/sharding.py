"""A reproducible global shuffle into shards of equal row counts.

Every row gets a number from 0 to n - 1, and a keyed permutation of those
numbers gives its place in the shuffled order.  The place alone yields shard
and slot, and the permutation can be inverted, so a reader can compute which
row stands in any slot without an index.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sentinela.llm.columns import free_name, text_of, with_new
from sentinela.llm.numbering import number_rows, row_hash
from sentinela.plans.extract import read_table

ROUNDS = 6
NUMBER_BUCKETS = 4096
ROW_OVERHEAD = 16


def _mixed(values: np.ndarray, key: int) -> np.ndarray:
    """A well-mixed 64-bit function of each value."""
    x = values + np.uint64((key * 0x9E3779B97F4A7C15 + 0x632BE59BD9B4E019) % 2**64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Permutation:
    """A keyed permutation of 0 .. n - 1: a Feistel network over the next even
    number of bits, walked along its cycle until the value falls below n."""

    def __init__(self, n: int, seed: int):
        self.n, self.seed = n, seed
        self.half = np.uint64(max(1, (max(n - 1, 1).bit_length() + 1) // 2))
        self.mask = np.uint64((1 << int(self.half)) - 1)

    def _round(self, value: np.ndarray, number: int) -> np.ndarray:
        return _mixed(value, self.seed * ROUNDS + number) & self.mask

    def _forward(self, x: np.ndarray) -> np.ndarray:
        left, right = x >> self.half, x & self.mask
        for i in range(ROUNDS):
            left, right = right, left ^ self._round(right, i)
        return (left << self.half) | right

    def _backward(self, x: np.ndarray) -> np.ndarray:
        left, right = x >> self.half, x & self.mask
        for i in reversed(range(ROUNDS)):
            left, right = right ^ self._round(left, i), left
        return (left << self.half) | right

    def _walk(self, values: np.ndarray, step) -> np.ndarray:
        out = step(np.asarray(values).astype(np.uint64))
        while (outside := out >= self.n).any():
            out[outside] = step(out[outside])
        return out.astype(np.int64)

    def place(self, rows: np.ndarray) -> np.ndarray:
        """Where each row number stands in the shuffled order."""
        return self._walk(rows, self._forward)

    def row(self, places: np.ndarray) -> np.ndarray:
        """The row number that stands at each place."""
        return self._walk(places, self._backward)


def shuffled_place(row: Column, rows: Column, seed: int) -> Column:
    """The place of row number ``row`` among ``rows`` shuffled rows."""
    @F.arrow_udf("long")
    def place(number: pa.Array, count: pa.Array) -> pa.Array:
        if len(number) == 0:
            return pa.array([], pa.int64())
        return pa.array(Permutation(count[0].as_py(), seed).place(number.to_numpy(zero_copy_only=False)))
    return place(row, rows)


def shard_rows(df: DataFrame, shards: int = 40, seed: int = 0) -> DataFrame:
    """Add ``shard`` (0 .. shards - 1) and ``slot`` (from 0, without gaps).

    Shards differ by one row at most.  The same rows, shard count and seed give
    the same result on every run; rows that repeat in every column take
    neighbouring numbers and so scatter like any others.  An empty table stays
    empty, and older columns called ``shard`` or ``slot`` are replaced.
    """
    number, total, place = (free_name(df, n) for n in ("_number", "_total", "_shuffled"))
    digest = row_hash(df)
    numbered = number_rows(df, number, F.lit(0), [F.pmod(digest, F.lit(NUMBER_BUCKETS))], [digest], total)
    placed = numbered.withColumn(place, shuffled_place(F.col(number), F.col(total), seed))
    return with_new(placed, shard=F.pmod(F.col(place), F.lit(shards)).cast("int"),
                    slot=F.floor(F.col(place) / F.lit(shards)).cast("long")).drop(number, total, place)


def shard_documents_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents dealt into 40 shards of equal row counts, with each text's size and checksum."""
    text = text_of("text")
    documents = read_table(spark, source_dir, "documents").select(
        "doc_id", (F.octet_length(text) + ROW_OVERHEAD).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return shard_rows(documents).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
