"""Cleaning operators over whole DataFrames."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from sentinela.functions.labels import token_pattern
from sentinela.functions.text import clean_text
from sentinela.session import scratch_dir

#: So many hashes take about 100 MB in each executor.
MOST_HASHES_SENT = 1 << 21


def clean_strings(df: DataFrame, exclude: Iterable[str] = (), latin1_only: bool = False) -> DataFrame:
    """Clean every string column (one projection), keeping rows, names and order.

    Columns in ``exclude`` and non-string columns pass through unchanged.
    """
    skip = set(exclude)
    return df.select([
        clean_text(F.col(f.name), latin1_only).alias(f.name)
        if isinstance(f.dataType, StringType) and f.name not in skip
        else F.col(f.name)
        for f in df.schema.fields
    ])


def rows_matching(df: DataFrame, column: str, tokens: list[str], regex: bool = False) -> DataFrame:
    """Rows whose ``column`` contains any token, case-sensitively; NULL never matches."""
    pattern = token_pattern(tokens, regex)
    if pattern is None:
        return df.where(F.lit(False))
    return df.where(F.col(column).rlike(pattern))


def drop_matching(df: DataFrame, column: str, tokens: list[str], regex: bool = False) -> DataFrame:
    """The complement of ``rows_matching``: rows with a NULL ``column`` stay."""
    pattern = token_pattern(tokens, regex)
    if pattern is None:
        return df
    return df.where(~F.coalesce(F.col(column).rlike(pattern), F.lit(False)))


def part_repeated(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows of ``df`` in two parts: those that certainly have no copy, and those that may have one.

    Copies have equal hashes, so only the hashes of all rows are exchanged.
    Those found more than once are sent to every task.  If they are too many
    for that, all rows count as possible copies.  ``df`` is read up to three
    times, so store it first if it is expensive.
    """
    row_hash = F.xxhash64(*df.columns)
    folder = scratch_dir(df.sparkSession, "repeated-hashes")
    counted = df.select(row_hash.alias("hash")).groupBy("hash").agg(F.count(F.lit(1)).alias("rows"))
    counted.where("rows > 1").select("hash").write.parquet(folder)
    repeated = df.sparkSession.read.schema("hash long").parquet(folder)
    if repeated.count() > MOST_HASHES_SENT:
        return df.limit(0), df
    once, again = (df.join(F.broadcast(repeated), row_hash == repeated["hash"], how) for how in ("left_anti", "left_semi"))
    return once, again


def part_by_keys(df: DataFrame, keys: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """The rows of ``df`` in two parts: those whose ``key`` certainly is not in ``keys``, and those where it may be.

    Every key sets one of 134 million bits, chosen by its hash, and these bits
    are sent to every task.  However many keys there are, they take no more
    than about 100 MB; with very many, more rows count as possible matches.
    Rows without a key are in the first part.
    """
    hashed = F.xxhash64(key)
    word = F.pmod(hashed, F.lit(MOST_HASHES_SENT))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftrightunsigned(hashed, 58).cast("int"))
    words = F.broadcast(keys.select(word.alias("_word"), bit.alias("_bit")).groupBy("_word").agg(
        F.bit_or("_bit").alias("_bits")))
    found = F.col(key).isNotNull() & (word == F.col("_word")) & (F.col("_bits").bitwiseAND(bit) != 0)
    return df.join(words, found, "left_anti"), df.join(words, found, "left_semi")


def distinct_rows(df: DataFrame) -> DataFrame:
    """Each distinct row once, NULL equal to NULL."""
    once, again = part_repeated(df)
    return once.unionByName(again.distinct())


def exact_duplicates(df: DataFrame, count_name: str = "copias") -> DataFrame:
    """Rows occurring more than once in every column, with their number of copies."""
    return (part_repeated(df)[1].groupBy(*df.columns).agg(F.count(F.lit(1)).alias(count_name))
            .where(F.col(count_name) > 1))
