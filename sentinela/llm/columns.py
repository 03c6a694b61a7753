"""Column expressions shared by the corpus operators.

Everything here is built from Spark's own functions, so it runs inside the
JVM.  NULL texts count as empty ones.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
BLANKS = r"[\x20\x09-\x0D]+"
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
SUM_BLOCK = 256


def free_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until the table has no such column."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def with_new(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns at the end; one that the table already has under that name gives way."""
    taken = {name.lower() for name in columns}
    kept = [df[f"`{c}`"] for c in df.columns if c.lower() not in taken]
    return df.select(*kept, *[value.alias(name) for name, value in columns.items()])


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body names it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def text_of(column: str | Column) -> Column:
    return F.coalesce(F.col(column) if isinstance(column, str) else column, F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only; letters beyond ASCII stay as they are."""
    return F.translate(text, UPPER, LOWER)


def blank_words(text: Column) -> Column:
    """Runs of characters other than ASCII white space."""
    return F.array_remove(F.split(text, BLANKS), "")


def plain_words(lowered: Column) -> Column:
    """Runs of digits, lower-case letters and characters beyond ASCII, in a text from ``ascii_lower``."""
    return F.array_remove(F.split(lowered, SEPARATORS), "")


def _running(values: Column, start: Column) -> Column:
    """start + v0, start + v0 + v1, ... by one pass that copies its result at every step."""
    first = F.struct(start.cast("long").alias("total"), F.array().cast("array<long>").alias("sums"))
    return F.aggregate(values, first, lambda a, v: F.struct(
        (a["total"] + v).alias("total"), F.array_append(a["sums"], a["total"] + v).alias("sums")))["sums"]


def running_sums(values: Column) -> Column:
    """Running totals of an array of numbers.

    The array is cut into blocks, so that appending copies a block at most and
    a text with a million matches stays affordable.
    """
    def whole(v: Column) -> Column:
        last = F.floor((F.size(v) - 1) / SUM_BLOCK).cast("int")
        blocks = F.transform(F.sequence(F.lit(0), last), lambda b: F.slice(v, b * SUM_BLOCK + 1, SUM_BLOCK))
        return let(blocks, lambda parts: let(
            _running(F.transform(parts, lambda p: F.aggregate(p, F.lit(0).cast("long"), lambda a, x: a + x)), F.lit(0)),
            lambda ends: F.flatten(F.transform(
                parts, lambda p, i: _running(p, F.when(i == 0, F.lit(0)).otherwise(F.get(ends, i - 1)))))))
    return let(values, lambda v: F.when(F.size(v) == 0, F.array().cast("array<long>")).otherwise(whole(v)))


def matches(text: Column, pattern: str, context: int = 0) -> Column:
    """Leftmost, non-overlapping matches as structs (start, end, value, before, after).

    Positions count code points, end exclusive; ``before`` and ``after`` are up
    to ``context`` characters on either side, as far as the next match.
    Spark's functions return what a pattern matches but not where, so the text
    is also split at the same matches: the lengths of gaps and matches add up
    to the positions.  The pattern must not match the empty string.
    """
    def place(found: Column) -> Column:
        return let(F.split(text, pattern, -1), lambda gaps: let(
            running_sums(F.transform(found, lambda m, i: F.length(F.get(gaps, i)) + F.length(m))),
            lambda ends: F.transform(found, lambda m, i: F.struct(
                (F.get(ends, i) - F.length(m)).alias("start"), F.get(ends, i).alias("end"), m.alias("value"),
                F.substring(F.get(gaps, i), -context, context).alias("before"),
                F.substring(F.get(gaps, i + 1), 1, context).alias("after")))))
    nothing = F.array().cast("array<struct<start:bigint,end:bigint,value:string,before:string,after:string>>")
    return let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
               lambda found: F.when(F.size(found) == 0, nothing).otherwise(place(found)))
