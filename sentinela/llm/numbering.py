"""Gapless row numbers without one task that sees every row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sentinela.llm.columns import free_name, with_new


def row_hash(df: DataFrame) -> Column:
    """A 64-bit hash of the whole row; columns that cannot be hashed (maps) are left out."""
    kinds = dict(df.dtypes)
    return F.xxhash64(*[df[f"`{c}`"] for c in df.columns if "map<" not in kinds[c] and kinds[c] != "variant"])


def number_rows(df: DataFrame, name: str, group: Column, buckets: list[Column], order: list[Column],
                total: str | None = None) -> DataFrame:
    """Number the rows of each group from 0, in order of (``buckets``, ``order``).

    ``buckets`` must cut a large group into many parts of moderate size.  All
    keys must depend on the row's content alone, so that a task that runs
    again gives the same numbers, and ``group`` and ``buckets`` must not be
    NULL.  Only one row per bucket is gathered, to find where each bucket
    starts.  Rows that are equal in every key may swap numbers.  ``total``
    names a column for the number of rows in the group.
    """
    keys = [free_name(df, f"_key{i}") for i in range(len(buckets) + 1)]
    place, start, size = (free_name(df, n) for n in ("_place", "_start", "_size"))
    keyed = df.select("*", *[value.alias(key) for key, value in zip(keys, [group, *buckets])])
    within = Window.partitionBy(keys[0])
    before = within.orderBy(*keys[1:]).rowsBetween(Window.unboundedPreceding, -1)
    starts = keyed.groupBy(*keys).agg(F.count(F.lit(1)).alias(size)).select(
        *keys, F.coalesce(F.sum(size).over(before), F.lit(0)).alias(start), F.sum(size).over(within).alias(size))
    placed = keyed.withColumn(place, F.row_number().over(Window.partitionBy(*keys).orderBy(*order)) - 1)
    new = {name: F.col(start) + F.col(place)} | ({total: F.col(size)} if total else {})
    return with_new(placed.join(starts, keys), **new).drop(*keys, place, start, size)
