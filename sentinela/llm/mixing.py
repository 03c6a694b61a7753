"""Mix sources to target weights by systematic sampling.

Each source has a target size.  Its documents expect target / source size
copies each; running totals of these expectations, shifted by one random
offset per source, cross an integer once for every copy that the mix takes.
Documents stand in order of size, so short and long ones are drawn evenly and
the words taken come close to the target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sentinela.llm.columns import blank_words, free_name, text_of, with_new
from sentinela.llm.numbering import number_rows, row_hash
from sentinela.plans.extract import read_table

MOST_COPIES = 3
SIZE_CLASSES = 8
HASH_BUCKETS = 256
OFFSET_STEPS = 1 << 20


def source_key(source: Column) -> Column:
    """A key that is never NULL, with NULL sources last."""
    return F.struct(source.isNull().alias("missing"), F.coalesce(source.cast("string"), F.lit("")).alias("name"))


def rotating_weights(sources: DataFrame, key: str, weights: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """Give the sources, in order, the weights 1, 2, 3, 1, ...; ``sources`` has one row per source."""
    place = F.row_number().over(Window.orderBy(key)) - 1
    return sources.withColumn("weight", F.get(F.array(*map(F.lit, weights)), F.pmod(place, F.lit(len(weights)))))


def target_sizes(sources: DataFrame, key: str, most: float = MOST_COPIES) -> DataFrame:
    """Share the total ``source_size`` out by ``weight``, but give no source more than ``most`` times its size.

    What a full source cannot take goes to the others by weight.  With sources
    in order of the level at which they fill up, the level that all others
    reach is the largest of (size left) / (weight left).  ``sources`` has one
    row per source, so it is small enough to order in one task.
    """
    fill = Window.orderBy(F.col("source_size") * most / F.col("weight"), key)
    before = fill.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    left = (F.sum("source_size").over(everything)
            - F.coalesce(F.sum(F.col("source_size") * most).over(before), F.lit(0)))
    weight_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    levels = sources.withColumn("_level", left / weight_left)
    return levels.withColumn("target", F.least(
        F.col("source_size").cast("double") * most,
        F.max("_level").over(everything) * F.col("weight"))).drop("_level")


def mix_sources(df: DataFrame, size: Column, source: str = "source", seed: int = 0,
                weights: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """Add ``size``, ``source_size``, ``target`` and ``copies``, the number of times the mix takes the row.

    A source far below its weight repeats documents, three times at most.  Rows
    without a source form a source of their own.  Sources without any words
    get the target 0 and no copies.  A hot source is numbered in many parts,
    by size class and hash.  The same rows and seed give the same mix.
    """
    key, digest, number = (free_name(df, n) for n in ("_source", "_digest", "_number"))
    sized = with_new(df.select("*", source_key(F.col(source)).alias(key), row_hash(df).alias(digest)), size=size)
    sources = target_sizes(rotating_weights(
        sized.groupBy(key).agg(F.sum("size").alias("source_size")), key, weights), key).drop("weight")
    size_class = F.floor(F.log2(F.col("size") + 1) * SIZE_CLASSES)
    numbered = number_rows(sized, number, F.col(key), [size_class, F.pmod(F.col(digest), F.lit(HASH_BUCKETS))],
                           [F.col("size"), F.col(digest)])
    rate = F.coalesce(F.try_divide(F.col("target"), F.col("source_size")), F.lit(0.0))
    offset = F.pmod(F.xxhash64(F.col(key), F.lit(seed)), F.lit(OFFSET_STEPS)) / OFFSET_STEPS
    taken = F.floor((F.col(number) + 1) * rate + offset) - F.floor(F.col(number) * rate + offset)
    numbered = numbered.drop(*[c for c in df.columns if c.lower() in ("source_size", "target", "copies")])
    return with_new(numbered.join(sources, key), copies=taken).drop(key, digest, number)


def repeat_rows(df: DataFrame, copies: str = "copies") -> DataFrame:
    """One row per copy that the mix takes."""
    copy = free_name(df, "_copy")
    return df.where(F.col(copies) > 0).withColumn(
        copy, F.explode(F.sequence(F.lit(1), F.col(copies).cast("int")))).drop(copy)


def mix_documents_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents with the words that a mix of sources weighted 1, 2, 3, ... takes of each."""
    size = F.size(blank_words(text_of("text"))).cast("long")
    documents = read_table(spark, source_dir, "documents").select("doc_id", "source", size.alias("size"))
    return mix_sources(documents, F.col("size")).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
