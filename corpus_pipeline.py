"""Turn raw documents into a training corpus.

Five stages, each a function of (spark, documents, source folder): drop texts
of poor quality, keep one of each group of near duplicates, drop texts that
repeat test items, mix the sources to their target weights, and deal the
result into shards in shuffled order.  Every stage but the last returns the
columns of its input.  Stages hand over through Parquet, so a failed run
repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentinela.llm.columns import blank_words, text_of
from sentinela.llm.decontamination import mark_contamination
from sentinela.llm.mixing import mix_sources, repeat_rows
from sentinela.llm.near_duplicates import drop_near_duplicates
from sentinela.llm.quality import judge_quality
from sentinela.llm.sharding import shard_rows
from sentinela.plans.extract import read_table
from sentinela.session import discard, fresh_dir, scratch_deleted


def packed(documents: DataFrame, *columns: str) -> DataFrame:
    """Whole rows in column ``row``, safe from columns that an operator adds, beside the columns it reads."""
    return documents.select(F.struct("*").alias("row"), *columns)


def keep_good_texts(spark: SparkSession, documents: DataFrame, source_dir: str) -> DataFrame:
    return judge_quality(packed(documents, "text")).where("quality.kept").select("row.*")


def keep_one_of_each(spark: SparkSession, documents: DataFrame, source_dir: str) -> DataFrame:
    return drop_near_duplicates(documents)


def drop_test_items(spark: SparkSession, documents: DataFrame, source_dir: str) -> DataFrame:
    benchmark = read_table(spark, source_dir, "benchmark")
    return mark_contamination(packed(documents, "text"), benchmark).where("n_hit = 0").select("row.*")


def mix_to_weights(spark: SparkSession, documents: DataFrame, source_dir: str) -> DataFrame:
    words = F.size(blank_words(text_of("row.text"))).cast("long")
    return repeat_rows(mix_sources(packed(documents, "source"), words)).select("row.*")


def deal_into_shards(spark: SparkSession, documents: DataFrame, source_dir: str) -> DataFrame:
    return shard_rows(documents)


STAGES = [
    ("quality rules", keep_good_texts),
    ("near duplicates", keep_one_of_each),
    ("decontamination", drop_test_items),
    ("mixing", mix_to_weights),
    ("sharding", deal_into_shards),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``source_dir``; the result goes under the session's checkpoint folder.

    What a stage stored is deleted as soon as the next one is done.
    """
    documents, before = read_table(spark, source_dir, "documents"), None
    for _, stage in STAGES:
        folder = fresh_dir(spark, "corpus")
        with scratch_deleted(spark):
            stage(spark, documents, source_dir).write.parquet(folder)
        if before:
            discard(spark, before)
        documents, before = spark.read.parquet(folder), folder
    return documents
