"""Cleaning free text in any script, not only the extract's Latin-1."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sentinela.functions.text import clean_text
from sentinela.plans.extract import read_table


def fold_documents(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    return documents.select(id_column, clean_text(text_column).alias("texto"))


def fold_document_text_query(spark: SparkSession, source_dir: str) -> DataFrame:
    return fold_documents(read_table(spark, source_dir, "documents"))
