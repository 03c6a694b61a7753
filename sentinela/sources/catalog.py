"""Catalog tables: namespace, typed entity tables, overwrite and read back.

Tables are managed catalog tables in a caller-named namespace.  The storage
format is a parameter (Parquet by default; a transactional format such as
Delta can be passed where its jars are installed).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentinela import model


def ensure_database(spark: SparkSession, name: str, location: str | None = None) -> None:
    """Create the namespace when missing, optionally at an explicit location."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}`{where}")


def create_entity_tables(spark: SparkSession, namespace: str, fmt: str = "parquet") -> None:
    """CREATE TABLE IF NOT EXISTS for the five typed entity tables."""
    ensure_database(spark, namespace)
    for name in model.ENTITY_NAMES:
        spark.sql(f"CREATE TABLE IF NOT EXISTS `{namespace}`.`{name}` "
                  f"({model.entity_ddl(name)}) USING {fmt}")


def describe_tables(spark: SparkSession, namespace: str, tables: list[str]) -> DataFrame:
    """(tabela, posicao, coluna, tipo) from the catalog's metadata."""
    rows = []
    for t in tables:
        for i, c in enumerate(spark.catalog.listColumns(f"`{namespace}`.`{t}`")):
            rows.append((t, i + 1, c.name, c.dataType.lower()))
    return spark.createDataFrame(rows, "tabela string, posicao int, coluna string, tipo string")


def overwrite_table(df: DataFrame, name: str, fmt: str = "parquet", partition_by: list[str] | None = None,
                    bucket_by: tuple[int, list[str]] | None = None) -> None:
    """Replace a managed table's rows and schema.

    ``bucket_by=(n, columns)`` stores the rows hashed into ``n`` buckets and
    sorted by ``columns``, so later joins and aggregations on those columns
    between tables bucketed alike need no shuffle.  Every row of one key lands
    in one bucket, so use it only for keys without heavy repeats.
    """
    writer = df.write.format(fmt).mode("overwrite").option("overwriteSchema", "true")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if bucket_by:
        buckets, columns = bucket_by
        writer = writer.bucketBy(buckets, *columns).sortBy(*columns)
    writer.saveAsTable(name)


def append_table(df: DataFrame, name: str, fmt: str = "parquet") -> None:
    """Add rows to a managed table, which is created if it is missing."""
    df.write.format(fmt).mode("append").saveAsTable(name)


def row_counts(spark: SparkSession, tables: dict[str, str], label: str = "tabela") -> DataFrame:
    """One row per table: its label and its row count read back from storage."""
    parts = [spark.table(full).agg(F.lit(short).alias(label), F.count(F.lit(1)).alias("linhas"))
             for short, full in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def list_tables(spark: SparkSession, namespace: str) -> DataFrame:
    """The namespace's tables, as SHOW TABLES lists them."""
    return spark.sql(f"SHOW TABLES IN `{namespace}`")


def read_stored(spark: SparkSession, name: str) -> DataFrame:
    """A stored table by name."""
    return spark.table(name)
