"""Profiles of every load of the register, kept as summaries that can be merged.

A load's summary holds exact counts, a HyperLogLog sketch of the distinct
values of each column and a KLL sketch of the numbers in numeric columns.  The
profile of all loads together is the merger of these summaries, so no load is
read twice, and a new delivery adds its own summary only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentinela import model
from sentinela.functions.numbers import decimal_value
from sentinela.plans.extract import clean_extract, drop_junk, filtered_extract, read_table
from sentinela.plans.jobs import run_namespace
from sentinela.sources import catalog
from sentinela.sources.deliveries import parse_deliveries

EXTRACT_LOAD, ALL_LOADS = "extrato", "total"
#: Sketch sizes: a standard error of 1.6% for distinct values, and of 0.3% in rank for quartiles.
DISTINCT_SIZE, QUANTILE_SIZE = 12, 1000
QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}
SUMMARY_SCHEMA = "carga string, coluna string, contagem bigint, distintos binary, numeros bigint, quantis binary"


def summarise_loads(rows: DataFrame, loads: DataFrame) -> DataFrame:
    """One summary per load and column; ``loads`` names all loads in ``carga``, also those without rows.

    All columns are summarised in one aggregation, whose partial results are a few sketches per load.
    """
    measures = []
    for c in model.EXTRACT_COLUMNS:
        numeric = c in model.INTEGER_COLUMNS
        measures += [F.count(c).alias(f"n_{c}"), F.hll_sketch_agg(c, F.lit(DISTINCT_SIZE)).alias(f"d_{c}"),
                     (F.count(decimal_value(c)) if numeric else F.lit(None).cast("long")).alias(f"m_{c}"),
                     (F.kll_sketch_agg_double(decimal_value(c), F.lit(QUANTILE_SIZE)) if numeric
                      else F.lit(None).cast("binary")).alias(f"q_{c}")]
    summed = loads.join(rows.groupBy("carga").agg(*measures), "carga", "left")
    columns = F.array(*[F.struct(F.lit(c).alias("coluna"), F.coalesce(f"n_{c}", F.lit(0)).alias("contagem"),
                                 F.col(f"d_{c}").alias("distintos"), F.col(f"m_{c}").alias("numeros"),
                                 F.col(f"q_{c}").alias("quantis")) for c in model.EXTRACT_COLUMNS])
    return summed.select("carga", F.inline(columns))


def merged_summary(summaries: DataFrame) -> DataFrame:
    """The summary of all loads together."""
    with_numbers = F.when(F.col("numeros") > 0, F.col("quantis"))
    return summaries.groupBy("coluna").agg(
        F.sum("contagem").alias("contagem"), F.hll_union_agg("distintos").alias("distintos"),
        F.sum("numeros").alias("numeros"), F.kll_merge_agg_double(with_numbers).alias("quantis")).select(
        F.lit(ALL_LOADS).alias("carga"), "coluna", "contagem", "distintos", "numeros", "quantis")


def read_profile(summaries: DataFrame) -> DataFrame:
    """(carga, coluna, contagem, distintos_aprox, q25, q50, q75) of each summary; quartiles are numbers that occur."""
    quartile = lambda p: F.when(F.col("numeros") > 0, F.kll_sketch_get_quantile_double("quantis", F.lit(p)))
    distinct = F.when(F.col("contagem") > 0, F.hll_sketch_estimate("distintos")).otherwise(0)
    return summaries.select("carga", "coluna", "contagem", distinct.alias("distintos_aprox"),
                            *[quartile(p).alias(name) for name, p in QUARTILES.items()])


def profile_loads(spark: SparkSession, extract: DataFrame, remessas: DataFrame, table: str) -> DataFrame:
    """Summarise the loads that ``table`` lacks, and return the profiles of all loads and of their total.

    ``extract`` holds cleaned rows without junk keys.  Each delivery file is a load, named by its number.
    """
    if not spark.catalog.tableExists(table):
        catalog.overwrite_table(spark.createDataFrame([], SUMMARY_SCHEMA), table)
    known = spark.table(table).select("carga").distinct()
    if known.where(F.col("carga") == EXTRACT_LOAD).isEmpty():
        load = spark.createDataFrame([(EXTRACT_LOAD,)], "carga string")
        rows = extract.select(F.lit(EXTRACT_LOAD).alias("carga"), *model.EXTRACT_COLUMNS)
        catalog.append_table(summarise_loads(rows, load), table)
    name = F.col("remessa_id").cast("string").alias("carga")
    pending = remessas.select("remessa_id", name).distinct().join(known, "carga", "left_anti")
    if not pending.isEmpty():
        records = parse_deliveries(remessas.join(pending.select("remessa_id"), "remessa_id", "left_semi"))[0]
        rows = drop_junk(clean_extract(records)).select(name, *model.EXTRACT_COLUMNS)
        catalog.append_table(summarise_loads(rows, pending.select("carga")), table)
    summaries = spark.table(table)
    return read_profile(summaries.unionByName(merged_summary(summaries)))


def profile_loads_query(spark: SparkSession, source_dir: str, namespace: str | None = None) -> DataFrame:
    """Summaries are stored in ``resumos``; pass the same ``namespace`` again to read only new deliveries."""
    table = f"`{run_namespace(spark, 'esavi_perfis', namespace)}`.`resumos`"
    return profile_loads(spark, filtered_extract(spark, source_dir), read_table(spark, source_dir, "esavi_remessas"), table)
