"""Profiling operators: schema listing, type inference and column profiles.

Every profile runs as one distributed aggregation over all columns at once
(an unpivot followed by a grouped aggregate), never one job per column and
never by collecting rows to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentinela.functions.numbers import FLOAT_TOKEN, INTEGER_TOKEN, decimal_value

# The missing-value tokens a CSV reader with type inference treats as empty
# (pandas' defaults): the empty string and 18 spellings of "not available".
MISSING_TOKENS = [
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
]


def list_columns(spark: SparkSession, df: DataFrame) -> DataFrame:
    """One row per column: position from 1, name and lower-case type name."""
    rows = [(i + 1, f.name, f.dataType.simpleString().lower())
            for i, f in enumerate(df.schema.fields)]
    return spark.createDataFrame(rows, "posicao int, coluna string, tipo string")


def _unpivot(df: DataFrame, columns: list[str], value=None) -> DataFrame:
    """(coluna, valor) pairs for the given columns, NULL values included."""
    cells = df.select([(value(c) if value else F.col(c)).alias(c) for c in columns])
    return cells.unpivot([], columns, "coluna", "valor")


def infer_types(df: DataFrame, missing_tokens: list[str] = MISSING_TOKENS) -> DataFrame:
    """Per text column: missing count and the type a CSV reader would infer.

    'bigint' when every non-missing value is an integer token, else 'double'
    when every one is a float token, else 'string'.  A column with nothing but
    missing values is 'double'.
    """
    columns = df.columns
    cells = _unpivot(df, columns)
    missing = F.col("valor").isNull() | F.col("valor").isin(missing_tokens)
    present = F.when(~missing, F.col("valor"))
    stats = cells.groupBy("coluna").agg(
        F.count_if(missing).alias("faltantes"),
        F.bool_and(F.coalesce(present.rlike(INTEGER_TOKEN), F.lit(True))).alias("inteiro"),
        F.bool_and(F.coalesce(present.rlike(FLOAT_TOKEN), F.lit(True))).alias("decimal"),
        F.count(present).alias("presentes"),
    )
    tipo = (F.when(F.col("presentes") == 0, "double")
            .when(F.col("inteiro"), "bigint")
            .when(F.col("decimal"), "double")
            .otherwise("string"))
    return stats.select("coluna", tipo.alias("tipo"), "faltantes")


def describe_text(df: DataFrame) -> DataFrame:
    """Per column: non-NULL count, exact distinct count, most frequent value
    (ties to the smallest) and its frequency."""
    cells = _unpivot(df, df.columns)
    freq = cells.groupBy("coluna", "valor").agg(F.count(F.lit(1)).alias("n"))
    top = F.min(F.when(F.col("valor").isNotNull(),
                       F.struct((-F.col("n")).alias("neg"), F.col("valor").alias("v"))))
    out = freq.groupBy("coluna").agg(
        F.coalesce(F.sum(F.when(F.col("valor").isNotNull(), F.col("n"))), F.lit(0)).alias("contagem"),
        F.count("valor").alias("distintos"),
        top.alias("top"))
    return out.select("coluna", "contagem", "distintos",
                      F.col("top.v").alias("topo"), (-F.col("top.neg")).alias("freq"))


def describe_numeric(df: DataFrame, columns: list[str], approximate: bool = False,
                     accuracy: int = 10_000) -> DataFrame:
    """count, mean, sample std, min, interpolated quartiles and max of the
    decimal values of text columns.

    Exact ``percentile`` keeps one counter per distinct value, so its memory
    grows with the number of distinct values, not with rows (ages and day
    counts have few).  ``approximate=True`` uses a fixed-size quantile sketch
    instead, for columns with unbounded distinct values; its quartiles are
    observed values within 1/``accuracy`` of the exact rank.
    """
    cells = _unpivot(df, columns, value=decimal_value)
    q = (F.percentile_approx("valor", [0.25, 0.5, 0.75], accuracy) if approximate
         else F.percentile("valor", [0.25, 0.5, 0.75]))
    stats = cells.groupBy("coluna").agg(
        F.count("valor").alias("contagem"), F.avg("valor").alias("media"),
        F.stddev_samp("valor").alias("desvio"), F.min("valor").alias("minimo"),
        q.alias("q"), F.max("valor").alias("maximo"))
    return stats.select("coluna", "contagem", "media", "desvio", "minimo",
                        F.col("q")[0].alias("q25"), F.col("q")[1].alias("q50"),
                        F.col("q")[2].alias("q75"), "maximo")


def has_nulls(df: DataFrame, column: str) -> DataFrame:
    nulls = F.count_if(F.col(column).isNull())
    return df.agg((nulls > 0).alias("tem_nulos"), nulls.alias("nulos"))


def preview(df: DataFrame, n: int = 10, order_by: list[str] | None = None) -> DataFrame:
    """A repeatable first look: the ``n`` smallest rows in column order, NULL first."""
    cols = order_by or df.columns
    return df.orderBy(*[F.col(c).asc_nulls_first() for c in cols]).limit(n)


def cast_inferred(df: DataFrame, missing_tokens: list[str] = MISSING_TOKENS) -> DataFrame:
    """Missing-value tokens become NULL and each column takes its inferred type.

    A column with a value that its type cannot hold, such as an integer beyond
    64 bits, stays text.  The type table has one row per column, so bringing it
    to the driver is bounded by the schema, not the data.
    """
    types = {r.coluna: r.tipo for r in infer_types(df, missing_tokens).collect()}
    typed = [c for c in df.columns if types.get(c, "string") != "string"]
    if typed:
        lost = df.agg(*[F.count_if(~F.col(c).isin(missing_tokens) & F.col(c).try_cast(types[c]).isNull()).alias(c)
                        for c in typed]).first()
        types |= {c: "string" for c in typed if lost[c]}
    out = []
    for name in df.columns:
        value = F.when(~F.col(name).isin(missing_tokens), F.col(name))
        kind = types.get(name, "string")
        out.append((value if kind == "string" else value.try_cast(kind)).alias(name))
    return df.select(*out)
