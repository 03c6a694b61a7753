"""Entity operators: typed tables, surrogate keys and key audits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sentinela import model
from sentinela.functions.dates import parse_dmy
from sentinela.functions.numbers import whole_number
from sentinela.session import materialize


def conform_types(df: DataFrame) -> DataFrame:
    """Cast columns to the model's declared types; unreadable values become NULL.

    Dates are read strictly as ``ddMMyyyy``; integers must be whole numbers
    (``34`` or ``34.0``) within the int range.  Other columns stay text.
    """
    out = []
    for name in df.columns:
        kind = model.declared_type(name)
        if kind == "date":
            out.append(parse_dmy(name).alias(name))
        elif kind == "int":
            out.append(whole_number(name).alias(name))
        else:
            out.append(F.col(name))
    return df.select(*out)


def dense_ids(df: DataFrame, order: list[str], name: str = "id", partitions: int | None = None) -> DataFrame:
    """Number the rows 1..N in ``order`` (ascending, NULL first), without
    moving all rows into one partition.

    Rows are range-partitioned and sorted within partitions; the position in a
    partition comes from ``monotonically_increasing_id`` and each partition's
    offset from a per-partition count, a table with one row per partition.
    """
    n = partitions or df.sparkSession.sparkContext.defaultParallelism
    keys = [F.col(c).asc_nulls_first() for c in order]
    ranged = df.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
    # Spark draws the bounds from a sample that may differ between runs of one
    # plan, so rows and sizes must come from the same, stored, partitioning.
    tagged = materialize(ranged.withColumn("_mid", F.monotonically_increasing_id()), "numbered rows")
    tagged = tagged.withColumn("_part", F.shiftright("_mid", 33)).withColumn(
        "_pos", F.col("_mid").bitwiseAND((1 << 33) - 1))
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    from pyspark.sql import Window
    offsets = sizes.select("_part", (F.sum("_n").over(
        Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"))
    joined = tagged.join(F.broadcast(offsets), "_part")
    return joined.select(
        (F.coalesce(F.col("_off"), F.lit(0)) + F.col("_pos") + 1).alias(name),
        *[F.col(c) for c in df.columns])


def surrogate_keys(df: DataFrame, attributes: list[str], name: str = "id") -> DataFrame:
    """A dense integer id per distinct attribute combination, in sorted order."""
    return dense_ids(df.select(*attributes).distinct(), attributes, name)


def attach_surrogate_keys(df: DataFrame, keys: DataFrame, attributes: list[str], name: str = "id") -> DataFrame:
    """Map every row of ``df`` to its id, matching attributes NULL-safely."""
    rows, ids = df.alias("_rows"), keys.alias("_ids")
    cond = [F.col(f"_rows.{c}").eqNullSafe(F.col(f"_ids.{c}")) for c in attributes]
    return rows.join(ids, cond, "left").select(*[F.col(f"_rows.{c}") for c in df.columns],
                                               F.col(f"_ids.{name}"))


def audit_relationships(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per entity table: null keys, repeated keys, orphans, keys
    missing from the table and one-to-one breaches.

    Each table is reduced to one row per key first (partial aggregation absorbs
    hot keys), then full-outer-joined with evento's distinct keys, so a single
    aggregate yields every measure.
    """
    key = model.KEY
    evento_keys = (tables["evento"].where(F.col(key).isNotNull()).select(key).distinct()
                   .withColumn("_in_evento", F.lit(True)))
    parts = []
    for name, table in tables.items():
        one_to_one = model.CARDINALITY.get(name) == "1:1"
        others = [c for c in table.columns if c != key]
        aggs = [F.count(F.lit(1)).alias("n")]
        if one_to_one:
            aggs.append(F.count_distinct(F.struct(*others)).alias("v"))
        per_key = table.groupBy(key).agg(*aggs)
        j = per_key.join(evento_keys, key, "full_outer")
        keyed = F.col(key).isNotNull() & F.col("n").isNotNull()
        breaches = (F.count_if(keyed & (F.col("v") > 1)) if one_to_one
                    else F.lit(None).cast("long"))
        parts.append(j.agg(
            F.lit(name).alias("tabela"),
            F.coalesce(F.sum("n"), F.lit(0)).alias("linhas"),
            F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("n"))), F.lit(0)).alias("chaves_nulas"),
            F.count_if(keyed).alias("chaves_distintas"),
            F.count_if(keyed & (F.col("n") > 1)).alias("chaves_repetidas"),
            F.coalesce(F.sum(F.when(keyed & F.col("_in_evento").isNull(), F.col("n"))),
                       F.lit(0)).alias("orfas"),
            F.count_if(F.col("_in_evento") & F.col("n").isNull()).alias("sem_registro"),
            breaches.alias("violacoes_1_1")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
