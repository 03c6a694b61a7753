"""Latest-arrival-wins merges of delivered records into a stored table.

Stored rows that came from a delivery keep the delivery's ordering key
(arrival time, file, line) in hidden columns.  A merge keeps, per key, the
greatest ordering key among the stored delivered row and the new records, so
applying the same records twice, or an older file after a newer one, leaves
the table unchanged: merges commute, which is what makes restarts safe.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sentinela.session import materialize

ORDER = "_ordem_entrega"


def latest_per_key(records: DataFrame, key: str, order: list[str], values: list[str]) -> DataFrame:
    """One row per key: the values of the record with the greatest ``order``.

    ``max_by`` merges partial results map-side, so a key with very many
    records is reduced before the shuffle instead of gathered in one task.
    """
    rows = records.where(F.col(key).isNotNull()).select(
        key, F.struct(*order).alias(ORDER), F.struct(*values).alias("_v"))
    best = rows.groupBy(key).agg(F.max(ORDER).alias(ORDER), F.max_by("_v", ORDER).alias("_v"))
    return best.select(key, ORDER, *[F.col(f"_v.{c}").alias(c) for c in values])


def latest_rows(records: DataFrame, key: str, order: list[str], values: list[str]) -> DataFrame:
    """The winning record of each key with its ``order`` columns, ready to be stored and merged later."""
    return latest_per_key(records, key, order, values).select(key, *values, f"{ORDER}.*")


def with_no_delivery(base: DataFrame, order_type: str) -> DataFrame:
    """Base rows carry an empty ordering key: any delivery outranks them."""
    return base.withColumn(ORDER, F.lit(None).cast(order_type))


def apply_latest(state: DataFrame, records: DataFrame, key: str, order: list[str]) -> DataFrame:
    """Merge delivered ``records`` into ``state`` (which has the hidden
    ordering column).  Every row of a delivered key is replaced by the one
    winning row; other rows, NULL keys included, stay as they are."""
    values = [c for c in state.columns if c not in (key, ORDER)]
    # One row per delivered key, read twice below (winners and the keys whose
    # stored rows are replaced): materialise it once.
    incoming = materialize(latest_per_key(records, key, order, values), "entregas-vencedoras")
    delivered = state.where(F.col(ORDER).isNotNull()).unionByName(incoming)
    winners = (delivered.select(key, ORDER, F.struct(*values).alias("_v"))
               .groupBy(key).agg(F.max(ORDER).alias(ORDER), F.max_by("_v", ORDER).alias("_v"))
               .select(key, ORDER, *[F.col(f"_v.{c}").alias(c) for c in values]))
    base = state.where(F.col(ORDER).isNull())
    # Rows without a key can never be replaced; they bypass the join, where
    # they would all hash to one partition however many there are.
    keyless = base.where(F.col(key).isNull())
    untouched = base.where(F.col(key).isNotNull()).join(incoming.select(key), key, "left_anti")
    return keyless.unionByName(untouched).unionByName(winners).select(*state.columns)
