"""Join on keys of which a few hold very many rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_crowded(left: DataFrame, right: DataFrame, key: str, how: str = "inner") -> DataFrame:
    """Join on ``key``, where ``left`` may have very many rows of one key and ``right`` has one of each.

    Spark splits a crowded partition among tasks only if it shuffled both sides
    for the join, and a side that was grouped by the key needs no shuffle.
    Comparing the keys' hashes too makes it shuffle both.  ``how`` is inner,
    left or left_semi; NULL keys match nothing.
    """
    a, b = (F.col(f"{side}.`{key}`") for side in ("l", "r"))
    joined = left.alias("l").join(right.alias("r"), (a == b) & (F.hash(a) == F.hash(b)), how)
    if how == "left_semi":
        return joined
    return joined.select("l.*", *[F.col(f"r.`{name}`") for name in right.columns if name != key])
