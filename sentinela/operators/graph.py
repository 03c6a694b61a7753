"""Connected components over key-to-attribute links, as Spark joins.

Keys sharing an attribute value are linked; components are the transitive
closure.  Attribute values held by a single key link nothing, so they are
dropped before iterating (those keys are their own component), which in
duplicate detection removes nearly all of the graph.  Labels then propagate
as minimum key through the bipartite graph (key -> attribute -> key), with a
pointer-jumping step that lets labels skip ahead along chains, until no label
changes.  Each round is a few aggregations and joins; links are never
expanded into all pairs of keys sharing a value, and labels are written out
every round so lineage stays short and a lost executor recomputes one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sentinela.operators.crowded import join_crowded
from sentinela.session import materialize


def connected_components(pairs: DataFrame, node: str, attribute: str,
                         include_isolated: bool = True) -> DataFrame:
    """(node, component) where component is the smallest node it is linked to.

    ``pairs`` holds (node, attribute) links.  Every node appears once, unless
    ``include_isolated`` is false: then only nodes linked to another node
    appear, all of them in components of two or more.
    """
    links = pairs.select(F.col(node).alias("n"), F.col(attribute).alias("a")).distinct()
    shared = links.groupBy("a").agg(F.count(F.lit(1)).alias("_deg")).where(F.col("_deg") >= 2).select("a")
    edges = materialize(join_crowded(links, shared, "a", "left_semi"), "componentes")
    by_attr = edges.groupBy("a").agg(F.min("n").alias("c"))
    labels = None
    while True:
        spread = join_crowded(edges, by_attr, "a").groupBy("n").agg(F.min("c").alias("c"))
        # All nodes of a large component look up the same label.
        further = spread.select(F.col("n").alias("c"), F.col("c").alias("further"))
        hop = join_crowded(spread, further, "c", "left").select("n", F.least("c", "further").alias("c"))
        hop = materialize(hop, "componentes")
        done = labels is not None and hop.join(labels.withColumnRenamed("c", "_old"), "n") \
            .where(F.col("c") != F.col("_old")).limit(1).isEmpty()
        labels = hop
        if done:
            break
        by_attr = edges.join(labels, "n").groupBy("a").agg(F.min("c").alias("c"))
    if not include_isolated:
        if labels is None:
            labels = edges.select("n", F.col("n").alias("c")).where(F.lit(False))
        return labels.select(F.col("n").alias(node), F.col("c").alias("component"))
    nodes = links.select("n").distinct()
    if labels is None:
        return nodes.select(F.col("n").alias(node), F.col("n").alias("component"))
    return nodes.join(labels, "n", "left").select(
        F.col("n").alias(node), F.coalesce(F.col("c"), F.col("n")).alias("component"))
