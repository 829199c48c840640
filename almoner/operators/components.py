"""Extended family groups: connected components of the active relationship graph.

Householding is one hop by design; this finds every person reachable
through any chain of active relationship rows, for data stewards.

The components are computed with the alternating large-star / small-star
rounds of Kiveris et al., "Connected Components in MapReduce and Beyond"
(SoCC 2014), written as DataFrame aggregations and joins.  Each round is a
few shuffles over the edge list, the number of rounds grows with the log of
the component size, and each round's edges are checkpointed to the shared
folder so the lineage stays short and a lost executor costs one round.  A
person with very many relations is a hot key only in partial aggregations
and in joins that adaptive execution splits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from almoner.session import shared_work_dir


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect every larger neighbour of a node to the smallest id of its closed neighbourhood."""
    both = edges.select(F.col("hi").alias("node"), F.col("lo").alias("other")).unionByName(
        edges.select(F.col("lo").alias("node"), F.col("hi").alias("other"))
    )
    smallest = both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("m"))
    out = both.join(smallest, "node").where(F.col("other") > F.col("node"))
    return out.select(F.col("other").alias("hi"), F.col("m").alias("lo")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect a node and all its smaller neighbours to the smallest of them."""
    smallest = edges.groupBy("hi").agg(F.min("lo").alias("m"))
    joined = edges.join(smallest, "hi")
    moved = joined.where(F.col("lo") != F.col("m")).select(F.col("lo").alias("hi"), F.col("m").alias("lo"))
    own = smallest.select("hi", F.col("m").alias("lo"))
    return moved.unionByName(own).distinct()


def connected_components(nodes: DataFrame, edges: DataFrame, max_rounds: int = 200) -> DataFrame:
    """``component_id`` (smallest member id) and ``component_size`` for every node.

    ``nodes`` has a column ``id``; ``edges`` has columns ``a`` and ``b``,
    read as undirected.  Self-loops and repeats have no effect.
    """
    shared_work_dir(nodes.sparkSession)
    current = (
        edges.where(F.col("a") != F.col("b"))
        .select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo"))
        .distinct()
        .checkpoint()
    )
    for _ in range(max_rounds):
        nxt = _small_star(_large_star(current)).checkpoint()
        if nxt.subtract(current).isEmpty() and current.subtract(nxt).isEmpty():
            current = nxt
            break
        current = nxt
    else:
        raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")
    root = current.groupBy(F.col("hi").alias("_member")).agg(F.min("lo").alias("_root"))
    labelled = nodes.join(root, nodes["id"] == root["_member"], "left").select(
        "id", F.coalesce(F.col("_root"), F.col("id")).alias("component_id")
    )
    sizes = labelled.groupBy("component_id").agg(F.count(F.lit(1)).alias("component_size"))
    return labelled.join(sizes, "component_id").select("id", "component_id", "component_size")


def relationship_components(people: DataFrame, relationships: DataFrame) -> DataFrame:
    """Per CRM person: the smallest id of their extended family group and its size."""
    ids = people.select(F.col("emplid").alias("id")).distinct()
    active = relationships.where(F.col("eff_status") == F.lit("A")).select(
        F.col("emplid").alias("a"), F.col("emplid_related").alias("b")
    )
    known_a = ids.select(F.col("id").alias("a"))
    known_b = ids.select(F.col("id").alias("b"))
    edges = active.join(known_a, "a", "left_semi").join(known_b, "b", "left_semi")
    out = connected_components(ids, edges)
    return out.select(F.col("id").alias("emplid"), "component_id", "component_size")
