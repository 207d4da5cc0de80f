"""Clusters of cards linked by shared card ids or billing addresses.

Links are never expanded into all pairs of a group: each group's members are
linked to the group's smallest card number, a star with one edge per member.
Connected components are then found with the alternating large-star /
small-star rounds of Kiveris et al. (2014), each a group-by and a join over
the edge list, converging in a logarithmic number of rounds. Every round is
checkpointed to the shared folder to cut the lineage. The smallest neighbour
of each node is stored as well before edges are joined to it: with plain
shuffles under both sides, adaptive execution can split the edges of a node
that has a large part of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardledger.session import shared_dir, stored


def _stars(df: DataFrame, key: Column) -> DataFrame:
    pairs = df.select(key.alias("_k"), F.col("card_number").alias("u")).where(
        F.col("_k").isNotNull() & F.col("u").isNotNull()
    ).distinct()
    hubs = stored(pairs.groupBy("_k").agg(F.min("u").alias("v")), "link-centres")
    return pairs.join(hubs, "_k").select("u", "v").where(F.col("u") != F.col("v"))


def card_links(df: DataFrame) -> DataFrame:
    """Undirected edges (u, v) between card numbers sharing a card id or a trimmed billing address."""
    shared_dir(df.sparkSession)
    edges = _stars(df, F.col("card_id")).unionByName(_stars(df, F.trim(F.col("billing_address"))))
    return edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    low = stored(both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m")), "least-neighbours")
    out = both.join(low, "u").where(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.col("m").alias("v"))
    return out.where(F.col("u") != F.col("v")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    oriented = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()
    low = stored(oriented.groupBy("u").agg(F.min("v").alias("m")), "least-neighbours")
    leaves = oriented.join(low, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    centre = low.select("u", F.col("m").alias("v"))
    return leaves.unionByName(centre).where(F.col("u") != F.col("v")).distinct()


def _converged(edges: DataFrame) -> bool:
    """Every node points to one centre and no centre points anywhere."""
    centres = edges.select(F.col("v").alias("u")).distinct()
    if not edges.join(centres, "u", "left_semi").isEmpty():
        return False
    return edges.groupBy("u").count().where(F.col("count") > 1).isEmpty()


def connected_components(nodes: DataFrame, edges: DataFrame, max_rounds: int = 64) -> DataFrame:
    """Each node with the smallest node of its component as ``component``."""
    shared_dir(edges.sparkSession)
    current = edges.checkpoint(eager=True)
    for _ in range(max_rounds):
        current = _small_star(_large_star(current)).checkpoint(eager=True)
        if _converged(current):
            break
    else:
        raise RuntimeError(f"components did not converge in {max_rounds} rounds")
    labels = current.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return nodes.join(labels, "node", "left").select("node", F.coalesce("component", "node").alias("component"))


def linked_card_clusters(df: DataFrame) -> DataFrame:
    """Every card number with its cluster id (smallest number in the cluster) and cluster size."""
    nodes = df.where(F.col("card_number").isNotNull()).select(F.col("card_number").alias("node")).distinct()
    comp = connected_components(nodes, card_links(df))
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return comp.join(sizes, "component").select(
        F.col("node").alias("card_number"), F.col("component").alias("cluster_id"), "cluster_size"
    )
