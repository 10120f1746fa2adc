"""Iterative graph algorithms as DataFrame joins and aggregations.

Each iteration is a join plus a grouped aggregate; the iterate is
checkpointed to the session's shared checkpoint folder every few rounds,
which cuts the lineage (so plans stay small) and makes a lost executor cost
at most a few rounds. Convergence is tested with one small aggregate job.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunelake.sources.scratch import checkpoint_root


def components_of_edges(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Connected components of an edge list: (node, component), for every node on an edge.

    ``component`` is the least node of the component. Each round links every
    neighbour of a node to the least of them, first the larger neighbours,
    then the smaller ones, which shortens a chain by a constant factor; the
    rounds go on until the edges no longer change, and then every node points
    at its component. Long chains need few rounds (logarithmic in practice).
    Each round is checkpointed to the shared checkpoint folder.
    """
    checkpoint_root(edges.sparkSession)
    x, y = F.col(a), F.col(b)
    links = (
        edges.where(x.isNotNull() & y.isNotNull())
        .select(F.greatest(x, y).alias("u"), F.least(x, y).alias("v"))
        .distinct().checkpoint(eager=True)
    )
    state = None
    while True:
        both = links.union(links.select(F.col("v").alias("u"), F.col("u").alias("v"))).where(F.col("u") != F.col("v"))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        larger = both.where(F.col("v") > F.col("u")).join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = larger.groupBy("u").agg(F.min("v").alias("m"))
        smaller = larger.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"), F.col("u").alias("w"))
        linked = smaller.where(F.col("u") != F.col("v")).select("u", "v").union(smaller.select(F.col("w").alias("u"), "v"))
        loops = links.where(F.col("u") == F.col("v"))
        links = linked.union(loops).distinct().checkpoint(eager=True)
        now = links.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v")), F.sum(F.hash("u", "v").cast("long"))).first()
        if now == state:
            break
        state = now
    nodes = links.select(F.col("u").alias("node"), F.col("v").alias("component"))
    roots = links.select(F.col("v").alias("node"), F.col("v").alias("component"))
    # An edge from a node to itself stays beside the node's link to a lesser one.
    return nodes.union(roots).groupBy("node").agg(F.min("component").alias("component"))


def linked_components(
    memberships: DataFrame,
    nodes: DataFrame,
    node: str = "node",
    group: str = "group",
) -> DataFrame:
    """Connected components of nodes linked by sharing a group.

    ``memberships`` holds (node, group) pairs; ``nodes`` every node (those
    without a group form their own component). Returns (node, component,
    size) with ``component`` the least node id in the component. Each member
    of a group is linked to the group's least member, so the edges grow with
    the memberships, not with pairs of members.
    """
    links = memberships.select(F.col(node).alias("a"), F.col(group).alias("g")).where(F.col("g").isNotNull())
    leaders = links.groupBy("g").agg(F.min("a").alias("b"))
    found = components_of_edges(links.join(leaders, "g").select("a", "b"))
    labels = nodes.select(F.col(node).alias("node")).distinct().join(found, "node", "left").select(
        "node", F.coalesce("component", "node").alias("component")
    )
    sizes = labels.groupBy("component").agg(F.count("*").alias("size"))
    return labels.join(sizes, "component").select(F.col("node").alias(node), "component", "size")


def pagerank(
    edges: DataFrame,
    src: str = "src",
    dst: str = "dst",
    weight: str = "weight",
    damping: float = 0.85,
    tolerance: float = 1e-9,
    checkpoint_every: int = 5,
) -> DataFrame:
    """Weighted PageRank with dangling-node mass spread evenly.

    rank(v) = (1 - d)/N + d * (sum over u->v of rank(u) * w(u,v) / out(u)
    + sum of rank over nodes without out-edges / N); ranks sum to 1. Iterates
    until no node changes by ``tolerance`` or more between two rounds.
    Returns (node, rank).

    Each round's plan reads the previous ranks once (persisted, and every
    ``checkpoint_every`` rounds checkpointed, which cuts the lineage), so the
    plan grows linearly between checkpoints. One aggregate then yields both
    the largest change and the dangling mass the next round needs.
    """
    spark = edges.sparkSession
    checkpoint_root(spark)
    e = edges.groupBy(F.col(src).alias("s"), F.col(dst).alias("d")).agg(F.sum(weight).alias("w"))
    out_w = e.groupBy("s").agg(F.sum("w").alias("out"))
    links = e.join(out_w, "s").select("s", "d", (F.col("w") / F.col("out")).alias("p")).checkpoint(eager=True)
    nodes = (
        links.select(F.col("s").alias("node")).union(links.select(F.col("d").alias("node"))).distinct()
        .join(out_w.select(F.col("s").alias("node"), F.lit(True).alias("has_out")), "node", "left")
        .select("node", F.coalesce("has_out", F.lit(False)).alias("has_out"))
        .checkpoint(eager=True)
    )
    n = nodes.count()
    if n == 0:
        return nodes.select("node", F.lit(0.0).alias("rank"))
    ranks = nodes.select("node", "has_out", F.lit(1.0 / n).alias("rank"))
    dangling = nodes.where(~F.col("has_out")).count() / n
    held: DataFrame | None = None
    for i in itertools.count(1):
        contrib = links.join(ranks.select(F.col("node").alias("s"), "rank"), "s").groupBy(
            F.col("d").alias("node")
        ).agg(F.sum(F.col("rank") * F.col("p")).alias("c"))
        base = (1.0 - damping) / n + damping * dangling / n
        new = nodes.join(contrib, "node", "left").select(
            "node", "has_out", (F.lit(base) + F.lit(damping) * F.coalesce("c", F.lit(0.0))).alias("rank"),
        )
        new = new.checkpoint(eager=True) if i % checkpoint_every == 0 else new.persist()
        stats = new.join(ranks.select("node", F.col("rank").alias("prev")), "node").agg(
            F.max(F.abs(F.col("rank") - F.col("prev"))).alias("change"),
            F.coalesce(F.sum(F.when(~F.col("has_out"), F.col("rank"))), F.lit(0.0)).alias("dangling"),
        ).first()
        if held is not None:
            held.unpersist()
        held = new
        ranks = new
        dangling = float(stats["dangling"])
        if stats["change"] is None or stats["change"] < tolerance:
            break
    return ranks.select("node", "rank")
