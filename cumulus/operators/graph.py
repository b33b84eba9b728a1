"""Property-graph vertices and edges, and iterative graph algorithms.

Vertices are ``(identifier, type, properties)`` and edges
``(subject_identifier, subject_type, object_identifier, object_type,
edge_type, properties)``; properties are JSON object texts.  The iterative
algorithms run one small Spark job per round and cut the lineage with
``checkpoint()`` so the plan does not grow with the number of rounds.
"""

from __future__ import annotations

from collections.abc import Mapping
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cumulus.functions.json import json_object
from cumulus.session import shared_root


def vertices(df: DataFrame, identifier: Column, vtype: str, properties: Mapping[str, Column]) -> DataFrame:
    return df.select(
        identifier.cast("string").alias("identifier"),
        F.lit(vtype).alias("type"),
        json_object(**properties).alias("properties"),
    )


def edges(
    df: DataFrame,
    subject: Column,
    subject_type: str,
    obj: Column,
    object_type: str,
    edge_type: str,
    properties: Mapping[str, Column],
) -> DataFrame:
    return df.select(
        subject.cast("string").alias("subject_identifier"),
        F.lit(subject_type).alias("subject_type"),
        obj.cast("string").alias("object_identifier"),
        F.lit(object_type).alias("object_type"),
        F.lit(edge_type).alias("edge_type"),
        json_object(**properties).alias("properties"),
    )


def vertex_type_counts(vs: DataFrame) -> DataFrame:
    return vs.groupBy("type").agg(F.count(F.lit(1)).alias("vertices"))


def _cut(df: DataFrame) -> DataFrame:
    shared_root(df.sparkSession)  # names the folder that checkpoints go to
    return df.checkpoint(eager=True)


def linked_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """Components of nodes joined by links, as ``(node, component_id)``.

    ``component_id`` is the smallest node of the component; only nodes with a
    link to another node are returned.  Each round hangs the larger neighbours
    of every node on its smallest neighbour, then the smaller ones likewise.
    That contracts long chains, so the rounds grow with the logarithm of their
    length, and it ends when every node hangs on its component's smallest.
    """
    edges = links.select(F.greatest(a, b).alias("v"), F.least(a, b).alias("u")).where("v != u").distinct()
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("u").alias("v"), F.col("v").alias("u")))
        least = both.groupBy("v").agg(F.min("u").alias("m")).select("v", F.least("v", "m").alias("m"))
        larger = both.join(least, "v").where("u > v").select(F.col("u").alias("v"), F.col("m").alias("u")).distinct()
        least = larger.groupBy("v").agg(F.min("u").alias("m"))
        smaller = larger.join(least, "v").where("u != m").select(F.col("u").alias("v"), F.col("m").alias("u"))
        edges = _cut(smaller.unionByName(least.withColumnRenamed("m", "u")).distinct())
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("v", "u").cast("decimal(20,0)"))).first()
        if now == before:
            break
        before = now
    roots = edges.select(F.col("u").alias("node")).distinct()
    return edges.select(F.col("v").alias("node"), F.col("u").alias("component_id")).unionByName(
        roots.select("node", F.col("node").alias("component_id")))


def connected_components(links: DataFrame, node: str, group: str) -> DataFrame:
    """Components of nodes joined through shared groups (a bipartite graph).

    ``links`` holds ``(node, group)`` pairs; two nodes are connected when they
    share a group.  Every node is linked to the smallest node of each of its
    groups, so no pair of other nodes is ever materialised.  Returns
    ``(node, component_id)`` with the smallest node id of the component.
    """
    links = links.select(node, group).where(F.col(node).isNotNull()).distinct()
    hubs = links.groupBy(group).agg(F.min(node).alias("_hub"))
    found = linked_components(links.join(hubs, group), node, "_hub").withColumnRenamed("node", node)
    return links.select(node).distinct().join(found, node, "left").select(
        node, F.coalesce("component_id", node).alias("component_id"))


def triangle_counts(links: DataFrame, a: str, b: str) -> DataFrame:
    """Neighbours and triangles of every linked node, as ``(node, neighbours, triangles)``.

    ``links`` are undirected; repeated and reversed links count once, links of
    a node to itself not at all.  Every link is directed to the end with more
    neighbours, so that of ``m`` links at most ``sqrt(2 m)`` leave one node:
    pairs of links are made there, and never of all neighbours of a hub.
    """
    pairs = _cut(links.select(F.least(a, b).alias("u"), F.greatest(a, b).alias("v")).where("u != v").distinct())
    degrees = pairs.select(F.explode(F.array("u", "v")).alias("node")).groupBy("node").agg(
        F.count(F.lit(1)).alias("neighbours"))
    end = lambda name: degrees.select(F.col("node").alias(name), F.struct("neighbours", "node").alias(f"{name}_size"))
    sized = pairs.join(end("u"), "u").join(end("v"), "v")
    low, high = F.least("u_size", "v_size"), F.greatest("u_size", "v_size")
    directed = _cut(sized.select(low["node"].alias("low"), high["node"].alias("high")))
    open_ends = (
        directed.withColumnRenamed("high", "u").join(directed.withColumnRenamed("high", "v"), "low").where("u < v")
    )
    triangles = open_ends.join(pairs, ["u", "v"]).select(F.explode(F.array("low", "u", "v")).alias("node"))
    counted = triangles.groupBy("node").agg(F.count(F.lit(1)).alias("triangles"))
    return degrees.join(counted, "node", "left").select(
        "node", "neighbours", F.coalesce("triangles", F.lit(0)).alias("triangles"))


def shortest_chains(links: DataFrame, starts: DataFrame, a: str, b: str) -> DataFrame:
    """One shortest way from every start to every node it reaches.

    ``links`` are undirected, ``starts`` has one column of nodes.  Returns
    ``(start, node, distance, chain)``, the start itself at distance 0.  A round
    moves only the nodes found in the round before.  Their neighbours are at
    most one link nearer or farther, so new ones are told by the last two
    rounds alone.  There are as many rounds as the longest distance.
    """
    start = F.col(starts.columns[0])
    ways = links.select(F.col(a).alias("node"), F.col(b).alias("next")).where("node != next")
    ways = _cut(ways.unionByName(ways.select(F.col("next").alias("node"), F.col("node").alias("next"))).distinct())
    newest = _cut(starts.where(start.isNotNull()).distinct().select(
        start.alias("start"), start.alias("node"), F.array(start).alias("chain")))
    found = known = newest
    while not newest.isEmpty():
        reached = newest.join(ways, "node").groupBy("start", F.col("next").alias("node")).agg(F.min("chain").alias("chain"))
        before, newest = newest, _cut(
            reached.join(known.select("start", "node"), ["start", "node"], "left_anti")
            .select("start", "node", F.array_append("chain", F.col("node")).alias("chain")))
        known = before.unionByName(newest)
        found = found.unionByName(newest)
    return found.select("start", "node", (F.size("chain") - 1).alias("distance"), "chain")


def pagerank(
    nodes: DataFrame,
    links: DataFrame,
    node: str = "node",
    src: str = "src",
    dst: str = "dst",
    damping: float = 0.85,
    tol: float = 1e-7,
    check_every: int = 4,
) -> DataFrame:
    """Stationary PageRank of a directed unweighted graph, summing to 1.

    Teleport is uniform and a node without out-links spreads its score over
    all nodes.  With both spreads uniform, the rank vector is proportional to
    the fixed point of ``x = (1 - d) / n + d * P'x``, where ``P'`` leaves out
    the link-less nodes; so each round is one join of the links with the
    scores and one aggregation, with no global sum inside the round, and the
    scores are normalised once at the end.  Every ``check_every`` rounds the
    largest change is compared with ``tol`` times the mean score (one number
    reaches the Spark driver); each round is checkpointed.
    """
    spark = nodes.sparkSession
    nodes = _cut(nodes.select(F.col(node).alias("n")).distinct())
    n = nodes.count()
    if n == 0:
        return spark.createDataFrame([], f"{node} bigint, rank double")
    links = links.select(F.col(src).alias("s"), F.col(dst).alias("d")).where("s != d").distinct()
    deg = links.groupBy("s").agg(F.count(F.lit(1)).alias("deg"))
    links = _cut(links.join(deg, "s"))
    base = (1.0 - damping) / n
    ranks = _cut(nodes.select("n", F.lit(1.0 / n).alias("r")))
    for i in count(1):
        contrib = (
            links.join(ranks.select(F.col("n").alias("s"), "r"), "s")
            .groupBy("d")
            .agg(F.sum(F.col("r") / F.col("deg")).alias("c"))
        )
        new = _cut(ranks.join(contrib.withColumnRenamed("d", "n"), "n", "left").select(
            "n",
            (F.lit(base) + F.lit(damping) * F.coalesce("c", F.lit(0.0))).alias("r"),
            F.col("r").alias("_old"),
        ))
        ranks = new.drop("_old")
        if i % check_every == 0:
            stats = new.agg(
                F.max(F.abs(F.col("r") - F.col("_old"))).alias("delta"),
                F.sum("r").alias("total"),
            ).first()
            if stats["delta"] < tol * stats["total"] / n:
                break
    total = ranks.agg(F.sum("r")).first()[0]
    return ranks.select(F.col("n").alias(node), (F.col("r") / F.lit(total)).alias("rank"))
