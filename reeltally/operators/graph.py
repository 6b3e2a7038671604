"""Connected components of the director-star collaboration graph.

Components are found with the alternating large-star / small-star rounds of
Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014).
Every round is a pair of DataFrame aggregates and joins over the edge list,
so the work is spread over the cluster by node; no neighbourhood is ever
collected into one task. Each aggregate is checkpointed before it is joined:
both sides of the join are then plain shuffles, which adaptive execution
splits where one node, such as the centre of a large component, has most of
the edges. Convergence takes O(log^2 n) rounds. Each round's
edge list is checkpointed to the session's (shared) checkpoint folder. That
cuts the lineage, which matters twice here: a lost executor costs at most one
round, and the logical plan stays small (a round reads the previous edge list
several times, so an uncut plan would grow geometrically).

A component is labelled by its smallest name in code-point order (Spark's
string order).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltally.sources.workspace import checkpoint_dir


def _both_directions(edges: DataFrame) -> DataFrame:
    return edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the node's smallest neighbour (or itself).

    The output pairs are (larger, smaller) with no self-loops; repeats are
    harmless here and removed by the small-star step.
    """
    both = _both_directions(edges)
    smallest = both.groupBy("src").agg(F.min("dst").alias("m")).withColumn("m", F.least("m", "src")).checkpoint()
    return (
        both.where(F.col("dst") > F.col("src"))
        .join(smallest, "src")
        .select(F.col("dst").alias("src"), F.col("m").alias("dst"))
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them.

    The output is distinct (larger, smaller) pairs without self-loops.
    """
    both = _both_directions(edges).where(F.col("dst") < F.col("src"))
    smallest = both.groupBy("src").agg(F.min("dst").alias("m")).checkpoint()
    neighbours = both.join(smallest, "src").select(F.col("dst").alias("src"), F.col("m").alias("dst"))
    centres = smallest.select("src", F.col("m").alias("dst"))
    return neighbours.unionByName(centres).where(F.col("src") != F.col("dst")).distinct()


def _canonical(edges: DataFrame) -> DataFrame:
    """Each undirected edge once, as (larger, smaller), without self-loops."""
    return (
        edges.where(F.col("src") != F.col("dst"))
        .select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """True when no node is both a child and a parent.

    Edges are (larger, smaller) pairs that keep every component connected, so
    a star forest has exactly one star per component, centred on its smallest
    node: the rounds are done.
    """
    parents = edges.select(F.col("dst").alias("src")).distinct()
    return edges.join(parents, "src", "left_semi").isEmpty()


def star_forest(edges: DataFrame) -> DataFrame:
    """Reduce an undirected edge list to one star per component.

    ``edges`` has ``src`` and ``dst`` columns of one orderable type. Returns
    a (``src``, ``dst``) row for every node but the smallest of its
    component, which is ``dst``. Nodes without an edge to another do not
    appear. The rounds always end: each one lowers the sum of neighbours.
    """
    checkpoint_dir(edges.sparkSession)
    current = _canonical(edges).checkpoint()
    while not _is_star_forest(current):
        current = _small_star(_large_star(current)).checkpoint()
    return current


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every node with the smallest node of its component, and count sizes.

    ``nodes`` has a ``node`` column; ``edges`` has ``src`` and ``dst``
    columns naming nodes. Returns ``node``, ``component``, ``component_size``.

    The rounds run on 64-bit ids rather than on the names, which keeps every
    round's shuffles small; the ids are unique (not dense) and checkpointed
    once, so they stay the same when a stage is recomputed. Each component's
    label, its smallest name, is resolved by one aggregate at the end.
    """
    checkpoint_dir(edges.sparkSession)
    names = (
        nodes.select("node")
        .unionByName(edges.select(F.col("src").alias("node")))
        .unionByName(edges.select(F.col("dst").alias("node")))
        .distinct()
        .withColumn("vid", F.monotonically_increasing_id())
        .checkpoint()
    )
    by_src = names.select(F.col("node").alias("src"), F.col("vid").alias("s"))
    by_dst = names.select(F.col("node").alias("dst"), F.col("vid").alias("d"))
    id_edges = edges.join(by_src, "src").join(by_dst, "dst").select(F.col("s").alias("src"), F.col("d").alias("dst"))

    centre = star_forest(id_edges).select(F.col("src").alias("vid"), F.col("dst").alias("centre"))
    members = names.join(centre, "vid", "left").withColumn("centre", F.coalesce("centre", "vid"))
    labels = (
        members.groupBy("centre")
        .agg(F.min("node").alias("component"), F.count(F.lit(1)).alias("component_size"))
        .checkpoint()
    )
    requested = nodes.select("node").distinct()
    return (
        members.join(labels, "centre")
        .join(requested, "node", "left_semi")
        .select("node", "component", "component_size")
    )
