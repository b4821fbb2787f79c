"""Connected components and chain resolution, in a number of iterations logarithmic in their size."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinmart.functions.kernels import least_connected
from kinmart.operators.skew import lookup, materialize_if_large
from kinmart.sources.scratch import materialize

# Contract the graph until at most this many edges remain. A single task can process that many in a second.
LOCAL_EDGE_THRESHOLD = 200_000
_JUMPS_PER_PASS = 3
_MAX_CHAIN_PASSES = 20


def _random_priority(node: str, turn: int) -> Column:
    """Return a pseudo-random node priority, reseeded each iteration so that node ids cannot slow convergence."""
    return F.xxhash64(F.lit(turn), node)


def build_star_edges(node_links: DataFrame) -> DataFrame:
    """Build edges ``(a, b)`` that connect every ``node`` sharing the same ``link``.

    The nodes of each link form a star around one hub node, so a link with n nodes produces n - 1 edges.
    """
    node_links = materialize_if_large(node_links)
    # Use min over a struct rather than min_by, so the hub is deterministic when recomputed.
    hub = F.min(F.struct(_random_priority("node", 0), "node"))["node"]
    hubs = (
        node_links.groupBy("link")
        .agg(hub.alias("b"), F.count("*").alias("holders"))
        .where(F.col("holders") > 1)
    )
    stars = lookup(node_links, hubs, ["link"])
    return stars.where(F.col("node") != F.col("b")).select(
        F.col("node").alias("a"), "b"
    )


def connected_components(
    edges: DataFrame, local_edge_threshold: int = LOCAL_EDGE_THRESHOLD
) -> DataFrame:
    """Label each ``node`` in the edges ``(a, b)`` with its ``component``, identified by one of its member nodes.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each node merges into the neighbour that
    ranks first in a random order. This shrinks the graph by a constant factor per iteration and never grows it.
    """
    edges = materialize(edges)
    leader_mappings: list[DataFrame] = []
    while not leader_mappings or edges.count() > local_edge_threshold:
        leader_mappings.append(
            materialize(_select_leaders(edges, turn=len(leader_mappings)))
        )
        edges = materialize(_contract_edges(edges, leader_mappings[-1]))
    labels = edges.coalesce(1).mapInPandas(
        least_connected, edges.toDF("node", "component").schema
    )
    for leaders in reversed(leader_mappings):
        leader_labels = materialize_if_large(labels).withColumnRenamed("node", "leader")
        labels = lookup(leaders, leader_labels, ["leader"], "left").select(
            "node", F.coalesce("component", "leader").alias("component")
        )
    return labels


def _select_leaders(edges: DataFrame, turn: int) -> DataFrame:
    leader = F.when(
        _random_priority("a", turn) < _random_priority("b", turn), F.col("a")
    ).otherwise(F.col("b"))
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"), leader.alias("leader")
    )
    return candidates.groupBy("node").agg(
        F.min_by("leader", _random_priority("leader", turn)).alias("leader")
    )


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    for side in ("a", "b"):
        edges = lookup(
            edges if side == "a" else materialize_if_large(edges),
            leaders.toDF(side, f"{side}_leader"),
            [side],
        )
    cross_edges = edges.where(F.col("a_leader") != F.col("b_leader"))
    return cross_edges.select(
        F.least("a_leader", "b_leader").alias("a"),
        F.greatest("a_leader", "b_leader").alias("b"),
    ).distinct()


def with_clusters(
    df: DataFrame, node: str, edges: DataFrame, precedence: Column, head: str, size: str
) -> DataFrame:
    """Cluster nodes by ``edges`` and add each cluster's representative as ``head`` and its node count as ``size``.

    ``df`` must have one row per ``node``. The representative is the node with the lowest ``precedence`` value.
    A node without edges forms a singleton cluster.
    """
    labelled = materialize(
        df.join(connected_components(edges).toDF(node, "_cluster"), node, "left")
    )
    members = labelled.where(F.isnotnull("_cluster"))
    clusters = members.groupBy("_cluster").agg(
        F.min_by(node, precedence).alias(head), F.count("*").alias(size)
    )
    isolated_nodes = labelled.where(F.isnull("_cluster") & F.isnotnull(node))
    singletons = isolated_nodes.withColumns(
        {head: F.col(node), size: F.lit(1).cast("long")}
    )
    return (
        lookup(members, clusters, ["_cluster"]).unionByName(singletons).drop("_cluster")
    )


def resolve_chains(links: DataFrame) -> DataFrame:
    """Resolve links ``(node, target)`` to their terminal nodes. Each node may have at most one outgoing link.

    Returns each linked ``node`` with its terminal node as ``end`` and the path length as ``hops``. Each iteration
    applies pointer jumping to the previous iteration's paths, quadrupling the distance covered.
    """
    paths = links.select(
        "node",
        F.col("target").alias("end"),
        F.lit(1).cast("long").alias("hops"),
        F.lit(False).alias("arrived"),
    )
    for _ in range(_MAX_CHAIN_PASSES):
        next_paths = paths.toDF("end", "next_end", "next_hops", "next_arrived")
        unresolved = paths.where(~F.col("arrived"))
        for jump in range(_JUMPS_PER_PASS):
            unresolved = lookup(
                materialize_if_large(unresolved) if jump else unresolved,
                next_paths,
                ["end"],
                "left",
            ).select(
                "node",
                F.coalesce("next_end", "end").alias("end"),
                (F.col("hops") + F.coalesce("next_hops", F.lit(0))).alias("hops"),
                F.coalesce("next_arrived", F.lit(True)).alias("arrived"),
            )
        paths = materialize(paths.where("arrived").unionByName(unresolved))
        if paths.where(~F.col("arrived")).isEmpty():
            return paths.drop("arrived")
    raise ValueError("the links form a cycle")
