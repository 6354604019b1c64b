"""Algorithms over multiple graphs, identified by non-null ``keys``, with edges from ``source`` to ``target``.

Graphs can be any size: each iteration uses only joins and aggregations, and a chain of n nodes takes about log n
iterations. Each iteration's checkpoint replaces the previous one in shared storage, keeping plans short and recoverable.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    posexplode,
    struct,
    when,
)

from snaptide.operators.common.groups import join_summary
from snaptide.workspace import CheckpointScope, materialize


def find_connected_components(edges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Map each non-root ``node`` to the smallest node in its component, as ``root``. Edges are treated as undirected.

    This alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014), until every component is a star around its smallest node.
    """
    endpoints = ("source", "target")
    links = edges.select(
        *keys, greatest(*endpoints).alias("node"), least(*endpoints).alias("root")
    )
    with CheckpointScope() as checkpoints:
        links = checkpoints.write(links.filter(col("node") != col("root")).distinct())
        while not _is_star_forest(links, keys):
            links = checkpoints.write(
                _small_star(_large_star(links, keys), keys), replacing=links
            )
        return materialize(links)


def shortest_path_depths(edges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the shortest path length to each reachable ``node``, as ``depth``.

    Edges with a null source mark entry points, so their targets have depth 1. Each chain is contracted to
    one weighted edge, and only the remaining junctions are searched.
    """
    with CheckpointScope() as checkpoints:
        edges = checkpoints.write(edges.distinct())
        anchored = _anchor_at_junctions(edges, keys, checkpoints)
        reachable = anchored.join(
            _junction_depths(edges, anchored, keys, checkpoints), [*keys, "anchor"]
        )
        return materialize(
            reachable.select(
                *keys, "node", (col("depth") + col("steps")).alias("depth")
            )
        )


def _is_star_forest(links: DataFrame, keys: Sequence[str]) -> bool:
    """Return whether every non-root node has degree 1."""
    endpoints = links.select(
        *keys, posexplode(array("root", "node")).alias("has_root", "end")
    )
    degrees = endpoints.groupBy(*keys, "end").agg(
        F.max("has_root").alias("has_root"), count("*").alias("links")
    )
    return degrees.filter((col("has_root") == 1) & (col("links") > 1)).isEmpty()


def _min_root_per_node(links: DataFrame, keys: Sequence[str]) -> DataFrame:
    return links.groupBy(*keys, "node").agg(F.min("root").alias("least"))


def _large_star(links: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    min_roots = _min_root_per_node(links, keys).withColumnRenamed("node", "root")
    with_min_root = join_summary(links, min_roots, [*keys, "root"], "left")
    return with_min_root.select(
        *keys, "node", coalesce("least", "root").alias("root")
    ).distinct()


def _small_star(links: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Connect each node and its smaller neighbours to its smallest neighbour."""
    relinked_node = when(col("root") == col("least"), col("node")).otherwise(
        col("root")
    )
    with_min_root = join_summary(
        links, _min_root_per_node(links, keys), [*keys, "node"]
    )
    return with_min_root.select(
        *keys, relinked_node.alias("node"), col("least").alias("root")
    ).distinct()


def _junction_depths(
    edges: DataFrame,
    anchored: DataFrame,
    keys: Sequence[str],
    checkpoints: CheckpointScope,
) -> DataFrame:
    """Compute the ``depth`` of each reachable junction, keyed by ``anchor``."""
    junction_in_edges = edges.join(
        anchored.filter(col("steps") == 0).select(*keys, col("node").alias("target")),
        [*keys, "target"],
        "left_semi",
    )
    contracted_edges = checkpoints.write(
        junction_in_edges.join(
            anchored.withColumnRenamed("node", "source"), [*keys, "source"]
        )
    )

    depths = edges.filter(col("source").isNull()).select(
        *keys, col("target").alias("anchor"), lit(1).alias("depth")
    )
    stats = None
    while True:
        candidate_depths = depths.join(contracted_edges, [*keys, "anchor"]).select(
            *keys,
            col("target").alias("anchor"),
            (col("depth") + col("steps") + 1).alias("depth"),
        )
        min_depths = (
            depths.unionByName(candidate_depths)
            .groupBy(*keys, "anchor")
            .agg(F.min("depth").alias("depth"))
        )
        depths = checkpoints.write(min_depths, replacing=depths)
        previous_stats = stats
        stats = depths.agg(count("*"), F.sum("depth")).first()
        if stats == previous_stats:
            return depths


def _anchor_at_junctions(
    edges: DataFrame, keys: Sequence[str], checkpoints: CheckpointScope
) -> DataFrame:
    """Map each ``node`` to the nearest junction at or upstream of it (``anchor``) and the distance from it (``steps``).

    A junction is an entry point or a node with multiple predecessors. Any other node is reachable only through
    its anchor. Pointer jumping doubles the distance covered per iteration. Nodes unreachable from any junction are dropped.
    """
    predecessors = edges.groupBy(*keys, col("target").alias("node")).agg(
        ((count("*") > 1) | (count("source") == 0)).alias("settled"),
        F.min("source").alias("source"),
    )
    is_resolved = col("settled")
    pointers = predecessors.select(
        *keys,
        "node",
        when(is_resolved, col("node")).otherwise(col("source")).alias("anchor"),
        when(is_resolved, 0).otherwise(1).alias("steps"),
        "settled",
    )
    pointers = checkpoints.write(pointers)
    previous_resolved_count = None
    while True:
        resolved_count, pending_count = pointers.agg(
            count_if(is_resolved), count_if(~is_resolved)
        ).first()
        if not pending_count or resolved_count == previous_resolved_count:
            return pointers.filter(is_resolved).drop("settled")
        previous_resolved_count = resolved_count
        next_pointers = pointers.select(
            *keys,
            col("node").alias("anchor"),
            struct("anchor", "steps", "settled").alias("next"),
        )
        advanced = pointers.filter(~is_resolved).join(next_pointers, [*keys, "anchor"])
        distance = (col("steps") + col("next.steps")).alias("steps")
        advanced = advanced.select(
            *keys, "node", "next.anchor", distance, "next.settled"
        )
        pointers = checkpoints.write(
            pointers.filter(is_resolved).unionByName(advanced), replacing=pointers
        )
