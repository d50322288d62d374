"""Reachability and connected components using iterative joins.

Each iteration is materialized to shared storage, which truncates the lineage and limits the cost of a lost
executor to one iteration. Both algorithms run until convergence; there is no depth limit.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import approx_count_distinct, col, count, count_if, lit, when

from smeltery.operators.joins import many_to_many_join, lookup, matching
from smeltery.sources.scratch import materialize_measured

# Maximum average frontier size per source for which path doubling is used.
SMALL_FRONTIER_THRESHOLD = 8
# Skip skew handling for high-degree nodes when an iteration can produce at most this many paths.
PATHS_PER_TASK = 10**7


def shortest_paths(links: DataFrame) -> DataFrame:
    """Return the minimum number of ``hops`` from each ``source`` to every other reachable ``target``.

    ``links`` has the columns ``source`` and ``target``. It may contain cycles, duplicates and nulls.

    Each iteration extends only the frontier, the longest paths found so far. A small frontier, as along chains,
    is joined with all known paths, doubling the search depth. Around a high-degree node that would rediscover each
    pair through every neighbour, so a large frontier advances one edge at a time. An iteration writes only
    new pairs, and deduplicates them only against the known pairs of sources still in the frontier.
    """
    new_paths = (
        links.filter("source != target")
        .select("source", "target", lit(1).alias("hops"))
        .distinct()
    )
    layers, depth, path_count = [], 1, 0
    while True:
        is_frontier = col("hops") == depth
        layer, metrics = materialize_measured(
            new_paths,
            paths=count("*"),
            longest=count_if(is_frontier),
            sources=approx_count_distinct(when(is_frontier, col("source")), rsd=0.2),
        )
        layers.append(layer)
        known_paths = reduce(DataFrame.union, layers)
        path_count = path_count + metrics["paths"]
        if not metrics["longest"]:
            return known_paths
        stride = (
            depth
            if metrics["longest"] <= SMALL_FRONTIER_THRESHOLD * metrics["sources"]
            else 1
        )
        frontier = layer.filter(is_frontier).selectExpr("source", "target AS via")
        suffixes = (known_paths if stride > 1 else layers[0]).selectExpr(
            "source AS via", "target", f"hops + {depth} AS hops"
        )
        fits_one_task = metrics["longest"] * path_count <= PATHS_PER_TASK
        extended = (
            frontier.join(suffixes, "via")
            if fits_one_task
            else many_to_many_join(frontier, suffixes, "via")
        )
        shortest = (
            extended.filter("source != target")
            .groupBy("source", "target")
            .agg(F.min("hops").alias("hops"))
        )
        new_paths = shortest.join(
            matching(known_paths, frontier, "source"), ["source", "target"], "left_anti"
        )
        depth += stride


def component_roots(links: DataFrame) -> DataFrame:
    """Map each linked ``node`` to its ``root``, the smallest node in its connected component. Roots are omitted.

    ``links`` has the columns ``source`` and ``target``, and edges are treated as undirected. This is the
    alternating large-star and small-star algorithm of Kiveris et al., "Connected Components in MapReduce
    and Beyond" (2014). The edge count never grows, and each iteration halves the length of a long chain.
    """
    edges = links.filter("source != target")
    edges = edges.selectExpr(
        "greatest(source, target) AS node", "least(source, target) AS root"
    ).distinct()
    edges, metrics = materialize_measured(edges, moved=count("*"))
    while metrics["moved"]:
        star_edges = (
            _small_star(_large_star(edges))
            .groupBy("node", "root")
            .agg(F.max("moved").alias("moved"))
        )
        edges, metrics = materialize_measured(star_edges, moved=count_if("moved"))
    return edges.select("node", "root")


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's root with that root's smallest neighbour, if it has a smaller one."""
    return lookup(
        edges, _least_neighbours(edges).withColumnRenamed("node", "root"), "root"
    ).selectExpr(
        "node",
        "coalesce(least_neighbour, root) AS root",
        "least_neighbour IS NOT NULL AS moved",
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep only each node's smallest root, and link its other roots to that one."""
    return lookup(edges, _least_neighbours(edges), "node").selectExpr(
        "IF(root = least_neighbour, node, root) AS node",
        "least_neighbour AS root",
        "moved OR root != least_neighbour AS moved",
    )


def _least_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("least_neighbour"))
