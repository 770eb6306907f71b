"""Graph algorithms on membership tables, where two members are adjacent if they share a group.

These operators never generate all pairs within a group, so groups can be arbitrarily large.
Every loop runs to convergence.
"""

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from rateloom.operators.columns import union_all
from rateloom.operators.joins import lookup_join
from rateloom.session import get_min_split_rows
from rateloom.sources.scratch import materialize

# Number of Arrow batches a task merges at once: a million edges at Spark's default batch size.
_BATCHES_PER_MERGE = 100


def connected_components(
    memberships: DataFrame, member_col: str, group_col: str
) -> DataFrame:
    """Return one row per member with ``component``, the lowest member in its connected component.

    Alternates the large-star and small-star steps of Kiveris et al. (2014), so the number of
    iterations is logarithmic in the path length. Between iterations, edges are also contracted
    within each partition, much like a map-side combiner.
    """
    pairs = memberships.select(col(member_col).alias("child"), group_col).distinct()
    pairs = materialize(pairs)
    group_roots = pairs.groupBy(group_col).agg(F.min("child").alias("parent"))
    num_partitions = pairs.count() // get_min_split_rows(pairs.sparkSession) + 1
    edges = _contract_edges(
        lookup_join(pairs, group_roots, group_col).select("child", "parent"),
        num_partitions,
    )
    while not _is_star_forest(edges):
        edges = _contract_edges(
            _small_star(materialize(_large_star(edges))), num_partitions
        )
    members = pairs.select("child").distinct().join(edges, "child", "left")
    return members.select(
        col("child").alias(member_col), coalesce("parent", "child").alias("component")
    )


def nearest_sources(
    memberships: DataFrame, sources: DataFrame, member_col: str, group_col: str
) -> DataFrame:
    """Return each reachable member's nearest ``source`` (lowest on ties) and distance in ``hops``.

    Runs a multi-source breadth-first search with one iteration per hop. Each iteration drops the
    groups it visited, so the input shrinks as the search proceeds.
    """
    pairs = (
        memberships.select(member_col, group_col)
        .toDF("member", "group")
        .dropna()
        .distinct()
    )
    seeds = sources.select(col(member_col).alias("member")).distinct()
    levels = [materialize(seeds.selectExpr("member", "0 AS hops", "member AS source"))]
    while not levels[-1].isEmpty():
        frontier_groups = lookup_join(pairs, levels[-1], "member").groupBy("group")
        group_sources = frontier_groups.agg(F.min("source").alias("source"))
        labeled_pairs = materialize(lookup_join(pairs, group_sources, "group", "left"))
        pairs = labeled_pairs.where("source IS NULL").drop("source")
        reached = (
            labeled_pairs.where("source IS NOT NULL")
            .groupBy("member")
            .agg(lit(len(levels)).alias("hops"), F.min("source").alias("source"))
        )
        # Groups from earlier levels were already dropped, so only the last level can be revisited.
        levels.append(materialize(reached.join(levels[-1], "member", "left_anti")))
    return union_all(levels).withColumnRenamed("member", member_col)


def connected_component_labels(
    src: np.ndarray, dst: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Label nodes 0, 1, ... with the lowest node in their component, computed in memory."""
    roots = np.arange(num_nodes)
    while (roots[src] != roots[dst]).any():
        src_roots, dst_roots = roots[src], roots[dst]
        np.minimum.at(
            roots, np.maximum(src_roots, dst_roots), np.minimum(src_roots, dst_roots)
        )
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def _large_star(edges: DataFrame) -> DataFrame:
    """Reattach each child to the lowest neighbor of its parent."""
    min_neighbors = edges.groupBy(col("child").alias("parent")).agg(
        F.min("parent").alias("lowest")
    )
    joined = lookup_join(edges, min_neighbors, "parent", "left")
    return joined.select(
        "child", coalesce("lowest", "parent").alias("parent")
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Attach each child and all its other parents to its lowest parent."""
    min_parents = edges.groupBy("child").agg(F.min("parent").alias("lowest"))
    return lookup_join(edges, min_parents, "child").selectExpr(
        "if(parent = lowest, child, parent) AS child", "lowest AS parent"
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every child has one parent and no parent is itself a child."""
    endpoints = edges.selectExpr("stack(2, child, 1, parent, 0) AS (node, is_child)")
    nodes = endpoints.groupBy("node").agg(
        F.max("is_child").alias("is_child"), count("*").alias("n")
    )
    return nodes.where("is_child = 1 AND n > 1").isEmpty()


def _contract_edges(edges: DataFrame, num_partitions: int) -> DataFrame:
    """Contract edges per partition, coalescing first because larger partitions merge more."""
    edges = edges.where("child != parent").distinct().coalesce(num_partitions)
    return materialize(edges.mapInPandas(_contract_partition_edges, edges.schema))


def _contract_partition_edges(
    batches: Iterator[pd.DataFrame],
) -> Iterator[pd.DataFrame]:
    """Replace each bounded chunk of edges with an edge from each node to its component minimum."""
    for chunk in batched(batches, _BATCHES_PER_MERGE):
        edges = pd.concat(chunk)
        endpoint_ids, nodes = pd.factorize(
            pd.concat([edges["child"], edges["parent"]]), sort=True
        )
        roots = connected_component_labels(*np.split(endpoint_ids, 2), len(nodes))
        is_child = roots != np.arange(len(nodes))
        yield pd.DataFrame({"child": nodes[is_child], "parent": nodes[roots[is_child]]})
