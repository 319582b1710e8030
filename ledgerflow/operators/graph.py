"""Graph traversal using iterative joins. Runs to convergence, with an iteration count logarithmic in path length."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    posexplode,
    struct,
    when,
)

from ledgerflow.operators.frames import union_all
from ledgerflow.operators.keyed import lookup, with_key_flag
from ledgerflow.sources.scratch import materialize

# Pointer jumps per iteration. They reuse one shuffle of the pointer table and quadruple the distance covered.
_HOPS_PER_PASS = 3


def connected_components(df: DataFrame) -> DataFrame:
    """Label each linked `node` with the smallest node in its `component`. `df` is a two-column undirected edge list.

    Implements the alternating large-star and small-star algorithm of Kiveris et al., "Connected Components
    in MapReduce and Beyond" (2014). The edge count never grows, and a node's neighbours are only
    aggregated, never collected into a list.
    """
    cols = df.columns
    edges_df = materialize(
        df.select(greatest(*cols).alias("high"), least(*cols).alias("low")).filter(
            "high <> low"
        )
    )
    while not _is_star_forest(edges_df):
        edges_df = materialize(_small_star(_large_star(edges_df)))
    members_df = edges_df.toDF("node", "component")
    return members_df.unionByName(
        members_df.select(col("component").alias("node"), "component").distinct()
    )


def _min_neighbours(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Replace each edge's `low` endpoint with that node's minimum neighbour, if it has a smaller one."""
    joined_df = lookup(
        edges_df, _min_neighbours(edges_df).withColumnRenamed("high", "low"), "low"
    )
    return joined_df.select("high", coalesce("lowest", "low").alias("low"))


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Keep each node's edge to its minimum neighbour, and reconnect its other smaller neighbours to that minimum."""
    new_high = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    return (
        lookup(edges_df, _min_neighbours(edges_df), "high")
        .select(new_high, "lowest")
        .toDF("high", "low")
        .distinct()
    )


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    endpoints_df = edges_df.select(
        posexplode(array("low", "high")).alias("is_high", "node")
    )
    degrees_df = endpoints_df.groupBy("node").agg(
        F.max("is_high").alias("points_down"), count("*").alias("edges")
    )
    return degrees_df.filter("points_down = 1 AND edges > 1").isEmpty()


def trace_to_roots(parents_df: DataFrame) -> DataFrame:
    """Find each node's root by pointer jumping. `parents_df` has one (`node`, `parent`) row per node.

    Returns the input rows with `root` and `depth`, both null if the path leads into a cycle. While any
    acyclic path is unresolved, at least one resolves in the next iteration, so an iteration that resolves
    nothing means that only cyclic paths remain.
    """
    initial_df = with_key_flag(parents_df, "goes_on", parents_df, "parent", "node")
    paths_df = materialize(
        initial_df.withColumns(
            {"reached": col("parent"), "depth": lit(1).cast("bigint")}
        )
    )
    resolved_dfs = []
    while paths_df.select("goes_on").distinct().count() > 1:
        resolved_dfs.append(paths_df.filter("NOT goes_on"))
        paths_df = paths_df.filter("goes_on")
        pointers_df = union_all([*resolved_dfs, paths_df]).select(
            col("node").alias("reached"),
            struct("reached", "depth", "goes_on").alias("onward"),
        )
        for _ in range(_HOPS_PER_PASS):
            paths_df = _advance_pointers(paths_df, pointers_df)
        paths_df = materialize(paths_df)
    at_root = ~col("goes_on")
    return union_all([*resolved_dfs, paths_df]).select(
        "node",
        "parent",
        when(at_root, col("reached")).alias("root"),
        when(at_root, col("depth")).alias("depth"),
    )


def _advance_pointers(paths_df: DataFrame, pointers_df: DataFrame) -> DataFrame:
    return lookup(paths_df, pointers_df, "reached").selectExpr(
        "node",
        "parent",
        "coalesce(onward.goes_on, false) AS goes_on",
        "coalesce(onward.reached, reached) AS reached",
        "depth + coalesce(onward.depth, 0) AS depth",
    )
