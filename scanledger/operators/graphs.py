"""Connected components and hierarchy rollups, with iteration counts logarithmic in graph depth."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    greatest,
    inline,
    isnotnull,
    least,
    struct,
    when,
    zeroifnull,
)

from scanledger.operators.joins import lookup_join
from scanledger.session import write_work_table


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` in the two-column `edges` with the minimum node of its `component`.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014). Each step is a per-node minimum followed by a join, so a
    high-degree node's neighbours are never collected. Nodes with only self-loops are excluded.
    """
    directed_edges = write_work_table(
        edges.select(
            greatest(*edges.columns).alias("node"), least(*edges.columns).alias("to")
        )
        .filter(col("node") != col("to"))
        .distinct()
    )
    while not _is_star_forest(directed_edges):
        directed_edges = write_work_table(_small_star(_large_star(directed_edges)))
    roots = directed_edges.select(col("to").alias("node"), "to").distinct()
    return directed_edges.unionByName(roots).withColumnRenamed("to", "component")


def _symmetrise_edges(edges: DataFrame) -> DataFrame:
    reversed_edge = struct(col("to").alias("node"), col("node").alias("to"))
    return edges.select(inline(array(struct("node", "to"), reversed_edge)))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    return (
        _symmetrise_edges(edges)
        .groupBy("node")
        .agg(
            count("*").alias("degree"),
            bool_or(col("to") < col("node")).alias("is_leaf"),
        )
        .filter(col("is_leaf") & (col("degree") > 1))
        .isEmpty()
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = (
        edges.groupBy("node")
        .agg(F.min("to").alias("least"))
        .withColumnRenamed("node", "to")
    )
    return (
        lookup_join(edges, min_neighbours, ["to"])
        .select("node", coalesce("least", "to").alias("to"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    min_neighbours = edges.groupBy("node").agg(F.min("to").alias("least"))
    source_node = when(col("to") == col("least"), col("node")).otherwise(col("to"))
    return (
        lookup_join(edges, min_neighbours, ["node"])
        .select(source_node.alias("node"), col("least").alias("to"))
        .distinct()
    )


def roll_up_hierarchy(
    nodes: DataFrame, key_col: str, parent_col: str, weight_col: str
) -> DataFrame:
    """Compute each node's root (`top`), `depth` and `total` subtree weight.

    A node is a root if its parent is null, itself or unknown. All three results are null for a node
    whose ancestor path reaches a cycle. Uses pointer jumping: each iteration doubles the distance
    to the tracked ancestor and propagates the node's accumulated weight to that ancestor.
    """
    parent_lookup = nodes.select(
        col(key_col).alias(parent_col), col(key_col).alias("ancestor")
    )
    ancestor = when(col("ancestor") != col(key_col), col("ancestor"))
    state = lookup_join(nodes, parent_lookup, [parent_col]).select(
        key_col,
        weight_col,
        ancestor.alias("ancestor"),
        when(ancestor.isNull(), col(key_col)).alias("top"),
        when(ancestor.isNull(), 0).alias("depth"),
        col(weight_col).alias("total"),
    )
    distance = 1
    while True:
        state = write_work_table(
            _pointer_jump_step(state, key_col, weight_col, distance)
        )
        distance *= 2
        # Depths are contiguous: if no node is at the maximum depth covered so far, none is deeper.
        if state.filter(col("depth") == distance - 1).isEmpty():
            break
    total = when(isnotnull("top"), col("total")).alias("total")
    return state.select(key_col, "top", "depth", weight_col, total)


def _pointer_jump_step(
    state: DataFrame, key_col: str, weight_col: str, distance: int
) -> DataFrame:
    ancestor_states = state.select(
        col(key_col).alias("ancestor"),
        struct("ancestor", "top", "depth").alias("above"),
    )
    descendant_totals = state.groupBy(col("ancestor").alias(key_col)).agg(
        F.sum("total").alias("below")
    )
    return lookup_join(
        state.join(descendant_totals, key_col, "left"), ancestor_states, ["ancestor"]
    ).select(
        key_col,
        weight_col,
        "above.ancestor",
        coalesce("top", "above.top").alias("top"),
        coalesce("depth", col("above.depth") + distance).alias("depth"),
        (col("total") + zeroifnull("below")).alias("total"),
    )
