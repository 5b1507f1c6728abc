"""Connected components by local contraction (Łącki, Mirrokni and Włodarczyk, 2018).

Each iteration ranks the nodes randomly and merges every node into the minimum-rank node within two
hops. The graph shrinks by a constant factor per iteration, so even long chains converge in a
logarithmic number of iterations, and later ones are cheap. No component is ever collected into a
single task.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    inline,
    lit,
    min_by,
    struct,
    xxhash64,
)

from casemart.operators.joins import lookup_join
from casemart.operators.skew import HotKeys, find_hot_keys
from casemart.runtime import materialize


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return one (`node`, `component`) row per node of a two-column edge list.

    Each component is identified by an arbitrary member node. Nodes with only self-loops are
    excluded.
    """
    input_edges = input_edges.toDF("node", "other").filter(col("node") != col("other"))
    both_directions = array(
        struct("node", "other"),
        struct(col("other").alias("node"), col("node").alias("other")),
    )
    edges = materialize(input_edges.select(inline(both_directions)).distinct())

    merges = []
    while not edges.isEmpty():
        hot_keys = find_hot_keys(edges, "node")
        merges.append(materialize(_choose_merges(edges, hot_keys, seed=len(merges))))
        edges = materialize(_contract_edges(edges, merges[-1], hot_keys))

    components = merges.pop() if merges else edges.toDF("node", "component")
    for mapping in reversed(merges):
        roots = components.toDF("component", "final")
        components = lookup_join(
            mapping, roots, "component", "left", spread_by="node"
        ).select("node", coalesce("final", "component").alias("component"))
    return components


def with_component_totals(
    df: DataFrame, node_col: str, edges: DataFrame, *agg_exprs: Column
) -> DataFrame:
    """Add aggregates over each row's component. An isolated node forms its own component."""
    components = connected_components(edges).withColumnRenamed("node", node_col)
    labelled = materialize(
        df.join(components, node_col, "left").withColumn(
            "component", coalesce("component", node_col)
        )
    )
    totals = labelled.groupBy("component").agg(*agg_exprs)
    return lookup_join(labelled, totals, "component", spread_by=node_col).drop(
        "component"
    )


def _choose_merges(edges: DataFrame, hot_keys: HotKeys, seed: int) -> DataFrame:
    """Map each node to the node with the smallest seeded hash within two hops."""

    def min_by_hash(candidate_col: str) -> Column:
        return min_by(candidate_col, xxhash64(lit(seed), candidate_col))

    one_hop_min = (
        edges.select("other", explode(array("node", "other")).alias("candidate"))
        .groupBy("other")
        .agg(min_by_hash("candidate").alias("nearby"))
    )
    return (
        lookup_join(edges, one_hop_min, "other", spread_by="node", hot=hot_keys)
        .groupBy("node")
        .agg(min_by_hash("nearby").alias("component"))
    )


def _contract_edges(
    edges: DataFrame, mapping: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Remap edge endpoints to their merged nodes, dropping self-loops and duplicate edges."""
    remapped = lookup_join(
        edges, mapping.toDF("node", "new_node"), "node", spread_by="other", hot=hot_keys
    )
    remapped = lookup_join(
        remapped,
        mapping.toDF("other", "new_other"),
        "other",
        spread_by="node",
        hot=hot_keys,
    )
    contracted = remapped.filter(col("new_node") != col("new_other"))
    return contracted.select("new_node", "new_other").toDF("node", "other").distinct()
