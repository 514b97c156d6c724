"""Connected components by iterative graph contraction.

In each iteration, every node takes the label of a nearby node, and nodes with the same label are merged. The
graph shrinks by a constant factor, so even a long chain converges in O(log n) iterations, and fully
contracted components drop out. Neighbours are aggregated rather than collected into a list, so high-degree
nodes are safe. See Bögeholz, Brand and Todor, "In-database connected component analysis" (2020).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillmart.operators.lookups import lookup_join
from tillmart.storage.scratch import materialize


def _distinct_edges(edges: DataFrame) -> DataFrame:
    non_loop_edges = edges.where(F.col("a") != F.col("b"))
    return materialize(
        non_loop_edges.select(
            F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
        ).distinct()
    )


def _propagate_two_hop_labels(edges: DataFrame, seed: int) -> DataFrame:
    """Follow the lowest-hash neighbour for two hops and label each node with whichever hop has the lower hash."""

    def hash_node(node: str) -> Column:
        return F.xxhash64(F.lit(seed), node)

    adjacency = edges.union(edges.select("b", "a")).toDF("node", "neighbour")
    hops = adjacency.groupBy("node").agg(
        F.min(F.struct(hash_node("neighbour"), "neighbour"))["neighbour"].alias("hop")
    )
    label = F.when(hash_node("hop") <= hash_node("second_hop"), F.col("hop")).otherwise(
        F.col("second_hop")
    )
    two_hops = lookup_join(hops, hops.toDF("hop", "second_hop"), ["hop"], "inner")
    return materialize(two_hops.select("node", label.alias("component")))


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    joined = df.join(labels.toDF(column, "_label"), column, "left")
    return joined.withColumn(column, F.coalesce("_label", column)).select(*df.columns)


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign each non-isolated ``node`` a ``component`` ID, which is one of the nodes in that component.

    ``edges`` has two columns and is treated as undirected. Duplicates, self-loops and null endpoints are ignored.
    """
    edges = _distinct_edges(edges.toDF("a", "b"))
    labels_by_iteration = []
    while not edges.isEmpty():
        labels = _propagate_two_hop_labels(edges, seed=len(labels_by_iteration))
        labels_by_iteration.append(labels)
        edges = _distinct_edges(_relabel(_relabel(edges, "a", labels), "b", labels))
    # Resolve labels from the last (smallest) iteration to the first, so the full node set is joined only once.
    components = (
        labels_by_iteration.pop()
        if labels_by_iteration
        else edges.toDF("node", "component")
    )
    for labels in reversed(labels_by_iteration):
        components = _relabel(labels, "component", components)
    return components
