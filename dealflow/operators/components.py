"""Connected components by randomised contraction (Boegeholz, Brand and Todor, ICDE 2020).

Each iteration merges every node into its lowest-ranked neighbour. Using a new random ranking each time
eliminates a constant fraction of the nodes regardless of graph topology, so even long chains converge in a
logarithmic number of iterations. Components contracted to a single node are excluded from later iterations.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealflow.operators.skew import salted_join
from dealflow.sources.scratch import materialize


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return `(node, component)` labels for undirected edges `(a, b)` with node IDs of any orderable type.

    Each component is identified by one of its node IDs. Nodes with only self-loops are omitted.
    """
    edges_df = _materialize_distinct_edges(edges_df)
    merge_history = []
    while not edges_df.isEmpty():
        merges_df = materialize(_merges(edges_df, len(merge_history)))
        merge_history.append(merges_df)
        edges_df = _materialize_distinct_edges(
            _relabel(
                _relabel(edges_df, "a", merges_df), "b", merges_df, skew_of=edges_df
            )
        )
    labels_df = (
        merge_history.pop() if merge_history else edges_df.toDF("node", "component")
    )
    for merges_df in reversed(merge_history):
        labels_df = materialize(_relabel(merges_df, "component", labels_df))
    return labels_df


def _relabel(
    df: DataFrame, column: str, labels_df: DataFrame, skew_of: DataFrame | None = None
) -> DataFrame:
    """Replace node IDs in `column` with their component IDs, leaving unlabelled nodes unchanged."""
    lookup_df = labels_df.select(
        F.col("node").alias(column), F.col("component").alias("_label")
    )
    joined_df = salted_join(df, lookup_df, column, skew_of=skew_of)
    return joined_df.withColumn(column, F.coalesce("_label", column)).drop("_label")


def _materialize_distinct_edges(edges_df: DataFrame) -> DataFrame:
    canonical_df = edges_df.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return materialize(canonical_df.filter(F.col("a") != F.col("b")).distinct())


def _merges(edges_df: DataFrame, iteration: int) -> DataFrame:
    """Map each node to the lowest-ranked node among itself and its neighbours.

    The first iteration ranks by ID, so a star of any size centred on its lowest ID contracts in one step.
    """
    a_is_lower = (
        F.xxhash64("a", F.lit(iteration)) < F.xxhash64("b", F.lit(iteration))
        if iteration
        else F.lit(True)
    )
    lower_node = F.when(a_is_lower, F.col("a")).otherwise(F.col("b"))
    candidates_df = edges_df.select(
        F.explode(F.array("a", "b")).alias("node"), lower_node.alias("offer")
    )
    rank = F.xxhash64("offer", F.lit(iteration)) if iteration else F.col("offer")
    return candidates_df.groupBy("node").agg(F.min_by("offer", rank).alias("component"))
