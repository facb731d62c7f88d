"""Traverse linked lists in parallel using pointer doubling, which covers twice as many links each iteration."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealflow.operators.skew import salted_join
from dealflow.sources.scratch import materialize


def traverse_chains(links_df: DataFrame, start_key: str) -> DataFrame:
    """Return the keys reachable from `start_key` in each chain as `(chain, key, step)`, with zero-based steps.

    `links_df` has a 64-bit `chain` ID, a string `key` that is unique within the chain, and a `next_key` that is
    null for terminal nodes. It is scanned multiple times. Traversal stops before revisiting a key. A referenced
    key with no row of its own is included as the final step. Completed chains are excluded from later iterations.
    """
    # `visited_df` holds the first `stride` keys of each active chain; `jumps_df` points `stride` links ahead.
    visited_df = links_df.select(
        "chain", F.lit(start_key).alias("key"), F.lit(0).cast("bigint").alias("step")
    ).distinct()
    jumps_df = links_df.select("chain", "key", "next_key").filter(
        F.col("next_key").isNotNull()
    )
    stride, completed_dfs = 1, []
    while True:
        reached_df = visited_df.join(jumps_df, ["chain", "key"]).select(
            "chain", "next_key", F.col("step") + stride
        )
        visited_df = materialize(
            visited_df.union(reached_df)
            .groupBy("chain", "key")
            .agg(F.min("step").alias("step"))
        )
        stride *= 2
        active_chains_df = visited_df.filter(F.col("step") == stride - 1).select(
            "chain"
        )
        if active_chains_df.isEmpty():
            return reduce(DataFrame.unionByName, completed_dfs, visited_df)
        completed_dfs.append(
            salted_join(visited_df, active_chains_df, "chain", "left_anti")
        )
        visited_df = salted_join(visited_df, active_chains_df, "chain", "left_semi")
        active_jumps_df = salted_join(jumps_df, active_chains_df, "chain", "left_semi")
        next_jumps_df = jumps_df.toDF("chain", "next_key", "target")
        doubled_jumps_df = salted_join(
            active_jumps_df,
            next_jumps_df,
            ["chain", "next_key"],
            "inner",
            skew_of=jumps_df,
        )
        jumps_df = materialize(
            doubled_jumps_df.select("chain", "key", F.col("target").alias("next_key"))
        )
