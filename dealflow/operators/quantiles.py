"""Exact quantiles for arbitrarily large groups."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealflow.operators.sequences import OrderedGroups


def exact_percentiles(
    df: DataFrame,
    group_cols: Sequence[str],
    column: str,
    percentiles: Mapping[str, int],
    skew_of: DataFrame | None = None,
) -> DataFrame:
    """Compute nearest-rank percentiles per group, with one output column per name in `percentiles`.

    Each result is the non-null value at rank ceil(n * percentile / 100). Spark's built-in exact percentile
    holds all of a group's distinct values in one task's memory. This instead computes a skew-aware cumulative
    sum over value counts. Groups with only null values are omitted.
    """
    counts_df = (
        df.filter(F.col(column).isNotNull())
        .groupBy(*group_cols, column)
        .agg(F.count("*").alias("_rows"))
    )
    ranked_df = OrderedGroups(
        df if skew_of is None else skew_of, group_cols, [column]
    ).annotate(
        counts_df,
        running_sum={"_place": F.col("_rows")},
        total={"_size": F.col("_rows")},
    )
    return ranked_df.groupBy(*group_cols).agg(
        *(
            F.min(
                F.when(
                    F.col("_place") * 100 >= F.col("_size") * percentile, F.col(column)
                )
            ).alias(name)
            for name, percentile in percentiles.items()
        )
    )
