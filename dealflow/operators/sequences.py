"""Skew-aware window functions for arbitrarily large ordered groups.

A standard window sends all rows for a key to one task. Here, hot keys are range-partitioned into segments using
sampled boundaries. Each segment is windowed independently, then joined to a one-row summary of the preceding
and following segments. The choice of boundaries affects only load balancing, never the result.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from dealflow.operators.skew import hot_keys, num_shuffle_partitions
from dealflow.sources.scratch import materialize

_BOUNDARIES_PER_PARTITION = 8
_SAMPLES_PER_BOUNDARY = 8

NamedColumns = Mapping[str, Column]


class OrderedGroups:
    """A skew-aware window partitioned by `group_cols` and ordered by `order_cols`.

    `df` is used only for sampling, so pass the cheapest DataFrame with these columns, such as the input before
    deduplication. In the DataFrame passed to `annotate`, `order_cols` must be unique within each group.
    """

    def __init__(
        self, df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str]
    ):
        self.by = list(group_cols)
        self.order = list(order_cols)
        self._hot = hot_keys(df, self.by)
        self._most_cuts = _BOUNDARIES_PER_PARTITION * num_shuffle_partitions(
            df.sparkSession
        )
        self._cuts = self._sample_cuts(df) if self._hot else None

    def annotate(
        self,
        df: DataFrame,
        *,
        previous: NamedColumns | None = None,
        following: NamedColumns | None = None,
        running_sum: NamedColumns | None = None,
        total: NamedColumns | None = None,
    ) -> DataFrame:
        """Add one window column for each name in the mappings.

        `previous` and `following` compute lag and lead, returning null at group boundaries. `running_sum`
        sums through the current row and `total` sums over the whole group; both require non-null inputs.
        The result may include a `_segment` column, which lets a subsequent call avoid a shuffle.
        """
        previous, following, running_sum, total = (
            exprs or {} for exprs in (previous, following, running_sum, total)
        )
        if self._hot and "_segment" not in df.columns:
            df = materialize(self._with_segment(df))
        window = Window.partitionBy(
            *self.by, *(["_segment"] if self._hot else [])
        ).orderBy(*self.order)
        local_cols = _window_columns(
            window,
            _wrap_in_structs(previous),
            _wrap_in_structs(following),
            running_sum,
            total,
            Window.currentRow,
        )
        annotated_df = df.withColumns(local_cols)
        if self._hot:
            context_df = self._around_segments(
                df, previous, following, running_sum, total
            )
            join_condition = [
                F.col(key).eqNullSafe(F.col(f"_around.{key}"))
                for key in (*self.by, "_segment")
            ]
            context_cols = {name: F.col("_around")[name] for name in local_cols}
            annotated_df = (
                annotated_df.join(F.broadcast(context_df), join_condition, "left")
                .withColumns(
                    {
                        name: F.coalesce(name, context_cols[name])
                        for name in (*previous, *following)
                    }
                )
                .withColumns(
                    {
                        name: F.col(name) + F.zeroifnull(context_cols[name])
                        for name in running_sum
                    }
                )
                .withColumns(
                    {name: F.coalesce(context_cols[name], name) for name in total}
                )
                .drop("_around")
            )
        return annotated_df.withColumns(
            {name: F.col(name)["boxed"] for name in (*previous, *following)}
        )

    def numbered(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add a one-based row number within each group."""
        return self.annotate(df, running_sum={output_col: F.lit(1)}).drop("_segment")

    def _is_hot(self) -> Column:
        return F.xxhash64(*self.by).isin(list(self._hot))

    def _sample_cuts(self, df: DataFrame) -> DataFrame:
        """Sample sorted segment boundaries for each hot key, capped at `_most_cuts` across all keys.

        Oversampling and keeping every nth sort key produces segments of roughly equal size.
        """
        max_samples = self._most_cuts * _SAMPLES_PER_BOUNDARY
        fraction = min(1.0, max_samples / 2 / sum(self._hot.values()))
        sample_df = (
            df.select(*self.by, *self.order)
            .filter(self._is_hot())
            .sample(fraction=fraction, seed=0)
        )
        sort_keys = F.sort_array(F.collect_set(F.struct(*self.order)))
        boundaries = F.filter(
            sort_keys, lambda _, index: (index + 1) % _SAMPLES_PER_BOUNDARY == 0
        )
        samples_by_key = sample_df.limit(max_samples).groupBy(
            F.xxhash64(*self.by).alias("_key")
        )
        return materialize(samples_by_key.agg(boundaries.alias("_cuts")))

    def _with_segment(self, df: DataFrame) -> DataFrame:
        """Assign segment IDs by binary search over each key's boundaries. Keys without boundaries use segment 0."""
        df = df.join(
            F.broadcast(self._cuts), F.xxhash64(*self.by) == F.col("_key"), "left"
        )
        df = df.withColumn("_segment", F.lit(0))
        for bit in reversed(range(self._most_cuts.bit_length())):
            candidate_segment = F.col("_segment") + 2**bit
            reached_boundary = F.get("_cuts", candidate_segment - 1) <= F.struct(
                *self.order
            )
            df = df.withColumn(
                "_segment",
                F.when(reached_boundary, candidate_segment).otherwise(
                    F.col("_segment")
                ),
            )
        return df.drop("_key", "_cuts")

    def _around_segments(
        self,
        df: DataFrame,
        previous: NamedColumns,
        following: NamedColumns,
        running_sum: NamedColumns,
        total: NamedColumns,
    ) -> DataFrame:
        """Return one row per hot-key segment with its cross-segment lag, lead and sum values.

        The row count is at most the number of boundaries plus the number of hot keys.
        """
        sort_key = F.struct(*self.order)
        summaries_df = (
            df.filter(self._is_hot())
            .groupBy(*self.by, "_segment")
            .agg(
                *(
                    F.max_by(expr, sort_key).alias(name)
                    for name, expr in _wrap_in_structs(previous).items()
                ),
                *(
                    F.min_by(expr, sort_key).alias(name)
                    for name, expr in _wrap_in_structs(following).items()
                ),
                *(
                    F.sum(expr).alias(name)
                    for name, expr in {**running_sum, **total}.items()
                ),
            )
        )
        window = Window.partitionBy(*self.by).orderBy("_segment")
        summary_cols = (
            {name: F.col(name) for name in exprs}
            for exprs in (previous, following, running_sum, total)
        )
        return summaries_df.withColumns(
            _window_columns(window, *summary_cols, -1)
        ).select(F.struct("*").alias("_around"))


def _wrap_in_structs(exprs: NamedColumns) -> NamedColumns:
    """Wrap expressions in structs to distinguish a null value in an adjacent row from a missing row."""
    return {name: F.struct(expr.alias("boxed")) for name, expr in exprs.items()}


def _window_columns(
    window: WindowSpec,
    previous: NamedColumns,
    following: NamedColumns,
    running_sum: NamedColumns,
    total: NamedColumns,
    frame_end: int,
) -> dict[str, Column]:
    running_window = window.rowsBetween(Window.unboundedPreceding, frame_end)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return {
        **{name: F.lag(expr).over(window) for name, expr in previous.items()},
        **{name: F.lead(expr).over(window) for name, expr in following.items()},
        **{
            name: F.sum(expr).over(running_window) for name, expr in running_sum.items()
        },
        **{name: F.sum(expr).over(full_window) for name, expr in total.items()},
    }
