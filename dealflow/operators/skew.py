"""Skew-aware joins for tables in which one key accounts for a large share of the rows.

Adaptive query execution splits a hot key only when both sides of a join come straight from a shuffle, and most
joins here have an aggregate on one side. Hot keys are therefore detected in a small sample and salted. The
sample affects only partitioning: every row is joined, and the result does not depend on the sample.
"""

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dealflow.sources.scratch import materialize

# Session config: the maximum number of rows of one key that a single task should process.
ROWS_PER_TASK_CONF = "spark.dealflow.rowsPerTask"

_DEFAULT_ROWS_PER_TASK = 200_000
_MIN_BYTES_PER_ROW = 5
# A key at the per-task limit is sampled about 128 times, so one sampled fewer than 16 times is safely below it.
_SAMPLED_ROWS_PER_TASK = 128
_MIN_SAMPLED_ROWS = 16
_SPLITS_PER_PARTITION = 4

_PAIRING_JOINS = ("inner", "left")
_FILTERING_JOINS = ("left_semi", "left_anti")


def rows_per_task(spark: SparkSession) -> int:
    """Return the maximum number of rows of one key that a single task should process."""
    return int(spark.conf.get(ROWS_PER_TASK_CONF, str(_DEFAULT_ROWS_PER_TASK)))


def num_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured shuffle partition count or the default parallelism, whichever is larger."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def hot_key_threshold(spark: SparkSession) -> int:
    """Return the minimum row count at which `hot_keys` may classify a key as hot."""
    return rows_per_task(spark) * _MIN_SAMPLED_ROWS // _SAMPLED_ROWS_PER_TASK


def hot_keys(rows: DataFrame, keys: Sequence[str]) -> dict[int, int]:
    """Map the `xxhash64` of each key that would overload a task to its estimated row count.

    A hot key has at least half the rows of an average partition, so there are at most two per partition. Input
    small enough for a single task is not sampled.
    """
    spark = rows.sparkSession
    if _estimate_source_bytes(rows) <= rows_per_task(spark) * _MIN_BYTES_PER_ROW:
        return {}
    fraction = min(1.0, _SAMPLED_ROWS_PER_TASK / rows_per_task(spark))
    max_keys = 2 * num_shuffle_partitions(spark)
    sample = (
        rows.select(*keys)
        .sample(fraction=fraction, seed=0)
        .select(F.xxhash64(*keys).alias("key"))
    )
    frequent_keys = (
        sample.rollup("key").count().filter(F.col("count") >= _MIN_SAMPLED_ROWS)
    )
    counts = dict(frequent_keys.orderBy(F.desc("count"), "key").take(max_keys + 1))
    sample_size = counts.pop(None, 0)
    return {
        key: int(count / fraction)
        for key, count in counts.items()
        if count * max_keys >= sample_size
    }


def salted_join(
    left: DataFrame,
    right: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    *,
    null_safe: bool = False,
    skew_of: DataFrame | None = None,
    right_repeats: bool = False,
    costly_left: bool = False,
) -> DataFrame:
    """Join like `left.join(right, on, how)`, salting the left side's hot keys to spread them across tasks.

    `how` is `inner`, `left`, `left_semi` or `left_anti`. The left columns come first, in their original order.
    With `null_safe`, null keys match each other. `skew_of` is a DataFrame with the same key distribution as
    `left` that is cheaper to sample, such as its upstream table. Set `right_repeats` if `right` may also be
    skewed, so that it is sampled too. Set `costly_left` to materialize `left` when it has to be sampled,
    which avoids computing it twice.
    """
    if how not in _PAIRING_JOINS + (() if right_repeats else _FILTERING_JOINS):
        raise ValueError(f"the rows that salting copies would falsify a {how} join")
    keys = [on] if isinstance(on, str) else list(on)
    right_columns = (
        [name for name in right.columns if name not in keys]
        if how in _PAIRING_JOINS
        else []
    )
    columns = left.columns + right_columns
    if _will_be_broadcast(right):
        return _join(left, right, keys, how, null_safe).select(*columns)

    left = materialize(left) if costly_left else left
    left_hot = hot_keys(left if skew_of is None else skew_of, keys)
    right_hot = {}
    if right_repeats:
        right_keys = right.select(*_cast_keys_to_left_types(left, keys))
        right_counts = hot_keys(right_keys if null_safe else right_keys.dropna(), keys)
        right_hot = {
            key: row_count
            for key, row_count in right_counts.items()
            if key not in left_hot
        }
    key_hash = F.xxhash64(*_cast_keys_to_left_types(left, keys))
    salt_columns = []
    if left_hot:
        left, right = _add_salt(
            left,
            right,
            keys,
            _pieces(left.sparkSession, key_hash, left_hot),
            "_left_salt",
        )
        salt_columns.append("_left_salt")
    if right_hot:
        right, left = _add_salt(
            right,
            left,
            keys,
            _pieces(left.sparkSession, key_hash, right_hot),
            "_right_salt",
        )
        salt_columns.append("_right_salt")
    joined = _join(
        left,
        right.withColumn("_matched", F.lit(True)),
        keys + salt_columns,
        how,
        null_safe,
    )
    if right_hot and how == "left":
        # A replicated left row always matches in some salt bucket, so drop its unmatched replicas.
        joined = joined.filter(
            F.col("_matched").isNotNull() | ~key_hash.isin(list(right_hot))
        )
    return joined.select(*columns)


def with_match_flag(
    left: DataFrame, right: DataFrame, on: str | Sequence[str], flag: str, **options
) -> DataFrame:
    """Add a boolean column indicating whether the row's key exists in `right`. Passes `options` to `salted_join`."""
    right_keys = (
        right.select(on if isinstance(on, str) else list(on))
        .distinct()
        .withColumn(flag, F.lit(True))
    )
    return salted_join(left, right_keys, on, **options).withColumn(
        flag, F.col(flag).isNotNull()
    )


def repeat_rows(rows: DataFrame, times: Column) -> DataFrame:
    """Repeat each row `times` times. Large counts are split into batches that are exploded in parallel."""
    spark = rows.sparkSession
    max_batch_size = rows_per_task(spark)
    batches = (
        rows.filter(times > 0)
        .withColumn(
            "_done", F.explode(F.sequence(F.lit(0), times - 1, F.lit(max_batch_size)))
        )
        .repartition(num_shuffle_partitions(spark), *rows.columns, "_done")
    )
    batch_size = F.least(times - F.col("_done"), F.lit(max_batch_size)).cast("int")
    return batches.withColumn(
        "_copy", F.explode(F.array_repeat(F.lit(True), batch_size))
    ).select(*rows.columns)


def _join(
    left: DataFrame, right: DataFrame, keys: list[str], how: str, null_safe: bool
) -> DataFrame:
    if not null_safe:
        return left.join(right, keys, how)
    right = right.withColumnsRenamed({key: f"_other_{key}" for key in keys})
    return left.join(
        right, [F.col(key).eqNullSafe(F.col(f"_other_{key}")) for key in keys], how
    )


def _cast_keys_to_left_types(left: DataFrame, keys: list[str]) -> list[Column]:
    """Cast the join keys to the left side's types, because equal numbers of different widths hash differently."""
    return [F.col(key).try_cast(left.schema[key].dataType).alias(key) for key in keys]


def _pieces(spark: SparkSession, key_hash: Column, hot: dict[int, int]) -> Column:
    """Return each key's number of salt buckets: a power of two proportional to its row count, or 1 if not hot."""
    rows_per_bucket = sum(hot.values()) / (
        _SPLITS_PER_PARTITION * num_shuffle_partitions(spark)
    )
    keys_by_bucket_count = defaultdict(list)
    for key, row_count in hot.items():
        keys_by_bucket_count[2 ** int(row_count / rows_per_bucket).bit_length()].append(
            key
        )
    return F.coalesce(
        *(
            F.when(key_hash.isin(keys), count)
            for count, keys in keys_by_bucket_count.items()
        ),
        F.lit(1),
    )


def _add_salt(
    skewed: DataFrame, other: DataFrame, keys: list[str], num_buckets: Column, salt: str
) -> tuple[DataFrame, DataFrame]:
    """Assign each row of `skewed` to one of its key's salt buckets, and replicate `other` across all of them.

    The salt hashes the partition id, which spreads even exact duplicates, and just one non-key column, so
    the rest can still be pruned. Unlike a random salt, it is deterministic across task retries.
    """
    hash_columns = [name for name in skewed.columns if name not in keys][:1]
    bucket = F.pmod(F.hash(F.spark_partition_id(), *hash_columns), num_buckets)
    return skewed.withColumn(salt, bucket), other.withColumn(
        salt, F.explode(F.sequence(F.lit(0), num_buckets - 1))
    )


def _estimate_source_bytes(rows: DataFrame) -> int:
    """Estimate the total size of the source tables of `rows` from plan statistics, without scanning them."""
    leaves = rows._jdf.queryExecution().withCachedData().collectLeaves()
    return sum(
        int(leaves.apply(index).stats().sizeInBytes()) for index in range(leaves.size())
    )


def _will_be_broadcast(rows: DataFrame) -> bool:
    """Return whether `rows` is within the auto-broadcast threshold, so the other side needs no shuffle."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
        <= threshold
    )
