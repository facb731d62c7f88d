"""Tests for the memory usage of column profiling."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealflow.plans.audits import profile_columns
from dealflow.session import settings

# Run each operator as one task so its metrics are per task, and disable AQE so the whole plan can be traversed.
SINGLE_PARTITION_CONF = {
    "spark.sql.shuffle.partitions": 1,
    "spark.sql.adaptive.enabled": False,
}


def get_peak_memory_bytes(executed_df: DataFrame) -> int:
    """Return the highest peak memory of any physical plan node in a completed query."""
    nodes = [executed_df._jdf.queryExecution().executedPlan()]
    for node in nodes:
        nodes.extend(node.children().apply(i) for i in range(node.children().size()))
    return max(
        node.longMetric("peakMemory").value()
        for node in nodes
        if node.metrics().contains("peakMemory")
    )


def test_peak_task_memory_does_not_scale_with_column_count(spark):
    n_rows = 300_000
    narrow_df = spark.range(n_rows, numPartitions=1)
    wide_df = narrow_df.select(*((F.col("id") + i).alias(f"id_{i}") for i in range(6)))
    peaks = []
    with settings(spark, SINGLE_PARTITION_CONF):
        for df in (narrow_df, wide_df):
            profile_df = profile_columns(df)
            assert profile_df.collect() == [
                (name, n_rows, 0, n_rows, 0, 1) for name in df.columns
            ]
            peaks.append(get_peak_memory_bytes(profile_df))
    narrow_peak, wide_peak = peaks
    assert 0 < wide_peak < 1.5 * narrow_peak
