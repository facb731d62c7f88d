"""Streaming file sources and a query runner with exactly-once writes to warehouse tables."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from dealflow.session import create_literal_df, settings
from dealflow.sources.csv_lines import read_lines
from dealflow.sources.inputs import SCHEMAS, table_path
from dealflow.sources.scratch import resolve_hadoop_path
from dealflow.sources.warehouse import KeyedTable, Table, Warehouse

_BYTES_PER_CORE_AND_BATCH = 128 * 2**20
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
_ARROW_MAX_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_ARROW_MAX_RECORDS_KEY = "spark.sql.execution.arrow.maxRecordsPerBatch"

# A query copies the session config on start, so only one thread at a time may override it and start queries.
_query_start_lock = Lock()


@dataclass(frozen=True)
class Flow:
    """A streaming DataFrame and a function that writes each micro-batch to `tables` under a batch label.

    A replayed batch reuses its label, which makes the write idempotent. `name` identifies the checkpoint.
    """

    name: str
    stream: DataFrame
    tables: Sequence[Table]
    write: Callable[[DataFrame, str], object]
    output_mode: str = "append"

    @classmethod
    def appending(cls, stream_df: DataFrame, table: Table) -> "Flow":
        """Create a flow that appends the stream's rows to a table."""
        return cls(table.name, stream_df, [table], table.append)

    @classmethod
    def upserting(cls, stream_df: DataFrame, table: KeyedTable) -> "Flow":
        """Create a flow that materializes a streaming aggregate by upserting each micro-batch's changed rows."""
        return cls(table.name, stream_df, [table], table.upsert, "update")


def read_stream(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Stream an input table's existing and newly arriving files using its declared schema."""
    fs, hadoop_path = resolve_hadoop_path(spark, table_path(data_dir, table_name))
    # The file source requires a directory or a glob, so wrap a single file's name in braces to make it a glob.
    path = table_path(
        data_dir, f"{{{table_name}}}" if fs.isFile(hadoop_path) else table_name
    )
    return _create_file_stream_reader(spark).schema(SCHEMAS[table_name]).parquet(path)


def read_line_stream(spark: SparkSession, input_dir: str) -> DataFrame:
    """Stream a directory's text files as `file_name` and `line` columns. Files must be complete on arrival."""
    return read_lines(spark, input_dir, _create_file_stream_reader(spark))


def run(
    warehouse: Warehouse,
    *flows: Flow,
    every: str | None = None,
    narrow_rows: bool = False,
) -> None:
    """Process new input since the last run and return, or keep running if `every` is an interval like "1 minute".

    Set `narrow_rows` to reduce Arrow overhead when the flows pass only a few short fields to Python.
    """
    spark, queries = warehouse.spark, []
    try:
        with _query_start_lock, settings(
            spark,
            _get_state_store_settings(spark)
            | (_get_narrow_row_settings(spark) if narrow_rows else {}),
        ):
            for flow in flows:
                queries.append(_start_query(flow, warehouse, every))
        while queries:
            queries = [query for query in queries if not query.awaitTermination(1)]
    finally:
        for query in queries:
            query.stop()
    for flow in flows:
        if not all(table.exists() for table in flow.tables):
            flow.write(
                create_literal_df(warehouse.spark, [], flow.stream.schema.toDDL()),
                "no-input-yet",
            )


def _create_file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Create a reader that processes backlogs in size-limited micro-batches and never skips files by age."""
    max_batch_bytes = _BYTES_PER_CORE_AND_BATCH * spark.sparkContext.defaultParallelism
    return spark.readStream.options(
        maxBytesPerTrigger=max_batch_bytes, maxFileAge="36500d"
    )


def _get_state_store_settings(spark: SparkSession) -> dict[str, str]:
    """Return defaults for one off-heap RocksDB state store per core, omitting keys the session already sets."""
    defaults = {
        "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER,
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism),
    }
    return {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }


def _get_narrow_row_settings(spark: SparkSession) -> dict[str, str]:
    """Return settings that limit Arrow batches by row count only, unless the session already sets a limit.

    With any byte limit below the maximum, Spark recomputes the size of every column in a batch after each row.
    """
    if any(
        spark.conf.get(key, None) is not None
        for key in (_ARROW_MAX_BYTES_KEY, _ARROW_MAX_RECORDS_KEY)
    ):
        return {}
    return {_ARROW_MAX_BYTES_KEY: str(2**31 - 1)}


def _bind_table_to_checkpoint(table: Table, query_id: str) -> None:
    """Bind a table to one checkpoint. A new one restarts batch IDs at 0, so its batches would be skipped as replays."""
    fs, marker_glob = resolve_hadoop_path(table.spark, f"{table.path}/_stream-*")
    marker_names = {
        status.getPath().getName() for status in fs.globStatus(marker_glob) or []
    }
    if marker_names - {f"_stream-{query_id}"}:
        raise ValueError(
            f"{table.path} was written under another checkpoint; restore that, or use a new warehouse"
        )
    if not marker_names:
        fs.createNewFile(
            resolve_hadoop_path(table.spark, f"{table.path}/_stream-{query_id}")[1]
        )


def _start_query(flow: Flow, warehouse: Warehouse, every: str | None) -> StreamingQuery:
    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        for table in flow.tables:
            _bind_table_to_checkpoint(
                table,
                warehouse.spark.sparkContext.getLocalProperty("sql.streaming.queryId"),
            )
        label = f"batch-{batch_id}"
        if all(table.has(label) for table in flow.tables):
            # This batch was written before a restart, but it must still run for Spark to commit its streaming state.
            batch_df.write.format("noop").mode("append").save()
        else:
            flow.write(batch_df, label)

    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = (
        flow.stream.writeStream.outputMode(flow.output_mode)
        .trigger(**trigger)
        .foreachBatch(write_batch)
    )
    return writer.start(checkpointLocation=warehouse.path(f"checkpoints/{flow.name}"))
