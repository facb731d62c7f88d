"""Process Arrow batches in small chunks to limit the memory used by Python objects."""

import pickle
from collections.abc import Callable, Iterable, Iterator
from typing import Any

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

_SLICE_BYTES = 1 << 20
_BYTES_PER_ROW = 256


def split_batch(
    batch: pa.Array | pa.RecordBatch,
) -> Iterator[pa.Array | pa.RecordBatch]:
    """Recursively halve a batch until each chunk is at most 1 MiB or a single row."""
    if len(batch) <= 1 or batch.nbytes <= _SLICE_BYTES:
        yield batch
    else:
        yield from split_batch(batch.slice(0, len(batch) // 2))
        yield from split_batch(batch.slice(len(batch) // 2))


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict[str, Any]]:
    """Yield the rows of a partition as dicts."""
    for batch in batches:
        for chunk in split_batch(batch):
            yield from chunk.to_pylist()


def batch_rows(
    rows: Iterable[dict], schema: pa.Schema, size_fn: Callable[[dict], int]
) -> Iterator[pa.RecordBatch]:
    """Group rows into batches of about 1 MiB. `size_fn` returns the size in bytes of a row's large fields."""
    buffer, buffered_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffered_bytes += _BYTES_PER_ROW + size_fn(row)
        if buffered_bytes >= _SLICE_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, schema)


def arrow_schema(ddl: str) -> pa.Schema:
    """Convert a Spark DDL schema to an Arrow schema. Requires an active session, so call it on the driver."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def make_scalar_udf(
    func: Callable[[Any], Any], return_type: str
) -> Callable[[Column | str], Column]:
    """Wrap a scalar function in an Arrow UDF. Nulls are passed to the function as None."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in split_batch(batch):
                yield pa.array([func(value) for value in chunk.to_pylist()], arrow_type)

    return F.arrow_udf(apply, return_type)


def broadcast_with_classes(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object of bounded size with its class definitions, which may not be installed on executors."""

    class CloudpickleWrapper:
        def __reduce__(self) -> tuple:
            return pickle.loads, (cloudpickle.dumps(value),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())
