"""Deduplication for streaming sources with at-least-once delivery.

Sources may redeliver a row weeks later. A watermark would drop such late rows, so none is set and seen
IDs stay in the state store indefinitely.
"""

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame


def deduplicate_stream(stream: DataFrame, id_column: str) -> DataFrame:
    """Keep only the first row for each ID, regardless of how late duplicates arrive."""
    return deduplicate_within_batches(stream, id_column).dropDuplicates([id_column])


def deduplicate_within_batches(stream: DataFrame, id_column: str) -> DataFrame:
    """Drop duplicates within each Arrow batch, without a shuffle or state.

    Unlike in batch queries, streaming `dropDuplicates` does no partial aggregation before the shuffle, so
    without this step every duplicate of a hot key would go to a single task.
    """
    return stream.mapInArrow(
        partial(_deduplicate_arrow_batches, id_column), stream.schema
    )


def _deduplicate_arrow_batches(
    id_column: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch[id_column]
        yield batch.take(pc.index_in(ids.unique(), ids))
