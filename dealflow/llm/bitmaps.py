"""Size-bounded bitmap filters for key sets too large to broadcast, and a join that uses one as a prefilter."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealflow.llm.batches import broadcast_with_classes
from dealflow.operators.skew import salted_join

# Bits allocated per input entry, subject to the bitmap's size limit.
_SPARSITY_FACTOR = 16
_PAGE_BITS = 1 << 16
_SUPPORTED_JOIN_TYPES = ("inner", "left_semi", "left_anti")


def build_bitmap(bits_df: DataFrame, max_bytes: int) -> np.ndarray:
    """Build a bitmap with each `bit` index set, modulo the bitmap length. Pages are built on the executors."""

    def build_page(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        page = np.zeros(_PAGE_BITS, bool)
        for batch in batches:
            page[batch["bit"].to_numpy() % _PAGE_BITS] = True
        yield pa.record_batch(
            {
                "page": batch["page"][:1],
                "bitmap": [np.packbits(page, bitorder="little").tobytes()],
            }
        )

    n_bytes = min(bits_df.count() * _SPARSITY_FACTOR // 8 + 1, max_bytes)
    positions_df = bits_df.select((F.col("bit") % (8 * n_bytes)).alias("bit"))
    paged_df = positions_df.withColumn("page", F.expr(f"bit DIV {_PAGE_BITS}"))
    pages = np.zeros((8 * n_bytes // _PAGE_BITS + 1, _PAGE_BITS // 8), np.uint8)
    for page, bitmap in (
        paged_df.groupBy("page")
        .applyInArrow(build_page, "page bigint, bitmap binary")
        .collect()
    ):
        pages[page] = np.frombuffer(bitmap, np.uint8)
    return pages.ravel()[:n_bytes]


def might_contain(bitmap: np.ndarray, bit_indices: np.ndarray) -> np.ndarray:
    """Test each bit index for membership. False positives are possible, but false negatives are not."""
    positions = bit_indices % (8 * len(bitmap))
    return (bitmap[positions >> 3] >> (positions & 7) & 1).astype(bool)


def bitmap_filtered_join(
    left_df: DataFrame, right_df: DataFrame, join_key: str, how: str, max_bytes: int
) -> DataFrame:
    """Inner, semi or anti join against a materialized `right_df`, shuffling only the `left_df` rows that might match.

    The join key must have the same type on both sides. The result is exact for any `max_bytes`: a more saturated
    bitmap only causes more false positives to be shuffled.
    """
    if (
        how not in _SUPPORTED_JOIN_TYPES
        or left_df.select(join_key).dtypes != right_df.select(join_key).dtypes
    ):
        raise ValueError(
            f"a screened join is one of {_SUPPORTED_JOIN_TYPES}, on keys of one type"
        )
    bit = F.shiftrightunsigned(F.xxhash64(join_key), 1)
    bitmap = broadcast_with_classes(
        left_df.sparkSession, build_bitmap(right_df.select(bit.alias("bit")), max_bytes)
    )

    def probe_bitmap(bit_indices: pa.Array) -> pa.Array:
        return pa.array(might_contain(bitmap.value, bit_indices.to_numpy()))

    may_match = F.arrow_udf(probe_bitmap, "boolean")(bit)
    joined_df = salted_join(left_df.filter(may_match), right_df, join_key, how)
    return (
        joined_df.unionByName(left_df.filter(~may_match))
        if how == "left_anti"
        else joined_df
    )
