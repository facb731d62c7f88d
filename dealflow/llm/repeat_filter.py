"""A pair of Bloom filters for detecting possible duplicates in a very large set of keys.

Inserting a key sets its bits in the seen-once filter, and any bits already set there are set in the seen-twice
filter. Pairs merge in any order, as `once = a.once | b.once` and `twice = a.twice | b.twice | (a.once & b.once)`,
so each task builds its own pair and task retries do not affect the result.

The filters grow with the input, so they are sharded and each shard is merged by one task. Only the seen-twice
filter is collected, folded to a bounded size. Folding adds false positives but never false negatives.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from xxhash import xxh3_64_intdigest

from dealflow.llm.batches import iter_rows
from dealflow.llm.bitmaps import build_bitmap, might_contain
from dealflow.llm.hashing import splitmix64
from dealflow.operators.skew import num_shuffle_partitions
from dealflow.sources.scratch import materialize

_NUM_HASHES = 3
_BITS_PER_KEY = 64
_MAX_SHARD_BITS = 1 << 26
_MAX_SHARDS = 1 << 20
_KEYS_PER_FILTER_PAIR = 1 << 20


@dataclass(frozen=True)
class _FilterLayout:
    shards: int
    shard_bits: int

    def bits(self, keys: Iterable[bytes]) -> np.ndarray:
        """Hash keys to bit positions, returning one row per key."""
        hashes = np.fromiter(map(xxh3_64_intdigest, keys), np.uint64)
        probes = splitmix64(hashes[:, None] + np.arange(_NUM_HASHES, dtype=np.uint64))
        return (probes % np.uint64(self.shards * self.shard_bits)).astype(np.int64)


@dataclass(frozen=True)
class RepeatFilter:
    """The seen-twice Bloom filter, folded to a bounded size."""

    layout: _FilterLayout
    bitmap: np.ndarray

    def suspects(self, keys: Iterable[bytes]) -> np.ndarray:
        """Return whether each key may be a duplicate. There are no false negatives."""
        return might_contain(self.bitmap, self.layout.bits(keys)).all(axis=1)


def build_repeat_filter(
    df: DataFrame,
    keys_of: Callable[[dict], Iterable[bytes]],
    expected_keys: int,
    max_bytes: int,
) -> RepeatFilter:
    """Build a filter from every row's keys. A low `expected_keys` or `max_bytes` only adds false positives."""
    target_bits = _BITS_PER_KEY * max(expected_keys, 1)
    num_shards = min(
        max(
            num_shuffle_partitions(df.sparkSession), target_bits // _MAX_SHARD_BITS + 1
        ),
        _MAX_SHARDS,
    )
    layout = _FilterLayout(
        num_shards, min(target_bits // num_shards + 1, _MAX_SHARD_BITS)
    )
    partial_filters = df.mapInArrow(
        partial(_build_partial_filters, keys_of, layout),
        "shard int, once binary, twice binary",
    )

    def merge_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen_once = np.zeros(layout.shard_bits, bool)
        seen_twice = np.zeros(layout.shard_bits, bool)
        for filter_pair in iter_rows(batches):
            positions = np.frombuffer(filter_pair["once"], np.uint32)
            seen_twice[positions[seen_once[positions]]] = True
            seen_twice[np.frombuffer(filter_pair["twice"], np.uint32)] = True
            seen_once[positions] = True
        yield pa.record_batch(
            {
                "bit": np.flatnonzero(seen_twice)
                + filter_pair["shard"] * layout.shard_bits
            }
        )

    set_bits = materialize(
        partial_filters.groupBy("shard").applyInArrow(merge_shard, "bit bigint")
    )
    return RepeatFilter(layout, build_bitmap(set_bits, max_bytes))


def _build_partial_filters(
    keys_of: Callable[[dict], Iterable[bytes]],
    layout: _FilterLayout,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Build one task's partial filters. They are sparse, so each shard is serialized as its set bit positions."""
    keys = chain.from_iterable(map(keys_of, iter_rows(batches)))
    while len(key_bits := layout.bits(islice(keys, _KEYS_PER_FILTER_PAIR))):
        bits, counts = np.unique(key_bits, return_counts=True)
        shard_ids, starts = np.unique(bits // layout.shard_bits, return_index=True)
        seen_once = np.split((bits % layout.shard_bits).astype(np.uint32), starts[1:])
        seen_twice = [
            positions[is_repeated]
            for positions, is_repeated in zip(
                seen_once, np.split(counts > 1, starts[1:]), strict=True
            )
        ]
        yield pa.record_batch(
            {
                "shard": shard_ids.astype(np.int32),
                "once": [positions.tobytes() for positions in seen_once],
                "twice": [positions.tobytes() for positions in seen_twice],
            }
        )
