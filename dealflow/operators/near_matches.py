"""Exact similarity join for strings at edit distance 1, without a cross join.

Each reference string is indexed by its own hash and by the hash of each variant with one character masked by a
wildcard. Each query string probes the index with one character masked (substitution), a wildcard added
(insertion) or one character removed (deletion). Apart from hash collisions, which a final comparison filters
out, every candidate pair is a match: a shared surname or prefix does not generate candidates.

A string's hash is the sum of one term per (character, position) pair, so prefix sums give all variant hashes
in linear time. Variants are shuffled as numbers only.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealflow.operators.skew import num_shuffle_partitions

# Terminates every string so that a trailing wildcard affects the hash. The value is outside the Unicode range.
_END_SENTINEL = 0x110000

# The shifts and multipliers of the SplitMix64 bit mixer.
_HASH_MIX_STEPS = ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB), (31, 1))


def find_one_edit_pairs(query_df: DataFrame, reference_df: DataFrame) -> DataFrame:
    """Return string pairs with an edit distance of exactly 1, measured in code points.

    Each input must have a single column of distinct, non-null strings, and the column names must differ. Both
    are scanned twice. `query_df` generates three times as many variants, so it should be the smaller input.
    """
    query = F.col(query_df.columns[0])
    reference = F.col(reference_df.columns[0])
    probes_df = _hash_variants(query_df, probing=True).withColumnRenamed(
        "id", "sought_id"
    )
    index_df = _hash_variants(reference_df, probing=False).select(
        "variant", F.col("id").alias("known_id")
    )
    # Force a sort-merge join: the variants are much larger than the input size suggests and must not be broadcast.
    candidates_df = (
        probes_df.hint("merge")
        .join(index_df, "variant")
        .groupBy("sought_id", "known_id")
        .agg(F.min("place").alias("at"))
    )
    suffix_length = F.greatest(F.length(query), F.length(reference)) - F.col("at") - 1
    return (
        candidates_df.join(query_df, F.col("sought_id") == F.xxhash64(query))
        .join(reference_df, F.col("known_id") == F.xxhash64(reference))
        .filter(
            (query != reference) & (F.abs(F.length(query) - F.length(reference)) <= 1)
        )
        .filter(
            (F.left(query, "at") == F.left(reference, "at"))
            & (F.right(query, suffix_length) == F.right(reference, suffix_length))
        )
        .select(query, reference)
    )


def _hash_variants(df: DataFrame, probing: bool) -> DataFrame:
    text = F.col(df.columns[0])
    repartitioned_df = df.repartition(num_shuffle_partitions(df.sparkSession), text)
    keyed_df = repartitioned_df.select(F.xxhash64(text).alias("id"), text.alias("text"))
    return keyed_df.mapInArrow(
        partial(_hash_batches, probing), "id bigint, place int, variant bigint"
    )


def _hash_batches(
    probing: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        buffer = _CodePointBuffer(batch["text"].to_pylist())
        ids = np.repeat(batch["id"].to_numpy(), buffer.sizes)
        prefix_hash, char_hash, suffix_hash = buffer.sums(shift=0)
        # The end sentinel is never masked, so its variant is the hash of the full string.
        variants = [prefix_hash + np.where(buffer.is_end, char_hash, suffix_hash)]
        if probing:
            _, right_shifted_char, right_shifted_suffix = buffer.sums(shift=1)
            *_, left_shifted_suffix = buffer.sums(shift=-1)
            variants += [
                prefix_hash + right_shifted_char + right_shifted_suffix,
                prefix_hash + left_shifted_suffix,
            ]
        for hashes in variants:
            yield pa.record_batch(
                {
                    "id": ids,
                    "place": buffer.places.astype(np.int32),
                    "variant": hashes.view(np.int64),
                }
            )


class _CodePointBuffer:
    """A flat array of code points for a batch of strings, each terminated by the end sentinel."""

    def __init__(self, texts: list[str]):
        self.sizes = np.array([len(text) + 1 for text in texts], dtype=np.int64)
        self._ends = np.repeat(self.sizes.cumsum(), self.sizes)
        self._starts = self._ends - np.repeat(self.sizes, self.sizes)
        self.places = np.arange(len(self._ends)) - self._starts
        self.is_end = self._starts + self.places == self._ends - 1
        code_points = np.frombuffer(
            "".join(f"{text} " for text in texts).encode("utf-32-le"), np.uint32
        )
        self._codes = np.where(self.is_end, _END_SENTINEL, code_points).astype(np.int64)

    def sums(self, shift: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the prefix, character and suffix hashes at each position, with all positions offset by `shift`."""
        terms = ((self.places + shift + 2) << 21 | self._codes).view(np.uint64)
        for bits, multiplier in _HASH_MIX_STEPS:
            terms = (terms ^ terms >> np.uint64(bits)) * np.uint64(multiplier)
        prefix_sums = np.concatenate([np.zeros(1, np.uint64), terms.cumsum()])
        return (
            prefix_sums[:-1] - prefix_sums[self._starts],
            terms,
            prefix_sums[self._ends] - prefix_sums[1:],
        )
