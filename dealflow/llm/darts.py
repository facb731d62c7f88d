"""Weighted shingling and DartMinHash signatures (Christiani, 2020).

Each possible shingle defines a Poisson process over a weight-by-time plane, whose points the paper calls darts.
The plane is divided into unit cells, and each cell's darts are generated from a hash of the shingle and the cell.
A dart hits a text if it falls below the text's weight for that shingle. Each dart is assigned to one signature
bucket, and each bucket keeps its earliest hit. Two signatures match in a bucket if and only if the earliest dart
to hit either text hits both, so the collision probability equals their weighted Jaccard similarity.

For k buckets and n words this takes about n + k log k steps, compared with n * k for classic MinHash.
"""

import math
from itertools import count
from typing import Literal, NamedTuple

import numpy as np
from xxhash import xxh3_64_intdigest

from dealflow.llm.hashing import splitmix64, uniform

# A shingle that occurs n times has weight n, 1 + ln n, or 1. "binary" gives unweighted Jaccard similarity.
Weighting = Literal["count", "log", "binary"]

_POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(18)])
_HASH_MULTIPLIER = np.uint64(0xD1342543DE82EF95)


class Shingles(NamedTuple):
    """A text's distinct shingle hashes in ascending order, with their weights."""

    hashes: np.ndarray
    weights: np.ndarray


def extract_shingles(text: str | None, width: int, weighting: Weighting) -> Shingles:
    """Hash and weight lowercased `width`-word shingles. Shorter, empty or null text yields a single shingle."""
    word_hashes = np.fromiter(
        map(xxh3_64_intdigest, (text or "").lower().encode().split()), np.uint64
    )
    width = min(width, len(word_hashes))
    ngrams = np.zeros(len(word_hashes) - width + 1, np.uint64)
    for offset in range(width):
        ngrams = (ngrams ^ (ngrams >> np.uint64(29))) * _HASH_MULTIPLIER + word_hashes[
            offset : offset + len(ngrams)
        ]
    hashes, counts = np.unique(ngrams, return_counts=True)
    if weighting == "count":
        return Shingles(hashes, counts.astype(np.float64))
    return Shingles(
        hashes, 1 + np.log(counts) if weighting == "log" else np.ones(len(counts))
    )


def weighted_jaccard(left: Shingles, right: Shingles) -> float:
    """Return the weighted Jaccard similarity: the sum of minimum weights divided by the sum of maximum weights."""
    _, left_idx, right_idx = np.intersect1d(
        left.hashes, right.hashes, assume_unique=True, return_indices=True
    )
    overlap = np.minimum(left.weights[left_idx], right.weights[right_idx]).sum()
    return float(overlap / (left.weights.sum() + right.weights.sum() - overlap))


def minhash_signature(shingles: Shingles, num_hashes: int) -> np.ndarray:
    """Return the signature: the fingerprint of the earliest hit in each of `num_hashes` buckets."""
    shingle_idx, weight_offsets = _expand_counts(
        np.ceil(shingles.weights).astype(np.int64)
    )
    interval_seeds = splitmix64(shingles.hashes[shingle_idx] + weight_offsets)
    thresholds = shingles.weights[shingle_idx] - weight_offsets

    # One time window of this size usually fills every bucket. If it doesn't, continue with the next window.
    window_size = math.ceil(
        num_hashes * (math.log(num_hashes) + 1) / shingles.weights.sum()
    )
    min_times = np.full(num_hashes, math.inf)
    signature = np.zeros(num_hashes, np.uint64)
    for start in count(0, window_size):
        cells = (
            np.arange(start, start + window_size, dtype=np.uint64)[:, None]
            * _HASH_MULTIPLIER
            + interval_seeds
        ).ravel()
        cell_idx, dart_idx = _expand_counts(
            np.searchsorted(_POISSON_CDF, uniform(cells), side="right")
        )
        darts = splitmix64(cells[cell_idx] + dart_idx, 2)
        time_idx, interval_idx = np.divmod(cell_idx, len(interval_seeds))
        times = np.where(
            uniform(darts, 1) < thresholds[interval_idx],
            start + time_idx + uniform(darts, 2),
            math.inf,
        )
        buckets = (darts % np.uint64(num_hashes)).astype(np.int64)
        np.minimum.at(min_times, buckets, times)
        is_min = times == min_times[buckets]
        signature[buckets[is_min]] = darts[is_min]
        if min_times.max() < math.inf:
            return signature


def band_keys(shingles: Shingles, num_bands: int, band_size: int) -> np.ndarray:
    """Return one LSH key per band. Summing suffices because fingerprints are random and each maps to one bucket."""
    return (
        minhash_signature(shingles, num_bands * band_size)
        .reshape(num_bands, band_size)
        .sum(axis=1)
        .view(np.int64)
    )


def _expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each index repeated by its count, along with the zero-based ordinal of each repetition."""
    indices = np.repeat(np.arange(len(counts)), counts)
    return indices, (
        np.arange(len(indices)) - (np.cumsum(counts) - counts)[indices]
    ).astype(np.uint64)
