"""Binary vector quantization and multi-index hashing (Norouzi, Punjani and Fleet, CVPR 2012)."""

import numpy as np

SUBSTRINGS = 5
SUBSTRING_BITS = 12
BITS = SUBSTRINGS * SUBSTRING_BITS

_BUCKETS = 1 << SUBSTRING_BITS


def learn_rotation(sample: np.ndarray, iterations: int, seed: int) -> np.ndarray:
    """Learn a rotation that minimizes quantization error, using iterative quantization (Gong and Lazebnik).

    Vectors are not centred, so the normalized Hamming distance still approximates the angle between them.
    """
    unit_vectors = sample / np.linalg.norm(sample, axis=1, keepdims=True)
    rotation = _nearest_rotation(
        np.random.default_rng(seed).standard_normal((sample.shape[1], BITS))
    )
    for _ in range(iterations if len(sample) else 0):
        rotation = _nearest_rotation(unit_vectors.T @ np.sign(unit_vectors @ rotation))
    return rotation


def binary_codes(vectors: np.ndarray, rotation: np.ndarray) -> np.ndarray:
    """Rotate each vector and pack the signs of its components into the bits of an integer."""
    return (vectors @ rotation > 0) @ (1 << np.arange(BITS, dtype=np.int64))


class HammingIndex:
    """An index over binary codes with one hash table per substring.

    If two codes differ in at most `r` bits then, by the pigeonhole principle, there is a step `j` from 0 to `r`
    such that their substrings at index `j % SUBSTRINGS` differ in exactly `j // SUBSTRINGS` bits. All possible
    probes are therefore presorted by step, and a search of any radius runs a prefix of that sequence.
    """

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        buckets = _bucket_ids(codes).ravel()
        self._rows = np.argsort(buckets, kind="stable") // SUBSTRINGS
        self._sizes = np.bincount(buckets, minlength=SUBSTRINGS * _BUCKETS)
        self._starts = np.cumsum(self._sizes) - self._sizes

        table_ids, flip_masks = np.divmod(np.arange(SUBSTRINGS * _BUCKETS), _BUCKETS)
        steps = SUBSTRINGS * np.bitwise_count(flip_masks).astype(np.int64) + table_ids
        order = np.argsort(steps, kind="stable")
        self._tables = table_ids[order]
        self._flips = flip_masks[order]
        self._steps = steps[order]

    def within(self, code: np.int64, radius: int) -> np.ndarray:
        """Return the sorted indices of all codes whose Hamming distance from `code` is at most `radius`."""
        return HammingBall(self, code).widen(radius)

    def probe(self, code: np.int64, first_step: int, last_step: int) -> np.ndarray:
        """Return candidate indices for the inclusive step range. An index appears once per matching table."""
        probes = slice(*np.searchsorted(self._steps, (first_step, last_step + 1)))
        buckets = _bucket_ids(code)[self._tables[probes]] ^ self._flips[probes]
        sizes = self._sizes[buckets]
        offsets = np.repeat(self._starts[buckets] - np.cumsum(sizes) + sizes, sizes)
        return self._rows[offsets + np.arange(len(offsets))]


class HammingBall:
    """An incremental radius search around a query code. Each probe runs only once as the radius grows."""

    def __init__(self, index: HammingIndex, code: np.int64):
        self.radius = -1
        self._index, self._code = index, code
        self._met = np.zeros(len(index.codes), bool)

    def widen(self, radius: int) -> np.ndarray:
        """Expand the search to the larger `radius` and return the sorted indices of the codes newly in range."""
        prev_radius, self.radius = self.radius, radius
        self._met[self._index.probe(self._code, prev_radius + 1, radius)] = True
        candidates = np.flatnonzero(self._met)
        distances = np.bitwise_count(self._index.codes[candidates] ^ self._code)
        return candidates.compress((distances > prev_radius) & (distances <= radius))


def _bucket_ids(codes: np.ndarray | np.int64) -> np.ndarray:
    """Return each code's bucket ID in every table, offset so that IDs are unique across tables."""
    table_ids = np.arange(SUBSTRINGS)
    return (
        np.asarray(codes)[..., None] >> table_ids * SUBSTRING_BITS
    ) % _BUCKETS + table_ids * _BUCKETS


def _nearest_rotation(matrix: np.ndarray) -> np.ndarray:
    u, _, vh = np.linalg.svd(matrix, full_matrices=False)
    return u @ vh
