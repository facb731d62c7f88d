"""Pseudo-random values derived from 64-bit keys, deterministic across processes."""

import numpy as np

# SplitMix64 constants (Steele, Lea and Flood, OOPSLA 2014).
_GAMMA = 0x9E3779B97F4A7C15
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)


def splitmix64(keys: np.ndarray, step: int = 1) -> np.ndarray:
    """Return the SplitMix64 output at the given step, using each unsigned key as a seed."""
    state = keys + np.uint64(step * _GAMMA % 2**64)
    state = (state ^ (state >> np.uint64(30))) * _FIRST_MULTIPLIER
    state = (state ^ (state >> np.uint64(27))) * _SECOND_MULTIPLIER
    return state ^ (state >> np.uint64(31))


def uniform(keys: np.ndarray, step: int = 1) -> np.ndarray:
    """Map the `splitmix64` output for each key to a uniform float in [0, 1)."""
    return (splitmix64(keys, step) >> np.uint64(11)) * 2.0**-53
