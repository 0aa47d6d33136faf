"""Hashes sliding windows of words in a batch of texts."""

import numpy as np
import pyarrow as pa
import xxhash

from flowlens.llm.words import Words

# Odd multipliers with well-distributed bits, from the SplitMix64 generator.
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)
_LOW_32_BITS_MASK = np.uint64(0xFFFFFFFF)


def word_hashes(words: Words, lanes: int) -> np.ndarray:
    """Computes one or two independent 64-bit hashes of every word, with one row per lane."""
    digests = b"".join(
        map(
            xxhash.xxh3_128_digest,
            words.distinct.cast(pa.binary()).to_numpy(zero_copy_only=False),
        )
    )
    return (
        np.frombuffer(digests, "<u8").reshape(-1, 2).T[:lanes].take(words.codes, axis=1)
    )


def window_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hashes each sliding window of ``length`` words by recursively combining the hashes of its two halves."""
    if length == 1:
        return hashes
    half_hashes = window_hashes(hashes, (length + 1) // 2)
    step = length // 2
    mixed = half_hashes[:, :-step] * _FIRST_MULTIPLIER
    mixed ^= mixed >> np.uint64(31)
    mixed += half_hashes[:, step:]
    mixed *= _SECOND_MULTIPLIER
    mixed ^= mixed >> np.uint64(29)
    return mixed


def sliding_argmin(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Returns the index of the minimum in each sliding window of ``window_size`` hashes, taking the leftmost on ties.

    The selection depends only on those hashes, so identical passages select the same fingerprint (winnowing; see
    Schleimer, Wilkerson and Aiken, 2003).
    """
    sort_keys = hashes & ~_LOW_32_BITS_MASK | np.arange(len(hashes), dtype=np.uint64)
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        sort_keys = np.minimum(sort_keys[:-step], sort_keys[step:])
        current_size += step
    return (sort_keys & _LOW_32_BITS_MASK).astype(np.int64)
