"""64-bit fingerprints of the words, bytes and n-grams of a UTF-8 text."""

from collections.abc import Callable

import numpy as np
import xxhash

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_BYTE_HASHES = np.array(
    [xxhash.xxh3_64_intdigest(bytes([n])) for n in range(256)], np.uint64
)
_LOW_32_MASK = np.uint64(0xFFFFFFFF)


def word_hashes(text: bytes) -> np.ndarray:
    """Hash each word after lowercasing ASCII letters and splitting on ASCII whitespace."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, text.lower().split()), np.uint64)


def byte_hashes(text: bytes) -> np.ndarray:
    """Return one hash per byte."""
    return _BYTE_HASHES.take(np.frombuffer(text, np.uint8))


def ngram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Return one hash per n-gram, or an empty array if there are fewer than ``n`` hashes."""

    def combine(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        combined = left * _HASH_MULTIPLIER
        combined ^= combined >> 32
        combined += right
        return combined

    return _reduce_windows(hashes, n, combine)


def minimizers(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the index of the minimum hash in each sliding window.

    Only the upper 32 bits are compared, and ties resolve to the leftmost position.
    """
    sort_keys = (hashes & ~_LOW_32_MASK) | np.arange(len(hashes), dtype=np.uint64)
    return (_reduce_windows(sort_keys, window_size, np.minimum) & _LOW_32_MASK).astype(
        np.int64
    )


def _reduce_windows(
    values: np.ndarray,
    window_size: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window by combining two subwindows, doubling the span at each step."""
    span = 1
    while span < window_size:
        step = min(span, window_size - span)
        values = combine(values[:-step], values[step:])
        span += step
    return values
