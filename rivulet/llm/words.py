"""Hashes of words and word sequences over a whole buffer of text at once."""

from __future__ import annotations

import numpy as np

_SPACE = 32
_STEP = np.uint64(0x9E3779B97F4A7C15)
#: Keeps the first 0 to 8 bytes of a little-endian 64-bit number.
_FIRST_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers so that every bit depends on all others."""
    values = values ^ (values >> np.uint64(31))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(29)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(32)
    return values


def hash_words(text: bytes, seed: int = 0) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and hash of each word in text whose words each end with one space."""
    ends = np.flatnonzero(np.frombuffer(text, np.uint8) == _SPACE)
    starts = np.concatenate([[0], ends[:-1] + 1]) if len(ends) else ends
    lengths = ends - starts
    # Eight bytes from any place on, read as one number.
    eight = np.ndarray(len(text) + 1, "<u8", text + bytes(8), strides=(1,))
    hashes = mix((eight[starts] & _FIRST_BYTES[np.minimum(lengths, 8)])
                 + (lengths.astype(np.uint64) + np.uint64(seed << 32)) * _STEP)
    done, longer = 8, np.flatnonzero(lengths > 8)
    while len(longer):
        piece = eight[starts[longer] + done] & _FIRST_BYTES[np.minimum(lengths[longer] - done, 8)]
        hashes[longer] = mix(hashes[longer] * _STEP + piece)
        done += 8
        longer = longer[lengths[longer] > done]
    return starts, ends, hashes


def hash_windows(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of each ``size`` consecutive words, by joining hashes of half the length."""
    if len(words) < size:
        return words[:0]
    if size == 1:
        return words
    half = size // 2
    left = hash_windows(words, half)
    right = left if size == 2 * half else hash_windows(words, size - half)
    count = len(words) - size + 1
    return mix(left[:count] * _STEP + right[half:half + count])


def sliding_minimum(values: np.ndarray, size: int) -> np.ndarray:
    """The least of each ``size`` consecutive values."""
    reach = 1
    while reach < size:
        shift = min(reach, size - reach)
        values = np.minimum(values[:-shift], values[shift:]) if len(values) > shift else values[:0]
        reach += shift
    return values
