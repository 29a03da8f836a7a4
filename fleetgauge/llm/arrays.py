"""Vectorised NumPy helpers for processing batches of texts."""

from collections.abc import Sequence

import numpy as np
import xxhash

WHITESPACE = b" \t\n\v\f\r"

_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_VECTORISED_WORD_BYTES = 32


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to unsigned 64-bit integers."""
    values = values ^ (values >> 30)
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def read_uint64(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Read up to 8 bytes at each offset as a uint64. ``data`` must end in 8 padding bytes."""
    strided_view = np.ndarray((len(data) - 7,), "<u8", data, strides=(1,))
    return strided_view[starts] & _LOW_BYTE_MASKS.take(lengths, mode="clip")


def word_hashes(
    texts: Sequence[bytes], separators: bytes = WHITESPACE
) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of each ASCII-lowercased word, and each text's offset into the hashes.

    The words of text ``i`` are ``hashes[offsets[i] : offsets[i + 1]]``.
    """
    translation_table = bytes.maketrans(separators, b" " * len(separators)).lower()
    data = b" ".join([b"", *texts, b" " * 8]).translate(translation_table)
    in_word = np.frombuffer(data, np.uint8) != ord(" ")
    edges = np.flatnonzero(in_word[1:] != in_word[:-1])
    starts = edges[::2] + 1
    lengths = edges[1::2] - edges[::2]

    hashes = mix64(
        read_uint64(data, starts, lengths) + lengths.view(np.uint64) * _GOLDEN_RATIO
    )
    long_words = np.flatnonzero(lengths > 8)
    for offset in range(8, _VECTORISED_WORD_BYTES, 8):
        next_bytes = read_uint64(
            data, starts[long_words] + offset, lengths[long_words] - offset
        )
        hashes[long_words] = mix64(hashes[long_words] ^ next_bytes)
        long_words = long_words[lengths[long_words] > offset + 8]
    for i in long_words:
        hashes[i] = xxhash.xxh3_64_intdigest(data[starts[i] : starts[i] + lengths[i]])

    text_starts = np.cumsum([0, *(len(text) + 1 for text in texts)])
    return hashes, np.searchsorted(starts, text_starts)


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` consecutive word hashes."""
    num_windows = max(len(hashes) - width + 1, 0)
    combined = hashes[:num_windows].copy()
    for offset in range(1, width):
        combined *= _GOLDEN_RATIO
        combined += hashes[offset : offset + num_windows]
    return mix64(combined)


def run_starts(sorted_values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_start = np.ones(len(sorted_values), bool)
    np.not_equal(sorted_values[1:], sorted_values[:-1], out=is_start[1:])
    return is_start.nonzero()[0]


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order. Much faster than ``np.unique`` for hashes."""
    sorted_values = np.sort(values)
    return sorted_values[run_starts(sorted_values)]


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of all ``[start, start + length)`` ranges."""
    indices = np.repeat(starts + lengths - lengths.cumsum(), lengths)
    indices += np.arange(len(indices))
    return indices
