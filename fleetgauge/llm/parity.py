"""Parity sketches of shingle sets, and bounds for an exact Jaccard similarity join.

Each shingle flips the sketch bit indexed by its hash. Shingles shared by two sets cancel out, so
the Hamming distance between sketches is a lower bound on the size of the symmetric difference.

The full sketch has one bit per 64-bit hash. It is partitioned into blocks, each identified by a
signature: the XOR of its set bit positions. Sets that differ in at most d shingles differ in at
most d blocks, so by the pigeonhole principle all other blocks match. Folded to a few bits per
shingle, the same sketch prunes most remaining candidate pairs before the exact comparison.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise

import numpy as np

from fleetgauge.llm.arrays import distinct, mix64, window_hashes, word_hashes

_FOLDED_BITS_PER_SHINGLE = 4
# Spare blocks beyond the pigeonhole minimum: a fixed number plus a fraction of the set size.
_SPARE_BLOCKS, _SHINGLES_PER_SPARE_BLOCK = 24, 25
_WORDS_PER_BATCH = 2**20


def shingle_sets(texts: Sequence[bytes], width: int) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct shingle hashes of each text.

    A text with at least one but fewer than ``width`` words produces a single shingle.
    """
    words, offsets = word_hashes(texts)
    shingles = window_hashes(words, width)
    for start, end in pairwise(offsets.tolist()):
        if end - start >= width:
            yield distinct(shingles[start : end - width + 1])
        else:
            yield window_hashes(words[start:end], max(end - start, 1))


@dataclass(frozen=True)
class JaccardThreshold:
    """A Jaccard similarity threshold, as an integer percentage, and the bounds derived from it.

    Size band b covers set sizes from ``2**(b - 1)`` to ``2**b - 1``. Two sets are compared in the
    band of the smaller one.
    """

    percent: int

    def allowance(self, total_size: int | np.ndarray) -> int | np.ndarray:
        """Return the maximum symmetric difference of two matching sets with this combined size."""
        return total_size * (100 - self.percent) // (100 + self.percent)

    def reaches(self, size: int) -> dict[int, int]:
        """Return the maximum symmetric difference for each band in which a set can have a match."""
        min_size = -(-size * self.percent // 100)
        max_size = size * 100 // self.percent
        bands = range(max(min_size.bit_length(), 1), size.bit_length() + 1)
        return {
            band: self.allowance(size + (max_size if size < 2**band else 2**band - 1))
            for band in bands
        }

    def signatures(
        self, shingles: np.ndarray, band: int, max_distance: int
    ) -> np.ndarray:
        """Return signatures of a set's largest blocks: ``max_distance + 1`` plus the band's spares.

        Ties are broken the same way for every set, so two matching sets share more signatures than
        the band has spare blocks, and a match lacks at most ``max_distance`` of a set's signatures.
        """
        num_spare = _SPARE_BLOCKS + 2**band // _SHINGLES_PER_SPARE_BLOCK
        block_starts, block_ids = _block_offsets_and_ids(
            band, self.reaches(2**band - 1)[band] + 1 + num_spare
        )
        offsets = np.append(shingles.searchsorted(block_starts), len(shingles))
        prefix_xor = np.zeros(len(shingles) + 1, np.uint64)
        np.bitwise_xor.accumulate(shingles, out=prefix_xor[1:])
        top_blocks = np.argsort(offsets[:-1] - offsets[1:], kind="stable")[
            : max_distance + 1 + num_spare
        ]
        block_xor = (
            prefix_xor[offsets[top_blocks]] ^ prefix_xor[offsets[top_blocks + 1]]
        )
        return (block_xor ^ block_ids[top_blocks]).view(np.int64)

    def linked(self, sets: "Sets", left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the indices of matching pairs, filtering by size, sketch and then exact overlap."""
        total_sizes = sets.sizes[left] + sets.sizes[right]
        max_distances = self.allowance(total_sizes)
        candidates = np.flatnonzero(
            np.abs(sets.sizes[left] - sets.sizes[right]) <= max_distances
        )
        candidates = candidates[
            sets.sketch_distances(left[candidates], right[candidates])
            <= max_distances[candidates]
        ]
        distances = total_sizes[candidates] - 2 * sets.overlaps(
            left[candidates], right[candidates]
        )
        return candidates[distances <= max_distances[candidates]]


class Sets:
    """Sets of 64-bit integers, stored contiguously for vectorized pairwise comparison."""

    def __init__(self, members: np.ndarray, sizes: np.ndarray) -> None:
        self.sizes = sizes.astype(np.int64)
        self._members = members
        self._owners = np.repeat(np.arange(len(sizes)), sizes)

    def sketch_distances(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a lower bound on each pair's symmetric difference, using folded parity sketches."""
        num_bits = 2 ** int(self.sizes.max() * _FOLDED_BITS_PER_SHINGLE).bit_length()
        sketches = self._flipped(self._owners, self._members % num_bits, num_bits)
        return _bit_counts(np.bitwise_xor, sketches, left, right)

    def overlaps(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the exact intersection size of each pair."""
        if not len(left) or not len(self._members):
            return np.zeros(len(left), np.int64)
        _, inverse, counts = np.unique(
            self._members, return_inverse=True, return_counts=True
        )
        positions = np.cumsum(counts > 1)
        is_shared = counts[inverse] > 1
        bitmaps = self._flipped(
            self._owners[is_shared], positions[inverse[is_shared]], positions[-1]
        )
        return _bit_counts(np.bitwise_and, bitmaps, left, right)

    def _flipped(
        self, set_indices: np.ndarray, positions: np.ndarray, max_position: int
    ) -> np.ndarray:
        bitmaps = np.zeros((len(self.sizes), max_position // 64 + 1), np.uint64)
        masks = np.uint64(1) << (positions % 64).astype(np.uint64)
        np.bitwise_xor.at(
            bitmaps.ravel(), set_indices * bitmaps.shape[1] + positions // 64, masks
        )
        return bitmaps


def _bit_counts(
    bitwise_op: np.ufunc, bitmaps: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    counts = np.empty(len(left), np.int64)
    batch_size = max(_WORDS_PER_BATCH // bitmaps.shape[1], 1)
    for start in range(0, len(left), batch_size):
        batch = slice(start, start + batch_size)
        counts[batch] = np.bitwise_count(
            bitwise_op(bitmaps[left[batch]], bitmaps[right[batch]])
        ).sum(axis=1)
    return counts


@lru_cache(maxsize=64)
def _block_offsets_and_ids(band: int, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offset and a globally unique id for each sketch block in a band."""
    indices = np.arange(count, dtype=np.uint64)
    return indices * np.uint64(2**64 // count), mix64(indices + np.uint64(band << 48))
