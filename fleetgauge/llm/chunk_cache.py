"""Batch tokenization with a cache that avoids re-encoding repeated words.

Merge-based tokenizers never merge across certain boundaries, such as the start of a word. Chunks
between these boundaries have the same token IDs in any context, and nearly all of them repeat. The
fixed-size cache is keyed by a chunk's raw bytes, and lookups are vectorised over the whole batch.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence

import numpy as np

from fleetgauge.llm.arrays import read_uint64, mix64, ranges

# Only chunks within these byte and token limits are cached. 2**20 slots use 35 MB.
_KEY_BYTES, _CACHED_IDS, _SLOT_BITS = 15, 8, 20

_ESCAPED_BYTES = dict.fromkeys(range(0xDC80, 0xDD00), "\N{REPLACEMENT CHARACTER}")


def decode_utf8(data: bytes) -> str:
    """Decode UTF-8, substituting one replacement character for each invalid byte."""
    try:
        return data.decode()
    except UnicodeDecodeError:
        return data.decode(errors="surrogateescape").translate(_ESCAPED_BYTES)


class ChunkEncoder(ABC):
    """Base class for caching tokenizers. Subclasses define chunk boundaries and chunk encoding."""

    def __init__(self, vocabulary_size: int, slot_bits: int = _SLOT_BITS) -> None:
        self._slot_mask = 2**slot_bits - 1
        self._keys = np.zeros((2**slot_bits, 2), np.uint64)
        self._ids = np.zeros(
            (2**slot_bits, _CACHED_IDS), np.min_scalar_type(vocabulary_size)
        )
        self._counts = np.zeros(2**slot_bits, np.uint8)

    @abstractmethod
    def cuts(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of the bytes before which text can be split without changing token IDs."""

    @abstractmethod
    def encode_chunks(self, chunks: list[bytes]) -> tuple[Sequence[int], Sequence[int]]:
        """Return the concatenated token IDs of all chunks and the token count of each chunk."""

    def encode(self, texts: Sequence[bytes]) -> list[np.ndarray]:
        """Return the token IDs of each text."""
        texts = [
            text if text.isascii() else decode_utf8(text).encode() for text in texts
        ]
        data = b"".join([*texts, bytes(_KEY_BYTES + 1)])
        text_bounds = np.cumsum([0, *map(len, texts)])
        is_boundary = self.cuts(np.frombuffer(data, np.uint8))[: text_bounds[-1] + 1]
        is_boundary[text_bounds] = True
        chunk_bounds = np.flatnonzero(is_boundary)
        ids, counts = self._look_up(data, chunk_bounds[:-1], np.diff(chunk_bounds))
        id_offsets = np.concatenate([[0], counts.cumsum()])
        return np.split(
            ids, id_offsets[np.searchsorted(chunk_bounds, text_bounds[1:-1])]
        )

    def _look_up(
        self, data: bytes, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        low = read_uint64(data, starts, lengths)
        high = read_uint64(data, starts + 8, lengths - 8) << 8
        high |= np.minimum(lengths, _KEY_BYTES + 1).view(np.uint64)
        slots = (mix64(low ^ mix64(high)) & self._slot_mask).view(np.int64)
        keys = self._keys.take(slots, axis=0)
        cached_ids = self._ids.take(slots, axis=0).ravel()
        counts = self._counts[slots].astype(np.int64)

        # Deduplicate cache misses: chunks equal to the first miss in their slot reuse its encoding.
        misses = np.flatnonzero((keys[:, 0] != low) | (keys[:, 1] != high))
        _, first_indices, slot_indices = np.unique(
            slots[misses], return_index=True, return_inverse=True
        )
        first_in_slot = misses[first_indices][slot_indices]
        can_reuse = (low[first_in_slot] == low[misses]) & (
            high[first_in_slot] == high[misses]
        )
        can_reuse &= lengths[misses] <= _KEY_BYTES
        to_encode, inverse = np.unique(
            np.where(can_reuse, first_in_slot, misses), return_inverse=True
        )
        spans = zip(
            starts[to_encode].tolist(),
            (starts[to_encode] + lengths[to_encode]).tolist(),
        )
        new_ids, new_counts = self.encode_chunks(
            [data[start:end] for start, end in spans]
        )
        new_counts = np.asarray(new_counts, np.int64)

        id_buffer = np.concatenate([cached_ids, np.asarray(new_ids, cached_ids.dtype)])
        offsets = np.arange(0, len(cached_ids), _CACHED_IDS)
        offsets[misses] = len(cached_ids) + (new_counts.cumsum() - new_counts)[inverse]
        counts[misses] = new_counts[inverse]

        to_cache = misses[first_indices]
        to_cache = to_cache[
            (lengths[to_cache] <= _KEY_BYTES) & (counts[to_cache] <= _CACHED_IDS)
        ]
        self._keys[slots[to_cache]] = np.column_stack([low[to_cache], high[to_cache]])
        self._ids[slots[to_cache]] = id_buffer.take(
            offsets[to_cache, None] + np.arange(_CACHED_IDS), mode="clip"
        )
        self._counts[slots[to_cache]] = counts[to_cache]
        return id_buffer[ranges(offsets, counts)], counts
