"""Byte-level BPE encoding using the ``tokenizers`` library with a chunk cache."""

import json
from collections.abc import Iterator

import numpy as np
from tokenizers import Tokenizer

from fleetgauge.llm.chunk_cache import ChunkEncoder

_CLOSING_PUNCTUATION = b".,;:!?"
# Every non-ASCII whitespace character has one of these as its second-to-last UTF-8 byte.
_UNICODE_SPACE_BYTES = b"\x80\x81\x9a\xc2"
_CHUNKS_PER_CALL = 256


class BytePairEncoder(ChunkEncoder):
    """Produces the same token IDs as ``Tokenizer.encode(text, add_special_tokens=False)``."""

    def __init__(self, definition: str, **cache_options: int) -> None:
        require_byte_level(definition)
        self._tokenizer = Tokenizer.from_str(definition)
        vocabulary = self._tokenizer.get_vocab()
        # A byte-level vocabulary represents each byte as one character.
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        super().__init__(len(self._token_bytes), **cache_options)

    def cuts(self, data: np.ndarray) -> np.ndarray:
        """Mark boundaries where whitespace starts or closing punctuation follows ASCII letters."""
        before_previous = data[:-2]
        previous = data[1:-1]
        current = data[2:]
        may_end_unicode_space = (previous >= 0x80) & _is_in(
            before_previous, _UNICODE_SPACE_BYTES
        )
        is_space_start = (
            _is_in(current, b" \n") & (previous > 0x20) & ~may_end_unicode_space
        )
        follows_letter = (previous | 0x20) - ord("a") < 26
        is_punctuation_start = follows_letter & _is_in(current, _CLOSING_PUNCTUATION)
        return np.concatenate([[True, False], is_space_start | is_punctuation_start])

    def encode_chunks(self, chunks: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Encode chunks in batches, mapping token IDs back to their chunks by byte offset."""
        id_buffer = []
        for text in _coalesce_chunks(chunks):
            (encoding,) = self._tokenizer.encode_batch_fast(
                [text], add_special_tokens=False
            )
            id_buffer += encoding.ids
        ids = np.array(id_buffer, np.int64)
        chunk_ends = np.cumsum(list(map(len, chunks)), dtype=np.int64)
        id_offsets = np.searchsorted(
            self._token_bytes[ids].cumsum(), chunk_ends, side="right"
        )
        return ids, np.diff(id_offsets, prepend=0)


def require_byte_level(definition: str) -> None:
    """Raise ValueError if splitting texts into chunks could change the tokenizer's output."""
    config = json.loads(definition)
    pre_tokenizer = config.get("pre_tokenizer") or {}
    splits_at_words = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    alters_text = pre_tokenizer.get("add_prefix_space") or any(
        config.get(name) for name in ("normalizer", "truncation", "padding")
    )
    boundary_chars = set(f" \n{_CLOSING_PUNCTUATION.decode()}")
    may_span_chunks = any(
        token["lstrip"]
        or token["rstrip"]
        or not token["content"].isascii()
        or boundary_chars & set(token["content"])
        for token in config.get("added_tokens", [])
    )
    if not splits_at_words or alters_text or may_span_chunks:
        raise ValueError(
            "The tokenizer must be a plain byte-level BPE that leaves texts unchanged"
        )


def _is_in(data: np.ndarray, values: bytes) -> np.ndarray:
    return np.logical_or.reduce([data == value for value in values])


def _coalesce_chunks(chunks: list[bytes]) -> Iterator[str]:
    """Concatenate chunks that the tokenizer will split again, to amortise per-call overhead."""
    batch: list[str] = []
    for chunk in map(bytes.decode, chunks):
        if batch and (
            chunk[0] not in " \n"
            or batch[-1][-1].isspace()
            or len(batch) == _CHUNKS_PER_CALL
        ):
            yield "".join(batch)
            batch = []
        batch.append(chunk)
    yield "".join(batch)
