"""Parse the vocabulary from a SentencePiece model file."""

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from enum import IntEnum

SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"

# Protobuf field numbers used in the model file.
_PIECES, _TRAINER, _NORMALIZER = 1, 2, 3
_TEXT, _SCORE, _KIND = 1, 2, 3
_MODEL_TYPE = 3
_SPACE_AS_SUFFIX = 24
_BYTE_FALLBACK = 35
_BEGIN_ID = 41
_END_ID = 42
_UNKNOWN = 44
_CHARACTER_MAP = 2
_DUMMY_PREFIX = 3
_SQUEEZE_SPACES = 4
_ESCAPE_SPACES = 5
_MERGE_TYPE = 2


class PieceType(IntEnum):
    """The type of a SentencePiece vocabulary entry."""

    NORMAL = 1
    UNKNOWN = 2
    CONTROL = 3
    USER_DEFINED = 4
    UNUSED = 5
    BYTE = 6


@dataclass(frozen=True)
class Piece:
    """A vocabulary entry with its decoded bytes, merge priority and type."""

    surface: bytes
    score: float
    kind: PieceType


@dataclass(frozen=True)
class PieceModel:
    """A BPE model with byte fallback and no text normalization. Token ids index ``pieces``."""

    pieces: tuple[Piece, ...]
    begin_id: int
    end_id: int
    leading_space: bool

    @classmethod
    def parse(cls, content: bytes) -> "PieceModel":
        """Parse a serialized model, raising ValueError if its type or settings are unsupported."""
        fields = list(_fields(content))
        trainer, normalizer = (
            dict(_fields(dict(fields)[n])) for n in (_TRAINER, _NORMALIZER)
        )
        unk_surface = trainer.get(_UNKNOWN, " \N{DOUBLE QUESTION MARK} ".encode())
        pieces = tuple(
            _parse_piece(value, unk_surface)
            for field_number, value in fields
            if field_number == _PIECES
        )
        requirements = {
            "be of the merge (BPE) type": trainer.get(_MODEL_TYPE) == _MERGE_TYPE,
            "fall back to bytes": trainer.get(_BYTE_FALLBACK),
            "mark spaces before words": (
                normalizer.get(_ESCAPE_SPACES, 1) and not trainer.get(_SPACE_AS_SUFFIX)
            ),
            "not normalise texts": not (
                normalizer.get(_CHARACTER_MAP) or normalizer.get(_SQUEEZE_SPACES, 1)
            ),
            "have no user-defined or unused pieces": all(
                piece.kind not in (PieceType.USER_DEFINED, PieceType.UNUSED)
                for piece in pieces
            ),
        }
        if unmet := [name for name, met in requirements.items() if not met]:
            raise ValueError(f"The model must {' and '.join(unmet)}")
        leading_space = bool(normalizer.get(_DUMMY_PREFIX, 1))
        return cls(
            pieces, trainer.get(_BEGIN_ID, 1), trainer.get(_END_ID, 2), leading_space
        )


def _parse_piece(message: bytes, unk_surface: bytes) -> Piece:
    fields = dict(_fields(message))
    text = fields[_TEXT].decode()
    piece_type = PieceType(fields.get(_KIND, PieceType.NORMAL))
    if piece_type == PieceType.BYTE:
        surface = bytes([int(text.strip("<>"), 16)])
    else:
        special_surfaces = {PieceType.UNKNOWN: unk_surface, PieceType.CONTROL: b""}
        surface = special_surfaces.get(
            piece_type, text.replace(SPACE_MARK, " ").encode()
        )
    (score,) = struct.unpack("<f", fields.get(_SCORE, bytes(4)))
    return Piece(surface, score, piece_type)


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the number and value of each field in a protobuf message."""
    offset = 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, offset = _read_varint(message, offset)
        else:
            size, offset = (
                _read_varint(message, offset)
                if wire_type == 2
                else ({1: 8, 5: 4}[wire_type], offset)
            )
            value = message[offset : offset + size]
            offset = offset + size
        yield field_number, value


def _read_varint(message: bytes, offset: int) -> tuple[int, int]:
    value = shift = 0
    while message[offset] & 0x80:
        value |= (message[offset] & 0x7F) << shift
        offset, shift = offset + 1, shift + 7
    return value | message[offset] << shift, offset + 1
