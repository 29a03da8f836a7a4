"""Shuffle-free SentencePiece encoding and decoding that matches the reference library.

Texts are split at boundaries that no vocabulary piece can span, and ``backtracking`` tokenizes the
chunks. Ids are stored in the format training loaders read: little-endian unsigned 32-bit integers
in a single binary value. The model file is read on the driver and serialized with the tasks.

Null text is treated as empty and encodes to just the BOS and EOS ids; null token ids decode to an
empty string. Texts are never truncated, and invalid UTF-8 is treated as U+FFFD. Every input row
produces one output row, including rows with a null or duplicate id; other columns are ignored.
Empty input produces an empty result.
"""

from collections.abc import Iterable, Sequence
from functools import lru_cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgauge.llm.backtracking import BacktrackingSplitter
from fleetgauge.llm.chunk_cache import ChunkEncoder, decode_utf8
from fleetgauge.llm.columns import text_or_empty
from fleetgauge.llm.piece_model import SPACE_MARK, PieceType, PieceModel
from fleetgauge.llm.tasks import map_texts

ID_TYPE = np.dtype("<u4")


def encode(
    docs: DataFrame,
    model_path: str | Path,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize documents, returning ``doc_id`` and ``ids`` with the BOS and EOS ids added."""
    model = _read_model(model_path)

    def encode_batch(texts: list[bytes]) -> Iterable[tuple]:
        return zip(_get_encoder(model).framed(texts))

    passthrough_cols = [docs[id_column].alias("doc_id")]
    return map_texts(
        docs,
        passthrough_cols,
        text_or_empty(docs, text_column),
        encode_batch,
        "ids binary",
    )


def decode(
    df: DataFrame,
    model_path: str | Path,
    id_column: str = "doc_id",
    ids_column: str = "ids",
) -> DataFrame:
    """Return ``doc_id`` and the ``decoded`` text. An out-of-vocabulary id fails the job."""
    model = _read_model(model_path)

    def decode_batch(sequences: list[bytes]) -> Iterable[tuple]:
        return zip(_get_decoder(model).decode(sequences))

    passthrough_cols = [df[id_column].alias("doc_id")]
    ids = F.coalesce(df[ids_column], F.lit(b""))
    return map_texts(df, passthrough_cols, ids, decode_batch, "decoded string")


def encode_and_decode(
    docs: DataFrame,
    model_path: str | Path,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``ids`` and the ``decoded`` text, to inspect what a model would train on."""
    model = _read_model(model_path)

    def round_trip_batch(texts: list[bytes]) -> Iterable[tuple]:
        sequences = _get_encoder(model).framed(texts)
        return zip(sequences, _get_decoder(model).decode(sequences))

    passthrough_cols = [docs[id_column].alias("doc_id")]
    return map_texts(
        docs,
        passthrough_cols,
        text_or_empty(docs, text_column),
        round_trip_batch,
        "ids binary, decoded string",
    )


class PieceEncoder(ChunkEncoder):
    """Encodes text as SentencePiece token ids."""

    def __init__(self, model: PieceModel, **cache_options: int) -> None:
        super().__init__(len(model.pieces), **cache_options)
        self._model = model
        self._piece_ids = {}
        self._byte_ids = {}
        scores = {}
        # Indexed by [byte, previous byte]. UTF-8 continuation bytes never start a chunk.
        self._may_cut = np.ones((256, 256), bool)
        self._may_cut[0x80:0xC0] = False
        for piece_id, piece in enumerate(model.pieces):
            if piece.kind == PieceType.BYTE:
                self._byte_ids[piece.surface[0]] = piece_id
            elif piece.kind == PieceType.NORMAL:
                text = piece.surface.decode()
                self._piece_ids[text], scores[text] = piece_id, piece.score
                for pair in zip(piece.surface[1:], piece.surface):
                    self._may_cut[pair] = False
        self._splitter = BacktrackingSplitter(scores)

    def framed(self, texts: Sequence[bytes]) -> list[bytes]:
        """Encode each text, add the BOS and EOS ids, and serialize the result."""
        prefix = b" " * self._model.leading_space
        space_mark = SPACE_MARK.encode()
        prepared_texts = [
            prefix + text.replace(space_mark, b" ") if text else text for text in texts
        ]
        bos, eos = np.array([[self._model.begin_id], [self._model.end_id]], ID_TYPE)
        return [
            np.concatenate([bos, ids, eos]).tobytes()
            for ids in self.encode(prepared_texts)
        ]

    def cuts(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of chunk boundaries between characters that are not adjacent in any piece."""
        byte_pairs = np.ndarray((len(data) - 1,), "<u2", data, strides=(1,))
        return np.concatenate([[True], self._may_cut.ravel()[byte_pairs]])

    def encode_chunks(self, chunks: list[bytes]) -> tuple[list[int], list[int]]:
        """Encode chunks, falling back to byte ids for out-of-vocabulary characters."""
        ids, counts = [], []
        for chunk in chunks:
            start = len(ids)
            for piece in self._splitter.split(chunk.decode()):
                if (piece_id := self._piece_ids.get(piece)) is not None:
                    ids.append(piece_id)
                else:
                    ids.extend(self._byte_ids[byte] for byte in piece.encode())
            counts.append(len(ids) - start)
        return ids, counts


class PieceDecoder:
    """Decodes SentencePiece token ids to text."""

    def __init__(self, model: PieceModel) -> None:
        self._model = model
        self._surfaces = pa.array(
            [piece.surface for piece in model.pieces], pa.binary()
        )
        self._is_control = np.array(
            [piece.kind == PieceType.CONTROL for piece in model.pieces]
        )

    def decode(self, sequences: Sequence[bytes]) -> list[str]:
        """Decode each serialized sequence of token ids."""
        return [self._text(np.frombuffer(sequence, ID_TYPE)) for sequence in sequences]

    def _text(self, ids: np.ndarray) -> str:
        """Decode one sequence. Control tokens emit no text, and a character cannot span one."""
        control_indices = np.flatnonzero(self._is_control[ids]).tolist()
        segments = [
            ids[previous + 1 : end]
            for previous, end in pairwise([-1, *control_indices, len(ids)])
        ]
        if not (segments := [segment for segment in segments if len(segment)]):
            return ""
        text = "".join(decode_utf8(self._bytes(segment)) for segment in segments)
        first_is_normal = self._model.pieces[segments[0][0]].kind == PieceType.NORMAL
        return (
            text.removeprefix(" ")
            if first_is_normal and self._model.leading_space
            else text
        )

    def _bytes(self, ids: np.ndarray) -> bytes:
        _, offsets, data = self._surfaces.take(ids).buffers()
        return data[: np.frombuffer(offsets, np.int32)[len(ids)]].to_pybytes()


def _read_model(path: str | Path) -> bytes:
    """Read and validate a model file, failing on the driver rather than in every task."""
    content = Path(path).read_bytes()
    _parse_model(content)
    return content


_parse_model = lru_cache(maxsize=1)(PieceModel.parse)


@lru_cache(maxsize=1)
def _get_encoder(model: bytes) -> PieceEncoder:
    return PieceEncoder(_parse_model(model))


@lru_cache(maxsize=1)
def _get_decoder(model: bytes) -> PieceDecoder:
    return PieceDecoder(_parse_model(model))
