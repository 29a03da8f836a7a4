"""Pack documents into training sequences, grouping related documents by BM25 score.

1. Build a sharded BM25 index of the corpus. The shard size does not affect the result.
2. Query every shard with all terms of a block of seed documents, and merge the results into one
   ranking per seed. The cost is proportional to the number of seeds times the number of documents.
3. For each seed in order, start a sequence and fill it with the highest-scoring unused documents
   in the corpus. The document that overflows is split, and its remainder seeds another sequence.
   If earlier seeds have exhausted a seed's ranking, it is deferred and queried again.
4. When few documents are left, pending remainders also become candidates and fill each other's
   sequences, so only the final sequence needs padding.

Sequences are assigned on the driver, which holds a few numbers per document and the rankings of
one block, but no texts, terms or token ids.

Null text is treated as empty and packed as just the end id. Long texts are never truncated and
span as many sequences as needed. Every input row is packed once, including rows with a null or
duplicate id; other columns are ignored. Score ties are broken by the smaller id. The result is
independent of input partitioning, and empty input produces an empty result.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache, partial, reduce
from itertools import islice
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.llm.byte_pairs import BytePairEncoder, require_byte_level
from fleetgauge.llm.columns import text_or_empty
from fleetgauge.llm.corpus_index import (
    CorpusIndex,
    Ranking,
    collect_by_doc_number,
    batch_by_bytes,
    text_digest,
)
from fleetgauge.llm.staging import Store, staging
from fleetgauge.llm.tasks import BATCH_BYTES, Batches, map_batches, split_batches
from fleetgauge.plans.scratch import materialize

SHARD_BYTES = 4 * 2**20
# Total number of ranking entries per block of seeds.
BLOCK_ENTRIES = 2**21

# (document number, start, length, score)
Piece = tuple[int, int, int, float | None]

_BLOCK_SEEDS = 2**12
_PIECES_PER_TABLE = 2**16
_PIECES_PER_ROW = 2**12
# Missing scores are stored as NaN.
_PIECE_DTYPE = np.dtype(
    [("number", "i8"), ("start", "i8"), ("length", "i8"), ("score", "f8")]
)
_PLACEMENT_COLUMNS = ("start", "length", "doc_tokens", "sequence_id", "offset")


def pack(
    docs: DataFrame,
    tokenizer_path: str | Path,
    window: int,
    end_id: int,
    id_column: str = "doc_id",
    text_column: str = "text",
    shard_bytes: int = SHARD_BYTES,
    block_entries: int = BLOCK_ENTRIES,
) -> DataFrame:
    """Pack documents into sequences of at most ``window`` tokens and return one row per piece.

    A piece holds ``length`` of the ``doc_tokens`` tokens of ``doc_id``, beginning at ``start``, and
    is placed at ``offset`` in ``sequence_id``. ``score`` is its BM25 score against the sequence's
    seed, or null for the seed itself. ``ids`` are little-endian unsigned 32-bit integers. Sequence
    ids start at 0.
    """
    if min(window, shard_bytes, block_entries) < 1:
        raise ValueError(
            "The window and the sizes of a shard and of a block must be positive"
        )
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    require_byte_level(definition)
    input_df = docs.select(
        docs[id_column].alias("doc_id"),
        text_or_empty(docs, text_column).cast("binary").alias("text"),
    )
    tokenize = partial(_tokenize_texts, definition=definition, end_id=end_id)
    with staging(docs.sparkSession) as store:
        index = CorpusIndex(
            input_df,
            lambda texts: list(map(len, tokenize(texts))),
            shard_bytes,
            store,
            _clear_encoder_cache,
        )
        token_counts = collect_by_doc_number(index.documents, "size")
        pieces = fill_windows(token_counts, index.search, window, block_entries)
        plan_df = materialize(
            _store_pieces(docs.sparkSession, pieces, store)
            .groupBy("number")
            .agg(
                F.collect_list(F.struct("start", "length", "position", "score")).alias(
                    "pieces"
                )
            )
            .join(index.documents, "number")
            .select(F.struct("doc_id", "digest").alias("key"), "pieces")
        )
    texts_df = input_df.select(F.struct("doc_id", text_digest()).alias("key"), "text")
    joined_df = plan_df.hint("merge").join(texts_df.dropDuplicates(["key"]), "key")
    placement_schema = ", ".join(f"{name} bigint" for name in _PLACEMENT_COLUMNS)
    id_type = input_df.schema["doc_id"].dataType.simpleString()
    return map_batches(
        joined_df.select("key.doc_id", "pieces", "text"),
        partial(_slice_tokens, tokenize=tokenize, window=window),
        f"doc_id {id_type}, {placement_schema}, score double, ids binary",
    )


def fill_windows(
    token_counts: Sequence[int],
    search: Callable[[list[int], np.ndarray, int], list[Ranking]],
    window: int,
    block_entries: int = BLOCK_ENTRIES,
) -> Iterator[Piece]:
    """Yield document pieces in packing order. ``search`` behaves like ``CorpusIndex.search``."""
    tokens_left = np.array(token_counts, np.int64)
    available = np.ones(len(token_counts), bool)
    pending: list[int] = []
    docs_left = len(token_counts)
    top_k = min_top_k = max(block_entries // _BLOCK_SEEDS // 4, 1)
    while docs_left:
        is_last_block = docs_left**2 <= block_entries
        if is_last_block or tokens_left.sum(where=available) < window:
            available[pending[1:]], pending = True, pending[:1]
        if is_last_block:
            block_size = top_k = docs_left
        else:
            block_size = max(
                min(block_entries // top_k, docs_left // 4, _BLOCK_SEEDS), 1
            )
        seeds = [*pending, *np.flatnonzero(available)[:block_size].tolist()][
            :block_size
        ]
        rankings = dict(zip(seeds, search(seeds, available, top_k)))
        num_deferred = 0
        for seed in seeds:
            while tokens_left[seed] and seed in rankings:
                candidates, scores = rankings.pop(seed)
                eligible = available[candidates] & (candidates != seed)
                candidates = candidates[eligible]
                scores = scores[eligible]
                capacity = -tokens_left[seed] % window
                if (
                    tokens_left[candidates].sum() < capacity
                    and len(candidates) < docs_left - 1
                ):
                    num_deferred += 1
                    break
                while tokens_left[seed] > window:
                    yield seed, int(
                        token_counts[seed] - tokens_left[seed]
                    ), window, None
                    tokens_left[seed] -= window
                capacity = window
                for document, score in [
                    (seed, None),
                    *zip(candidates.tolist(), scores.tolist()),
                ]:
                    length = int(min(tokens_left[document], capacity))
                    yield document, int(
                        token_counts[document] - tokens_left[document]
                    ), length, score
                    tokens_left[document] -= length
                    available[document], capacity = False, capacity - length
                    if tokens_left[document]:
                        pending.append(seed := document)
                    else:
                        docs_left -= 1
                    if not capacity:
                        break
        # Even one leftover ranking would keep the whole block in memory.
        rankings.clear()
        pending = [document for document in pending if tokens_left[document]]
        if 4 * num_deferred > len(seeds):
            top_k = min(2 * top_k, docs_left)
        elif 32 * num_deferred < len(seeds):
            top_k = max(top_k // 2, min_top_k)


def _store_pieces(
    spark: SparkSession, pieces: Iterator[Piece], store: Store
) -> DataFrame:
    """Stage the pieces as a DataFrame, adding the global ``position`` of each piece's first token.

    Spark retains objects for every row created on the driver, so many pieces are serialized into
    each row and unpacked on the executors.
    """
    staged_dfs = [spark.createDataFrame([], "position bigint, pieces binary").limit(0)]
    position = 0
    while len(batch := np.fromiter(islice(pieces, _PIECES_PER_TABLE), _PIECE_DTYPE)):
        chunks = np.split(batch, range(_PIECES_PER_ROW, len(batch), _PIECES_PER_ROW))
        *positions, position = np.cumsum(
            [position, *(chunk["length"].sum() for chunk in chunks)]
        )
        columns = {
            "position": positions,
            "pieces": [chunk.tobytes() for chunk in chunks],
        }
        staged_dfs.append(store(spark.createDataFrame(pa.table(columns))))
    schema = "number bigint, start bigint, length bigint, position bigint, score double"
    return map_batches(
        reduce(lambda acc, df: acc.union(df), staged_dfs), _unpack_pieces, schema
    )


def _unpack_pieces(batches: Batches) -> Batches:
    for batch in batches:
        for position, pieces in zip(*batch.columns):
            chunk = np.frombuffer(pieces.as_py(), _PIECE_DTYPE)
            doc_numbers, starts, lengths, scores = (
                chunk[name] for name in _PIECE_DTYPE.names
            )
            yield pa.record_batch(
                {
                    "number": doc_numbers,
                    "start": starts,
                    "length": lengths,
                    "position": position.as_py() + np.cumsum(lengths) - lengths,
                    "score": pa.array(scores, from_pandas=True),
                }
            )


def _slice_tokens(batches: Batches, tokenize: Callable, window: int) -> Batches:
    for batch in split_batches(batches):
        doc_ids, pieces, texts = batch.columns
        tokens = tokenize(texts.to_pylist())
        row_indices = np.repeat(
            np.arange(len(batch)), pieces.value_lengths().to_numpy()
        )
        starts, lengths, positions, scores = pieces.flatten().flatten()
        sequence_ids, offsets = np.divmod(positions.to_numpy(), window)
        spans = zip(row_indices, starts.to_pylist(), lengths.to_pylist())
        yield pa.record_batch(
            {
                "doc_id": doc_ids.take(row_indices),
                "start": starts,
                "length": lengths,
                "doc_tokens": [len(tokens[i]) for i in row_indices],
                "sequence_id": sequence_ids,
                "offset": offsets,
                "score": scores,
                "ids": [
                    tokens[i][start:][:length].tobytes() for i, start, length in spans
                ],
            }
        )


def _tokenize_texts(
    texts: Sequence[bytes], definition: str, end_id: int
) -> list[np.ndarray]:
    end_token = np.array([end_id], "<u4")
    return [
        np.concatenate([ids, end_token])
        for batch in batch_by_bytes(zip(texts), BATCH_BYTES)
        for ids in _get_encoder(definition).encode([text for (text,) in batch])
    ]


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> BytePairEncoder:
    return BytePairEncoder(definition)


def _clear_encoder_cache() -> None:
    _get_encoder.cache_clear()
