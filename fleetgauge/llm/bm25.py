"""BM25 retrieval: tokenization, term weighting and scoring against an inverted index shard."""

import string
from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from fleetgauge.llm.arrays import WHITESPACE, distinct, run_starts, word_hashes

SATURATION, LENGTH_WEIGHT = 1.2, 0.75

_SEPARATORS = WHITESPACE + string.punctuation.encode()
# Term impacts are quantised to multiples of this, so sums are exact in any order.
_SCORE_STEP = 2.0**-28
# Texts are clustered by which of the most frequent terms they contain. This affects speed only.
_KINDS, _TELLING_TERMS, _FITTING_STEPS = 8, 255, 5
# Maximum number of queries, terms and documents per matrix multiplication.
_MATRIX_QUERIES = 512
_MATRIX_TERMS = 2048
DOCUMENTS_AT_ONCE = 128
# For terms in over this fraction of a group's queries, a matrix is cheaper than a posting list.
_DENSE_FRACTION = 1 / 4
# Number of documents whose terms' posting lists are fetched per batch.
_LISTS_PER_BATCH = 16
# Per-document index overhead, which bounds the number of documents in a shard.
_DOCUMENT_BYTES = 512


def estimate_index_bytes(text: bytes) -> int:
    """Estimate the number of bytes a document occupies in an index shard."""
    return len(text) + _DOCUMENT_BYTES


def compute_idf(doc_freqs: np.ndarray, num_docs: int) -> np.ndarray:
    """Compute each term's inverse document frequency in a corpus of ``num_docs`` documents."""
    return np.log1p((num_docs - doc_freqs.astype(np.int64) + 0.5) / (doc_freqs + 0.5))


class Terms:
    """Hashed, lowercased terms from a batch of texts, split on whitespace and punctuation."""

    def __init__(self, texts: Sequence[bytes]) -> None:
        self.hashes, self.bounds = word_hashes(texts, _SEPARATORS)
        self.lengths = np.diff(self.bounds)

    def postings(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return postings as parallel term, document and term frequency arrays, sorted by term."""
        num_docs = len(self.lengths)
        vocabulary, term_ids = _build_vocabulary(self.hashes.view(np.int64))
        keys = term_ids.astype(np.int64) * num_docs + np.repeat(
            np.arange(num_docs), self.lengths
        )
        keys.sort()
        starts = run_starts(keys)
        term_ids, doc_indices = np.divmod(keys[starts], num_docs)
        return vocabulary[term_ids], doc_indices, np.diff(starts, append=len(keys))


class CorpusStatistics(NamedTuple):
    """Corpus-wide document count and mean number of terms per document."""

    documents: int
    mean_length: float


class Shard(NamedTuple):
    """An inverted index shard over documents with the given IDs (``numbers``) and ``lengths``.

    ``terms`` is sorted; ``corpus_holders`` and ``holders`` are its corpus and shard document
    frequencies. Each posting has an index into ``numbers`` (``slots``) and a term frequency.
    """

    numbers: np.ndarray
    lengths: np.ndarray
    terms: np.ndarray
    corpus_holders: np.ndarray
    holders: np.ndarray
    slots: np.ndarray
    frequencies: np.ndarray


class QueryPostings(NamedTuple):
    """Sorted ``terms`` and the concatenated posting lists of the ``queries`` that contain them."""

    terms: np.ndarray
    sizes: np.ndarray
    queries: np.ndarray


def build_query_postings(terms: np.ndarray, queries: np.ndarray) -> QueryPostings:
    """Group (term, query) pairs into one posting list per term."""
    order = terms.argsort()
    starts = run_starts(terms[order])
    return QueryPostings(
        terms[order[starts]], np.diff(starts, append=len(terms)), queries[order]
    )


class QueryIndex:
    """An inverted index over queries, used to find all queries that share terms with a document.

    Similar queries, such as those in one language, form a group that stores its frequent terms in
    a small dense matrix. The remaining ``vocabulary`` terms use posting lists of queries.
    Scores have one column per query, ordered by group; ``order`` maps each column to its query.

    Postings for the ``count`` queries are passed as term-sorted ``spans``, expanded one at a time.
    """

    def __init__(self, count: int, spans: Sequence[QueryPostings]) -> None:
        self.vocabulary = np.concatenate([span.terms for span in spans])
        sizes = np.concatenate([span.sizes for span in spans], dtype=np.int32)
        feature_terms = _top_count_indices(sizes, _TELLING_TERMS, 1)
        self._traits = np.full(len(self.vocabulary), _TELLING_TERMS, np.uint8)
        self._traits[feature_terms] = np.arange(len(feature_terms))
        features = np.zeros((count, _TELLING_TERMS + 1), np.float32)
        for term_ids, queries in _entries(spans):
            features[queries, self._traits[term_ids]] = 1
        self._centres = _centres(features)
        groups = _group_by_kind(
            (features @ self._centres).argmax(axis=1), _MATRIX_QUERIES
        )
        self.order = np.concatenate(groups)
        group_sizes = list(map(len, groups))
        columns = self.order.argsort().astype(np.min_scalar_type(count))
        query_groups = np.arange(len(groups)).repeat(group_sizes)[columns]

        dense_terms_by_group = _select_dense_terms(spans, query_groups)
        dense_terms = distinct(np.concatenate(dense_terms_by_group))
        # Dense terms are numbered from 1; all other terms map to row 0, which is never read.
        self._rows = np.zeros(len(self.vocabulary), np.int32)
        self._row_count = len(dense_terms) + 1
        self._rows[dense_terms] = np.arange(1, self._row_count)
        row_lookup = np.full((self._row_count, len(groups)), -1, np.int32)
        for group, group_terms in enumerate(dense_terms_by_group):
            row_lookup[self._rows[group_terms], group] = np.arange(len(group_terms))

        matrix = np.zeros((max(map(len, dense_terms_by_group)), count), np.uint8)
        sparse_columns = []
        for term_ids, queries in _entries(spans):
            rows = row_lookup[self._rows[term_ids], query_groups[queries]]
            is_dense = rows >= 0
            matrix[rows[is_dense], columns[queries[is_dense]]] = 1
            np.subtract.at(sizes, term_ids[is_dense], np.int32(1))
            sparse_columns.append(columns[queries[~is_dense]])
        self._columns = np.concatenate(sparse_columns)
        del sparse_columns
        self._bounds = np.concatenate([[0], sizes]).cumsum() * columns.itemsize
        blocks = zip(
            dense_terms_by_group, np.hsplit(matrix, np.cumsum(group_sizes)[:-1])
        )
        self._matrices = [
            (group_terms, block[: len(group_terms)].copy())
            for group_terms, block in blocks
        ]

    def __len__(self) -> int:
        return len(self.order)

    def scores(
        self,
        count: int,
        doc_indices: np.ndarray,
        term_ids: np.ndarray,
        impacts: np.ndarray,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Score ``count`` documents in blocks, yielding indices and rows of summed ``impacts``.

        The three arrays are parallel, with one entry per vocabulary term in each document.
        """
        features = np.zeros((count, len(self._centres)), np.float32)
        features[doc_indices, self._traits.take(term_ids)] = 1
        blocks = _group_by_kind(
            (features @ self._centres).argmax(axis=1), DOCUMENTS_AT_ONCE
        )
        ranks = (
            np.concatenate(blocks)
            .argsort()
            .astype(np.min_scalar_type(count))
            .take(doc_indices)
        )
        posting_order = ranks.argsort(kind="stable")
        bounds = np.concatenate([[0], np.bincount(ranks, minlength=count).cumsum()])
        for block in blocks:
            block_bounds = bounds[: len(block) + 1]
            bounds = bounds[len(block) :]
            indices = posting_order[block_bounds[0] : block_bounds[-1]]
            postings = (
                term_ids.take(indices),
                impacts.take(indices),
                block_bounds - block_bounds[0],
            )
            scores = self._matrix_scores(*postings)
            self._add_listed(scores, *postings)
            yield block, scores

    def _matrix_scores(
        self, term_ids: np.ndarray, impacts: np.ndarray, bounds: np.ndarray
    ) -> np.ndarray:
        num_docs = len(bounds) - 1
        rows = self._rows.take(term_ids)
        is_present = np.bincount(rows, minlength=self._row_count) > 0
        weight_rows = is_present.cumsum() - 1
        weights = np.zeros((is_present.sum(), num_docs))
        weights[weight_rows.take(rows), np.arange(num_docs).repeat(np.diff(bounds))] = (
            impacts
        )
        scores, start = np.empty((num_docs, len(self))), 0
        for group_terms, matrix in self._matrices:
            rows = self._rows.take(group_terms)
            end = start + matrix.shape[1]
            is_shared = is_present[rows]
            group_weights = weights.take(weight_rows[rows[is_shared]], axis=0)
            np.matmul(
                group_weights.T,
                matrix[is_shared].astype(float),
                out=scores[:, start:end],
            )
            start = end
        return scores

    def _add_listed(
        self,
        scores: np.ndarray,
        term_ids: np.ndarray,
        impacts: np.ndarray,
        bounds: np.ndarray,
    ) -> None:
        # Arrow copies each posting list as one block, whereas NumPy would need an index per entry.
        buffers = [None, pa.py_buffer(self._bounds), pa.py_buffer(self._columns)]
        posting_lists = pa.Array.from_buffers(
            pa.large_binary(), len(self.vocabulary), buffers
        )
        for row in range(0, len(scores), _LISTS_PER_BATCH):
            batch_bounds = bounds[row : row + _LISTS_PER_BATCH + 1]
            batch = slice(batch_bounds[0], batch_bounds[-1])
            batch_bounds = batch_bounds - batch_bounds[0]
            _, offsets, columns = posting_lists.take(term_ids[batch]).buffers()
            offsets = (
                np.frombuffer(offsets, np.int64, batch_bounds[-1] + 1)
                // self._columns.itemsize
            )
            columns = np.frombuffer(columns, self._columns.dtype, offsets[-1])
            weights, sizes = impacts[batch], np.diff(offsets)
            spans = zip(
                scores[row:],
                pairwise(batch_bounds.tolist()),
                pairwise(offsets[batch_bounds].tolist()),
            )
            for doc_scores, (term_start, term_end), (start, stop) in spans:
                contributions = weights[term_start:term_end].repeat(
                    sizes[term_start:term_end]
                )
                np.add.at(
                    doc_scores, columns[start:stop].astype(np.intp), contributions
                )


class Queries(QueryIndex):
    """A query index built from term sets small enough to invert in a single process."""

    def __init__(self, queries: Sequence[np.ndarray]) -> None:
        query_ids = np.arange(len(queries)).repeat(list(map(len, queries)))
        super().__init__(
            len(queries), [build_query_postings(np.concatenate(queries), query_ids)]
        )


def score_shard(
    shard: Shard, is_eligible: np.ndarray, queries: QueryIndex, corpus: CorpusStatistics
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the IDs of a shard's eligible documents in blocks, with a row of scores for each."""
    doc_ids = shard.numbers[is_eligible]
    if len(doc_ids):
        impacts = _compute_impacts(shard, is_eligible, queries.vocabulary, corpus)
        for block, scores in queries.scores(len(doc_ids), *impacts):
            yield doc_ids[block], scores


def _compute_impacts(
    shard: Shard,
    is_eligible: np.ndarray,
    vocabulary: np.ndarray,
    corpus: CorpusStatistics,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each matching posting's eligible-document index, vocabulary index and BM25 impact."""
    posting_indices = np.flatnonzero(is_eligible.take(shard.slots))
    term_ids = (
        np.arange(len(shard.terms), dtype=np.int32)
        .repeat(shard.holders)
        .take(posting_indices)
    )
    unique_term_ids = term_ids.take(run_starts(term_ids))
    positions = vocabulary.searchsorted(shard.terms[unique_term_ids])
    matches = positions < len(vocabulary)
    matches[matches] = (
        vocabulary[positions[matches]] == shard.terms[unique_term_ids[matches]]
    )
    vocab_indices = np.full(len(shard.terms), -1, np.int32)
    vocab_indices[unique_term_ids[matches]] = positions[matches]
    matches = np.flatnonzero(vocab_indices.take(term_ids) >= 0)
    term_ids = term_ids.take(matches)
    posting_indices = posting_indices.take(matches)
    slots = shard.slots.take(posting_indices)
    term_freqs = shard.frequencies.take(posting_indices)

    idf = compute_idf(shard.corpus_holders, corpus.documents)
    relative_lengths = shard.lengths / corpus.mean_length
    length_norms = SATURATION * (1 - LENGTH_WEIGHT + LENGTH_WEIGHT * relative_lengths)
    saturated_tf = (
        term_freqs * (SATURATION + 1) / (term_freqs + length_norms.take(slots))
    )
    impacts = np.rint(idf.take(term_ids) * saturated_tf / _SCORE_STEP) * _SCORE_STEP
    return (
        (is_eligible.cumsum(dtype=np.int32) - 1).take(slots),
        vocab_indices.take(term_ids),
        impacts,
    )


def _entries(spans: Sequence[QueryPostings]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield parallel arrays of global vocabulary indices and query IDs for each span."""
    offset = 0
    for span in spans:
        yield np.arange(offset, offset + len(span.terms)).repeat(
            span.sizes
        ), span.queries
        offset += len(span.terms)


def _top_count_indices(counts: np.ndarray, k: int, threshold: int) -> np.ndarray:
    """Return the indices of the top ``k`` counts that exceed ``threshold``."""
    candidates = np.flatnonzero(counts > threshold)
    return candidates[np.argsort(-counts[candidates], kind="stable")[:k]]


def _centres(features: np.ndarray) -> np.ndarray:
    """Fit spherical k-means and return one unit-length centroid column per cluster."""
    one_hot = np.eye(_KINDS, dtype=features.dtype)
    sums = features[np.arange(_KINDS) * len(features) // _KINDS].T
    for _ in range(_FITTING_STEPS):
        centroids = sums / np.maximum(np.linalg.norm(sums, axis=0), 1)
        sums = features.T @ one_hot[(features @ centroids).argmax(axis=1)]
    return centroids


def _group_by_kind(labels: np.ndarray, max_size: int) -> list[np.ndarray]:
    """Group indices by cluster label, with at most ``max_size`` indices per group."""
    order = labels.argsort(kind="stable")
    runs = np.split(order, run_starts(labels[order])[1:])
    return [
        group for run in runs for group in np.array_split(run, -(-len(run) // max_size))
    ]


def _select_dense_terms(
    spans: Sequence[QueryPostings], query_groups: np.ndarray
) -> list[np.ndarray]:
    """Return the vocabulary indices of the terms to store in each query group's dense matrix."""
    thresholds = _DENSE_FRACTION * np.bincount(query_groups)
    candidates = []
    for term_ids, queries in _entries(spans):
        pairs, counts = np.unique(
            term_ids * len(thresholds) + query_groups[queries], return_counts=True
        )
        is_frequent = counts > thresholds[pairs % len(thresholds)]
        candidates.append((pairs[is_frequent], counts[is_frequent]))
    pairs, counts = map(np.concatenate, zip(*candidates))
    term_ids, groups = np.divmod(pairs, len(thresholds))
    masks = (groups == group for group in range(len(thresholds)))
    return [
        term_ids[mask][_top_count_indices(counts[mask], _MATRIX_TERMS, 0)]
        for mask in masks
    ]


def _build_vocabulary(terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct terms and the vocabulary index of each input term."""
    encoded = pa.array(terms).dictionary_encode()
    vocabulary, term_ids = np.unique(encoded.dictionary.to_numpy(), return_inverse=True)
    return vocabulary, term_ids.astype(np.int32)[encoded.indices.to_numpy()]
