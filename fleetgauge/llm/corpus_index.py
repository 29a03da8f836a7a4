"""Exact corpus-wide BM25 search that runs every query against every shard of an inverted index."""

import io
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import chain, groupby, islice, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.llm.arrays import ranges, run_starts
from fleetgauge.llm.bm25 import (
    DOCUMENTS_AT_ONCE,
    CorpusStatistics,
    QueryIndex,
    Shard,
    QueryPostings,
    Terms,
    estimate_index_bytes,
    build_query_postings,
    score_shard,
)
from fleetgauge.llm.staging import Store, collected
from fleetgauge.llm.tasks import Batches, map_batches
from fleetgauge.plans.picks import with_row_number
from fleetgauge.plans.skew import get_shuffle_task_count

# Document numbers and their scores.
Ranking = tuple[np.ndarray, np.ndarray]

_POSTINGS_COLUMNS = ("lengths", "terms", "holders", "slots", "frequencies")
_RANKINGS_SCHEMA = "query bigint, documents binary, scores binary"
# Batch sizes, in queries, for top-k selection and for writing rankings.
_QUERIES_AT_ONCE, _RANKINGS_AT_ONCE = 1024, 128
# Terms are counted per hash range (span). This is the target entries per span across all shards.
_ENTRIES_PER_SPAN = 2**20
# Approximate limits on the seed terms searched per index pass and inverted per task.
_TERMS_PER_PASS, _TERMS_PER_TASK = 2**23, 2**18
# Target number of ranking entries per task result. Spark copies each result several times.
_ENTRIES_PER_RESULT = 2**14


def text_digest() -> Column:
    """Return the SHA-256 digest of ``text``, used to distinguish rows that share an id."""
    return F.unhex(F.sha2("text", 256)).alias("digest")


class CorpusIndex:
    """Inverted index over a table of ``doc_id`` and binary ``text``, materialized in ``store``.

    ``documents`` has one row per input row: ``doc_id``, ``digest``, the text ``size`` computed by
    ``measure``, and a zero-based document ``number`` assigned in id order.
    Tasks call ``release`` before searching to free whatever ``measure`` holds in their process.
    """

    def __init__(
        self,
        docs: DataFrame,
        measure: Callable[[list[bytes]], list[int]],
        shard_bytes: int,
        store: Store,
        release: Callable[[], None] = lambda: None,
    ) -> None:
        self._spark = docs.sparkSession
        self._release = release
        keyed = docs.select(F.struct("doc_id", text_digest()).alias("key"), "text")
        key_type = keyed.schema["key"].dataType.simpleString()
        postings_ddl = ", ".join(f"{name} binary" for name in _POSTINGS_COLUMNS)
        counts_ddl = "sizes array<bigint>, term_counts array<bigint>, words bigint, entries bigint"
        schema = f"keys array<{key_type}>, {counts_ddl}, {postings_ddl}"
        build = partial(_build_shards, measure=measure, shard_bytes=shard_bytes)
        index = map_batches(keyed, build, schema)
        index = store(
            index.withColumn("shard", F.monotonically_increasing_id()), wide_rows=True
        )
        totals = index.agg(
            F.sum(F.size("sizes")), F.sum("words"), F.sum("entries")
        ).first()
        num_docs, num_words, num_entries = (total or 0 for total in totals)
        self._corpus = CorpusStatistics(
            num_docs, num_words / num_docs if num_words else 1.0
        )

        metadata = index.select(
            "shard", F.posexplode(F.arrays_zip("keys", "sizes", "term_counts"))
        )
        metadata = metadata.selectExpr(
            "shard",
            "pos",
            "col.keys.*",
            "col.sizes AS size",
            "col.term_counts AS term_count",
        )
        metadata = store(
            with_row_number(store(metadata), ["doc_id", "digest", "shard", "pos"])
        )
        metadata = metadata.withColumn("number", F.col("position").cast("bigint") - 1)
        self.documents = metadata.select("number", "doc_id", "digest", "size")
        self._term_counts = _downcast(collect_by_doc_number(metadata, "term_count"))

        doc_numbers = metadata.groupBy("shard").agg(
            _collect_ordered("pos", "number").alias("numbers")
        )
        doc_freqs = store(_compute_doc_frequencies(index, num_entries), wide_rows=True)
        shards = (
            index.hint("merge")
            .join(doc_numbers, "shard")
            .join(doc_freqs.hint("merge"), "shard")
        )
        # Write one file per shard so that shards are distributed evenly across search tasks.
        shards = store(
            shards.select(*Shard._fields), wide_rows=True, maxRecordsPerFile=1
        )
        self._shards = shards.coalesce(self._spark.sparkContext.defaultParallelism)

    def search(
        self, seeds: Sequence[int], eligible: np.ndarray, depth: int
    ) -> list[Ranking]:
        """Return the top ``depth`` eligible documents per seed, using all its terms as the query.

        ``eligible`` is a boolean mask indexed by document number. Results are sorted by descending
        score, with ties broken by document number. Every task holds all seed terms for a pass over
        the index, so long seeds are spread across several passes. Only the rankings are collected
        to the driver, not the terms.
        """
        seeds, inverse = np.unique(seeds, return_inverse=True)
        chunks = _split_by_size(seeds, self._term_counts[seeds], _TERMS_PER_PASS)
        rankings = [
            ranking
            for chunk in chunks
            for ranking in self._search_once(chunk, eligible, depth)
        ]
        return [rankings[i] for i in inverse]

    def _search_once(
        self, seeds: np.ndarray, eligible: np.ndarray, depth: int
    ) -> list[Ranking]:
        spans = int(self._term_counts[seeds].sum()) // _TERMS_PER_TASK + 1
        search = partial(
            _search_shards,
            seeds=len(seeds),
            spans=spans,
            flags=np.packbits(eligible),
            corpus=self._corpus,
            depth=depth,
            release=self._release,
        )
        shards = _attach_query_postings(self._shards, self._terms_of(seeds, spans))
        partial_rankings = map_batches(shards, search, _RANKINGS_SCHEMA)
        partial_rankings = partial_rankings.repartition("query").sortWithinPartitions(
            "query"
        )
        merged = map_batches(
            partial_rankings, partial(_merge_rankings, depth=depth), _RANKINGS_SCHEMA
        )
        num_entries = len(seeds) * int(min(depth, eligible.sum()))
        results = collected(merged.repartition(num_entries // _ENTRIES_PER_RESULT + 1))
        rankings = dict(_read_rankings(results.to_batches()))
        return [rankings[query] for query in range(len(seeds))]

    def _terms_of(self, seeds: np.ndarray, spans: int) -> DataFrame:
        """Build one row of ``QueryPostings`` per hash ``span``. ``seeds`` must be ascending."""
        shards = self._shards.select("numbers", "terms", "holders", "slots")
        extract = partial(_extract_query_terms, seeds=seeds, spans=spans)
        terms = map_batches(
            shards, extract, "span bigint, terms binary, queries binary"
        )
        num_tasks = min(spans, self._spark.sparkContext.defaultParallelism)
        terms = terms.repartitionById(
            num_tasks, F.expr("int(span)")
        ).sortWithinPartitions("span")
        schema = "span bigint, terms binary, sizes binary, queries binary"
        return map_batches(terms, _invert_terms, schema)


def collect_by_doc_number(documents: DataFrame, column: str) -> np.ndarray:
    """Collect a numeric column of the indexed documents, ordered by document ``number``."""
    return (
        documents.select("number", column)
        .toArrow()
        .sort_by("number")[column]
        .to_numpy()
    )


def batch_by_bytes(rows: Iterator[tuple], target_bytes: int) -> Iterator[list[tuple]]:
    """Batch rows, emitting a batch once its estimated index size reaches ``target_bytes``.

    The last field of each row must be its text.
    """
    batch, batch_bytes = [], 0
    for row in rows:
        batch.append(row)
        batch_bytes += estimate_index_bytes(row[-1])
        if batch_bytes >= target_bytes:
            yield batch
            batch, batch_bytes = [], 0
    if batch:
        yield batch


def _split_by_size(
    items: np.ndarray, sizes: np.ndarray, max_size: int
) -> list[np.ndarray]:
    """Split into similarly sized chunks, each below ``max_size`` when its last item is excluded."""
    ends = sizes.cumsum(dtype=np.int64)
    total = max(ends[-1], 1)
    return np.split(
        items, run_starts((ends - sizes) * -(-total // max_size) // total)[1:]
    )


def _collect_ordered(order_by: str, value: str) -> Column:
    return F.sort_array(F.collect_list(F.struct(order_by, value)))[value]


def _downcast(counts: np.ndarray) -> np.ndarray:
    return counts.astype(np.min_scalar_type(counts.max(initial=0)))


def _serialize_array(values: np.ndarray) -> bytes:
    buffer = io.BytesIO()
    np.save(buffer, values)
    return buffer.getvalue()


def _deserialize_array(cell: pa.Scalar) -> np.ndarray:
    if isinstance(cell, pa.ListScalar):
        return cell.values.to_numpy()
    return np.load(io.BytesIO(cell.as_py()))


def _zero_copy_views(cells: pa.Array, kind: type) -> list[np.ndarray]:
    """Return a NumPy view of each binary cell, avoiding the copy made by converting to a scalar."""
    cells = cells.cast(pa.large_binary())
    _, offsets, data = cells.buffers()
    bounds = np.frombuffer(offsets, np.int64)[cells.offset :][: len(cells) + 1]
    data = np.frombuffer(data or b"", np.uint8)
    return [data[start:end].view(kind) for start, end in pairwise(bounds.tolist())]


def _rows(batches: Batches) -> Iterator[tuple[pa.Scalar, ...]]:
    return (row for batch in batches for row in zip(*batch.columns))


def _build_shards(batches: Batches, measure: Callable, shard_bytes: int) -> Batches:
    for rows in batch_by_bytes(
        ((key, text.as_py()) for key, text in _rows(batches)), shard_bytes
    ):
        keys, texts = map(list, zip(*rows))
        tokens = Terms(texts)
        terms, slots, term_freqs = tokens.postings()
        starts = run_starts(terms)
        yield pa.record_batch(
            {
                "keys": pa.ListArray.from_arrays([0, len(keys)], pa.array(keys)),
                "sizes": [measure(texts)],
                "term_counts": [np.bincount(slots, minlength=len(texts))],
                "words": [len(tokens.hashes)],
                "entries": [len(starts)],
                "lengths": [_serialize_array(tokens.lengths)],
                "terms": [_serialize_array(terms[starts])],
                "holders": [
                    _serialize_array(_downcast(np.diff(starts, append=len(terms))))
                ],
                "slots": [_serialize_array(_downcast(slots))],
                "frequencies": [_serialize_array(_downcast(term_freqs))],
            }
        )


def _compute_doc_frequencies(shards: DataFrame, entries: int) -> DataFrame:
    """Compute the corpus-wide document frequency of every term in each ``shard``."""
    num_tasks = get_shuffle_task_count(shards)
    schema = "span bigint, shard bigint, terms binary, holders binary"
    split = partial(_split_terms, spans=max(num_tasks, entries // _ENTRIES_PER_SPAN))
    counts = map_batches(shards.select("shard", "terms", "holders"), split, schema)
    counts = counts.repartitionById(
        num_tasks, F.expr("int(span)")
    ).sortWithinPartitions("span")
    totals = map_batches(
        counts, _sum_doc_frequencies, "shard bigint, span bigint, holders binary"
    )
    totals = totals.repartition("shard").sortWithinPartitions("shard", "span")
    return map_batches(
        totals, _concat_doc_frequencies, "shard bigint, corpus_holders binary"
    )


def _span_boundaries(spans: int) -> np.ndarray:
    return np.array(
        [2**64 * span // spans - 2**63 for span in range(1, spans)], np.int64
    )


def _split_terms(batches: Batches, spans: int) -> Batches:
    boundaries = _span_boundaries(spans)
    for shard, terms, doc_freqs in _rows(batches):
        terms, doc_freqs = _deserialize_array(terms), _deserialize_array(
            doc_freqs
        ).astype(np.int64)
        split_points = terms.searchsorted(boundaries)
        yield pa.record_batch(
            {
                "span": np.arange(spans),
                "shard": pa.repeat(shard, spans),
                "terms": [chunk.tobytes() for chunk in np.split(terms, split_points)],
                "holders": [
                    chunk.tobytes() for chunk in np.split(doc_freqs, split_points)
                ],
            }
        )


def _sum_doc_frequencies(batches: Batches) -> Batches:
    for span, rows in groupby(_rows(batches), itemgetter(0)):
        _, shards, terms, doc_freqs = zip(*rows)
        _, inverse = np.unique(_joined(terms), return_inverse=True)
        totals = (
            np.bincount(inverse, _joined(doc_freqs)).astype(np.int64)[inverse].tobytes()
        )
        offsets = np.cumsum([0, *(cell.as_buffer().size for cell in terms)])
        yield pa.record_batch(
            {
                "shard": pa.array(shards),
                "span": pa.repeat(span, len(shards)),
                "holders": [totals[start:end] for start, end in pairwise(offsets)],
            }
        )


def _concat_doc_frequencies(batches: Batches) -> Batches:
    for shard, rows in groupby(_rows(batches), itemgetter(0)):
        doc_freqs = _downcast(_joined([row[-1] for row in rows]))
        yield pa.record_batch(
            {"shard": [shard.as_py()], "corpus_holders": [_serialize_array(doc_freqs)]}
        )


def _joined(cells: Sequence[pa.Scalar]) -> np.ndarray:
    return np.frombuffer(b"".join(cell.as_py() for cell in cells), np.int64)


def _extract_query_terms(batches: Batches, seeds: np.ndarray, spans: int) -> Batches:
    boundaries = _span_boundaries(spans)
    for row in _rows(batches):
        doc_numbers, terms, doc_freqs, slots = map(_deserialize_array, row)
        is_seed = np.isin(doc_numbers, seeds)
        if not is_seed.any():
            continue
        postings = np.flatnonzero(is_seed[slots])
        terms = terms[
            doc_freqs.cumsum(dtype=np.int64).searchsorted(postings, side="right")
        ]
        queries, split_points = seeds.searchsorted(doc_numbers)[
            slots[postings]
        ], terms.searchsorted(boundaries)
        yield pa.record_batch(
            {
                "span": np.arange(spans),
                "terms": [chunk.tobytes() for chunk in np.split(terms, split_points)],
                "queries": [
                    chunk.tobytes() for chunk in np.split(queries, split_points)
                ],
            }
        )


def _invert_terms(batches: Batches) -> Batches:
    for span, rows in groupby(_rows(batches), itemgetter(0)):
        _, terms, queries = zip(*rows)
        postings = build_query_postings(_joined(terms), _joined(queries))
        yield pa.record_batch(
            {
                "span": [span.as_py()],
                "terms": [_serialize_array(postings.terms)],
                "sizes": [_serialize_array(_downcast(postings.sizes))],
                "queries": [_serialize_array(_downcast(postings.queries))],
            }
        )


def _attach_query_postings(shards: DataFrame, postings: DataFrame) -> DataFrame:
    """Replicate all query postings to every partition of ``shards``.

    A broadcast is avoided because it would go through the driver. Each partition starts with one
    row per span of the postings, and every row with span 0 contains a shard.
    """
    # The lower 33 bits hold the row number within the partition.
    shards = shards.withColumn("is_first", F.monotonically_increasing_id() % 2**33 == 0)
    postings = postings.repartition(1).hint("shuffle_replicate_nl")
    has_postings = F.col("is_first")
    has_shard = F.col("span") == 0
    joined = shards.alias("shard").join(
        postings.alias("lists"), has_postings | has_shard
    )
    return joined.select(
        "span",
        *(
            F.when(has_postings, F.col(f"lists.{n}")).alias(f"list_{n}")
            for n in QueryPostings._fields
        ),
        *(F.when(has_shard, F.col(f"shard.{n}")).alias(n) for n in Shard._fields),
    )


class _SearchRequest(NamedTuple):
    """Input to a search task: the query index and a bitmap of eligible documents."""

    value: tuple[QueryIndex, np.ndarray]


def _search_shards(
    batches: Batches,
    seeds: int,
    spans: int,
    flags: np.ndarray,
    corpus: CorpusStatistics,
    depth: int,
    release: Callable[[], None],
) -> Batches:
    # Python workers are reused, and Arrow's pool retains memory allocated by earlier tasks.
    release()
    pa.default_memory_pool().release_unused()
    rows = (batch.slice(i, 1) for batch in batches for i in range(len(batch)))
    span_rows = {row["span"][0].as_py(): row for row in islice(rows, spans)}
    if not span_rows:
        return
    shards = (row.select(Shard._fields) for row in chain([span_rows[0]], rows))
    queries = QueryIndex(
        seeds, [_load_query_postings(span_rows.pop(span)) for span in range(spans)]
    )
    yield from _rank_documents(shards, _SearchRequest((queries, flags)), corpus, depth)
    pa.default_memory_pool().release_unused()


def _load_query_postings(row: pa.RecordBatch) -> QueryPostings:
    return QueryPostings(
        *(_deserialize_array(row[f"list_{name}"][0]) for name in QueryPostings._fields)
    )


class _TopKCollector:
    """Tracks the top ``depth`` documents for each query in a batch.

    A document is buffered only if it reaches the minimum score of a full ranking, which few do.
    It is encoded as the complex number ``score - doc_number * 1j``, so NumPy ranks by score and
    breaks ties by document number.
    """

    def __init__(self, queries: int, depth: int) -> None:
        self._depth = depth
        self._entries = np.full((queries, DOCUMENTS_AT_ONCE + depth), -1, complex)
        # Number of free slots at the start of each query's row, which fills from the end.
        self._room = np.full(queries, DOCUMENTS_AT_ONCE + depth)
        self._floors = np.zeros(queries)

    def add(self, doc_numbers: np.ndarray, scores: np.ndarray) -> None:
        """Add a batch of candidate documents. ``scores`` has one column per query."""
        slots, queries = np.divmod(
            np.flatnonzero(scores >= self._floors), len(self._floors)
        )
        order = _downcast(queries).argsort(kind="stable")
        slots, queries = slots[order], queries[order]
        counts = np.bincount(queries, minlength=len(self._floors))
        self._trim(np.flatnonzero(counts > self._room))
        self._room -= counts
        entries = scores[slots, queries] - (doc_numbers * 1j)[slots]
        self._entries[queries, ranges(self._room, counts)] = entries

    def rankings(self) -> Iterator[Ranking]:
        """Yield one unsorted ranking of the top documents per query."""
        self._entries.partition(-self._depth)
        for entries in self._entries[:, -self._depth :]:
            hits = entries[entries.real >= 0]
            yield -hits.imag.astype(np.int64), hits.real

    def _trim(self, queries: np.ndarray) -> None:
        entries = self._entries[queries]
        entries.partition(-self._depth)
        self._entries[queries], self._room[queries] = entries, DOCUMENTS_AT_ONCE
        self._floors[queries] = entries[:, -self._depth].real


def _rank_documents(
    batches: Batches, request: _SearchRequest, corpus: CorpusStatistics, depth: int
) -> Batches:
    queries, flags = request.value
    eligible = np.unpackbits(flags).view(bool)
    query_ranges = list(
        pairwise([*range(0, len(queries), _QUERIES_AT_ONCE), len(queries)])
    )
    collectors = [_TopKCollector(end - start, depth) for start, end in query_ranges]
    for row in _rows(batches):
        shard = Shard(*map(_deserialize_array, row))
        for doc_numbers, scores in score_shard(
            shard, eligible[shard.numbers], queries, corpus
        ):
            for (start, end), collector in zip(query_ranges, collectors):
                collector.add(doc_numbers, scores[:, start:end])
    rankings = (ranking for collector in collectors for ranking in collector.rankings())
    yield from _write_rankings(zip(queries.order.tolist(), rankings))


def _merge_rankings(batches: Batches, depth: int) -> Batches:
    def merge_by_query() -> Iterator[tuple[int, Ranking]]:
        for query, group in groupby(_read_rankings(batches), itemgetter(0)):
            documents, scores = _select_top_k([ranking for _, ranking in group], depth)
            order = np.lexsort((documents, -scores))
            yield query, (documents[order], scores[order])

    yield from _write_rankings(merge_by_query())


def _select_top_k(partial_rankings: Sequence[Ranking], depth: int) -> Ranking:
    """Return the top ``depth`` documents across all partial rankings, unsorted."""
    documents, scores = map(np.concatenate, zip(*partial_rankings))
    if len(scores) <= depth:
        return documents, scores
    top_idx = np.flatnonzero(scores >= np.partition(scores, -depth)[-depth])
    if len(top_idx) > depth:
        top_idx = top_idx[np.lexsort((documents[top_idx], -scores[top_idx]))[:depth]]
    return documents[top_idx], scores[top_idx]


def _write_rankings(rankings: Iterator[tuple[int, Ranking]]) -> Batches:
    while batch := list(islice(rankings, _RANKINGS_AT_ONCE)):
        yield pa.record_batch(
            {
                "query": [query for query, _ in batch],
                "documents": [documents.tobytes() for _, (documents, _) in batch],
                "scores": [scores.tobytes() for _, (_, scores) in batch],
            }
        )


def _read_rankings(batches: Batches) -> Iterator[tuple[int, Ranking]]:
    for batch in batches:
        queries, documents, scores = batch.columns
        yield from zip(
            queries.to_pylist(),
            zip(_zero_copy_views(documents, np.int64), _zero_copy_views(scores, float)),
        )
