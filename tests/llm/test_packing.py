import cProfile
import math
import random
import re
import tracemalloc
import zlib
from collections import Counter, defaultdict
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from fleetgauge.llm import corpus_index, packing, queries, tables
from fleetgauge.llm.bm25 import CorpusStatistics, Queries, Shard, Terms
from fleetgauge.llm.corpus_index import CorpusIndex
from fleetgauge.llm.packing import fill_windows, pack
from fleetgauge.llm.staging import collected, staging
from tests.llm.corpus import documents, make_edge_case_rows, generate_text, stored
from tests.support import values


@pytest.fixture(scope="module")
def tokenizer_path():
    return tables.resolve_tokenizer_path(queries.PACKING_TOKENIZER)


@pytest.fixture(scope="module")
def ids_of(tokenizer_path):
    tokenizer = Tokenizer.from_file(str(tokenizer_path))
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


def check_sequence_lengths(pieces):
    """Assert that each sequence's pieces are contiguous and return the sequence lengths."""
    lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == lengths[piece.sequence_id] and piece.length > 0
        lengths[piece.sequence_id] += piece.length
    return list(lengths.values())


def make_stub_search(scores):
    def search(seeds, eligible, depth):
        candidates = np.flatnonzero(eligible)
        top_docs = [
            candidates[np.argsort(-scores[seed, candidates], kind="stable")[:depth]]
            for seed in seeds
        ]
        return [
            (doc_indices, scores[seed, doc_indices])
            for seed, doc_indices in zip(seeds, top_docs)
        ]

    return search


def compute_reference_scores(texts):
    """Return the pairwise BM25 score matrix, with queries as rows and documents as columns."""
    term_counts = [Counter(re.findall(r"[^\s.,]+", text)) for text in texts]
    vocabulary = sorted(set().union(*term_counts))
    tf = np.array([[counts[term] for term in vocabulary] for counts in term_counts])
    doc_freqs = (tf > 0).sum(axis=0)
    lengths = tf.sum(axis=1, keepdims=True)
    idf = np.log(1 + (len(texts) - doc_freqs + 0.5) / (doc_freqs + 0.5))
    return (tf > 0) @ (idf * tf * 2.2 / (tf + 0.3 + 0.9 * lengths / lengths.mean())).T


def compute_indexed_scores(spark, texts, seed, shard_bytes):
    """Score every text with ``CorpusIndex``, using ``texts[seed]`` as the query."""
    docs_df = documents(spark, enumerate(texts)).selectExpr(
        "doc_id", "binary(text) AS text"
    )
    with staging(spark) as store:
        index = CorpusIndex(
            docs_df, lambda batch: list(map(len, batch)), shard_bytes, store
        )
        ((doc_indices, scores),) = index.search(
            [seed], np.ones(len(texts), bool), len(texts)
        )
    return list(scores[doc_indices.argsort()])


def make_search_task(texts, shard_size):
    """Return a function that simulates one search task, ranking eligible texts for every text."""
    tokenized = Terms([text.encode() for text in texts])
    shards = []
    terms, doc_indices, term_freqs = tokenized.postings()
    vocabulary, global_doc_freqs = np.unique(terms, return_counts=True)
    for shard_docs in np.split(
        np.arange(len(texts)), range(shard_size, len(texts), shard_size)
    ):
        in_shard = np.isin(doc_indices, shard_docs)
        shard_terms, doc_freqs = np.unique(terms[in_shard], return_counts=True)
        postings = (
            doc_freqs,
            doc_indices[in_shard] - shard_docs[0],
            term_freqs[in_shard],
        )
        shard = Shard(
            shard_docs,
            tokenized.lengths[shard_docs],
            shard_terms,
            global_doc_freqs[np.isin(vocabulary, shard_terms)],
            *postings,
        )
        fields = [[corpus_index._serialize_array(field)] for field in shard]
        shards.append(pa.record_batch(fields, Shard._fields))
    seed_queries = Queries(
        [terms[doc_indices == doc_index] for doc_index in range(len(texts))]
    )
    corpus_stats = CorpusStatistics(len(texts), tokenized.lengths.mean() or 1.0)

    def rank(eligible, depth):
        request = SimpleNamespace(value=(seed_queries, np.packbits(eligible)))
        batches = corpus_index._rank_documents(
            reversed(shards), request, corpus_stats, depth
        )
        return dict(corpus_index._read_rankings(batches))

    return rank


def measure_peak_memory(function):
    """Call ``function`` and return its result and peak traced memory in this process, in bytes."""
    tracemalloc.start()
    try:
        return function(), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def make_multilingual_texts(count):
    """Generate texts in three synthetic languages that share only numeric tokens."""
    rng = random.Random(0)
    return [
        " ".join(
            f"{rng.choice(['', *'abc'[n % 3] * 9])}{int(300 ** rng.random())}"
            for _ in range(rng.randrange(120))
        )
        for n in range(count)
    ]


def test_appends_best_unused_neighbor_and_seeds_next_window_with_overflow():
    scores = np.array([[9, 1, 5, 5], [1, 9, 0, 0], [5, 0, 9, 0], [0, 2, 7, 9]], float)
    assert list(fill_windows([3, 2, 4, 15], make_stub_search(scores), window=10)) == [
        (0, 0, 3, None),
        (2, 0, 4, 5.0),
        (3, 0, 3, 5.0),
        (3, 3, 10, None),
        (3, 13, 2, None),
        (1, 0, 2, 2.0),
    ]


def test_shard_scores_use_global_corpus_statistics(spark):
    texts = [generate_text(seed, 5 + seed) for seed in range(30)] + [""]
    term_counts = [Counter(re.findall(r"[^\s.,]+", text)) for text in texts]
    avg_length = sum(counts.total() for counts in term_counts) / len(term_counts)

    def score_term(term, tf):
        doc_freq = sum(term in counts for counts in term_counts)
        idf = math.log(1 + (len(term_counts) - doc_freq + 0.5) / (doc_freq + 0.5))
        return idf * tf[term] * 2.2 / (tf[term] + 0.3 + 0.9 * tf.total() / avg_length)

    expected = [
        sum(score_term(term, tf) for term in term_counts[22]) for tf in term_counts[20:]
    ]
    assert compute_indexed_scores(spark, texts, 22, shard_bytes=4000)[
        20:
    ] == pytest.approx(expected)


def test_rare_term_idf_is_preserved_in_large_vocabulary(spark):
    texts = [" ".join(f"w{n}x{word}" for word in range(20_000)) for n in range(10)]
    expected = [20_000 * math.log(1 + 9.5 / 1.5)] + [0] * 9
    assert compute_indexed_scores(spark, texts, 0, shard_bytes=4000) == pytest.approx(
        expected
    )


def test_search_task_memory_does_not_scale_with_shard_count():
    shard_size, terms = 500, np.arange(100)

    def make_serialized_shard(shard_id):
        doc_freqs = np.full(len(terms), shard_size)
        local_indices = np.tile(np.arange(shard_size), len(terms))
        doc_indices = np.arange(shard_size) + shard_id * shard_size
        lengths = np.full(shard_size, len(terms))
        shard = Shard(
            doc_indices,
            lengths,
            terms,
            doc_freqs,
            doc_freqs,
            local_indices,
            np.ones_like(local_indices),
        )
        return pa.record_batch(
            [[corpus_index._serialize_array(field)] for field in shard], Shard._fields
        )

    def measure_peak_bytes(num_shards):
        request = SimpleNamespace(
            value=(Queries([terms]), np.packbits([True] * num_shards * shard_size))
        )
        shards = [
            make_serialized_shard(shard_id) for shard_id in reversed(range(num_shards))
        ]
        corpus_stats = CorpusStatistics(num_shards * shard_size, len(terms))
        tracemalloc.start()
        try:
            batches = list(
                corpus_index._rank_documents(
                    iter(shards), request, corpus_stats, depth=3
                )
            )
            _, peak = tracemalloc.get_traced_memory()
        finally:
            tracemalloc.stop()
        ((_, (doc_indices, _)),) = corpus_index._read_rankings(batches)
        assert sorted(doc_indices) == [0, 1, 2]
        return peak

    assert 1.5 * measure_peak_bytes(1) > measure_peak_bytes(20)


def test_search_driver_memory_is_below_one_hash_per_seed_term(spark):
    num_docs, words_per_doc = 400, 10_000
    text_expr = (
        f"binary(array_join(sequence(id, id + {words_per_doc - 1}), ' ')) AS text"
    )
    docs_df = spark.range(num_docs).selectExpr("id AS doc_id", text_expr)
    with staging(spark) as store:
        index = CorpusIndex(docs_df, lambda batch: list(map(len, batch)), 2**22, store)
        rankings, peak = measure_peak_memory(
            lambda: index.search(range(num_docs), np.ones(num_docs, bool), 1)
        )
    assert [doc_indices.tolist() for doc_indices, _ in rankings] == [
        [seed] for seed in range(num_docs)
    ]
    assert peak < 8 * num_docs * words_per_doc


def test_driver_does_not_retain_an_object_per_planned_piece(spark):
    num_pieces = 100_000
    pieces = ((n, n, 300, n / 7 if n % 2 else None) for n in range(num_pieces))
    with staging(spark) as store:
        plan_df, peak = measure_peak_memory(
            lambda: packing._store_pieces(spark, pieces, store)
        )
        totals = plan_df.selectExpr("count(*)", "count(score)", "max(position)").first()
    assert tuple(totals) == (num_pieces, num_pieces // 2, 300 * (num_pieces - 1))
    assert peak < 100 * num_pieces


def test_search_does_not_collect_seed_terms_to_driver(spark):
    num_docs, words_per_doc = 200, 10_000
    text_expr = f"binary(array_join(sequence(id * {words_per_doc}, (id + 1) * {words_per_doc} - 1), ' ')) AS text"
    docs_df = spark.range(num_docs).selectExpr("id AS doc_id", text_expr)
    with staging(spark) as store:
        index = CorpusIndex(docs_df, lambda batch: list(map(len, batch)), 2**19, store)
        rankings, peak = measure_peak_memory(
            lambda: index.search(range(num_docs), np.ones(num_docs, bool), 1)
        )
    assert [doc_indices.tolist() for doc_indices, _ in rankings] == [
        [seed] for seed in range(num_docs)
    ]
    assert peak < num_docs * words_per_doc


def test_search_tasks_invoke_release_callback(spark):
    release_calls = spark.sparkContext.accumulator(0)
    docs_df = spark.range(3).selectExpr("id AS doc_id", "binary('word') AS text")
    with staging(spark) as store:
        index = CorpusIndex(
            docs_df,
            lambda batch: [1] * len(batch),
            99,
            store,
            lambda: release_calls.add(1),
        )
        assert release_calls.value == 0
        index.search([0], np.ones(3, bool), 1)
    assert release_calls.value > 0


def test_task_result_size_is_bounded_for_large_top_k(spark, monkeypatch):
    num_docs, result_bytes = 1000, Counter()

    def collect_and_record_sizes(rankings_df):
        arrow_table = collected(
            rankings_df.selectExpr("*", "spark_partition_id() AS task")
        )
        for row in arrow_table.to_pylist():
            result_bytes[row["task"]] += len(row["documents"]) + len(row["scores"])
        return arrow_table.drop_columns("task")

    monkeypatch.setattr(corpus_index, "collected", collect_and_record_sizes)
    docs_df = spark.range(num_docs).selectExpr("id AS doc_id", "binary('word') AS text")
    with staging(spark) as store:
        index = CorpusIndex(docs_df, lambda batch: list(map(len, batch)), 20_000, store)
        rankings = index.search(range(num_docs), np.ones(num_docs, bool), num_docs)
    assert [doc_indices.tolist() for doc_indices, _ in rankings] == [
        list(range(num_docs))
    ] * num_docs
    assert max(result_bytes.values()) < 2**19


def test_store_pieces_batches_rows_and_preserves_positions(spark):
    num_pieces, row_counts = 100_000, []
    pieces = [
        (n, n % 5, 1 + n % 300, n / 7 if n % 2 else None) for n in range(num_pieces)
    ]
    with staging(spark) as store:

        def count_and_store(df):
            row_counts.append(df.count())
            return store(df)

        plan = (
            packing._store_pieces(spark, iter(pieces), count_and_store)
            .toArrow()
            .sort_by("number")
        )
    doc_indices, starts, lengths, positions, scores = plan.to_pydict().values()
    assert list(zip(doc_indices, starts, lengths, scores)) == pieces
    assert positions == np.cumsum([0, *lengths[:-1]]).tolist()
    assert sum(row_counts) < num_pieces / 1000


def test_search_across_multiple_passes_and_tasks_matches_brute_force(
    spark, monkeypatch
):
    monkeypatch.setattr(corpus_index, "_TERMS_PER_PASS", 4000)
    monkeypatch.setattr(corpus_index, "_TERMS_PER_TASK", 700)
    texts = make_multilingual_texts(200) + [""]
    seeds = [*range(len(texts))[::-1], 5]
    eligible = np.arange(len(texts)) % 7 > 0
    docs_df = documents(spark, enumerate(texts)).selectExpr(
        "doc_id", "binary(text) AS text"
    )
    with staging(spark) as store:
        index = CorpusIndex(docs_df, lambda batch: list(map(len, batch)), 20_000, store)
        actual = index.search(seeds, eligible, 20)
    expected = make_stub_search(compute_reference_scores(texts).round(9))(
        seeds, eligible, 20
    )
    for (doc_indices, scores), (expected_indices, expected_scores) in zip(
        actual, expected, strict=True
    ):
        assert np.array_equal(doc_indices, expected_indices) and np.allclose(
            scores, expected_scores, rtol=1e-7
        )


def test_additional_shards_add_no_per_query_function_calls():
    num_docs, shard_size = 1200, 60
    rank = make_search_task(make_multilingual_texts(num_docs), shard_size)

    def count_calls(eligible):
        with cProfile.Profile() as profile:
            rank(eligible, depth=3)
        return sum(entry.callcount for entry in profile.getstats())

    doc_indices = np.arange(num_docs)
    num_shards = num_docs // shard_size
    rank(doc_indices < num_shards, depth=3)
    one_shard_calls = count_calls(doc_indices < num_shards)
    all_shard_calls = count_calls(doc_indices % shard_size == 0)
    assert all_shard_calls - one_shard_calls < (num_shards - 1) * num_docs / 2


@pytest.mark.parametrize("depth", [1, 40, 2000])
@pytest.mark.parametrize(
    "texts",
    [make_multilingual_texts(700) + ["a1 a2 7"] * 600, [""] * 300],
    ids=["mixed", "without words"],
)
def test_batched_queries_match_brute_force_with_stable_tie_breaking(texts, depth):
    eligible = np.arange(len(texts)) % 7 > 0
    rankings = make_search_task(texts, shard_size=500)(eligible, depth)
    scores = (
        compute_reference_scores(texts).round(9)
        if any(texts)
        else np.zeros((len(texts), len(texts)))
    )
    assert len(rankings) == len(texts)
    for seed, (expected_indices, expected_scores) in enumerate(
        make_stub_search(scores)(range(len(texts)), eligible, depth)
    ):
        actual_indices, actual_scores = rankings[seed]
        assert np.array_equal(np.sort(actual_indices), np.sort(expected_indices))
        assert np.allclose(
            actual_scores[actual_indices.argsort()],
            expected_scores[expected_indices.argsort()],
            rtol=1e-7,
        )


@pytest.mark.parametrize(
    "options", [{}, {"block_entries": 900}], ids=["one block", "many blocks"]
)
def test_selects_best_unused_neighbor_across_shards(spark, tokenizer_path, options):
    texts = [generate_text(n % 50, 20 + n % 50) for n in range(60)]
    docs_df = documents(spark, enumerate(texts))
    scores = compute_reference_scores(texts)
    pieces = pack(
        docs_df, tokenizer_path, 512, 1, shard_bytes=4000, **options
    ).collect()
    unused = set(range(len(texts)))
    for piece in sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset)):
        if piece.offset == 0:
            seed_scores = scores[piece.doc_id]
        else:
            assert piece.score == pytest.approx(seed_scores[piece.doc_id])
            assert all(
                seed_scores[other_id] <= seed_scores[piece.doc_id] + 1e-5
                for other_id in unused
            )
            assert piece.doc_id - 50 not in unused
        unused.discard(piece.doc_id)
    assert (
        not unused
        and sum(length < 512 for length in check_sequence_lengths(pieces)) <= 1
    )


@pytest.mark.parametrize("block_entries", [1, 50, 2000])
def test_packs_all_documents_when_seeds_share_top_neighbors(block_entries):
    sizes = random.Random(1).choices([1, 1, 2, 7, 20, 45], k=200)
    position, packed_lengths = 0, [0] * len(sizes)
    for doc_index, start, length, score in fill_windows(
        sizes, make_stub_search(np.ones((200, 200))), 20, block_entries
    ):
        assert start == packed_lengths[doc_index] and 0 < length <= 20 - position % 20
        assert (score is None) == (position % 20 == 0)
        assert score is None or all(packed_lengths[:doc_index])
        packed_lengths[doc_index], position = start + length, position + length
    assert packed_lengths == sizes


@pytest.mark.parametrize(
    "rows",
    [make_edge_case_rows() + [(11, generate_text(11))] * 40, []],
    ids=["odd", "empty"],
)
def test_packs_every_token_exactly_once(spark, tokenizer_path, ids_of, rows):
    pieces = pack(
        documents(spark, rows), tokenizer_path, 100, 1, shard_bytes=4000
    ).collect()
    actual = Counter(
        (piece.doc_id, piece.doc_tokens, position, token)
        for piece in pieces
        for position, token in enumerate(
            np.frombuffer(piece.ids, "<u4").tolist(), piece.start
        )
    )
    encoded = [(doc_id, ids_of(text)) for doc_id, text in rows]
    assert actual == Counter(
        (doc_id, len(ids), *indexed_token)
        for doc_id, ids in encoded
        for indexed_token in enumerate(ids)
    )
    assert all(length <= 100 for length in check_sequence_lengths(pieces))


def test_groups_related_documents_across_shards_regardless_of_partitioning(
    spark, tokenizer_path
):
    rng = random.Random(0)
    vocabularies = [generate_text(topic, 25).split() for topic in range(20)]
    rows = [(n, " ".join(rng.choices(vocabularies[n % 20], k=60))) for n in range(600)]
    first, second = (
        values(
            pack(docs_df, tokenizer_path, 1024, 1, shard_bytes=60_000),
            "sequence_id",
            "doc_id",
        )
        for docs_df in (
            documents(spark, rows),
            documents(spark, rows[::-1]).repartition(7),
        )
    )
    assert first == second
    topics_by_sequence = defaultdict(set)
    for sequence_id, doc_id in first:
        topics_by_sequence[sequence_id].add(doc_id % 20)
    assert sum(len(topics) == 1 for topics in topics_by_sequence.values()) > 0.7 * len(
        topics_by_sequence
    )


def test_packs_entire_sample_with_minimal_padding(spark, sample_dir, ids_of):
    tokens_by_doc = {
        doc_id: ids_of(text)
        for doc_id, text in stored(sample_dir, "documents", "doc_id", "text")
    }
    pieces = queries.packed_sequences(spark, sample_dir).collect()
    packed_lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.start):
        token_ids = np.array(
            tokens_by_doc[piece.doc_id][piece.start :][: piece.length], "<u4"
        )
        assert (piece.start, piece.ids_crc32) == (
            packed_lengths[piece.doc_id],
            zlib.crc32(token_ids),
        )
        packed_lengths[piece.doc_id] += piece.length
    assert packed_lengths == {
        doc_id: len(token_ids) for doc_id, token_ids in tokens_by_doc.items()
    }
    lengths = check_sequence_lengths(pieces)
    assert max(lengths) == 2048 and sum(lengths) > 0.99 * 2048 * len(lengths)
