import random

import numpy as np
import pytest

from fleetgauge.llm import queries
from fleetgauge.llm.components import connected_components
from fleetgauge.llm.jaccard_join import drop_near_duplicates, find_near_duplicate_groups
from fleetgauge.llm.parity import Sets, JaccardThreshold
from fleetgauge.llm.staging import staging
from tests.llm import plain
from tests.llm.corpus import (
    documents,
    perturb_text,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    stored,
)
from tests.support import values


def make_near_duplicate_rows():
    """Build a large loose cluster, a chain, short boilerplate-heavy texts and threshold cases."""
    original = generate_text(1, 130)
    boilerplate = generate_text(2, 50)
    words = [f"w{n}" for n in range(400)]
    texts = [perturb_text(original, seed, seed % 5) for seed in range(150)]
    texts += [" ".join(words[start : start + 104]) for start in range(0, 300, 10)]
    texts += [
        f"{boilerplate} {generate_text(seed, seed % 25 + 1)}"
        for seed in range(100, 200)
    ]
    texts += [
        " ".join(f"v{n}" for n in range(size + 4)) for size in (47, 48, 60, 75, 94)
    ]
    random.Random(0).shuffle(texts)
    return list(enumerate(texts, 100))


def assert_equals_brute_force(result, rows, **options):
    assert values(result, *result.columns) == sort_rows(
        plain.compute_jaccard_groups(rows, **options)
    )


def test_sample_groups_match_brute_force(spark, sample_dir):
    rows = stored(sample_dir, "documents", "doc_id", "text")
    assert_equals_brute_force(queries.near_duplicates(spark, sample_dir), rows)


def test_large_groups_and_edge_cases_match_brute_force_with_small_chunks(spark, split):
    rows = make_near_duplicate_rows() + make_edge_case_rows()
    result = find_near_duplicate_groups(documents(spark, rows), chunk_shingles=20_000)
    assert_equals_brute_force(result, rows)


def test_custom_shingle_width_and_threshold_match_brute_force(spark):
    rng = random.Random(3)
    rows = [
        (n, " ".join(rng.choices("abcdef", k=rng.randint(1, 25)))) for n in range(150)
    ]
    result = find_near_duplicate_groups(
        documents(spark, rows), shingle_words=2, percent=40
    )
    assert_equals_brute_force(result, rows, width=2, percent=40)


def test_dedup_keeps_one_row_per_group_and_preserves_columns(spark):
    docs_df = documents(
        spark,
        [
            *make_edge_case_rows(),
            (20, generate_text(7) + " more"),
            (21, generate_text(60) + " more"),
        ],
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert values(deduped_df, "doc_id") == [None, -8, 1, 2, 3, 4, 6, 6, 9, 10, 20]
    assert (
        deduped_df.dtypes == docs_df.dtypes and deduped_df.exceptAll(docs_df).isEmpty()
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_groups(documents(spark, [])).collect() == []


@pytest.mark.parametrize("percent", [50, 80, 100])
def test_signature_mismatches_are_bounded_for_pairs_at_threshold(percent):
    threshold = JaccardThreshold(percent)
    rng = np.random.default_rng(percent)
    for overlap in range(1, 400):
        union = rng.integers(0, 2**64, overlap * 100 // percent, np.uint64)
        overlap_start = rng.integers(0, len(union) - overlap + 1)
        pair = np.sort(union[: overlap_start + overlap]), np.sort(union[overlap_start:])
        band = min(map(len, pair)).bit_length()
        bounds = [threshold.reaches(len(hashes))[band] for hashes in pair]
        left, right = (
            set(threshold.signatures(hashes, band, bound))
            for hashes, bound in zip(pair, bounds)
        )
        assert len(left - right) <= bounds[0] and len(right - left) <= bounds[1]

        sets = Sets(np.concatenate(pair).view(np.int64), np.array(list(map(len, pair))))
        pair_indices = np.array([0]), np.array([1])
        assert sets.sketch_distances(*pair_indices) <= len(union) - overlap
        assert sets.overlaps(*pair_indices) == overlap


def test_chain_and_star_graphs_each_form_one_component(spark):
    edges = [(n, n + 1) for n in range(60)] + [(200, n) for n in range(100, 130)]
    with staging(spark) as store:
        components_df = connected_components(
            spark.createDataFrame(edges, "a long, b long"), store
        )
        assert values(components_df.groupBy("component").count(), "count") == [31, 61]
