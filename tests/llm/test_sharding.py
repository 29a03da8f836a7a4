import zlib
from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetgauge.llm import queries
from fleetgauge.llm.best_fit import best_fit_decreasing, find_balanced_capacity
from fleetgauge.llm.sharding import assign_shards
from tests.llm import plain
from tests.llm.corpus import (
    documents,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    stored,
)
from tests.support import values

SIZES = st.lists(st.integers(1, 40), max_size=120)


def compute_planned_loads(sizes, capacity):
    loads = Counter()
    for run in best_fit_decreasing(build_histogram(sizes), capacity):
        loads[run.bin] += run.size
    return list(loads.values())


def build_histogram(sizes):
    return sorted(Counter(sizes).items(), reverse=True)


def check_shard_loads(result, rows):
    """Validate rows and slots, check that duplicates share a shard, and return bytes per shard."""
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    actual = values(result, "doc_id", "size", "text_crc32", "shard", "slot")
    assert [row[:3] for row in actual] == sort_rows(
        (n, len(t) + 1, zlib.crc32(t)) for n, t in texts
    )
    assert len({row[1:4] for row in actual}) == len({text for _, text in texts})
    slots_by_shard = defaultdict(list)
    loads = Counter()
    for _, size, _, shard, slot in actual:
        slots_by_shard[shard].append(slot)
        loads[shard] += size
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    return [loads[shard] for shard in range(len(loads))]


@settings(deadline=None, max_examples=300)
@given(SIZES, st.integers(1, 60))
def test_histogram_bin_packing_matches_per_item_packing(sizes, capacity):
    assert compute_planned_loads(sizes, capacity) == plain.best_fit_decreasing(
        sizes, capacity
    )


@settings(deadline=None)
@given(SIZES, st.integers(1, 9))
def test_balanced_capacity_respects_bin_count_and_load_bound(sizes, bins):
    loads = compute_planned_loads(
        sizes, find_balanced_capacity(build_histogram(sizes), bins)
    )
    assert len(loads) <= bins
    assert all(load <= sum(sizes) / bins + max(sizes) for load in loads)


def test_many_open_bins_keep_the_tree_shallow():
    assert len(compute_planned_loads(range(20_001, 25_001), 40_000)) == 5000


def test_fixed_capacity_shards_match_reference_implementation(spark, split):
    rows = [
        (100 + n, generate_text(n % 90, n % 90 + 1)) for n in range(200)
    ] + make_edge_case_rows()
    text_counts = Counter((text or "").encode() for _, text in rows)
    expected = plain.best_fit_decreasing(
        [(len(t) + 1) * n for t, n in text_counts.items()], 5000
    )
    assert (
        check_shard_loads(assign_shards(documents(spark, rows), capacity=5000), rows)
        == expected
    )


def test_hot_key_gets_dedicated_shard_and_other_shards_are_balanced(spark, split):
    rows = [
        (n, generate_text(0) if n % 3 == 0 else generate_text(n, n % 100 + 1))
        for n in range(900)
    ]
    hot_load, *other_loads = check_shard_loads(
        assign_shards(documents(spark, rows), shards=8), rows
    )
    assert hot_load == 300 * (len(generate_text(0).encode()) + 1)
    assert len(other_loads) == 7 and max(other_loads) < 1.01 * min(other_loads)


def test_sample_corpus_produces_eight_balanced_shards(spark, sample_dir):
    result = queries.balanced_shards(spark, sample_dir)
    loads = check_shard_loads(result, stored(sample_dir, "documents", "doc_id", "text"))
    assert len(loads) == 8 and max(loads) < 1.001 * min(loads)
    assert set(values(result, "law", "grown_shard")) == {("bytes", None)}


def test_empty_input_yields_no_shards_and_sizing_options_are_mutually_exclusive(spark):
    assert assign_shards(documents(spark, []), shards=8).collect() == []
    with pytest.raises(ValueError, match="either"):
        assign_shards(documents(spark, []), shards=8, capacity=100)
