import hashlib
import random
from collections import Counter, defaultdict

import pytest

from fleetgauge.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    find_heavy_hitters,
    misra_gries,
)
from tests.llm import plain
from tests.llm.corpus import documents, sort_rows, make_edge_case_rows, generate_text
from tests.support import values

HOT = [(100 + n, ["Hot text", "HOT TEXT"][n % 2]) for n in range(60)] + [
    (159, "hot text")
] * 3
COLD_KEY_ROWS = [(200 + n, generate_text(n % 70, 5)) for n in range(100)] + [
    (300, "É"),
    (301, "é"),
]
NULL_ID_ROWS = [(None, "no id at all")] * 40


def group_by_normalized_text(rows):
    """Map each normalized text to its sorted IDs; deduplication keeps the last one."""
    groups = defaultdict(list)
    for doc_id, text in sort_rows(rows):
        groups[plain.lowercase_ascii(text)].append(doc_id)
    return groups


@pytest.mark.parametrize("counters", [1, 10, 1000])
def test_dedup_keeps_max_id_for_hot_and_cold_keys(spark, counters):
    rows = HOT + COLD_KEY_ROWS + NULL_ID_ROWS + make_edge_case_rows()
    docs_df = documents(spark, rows)
    groups = group_by_normalized_text(rows)
    expected = [
        (
            doc_id,
            ids[-1],
            len(ids),
            rank == len(ids),
            hashlib.sha256(text.encode()).digest(),
        )
        for text, ids in groups.items()
        for rank, doc_id in enumerate(ids, 1)
    ]
    result = find_exact_duplicates(docs_df, counters=counters)
    assert values(result, *result.columns) == sort_rows(expected)

    deduped_df = drop_exact_duplicates(docs_df, counters=counters)
    actual = [
        (doc_id, plain.lowercase_ascii(text))
        for doc_id, text in values(deduped_df, "doc_id", "text")
    ]
    assert sort_rows(actual) == sort_rows(
        (ids[-1], text) for text, ids in groups.items()
    )
    assert (
        deduped_df.dtypes == docs_df.dtypes and deduped_df.exceptAll(docs_df).isEmpty()
    )


def test_misra_gries_respects_size_and_error_bounds():
    items = random.Random(0).choices(range(500), [1 / n for n in range(1, 501)], k=5000)
    summary = misra_gries(
        (items[i : i + 300] for i in range(0, len(items), 300)), counters=19
    )
    assert len(summary) <= 19
    assert all(
        0 <= count - summary[item] <= 250 for item, count in Counter(items).items()
    )


def test_heavy_hitters_include_only_frequent_digests(spark):
    digests_df = spark.range(0, 900, 1, 5).selectExpr(
        "binary(string(IF(id % 3 = 0, 0, id))) digest"
    )
    assert values(find_heavy_hitters(digests_df, counters=8), "digest") == [b"0"]


def test_empty_input_returns_no_rows(spark):
    assert find_exact_duplicates(documents(spark, [])).collect() == []
    assert drop_exact_duplicates(documents(spark, [])).collect() == []
