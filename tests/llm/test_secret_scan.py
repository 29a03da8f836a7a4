"""Tests for secret detection and redaction. All credentials are fake or randomly generated."""

import base64
import hashlib
import random

import pytest
from pyspark.sql import functions as F

from fleetgauge.llm import queries, randomness
from fleetgauge.llm.secret_scan import PATTERN_KINDS, find_secrets, redact_secrets
from tests.llm import plain
from tests.llm.corpus import documents, sort_rows, make_edge_case_rows, stored
from tests.support import values

ACCESS_KEY = "AKIA" + "MADEUP00" * 2


def find_secret_spans(spark, texts):
    findings = values(
        find_secrets(documents(spark, enumerate(texts))), "doc_id", "spans"
    )
    return [list(map(tuple, spans)) for _, spans in findings]


def by_pattern(spans):
    return [span for span in spans if span[0] in PATTERN_KINDS]


def test_pattern_spans_match_reference_implementation(spark):
    parts = [
        "token",
        "API_KEY",
        "Passwd",
        "ſecret",
        "=",
        " = ",
        ":",
        '"',
        "'",
        " ",
        "\n",
        "abc12",
    ]
    parts += [
        "abc123",
        "0123456789ab",
        "f" * 23,
        "AKIA",
        ACCESS_KEY,
        ACCESS_KEY[:-1],
        "\U0001f511",
    ]
    rng = random.Random(0)
    texts = ["".join(rng.choices(parts, k=40)) for _ in range(300)]
    texts += ["token=token = abcdef", "é secret:'abcdef' " * 700]
    assert list(map(by_pattern, find_secret_spans(spark, texts))) == list(
        map(plain.pattern_spans, texts)
    )


def test_assignment_span_includes_name_but_only_value_is_redacted(spark):
    texts = ['é Token = "abcdef"', "password: short", f"my_api_key={'0' * 24}"]
    expected = [[("assign", 2, 17)], [], [("assign", 3, 35), ("hex", 11, 35)]]
    assert list(map(by_pattern, find_secret_spans(spark, texts))) == expected
    redacted = values(
        redact_secrets(documents(spark, enumerate(texts))), "doc_id", "text"
    )
    assert redacted == [
        (0, 'é Token = "[SECRET]"'),
        (1, texts[1]),
        (2, "my_api_key=[SECRET]"),
    ]


def test_secret_findings_counts_and_hashes_pattern_spans(spark, sample_dir):
    expected = []
    for doc_id, text in stored(sample_dir, "documents", "doc_id", "text"):
        spans = plain.pattern_spans(text)
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        counts = [sum(span[0] == kind for span in spans) for kind in PATTERN_KINDS]
        expected.append(
            (doc_id, *counts, hashlib.sha256(serialized.encode()).hexdigest())
        )
    result = queries.secret_findings(spark, sample_dir)
    assert values(result, *result.columns[:5]) == sorted(expected)


def test_detects_random_tokens_and_their_encoding(spark):
    rng = random.Random(1)
    alphabets = list(randomness.ENCODINGS.items())
    tokens = [
        "".join(rng.choices(a, k=n)) for n in (32, 40, 64) * 12 for _, a in alphabets
    ]
    long_tokens = ["".join(rng.choices(alphabet, k=600)) for _, alphabet in alphabets]
    spans_by_doc = find_secret_spans(
        spark, [f"see {token}." for token in tokens + long_tokens]
    )
    hits = [
        any(kind.startswith("random") for kind, _, _ in spans) for spans in spans_by_doc
    ]
    assert sum(hits) >= 0.95 * len(hits)
    expected = [(f"random_{name}", 4, 604) for name, _ in alphabets]
    assert [spans[-1] for spans in spans_by_doc[len(tokens) :]] == expected


def test_ignores_long_words_identifiers_and_non_random_sequences(spark):
    texts = [
        "Donaudampfschifffahrtsgesellschaft",
        "AbstractSingletonProxyFactoryBean2",
        "test_long_words_names_and_patterns",
        "usr/share/documentation/examples/2024",
        "MAXIMUM_NUMBER_OF_OPEN_CONNECTIONS",
        "31415926535897932384626",
        "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789",
        "A1b2" * 12,
        "-" * 80,
        base64.b64encode(b"an ordinary sentence, said again and again. " * 9).decode(),
    ]
    assert find_secret_spans(spark, texts) == [[]] * len(texts)


def test_randomness_statistics_match_hand_computed_values(spark):
    symbols = F.lit([0, 0, 3, 3, 0])
    alphabet_size = F.lit(4)
    stats_df = spark.range(1).select(
        randomness.uniformity_statistic(symbols, alphabet_size, F.lit(4)),
        randomness.uniformity_statistic(symbols, alphabet_size, F.lit(2)),
        randomness.runs(F.lit([0, 3, 1, 2, 0]), alphabet_size),
        randomness.serial_correlation(F.lit([3, 3, 3, 3, 3]), alphabet_size),
        randomness.benjamini_hochberg_cutoff(F.lit([0.9, 0.024, 0.02, 0.04]), 0.05),
        randomness.benjamini_hochberg_cutoff(F.lit([0.02, 0.9, 0.9]), 0.05),
    )
    assert list(stats_df.first()) == pytest.approx([5.4, 0.2, 2.0, 3.6, 0.024, None])


def test_redaction_replaces_each_merged_span_with_one_placeholder(spark):
    bom = "\N{BYTE ORDER MARK}"
    cases = {
        f'\U0001f511 token = "{"c0ffee" * 5}" end': '\U0001f511 token = "[SECRET]" end',
        f"{ACCESS_KEY}{'ab' * 12}{bom} {ACCESS_KEY}": f"[SECRET]{bom} [SECRET]",
        f"passwd: x-{'0' * 24}-y, é": "passwd: [SECRET], é",
        "nothing here": "nothing here",
    }
    redacted_df = redact_secrets(documents(spark, enumerate(cases)))
    assert values(redacted_df, "doc_id", "text") == list(enumerate(cases.values()))
    assert not any(find_secret_spans(spark, cases.values()))


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["odd", "empty"])
def test_rows_without_secrets_pass_unchanged(spark, rows):
    docs_df = documents(spark, rows)
    assert values(redact_secrets(docs_df), *docs_df.columns) == values(
        docs_df, *docs_df.columns
    )
    assert values(find_secrets(docs_df), "doc_id", "spans") == sort_rows(
        (n, []) for n, _ in rows
    )
