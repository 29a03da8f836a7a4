import random

import pytest

from fleetgauge.llm import queries
from fleetgauge.llm.quality_rules import (
    MINIMAL,
    RULES,
    STANDARD,
    STRICT,
    compute_ablations,
    apply_policy,
    ledger,
    rule_bit,
)
from tests.llm import plain
from tests.llm.corpus import (
    documents,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    stored,
)
from tests.support import values

# Each text is constructed to fail exactly one quality rule.
FAILING_TEXTS_BY_RULE = {
    "too_few_words": generate_text(1, 19),
    "repeated_windows": f"{generate_text(2, 30)} {generate_text(2, 30)}".replace(
        "\n", " "
    ),
    "odd_word_length": " ".join(word * 6 for word in generate_text(3).split()),
    "symbol_heavy": generate_text(4).replace(" ", "# "),
    "shouting": generate_text(5).upper(),
    "few_lettered_words": " ".join(map(str, range(100, 160))) + " " + generate_text(6),
    "poor_vocabulary": " ".join(
        random.Random(7).choices("ba ce di fo gu la".split(), k=60)
    )
    + ".",
    "broken_encoding": generate_text(8).replace("a", "\N{REPLACEMENT CHARACTER}"),
    "duplicate_lines": "".join(
        f"Read more.\n{generate_text(n, 9)}\nShare it.\n" for n in range(10, 20)
    ),
    "unfinished_lines": generate_text(9).replace(".", ""),
}


def test_text_metrics_match_reference_implementation(spark):
    rng = random.Random(0)
    parts = ["a ", "a ", "a\n", "b\t", "<é|\x0b", "\r\n", "a\N{EM SPACE}"]
    rows = [
        (100 + n, "".join(rng.choices(parts, k=n))) for n in range(200)
    ] + make_edge_case_rows()
    expected = [
        (doc_id, *plain.compute_text_metrics(text).values()) for doc_id, text in rows
    ]
    ledger_df = ledger(documents(spark, rows))
    assert values(ledger_df, "doc_id", *plain.compute_text_metrics("")) == sort_rows(
        expected
    )


def test_each_rule_sets_its_own_failure_bit(spark):
    texts = [
        *(FAILING_TEXTS_BY_RULE[rule] for rule in RULES),
        generate_text(0, 20),
        None,
    ]
    actual = values(
        ledger(documents(spark, enumerate(texts))), "doc_id", "failure_bits"
    )
    assert [bits for _, bits in actual] == [
        *map(rule_bit, RULES),
        0,
        rule_bit("too_few_words"),
    ]


def test_repeated_word_limit_of_thirty_percent_is_inclusive(spark):
    repeated_words = [f"again{n}" for n in range(15)]
    texts = [
        " ".join(
            [*repeated_words, *(f"once{n}" for n in range(count)), *repeated_words]
        )
        for count in (70, 69)
    ]
    result = apply_policy(ledger(documents(spark, enumerate(texts))), MINIMAL)
    assert values(result, "doc_id", "n_repeat_words", "kept") == [
        (0, 30, True),
        (1, 30, False),
    ]


def test_policies_and_ablations_require_only_persisted_ledger(spark, tmp_path):
    texts = [
        *FAILING_TEXTS_BY_RULE.values(),
        generate_text(0),
        FAILING_TEXTS_BY_RULE["symbol_heavy"].upper(),
    ]
    ledger(documents(spark, enumerate(texts))).write.parquet(str(tmp_path / "ledger"))
    ledger_df = spark.read.parquet(str(tmp_path / "ledger"))
    policies = (MINIMAL, STANDARD, STRICT)
    assert [
        apply_policy(ledger_df, policy).filter("kept").count() for policy in policies
    ] == [10, 3, 1]
    ablations_df = compute_ablations(ledger_df).filter("rule = 'shouting'")
    assert values(ablations_df, *ablations_df.columns) == [
        (2, "shouting", 3, 2, 1, 60, rule_bit("symbol_heavy")),
        (3, "shouting", 1, 2, 1, 60, rule_bit("symbol_heavy")),
    ]


def test_empty_input_returns_zero_ablation_counts(spark):
    ablations_df = compute_ablations(ledger(documents(spark, [])), [MINIMAL])
    assert (
        values(ablations_df, "kept_docs", "failing_docs", "regained_words")
        == [(0, 0, 0)] * 2
    )


def test_filter_decisions_match_quality_labels(spark, sample_dir):
    labels = dict(stored(sample_dir, "labels", "doc_id", "quality"))
    decisions_df = queries.rule_verdicts(spark, sample_dir).filter("n_words >= 20")
    matches = [
        kept == labels[doc_id]
        for doc_id, kept in values(decisions_df, "doc_id", "kept")
        if doc_id in labels
    ]
    assert sum(matches) == pytest.approx(len(matches), rel=0.01)
