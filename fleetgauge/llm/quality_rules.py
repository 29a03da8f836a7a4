"""Rule-based quality filtering through a ledger of failure bits, in built-in functions only.

Reading the texts is the costly part, so ``ledger`` does it once. It keeps each document's
measurements, and one bit for each rule that it fails. A policy is then only a mask of bits: it can
be applied, replaced or taken apart rule by rule on a stored ledger, without the texts.

Words are runs of anything but ASCII white space. A null text counts as empty, has no words and
fails ``too_few_words``. Texts of any length are measured whole. Every input row gives one ledger
row, also with a null or repeated id; other columns are ignored. A value exactly on a threshold
passes. An empty table gives an empty ledger, and ablations with zero counts.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.llm.columns import expand_struct, let, index_range, text_or_empty

WINDOW_WORDS = 8

# The condition under which each rule fails. A rule's bit is its place here, and stored ledgers
# rely on that: new rules go to the end.
RULES = {
    "too_few_words": "n_words < 20",
    "repeated_windows": "100 * n_repeat_words > 30 * n_words",
    "odd_word_length": "word_chars < 2 * n_words OR word_chars > 15 * n_words",
    "symbol_heavy": "100 * n_symbols > 25 * n_words",
    "shouting": "100 * n_capitals > 40 * word_chars",
    "few_lettered_words": "100 * n_letterless_words > 40 * n_words",
    "poor_vocabulary": "n_distinct_words * n_distinct_words < 2 * n_words",
    "broken_encoding": "100 * n_broken_chars > word_chars",
    "duplicate_lines": "100 * n_dup_lines > 30 * n_lines",
    "unfinished_lines": "100 * n_finished_lines < 10 * n_lines",
}

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_NON_ALPHA_WORD_PATTERN = (
    r"(?<![^\x20\x09-\x0D])[^\p{L}\x20\x09-\x0D]++(?![^\x20\x09-\x0D])"
)
_TERMINAL_PUNCTUATION_PATTERN = (
    r"""[.!?…。！？]["'”’)]?[\x20\x09\x0B-\x0D]*+(?:\n|\z)"""
)


@dataclass(frozen=True)
class Policy:
    """A numbered choice of the rules that reject a document."""

    version: int
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        """The bits of its rules."""
        return sum(rule_bit(rule) for rule in set(self.rules))

    @property
    def keeps(self) -> Column:
        """Whether a ledger row passes."""
        return F.col("failure_bits").bitwiseAND(self.mask) == 0


MINIMAL = Policy(1, ("too_few_words", "repeated_windows"))
STANDARD = Policy(
    2,
    (
        *MINIMAL.rules,
        "odd_word_length",
        "symbol_heavy",
        "shouting",
        "few_lettered_words",
        "poor_vocabulary",
        "broken_encoding",
    ),
)
STRICT = Policy(3, (*STANDARD.rules, "duplicate_lines", "unfinished_lines"))
POLICIES = (MINIMAL, STANDARD, STRICT)


def rule_bit(rule: str) -> int:
    """The value of a rule's bit in ``failure_bits``."""
    return 1 << list(RULES).index(rule)


def ledger(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """``doc_id``, the measurements that ``RULES`` name, and ``failure_bits``."""
    measured = docs.select(
        docs[id_column].alias("doc_id"),
        expand_struct(_compute_text_metrics(text_or_empty(docs, text_column))),
    )
    bits = [
        F.expr(failed).cast("bigint") * rule_bit(rule) for rule, failed in RULES.items()
    ]
    return measured.withColumn("failure_bits", reduce(Column.bitwiseOR, bits))


def apply_policy(entries: DataFrame, policy: Policy = STANDARD) -> DataFrame:
    """A ledger with the verdict ``kept`` and the ``policy_version`` that gave it."""
    return entries.withColumns(
        {"kept": policy.keeps, "policy_version": F.lit(policy.version)}
    )


def compute_ablations(
    entries: DataFrame, policies: Sequence[Policy] = POLICIES
) -> DataFrame:
    """What each rule of each policy costs, from one pass over a ledger.

    ``failing_docs`` fail the rule. ``regained_docs`` and ``regained_words`` fail no other rule of
    the policy, so they would join its ``kept_docs`` if the rule were dropped. ``overlap_bits`` are
    the other rules that any of the failing documents fails too.
    """
    patterns = entries.groupBy("failure_bits").agg(
        F.count("*").alias("docs"), F.sum("n_words").alias("words")
    )
    bits = F.col("failure_bits")

    def total(column: str, condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col(column))), F.lit(0))

    def effect(policy: Policy, rule: str) -> Column:
        bit = rule_bit(rule)
        fails = bits.bitwiseAND(bit) != 0
        alone = bits.bitwiseAND(policy.mask) == bit
        overlap = F.coalesce(F.bit_or(F.when(fails, bits.bitwiseXOR(bit))), F.lit(0))
        return F.struct(
            F.lit(policy.version).alias("policy_version"),
            F.lit(rule).alias("rule"),
            total("docs", policy.keeps).alias("kept_docs"),
            total("docs", fails).alias("failing_docs"),
            total("docs", alone).alias("regained_docs"),
            total("words", alone).alias("regained_words"),
            overlap.alias("overlap_bits"),
        )

    effects = [effect(policy, rule) for policy in policies for rule in policy.rules]
    return patterns.agg(F.array(*effects).alias("effects")).select(F.inline("effects"))


def _compute_text_metrics(text: Column) -> Column:
    def count(pattern: str) -> Column:
        return F.regexp_count(text, F.lit(pattern))

    def measure(words: Column, lines: Column) -> Column:
        values = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": count(r"[#*$%&|<>]"),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_ngram_words(words),
            "n_distinct_words": F.size(F.array_distinct(words)),
            "n_letterless_words": count(_NON_ALPHA_WORD_PATTERN),
            "n_capitals": count(r"\p{Lu}"),
            "n_broken_chars": count(r"[\x00-\x08\x{FFFD}]"),
            "n_lines": F.size(lines),
            "n_finished_lines": count(_TERMINAL_PUNCTUATION_PATTERN),
        }
        return F.struct(
            *[value.cast("bigint").alias(name) for name, value in values.items()]
        )

    all_words = F.regexp_extract_all(text, F.lit(_WORD_PATTERN), 0)
    filled_lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(_WORD_PATTERN))
    return let(
        all_words, lambda words: let(filled_lines, lambda lines: measure(words, lines))
    )


def _count_repeated_ngram_words(words: Column) -> Column:
    """Sort the windows so that equal ones meet, then measure the union of those that repeat."""

    def window(start: Column) -> Column:
        return F.concat_ws(" ", F.slice(words, start + 1, WINDOW_WORDS))

    def repeated_starts(ordered: Column) -> Column:
        def has_twin(each: Column, at: Column) -> Column:
            before = F.get(ordered, at - 1)
            after = F.get(ordered, at + 1)
            return (before["words"] == each["words"]) | (
                after["words"] == each["words"]
            )

        return F.sort_array(F.filter(ordered, has_twin)["start"])

    def covered(starts: Column) -> Column:
        gains = F.transform(
            starts,
            lambda start, at: F.least(
                start - F.get(starts, at - 1), F.lit(WINDOW_WORDS)
            ),
        )
        return F.aggregate(gains, F.lit(0), lambda total, gain: total + gain)

    def measure(windows: Column) -> Column:
        placed = F.transform(
            windows,
            lambda each, start: F.struct(each.alias("words"), start.alias("start")),
        )
        all_differ = F.size(F.array_distinct(windows)) == F.size(windows)
        starts = let(F.sort_array(placed), repeated_starts)
        return F.when(all_differ, 0).otherwise(let(starts, covered))

    return let(
        F.transform(index_range(F.size(words) - WINDOW_WORDS + 1), window), measure
    )
