"""Detect and redact credentials in text, using only built-in functions and no shuffle.

Three patterns match well-known formats:

- ``assign``: a password, secret, token or API key assigned a value of six or more characters,
  from its name to the end of the value;
- ``access``: a cloud access key id of 20 or more characters;
- ``hex``: 24 or more lowercase hexadecimal digits.

Other credentials are detected by their randomness. Every long token goes through the tests in
``randomness``, whose p-values account for token length. The Benjamini-Hochberg procedure then
corrects for multiple testing: the more tokens a text has, the more evidence each one needs. These
spans have the kind ``random_<encoding>``.

Spans use zero-based code point offsets with an exclusive end, and may overlap. Null text is treated
as empty and has no spans. Texts are never truncated. Every input row produces one output row, even
with a null or duplicate id, and empty input produces an empty result.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.llm import randomness
from fleetgauge.llm.columns import expand_struct, let, prefix_sums, text_or_empty

PATTERN_KINDS = ("assign", "access", "hex")
FALSE_DISCOVERY_RATE = 0.05
PLACEHOLDER = "[SECRET]"

_ASSIGNMENT_PATTERN = (
    r"""(?i)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
    r"([A-Za-z0-9+/_.=-]+)"
)
_MIN_VALUE_LENGTH = 6
_ACCESS_KEY_PATTERN = r"AKIA[A-Z0-9]{16,}"
_HEX_PATTERN = r"[0-9a-f]{24,}"
_TOKEN_PATTERN = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}"
# Plain numbers and words are not treated as encoded data.
_UNENCODED_PATTERN = r"^(?:[0-9]+|[A-Z]+|[A-Z]?[a-z]+)$"

_SPANS_TYPE = "array<struct<kind: string, start: int, end: int>>"
# A fixed-width encoding allows slicing by byte offset without scanning from the start of the text.
_FIXED_WIDTH = "UTF-32"
_CHARACTER_BYTES = 4
_BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"


def find_secrets(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    false_discovery_rate: float = FALSE_DISCOVERY_RATE,
) -> DataFrame:
    """Return ``doc_id`` and the secret ``spans``, each with a ``kind``, ``start`` and ``end``.

    Spans are ordered by start, then by kind as listed above. Other input columns are ignored.
    """
    spans = find_secret_spans(text_or_empty(docs, text_column), false_discovery_rate)
    return docs.select(
        docs[id_column].alias("doc_id"), expand_struct(F.struct(spans.alias("spans")))
    )


def redact_secrets(
    docs: DataFrame,
    text_column: str = "text",
    length_column: str | None = None,
    placeholder: str = PLACEHOLDER,
    false_discovery_rate: float = FALSE_DISCOVERY_RATE,
) -> DataFrame:
    """Replace each contiguous range of secrets with a placeholder, keeping all rows and columns.

    For assignments, only the value is redacted. Rows without secrets are unchanged, including those
    with null text. In redacted rows, ``length_column``, if given, gets the new character count.
    """
    text = text_or_empty(docs, text_column)

    def redact(spans: Column) -> Column:
        segments = _split_around_spans(text, spans)
        return F.when(F.size(spans) > 0, F.array_join(segments, placeholder))

    redacted_text = let(
        find_secret_spans(text, false_discovery_rate, values_only=True), redact
    )
    df = docs.select(
        F.struct("*").alias("row"),
        expand_struct(F.struct(redacted_text.alias("changed"))),
    )
    updated_row = F.col("row").withField(f"`{text_column}`", F.col("changed"))
    if length_column:
        length = F.length("changed").cast(docs.schema[length_column].dataType)
        updated_row = updated_row.withField(f"`{length_column}`", length)
    return df.select(F.nvl2("changed", updated_row, "row").alias("row")).select("row.*")


def find_secret_spans(
    text: Column,
    false_discovery_rate: float = FALSE_DISCOVERY_RATE,
    values_only: bool = False,
) -> Column:
    """Return the sorted secret spans in ``text``, which must not be null.

    With ``values_only``, assignment spans cover only the assigned value.
    """
    spans = F.concat(
        _find_assignment_spans(text, values_only),
        _find_pattern_spans(text, _ACCESS_KEY_PATTERN, "access"),
        _find_pattern_spans(text, _HEX_PATTERN, "hex"),
        _find_random_token_spans(text, false_discovery_rate),
    )
    keyed_spans = F.transform(
        spans, lambda span, i: F.struct(span["start"], i, span.alias("span"))
    )
    return F.sort_array(keyed_spans)["span"].cast(_SPANS_TYPE)


def _find_matches(text: Column, pattern: str) -> Column:
    """Return the ``value`` and ``end`` offset of each regex match."""

    def add_end_offsets(values: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(values))
        lengths = F.zip_with(
            gaps, values, lambda gap, match: F.length(gap) + F.length(match)
        )
        ends = F.when(F.size(values) > 0, prefix_sums(lengths)).otherwise(F.array())
        return F.zip_with(
            values,
            ends,
            lambda value, end: F.struct(value.alias("value"), end.alias("end")),
        )

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), add_end_offsets)


def _make_span(kind: Column, match: Column) -> Column:
    start = match["end"] - F.length(match["value"])
    return F.struct(kind.alias("kind"), start.alias("start"), match["end"].alias("end"))


def _find_pattern_spans(text: Column, pattern: str, kind: str) -> Column:
    return F.transform(
        _find_matches(text, pattern), lambda match: _make_span(F.lit(kind), match)
    )


def _find_assignment_spans(text: Column, values_only: bool) -> Column:
    def extract_value(match: Column) -> Column:
        return F.regexp_extract(match["value"], _ASSIGNMENT_PATTERN, 1)

    def to_span(match: Column) -> Column:
        span_match = (
            match.withField("value", extract_value(match)) if values_only else match
        )
        return _make_span(F.lit("assign"), span_match)

    matches = _find_matches(text, _ASSIGNMENT_PATTERN)
    valid_matches = F.filter(
        matches, lambda match: F.length(extract_value(match)) >= _MIN_VALUE_LENGTH
    )
    return F.transform(valid_matches, to_span)


def _find_random_token_spans(text: Column, false_discovery_rate: float) -> Column:
    def score_match(match: Column) -> Column:
        return F.struct(
            match.alias("match"),
            randomness.run_randomness_tests(match["value"]).alias("test"),
        )

    def to_span(token: Column) -> Column:
        return _make_span(
            F.concat(F.lit("random_"), token["test"]["encoding"]), token["match"]
        )

    def filter_significant(tokens: Column) -> Column:
        cutoff = randomness.benjamini_hochberg_cutoff(
            tokens["test"]["p_value"], false_discovery_rate
        )
        return let(
            cutoff,
            lambda p: F.filter(tokens, lambda token: token["test"]["p_value"] <= p),
        )

    candidates = F.filter(
        _find_matches(text, _TOKEN_PATTERN),
        lambda match: ~match["value"].rlike(_UNENCODED_PATTERN),
    )
    return F.transform(
        let(F.transform(candidates, score_match), filter_significant), to_span
    )


def _split_around_spans(text: Column, spans: Column) -> Column:
    """Return the text segments before, between and after the ranges covered by spans.

    With starts and ends sorted independently, no span covers the gap from the i-th end to a larger
    (i + 1)-th start, even if spans overlap.
    """
    gaps = F.zip_with(
        F.array_prepend(F.sort_array(spans["end"]), 0),
        F.array_append(F.sort_array(spans["start"]), F.length(text)),
        lambda start, end: F.struct(
            start.alias("start"), (end - start).alias("length")
        ),
    )
    gaps = F.filter(
        gaps, lambda gap, i: (gap["length"] > 0) | (i == 0) | (i == F.size(spans))
    )

    def extract_segment(encoded: Column, gap: Column) -> Column:
        segment = encoded.substr(
            gap["start"] * _CHARACTER_BYTES + 1, gap["length"] * _CHARACTER_BYTES
        )
        return F.decode(F.concat(F.lit(_BYTE_ORDER_MARK), segment), _FIXED_WIDTH)

    return let(
        F.encode(text, _FIXED_WIDTH),
        lambda encoded: F.transform(gaps, lambda gap: extract_segment(encoded, gap)),
    )
