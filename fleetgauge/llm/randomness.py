"""Statistical randomness tests for short strings, implemented as built-in column expressions.

A token is interpreted in the smallest encoding whose alphabet contains all its characters. For a
token drawn at random from that alphabet, each of these tests gives a chi-squared statistic:

- uniformity of its symbols, both individually and grouped into a few bins;
- the number of runs in the lower and upper halves of the alphabet;
- serial correlation between adjacent symbols.

Passing these tests is weak evidence for a short token, so we also estimate the probability that
ordinary text of the same length would look this random. That is the p-value for flagging a secret,
with ordinary text as the null hypothesis, and it is used to control the false discovery rate.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetgauge.llm.columns import let, index_range

_DIGITS = "0123456789"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"

# The alphabets of the encodings, smallest first.
ENCODINGS = {
    "hex_lower": _DIGITS + "abcdef",
    "hex_upper": _DIGITS + "ABCDEF",
    "base32_lower": _LOWER + "234567",
    "base32_upper": _UPPER + "234567",
    "base36_lower": _DIGITS + _LOWER,
    "base36_upper": _DIGITS + _UPPER,
    "base62": _DIGITS + _UPPER + _LOWER,
    "base64": "+/" + _DIGITS + _UPPER + _LOWER,
    "base64url": "-_" + _DIGITS + _UPPER + _LOWER,
}

# Words, names and paths add about this much or more to the combined statistic per character.
TEXT_EXCESS_PER_CHARACTER = 0.7
# A random token exceeds this z-score in a given test about once in 10,000 times.
_FAILING_DEVIATIONS = 4.0
# Symbols are binned for an expected count of five per bin, if the token is long enough.
_FEWEST_RANGES = 4
_MOST_RANGES = 16
_EXPECTED_PER_RANGE = 5


def run_randomness_tests(token: Column) -> Column:
    """Test a token of two or more characters and return a struct of ``encoding`` and ``p_value``.

    The p-value is 1 if the token fails any test. The encoding is null if no alphabet matches.
    """
    encodings = F.array(
        *[
            F.struct(F.lit(name).alias("name"), F.lit(alphabet).alias("alphabet"))
            for name, alphabet in ENCODINGS.items()
        ]
    )
    candidates = F.filter(
        encodings, lambda encoding: F.btrim(token, encoding["alphabet"]) == ""
    )

    def score_token(encoding: Column) -> Column:
        alphabet = encoding["alphabet"]
        symbols = F.transform(
            F.split(token, ""), lambda char: F.position(char, alphabet) - 1
        )
        p_value = let(symbols, lambda values: _p_value(values, F.length(alphabet)))
        return F.struct(
            encoding["name"].alias("encoding"),
            F.when(encoding.isNotNull(), p_value).otherwise(1.0).alias("p_value"),
        )

    return let(F.get(candidates, 0), score_token)


def benjamini_hochberg_cutoff(p_values: Column, fdr: float) -> Column:
    """Return the largest significant p-value under Benjamini-Hochberg, or null if there is none."""

    def find_cutoff(sorted_p: Column) -> Column:
        return F.array_max(
            F.filter(sorted_p, lambda p, i: p * F.size(sorted_p) <= (i + 1) * fdr)
        )

    return let(F.sort_array(p_values), find_cutoff)


def uniformity_statistic(
    symbols: Column, alphabet_size: Column, num_bins: Column
) -> Column:
    """Compute Pearson's chi-squared statistic with the alphabet split into ``num_bins`` bins."""

    def compute_term(i: Column) -> Column:
        low = F.floor(i * alphabet_size / num_bins)
        high = F.floor((i + 1) * alphabet_size / num_bins)
        observed = F.size(
            F.filter(symbols, lambda symbol: (symbol >= low) & (symbol < high))
        )
        expected = F.size(symbols) * (high - low) / alphabet_size
        return (observed - expected) ** 2 / expected

    return _sum(F.transform(index_range(num_bins), compute_term))


def runs(symbols: Column, alphabet_size: Column) -> Column:
    """Compute the runs test z-score from transitions between the two halves of the alphabet."""
    num_pairs = F.size(symbols) - 1

    def is_transition(i: Column) -> Column:
        return (
            (symbols[i] * 2 < alphabet_size) != (symbols[i + 1] * 2 < alphabet_size)
        ).cast("int")

    return (
        2 * _sum(F.transform(index_range(num_pairs), is_transition)) - num_pairs
    ) / F.sqrt(num_pairs)


def serial_correlation(symbols: Column, alphabet_size: Column) -> Column:
    """Compute the z-score of the correlation between adjacent symbols."""
    num_pairs = F.size(symbols) - 1
    mean = (alphabet_size - 1) / 2
    variance = (alphabet_size * alphabet_size - 1) / 12
    products = F.transform(
        index_range(num_pairs), lambda i: (symbols[i] - mean) * (symbols[i + 1] - mean)
    )
    return _sum(products) / (variance * F.sqrt(num_pairs))


def _p_value(symbols: Column, alphabet_size: Column) -> Column:
    length = F.size(symbols)
    target_bins = (length / _EXPECTED_PER_RANGE).cast("int")
    num_bins = F.least(
        F.greatest(target_bins, F.lit(_FEWEST_RANGES)), F.lit(_MOST_RANGES)
    )
    statistics = F.struct(
        uniformity_statistic(symbols, alphabet_size, alphabet_size).alias("symbols"),
        uniformity_statistic(symbols, alphabet_size, num_bins).alias("ranges"),
        runs(symbols, alphabet_size).alias("runs"),
        serial_correlation(symbols, alphabet_size).alias("serial"),
    )

    def combine(stats: Column) -> Column:
        max_z_score = F.greatest(
            _chi_squared_score(stats["symbols"], alphabet_size - 1),
            _chi_squared_score(stats["ranges"], num_bins - 1),
            F.abs(stats["runs"]),
            F.abs(stats["serial"]),
        )
        total = stats["ranges"] + stats["runs"] ** 2 + stats["serial"] ** 2
        text_z_score = _chi_squared_score(
            total, num_bins + 1, length * TEXT_EXCESS_PER_CHARACTER
        )
        return F.when(max_z_score > _FAILING_DEVIATIONS, 1.0).otherwise(
            let(text_z_score, _normal_cdf)
        )

    return let(statistics, combine)


def _chi_squared_score(
    statistic: Column, dof: Column, noncentrality: Column | float = 0.0
) -> Column:
    """Convert a chi-squared statistic to a z-score using the Wilson-Hilferty approximation."""
    mean = dof + noncentrality
    variance = 2 * (mean + noncentrality) / (9 * mean * mean)
    return (F.cbrt(statistic / mean) - 1 + variance) / F.sqrt(variance)


def _normal_cdf(score: Column) -> Column:
    """Approximate the standard normal CDF with a logistic curve, accurate to 0.0002."""
    return 1 / (1 + F.exp(-1.5976 * score - 0.070566 * score**3))


def _sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)
