"""String helpers and number formatting for the dashboards.

The functions take column names or SQL expressions.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

DASH = "—"

# Suffixes of abbreviated counts, largest first.
_MAGNITUDES = {"B": 10**9, "M": 10**6, "K": 10**3}


def non_empty(text: str) -> Column:
    """Return a predicate matching strings that are neither null nor empty."""
    return F.expr(f"{text} != ''")


def default_if_empty(text: str, default: str) -> Column:
    """Replace null or empty strings with ``default``."""
    return F.coalesce(F.expr(f"nullif({text}, '')"), F.lit(default))


def format_fixed(
    number: str, decimals: int, unit: str = "", missing: str = DASH
) -> Column:
    """Format a number with fixed decimal places and a ``unit`` suffix, or ``missing`` if null."""
    return F.coalesce(F.expr(_format_fixed_sql(number, decimals, unit)), F.lit(missing))


def format_percent(rate: str) -> Column:
    """Format a rate from 0 to 1 as a percentage such as ``71.0%``, or a dash if it is null."""
    # Round first: multiplying by 100 could add floating-point error to a tie such as 0.5005.
    return format_fixed(f"round({rate}, 3) * 100", 1, "%")


def abbreviate_count(count: str) -> Column:
    """Abbreviate a count, as in ``12.0M``. Counts below 1,000 are shown in full."""
    when_clauses = [
        f"WHEN {count} >= {magnitude} THEN {_format_fixed_sql(f'{count} / {magnitude}', 1, suffix)}"
        for suffix, magnitude in _MAGNITUDES.items()
    ]
    return F.expr(f"CASE {' '.join(when_clauses)} ELSE string({count}) END")


def _format_fixed_sql(number: str, decimals: int, unit: str) -> str:
    formatted_sql = (
        f"format_string('%.{decimals}f', round(double({number}), {decimals}))"
    )
    return f"IF(({number}) IS NULL, NULL, {formatted_sql} || '{unit}')"
