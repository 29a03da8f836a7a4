"""Sums and means that aggregate doubles by their decimal representation.

A plain ``avg`` depends on row order, so a mean such as 1.005 is rounded up in one run and down
in the next. Decimal columns avoid that, but are slower and can overflow. Here each value is
split into integer thousandths, which doubles add without error, and a remainder that is zero
for the two or three decimal places that nodes report. A nonzero remainder is computed from the
value's decimal digits. A single final division gives the double nearest to the true result, and
``F.round`` then rounds ties away from zero.

Sums of up to 9e12 are exact to double precision. Larger sums have the precision of a plain
sum, up to 1e305. Values are never truncated and never cause a job to fail.

The functions take column names or SQL expressions.
"""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

TOTAL_TYPE = "struct<milli:double,rest:double,count:bigint>"


def total(value: str) -> dict[str, str]:
    """Return the SQL expressions for a partial aggregate that can be stored. Nulls are ignored."""
    double_sql = f"double({value})"
    milli_sql = f"rint({double_sql} * 1000D)"
    diff_sql = f"try_cast({double_sql} AS decimal(37, 24)) - try_cast({milli_sql} AS decimal(16, 0)) * 0.001"
    # The remainder is in units of 1e-15, so that it is also an integer for nearly all values.
    remainder_sql = f"""CASE WHEN {double_sql} = {milli_sql} / 1000D OR abs({double_sql}) >= 9e12 THEN 0D
                    WHEN abs({double_sql}) < 1e-7 THEN {double_sql} * 1e15
                    ELSE double(({diff_sql}) * 1000000000000000) END"""
    return {
        "milli": f"sum({milli_sql})",
        "rest": f"sum({remainder_sql})",
        "count": f"count({value})",
    }


def merged(totals: str) -> dict[str, str]:
    """Return the SQL expressions that merge partial aggregates into one."""
    return {name: f"sum({totals}.{name})" for name in ("milli", "rest", "count")}


def as_struct(fields: Mapping[str, str]) -> str:
    """Combine the aggregates from ``total`` or ``merged`` into one SQL struct expression."""
    return f"struct({', '.join(f'{sql} AS {name}' for name, sql in fields.items())})"


def sum_from_totals(totals: str) -> Column:
    """Compute the sum from a partial aggregate, or null if it has no values."""
    return F.expr(f"{_thousandths_sql(totals)} / 1000D")


def mean_from_totals(totals: str, decimals: int | None = None) -> Column:
    """Compute the mean from a partial aggregate, optionally rounded; null if it has no values."""
    mean_sql = f"try_divide({_thousandths_sql(totals)}, 1000D * {totals}.count)"
    return F.expr(mean_sql if decimals is None else f"round({mean_sql}, {decimals})")


def decimal_sum(value: str) -> Column:
    """Aggregate values into their sum."""
    return sum_from_totals(as_struct(total(value)))


def decimal_mean(value: str, decimals: int | None = None) -> Column:
    """Aggregate values into their mean, rounded if ``decimals`` is given."""
    return mean_from_totals(as_struct(total(value)), decimals)


def _thousandths_sql(totals: str) -> str:
    return f"({totals}.milli + {totals}.rest / 1e12)"
