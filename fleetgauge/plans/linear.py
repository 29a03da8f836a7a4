"""Per-group linear statistics computed in a single aggregation pass.

Each group is reduced to its means and covariances, stored in the columns ``mean_<i>`` and
``c_<i>_<j>``. These small matrices are then solved in parallel using column expressions.
"""

from collections.abc import Sequence
from itertools import combinations, combinations_with_replacement

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgauge.plans.skew import join_lookup

# A column is treated as collinear if its residual variance is at most this fraction of its total.
_SINGULARITY_TOLERANCE = 1e-12


def fit_least_squares(
    df: DataFrame, keys: Sequence[str], predictors: Sequence[str], target: str
) -> DataFrame:
    """Fit an ordinary least squares regression per group.

    Returns ``row_count``, ``intercept``, the array ``slopes``, ``rmse`` and ``r2``. Input columns
    must not be null. The fitted values are null where the solution is not unique.
    """
    target_idx = len(predictors)
    swept = _sweep(
        _compute_moments(df, keys, [*predictors, target]), target_idx + 1, target_idx
    )
    slopes = [_cell_name(index, target_idx) for index in range(target_idx)]
    fitted_mean = " + ".join(
        f"{slope} * mean_{index}" for index, slope in enumerate(slopes)
    )
    residual_var = f"IF({_cell_name(target_idx, target_idx)} < 0, 0, {_cell_name(target_idx, target_idx)})"
    return swept.selectExpr(
        *keys,
        "row_count",
        f"mean_{target_idx} - ({fitted_mean}) AS intercept",
        f"array({', '.join(slopes)}) AS slopes",
        f"sqrt({residual_var}) AS rmse",
        f"1 - try_divide({residual_var}, variance_{target_idx}) AS r2",
    )


def with_mahalanobis(
    df: DataFrame,
    baseline: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    min_rows: int,
) -> DataFrame:
    """Add ``score``, each row's squared Mahalanobis distance from its group in ``baseline``.

    The score is null where the group's sample covariance matrix is singular. Rows whose group has
    fewer than ``min_rows`` baseline rows are dropped. Input columns must not be null.
    """
    size = len(columns)
    moments = _compute_moments(baseline, keys, columns).filter(
        F.col("row_count") >= min_rows
    )
    terms = [
        f"{-1 if i == j else -2} * {_cell_name(i, j)}"
        f" * ({columns[i]} - mean_{i}) * ({columns[j]} - mean_{j})"
        for i, j in combinations_with_replacement(range(size), 2)
    ]
    distance = f"({' + '.join(terms)}) * (row_count - 1) / row_count"
    return join_lookup(df, _sweep(moments, size, size), keys).selectExpr(
        *df.columns, f"{distance} AS score"
    )


def _cell_name(i: int, j: int) -> str:
    return f"c_{min(i, j)}_{max(i, j)}"


def _compute_moments(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    moments = ["count(*) AS row_count"]
    for i, column in enumerate(columns):
        variance = f"IF(min({column}) = max({column}), 0, var_pop({column}))"
        moments += [
            f"avg({column}) AS mean_{i}",
            f"{variance} AS variance_{i}",
            f"{variance} AS {_cell_name(i, i)}",
        ]
    for i, j in combinations(range(len(columns)), 2):
        moments.append(f"covar_pop({columns[i]}, {columns[j]}) AS {_cell_name(i, j)}")
    return df.groupBy(*keys).agg(*map(F.expr, moments))


def _sweep(moments: DataFrame, size: int, num_pivots: int) -> DataFrame:
    """Apply the sweep operator (Goodnight, 1979) to the first ``num_pivots`` columns.

    The swept block becomes its negated inverse, the off-diagonal blocks become regression
    slopes, and the remaining block becomes the residual covariance matrix.
    """
    for k in range(num_pivots):
        pivot = f"IF({_cell_name(k, k)} > {_SINGULARITY_TOLERANCE} * variance_{k}, {_cell_name(k, k)}, NULL)"
        cells = {
            _cell_name(
                i, j
            ): f"{_cell_name(i, j)} - {_cell_name(i, k)} * {_cell_name(k, j)} / {pivot}"
            for i, j in combinations_with_replacement(range(size), 2)
        }
        cells |= {
            _cell_name(i, k): f"{_cell_name(i, k)} / {pivot}" for i in range(size)
        }
        cells[_cell_name(k, k)] = f"-1 / {pivot}"
        moments = moments.withColumns(
            {cell: F.expr(sql) for cell, sql in cells.items()}
        )
    return moments
