"""Overload prediction and throughput forecasting over a horizon of one minute of batches.

Both models train on older history and return predictions alongside the actual values of the
most recent rows, so their accuracy can be evaluated from the output.
"""

from itertools import product

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from fleetgauge import policy
from fleetgauge.operators.readings import NODE_KEY, order_by_id, filter_named_nodes
from fleetgauge.plans.ordering import SplitOrder
from fleetgauge.plans.picks import get_last_rows
from fleetgauge.plans.scratch import materialize

HORIZON = policy.BATCHES_PER_MINUTE
TRAINING_PERCENT = 80

# Trailing window sizes, in rows, for each model's features.
_OVERLOAD_SPANS = (4, 12, 36)
_FORECAST_SPANS = (3, 12, 36, 72)

_MEAN_REVERSION_COLUMNS = [f"pull_{span}" for span in _FORECAST_SPANS]

# Throughputs are 64-bit integers, so larger differences indicate corrupt rows.
_MAX_MAGNITUDE = 1e21


def build_overload_examples(history: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Build training examples from rows below critical VRAM that have ``horizon`` following rows.

    ``label`` is 1 if any of those following rows reaches the critical threshold. ``features``
    use no future rows: they are the current peak, the recent fraction of critical rows, and the
    rolling means and maxima relative to the current peak.
    """
    rows, order = order_by_id(filter_named_nodes(history), "peak_vram_usage")
    peak = F.expr(
        "IF(peak_vram_usage < 0, 0, IF(peak_vram_usage > 100, 100, peak_vram_usage))"
    )
    is_critical = F.expr(f"IF(peak_vram_usage >= {policy.VRAM_CRITICAL}, 1, 0)")
    lookback = _OVERLOAD_SPANS[-1] - 1

    def build_example_columns(window: WindowSpec) -> dict[str, Column]:
        peak_deltas = [
            agg_fn(peak).over(window.rowsBetween(1 - span, 0)) - peak
            for agg_fn, span in product([F.avg, F.max], _OVERLOAD_SPANS)
        ]
        critical_rate = F.avg(is_critical).over(window.rowsBetween(-lookback, 0))
        return {
            "label": F.max(is_critical).over(window.rowsBetween(1, horizon)),
            "horizon_id": F.lead("id", horizon).over(window),
            "features": F.array(peak, critical_rate, *peak_deltas),
        }

    return (
        order.nearby(rows, build_example_columns, before=lookback, after=horizon)
        .filter(f"peak_vram_usage < {policy.VRAM_CRITICAL} AND horizon_id IS NOT NULL")
        .select("id", "instance_id", "label", "features")
    )


def predict_overload(
    examples: DataFrame, training_percent: int = TRAINING_PERCENT
) -> DataFrame:
    """Fit a logistic regression on the oldest examples and predict ``probability`` for the rest."""
    examples = materialize(examples).withColumn(
        "features", array_to_vector(F.col("features"))
    )
    labels = examples.select("id", "label")
    last_training_id, positive_rate = (
        SplitOrder.fit(labels, [], ["id"])
        .number(labels, "place", size="size")
        .filter(f"place <= (size * {training_percent} + 99) div 100")
        .agg(F.max("id"), F.avg("label"))
        .first()
    )
    is_training = F.col("id") <= F.lit(last_training_id)
    holdout = examples.filter(~is_training)
    if positive_rate in (None, 0, 1):
        scored = holdout.withColumn("probability", F.lit(positive_rate).cast("double"))
    else:
        estimator = LogisticRegression(regParam=1e-3, tol=1e-3, maxIter=50)
        scored = estimator.fit(examples.filter(is_training)).transform(holdout)
        scored = scored.withColumn(
            "probability", vector_to_array(F.col("probability"))[1]
        )
    return scored.select("id", "instance_id", "label", "probability")


def forecast_throughput(history: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Forecast the last ``horizon`` throughput values of each node.

    Nodes with fewer than ``3 * horizon`` values are skipped. For each forecast step, one
    regression across all nodes estimates how far the last observed value reverts towards each of
    several trailing means.
    """
    rows, order = order_by_id(
        filter_named_nodes(history).dropna(subset="avg_throughput"), "avg_throughput"
    )
    coefficients = _fit_forecast_coefficients(rows, order, horizon)

    node_window = Window.partitionBy(*NODE_KEY)
    recent_rows = (
        get_last_rows(
            rows, NODE_KEY, ["id"], max(_FORECAST_SPANS[-1], 2 * horizon) + horizon
        )
        .withColumns(
            {
                **_mean_reversion_features(node_window.orderBy("id")),
                "size": F.count("*").over(node_window),
            }
        )
        .withColumn("step", F.expr(f"int(position - size + {horizon})"))
    )
    last_observed = F.expr(
        f"max(IF(step = 0, struct(avg_throughput, {', '.join(_MEAN_REVERSION_COLUMNS)}), NULL))"
    )
    predicted_change = sum(
        F.element_at(F.lit(step_coefficients), F.col("step"))
        * F.col(f"known.{feature}")
        for feature, step_coefficients in zip(_MEAN_REVERSION_COLUMNS, coefficients)
    )
    forecast = F.col("known.avg_throughput") + predicted_change
    finite_forecast = F.when(F.abs(forecast) < float("inf"), forecast)
    return (
        recent_rows.withColumn("known", last_observed.over(node_window))
        .filter(f"step > 0 AND size >= {3 * horizon}")
        .select(
            "instance_id",
            "step",
            "id",
            F.col("avg_throughput").alias("actual"),
            F.coalesce(finite_forecast, "known.avg_throughput").alias("forecast"),
        )
    )


def _mean_reversion_features(window: WindowSpec) -> dict[str, Column]:
    """Return each trailing mean minus the current row's throughput."""
    throughput = F.col("avg_throughput")
    return {
        name: F.avg(throughput).over(window.rowsBetween(1 - span, 0)) - throughput
        for name, span in zip(_MEAN_REVERSION_COLUMNS, _FORECAST_SPANS)
    }


def _fit_forecast_coefficients(
    rows: DataFrame, order: SplitOrder, horizon: int
) -> np.ndarray:
    """Fit a (features x forecast steps) coefficient matrix on rows whose targets are not held out.

    The normal equations for all steps are accumulated in one pass. Nodes get roughly equal weight
    regardless of series length, and volatile rows are downweighted to limit the effect of outliers.
    A training row is excluded only if its window contains an impossibly large throughput.
    """
    target_columns = [f"change_{step + 1}" for step in range(horizon)]

    def build_training_columns(window: WindowSpec) -> dict[str, Column]:
        targets = {
            name: F.lead("avg_throughput", step + 1).over(window)
            - F.col("avg_throughput")
            for step, name in enumerate(target_columns)
        }
        return {
            **_mean_reversion_features(window),
            **targets,
            "horizon_id": F.lead("id", 2 * horizon).over(window),
        }

    l1_norm = " + ".join(
        f"abs({name})" for name in [*_MEAN_REVERSION_COLUMNS, *target_columns]
    )
    cross_products = {
        f"{a}_{b}": f"{a} * {b}"
        for a, b in product(
            _MEAN_REVERSION_COLUMNS, [*_MEAN_REVERSION_COLUMNS, *target_columns]
        )
    }
    weighted_sums = (
        order.nearby(
            rows,
            build_training_columns,
            before=_FORECAST_SPANS[-1] - 1,
            after=2 * horizon,
        )
        .filter(f"horizon_id IS NOT NULL AND {l1_norm} < {_MAX_MAGNITUDE}")
        .withColumn("weight", F.expr(f"1 / (1 + {l1_norm})"))
        .groupBy(*NODE_KEY)
        .agg(
            F.expr(f"count(*) + {2 * horizon} AS size"),
            *[
                F.expr(f"sum(weight * {sql}) AS {name}")
                for name, sql in cross_products.items()
            ],
        )
        .selectExpr(*[f"nvl(sum({name} / size), 0)" for name in cross_products])
        .first()
    )
    augmented_matrix = np.array(weighted_sums, dtype=float).reshape(
        len(_MEAN_REVERSION_COLUMNS), -1
    )
    coefficients, *_ = np.linalg.lstsq(
        *np.hsplit(augmented_matrix, [len(_MEAN_REVERSION_COLUMNS)]), rcond=1e-9
    )
    # Round because the least significant digits depend on task completion order.
    return coefficients.round(6)
