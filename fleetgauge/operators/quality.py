"""Telemetry data quality checks: nulls, out-of-range values, arrival lag and clock skew."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgauge import policy
from fleetgauge.functions.times import MICROS_PER_SECOND, micros_between
from fleetgauge.operators.readings import (
    ARRIVAL_ORDER,
    NODE_KEY,
    filter_named_nodes,
    filter_timestamped_readings,
)
from fleetgauge.plans.ordering import SplitOrder
from fleetgauge.plans.scratch import materialize
from fleetgauge.plans.skew import HotKeys
from fleetgauge.sources.schemas import NUMERIC_FIELDS

# Maximum valid value of each bounded field. No field can be negative.
UPPER_BOUNDS = {
    "vram_usage_percent": 100,
    "kv_cache_hit_rate": 1,
    "pcie_util_percent": 100,
    "gpu_compute_util": 100,
}

SUSPECT_CLOCK_SECONDS = 30


def out_of_range(field: str) -> str:
    """Return a SQL predicate that is true when a numeric field is outside its valid range."""
    return f"({field} < 0 OR {field} > {UPPER_BOUNDS.get(field, 'NULL')})"


def profile_fields(telemetry: DataFrame) -> DataFrame:
    """Profile numeric fields per GPU model in one pass: nulls, out-of-range values and stats."""
    profiles = [F.expr(f"""struct(
                '{field}' AS field,
                count(*) AS row_count,
                count(*) - count({field}) AS null_count,
                count_if({out_of_range(field)}) AS out_of_range,
                double(min({field})) AS min_value,
                double(max({field})) AS max_value,
                avg({field}) AS mean_value
            )""") for field in NUMERIC_FIELDS]
    model_profiles = telemetry.groupBy("gpu_model").agg(
        F.array(*profiles).alias("profiles")
    )
    return model_profiles.select("gpu_model", F.inline("profiles"))


def compute_arrival_lag(telemetry: DataFrame) -> DataFrame:
    """Compute arrival lag, late and out-of-order counts, and a clock skew flag for each node."""
    lag_columns = ("min_lag", "median_lag", "max_lag")
    lag_exprs = [f"{name} / {MICROS_PER_SECOND} AS {name}_s" for name in lag_columns]
    return compute_arrival_lag_micros(telemetry).selectExpr(
        "instance_id",
        "readings",
        *lag_exprs,
        "late_readings",
        "out_of_order",
        "clock_suspect",
    )


def compute_arrival_lag_micros(telemetry: DataFrame) -> DataFrame:
    """Compute the same statistics as ``compute_arrival_lag`` without converting to seconds.

    ``min_lag``, ``median_lag`` and ``max_lag`` are integer microseconds.
    """
    rows = filter_timestamped_readings(telemetry).select(
        "instance_id", "reading_at", *ARRIVAL_ORDER
    )
    splits = HotKeys.find(filter_named_nodes(telemetry), NODE_KEY).divide(rows)
    lag_stats = reduce(DataFrame.union, [_aggregate_lags(*split) for split in splits])
    tolerance_micros = SUSPECT_CLOCK_SECONDS * MICROS_PER_SECOND
    return lag_stats.withColumn("clock_suspect", F.abs("median_lag") > tolerance_micros)


def _aggregate_lags(rows: DataFrame, hot_keys: HotKeys) -> DataFrame:
    readings = hot_keys.spread(rows, "file_id").distinct()
    readings = readings.withColumn("lag", micros_between("reading_at", "arrived_at"))
    readings = materialize(readings) if hot_keys else readings
    arrival_order = SplitOrder.around(hot_keys, readings, ARRIVAL_ORDER)
    lag_order = SplitOrder.around(hot_keys, readings, ["lag", "file_id"])
    readings = arrival_order.running(readings, maxima={"latest_so_far": "reading_at"})
    return (
        lag_order.number(readings, "rank", size="size")
        .groupBy("instance_id")
        .agg(
            F.count("*").alias("readings"),
            F.min("lag").alias("min_lag"),
            F.expr("max(lag) FILTER (WHERE rank = (size + 1) div 2) AS median_lag"),
            F.max("lag").alias("max_lag"),
            F.expr(
                f"count_if(lag > {policy.LATE_SECONDS * MICROS_PER_SECOND}) AS late_readings"
            ),
            F.expr("count_if(reading_at < latest_so_far) AS out_of_order"),
        )
    )
