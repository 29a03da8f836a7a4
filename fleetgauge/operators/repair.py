"""Cleaning of ingested telemetry for analysis."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgauge.functions.times import MICROS_PER_SECOND, epoch_micros, from_micros
from fleetgauge.operators import quality
from fleetgauge.operators.readings import (
    NODE_KEY,
    deduplicate_readings,
    filter_named_nodes,
    with_parsed_timestamp,
)
from fleetgauge.plans.skew import join_lookup
from fleetgauge.sources.schemas import NUMERIC_FIELDS

# Fall back to the arrival time if the corrected event time still differs from it by more than this.
MAX_CLOCK_ERROR_SECONDS = 24 * 3600


def repaired(telemetry: DataFrame, inventory: DataFrame) -> DataFrame:
    """Deduplicate and clean the readings that have a node ID.

    Corrects clock skew, fills missing GPU models from the inventory and nulls out-of-range values.
    """
    lag_stats = quality.compute_arrival_lag_micros(telemetry)
    node_corrections = (
        filter_named_nodes(telemetry)
        .select(NODE_KEY)
        .distinct()
        .join(lag_stats.filter("clock_suspect"), NODE_KEY, "left")
        .join(inventory.selectExpr("id AS instance_id", "gpu"), NODE_KEY, "left")
        .selectExpr(
            "instance_id",
            "nvl(median_lag, 0) AS shift",
            "nullif(gpu, '') AS listed_model",
        )
    )
    readings = deduplicate_readings(
        join_lookup(filter_named_nodes(telemetry), node_corrections, NODE_KEY)
    )
    corrected_micros = epoch_micros("own_time") + F.col("shift")
    error_micros = F.abs(corrected_micros - epoch_micros("arrived_at"))
    validated_micros = F.when(
        error_micros <= MAX_CLOCK_ERROR_SECONDS * MICROS_PER_SECOND, corrected_micros
    )
    out_of_range_sql = {field: quality.out_of_range(field) for field in NUMERIC_FIELDS}
    return (
        with_parsed_timestamp(readings, "timestamp", "own_time")
        .withColumn("believed", validated_micros)
        .withColumn("reading_at", F.coalesce(from_micros("believed"), "arrived_at"))
        .selectExpr(
            "file_id",
            "arrived_at",
            "timestamp",
            "instance_id",
            "reading_at",
            "IF(believed IS NULL, 'arrival', IF(shift = 0, 'clock', 'shifted')) AS time_source",
            "IF(gpu_model != '', gpu_model, listed_model) AS gpu_model",
            "nvl(gpu_model, '') = '' AND listed_model IS NOT NULL AS model_filled",
            *[
                f"IF({sql}, NULL, {field}) AS {field}"
                for field, sql in out_of_range_sql.items()
            ],
            f"{' + '.join(f'IF({sql}, 1, 0)' for sql in out_of_range_sql.values())} AS values_removed",
        )
    )
