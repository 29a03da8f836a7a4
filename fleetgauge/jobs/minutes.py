"""Per-minute aggregates, published from on-time readings and updated when late data arrives."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge import policy
from fleetgauge.functions import exact
from fleetgauge.functions.times import period, seconds
from fleetgauge.operators.fleet import MINUTE_FIELDS, MINUTE_TOTALS, with_minute_start
from fleetgauge.operators.readings import deduplicate_by_file
from fleetgauge.plans.scratch import cached
from fleetgauge.sources.schemas import PERIOD, READING, to_ddl
from fleetgauge.sources.tables import Table

_KEY_SCHEMA = {"instance_id": "string", "minute_start": "timestamp_ntz"}
MINUTES_SCHEMA = _KEY_SCHEMA | {
    "readings": "bigint",
    "late_readings": "bigint",
    "avg_throughput": "double",
    "avg_ttft_ms": "double",
    "peak_vram_usage": "double",
    "kv_evictions": "bigint",
    "outcome": "string",
}

_TOTALS_SCHEMA = {
    name: MINUTES_SCHEMA.get(name, exact.TOTAL_TYPE) for name in MINUTE_TOTALS.columns
}
_LATE_READINGS_SCHEMA = (
    {"file_id": "bigint"}
    | _KEY_SCHEMA
    | {field: READING[field] for field in MINUTE_FIELDS}
)
_PARTITION_AND_KEY_COLUMNS = [*PERIOD, *_KEY_SCHEMA]


class MinuteTable:
    """Manages the ``minutes`` and ``late_readings`` tables, both partitioned by hour.

    Each minute row stores the totals of its on-time readings, and each late reading is stored once.
    Repairs are recomputed from these two inputs, so late readings are never double-counted.
    """

    def __init__(self, spark: SparkSession, output: str) -> None:
        storage_schema = (
            MINUTES_SCHEMA | {"on_time": f"struct<{to_ddl(_TOTALS_SCHEMA)}>"} | PERIOD
        )
        self.minutes = Table(spark, f"{output}/minutes", storage_schema, "period")
        self.late = Table(
            spark, f"{output}/late_readings", _LATE_READINGS_SCHEMA | PERIOD, "period"
        )

    def read(self) -> DataFrame:
        """Return one row per node and minute."""
        return self.minutes.read().select(*MINUTES_SCHEMA)

    def publish(self, telemetry: DataFrame) -> None:
        """Upsert each (node, minute) with on-time readings in ``telemetry``, keeping other rows."""
        with cached(
            MINUTE_TOTALS.of(
                _select_readings(telemetry, ~_is_late()), *_PARTITION_AND_KEY_COLUMNS
            )
        ) as on_time_df:
            late_df = self.late.read_beside(on_time_df).join(
                on_time_df, _PARTITION_AND_KEY_COLUMNS, "left_semi"
            )
            self.minutes.upsert(
                _merge_minute_totals(on_time_df, late_df), _PARTITION_AND_KEY_COLUMNS
            )

    def repair(self, telemetry: DataFrame) -> None:
        """Merge in late readings, reading and writing only the affected hourly partitions."""
        with cached(_select_readings(telemetry, _is_late())) as late_df:
            partitions = self.late.partitions_of(late_df)
            self.late.append(self.late.absent(late_df, ["file_id"]))
        published_df = self.minutes.read(partitions).filter("on_time IS NOT NULL")
        on_time_df = published_df.select(*_PARTITION_AND_KEY_COLUMNS, "on_time.*")
        self.minutes.replace_partitions(
            _merge_minute_totals(on_time_df, self.late.read(partitions))
        )


def _merge_minute_totals(on_time_df: DataFrame, late_df: DataFrame) -> DataFrame:
    combined_df = on_time_df.withColumn(
        "on_time", F.struct(*_TOTALS_SCHEMA)
    ).unionByName(
        MINUTE_TOTALS.of(late_df, *_PARTITION_AND_KEY_COLUMNS), allowMissingColumns=True
    )
    merged_df = MINUTE_TOTALS.merge(
        combined_df, *_PARTITION_AND_KEY_COLUMNS, on_time=F.any_value("on_time", True)
    )
    outcome_sql = """CASE WHEN on_time IS NULL THEN 'inserted'
                      WHEN readings > on_time.readings THEN 'updated'
                      ELSE 'unchanged' END"""
    derived_columns = {
        "late_readings": F.expr("readings - nvl(on_time.readings, 0)"),
        "avg_throughput": exact.mean_from_totals("throughput_total"),
        "avg_ttft_ms": exact.mean_from_totals("ttft_total"),
        "outcome": F.expr(outcome_sql),
    }
    return merged_df.withColumns(derived_columns)


def _is_late() -> Column:
    return F.expr(f"arrived_at - reading_at > {seconds(policy.LATE_SECONDS)}")


def _select_readings(telemetry: DataFrame, condition: Column) -> DataFrame:
    readings_df = deduplicate_by_file(
        with_minute_start(telemetry).filter(condition), *_KEY_SCHEMA, *MINUTE_FIELDS
    )
    return readings_df.withColumn("period", period("minute_start", minutes=60))
