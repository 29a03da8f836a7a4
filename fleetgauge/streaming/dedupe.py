"""Deduplicate the stream, regardless of how late duplicates arrive.

Spark's built-in deduplication evicts keys older than the watermark and shuffles all duplicates of
a row to one task. This job deduplicates map-side and then checks against a table. Duplicates share
the original's timestamp, so only the stored digests in a micro-batch's time ranges are read.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.functions.times import MICROS_PER_SECOND, PERIOD_MINUTES, epoch_micros
from fleetgauge.operators.readings import deduplicate_readings, with_parsed_timestamp
from fleetgauge.plans.scratch import cached
from fleetgauge.sources.logs import TimePartitionedLog, get_time_ranges
from fleetgauge.sources.schemas import TELEMETRY
from fleetgauge.sources.tables import Delivery
from fleetgauge.streaming.job import StreamJob

# Node clocks can report any timestamp, so cycle through a fixed week's worth of partitions.
_PERIODS = 7 * 24 * 60 // PERIOD_MINUTES
_PERIOD_MICROS = PERIOD_MINUTES * 60 * MICROS_PER_SECOND
# Readings without a valid timestamp are hashed by digest into this many extra partitions.
_UNTIMED_PARTITIONS = 16


class DedupeReadings(StreamJob):
    """Appends the first occurrence of each reading to ``readings``. Input must be in arrival order.

    Rows missing a node ID or timestamp cannot be matched and are kept once per file.
    """

    def __init__(self, spark: SparkSession, output: str) -> None:
        super().__init__(spark, output)
        self.readings = TimePartitionedLog(
            spark, f"{output}/readings", TELEMETRY | {"digest": "binary"}
        )

    def write(self, batch_df: DataFrame, delivery: Delivery) -> None:
        with cached(_with_time_partition(deduplicate_readings(batch_df))) as deduped_df:
            ranges = get_time_ranges(deduped_df)
            new_df = self.readings.unseen(deduped_df, ["digest"], ranges)
            self.readings.append(new_df, ranges, delivery)

    def result(self) -> DataFrame:
        return self.readings.read().drop("digest")


def _with_time_partition(df: DataFrame) -> DataFrame:
    """Add ``micros`` and ``period`` columns that are equal across a row's duplicates."""
    has_dedup_key = "instance_id != '' AND timestamp != ''"
    micros = epoch_micros(f"IF({has_dedup_key}, reading_at, arrived_at)")
    period_expr = f"""nvl(string(pmod(micros div {_PERIOD_MICROS}, {_PERIODS})),
                    concat('untimed-', pmod(hash(digest), {_UNTIMED_PARTITIONS})))"""
    return (
        with_parsed_timestamp(df, "timestamp", "reading_at")
        .withColumn("micros", micros)
        .withColumns(
            {
                "period": F.expr(period_expr),
                "micros": F.expr("nvl(micros, hash(digest))"),
            }
        )
    )
