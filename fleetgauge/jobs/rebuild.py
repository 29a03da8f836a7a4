"""Rebuild the history and summary tables from loaded telemetry using event time."""

from pyspark.sql import DataFrame, SparkSession

from fleetgauge.jobs.history import HistoryTable
from fleetgauge.jobs.summary import SummaryTable
from fleetgauge.operators import batches
from fleetgauge.operators.readings import with_event_time_validation
from fleetgauge.plans.scratch import materialize
from fleetgauge.sources.schemas import READING, REJECTED_TELEMETRY
from fleetgauge.sources.tables import Table


class Rebuild:
    """Rebuilds the ``history``, ``summary`` and ``set_aside`` (rejected rows) tables."""

    def __init__(self, spark: SparkSession, output: str) -> None:
        self.history = HistoryTable(spark, output)
        self.set_aside = Table(spark, f"{output}/set_aside", REJECTED_TELEMETRY)
        self.summary = SummaryTable(spark, output)

    def run(self, telemetry: DataFrame) -> None:
        """Overwrite all three tables, deduplicating readings that were loaded or sent twice."""
        validated_df = with_event_time_validation(telemetry)
        self.set_aside.replace(validated_df.filter("reason IS NOT NULL"))
        readings_df = (
            validated_df.filter("reason IS NULL")
            .select(*READING, "reading_at")
            .distinct()
        )
        batch_df = materialize(
            batches.aggregate_batch_measures(
                batches.with_batch_start(readings_df, "reading_at"), "batch_start"
            )
        )
        self.history.replace(batches.with_ids(batch_df, after=0), origin="rebuild")
        self.summary.refresh(self.history.read())
