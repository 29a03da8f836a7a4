"""Archive old history rows while preserving their contribution to the summary."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.jobs.history import OPEN, HistoryTable
from fleetgauge.operators import retention
from fleetgauge.operators.dashboard import DETAIL_POINTS
from fleetgauge.operators.summary import NODE_TOTALS, STORED_TOTALS
from fleetgauge.plans.skew import without
from fleetgauge.sources.tables import Table

_RUN_PARTITION = {"run": "int"}


class Archive:
    """The ``archive`` and ``archived_totals`` tables for a history table, partitioned by run.

    A run writes its rows and their totals first. They become visible only once the history table
    has deleted the rows and recorded the run number in one atomic commit; until then the next run
    overwrites them. Each row is therefore always in either the history or the archive, never both.
    """

    def __init__(self, history: HistoryTable, output: str) -> None:
        spark = history.table.spark
        schema = history.table.schema
        self._history = history
        self._rows = Table(spark, f"{output}/archive", schema | _RUN_PARTITION, "run")
        self._totals = Table(
            spark, f"{output}/archived_totals", STORED_TOTALS | _RUN_PARTITION, "run"
        )

    def read(self) -> DataFrame:
        """Return the archived rows as they were stored in the history table."""
        return self._rows.read(str(run + 1) for run in range(self._runs)).drop("run")

    def totals(self) -> DataFrame:
        """Return each node's ``NODE_TOTALS`` over all its archived rows, without scanning them."""
        return self._totals.read([str(self._runs)]).drop("run")

    def expire(self, cutoff: str, min_rows_per_node: int = DETAIL_POINTS) -> None:
        """Archive rows updated before ``cutoff``, except each node's latest ``min_rows_per_node``.

        Open streaming batches are also retained. Only partitions with expired rows are rewritten.
        """
        history_table = self._history.table
        run_id = str(self._runs + 1)
        expired_df = retention.find_expired_rows(
            history_table.read(), cutoff, min_rows_per_node
        )
        expired_df = expired_df.filter(F.col("period") != OPEN).withColumn(
            "run", F.lit(run_id)
        )
        self._rows.replace_partitions(expired_df, cleared=[run_id])
        archived_df = self._rows.read([run_id])
        if not (partitions := history_table.partitions_of(archived_df)):
            return
        combined_df = self.totals().unionByName(
            NODE_TOTALS.of(archived_df, "instance_id")
        )
        totals_df = NODE_TOTALS.merge(combined_df, "instance_id").withColumn(
            "run", F.lit(run_id)
        )
        self._totals.replace_partitions(totals_df, cleared=[str(self._runs - 1)])
        retained_df = without(history_table.read(partitions), archived_df, ["id"])
        self._history.thin(partitions, retained_df, archive_runs=int(run_id))

    @property
    def _runs(self) -> int:
        return self._history.table.note("archive_runs", 0)


def archived_totals(spark: SparkSession, output_dir: str) -> DataFrame | None:
    """Return ``Archive.totals`` for the history in a directory, or None if nothing is archived."""
    history = HistoryTable(spark, output_dir)
    return (
        Archive(history, output_dir).totals()
        if history.table.note("archive_runs", 0)
        else None
    )
