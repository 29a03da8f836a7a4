"""Batch-load landed files into typed tables. Loads are idempotent."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from fleetgauge.plans.skew import without
from fleetgauge.sources.schemas import QUARANTINED_FILES, READING
from fleetgauge.sources.tables import Table

QUARANTINE = "quarantine"

_FILES_SCHEMA = QUARANTINED_FILES | READING | {"shelf": "string"}
_RECORD_KEY_SCHEMA = {"file_path": "string", "record_no": "int"}


class Backfill:
    """Loads the ``files`` and ``recovered`` tables in an output directory.

    ``files`` is partitioned by ``shelf``, with one partition per arrival date and one for the
    quarantine. Each file is therefore parsed once and written once, to exactly one partition.
    """

    def __init__(self, spark: SparkSession, output: str) -> None:
        self.files = Table(spark, f"{output}/files", _FILES_SCHEMA, "shelf")
        self.recovered = Table(
            spark, f"{output}/recovered", _RECORD_KEY_SCHEMA | READING
        )

    def load(self, files_df: DataFrame) -> None:
        """Parse and append the files that have not been loaded yet."""
        parsed_df = records.parse_files(
            without(files_df, self.files.read(), ["file_path"])
        )
        partition_col = F.expr(
            f"IF(reason IS NULL, string(date(arrived_at)), '{QUARANTINE}')"
        )
        self.files.append(parsed_df.withColumn("shelf", partition_col))

    def recover(self, files_df: DataFrame) -> None:
        """Append the records after the first in each JSON Lines file to ``recovered``."""
        self.recovered.append(
            self.recovered.absent(
                records.later_lines(files_df), list(_RECORD_KEY_SCHEMA)
            )
        )

    def records(self) -> DataFrame:
        """Return the records parsed from valid files."""
        return records.accepted(
            self.files.read(set(self.files.partitions()) - {QUARANTINE})
        )

    def quarantine(self) -> DataFrame:
        """Return the quarantined files with their rejection reason and raw content."""
        return records.quarantined(self.files.read([QUARANTINE]))
