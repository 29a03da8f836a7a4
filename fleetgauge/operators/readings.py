"""Filtering, deduplication, validation and ordering of telemetry readings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgauge.functions.text import non_empty
from fleetgauge.functions.times import parse_time
from fleetgauge.plans.ordering import SplitOrder
from fleetgauge.plans.picks import get_first_row
from fleetgauge.plans.skew import HotKeys
from fleetgauge.sources.schemas import READING

NODE_KEY = ["instance_id"]
ARRIVAL_ORDER = ["arrived_at", "file_id"]
TIME_ORDER = ["reading_at", "file_id"]


def filter_named_nodes(rows: DataFrame) -> DataFrame:
    """Return the telemetry or history rows with a non-empty ``instance_id``."""
    return rows.filter(non_empty("instance_id"))


def deduplicate_by_file(telemetry: DataFrame, *columns: str) -> DataFrame:
    """Select ``file_id`` and the given columns, dropping duplicates from reloaded files.

    Duplicates match in every column, so only the selected columns need comparing and shuffling.
    """
    return telemetry.select("file_id", *columns).distinct()


def deduplicate_readings(telemetry: DataFrame) -> DataFrame:
    """Keep the first arrival of each reading, adding ``digest`` as the deduplication key.

    Rows without a node ID or timestamp can't be matched across files and are kept once per file.
    """
    is_matchable = non_empty("instance_id") & non_empty("timestamp")
    fallback_key = (
        F.when(is_matchable, None).otherwise(F.col("file_id")).alias("lone_file")
    )
    # Adding zero normalises -0.0 to 0.0, so equal values produce the same digest.
    fields = [
        F.col(name) + 0 if data_type == "double" else name
        for name, data_type in READING.items()
    ]
    digest = F.unhex(F.sha1(F.to_json(F.struct(*fields, fallback_key))))
    return get_first_row(
        telemetry.withColumn("digest", digest), ["digest"], ARRIVAL_ORDER
    )


def with_parsed_timestamp(
    rows: DataFrame, input_column: str, output_column: str
) -> DataFrame:
    """Add a timestamp column parsed from ``input_column``. Invalid values become null."""
    # A generator expression is evaluated once; a plain column would be reparsed in every filter.
    return rows.withColumn(output_column, F.explode(F.array(parse_time(input_column))))


def filter_timestamped_readings(telemetry: DataFrame) -> DataFrame:
    """Keep rows with a node ID and valid timestamp, parsed as ``reading_at``. Duplicates remain."""
    return with_parsed_timestamp(
        filter_named_nodes(telemetry), "timestamp", "reading_at"
    ).filter("reading_at IS NOT NULL")


def with_event_time_validation(
    telemetry: DataFrame, tolerance_s: int | None = None
) -> DataFrame:
    """Add ``reading_at``, and a rejection ``reason`` for a missing node ID or invalid timestamp.

    If ``tolerance_s`` is set, also flag rows whose event and arrival times differ by more than it.
    """
    reasons = {
        "no_instance": "nvl(instance_id, '') = ''",
        "invalid_time": "reading_at IS NULL",
    }
    if tolerance_s is not None:
        reasons["late"] = f"arrived_at - reading_at > INTERVAL {tolerance_s} SECONDS"
        reasons["early"] = f"reading_at - arrived_at > INTERVAL {tolerance_s} SECONDS"
    when_clauses = " ".join(
        f"WHEN {condition} THEN '{reason}'" for reason, condition in reasons.items()
    )
    rows = with_parsed_timestamp(telemetry, "timestamp", "reading_at")
    return rows.withColumn("reason", F.expr(f"CASE {when_clauses} END"))


def order_by_event_time(
    telemetry: DataFrame, *columns: str
) -> tuple[DataFrame, SplitOrder]:
    """Return deduplicated readings with the given columns, and their per-node event-time order."""
    rows = filter_timestamped_readings(telemetry)
    hot_keys = HotKeys.find(filter_named_nodes(telemetry), NODE_KEY)
    readings = deduplicate_by_file(rows, "instance_id", "reading_at", *columns)
    return readings, SplitOrder.around(hot_keys, rows, TIME_ORDER)


def order_by_id(history: DataFrame, *columns: str) -> tuple[DataFrame, SplitOrder]:
    """Return history rows with the given columns, and their per-node insertion order."""
    rows = history.select("id", "instance_id", *columns)
    return rows, SplitOrder.fit(rows, NODE_KEY, ["id"])
