"""Upload diagnostics: ingest backlog, sources of bad files, and recovery from quarantine."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgauge import policy
from fleetgauge.functions.times import MICROS_PER_SECOND, epoch_micros, ceil_to_interval
from fleetgauge.operators import records
from fleetgauge.plans.ordering import SplitOrder
from fleetgauge.plans.scratch import materialize
from fleetgauge.sources.schemas import NUMERIC_FIELDS, TEXT_FIELDS

# Nodes upload to <site>/log_<node>_<epoch milliseconds>.json. A #<number> suffix marks a line.
UPLOAD_PATH = r"(?s)(?:^|([^/]*)/)log_([^/]*)_\d+\.json(?:#\d+)?\z"


def compute_backlog_per_trigger(
    files: DataFrame,
    files_per_trigger: int = policy.FILES_PER_TRIGGER,
    interval_s: int = policy.BATCH_SECONDS,
) -> DataFrame:
    """Compute the remaining backlog and its delay for each trigger that has new files.

    The backlog is the number of arrivals since the queue was last empty, minus trigger capacity
    over that period. This equals a running sum minus its running minimum, so no loop is needed.
    """
    triggers = materialize(
        files.groupBy(ceil_to_interval("arrived_at", interval_s).alias("trigger_at"))
        .agg(F.count("*").alias("new_files"))
        .withColumn("micros", epoch_micros("trigger_at"))
    )
    order = SplitOrder.fit(triggers, [], ["trigger_at"])
    capacity_sql = f"micros div {interval_s * MICROS_PER_SECOND} * {files_per_trigger}"
    triggers = order.running(triggers, sums={"arrived": "new_files"})
    triggers = triggers.withColumn("unused", F.expr(f"{capacity_sql} - arrived"))
    prev_unused_capacity = F.expr(f"unused + new_files - {files_per_trigger}")
    return (
        order.running(triggers, maxima={"most_unused": prev_unused_capacity})
        .selectExpr(
            "trigger_at",
            "new_files",
            "greatest(most_unused - unused, 0) AS waiting_files",
        )
        .withColumn(
            "delay_s", F.ceil(F.col("waiting_files") / files_per_trigger) * interval_s
        )
    )


def summarize_bad_file_sources(files: DataFrame) -> DataFrame:
    """Count bad files by reason per affected site and node, with first and last arrival times.

    Site and node are parsed from the path because a bad file's contents can't be trusted.
    Both are null if the path doesn't match ``UPLOAD_PATH``.
    """
    is_upload_path = F.col("file_path").rlike(UPLOAD_PATH)
    site, node = (
        F.when(is_upload_path, F.regexp_extract("file_path", UPLOAD_PATH, n))
        for n in (1, 2)
    )
    return (
        records.parse_files(files)
        .groupBy(site.alias("site"), node.alias("node"))
        .agg(
            F.count("*").alias("files"),
            F.count("reason").alias("bad_files"),
            *[
                F.expr(f"count_if(reason = '{reason}') AS {reason}")
                for reason in records.REASONS
            ],
            F.expr("min(arrived_at) FILTER (WHERE reason IS NOT NULL) AS first_bad_at"),
            F.expr("max(arrived_at) FILTER (WHERE reason IS NOT NULL) AS last_bad_at"),
        )
        .filter("bad_files > 0")
    )


def recover_node_from_path(quarantined: DataFrame) -> DataFrame:
    """Recover quarantined records that lack only a node name by parsing it from the file path.

    A record qualifies if it then passes history validation and has a non-null numeric field.
    """
    is_upload_path = F.col("file_path").rlike(UPLOAD_PATH)
    missing_node_df = quarantined.filter(
        (F.col("reason") == "no_instance") & is_upload_path
    )
    return (
        records.parse_files(missing_node_df)
        .withColumn("instance_id", F.regexp_extract("file_path", UPLOAD_PATH, 2))
        .filter(records.refusal(*TEXT_FIELDS).isNull())
        .dropna(how="all", subset=NUMERIC_FIELDS)
        .drop("reason", "body")
    )
