"""Split a corpus into shards of nearly equal byte size, keeping identical texts in the same shard.

Groups of identical texts are bin-packed by best-fit decreasing. Planning uses a histogram of group
sizes, which has fewer than sqrt(2n) entries for n bytes; no group or document is collected to the
driver. The plan maps byte ranges of the corpus, sorted by descending group size, to shards. Spark
computes the byte offsets in parallel, even within a group of any size.

A document's size is its UTF-8 byte length plus one. Null text is treated as empty and grouped with
the empty texts. Groups of equal size are ordered by digest, and rows within a group by id. A group
or text that exceeds the capacity gets its own shard. Every input row gets its own slot, even with a
null or duplicate id; other columns are ignored. Some shards stay empty if there are too few groups,
and empty input produces an empty result.
"""

from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import attrgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetgauge.llm.best_fit import Run, best_fit_decreasing, find_balanced_capacity
from fleetgauge.llm.columns import text_or_empty
from fleetgauge.llm.staging import Store, broadcast_if_small, staging
from fleetgauge.plans.ordering import SplitOrder
from fleetgauge.plans.scratch import materialize

_PLAN_SCHEMA = pa.schema(
    {"cell": pa.int64(), "begin": pa.int64(), "end": pa.int64(), "shard": pa.int32()}
)


def assign_shards(
    docs: DataFrame,
    shards: int | None = None,
    capacity: int | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``size``, ``text_crc32`` and a zero-based ``shard`` and ``slot`` per row.

    Pass either a ``capacity`` in bytes, to use as few shards as the heuristic allows, or a number
    of ``shards``, to search for the smallest capacity that fits.
    """
    if (shards is None) == (capacity is None) or (shards or capacity or 0) < 1:
        raise ValueError(
            "Give either a positive number of shards or a positive capacity"
        )
    text = text_or_empty(docs, text_column).cast("binary")
    sizes_df = docs.select(
        docs[id_column].alias("doc_id"),
        (F.octet_length(text).cast("bigint") + 1).alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.unhex(F.sha2(text, 256)).alias("digest"),
        F.monotonically_increasing_id().alias("row"),
    )
    with staging(docs.sparkSession) as store:
        staged_df = store(sizes_df)
        groups_df = store(
            staged_df.groupBy("digest").agg(
                F.sum("size").alias("total"), F.count("*").alias("copies")
            )
        )
        size_counts = (
            groups_df.groupBy("total")
            .count()
            .toArrow()
            .sort_by([("total", "descending")])
        )
        histogram = list(
            zip(size_counts["total"].to_pylist(), size_counts["count"].to_pylist())
        )
        capacity = capacity or find_balanced_capacity(histogram, shards)
        byte_ranges = list(
            _shard_byte_ranges(best_fit_decreasing(histogram, capacity), capacity)
        )
        plan_df = docs.sparkSession.createDataFrame(
            pa.Table.from_pylist(byte_ranges, _PLAN_SCHEMA)
        )

        assigned_df = store(
            _add_rank_and_position(staged_df, groups_df, store)
            .withColumn("cell", F.expr(f"position div {capacity}"))
            .join(broadcast_if_small(plan_df), "cell")
            .filter("begin <= position AND position < end")
            .select("doc_id", "size", "text_crc32", "shard", "begin", "rank")
        )
        slot = (F.col("rank") + F.col("shift")).alias("slot")
        with_offsets_df = assigned_df.join(
            broadcast_if_small(store(_compute_slot_offsets(assigned_df))), "begin"
        )
        return materialize(
            with_offsets_df.select("doc_id", "size", "text_crc32", "shard", slot)
        )


def _add_rank_and_position(
    df: DataFrame, groups_df: DataFrame, store: Store
) -> DataFrame:
    """Add each row's ``rank`` and byte ``position``, with the largest groups first."""
    duplicates_df = broadcast_if_small(
        groups_df.filter("copies > 1").select("digest", "total")
    )
    keyed_df = df.join(duplicates_df, "digest", "left").withColumn(
        "lack", -F.coalesce("total", "size")
    )
    keyed_df = store(keyed_df.drop("total"))
    order = SplitOrder.fit(keyed_df, [], ["lack", "digest", "doc_id", "row"])
    cumulative_df = order.running(keyed_df, sums={"reached": "size", "rank": F.lit(1)})
    return cumulative_df.withColumn("position", F.col("reached") - F.col("size"))


def _shard_byte_ranges(runs: Iterable[Run], capacity: int) -> Iterator[dict]:
    """Yield each shard's byte ranges, once per ``capacity``-sized bucket (``cell``) they overlap."""
    begin = 0
    for shard, shard_runs in groupby(runs, attrgetter("bin")):
        end = begin + sum(run.size for run in shard_runs)
        for bucket in range(begin // capacity, (end - 1) // capacity + 1):
            yield {"cell": bucket, "begin": begin, "end": end, "shard": shard}
        begin = end


def _compute_slot_offsets(assigned_df: DataFrame) -> DataFrame:
    """Compute, per byte range, the offset that converts a global rank to a slot in its shard."""
    ranges_df = assigned_df.groupBy("shard", "begin").agg(
        F.max("rank").alias("last_rank"), F.count("*").alias("rows")
    )
    cumulative_rows = F.sum("rows").over(Window.partitionBy("shard").orderBy("begin"))
    return ranges_df.select(
        "begin", (cumulative_rows - 1 - F.col("last_rank")).alias("shift")
    )
