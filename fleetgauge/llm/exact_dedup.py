"""Exact deduplication with skew handling for heavily duplicated texts.

1. Each task builds a Misra-Gries sketch of its digests. Merging the sketches yields at most
   ``counters`` heavy-hitter candidates, including every digest in over ``2 / counters`` of rows.
2. The candidates are verified by an exact count, which also selects the row to keep for each.
3. The heavy hitters are broadcast, so their duplicates are resolved without a shuffle. Only the
   remaining digests are shuffled, and none accounts for more than a small part of a partition.

Texts are duplicates if they are identical after lowercasing A-Z; null is treated as empty. The
full text is hashed regardless of length. The row with the largest id is kept; null ids sort
lowest, and exactly one row is kept when ids tie. Empty input produces an empty result.
"""

import hashlib
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import partial
from heapq import nlargest

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetgauge.llm.columns import text_or_empty
from fleetgauge.llm.tasks import Batches, map_batches, prepare_workers
from fleetgauge.plans.scratch import materialize
from fleetgauge.plans.skew import get_shuffle_task_count

_COUNTERS_PER_TASK = 8
_MAX_COUNTERS = 2**18


def find_exact_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    counters: int | None = None,
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``digest`` for each input row.

    ``digest`` is the SHA-256 of the normalised text. Other input columns are ignored.
    """
    digests = docs.select(
        docs[id_column].alias("doc_id"), _digest_column(docs, text_column)
    )
    digests = materialize(digests.withColumn("row", F.monotonically_increasing_id()))
    sort_key = F.struct("doc_id", "row")
    heavy_hitters = _aggregate_heavy_hitters(digests, sort_key, counters)

    window = Window.partitionBy("digest")
    non_skewed = digests.join(heavy_hitters, "digest", "left_anti").withColumns(
        {
            "winner": F.max(sort_key).over(window),
            "group_size": F.count("*").over(window),
        }
    )
    return (
        digests.join(heavy_hitters, "digest")
        .unionByName(non_skewed)
        .select(
            "doc_id",
            F.col("winner.doc_id").alias("keep_id"),
            "group_size",
            (F.col("row") == F.col("winner.row")).alias("kept"),
            "digest",
        )
    )


def drop_exact_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    counters: int | None = None,
) -> DataFrame:
    """Return the deduplicated rows, preserving all input columns regardless of their names."""
    hashed = docs.select(
        docs[id_column].alias("doc_id"),
        _digest_column(docs, text_column),
        F.struct("*").alias("row"),
    )
    heavy_hitters = _aggregate_heavy_hitters(
        materialize(hashed.drop("row")), F.col("doc_id"), counters
    )
    candidates = hashed.join(heavy_hitters, "digest", "left").filter(
        "group_size IS NULL OR doc_id <=> winner"
    )
    row_number = F.row_number().over(
        Window.partitionBy("digest").orderBy(F.desc("doc_id"))
    )
    return (
        candidates.withColumn("place", row_number).filter("place = 1").select("row.*")
    )


def misra_gries(batches: Iterable[list[bytes]], counters: int) -> Counter:
    """Build a Misra-Gries frequency sketch with at most ``counters`` entries.

    Each count is underestimated by at most ``1 / (counters + 1)`` of the total item count.
    """
    sketch: Counter = Counter()
    for batch in batches:
        sketch.update(batch)
        if len(sketch) > counters:
            threshold = nlargest(counters + 1, sketch.values())[-1]
            sketch = Counter(
                {item: n - threshold for item, n in sketch.items() if n > threshold}
            )
    return sketch


def find_heavy_hitters(digests: DataFrame, counters: int) -> DataFrame:
    """Return at most ``counters`` digests, including all found in over ``2 / counters`` of rows."""
    sketches = map_batches(
        digests.select("digest"),
        partial(_sketch_partition, counters=counters),
        "digest binary, n bigint",
    )
    merged = sketches.groupBy("digest").agg(F.sum("n").alias("at_least"))
    return merged.filter(F.col("at_least") > digests.count() // (counters + 1)).select(
        "digest"
    )


def _aggregate_heavy_hitters(
    digests: DataFrame, sort_key: Column, counters: int | None
) -> DataFrame:
    """Compute the exact row count and maximum ``sort_key`` of each heavy hitter.

    ``counters`` bounds the size of the broadcast.
    """
    counters = counters or min(
        _COUNTERS_PER_TASK * get_shuffle_task_count(digests), _MAX_COUNTERS
    )
    verified = (
        digests.join(F.broadcast(find_heavy_hitters(digests, counters)), "digest")
        .groupBy("digest")
        .agg(F.max(sort_key).alias("winner"), F.count("*").alias("group_size"))
    )
    return F.broadcast(materialize(verified.filter("group_size > 1")))


def _sketch_partition(batches: Batches, counters: int) -> Batches:
    if sketch := misra_gries(
        (batch.column(0).to_pylist() for batch in batches), counters
    ):
        yield pa.record_batch({"digest": list(sketch), "n": list(sketch.values())})


def _digest_column(docs: DataFrame, text_column: str) -> Column:
    prepare_workers(docs.sparkSession)
    utf8 = text_or_empty(docs, text_column).cast("binary")
    return F.arrow_udf(_hash_texts, "binary")(utf8).alias("digest")


def _hash_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for texts in batches:
        digests = [hashlib.sha256(text.as_py().lower()).digest() for text in texts]
        yield pa.array(digests, pa.binary())
