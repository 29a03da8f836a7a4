"""Hot key detection and skew-tolerant joins."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.plans.scratch import materialize

MIN_HOT_ROWS_SETTING = "spark.fleetgauge.minHotRows"
TASK_ROWS_SETTING = "spark.fleetgauge.taskRows"
MAX_BROADCAST_BYTES_SETTING = "spark.fleetgauge.maxBroadcastBytes"
DEFAULT_MIN_HOT_ROWS = 20_000
DEFAULT_TASK_ROWS = 250_000
DEFAULT_MAX_BROADCAST_BYTES = 32 * 2**20

# Blocks are hash-partitioned across tasks, which is only balanced if there are enough blocks.
_MIN_BLOCKS = 128
_BLOCKS_PER_SMALLEST_HOT_KEY = 20


def key_hash(keys: Sequence[str]) -> Column:
    """Return a 64-bit hash of the key columns, or a constant if there are none."""
    return F.xxhash64(*keys) if keys else F.lit(0).cast("bigint")


def get_shuffle_task_count(df: DataFrame) -> int:
    """Return the maximum number of shuffle partitions configured for the session."""
    conf = df.sparkSession.conf
    aqe_partitions = conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return max(int(conf.get("spark.sql.shuffle.partitions")), int(aqe_partitions or 0))


@dataclass(frozen=True)
class HotKeys:
    """Keys whose row count exceeds the average rows per task, identified by hash.

    Hot keys are split into blocks sized at a fraction of that average, so the number of hot keys
    and blocks scales with the task count. That count is the session's shuffle partition count,
    raised if needed to keep the rows per task within ``TASK_ROWS_SETTING``.
    """

    keys: tuple[str, ...]
    hashes: tuple[int, ...]
    block_rows: int
    max_blocks: int
    ordinary_rows: int
    hot_rows: int
    # Number of tasks needed for the hot rows after ``divide`` splits them from the rest.
    part_tasks: int = 1

    @classmethod
    def find(cls, df: DataFrame, keys: Sequence[str]) -> "HotKeys":
        """Detect hot keys by counting rows per key hash, with map-side partial aggregation."""
        conf = df.sparkSession.conf
        min_rows = int(conf.get(MIN_HOT_ROWS_SETTING, str(DEFAULT_MIN_HOT_ROWS)))
        num_tasks = get_shuffle_task_count(df)
        key_counts = df.select(key_hash(keys).alias("hash")).rollup("hash").count()
        candidates = key_counts.filter(f"count > {min_rows}").orderBy(F.desc("count"))
        top_counts = dict(candidates.limit(num_tasks + 1).collect())
        required_tasks = _count_required_tasks(df, top_counts.get(None, 0))
        if min(required_tasks, len(top_counts)) > num_tasks:
            top_counts = dict(candidates.limit(required_tasks + 1).collect())
        num_tasks, total = max(num_tasks, required_tasks), top_counts.pop(None, 0)
        hashes = tuple(
            sorted(key for key, size in top_counts.items() if size * num_tasks > total)
        )
        hot_rows = sum(top_counts[key] for key in hashes)
        max_blocks = max(_MIN_BLOCKS, 2 * num_tasks)
        block_rows = (
            max(total // max_blocks, min_rows // _BLOCKS_PER_SMALLEST_HOT_KEY) + 1
        )
        return cls(
            tuple(keys), hashes, block_rows, max_blocks, total - hot_rows, hot_rows
        )

    def __bool__(self) -> bool:
        return bool(self.hashes)

    @property
    def matches(self) -> Column:
        """A predicate that is true for rows with a hot key and is never null."""
        return key_hash(self.keys).isin(list(self.hashes))

    def divide(self, df: DataFrame) -> list[tuple[DataFrame, "HotKeys"]]:
        """Split ``df`` into non-hot rows and any hot rows, each paired with its ``HotKeys``.

        Non-hot rows are repartitioned by key, so later per-key steps need no further shuffle.
        Those steps all hold a task's rows at the same time, so each subset gets a task count
        proportional to its row count.
        """
        num_tasks = _count_required_tasks(df, self.ordinary_rows)
        non_hot = _spread(df.filter(~self.matches), num_tasks, self.keys), replace(
            self, hashes=()
        )
        hot_keys = replace(self, part_tasks=_count_required_tasks(df, self.hot_rows))
        return [non_hot, (df.filter(self.matches), hot_keys)] if self else [non_hot]

    def spread(self, df: DataFrame, *columns: str) -> DataFrame:
        """Repartition by ``columns`` before grouping if the hot rows need more than one task."""
        return _spread(df, self.part_tasks, columns) if self.part_tasks > 1 else df

    def thinned(self, df: DataFrame) -> DataFrame:
        """Deduplicate hot-key rows only, since range boundaries cannot split identical rows."""
        if not self:
            return df
        return df.filter(~self.matches).union(df.filter(self.matches).distinct())


def join_lookup(df: DataFrame, lookup: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner-join ``lookup``, which has one row per key, to a possibly skewed DataFrame.

    The lookup is broadcast if its measured size is small enough. Otherwise only its hot-key
    rows are broadcast, and the remaining, evenly distributed keys use a sort-merge join.
    """
    keys = list(keys)
    lookup = materialize(lookup)
    conf = df.sparkSession.conf
    max_bytes = int(
        conf.get(MAX_BROADCAST_BYTES_SETTING, str(DEFAULT_MAX_BROADCAST_BYTES))
    )
    (lookup_bytes,) = lookup.selectExpr("sum(octet_length(to_json(struct(*))))").first()
    if (lookup_bytes or 0) <= max_bytes:
        return df.join(F.broadcast(lookup), keys)
    is_hot = HotKeys.find(df, keys).matches
    non_hot_df = df.filter(~is_hot).join(lookup.hint("merge"), keys)
    return non_hot_df.unionByName(
        df.filter(is_hot).join(F.broadcast(lookup.filter(is_hot)), keys)
    )


def without(df: DataFrame, excluded: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return a null-safe anti join of ``df`` against ``excluded``, which must have unique keys.

    Uses a left join and a filter because Spark would push an anti join below the aggregate that
    produced ``df``, where the data is still skewed. Outer joins are not pushed down.
    """
    join_key = f"struct({', '.join(f'`{name}`' for name in keys)}) AS _key"
    joined = df.selectExpr("*", join_key).join(
        excluded.selectExpr(join_key, "1 AS _hit"), "_key", "left"
    )
    return joined.filter("_hit IS NULL").drop("_key", "_hit")


def _count_required_tasks(df: DataFrame, num_rows: int) -> int:
    return -(
        -num_rows
        // int(df.sparkSession.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))
    )


def _spread(df: DataFrame, num_tasks: int, columns: Sequence[str]) -> DataFrame:
    """Repartition into at least ``num_tasks`` partitions, or let Spark choose if one is enough.

    On its own, Spark sizes partitions by compressed bytes and never exceeds the configured count.
    """
    if num_tasks <= 1:
        return df.repartition(*columns)
    return df.repartition(
        max(num_tasks, df.sparkSession.sparkContext.defaultParallelism), *columns
    )
