"""Replay a stored table as a stream to run streaming jobs on historical data."""

import hashlib
import json
import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.functions.times import epoch_micros
from fleetgauge.plans.picks import with_row_number
from fleetgauge.sources import catalog
from fleetgauge.sources.files import Location
from fleetgauge.sources.schemas import to_ddl


class Replay:
    """Feeds an input table to a file stream in slices ordered by ``arrived_at``, oldest first.

    The caller controls the split, regardless of table size: at most ``slices`` time ranges with
    similar row counts or, if ``rows_per_slice`` is positive, as many slices of that size as
    needed. A single slice is streamed in place. Otherwise, a partitioned copy is written to
    ``staging_dir`` and retained until the replay succeeds, so an interrupted replay can resume
    where it stopped.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        table: str,
        staging_dir: str,
        slices: int = 1,
        rows_per_slice: int = 0,
    ) -> None:
        if slices < 1 or rows_per_slice < 0:
            raise ValueError(
                "A replay needs at least one slice, and no negative number of rows"
            )
        self._spark = spark
        self._data_dir = data_dir
        self._table = table
        self._schema = to_ddl(catalog.TABLES[table])
        self._source = Location.of(spark, catalog.get_table_path(data_dir, table))
        self._own_copy: Location | None = None
        self._copy = self._sliced_copy(
            Location.of(spark, staging_dir), slices, rows_per_slice
        )

    def __enter__(self) -> "Replay":
        return self

    def __exit__(self, exc_type: type | None, *exc_details: object) -> None:
        if self._own_copy and not exc_type:
            self._own_copy.discard()

    def stream(self) -> DataFrame:
        """Return a streaming DataFrame over the released slices."""
        if not self._copy:
            return catalog.stream(self._spark, self._data_dir, self._table)
        reader = self._spark.readStream.schema(self._schema)
        return reader.parquet((self._copy / "released").path, recursiveFileLookup=True)

    def release(self) -> Iterator[str]:
        """Release one slice to the stream per iteration and yield its path.

        A resumed replay first yields the last released slice again so its processing can finish.
        """
        if not self._copy:
            yield self._source.path
            return
        waiting_dir = self._copy / "waiting"
        released_dir = self._copy / "released"
        for name in released_dir.names()[-1:]:
            yield (released_dir / name).path
        for name in waiting_dir.names():
            if name.startswith("slice="):
                target = released_dir / name.removeprefix("slice=")
                (waiting_dir / name).move_to(target)
                yield target.path

    def _sliced_copy(
        self, root: Location, slices: int, rows_per_slice: int
    ) -> Location | None:
        """Get or create the staged copy, if needed. Later runs reuse the first run's split."""
        size = self._source.size()
        state_file = (
            root / f"{hashlib.sha256(self._source.path.encode()).hexdigest()}.json"
        )
        if not state_file.exists():
            copy_id = uuid.uuid4().hex if slices > 1 or rows_per_slice else None
            if copy_id:
                df = self._spark.read.schema(self._schema).parquet(self._source.path)
                sliced_df = (
                    _slice_by_count(df, rows_per_slice)
                    if rows_per_slice
                    else _slice_by_time(df, slices)
                )
                self._own_copy = _write_slices(
                    sliced_df, (root / copy_id).create_folder()
                )
            state_file.create_file(json.dumps({"copy": copy_id, "size": size}))
        state = json.loads(state_file.read_text())
        if not state["copy"]:
            return None
        if state["size"] != size:
            raise ValueError(
                f"{self._source.path} has changed; replay it into a new output folder"
            )
        return root / state["copy"]


def _slice_by_time(df: DataFrame, slices: int) -> DataFrame:
    df = df.withColumn("arrival", epoch_micros("arrived_at"))
    probabilities = [i / slices for i in range(1, slices)]
    bounds = sorted(
        set(map(int, df.approxQuantile("arrival", probabilities, 0.1 / slices)))
    ) or [0]
    lower_bounds = F.filter(F.lit(bounds), lambda bound: bound <= F.col("arrival"))
    return df.withColumn("slice", F.size(lower_bounds)).drop("arrival")


def _slice_by_count(df: DataFrame, rows_per_slice: int) -> DataFrame:
    """Assign fixed-size slices by arrival time. The first column (file identifier) breaks ties."""
    numbered_df = with_row_number(df, ["arrived_at", df.columns[0]])
    slice_index = F.expr(f"(position - 1) div {rows_per_slice}")
    return numbered_df.withColumn("slice", slice_index).drop("position")


def _write_slices(df: DataFrame, target: Location) -> Location:
    padded_df = df.withColumn("slice", F.format_string("%012d", "slice"))
    padded_df.write.parquet((target / "waiting").path, partitionBy="slice")
    (target / "released").create_folder()
    return target
