"""Parquet tables that can be updated while they are being read.

Overwriting Parquet in place exposes readers to a missing or partially written table, and a crash
can lose data. Instead, each write goes to a new directory and is committed by a small manifest that
lists the active directories::

    <table>/write=<version>-<attempt>/<partition>=<value>/part-*.parquet
    <table>/_manifests/<version>.json

Concurrent writers are not supported.
"""

import json
import logging
import time
import uuid
from collections import deque
from collections.abc import Callable, Collection, Iterable, Sequence
from dataclasses import asdict, dataclass, field
from functools import partial
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession

from fleetgauge.plans.skew import without
from fleetgauge.sources.files import Location
from fleetgauge.sources.schemas import Schema, to_ddl

# Retention period for replaced files, so that in-flight reads can finish.
READER_GRACE_SECONDS = 3600

# Streams append a few small files per trigger. Compact them after this many appends.
APPENDS_PER_FOLDER = 30

# The partition name Spark uses for null partition values.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

_MANIFESTS = "_manifests"
_UNPARTITIONED = "part"

_log = logging.getLogger(__name__)


class Delivery(NamedTuple):
    """The idempotency key of a write, such as a stream and its micro-batch ID.

    A table accepts each source's numbers once, in increasing order, so retries are safe.
    """

    source: str
    number: int = 0


def in_few_files(rows: DataFrame, partition: str | None) -> DataFrame:
    """Rebalance rows so that each partition is written to as few files as its size allows."""
    # Splitting a large partition across tasks requires adaptive query execution.
    if partition and rows.sparkSession.conf.get("spark.sql.adaptive.enabled") == "true":
        return rows.hint("rebalance", partition)
    return rows


def as_given(rows: DataFrame) -> DataFrame:
    """Return rows unchanged. Use as ``arrange`` when the input is already well partitioned."""
    return rows


@dataclass(frozen=True)
class _Manifest:
    version: int = 0
    folders: dict[str, list[str]] = field(default_factory=dict)
    delivered: dict[str, int] = field(default_factory=dict)
    notes: dict[str, Any] = field(default_factory=dict)
    schema: Schema = field(default_factory=dict)
    partition: str | None = None

    @classmethod
    def newest(cls, table_dir: Location) -> "_Manifest":
        manifest_dir = table_dir / _MANIFESTS
        names = [name for name in manifest_dir.names() if name.endswith(".json")]
        return (
            cls(**json.loads((manifest_dir / names[-1]).read_text()))
            if names
            else cls()
        )


class Table:
    """A snapshot of a table taken when it is opened, plus writes made through this instance.

    ``arrange`` repartitions and sorts rows before each write. It defaults to ``in_few_files``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema,
        partition: str | None = None,
        arrange: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        self.spark = spark
        self.schema = schema
        self.partition = partition
        self._home = Location.of(spark, path)
        self.path = self._home.path
        self._divider = partition or _UNPARTITIONED
        self._arrange = arrange or partial(in_few_files, partition=partition)
        self._manifest = _Manifest.newest(self._home)
        self._own: dict[str, Location] = {}
        self._retired: deque[tuple[float, Location]] = deque()
        self._appended: set[str] = set()

    @classmethod
    def published_at(cls, spark: SparkSession, path: str) -> "Table | None":
        """Open the table at ``path``, or return None if nothing has been committed there."""
        manifest = _Manifest.newest(Location.of(spark, path))
        return (
            cls(spark, path, manifest.schema, manifest.partition)
            if manifest.version
            else None
        )

    @property
    def version(self) -> int:
        """The number of committed writes; 0 if the table does not exist yet."""
        return self._manifest.version

    def note(self, name: str, default: Any) -> Any:
        """Return the latest committed metadata value for ``name``, or ``default`` if unset."""
        return self._manifest.notes.get(name, default)

    def last_number(self, source: str) -> int | None:
        """Return the last batch number committed from ``source``, if any."""
        return self._manifest.delivered.get(source)

    def has(self, delivery: Delivery) -> bool:
        """Return whether this batch, or a later one from the same source, has been committed."""
        last_committed = self.last_number(delivery.source)
        return last_committed is not None and last_committed >= delivery.number

    def partitions(self, changed_after: int = 0) -> list[str]:
        """List partition names, optionally only those written after version ``changed_after``."""
        return sorted(
            name
            for name, folders in self._manifest.folders.items()
            if _parse_version(folders[-1]) > changed_after
        )

    def writes_in(self, partition: str) -> int:
        """Return the number of active write directories for a partition."""
        return len(self._manifest.folders.get(partition, ()))

    def partitions_of(self, rows: DataFrame) -> list[str]:
        """Return the names of the partitions that ``rows`` belong to."""
        name = f"coalesce(string({self.partition}), '{NULL_PARTITION}')"
        return sorted(name for (name,) in rows.selectExpr(name).distinct().collect())

    def superseded_folders(self) -> list[str]:
        """List unreferenced directories from earlier runs for the table's owner to clean up."""
        active = set().union(*self._manifest.folders.values())
        folders = [
            name.removeprefix("write=")
            for name in self._home.names()
            if "write=" in name
        ]
        return [
            f"{self.path}/write={folder}"
            for folder in folders
            if folder not in active and _parse_version(folder) <= self.version
        ]

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read the table, or only the given partitions. A table with no commits is empty."""
        folders = self._manifest.folders
        if partitions is not None:
            folders = {name: folders[name] for name in partitions if name in folders}
        return self._read(folders)

    def read_beside(self, rows: DataFrame) -> DataFrame:
        """Read only the partitions that ``rows`` belong to."""
        return self.read(
            self.partitions_of(rows) if self.partition and self.version else None
        )

    def absent(self, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return rows whose keys are not in the table. The keys must determine the partition."""
        return without(rows, self.read_beside(rows), keys) if self.version else rows

    def append(
        self,
        rows: DataFrame,
        delivery: Delivery | None = None,
        cleared: Collection[str] = (),
        **metadata: object,
    ) -> None:
        """Append rows after truncating the partitions in ``cleared``.

        ``metadata`` holds small values, such as the max ID, that are committed with the rows.
        """
        if folder := self._write(rows, delivery, cleared, **metadata):
            self._appended.add(folder)
            self._gather_appends()

    def replace(
        self, rows: DataFrame, delivery: Delivery | None = None, **metadata: object
    ) -> None:
        """Overwrite the entire table with ``rows``."""
        self._write(rows, delivery, cleared=self.partitions(), **metadata)

    def replace_partitions(
        self,
        rows: DataFrame,
        delivery: Delivery | None = None,
        cleared: Collection[str] = (),
        **metadata: object,
    ) -> None:
        """Overwrite the partitions that ``rows`` belong to, and truncate those in ``cleared``.

        An unpartitioned table counts as one partition and is overwritten unless ``rows`` is empty.
        """
        self._write(rows, delivery, cleared, kept=slice(0), **metadata)

    def upsert(
        self, rows: DataFrame, keys: Sequence[str], delivery: Delivery | None = None
    ) -> None:
        """Insert or replace rows by key. The keys must determine the partition."""
        unchanged_df = without(self.read_beside(rows), rows, keys)
        self.replace_partitions(
            unchanged_df.unionByName(rows.select(*self.schema)), delivery
        )

    def _read(self, folders: dict[str, list[str]]) -> DataFrame:
        paths = [
            f"{self.path}/write={folder}/{self._divider}={name}"
            for name in folders
            for folder in folders[name]
        ]
        if not paths:
            nulls = [
                f"CAST(NULL AS {dtype}) AS `{name}`"
                for name, dtype in self.schema.items()
            ]
            return self.spark.sql(f"SELECT {', '.join(nulls)} WHERE false")
        read_schema = to_ddl(
            {"write": "string", self._divider: "string", **self.schema}
        )
        reader = self.spark.read.schema(read_schema).option("basePath", self.path)
        return reader.parquet(*paths).selectExpr(*[f"`{name}`" for name in self.schema])

    def _write(
        self,
        rows: DataFrame,
        delivery: Delivery | None = None,
        cleared: Collection[str] = (),
        kept: slice = slice(None),
        **metadata: object,
    ) -> str | None:
        """Write and commit rows. Affected partitions retain the ``kept`` slice of prior writes."""
        if delivery and self.has(delivery):
            return None
        folder = f"{self.version + 1:010d}-{uuid.uuid4().hex[:8]}"
        target = (self._home / f"write={folder}").create_folder()
        columns = [
            f"CAST(`{name}` AS {dtype}) AS `{name}`"
            for name, dtype in self.schema.items()
        ]
        if not self.partition:
            columns.append(f"'all' AS {_UNPARTITIONED}")
        writer = self._arrange(rows.selectExpr(*columns)).write
        writer.parquet(target.path, mode="append", partitionBy=self._divider)

        written_partitions = [
            name.partition("=")[2] for name in target.names() if "=" in name
        ]
        folders = {
            name: old
            for name, old in self._manifest.folders.items()
            if name not in cleared
        }
        folders |= {
            name: [*folders.get(name, [])[kept], folder] for name in written_partitions
        }
        if folders == self._manifest.folders:
            target.discard()
            return None
        self._own[folder] = target
        batch_ids = self._manifest.delivered | dict([delivery] if delivery else [])
        metadata = self._manifest.notes | metadata
        self._publish(
            _Manifest(
                self.version + 1,
                folders,
                batch_ids,
                metadata,
                self.schema,
                self.partition,
            )
        )
        return folder

    def _publish(self, manifest: _Manifest) -> None:
        name = f"{manifest.version:010d}.json"
        self._own[name] = (self._home / _MANIFESTS / name).create_file(
            json.dumps(asdict(manifest))
        )
        self._manifest = manifest
        _log.info("Published version %d of %s", manifest.version, self.path)
        self._retire_all_but({name}.union(*manifest.folders.values()))

    def _retire_all_but(self, active: set[str]) -> None:
        """Delete files this instance wrote once they are unreferenced for the grace period."""
        now = time.monotonic()
        self._appended &= active
        self._retired.extend(
            (now, self._own.pop(name)) for name in self._own.keys() - active
        )
        while self._retired and now - self._retired[0][0] >= READER_GRACE_SECONDS:
            self._retired.popleft()[1].discard()

    def _gather_appends(self) -> None:
        """Compact each partition's recent appends into one directory. No row is compacted twice."""
        to_compact = {
            name: folders[-APPENDS_PER_FOLDER:]
            for name, folders in self._manifest.folders.items()
            if len(self._appended.intersection(folders)) >= APPENDS_PER_FOLDER
        }
        if to_compact:
            self._write(self._read(to_compact), kept=slice(-APPENDS_PER_FOLDER))


def _parse_version(folder: str) -> int:
    return int(folder.partition("-")[0])
