"""Read landing zone metric files as rows of ``file_path``, ``arrived_at`` and ``body``.

The ``json`` layout is the directory tree that nodes upload to, with one record per file. Listing
millions of small files is the ingestion bottleneck, so large fleets batch them in one of two
layouts: ``lines`` has one record per line, and ``bundles`` is Parquet with one file per row.

Spark's readers skip zero-byte files, so ``empty_files`` lists them separately.
"""

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from fleetgauge import policy
from fleetgauge.functions.times import to_utc_ntz, from_micros
from fleetgauge.sources.files import Location
from fleetgauge.sources.schemas import RAW_LOGS, TELEMETRY, to_ddl

LAYOUTS = ("json", "lines", "bundles")

_BINARY_FILE = "path string, modificationTime timestamp, length bigint, content binary"
# By default, a file stream skips files more than a week older than the latest one.
_UNLIMITED_FILE_AGE = "100000d"


def read_files(spark: SparkSession, path: str, layout: str = "json") -> DataFrame:
    """Read all files currently in the landing zone."""
    return _load(spark.read, path, layout).union(empty_files(spark, path, layout))


def empty_files(spark: SparkSession, path: str, layout: str = "json") -> DataFrame:
    """Return zero-byte ``json`` uploads. In other layouts, an empty file contains no uploads."""
    entries = Location.of(spark, path).empty_files() if layout == "json" else []
    if not entries:
        return spark.sql(
            "SELECT '' file_path, localtimestamp() arrived_at, '' body WHERE false"
        )
    files_df = spark.createDataFrame(entries, "file_path string, millis bigint")
    arrived_at = from_micros("millis * 1000").alias("arrived_at")
    return files_df.select("file_path", arrived_at, F.lit("").alias("body"))


def stream_reader(
    spark: SparkSession, files_per_trigger: int | None = None
) -> DataStreamReader:
    """Return a file stream reader that accepts files of any age."""
    reader = spark.readStream.option("maxFileAge", _UNLIMITED_FILE_AGE)
    return (
        reader.option("maxFilesPerTrigger", files_per_trigger)
        if files_per_trigger
        else reader
    )


def stream_files(
    spark: SparkSession,
    path: str,
    layout: str = "json",
    files_per_trigger: int = policy.FILES_PER_TRIGGER,
) -> DataFrame:
    """Stream files as they land, oldest first. ``files_per_trigger`` counts physical files."""
    return _load(stream_reader(spark, files_per_trigger), path, layout)


def stream_telemetry(
    spark: SparkSession, path: str, files_per_trigger: int = policy.FILES_PER_TRIGGER
) -> DataFrame:
    """Stream Parquet files of readings already parsed by an upstream loader."""
    reader = stream_reader(spark, files_per_trigger)
    return reader.schema(to_ddl(TELEMETRY)).parquet(path, recursiveFileLookup=True)


def with_file_id(files_df: DataFrame) -> DataFrame:
    """Add ``file_id``, a hash of the file path that is stable across loads."""
    return files_df.withColumn("file_id", F.xxhash64("file_path"))


def to_telemetry(parsed_df: DataFrame) -> DataFrame:
    """Add ``file_id`` to parsed records and select the telemetry columns."""
    return with_file_id(parsed_df).select(*TELEMETRY)


def _load(
    reader: DataFrameReader | DataStreamReader, path: str, layout: str
) -> DataFrame:
    if layout not in LAYOUTS:
        raise ValueError(f"Unknown layout {layout!r}; choose from {', '.join(LAYOUTS)}")
    reader = reader.option("recursiveFileLookup", True)
    if layout == "bundles":
        return reader.schema(to_ddl(RAW_LOGS)).parquet(path)
    binary_df = reader.format("binaryFile").schema(_BINARY_FILE).load(path)
    files_df = binary_df.select(
        F.col("path").alias("file_path"),
        to_utc_ntz("modificationTime").alias("arrived_at"),
        F.make_valid_utf8(F.col("content").cast("string")).alias("body"),
    )
    return _explode_lines(files_df) if layout == "lines" else files_df


def _explode_lines(files_df: DataFrame) -> DataFrame:
    """Return one row per non-blank line, with ``file_path`` set to ``<path>#<line number>``."""
    lines_df = files_df.select(
        "*", F.posexplode(F.split("body", "\n")).alias("index", "line")
    )
    return lines_df.filter(F.col("line").rlike(r"\S")).selectExpr(
        "concat(file_path, '#', index + 1) AS file_path", "arrived_at", "line AS body"
    )
