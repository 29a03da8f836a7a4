"""Run Python functions on executors over size-bounded batches of texts."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from importlib.util import find_spec
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

import fleetgauge
from fleetgauge.plans.scratch import new_scratch_path
from fleetgauge.sources.files import Location

BATCH_BYTES = 2**20

Batches = Iterator[pa.RecordBatch]

_ARROW_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

_prepared_applications: set[str] = set()


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow`` after preparing the workers to run this library."""
    prepare_workers(df.sparkSession)
    return df.mapInArrow(func, schema)


def map_texts(
    df: DataFrame,
    passthrough_cols: Sequence[Column],
    text: Column,
    func: Callable[[list[bytes]], Iterable[Sequence]],
    added_schema: str,
) -> DataFrame:
    """Return ``passthrough_cols`` followed by the ``added_schema`` columns computed by ``func``.

    ``func`` receives UTF-8 texts in batches of about ``BATCH_BYTES`` and returns one tuple of
    values per text. A text is never split across batches. ``text`` must not be null.
    """
    input_df = df.select(*passthrough_cols, text.cast("binary").alias("_utf8"))
    added_fields = StructType.fromDDL(added_schema).fields
    arrow_types = [to_arrow_type(field.dataType) for field in added_fields]
    schema = StructType([*input_df.schema.fields[:-1], *added_fields])

    def process_batches(batches: Batches) -> Batches:
        for batch in split_batches(batches):
            *passthrough_arrays, texts = batch.columns
            columns = zip(*func(texts.to_pylist()))
            added_arrays = [
                pa.array(values, dtype) for values, dtype in zip(columns, arrow_types)
            ]
            yield pa.RecordBatch.from_arrays(
                [*passthrough_arrays, *added_arrays], schema.names
            )

    prepare_workers(df.sparkSession)
    return input_df.mapInArrow(process_batches, schema)


def split_batches(batches: Batches) -> Batches:
    """Split batches so that each holds about ``BATCH_BYTES`` of text in its last column."""
    for batch in batches:
        sizes = pc.binary_length(batch.columns[-1]).to_numpy()
        _, starts = np.unique(
            (np.cumsum(sizes) - sizes) // BATCH_BYTES, return_index=True
        )
        for start, end in pairwise([*starts, len(batch)]):
            yield batch.slice(start, end - start)


def prepare_workers(spark: SparkSession) -> None:
    """Ensure that Python workers can import this library and receive small Arrow batches.

    By default a worker receives up to 64 MB per batch, and both the worker and the executor retain
    those buffers. A batch size already configured on the session is left unchanged.
    """
    if spark.conf.get(_ARROW_BYTES_SETTING, None) is None:
        spark.conf.set(_ARROW_BYTES_SETTING, 2 * BATCH_BYTES)
    sc = spark.sparkContext
    if sc.applicationId in _prepared_applications:
        return
    if not _executors_can_import(spark, fleetgauge.__name__):
        root = Path(fleetgauge.__file__).parent
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for file in sorted(root.rglob("*.py")):
                archive.writestr(
                    file.relative_to(root.parent).as_posix(), file.read_bytes()
                )
        target = Location.of(spark, f"{new_scratch_path(spark, 'library')}.zip")
        sc.addPyFile(target.create_file(buffer.getvalue()).path)
    _prepared_applications.add(sc.applicationId)


def _executors_can_import(spark: SparkSession, package: str) -> bool:
    def check_import(batches: Batches) -> Batches:
        for _ in batches:
            yield pa.record_batch({"found": [find_spec(package) is not None]})

    (result,) = (
        spark.range(1, numPartitions=1)
        .mapInArrow(check_import, "found boolean")
        .collect()
    )
    return result.found
