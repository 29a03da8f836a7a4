"""Column expressions shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SCAN_BLOCK = 256


def text_or_empty(df: DataFrame, column: str) -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return F.coalesce(df[column].cast("string"), F.lit(""))


def row_key(identifier: Column, *content: Column) -> Column:
    """Build a composite key from an id and a content hash.

    Only duplicate rows share a key, even when ids are null or not unique.
    """
    return F.struct(identifier.alias("id"), F.xxhash64(*content).alias("content"))


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once per row.

    The optimizer may otherwise inline a column into a lambda and re-evaluate it for every element.
    """
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def expand_struct(struct: Column) -> Column:
    """Expand an expensive struct into columns so that downstream filters do not re-evaluate it."""
    return F.inline(F.array(struct))


def index_range(count: Column) -> Column:
    """Return an array of the integers from 0 (inclusive) to ``count`` (exclusive)."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array())


def prefix_sums(numbers: Column) -> Column:
    """Return the inclusive prefix sums of an integer array.

    Each append copies the array, so long arrays are summed in blocks.
    """

    def scan_block(values: Column, index: Column) -> Column:
        return _prefix_sums_from_zero(
            F.slice(values, index * _SCAN_BLOCK + 1, _SCAN_BLOCK)
        )

    def scan_all_blocks(values: Column) -> Column:
        num_blocks = F.ceil(F.size(values) / _SCAN_BLOCK).cast("int")
        return F.transform(
            index_range(num_blocks), lambda index: scan_block(values, index)
        )

    def add_offset(sums: Column, offset: Column) -> Column:
        return F.transform(F.slice(sums, 2, _SCAN_BLOCK), lambda total: total + offset)

    def merge_blocks(blocks: Column) -> Column:
        offsets = _prefix_sums_from_zero(
            F.transform(blocks, lambda block: F.element_at(block, -1))
        )
        return F.flatten(
            F.zip_with(blocks, F.slice(offsets, 1, F.size(blocks)), add_offset)
        )

    return let(let(numbers, scan_all_blocks), merge_blocks)


def _prefix_sums_from_zero(numbers: Column) -> Column:
    return F.aggregate(
        numbers,
        F.array(F.lit(0)).cast("array<int>"),
        lambda acc, x: F.concat(acc, F.array(F.element_at(acc, -1) + x)),
    )
