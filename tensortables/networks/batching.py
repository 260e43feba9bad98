"""Strategies for splitting samples into batches. Each requires an integer ``key`` per sample.

Batch assignments are computed from the keys alone, so the sample data is not shuffled here.
"""

from collections.abc import Callable, Iterator, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tensortables.functions.draws import shuffle_key
from tensortables.functions.scalars import floor_divide
from tensortables.operators.numbering import MAX_RANGES, add_row_numbers, range_index

# A fixed number of rows, or a function that computes it from the total row count.
BatchSize = int | Callable[[int], int]


class BatchedRows(NamedTuple):
    """Training rows and the size of each batch, in training order.

    Each row has a ``batch`` ID and a ``slot`` hash that is uniformly distributed within the batch.
    Duplicate rows share a slot and are counted once; staging deduplicates them.
    """

    rows: DataFrame
    sizes: Mapping[int, int]


class _UniformBatchSizes(Mapping):
    """Sizes of consecutive batches, computed on demand instead of stored per batch."""

    def __init__(self, n_rows: int, size: int):
        self._starts = range(0, n_rows, size)

    def __len__(self) -> int:
        return len(self._starts)

    def __iter__(self) -> Iterator[int]:
        return iter(range(len(self)))

    def __getitem__(self, batch: int) -> int:
        if not 0 <= batch < len(self):
            raise KeyError(batch)
        return min(self._starts.step, self._starts.stop - self._starts[batch])


def assign_batches(
    rows: DataFrame, key: str, batch_size: int, seed: int, epoch: int
) -> DataFrame:
    """Return (key, batch, shuffled_batch) for rows with unique keys. Batch IDs start at 0.

    ``batch`` is assigned in ascending key order. ``shuffled_batch`` is assigned in an order that
    depends only on the seed, the epoch and the set of keys. Only the last batch may be partial.
    """
    _require_positive(batch_size)
    numbered_df = add_row_numbers(rows.select(key), "stored", [key]).rows
    shuffle_keyed_df = numbered_df.withColumn(
        "ticket", shuffle_key(seed, epoch, F.col(key))
    )
    return add_row_numbers(shuffle_keyed_df, "shuffled", ["ticket"]).rows.select(
        key,
        floor_divide(F.col("stored"), batch_size).alias("batch"),
        floor_divide(F.col("shuffled"), batch_size).alias("shuffled_batch"),
    )


def split_into(batch_count: int) -> BatchSize:
    """Return a batch size function that produces at most ``batch_count`` batches."""
    _require_positive(batch_count)
    return lambda n_rows: (n_rows + batch_count - 1) // batch_count


def batch_in_key_order(rows: DataFrame, key: str, batch_size: BatchSize) -> BatchedRows:
    """Split rows into consecutive batches in ascending key order; only the last may be partial."""
    keys_df, n_rows = add_row_numbers(rows.select(key).distinct(), "place", [key])
    size = batch_size(max(n_rows, 1)) if callable(batch_size) else batch_size
    _require_positive(size)
    sizes = _UniformBatchSizes(n_rows, size)
    row_number = F.col("place")
    if len(sizes) <= MAX_RANGES:
        boundaries = keys_df.filter(
            (row_number > 0) & (row_number % size == 0)
        ).collect()
        batched_df = rows.withColumn(
            "batch", range_index(key, sorted(row[key] for row in boundaries))
        )
    else:
        batched_df = rows.join(
            keys_df.select(key, floor_divide(row_number, size).alias("batch")), key
        )
    return BatchedRows(batched_df.withColumn("slot", _slot(key)), sizes)


def batch_in_shuffled_order(
    rows: DataFrame, key: str, batch_size: BatchSize, seed: int
) -> BatchedRows:
    """Split rows into fixed-size batches in a seeded pseudo-random order."""
    shuffle_keyed_df = rows.withColumn("ticket", shuffle_key(seed, 1, F.col(key)))
    return batch_in_key_order(shuffle_keyed_df, "ticket", batch_size)


def batch_randomly(
    rows: DataFrame, key: str, batch_count: int, seed: int
) -> BatchedRows:
    """Randomly assign rows to batches of roughly equal size, without sorting."""
    _require_positive(batch_count)
    return batch_by_value(
        rows, key, F.pmod(shuffle_key(seed, 1, F.col(key)), batch_count)
    )


def batch_by_value(rows: DataFrame, key: str, batch: Column) -> BatchedRows:
    """Create one batch per distinct value of a non-null integer expression, in ascending order."""
    batched_df = rows.withColumns({"batch": batch.cast("bigint"), "slot": _slot(key)})
    counts_df = batched_df.groupBy("batch").agg(F.count_distinct("slot"))
    return BatchedRows(batched_df, dict(sorted(counts_df.collect())))


def _slot(key: str) -> Column:
    # xxhash64 is collision-free on 64-bit integers.
    return F.xxhash64(F.col(key).cast("bigint"))


def _require_positive(value: int) -> None:
    if value < 1:
        raise ValueError(
            f"the size and number of batches must be at least 1, got {value}"
        )
