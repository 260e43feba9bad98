"""Consecutive row numbers for tables and groups too large to sort in a single task.

Rows are range-partitioned and sorted. A row's number is its index within its partition plus the
row count of all preceding partitions. The sorted rows are checkpointed because Spark resamples
the range boundaries in every job, which would invalidate the offsets.
"""

import operator
from bisect import bisect_right
from collections.abc import Iterable, Sequence
from functools import reduce
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tensortables.functions import arrays
from tensortables.operators.partitioning import find_hot_keys
from tensortables.sources.storage import truncate_lineage

# A single expression assigns keys to ranges, and it must stay small enough to compile.
MAX_RANGES = 256


class NumberedRows(NamedTuple):
    """A DataFrame with a row number column, and its row count."""

    rows: DataFrame
    size: int


def add_row_numbers(
    df: DataFrame, output_col: str, order_by: Sequence[str]
) -> NumberedRows:
    """Add zero-based row numbers as ``output_col``, in ascending order of a unique key."""
    sorted_df = _range_partition_and_sort(df, order_by)
    # Collects only one row per partition.
    partition_stats = sorted(_summarize_runs(sorted_df, ["_range"]).collect())
    starts = list(accumulate((stats.size for stats in partition_stats), initial=0))
    offsets = [0] * (partition_stats[-1]["_range"] + 1 if partition_stats else 0)
    for stats, start in zip(partition_stats, starts):
        offsets[stats["_range"]] = start - stats.first_serial
    row_number = F.col("_serial") + arrays.literal(offsets, "bigint")[F.col("_range")]
    return NumberedRows(
        sorted_df.select(*df.columns, row_number.alias(output_col)), starts[-1]
    )


def add_group_row_numbers(
    df: DataFrame, output_col: str, group_by: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add zero-based row numbers within each group as ``output_col``, in ascending order.

    The last ``order_by`` column must be unique within a group. Most groups use a window function;
    hot groups are too large for that and are sorted across multiple partitions.
    """
    hot_keys = find_hot_keys(df, group_by, order_by[-1])
    row_number = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    non_hot_df = df.filter(~hot_keys.match()).withColumn(
        output_col, row_number.cast("bigint") - 1
    )
    if not hot_keys:
        return non_hot_df
    return non_hot_df.unionByName(
        _number_hot_groups(df.filter(hot_keys.match()), output_col, group_by, order_by)
    )


def range_index(key: str, boundaries: Sequence[int]) -> Column:
    """Build a binary search expression counting the sorted integer ``boundaries`` <= the key."""

    def search(low: int, high: int) -> str:
        if low == high:
            return f"{low}L"
        mid = (low + high) // 2
        return f"if(`{key}` < {boundaries[mid]}L, {search(low, mid)}, {search(mid + 1, high)})"

    return F.expr(search(0, len(boundaries)))


def get_keys_at_positions(
    df: DataFrame, key: str, positions: Iterable[int]
) -> dict[int, int]:
    """Look up positions in the sorted distinct integer keys, skipping any that are out of bounds.

    Negative positions count from the end. Keys are counted per range, and only the ranges that
    contain a requested position are sorted.
    """
    quantiles = arrays.literal([n / MAX_RANGES for n in range(1, MAX_RANGES)])
    starts = sorted(set(df.agg(F.percentile_approx(key, quantiles)).first()[0] or ()))
    bucketed_df = df.select(key, range_index(key, starts).alias("range"))
    counts = dict(bucketed_df.distinct().groupBy("range").count().collect())
    offsets = list(
        accumulate((counts.get(n, 0) for n in range(len(starts) + 1)), initial=0)
    )
    index_by_pos = {
        pos: pos % offsets[-1] for pos in positions if -offsets[-1] <= pos < offsets[-1]
    }
    range_by_pos = {
        pos: bisect_right(offsets, index) - 1 for pos, index in index_by_pos.items()
    }
    target_ranges = sorted(set(range_by_pos.values()))
    if not target_ranges:
        return {}

    bounds = [-(2**63), *starts, 2**63]
    range_filters = (
        F.col(key).between(bounds[n], bounds[n + 1] - 1) for n in target_ranges
    )
    keys_df = df.select(key).filter(reduce(operator.or_, range_filters)).distinct()
    target_offsets = dict(
        zip(target_ranges, accumulate((counts[n] for n in target_ranges), initial=0))
    )
    rank_by_pos = {
        pos: index_by_pos[pos] - offsets[n] + target_offsets[n]
        for pos, n in range_by_pos.items()
    }
    ranked_df = add_row_numbers(keys_df, "rank", [key]).rows
    key_by_rank = dict(
        ranked_df.filter(F.col("rank").isin(*rank_by_pos.values()))
        .select("rank", key)
        .collect()
    )
    return {pos: key_by_rank[rank] for pos, rank in rank_by_pos.items()}


def _number_hot_groups(
    df: DataFrame, output_col: str, group_by: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    sorted_df = _range_partition_and_sort(df, [*group_by, *order_by])
    run_key = F.struct("_range", *group_by)
    running_count = F.sum("size").over(Window.partitionBy(*group_by).orderBy("_range"))
    offset = running_count - F.col("size") - F.col("first_serial")
    # Runs end at partition or hot group boundaries, so the task count bounds the broadcast size.
    offsets_df = _summarize_runs(sorted_df, ["_range", *group_by]).select(
        run_key.alias("_run"), offset.alias("_shift")
    )
    return sorted_df.join(F.broadcast(offsets_df), run_key == F.col("_run")).select(
        *df.columns, (F.col("_serial") + F.col("_shift")).alias(output_col)
    )


def _range_partition_and_sort(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Sort the rows and add a partition ID and a row ID that is consecutive per partition."""
    id_cols = {
        "_range": F.spark_partition_id(),
        "_serial": F.monotonically_increasing_id(),
    }
    return truncate_lineage(df.orderBy(*key).withColumns(id_cols))


def _summarize_runs(sorted_df: DataFrame, key: Sequence[str]) -> DataFrame:
    return sorted_df.groupBy(*key).agg(
        F.count("*").alias("size"), F.min("_serial").alias("first_serial")
    )
