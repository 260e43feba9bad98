"""Index joins that handle data skew by salting hot keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tensortables.operators.partitioning import HotKeys, find_hot_keys, find_hot_pairs

# A summary holds a few numbers per key, so this limits a broadcast to a few megabytes.
MAX_BROADCAST_ROWS = 100_000


def lookup_join(
    rows: DataFrame, table: DataFrame, on: Sequence[str], row_key: str
) -> DataFrame:
    """Left-join a lookup table with unique join keys, salting any hot keys.

    ``row_key`` distinguishes rows that share a join key.
    """
    return salted_join(rows, table, find_hot_keys(rows, on, row_key), row_key, "left")


def salted_join(
    rows: DataFrame, table: DataFrame, hot_keys: HotKeys, row_key: str, how: str
) -> DataFrame:
    """Join on ``hot_keys.key``, salting hot keys across tasks. Inner and left joins only."""
    _require_same_types(rows, table, hot_keys.key)
    if not hot_keys:
        return rows.join(table, list(hot_keys.key), how)
    rows = hot_keys.split(rows, "_salt", row_key)
    table = hot_keys.replicate(table, "_salt")
    return rows.join(table, [*hot_keys.key, "_salt"], how).drop("_salt")


def many_to_many_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    left_key: str,
    right_key: str,
    num_partitions: int = 1,
    drop_copies: bool = False,
) -> DataFrame:
    """Inner-join two DataFrames that may have hot keys on either or both sides.

    Spark sizes partitions by join input, so increase ``num_partitions`` if the output is much
    larger. With ``drop_copies``, each side is deduplicated on ``on`` plus its own row key.
    """
    _require_same_types(left, right, on)
    hot_left, hot_right = find_hot_pairs(left, right, on, left_key, right_key)
    salt_cols = []
    if hot_left:
        left = hot_left.split(left, "_left", left_key)
        right = hot_left.replicate(right, "_left")
        salt_cols.append("_left")
    if hot_right:
        right = hot_right.split(right, "_right", right_key)
        left = hot_right.replicate(left, "_right")
        salt_cols.append("_right")
    join_keys = [*on, *salt_cols]
    if num_partitions > 1:
        num_partitions = max(
            num_partitions, left.sparkSession.sparkContext.defaultParallelism
        )
        left = left.repartition(num_partitions, *join_keys)
        right = right.repartition(num_partitions, *join_keys)
    if drop_copies:
        left = left.dropDuplicates([*join_keys, left_key])
        right = right.dropDuplicates([*join_keys, right_key])
    return left.join(right, join_keys).drop(*salt_cols)


def join_group_summary(
    rows: DataFrame, summary: DataFrame, on: Sequence[str], row_key: str
) -> DataFrame:
    """Left-join per-group aggregates, using a broadcast join if small and a salted join if not."""
    arrow_table = summary.limit(MAX_BROADCAST_ROWS + 1).toArrow()
    if arrow_table.num_rows > MAX_BROADCAST_ROWS:
        return lookup_join(rows, summary, on, row_key)
    broadcast_df = rows.sparkSession.createDataFrame(arrow_table, summary.schema)
    return rows.join(F.broadcast(broadcast_df), list(on), "left")


def _require_same_types(left: DataFrame, right: DataFrame, on: Sequence[str]) -> None:
    # Hot keys are matched by hash, and equal numbers of different types hash differently.
    left_types = dict(left.dtypes)
    right_types = dict(right.dtypes)
    for column in on:
        if left_types[column] != right_types[column]:
            raise TypeError(
                f"join column {column!r} must have the same type on both sides"
            )
