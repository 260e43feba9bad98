"""Partition sizing, hot key detection and salting to balance tasks on skewed data."""

import logging
import math
from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tensortables.sources.storage import is_underpartitioned, setting

# Hot keys are detected from a deterministic pseudo-random sample, which affects only partitioning,
# never results. Keys with very few sampled rows are not worth salting.
_SAMPLE_ONE_IN = 16
_MIN_SAMPLE_ROWS = 8

# A key is hot if it accounts for more than this fraction of an average task's workload.
_HOT_KEY_TASK_FRACTION = 0.5

# Grouping a fixed-rate sample by a nearly unique key would produce one group per row. For such
# keys, sample this many rows per task regardless of table size.
_PROBE_ROWS_PER_TASK = 64

_log = logging.getLogger(__name__)


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def fixed_partitions(spark: SparkSession, tasks: int) -> Iterator[None]:
    """Temporarily set the shuffle partition count to ``tasks``, with at least one per core.

    AQE coalescing is disabled because it uses compressed size, a poor estimate of the memory that
    grouped rows need. This is a no-op if ``tasks <= 1``. The settings are session-wide, so do not
    run other queries concurrently.
    """
    if tasks <= 1:
        yield
        return
    tasks = max(tasks, spark.sparkContext.defaultParallelism)
    with (
        setting(spark, "spark.sql.shuffle.partitions", str(tasks)),
        setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"),
    ):
        yield


def repartition_if_small(rows: DataFrame, source_df: DataFrame) -> DataFrame:
    """Repartition across all cores before expensive work if the source is underpartitioned.

    Spark sizes partitions by bytes, so a small scan would leave most cores idle. If the source
    already has a partition per core, ``rows`` is returned unchanged, without a shuffle.
    """
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(num_cores) if is_underpartitioned(source_df) else rows


@dataclass(frozen=True)
class HotKeys:
    """Hashes of skewed key values, grouped by the number of salt buckets each needs.

    Each hot key accounts for over half a task's workload, so the number of hot keys is bounded by
    a small multiple of the shuffle partition count, regardless of the data.
    """

    key: Sequence[str]
    hashes_by_parts: Mapping[int, Sequence[int]]

    def __bool__(self) -> bool:
        return bool(self.hashes_by_parts)

    def match(self) -> Column:
        """Return a non-null boolean column that is true for rows with a hot key."""
        return self._parts() > 1

    def split(self, rows: DataFrame, salt_col: str, row_key: str) -> DataFrame:
        """Add ``salt_col``, hashing ``row_key`` to spread each hot key over its salt buckets."""
        return rows.withColumn(
            salt_col, F.pmod(F.hash(F.lit(salt_col), row_key), self._parts())
        )

    def replicate(self, rows: DataFrame, salt_col: str) -> DataFrame:
        """Add ``salt_col``, replicating each hot key's rows once per salt bucket."""
        return rows.withColumn(
            salt_col, F.explode(F.sequence(F.lit(0), self._parts() - 1))
        )

    def _parts(self) -> Column:
        columns = ", ".join(f"`{column}`" for column in self.key)
        cases = "".join(
            f"WHEN xxhash64({columns}) IN ({', '.join(f'{h}L' for h in hashes)}) THEN {num_buckets} "
            for num_buckets, hashes in self.hashes_by_parts.items()
        )
        return F.expr(f"CASE {cases}ELSE 1 END") if cases else F.lit(1)


def find_hot_keys(rows: DataFrame, key: Sequence[str], row_key: str) -> HotKeys:
    """Detect hot keys by sampled row count. ``row_key`` distinguishes rows that share a key."""
    counts_df = (
        _sample_key_hashes(rows, key, row_key)
        .groupBy("hash")
        .agg(F.count("*").alias("rows"))
    )
    return _build_hot_keys(key, _collect_heavy_hitters(counts_df, F.col("rows")))


def drop_copies_in_ranges(
    rows: DataFrame, key: str, drop_copies: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Range-partition and deduplicate with ``drop_copies``, which keeps at most one row per key.

    A later sort by the key then needs no extra shuffle. Hot keys are also deduplicated before
    repartitioning so that no single task receives all of their duplicates.
    """
    key_hash = F.xxhash64(key)
    if hot_hashes := _probe_hot_values(rows.select(key_hash)):
        is_hot = key_hash.isin(hot_hashes)
        rows = rows.filter(~is_hot).unionByName(drop_copies(rows.filter(is_hot)))
    return drop_copies(rows.repartitionByRange(key))


def find_hot_pairs(
    left: DataFrame, right: DataFrame, key: Sequence[str], left_key: str, right_key: str
) -> tuple[HotKeys, HotKeys]:
    """Detect the keys of a many-to-many join that have too many input or output rows.

    Return the keys to salt on the left and on the right. Each key is salted on the side where it
    has more rows.
    """
    counts_df = _sample_join_sizes(left, right, key, left_key, right_key)
    heavy_hitters = _collect_heavy_hitters(counts_df, F.col("rows"), F.col("pairs"))
    return (
        _build_hot_keys(key, [row for row in heavy_hitters if row.split_left]),
        _build_hot_keys(key, [row for row in heavy_hitters if not row.split_left]),
    )


def estimate_join_rows(
    left: DataFrame, right: DataFrame, key: Sequence[str], left_key: str, right_key: str
) -> float:
    """Estimate a many-to-many join's output rows plus each key's input rows on its larger side."""
    counts_df = _sample_join_sizes(left, right, key, left_key, right_key)
    rows, pairs = counts_df.agg(F.sum("rows"), F.sum("pairs")).first()
    return (rows or 0) * _SAMPLE_ONE_IN + (pairs or 0) * _SAMPLE_ONE_IN**2


def _probe_hot_values(hashes_df: DataFrame) -> list[int]:
    """Sample a single-column DataFrame and return its hot values."""
    tasks = shuffle_partitions(hashes_df.sparkSession)
    fraction = min(1.0, _PROBE_ROWS_PER_TASK * tasks / max(hashes_df.count(), 1))
    sample = hashes_df.sample(fraction=fraction, seed=0).toArrow().column(0)
    values, counts = np.unique(sample.to_numpy(), return_counts=True)
    return values[
        counts > max(_MIN_SAMPLE_ROWS, _HOT_KEY_TASK_FRACTION * len(sample) / tasks)
    ].tolist()


def _sample_join_sizes(
    left: DataFrame, right: DataFrame, key: Sequence[str], left_key: str, right_key: str
) -> DataFrame:
    sample_df = _sample_key_hashes(left, key, left_key).withColumn(
        "is_left", F.lit(True)
    )
    sample_df = sample_df.union(
        _sample_key_hashes(right, key, right_key).withColumn("is_left", F.lit(False))
    )
    left_count = F.count_if("is_left")
    right_count = F.count_if(~F.col("is_left"))
    return sample_df.groupBy("hash").agg(
        F.greatest(left_count, right_count).alias("rows"),
        (left_count.cast("double") * right_count).alias("pairs"),
        (left_count >= right_count).alias("split_left"),
    )


def _sample_key_hashes(rows: DataFrame, key: Sequence[str], row_key: str) -> DataFrame:
    # This predicate depends only on key columns, so it is pushed down below any deduplication.
    in_sample = F.xxhash64(row_key, *key) < 2**64 // _SAMPLE_ONE_IN - 2**63
    return rows.filter(in_sample).select(F.xxhash64(*key).alias("hash"))


def _collect_heavy_hitters(counts_df: DataFrame, *metrics: Column) -> list[Row]:
    """Collect the keys that are hot by any metric, with the number of salt buckets each needs."""
    fractions = [
        F.try_divide(metric, counts_df.agg(F.sum(metric)).scalar())
        for metric in metrics
    ]
    num_buckets = (
        F.greatest(F.lit(0.0), *fractions)
        * shuffle_partitions(counts_df.sparkSession)
        / _HOT_KEY_TASK_FRACTION
    )
    candidates_df = counts_df.filter(F.col("rows") >= _MIN_SAMPLE_ROWS)
    return candidates_df.withColumn("parts", num_buckets).filter("parts > 1").collect()


def _build_hot_keys(key: Sequence[str], heavy_hitters: Sequence[Row]) -> HotKeys:
    # Salt buckets are hash-partitioned, so doubling their number evens out collisions. Rounding up
    # to a power of two keeps the number of IN lists small.
    hashes_by_parts = defaultdict(list)
    for row in heavy_hitters:
        hashes_by_parts[2 ** math.ceil(math.log2(2 * row.parts))].append(row.hash)
    _log.info("found %d hot values of %s", len(heavy_hitters), ", ".join(key))
    return HotKeys(tuple(key), dict(hashes_by_parts))
