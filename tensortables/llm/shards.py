"""Aggregate tables sharded by a 64-bit key, and lookup joins against them.

An n-gram model has about one entry per corpus token, so one Spark row per entry would take several
times the size of the corpus. Instead, entries for the same shard are packed into rows as arrays.
Spark still partitions, shuffles, groups and stores those rows.

There are no hot keys. Each input block pre-aggregates by key before the shuffle and deduplicates
its lookup keys, so even the most frequent word reaches its shard only once per block.

Tables are stored in buckets of a few shards, one bucket per task. A join reads those buckets in
place and shuffles only the lookup requests and responses.

Every task consumes all its input before emitting output; see ``spooling`` for the reason. Grouped
operations receive all of a task's groups in one call, and other operations spool their output.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tensortables.functions import arrays
from tensortables.functions.spooling import spool_output
from tensortables.llm import segments, words
from tensortables.sources.storage import (
    Store,
    find_bucket_keys,
    read_buckets,
    write_buckets,
)

SCHEMA = "shard int, size int, keys binary, small binary, values binary"
_REQUEST_SCHEMA = "table int, shard int, block int, keys binary"
_RESPONSE_SCHEMA = "table int, shard int, block int, small binary, values binary"

# Most values are small counts, so each is encoded as one byte in ``small``. This sentinel means the
# actual value is the next double in ``values``.
_OVERFLOW_SENTINEL = 255

_ENTRIES_PER_BLOCK = 1 << 20
_ENTRIES_PER_ROW = 512
# Shards are replicated when the number of blocks per pass exceeds this limit or the shard count.
_MAX_BLOCKS_PER_COPY = 1 << 20
_MIN_BLOCKS_PER_PASS = 24
_GROUPS_PER_TASK = 4


class Entries(NamedTuple):
    """Two matrices with one row per entry: the hashes of its composite key, and its values."""

    keys: np.ndarray
    values: np.ndarray


@dataclass(frozen=True)
class ShardedTable:
    """Distinct keys with ``width`` values each, range-partitioned into shards by key hash.

    Shards are assigned round-robin to the keys in ``buckets``. Stored rows have a ``bucket`` column.
    """

    rows: DataFrame
    n_shards: int
    width: int
    buckets: tuple[int, ...] = ()

    def stored(self, path: str) -> "ShardedTable":
        """Write the bucketed table to a new path and return a table backed by the written files."""
        rows = self.rows.withColumn("bucket", _bucket_of(F.col("shard"), self.buckets))
        return replace(self, rows=write_buckets(rows, path, len(self.buckets)))

    def mapped(
        self, transform: Callable[[Entries], Entries], width: int
    ) -> "ShardedTable":
        """Map the entries without a shuffle. ``transform`` must preserve each key's ``fold`` hash."""
        n_shards = self.n_shards

        def transform_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for entries in map(transform, unpack_all(batches)):
                yield _pack_entries(entries, fold(entries.keys), n_shards)

        return replace(
            self,
            rows=self.rows.mapInArrow(spool_output(transform_batches), SCHEMA),
            width=width,
        )

    def partial_sums(self, transform: Callable[[Entries], Entries]) -> DataFrame:
        """Map the entries to new keys and values, and compute partial sums by key."""
        return partial_sums(
            self.rows, lambda rows: map(transform, unpack_all(rows)), self.n_shards
        )


def fold(keys: np.ndarray) -> np.ndarray:
    """Combine each row of hashes into a key hash. A single hash is unchanged; an empty row is 0."""
    return (
        reduce(words.combine, keys.T)
        if keys.shape[1]
        else np.zeros(len(keys), np.uint64)
    )


def plan_buckets(spark: SparkSession, n_shards: int) -> tuple[int, ...]:
    """Return the bucket keys for ``n_shards`` shards. Tables that are joined should share them."""
    return find_bucket_keys(spark, _task_count(spark, n_shards))


def partial_sums(
    source: DataFrame,
    extract_entries: Callable[[Iterator[pa.RecordBatch]], Iterable[Entries]],
    n_shards: int,
) -> DataFrame:
    """Apply ``extract_entries`` to the source batches and sum the entries by key in each block."""

    def pre_aggregate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pack_summed(block, n_shards)
            for block in _rebatch_entries(extract_entries(batches))
        )

    return source.mapInArrow(spool_output(pre_aggregate), SCHEMA)


def merge(
    sums: DataFrame,
    n_shards: int,
    buckets: tuple[int, ...],
    width: int,
    finalize: Callable[[np.ndarray], np.ndarray] = np.asarray,
) -> ShardedTable:
    """Merge partial sums per shard, then apply ``finalize`` to get ``width`` values per key."""

    def merge_shard(shard: pa.Table) -> pa.Table:
        acc = []
        for block in _rebatch_entries(unpack_all(shard.to_batches())):
            key_hashes, entries = _sum_by_key(_concat_entries([*acc, block]))
            acc = [entries]
        return pa.table(
            _pack_entries(
                Entries(entries.keys, finalize(entries.values)), key_hashes, n_shards
            )
        )

    grouped = _group_into_tasks(sums, "shard", n_shards, buckets)
    merged = grouped.applyInArrow(
        lambda partition: _apply_per_group(merge_shard, partition), SCHEMA
    )
    return ShardedTable(merged, n_shards, width, buckets)


def join(
    rows: DataFrame,
    n_blocks: int,
    tables: Sequence[ShardedTable],
    prepare_block: Callable[
        [pa.Table], tuple[list[np.ndarray], Callable[..., pa.Table]]
    ],
    schema: StructType | str,
    store: Store,
    passes: int,
    block_buckets: tuple[int, ...] = (),
) -> DataFrame:
    """Look up each block's keys in the sharded tables and build output rows from the results.

    ``rows`` must have an integer ``block`` column. Given a block, ``prepare_block`` returns an array
    of key hashes per table and a callback that takes a matrix of looked-up values per table. Missing
    keys yield zeros. Blocks are processed in up to ``passes`` sequential jobs. Each job rereads the
    rows and tables but needs only its share of the shuffle space. If the blocks are the shards of a
    stored table, pass its buckets as ``block_buckets`` to avoid shuffling them.
    """
    passes = min(passes, math.ceil(n_blocks / _MIN_BLOCKS_PER_PASS))
    shard_counts, widths = zip(*((table.n_shards, table.width) for table in tables))
    n_replicas = math.ceil(n_blocks / passes / min(_MAX_BLOCKS_PER_COPY, *shard_counts))
    shard_group_expr = f"shard * {n_replicas} + copy"
    n_shard_groups = max(shard_counts) * n_replicas
    index_in_pass_expr = f"block div {passes}"
    blocks_per_pass = math.ceil(n_blocks / passes)
    block_group_expr = "block" if block_buckets else index_in_pass_expr
    # Shards must be shuffled if they are replicated or the tables are bucketed differently.
    can_reuse_buckets = (
        n_replicas == 1 and len({table.buckets for table in tables}) == 1
    )
    shard_buckets = tables[0].buckets if can_reuse_buckets else ()
    tagged_tables = (
        table.rows.withColumn("table", F.lit(i)) for i, table in enumerate(tables)
    )
    shard_rows = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), tagged_tables
    ).withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(n_replicas - 1))))

    def build_block_requests(block: pa.Table) -> pa.Table:
        return _build_requests(
            block["block"][0].as_py(), prepare_block(block)[0], shard_counts
        )

    def serve_requests(requests: pa.Table, shard: pa.Table) -> pa.Table:
        responses = []
        for table_index, width in enumerate(widths):
            table_requests, table_shard = _filter_equal(
                requests, "table", table_index
            ), _filter_equal(shard, "table", table_index)
            routing_cols = {
                name: table_requests[name] for name in ("table", "shard", "block")
            }
            responses.append(
                pa.table(
                    routing_cols | _look_up(table_requests["keys"], table_shard, width)
                )
            )
        return pa.concat_tables(responses)

    def finalize_block(block: pa.Table, answers: pa.Table) -> pa.Table:
        keys, build_output = prepare_block(block)
        return build_output(*_scatter_responses(keys, answers, widths))

    def group_by_block(df: DataFrame) -> GroupedData:
        return _group_into_tasks(df, block_group_expr, blocks_per_pass, block_buckets)

    def group_by_shard(df: DataFrame) -> GroupedData:
        return _group_into_tasks(df, shard_group_expr, n_shard_groups, shard_buckets)

    def is_in_pass(pass_index: int) -> Column:
        if block_buckets:
            return F.col("bucket").isin(*block_buckets[pass_index::passes])
        return F.col("block") % passes == pass_index

    def run_pass(pass_index: int) -> DataFrame:
        blocks = group_by_block(rows.filter(is_in_pass(pass_index)))
        requests = blocks.applyInArrow(
            lambda partition: _apply_per_group(build_block_requests, partition),
            _REQUEST_SCHEMA,
        )
        requests = requests.withColumn(
            "copy", F.expr(f"int({index_in_pass_expr} % {n_replicas})")
        )
        cogrouped = group_by_shard(requests).cogroup(group_by_shard(shard_rows))
        responses = cogrouped.applyInArrow(
            lambda left, right: _apply_per_group(serve_requests, left, right),
            _RESPONSE_SCHEMA,
        )
        cogrouped = blocks.cogroup(group_by_block(responses))
        return store(
            cogrouped.applyInArrow(
                lambda left, right: _apply_per_group(finalize_block, left, right),
                schema,
            )
        )

    return reduce(DataFrame.union, map(run_pass, range(passes)))


def pack_summed(entries: Entries, n_shards: int) -> pa.RecordBatch:
    """Sum the entries by key and pack them into rows of partial sums."""
    key_hashes, entries = _sum_by_key(entries)
    return _pack_entries(entries, key_hashes, n_shards)


def unpack(rows: pa.RecordBatch | pa.Table) -> Entries:
    """Decode the entries from one or more packed rows."""
    size = rows["size"].to_numpy().sum()
    keys, _ = segments.from_binary_array(rows["keys"], np.uint64)
    return Entries(keys.reshape(size, -1), decode_values(rows).reshape(size, -1))


def decode_values(rows: pa.RecordBatch | pa.Table) -> np.ndarray:
    """Decode the values of all rows into a flat array."""
    small, _ = segments.from_binary_array(rows["small"], np.uint8)
    values = small.astype(np.float64)
    values[np.flatnonzero(small == _OVERFLOW_SENTINEL)], _ = segments.from_binary_array(
        rows["values"], float
    )
    return values


def read(
    spark: SparkSession,
    path: str,
    n_shards: int,
    width: int,
    buckets: tuple[int, ...] = (),
) -> ShardedTable:
    """Read a stored table. Also supports unbucketed tables and those storing only doubles."""
    if buckets:
        rows = read_buckets(spark, path, f"{SCHEMA}, bucket bigint", len(buckets))
        return ShardedTable(rows, n_shards, width, buckets)
    rows = spark.read.parquet(path)
    if "small" not in rows.columns:
        sentinels_hex = F.repeat(
            F.lit(f"{_OVERFLOW_SENTINEL:x}"), F.col("size") * width
        )
        rows = rows.select(
            "shard", "size", "keys", F.unhex(sentinels_hex).alias("small"), "values"
        )
    return ShardedTable(rows, n_shards, width)


def unpack_all(batches: Iterable[pa.RecordBatch]) -> Iterator[Entries]:
    """Yield the entries of all rows in chunks of bounded size."""
    for batch in batches:
        for row_slice in segments.chunk_by_size(
            batch["size"].to_numpy(), _ENTRIES_PER_BLOCK // 16
        ):
            yield unpack(batch[row_slice])


def _group_into_tasks(
    rows: DataFrame, group_expr: str, n_groups: int, buckets: tuple[int, ...] = ()
) -> GroupedData:
    """Combine a few groups into one Spark group per task. ``group_expr`` gives 0-based group ids.

    If ``buckets`` is given, group by bucket. Rows already stored in those buckets are not shuffled.
    """
    group_id = F.expr(group_expr).cast("int")
    if buckets:
        if "bucket" not in rows.columns:
            rows = rows.withColumn("bucket", _bucket_of(group_id, buckets))
            rows = rows.repartition(len(buckets), "bucket")
        return rows.withColumn("_group", group_id).groupBy("bucket")
    n_tasks = _task_count(rows.sparkSession, n_groups)
    tagged_rows = rows.withColumns({"_group": group_id, "_task": group_id % n_tasks})
    return tagged_rows.repartitionById(n_tasks, "_task").groupBy("_task")


def _task_count(spark: SparkSession, n_groups: int) -> int:
    cores = spark.sparkContext.defaultParallelism
    return min(n_groups, cores * math.ceil(n_groups / _GROUPS_PER_TASK / cores))


def _bucket_of(group_id: Column, buckets: tuple[int, ...]) -> Column:
    return arrays.literal(buckets, "bigint")[group_id % len(buckets)]


def _apply_per_group(step: Callable[..., pa.Table], *partitions: pa.Table) -> pa.Table:
    group_ids = np.unique(
        np.concatenate([partition["_group"].to_numpy() for partition in partitions])
    )
    return pa.concat_tables(
        step(
            *(_filter_equal(partition, "_group", group_id) for partition in partitions)
        )
        for group_id in group_ids
    )


def _filter_equal(rows: pa.Table, column: str, value: int) -> pa.Table:
    return rows.filter(rows[column].to_numpy() == value)


def _rebatch_entries(stream: Iterable[Entries]) -> Iterator[Entries]:
    pending, size = [], 0
    for entries in stream:
        pending.append(entries)
        size += len(entries.keys)
        if size >= _ENTRIES_PER_BLOCK:
            yield _concat_entries(pending)
            pending, size = [], 0
    if size:
        yield _concat_entries(pending)


def _concat_entries(parts: Sequence[Entries]) -> Entries:
    return parts[0] if len(parts) == 1 else Entries(*map(np.concatenate, zip(*parts)))


def _sum_by_key(entries: Entries) -> tuple[np.ndarray, Entries]:
    """Return the distinct key hashes in ascending order, and one summed entry for each."""
    order, key_hashes = segments.sort_hashes(fold(entries.keys))
    starts = segments.run_starts(key_hashes)
    sums = np.add.reduceat(entries.values.take(order, axis=0), starts)
    return key_hashes[starts], Entries(entries.keys.take(order[starts], axis=0), sums)


def _pack_entries(
    entries: Entries, key_hashes: np.ndarray, n_shards: int
) -> pa.RecordBatch:
    """Pack entries into rows. Consecutive entries in the same shard share a row."""
    shard_ids, bounds = _split_by_shard(key_hashes, n_shards, _ENTRIES_PER_ROW)
    return pa.record_batch(
        {
            "shard": shard_ids,
            "size": np.diff(bounds).astype(np.int32),
            "keys": segments.to_binary_array(entries.keys, bounds),
            **_encode_values(entries.values, bounds),
        }
    )


def _encode_values(values: np.ndarray, bounds: np.ndarray) -> dict[str, pa.BinaryArray]:
    flat = values.ravel()
    bounds = bounds * values.shape[1]
    small = flat.clip(0, _OVERFLOW_SENTINEL).astype(np.uint8)
    overflow_indices = np.flatnonzero((small != flat) | (small == _OVERFLOW_SENTINEL))
    small[overflow_indices] = _OVERFLOW_SENTINEL
    return {
        "small": segments.to_binary_array(small, bounds),
        "values": segments.to_binary_array(
            flat[overflow_indices].astype(float),
            np.searchsorted(overflow_indices, bounds),
        ),
    }


def _split_by_shard(key_hashes: np.ndarray, n_shards: int, row_size: int) -> tuple:
    """Split keys into single-shard runs of at most ``row_size``, returning (shard_ids, bounds)."""
    shard_ids = (((key_hashes >> 32) * np.uint64(n_shards)) >> 32).astype(np.int32)
    starts = np.union1d(
        segments.run_starts(shard_ids), np.arange(0, len(shard_ids), row_size)
    )
    return shard_ids[starts], np.append(starts, len(shard_ids))


def _build_requests(
    block: int, lookup_keys: Sequence[np.ndarray], shard_counts: Sequence[int]
) -> pa.Table:
    """Build one request per table and shard from the block's sorted, deduplicated keys."""
    requests = []
    for table_index, (keys, n_shards) in enumerate(
        zip(lookup_keys, shard_counts, strict=True)
    ):
        keys = np.sort(keys)
        keys = keys[segments.run_starts(keys)]
        shard_ids, bounds = _split_by_shard(keys, n_shards, len(keys))
        columns = {
            "table": np.full_like(shard_ids, table_index),
            "shard": shard_ids,
            "block": np.full_like(shard_ids, block),
            "keys": segments.to_binary_array(keys, bounds),
        }
        requests.append(pa.record_batch(columns))
    return pa.Table.from_batches(requests)


def _look_up(
    requested_keys: pa.ChunkedArray, shard: pa.Table, width: int
) -> dict[str, pa.BinaryArray]:
    keys, bounds = segments.from_binary_array(requested_keys, np.uint64)
    if not (shard.num_rows and len(keys)):
        return _encode_values(np.zeros((len(keys), width)), bounds)
    entries = unpack(shard)
    order, sorted_hashes = segments.sort_hashes(fold(entries.keys))
    indices = segments.search_sorted_hashes(sorted_hashes, keys)
    values = entries.values.take(order[indices], axis=0)
    values[sorted_hashes[indices] != keys] = 0
    return _encode_values(values, bounds)


def _scatter_responses(
    lookup_keys: Sequence[np.ndarray], answers: pa.Table, widths: Sequence[int]
) -> Iterator[np.ndarray]:
    """Map values back to every key occurrence. Responses sorted by shard are in key order."""
    answers = answers.sort_by([("table", "ascending"), ("shard", "ascending")])
    bounds = np.searchsorted(
        answers["table"].to_numpy(), np.arange(len(lookup_keys) + 1)
    )
    for keys, width, start, stop in zip(lookup_keys, widths, bounds, bounds[1:]):
        values = decode_values(answers[start:stop])
        order, sorted_hashes = segments.sort_hashes(keys)
        ranks = np.zeros(len(keys), np.int32)
        ranks[order[1:]] = np.cumsum(
            sorted_hashes[1:] != sorted_hashes[:-1], dtype=np.int32
        )
        yield values.reshape(-1, width).take(ranks, axis=0)
