"""Stage batches of labelled samples for repeated passes, and aggregate over them.

Gradient descent runs one Spark job per batch. Staging writes each batch to its own folder,
partitioned across tasks and packed into blocks that NumPy reads without conversion. Each step then
reads only its own batch, and recovering from a lost executor only requires rereading those files.
This is the only shuffle of the samples, so they are also deduplicated here.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from tensortables.functions.forward import to_matrix
from tensortables.functions.spooling import spool_output
from tensortables.networks.batching import BatchedRows
from tensortables.networks.network import Network
from tensortables.operators.partitioning import shuffle_partitions
from tensortables.sources.storage import scratch_folder, write_table

BLOCK_SCHEMA = "dtype string, samples binary, labels binary"

# Target size of a packed block and maximum size of a staged file.
_BLOCK_BYTES = 512 * 1024
_TASK_BYTES = 128 * 1024 * 1024

# Minimum multiplications per task to justify its startup cost.
# The fixed cost per sample is roughly equivalent to _SAMPLE_OVERHEAD multiplications.
_TASK_MULTIPLICATIONS = 200_000_000
_SAMPLE_OVERHEAD = 2_000

# Maximum number of partial sums merged by one task or collected to the driver.
_FAN_IN = 32

# Maximum number of batches kept open and cached between epochs. Others are reopened on each use.
_OPEN_BATCHES = 256

# Freeing an array of this size makes the C allocator reuse the memory of smaller ones. Otherwise
# it returns activation memory to the OS after each pass, and the next pass has to reallocate it.
_REUSED_BYTES = 30 * 1024 * 1024

_SUM_SCHEMA = StructType([StructField("total", BinaryType())])

# Maps a block of samples and their labels to a vector of doubles that can be summed across blocks.
BlockAggregator = Callable[[np.ndarray, np.ndarray], np.ndarray]


class StagedBatch:
    """The staged samples of one batch."""

    def __init__(self, blocks: DataFrame, size: int):
        self.blocks = blocks
        self.size = size

    def mean(
        self, aggregator: BlockAggregator, precision: type = np.float64
    ) -> np.ndarray:
        """Sum ``aggregator(samples, labels)`` over all blocks and divide by the sample count.

        Partial sums are serialised as ``precision`` and merged by tree aggregation, so only a few
        vectors are collected to the driver.
        """

        def sum_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            np.empty(_REUSED_BYTES, np.uint8)
            blocks = (block for batch in batches for block in unpack(batch))
            return _sum_vectors((aggregator(*block) for block in blocks), precision)

        def merge_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return _sum_vectors(_decode_vectors(batches, precision), precision)

        partials = self.blocks.mapInArrow(sum_blocks, _SUM_SCHEMA)
        n_tasks = self._tasks
        while n_tasks > _FAN_IN:
            n_tasks = math.ceil(n_tasks / _FAN_IN)
            partition_id = (F.spark_partition_id() / _FAN_IN).cast("int")
            partials = partials.repartitionById(n_tasks, partition_id).mapInArrow(
                merge_sums, _SUM_SCHEMA
            )
        return (
            sum(_decode_vectors(partials.toArrow().to_batches(), precision)) / self.size
        )

    @cached_property
    def _tasks(self) -> int:
        return self.blocks.rdd.getNumPartitions()


class StagedBatches:
    """The staged batches in training order, opened lazily during iteration."""

    def __init__(
        self, spark: SparkSession, folder: str, sizes: Mapping[int, int], cache: bool
    ):
        self._spark = spark
        self._folder = folder
        self._sizes = sizes
        self._cache = cache
        self._open: dict[int, StagedBatch] = {}

    def __len__(self) -> int:
        return len(self._sizes)

    def __iter__(self) -> Iterator[StagedBatch]:
        for batch_id, size in self._sizes.items():
            batch = self._open.get(batch_id) or self._read(
                f"{self._folder}/batch={batch_id}", size
            )
            if (
                self._cache
                and batch_id not in self._open
                and len(self._open) < _OPEN_BATCHES
            ):
                batch.blocks.persist()
                self._open[batch_id] = batch
            yield batch

    def whole(self) -> StagedBatch:
        """Return all staged samples as a single batch."""
        return self._read(self._folder, sum(self._sizes.values()))

    def close(self) -> None:
        """Unpersist the cached batches."""
        while self._open:
            self._open.popitem()[1].blocks.unpersist()

    def _read(self, path: str, size: int) -> StagedBatch:
        return StagedBatch(self._spark.read.schema(BLOCK_SCHEMA).parquet(path), size)


@contextmanager
def staged(
    data: BatchedRows, samples: str, network: Network, cache: bool = True
) -> Iterator[StagedBatches]:
    """Stage the ``samples`` and ``label`` columns for a network, and yield the batches.

    ``cache`` is unnecessary if batches are read only once. The files are deleted on context exit.
    """
    spark = data.rows.sparkSession
    with scratch_folder(spark, "batches") as folder:
        if data.sizes:
            write_table(
                _build_blocks(data, samples, network), f"{folder}/blocks", ["batch"]
            )
        with closing(
            StagedBatches(spark, f"{folder}/blocks", data.sizes, cache)
        ) as batches:
            yield batches


def pack(
    rows: pa.RecordBatch, samples: str, width: int, key_columns: Sequence[str]
) -> pa.RecordBatch:
    """Pack rows that share one key into blocks, returning ``key_columns`` plus BLOCK_SCHEMA."""
    values = to_matrix(rows[samples], width)
    labels = rows["label"].cast(pa.int32()).to_numpy()
    rows_per_block = max(1, _BLOCK_BYTES // values[0].nbytes)
    chunks = [
        slice(start, start + rows_per_block)
        for start in range(0, len(values), rows_per_block)
    ]
    return (
        rows.select(key_columns)
        .take([0] * len(chunks))
        .append_column("dtype", pa.array([values.dtype.name] * len(chunks)))
        .append_column(
            "samples", pa.array([values[chunk].tobytes() for chunk in chunks])
        )
        .append_column(
            "labels", pa.array([labels[chunk].tobytes() for chunk in chunks])
        )
    )


def unpack(blocks: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the (samples, labels) of each packed block, without copying."""
    for dtype, samples, label_bytes in zip(
        blocks["dtype"], blocks["samples"], blocks["labels"]
    ):
        labels = np.frombuffer(label_bytes.as_buffer(), np.int32)
        yield np.frombuffer(samples.as_buffer(), dtype.as_py()).reshape(
            len(labels), -1
        ), labels


def _build_blocks(data: BatchedRows, samples: str, network: Network) -> DataFrame:
    rows, sizes = data
    tasks_per_batch = _tasks_per_batch(rows.sparkSession, max(sizes.values()), network)
    n_tasks = min(
        tasks_per_batch * len(sizes),
        max(tasks_per_batch, shuffle_partitions(rows.sparkSession)),
    )
    partition_id = F.pmod(
        F.col("batch") * tasks_per_batch + F.pmod("slot", tasks_per_batch), n_tasks
    ).cast("int")
    width = network.n_inputs

    def pack_by_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _deduplicate_by_slot(batches):
            _, starts, counts = np.unique(
                batch["batch"], return_index=True, return_counts=True
            )
            for start, count in zip(starts, counts):
                yield pack(batch.slice(start, count), samples, width, ["batch"])

    return (
        rows.select("batch", "slot", samples, "label")
        .repartitionById(n_tasks, partition_id)
        .sortWithinPartitions("batch", "slot")
        .mapInArrow(spool_output(pack_by_batch), f"batch bigint, {BLOCK_SCHEMA}")
    )


def _deduplicate_by_slot(
    sorted_batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Drop each row that has the same slot as the previous row."""
    last_slot = None
    for batch in sorted_batches:
        slots = batch["slot"].to_numpy()
        yield batch.filter(np.append(slots[0] != last_slot, slots[1:] != slots[:-1]))
        last_slot = slots[-1]


def _tasks_per_batch(spark: SparkSession, size: int, network: Network) -> int:
    tasks_by_compute = (
        size * (network.multiplications + _SAMPLE_OVERHEAD) / _TASK_MULTIPLICATIONS
    )
    tasks_by_size = size * network.n_inputs * np.float32().nbytes / _TASK_BYTES
    cores = spark.sparkContext.defaultParallelism
    if tasks_by_size > cores:
        # A step waits for its last task, so the last wave of tasks should also use all cores.
        return cores * math.ceil(tasks_by_size / cores)
    return math.ceil(max(min(tasks_by_compute, cores), tasks_by_size))


def _sum_vectors(
    vectors: Iterator[np.ndarray], precision: type
) -> Iterator[pa.RecordBatch]:
    """Yield the sum of the vectors as one row, or nothing for an empty partition."""
    first = next(vectors, None)
    if first is not None:
        yield pa.record_batch(
            {"total": [sum(vectors, start=first).astype(precision).tobytes()]}
        )


def _decode_vectors(
    batches: Iterable[pa.RecordBatch], precision: type
) -> Iterator[np.ndarray]:
    for batch in batches:
        for total in batch["total"]:
            yield np.frombuffer(total.as_buffer(), precision).astype(np.float64)
