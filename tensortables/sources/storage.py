"""Table writers and shared storage for checkpoints and intermediate results."""

import logging
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import partial
from itertools import count

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

Store = Callable[[DataFrame], DataFrame]

_log = logging.getLogger(__name__)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the folder that all executors share, as named by ``spark.checkpoint.dir``.

    Only a session on a single machine may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="tensortables-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def make_unique_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/{label}-{uuid.uuid4().hex}"


@contextmanager
def scratch_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Create a scratch directory for intermediate tables and delete it on exit."""
    scratch_dir = make_unique_path(spark, label)
    filesystem, path = _hadoop_path(spark, scratch_dir)
    filesystem.mkdirs(path)
    try:
        yield scratch_dir
    finally:
        filesystem.delete(path, True)


@contextmanager
def scratch_tables(spark: SparkSession, label: str) -> Iterator[Store]:
    """Yield a function that writes a DataFrame to the shared directory and reads it back.

    The tables survive executor loss but are deleted on exit, so pass the final result through
    ``truncate_lineage``. Within the block, Spark cleans up each step's shuffle files as soon as
    its output is written.
    """
    table_ids = count()
    with (
        scratch_folder(spark, label) as scratch_dir,
        setting(spark, _SHUFFLE_CLEANUP_SETTING, "true"),
    ):
        yield lambda rows: write_new(rows, f"{scratch_dir}/{next(table_ids)}")


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily override a session config value and restore it on exit."""
    previous_value = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous_value)


def truncate_lineage(rows: DataFrame) -> DataFrame:
    """Eagerly write the DataFrame to a reliable checkpoint that survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def is_underpartitioned(df: DataFrame) -> bool:
    """Check whether a scan has fewer partitions than the default parallelism."""
    return df.rdd.getNumPartitions() < df.sparkSession.sparkContext.defaultParallelism


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small single-partition DataFrame via Arrow, so reads need no Python worker."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    arrow_table = pa.Table.from_pylist(records, to_arrow_schema(spark_schema))
    return spark.createDataFrame(arrow_table, spark_schema).coalesce(1)


def write_new(rows: DataFrame, path: str) -> DataFrame:
    """Write a zstd-compressed Parquet table and read it back. ``path`` must not exist."""
    rows.write.option("parquet.compression.codec.zstd.level", 1).parquet(
        path, compression="zstd"
    )
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def find_bucket_keys(spark: SparkSession, n_buckets: int) -> tuple[int, ...]:
    """Return the smallest non-negative bigint that Spark hashes to each bucket.

    Assigning these keys round-robin fills the buckets evenly, unlike hashing arbitrary keys.
    """
    # With 64 candidates per bucket, the probability that a given bucket gets none is about e^-64.
    candidates = spark.range(64 * n_buckets, numPartitions=1)
    bucket = F.pmod(F.hash("id"), F.lit(n_buckets))
    key_by_bucket = dict(candidates.groupBy(bucket).agg(F.min("id")).collect())
    return tuple(key_by_bucket[bucket_id] for bucket_id in range(n_buckets))


def write_buckets(rows: DataFrame, path: str, n_buckets: int) -> DataFrame:
    """Write a compressed table bucketed by ``bucket`` and read it back. ``path`` must not exist.

    Each task should hold a single bucket. Upstream shuffle files are cleaned up.
    """
    spark = rows.sparkSession
    schema = rows.schema.toNullable().toDDL()
    filesystem, location = _hadoop_path(spark, path)
    if filesystem.exists(location):
        raise FileExistsError(f"{path} already exists")
    with (
        _temporary_bucketed_table(spark, path, schema, n_buckets) as table_name,
        setting(spark, _SHUFFLE_CLEANUP_SETTING, "true"),
        # Read bucketed sources with one task per bucket, and avoid sorting before the write.
        setting(spark, "spark.sql.sources.bucketing.autoBucketedScan.enabled", "false"),
        setting(spark, "spark.sql.maxConcurrentOutputFileWriters", "2"),
    ):
        rows.write.insertInto(table_name)
    return read_buckets(spark, path, schema, n_buckets)


def read_buckets(
    spark: SparkSession, path: str, schema: str, n_buckets: int
) -> DataFrame:
    """Read a table from ``write_buckets`` so Spark can group it by bucket without a shuffle."""
    filesystem, location = _hadoop_path(spark, path)
    if not filesystem.exists(location):
        raise FileNotFoundError(f"{path} does not exist")
    with _temporary_bucketed_table(spark, path, schema, n_buckets) as table_name:
        rows = spark.table(table_name)
    # Strip the table qualifier: a union preserves bucketing only if the columns are unqualified.
    return rows.toDF(*rows.columns)


def write_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a Parquet table, overwriting any previous run's output, and read it back.

    Raises ``FileExistsError`` without modifying ``path`` if it exists but was not written by this
    library.
    """
    _write_ownership_marker(rows.sparkSession, path)
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.partitionBy(*partition_by).parquet(path)
    _log.info("wrote %s", path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_tables(folder: str, **tables: DataFrame) -> dict[str, DataFrame]:
    """Write the tables concurrently to ``<folder>/<name>`` and read them back."""
    spark = next(iter(tables.values())).sparkSession
    writes = [
        partial(write_table, rows, f"{folder}/{name}") for name, rows in tables.items()
    ]
    return dict(zip(tables, run_concurrently(spark, *writes)))


def run_concurrently(spark: SparkSession, *actions: Callable) -> list:
    """Run independent Spark actions concurrently so straggler tasks do not leave cores idle."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


@contextmanager
def in_background(spark: SparkSession) -> Iterator[Callable[[Callable], None]]:
    """Yield a function that submits a Spark action to a background thread.

    Actions run sequentially: each submission waits for the previous action, and exiting the block
    waits for the last one.
    """
    with ThreadPoolExecutor(1) as pool:
        futures = []

        def submit(action: Callable) -> None:
            if futures:
                futures.pop().result()
            futures.append(pool.submit(inheritable_thread_target(spark)(action)))

        yield submit
        if futures:
            futures.pop().result()


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """List the paths that match a glob pattern, on any file system that Spark can read."""
    filesystem, path = _hadoop_path(spark, pattern)
    return [status.getPath().toString() for status in filesystem.globStatus(path) or ()]


@contextmanager
def _temporary_bucketed_table(
    spark: SparkSession, path: str, schema: str, n_buckets: int
) -> Iterator[str]:
    """Temporarily register ``path`` in the catalog, Spark's only source of bucketing metadata.

    The table is external, so its files and derived DataFrames remain valid after it is dropped.
    """
    filesystem, location = _hadoop_path(spark, path)
    table_name = f"spark_catalog.default.tensortables_{uuid.uuid4().hex}"
    spark.sql(
        f"""CREATE TABLE {table_name} ({schema}) USING parquet
        OPTIONS (compression 'zstd', parquet.compression.codec.zstd.level 1)
        CLUSTERED BY (bucket) INTO {n_buckets} BUCKETS LOCATION :location""",
        {"location": filesystem.makeQualified(location).toString()},
    )
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE {table_name}")


def _write_ownership_marker(spark: SparkSession, location: str) -> None:
    """Mark a location as written by this library, using a sibling file that survives a crash."""
    filesystem, path = _hadoop_path(spark, location)
    marker_path = path.getParent().suffix(f"/_{path.getName()}.written")
    if not filesystem.exists(marker_path):
        if filesystem.exists(path):
            raise FileExistsError(
                f"{location} exists and was not written by this library"
            )
        filesystem.create(marker_path).close()


def _hadoop_path(spark: SparkSession, location: str) -> tuple:
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
