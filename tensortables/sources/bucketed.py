"""Parquet tables that are hash-bucketed on the same key and overwritten per bucket.

A transaction writes its buckets to ``<table>/version=<n>/bucket=<b>``, then commits atomically
across all tables by writing a manifest of the current buckets. A job that fails before the commit
therefore leaves the tables unchanged. Concurrent writers are not supported.
"""

import re
from collections.abc import Collection, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tensortables.sources.storage import glob_paths, create_small_dataframe, write_table
from tensortables.sources.versioned import VersionedTable

_CURRENT_SCHEMA = "name string, bucket int, version int, n_buckets int"


class BucketedTables:
    """Named bucketed tables under one directory. ``n_buckets`` is fixed by the first commit."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schemas: dict[str, str],
        key: str,
        n_buckets: int,
    ):
        self.spark = spark
        self.folder = folder
        self.schemas = schemas
        self.key = key
        self._lists = VersionedTable(spark, f"{folder}/current", _CURRENT_SCHEMA)
        latest = self._lists.versions()[-1:]
        manifest = self._lists.read_versions(latest).collect() if latest else []
        self._version_of = {(row.name, row.bucket): row.version for row in manifest}
        self.n_buckets = manifest[0].n_buckets if manifest else n_buckets

    @property
    def is_new(self) -> bool:
        """Whether no buckets have been written yet."""
        return not self._version_of

    def buckets_of(self, rows: DataFrame) -> set[int]:
        """Return the IDs of the buckets that the rows' keys hash to."""
        return {row.bucket for row in rows.select(self._bucket()).distinct().collect()}

    def read(self, name: str, buckets: Collection[int] | None = None) -> DataFrame:
        """Read a table's current rows, optionally limited to the given buckets."""
        paths = []
        for path in glob_paths(self.spark, f"{self.folder}/{name}/version=*/bucket=*"):
            version, bucket = map(
                int, re.search(r"=(\d+)/bucket=(\d+)$", path).groups()
            )
            is_requested = buckets is None or bucket in buckets
            if is_requested and self._version_of.get((name, bucket)) == version:
                paths.append(path)
        if not paths:
            return create_small_dataframe(self.spark, [], self.schemas[name])
        return self.spark.read.schema(self.schemas[name]).parquet(*paths)

    @contextmanager
    def change(self) -> Iterator[int]:
        """Yield a new version for ``replace``, then commit on success or roll back on error."""
        snapshot = dict(self._version_of)
        version = self._lists.next_version()
        try:
            yield version
            manifest = (
                (*key, ver, self.n_buckets) for key, ver in self._version_of.items()
            )
            self._lists.commit(
                create_small_dataframe(self.spark, manifest, _CURRENT_SCHEMA), version
            )
        except BaseException:
            self._version_of = snapshot
            raise

    def replace(
        self, name: str, buckets: Collection[int], rows: DataFrame, version: int
    ) -> None:
        """Overwrite the given buckets of a table with ``rows``. Call inside a ``change`` block."""
        if buckets:
            bucketed_df = rows.select("*", self._bucket()).hint("rebalance", "bucket")
            write_table(
                bucketed_df, f"{self.folder}/{name}/version={version}", ["bucket"]
            )
            self._version_of.update({(name, bucket): version for bucket in buckets})

    def _bucket(self) -> Column:
        return (
            F.pmod(F.xxhash64(self.key), F.lit(self.n_buckets))
            .cast("int")
            .alias("bucket")
        )
