"""Versioned Parquet tables for incremental writes.

Each change is written to its own directory, ``version=<n>``, and is committed only once Spark
writes the ``_SUCCESS`` marker. A job that fails midway therefore leaves the table unchanged, and
rewriting a committed version is a no-op. Concurrent writers are not supported.
"""

import logging
import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tensortables.sources.storage import glob_paths

# Number of versions between full snapshots of an upsert table.
VERSIONS_PER_SNAPSHOT = 16

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class VersionedTable:
    """A table that is the union of its committed versions."""

    spark: SparkSession
    path: str
    schema: StructType | str

    def versions(self) -> list[int]:
        """Return the committed versions in ascending order."""
        markers = glob_paths(self.spark, f"{self.path}/version=*/_SUCCESS")
        return sorted(
            int(re.search(r"version=(\d+)/_SUCCESS$", marker)[1]) for marker in markers
        )

    def next_version(self) -> int:
        """Return the latest committed version plus one, or 0 for a new table."""
        return max(self.versions(), default=-1) + 1

    def commit(self, rows: DataFrame, version: int) -> None:
        """Write the rows as ``version``, unless that version is already committed."""
        version_dir = self._folder(version)
        if glob_paths(self.spark, f"{version_dir}/_SUCCESS"):
            _log.info("%s is already finished", version_dir)
            return
        writer = rows.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.mode("overwrite").parquet(version_dir)
        _log.info("wrote %s", version_dir)

    def read(self) -> DataFrame:
        """Return the table's current rows."""
        return self.read_versions(self.versions())

    def read_versions(self, versions: Sequence[int]) -> DataFrame:
        """Return the rows written in the given versions."""
        if not versions:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*map(self._folder, versions))

    def _folder(self, version: int) -> str:
        return f"{self.path}/version={version}"


@dataclass(frozen=True)
class InsertTable(VersionedTable):
    """An insert-only table that keeps the first row written for each key."""

    key: str

    def insert_new(self, rows: DataFrame, source_df: DataFrame) -> DataFrame:
        """Insert and return the rows whose key is not in the table yet. Keys must be unique.

        ``source_df`` is the raw input that the rows came from. Only existing keys within its key
        range are compared, so with increasing ids the scan skips most of the table.
        """
        version = self.next_version()
        if version > 0:
            min_key, max_key = source_df.agg(F.min(self.key), F.max(self.key)).first()
            existing_df = self.read().filter(F.col(self.key).between(min_key, max_key))
            rows = rows.join(existing_df.select(self.key), self.key, "left_anti")
        self.commit(rows, version)
        return self.read_versions([version])


@dataclass(frozen=True)
class UpsertTable(VersionedTable):
    """A table that keeps the latest row for each key. An upsert writes only the changed rows."""

    key: Sequence[str]

    def upsert(self, rows: DataFrame, version: int) -> None:
        """Insert or replace rows by key. Keys must be unique and not null; versions must ascend."""
        prior_versions = [v for v in self.versions() if v < version]
        if prior_versions and _snapshot_index(prior_versions[-1]) != _snapshot_index(
            version
        ):
            rows = self._newest([self.read(as_of=prior_versions[-1]), rows])
        self.commit(rows, version)

    def read(self, as_of: int | None = None) -> DataFrame:
        """Return the current rows, or the rows as of version ``as_of`` (inclusive)."""
        versions = [v for v in self.versions() if as_of is None or v <= as_of]
        versions_to_read = [
            v for v in versions if _snapshot_index(v) == _snapshot_index(versions[-1])
        ]
        if len(versions_to_read) <= 1:
            return self.read_versions(versions_to_read)
        return self._newest([self.read_versions([v]) for v in versions_to_read])

    def _newest(self, dfs_oldest_first: Sequence[DataFrame]) -> DataFrame:
        snapshot, *deltas = dfs_oldest_first
        deltas_with_age = (
            df.withColumn("_age", F.lit(age)) for age, df in enumerate(reversed(deltas))
        )
        changed_df = reduce(DataFrame.unionByName, deltas_with_age)
        unchanged_df = snapshot.join(
            changed_df.select(*self.key), list(self.key), "left_anti"
        )
        if len(deltas) > 1:
            rank = F.row_number().over(Window.partitionBy(*self.key).orderBy("_age"))
            changed_df = changed_df.withColumn("_rank", rank).filter("_rank = 1")
        return unchanged_df.select(*snapshot.columns).union(
            changed_df.select(*snapshot.columns)
        )


def _snapshot_index(version: int) -> int:
    return version // VERSIONS_PER_SNAPSHOT
