"""Vector tables: long vectors with one element ``v`` per (``vector``, ``pos``)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tensortables.functions.scalars import is_finite
from tensortables.sources.tables import VECTOR_ENTRIES


def known(entries: DataFrame) -> DataFrame:
    """Return the non-null entries, deduplicated by (vector, pos)."""
    return entries.filter(F.col("v").isNotNull()).dropDuplicates(["vector", "pos"])


def finite(entries: DataFrame) -> DataFrame:
    """Return the finite entries, deduplicated by (vector, pos)."""
    return known(entries.filter(is_finite(F.col("v"))))


def select_vector(entries: DataFrame, name: str) -> DataFrame:
    """Return (pos, v) for each finite entry of the named vector."""
    vector_entries = entries.filter((F.col("vector") == name) & is_finite(F.col("v")))
    return vector_entries.select("pos", "v").dropDuplicates(["pos"])


def load_non_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the deduplicated non-null entries from a data directory."""
    return known(VECTOR_ENTRIES.load(spark, data_dir))
