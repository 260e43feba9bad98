"""Sorting, distinct values and percentiles for long vectors.

Values sort in ascending order. -0.0 equals 0, and all NaNs compare equal and sort after +inf.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tensortables.functions import arrays
from tensortables.operators.numbering import add_group_row_numbers
from tensortables.sources.storage import truncate_lineage

# Theta sketch of the 2^14 lowest hashes: exact below that cardinality, 0.8% standard error above.
_SKETCH_BITS = 14

# Each scan task builds a sketch per vector. A two-level merge avoids a single-task bottleneck.
_MERGE_BRANCHES = 512


def sort_with_index(entries: DataFrame) -> DataFrame:
    """Add each entry's position in its sorted vector; ties keep their original order."""
    ranked_df = add_group_row_numbers(entries, "sorted_pos", ["vector"], ["v", "pos"])
    return ranked_df.select("vector", "sorted_pos", "pos", "v")


def unique_values(entries: DataFrame) -> DataFrame:
    """Return each vector's distinct values with their ascending rank and count."""
    counts_df = entries.groupBy("vector", (F.col("v") + 0.0).alias("v")).agg(
        F.count("*").alias("n")
    )
    ranked_df = add_group_row_numbers(
        truncate_lineage(counts_df), "unique_pos", ["vector"], ["v"]
    )
    return ranked_df.select("vector", "unique_pos", "v", "n")


def approx_unique_count(entries: DataFrame) -> DataFrame:
    """Estimate the number of distinct non-null values per vector. Duplicates are ignored.

    The estimate depends only on the set of values, not on their order or partitioning.
    """
    sketch = F.theta_sketch_agg(F.xxhash64(F.col("v") + 0.0), _SKETCH_BITS)
    merged_sketch = F.theta_union_agg("sketch", _SKETCH_BITS)
    return (
        entries.filter(F.col("v").isNotNull())
        .groupBy("vector", F.spark_partition_id() % _MERGE_BRANCHES)
        .agg(sketch.alias("sketch"))
        .groupBy("vector")
        .agg(F.theta_sketch_estimate(merged_sketch).alias("approx_distinct"))
    )


def approx_percentiles(
    entries: DataFrame, percentiles: Sequence[int], relative_error: float = 0.0005
) -> DataFrame:
    """Return approximate percentiles (vector, pct, n, v) within ``relative_error * n`` ranks."""
    quantiles = [percentile / 100 for percentile in percentiles]
    summary_df = entries.groupBy("vector").agg(
        F.count("*").alias("n"),
        F.percentile_approx("v", quantiles, round(1 / relative_error)).alias("v"),
        arrays.literal(percentiles, "int").alias("pct"),
    )
    return summary_df.select("vector", "n", F.inline(F.arrays_zip("pct", "v"))).select(
        "vector", "pct", "n", "v"
    )
