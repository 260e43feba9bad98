"""Running totals over groups too large to sort in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_exclusive_running_totals(
    df: DataFrame,
    totals: dict[str, Column],
    partition_by: Sequence[str],
    bucket: Column,
    order_by: Sequence[str],
) -> DataFrame:
    """Add a column for each entry in ``totals`` that sums it over the group's preceding rows.

    ``bucket`` must be non-decreasing in ``order_by`` order. Rows are sorted only within a bucket,
    and one aggregate row per bucket propagates the totals across buckets. The input is read twice.
    """
    df = df.withColumn("_place", F.struct(*partition_by, bucket.alias("bucket")))
    preceding_frame = Window.unboundedPreceding, -1
    group_window = Window.partitionBy(
        *(F.col("_place")[key] for key in partition_by)
    ).orderBy("_place.bucket")
    bucket_window = Window.partitionBy("_place").orderBy(*order_by)

    bucket_sums = df.groupBy("_place").agg(
        *(F.sum(value).alias(name) for name, value in totals.items())
    )
    offset_cols = (
        F.sum(name).over(group_window.rowsBetween(*preceding_frame)).alias(name)
        for name in totals
    )
    bucket_offsets = bucket_sums.select(
        "_place", F.struct(*offset_cols).alias("_start")
    )
    running_totals = {
        name: F.zeroifnull(F.col("_start")[name])
        + F.zeroifnull(F.sum(value).over(bucket_window.rowsBetween(*preceding_frame)))
        for name, value in totals.items()
    }
    return (
        df.join(bucket_offsets, "_place")
        .withColumns(running_totals)
        .drop("_place", "_start")
    )
