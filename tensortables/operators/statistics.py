"""Column statistics for row tables: moments, standardization, covariance and class means."""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tensortables.functions import arrays
from tensortables.functions.forward import to_matrix
from tensortables.sources.storage import create_small_dataframe


class Moments(NamedTuple):
    """Each column's mean and population standard deviation; both empty for an empty table."""

    means: list[float]
    deviations: list[float]

    def as_table(self, spark: SparkSession) -> DataFrame:
        """Return the moments as a DataFrame of (j, mean, deviation)."""
        rows = zip(range(len(self.means)), self.means, self.deviations)
        return create_small_dataframe(
            spark, rows, "j int, mean double, deviation double"
        )


def column_moments(df: DataFrame, array_col: str) -> Moments:
    """Compute the mean and standard deviation per array index, collecting only those to the driver.

    For a constant column, the mean is exactly its value and the standard deviation is exactly 0.
    """
    is_constant = F.min("v") == F.max("v")
    stats_df = (
        df.select(F.posexplode(array_col).alias("j", "v"))
        .groupBy("j")
        .agg(
            F.when(is_constant, F.min("v")).otherwise(F.avg("v")).alias("mean"),
            F.when(is_constant, 0.0).otherwise(F.stddev_pop("v")).alias("deviation"),
        )
    )
    stats = sorted(stats_df.collect())
    return Moments([row.mean for row in stats], [row.deviation for row in stats])


def standardized(values: Column, moments: Moments) -> Column:
    """Convert each element to a z-score using its column's moments; constant columns become 0."""
    means = arrays.literal(moments.means)
    stddevs = arrays.literal(moments.deviations)
    return F.transform(
        values,
        lambda v, j: F.coalesce(F.try_divide(v - means[j], stddevs[j]), F.lit(0.0)),
    )


def covariance(df: DataFrame, array_col: str, width: int) -> DataFrame:
    """Return the population covariance of every pair of columns as (i, j, covariance).

    Each partition computes a scatter matrix about its own means in one pass, and the partial
    results are then merged (Chan, Golub and LeVeque, 1979). This avoids precision loss from large
    offsets, and a constant column gives exactly 0.
    """

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        n, shift, sums, products = 0, None, 0.0, 0.0
        for batch in batches:
            block = to_matrix(batch[array_col], width).astype(np.float64)
            shift = np.median(block, axis=0) if shift is None else shift
            block -= shift
            n = n + len(block)
            sums = sums + block.sum(axis=0)
            products = products + block.T @ block
        if n:
            i, j = np.indices((width, width), dtype=np.int32).reshape(2, -1)
            means = shift + sums / n
            scatter = products - np.outer(sums, sums) / n
            yield pa.record_batch(
                [i, j, np.full(len(i), n), means[i], means[j], scatter.ravel()],
                ["i", "j", "n", "mean_i", "mean_j", "scatter"],
            )

    def subtract_min(mean_col: str) -> Column:
        return F.col(mean_col) - F.min(mean_col).over(Window.partitionBy("i", "j"))

    partials_df = (
        df.select(array_col)
        .mapInArrow(
            summarize_partition,
            "i int, j int, n long, mean_i double, mean_j double, scatter double",
        )
        .withColumns({"d_i": subtract_min("mean_i"), "d_j": subtract_min("mean_j")})
    )
    covariance_sql = "(sum(scatter + n * (d_i * d_j)) - sum(n * d_i) * sum(n * d_j) / sum(n)) / sum(n)"
    return partials_df.groupBy("i", "j").agg(F.expr(covariance_sql).alias("covariance"))


def class_mean_images(images: DataFrame, shape: Sequence[int]) -> DataFrame:
    """Return the per-pixel mean image for each label as (label, channel, i, j, n, mean)."""
    _, height, width = shape
    return (
        images.select("label", F.posexplode("pixels").alias("pos", "pixel"))
        .groupBy("label", "pos")
        .agg(F.count("*").alias("n"), F.sum("pixel").alias("total"))
        .selectExpr(
            "label",
            f"int(pos div {height * width}) AS channel",
            f"int(pos div {width} % {height}) AS i",
            f"pos % {width} AS j",
            "n",
            "total / n AS mean",
        )
    )
