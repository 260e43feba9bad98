"""Generate sampling grids, and random matrices with one row per key."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tensortables.functions import draws
from tensortables.functions.checks import first_failed_rule
from tensortables.functions.scalars import is_finite
from tensortables.operators.partitioning import shuffle_partitions

# Grids are distributed across tasks in chunks of this many points, regardless of grid length.
_POINTS_PER_CHUNK = 2**12
_CHUNKS_PER_SEGMENT = 2**20

# Above this, a double cannot represent every integer exactly.
_MAX_POINTS = 2.0**53


def stepped_rejection_reason() -> Column:
    """Return the reason (x_start, x_stop, x_step) is an invalid stepped grid, or null if valid."""
    start = F.col("x_start")
    stop = F.col("x_stop")
    step = F.col("x_step")
    return first_failed_rule(
        bad_range=is_finite(start) & is_finite(stop),
        bad_step=is_finite(step) & (step != 0),
    )


def stepped_grids(specs: DataFrame) -> DataFrame:
    """Expand each valid range into (grid_id, k, x) by its step, excluding the endpoint.

    A grid with 2**53 or more points fails the query with an error that includes its ``grid_id``.
    """
    start = F.col("x_start")
    stop = F.col("x_stop")
    step = F.col("x_step")
    n_steps = F.when(stepped_rejection_reason().isNull(), (stop - start) / step)
    size_error = F.raise_error(
        F.format_string("grid %d has too many points to count", "grid_id")
    )
    count = F.when(n_steps >= _MAX_POINTS, size_error).when(
        n_steps > 0, F.ceil(n_steps)
    )
    points = _explode_range(specs, count)
    return points.select("grid_id", "k", (start + F.col("k") * step).alias("x"))


def even_grids(specs: DataFrame) -> DataFrame:
    """Expand each finite range into ``n_points`` rows (grid_id, k, x); both endpoints are exact."""
    start = F.col("x_start")
    stop = F.col("x_stop")
    k = F.col("k")
    last_index = F.col("n_points") - 1
    points = _explode_range(
        specs.filter(is_finite(start) & is_finite(stop)), F.col("n_points")
    )
    interpolated = start + k * F.try_divide(stop - start, last_index)
    x = F.when(k == 0, start).when(k == last_index, stop).otherwise(interpolated)
    return points.select("grid_id", "k", x.alias("x"))


def random_uniform(
    rows: DataFrame, width: int, seed: int, low: float = 0.0, high: float = 1.0
) -> DataFrame:
    """Return (row_id, j, v) with ``width`` uniform samples from [low, high) per distinct row_id."""
    return _random_matrix(
        rows, width, draws.uniform(seed, "row_id", "j", low=low, high=high)
    )


def random_normal(
    rows: DataFrame, width: int, seed: int, mean: float = 0.0, deviation: float = 1.0
) -> DataFrame:
    """Return (row_id, j, v) with ``width`` Gaussian samples per distinct row_id."""
    random_value = draws.normal(seed, "row_id", "j", mean=mean, deviation=deviation)
    return _random_matrix(rows, width, random_value)


def _random_matrix(rows: DataFrame, width: int, random_value: Column) -> DataFrame:
    if width < 1:
        raise ValueError(f"the width must be at least 1, got {width}")
    column_index = F.explode(F.sequence(F.lit(0), F.lit(width - 1)))
    return (
        rows.select("row_id")
        .distinct()
        .withColumn("j", column_index)
        .withColumn("v", random_value)
    )


def _explode_range(specs: DataFrame, count: Column) -> DataFrame:
    """Repeat each row for ``k`` from 0 to count - 1, distributing large grids across all tasks."""

    def split_range(rows: DataFrame, span: int, stride: int) -> DataFrame:
        last_index = F.least(F.col("k") + span, F.col("_count")) - 1
        return rows.withColumn(
            "k", F.explode(F.sequence("k", last_index, F.lit(stride).cast("bigint")))
        )

    segment_size = _POINTS_PER_CHUNK * _CHUNKS_PER_SEGMENT
    grids = specs.withColumns(
        {"_count": count.cast("bigint"), "k": F.lit(0).cast("bigint")}
    )
    segments = split_range(grids.filter("_count > 0"), int(_MAX_POINTS), segment_size)
    chunks = split_range(segments, segment_size, _POINTS_PER_CHUNK)
    # Set the partition count explicitly, or Spark would base it on the size before the explode.
    repartitioned = chunks.repartition(
        shuffle_partitions(specs.sparkSession), "grid_id", "k"
    )
    return split_range(repartitioned, _POINTS_PER_CHUNK, 1)
