"""Image tables: a shape (channels, height, width) and 8-bit pixels per ``image_id``."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tensortables.functions import arrays, shapes
from tensortables.functions.checks import first_failed_rule
from tensortables.sources.copies import split_duplicate_candidates
from tensortables.sources.storage import is_underpartitioned

SHAPE = (3, 32, 32)
MAX_PIXEL_VALUE = 255


def rejection_reason(shape: Sequence[int] | None = SHAPE) -> Column:
    """Return an image's rejection reason, or null if valid. ``shape=None`` accepts any size."""
    stored_shape = F.col("shape")
    pixels = F.col("pixels")
    if shape is None:
        shape_is_valid = (F.array_size(stored_shape) == 3) & shapes.sizes_at_least(
            stored_shape, 1
        )
        count_is_valid = shapes.matches_value_count(stored_shape, pixels)
    else:
        shape_is_valid = stored_shape == arrays.literal(shape, "int")
        count_is_valid = F.array_size(pixels) == math.prod(shape)
    in_range = (F.array_min(pixels) >= 0) & (F.array_max(pixels) <= MAX_PIXEL_VALUE)
    # For an absent value, array_contains returns null if and only if the array contains a null.
    no_nulls = ~F.array_contains(pixels, F.lit(-1).cast("smallint"))
    return first_failed_rule(
        bad_shape=shape_is_valid, bad_pixels=count_is_valid & in_range & no_nulls
    )


def filter_usable_with_duplicates(
    images: DataFrame, shape: Sequence[int] | None = SHAPE
) -> DataFrame:
    """Return valid images, including duplicates.

    Jobs that reduce each image to a smaller result, such as scoring, should deduplicate their
    output instead to avoid shuffling pixel data.
    """
    return images.filter(rejection_reason(shape).isNull())


def get_usable_images(
    images: DataFrame, shape: Sequence[int] | None = SHAPE
) -> DataFrame:
    """Return valid images, deduplicated by ``image_id``. Only duplicate candidates are shuffled."""
    unique_df, candidates_df = split_duplicate_candidates(images, "image_id")
    return filter_usable_with_duplicates(
        unique_df.union(candidates_df.dropDuplicates(["image_id"])), shape
    )


def get_usable_repartitioned(
    images: DataFrame, shape: Sequence[int] | None = SHAPE
) -> DataFrame:
    """Return the rows of ``get_usable_images``, partitioned across all cores for expensive work.

    A small scan needs a shuffle to use all cores, so deduplication reuses that shuffle.
    """
    if not is_underpartitioned(images):
        return get_usable_images(images, shape)
    repartitioned_df = images.repartition(
        images.sparkSession.sparkContext.defaultParallelism, "image_id"
    )
    return filter_usable_with_duplicates(
        repartitioned_df.dropDuplicates(["image_id"]), shape
    )


def get_rejected_images(images: DataFrame, reason: Column) -> DataFrame:
    """Add a ``reason`` column and return the deduplicated images for which it is not null."""
    flagged_df = images.withColumn("reason", reason)
    return flagged_df.filter(F.col("reason").isNotNull()).dropDuplicates(["image_id"])
