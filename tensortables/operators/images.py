"""Convolution and pooling over image tables (image_id, shape, pixels) of mixed sizes.

Images are processed within each partition, in small blocks of the same shape, without a shuffle.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tensortables.functions.forward import from_matrix, group_rows_by_shape, to_matrix
from tensortables.networks import layers
from tensortables.networks.network import VALUES_PER_PASS, Layer
from tensortables.sources.images import MAX_PIXEL_VALUE


def matches_input_channels(layer: Layer) -> Column:
    """Return whether an image's channel count matches the convolution's input channels."""
    if not layer.is_convolution:
        raise ValueError("the layer's weight must be shaped (out, in, k, k)")
    return F.get("shape", 0) == layer.weight.shape[1]


def feature_maps(images: DataFrame, layer: Layer) -> DataFrame:
    """Convolve each image matching the layer's input channels, returning (image_id, shape, maps).

    Pixels are scaled to [0, 1]. The feature maps preserve the image's height and width.
    """

    def convolve(ids: np.ndarray, block: np.ndarray) -> dict:
        maps = _convolve_block(block, layer)
        return {
            "image_id": ids,
            "shape": _shape_column(maps),
            "maps": from_matrix(maps),
        }

    schema = "image_id bigint, shape array<int>, maps array<double>"
    return _map_blocks(images.filter(matches_input_channels(layer)), convolve, schema)


def feature_map_summaries(images: DataFrame, layer: Layer) -> DataFrame:
    """Compute four summary values for each of an image's feature maps, as arrays indexed by channel.

    The maps are forty times the size of the pixels, so they are reduced as soon as they are computed.
    """

    def summarise(ids: np.ndarray, block: np.ndarray) -> dict:
        maps = _convolve_block(block, layer)
        height, width = maps.shape[2:]
        return {
            "image_id": ids,
            "abs_sum": from_matrix(np.abs(maps).sum(axis=2).sum(axis=2)),
            "peak": from_matrix(maps.max(axis=2).max(axis=2)),
            "top_right": from_matrix(maps[:, :, 0, -1]),
            "centre": from_matrix(maps[:, :, height // 2, width // 2]),
        }

    schema = (
        "image_id bigint, abs_sum array<double>, peak array<double>, top_right array<double>, "
        "centre array<double>"
    )
    return _map_blocks(images.filter(matches_input_channels(layer)), summarise, schema)


def max_pool(images: DataFrame) -> DataFrame:
    """Downsample each image with 2x2 max pooling; an odd trailing row or column is dropped."""

    def pool(ids: np.ndarray, block: np.ndarray) -> dict:
        pooled = layers.from_image_layout(
            layers.max_pool(layers.to_image_layout(block))[0]
        )
        return {
            "image_id": ids,
            "shape": _shape_column(pooled),
            "pixels": from_matrix(pooled),
        }

    return _map_blocks(
        images, pool, "image_id bigint, shape array<int>, pixels array<smallint>"
    )


def _map_blocks(images: DataFrame, transform: Callable, schema: str) -> DataFrame:
    """Call ``transform(ids, block)`` on blocks of shape (image, channel, height, width)."""

    def transform_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shape, row_indices in group_rows_by_shape(batch["shape"], 3):
                chunk_size = max(1, VALUES_PER_PASS // math.prod(shape))
                for start in range(0, len(row_indices), chunk_size):
                    chunk = batch.take(row_indices[start : start + chunk_size])
                    block = to_matrix(chunk["pixels"], math.prod(shape)).reshape(
                        -1, *shape
                    )
                    yield pa.record_batch(
                        transform(chunk["image_id"].to_numpy(), block)
                    )

    return images.select("image_id", "shape", "pixels").mapInArrow(
        transform_partition, schema
    )


def _convolve_block(block: np.ndarray, layer: Layer) -> np.ndarray:
    maps = layers.convolution(layers.to_image_layout(block / MAX_PIXEL_VALUE), *layer)[
        0
    ]
    return layers.from_image_layout(maps)


def _shape_column(block: np.ndarray) -> pa.Array:
    return from_matrix(np.tile(np.int32(block.shape[1:]), (len(block), 1)))
