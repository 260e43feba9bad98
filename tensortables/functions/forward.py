"""NumPy functions as column expressions, for the dense math that Spark SQL has no kernel for."""

import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

# Side inputs are copied to every executor. Store larger inputs in a table and join them instead.
MAX_SIDE_INPUT_BYTES = 128 * 1024 * 1024

_DOUBLE_ARRAY_TYPE = ArrayType(DoubleType())


def apply_forward(
    samples: Column | str,
    forward_fn: Callable[..., np.ndarray],
    input_shape: Sequence[int],
    output_shape: Sequence[int],
    side_inputs: Sequence = (),
    vectorized: bool = False,
) -> Column:
    """Apply ``forward_fn(sample, *side_inputs)`` to each sample and return the flattened results.

    Each sample is passed as a float64 array of shape ``input_shape``. With ``vectorized``, the
    function receives a batch of samples stacked along a new leading axis, which is much faster.
    The query fails if a result does not match ``output_shape``.
    """
    if len(cloudpickle.dumps(side_inputs)) > MAX_SIDE_INPUT_BYTES:
        raise ValueError(f"side inputs may take at most {MAX_SIDE_INPUT_BYTES} bytes")

    def apply_and_validate(
        values: np.ndarray, expected_shape: tuple[int, ...]
    ) -> np.ndarray:
        result = np.asarray(forward_fn(values, *side_inputs), dtype=np.float64)
        if result.shape != expected_shape:
            raise ValueError(
                f"forward returned shape {result.shape}, but {expected_shape} was declared"
            )
        return result

    def forward_pass(flat_block: np.ndarray) -> np.ndarray:
        block = flat_block.astype(np.float64).reshape(len(flat_block), *input_shape)
        if vectorized:
            return apply_and_validate(block, (len(block), *output_shape))
        return np.stack(
            [apply_and_validate(sample, tuple(output_shape)) for sample in block]
        )

    return map_blocks(samples, math.prod(input_shape), forward_pass)


def map_blocks(
    samples: Column | str, width: int, transform: Callable[[np.ndarray], np.ndarray]
) -> Column:
    """Apply ``transform`` to an array column in (rows, width) batches; it must return doubles."""

    @F.arrow_udf(_DOUBLE_ARRAY_TYPE)
    def transform_block(column: pa.Array) -> pa.Array:
        return from_matrix(transform(to_matrix(column, width)))

    return transform_block(samples)


def matrix_product(dims: Column, left: Column, right: Column) -> Column:
    """Multiply two flattened matrices per row. The result is flattened, or null if ``dims`` is null.

    ``dims`` is [n, m, p] for fully populated operands of shape (n, m) and (m, p). All rows in a
    batch that share the same dimensions are multiplied in one call.
    """

    @F.arrow_udf(_DOUBLE_ARRAY_TYPE)
    def multiply(
        dims: pa.Array, left_batch: pa.Array, right_batch: pa.Array
    ) -> pa.Array:
        chunks = [pa.nulls(1, pa.list_(pa.float64()))]
        result_indices = np.zeros(len(dims), np.int64)
        offset = 1
        for (n, m, p), row_indices in group_rows_by_shape(dims, 3):
            x = to_matrix(left_batch.take(row_indices), n * m).reshape(-1, n, m)
            y = to_matrix(right_batch.take(row_indices), m * p).reshape(-1, m, p)
            chunks.append(from_matrix(np.matmul(x, y, dtype=np.float64)))
            result_indices[row_indices], offset = offset + np.arange(
                len(row_indices)
            ), offset + len(row_indices)
        return pa.concat_arrays(chunks).take(result_indices)

    return multiply(
        dims, F.when(dims.isNotNull(), left), F.when(dims.isNotNull(), right)
    )


def group_rows_by_shape(
    shapes: pa.Array, ndim: int
) -> Iterator[tuple[list[int], np.ndarray]]:
    """Yield each distinct non-null shape in a list column, with its row indices."""
    row_indices = np.flatnonzero(shapes.is_valid())
    dims = to_matrix(shapes.drop_null(), ndim)
    unique_shapes, group_ids, counts = np.unique(
        dims, axis=0, return_inverse=True, return_counts=True
    )
    return zip(
        unique_shapes.tolist(),
        np.split(row_indices[np.argsort(group_ids)], np.cumsum(counts)),
    )


def to_matrix(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert a list column to a (rows, width) matrix; raise on ragged rows or nulls."""
    values = pc.list_flatten(column)
    lengths = pc.list_value_length(column).to_numpy(zero_copy_only=False)
    if values.null_count or (lengths != width).any():
        raise ValueError(f"every sample must hold exactly {width} non-null values")
    return values.to_numpy(zero_copy_only=False).reshape(len(column), width)


def from_matrix(block: np.ndarray) -> pa.Array:
    """Convert a NumPy array to a list column with one flattened list per first-axis index."""
    offsets = np.arange(len(block) + 1) * math.prod(block.shape[1:])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), block.ravel())
