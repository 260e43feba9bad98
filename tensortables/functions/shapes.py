"""Expressions on tensors stored as a ``shape`` array and values flattened in row-major order."""

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exceeds Spark's maximum array length, so element counts can be capped here to avoid overflow.
_TOO_MANY_ELEMENTS = 2**31


def sizes_at_least(shape: Column, min_size: int) -> Column:
    """Check that every dimension is at least ``min_size``; false for a null shape or dimension."""
    return F.coalesce(F.forall(shape, lambda size: size >= min_size), F.lit(False))


def element_count(shape: Column) -> Column:
    """Return the product of the dimensions (1 for a scalar); null if any is null or negative."""
    product = F.aggregate(
        shape,
        F.lit(1).cast("bigint"),
        lambda acc, size: F.least(acc * size, F.lit(_TOO_MANY_ELEMENTS)),
    )
    return F.when(sizes_at_least(shape, 0), product)


def matches_value_count(shape: Column, values: Column) -> Column:
    """Check that the number of values equals the shape's element count; never returns null."""
    return F.coalesce(element_count(shape) == F.array_size(values), F.lit(False))


def full(shape: Column, fill_value: Column) -> Column:
    """Return the flattened values of a tensor of the given shape, filled with ``fill_value``."""
    return F.array_repeat(fill_value, element_count(shape).cast("int"))


def reshape(values: Column, sizes: Sequence[int]) -> Column:
    """Return ``sizes`` as a shape, inferring a -1 dimension; null if the value count mismatches."""
    known_sizes = [size for size in sizes if size != -1]
    n_inferred = len(sizes) - len(known_sizes)
    known_product = math.prod(known_sizes)
    if (
        min(known_sizes, default=0) < 0
        or n_inferred > 1
        or (n_inferred and not known_product)
    ):
        raise ValueError(f"{tuple(sizes)} does not determine a shape")
    inferred_size = (F.array_size(values) / max(known_product, 1)).cast("int")
    shape = F.array(
        *(inferred_size if size == -1 else F.lit(size) for size in sizes)
    ).cast("array<int>")
    return F.when(matches_value_count(shape, values), shape)


def unsqueeze(shape: Column, axis: int) -> Column:
    """Insert a dimension of size 1 into the shape at ``axis``; null if the rank is too low."""
    _check_axis(axis)
    return F.when(F.array_size(shape) >= axis, F.array_insert(shape, axis + 1, 1))


def squeeze(shape: Column, axis: int) -> Column:
    """Remove ``axis`` if it exists and has size 1; otherwise return the shape unchanged."""
    _check_axis(axis)
    return F.filter(shape, lambda size, index: (index != axis) | (size != 1))


def split_first_axis(shape: Column, values: Column) -> Column:
    """Split a tensor into flattened slices along axis 0; null if that axis is missing or empty."""
    n_samples = F.get(shape, 0)
    width = (F.array_size(values) / n_samples).cast("int")
    samples = F.transform(
        F.sequence(F.lit(0), n_samples - 1),
        lambda i: F.slice(values, i * width + 1, width),
    )
    return F.when(n_samples > 0, samples)


def permute(
    shape: Column, values: Column, order: Sequence[int]
) -> tuple[Column, Column]:
    """Return the shape and values of a tensor whose axis ``k`` is the input's axis ``order[k]``.

    The tensor must have ``len(order)`` axes.
    """
    if not order or sorted(order) != list(range(len(order))):
        raise ValueError(f"{tuple(order)} is not a permutation of the axes")
    sizes = [shape[axis] for axis in range(len(order))]

    def expand_indices(axis: int, offsets: Column) -> Column:
        stride = F.lit(math.prod(sizes[axis + 1 :]))
        span = (sizes[axis] - 1) * stride
        index_ranges = F.transform(
            offsets, lambda start: F.sequence(start, start + span, stride)
        )
        return F.flatten(index_ranges)

    source_indices = F.array(F.lit(0))
    for axis in order:
        source_indices = expand_indices(axis, source_indices)
    permuted = F.transform(source_indices, lambda index: values[index])
    return (
        F.array(*(sizes[axis] for axis in order)),
        F.when(F.array_size(values) > 0, permuted).otherwise(values),
    )


def _check_axis(axis: int) -> None:
    if axis < 0:
        raise ValueError(f"axes count from 0, got {axis}")
