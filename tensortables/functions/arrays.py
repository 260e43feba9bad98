"""Expressions on array columns that store one sample per row. Indices are zero-based."""

import json
import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def literal(values: Sequence[float], element_type: str = "double") -> Column:
    """Build an array literal, sending all values to the JVM in one call regardless of length."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")


def all_finite(values: Column) -> Column:
    """Check that a floating-point array has no null, NaN or infinity; false for a null array."""
    # Unlike forall, array_max and array_contains support codegen. NaN sorts above infinity, and
    # array_contains returns null when there is no match and the array contains a null.
    below_infinity = F.coalesce(F.array_max(values) < math.inf, F.lit(True))
    above_minus_infinity = ~F.array_contains(values, F.lit(-math.inf).cast("float"))
    return F.coalesce(below_infinity & above_minus_infinity, F.lit(False))


def all_non_null(values: Column) -> Column:
    """Check that an array has no null elements; false for a null array."""
    return F.coalesce(F.forall(values, lambda value: value.isNotNull()), F.lit(False))


def element_or_null(values: Column, index: Column) -> Column:
    """Return the element at ``index``, counting from the end if negative; null if out of bounds."""
    return F.get(
        values, F.when(index < 0, index + F.array_size(values)).otherwise(index)
    )


def total(values: Column) -> Column:
    """Sum the elements in double precision."""
    return F.aggregate(values, F.lit(0.0), lambda acc, value: acc + value)


def dot(left: Column, right: Column) -> Column:
    """Compute the dot product of two equal-length arrays in double precision."""
    return total(F.zip_with(left, right, lambda x, y: x.cast("double") * y))


def argmax(values: Column) -> Column:
    """Return the index of the first maximum, or of the first NaN if there is one."""
    return (F.array_position(values, F.array_max(values)) - 1).cast("int")


def argmin(values: Column) -> Column:
    """Return the index of the first minimum, or of the first NaN if there is one."""
    max_value = F.array_max(values)
    target = F.when(F.isnan(max_value), max_value).otherwise(F.array_min(values))
    return (F.array_position(values, target) - 1).cast("int")


def cross_entropy(logits: Column, label: Column) -> Column:
    """Compute ``ln(sum(e^logits)) - logits[label]`` without overflowing on large logits."""
    # Store the maximum in the accumulator. Referencing array_max inside the lambda would recompute
    # it for every element.
    initial_acc = F.struct(
        F.array_max(logits).cast("double").alias("top"), F.lit(0.0).alias("mass")
    )
    return F.aggregate(
        logits,
        initial_acc,
        lambda acc, logit: acc.withField(
            "mass", acc["mass"] + F.exp(logit - acc["top"])
        ),
        lambda acc: F.log(acc["mass"]) + (acc["top"] - F.get(logits, label)),
    )
