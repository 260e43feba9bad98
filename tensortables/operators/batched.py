"""Batched multiplication of small matrices, one pair per row."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tensortables.functions import arrays, shapes
from tensortables.functions.checks import first_failed_rule, status
from tensortables.functions.forward import matrix_product


def batch_matmul(pairs: DataFrame) -> DataFrame:
    """Multiply each row's left and right matrices, returning (pair_id, status, shape, vals).

    Pairs with an invalid operand ('bad_operand') or mismatched inner dimensions ('mismatch') are
    retained with a null result.
    """
    left_shape = F.col("left_shape")
    right_shape = F.col("right_shape")
    rejection_reason = first_failed_rule(
        bad_operand=_is_valid_matrix(left_shape, F.col("left_vals"))
        & _is_valid_matrix(right_shape, F.col("right_vals")),
        mismatch=F.get(left_shape, 1) == F.get(right_shape, 0),
    )
    is_ok = F.col("status") == "ok"
    dimensions = F.when(is_ok, F.array_append(left_shape, right_shape[1]))
    product = matrix_product(dimensions, F.col("left_vals"), F.col("right_vals"))
    return pairs.withColumn("status", status(rejection_reason)).select(
        "pair_id",
        "status",
        F.when(is_ok, F.array(left_shape[0], right_shape[1])).alias("shape"),
        product.alias("vals"),
    )


def _is_valid_matrix(shape: Column, values: Column) -> Column:
    has_two_axes = (F.array_size(shape) == 2) & shapes.sizes_at_least(shape, 1)
    return (
        has_two_axes
        & shapes.matches_value_count(shape, values)
        & arrays.all_finite(values)
    )
