"""Tensor tables: small arrays of any rank, with ``dtype``, ``shape`` and ``vals`` in one row."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tensortables.functions import arrays, scalars, shapes
from tensortables.functions.checks import first_failed_rule
from tensortables.sources.tables import TENSORS

# Maps each tensor dtype to its Spark type. Spark has no half-precision type.
SPARK_TYPES = {
    "bool": "boolean",
    "int16": "smallint",
    "int64": "bigint",
    "float16": "float",
    "float32": "float",
    "float64": "double",
}


def structural_rejection_reason() -> Column:
    """Return the rejection reason for an invalid shape or values, or null if well-formed."""
    shape, values = F.col("shape"), F.col("vals")
    return first_failed_rule(
        bad_shape=shapes.sizes_at_least(shape, 0),
        bad_count=shapes.matches_value_count(shape, values),
        bad_value=arrays.all_non_null(values),
    )


def defect() -> Column:
    """Return the rejection reason from the dtype and structural checks, or null if valid."""
    dtype, values = F.col("dtype"), F.col("vals")
    values_fit_type = (
        F.when(dtype == "bool", F.forall(values, lambda v: (v == 0) | (v == 1)))
        .when(
            dtype == "int16",
            F.forall(values, lambda v: scalars.is_integer(v, "smallint")),
        )
        .when(
            dtype == "int64",
            F.forall(values, lambda v: scalars.is_integer(v, "bigint")),
        )
        .otherwise(True)
    )
    return F.coalesce(
        first_failed_rule(bad_dtype=dtype.isin(*SPARK_TYPES)),
        structural_rejection_reason(),
        first_failed_rule(bad_value=values_fit_type),
    )


def typed_values(dtype: str) -> Column:
    """Cast ``vals`` to the element type ``dtype``. Assumes valid tensors of that dtype."""
    if dtype == "float16":
        return F.transform("vals", scalars.to_half)
    if dtype == "bool":
        return F.transform("vals", scalars.to_boolean)
    return F.col("vals").cast(f"array<{SPARK_TYPES[dtype]}>")


def filter_well_formed(tensors: DataFrame) -> DataFrame:
    """Keep tensors with a consistent shape and values, regardless of their declared dtype."""
    return tensors.filter(structural_rejection_reason().isNull())


def load_well_formed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the well-formed tensors from a data directory."""
    return filter_well_formed(TENSORS.load(spark, data_dir))
