"""Queries for element-wise operations."""

import operator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tensortables.functions import arrays, scalars
from tensortables.jobs.arrays import combine_vectors, increment_tensors, match_features
from tensortables.operators import sparse
from tensortables.operators.statistics import column_moments
from tensortables.plans import sql_inputs as sql
from tensortables.sources import features, matrices, vectors
from tensortables.sources.storage import make_unique_path
from tensortables.sources.tables import (
    FEATURE_ROWS,
    MATRIX_CELLS,
    PAIRED_ROWS,
    TENSORS,
    VECTOR_ENTRIES,
)


def tensor_increment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add 1 to every element of every well-formed tensor, and write the results."""
    return increment_tensors(
        spark, TENSORS.path(data_dir), make_unique_path(spark, "incremented")
    )


TENSOR_INCREMENT_JOB_SQL = f"""
SELECT tensor_id, shape, list_transform(vals, lambda v: v + 1) AS vals FROM {sql.TENSORS}
"""


def sigmoid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the sigmoid function to each vector entry, mapping any magnitude into [0, 1]."""
    activation = scalars.sigmoid(F.col("v")).alias("activation")
    return vectors.load_non_null(spark, data_dir).select("vector", "pos", activation)


SIGMOID_SQL = f"SELECT vector, pos, 1 / (1 + exp(-v)) AS activation FROM {sql.ENTRIES}"


def unary_math(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the square, sqrt, exp, abs and clamp_min(0) of each vector entry."""
    v = F.col("v")
    return vectors.load_non_null(spark, data_dir).select(
        "vector",
        "pos",
        scalars.power(v, 2).alias("squared"),
        F.sqrt(v).alias("square_root"),
        F.exp(v).alias("exponential"),
        F.abs(v).alias("magnitude"),
        scalars.clamp_min(v, 0.0).alias("clamped"),
    )


UNARY_MATH_SQL = f"""
SELECT vector, pos, v * v AS squared, if(v < 0, 'NaN'::DOUBLE, sqrt(v)) AS square_root,
       exp(v) AS exponential, abs(v) AS magnitude, if(v < 0, 0, v) AS clamped
FROM {sql.ENTRIES}
"""


def remainder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each vector entry modulo 2 and modulo -2, and flag even values."""
    mod_two = scalars.remainder(F.col("v"), 2.0)
    return vectors.load_non_null(spark, data_dir).select(
        "vector",
        "pos",
        mod_two.alias("mod_two"),
        scalars.remainder(F.col("v"), -2.0).alias("mod_minus_two"),
        (mod_two == 0).alias("is_even"),
    )


REMAINDER_SQL = f"""
SELECT vector, pos, if(r < 0, r + 2, r) AS mod_two, if(r > 0, r - 2, r) AS mod_minus_two,
       r = 0 AS is_even
FROM (SELECT *, v % 2 AS r FROM {sql.ENTRIES})
"""


def where_select(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leave vector entries greater than 5 unchanged and double all others."""
    v = F.col("v")
    mask = scalars.greater(v, 5.0)
    return vectors.load_non_null(spark, data_dir).select(
        "vector",
        "pos",
        mask.alias("kept"),
        F.when(mask, v).otherwise(2 * v).alias("chosen"),
    )


WHERE_SELECT_SQL = f"""
SELECT vector, pos, v > 5 AND NOT isnan(v) AS kept, if(kept, v, 2 * v) AS chosen FROM {sql.ENTRIES}
"""


def cast_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each vector entry to boolean, smallint, bigint and float; integer overflow is null."""
    v = F.col("v")
    return vectors.load_non_null(spark, data_dir).select(
        "vector",
        "pos",
        scalars.to_boolean(v).alias("as_bool"),
        scalars.to_integer(v, "smallint").alias("as_short"),
        scalars.to_integer(v, "bigint").alias("as_long"),
        v.cast("float").alias("as_float"),
    )


CAST_VALUES_SQL = f"""
SELECT vector, pos, v != 0 AS as_bool, TRY_CAST(trunc(v) AS SMALLINT) AS as_short,
       TRY_CAST(trunc(v) AS BIGINT) AS as_long,
       coalesce(TRY_CAST(v AS FLOAT), sign(v) * 'inf'::FLOAT) AS as_float
FROM {sql.ENTRIES}
"""


def quantize_half(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantize each vector entry to half precision, and flag lossless conversions."""
    entries_df = vectors.load_non_null(spark, data_dir)
    quantized_df = entries_df.withColumn("half_value", scalars.to_half(F.col("v")))
    # Spark treats NaN = NaN as true, which is intended here: a preserved NaN is lossless.
    return quantized_df.selectExpr(
        "vector", "pos", "half_value", "half_value = v AS lossless"
    )


QUANTIZE_HALF_SQL = f"""
SELECT vector, pos,
       CASE WHEN abs(v) < 65520 THEN round_even(v / spacing, 0) * spacing
            ELSE v * 'inf'::DOUBLE END::FLOAT AS half_value,
       half_value::DOUBLE = v AS lossless
FROM (SELECT *, 2 ** (floor(log2(greatest(abs(v), 2 ** -14))) - 10) AS spacing FROM {sql.ENTRIES})
"""


def compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build boolean masks for features that are positive, negative or equal to the paired row's."""
    features_df = features.get_complete_rows(FEATURE_ROWS.load(spark, data_dir))
    paired_df = features.get_complete_rows(PAIRED_ROWS.load(spark, data_dir))
    return features_df.join(
        paired_df.withColumnRenamed("features", "pair"), "row_id", "left"
    ).select(
        "row_id",
        F.transform("features", lambda v: scalars.greater(v, 0.0)).alias("is_positive"),
        F.transform("features", lambda v: scalars.less(v, 0.0)).alias("is_negative"),
        F.zip_with("features", "pair", scalars.equal).alias("is_equal"),
    )


COMPARE_SQL = """
WITH a AS (SELECT DISTINCT ON (row_id) * FROM feature_rows
           WHERE len(features) = 25 AND list_count(features) = 25),
     b AS (SELECT DISTINCT ON (row_id) * FROM paired_rows
           WHERE len(features) = 25 AND list_count(features) = 25)
SELECT row_id,
       list_transform(a.features, lambda x: x > 0 AND NOT isnan(x)) AS is_positive,
       list_transform(a.features, lambda x: x < 0) AS is_negative,
       if(b.row_id IS NULL, NULL,
          list_transform(a.features, lambda x, k: x = b.features[k] AND NOT isnan(x))) AS is_equal
FROM a LEFT JOIN b USING (row_id)
"""


def elementwise_arithmetic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add, subtract, multiply and divide the two feature vectors of every matched sample."""
    operations = {
        "sums": operator.add,
        "differences": operator.sub,
        "products": operator.mul,
        "quotients": scalars.divide,
    }
    pairs_df = matched_pairs(spark, data_dir).selectExpr(
        "row_id", "CAST(x AS array<double>)", "CAST(y AS array<double>)"
    )
    result_cols = (
        F.zip_with("x", "y", op).alias(name) for name, op in operations.items()
    )
    return pairs_df.select("row_id", *result_cols)


ELEMENTWISE_ARITHMETIC_SQL = f"""
SELECT row_id,
       list_transform(x, lambda a, k: a::DOUBLE + y[k]) AS sums,
       list_transform(x, lambda a, k: a::DOUBLE - y[k]) AS differences,
       list_transform(x, lambda a, k: a::DOUBLE * y[k]) AS products,
       list_transform(x, lambda a, k: a::DOUBLE / y[k]) AS quotients
FROM {sql.FEATURE_PAIRS}
"""


def broadcast_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute v - mean and abs(v) ** mean for each feature value, using its column's mean."""
    features_df = features.load_usable(spark, data_dir)
    means = arrays.literal(column_moments(features_df, "features").means)
    return features_df.select(
        "row_id",
        F.zip_with("features", means, operator.sub).alias("centred"),
        F.zip_with("features", means, lambda v, mean: F.pow(F.abs(v), mean)).alias(
            "powered"
        ),
    )


BROADCAST_ROW_SQL = f"""
SELECT row_id, list(v - mean ORDER BY j) AS centred, list(pow(abs(v), mean) ORDER BY j) AS powered
FROM (SELECT row_id, j, v::DOUBLE AS v, avg(v::DOUBLE) OVER (PARTITION BY j) AS mean
      FROM {sql.FEATURE_CELLS})
GROUP BY row_id
"""


def sparse_arithmetic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add, subtract and multiply the flow matrix and its transpose element-wise."""
    flow_df = matrices.one_matrix_with_copies(
        MATRIX_CELLS.load(spark, data_dir), "flow"
    )
    return sparse.with_transpose(flow_df).selectExpr(
        "i",
        "j",
        "v + mirrored AS total",
        "v - mirrored AS difference",
        # A negative value times an implicit zero is -0.0; adding 0 normalizes it to 0.0.
        "v * mirrored + 0D AS product",
    )


SPARSE_ARITHMETIC_SQL = f"""
SELECT i, j, x + y AS total, x - y AS difference, x * y AS product
FROM (SELECT i, j, coalesce(a.v, 0) AS x, coalesce(b.v, 0) AS y
      FROM {sql.matrix("flow")} a FULL JOIN {sql.matrix("flow")} b(j, i, v) USING (i, j))
"""


def vector_arithmetic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add, subtract, multiply, divide and compare the vectors 'x' and 'y' element-wise."""
    paths = VECTOR_ENTRIES.path(data_dir), make_unique_path(spark, "combined")
    return combine_vectors(spark, *paths, "x", "y")


VECTOR_ARITHMETIC_SQL = f"""
SELECT pos, x.v + y.v AS total, x.v - y.v AS difference, x.v * y.v AS product,
       x.v / y.v AS quotient, x.v = y.v AND NOT isnan(x.v) AS is_equal
FROM {sql.ENTRIES} x JOIN {sql.ENTRIES} y USING (pos) WHERE x.vector = 'x' AND y.vector = 'y'
"""


def matched_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the two feature tables into (row_id, x, y), and report unmatched rows."""
    paths = FEATURE_ROWS.path(data_dir), PAIRED_ROWS.path(data_dir)
    return match_features(spark, *paths, make_unique_path(spark, "pairs"))
