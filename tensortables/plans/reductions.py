"""Queries that reduce along an axis or compute summary statistics."""

from pyspark.sql import DataFrame, SparkSession

from tensortables.jobs import arrays as array_jobs
from tensortables.operators import ordering, reductions, sparse_reductions, statistics
from tensortables.plans import sql_inputs as sql
from tensortables.sources import features, images, labels, matrices, tensors, vectors
from tensortables.sources.storage import make_unique_path
from tensortables.sources.tables import (
    FEATURE_ROWS,
    IMAGES,
    MATRIX_CELLS,
    TENSORS,
    VECTOR_ENTRIES,
)

_FEATURE_LINES_SQL = f"""(
    WITH cells AS {sql.FEATURE_CELLS}
    SELECT 'row' AS per, i AS idx, j::BIGINT AS pos, v FROM cells
    UNION ALL SELECT 'column', j, i, v FROM cells
    UNION ALL SELECT 'all', 0, 25 * i + j, v FROM cells
)"""

_MATRIX_LINES_SQL = f"""(
    WITH cells AS (
        SELECT *, max(i) OVER whole + 1::DOUBLE AS height, max(j) OVER whole + 1::DOUBLE AS width
        FROM {sql.CELLS} WHERE i >= 0 AND j >= 0 WINDOW whole AS (PARTITION BY matrix)
    )
    SELECT matrix, 'row' AS per, i AS idx, j AS pos, v, width AS length FROM cells
    UNION ALL SELECT matrix, 'column', j, i, v, height FROM cells
    UNION ALL SELECT matrix, 'all', 0, NULL, v, height * width FROM cells
)"""


def sum_axis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the row, column and overall sums of the feature matrix."""
    return reductions.sum_axes(features.load_usable(spark, data_dir), features.WIDTH)


SUM_AXIS_SQL = f"""
WITH cells AS {sql.FEATURE_CELLS}
SELECT 'row' AS per, row_id AS idx, sum(v::DOUBLE) AS total FROM cells GROUP BY row_id
UNION ALL
SELECT 'column', j, coalesce(sum(v::DOUBLE), 0)
FROM range(25) t(j) LEFT JOIN cells USING (j) GROUP BY j
UNION ALL
SELECT 'all', 0, coalesce(sum(v::DOUBLE), 0) FROM cells
"""


def feature_mean_axis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the row, column and overall means of the feature matrix."""
    return reductions.mean_axes(features.load_usable(spark, data_dir), features.WIDTH)


FEATURE_MEAN_AXIS_SQL = f"""
WITH cells AS {sql.FEATURE_CELLS}
SELECT 'row' AS per, row_id AS idx, avg(v::DOUBLE) AS mean FROM cells GROUP BY row_id
UNION ALL SELECT 'column', j, avg(v::DOUBLE) FROM cells GROUP BY j
UNION ALL SELECT 'all', 0, avg(v::DOUBLE) FROM cells HAVING count(*) > 0
"""


def mean_axis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the row, column and overall means of each sparse matrix, including implicit zeros."""
    return sparse_reductions.mean_axes(
        matrices.present(MATRIX_CELLS.load(spark, data_dir))
    )


MEAN_AXIS_SQL = f"""
SELECT matrix, per, idx, sum(v) / any_value(length) AS mean FROM {_MATRIX_LINES_SQL} GROUP BY ALL
"""


def argmax_axis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the feature matrix's row, column and overall argmax; ties use the lowest index."""
    return reductions.argmax_axes(
        features.load_with_duplicates(spark, data_dir), features.WIDTH
    )


ARGMAX_AXIS_SQL = f"""
SELECT per, idx, first(pos ORDER BY v DESC, pos) AS max_pos, max(v) AS max_v
FROM {_FEATURE_LINES_SQL} GROUP BY per, idx
"""


def feature_argmin_axis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the feature matrix's row, column and overall argmin; ties use the lowest index."""
    return reductions.argmin_axes(
        features.load_with_duplicates(spark, data_dir), features.WIDTH
    )


FEATURE_ARGMIN_AXIS_SQL = f"""
SELECT per, idx, first(pos ORDER BY v, pos) AS min_pos, min(v) AS min_v
FROM {_FEATURE_LINES_SQL} GROUP BY per, idx
"""


def argmin_axis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the argmin of each sparse row and column; ties use the lowest index.

    The minimum may be an implicit zero.
    """
    cells_df = matrices.present_with_copies(MATRIX_CELLS.load(spark, data_dir))
    return sparse_reductions.argmin_axes(cells_df)


ARGMIN_AXIS_SQL = f"""
WITH lines AS (
    SELECT *, row_number() OVER (PARTITION BY matrix, per, idx ORDER BY pos) - 1 AS rank
    FROM {_MATRIX_LINES_SQL} WHERE per != 'all'
)
SELECT matrix, per, idx, first(pos ORDER BY v, pos) AS min_pos, min(v) AS min_v
FROM (SELECT matrix, per, idx, pos, v FROM lines
      UNION ALL
      SELECT matrix, per, idx, count(*) FILTER (pos = rank), 0 FROM lines
      GROUP BY matrix, per, idx HAVING count(*) < any_value(length))
GROUP BY ALL
"""


def extremes_with_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's maximum and minimum, with the indices of their first occurrences."""
    return reductions.extremes_with_index(VECTOR_ENTRIES.load(spark, data_dir))


EXTREMES_WITH_INDEX_SQL = f"""
SELECT vector, max(v) AS max_v, first(pos ORDER BY v DESC, pos) AS max_pos,
       first(v ORDER BY NOT isnan(v), v) AS min_v,
       first(pos ORDER BY NOT isnan(v), v, pos) AS min_pos
FROM {sql.ENTRIES} GROUP BY vector
"""


def any_all_true(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check for each vector whether any entry is non-zero, and whether all are."""
    return reductions.any_all_true(VECTOR_ENTRIES.load(spark, data_dir))


ANY_ALL_TRUE_SQL = """
SELECT vector, count(*) FILTER (v != 0) > 0 AS any_true, count(*) FILTER (v = 0) = 0 AS all_true
FROM vector_entries GROUP BY vector
"""


def approx_unique_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each vector's distinct count using a fixed-size sketch."""
    return ordering.approx_unique_count(VECTOR_ENTRIES.load(spark, data_dir))


def approx_sorted_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each vector's quartiles and 1st and 99th percentiles without sorting it."""
    entries_df = vectors.finite(VECTOR_ENTRIES.load(spark, data_dir))
    return ordering.approx_percentiles(entries_df, [1, 25, 50, 75, 99])


def shape_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the tensor table by dtype and rank."""
    is_well_formed = tensors.structural_rejection_reason().isNull()
    return reductions.shape_profile(TENSORS.load(spark, data_dir), is_well_formed)


SHAPE_PROFILE_SQL = f"""
SELECT dtype, len(shape)::INT AS n_axes, count(*) AS n_tensors,
       count(*) FILTER (NOT sound) AS n_malformed,
       count(DISTINCT shape) FILTER (sound) AS n_shapes,
       coalesce(sum(len(vals)) FILTER (sound), 0)::BIGINT AS n_elements,
       max(len(vals)) FILTER (sound) AS max_elements
FROM (SELECT *, {sql.IS_WELL_FORMED} AS sound FROM tensors) GROUP BY ALL
"""


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize each feature by its training mean and standard deviation; write the result."""
    output_path = make_unique_path(spark, "standardized")
    scaled_df = array_jobs.standardize_features(
        spark, FEATURE_ROWS.path(data_dir), output_path
    )
    return scaled_df.selectExpr("row_id", "features AS scaled")


STANDARDIZE_FEATURES_SQL = f"""
WITH cells AS (SELECT * REPLACE (v::DOUBLE AS v) FROM {sql.FEATURE_CELLS})
SELECT row_id, list(if(is_constant, 0, (v - mean) / deviation) ORDER BY j) AS scaled
FROM cells JOIN (
    SELECT j, avg(v) AS mean, stddev_pop(v) AS deviation, min(v) = max(v) AS is_constant
    FROM cells WHERE is_train GROUP BY j
) USING (j)
GROUP BY row_id
"""


def feature_covariance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the population covariance of every pair of feature columns."""
    return statistics.covariance(
        features.load_usable(spark, data_dir), "features", features.WIDTH
    )


FEATURE_COVARIANCE_SQL = f"""
WITH cells AS {sql.FEATURE_CELLS}
SELECT a.j AS i, b.j, covar_pop(a.v::DOUBLE, b.v::DOUBLE) AS covariance
FROM cells a JOIN cells b USING (row_id) GROUP BY a.j, b.j
"""


def class_mean_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the per-pixel mean of each class's training images."""
    train_df = images.get_usable_images(
        IMAGES.load(spark, data_dir).filter(labels.is_training())
    )
    return statistics.class_mean_images(train_df, images.SHAPE)


CLASS_MEAN_IMAGES_SQL = f"""
SELECT label, pos // 1024 AS channel, pos // 32 % 32 AS i, pos % 32 AS j, count(*) AS n,
       avg(pixel) AS mean
FROM (SELECT label, unnest(range(3072))::INT AS pos, unnest(pixels) AS pixel FROM {sql.IMAGES}
      WHERE shape = [3, 32, 32] AND is_train AND label BETWEEN 0 AND 9)
GROUP BY label, pos
"""
