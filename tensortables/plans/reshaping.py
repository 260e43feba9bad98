"""Queries that reshape, transpose or concatenate arrays without changing their values."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tensortables.functions import shapes
from tensortables.jobs.arrays import combine_features
from tensortables.jobs.matrices import transpose_features, transpose_matrices
from tensortables.operators import reshaping
from tensortables.operators.partitioning import drop_copies_in_ranges
from tensortables.plans import sql_inputs as sql
from tensortables.sources import features, tensors, vectors
from tensortables.sources.storage import make_unique_path
from tensortables.sources.tables import (
    FEATURE_ROWS,
    MATRIX_CELLS,
    PAIRED_ROWS,
    VECTOR_ENTRIES,
)


def reshape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reshape each vector into rows of ten elements."""
    return reshaping.fold_vectors(VECTOR_ENTRIES.load(spark, data_dir), width=10)


RESHAPE_SQL = f"""
SELECT vector, i, list_transform(range(10), lambda slot: by_slot[slot]) AS vals
FROM (SELECT vector, ((pos::HUGEINT - slot) // 10)::BIGINT AS i, map(list(slot), list(v)) AS by_slot
      FROM (SELECT *, (pos % 10 + 10) % 10 AS slot FROM {sql.ENTRIES}) GROUP BY ALL)
"""


def reshape_tensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reshape each tensor to (3, -1) and (-1, 4); a shape incompatible with its size is null."""
    values = F.col("vals")
    return tensors.load_well_formed(spark, data_dir).select(
        "tensor_id",
        shapes.reshape(values, (3, -1)).alias("three_rows"),
        shapes.reshape(values, (-1, 4)).alias("four_columns"),
        "vals",
    )


RESHAPE_TENSORS_SQL = f"""
SELECT tensor_id, if(n % 3 = 0, [3, n // 3], NULL) AS three_rows,
       if(n % 4 = 0, [n // 4, 4], NULL) AS four_columns, vals
FROM (SELECT *, len(vals)::INT AS n FROM {sql.TENSORS})
"""


def flatten_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the feature matrix into a single vector in row-major order."""
    return reshaping.flatten_all(features.load_usable(spark, data_dir), features.WIDTH)


FLATTEN_ALL_SQL = f"SELECT 25 * i + j AS pos, v FROM {sql.FEATURE_CELLS}"


def flatten_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each tensor along its batch axis into one flattened vector per sample."""
    return reshaping.flatten_rows(tensors.load_well_formed(spark, data_dir))


FLATTEN_ROWS_SQL = f"""
SELECT tensor_id, i, vals[i * width + 1 : (i + 1) * width] AS vals
FROM (SELECT *, unnest(range(shape[1]))::INT AS i, len(vals) // shape[1] AS width
      FROM {sql.TENSORS} WHERE shape[1] > 0)
"""


def transpose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transpose each sparse matrix, and write it with each cell's ordinal within its new row."""
    return transpose_matrices(
        spark, MATRIX_CELLS.path(data_dir), make_unique_path(spark, "transposed")
    )


TRANSPOSE_SQL = f"""
SELECT matrix, i, j, row_number() OVER (PARTITION BY matrix, i ORDER BY j) - 1 AS slot, v
FROM (SELECT matrix, j AS i, c.i AS j, v FROM {sql.CELLS} c)
"""


def permute_axes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Swap the last two axes of every rank-3 tensor, which transposes each of its samples."""
    return reshaping.permute_axes(tensors.load_well_formed(spark, data_dir), (0, 2, 1))


PERMUTE_AXES_SQL = f"""
SELECT tensor_id, [b, m, n] AS shape,
       list_transform(range(len(vals)),
                      lambda p: vals[p // (m * n) * (m * n) + p % n * m + p // n % m + 1]) AS vals
FROM (SELECT tensor_id, shape[1] AS b, shape[2] AS n, shape[3] AS m, vals
      FROM {sql.TENSORS} WHERE len(shape) = 3)
"""


def unit_axes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tensor's unsqueezed and squeezed shapes, leaving its values unchanged."""
    shape = F.col("shape")
    return tensors.load_well_formed(spark, data_dir).select(
        "tensor_id",
        shapes.unsqueeze(shape, 0).alias("added_at_0"),
        shapes.unsqueeze(shape, 1).alias("added_at_1"),
        shapes.squeeze(shape, 1).alias("dropped_at_1"),
        "vals",
    )


UNIT_AXES_SQL = f"""
SELECT tensor_id, [1] || shape AS added_at_0,
       if(len(shape) > 0, shape[:1] || [1] || shape[2:], NULL) AS added_at_1,
       if(shape[2] = 1, shape[:1] || shape[3:], shape) AS dropped_at_1, vals
FROM {sql.TENSORS}
"""


def concat_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the paired rows to the feature rows, and assign sequential row indices."""
    tables = (FEATURE_ROWS, PAIRED_ROWS)
    deduplicate = partial(
        drop_copies_in_ranges, key="row_id", drop_copies=features.usable
    )
    return reshaping.concat_rows(
        {t.name: deduplicate(t.load(spark, data_dir)) for t in tables}
    )


CONCAT_ROWS_SQL = f"""
SELECT row_number() OVER (ORDER BY origin, row_id) - 1 AS pos, *
FROM (SELECT 'feature_rows' AS origin, row_id, features FROM {sql.FEATURES}
      UNION ALL SELECT 'paired_rows', row_id, features FROM {sql.PAIRED_FEATURES})
"""


def concat_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate each sample's two feature vectors, and write the result."""
    paths = FEATURE_ROWS.path(data_dir), PAIRED_ROWS.path(data_dir)
    return combine_features(spark, *paths, make_unique_path(spark, "combined"))


CONCAT_COLUMNS_SQL = f"SELECT row_id, x || y AS features FROM {sql.FEATURE_PAIRS}"


def feature_transpose_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the transposed feature matrix as cells; return them with row_id and row-major index."""
    tables = transpose_features(
        spark, FEATURE_ROWS.path(data_dir), make_unique_path(spark, "transpose")
    )
    positions_df = tables["positions"].withColumnRenamed("pos", "j")
    flat_pos = (positions_df.count() * F.col("i") + F.col("j")).alias("flat_pos")
    return (
        tables["cells"]
        .join(positions_df, "j")
        .select("i", "j", "row_id", flat_pos, "v")
    )


FEATURE_TRANSPOSE_JOB_SQL = f"""
SELECT c.j::BIGINT AS i, c.i AS j, row_id, n * c.j + c.i AS flat_pos, v::DOUBLE AS v
FROM {sql.FEATURE_CELLS} c JOIN {sql.FEATURE_MATRIX} USING (row_id) WHERE v != 0
"""


def vector_as_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reshape each vector into row and column matrices, with each cell's original vector index."""
    entries_df = vectors.load_non_null(spark, data_dir)
    row_vectors_df, column_vectors_df = (
        reshaping.vectors_as_matrices(entries_df, axis).select(
            "matrix",
            F.lit(axis).alias("axis"),
            *("i", "j", "height", "width"),
            reshaping.position_in_vector(axis),
            "v",
        )
        for axis in (0, 1)
    )
    return row_vectors_df.union(column_vectors_df)


VECTOR_AS_MATRIX_SQL = f"""
SELECT vector AS matrix, axis, if(axis = 0, 0, pos) AS i, if(axis = 0, pos, 0) AS j,
       if(axis = 0, 1, n) AS height, if(axis = 0, n, 1) AS width, pos, v
FROM (SELECT *, unnest([0, 1]) AS axis,
             TRY_CAST(max(pos) OVER (PARTITION BY vector) + 1::HUGEINT AS BIGINT) AS n
      FROM {sql.ENTRIES} WHERE pos >= 0)
"""
