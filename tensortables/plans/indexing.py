"""Queries that select, sort or update elements by index."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tensortables.functions import arrays, scalars
from tensortables.jobs.patches import merge_patches
from tensortables.operators import cell_indexing, indexing, ordering
from tensortables.plans import sql_inputs as sql
from tensortables.sources import features, matrices, vectors
from tensortables.sources.storage import make_unique_path
from tensortables.sources.tables import (
    CELL_PATCHES,
    FEATURE_ROWS,
    INDEX_REQUESTS,
    MATRIX_CELLS,
    VECTOR_ENTRIES,
)

PROBED_CELLS = (
    (0, 0),
    (0, 1),
    (1, 1),
    (2, 3),
    (1, -1),
    (-1, -1),
    (2000, 5),
    (-2000, 5),
)


def element_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up PROBED_CELLS in the feature matrix; negative indices count from the end."""
    return indexing.lookup_elements(
        features.load_with_duplicates(spark, data_dir), PROBED_CELLS
    )


ELEMENT_LOOKUP_SQL = f"""
SELECT c.i::BIGINT AS i, j, row_id, features[if(j < 0, j, j + 1)] AS v
FROM (VALUES {", ".join(map(str, PROBED_CELLS))}) c(i, j)
LEFT JOIN {sql.FEATURE_MATRIX} m ON c.i IN (m.i, m.i - m.n)
"""


def slice_block(spark: SparkSession, data_dir: str) -> DataFrame:
    """Slice the feature matrix to the middle half of its rows and its first ten columns."""
    return indexing.slice_block(
        features.load_usable(spark, data_dir),
        features.WIDTH,
        row_range=lambda height: slice(height // 4, 3 * height // 4),
        column_range=slice(0, 10),
    )


SLICE_BLOCK_SQL = f"""
SELECT i - n // 4 AS pos, row_id, features[1:10] AS vals
FROM {sql.FEATURE_MATRIX} WHERE i >= n // 4 AND i < 3 * n // 4
"""


def pick_per_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select one element from each feature row, using its label as the index."""
    label_feature = arrays.element_or_null(F.col("features"), F.col("label")).alias(
        "picked"
    )
    features_df = features.load_with_duplicates(spark, data_dir)
    return features_df.select("row_id", "label", label_feature).dropDuplicates(
        ["row_id"]
    )


PICK_PER_ROW_SQL = f"""
SELECT row_id, label, features[if(label < 0, label, label + 1::BIGINT)] AS picked
FROM {sql.FEATURES}
"""


def take_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the feature rows for each index list, preserving its order and duplicates."""
    requests_df = INDEX_REQUESTS.load(spark, data_dir)
    return indexing.take_rows(features.load_usable(spark, data_dir), requests_df)


TAKE_ROWS_SQL = f"""
SELECT request_id, list_id,
       row_number() OVER (PARTITION BY list_id ORDER BY request_id) - 1 AS list_pos,
       row_id, features
FROM index_requests LEFT JOIN {sql.FEATURES} USING (row_id)
"""


def gather_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature value or lookup failure reason for each (row, column) request."""
    requests_df = INDEX_REQUESTS.load(spark, data_dir)
    return indexing.gather_cells(features.load_usable(spark, data_dir), requests_df)


GATHER_CELLS_SQL = f"""
SELECT request_id,
       CASE WHEN features IS NULL THEN 'no_row' WHEN j BETWEEN -25 AND 24 THEN 'ok'
            ELSE 'no_column' END AS status,
       features[if(j < 0, j, j + 1::BIGINT)] AS v
FROM index_requests LEFT JOIN {sql.FEATURES} USING (row_id)
"""


def mask_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep vector entries strictly between 2 and 8, and reindex them in their original order."""
    mask = scalars.greater(F.col("v"), 2.0) & scalars.less(F.col("v"), 8.0)
    return indexing.mask_filter(VECTOR_ENTRIES.load(spark, data_dir), mask)


MASK_FILTER_SQL = f"""
SELECT vector, row_number() OVER (PARTITION BY vector ORDER BY pos) - 1 AS new_pos, pos, v
FROM {sql.ENTRIES} WHERE v > 2 AND v < 8
"""


def sort_with_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort each vector, returning the sorted and original index of every entry."""
    return ordering.sort_with_index(vectors.load_non_null(spark, data_dir))


SORT_WITH_INDEX_SQL = f"""
SELECT vector, row_number() OVER (PARTITION BY vector ORDER BY v, pos) - 1 AS sorted_pos, pos, v
FROM {sql.ENTRIES}
"""


def unique_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's distinct values in ascending order, with their counts."""
    return ordering.unique_values(vectors.load_non_null(spark, data_dir))


UNIQUE_VALUES_SQL = f"""
SELECT vector, row_number() OVER (PARTITION BY vector ORDER BY v) - 1 AS unique_pos, v,
       count(*) AS n
FROM (SELECT vector, v + 0.0 AS v FROM {sql.ENTRIES}) GROUP BY vector, v
"""


def update_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the patch log into a stored copy of the valid feature rows."""
    paths = FEATURE_ROWS.path(data_dir), CELL_PATCHES.path(data_dir)
    return merge_patches(spark, *paths, make_unique_path(spark, "patched"))


UPDATE_CELLS_SQL = f"SELECT * FROM {sql.PATCHED_FEATURES}"


def matrix_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Slice each matrix to the first two thirds of its rows and the middle half of its columns."""
    return cell_indexing.slice_matrices(
        matrices.present_with_copies(MATRIX_CELLS.load(spark, data_dir)),
        rows=lambda height: slice(0, F.floor(2 * height / 3)),
        columns=lambda width: slice(F.floor(width / 4), F.floor(3 * width / 4)),
    )


MATRIX_SLICE_SQL = f"""
SELECT matrix, i, (j - width // 4)::BIGINT AS j, v
FROM (SELECT *, max(i) OVER whole + 1::HUGEINT AS height, max(j) OVER whole + 1::HUGEINT AS width
      FROM {sql.CELLS} WHERE i >= 0 AND j >= 0 WINDOW whole AS (PARTITION BY matrix)) c
WHERE i < 2 * height // 3 AND c.j >= width // 4 AND c.j < 3 * width // 4
"""


def matrix_gather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gather values from matrix 'a' at every (i, j) index stored in the flow matrix."""
    cells_df = MATRIX_CELLS.load(spark, data_dir)
    indices_df = cells_df.filter("matrix = 'flow'").select("i", "j").distinct()
    return cell_indexing.gather(matrices.one_matrix(cells_df, "a"), indices_df)


MATRIX_GATHER_SQL = f"""
WITH a AS (SELECT * FROM {sql.matrix("a")} WHERE i >= 0 AND j >= 0), asked AS (
    SELECT DISTINCT i, j, (SELECT coalesce(max(i) + 1::HUGEINT, 0) FROM a) AS height,
           (SELECT coalesce(max(j) + 1::HUGEINT, 0) FROM a) AS width
    FROM matrix_cells WHERE matrix = 'flow'
)
SELECT r.i, r.j,
       CASE WHEN r.i NOT BETWEEN -height AND height - 1 OR r.j NOT BETWEEN -width AND width - 1
            THEN 'out_of_range' WHEN a.v IS NULL THEN 'absent' ELSE 'present' END AS status,
       if(status = 'out_of_range', NULL, coalesce(a.v, 0)) AS v
FROM asked r
LEFT JOIN a ON a.i = if(r.i < 0, r.i + height, r.i) AND a.j = if(r.j < 0, r.j + width, r.j)
"""
