"""Queries that generate values for stored shapes, ranges and keys."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tensortables.functions import shapes
from tensortables.jobs.arrays import sample_curves
from tensortables.operators import grids
from tensortables.plans import sql_inputs as sql
from tensortables.sources import features, tensors
from tensortables.sources.storage import make_unique_path
from tensortables.sources.tables import FEATURE_ROWS, GRID_SPECS

SEED = 42


def fill_constant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create arrays of zeros and ones with the shape of each well-formed tensor."""
    zeros, ones = (
        shapes.full(F.col("shape"), F.lit(value).cast("bigint")) for value in (0, 1)
    )
    return tensors.load_well_formed(spark, data_dir).select(
        "tensor_id", "shape", zeros.alias("zeros"), ones.alias("ones")
    )


FILL_CONSTANT_SQL = f"""
SELECT tensor_id, shape, list_transform(vals, lambda v: 0::BIGINT) AS zeros,
       list_transform(vals, lambda v: 1::BIGINT) AS ones
FROM {sql.TENSORS}
"""


def curve_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate square, sine and cosine on each (start, stop, step) range, and write the results."""
    return sample_curves(
        spark, GRID_SPECS.path(data_dir), make_unique_path(spark, "curves")
    )


CURVE_TABLES_SQL = """
SELECT grid_id, k, x_start + k * x_step AS x, x * x AS square, sin(x) AS sine, cos(x) AS cosine
FROM (SELECT *, unnest(range(greatest(ceil((x_stop - x_start) / x_step), 0)::BIGINT)) AS k
      FROM grid_specs
      WHERE isfinite(x_start) AND isfinite(x_stop) AND isfinite(x_step) AND x_step != 0)
"""


def linspace_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate n_points evenly spaced values for each range, including both endpoints."""
    return grids.even_grids(GRID_SPECS.load(spark, data_dir))


LINSPACE_TABLE_SQL = """
SELECT grid_id, k,
       CASE k WHEN 0 THEN x_start WHEN n_points - 1 THEN x_stop
            ELSE x_start + k * ((x_stop - x_start) / (n_points - 1)) END AS x
FROM (SELECT *, unnest(range(n_points)) AS k FROM grid_specs
      WHERE isfinite(x_start) AND isfinite(x_stop))
"""


def random_uniform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate uniform random features in [0, 1) for each sample, using a fixed seed."""
    return grids.random_uniform(
        FEATURE_ROWS.load(spark, data_dir), features.WIDTH, SEED
    )


def random_normal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate standard normal random features for each sample, using a fixed seed."""
    return grids.random_normal(FEATURE_ROWS.load(spark, data_dir), features.WIDTH, SEED)
