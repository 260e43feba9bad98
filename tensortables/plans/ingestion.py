"""Queries that run the ingestion and validation jobs and summarize their output."""

from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tensortables.functions.times import utc_date
from tensortables.jobs import ingestion
from tensortables.plans import sql_inputs as sql
from tensortables.sources.storage import make_unique_path
from tensortables.sources.tables import FEATURE_ROWS, IMAGES, MODEL_PARAMS, TENSORS

FIRST_LOAD_CUTOFF = datetime(2025, 3, 17, tzinfo=UTC)


def tensor_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the tensors as typed tables, and report each one's status, rank and size."""
    tables = ingestion.scan_tensors(
        spark, TENSORS.path(data_dir), make_unique_path(spark, "typed")
    )
    rejected_df = tables.pop("quarantine").selectExpr("tensor_id", "reason AS status")
    valid_dfs = (
        df.selectExpr(
            "tensor_id",
            "'ok' AS status",
            "size(shape) AS n_axes",
            "bigint(size(vals)) AS n_elements",
        )
        for df in tables.values()
    )
    return reduce(DataFrame.union, valid_dfs).unionByName(
        rejected_df, allowMissingColumns=True
    )


TENSOR_SCAN_SQL = f"""
SELECT tensor_id,
       CASE WHEN (dtype IN ('bool', 'int16', 'int64', 'float16', 'float32', 'float64')) IS NOT TRUE
                THEN 'bad_dtype'
            WHEN NOT {sql.SHAPE_IS_VALID} THEN 'bad_shape'
            WHEN NOT {sql.COUNT_FITS_SHAPE} THEN 'bad_count'
            WHEN len(vals) > len(list_filter(vals, lambda v: CASE dtype
                WHEN 'bool' THEN v IN (0, 1)
                WHEN 'int16' THEN v = trunc(v) AND TRY_CAST(v AS SMALLINT) IS NOT NULL
                WHEN 'int64' THEN v = trunc(v) AND TRY_CAST(v AS BIGINT) IS NOT NULL
                ELSE v IS NOT NULL END)) THEN 'bad_value'
            ELSE 'ok' END AS status,
       if(status = 'ok', len(shape)::INT, NULL) AS n_axes,
       if(status = 'ok', len(vals), NULL) AS n_elements
FROM tensors
"""


def labelled_image_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the training and test sets, and report each image's status and pixel checksum."""
    images_df = ingestion.scan_images(
        spark, IMAGES.path(data_dir), make_unique_path(spark, "image-sets")
    )
    pixels = F.explode_outer(F.when(F.col("set") != "quarantine", F.col("pixels")))
    return (
        images_df.withColumn("pixel", pixels)
        .groupBy("image_id", "status", "copies")
        .agg(F.sum("pixel").alias("pixel_sum"))
    )


LABELLED_IMAGE_SCAN_SQL = f"""
SELECT image_id,
       CASE WHEN shape IS DISTINCT FROM [3, 32, 32] THEN 'bad_shape'
            WHEN NOT {sql.PIXELS_ARE_VALID} THEN 'bad_pixels'
            WHEN (label BETWEEN 0 AND 9) IS NOT TRUE THEN 'bad_label'
            WHEN is_train IS NULL THEN 'no_split'
            WHEN is_train THEN 'train' ELSE 'test' END AS status,
       copies, if(status IN ('train', 'test'), list_sum(pixels)::BIGINT, NULL) AS pixel_sum
FROM (SELECT DISTINCT ON (image_id) *, count(*) OVER (PARTITION BY image_id) AS copies FROM images)
"""


def feature_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an initial load up to the cutoff, then an incremental load over the full input.

    Return the stored, quarantined and newly added row counts per recording date.
    """
    input_path = FEATURE_ROWS.path(data_dir)
    output_path = make_unique_path(spark, "feature-store")
    ingestion.ingest_features(
        spark, input_path, output_path, arrived_before=FIRST_LOAD_CUTOFF
    )
    added_df = ingestion.ingest_features(spark, input_path, output_path)

    store = ingestion.FeatureStore(spark, output_path)
    tables = {
        "n_stored": store.rows.read(),
        "n_quarantined": store.quarantine.read(),
        "n_added": added_df,
    }
    tagged_dfs = (
        df.select(
            utc_date("recorded_at").alias("recorded_on"),
            F.lit(metric).alias("counts_as"),
        )
        for metric, df in tables.items()
    )
    count_cols = (
        F.count_if(F.col("counts_as") == metric).alias(metric) for metric in tables
    )
    return reduce(DataFrame.union, tagged_dfs).groupBy("recorded_on").agg(*count_cols)


FEATURE_INGEST_SQL = f"""
SELECT make_timestamp(epoch_us(r.recorded_at))::DATE AS recorded_on,
       count(u.row_id) AS n_stored, count(*) - n_stored AS n_quarantined,
       count(*) FILTER (u.arrived_at >= TIMESTAMPTZ '{FIRST_LOAD_CUTOFF}') AS n_added
FROM (SELECT DISTINCT row_id, recorded_at FROM feature_rows) r
LEFT JOIN {sql.FEATURES} u USING (row_id) GROUP BY recorded_on
"""


def load_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the stored models that pass validation, and report each model's status and size."""
    return ingestion.publish_models(
        spark, MODEL_PARAMS.path(data_dir), make_unique_path(spark, "models")
    )


LOAD_PARAMETERS_SQL = f"""
WITH layers AS (
    SELECT model, layer, list_sort(list(name)) = ['bias', 'weight'] AS is_complete,
           bool_and({sql.SHAPE_IS_VALID} AND {sql.COUNT_FITS_SHAPE}
                    AND len(vals) > 0) AS is_counted,
           bool_and(len(list_filter(vals, lambda v: isfinite(v))) = len(vals)) AS is_finite,
           any_value(shape) FILTER (name = 'weight') AS w,
           any_value(shape) FILTER (name = 'bias') AS b,
           lag(w) OVER (PARTITION BY model ORDER BY layer) AS previous
    FROM model_params GROUP BY model, layer
)
SELECT model,
       CASE WHEN list_sort(list(layer)) != range(1, count(*) + 1) OR NOT bool_and(is_complete)
                THEN 'incomplete'
            WHEN NOT bool_and(is_counted) THEN 'bad_count'
            WHEN NOT bool_and(is_finite) THEN 'not_finite'
            WHEN bool_or(len(w) NOT IN (2, 4) OR b NOT IN ([1], w[:1])
                         OR len(previous) = len(w) AND previous[1] != w[2]) THEN 'bad_shape'
            ELSE 'ok' END AS status,
       count(*)::INT AS n_layers,
       if(status = 'ok', sum(list_product(w) + w[1]), NULL)::BIGINT AS n_parameters
FROM layers GROUP BY model
"""
