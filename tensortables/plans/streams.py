"""Queries that run a streaming job over all available input and return its output table."""

from pyspark.sql import DataFrame, SparkSession

from tensortables.plans import sql_inputs as sql
from tensortables.sources.storage import make_unique_path
from tensortables.sources.tables import CELL_PATCHES, FEATURE_ROWS, MODEL_PARAMS
from tensortables.streaming import features, patches, training


def stream_mlp_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each row of the feature stream exactly once."""
    paths = FEATURE_ROWS.path(data_dir), MODEL_PARAMS.path(data_dir)
    return features.follow_scores(spark, *paths, make_unique_path(spark, "stream"))


STREAM_MLP_SCORE_SQL = (
    f"SELECT row_id, recorded_at, predicted, top_score FROM {sql.MLP_SCORES}"
)


def stream_hourly_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain hourly metrics per predicted class over the feature stream."""
    paths = FEATURE_ROWS.path(data_dir), MODEL_PARAMS.path(data_dir)
    return features.follow_hourly_predictions(
        spark, *paths, make_unique_path(spark, "stream")
    )


STREAM_HOURLY_PREDICTIONS_SQL = f"""
SELECT to_timestamp(floor(epoch(recorded_at) / 3600) * 3600) AS hour_start, predicted,
       count(*) AS n, count(*) FILTER (label = predicted) AS n_correct,
       avg(top_score) AS mean_top_score
FROM {sql.MLP_SCORES} WHERE recorded_at IS NOT NULL GROUP BY ALL
"""


def stream_column_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each feature column's running total, mean and maximum over the feature stream."""
    output_path = make_unique_path(spark, "stream")
    return features.follow_column_totals(
        spark, FEATURE_ROWS.path(data_dir), output_path
    )


STREAM_COLUMN_TOTALS_SQL = f"""
SELECT j, count(*) AS n, sum(v::DOUBLE) AS total, avg(v::DOUBLE) AS mean, max(v)::DOUBLE AS max_v,
       first(row_id ORDER BY v DESC, row_id) AS max_row_id
FROM {sql.FEATURE_CELLS} GROUP BY j
"""


def stream_update_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the current value of every patched cell over the patch stream."""
    paths = FEATURE_ROWS.path(data_dir), CELL_PATCHES.path(data_dir)
    return patches.follow_patches(spark, *paths, make_unique_path(spark, "stream"))


STREAM_UPDATE_CELLS_SQL = f"SELECT row_id, j, v, n_patches FROM {sql.PATCHED_CELLS}"


def stream_online_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the two-layer MLP on each daily batch of rows and return the training step log."""
    paths = FEATURE_ROWS.path(data_dir), MODEL_PARAMS.path(data_dir)
    return training.follow_training(spark, *paths, make_unique_path(spark, "stream"))
