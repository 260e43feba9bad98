"""Queries that batch samples, compute gradients and train networks."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tensortables.jobs import dense_training, image_training
from tensortables.networks.batching import assign_batches
from tensortables.networks.parameters import (
    load_convolutional,
    load_dense,
    explode_parameters,
)
from tensortables.networks.training import gradient_table
from tensortables.plans import sql_inputs as sql
from tensortables.sources import features, images, labels
from tensortables.sources.storage import make_unique_path
from tensortables.sources.tables import FEATURE_ROWS, IMAGES, MODEL_PARAMS, Table


def mini_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign training rows to batches of 64, in stored order and in epoch 1's shuffled order."""
    train_df = features.load_usable(spark, data_dir, labels.is_training())
    return assign_batches(train_df, "row_id", batch_size=64, seed=42, epoch=1)


def batch_gradients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the gradient of the two-layer MLP's mean loss over all training rows."""
    network = load_dense(MODEL_PARAMS.load(spark, data_dir), "mlp")
    train_df = features.load_usable(spark, data_dir, labels.is_training())
    return gradient_table(train_df, "features", network)


def cnn_gradients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the gradient of the CNN's mean loss over all training images."""
    network = load_convolutional(MODEL_PARAMS.load(spark, data_dir), "cnn")
    raw_df = IMAGES.load(spark, data_dir).filter(labels.is_training())
    return gradient_table(images.get_usable_repartitioned(raw_df), "pixels", network)


def sgd_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one gradient step on the linear model and return the old and new parameter values."""
    updated_params = dense_training.step_stored_model(
        spark, *_get_job_paths(spark, data_dir), "linear"
    )
    is_linear = F.col("model") == "linear"
    old_values = explode_parameters(
        MODEL_PARAMS.load(spark, data_dir).filter(is_linear), "old_value"
    )
    new_values = explode_parameters(updated_params.filter(is_linear), "new_value")
    return old_values.join(new_values, ["layer", "name", "pos"])


SGD_STEP_SQL = f"""
WITH errors AS (
    SELECT features, k,
           exp(scores[k + 1] - scores[label + 1] - {sql.LOSS}) - (k = label)::INT AS error
    FROM (SELECT *, unnest(range(10)) AS k FROM {sql.LINEAR_SCORES}
          WHERE is_train AND label BETWEEN 0 AND 9)
), gradients AS (
    SELECT 'weight' AS name, 25 * k + j AS pos, avg(error * features[j + 1]) AS gradient
    FROM (SELECT *, unnest(range(25)) AS j FROM errors) GROUP BY k, j
    UNION ALL SELECT 'bias', k, avg(error) FROM errors GROUP BY k
)
SELECT layer, name, p.pos, old_value, old_value - 0.01 * coalesce(gradient, 0) AS new_value
FROM (SELECT layer, name, unnest(range(len(vals)))::INT AS pos, unnest(vals) AS old_value
      FROM model_params WHERE model = 'linear') p
LEFT JOIN gradients USING (name, pos)
"""


def train_epochs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the two-layer MLP for 20 epochs of four ordered batches and report the losses."""
    return dense_training.train_dense(spark, *_get_job_paths(spark, data_dir), "mlp")


def standardize_train_score_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise the features, train the linear model on the written rows, and classify them."""
    scores = dense_training.standardize_train_score(
        spark, *_get_job_paths(spark, data_dir), "linear"
    )
    return scores.drop("scores")


def train_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt training in epoch 8, resume from a checkpoint and return the final parameters."""
    train = partial(
        dense_training.train_dense_resumably, spark, *_get_job_paths(spark, data_dir)
    )
    train(should_stop=lambda step: (step.epoch, step.batch) == (8, 1))
    return explode_parameters(train(), "v")


def learning_rate_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the two-layer MLP at three learning rates and flag the best one on the test set."""
    return dense_training.sweep_rates(
        spark, *_get_job_paths(spark, data_dir), "mlp", (0.01, 0.1, 1.0)
    )


def per_source_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the linear model separately per source and report the loss before and after training."""
    return dense_training.train_per_source(
        spark, *_get_job_paths(spark, data_dir), "linear"
    )


def mlp_train_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a classifier on the training rows and classify the remaining usable rows."""
    output_path = make_unique_path(spark, "training")
    return dense_training.fit_feature_classifier(
        spark, FEATURE_ROWS.path(data_dir), output_path
    )


def cnn_sgd_epoch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the CNN for one epoch of four ordered batches and return its parameters."""
    model = image_training.train_one_image_epoch(
        spark, *_get_job_paths(spark, data_dir, IMAGES)
    )
    return explode_parameters(model, "v")


def cnn_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train all CNN layers for 20 epochs and classify the test images."""
    return image_training.train_image_classifier(
        spark, *_get_job_paths(spark, data_dir, IMAGES)
    )


def cnn_head_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the dense head on frozen convolutional layers and classify the test images."""
    return image_training.train_classifier_head(
        spark, *_get_job_paths(spark, data_dir, IMAGES)
    )


def _get_job_paths(
    spark: SparkSession, data_dir: str, samples: Table = FEATURE_ROWS
) -> tuple[str, str, str]:
    """Return the sample, parameter and output paths for a training job."""
    return (
        samples.path(data_dir),
        MODEL_PARAMS.path(data_dir),
        make_unique_path(spark, "training"),
    )
