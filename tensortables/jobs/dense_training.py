"""Jobs that train dense networks on feature rows. Models are written as parameter tables."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tensortables.jobs.arrays import standardize_features
from tensortables.jobs.scoring import score_features
from tensortables.networks import batching, scoring, training
from tensortables.networks.grouped import train_per_group
from tensortables.networks.network import Network, random_layers
from tensortables.networks.parameters import load_dense, parameter_table, unflatten
from tensortables.networks.resuming import ResumableRun, ShouldStop
from tensortables.networks.staging import staged
from tensortables.networks.training import EPOCHS, RATE
from tensortables.sources import features, labels
from tensortables.sources.storage import (
    truncate_lineage,
    create_small_dataframe,
    write_table,
    write_tables,
)
from tensortables.sources.tables import MODEL_PARAMS
from tensortables.sources.versioned import UpsertTable

# Each batch triggers a Spark job, so keep the default number of batches per epoch small.
BATCHES_PER_EPOCH = 4

_TRIAL_RESULTS_SCHEMA = "trial int, rate double, train_loss double, test_loss double, n_correct bigint, is_best boolean"


def train_dense(
    spark: SparkSession,
    features_path: str,
    parameters_path: str,
    output: str,
    model: str = "mlp",
    epochs: int = EPOCHS,
    batch_size: int | None = None,
    rate: float = RATE,
) -> DataFrame:
    """Train a stored model on batches in ``row_id`` order; write the model and its losses.

    Returns (epoch, running_loss, end_loss): the mean loss during and after each epoch.
    """
    network = load_dense(MODEL_PARAMS.read(spark, parameters_path), model)
    train_df = _read_training_rows(spark, features_path, network.n_outputs)
    batched_data = batching.batch_in_key_order(
        train_df, "row_id", _resolve_batch_size(batch_size)
    )
    with staged(batched_data, "features", network) as batches:
        steps = training.train_sgd(network, batches, range(1, epochs + 1), rate)
        epoch_ends = [step for step in steps if step.ends_epoch]
        epoch_networks = [step.network for step in epoch_ends]
        epoch_metrics = (
            training.evaluate(batches.whole(), epoch_networks) if epoch_ends else []
        )
    losses = [
        (step.epoch, step.running_loss, metrics.loss)
        for step, metrics in zip(epoch_ends, epoch_metrics)
    ]
    return write_tables(
        output,
        model=parameter_table(
            spark, epoch_networks[-1] if epoch_ends else network, model
        ),
        losses=create_small_dataframe(
            spark, losses, "epoch int, running_loss double, end_loss double"
        ),
    )["losses"]


def standardize_train_score(
    spark: SparkSession,
    features_path: str,
    parameters_path: str,
    output: str,
    model: str = "linear",
    epochs: int = EPOCHS,
    batch_size: int | None = None,
    rate: float = RATE,
) -> DataFrame:
    """Standardize the features, train a stored model on them, and compute raw scores for each row.

    The three jobs write to ``standardized``, ``trained`` and ``scored``, each reading the upstream
    outputs. Returns the scores, or an empty DataFrame if there was no training data.
    """
    standardize_features(spark, features_path, f"{output}/standardized")
    scaled_path = f"{output}/standardized/features"
    trained_path = f"{output}/trained"
    losses_df = train_dense(
        spark,
        scaled_path,
        parameters_path,
        trained_path,
        model,
        epochs,
        batch_size,
        rate,
    )
    scores_df = score_features(
        spark, scaled_path, f"{trained_path}/model", f"{output}/scored", model, raw=True
    )
    return scores_df.limit(0) if losses_df.isEmpty() else scores_df


def train_dense_resumably(
    spark: SparkSession,
    features_path: str,
    parameters_path: str,
    output: str,
    model: str = "mlp",
    epochs: int = EPOCHS,
    batch_size: int | None = None,
    rate: float = RATE,
    class_count: int = labels.CLASS_COUNT,
    *,
    should_stop: ShouldStop | None = None,
) -> DataFrame | None:
    """Train like ``train_dense``, but checkpoint each epoch to ``output`` and resume from there.

    Returns the saved model, or None if ``should_stop`` ended the run early.
    """
    train_df = _read_training_rows(spark, features_path, class_count)
    batched_data = batching.batch_in_key_order(
        train_df, "row_id", _resolve_batch_size(batch_size)
    )
    run = ResumableRun(
        f"{output}/epochs", model, load_dense, batched_data, "features", rate
    )
    trained_network = run.train(
        lambda: load_dense(MODEL_PARAMS.read(spark, parameters_path), model),
        epochs,
        should_stop,
    )
    if trained_network is None:
        return None
    return write_table(
        parameter_table(spark, trained_network, model), f"{output}/model"
    )


def step_stored_model(
    spark: SparkSession,
    features_path: str,
    parameters_path: str,
    output: str,
    model: str = "linear",
    step: int = 1,
    rate: float = RATE,
) -> DataFrame:
    """Apply full-batch gradient descent step number ``step`` to one model in a parameter table.

    The first run copies the table to ``output``. Steps are numbered from 1 and must run in order;
    rerunning an applied step is a no-op. Returns the full table, including the other models.
    """
    key_columns = ["model", "layer", "name"]
    table = UpsertTable(spark, f"{output}/parameters", MODEL_PARAMS.schema, key_columns)
    table.upsert(MODEL_PARAMS.read(spark, parameters_path), 0)
    next_step = table.next_version()
    if not 1 <= step <= next_step:
        raise ValueError(f"step {next_step} is due, not step {step}")
    if step == next_step:
        params_df = table.read().filter(F.col("model") == model)
        network = load_dense(params_df, model)
        train_df = _read_training_rows(spark, features_path, network.n_outputs)
        gradients_df = training.gradient_table(
            train_df.dropDuplicates(["row_id"]), "features", network
        )
        table.upsert(training.apply_gradients(params_df, gradients_df, rate), step)
    return table.read()


def sweep_rates(
    spark: SparkSession,
    features_path: str,
    parameters_path: str,
    output: str,
    model: str = "mlp",
    rates: Sequence[float] = (0.01, 0.1, 1.0),
    steps: int = EPOCHS,
) -> DataFrame:
    """Train a stored model at each learning rate, and write the one with the lowest test loss.

    Returns one row per trial. No trials run if the training set or the test set is empty.
    """
    initial_network = load_dense(MODEL_PARAMS.read(spark, parameters_path), model)
    has_label_and_split = labels.has_valid_label(
        initial_network.n_outputs
    ) & F.isnotnull("is_train")
    labeled_df = _read_valid_rows(spark, features_path, has_label_and_split)
    splits = batching.batch_by_value(
        labeled_df, "row_id", F.when(F.col("is_train"), 0).otherwise(1)
    )
    trials = []
    best_model_df = create_small_dataframe(spark, [], MODEL_PARAMS.schema)
    if len(splits.sizes) == 2:
        with staged(splits, "features", initial_network) as (training_set, test_set):
            trained_networks = training.train_with_learning_rates(
                initial_network, training_set, rates, steps
            )
            train_metrics = training.evaluate(training_set, trained_networks)
            test_metrics = training.evaluate(test_set, trained_networks)
        best_index = int(np.nanargmin([metrics.loss for metrics in test_metrics]))
        best_model_df = parameter_table(spark, trained_networks[best_index], model)
        trials = [
            (
                k + 1,
                rate,
                train_metrics[k].loss,
                test_metrics[k].loss,
                test_metrics[k].n_correct,
                k == best_index,
            )
            for k, rate in enumerate(rates)
        ]
    trials_df = create_small_dataframe(spark, trials, _TRIAL_RESULTS_SCHEMA)
    return write_tables(output, model=best_model_df, trials=trials_df)["trials"]


def train_per_source(
    spark: SparkSession,
    features_path: str,
    parameters_path: str,
    output: str,
    model: str = "linear",
    steps: int = EPOCHS,
    rate: float = RATE,
) -> DataFrame:
    """Fit one copy of a stored model per source; write all of them, keyed by ``source_id``.

    Returns (source_id, n, loss_before, loss_after).
    """
    initial_network = load_dense(MODEL_PARAMS.read(spark, parameters_path), model)
    raw_df = features.read_feature_table(
        spark, features_path, "is_train", "label", "source_id"
    )
    train_df = features.usable(
        raw_df.filter(labels.is_training(initial_network.n_outputs))
    )
    fitted_df = truncate_lineage(
        train_per_group(
            train_df, "source_id", "row_id", "features", initial_network, steps, rate
        )
    )
    models_df = fitted_df.select(
        "source_id",
        F.lit(model).alias("model"),
        unflatten(F.col("parameters"), initial_network),
    )
    return write_tables(output, models=models_df, losses=fitted_df.drop("parameters"))[
        "losses"
    ]


def fit_feature_classifier(
    spark: SparkSession,
    features_path: str,
    output: str,
    hidden_width: int = 32,
    class_count: int = labels.CLASS_COUNT,
    epochs: int = 6,
    batch_count: int = BATCHES_PER_EPOCH,
    rate: float = 1.0,
    momentum: float = 0.9,
    seed: int = 42,
) -> DataFrame:
    """Train a two-layer sigmoid classifier from scratch and classify all valid non-training rows.

    Returns (row_id, label, predicted), with predictions made by the saved model.
    """
    layer_shapes = [(hidden_width, features.WIDTH), (class_count, hidden_width)]
    initial_network = Network(random_layers(layer_shapes, seed), (features.WIDTH,))
    train_df = _read_training_rows(spark, features_path, class_count)
    batched_data = batching.batch_randomly(train_df, "row_id", batch_count, seed)
    with staged(batched_data, "features", initial_network) as batches:
        trained_network = training.fit_standardized(
            initial_network, batches, epochs, rate, momentum
        )
    saved_model_df = write_table(
        parameter_table(spark, trained_network, "classifier"), f"{output}/model"
    )

    inference_df = _read_valid_rows(
        spark, features_path, ~labels.is_training(class_count).eqNullSafe(True)
    )
    scores = scoring.raw_scores(load_dense(saved_model_df, "classifier"), "features")
    predictions_df = scoring.classify(inference_df, scores).select(
        "row_id", "label", "predicted"
    )
    return write_table(
        predictions_df.dropDuplicates(["row_id"]), f"{output}/predictions"
    )


def _read_valid_rows(
    spark: SparkSession, features_path: str, condition: Column
) -> DataFrame:
    """Read the valid rows that match ``condition``, without deduplicating."""
    raw_df = features.read_feature_table(spark, features_path, "is_train", "label")
    return features.filter_usable_with_duplicates(raw_df.filter(condition))


def _read_training_rows(
    spark: SparkSession, features_path: str, class_count: int
) -> DataFrame:
    train_df = _read_valid_rows(spark, features_path, labels.is_training(class_count))
    return train_df.select("row_id", "features", "label")


def _resolve_batch_size(batch_size: int | None) -> batching.BatchSize:
    return (
        batch_size if batch_size is not None else batching.split_into(BATCHES_PER_EPOCH)
    )
