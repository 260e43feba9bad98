"""Jobs that train the convolutional image classifier. Models are written as parameter tables."""

from dataclasses import replace

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tensortables.functions.checks import first_failed_rule
from tensortables.jobs.scoring import classify_images
from tensortables.networks import batching, scoring, training
from tensortables.networks.network import Network, random_layers
from tensortables.networks.parameters import load_convolutional, parameter_table
from tensortables.networks.resuming import ResumableRun, ShouldStop
from tensortables.networks.staging import staged
from tensortables.networks.training import EPOCHS, RATE
from tensortables.sources import images, labels
from tensortables.sources.storage import write_table, write_tables
from tensortables.sources.tables import IMAGES, MODEL_PARAMS


def train_image_classifier(
    spark: SparkSession,
    images_path: str,
    parameters_path: str,
    output: str,
    model: str = "cnn",
    batch_count: int = 6,
    batch_size: int | None = None,
    seed: int = 42,
    class_count: int = labels.CLASS_COUNT,
    epochs: int = EPOCHS,
    rate: float = RATE,
    *,
    should_stop: ShouldStop | None = None,
) -> DataFrame | None:
    """Train all layers of a stored model, then classify the test images.

    Each epoch has ``batch_count`` batches regardless of dataset size, unless ``batch_size`` is set.
    ``seed`` controls shuffling and initializes a new output layer if the stored one has a different
    class count. Every epoch is checkpointed, and a rerun resumes from the checkpoints in ``output``.
    Returns (image_id, label, predicted), or None if ``should_stop`` ended the run early.
    """

    def load_initial_network() -> Network:
        base_network = load_convolutional(
            MODEL_PARAMS.read(spark, parameters_path), model
        )
        return _with_class_count(base_network, class_count, seed)

    raw_df = IMAGES.read(spark, images_path)
    is_label_valid = labels.has_valid_label(class_count) | ~F.col(
        "is_train"
    ).eqNullSafe(True)
    reason = F.coalesce(
        images.rejection_reason(), first_failed_rule(bad_label=is_label_valid)
    )
    write_table(images.get_rejected_images(raw_df, reason), f"{output}/quarantine")

    size = batch_size if batch_size is not None else batching.split_into(batch_count)
    run = ResumableRun(
        folder=f"{output}/epochs",
        model=model,
        load=load_convolutional,
        data=batching.batch_in_shuffled_order(
            _select_training_images(raw_df, class_count), "image_id", size, seed
        ),
        samples="pixels",
        rate=rate,
        precision=np.float32,
        other_settings={"seed": seed, "classes": class_count},
    )
    trained_network = run.train(load_initial_network, epochs, should_stop)
    if trained_network is None:
        return None

    parameters = parameter_table(spark, trained_network, model)
    output_tables = write_tables(output, model=parameters, losses=run.losses())
    classified_df = classify_images(
        raw_df.filter(labels.is_held_out()),
        load_convolutional(output_tables["model"], model),
    )
    predictions = classified_df.select("image_id", "label", "predicted")
    with scoring.limit_arrow_batch_size(spark):
        return write_table(predictions, f"{output}/predictions")


def train_one_image_epoch(
    spark: SparkSession,
    images_path: str,
    parameters_path: str,
    output: str,
    model: str = "cnn",
    batch_count: int = 4,
    rate: float = RATE,
) -> DataFrame:
    """Run one deterministic epoch in ``image_id`` order and double precision; return the model."""
    network = load_convolutional(MODEL_PARAMS.read(spark, parameters_path), model)
    train_df = _select_training_images(
        IMAGES.read(spark, images_path), network.n_outputs
    )
    data = batching.batch_in_key_order(
        train_df, "image_id", batching.split_into(batch_count)
    )
    with staged(data, "pixels", network, cache=False) as batches:
        for step in training.train_sgd(network, batches, [1], rate):
            network = step.network
    return write_table(parameter_table(spark, network, model), f"{output}/model")


def train_classifier_head(
    spark: SparkSession,
    images_path: str,
    parameters_path: str,
    output: str,
    model: str = "cnn",
    epochs: int = 8,
    batch_count: int = 2,
    rate: float = 0.04,
    momentum: float = 0.5,
    seed: int = 42,
) -> DataFrame:
    """Train only the dense layers of a stored model, then classify the test images.

    The frozen convolutional backbone runs once per image. Its features are written to storage and
    reused for both training and prediction. Returns (image_id, label, predicted).
    """
    network = load_convolutional(MODEL_PARAMS.read(spark, parameters_path), model)
    backbone = replace(
        network, layers=tuple(layer for layer in network.layers if layer.is_convolution)
    )
    head = Network(
        network.layers[len(backbone.layers) :],
        (backbone.n_outputs,),
        hidden_sigmoid=False,
    )

    raw_df = IMAGES.read(spark, images_path)
    extracted_df = images.get_usable_repartitioned(raw_df).select(
        "image_id",
        "is_train",
        "label",
        scoring.raw_scores(backbone, "pixels").cast("array<float>").alias("features"),
    )
    with scoring.limit_arrow_batch_size(spark):
        features = write_table(extracted_df, f"{output}/features")

    train_df = features.filter(labels.is_training(head.n_outputs))
    data = batching.batch_randomly(train_df, "image_id", batch_count, seed)
    with scoring.limit_arrow_batch_size(spark), staged(
        data, "features", head
    ) as batches:
        head = training.fit_standardized(head, batches, epochs, rate, momentum)

    test_df = features.filter(labels.is_held_out())
    classified_df = scoring.classify(test_df, scoring.raw_scores(head, "features"))
    predictions = classified_df.select("image_id", "label", "predicted")
    parameters = parameter_table(
        spark, replace(network, layers=backbone.layers + head.layers), model
    )
    with scoring.limit_arrow_batch_size(spark):
        return write_tables(output, model=parameters, predictions=predictions)[
            "predictions"
        ]


def _select_training_images(raw_df: DataFrame, class_count: int) -> DataFrame:
    train_df = images.filter_usable_with_duplicates(
        raw_df.filter(labels.is_training(class_count))
    )
    return train_df.select("image_id", "pixels", "label")


def _with_class_count(network: Network, class_count: int, seed: int) -> Network:
    if network.n_outputs == class_count:
        return network
    *hidden_layers, output_layer = network.layers
    new_layers = random_layers([(class_count, output_layer.weight.shape[1])], seed)
    return replace(network, layers=(*hidden_layers, *new_layers))
