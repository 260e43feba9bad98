"""Batch inference jobs that apply a network to a table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tensortables.functions.checks import first_failed_rule
from tensortables.functions.scalars import is_finite
from tensortables.networks import scoring
from tensortables.networks.network import Network
from tensortables.networks.parameters import load_convolutional, load_dense, load_layers
from tensortables.operators.alignment import align_vectors
from tensortables.operators.images import feature_maps, matches_input_channels
from tensortables.operators.partitioning import repartition_if_small
from tensortables.sources import features, images
from tensortables.sources.storage import write_tables
from tensortables.sources.tables import IMAGES, MODEL_PARAMS, VECTOR_ENTRIES

Weights = Sequence[Sequence[float]]

# The default weights of the 2-2-2 network: hidden layer, then output layer, one row per unit.
HIDDEN_WEIGHTS = ((0.2, 0.5), (-0.4, 0.6))
OUTPUT_WEIGHTS = ((0.1, -0.3), (-0.5, 0.8))


def score_features(
    spark: SparkSession,
    features_path: str,
    parameters_path: str,
    output: str,
    model: str = "mlp",
    width: int = features.WIDTH,
    raw: bool = False,
) -> DataFrame:
    """Score valid feature rows with a stored dense network, applying a sigmoid unless ``raw``."""
    network = load_dense(MODEL_PARAMS.read(spark, parameters_path), model, width)
    features_df = features.read_feature_table(spark, features_path)
    score_fn = scoring.raw_scores if raw else scoring.sigmoid_scores
    scored_df = scoring.classify(
        features.usable(features_df, width), score_fn(network, "features")
    )
    return write_tables(
        output,
        scores=scored_df.select("row_id", "label", "scores", "predicted", "top_score"),
        quarantine=features.get_rejected_rows(features_df, width),
    )["scores"]


def score_images(
    spark: SparkSession,
    images_path: str,
    parameters_path: str,
    output: str,
    model: str = "cnn",
    shape: Sequence[int] = images.SHAPE,
) -> DataFrame:
    """Score valid images with a stored convolutional network and return the raw scores."""
    network = load_convolutional(
        MODEL_PARAMS.read(spark, parameters_path), model, shape
    )
    raw = IMAGES.read(spark, images_path)
    scores = classify_images(raw, network).select(
        "image_id", "scores", "predicted", "top_score"
    )
    quarantine_df = images.get_rejected_images(raw, images.rejection_reason(shape))
    with scoring.limit_arrow_batch_size(spark):
        return write_tables(output, scores=scores, quarantine=quarantine_df)["scores"]


def extract_feature_maps(
    spark: SparkSession,
    images_path: str,
    parameters_path: str,
    output: str,
    model: str = "cnn",
) -> DataFrame:
    """Write the feature maps from a model's first convolutional layer, for images of any size."""
    [(layer, *_)] = load_layers(MODEL_PARAMS.read(spark, parameters_path), model)
    raw = IMAGES.read(spark, images_path)
    reason = F.coalesce(
        images.rejection_reason(shape=None),
        first_failed_rule(bad_channels=matches_input_channels(layer)),
    )
    return write_tables(
        output,
        maps=feature_maps(images.get_usable_repartitioned(raw, shape=None), layer),
        quarantine=images.get_rejected_images(raw, reason),
    )["maps"]


def classify_images(raw: DataFrame, network: Network) -> DataFrame:
    """Classify valid images, returning one row per ``image_id`` with scores instead of pixels.

    Scoring runs before deduplication, so the shuffle moves a few values per image instead of
    thousands. Materialize the result inside ``scoring.limit_arrow_batch_size``.
    """
    valid_df = repartition_if_small(
        images.filter_usable_with_duplicates(raw, network.input_shape), raw
    )
    classified_df = scoring.classify(valid_df, scoring.raw_scores(network, "pixels"))
    return classified_df.drop("pixels").dropDuplicates(["image_id"])


def score_reading_pairs(
    spark: SparkSession,
    entries_path: str,
    output: str,
    hidden_weights: Weights = HIDDEN_WEIGHTS,
    output_weights: Weights = OUTPUT_WEIGHTS,
    first_vector: str = "x",
    second_vector: str = "y",
) -> DataFrame:
    """Run a 2-2-2 sigmoid network without biases on two vectors aligned by position.

    ``out_*`` uses the output weights. ``tied_*`` uses the hidden weights in both layers.
    """
    pairs = align_vectors(
        VECTOR_ENTRIES.read(spark, entries_path), first_vector, second_vector
    )
    x, y = F.col("x"), F.col("y")
    validated_df = pairs.withColumn(
        "reason", first_failed_rule(no_x=is_finite(x), no_y=is_finite(y))
    )

    hidden_cols = {
        f"hidden_{k}": h
        for k, h in enumerate(scoring.sigmoid_layer([x, y], hidden_weights))
    }
    output_cols = [
        unit.alias(f"{prefix}_{k}")
        for prefix, weights in (("out", output_weights), ("tied", hidden_weights))
        for k, unit in enumerate(
            scoring.sigmoid_layer(list(map(F.col, hidden_cols)), weights)
        )
    ]
    return write_tables(
        output,
        outputs=validated_df.filter("reason IS NULL")
        .withColumns(hidden_cols)
        .select("pos", *output_cols),
        quarantine=validated_df.filter("reason IS NOT NULL"),
    )["outputs"]
