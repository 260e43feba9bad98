"""Queries that run inference with layers and stored networks, and compute evaluation metrics."""

import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tensortables.functions.forward import apply_forward
from tensortables.jobs import scoring as scoring_jobs
from tensortables.jobs.patches import refresh_scores
from tensortables.networks import scoring
from tensortables.networks.network import Layer, Network
from tensortables.networks.parameters import load_convolutional, load_dense, load_layers
from tensortables.operators import images as image_operators
from tensortables.operators.partitioning import repartition_if_small
from tensortables.operators.sampling import sample_exact
from tensortables.plans import sql_inputs as sql
from tensortables.sources import features, images, labels
from tensortables.sources.storage import truncate_lineage, make_unique_path
from tensortables.sources.tables import (
    CELL_PATCHES,
    EMBEDDINGS,
    FEATURE_ROWS,
    IMAGES,
    MODEL_PARAMS,
    VECTOR_ENTRIES,
)

# Stored dense models to compare, mapped to their layer counts.
COMPARED_MODELS = {
    "linear": 1,
    "mlp": 2,
    "mlp_wide": 2,
    "mlp_deep": 3,
    "mlp_one_bias": 2,
}

_IS_TEST_SQL = "NOT is_train AND label BETWEEN 0 AND 9"


def linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project every feature row through the stored dense layer 'linear'."""
    network = load_dense(MODEL_PARAMS.load(spark, data_dir), "linear")
    outputs = scoring.raw_scores(network, "features").alias("outputs")
    return features.load_usable(spark, data_dir).select("row_id", outputs)


LINEAR_SQL = f"SELECT row_id, scores AS outputs FROM {sql.LINEAR_SCORES}"


def apply_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a custom forward function on every feature row: add 1, project, then apply ReLU."""

    def shift_and_project(samples: np.ndarray, weight: np.ndarray) -> np.ndarray:
        return np.maximum((samples + 1) @ weight.T, 0)

    weight = load_dense(MODEL_PARAMS.load(spark, data_dir), "mlp").layers[0].weight
    outputs = apply_forward(
        "features", shift_and_project, [features.WIDTH], [16], [weight], vectorized=True
    )
    return features.load_usable(spark, data_dir).select(
        "row_id", "label", outputs.alias("outputs")
    )


APPLY_TRANSFORM_SQL = f"""
SELECT row_id, label, list_transform(range(16), lambda k: greatest(0, list_dot_product(
    vals[25 * k + 1 : 25 * k + 25], list_transform(features, lambda x: x::DOUBLE + 1)))) AS outputs
FROM {sql.FEATURES} JOIN model_params ON model = 'mlp' AND layer = 1 AND name = 'weight'
"""


def mlp_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every feature row with the two-layer MLP and write the score table."""
    paths = FEATURE_ROWS.path(data_dir), MODEL_PARAMS.path(data_dir)
    scores = scoring_jobs.score_features(
        spark, *paths, make_unique_path(spark, "scores"), "mlp"
    )
    return scores.drop("label")


MLP_SCORE_SQL = f"SELECT row_id, scores, predicted, top_score FROM {sql.MLP_SCORES}"


def two_unit_network_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each pair of 'x' and 'y' readings with the fixed 2-2-2 network and write the output."""
    output_path = make_unique_path(spark, "reading-scores")
    return scoring_jobs.score_reading_pairs(
        spark, VECTOR_ENTRIES.path(data_dir), output_path
    )


TWO_UNIT_NETWORK_JOB_SQL = f"""
SELECT pos,
       1 / (1 + exp(-(0.1 * g - 0.3 * h))) AS out_0, 1 / (1 + exp(-(0.8 * h - 0.5 * g))) AS out_1,
       1 / (1 + exp(-(0.2 * g + 0.5 * h))) AS tied_0, 1 / (1 + exp(-(0.6 * h - 0.4 * g))) AS tied_1
FROM (SELECT pos, 1 / (1 + exp(-(0.2 * x.v + 0.5 * y.v))) AS g,
             1 / (1 + exp(-(0.6 * y.v - 0.4 * x.v))) AS h
      FROM {sql.vector("x")} x JOIN {sql.vector("y")} y USING (pos))
"""


def embedding_class_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify embeddings with a fixed MLP and return the count and mean top score per class."""
    hidden_weight = np.fromfunction(
        lambda j, i: ((31 * j + 17 * i) % 23 - 11) / 4, (16, 64)
    )
    output_weight = np.fromfunction(
        lambda k, j: ((13 * k + 7 * j) % 17 - 8) / 8, (10, 16)
    )
    network = Network(
        (Layer(hidden_weight, np.zeros(1)), Layer(output_weight, np.zeros(1))), (64,)
    )
    embeddings = EMBEDDINGS.load(spark, data_dir).filter(
        features.rejection_reason(64, "embedding").isNull()
    )
    return (
        scoring.classify(embeddings, scoring.sigmoid_scores(network, "embedding"))
        .groupBy("predicted")
        .agg(F.count("*").alias("n"), F.avg("top_score").alias("mean_top_score"))
    )


EMBEDDING_CLASS_SUMMARY_SQL = """
WITH hidden AS MATERIALIZED (
    SELECT list_transform(range(16), lambda j: 1 / (1 + exp(-list_sum(list_transform(
        embedding, lambda x, i: x::DOUBLE * ((31 * j + 17 * (i - 1)) % 23 - 11) / 4))))) AS h
    FROM embeddings
    WHERE len(embedding) = 64 AND len(list_filter(embedding, lambda x: isfinite(x))) = 64
), scored AS MATERIALIZED (
    SELECT list_transform(range(10), lambda k: 1 / (1 + exp(-list_sum(list_transform(
        h, lambda x, j: x * ((13 * k + 7 * (j - 1)) % 17 - 8) / 8))))) AS scores
    FROM hidden
)
SELECT (list_position(scores, list_max(scores)) - 1)::INT AS predicted, count(*) AS n,
       avg(list_max(scores)) AS mean_top_score
FROM scored GROUP BY predicted
"""


def cross_entropy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the linear classifier's mean and maximum loss on the training and test splits."""
    network = load_dense(MODEL_PARAMS.load(spark, data_dir), "linear")
    return (
        features.load_with_duplicates(spark, data_dir)
        .filter(labels.has_valid_label() & F.isnotnull("is_train"))
        .withColumn("scores", scoring.raw_scores(network, "features"))
        .select("row_id", "is_train", scoring.loss().alias("loss"))
        .dropDuplicates(["row_id"])
        .groupBy("is_train")
        .agg(
            F.count("*").alias("n"),
            F.avg("loss").alias("mean_loss"),
            F.max("loss").alias("max_loss"),
        )
    )


CROSS_ENTROPY_SQL = f"""
SELECT is_train, count(*) AS n, avg({sql.LOSS}) AS mean_loss, max({sql.LOSS}) AS max_loss
FROM {sql.LINEAR_SCORES} WHERE label BETWEEN 0 AND 9 AND is_train IS NOT NULL GROUP BY is_train
"""


def mlp_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the two-layer MLP's confusion matrix on the test set."""
    network = load_dense(MODEL_PARAMS.load(spark, data_dir), "mlp")
    test_df = features.load_usable(spark, data_dir, labels.is_test())
    predictions = scoring.classify(test_df, scoring.sigmoid_scores(network, "features"))
    return scoring.confusion_matrix(predictions, labels.CLASS_COUNT)


MLP_CONFUSION_MATRIX_SQL = f"""
SELECT label, predicted, count(row_id) AS n,
       n / nullif(sum(n) OVER (PARTITION BY label), 0) AS label_share
FROM (SELECT (pair // 10)::INT AS label, (pair % 10)::INT AS predicted FROM range(100) t(pair))
LEFT JOIN (SELECT * FROM {sql.MLP_SCORES} WHERE {_IS_TEST_SQL}) USING (label, predicted)
GROUP BY label, predicted
"""


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the stored dense networks on the test set, with the two-layer MLP as the baseline."""
    model_layers = load_layers(MODEL_PARAMS.load(spark, data_dir), *COMPARED_MODELS)
    networks = {
        model: Network(layers, (features.WIDTH,))
        for model, layers in zip(COMPARED_MODELS, model_layers)
    }
    test_df = features.load_usable(spark, data_dir, labels.is_test())
    return scoring.compare_networks(test_df, "features", networks, baseline="mlp")


MODEL_COMPARISON_SQL = " UNION ALL ".join(f"""
    SELECT '{model}' AS model, count(*) AS n, count(*) FILTER (predicted = label) AS n_correct,
           count(*) FILTER (predicted = expected) AS n_agree, avg({sql.LOSS}) AS mean_loss
    FROM {sql.build_scoring_sql(sql.FEATURES, model, depth, final_sigmoid=False)}
    JOIN (SELECT row_id, predicted AS expected
          FROM {sql.build_scoring_sql(sql.FEATURES, "mlp", 2, final_sigmoid=False)}) USING (row_id)
    WHERE {_IS_TEST_SQL}
    """ for model, depth in COMPARED_MODELS.items())


def half_precision_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the prediction drift caused by storing the two-layer MLP in half precision."""
    network = load_dense(MODEL_PARAMS.load(spark, data_dir), "mlp")
    return scoring.half_precision_drift(
        features.load_usable(spark, data_dir), network, "features"
    )


def rescore_patched_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all feature rows, then refresh the score table from the patch log."""
    paths = (
        table.path(data_dir) for table in (FEATURE_ROWS, CELL_PATCHES, MODEL_PARAMS)
    )
    return refresh_scores(spark, *paths, make_unique_path(spark, "scores"), "mlp")


RESCORE_PATCHED_ROWS_SQL = f"""
SELECT row_id, old.predicted AS predicted_before, new.predicted, new.top_score,
       n_patches > 0 AS rescored
FROM {sql.MLP_SCORES} old
JOIN {sql.build_scoring_sql(sql.PATCHED_FEATURES, "mlp", 2, final_sigmoid=True)} new USING (row_id)
"""


def conv2d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the feature maps of the stored CNN's first layer for each colour image."""
    [(first_layer, *_)] = load_layers(MODEL_PARAMS.load(spark, data_dir), "cnn")
    raw_df = IMAGES.load(spark, data_dir)
    usable_df = repartition_if_small(
        images.filter_usable_with_duplicates(raw_df, shape=None), raw_df
    )
    summaries = image_operators.feature_map_summaries(usable_df, first_layer)
    per_channel = F.posexplode(F.arrays_zip("abs_sum", "peak", "top_right", "centre"))
    return (
        summaries.dropDuplicates(["image_id"])
        .select("image_id", per_channel.alias("channel", "summary"))
        .select("image_id", "channel", "summary.*")
    )


def max_pool2d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Halve the height and width of every usable image by 2x2 max pooling."""
    usable_df = images.filter_usable_with_duplicates(
        IMAGES.load(spark, data_dir), shape=None
    )
    return image_operators.max_pool(usable_df).dropDuplicates(["image_id"])


MAX_POOL2D_SQL = f"""
SELECT image_id, [c, h // 2, w // 2] AS shape,
       list_transform(
           list_transform(range(c * (h // 2) * (w // 2)), lambda p:
               (p // (w // 2) // (h // 2) * h + p // (w // 2) % (h // 2) * 2) * w
               + p % (w // 2) * 2),
           lambda p: greatest(pixels[p + 1], pixels[p + 2], pixels[p + w + 1], pixels[p + w + 2])
       ) AS pixels
FROM (SELECT image_id, shape[1] AS c, shape[2] AS h, shape[3] AS w, pixels FROM {sql.IMAGES})
"""


def cnn_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every image with the CNN and write the score table."""
    paths = IMAGES.path(data_dir), MODEL_PARAMS.path(data_dir)
    return scoring_jobs.score_images(
        spark, *paths, make_unique_path(spark, "scores"), "cnn"
    )


def cnn_evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the CNN's correct prediction count and mean loss on each source's test images."""
    network = load_convolutional(MODEL_PARAMS.load(spark, data_dir), "cnn")
    test_images = IMAGES.load(spark, data_dir).filter(labels.is_test())
    metrics = (
        scoring_jobs.classify_images(test_images, network)
        .groupBy("source_id")
        .agg(
            F.count("*").alias("n"),
            scoring.n_correct(),
            F.avg(scoring.loss()).alias("mean_loss"),
        )
    )
    with scoring.limit_arrow_batch_size(spark):
        return truncate_lineage(metrics)


def approx_cnn_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the CNN's training loss from a 5% sample (at least 100 images, if available)."""
    network = load_convolutional(MODEL_PARAMS.load(spark, data_dir), "cnn")
    raw_df = IMAGES.load(spark, data_dir).filter(labels.is_training())
    sample_df, n_images = sample_exact(
        images.get_usable_images(raw_df),
        "image_id",
        size=lambda n: max(math.ceil(n / 20), 100),
        seed=42,
    )
    scored_df = repartition_if_small(sample_df, raw_df).withColumn(
        "scores", scoring.raw_scores(network, "pixels")
    )
    estimate = scored_df.agg(
        F.lit(n_images).cast("bigint").alias("n"),
        F.count("*").alias("n_sampled"),
        F.avg(scoring.loss()).alias("mean_loss"),
    )
    with scoring.limit_arrow_batch_size(spark):
        return truncate_lineage(estimate)
