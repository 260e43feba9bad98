"""Score samples with a network and compute evaluation metrics. Scoring itself never shuffles."""

from collections.abc import Mapping, Sequence
from contextlib import AbstractContextManager

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tensortables.functions import arrays, scalars
from tensortables.functions.forward import map_blocks
from tensortables.networks import layers
from tensortables.networks.network import Network
from tensortables.sources.storage import setting

_BYTES_PER_BATCH = 2 * 1024 * 1024


def limit_arrow_batch_size(spark: SparkSession) -> AbstractContextManager:
    """Limit Arrow batches to a few hundred images for actions run within this context.

    Spark defaults to 10,000 rows per batch, and Python worker memory scales with the batch size.
    """
    return setting(
        spark, "spark.sql.execution.arrow.maxBytesPerBatch", str(_BYTES_PER_BATCH)
    )


def raw_scores(network: Network, samples: str) -> Column:
    """Return the network's logits for an array column, fusing all layers into one Arrow call."""
    return map_blocks(samples, network.n_inputs, network.scores)


def sigmoid_scores(network: Network, samples: str) -> Column:
    """Return the element-wise sigmoid of the network's logits."""
    return map_blocks(
        samples, network.n_inputs, lambda x: layers.sigmoid(network.scores(x))[0]
    )


def sigmoid_layer(
    inputs: Sequence[Column], weights: Sequence[Sequence[float]]
) -> list[Column]:
    """Apply a small, bias-free dense layer and sigmoid as native expressions on scalar columns."""
    if not weights or any(len(unit_weights) != len(inputs) for unit_weights in weights):
        raise ValueError(
            f"every unit needs one weight for each of the {len(inputs)} inputs"
        )
    terms_per_unit = (
        [x * float(weight) for x, weight in zip(inputs, unit_weights)]
        for unit_weights in weights
    )
    return [scalars.sigmoid(sum(terms[1:], start=terms[0])) for terms in terms_per_unit]


def classify(df: DataFrame, scores: Column) -> DataFrame:
    """Add ``scores``, the ``predicted`` class (lowest index on ties) and its ``top_score``."""
    return df.withColumn("scores", scores).withColumns(
        {
            "predicted": arrays.argmax(F.col("scores")),
            "top_score": F.array_max("scores"),
        }
    )


def loss(scores_col: str = "scores") -> Column:
    """Return the cross-entropy between a column of logits and each row's ``label``."""
    return arrays.cross_entropy(F.col(scores_col), F.col("label"))


def n_correct() -> Column:
    """Return an aggregate expression that counts correct predictions."""
    return F.count_if(F.col("predicted") == F.col("label")).alias("n_correct")


def confusion_matrix(predictions_df: DataFrame, class_count: int) -> DataFrame:
    """Count rows for every (label, predicted) pair, along with the fraction of the label total."""
    all_pairs_df = predictions_df.sparkSession.range(
        class_count**2, numPartitions=1
    ).selectExpr(
        f"int(id div {class_count}) AS label",
        f"int(id % {class_count}) AS predicted",
        "0L AS n",
    )
    counts_df = (
        all_pairs_df.union(predictions_df.selectExpr("label", "predicted", "1L"))
        .groupBy("label", "predicted")
        .agg(F.sum("n").alias("n"))
    )
    label_total = F.sum("n").over(Window.partitionBy("label"))
    return counts_df.withColumn("label_share", F.try_divide("n", label_total))


def compare_networks(
    df: DataFrame, samples: str, networks: Mapping[str, Network], baseline: str
) -> DataFrame:
    """Score labelled rows with several networks in one pass.

    Returns (model, n, n_correct, n_agree, mean_loss), where ``n_agree`` counts the predictions
    that match the baseline network's.
    """
    score_columns = {model: f"scores_{index}" for index, model in enumerate(networks)}
    scored_df = df.withColumns(
        {
            score_columns[model]: raw_scores(network, samples)
            for model, network in networks.items()
        }
    )
    label = F.col("label")
    baseline_prediction = arrays.argmax(F.col(score_columns[baseline]))

    def build_metrics(model: str) -> Column:
        prediction = arrays.argmax(F.col(score_columns[model]))
        return F.struct(
            F.lit(model).alias("model"),
            F.count("*").alias("n"),
            F.count_if(prediction == label).alias("n_correct"),
            F.count_if(prediction == baseline_prediction).alias("n_agree"),
            F.avg(loss(score_columns[model])).alias("mean_loss"),
        )

    metrics_df = scored_df.agg(F.array(*map(build_metrics, networks)).alias("reports"))
    return metrics_df.select(F.inline("reports"))


def half_precision_drift(df: DataFrame, network: Network, samples: str) -> DataFrame:
    """Compare sigmoid scores before and after rounding the network's parameters to half precision.

    Returns (predicted, n, n_changed, max_gap), grouped by the full-precision prediction.
    """
    fp16_network = network.with_flat(
        network.flat().astype(np.float16).astype(np.float64)
    )
    scored_df = classify(df, sigmoid_scores(network, samples)).withColumn(
        "half_scores", sigmoid_scores(fp16_network, samples)
    )
    max_abs_diff = F.array_max(
        F.zip_with("scores", "half_scores", lambda full, half: F.abs(full - half))
    )
    return scored_df.groupBy("predicted").agg(
        F.count("*").alias("n"),
        F.count_if(arrays.argmax(F.col("half_scores")) != F.col("predicted")).alias(
            "n_changed"
        ),
        F.max(max_abs_diff).alias("max_gap"),
    )
