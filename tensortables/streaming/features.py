"""Model scoring and running aggregates over a stream of feature rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tensortables.functions.times import utc_hour_start
from tensortables.networks import scoring
from tensortables.networks.parameters import load_dense
from tensortables.operators.reductions import column_totals
from tensortables.sources import features
from tensortables.sources.storage import run_concurrently
from tensortables.sources.tables import FEATURE_ROWS, MODEL_PARAMS
from tensortables.sources.versioned import UpsertTable, VersionedTable
from tensortables.streaming.micro_batches import deduplicate_stream, run


def follow_scores(
    spark: SparkSession,
    features_path: str,
    parameters_path: str,
    output: str,
    model: str = "mlp",
    files_per_batch: int | None = None,
    every_seconds: int | None = None,
) -> DataFrame:
    """Deduplicate incoming feature rows, append scores for valid rows and quarantine the rest."""
    network = load_dense(MODEL_PARAMS.read(spark, parameters_path), model)
    scores_table = VersionedTable(
        spark,
        f"{output}/scores",
        "row_id bigint, recorded_at timestamp, predicted int, top_score double",
    )
    quarantine_table = VersionedTable(
        spark, f"{output}/quarantine", f"{FEATURE_ROWS.schema}, reason string"
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        checked_df = batch_df.withColumn("reason", features.rejection_reason())
        scored_df = scoring.classify(
            checked_df.filter("reason IS NULL"),
            scoring.sigmoid_scores(network, "features"),
        ).select("row_id", "recorded_at", "predicted", "top_score")
        run_concurrently(
            spark,
            lambda: scores_table.commit(scored_df, batch_id),
            lambda: quarantine_table.commit(
                checked_df.filter("reason IS NOT NULL"), batch_id
            ),
        )

    feature_stream = FEATURE_ROWS.stream(spark, features_path, files_per_batch)
    run(
        deduplicate_stream(feature_stream, "row_id"),
        process_batch,
        output,
        every_seconds,
    )
    return scores_table.read()


def follow_hourly_predictions(
    spark: SparkSession,
    features_path: str,
    parameters_path: str,
    output: str,
    model: str = "mlp",
    files_per_batch: int | None = None,
    every_seconds: int | None = None,
) -> DataFrame:
    """Maintain row count, correct count and mean confidence per UTC hour and predicted class.

    A row updates its ``recorded_at`` hour however late it arrives. Only changed hours are written.
    """
    network = load_dense(MODEL_PARAMS.read(spark, parameters_path), model)
    feature_stream = (
        FEATURE_ROWS.stream(spark, features_path, files_per_batch)
        .filter(F.isnotnull("recorded_at") & features.rejection_reason().isNull())
        .select(
            "row_id",
            "label",
            "features",
            utc_hour_start("recorded_at").alias("hour_start"),
        )
    )
    predictions = scoring.classify(
        deduplicate_stream(feature_stream, "row_id"),
        scoring.sigmoid_scores(network, "features"),
    )
    hourly_stats = predictions.groupBy("hour_start", "predicted").agg(
        F.count("*").alias("n"),
        scoring.n_correct(),
        F.avg("top_score").alias("mean_top_score"),
    )
    table = UpsertTable(
        spark, f"{output}/hours", hourly_stats.schema, ["hour_start", "predicted"]
    )
    run(hourly_stats, table.upsert, output, every_seconds, mode="update")
    return table.read()


def follow_column_totals(
    spark: SparkSession,
    features_path: str,
    output: str,
    width: int = features.WIDTH,
    files_per_batch: int | None = None,
    every_seconds: int | None = None,
) -> DataFrame:
    """Maintain each feature column's running count, sum, mean and maximum over valid rows."""
    feature_stream = (
        FEATURE_ROWS.stream(spark, features_path, files_per_batch)
        .filter(features.rejection_reason(width).isNull())
        .select("row_id", "features")
    )
    totals = column_totals(deduplicate_stream(feature_stream, "row_id"), width)
    table = UpsertTable(spark, f"{output}/columns", totals.schema, ["j"])
    run(totals, table.upsert, output, every_seconds, mode="update")
    return table.read()
