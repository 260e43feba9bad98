"""Online training over a stream of labelled feature rows."""

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tensortables.functions.times import utc_date
from tensortables.networks.batching import batch_by_value
from tensortables.networks.parameters import load_dense, parameter_table
from tensortables.networks.staging import staged
from tensortables.networks.training import RATE, train_sgd
from tensortables.sources import features, labels
from tensortables.sources.storage import truncate_lineage, create_small_dataframe
from tensortables.sources.tables import FEATURE_ROWS, MODEL_PARAMS
from tensortables.sources.versioned import VersionedTable
from tensortables.streaming.micro_batches import run

_STEP_SCHEMA = "step bigint, delivered_on date, n bigint, mean_loss double"
_DELIVERY_KEY = ["modified", "file", "delivered_on"]


def follow_training(
    spark: SparkSession,
    features_path: str,
    parameters_path: str,
    output: str,
    model: str = "mlp",
    rate: float = RATE,
    files_per_batch: int | None = None,
    every_seconds: int | None = None,
) -> DataFrame:
    """Incrementally train a stored dense model, with one gradient step per delivery.

    A delivery is the training rows of one file that arrived on the same UTC day, excluding rows
    already seen. Deliveries are processed in order of modification time, file path and day, so the
    model does not depend on micro-batch boundaries or restarts. The latest version of
    ``models`` holds the current parameters. Returns the step log; each loss is measured before
    its update, on rows that the model has not seen.
    """
    initial_network = load_dense(MODEL_PARAMS.read(spark, parameters_path), model)
    models_table = VersionedTable(
        spark, f"{output}/models", f"{MODEL_PARAMS.schema}, steps bigint"
    )
    steps_table = VersionedTable(spark, f"{output}/steps", _STEP_SCHEMA)
    seen_ids_table = VersionedTable(spark, f"{output}/row_ids", "row_id bigint")

    def train_on_batch(batch_df: DataFrame, batch_id: int) -> None:
        network, step_offset = initial_network, 0
        if batch_id > 0:
            saved_df = models_table.read_versions([batch_id - 1])
            network = load_dense(saved_df, model)
            step_offset = saved_df.select("steps").first().steps
            in_range = F.col("row_id").between(
                *batch_df.agg(F.min("row_id"), F.max("row_id")).first()
            )
            seen_ids = seen_ids_table.read_versions(range(batch_id)).filter(in_range)
            batch_df = batch_df.join(seen_ids, "row_id", "left_anti")
        deliveries, new_df = _deduplicate_deliveries(batch_df)
        dataset = batch_by_value(new_df, "row_id", F.col("delivery"))
        step_log = []
        with staged(dataset, "features", network, cache=False) as batches:
            for (index, n), step in zip(
                dataset.sizes.items(), train_sgd(network, batches, [1], rate)
            ):
                network = step.network
                step_log.append(
                    (
                        step_offset + step.batch,
                        deliveries[index].delivered_on,
                        n,
                        step.loss,
                    )
                )
        seen_ids_table.commit(new_df.select("row_id"), batch_id)
        steps_table.commit(
            create_small_dataframe(spark, step_log, _STEP_SCHEMA), batch_id
        )
        params_df = parameter_table(spark, network, model)
        models_table.commit(
            params_df.withColumn(
                "steps", F.lit(step_offset + len(step_log)).cast("bigint")
            ),
            batch_id,
        )

    feature_stream = FEATURE_ROWS.stream(spark, features_path, files_per_batch).filter(
        labels.is_training(initial_network.n_outputs)
        & features.rejection_reason().isNull()
    )
    training_stream = feature_stream.select(
        "row_id",
        "features",
        "label",
        F.unix_micros("_metadata.file_modification_time").alias("modified"),
        F.col("_metadata.file_path").alias("file"),
        utc_date("arrived_at").alias("delivered_on"),
    )
    run(training_stream, train_on_batch, output, every_seconds)
    return steps_table.read()


def _deduplicate_deliveries(batch_df: DataFrame) -> tuple[list[Row], DataFrame]:
    """Return the sorted deliveries and deduplicated rows, each with its earliest delivery index."""
    deliveries_df = batch_df.select(*_DELIVERY_KEY).distinct()
    deliveries = sorted(deliveries_df.collect())
    delivery_indices = create_small_dataframe(
        batch_df.sparkSession,
        ((*delivery, index) for index, delivery in enumerate(deliveries)),
        f"{deliveries_df.schema.toDDL()}, delivery int",
    )
    grouped = batch_df.join(F.broadcast(delivery_indices), _DELIVERY_KEY).groupBy(
        "row_id"
    )
    value_aggs = (F.any_value(column).alias(column) for column in ("features", "label"))
    return deliveries, truncate_lineage(
        grouped.agg(F.min("delivery").alias("delivery"), *value_aggs)
    )
