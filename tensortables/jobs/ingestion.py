"""Jobs that validate raw tables and publish the valid records."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tensortables.functions.checks import first_failed_rule
from tensortables.networks.parameters import check_models, expand_shared_biases
from tensortables.sources import features, images, labels, tensors
from tensortables.sources.copies import split_duplicate_candidates
from tensortables.sources.storage import (
    run_concurrently,
    scratch_folder,
    write_table,
    write_tables,
)
from tensortables.sources.tables import FEATURE_ROWS, IMAGES, MODEL_PARAMS, TENSORS
from tensortables.sources.versioned import InsertTable


def scan_tensors(
    spark: SparkSession, tensors_path: str, output: str
) -> dict[str, DataFrame]:
    """Validate tensors against their declared type and shape, and write one typed table per dtype.

    Returns all output tables by name, including the quarantine table.
    """
    validated_df = TENSORS.read(spark, tensors_path).withColumn(
        "reason", tensors.defect()
    )
    target = F.when(F.col("reason").isNull(), F.col("dtype")).otherwise("quarantine")
    # The tables differ in schema, so each needs its own write. Partitioning by target first lets
    # each write use partition pruning instead of scanning the whole input.
    with scratch_folder(spark, "tensors") as temp_dir:
        partitioned_df = write_table(
            validated_df.withColumn("target", target), f"{temp_dir}/routed", ["target"]
        )
        tables_by_dtype = {
            dtype: partitioned_df.filter(F.col("target") == dtype).select(
                "tensor_id", "shape", tensors.typed_values(dtype).alias("vals")
            )
            for dtype in tensors.SPARK_TYPES
        }
        quarantine_df = partitioned_df.filter("target = 'quarantine'").drop("target")
        return write_tables(output, **tables_by_dtype, quarantine=quarantine_df)


def scan_images(
    spark: SparkSession,
    images_path: str,
    output: str,
    shape: Sequence[int] = images.SHAPE,
    class_count: int = labels.CLASS_COUNT,
) -> DataFrame:
    """Deduplicate raw labelled images and split them into training, test and quarantine sets.

    Writes the partitions ``images/set=train``, ``set=test`` and ``set=quarantine`` in one pass.
    Each image is stored once, with its ``status`` and its input row count in ``copies``.
    """
    unique_df, candidates_df = split_duplicate_candidates(
        IMAGES.read(spark, images_path), "image_id"
    )
    merged_df = candidates_df.groupBy("image_id").agg(
        *(
            F.any_value(column).alias(column)
            for column in candidates_df.columns
            if column != "image_id"
        ),
        F.count("*").alias("copies"),
    )
    deduplicated_df = merged_df.unionByName(unique_df.withColumn("copies", F.lit(1)))
    reason = F.coalesce(
        images.rejection_reason(shape),
        first_failed_rule(
            bad_label=labels.has_valid_label(class_count),
            no_split=F.isnotnull("is_train"),
        ),
    )
    status = F.coalesce(reason, F.when(F.col("is_train"), "train").otherwise("test"))
    partition_value = F.when(
        F.col("status").isin("train", "test"), F.col("status")
    ).otherwise("quarantine")
    output_df = deduplicated_df.withColumn("status", status).withColumn(
        "set", partition_value
    )
    return write_table(output_df, f"{output}/images", ["set"])


class FeatureStore:
    """Tables of valid and quarantined feature rows, each unique on ``row_id``."""

    def __init__(self, spark: SparkSession, folder: str):
        schema = FEATURE_ROWS.schema
        self.rows = InsertTable(spark, f"{folder}/features", schema, "row_id")
        self.quarantine = InsertTable(
            spark, f"{folder}/quarantine", f"{schema}, reason string", "row_id"
        )


def ingest_features(
    spark: SparkSession,
    delivery_path: str,
    output: str,
    arrived_before: datetime | None = None,
    width: int = features.WIDTH,
) -> DataFrame:
    """Merge a batch of feature rows into the store at ``output`` and return the inserted rows.

    Batches may overlap and contain late-arriving rows. The load is idempotent: a rerun, even after
    a partial load, inserts only missing rows. ``arrived_before`` loads a batch as of that time.
    """
    batch_df = FEATURE_ROWS.read(spark, delivery_path)
    if arrived_before is not None:
        batch_df = batch_df.filter(F.col("arrived_at") < arrived_before)
    store = FeatureStore(spark, output)
    inserted_df, _ = run_concurrently(
        spark,
        lambda: store.rows.insert_new(features.usable(batch_df, width), batch_df),
        lambda: store.quarantine.insert_new(
            features.get_rejected_rows(batch_df, width), batch_df
        ),
    )
    return inserted_df


def publish_models(spark: SparkSession, parameters_path: str, output: str) -> DataFrame:
    """Validate all stored models and publish the valid ones, with biases expanded to full length.

    If a model fails any check, all of its rows are quarantined. Returns each model's status.
    """
    parameters = MODEL_PARAMS.read(spark, parameters_path)
    report = write_table(check_models(parameters), f"{output}/report")
    validated_df = parameters.join(
        report.selectExpr("model", "status AS reason"), "model"
    )
    write_tables(
        output,
        models=expand_shared_biases(
            validated_df.filter("reason = 'ok'").drop("reason")
        ),
        quarantine=validated_df.filter("reason != 'ok'"),
    )
    return report
