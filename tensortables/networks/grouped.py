"""Train a separate copy of a dense network per group, using full-batch gradient descent.

Groups within the size limit are trained entirely in one task, many at a time. Larger groups are
split into shards (the ``lane`` column), at most one per task, and their parameters are kept in a
table that is joined to the shards at every step. Both paths give the same result, and parameters
never leave the executors.
"""

import operator
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tensortables.functions import arrays
from tensortables.functions.forward import from_matrix, to_matrix
from tensortables.networks.network import Network
from tensortables.networks.stacked import fit_groups
from tensortables.networks.staging import BLOCK_SCHEMA, pack, unpack
from tensortables.operators.joins import join_group_summary
from tensortables.operators.partitioning import shuffle_partitions
from tensortables.sources.storage import truncate_lineage

# Maximum group size for single-task training: 16 MiB of single-precision inputs.
VALUES_PER_TASK = 4 * 1024 * 1024

_STEPS_PER_CHECKPOINT = 7


def train_per_group(
    df: DataFrame,
    group_col: str,
    row_key: str,
    sample_col: str,
    initial_network: Network,
    steps: int,
    rate: float,
    values_per_task: int = VALUES_PER_TASK,
) -> DataFrame:
    """Return (group, n, loss_before, loss_after, parameters); null keys form their own group.

    ``parameters`` has the same layout as ``initial_network.flat()``.
    """
    # Wrap the group key in a struct to make joins on it null-safe.
    keyed_df = df.select(
        F.struct(group_col).alias("key"),
        F.xxhash64(row_key).alias("slot"),
        F.col(sample_col).alias("sample"),
        "label",
    )
    rows_per_task = max(1, values_per_task // initial_network.n_inputs)
    n_partitions = shuffle_partitions(df.sparkSession)
    large_groups_df = truncate_lineage(
        keyed_df.groupBy("key")
        .agg(F.count("*").alias("n"))
        .filter(F.col("n") > rows_per_task)
        .withColumn(
            "lanes", F.least(F.ceil(F.col("n") / rows_per_task), F.lit(n_partitions))
        )
    )
    if large_groups_df.isEmpty():
        fitted_df = _train_in_one_task(keyed_df, initial_network, steps, rate)
    else:
        joined_df = join_group_summary(keyed_df, large_groups_df, ["key"], "slot")
        fitted_df = _train_in_one_task(
            joined_df.filter("lanes IS NULL"), initial_network, steps, rate
        ).unionByName(
            _train_across_tasks(
                joined_df.filter("lanes IS NOT NULL"),
                large_groups_df,
                initial_network,
                steps,
                rate,
            )
        )
    return fitted_df.select("key.*", "n", "loss_before", "loss_after", "parameters")


def _train_in_one_task(
    keyed_df: DataFrame, initial_network: Network, steps: int, rate: float
) -> DataFrame:
    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, group_offsets in _iter_complete_groups(batches):
            samples = to_matrix(rows["sample"], initial_network.n_inputs)
            labels = rows["label"].to_numpy()
            group_sizes = np.diff(group_offsets, append=len(rows))
            results = fit_groups(
                initial_network, samples, labels, group_sizes, steps, rate
            )
            yield pa.record_batch(
                {
                    "key": rows["key"].take(group_offsets),
                    "n": group_sizes,
                    "loss_before": results[:, 0],
                    "loss_after": results[:, 1],
                    "parameters": from_matrix(results[:, 2:]),
                }
            )

    result_schema = (
        "n bigint, loss_before double, loss_after double, parameters array<double>"
    )
    return (
        keyed_df.select("key", "sample", "label")
        .repartition(shuffle_partitions(keyed_df.sparkSession), "key")
        .sortWithinPartitions("key")
        .mapInArrow(fit_partition, f"{_key_field_ddl(keyed_df)}, {result_schema}")
    )


def _iter_complete_groups(
    sorted_batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch sorted rows at group boundaries. Yield each batch with its groups' start offsets."""
    pending = []
    for batch in sorted_batches:
        rows = pa.concat_batches([*pending, batch])
        group_ids = (
            rows["key"].field(0).dictionary_encode(null_encoding="encode").indices
        )
        group_offsets = np.unique(group_ids, return_index=True)[1]
        if len(group_offsets) > 1:
            yield rows[: group_offsets[-1]], group_offsets[:-1]
        pending = [rows[group_offsets[-1] :]]
    if pending:
        yield pending[0], np.zeros(1, np.int64)


def _train_across_tasks(
    keyed_df: DataFrame,
    groups_df: DataFrame,
    initial_network: Network,
    steps: int,
    rate: float,
) -> DataFrame:
    n_inputs = initial_network.n_inputs

    def pack_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pack(batch, "sample", n_inputs, ["key", "lane"])

    # Cap partitions at the shard count, since even empty tasks add overhead at every step.
    n_partitions = min(
        groups_df.agg(F.sum("lanes")).first()[0],
        shuffle_partitions(keyed_df.sparkSession),
    )
    # Cache the blocks partitioned and sorted by join key, so each step shuffles only parameters.
    blocks_df = (
        keyed_df.select("key", F.pmod("slot", "lanes").alias("lane"), "sample", "label")
        .groupBy("key", "lane")
        .applyInArrow(
            pack_shard, f"{_key_field_ddl(keyed_df)}, lane bigint, {BLOCK_SCHEMA}"
        )
        .repartition(n_partitions, "key", "lane")
        .sortWithinPartitions("key", "lane")
        .persist()
    )
    models_df = groups_df.withColumns(
        {
            "parameters": arrays.literal(initial_network.flat()),
            "losses": arrays.literal([]),
        }
    )
    try:
        # An extra step with a learning rate of 0 computes the final loss.
        for step, step_rate in enumerate([rate] * steps + [0.0]):
            models_df = _train_step(blocks_df, models_df, initial_network, step_rate)
            if (steps - step) % _STEPS_PER_CHECKPOINT == 0:
                models_df = truncate_lineage(models_df)
    finally:
        blocks_df.unpersist()
    return models_df.selectExpr(
        "key",
        "n",
        "losses[0] AS loss_before",
        f"losses[{steps}] AS loss_after",
        "parameters",
    )


def _train_step(
    blocks_df: DataFrame, models_df: DataFrame, initial_network: Network, rate: float
) -> DataFrame:
    """Append each group's current loss to its ``losses``, and update its ``parameters``."""
    model_columns = models_df.columns

    def aggregate_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0.0
        for batch in batches:
            model = batch.select(model_columns)[:1]
            network = initial_network.with_flat(
                model["parameters"].flatten().to_numpy()
            )
            total += sum(network.loss_and_gradient(*block) for block in unpack(batch))
        yield model.append_column("share", pa.array([total / model["n"][0].as_py()]))

    shard_models_df = models_df.withColumn(
        "lane", F.expr("explode(sequence(0L, lanes - 1))")
    )
    partials_df = (
        blocks_df.join(shard_models_df.hint("merge"), ["key", "lane"])
        .groupBy("key", "lane")
        .applyInArrow(
            aggregate_shard, f"{models_df.schema.toDDL()}, share array<double>"
        )
    )
    # There is one vector per shard, so the collected list is bounded by the number of tasks.
    means = F.aggregate(
        F.collect_list("share"),
        F.array_repeat(F.lit(0.0), 1 + initial_network.n_parameters),
        lambda acc, x: F.zip_with(acc, x, operator.add),
    )
    passthrough_columns = (
        F.any_value(column).alias(column) for column in model_columns if column != "key"
    )
    gradient = F.slice("means", 2, initial_network.n_parameters)
    return (
        partials_df.groupBy("key")
        .agg(*passthrough_columns, means.alias("means"))
        .withColumn(
            "parameters", F.zip_with("parameters", gradient, lambda p, g: p - rate * g)
        )
        .withColumn("losses", F.array_append("losses", F.col("means")[0]))
        .drop("means")
    )


def _key_field_ddl(df: DataFrame) -> str:
    return df.select("key").schema.toDDL()
