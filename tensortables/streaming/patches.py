"""Maintain the current value of every patched cell from a stream of patches."""

from pyspark.sql import DataFrame, SparkSession

from tensortables.jobs.patches import PatchedTable, read_original_rows
from tensortables.operators import patching
from tensortables.sources import features
from tensortables.sources.storage import create_small_dataframe
from tensortables.sources.tables import CELL_PATCHES
from tensortables.streaming.micro_batches import run


def follow_patches(
    spark: SparkSession,
    features_path: str,
    patches_path: str,
    output: str,
    width: int = features.WIDTH,
    files_per_batch: int | None = None,
    every_seconds: int | None = None,
    n_buckets: int | None = None,
) -> DataFrame:
    """Maintain (row_id, j, v, n_patches), handling out-of-order and duplicate patches.

    A cell's history is unbounded, so it is stored in the patch ledger, not in streaming state.
    A micro-batch touches only the buckets of its patches, as in ``merge_patches``.
    """
    base_df = read_original_rows(spark, features_path, width)
    schema = "row_id bigint, j int, v double, n_patches bigint"
    table = PatchedTable(
        base_df, output, "cells", schema, patching.patched_cells, width, n_buckets
    )
    patch_stream = CELL_PATCHES.stream(spark, patches_path, files_per_batch)
    run(patch_stream, lambda patches, _: table.merge(patches), output, every_seconds)
    if table.has_unmerged_rows:
        table.merge(create_small_dataframe(spark, [], CELL_PATCHES.schema))
    return table.read()
