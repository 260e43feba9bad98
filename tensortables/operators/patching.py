"""Apply an element-level change log to a row table.

A patch overwrites ('set') or increments ('add') one element. Patches are applied in order of
``issued_at``, then ``patch_id``, so a cell's history reduces to its latest overwrite plus any later
increments. Both support partial aggregation, so even a very hot cell is spread across many tasks.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tensortables.functions.checks import first_failed_rule
from tensortables.functions.scalars import is_finite
from tensortables.operators.joins import lookup_join

CELL_KEY = ["row_id", "j"]


def validate_patches(patches: DataFrame, rows: DataFrame, width: int) -> DataFrame:
    """Deduplicate patches and add a rejection ``reason``, which is null for valid patches.

    In valid patches, a negative ``j`` is normalized to the equivalent non-negative index.
    """
    row_ids_df = rows.select("row_id", F.lit(True).alias("has_row"))
    # Duplicates are identical. Including row_id lets the join's sample filter push down to the scan.
    deduped_df = patches.dropDuplicates(["patch_id", "row_id"])
    joined_df = lookup_join(deduped_df, row_ids_df, ["row_id"], "patch_id")
    reason = first_failed_rule(
        bad_op=F.col("op").isin("set", "add"),
        bad_value=is_finite(F.col("v")),
        no_column=F.col("j").between(-width, width - 1),
        no_row=F.col("has_row"),
    )
    col_index = F.when(F.col("reason").isNull(), F.pmod("j", width)).otherwise(
        F.col("j")
    )
    return joined_df.select(*patches.columns, reason.alias("reason")).withColumn(
        "j", col_index
    )


def patched_cells(rows: DataFrame, patches: DataFrame) -> DataFrame:
    """Apply valid patches and return (row_id, j, v, n_patches) for each affected cell."""
    changes_df = _aggregate_patches(patches).join(
        rows.select("row_id", "features"), "row_id"
    )
    current_value = F.col("features")[F.col("j")]
    return changes_df.select(
        *CELL_KEY, _apply_change(current_value, F.col("change")).alias("v"), "n_patches"
    )


def patched_rows(rows: DataFrame, patches: DataFrame, how: str) -> DataFrame:
    """Return updated (row_id, features, n_patches) for all ('left') or patched ('inner') rows."""
    changes_df = (
        _aggregate_patches(patches)
        .groupBy("row_id")
        .agg(
            # At most one entry per column.
            F.map_from_entries(F.collect_list(F.struct("j", "change"))).alias(
                "changes"
            ),
            F.sum("n_patches").alias("n_patches"),
        )
    )
    features = F.transform(
        "features", lambda v, j: _apply_change(v, F.try_element_at("changes", j))
    )
    features = F.when(F.col("changes").isNull(), F.col("features")).otherwise(features)
    joined_df = rows.select("row_id", "features").join(changes_df, "row_id", how)
    n_patches = F.zeroifnull("n_patches").alias("n_patches")
    return joined_df.select("row_id", features.alias("features"), n_patches)


def _aggregate_patches(patches: DataFrame) -> DataFrame:
    """Reduce each cell's patches to a ``change`` (set_to, added), either of which may be null."""
    patch = F.struct("issued_at", "patch_id", "v")
    latest_set_df = (
        patches.filter(F.col("op") == "set")
        .groupBy(*CELL_KEY)
        .agg(F.max(patch).alias("last"))
    )
    is_after_set = F.col("last").isNull() | (patch > F.col("last"))
    change = F.struct(
        F.max("last.v").alias("set_to"),
        F.sum(F.when(is_after_set, F.col("v"))).alias("added"),
    )
    return (
        lookup_join(patches, latest_set_df, CELL_KEY, "patch_id")
        .groupBy(*CELL_KEY)
        .agg(change.alias("change"), F.count("*").alias("n_patches"))
    )


def _apply_change(current_value: Column, change: Column) -> Column:
    # Adding -0.0 preserves every value, including the sign of zero.
    return F.coalesce(change["set_to"], current_value) + F.coalesce(
        change["added"], F.lit(-0.0)
    )
