"""Reductions along an axis of sparse matrices (matrix, i, j, v), where missing cells count as 0.

A matrix spans index 0 through its last non-empty row and column. Implicit zeros are handled
arithmetically and are never materialized.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tensortables.operators.joins import join_group_summary

# Positions per occupancy bitmask; half a long, so that mask arithmetic cannot overflow.
_MASK_BITS = 32

# Lines (matrix rows or columns) are hashed into this many buckets to bound the broadcast size.
_LINE_SLOTS = 1 << 18


def mean_axes(cells: DataFrame) -> DataFrame:
    """Average each matrix by non-empty row, by non-empty column and overall."""
    cells = _filter_nonnegative_indices(cells)
    totals_df = (
        cells.groupingSets(
            [("matrix", "i"), ("matrix", "j"), ("matrix",)], "matrix", "i", "j"
        )
        .agg(F.sum("v").alias("total"))
        .withColumn("idx", F.coalesce("i", "j", F.lit(0)))
    )
    is_row = F.col("i").isNotNull()
    is_column = F.col("j").isNotNull()
    height = F.col("last_i") + 1.0
    width = F.col("last_j") + 1.0
    n_cells = F.when(is_row, width).when(is_column, height).otherwise(height * width)
    return join_group_summary(totals_df, _max_indices(cells), ["matrix"], "idx").select(
        "matrix",
        F.when(is_row, "row").when(is_column, "column").otherwise("all").alias("per"),
        "idx",
        (F.col("total") / n_cells).alias("mean"),
    )


def argmin_axes(cells: DataFrame) -> DataFrame:
    """Find the first minimum of each non-empty row and column. Duplicates are ignored."""
    cells = _filter_nonnegative_indices(cells)
    stacked_df = cells.selectExpr(
        "matrix", "v", "stack(2, true, i, j, false, j, i) AS (is_row, idx, pos)"
    )
    line = ["idx", "is_row", "matrix"]
    early_gap_df, remaining_df = _split_by_early_gap(stacked_df, line)
    minima_df = _minimum_and_early_gap(early_gap_df, line).unionByName(
        _minimum_and_first_gap(remaining_df, line)
    )
    last_pos = F.when(F.col("is_row"), F.col("last_j")).otherwise(F.col("last_i"))
    is_implicit_zero = (F.col("lowest.v") > 0) & (F.col("first_gap") <= last_pos)
    return join_group_summary(minima_df, _max_indices(cells), ["matrix"], "idx").select(
        "matrix",
        F.when(F.col("is_row"), "row").otherwise("column").alias("per"),
        "idx",
        F.when(is_implicit_zero, F.col("first_gap"))
        .otherwise(F.col("lowest.pos"))
        .alias("min_pos"),
        F.when(is_implicit_zero, 0.0).otherwise(F.col("lowest.v")).alias("min_v"),
    )


def _filter_nonnegative_indices(cells: DataFrame) -> DataFrame:
    return cells.filter((F.col("i") >= 0) & (F.col("j") >= 0))


def _max_indices(cells: DataFrame) -> DataFrame:
    return cells.groupBy("matrix").agg(
        F.max("i").alias("last_i"), F.max("j").alias("last_j")
    )


def _split_by_early_gap(
    cells: DataFrame, line: list[str]
) -> tuple[DataFrame, DataFrame]:
    """Split cells into lines guaranteed to have a gap below ``_MASK_BITS``, and the rest.

    Lines with cells at both 0 and ``_MASK_BITS - 1`` are flagged by hash bucket. False positives
    from hash collisions are returned with the rest, which is slower but does not affect results.
    """
    bucket = F.pmod(F.xxhash64(*line), F.lit(_LINE_SLOTS))
    endpoints_df = cells.filter(F.col("pos").isin(0, _MASK_BITS - 1))
    spans_df = endpoints_df.groupBy(*line).agg(
        (F.min("pos") < F.max("pos")).alias("has_both_ends")
    )
    flagged_df = F.broadcast(
        spans_df.filter("has_both_ends").select(bucket.alias("mark")).distinct()
    )
    is_flagged = bucket == F.col("mark")
    return cells.join(flagged_df, is_flagged, "left_anti"), cells.join(
        flagged_df, is_flagged, "left_semi"
    )


def _minimum_and_early_gap(cells: DataFrame, line: list[str]) -> DataFrame:
    """Compute ``_minimum_and_first_gap`` in one aggregation, given a gap below ``_MASK_BITS``."""
    mask = F.bit_or(F.expr(f"if(pos < {_MASK_BITS}, 1L << int(pos), 0L)"))
    return cells.groupBy(*line).agg(
        F.min(F.struct("v", "pos")).alias("lowest"),
        _lowest_clear_bit(mask).alias("first_gap"),
    )


def _minimum_and_first_gap(cells: DataFrame, line: list[str]) -> DataFrame:
    """Find the minimum stored (v, pos) and the first missing position of each line.

    Positions are packed into bitmasks, one per block of ``_MASK_BITS``. A cell at the end of a block
    also emits the next block, so a full mask always has a successor, and the first gap is the lowest
    clear bit of any mask. Both aggregations combine map-side, regardless of line length.
    """
    block = F.expr(f"pos div {_MASK_BITS}")
    bit = (F.col("pos") % _MASK_BITS).cast("int")
    last_block = block + (bit == _MASK_BITS - 1).cast("int")
    cell_mask = F.when(
        F.col("run") == block, F.call_function("shiftleft", F.expr("1L"), bit)
    )
    masks_df = (
        cells.withColumn("run", F.explode(F.sequence(block, last_block)))
        .groupBy(*line, "run")
        .agg(
            F.bit_or(cell_mask.otherwise(0)).alias("mask"),
            F.min(F.struct("v", "pos")).alias("lowest"),
        )
    )
    clear_bit = _lowest_clear_bit(F.col("mask"))
    gap_pos = F.when(
        clear_bit < _MASK_BITS, F.try_multiply("run", F.lit(_MASK_BITS)) + clear_bit
    )
    return masks_df.groupBy(*line).agg(
        F.min("lowest").alias("lowest"),
        F.when(F.min("run") > 0, 0).otherwise(F.min(gap_pos)).alias("first_gap"),
    )


def _lowest_clear_bit(mask: Column) -> Column:
    return F.bit_count(mask.bitwiseAND(F.bitwise_not(mask + 1)))
