"""Align two tables by position.

A union and one aggregation replace two deduplications and a full outer join.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def align_rows(left: DataFrame, right: DataFrame, is_usable: Column) -> DataFrame:
    """Align two row tables on ``row_id``. Duplicates are ignored.

    Returns one row per ``row_id`` in either table. ``x`` and ``y`` are the left and right features,
    or null if unusable. ``x_usable`` and ``y_usable`` are null where that side's row is missing.
    """

    def prepare_side(df: DataFrame, name: str) -> DataFrame:
        flagged = df.withColumn(f"{name}_usable", is_usable)
        features = F.when(F.col(f"{name}_usable"), F.col("features"))
        return flagged.select("row_id", f"{name}_usable", features.alias(name))

    unioned = prepare_side(left, "x").unionByName(
        prepare_side(right, "y"), allowMissingColumns=True
    )
    columns = ("x_usable", "y_usable", "x", "y")
    return unioned.groupBy("row_id").agg(
        *(F.any_value(c, F.lit(True)).alias(c) for c in columns)
    )


def matched_rows(aligned: DataFrame) -> DataFrame:
    """Return (row_id, x, y) for the aligned rows that are usable on both sides."""
    return aligned.filter(F.col("x_usable") & F.col("y_usable")).select(
        "row_id", "x", "y"
    )


def unmatched_rows(aligned: DataFrame) -> DataFrame:
    """Return each unmatched ``row_id`` with a status per side: 'ok', 'unusable' or 'missing'."""

    def get_status(usable: Column) -> Column:
        return F.when(usable, "ok").when(~usable, "unusable").otherwise("missing")

    x_usable = F.col("x_usable")
    y_usable = F.col("y_usable")
    return aligned.filter(~(x_usable & y_usable).eqNullSafe(True)).select(
        "row_id",
        get_status(x_usable).alias("left"),
        get_status(y_usable).alias("right"),
    )


def align_vectors(entries: DataFrame, left: str, right: str) -> DataFrame:
    """Return (pos, x, y) for each position in either named vector. Duplicates are ignored."""
    vector, v = F.col("vector"), F.col("v")
    return (
        entries.filter(vector.isin(left, right))
        .groupBy("pos")
        .agg(
            F.max(F.when(vector == left, v)).alias("x"),
            F.max(F.when(vector == right, v)).alias("y"),
        )
    )
