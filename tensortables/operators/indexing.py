"""Select elements by position, by index table or by mask.

A row table is treated as a matrix with rows in ascending ``row_id`` order.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tensortables.functions import arrays
from tensortables.operators.joins import lookup_join, salted_join
from tensortables.operators.numbering import (
    get_keys_at_positions,
    add_group_row_numbers,
    add_row_numbers,
)
from tensortables.operators.partitioning import find_hot_keys
from tensortables.sources.storage import create_small_dataframe

# Requested cells are embedded in the query plan. Pass longer lists to gather_cells as a DataFrame.
MAX_LOOKUP_CELLS = 10_000


def lookup_elements(df: DataFrame, cells: Sequence[tuple[int, int]]) -> DataFrame:
    """Return (i, j, row_id, v) for each requested cell; negative positions count from the end.

    ``v`` is null for an out-of-range cell, and so is ``row_id`` if the row does not exist.
    Duplicates are ignored. Positions are resolved to row ids, then read with predicate pushdown.
    """
    if len(cells) > MAX_LOOKUP_CELLS:
        raise ValueError(f"name at most {MAX_LOOKUP_CELLS} cells in one call")
    id_by_position = get_keys_at_positions(df, "row_id", (i for i, _ in cells))
    requests = [(i, j, id_by_position.get(i)) for i, j in cells]
    matched = df.filter(F.col("row_id").isin(list(id_by_position.values()))).select(
        "row_id", "features"
    )
    return (
        create_small_dataframe(
            df.sparkSession, requests, "i bigint, j int, row_id bigint"
        )
        .join(F.broadcast(matched.dropDuplicates(["row_id"])), "row_id", "left")
        .select(
            "i",
            "j",
            "row_id",
            arrays.element_or_null(F.col("features"), F.col("j")).alias("v"),
        )
    )


def slice_block(
    df: DataFrame,
    width: int,
    row_range: slice | Callable[[int], slice],
    column_range: slice,
) -> DataFrame:
    """Return (pos, row_id, vals) for a block of the matrix; ``pos`` is the row index in the block.

    Ranges follow Python slice semantics: half-open, clipped, negative from the end, possibly empty.
    ``row_range`` may also be a function that takes the row count and returns the range.
    """
    first_column, end_column = _clip_slice(column_range, width)
    values = F.slice("features", first_column + 1, end_column - first_column)
    numbered, n_rows = add_row_numbers(
        df.select("row_id", values.alias("vals")), "i", ["row_id"]
    )
    first_row, end_row = _clip_slice(
        row_range(n_rows) if callable(row_range) else row_range, n_rows
    )
    return numbered.filter(F.col("i").between(first_row, end_row - 1)).select(
        (F.col("i") - first_row).alias("pos"), "row_id", "vals"
    )


def take_rows(df: DataFrame, requests: DataFrame) -> DataFrame:
    """Look up a full row for each request, preserving the order and duplicates of each index list.

    ``list_pos`` is the request's position in its list. ``features`` is null if no row matches.
    """
    requests = requests.select("request_id", "list_id", "row_id")
    hot_keys = find_hot_keys(requests, ["row_id"], "request_id")
    numbered = add_group_row_numbers(requests, "list_pos", ["list_id"], ["request_id"])
    joined = salted_join(
        numbered, df.select("row_id", "features"), hot_keys, "request_id", "left"
    )
    return joined.select("request_id", "list_id", "list_pos", "row_id", "features")


def gather_cells(df: DataFrame, requests: DataFrame) -> DataFrame:
    """Look up one element per (row_id, j) request, with status 'ok', 'no_row' or 'no_column'."""
    joined = lookup_join(
        requests, df.select("row_id", "features"), ["row_id"], "request_id"
    )
    features = F.col("features")
    value = arrays.element_or_null(features, F.col("j"))
    status = (
        F.when(features.isNull(), "no_row")
        .when(value.isNull(), "no_column")
        .otherwise("ok")
    )
    return joined.select("request_id", status.alias("status"), value.alias("v"))


def mask_filter(entries: DataFrame, mask: Column) -> DataFrame:
    """Filter vector entries by the mask; ``new_pos`` renumbers them consecutively, in order.

    Duplicates are ignored. They are dropped after filtering so the mask is pushed down to the scan.
    """
    filtered = entries.filter(mask).dropDuplicates(["vector", "pos"])
    numbered = add_group_row_numbers(filtered, "new_pos", ["vector"], ["pos"])
    return numbered.select("vector", "new_pos", "pos", "v")


def _clip_slice(axis_range: slice, length: int) -> tuple[int, int]:
    start, stop, step = axis_range.indices(length)
    if step != 1:
        raise ValueError("a block's ranges must have a step of 1")
    return start, max(start, stop)
