"""Slice and index large sparse matrices stored in coordinate (COO) format.

A matrix spans index 0 to its maximum row and column indices; cells at negative indices are ignored.
In a request, a negative index counts from the end.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tensortables.operators.joins import join_group_summary, lookup_join
from tensortables.sources.storage import create_small_dataframe

# A slice, or a function that builds one from the axis length, in which case bounds may be Columns.
Range = slice | Callable[[Column], slice]


def slice_matrices(cells: DataFrame, rows: Range, columns: Range) -> DataFrame:
    """Slice a block from each matrix in (matrix, i, j, v), and reindex it from 0.

    Ranges follow Python slice semantics: half-open, clipped, possibly empty. Duplicates are
    ignored; only the selected block is deduplicated.
    """
    cells = cells.filter("i >= 0 AND j >= 0")
    bounds = cells.groupBy("matrix").agg(
        _slice_bounds(rows, "i").alias("rows"),
        _slice_bounds(columns, "j").alias("columns"),
    )
    return (
        join_group_summary(cells, bounds, ["matrix"], "i")
        .filter(
            "i BETWEEN rows.first AND rows.last AND j BETWEEN columns.first AND columns.last"
        )
        .selectExpr("matrix", "i - rows.first AS i", "j - columns.first AS j", "v")
        .dropDuplicates(["matrix", "i", "j"])
    )


def gather(cells: DataFrame, requests: DataFrame) -> DataFrame:
    """Look up each request (i, j) in one matrix of distinct cells, adding ``status`` and ``v``.

    The status is 'present', 'absent' (``v`` is 0) or 'out_of_range' (``v`` is null). Duplicate
    requests are preserved. Other request columns, such as an id, are used to salt hot keys.
    """
    cells = cells.filter("i >= 0 AND j >= 0")
    resolved = requests.withColumns(
        _resolve_indices(cells) | {"_request": F.xxhash64(*requests.columns)}
    )
    cell_values = cells.selectExpr("i AS _i", "j AS _j", "v AS _v")
    return _select_lookup_results(
        lookup_join(resolved, cell_values, ["_i", "_j"], "_request"), requests
    )


def lookup(cells: DataFrame, i: int, j: int) -> Row:
    """Look up one cell like ``gather``, using predicate pushdown. Duplicates are ignored."""
    cells = cells.filter("i >= 0 AND j >= 0")
    request = create_small_dataframe(cells.sparkSession, [(i, j)], "i bigint, j bigint")
    resolved = request.withColumns(_resolve_indices(cells))
    row, column = resolved.select("_i", "_j").first()
    cell = cells.filter((F.col("i") == row) & (F.col("j") == column)).first()
    value = F.lit(cell.v if cell else None).cast("double")
    return _select_lookup_results(resolved.withColumn("_v", value), request).first()


def _slice_bounds(axis_range: Range, index_column: str) -> Column:
    # Use a decimal because the length can exceed the maximum bigint by one.
    length = F.max(index_column).cast("decimal(20)") + 1
    axis_range = axis_range(length) if callable(axis_range) else axis_range
    if axis_range.step not in (None, 1):
        raise ValueError("a block's ranges must have a step of 1")

    def clip_bound(bound: Column | int | None, default: Column | int) -> Column:
        bound = F.lit(default if bound is None else bound)
        return F.least(
            F.when(bound < 0, F.greatest(bound + length, F.lit(0))).otherwise(bound),
            length,
        )

    first = clip_bound(axis_range.start, 0)
    last = clip_bound(axis_range.stop, length) - 1
    return F.struct(
        first.try_cast("bigint").alias("first"), last.cast("bigint").alias("last")
    )


def _resolve_indices(cells: DataFrame) -> dict[str, Column]:
    """Return ``_i`` and ``_j``: a request's indices as offsets from 0, or null if out of range."""
    resolved = {}
    for name, max_index in zip("ij", cells.agg(F.max("i"), F.max("j")).first()):
        index = F.col(name).cast("bigint")
        max_index = F.lit(max_index).cast("bigint")
        offset = F.when(index < 0, index + 1 + max_index).otherwise(index)
        resolved[f"_{name}"] = F.when(offset.between(0, max_index), offset)
    return resolved


def _select_lookup_results(joined: DataFrame, requests: DataFrame) -> DataFrame:
    in_range = F.col("_i").isNotNull() & F.col("_j").isNotNull()
    status = (
        F.when(~in_range, "out_of_range")
        .when(F.isnull("_v"), "absent")
        .otherwise("present")
    )
    value = F.when(in_range, F.coalesce("_v", F.lit(0.0)))
    request_columns = requests.drop("status", "v").columns
    return joined.select(*request_columns, status.alias("status"), value.alias("v"))
