"""Tiled multiplication of two large, dense matrices (i, j, v).

Joining dense cells would shuffle one row per multiplication, so cells are packed into square
tiles instead. A join of just the tile keys determines which output tiles need each input tile.
Spark shuffles the tiles accordingly, and NumPy sums their products. Only non-empty tiles are
stored, so block-diagonal and banded matrices cost no more than their blocks.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from itertools import batched, groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tensortables.functions.scalars import floor_divide
from tensortables.operators.joins import join_group_summary, many_to_many_join
from tensortables.operators.numbering import add_row_numbers
from tensortables.operators.partitioning import shuffle_partitions
from tensortables.sources.storage import truncate_lineage

# Larger tiles shuffle less data per multiplication but reduce parallelism. The largest is 8 MiB.
_MIN_TILE_SIDE, _MAX_TILE_SIDE = 64, 1024
_TILES_PER_LINE = 8

# Tile pairs summed by one task. A longer inner axis is split, and Spark merges the partial sums.
_PAIRS_PER_GROUP = 128

# Cells are positioned by rank if an axis's ratio of occupied to required tiles exceeds this.
_MAX_INDEX_SPREAD = 4

_TILE_KEY = ["i_axis", "i_tile", "j_tile"]


class _Tile(NamedTuple):
    """A tile's non-empty rows and columns: local offsets, matrix indices and values (0 if absent)."""

    row_places: np.ndarray
    row_indices: np.ndarray
    column_places: np.ndarray
    column_indices: np.ndarray
    values: np.ndarray


def matmul(
    left: DataFrame, right: DataFrame, tile_side: int | None = None
) -> DataFrame:
    """Multiply two matrices stored as non-zero cells. Duplicates are ignored.

    The result includes every cell with at least one product term, even if the terms sum to zero.
    By default, the tile size is derived from the matrices' row and column lengths.
    """
    # Axis ids: 0 for the left matrix's rows, 1 for the inner axis, 2 for the right's columns.
    cells = left.selectExpr("0 AS i_axis", "i", "1 AS j_axis", "j", "v").union(
        right.selectExpr("1", "bigint(i)", "2", "bigint(j)", "double(v)")
    )
    index_counts = (
        cells.selectExpr("stack(2, i_axis, i, j_axis, j) AS (axis, index)")
        .groupBy("axis", "index")
        .agg(F.count("*").alias("length"))
    )
    axis_stats = _collect_axis_stats(index_counts)
    tile_size = tile_side or _choose_tile_size(axis_stats)
    tiles = truncate_lineage(
        _pack_tiles(_add_axis_positions(cells, index_counts, axis_stats), tile_size)
    )
    pairs = many_to_many_join(
        tiles.filter("i_axis = 0").selectExpr("i_tile AS row", "j_tile AS inner"),
        tiles.filter("i_axis = 1").selectExpr("i_tile AS inner", "j_tile AS column"),
        ["inner"],
        "row",
        "column",
    )
    [max_pairs] = pairs.groupBy("row", "column").count().agg(F.max("count")).first()
    n_splits = math.ceil((max_pairs or 1) / _PAIRS_PER_GROUP)
    products = _multiply_tiles(_replicate_tiles(tiles, pairs, n_splits), tile_size)
    return (
        products
        if n_splits == 1
        else products.groupBy("i", "j").agg(F.sum("v").alias("v"))
    )


def _collect_axis_stats(index_counts: DataFrame) -> list[Row]:
    """Return one row of statistics for each of the three axes."""
    return (
        index_counts.groupBy("axis")
        .agg(
            F.count("*").alias("n_lines"),
            F.avg("length").alias("mean_length"),
            F.approx_count_distinct(floor_divide(F.col("index"), _MIN_TILE_SIDE)).alias(
                "n_tiles"
            ),
        )
        .collect()
    )


def _choose_tile_size(axis_stats: Sequence[Row]) -> int:
    max_mean_length = max((axis.mean_length for axis in axis_stats), default=0)
    return min(
        max(int(max_mean_length / _TILES_PER_LINE), _MIN_TILE_SIDE), _MAX_TILE_SIDE
    )


def _add_axis_positions(
    cells: DataFrame, index_counts: DataFrame, axis_stats: Sequence[Row]
) -> DataFrame:
    """Add ``i_place`` and ``j_place``: the indices, or their ranks if the indices are sparse."""
    spreads = (
        axis.n_tiles / math.ceil(axis.n_lines / _MIN_TILE_SIDE) for axis in axis_stats
    )
    if max(spreads, default=0) <= _MAX_INDEX_SPREAD:
        return cells.withColumns({"i_place": F.col("i"), "j_place": F.col("j")})
    ranks = add_row_numbers(index_counts.drop("length"), "rank", ["axis", "index"]).rows
    cells = join_group_summary(
        cells, ranks.toDF("i_axis", "i", "i_place"), ["i_axis", "i"], "j"
    )
    return join_group_summary(
        cells, ranks.toDF("j_axis", "j", "j_place"), ["j_axis", "j"], "i"
    )


def _pack_tiles(cells: DataFrame, tile_size: int) -> DataFrame:
    def pack_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (i_indices, j_indices), values = np.zeros((2, tile_size), np.int64), np.zeros(
            (tile_size, tile_size)
        )
        for batch in batches:
            rows, columns = (
                batch[name].to_numpy() % tile_size for name in ("i_place", "j_place")
            )
            i_indices[rows], j_indices[columns], values[rows, columns] = (
                batch["i"],
                batch["j"],
                batch["v"],
            )
        rows = np.flatnonzero(values.any(axis=1))
        columns = np.flatnonzero(values.any(axis=0))
        tile = _Tile(
            rows,
            i_indices[rows],
            columns,
            j_indices[columns],
            values[np.ix_(rows, columns)],
        )
        packed = pa.array([[field.tobytes() for field in tile]])
        yield batch.select(_TILE_KEY)[:1].append_column("tile", packed)

    return (
        cells.withColumn("i_tile", floor_divide(F.col("i_place"), tile_size))
        .withColumn("j_tile", floor_divide(F.col("j_place"), tile_size))
        .groupBy(*_TILE_KEY)
        .applyInArrow(
            pack_tile, "i_axis int, i_tile bigint, j_tile bigint, tile array<binary>"
        )
    )


def _unpack_tile(packed: pa.ListScalar) -> _Tile:
    *index_fields, values = (field.as_buffer() for field in packed)
    index_fields = [np.frombuffer(field, np.int64) for field in index_fields]
    return _Tile(*index_fields, np.frombuffer(values).reshape(len(index_fields[0]), -1))


def _replicate_tiles(tiles: DataFrame, pairs: DataFrame, n_splits: int) -> DataFrame:
    """Replicate each tile to every ``target`` that needs it, sorted into (left, right) pairs."""
    routes = pairs.selectExpr(
        "stack(2, 0, row, `inner`, column, 1, `inner`, column, row) AS (i_axis, i_tile, j_tile, to)"
    )
    # collect_list is bounded by the number of tiles along one axis of the result.
    routes = routes.groupBy(*_TILE_KEY).agg(F.collect_list("to").alias("to"))
    is_left = F.col("i_axis") == 0
    inner = F.when(is_left, F.col("j_tile")).otherwise(F.col("i_tile"))
    result_tile = F.when(is_left, F.array("i_tile", "to")).otherwise(
        F.array("to", "j_tile")
    )
    target = F.array_append(result_tile, F.pmod(F.xxhash64(inner), F.lit(n_splits)))
    return (
        tiles.join(routes, _TILE_KEY)
        .withColumn("to", F.explode("to"))
        .select(target.alias("target"), inner.alias("inner"), "i_axis", "tile")
        .repartition(shuffle_partitions(tiles.sparkSession), "target")
        .sortWithinPartitions("target", "inner", "i_axis")
    )


def _multiply_tiles(replicated_tiles: DataFrame, tile_size: int) -> DataFrame:
    """Sum the tile products per target and return the cells. A task holds one sum at a time."""

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(batch["target"].to_pylist(), batch["tile"])
        )
        for _, group in groupby(rows, key=lambda row: row[0]):
            yield _sum_tile_products(
                batched((_unpack_tile(tile) for _, tile in group), 2), tile_size
            )

    return replicated_tiles.mapInArrow(multiply, "i bigint, j bigint, v double")


def _sum_tile_products(
    pairs: Iterable[tuple[_Tile, _Tile]], tile_size: int
) -> pa.RecordBatch:
    i_indices, j_indices = np.zeros((2, tile_size), np.int64)
    sums = np.zeros((tile_size, tile_size))
    has_term = np.zeros((tile_size, tile_size), bool)
    for left, right in pairs:
        x = left.values[:, np.isin(left.column_places, right.row_places)]
        y = right.values[np.isin(right.row_places, left.column_places)]
        target = np.ix_(left.row_places, right.column_places)
        sums[target] += x @ y
        has_term[target] |= np.float32(x != 0) @ np.float32(y != 0) > 0
        i_indices[left.row_places] = left.row_indices
        j_indices[right.column_places] = right.column_indices
    rows, columns = has_term.nonzero()
    return pa.record_batch(
        {"i": i_indices[rows], "j": j_indices[columns], "v": sums[has_term]}
    )
