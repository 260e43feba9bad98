"""Test row and column argmin on sparse matrices with the first implicit zero at any position."""

import numpy as np
import pytest

from tensortables.operators import sparse_reductions
from tensortables.sources.storage import create_small_dataframe
from tensortables.sources.tables import MATRIX_CELLS
from tests.comparison import to_cell_rows, collect_sorted_rows

pytestmark = pytest.mark.usefixtures("as_if_large")


def compute_argmin_spark(spark, cells):
    cells_df = create_small_dataframe(spark, cells, MATRIX_CELLS.schema).repartition(3)
    return sparse_reductions.argmin_axes(cells_df)


def compute_argmin_numpy(matrix):
    vectors = {"column": matrix.T, "row": matrix}
    return [
        ("m", axis, idx, v.argmin(), v.min())
        for axis in vectors
        for idx, v in enumerate(vectors[axis])
    ]


@pytest.mark.parametrize("width", [31, 32, 33, 70])
def test_implicit_zero_is_found_at_every_position(spark, width):
    matrix = (
        np.random.default_rng(width).integers(1, 5, (width + 2, width)).astype(float)
    )
    np.fill_diagonal(matrix, 0)
    matrix[-1, [3, -1]] = -2
    cells = to_cell_rows("m", matrix)
    assert collect_sorted_rows(
        compute_argmin_spark(spark, cells + cells[::3])
    ) == compute_argmin_numpy(matrix)


@pytest.mark.parametrize("slots", [1, 50])
def test_slot_collisions_do_not_affect_argmin(spark, monkeypatch, slots):
    monkeypatch.setattr(sparse_reductions, "_LINE_SLOTS", slots)
    matrix = 1 - np.eye(40)
    assert collect_sorted_rows(
        compute_argmin_spark(spark, to_cell_rows("m", matrix))
    ) == compute_argmin_numpy(matrix)


def test_only_vectors_with_cells_at_0_and_31_are_aggregated_twice(spark, monkeypatch):
    search_inputs = []
    original_search = sparse_reductions._minimum_and_first_gap
    monkeypatch.setattr(
        sparse_reductions,
        "_minimum_and_first_gap",
        lambda cells_df, group_keys: search_inputs.append(cells_df)
        or original_search(cells_df, group_keys),
    )
    matrix = np.eye(100, k=40) + np.eye(100, k=-40)
    matrix[:, 0] = 1
    assert collect_sorted_rows(
        compute_argmin_spark(spark, to_cell_rows("m", matrix))
    ) == compute_argmin_numpy(matrix)
    assert collect_sorted_rows(search_inputs[0].select("is_row", "idx").distinct()) == [
        (False, 0),
        (True, 71),
    ]


def test_null_keys_extreme_indices_and_empty_input(spark):
    max_index = 2**63 - 1
    cells = [
        (None, 1, 40, 2.0),
        ("m", max_index, 0, 3.0),
        ("m", None, 1, -1.0),
        ("m", -1, 2, -1.0),
    ]
    assert set(compute_argmin_spark(spark, cells).collect()) == {
        (None, "row", 1, 40, 2),
        (None, "column", 40, 1, 2),
        ("m", "row", max_index, 0, 3),
        ("m", "column", 0, 0, 0),
    }
    assert compute_argmin_spark(spark, []).collect() == []
