"""Test that each job's output is valid input for the next and that layouts round-trip."""

import numpy as np
import pytest

from tensortables.jobs import arrays
from tensortables.operators import cell_indexing
from tensortables.plans import training
from tensortables.sources.storage import create_small_dataframe
from tensortables.sources.tables import MATRIX_CELLS, VECTOR_ENTRIES
from tests import odd_tables, textbook
from tests.comparison import to_cell_rows, collect_sorted_rows

SAMPLE_MATRIX = np.arange(1.0, 13).reshape(3, 4)


def write_matrices(tmp_path, **matrices):
    rows = [
        row for name, matrix in matrices.items() for row in to_cell_rows(name, matrix)
    ]
    return odd_tables.write_rows(
        tmp_path / "cells.parquet", MATRIX_CELLS, rows + rows[:2]
    )


def test_standardize_train_score_uses_double_precision(spark, odd_dir):
    dataset = textbook.features(odd_dir)
    reference = textbook.features(odd_dir, "is_train").values
    has_variance = np.ptp(reference, axis=0) > 0

    def standardize(values):
        return (
            has_variance
            * (values - reference.mean(axis=0))
            / np.where(has_variance, reference.std(0), 1)
        )

    model = textbook.model(odd_dir, "linear")
    train_set = textbook.features(odd_dir, textbook.TRAIN_FILTER)
    for batch_indices in textbook.split_into_four_batches(len(train_set.ids)) * 20:
        batch = (
            standardize(train_set.values[batch_indices]),
            train_set.labels[batch_indices],
        )
        model = textbook.apply_gradient_step(
            model, textbook.dense_gradients(model, *batch), 0.01
        )
    scores = textbook.dense_scores(model, standardize(dataset.values))
    top_scores = [pytest.approx(score, rel=1e-11) for score in scores.max(axis=1)]
    expected = list(zip(dataset.ids, dataset.labels, scores.argmax(axis=1), top_scores))
    assert (
        collect_sorted_rows(training.standardize_train_score_job(spark, odd_dir))
        == expected
    )


@pytest.mark.parametrize(
    "ranges",
    [np.s_[:2, 1:3], np.s_[-2:, -99:99], np.s_[1:, :-1], np.s_[2:1, :], np.s_[7:, :0]],
)
def test_matrix_slices_can_be_chained(spark, ranges):
    cells_df = create_small_dataframe(
        spark,
        [*to_cell_rows("m", SAMPLE_MATRIX) * 2, ("m", -1, 9, 1)],
        MATRIX_CELLS.schema,
    )
    block_df = cell_indexing.slice_matrices(cells_df, *ranges)
    assert collect_sorted_rows(block_df) == to_cell_rows("m", SAMPLE_MATRIX[ranges])
    sub_block_df = cell_indexing.slice_matrices(block_df, *np.s_[-1:, 1:])
    assert collect_sorted_rows(sub_block_df) == to_cell_rows(
        "m", SAMPLE_MATRIX[ranges][-1:, 1:]
    )


def test_gather_matches_numpy_indexing_for_every_request(spark):
    matrix = SAMPLE_MATRIX * (SAMPLE_MATRIX % 5 != 0)
    cells_df = create_small_dataframe(
        spark, to_cell_rows("m", matrix), MATRIX_CELLS.schema
    )
    index_pairs = [(i, j) for i in range(-4, 4) for j in range(-5, 5)] * 2

    def get_expected_row(i, j):
        if not (-3 <= i < 3 and -4 <= j < 4):
            return i, j, "out_of_range", None
        return i, j, "present" if matrix[i, j] else "absent", matrix[i, j]

    gathered_df = cell_indexing.gather(
        cells_df, create_small_dataframe(spark, index_pairs, "i int, j int")
    )
    assert collect_sorted_rows(gathered_df) == sorted(
        get_expected_row(*pair) for pair in index_pairs
    )
    for pair in [(1, -1), (1, 0), (3, 0)]:
        assert cell_indexing.lookup(cells_df, *pair) == get_expected_row(*pair)


def test_vector_arithmetic_matches_numpy(spark, tmp_path, output):
    x, y = np.reshape(
        np.meshgrid(*[[0.0, -0.0, -3.0, 1e308, np.inf, np.nan]] * 2), (2, -1)
    )
    entries = [
        (name, *entry)
        for name, values in {"p": x, "q": y}.items()
        for entry in enumerate(values)
    ]
    entries += [
        ("p", 90, 1.0),
        ("p", 91, None),
        ("q", 91, 1.0),
        ("q", 92, None),
        entries[3],
    ]
    path = odd_tables.write_rows(tmp_path / "entries.parquet", VECTOR_ENTRIES, entries)
    results = collect_sorted_rows(arrays.combine_vectors(spark, path, output, "p", "q"))
    with np.errstate(all="ignore"):
        expected = [np.arange(len(x)), x + y, x - y, x * y, x / y, x == y]
    np.testing.assert_array_equal(np.transpose(results), expected)
    assert collect_sorted_rows(spark.read.parquet(f"{output}/unmatched")) == [
        (90, "p"),
        (91, "q"),
    ]
