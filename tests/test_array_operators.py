"""Test indexing, reshaping and reductions on matrices small enough to verify by hand."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tensortables.functions import scalars
from tensortables.operators import grids, indexing, ordering, reductions, statistics
from tensortables.sources.tables import GRID_SPECS, INDEX_REQUESTS, VECTOR_ENTRIES
from tests.comparison import collect_sorted_rows

SAMPLE_MATRIX = np.arange(1.0, 13.0).reshape(3, 4)


def create_features_df(spark, matrix):
    rows = [
        (10 * i + 5, row) for i, row in enumerate(np.asarray(matrix, float).tolist())
    ]
    return spark.createDataFrame(rows[::-1], "row_id bigint, features array<double>")


def create_vector_df(spark, values):
    rows = [("x", pos, float(v)) for pos, v in enumerate(values)]
    return spark.createDataFrame(rows, VECTOR_ENTRIES.schema)


def test_lookup_by_position(spark):
    indices = [(2, 3), (-3, -1), (3, 0), (-4, 0), (1, 4)]
    result_df = indexing.lookup_elements(
        create_features_df(spark, SAMPLE_MATRIX), indices
    )
    expected = [(25, 12), (5, 4), (None, None), (None, None), (15, None)]
    assert {row[:2]: row[2:] for row in result_df.collect()} == dict(
        zip(indices, expected)
    )


@pytest.mark.parametrize(
    "block",
    [np.s_[0:2, 1:3], np.s_[1:, :], np.s_[:0, :], np.s_[-2:99, -99:1], np.s_[:, 3:1]],
)
def test_slice_block_follows_python_slice_semantics(spark, block):
    sliced = collect_sorted_rows(
        indexing.slice_block(create_features_df(spark, SAMPLE_MATRIX), 4, *block)
    )
    expected = SAMPLE_MATRIX[block].tolist()
    assert [(pos, vals) for pos, _, vals in sliced] == list(enumerate(expected))


def test_slice_block_rejects_non_unit_step(spark):
    with pytest.raises(ValueError, match="step of 1"):
        indexing.slice_block(
            create_features_df(spark, SAMPLE_MATRIX), 4, slice(None), slice(0, 4, 2)
        )


def test_gather_returns_one_cell_per_request(spark):
    requests = [(0, 0, 5, 0), (1, 0, 15, 1), (2, 0, 25, 0)]
    requests_df = spark.createDataFrame(requests, INDEX_REQUESTS.schema)
    gathered_df = indexing.gather_cells(
        create_features_df(spark, [[1, 2], [3, 4], [5, 6]]), requests_df
    )
    assert [v for *_, v in collect_sorted_rows(gathered_df)] == [1, 4, 5]


def test_mask_filter_preserves_order_and_allows_empty_result(spark):
    entries_df = create_vector_df(spark, range(10))
    v = F.col("v")
    evens_df = indexing.mask_filter(entries_df, scalars.remainder(v, 2) == 0)
    assert collect_sorted_rows(evens_df.select("new_pos", "v")) == list(
        enumerate([0, 2, 4, 6, 8])
    )
    assert indexing.mask_filter(
        entries_df, scalars.less(v, 2) & scalars.greater(v, 8)
    ).isEmpty()


def test_sort_treats_signed_zeros_as_equal_and_puts_nan_last(spark):
    entries_df = create_vector_df(spark, [math.nan, 0.0, math.inf, -0.0, math.nan, -7])
    assert [
        row[2] for row in collect_sorted_rows(ordering.sort_with_index(entries_df))
    ] == [5, 1, 3, 2, 0, 4]


def test_unique_values_normalizes_negative_zero(spark):
    zero_row, *other_rows = collect_sorted_rows(
        ordering.unique_values(create_vector_df(spark, [-0.0, -0.0, 2, 1, 2]))
    )
    assert math.copysign(1, zero_row[2]) == 1
    assert [row[1:] for row in (zero_row, *other_rows)] == [
        (0, 0, 2),
        (1, 1, 1),
        (2, 2, 2),
    ]


def test_sum_and_argmax_along_each_axis(spark):
    features_df = create_features_df(spark, [[1, 2], [3, 4]])
    assert [
        row[2] for row in collect_sorted_rows(reductions.sum_axes(features_df, 2))
    ] == [10, 4, 6, 3, 7]
    assert [
        row[2] for row in collect_sorted_rows(reductions.argmax_axes(features_df, 2))
    ] == [3, 1, 1, 1, 1]


def test_grid_lengths_and_endpoints(spark):
    rows = [
        (1, 0.0, 100.0, 0.1, 0),
        (2, 0.0, 3 * math.pi, 0.1, 0),
        (3, 0.1, 1.0, 0.0, 10),
    ]
    specs_df = spark.createDataFrame(rows, GRID_SPECS.schema)
    assert collect_sorted_rows(
        grids.stepped_grids(specs_df).groupBy("grid_id").count()
    ) == [(1, 1000), (2, 95)]
    assert [
        x for *_, x in collect_sorted_rows(grids.even_grids(specs_df))
    ] == np.linspace(0.1, 1, 10).tolist()


def test_statistics_are_stable_with_large_offsets_and_constant_columns(spark):
    noise = np.random.default_rng(0).integers(-64, 64, (500, 2)) / 16
    matrix = np.column_stack([noise + [1e9, 0], np.full(500, 0.1)])
    features_df = create_features_df(spark, matrix)
    cells = collect_sorted_rows(statistics.covariance(features_df, "features", 3))
    covariance = np.reshape([value for *_, value in cells], (3, 3))
    np.testing.assert_allclose(
        covariance[:2, :2], np.cov(noise.T, bias=True), rtol=1e-6
    )
    assert not covariance[2].any() and (covariance == covariance.T).all()
    means, stddevs = statistics.column_moments(features_df, "features")
    assert (means[2], stddevs[2]) == (0.1, 0)
