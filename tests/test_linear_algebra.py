"""Test distributed matrix multiplication against NumPy."""

import numpy as np
import pyarrow as pa
import pytest

from tensortables.operators import dense
from tests.comparison import collect_sorted_rows

pytestmark = pytest.mark.usefixtures("as_if_large")


def create_cells_df(spark, matrix, stride=1, offset=0):
    i, j = np.nonzero(matrix)
    columns = {
        "i": i * stride + offset,
        "j": j * stride + offset,
        "v": np.float64(matrix)[i, j],
    }
    return spark.createDataFrame(pa.table(columns))


def to_cell_rows(matrix, mask, stride=1, offset=0):
    indices = np.argwhere(mask)
    return [
        (i * stride + offset, j * stride + offset, matrix[i, j]) for i, j in indices
    ]


def random_matrix(shape, density, seed):
    rng = np.random.default_rng(seed)
    return rng.choice([-1, 1, 2], shape) * (rng.random(shape) < density)


@pytest.mark.parametrize("multiply", [dense.matmul])
def test_matmul_matches_hand_computed_values(spark, multiply):
    product_df = multiply(
        create_cells_df(spark, [[1, 2], [3, 4]]),
        create_cells_df(spark, [[5, 6], [7, 8]]),
    )
    assert [row[2] for row in collect_sorted_rows(product_df)] == [19, 22, 43, 50]


@pytest.mark.parametrize(
    ("sizes", "spacing", "origin"),
    [
        ((19, 23, 17), 1, -9),
        ((19, 23, 17), 10**9, -(10**10)),
        ((3, 700, 2), 1, 0),
        ((900, 3, 2), 1, 0),
    ],
    ids=["around zero", "far apart", "long inner axis", "tall"],
)
def test_tiled_matmul_returns_exactly_the_structural_nonzeros(
    spark, sizes, spacing, origin
):
    left = random_matrix(sizes[:2], 0.4, 1)
    right = random_matrix(sizes[1:], 0.4, 2)
    input_dfs = (
        create_cells_df(spark, matrix, spacing, origin) for matrix in (left, right)
    )
    expected = to_cell_rows(left @ right, abs(left) @ abs(right), spacing, origin)
    assert collect_sorted_rows(dense.matmul(*input_dfs, tile_side=4)) == expected
