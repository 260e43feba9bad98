"""Small edge-case input tables. All rows are synthetic, and most are deliberately malformed."""

import math
from datetime import UTC, datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from tensortables.sources.tables import MODEL_PARAMS, Table
from tests.comparison import ALL_TABLES

NAN, INF = math.nan, math.inf
LONG_MIN, LONG_MAX = -(2**63), 2**63 - 1
INT_MIN, INT_MAX = -(2**31), 2**31 - 1
START_TIME = datetime(2025, 3, 15, 22, tzinfo=UTC)

_ARROW_TYPES = {
    "boolean": pa.bool_(),
    "smallint": pa.int16(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "float": pa.float32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}
_ARROW_TYPES |= {
    f"array<{name}>": pa.list_(arrow_type) for name, arrow_type in _ARROW_TYPES.items()
}


def write_rows(path: Path | str, table: Table, rows: list[tuple]) -> str:
    """Write rows to a single Parquet file using the table's declared schema and return the path."""
    fields = (field.split(" ") for field in table.schema.split(", "))
    schema = pa.schema({name: _ARROW_TYPES[sql_type] for name, sql_type in fields})
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)
    return str(path)


def write_data_dir(data_dir: Path, rows_by_table: dict[str, list[tuple]]) -> str:
    """Write all tables to ``data_dir``; tables missing from ``rows_by_table`` are written empty."""
    for table in ALL_TABLES:
        write_rows(table.path(data_dir), table, rows_by_table.get(table.name, []))
    return str(data_dir)


def read_model_params(data_dir: str) -> list[tuple]:
    return [
        tuple(row.values())
        for row in pq.read_table(MODEL_PARAMS.path(data_dir)).to_pylist()
    ]


def build_tables(data_dir: str) -> dict[str, list[tuple]]:
    """Return edge-case rows keyed by table name, including the models stored in ``data_dir``."""
    return {
        "feature_rows": feature_rows(),
        "paired_rows": paired_rows(),
        "embeddings": embeddings(),
        "cell_patches": cell_patches(),
        "index_requests": index_requests(),
        "vector_entries": vector_entries(),
        "matrix_cells": matrix_cells(),
        "tensors": tensors(),
        "matrix_pairs": matrix_pairs(),
        "grid_specs": grid_specs(),
        "images": images(),
        "model_params": read_model_params(data_dir) + make_edge_case_models(),
    }


def make_feature_vector(seed: int, width: int = 25) -> list[float]:
    """Return a random vector with ties, signed zeros and a constant last element."""
    return [
        *(np.random.default_rng(seed).normal(size=width - 1).round(1).tolist()),
        0.1,
    ]


def make_invalid_vectors(width: int = 25) -> list:
    tail = [1.0] * (width - 1)
    return [
        None,
        [],
        tail,
        tail * 3,
        *([first, *tail] for first in (None, NAN, INF, -INF)),
    ]


def feature_rows() -> list[tuple]:
    def make_row(
        row_id,
        features,
        source=1,
        is_train=True,
        label=0,
        event_time=START_TIME,
        hours_late=0,
    ):
        arrival_time = START_TIME + timedelta(hours=hours_late)
        return row_id, source, is_train, label, features, event_time, arrival_time

    sources = [1, 1, 2, None]
    rows = [
        make_row(
            k,
            make_feature_vector(k),
            sources[k % 4],
            k % 5 > 0,
            k % 9,
            START_TIME + timedelta(minutes=k),
            k,
        )
        for k in range(0, 120, 3)
    ]
    edge_case_labels = [None, -1, -25, -26, 10, 24, 25, INT_MIN, INT_MAX]
    rows += [
        make_row(200 + k, make_feature_vector(k), label=label)
        for k, label in enumerate(edge_case_labels)
    ]
    rows += [
        make_row(300 + k, vector, hours_late=9 * k)
        for k, vector in enumerate(make_invalid_vectors())
    ]
    rows += [
        make_row(LONG_MIN, [4.0] * 24 + [0.1], is_train=None),
        make_row(LONG_MAX, [4.0] * 24 + [0.1], event_time=None, source=7),
        make_row(
            -5,
            [0.0, -0.0] * 12 + [0.1],
            event_time=datetime(1969, 12, 31, 23, 59, 59, 5, UTC),
        ),
        make_row(400, make_feature_vector(400), hours_late=26),
        make_row(401, None, event_time=None),
    ]
    return rows + [rows[1]] * 30 + rows[-8:]


def paired_rows() -> list[tuple]:
    rows = [(k, make_feature_vector(k + k % 2)) for k in range(0, 100, 3) if k != 9]
    rows += [(300 + k, vector) for k, vector in enumerate(make_invalid_vectors())]
    rows += [(200 + k, vector) for k, vector in enumerate(make_invalid_vectors())]
    rows += [
        (-5, [0.0, 0.0, -0.0, -0.0, 2.0] * 5),
        (LONG_MAX, [-0.0, 0.0, 4.0, 1.0, 1.0] * 5),
    ]
    return (
        rows + [(401, make_feature_vector(1)), (999, make_feature_vector(2))] + rows[:3]
    )


def embeddings() -> list[tuple]:
    vectors = [
        make_feature_vector(k % 25, 64) for k in range(30)
    ] + make_invalid_vectors(64)
    return [(k, vector, None) for k, vector in enumerate(vectors)]


def cell_patches() -> list[tuple]:
    rng = np.random.default_rng(1)
    patches = [
        (
            3,
            int(rng.choice([2, -23, 24, -1])),
            str(rng.choice(["set", "add", "add"])),
            k / 8,
        )
        for k in range(400)
    ]
    patches += [(6, 0, "add", 1.5), (6, -25, "add", 2.0), (LONG_MAX, 3, "set", -0.0)]
    patches += [(12, j, "set", 1.0) for j in (None, 25, -26, INT_MIN, INT_MAX)]
    patches += [(12, 0, op, 1.0) for op in (None, "SET", "add ", "")]
    patches += [(12, 0, "set", v) for v in (None, NAN, INF, -INF)]
    patches += [(row_id, 0, "set", 1.0) for row_id in (None, 1, 300, 305)]
    rows = [
        (1000 - k, *patch, START_TIME + timedelta(seconds=int(rng.integers(5))))
        for k, patch in enumerate(patches)
    ]
    return rows + rows[::7]


def index_requests() -> list[tuple]:
    row_ids = [3, 3, 3, 3, 6, None, None, 1, 304, LONG_MIN, LONG_MAX]
    columns = [0, 24, -1, -25, 25, -26, None, INT_MIN, INT_MAX]
    return [
        (
            (k * 7919) % 1009 - 500,
            k % 40 if k % 2 else -1,
            row_ids[k % 11],
            columns[k % 9],
        )
        for k in range(900)
    ]


def vector_entries() -> list[tuple]:
    magnitudes = [
        0.0,
        5e-324,
        1e-300,
        2.0**-25,
        1.5 * 2.0**-25,
        2.0**-14,
        0.1,
        0.9,
        1.9,
        2.0,
        5.0,
    ]
    magnitudes += [
        7.0,
        8.0,
        709.9,
        2047.9999999999998,
        2049.0,
        2051.0,
        32767.9,
        32768.0,
        32768.9,
    ]
    magnitudes += [32769.0, 65519.9, 65520.0, 2.0**53 + 2, 2.0**63, 3.5e38, 1e300, INF]
    vectors = {
        "spikes": [*magnitudes, NAN, *(-v for v in magnitudes), None, NAN],
        "x": [*make_feature_vector(1, 700), None, NAN, INF, 3.0],
        "y": [NAN, None, *(4 * v for v in make_feature_vector(2, 600))],
        "X": [-0.0, 0.0, -0.0],
        "x ": [INF, -INF, INF, -INF],
        "": [1.0, None, 2.0],
        "void": [None, None],
    }
    rows = [
        (name, k - 13, v)
        for name, vector in vectors.items()
        for k, v in enumerate(vector)
        if k % 97 < 90
    ]
    rows += [(name, pos, 3.0) for name in ("x", "y") for pos in (LONG_MIN, LONG_MAX)]
    return rows + rows[::5] + [rows[70]] * 500


def matrix_cells() -> list[tuple]:
    rng = np.random.default_rng(2)

    def make_random_cells(rows, columns, density, values):
        coordinates = ((i, j) for i in rows for j in columns if rng.random() < density)
        return {cell: float(rng.choice(values)) for cell in coordinates}

    zero_or_invalid_cells = {
        (k, 3): v for k, v in enumerate([None, NAN, INF, -INF, 0.0, -0.0], start=500)
    }
    sparse_indices = [k * 10**12 for k in range(-20, 20)]
    matrices = {
        "a": make_random_cells(range(-2, 40), range(-2, 20), 0.2, [-1, 1, 2])
        | {(i, 7): 1.0 for i in range(400)}
        | zero_or_invalid_cells,
        "b": make_random_cells(range(-2, 20), range(9), 0.4, [-1, 1])
        | {(2, j): 2.0 for j in range(300)},
        "flow": make_random_cells(range(-1, 25), range(30), 0.1, [-2, 1, 2, 5])
        | {(4, j): 1.0 for j in range(300)}
        | {(LONG_MAX, LONG_MIN): 3.0, (6, 6): 2.0}
        | zero_or_invalid_cells,
        "dense_p": make_random_cells([*range(-3, 9), 300], sparse_indices, 0.8, [-1, 1])
        | {(77, 5): 1.0},
        "dense_q": make_random_cells(
            sparse_indices, [LONG_MIN, *range(250, 262), LONG_MAX], 0.8, [-1, 1]
        )
        | zero_or_invalid_cells,
        # Rows of positive values with either no gap or a single gap at a 32-column block boundary.
        "gaps": {
            (i, j): 1.0 + j % 3
            for i, gap in enumerate([0, 1, 31, 32, 33, 63, 64, 95, None])
            for j in range(96)
            if j != gap
        }
        | {(9, j): 2.0 for j in (*range(32), *range(64, 96))}
        | {(10, 40): 1.0},
        "far": {(0, 0): 1.0, (LONG_MAX, LONG_MAX): 2.0},
        "below": {(-1, 0): 1.0},
        "void": zero_or_invalid_cells,
    }
    rows = [
        (name, i, j, v)
        for name, matrix in matrices.items()
        for (i, j), v in matrix.items()
    ]
    return rows + rows[::3]


def tensors() -> list[tuple]:
    shapes = [
        [],
        [1],
        [5],
        [0],
        [2, 0],
        [0, 3],
        [1, 1, 4],
        [2, 3, 4],
        [3, 0, 2],
        [2, 1, 2, 3],
    ]
    rows = [
        ("float64", shape, [float(k) for k in range(math.prod(shape))])
        for shape in shapes
    ]
    rows += [(dtype, [1], [1.0]) for dtype in (None, "", "Float32", " int64")]
    rows += [
        ("int16", shape, [1.0, 2.0])
        for shape in (None, [None], [2, None], [-1, -2], [3], [])
    ]
    rows += [("bool", [0], None), ("bool", [0, INT_MAX, INT_MAX], [])]
    rows += [
        ("bool", [INT_MAX] * 5, [1.0]),
        ("bool", [2**16] * 2, []),
        ("bool", [2**16] * 4, []),
    ]
    edge_values = [
        None,
        NAN,
        INF,
        -0.0,
        0.5,
        2.0,
        32767.0,
        32768.0,
        -32768.0,
        -32769.0,
        1e300,
    ]
    edge_values += [2.0**63, -(2.0**63), 2.0**63 - 1024]
    dtypes = ("bool", "int16", "int64", "float16", "float32")
    rows += [(dtype, [2], [1.0, value]) for dtype in dtypes for value in edge_values]
    return [(k - 3, *row) for k, row in enumerate(rows)]


def matrix_pairs() -> list[tuple]:
    def make_matrix(n, m):
        return [n, m], make_feature_vector(n + m, n * m + 1)[:-1]

    invalid = [
        (None, [1.0]),
        ([1, 1], None),
        ([1, None], [1.0]),
        ([1], [1.0]),
        ([1, 1, 1], [1.0]),
    ]
    invalid += [
        ([0, 1], []),
        ([-1, -1], [1.0]),
        ([1, 2], [1.0]),
        ([INT_MAX, INT_MAX], [1.0]),
    ]
    invalid += [([1, 1], [value]) for value in (None, NAN, INF, -INF)]
    sizes = [(2, 3, 3, 4), (1, 1, 1, 1), (2, 3, 2, 3)]
    pairs = [(make_matrix(n, m), make_matrix(k, p)) for n, m, k, p in sizes]
    pairs += [(left, make_matrix(2, 2)) for left in invalid] + [
        (make_matrix(1, 1), right) for right in invalid
    ]
    pairs.append((make_matrix(5, 1), make_matrix(1, 7)))
    return [(k, *left, *right) for k, (left, right) in enumerate(pairs)]


def grid_specs() -> list[tuple]:
    specs = [
        (0.0, 100.0, 0.1, 10),
        (0.0, 3 * math.pi, 0.1, 1),
        (5.0, -5.0, -0.3, 2),
        (1.0, 1.0, 1.0, 4),
        (0.0, 8192.0, 1.0, 4097),
        (0.0, 1.0, -1.0, 0),
        (0.0, 1.0, 0.0, -3),
        (0.0, 1.0, -0.0, 3),
        (0.0, 1e300, -1e-300, INT_MIN),
        (0.1, 1.0, 5.0, None),
    ]
    for invalid in (None, NAN, INF):
        specs += [
            (invalid, 1.0, 0.5, 3),
            (0.0, invalid, 0.5, 3),
            (0.0, 1.0, invalid, 3),
        ]
    return [(k, *spec) for k, spec in enumerate(specs)]


def images() -> list[tuple]:
    rng = np.random.default_rng(3)

    def make_image(*shape):
        return list(shape), rng.integers(0, 256, math.prod(shape)).tolist()

    rgb_shape = [3, 32, 32]
    rows = [
        ([1, None][k % 2], k % 3 > 0, k, *make_image(*rgb_shape)) for k in range(10)
    ]
    rows += [
        (1, True, 4, rgb_shape, [0] * 3072),
        (2, False, 4, rgb_shape, [255] * 3072),
    ]
    for label in (None, -1, 10):
        rows += [
            (1, True, label, *make_image(*rgb_shape)),
            (1, False, label, *make_image(*rgb_shape)),
        ]
    rows += [(1, None, 3, *make_image(*rgb_shape))]
    other_shapes = [
        (1, 32, 32),
        (3, 5, 7),
        (3, 1, 1),
        (3, 1, 6),
        (2, 4, 1),
        (32, 32, 3),
    ]
    other_shapes += [(3, 4), (3, 0, 4)]
    rows += [(1, True, 1, *make_image(*shape)) for shape in other_shapes]
    rows += [(1, True, 1, rgb_shape, [first] + [9] * 3071) for first in (None, -1, 256)]
    rows += [(1, True, 1, rgb_shape, pixels) for pixels in (None, [], [9] * 3071)]
    rows += [
        (1, True, 1, shape, [9] * 3072)
        for shape in (None, [3, 32, None], [3, -32, -32])
    ]
    rows = [(50 - 3 * k, *row, START_TIME) for k, row in enumerate(rows)]
    return rows + [rows[1]] * 5 + rows[-4:]


def make_edge_case_models() -> list[tuple]:
    def make_tensor(*shape):
        return list(shape), [0.5] * math.prod(shape)

    def make_layer(layer_number, weight, bias):
        return [(layer_number, "weight", *weight), (layer_number, "bias", *bias)]

    first_layer = make_layer(1, make_tensor(3, 2), make_tensor(3))
    models = {
        "MLP": first_layer,
        "conv_then_dense": make_layer(1, make_tensor(2, 3, 5, 5), make_tensor(1))
        + make_layer(2, make_tensor(4, 9), make_tensor(1)),
        "from_zero": make_layer(0, make_tensor(3, 2), make_tensor(3))
        + make_layer(2, make_tensor(3, 3), make_tensor(3)),
        "skips_a_layer": first_layer + make_layer(3, make_tensor(3, 3), make_tensor(3)),
        "third_name": first_layer + [(1, "Bias", *make_tensor(3))],
        "empty_axis": make_layer(1, make_tensor(0, 2), make_tensor(1)),
        "null_axis": make_layer(1, ([3, None], [0.5] * 3), make_tensor(3)),
        "null_value": make_layer(1, ([1, 2], [0.5, None]), make_tensor(1)),
        "infinite_value": make_layer(1, make_tensor(1, 2), ([1], [-INF])),
        "three_axes": make_layer(1, make_tensor(3, 2, 1), make_tensor(3)),
        "scalar_weight": make_layer(1, make_tensor(), make_tensor(1)),
        "square_bias": make_layer(1, make_tensor(3, 2), make_tensor(3, 1)),
        "unequal_kernels": [
            row
            for n in (1, 2)
            for row in make_layer(n, make_tensor(2, 3, 1, 1), make_tensor(2))
        ],
    }
    return [(name, *row) for name, rows in models.items() for row in rows]
