"""Test column expressions against NumPy and hand-computed values."""

import itertools
import math

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from tensortables.functions import arrays, forward, scalars, shapes
from tensortables.functions.checks import first_failed_rule

EDGE_CASE_FLOATS = [
    0.0,
    -0.0,
    1.0,
    -1.0,
    2.5,
    -7.0,
    1e300,
    5e-324,
    math.inf,
    -math.inf,
    math.nan,
]


def evaluate(spark, expression, **columns) -> list:
    return (
        spark.createDataFrame(pa.table(columns))
        .select(expression)
        .toArrow()[0]
        .to_pylist()
    )


@pytest.mark.parametrize("ansi", [True, False])
@pytest.mark.parametrize(
    ("function", "numpy_function"),
    [
        (scalars.divide, np.divide),
        (scalars.greater, np.greater),
        (scalars.less, np.less),
        (scalars.equal, np.equal),
    ],
)
def test_binary_functions_follow_ieee_754(
    spark, configure, ansi, function, numpy_function
):
    configure({"spark.sql.ansi.enabled": ansi})
    x, y = np.array(list(itertools.product(EDGE_CASE_FLOATS, repeat=2))).T
    with np.errstate(all="ignore"):
        expected = numpy_function(x, y)
    actual = evaluate(spark, function(F.col("x"), F.col("y")), x=x, y=y)
    np.testing.assert_array_equal(actual, expected)


def test_divide_uses_true_division_for_integers(spark):
    quotients = evaluate(
        spark, scalars.divide(F.col("x"), F.col("y")), x=[1, 2, 3], y=[9, 8, 0]
    )
    assert quotients == [1 / 9, 0.25, math.inf]


def test_integer_powers_of_integers_are_exact(spark):
    v, large_int = F.col("v"), 2**31 + 1
    assert evaluate(spark, scalars.power(v, 2), v=[-3, large_int]) == [9, large_int**2]
    assert evaluate(spark, scalars.power(v, -0.5), v=[4, 0]) == [0.5, math.inf]


@settings(max_examples=15, deadline=None, database=None)
@given(st.lists(st.floats(), min_size=1), st.sampled_from([2.0, -2.0, 0.3]))
def test_remainder_has_the_sign_of_the_divisor(spark, values, divisor):
    values = [*values, *EDGE_CASE_FLOATS]
    with np.errstate(all="ignore"):
        expected = np.remainder(values, divisor)
    actual = evaluate(spark, scalars.remainder(F.col("v"), divisor), v=values)
    np.testing.assert_array_equal(actual, expected)


def test_remainder_preserves_integer_precision(spark):
    assert evaluate(
        spark, scalars.remainder(F.col("v"), -2), v=[7, -7, 2**62 + 1]
    ) == [-1, -1, -1]


def test_to_half_matches_numpy_at_every_float16_value_and_midpoint(spark):
    float16_values = (
        np.arange(0x7C00, dtype=np.uint16).view(np.float16).astype(np.float64)
    )
    points = np.concatenate(
        [float16_values, (float16_values[1:] + float16_values[:-1]) / 2, [65520.0]]
    )
    magnitudes = np.concatenate(
        [points, np.nextafter(points, 0), np.nextafter(points, np.inf)]
    )
    values = np.concatenate([magnitudes, -magnitudes, EDGE_CASE_FLOATS])
    with np.errstate(over="ignore"):
        expected = values.astype(np.float16)
    np.testing.assert_array_equal(
        evaluate(spark, scalars.to_half(F.col("v")), v=values), expected
    )


@pytest.mark.parametrize("ansi", [True, False])
def test_integer_casts_truncate_and_return_null_on_overflow(spark, configure, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    values = [-1.9, 32767.9, 32768.0, -32768.9, -32769.0, math.nan, 2.0**63, -(2.0**63)]
    shorts = evaluate(spark, scalars.to_integer(F.col("v"), "smallint"), v=values)
    longs = evaluate(spark, scalars.to_integer(F.col("v"), "bigint"), v=values)
    assert shorts == [-1, 32767, None, -32768, None, None, None, None]
    assert longs == [-1, 32767, 32768, -32768, -32769, None, None, -(2**63)]


def test_sigmoid_saturates_without_error(spark):
    values = [0.0, -1e6, 1e6, -math.inf, math.inf]
    assert evaluate(spark, scalars.sigmoid(F.col("v")), v=values) == [0.5, 0, 1, 0, 1]


def test_all_finite_is_never_null(spark):
    vectors = [
        [1.0],
        [],
        None,
        [None],
        [1.0, None],
        [math.nan],
        [1.0, math.inf],
        [-math.inf],
    ]
    assert (
        evaluate(spark, arrays.all_finite(F.col("v")), v=vectors)
        == [True] * 2 + [False] * 6
    )


def test_element_or_null_supports_negative_indices(spark):
    indices = pa.array([0, 2, -1, -3, 3, -4, None], "int32")
    actual = evaluate(
        spark, arrays.element_or_null(F.lit([4, 5, 6]), F.col("j")), j=indices
    )
    assert actual == [4, 6, 6, 4, None, None, None]


@pytest.mark.parametrize(
    ("function", "expected"), [(arrays.argmax, np.argmax), (arrays.argmin, np.argmin)]
)
def test_argmax_and_argmin_return_first_occurrence_and_prioritize_nan(
    spark, function, expected
):
    vectors = [
        [3.0, 1.0, 3.0, 1.0],
        [0.0, -0.0],
        [-0.0, 0.0],
        [1.0, math.nan, -5.0, math.nan],
    ]
    assert evaluate(spark, function(F.col("v")), v=vectors) == [
        expected(values) for values in vectors
    ]


def test_cross_entropy_is_shift_invariant(spark):
    logits = [[1.0, 2.0, 3.0], [1001.0, 1002.0, 1003.0]]
    losses = evaluate(spark, arrays.cross_entropy(F.col("z"), F.lit(2)), z=logits)
    assert losses == pytest.approx([0.407606] * 2, abs=1e-6)


@pytest.mark.parametrize(
    "order", [(0,), (1, 0), (0, 2, 1), (2, 0, 1), (1, 2, 0), (3, 1, 0, 2)]
)
def test_permute_matches_numpy(spark, order):
    tensor = np.random.default_rng(0).random((2, 3, 4, 5)[: len(order)])
    tensor_struct = F.struct(*shapes.permute(F.col("shape"), F.col("vals"), order))
    [permuted] = evaluate(
        spark, tensor_struct, shape=[np.int32(tensor.shape)], vals=[tensor.ravel()]
    )
    np.testing.assert_array_equal(
        np.reshape(*reversed(permuted.values())), tensor.transpose(order)
    )


@pytest.mark.parametrize("order", [(), (1, 2), (0, 0, 1), (0, -1)])
def test_permute_rejects_invalid_permutation(spark, order):
    with pytest.raises(ValueError, match="not a permutation"):
        shapes.permute(F.col("shape"), F.col("vals"), order)


@pytest.mark.parametrize(
    ("sizes", "expected"),
    [
        ((3, 3), [[3, 3], None, None]),
        ((-1, 3), [[3, 3], None, [0, 3]]),
        ((), [None, [], None]),
        ((0, 5), [None, None, [0, 5]]),
    ],
)
def test_reshape_requires_matching_element_count(spark, sizes, expected):
    values = [[0.0] * 9, [0.0], []]
    assert evaluate(spark, shapes.reshape(F.col("v"), sizes), v=values) == expected


@pytest.mark.parametrize("sizes", [(-1, -1), (-2, 3), (0, -1)])
def test_reshape_rejects_ambiguous_shape(spark, sizes):
    with pytest.raises(ValueError, match="does not determine a shape"):
        shapes.reshape(F.col("v"), sizes)


def test_first_failed_rule_treats_null_as_failure_and_short_circuits(spark):
    v = F.col("v")
    reason = first_failed_rule(zero=v != 0, large=1 / v > 0.1)
    assert evaluate(spark, reason, v=[None, 0, 50, 2]) == [
        "zero",
        "zero",
        "large",
        None,
    ]


@pytest.mark.parametrize("vectorized", [False, True])
def test_apply_forward_passes_reshaped_samples_and_side_inputs(spark, vectorized):
    result = forward.apply_forward(
        "v",
        lambda x, w, b: x @ w + b,
        [2, 2],
        [2],
        [np.array([1, 10]), 0.5],
        vectorized,
    )
    assert evaluate(spark, result, v=[[1, 2, 3, 4], [0, 0, 0, 1]]) == [
        [21.5, 43.5],
        [0.5, 10.5],
    ]


@pytest.mark.parametrize("vectorized", [False, True])
def test_apply_forward_rejects_output_shape_mismatch(spark, vectorized):
    result = forward.apply_forward("v", lambda x: x, [2, 2], [4], vectorized=vectorized)
    with pytest.raises(PythonException, match="was declared"):
        evaluate(spark, result, v=[[1, 2, 3, 4]])


@pytest.mark.parametrize(
    "samples", [[[1.0], [1.0, 2.0, 3.0]], [[1.0, None]], [[1.0, 2.0], None]]
)
def test_apply_forward_rejects_ragged_samples_and_nulls(spark, samples):
    with pytest.raises(PythonException, match="exactly 2 non-null values"):
        evaluate(spark, forward.apply_forward("v", lambda x: x, [2], [2]), v=samples)


def test_apply_forward_rejects_oversized_side_inputs(spark, monkeypatch):
    monkeypatch.setattr(forward, "MAX_SIDE_INPUT_BYTES", 1000)
    with pytest.raises(ValueError, match="side inputs"):
        forward.apply_forward("v", np.dot, [1000], [], [np.zeros(1000)])
