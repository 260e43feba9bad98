"""Test layers against hand-computed values and gradients against finite differences."""

import numpy as np
import pytest

from tensortables.networks import layers, staging
from tensortables.networks.network import Layer, Network, random_layers


def to_image(rows) -> np.ndarray:
    return layers.to_image_layout(np.float64(rows)[np.newaxis, np.newaxis])


def to_rows(image) -> list:
    return layers.from_image_layout(image)[0, 0].tolist()


def test_convolution_pads_with_zeros():
    feature_maps = layers.convolution(
        to_image(np.ones((4, 4))), np.ones((1, 1, 5, 5)), np.zeros(1)
    )[0]
    assert to_rows(feature_maps) == [
        [9, 12, 12, 9],
        [12, 16, 16, 12],
        [12, 16, 16, 12],
        [9, 12, 12, 9],
    ]


def test_convolution_does_not_flip_kernel():
    kernel = np.float64([[[[0, 0, 0], [0, 1, 2], [0, 3, 4]]]])
    feature_maps = layers.convolution(
        to_image(np.arange(1, 10).reshape(3, 3)), kernel, np.zeros(1)
    )[0]
    assert [row[:2] for row in to_rows(feature_maps)[:2]] == [[37, 47], [67, 77]]


def test_max_pool_returns_maximum_of_each_window():
    assert to_rows(layers.max_pool(to_image(np.arange(16).reshape(4, 4)))[0]) == [
        [5, 7],
        [13, 15],
    ]


def test_max_pool_routes_gradient_to_first_maximum_and_ignores_partial_windows():
    _, input_grad_fn = layers.max_pool(
        to_image([[1, 2, 5, 5, 9], [2, 2, 5, 5, 9], [9, 9, 9, 9, 9]])
    )
    assert to_rows(input_grad_fn(to_image([[3, 4]]))) == [
        [0, 3, 4, 0, 0],
        [0] * 5,
        [0] * 5,
    ]


@pytest.mark.parametrize("offset", [0, 1000])
def test_cross_entropy_loss_and_gradient(offset):
    loss, gradient = layers.cross_entropy(
        np.float64([[1, 2, 3]]) + offset, np.array([2])
    )
    assert loss == pytest.approx(0.407606, abs=1e-6)
    assert gradient[0] == pytest.approx([0.090031, 0.244728, -0.334759], abs=1e-6)


@pytest.mark.parametrize("label", [-1, 3])
def test_cross_entropy_rejects_out_of_range_label(label):
    with pytest.raises(ValueError, match="labels must be 0 to 2"):
        layers.cross_entropy(np.zeros((1, 3)), np.array([label]))


@pytest.mark.parametrize(
    ("weight_shapes", "input_shape", "hidden_sigmoid"),
    [
        ([(5, 4), (6, 5), (3, 6)], (4,), True),
        ([(3, 2, 5, 5), (4, 3, 3, 3), (5, 16), (3, 5)], (2, 9, 10), False),
        ([(3, 1, 3, 3), (3, 12)], (1, 4, 4), True),
    ],
)
def test_gradients_match_finite_differences(weight_shapes, input_shape, hidden_sigmoid):
    rng = np.random.default_rng(0)
    first_layer, *other_layers = random_layers(weight_shapes, seed=1)
    network = Network(
        (Layer(first_layer.weight, np.array([0.3])), *other_layers),
        input_shape,
        hidden_sigmoid,
    )
    samples = rng.normal(size=(5, network.n_inputs))
    labels = rng.integers(0, 3, 5)

    def compute_loss(parameters):
        return network.with_flat(parameters).loss_and_hits(samples, labels)[0]

    perturbations = 1e-6 * np.eye(network.n_parameters)
    numerical_grad = [
        (compute_loss(network.flat() + h) - compute_loss(network.flat() - h)) / 2e-6
        for h in perturbations
    ]
    np.testing.assert_allclose(
        network.loss_and_gradient(samples, labels)[1:], numerical_grad, atol=1e-6
    )


@pytest.mark.parametrize(
    ("height", "width", "size"), [(16, 16, 5), (8, 8, 5), (7, 10, 5), (2, 3, 7)]
)
def test_wide_float32_convolution_skips_patch_extraction(
    monkeypatch, height, width, size
):
    def run_forward_backward(images, kernels, bias, output_grad):
        feature_maps, input_grad_fn, param_grad_fn = layers.convolution(
            images, kernels, bias
        )
        return (
            feature_maps,
            *param_grad_fn(output_grad),
            input_grad_fn(output_grad),
            input_grad_fn(-output_grad),
        )

    shapes = (height, width, 3, 32), (40, 32, size, size), (40,), (height, width, 3, 40)
    inputs = [np.random.default_rng(0).normal(size=shape) for shape in shapes]
    float64_results = run_forward_backward(*inputs)
    monkeypatch.delattr(layers, "_patches")
    for actual, expected in zip(
        run_forward_backward(*map(np.float32, inputs)), float64_results, strict=True
    ):
        assert actual.dtype == np.float32
        np.testing.assert_allclose(actual, expected, atol=2e-6 * abs(expected).max())


def test_scores_are_exactly_batch_invariant():
    network = Network(random_layers([(16, 25), (10, 16)], seed=0), (25,))
    samples = np.random.default_rng(0).normal(size=(5000, 25))
    full_batch_scores = network.scores(samples)
    for batch_slice in (np.s_[:1], np.s_[3:10], np.s_[100:133], np.s_[7:4001]):
        np.testing.assert_array_equal(
            network.scores(samples[batch_slice]), full_batch_scores[batch_slice]
        )


@pytest.mark.parametrize(
    ("weight_shapes", "input_shape"),
    [
        ([(3, 4)], (5,)),
        ([(3, 4), (2, 4)], (4,)),
        ([(3, 4, 1)], (4,)),
        ([(2, 3, 5, 5)], (1, 8, 8)),
        ([(2, 1, 4, 4)], (1, 8, 8)),
        ([(2, 1, 3, 3)], (1, 1, 8)),
        ([(2, 1, 3, 3), (3, 31)], (1, 8, 8)),
        ([(4, 4), (2, 4, 1, 1)], (4,)),
    ],
)
def test_network_rejects_incompatible_shapes(weight_shapes, input_shape):
    with pytest.raises(ValueError, match="does not fit"):
        Network(random_layers(weight_shapes, seed=0), input_shape)


def test_large_batch_task_count_is_multiple_of_parallelism(spark):
    network = Network(random_layers([(32, 3, 5, 5)], seed=0), (3, 32, 32))
    parallelism = spark.sparkContext.defaultParallelism
    assert (
        staging._tasks_per_batch(spark, 13_000 * parallelism, network)
        == 2 * parallelism
    )


@pytest.mark.parametrize(("height", "width"), [(8, 8), (7, 10), (2, 3)])
def test_pooled_convolution_matches_unfused_outputs_and_gradients(height, width):
    # Small integers sum without rounding error and produce frequent max-pooling ties.
    shapes = (height, width, 5, 2), (4, 2, 3, 3), (4,), (height // 2, width // 2, 5, 4)
    rng = np.random.default_rng(0)
    *layer_inputs, output_grad = (
        rng.integers(-1, 2, shape).astype(float) for shape in shapes
    )
    feature_maps, _, param_grad_fn = layers.convolution(*layer_inputs)
    pooled, pool_grad_fn = layers.max_pool(feature_maps)
    fused_output, fused_grad_fn = layers.pooled_convolution(*layer_inputs)
    np.testing.assert_equal(
        (fused_output, fused_grad_fn(output_grad)),
        (pooled, param_grad_fn(pool_grad_fn(output_grad))),
    )
