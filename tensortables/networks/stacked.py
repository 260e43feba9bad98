"""Full-batch gradient descent on many replicas of a dense network at once, one per small group.

Groups of similar size are padded to the same length and stacked, so one step for all of them takes
a few batched matrix multiplications. Padding rows have zero weight, and groups train independently.
"""

import numpy as np

from tensortables.networks import layers
from tensortables.networks.network import Network

# Input and parameter values per stack, sized to keep a stack in the CPU cache across all steps.
_VALUES_PER_STACK = 128 * 1024


def fit_groups(
    network: Network,
    samples: np.ndarray,
    labels: np.ndarray,
    sizes: np.ndarray,
    steps: int,
    rate: float,
) -> np.ndarray:
    """Train one replica of the network on each consecutive group of the given sizes.

    Returns one row per group: initial loss, final loss, then parameters in ``network.flat()`` order.
    """
    if any(layer.is_convolution for layer in network.layers):
        raise ValueError("only dense networks can be trained per group")
    results = np.empty((len(sizes), 2 + network.n_parameters))
    offsets = np.cumsum(sizes) - sizes
    size_buckets = np.ceil(2 * np.log2(sizes))
    for bucket in np.unique(size_buckets):
        bucket_groups = np.flatnonzero(size_buckets == bucket)
        positions = np.arange(sizes[bucket_groups].max())
        stack_size = max(
            1,
            _VALUES_PER_STACK
            // (len(positions) * network.n_inputs + network.n_parameters),
        )
        for groups in np.split(
            bucket_groups, range(stack_size, len(bucket_groups), stack_size)
        ):
            size = sizes[groups, np.newaxis]
            rows = offsets[groups, np.newaxis] + np.minimum(positions, size - 1)
            sample_weights = (positions < size) / size
            results[groups] = _fit_stack(
                network, samples[rows], labels[rows], sample_weights, steps, rate
            )
    return results


def _fit_stack(
    network: Network,
    samples: np.ndarray,
    labels: np.ndarray,
    sample_weights: np.ndarray,
    steps: int,
    rate: float,
) -> np.ndarray:
    """Train one stack of padded groups. Activations have shape (group, unit, sample)."""
    scaled = (
        np.subtract(samples, network.input_offset, dtype=np.float64)
        / network.input_divisor
    )
    inputs, sample_weights = (
        np.ascontiguousarray(scaled.mT),
        sample_weights[:, np.newaxis],
    )
    targets = (
        labels[:, np.newaxis] == np.arange(network.n_outputs)[:, np.newaxis]
    ) * sample_weights
    model = [
        [
            np.repeat(array.reshape(1, len(array), -1), len(samples), axis=0)
            for array in layer
        ]
        for layer in network.layers
    ]

    def train_step(rate: float) -> np.ndarray:
        activations, tape = inputs, []
        for weight, bias in model:
            sigmoid_backward = None
            if tape and network.hidden_sigmoid:
                activations, sigmoid_backward = layers.sigmoid(activations)
            tape.append((weight, bias, activations, sigmoid_backward))
            activations = weight @ activations + bias
        activations -= activations.max(axis=1, keepdims=True)
        gradient = np.exp(activations)
        exp_sums = gradient.sum(axis=1, keepdims=True)
        losses = (targets * (np.log(exp_sums) - activations)).sum(axis=(1, 2))
        gradient = gradient * (sample_weights / exp_sums) - targets
        for weight, bias, layer_input, sigmoid_backward in reversed(tape):
            weight_gradient = gradient @ layer_input.mT
            bias -= rate * gradient.sum(
                axis=(1, 2) if bias.shape[1] == 1 else 2, keepdims=True
            )
            if layer_input is not inputs:
                gradient = weight.mT @ gradient
                gradient = sigmoid_backward(gradient) if sigmoid_backward else gradient
            weight -= rate * weight_gradient
        return losses

    # An extra step with a learning rate of 0 computes the final loss.
    losses = [train_step(step_rate) for step_rate in [rate] * steps + [0.0]]
    flat_parameters = (
        array.reshape(len(samples), -1) for layer in model for array in layer
    )
    return np.column_stack([losses[0], losses[-1], *flat_parameters])
