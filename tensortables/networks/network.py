"""Network parameters, and the forward and backward passes over one block of samples."""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np

from tensortables.networks import layers as formulas

# Input values per pass (16 small images), sized to keep the activations in the CPU cache.
VALUES_PER_PASS = 16 * 3 * 32 * 32

# Each single-precision pass Fourier-transforms the kernels; larger passes amortize that cost.
_VALUES_PER_SINGLE_PASS = 6 * VALUES_PER_PASS

# BLAS multiplies rows in strips and rounds remainder rows differently. Padding to full strips gives
# identical samples bitwise-identical scores, regardless of the other rows in the batch.
_ROWS_PER_STRIP = 16


class Layer(NamedTuple):
    """A dense weight (out, in) or kernels (out, in, k, k), with a bias (out,) or (1,)."""

    weight: np.ndarray
    bias: np.ndarray

    @property
    def is_convolution(self) -> bool:
        return self.weight.ndim == 4


class _BackwardStep(NamedTuple):
    """Gradient functions for one layer and the parameter-free operations that follow it."""

    after_layer: list[formulas.InputGradFn]
    to_parameters: formulas.ParameterGradFn
    to_input: formulas.InputGradFn | None


@dataclass(frozen=True, eq=False)
class Network:
    """Convolutions, each followed by 2x2 max pooling, then dense layers; either part is optional.

    Flat input samples are normalized as ``(sample - input_offset) / input_divisor`` and reshaped to
    ``input_shape``. If ``hidden_sigmoid`` is set, a sigmoid is applied between layers. The outputs
    are logits. The constructor raises ``ValueError`` if the shapes are incompatible.
    """

    layers: tuple[Layer, ...]
    input_shape: tuple[int, ...]
    hidden_sigmoid: bool = True
    input_offset: float | np.ndarray = 0.0
    input_divisor: float | np.ndarray = 1.0

    def __post_init__(self):
        if not self.layers:
            raise ValueError("a network needs at least one layer")
        self._shapes()

    @property
    def n_parameters(self) -> int:
        return sum(array.size for layer in self.layers for array in layer)

    @property
    def n_inputs(self) -> int:
        return math.prod(self.input_shape)

    @property
    def n_outputs(self) -> int:
        return math.prod(self._shapes()[-1])

    @property
    def multiplications(self) -> int:
        """The number of multiplications needed to score one sample."""
        layers_with_shapes = zip(self.layers, self._shapes())
        return sum(
            layer.weight.size * math.prod(shape[1:])
            for layer, shape in layers_with_shapes
        )

    def named_arrays(self) -> Iterator[tuple[int, str, np.ndarray]]:
        """Yield (1-based layer number, 'weight' or 'bias', array) in the same order as ``flat``."""
        for layer_num, layer in enumerate(self.layers, start=1):
            yield layer_num, "weight", layer.weight
            yield layer_num, "bias", layer.bias

    def flat(self) -> np.ndarray:
        """Return all parameters as one vector. Gradients use the same order."""
        return np.concatenate(
            [array.ravel() for layer in self.layers for array in layer]
        )

    def with_flat(self, values: np.ndarray) -> "Network":
        """Return a copy whose parameters are views into ``values``; it computes in their dtype."""
        param_arrays = []
        for _, _, array in self.named_arrays():
            param_arrays.append(values[: array.size].reshape(array.shape))
            values = values[array.size :]
        return replace(
            self, layers=tuple(map(Layer, param_arrays[::2], param_arrays[1::2]))
        )

    def scores(self, samples: np.ndarray) -> np.ndarray:
        """Return one row of logits for each row of ``samples``."""
        outputs = np.empty((len(samples), self.n_outputs))
        for row_slice in _iter_pass_slices(samples):
            rows = samples[row_slice]
            n_padding = -len(rows) % _ROWS_PER_STRIP
            padded = np.pad(rows, [(0, n_padding), (0, 0)]) if n_padding else rows
            outputs[row_slice] = self._forward(padded)[0][: len(rows)]
        return outputs

    def loss_and_hits(self, samples: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """Return the summed cross-entropy and the number of correct predictions."""
        scores = self.scores(samples)
        n_correct = np.count_nonzero(scores.argmax(axis=1) == labels)
        return np.array([formulas.cross_entropy(scores, labels)[0], n_correct])

    def loss_and_gradient(self, samples: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """Return the summed cross-entropy followed by its gradient, as one summable vector."""
        total = np.zeros(1 + self.n_parameters)
        is_float32 = self.layers[0].weight.dtype == np.float32
        for row_slice in _iter_pass_slices(
            samples, _VALUES_PER_SINGLE_PASS if is_float32 else VALUES_PER_PASS
        ):
            scores, backward_steps = self._forward(samples[row_slice])
            loss, gradient = formulas.cross_entropy(scores, labels[row_slice])
            total[0] += loss
            total[1:] += self._backward(gradient, backward_steps)
        return total

    def _forward(self, samples: np.ndarray) -> tuple[np.ndarray, list[_BackwardStep]]:
        activations = np.subtract(
            samples, self.input_offset, dtype=self.layers[0].weight.dtype
        )
        activations /= self.input_divisor
        if self.layers[0].is_convolution:
            activations = formulas.to_image_layout(
                activations.reshape(-1, *self.input_shape)
            )
        backward_steps = []
        for layer, next_layer in zip(self.layers, (*self.layers[1:], None)):
            ops = list(self._steps_between(layer, next_layer))
            input_grad_fn = None
            if layer.is_convolution and not backward_steps:
                activations, param_grad_fn = formulas.pooled_convolution(
                    activations, *layer
                )
                ops.remove(formulas.max_pool)
            else:
                layer_fn = (
                    formulas.convolution if layer.is_convolution else formulas.dense
                )
                activations, input_grad_fn, param_grad_fn = layer_fn(
                    activations, *layer
                )
            op_grad_fns = []
            for op in ops:
                activations, op_grad_fn = op(activations)
                op_grad_fns.append(op_grad_fn)
            backward_steps.append(
                _BackwardStep(op_grad_fns, param_grad_fn, input_grad_fn)
            )
        return activations, backward_steps

    def _backward(
        self, gradient: np.ndarray, backward_steps: list[_BackwardStep]
    ) -> np.ndarray:
        param_grads = []
        for layer, step in zip(reversed(self.layers), reversed(backward_steps)):
            for op_grad_fn in reversed(step.after_layer):
                gradient = op_grad_fn(gradient)
            weight_grad, bias_grad = step.to_parameters(gradient)
            if layer.bias.size == 1:
                bias_grad = bias_grad.sum(keepdims=True)
            param_grads = [weight_grad.ravel(), bias_grad, *param_grads]
            if step is not backward_steps[0]:
                gradient = step.to_input(gradient)
        return np.concatenate(param_grads)

    def _steps_between(self, layer: Layer, next_layer: Layer | None) -> Iterator:
        if layer.is_convolution:
            yield formulas.max_pool
            if next_layer is None or not next_layer.is_convolution:
                yield formulas.flatten
        if self.hidden_sigmoid and next_layer is not None:
            yield formulas.sigmoid

    def _shapes(self) -> list[tuple[int, ...]]:
        """Return each layer's per-sample input shape, followed by the final output shape."""
        shapes = [tuple(self.input_shape)]
        for layer_num, layer in enumerate(self.layers, start=1):
            output_shape = _output_shape(layer, shapes[-1])
            if output_shape is None:
                raise ValueError(
                    f"layer {layer_num} (weight {layer.weight.shape}, bias {layer.bias.shape}) "
                    f"does not fit an input of shape {shapes[-1]}"
                )
            shapes.append(output_shape)
        return shapes


def random_layers(
    weight_shapes: Sequence[tuple[int, ...]], seed: int
) -> tuple[Layer, ...]:
    """Initialize layers with random weights of variance 1 / fan-in (LeCun et al., 1998)."""
    rng = np.random.default_rng(seed)
    return tuple(
        Layer(rng.normal(0, math.prod(shape[1:]) ** -0.5, shape), np.zeros(shape[0]))
        for shape in weight_shapes
    )


def _output_shape(layer: Layer, input_shape: tuple[int, ...]) -> tuple[int, ...] | None:
    """Return the per-sample shape after the layer and its pooling, or None on a shape mismatch."""
    weight, bias = layer
    if weight.ndim not in (2, 4) or bias.shape not in ((1,), weight.shape[:1]):
        return None
    if not layer.is_convolution:
        return weight.shape[:1] if weight.shape[1] == math.prod(input_shape) else None
    n_out, n_in, kernel_height, kernel_width = weight.shape
    is_odd_square = kernel_height == kernel_width and kernel_height % 2 == 1
    if (
        not is_odd_square
        or len(input_shape) != 3
        or input_shape[0] != n_in
        or min(input_shape[1:]) < 2
    ):
        return None
    return n_out, input_shape[1] // 2, input_shape[2] // 2


def _iter_pass_slices(
    samples: np.ndarray, values_per_pass: int = VALUES_PER_PASS
) -> Iterator[slice]:
    rows_per_pass = _ROWS_PER_STRIP * math.ceil(
        values_per_pass / (_ROWS_PER_STRIP * samples.shape[1])
    )
    return (
        slice(start, start + rows_per_pass)
        for start in range(0, len(samples), rows_per_pass)
    )
