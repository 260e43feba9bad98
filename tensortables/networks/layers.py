"""Forward and backward passes for the five layer types and the loss, on a task's block of samples.

Every layer returns its output and a function that backpropagates the loss gradient from that
output to the layer's input. Layers with parameters also return a function that maps the same
gradient to the weight and bias gradients, summed over the block.

Images are laid out as (height, width, sample, channel). In this layout a convolution is one
matrix product per output row, over overlapping views of a single buffer (Cho and Brand, 2017).
In single precision, layers with many channels use Fourier convolution instead. It can round equal
sums differently, so it is never used in double precision, where pooling ties must be preserved.
"""

from collections.abc import Callable

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tensortables.networks import fourier

InputGradFn = Callable[[np.ndarray], np.ndarray]
ParameterGradFn = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]


def to_image_layout(images: np.ndarray) -> np.ndarray:
    """View (sample, channel, height, width) as (height, width, sample, channel)."""
    return images.transpose(2, 3, 0, 1)


def from_image_layout(images: np.ndarray) -> np.ndarray:
    """View (height, width, sample, channel) as (sample, channel, height, width)."""
    return images.transpose(2, 3, 0, 1)


def dense(
    inputs: np.ndarray, weight: np.ndarray, bias: np.ndarray
) -> tuple[np.ndarray, InputGradFn, ParameterGradFn]:
    """Multiply the inputs by a weight matrix shaped (out, in) and add the bias."""
    # Transposed products keep each unit's values contiguous, so NumPy reductions are much faster.
    return (
        (weight @ inputs.T).T + bias,
        lambda gradient: (weight.T @ gradient.T).T,
        lambda gradient: (gradient.T @ inputs, gradient.sum(axis=0)),
    )


def sigmoid(inputs: np.ndarray) -> tuple[np.ndarray, InputGradFn]:
    """Apply the logistic sigmoid element-wise."""
    with np.errstate(over="ignore"):
        outputs = 1 / (1 + np.exp(-inputs))
    return outputs, lambda gradient: gradient * outputs * (1 - outputs)


def convolution(
    images: np.ndarray, kernels: np.ndarray, bias: np.ndarray
) -> tuple[np.ndarray, InputGradFn, ParameterGradFn]:
    """Cross-correlate with kernels shaped (out, in, k, k), k odd, using "same" zero padding."""
    if images.dtype == np.float32 and fourier.is_cheaper(images, kernels):
        return fourier.convolution(images, kernels, bias)
    n_out, n_in, size, _ = kernels.shape
    patches = _patches(images, size)
    feature_maps = patches @ kernels.transpose(2, 3, 1, 0).reshape(-1, n_out)
    feature_maps += bias

    def compute_input_grad(gradient):
        flipped_kernels = (
            kernels[:, :, ::-1, ::-1].transpose(2, 3, 0, 1).reshape(-1, n_in)
        )
        return (_patches(gradient, size) @ flipped_kernels).reshape(images.shape)

    def compute_param_grads(gradient):
        weight_grad = (
            patches.transpose(0, 2, 1) @ gradient.reshape(feature_maps.shape)
        ).sum(axis=0)
        kernel_grad = weight_grad.reshape(size, size, n_in, n_out).transpose(3, 2, 0, 1)
        return kernel_grad, gradient.sum(axis=0).sum(axis=(0, 1))

    return (
        feature_maps.reshape(*images.shape[:3], n_out),
        compute_input_grad,
        compute_param_grads,
    )


def max_pool(images: np.ndarray) -> tuple[np.ndarray, InputGradFn]:
    """Apply 2x2 max pooling, dropping the last row or column if that dimension is odd."""
    shape, dtype = images.shape, images.dtype
    height = shape[0] // 2 * 2
    width = shape[1] // 2 * 2
    left = np.s_[:height, 0:width:2]
    right = np.s_[:height, 1:width:2]
    # On ties, the entire gradient goes to the window's first maximum in row-major order.
    row_max = np.maximum(images[left], images[right])
    is_right = images[right] > images[left]
    pooled = np.maximum(row_max[::2], row_max[1::2])
    is_lower = row_max[1::2] > row_max[::2]

    def compute_input_grad(gradient):
        row_grad = np.empty(is_right.shape, dtype)
        input_grad = np.empty(shape, dtype)
        input_grad[height:] = input_grad[:, width:] = 0
        np.subtract(
            gradient,
            np.multiply(gradient, is_lower, out=row_grad[1::2]),
            out=row_grad[::2],
        )
        np.subtract(
            row_grad,
            np.multiply(row_grad, is_right, out=input_grad[right]),
            out=input_grad[left],
        )
        return input_grad

    return pooled, compute_input_grad


def pooled_convolution(
    images: np.ndarray, kernels: np.ndarray, bias: np.ndarray
) -> tuple[np.ndarray, ParameterGradFn]:
    """Apply fused ``convolution`` and ``max_pool`` for a first layer, with no input gradient.

    Feature maps are computed two rows at a time and pooled while still in the CPU cache.
    """
    (height, width, n_samples, _), (n_out, n_in, size, _) = images.shape, kernels.shape
    row_pairs = np.split(_patches(images, size)[: height // 2 * 2], height // 2)
    weight = kernels.transpose(2, 3, 1, 0).reshape(-1, n_out)
    biases = np.broadcast_to(bias, (n_samples, n_out)).ravel()
    pool_results = (
        max_pool((pair @ weight).reshape(2, width, -1) + biases) for pair in row_pairs
    )
    rows, pool_grad_fns = zip(*pool_results)

    def compute_param_grads(gradient):
        row_grads = gradient.reshape(height // 2, 1, width // 2, -1)
        weight_grads = sum(
            pair.mT @ pool_grad_fn(row_grad).reshape(2, -1, n_out)
            for pair, pool_grad_fn, row_grad in zip(row_pairs, pool_grad_fns, row_grads)
        )
        kernel_grad = (
            weight_grads.sum(axis=0)
            .reshape(size, size, n_in, n_out)
            .transpose(3, 2, 0, 1)
        )
        return kernel_grad, gradient.sum(axis=(0, 1)).sum(axis=0)

    return (
        np.concatenate(rows).reshape(height // 2, width // 2, n_samples, n_out),
        compute_param_grads,
    )


def flatten(images: np.ndarray) -> tuple[np.ndarray, InputGradFn]:
    """Flatten each image into a vector in channel-major order."""
    batch_first = from_image_layout(images)
    return (
        batch_first.reshape(len(batch_first), -1),
        lambda gradient: to_image_layout(gradient.reshape(batch_first.shape)),
    )


def cross_entropy(scores: np.ndarray, labels: np.ndarray) -> tuple[float, np.ndarray]:
    """Return the summed softmax cross-entropy and its gradient with respect to the logits."""
    if labels.min() < 0 or labels.max() >= scores.shape[1]:
        raise ValueError(f"labels must be 0 to {scores.shape[1] - 1}")
    label_indices = np.arange(len(labels)), labels
    shifted = scores - scores.max(axis=1, keepdims=True)
    gradient = np.exp(shifted)
    exp_sums = gradient.sum(axis=1, keepdims=True)
    gradient /= exp_sums
    gradient[label_indices] -= 1
    return float(np.log(exp_sums).sum() - shifted[label_indices].sum()), gradient


def _patches(images: np.ndarray, size: int) -> np.ndarray:
    """Return each pixel's neighbourhood, shaped (height, width x sample, size x size x channel)."""
    height, width, n_samples, channels = images.shape
    pad = size // 2
    padded = np.zeros(
        (height + 2 * pad, n_samples, width + 2 * pad, channels), images.dtype
    )
    padded[pad : pad + height, :, pad : pad + width] = images.swapaxes(1, 2)
    strips = sliding_window_view(padded, size, axis=2).transpose(2, 1, 0, 4, 3)
    windows = sliding_window_view(
        strips.reshape(n_samples * width, -1), size * size * channels, axis=1
    )
    return windows[:, :: size * channels].transpose(1, 0, 2)
