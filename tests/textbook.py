"""Naive NumPy reference implementations of the network math, independent of the library."""

from typing import NamedTuple

import numpy as np

from tensortables.plans import sql_inputs
from tests.comparison import run_sql

TRAIN_FILTER = "is_train AND label BETWEEN 0 AND 9"
TEST_FILTER = "NOT is_train AND label BETWEEN 0 AND 9"


class Samples(NamedTuple):
    ids: list[int]
    values: np.ndarray
    labels: np.ndarray
    sources: list[int | None]


def features(data_dir: str, where: str = "true") -> Samples:
    select_from = f"row_id, features, label, source_id FROM {sql_inputs.FEATURES}"
    return _load_samples(data_dir, select_from, where)


def images(data_dir: str, where: str = "true") -> Samples:
    select_from = f"image_id, pixels, label, source_id FROM {sql_inputs.IMAGES}"
    samples = _load_samples(data_dir, select_from, f"shape = [3, 32, 32] AND {where}")
    return samples._replace(values=samples.values.reshape(-1, 3, 32, 32) / 255)


def model(data_dir: str, name: str) -> list[np.ndarray]:
    """Load the named model's weights and biases as [W1, b1, W2, b2, ...]."""
    return params_to_arrays(
        run_sql(f"FROM model_params WHERE model = '{name}'", data_dir).to_pylist()
    )


def params_to_arrays(parameter_rows) -> list[np.ndarray]:
    sorted_rows = sorted(
        parameter_rows, key=lambda row: (row["layer"], row["name"] == "bias")
    )
    return [np.reshape(row["vals"], row["shape"]) for row in sorted_rows]


def flat(arrays: list[np.ndarray]) -> np.ndarray:
    return np.concatenate([array.ravel() for array in arrays])


def collect_flat_column(df, column: str) -> np.ndarray:
    """Collect a column in the same order as ``flat``, given one row per (layer, name, pos)."""
    sort_keys = [("layer", "ascending"), ("name", "descending"), ("pos", "ascending")]
    return df.toArrow().sort_by(sort_keys)[column].to_numpy()


def sigmoid(values):
    return 1 / (1 + np.exp(-values))


def losses(logits, labels):
    return np.logaddexp.reduce(logits, axis=1) - logits[np.arange(len(labels)), labels]


def dense_activations(params, inputs) -> list[np.ndarray]:
    activations = [inputs]
    for weight, bias in zip(params[:-2:2], params[1:-2:2]):
        activations.append(sigmoid(activations[-1] @ weight.T + bias))
    return [*activations, activations[-1] @ params[-2].T + params[-1]]


def dense_scores(params, inputs):
    return dense_activations(params, inputs)[-1]


def dense_loss(params, inputs, labels) -> float:
    return losses(dense_scores(params, inputs), labels).mean()


def dense_gradients(params, inputs, labels) -> list[np.ndarray]:
    *layer_inputs, logits = dense_activations(params, inputs)
    grad_output = _cross_entropy_gradient(logits, labels)
    gradients = []
    for weight, layer_input in zip(params[-2::-2], layer_inputs[::-1]):
        gradients = [grad_output.T @ layer_input, grad_output.sum(axis=0), *gradients]
        grad_output = grad_output @ weight * layer_input * (1 - layer_input)
    return gradients


def apply_gradient_step(params, gradients, learning_rate) -> list[np.ndarray]:
    return [
        param - learning_rate * gradient for param, gradient in zip(params, gradients)
    ]


def split_into_four_batches(num_samples: int) -> list[slice]:
    batch_size = -(-num_samples // 4)
    return [
        slice(start, start + batch_size) for start in range(0, num_samples, batch_size)
    ]


def convolve(inputs, kernels, bias):
    padded = _pad_images(inputs, kernels)
    feature_maps = sum(
        np.einsum("nchw,oc->nohw", padded[window], kernels[kernel_idx], optimize=True)
        for kernel_idx, window in _iter_kernel_slices(inputs, kernels)
    )
    return feature_maps + bias[:, None, None]


def pooling_blocks(feature_maps):
    n, channels, height, width = feature_maps.shape
    blocks = feature_maps.reshape(n, channels, height // 2, 2, width // 2, 2).swapaxes(
        3, 4
    )
    return blocks.reshape(n, channels, height // 2, width // 2, 4)


def cnn_scores(params, inputs):
    for kernels, bias in zip(params[:-4:2], params[1:-4:2]):
        inputs = pooling_blocks(convolve(inputs, kernels, bias)).max(axis=-1)
    hidden = inputs.reshape(len(inputs), -1) @ params[-4].T + params[-3]
    return hidden @ params[-2].T + params[-1]


def cnn_gradients(params, inputs, labels) -> list[np.ndarray]:
    forward_cache = []
    for kernels, bias in zip(params[:-4:2], params[1:-4:2]):
        blocks = pooling_blocks(convolve(inputs, kernels, bias))
        forward_cache.append((inputs, kernels, blocks.argmax(axis=-1)))
        inputs = blocks.max(axis=-1)
    flattened = inputs.reshape(len(inputs), -1)
    hidden = flattened @ params[-4].T + params[-3]
    grad_output = _cross_entropy_gradient(hidden @ params[-2].T + params[-1], labels)
    grad_hidden = grad_output @ params[-2]
    gradients = [
        grad_hidden.T @ flattened,
        grad_hidden.sum(0),
        grad_output.T @ hidden,
        grad_output.sum(0),
    ]

    grad_output = (grad_hidden @ params[-4]).reshape(inputs.shape)
    for layer_input, kernels, max_indices in reversed(forward_cache):
        grad_blocks = (np.eye(4)[max_indices] * grad_output[..., None]).reshape(
            *max_indices.shape, 2, 2
        )
        grad_maps = grad_blocks.swapaxes(3, 4).reshape(
            *max_indices.shape[:2], *layer_input.shape[2:]
        )
        padded = _pad_images(layer_input, kernels)
        grad_kernels = np.zeros_like(kernels)
        grad_padded = np.zeros_like(padded)
        for kernel_idx, window in _iter_kernel_slices(layer_input, kernels):
            grad_kernels[kernel_idx] = np.einsum(
                "nohw,nchw->oc", grad_maps, padded[window], optimize=True
            )
            grad_padded[window] += np.einsum(
                "nohw,oc->nchw", grad_maps, kernels[kernel_idx], optimize=True
            )
        gradients = [grad_kernels, grad_maps.sum(axis=(0, 2, 3)), *gradients]
        padding = kernels.shape[2] // 2
        grad_output = grad_padded[:, :, padding:-padding, padding:-padding]
    return gradients


def _pad_images(inputs, kernels):
    padding = kernels.shape[2] // 2
    return np.pad(inputs, [(0, 0), (0, 0), (padding, padding), (padding, padding)])


def _iter_kernel_slices(inputs, kernels):
    height, width = inputs.shape[2:]
    for row, col in np.ndindex(kernels.shape[2:]):
        yield np.s_[:, :, row, col], np.s_[:, :, row : row + height, col : col + width]


def _cross_entropy_gradient(logits, labels):
    probabilities = np.exp(logits - np.logaddexp.reduce(logits, axis=1, keepdims=True))
    return (probabilities - np.eye(logits.shape[1])[labels]) / len(labels)


def _load_samples(data_dir: str, select_from: str, where: str) -> Samples:
    table = run_sql(f"SELECT {select_from} WHERE {where} ORDER BY 1", data_dir)
    ids, values, labels, sources = (column.to_pylist() for column in table.columns)
    return Samples(ids, np.array(values), np.array(labels), sources)
