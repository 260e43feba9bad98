"""Convolution in a real Fourier basis, for images shaped (height, width, sample, channel).

In this basis a kernel acts on each pair of basis functions independently, so a 5x5 kernel costs
about 3 multiplications per pixel and channel pair instead of 25 (Mathieu et al., 2014). Images are
small, so the transforms are plain matrix products.
"""

from collections.abc import Callable, Sequence

import numpy as np


def is_cheaper(images: np.ndarray, kernels: np.ndarray) -> bool:
    """Return whether this method needs less than half the multiplications of direct convolution."""
    n_out, n_in = kernels.shape[:2]
    cost_per_pixel = 3 * n_in * n_out + 4 * max(images.shape[:2]) * (n_in + n_out)
    return 2 * cost_per_pixel < kernels.size


def convolution(
    images: np.ndarray, kernels: np.ndarray, bias: np.ndarray
) -> tuple[np.ndarray, Callable, Callable]:
    """Convolve in the frequency domain. Matches ``layers.convolution`` up to rounding error."""
    bases = (
        _build_bases(axis_length, kernels.shape[2], images.dtype)
        for axis_length in images.shape[:2]
    )
    image_bases, kernel_bases, output_bases = zip(*bases)
    image_spectrum = _to_frequency_domain(images, image_bases)
    kernel_spectrum = _to_frequency_domain(kernels.transpose(2, 3, 1, 0), kernel_bases)
    feature_maps = _from_frequency_domain(
        image_spectrum @ kernel_spectrum, output_bases
    )
    feature_maps += bias
    cache = None, None

    def get_grad_spectrum(gradient):
        # Both backward functions receive the same gradient, so cache its transform.
        nonlocal cache
        if cache[0] is not gradient:
            cache = gradient, _to_frequency_domain(gradient, output_bases)
        return cache[1]

    def compute_input_grad(gradient):
        return _from_frequency_domain(
            get_grad_spectrum(gradient) @ kernel_spectrum.mT, image_bases
        )

    def compute_param_grads(gradient):
        kernel_grad = _from_frequency_domain(
            image_spectrum.mT @ get_grad_spectrum(gradient), kernel_bases
        )
        return kernel_grad.transpose(3, 2, 0, 1), gradient.sum(axis=(0, 1)).sum(axis=0)

    return feature_maps, compute_input_grad, compute_param_grads


def _build_bases(
    axis_length: int, kernel_size: int, dtype: np.dtype
) -> list[np.ndarray]:
    """Return the basis functions for one axis, sampled at the image, kernel and output positions.

    Each frequency uses three cosines, 120 degrees apart: summed over these phases t,
    cos(a + t) cos(b + t) cos(c + t) is 3/4 cos(a + b + c). Frequencies with no sine component
    (DC and Nyquist) need only one. The period is long enough that the kernel wraps around only
    into zero padding.
    """
    period = axis_length + kernel_size // 2
    components = []
    for frequency in range(period // 2 + 1):
        if 2 * frequency % period:
            components += [
                (frequency / period, phase_index / 3, 8 / 3 / period)
                for phase_index in range(3)
            ]
        else:
            components.append((frequency / period, 0, 1 / period))
    normalized_freq, phase, weight = np.array(components).T[:, :, np.newaxis]
    positions = (
        -np.arange(axis_length),
        np.arange(kernel_size) - kernel_size // 2,
        np.arange(axis_length),
    )
    image, kernel, output = (
        np.cos(2 * np.pi * (normalized_freq * pos + phase)) for pos in positions
    )
    return [basis.astype(dtype) for basis in (image, kernel, weight * output)]


def _to_frequency_domain(values: np.ndarray, bases: Sequence[np.ndarray]) -> np.ndarray:
    y_basis, x_basis = bases
    rows = x_basis @ np.ascontiguousarray(values).reshape(*values.shape[:2], -1)
    return (y_basis @ rows.reshape(len(rows), -1)).reshape(
        len(y_basis), len(x_basis), *values.shape[2:]
    )


def _from_frequency_domain(
    spectrum: np.ndarray, bases: Sequence[np.ndarray]
) -> np.ndarray:
    return _to_frequency_domain(spectrum, [basis.T for basis in bases])
