"""A convolutional network over byte windows: filters of several widths, max pooling and softmax.

Inputs are one-hot bytes, so convolution reduces to summing one lookup-table row per input byte.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

PADDING = 0

_BATCH = 64
_LEARNING_RATE = 0.01
# Adam's decay rates (beta1, beta2) for the first and second moment estimates.
_DECAYS = 0.9, 0.999


@dataclass(frozen=True)
class ByteCNN:
    """Byte-level CNN. Each kernel has axes (offset, byte, filter); ``output`` has (filter, class)."""

    kernels: Sequence[np.ndarray]
    output: np.ndarray
    bias: np.ndarray

    @classmethod
    def random(
        cls,
        widths: Sequence[int],
        num_filters: int,
        num_classes: int,
        rng: np.random.Generator,
    ) -> ByteCNN:
        def init_weights(*shape: int) -> np.ndarray:
            return rng.normal(0, 0.1, shape).astype(np.float32)

        kernels = [init_weights(width, 256, num_filters) for width in widths]
        return cls(
            kernels,
            init_weights(num_filters * len(widths), num_classes),
            np.zeros(num_classes, np.float32),
        )

    @property
    def parameters(self) -> list[np.ndarray]:
        return [*self.kernels, self.output, self.bias]

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return the class probabilities for each byte window."""
        pooled = np.empty((len(windows), len(self.output)), self.output.dtype)
        for start in range(0, len(windows), _BATCH):
            inputs = windows[start : start + _BATCH].T.astype(np.intp, order="C")
            max_activations = [
                _convolve(kernel, inputs).max(axis=0) for kernel in self.kernels
            ]
            pooled[start : start + _BATCH] = np.hstack(max_activations)
        return self._classify(np.maximum(pooled, 0))

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Return the gradient of the mean cross-entropy loss with respect to each parameter."""
        feature_maps = [
            _convolve(kernel, windows.T.astype(np.intp, order="C"))
            for kernel in self.kernels
        ]
        hidden = np.maximum(
            np.hstack([feature_map.max(axis=0) for feature_map in feature_maps]), 0
        )
        logit_grad = self._classify(hidden)
        logit_grad[np.arange(len(windows)), labels] -= 1
        logit_grad /= len(windows)

        kernel_grads = [np.zeros_like(kernel) for kernel in self.kernels]
        pooled_grads = np.hsplit(
            logit_grad @ self.output.T * (hidden > 0), len(feature_maps)
        )
        for kernel_grad, feature_map, pooled_grad in zip(
            kernel_grads, feature_maps, pooled_grads
        ):
            # Max pooling backpropagates only to the bytes that produced each filter's maximum.
            max_positions = feature_map.argmax(axis=0)
            for offset, offset_grad in enumerate(kernel_grad):
                input_bytes = np.take_along_axis(
                    windows, max_positions + offset, axis=1
                )
                np.add.at(
                    offset_grad,
                    (input_bytes, np.arange(pooled_grad.shape[1])),
                    pooled_grad,
                )
        return [*kernel_grads, hidden.T @ logit_grad, logit_grad.sum(axis=0)]

    def fit(
        self,
        windows: np.ndarray,
        labels: np.ndarray,
        steps: int,
        rng: np.random.Generator,
    ) -> None:
        """Train with Adam, truncating about half the windows so the model handles short texts."""
        first_moments, second_moments = (
            [np.zeros_like(p) for p in self.parameters] for _ in _DECAYS
        )
        positions = np.arange(windows.shape[1])
        for step in range(1, steps + 1):
            indices = rng.integers(len(windows), size=_BATCH)
            lengths = rng.integers(4, 2 * len(positions), size=(_BATCH, 1))
            batch = np.where(positions < lengths, windows[indices], PADDING)
            bias_correction = np.sqrt(1 - _DECAYS[1] ** step) / (1 - _DECAYS[0] ** step)
            step_size = float(
                _LEARNING_RATE * bias_correction * (1 - (step - 1) / steps)
            )
            states = zip(
                self.parameters,
                self.gradients(batch, labels[indices]),
                first_moments,
                second_moments,
            )
            for parameter, gradient, first_moment, second_moment in states:
                first_moment += (1 - _DECAYS[0]) * (gradient - first_moment)
                second_moment += (1 - _DECAYS[1]) * (gradient**2 - second_moment)
                parameter -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)

    def _classify(self, hidden: np.ndarray) -> np.ndarray:
        # Unlike matmul, einsum gives each row the same result regardless of batch size.
        logits = np.einsum("wf,fc->wc", hidden, self.output) + self.bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _convolve(kernel: np.ndarray, inputs: np.ndarray) -> np.ndarray:
    """Convolve a (position, window) byte array into a (position, window, filter) feature map."""
    output_length = len(inputs) - len(kernel) + 1
    feature_map = kernel[0].take(inputs[:output_length], axis=0)
    for offset in range(1, len(kernel)):
        feature_map += kernel[offset].take(
            inputs[offset : offset + output_length], axis=0
        )
    return feature_map
