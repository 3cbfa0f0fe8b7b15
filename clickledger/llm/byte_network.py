"""A NumPy CNN classifier for fixed-length byte windows, based on Kim (2014).

Filters of several widths are convolved over one-hot encoded bytes, followed by global max pooling, a ReLU and a
softmax layer. With one-hot input, convolution reduces to a sum of table lookups, one per byte in the receptive field.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np

# Pads windows that extend past the end of the text. This byte never occurs in valid UTF-8.
PADDING = 0xFF


@dataclass(frozen=True)
class ByteNetwork:
    """A byte-level CNN and its weights. Inputs are byte matrices with one column per window.

    Attributes:
        kernels: One array per kernel width, of shape ``(width, 256, num_filters)``.
        output: The softmax layer's weights, indexed by filter and class.
        bias: The softmax layer's bias, indexed by class.
    """

    kernels: tuple[np.ndarray, ...]
    output: np.ndarray
    bias: np.ndarray

    @classmethod
    def untrained(
        cls,
        widths: Sequence[int],
        num_filters: int,
        num_classes: int,
        rng: np.random.Generator,
    ) -> ByteNetwork:
        """Create a randomly initialised network with ``num_filters`` filters per kernel width."""

        def init_weights(*shape: int) -> np.ndarray:
            return rng.normal(0, 0.1, shape).astype(np.float32)

        kernels = tuple(init_weights(width, 256, num_filters) for width in widths)
        return cls(
            kernels,
            init_weights(len(widths) * num_filters, num_classes),
            np.zeros(num_classes, np.float32),
        )

    @property
    def parameters(self) -> list[np.ndarray]:
        """All trainable parameters, in the same order as ``gradients``."""
        return [*self.kernels, self.output, self.bias]

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Predict class probabilities for each window."""
        return self._softmax(
            np.hstack(
                [_convolve_and_max_pool(kernel, windows) for kernel in self.kernels]
            )
        )

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Compute mean cross-entropy gradients, backpropagating only through each filter's argmax position."""
        feature_maps = [_convolve(kernel, windows) for kernel in self.kernels]
        features = np.maximum(
            np.hstack([feature_map.max(axis=0) for feature_map in feature_maps]), 0
        )
        window_indices = np.arange(len(labels))
        logit_grads = self._softmax(features)
        logit_grads[window_indices, labels] -= 1
        logit_grads /= len(labels)
        feature_grads = np.hsplit(
            (logit_grads @ self.output.T) * (features > 0), len(self.kernels)
        )

        kernel_grads = []
        for kernel, feature_map, feature_grad in zip(
            self.kernels, feature_maps, feature_grads
        ):
            max_positions = feature_map.argmax(axis=0)
            kernel_grad = np.zeros_like(kernel)
            for offset, offset_grad in enumerate(kernel_grad):
                np.add.at(
                    offset_grad,
                    (
                        windows[max_positions + offset, window_indices[:, None]],
                        np.arange(offset_grad.shape[1]),
                    ),
                    feature_grad,
                )
            kernel_grads.append(kernel_grad)
        return [*kernel_grads, features.T @ logit_grads, logit_grads.sum(axis=0)]

    def train(
        self,
        next_batch: Callable[[], tuple[np.ndarray, np.ndarray]],
        num_steps: int,
        learning_rate: float = 0.03,
    ) -> None:
        """Train the weights in place using Adam, with the learning rate decaying linearly to zero."""
        moments = [
            (np.zeros_like(weights), np.zeros_like(weights))
            for weights in self.parameters
        ]
        for step in range(1, num_steps + 1):
            step_size = (
                learning_rate
                * (1 - (step - 1) / num_steps)
                * (1 - 0.99**step) ** 0.5
                / (1 - 0.9**step)
            )
            for weights, grad, (first_moment, second_moment) in zip(
                self.parameters, self.gradients(*next_batch()), moments
            ):
                first_moment += 0.1 * (grad - first_moment)
                second_moment += 0.01 * (grad**2 - second_moment)
                weights -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)

    def _softmax(self, features: np.ndarray) -> np.ndarray:
        # Unlike BLAS, einsum rounds each row the same way regardless of the other rows in the batch.
        logits = np.einsum("wf,fc->wc", features, self.output) + self.bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _convolve(kernel: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """Convolve the windows with ``kernel``, returning a feature map indexed by position, window and filter."""
    num_positions = len(windows) - len(kernel) + 1
    feature_map = kernel[0].take(windows[:num_positions], axis=0)
    for offset in range(1, len(kernel)):
        feature_map += kernel[offset].take(
            windows[offset : offset + num_positions], axis=0
        )
    return feature_map


def _convolve_and_max_pool(kernel: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """Apply convolution, global max pooling and ReLU, one position at a time for CPU cache locality."""
    pooled = np.zeros((windows.shape[1], kernel.shape[2]), kernel.dtype)
    for position in range(len(windows) - len(kernel) + 1):
        np.maximum(
            pooled,
            _convolve(kernel, windows[position : position + len(kernel)])[0],
            out=pooled,
        )
    return pooled
