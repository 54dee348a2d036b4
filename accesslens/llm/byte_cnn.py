"""A small convolutional network over byte windows: convolution, max pooling and softmax.

Batches have shape (WINDOW_SIZE, batch_size), so that shifting by one byte and pooling both
operate on contiguous memory.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from accesslens.llm.arrays import lengths_to_offsets

WINDOW_SIZE = 128
KERNEL_WIDTHS = (2, 3, 5)
PADDING_ID = 256

_BATCH_SIZE = 128
_LEARNING_RATE = 0.02


def extract_windows(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Extract a batch of windows with the given starts and lengths, padded to WINDOW_SIZE."""
    positions = np.arange(WINDOW_SIZE)[:, None]
    return np.where(
        positions < lengths,
        data.take(starts + positions, mode="clip"),
        np.intp(PADDING_ID),
    )


@dataclass
class ByteCnn:
    """CNN over one-hot bytes. Each filter bank is a (width, symbols, filters) lookup table."""

    banks: list[np.ndarray]
    weights: np.ndarray
    bias: np.ndarray

    @classmethod
    def fit(
        cls,
        examples: Sequence[bytes],
        labels: np.ndarray,
        filters: int,
        steps: int,
        seed: int,
    ) -> "ByteCnn":
        """Train with Adam on random crops (a few bytes to a full window) of non-empty examples."""
        rng = np.random.default_rng(seed)

        def init_weights(*shape: int) -> np.ndarray:
            return rng.normal(0, 0.1, shape).astype(np.float32)

        class_counts = np.bincount(labels)
        model = cls(
            [init_weights(width, PADDING_ID + 1, filters) for width in KERNEL_WIDTHS],
            init_weights(len(KERNEL_WIDTHS) * filters, len(class_counts)),
            np.zeros(len(class_counts), np.float32),
        )
        data = np.frombuffer(b"".join(examples), np.uint8)
        lengths = np.array([len(example) for example in examples])
        offsets = lengths_to_offsets(lengths)
        class_balanced_probs = 1 / (class_counts[labels] * len(class_counts))
        optimiser = _Adam([*model.banks, model.weights, model.bias])
        for step in range(steps):
            batch_indices = rng.choice(
                len(examples), _BATCH_SIZE, p=class_balanced_probs
            )
            crop_lengths = np.minimum(
                rng.integers(4, 3 * WINDOW_SIZE // 2, _BATCH_SIZE), WINDOW_SIZE
            )
            crop_lengths = np.minimum(crop_lengths, lengths[batch_indices])
            starts = offsets[batch_indices] + rng.integers(
                0, lengths[batch_indices] - crop_lengths + 1
            )
            gradients = model.gradients(
                extract_windows(data, starts, crop_lengths), labels[batch_indices]
            )
            optimiser.step(gradients, _LEARNING_RATE * (1 - step / steps))
        return model

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Predict class probabilities for each window."""
        pooled = [_convolve(bank, windows).max(axis=0) for bank in self.banks]
        return self._softmax(np.maximum(np.hstack(pooled), 0))

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Compute gradients of the mean cross-entropy for the filter banks, weights and bias."""
        feature_maps = [_convolve(bank, windows) for bank in self.banks]
        features = np.maximum(
            np.hstack([feature_map.max(axis=0) for feature_map in feature_maps]), 0
        )
        row_indices = np.arange(len(labels))
        logit_grads = self._softmax(features)
        logit_grads[row_indices, labels] -= 1
        logit_grads /= len(labels)
        pooled_grads = np.hsplit(
            (logit_grads @ self.weights.T) * (features > 0), len(self.banks)
        )

        bank_grads = [np.zeros_like(bank) for bank in self.banks]
        for bank_grad, feature_map, pooled_grad in zip(
            bank_grads, feature_maps, pooled_grads
        ):
            max_positions = feature_map.argmax(axis=0)
            filter_indices = np.arange(pooled_grad.shape[1])
            for shift, table_grad in enumerate(bank_grad):
                np.add.at(
                    table_grad,
                    (
                        windows[max_positions + shift, row_indices[:, None]],
                        filter_indices,
                    ),
                    pooled_grad,
                )
        return [*bank_grads, features.T @ logit_grads, logit_grads.sum(axis=0)]

    def _softmax(self, features: np.ndarray) -> np.ndarray:
        # Unlike matmul, einsum rounds a row identically regardless of its position in the batch.
        logits = np.einsum("wf,fc->wc", features, self.weights) + self.bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _convolve(bank: np.ndarray, windows: np.ndarray) -> np.ndarray:
    output_length = WINDOW_SIZE - len(bank) + 1
    feature_map = bank[0].take(windows[:output_length], axis=0)
    for shift in range(1, len(bank)):
        feature_map += bank[shift].take(windows[shift : shift + output_length], axis=0)
    return feature_map


class _Adam:
    """Adam optimiser (Kingma and Ba, 2015). Updates parameters in place."""

    def __init__(self, parameters: list[np.ndarray]):
        self._state = [
            (param, np.zeros_like(param), np.zeros_like(param)) for param in parameters
        ]
        self._steps = 0

    def step(self, gradients: list[np.ndarray], learning_rate: float) -> None:
        self._steps += 1
        learning_rate *= (1 - 0.999**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        for (param, first_moment, second_moment), gradient in zip(
            self._state, gradients
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            param -= learning_rate * first_moment / (np.sqrt(second_moment) + 1e-8)
