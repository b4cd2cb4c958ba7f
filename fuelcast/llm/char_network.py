"""A small character-level CNN that classifies a candidate string using its surrounding context.

The model is a character embedding, one convolutional layer with ReLU, and a logistic output unit. Each filter
is max-pooled over the whole window and mean-pooled over the candidate string.
"""

import math
import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

CONTEXT_LENGTH = 16
_BODY_LENGTH = 48
WINDOW_LENGTH = _BODY_LENGTH + 2 * CONTEXT_LENGTH

# Characters are encoded as ASCII, with this bit set if they belong to the candidate rather than its context.
_CANDIDATE_FLAG = 128
_CANDIDATE_FLAG_TABLE = bytes(code | _CANDIDATE_FLAG for code in range(256))
_EMBEDDING, _KERNEL, _FILTERS = 12, 5, 32
_BATCH, _LEARNING_RATE = 64, 0.01
_WINDOWS_PER_BATCH = 512


def iter_windows(prefix: str, candidate: str, suffix: str) -> Iterator[bytes]:
    """Yield fixed-length encoded windows covering all of ``candidate``, each with its surrounding context."""
    padded = (
        prefix[-CONTEXT_LENGTH:].rjust(CONTEXT_LENGTH, "\n")
        + candidate
        + suffix[:CONTEXT_LENGTH].ljust(CONTEXT_LENGTH, "\n")
    )
    encoded = padded.encode("ascii", "replace")
    for start in range(CONTEXT_LENGTH, CONTEXT_LENGTH + len(candidate), _BODY_LENGTH):
        end = min(start + _BODY_LENGTH, CONTEXT_LENGTH + len(candidate))
        start = max(CONTEXT_LENGTH, end - _BODY_LENGTH)
        body = encoded[start:end].translate(_CANDIDATE_FLAG_TABLE)
        yield (
            encoded[start - CONTEXT_LENGTH : start]
            + body
            + encoded[end : end + CONTEXT_LENGTH]
        ).ljust(WINDOW_LENGTH, b"\0")


def stack_windows(windows: list[bytes]) -> np.ndarray:
    """Stack encoded windows into a matrix with one row per window."""
    return np.frombuffer(b"".join(windows), np.uint8).reshape(-1, WINDOW_LENGTH)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities."""
    return 0.5 + 0.5 * np.tanh(np.asarray(logits, np.float64) / 2)


@dataclass(frozen=True)
class CharNetwork:
    """Character-level CNN weights. ``head`` holds the max-pooled and mean-pooled feature weights, then a bias."""

    embedding: np.ndarray
    kernel: np.ndarray
    bias: np.ndarray
    head: np.ndarray

    @classmethod
    def random(cls, rng: np.random.Generator) -> "CharNetwork":
        """Initialize random weights, with similar embeddings per character class to generalize from few examples."""
        char_classes = (
            string.ascii_lowercase,
            string.ascii_uppercase,
            string.digits,
            string.whitespace,
        )
        features = [
            [chr(code % _CANDIDATE_FLAG) in chars for chars in char_classes]
            + [code >= _CANDIDATE_FLAG]
            for code in range(256)
        ]
        base_embedding = np.array(features) @ rng.normal(
            0, 0.7, (len(char_classes) + 1, _EMBEDDING)
        )
        weights = (
            base_embedding + rng.normal(0, 0.2, base_embedding.shape),
            rng.normal(
                0, (_KERNEL * _EMBEDDING) ** -0.5, (_KERNEL * _EMBEDDING, _FILTERS)
            ),
            np.zeros(_FILTERS),
            rng.normal(0, 0.05, 2 * _FILTERS + 1),
        )
        return cls(*(values.astype(np.float32) for values in weights))

    def logits(self, windows: np.ndarray) -> np.ndarray:
        """Return the uncalibrated logit for each window."""
        batches = np.array_split(windows, len(windows) // _WINDOWS_PER_BATCH + 1)
        return np.concatenate(
            [self._forward(batch)[-1] @ self.head for batch in batches]
        )

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Return the gradient of the mean log loss with respect to each weight array."""
        patches, activations, pool_weights, pooled = self._forward(windows)
        batch_size, num_positions, _ = activations.shape
        grad_logits = ((sigmoid(pooled @ self.head) - labels) / batch_size).astype(
            self.head.dtype
        )
        grad_activations = (
            pool_weights * np.outer(grad_logits, self.head[_FILTERS:-1])[:, None]
        )
        max_indices = (
            np.arange(batch_size)[:, None],
            activations.argmax(axis=1),
            np.arange(_FILTERS),
        )
        grad_activations[max_indices] += np.outer(grad_logits, self.head[:_FILTERS])
        grad_conv = grad_activations * (activations > 0)

        grad_patches = (grad_conv @ self.kernel.T).reshape(
            batch_size, num_positions, _KERNEL, _EMBEDDING
        )
        grad_inputs = np.zeros(
            (batch_size, WINDOW_LENGTH, _EMBEDDING), grad_patches.dtype
        )
        for offset in range(_KERNEL):
            grad_inputs[:, offset : offset + num_positions] += grad_patches[
                :, :, offset
            ]
        grad_embedding = [
            np.bincount(windows.ravel(), grad, 256)
            for grad in grad_inputs.reshape(-1, _EMBEDDING).T
        ]
        grad_kernel = (patches.swapaxes(1, 2) @ grad_conv).sum(axis=0)
        return [
            np.column_stack(grad_embedding),
            grad_kernel,
            grad_conv.sum(axis=(0, 1)),
            grad_logits @ pooled,
        ]

    def _forward(
        self, windows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        ngrams = sliding_window_view(windows, _KERNEL, axis=1)
        patches = self.embedding.take(ngrams, axis=0).reshape(
            *ngrams.shape[:2], _KERNEL * _EMBEDDING
        )
        activations = np.maximum(patches @ self.kernel + self.bias, 0)
        candidate_mask = (ngrams[:, :, _KERNEL // 2, None] >= _CANDIDATE_FLAG).astype(
            activations.dtype
        )
        pool_weights = candidate_mask / candidate_mask.sum(axis=1, keepdims=True)
        pooled = np.hstack(
            [
                activations.max(axis=1),
                (activations * pool_weights).sum(axis=1),
                np.ones_like(activations[:, 0, :1]),
            ]
        )
        return patches, activations, pool_weights, pooled


def init_training_state(seed: int) -> list[np.ndarray]:
    """Return each initial weight array, stacked with its zeroed Adam first and second moment estimates."""
    weights = vars(CharNetwork.random(np.random.default_rng(seed))).values()
    return [
        np.stack([values, np.zeros_like(values), np.zeros_like(values)])
        for values in weights
    ]


def train_phase(
    state: list[np.ndarray],
    windows: np.ndarray,
    labels: np.ndarray,
    steps: int,
    seed: int,
    phase: int,
    num_phases: int,
) -> list[np.ndarray]:
    """Run one training phase, minimizing log loss with Adam on class-balanced batches.

    All ``num_phases`` phases together run ``steps`` batches, or more if needed to cover every window.
    """
    rng = np.random.default_rng(seed)
    half_batch = _BATCH // 2
    class_indices = [np.flatnonzero(labels == label) for label in np.unique(labels)]
    steps = max(steps, math.ceil(max(map(len, class_indices)) / half_batch))
    class_epochs = (
        np.tile(indices, (math.ceil(steps * half_batch / len(indices)), 1))
        for indices in class_indices
    )
    shuffled_indices = [rng.permuted(epochs, axis=1).ravel() for epochs in class_epochs]
    state = [param_state.copy() for param_state in state]
    network = CharNetwork(*(param_state[0] for param_state in state))
    for step in range(
        phase * steps // num_phases + 1, (phase + 1) * steps // num_phases + 1
    ):
        batch = np.concatenate(
            [
                indices[(step - 1) * half_batch : step * half_batch]
                for indices in shuffled_indices
            ]
        )
        step_size = (
            _LEARNING_RATE
            * (1 - (step - 1) / steps)
            * (1 - 0.999**step) ** 0.5
            / (1 - 0.9**step)
        )
        for (weights, first_moment, second_moment), grad in zip(
            state, network.gradients(windows[batch], labels[batch])
        ):
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.001 * (grad * grad - second_moment)
            weights -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return state


def fit_platt_scaling(
    logits: np.ndarray, labels: np.ndarray, counts: np.ndarray | int = 1
) -> tuple[float, float]:
    """Fit the slope and intercept that calibrate held-out ``logits``, weighted by ``counts`` (Platt, 1999).

    Targets are smoothed away from 0 and 1, so the fit stays finite even if the classes are perfectly separable.
    """
    positives = (counts * labels).sum()
    negatives = (counts * ~labels).sum()
    targets = np.where(labels, (positives + 1) / (positives + 2), 1 / (negatives + 2))
    inputs = np.column_stack([logits, np.ones(len(logits))])
    weighted_inputs = inputs.T * counts
    # The Hessian is bounded by a quarter of the weighted Gram matrix, so every step decreases the loss.
    update_matrix = 4 * np.linalg.pinv(weighted_inputs @ inputs) @ weighted_inputs
    weights = np.zeros(2)
    for _ in range(2000):
        weights -= update_matrix @ (sigmoid(inputs @ weights) - targets)
    return float(weights[0]), float(weights[1])
