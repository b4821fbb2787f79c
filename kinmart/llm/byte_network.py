"""A convolutional classifier of byte windows: filters of several widths, max pooling and a softmax (Kim, 2014)."""

from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from kinmart.llm.descent import minimise_with_adam

# Filters are applied at the first WINDOW positions, so each window includes extra trailing bytes for the widest ones.
WINDOW = 128
_FILTER_WIDTHS = np.repeat([1, 2, 3, 4], 16)
_MAX_FILTER_WIDTH = int(_FILTER_WIDTHS.max())
WINDOW_BYTES = WINDOW + _MAX_FILTER_WIDTH - 1
_INFERENCE_BATCH_SIZE = 512
TRAINING_BATCH_SIZE = 64


def extract_windows(
    data: np.ndarray, starts: np.ndarray, valid_lengths: np.ndarray
) -> np.ndarray:
    """Extract a fixed-length byte window at each start offset, zero-padded beyond its ``valid_lengths`` entry."""
    windows = sliding_window_view(
        np.concatenate([data, np.zeros(WINDOW_BYTES, np.uint8)]), WINDOW_BYTES
    )[starts]
    short_rows = np.flatnonzero(valid_lengths < WINDOW_BYTES)
    windows[short_rows] *= np.arange(WINDOW_BYTES) < valid_lengths[short_rows, None]
    return windows


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


@dataclass
class ByteNetwork:
    """Byte-level CNN classifier. ``filters[k, byte]`` holds each filter's weight for ``byte`` at offset ``k``."""

    filters: np.ndarray
    bias: np.ndarray
    weights: np.ndarray
    intercept: np.ndarray
    _pair_tables: list[np.ndarray] | None = None

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Predict the class probabilities for each window."""
        pooled = np.empty((len(windows), len(_FILTER_WIDTHS)), np.float32)
        for start in range(0, len(windows), _INFERENCE_BATCH_SIZE):
            pooled[start : start + _INFERENCE_BATCH_SIZE] = self._pooled(
                windows[start : start + _INFERENCE_BATCH_SIZE]
            )
        return _softmax(
            np.maximum(pooled + self.bias, 0) @ self.weights + self.intercept
        )

    def _pooled(self, windows: np.ndarray) -> np.ndarray:
        """Convolve and max-pool. Convolving one-hot bytes is a table lookup, and byte-pair tables halve the lookups."""
        if self._pair_tables is None:
            pair_sums = (
                self.filters[k][:, None] + self.filters[k + 1]
                for k in range(0, _MAX_FILTER_WIDTH, 2)
            )
            self._pair_tables = [
                table.reshape(-1, len(_FILTER_WIDTHS)) for table in pair_sums
            ]
        columns = np.ascontiguousarray(windows.T).astype(np.intp)
        byte_pairs = columns[:-1] << 8 | columns[1:]
        pooled = np.full((len(windows), len(_FILTER_WIDTHS)), -np.inf, np.float32)
        for position in range(WINDOW):
            response = self._pair_tables[0].take(byte_pairs[position], axis=0)
            for k, table in enumerate(self._pair_tables[1:], 1):
                response += table.take(byte_pairs[position + 2 * k], axis=0)
            np.maximum(pooled, response, out=pooled)
        return pooled

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Compute the gradients of the mean cross-entropy with respect to filters, bias, weights and intercept."""
        responses = sum(
            self.filters[k].take(windows[:, k : k + WINDOW], axis=0)
            for k in range(_MAX_FILTER_WIDTH)
        )
        max_positions = responses.argmax(axis=1)
        features = np.maximum(responses.max(axis=1) + self.bias, 0)
        grad_logits = _softmax(features @ self.weights + self.intercept)
        grad_logits[np.arange(len(labels)), labels] -= 1
        grad_logits /= len(labels)
        grad_pooled = (grad_logits @ self.weights.T) * (features > 0)
        grad_filters = np.zeros_like(self.filters)
        for k in range(_MAX_FILTER_WIDTH):
            input_bytes = np.take_along_axis(windows, max_positions + k, axis=1)
            np.add.at(
                grad_filters[k],
                (input_bytes, np.arange(len(_FILTER_WIDTHS))),
                grad_pooled * (k < _FILTER_WIDTHS),
            )
        return [
            grad_filters,
            grad_pooled.sum(axis=0),
            features.T @ grad_logits,
            grad_logits.sum(axis=0),
        ]


def train_network(
    data: np.ndarray, offsets: np.ndarray, labels: np.ndarray, steps: int, seed: int
) -> ByteNetwork:
    """Train on random windows of texts with zero-based ``labels``, truncating some windows to simulate short texts."""
    rng = np.random.default_rng(seed)
    n_classes = int(labels.max()) + 1
    width_mask = np.arange(_MAX_FILTER_WIDTH)[:, None, None] < _FILTER_WIDTHS
    network = ByteNetwork(
        filters=rng.normal(
            0, 0.1, (_MAX_FILTER_WIDTH, 256, len(_FILTER_WIDTHS))
        ).astype(np.float32)
        * width_mask,
        bias=np.zeros(len(_FILTER_WIDTHS), np.float32),
        weights=rng.normal(0, 0.1, (len(_FILTER_WIDTHS), n_classes)).astype(np.float32),
        intercept=np.zeros(n_classes, np.float32),
    )
    text_ids = rng.integers(len(labels), size=steps * TRAINING_BATCH_SIZE)
    starts = offsets[text_ids] + rng.integers(
        np.maximum(np.diff(offsets)[text_ids] - WINDOW, 0) + 1
    )
    max_lengths = np.where(
        rng.random(len(text_ids)) < 0.4,
        rng.integers(4, WINDOW // 2, len(text_ids)),
        2 * WINDOW,
    )
    windows = extract_windows(
        data, starts, np.minimum(offsets[text_ids + 1] - starts, max_lengths)
    )
    batches = zip(np.split(windows, steps), np.split(labels[text_ids], steps))
    parameters = [network.filters, network.bias, network.weights, network.intercept]
    minimise_with_adam(
        parameters, lambda: network.gradients(*next(batches)), steps, rate=0.03
    )
    return network
