"""A convolutional network over byte windows: filters of several widths, max pooling, ReLU and a softmax."""

from collections.abc import Sequence

import numpy as np

from feedmill.llm.support.adam import Adam, Weights

WINDOW_BYTES = 64
FILTER_WIDTHS = (2, 3, 4)
# Consecutive windows overlap so that every filter is applied to every byte n-gram of a text.
WINDOW_STRIDE = WINDOW_BYTES - max(FILTER_WIDTHS) + 1
# Padding for short windows. This byte never occurs in UTF-8.
PADDING = 0xFF

_TAPS = max(FILTER_WIDTHS)
_FILTERS_PER_WIDTH = 24
_TRAIN_BATCH_SIZE = 64
_EPOCHS = 2
_MIN_STEPS = 150
_LEARNING_RATE = 0.03
# Pooling this many windows at a time keeps the running maxima in the CPU cache.
_POOLING_BATCH_SIZE = 256


def fold(data: np.ndarray) -> np.ndarray:
    """Lowercase A-Z and normalise ASCII whitespace to spaces, since neither distinction helps identify the language."""
    lookup_table = np.arange(256, dtype=np.uint8)
    lookup_table[ord("A") : ord("Z") + 1] += 32
    lookup_table[0x09:0x0E] = 0x20
    return lookup_table.take(data)


def pad_windows(windows: Sequence[bytes]) -> np.ndarray:
    """Pad and normalise byte strings of at most ``WINDOW_BYTES``, returning a matrix with one row per window."""
    padded = b"".join(
        window.ljust(WINDOW_BYTES, bytes([PADDING])) for window in windows
    )
    return fold(np.frombuffer(padded, np.uint8)).reshape(-1, WINDOW_BYTES)


def init_weights(classes: int, rng: np.random.Generator) -> Weights:
    """Initialise the weights. ``filters`` is indexed by tap, byte and filter; taps beyond a filter's width stay zero."""
    tap_mask = _build_tap_mask()
    return {
        "filters": (
            rng.normal(0, 0.05, (_TAPS, 256, tap_mask.shape[-1])) * tap_mask
        ).astype(np.float32),
        "filter_bias": np.zeros(tap_mask.shape[-1], np.float32),
        "output": rng.normal(0, 0.1, (tap_mask.shape[-1], classes)).astype(np.float32),
        "output_bias": np.zeros(classes, np.float32),
    }


def train(windows: np.ndarray, labels: np.ndarray, classes: int, seed: int) -> Weights:
    """Train the network on labelled windows by minimising the cross-entropy loss."""
    rng = np.random.default_rng(seed)
    weights = init_weights(classes, rng)
    optimiser = Adam(weights)
    num_steps = max(_MIN_STEPS, _EPOCHS * len(windows) // _TRAIN_BATCH_SIZE)
    for step in range(num_steps):
        batch = rng.integers(len(windows), size=_TRAIN_BATCH_SIZE)
        _, gradients = loss_and_gradients(weights, windows[batch], labels[batch])
        optimiser.step(gradients, _LEARNING_RATE * (1 - step / num_steps))
    return weights


def loss_and_gradients(
    weights: Weights, windows: np.ndarray, labels: np.ndarray
) -> tuple[float, Weights]:
    """Return the mean cross-entropy loss of a batch and its gradients."""
    filters = weights["filters"]
    rows = np.arange(len(windows))
    n_filters = filters.shape[-1]
    responses = sum(
        filters[tap][windows[:, tap : tap + WINDOW_STRIDE]] for tap in range(_TAPS)
    )
    max_pos = responses.argmax(axis=1)
    features = np.maximum(responses.max(axis=1) + weights["filter_bias"], 0)
    log_probabilities = log_softmax(
        features @ weights["output"] + weights["output_bias"]
    )

    logit_grads = np.exp(log_probabilities)
    logit_grads[rows, labels] -= 1
    logit_grads /= len(windows)
    feature_grads = logit_grads @ weights["output"].T * (features > 0)
    # Max pooling backpropagates a filter's gradient only to the bytes at its argmax position.
    indices = [
        windows[rows[:, None], max_pos + tap].astype(np.intp) * n_filters
        + np.arange(n_filters)
        for tap in range(_TAPS)
    ]
    tap_grads = np.stack(
        [
            np.bincount(index.ravel(), feature_grads.ravel(), 256 * n_filters)
            for index in indices
        ]
    )
    gradients = {
        "filters": (tap_grads.reshape(filters.shape) * _build_tap_mask()).astype(
            filters.dtype
        ),
        "filter_bias": feature_grads.sum(axis=0),
        "output": features.T @ logit_grads,
        "output_bias": logit_grads.sum(axis=0),
    }
    return -log_probabilities[rows, labels].mean(), gradients


class WindowClassifier:
    """Runs the forward pass on large batches, evaluating two taps at a time with a lookup table of all byte pairs."""

    def __init__(self, weights: Weights):
        self._weights = weights
        filters = weights["filters"]
        self._pair_tables = [
            (filters[tap][:, None] + filters[tap + 1]).reshape(1 << 16, -1)
            for tap in range(0, _TAPS, 2)
        ]

    def log_probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return log-probabilities with one row per window and one column per class."""
        weights = self._weights
        pairs = np.ascontiguousarray(
            (windows[:, :-1].astype(np.intp) << 8 | windows[:, 1:]).T
        )
        pooled = np.full(
            (len(windows), len(weights["filter_bias"])), -np.inf, np.float32
        )
        for start in range(0, len(windows), _POOLING_BATCH_SIZE):
            batch = slice(start, start + _POOLING_BATCH_SIZE)
            for position in range(WINDOW_STRIDE):
                response = self._pair_tables[0].take(pairs[position, batch], axis=0)
                for pair_index, table in enumerate(self._pair_tables[1:], 1):
                    response += table.take(
                        pairs[position + 2 * pair_index, batch], axis=0
                    )
                np.maximum(pooled[batch], response, out=pooled[batch])
        features = np.maximum(pooled + weights["filter_bias"], 0)
        return log_softmax(features @ weights["output"] + weights["output_bias"])


def log_softmax(logits: np.ndarray) -> np.ndarray:
    """Normalise each row of logits to log-probabilities."""
    shifted = logits - logits.max(axis=1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=1, keepdims=True))


def _build_tap_mask() -> np.ndarray:
    return np.arange(_TAPS)[:, None, None] < np.repeat(
        FILTER_WIDTHS, _FILTERS_PER_WIDTH
    )
