"""A GRU language model over a small vocabulary of units, with a class-factored softmax.

Unit ``u`` is member ``u % num_classes`` of class ``u // num_classes``, and its probability is
``P(class) * P(member | class)``. Each token therefore costs ``2 * num_classes`` exponentials instead of
``num_classes ** 2``. Gates and candidates use the softsign activation ``x / (1 + |x|)``, which is four times as fast as
tanh in NumPy. Unit 0 marks both the end of one document and the start of the next.
"""

from itertools import pairwise

import numpy as np

from feedmill.llm.support.adam import Adam, Weights
from feedmill.llm.support.arrays import lengths_to_offsets, run_offsets, slice_by_size

END_UNIT = 0
# Backpropagation is truncated to this many tokens; the hidden state persists across the whole document.
BPTT_WINDOW = 16

_MIN_LANES, _MAX_LANES = 4, 512
_TARGET_UPDATES = 100
_TOKENS_PER_OUTPUT = 1 << 14


def init_weights(unit_counts: np.ndarray, hidden_size: int, seed: int) -> Weights:
    """Initialize small random weights, with output biases matching the distribution of the positive ``unit_counts``."""
    rng = np.random.default_rng(seed)
    num_classes = round(len(unit_counts) ** 0.5)
    counts_by_class = unit_counts.reshape(num_classes, num_classes)
    input_weights = rng.normal(0, 0.3, (3, len(unit_counts), hidden_size))
    # Vary the update gate bias so that initial memory spans range from one word to dozens.
    input_weights[0] += np.linspace(2, -20, hidden_size)
    weights = {
        "input": input_weights,
        "recurrent": rng.normal(
            0, 0.3 / hidden_size**0.5, (3, hidden_size, hidden_size)
        ),
        "class": rng.normal(0, 0.03, (num_classes, hidden_size)),
        "class_bias": np.log(
            counts_by_class.sum(axis=1, keepdims=True) / counts_by_class.sum()
        ),
        "member": rng.normal(0, 0.03, (num_classes, num_classes, hidden_size)),
        "member_bias": np.log(
            counts_by_class / counts_by_class.sum(axis=1, keepdims=True)
        )[..., None],
    }
    return {name: array.astype(np.float32) for name, array in weights.items()}


def train(
    weights: Weights, optimiser: Adam, units: np.ndarray, learning_rate: float
) -> None:
    """Run one pass of truncated backpropagation through time over concatenated documents.

    The stream is reshaped into a batch of parallel sequences (lanes). Short streams use a smaller batch, and the
    learning rate is scaled with the batch size.
    """
    batch_size = int(
        np.clip(len(units) // (BPTT_WINDOW * _TARGET_UPDATES), _MIN_LANES, _MAX_LANES)
    )
    stream = np.resize(units, -(-len(units) // batch_size) * batch_size)
    inputs, targets = (
        array.reshape(batch_size, -1).T
        for array in (np.insert(stream[:-1], 0, END_UNIT), stream)
    )
    state = np.zeros((batch_size, weights["recurrent"].shape[-1]), np.float32)
    for start in range(0, len(inputs), BPTT_WINDOW):
        window = slice(start, start + BPTT_WINDOW)
        _, gradients, state = loss_and_gradients(
            weights, inputs[window], targets[window], state
        )
        optimiser.step(gradients, learning_rate * (batch_size / _MAX_LANES) ** 0.25)


def log_likelihoods(
    weights: Weights, units: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return the natural log probability of each document, carrying a zero-initialized state through to its end.

    Documents must be non-empty. They are processed as one batch, sorted longest first, which shrinks as they finish.
    """
    lengths = np.diff(offsets)
    order = np.argsort(-lengths, kind="stable")
    starts = offsets[order]
    batch_sizes = np.searchsorted(-lengths[order], -np.arange(lengths.max()))
    state = np.zeros(
        (len(order), weights["recurrent"].shape[-1]), weights["input"].dtype
    )
    prev_units = np.full(len(order), END_UNIT)
    totals = np.zeros(len(order))
    for window in slice_by_size(batch_sizes, _TOKENS_PER_OUTPUT):
        states, targets = [], []
        for position, batch_size in enumerate(
            batch_sizes[window].tolist(), window.start
        ):
            state = _GruStep(weights, prev_units[:batch_size], state[:batch_size]).state
            prev_units = units[starts[:batch_size] + position]
            states.append(state)
            targets.append(prev_units)
        doc_indices = np.concatenate(
            [order[:batch_size] for batch_size in batch_sizes[window]]
        )
        output = _HierarchicalSoftmax(
            weights, np.concatenate(states), np.concatenate(targets)
        )
        totals += np.bincount(
            doc_indices[output.order], output.log_probabilities, len(order)
        )
    return totals


def loss_and_gradients(
    weights: Weights, inputs: np.ndarray, targets: np.ndarray, state: np.ndarray
) -> tuple[float, Weights, np.ndarray]:
    """Return the summed cross-entropy, gradients and final hidden state for a window of shape (time steps, batch)."""
    steps = []
    for units in inputs:
        masked_state = state.copy()
        masked_state[units == END_UNIT] = 0
        steps.append(_GruStep(weights, units, masked_state))
        state = steps[-1].state
    output = _HierarchicalSoftmax(
        weights, np.concatenate([step.state for step in steps]), targets.ravel()
    )
    gradients, state_grads = output.backward()

    recurrent_t = np.ascontiguousarray(weights["recurrent"].transpose(0, 2, 1))
    gradients["recurrent"] = np.zeros_like(recurrent_t)
    input_grads = np.empty((3, *inputs.shape, state.shape[1]), state.dtype)
    carry_grad = np.zeros_like(state)
    for position, state_grad in reversed(
        list(enumerate(state_grads.reshape(len(steps), *state.shape)))
    ):
        carry_grad = steps[position].backward(
            state_grad + carry_grad, recurrent_t, input_grads[:, position], gradients
        )
        carry_grad[inputs[position] == END_UNIT] = 0
    gradients["input"] = _sum_errors_by_unit(
        inputs.ravel(), input_grads.reshape(3, inputs.size, -1), weights["input"]
    )
    return -output.log_probabilities.sum(), gradients, state


class _GruStep:
    """One GRU time step for a batch. Axis 0 of the weights indexes the update gate, reset gate and candidate."""

    def __init__(self, weights: Weights, units: np.ndarray, state: np.ndarray):
        activations = weights["input"].take(units, axis=1)
        hidden_proj = state @ weights["recurrent"]
        divisors = np.empty_like(activations)
        activations[:2] += hidden_proj[:2]
        _softsign_in_place(activations[:2], divisors[:2])
        activations[:2] += 1
        activations[:2] *= 0.5
        self._update, self._reset, candidate = activations
        candidate += self._reset * hidden_proj[2]
        _softsign_in_place(candidate, divisors[2])
        self._before = state
        self._recalled = hidden_proj[2]
        self._divisors = divisors
        self._change = candidate - state
        self.state = state + self._update * self._change

    def backward(
        self,
        state_grad: np.ndarray,
        recurrent_t: np.ndarray,
        input_grads: np.ndarray,
        gradients: Weights,
    ) -> np.ndarray:
        """Fill ``input_grads``, accumulate the recurrent gradient and return the gradient of the previous state."""
        inverse_slopes = self._divisors * self._divisors
        inverse_slopes[:2] *= 2
        candidate_grad = state_grad * self._update
        np.divide(candidate_grad, inverse_slopes[2], out=input_grads[2])
        np.multiply(state_grad, self._change, out=input_grads[0])
        np.multiply(input_grads[2], self._recalled, out=input_grads[1])
        input_grads[:2] /= inverse_slopes[:2]
        hidden_proj_grads = input_grads.copy()
        hidden_proj_grads[2] *= self._reset
        gradients["recurrent"] += self._before.T @ hidden_proj_grads
        return (
            state_grad - candidate_grad + (hidden_proj_grads @ recurrent_t).sum(axis=0)
        )


class _HierarchicalSoftmax:
    """Batched class and member softmaxes. ``order`` sorts tokens by target unit so each class needs only one matmul."""

    def __init__(self, weights: Weights, states: np.ndarray, targets: np.ndarray):
        num_classes = len(weights["class"])
        self.order = targets.argsort(kind="stable")
        self._weights, self._states = weights, states.take(self.order, axis=0)
        classes, members = np.divmod(targets[self.order].astype(np.intp), num_classes)
        self._parts = [
            slice(*bounds)
            for bounds in pairwise(
                lengths_to_offsets(np.bincount(classes, minlength=num_classes)).tolist()
            )
        ]
        self._cells = np.stack([classes, num_classes + members]) * len(
            targets
        ) + np.arange(len(targets))

        logits = np.empty((2, num_classes, len(targets)), states.dtype)
        np.add(weights["class"] @ self._states.T, weights["class_bias"], out=logits[0])
        for matrix, bias, class_slice in zip(
            weights["member"], weights["member_bias"], self._parts
        ):
            np.add(
                matrix @ self._states[class_slice].T,
                bias,
                out=logits[1, :, class_slice],
            )
        logits -= logits.max(axis=1, keepdims=True)
        target_logits = logits.take(self._cells)
        self._odds = np.exp(logits, out=logits)
        self._totals = self._odds.sum(axis=1, keepdims=True)
        self.log_probabilities = target_logits.sum(axis=0) - np.log(
            self._totals[0, 0] * self._totals[1, 0]
        )

    def backward(self) -> tuple[Weights, np.ndarray]:
        """Return the output weight gradients, and the hidden state gradients in their original order."""
        weights, logit_grads = self._weights, self._odds
        logit_grads /= self._totals
        logit_grads.ravel()[self._cells] -= 1
        state_grads = logit_grads[0].T @ weights["class"]
        for matrix, class_slice in zip(weights["member"], self._parts):
            state_grads[class_slice] += logit_grads[1, :, class_slice].T @ matrix
        gradients = {
            "class": logit_grads[0] @ self._states,
            "class_bias": logit_grads[0].sum(axis=1, keepdims=True),
            "member": np.stack(
                [
                    logit_grads[1, :, class_slice] @ self._states[class_slice]
                    for class_slice in self._parts
                ]
            ),
            "member_bias": np.stack(
                [
                    logit_grads[1, :, class_slice].sum(axis=1, keepdims=True)
                    for class_slice in self._parts
                ]
            ),
        }
        inverse_order = np.empty_like(self.order)
        inverse_order[self.order] = np.arange(len(inverse_order))
        return gradients, state_grads.take(inverse_order, axis=0)


def _softsign_in_place(values: np.ndarray, divisors: np.ndarray) -> None:
    np.abs(values, out=divisors)
    divisors += 1
    values /= divisors


def _sum_errors_by_unit(
    units: np.ndarray, input_grads: np.ndarray, input_weights: np.ndarray
) -> np.ndarray:
    order = units.argsort(kind="stable")
    starts = run_offsets(units[order])[:-1]
    sums = np.zeros_like(input_weights)
    sums[:, units[order[starts]]] = np.add.reduceat(
        input_grads.take(order, axis=1), starts, axis=1
    )
    return sums
