"""A single replica of a GRU language model (Cho et al. 2014) with a class-factored softmax (Goodman 2001).

Symbol s belongs to class ``s // class_size``, and P(s) = P(class) P(s | class). A batch of sequences is processed one
window of time steps at a time. The hidden state is carried across windows and reset only after an END symbol;
gradients are truncated at window boundaries.
"""

import heapq
import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from custory.llm.batches import segment_sums, start_offsets

END = 0
WINDOW = 24

_PADDING = -1
_MAX_BATCH_SIZE = 384
_MIN_UPDATES = 120
_LEARNING_RATE = 0.02


class NetworkShape(NamedTuple):
    hidden: int = 16
    classes: int = 32
    class_size: int = 48

    @property
    def symbols(self) -> int:
        return self.classes * self.class_size


class _ForwardCache(NamedTuple):
    """Per-step activations for the backward pass: gates (reset, update, candidate) and states, batch axis last."""

    embedded: np.ndarray
    carried: np.ndarray
    before: np.ndarray
    recalled: np.ndarray
    gates: np.ndarray
    after: np.ndarray


class Network:
    """A GRU whose weights are one flat array with a view per layer. The last column of an output layer is its bias."""

    def __init__(self, shape: NetworkShape, weights: np.ndarray | None = None):
        hidden = shape.hidden
        layer_shapes = [
            (shape.symbols, hidden),
            (3 * hidden, hidden),
            (3 * hidden, hidden),
            (3 * hidden, 1),
        ]
        layer_shapes += [
            (shape.classes, hidden + 1),
            (shape.classes, shape.class_size, hidden + 1),
        ]
        end_offsets = np.cumsum(
            [math.prod(layer_shape) for layer_shape in layer_shapes]
        )
        self.shape = shape
        self.weights = (
            np.zeros(end_offsets[-1], np.float32) if weights is None else weights
        )
        views = map(np.reshape, np.split(self.weights, end_offsets[:-1]), layer_shapes)
        (
            self.embedding,
            self.from_input,
            self.from_state,
            self.gate_bias,
            self.to_class,
            self.to_member,
        ) = views

    @classmethod
    def untrained(cls, shape: NetworkShape, unigram: np.ndarray) -> "Network":
        """Initialise a network that predicts the `unigram` symbol probabilities regardless of its input."""
        network = cls(shape)
        rng = np.random.default_rng(0)
        for layer in (network.embedding, network.from_input, network.from_state):
            layer[:] = rng.normal(0, 0.5 / math.sqrt(shape.hidden), layer.shape)
        # Initialise the update gate biases for time scales from a few symbols to a few dozen.
        network.gate_bias[shape.hidden : 2 * shape.hidden, 0] = np.linspace(
            -1, 3, shape.hidden
        )
        probs_by_class = np.maximum(unigram, 1e-15).reshape(
            shape.classes, shape.class_size
        )
        network.to_class[:, -1] = np.log(probs_by_class.sum(axis=1))
        network.to_member[:, :, -1] = np.log(
            probs_by_class / probs_by_class.sum(axis=1, keepdims=True)
        )
        return network

    def train(self, symbols: np.ndarray) -> None:
        """Train for one epoch on concatenated documents, using truncated backpropagation through time and Adam."""
        batch_size = int(
            np.clip(len(symbols) // (WINDOW * _MIN_UPDATES), 1, _MAX_BATCH_SIZE)
        )
        targets = np.pad(
            symbols, (0, -len(symbols) % batch_size), constant_values=_PADDING
        ).reshape(batch_size, -1)
        num_steps = math.ceil(targets.shape[1] / WINDOW)
        state = np.zeros((self.shape.hidden, batch_size), self.weights.dtype)
        moment1 = np.zeros_like(self.weights)
        moment2 = np.zeros_like(self.weights)
        for step, (_, inputs, window_targets) in enumerate(
            _iter_bptt_windows(targets, WINDOW), 1
        ):
            _, gradient, state = self.loss_gradient(inputs, window_targets, state)
            moment1 += 0.2 * (gradient - moment1)
            moment2 += 0.01 * (gradient * gradient - moment2)
            lr = _LEARNING_RATE * min(step / 10, 1 - (step - 1) / num_steps)
            self.weights -= (
                lr
                * math.sqrt(1 - 0.99**step)
                / (1 - 0.8**step)
                * moment1
                / (np.sqrt(moment2) + 0.1)
            )

    def log_likelihoods(
        self, symbols: np.ndarray, lengths: np.ndarray, window: int = WINDOW
    ) -> np.ndarray:
        """Return each document's natural log probability. Each ends in END and is packed into a single batch row."""
        row_heap = [
            (0, row)
            for row in range(min(len(symbols) // lengths.max(), _MAX_BATCH_SIZE))
        ]
        positions = [(0, 0)] * len(lengths)
        for doc in np.argsort(-lengths, kind="stable"):
            offset, row = positions[doc] = row_heap[0]
            heapq.heapreplace(row_heap, (offset + lengths[doc], row))
        spans = [
            np.s_[row, offset : offset + length]
            for (offset, row), length in zip(positions, lengths, strict=True)
        ]
        targets = np.full((len(row_heap), max(row_heap)[0]), _PADDING, symbols.dtype)
        for span, doc in zip(
            spans, np.split(symbols, start_offsets(lengths)[1:]), strict=True
        ):
            targets[span] = doc

        log_probs = np.empty(targets.shape, self.weights.dtype)
        state = np.zeros((self.shape.hidden, len(row_heap)), self.weights.dtype)
        for steps, inputs, window_targets in _iter_bptt_windows(targets, window):
            states = self._forward(inputs, state).after
            log_probs[:, steps], state = (
                self._predict(states, window_targets)[0].T,
                states[-1],
            )
        return segment_sums(
            np.concatenate([log_probs[span] for span in spans]), lengths
        )

    def loss_gradient(
        self, inputs: np.ndarray, targets: np.ndarray, state: np.ndarray
    ) -> tuple[float, np.ndarray, np.ndarray]:
        """Return a window's negative log likelihood, its gradient w.r.t. the flat weights, and the final state."""
        gradient = Network(self.shape, np.zeros_like(self.weights))
        cache = self._forward(inputs, state)
        log_probs, d_states = self._predict(cache.after, targets, gradient)
        d_embedded = self._backward(cache, d_states, gradient)
        input_ids = inputs.ravel().astype(np.intp)
        for unit in range(self.shape.hidden):
            gradient.embedding[:, unit] = np.bincount(
                input_ids, d_embedded[:, unit].ravel(), self.shape.symbols
            )
        return -log_probs.sum(), gradient.weights, cache.after[-1]

    def _forward(self, inputs: np.ndarray, state: np.ndarray) -> _ForwardCache:
        hidden = self.shape.hidden
        embedded = self.embedding.take(inputs, axis=0)
        carry_mask = (inputs != END).astype(state.dtype)
        gates = self.from_input @ embedded.transpose(0, 2, 1)
        gates += self.gate_bias
        h_prev, h_proj, h_next = np.empty((3, len(inputs), *state.shape), state.dtype)
        for step, gate in enumerate(gates):
            recurrent = self.from_state @ np.multiply(
                state, carry_mask[step], out=h_prev[step]
            )
            sigmoid_gates, candidate, h_proj[step] = (
                gate[: 2 * hidden],
                gate[2 * hidden :],
                recurrent[2 * hidden :],
            )
            sigmoid_gates[:] = 0.5 + 0.5 * np.tanh(
                0.5 * (sigmoid_gates + recurrent[: 2 * hidden])
            )
            np.tanh(candidate + sigmoid_gates[:hidden] * h_proj[step], out=candidate)
            state = np.add(
                candidate,
                sigmoid_gates[hidden:] * (h_prev[step] - candidate),
                out=h_next[step],
            )
        return _ForwardCache(embedded, carry_mask, h_prev, h_proj, gates, h_next)

    def _backward(
        self, cache: _ForwardCache, d_states: np.ndarray, gradient: "Network"
    ) -> np.ndarray:
        """Add the recurrent layer's gradients to `gradient` and return the gradient w.r.t. the embedded inputs."""
        d_embedded = np.empty_like(cache.after)
        d_state = 0
        for step in reversed(range(len(cache.gates))):
            reset, update, candidate = cache.gates[step].reshape(
                3, self.shape.hidden, -1
            )
            d_state = d_state + d_states[step]
            d_candidate = d_state * (1 - update)
            d_candidate_preact = d_candidate * (1 - candidate * candidate)
            d_h_proj = d_candidate_preact * reset
            d_reset = d_h_proj * cache.recalled[step] * (1 - reset)
            d_gates = np.concatenate(
                [
                    d_reset,
                    d_candidate * (cache.after[step] - candidate),
                    d_candidate_preact,
                ]
            )
            gradient.from_input += d_gates @ cache.embedded[step]
            gradient.gate_bias += d_gates.sum(axis=1, keepdims=True)
            d_embedded[step] = self.from_input.T @ d_gates
            d_gates[2 * self.shape.hidden :] = d_h_proj
            gradient.from_state += d_gates @ cache.before[step].T
            d_state = (d_state * update + self.from_state.T @ d_gates) * cache.carried[
                step
            ]
        return d_embedded

    def _predict(
        self, states: np.ndarray, targets: np.ndarray, gradient: "Network | None" = None
    ) -> tuple[np.ndarray, np.ndarray | None]:
        """Return target log probabilities and, given a `gradient` to accumulate into, the gradient w.r.t. `states`."""
        classes, members = np.divmod(targets.ravel(), self.shape.class_size)
        order = np.argsort(classes, kind="stable")[np.count_nonzero(classes < 0) :]
        classes, members = classes[order], members[order]
        augmented = np.ones((*targets.shape, self.shape.hidden + 1), states.dtype)
        augmented[..., :-1] = states.transpose(0, 2, 1)
        features = augmented.reshape(targets.size, -1).take(order, axis=0)

        sorted_log_probs, d_features = _softmax_layer(
            self.to_class, features, classes, gradient and gradient.to_class
        )
        class_offsets = np.searchsorted(classes, np.arange(self.shape.classes + 1))
        for class_id in np.flatnonzero(np.diff(class_offsets)):
            rows = slice(*class_offsets[class_id : class_id + 2])
            d_layer = gradient and gradient.to_member[class_id]
            member_log_probs, d_rows = _softmax_layer(
                self.to_member[class_id], features[rows], members[rows], d_layer
            )
            sorted_log_probs[rows] += member_log_probs
            if gradient:
                d_features[rows] += d_rows

        log_probs = np.zeros(targets.size, states.dtype)
        log_probs[order] = sorted_log_probs
        if not gradient:
            return log_probs.reshape(targets.shape), None
        d_augmented = np.zeros_like(augmented)
        d_augmented.reshape(targets.size, -1)[order] = d_features
        return (
            log_probs.reshape(targets.shape),
            d_augmented[..., :-1].transpose(0, 2, 1).copy(),
        )


def _softmax_layer(
    layer: np.ndarray,
    features: np.ndarray,
    targets: np.ndarray,
    d_layer: np.ndarray | None,
) -> tuple[np.ndarray, np.ndarray | None]:
    target_indices = targets, np.arange(len(targets))
    logits = layer @ features.T
    logits -= logits.max(axis=0)
    target_logits = logits[target_indices]
    sum_exp = np.exp(logits, out=logits).sum(axis=0)
    if d_layer is None:
        return target_logits - np.log(sum_exp), None
    logits *= 1 / sum_exp
    logits[target_indices] -= 1
    d_layer += logits @ features
    return target_logits - np.log(sum_exp), logits.T @ layer


def _iter_bptt_windows(
    targets: np.ndarray, window: int
) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Yield (time slice, inputs, targets) for each window of a batch, with arrays shaped (time, batch)."""
    inputs = np.pad(
        np.maximum(targets[:, :-1], END), ((0, 0), (1, 0)), constant_values=END
    )
    for start in range(0, targets.shape[1], window):
        steps = slice(start, start + window)
        yield steps, inputs[:, steps].T, targets[:, steps].T
