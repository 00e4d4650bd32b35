"""A GRU language model over a fixed symbol vocabulary, with a class-factored softmax.

Symbol ``s`` is member ``s % class_size`` of class ``s // class_size``. Its probability is
P(class) * P(member | class), which replaces one large softmax with two small ones. Sequences are
processed in batches, and arrays are indexed by (time step, feature, batch).

With ``codes``, sequences hold word indices instead of symbols and use a hierarchical softmax. A
word's probability is that of its symbol times that of each branch on its tree path, all predicted
from the same hidden state. The ``fork`` weights belong to the tree's internal nodes.
"""

from itertools import pairwise
from typing import NamedTuple

import numpy as np

from cabcarbon.llm.learning import Adam, Weights, init_weight_matrix, sigmoid
from cabcarbon.llm.text import sizes_to_offsets
from cabcarbon.llm.word_tree import WordCodes

# End-of-document symbol, also used as the first input of each document.
END = 0

MAX_LANES = 512
MIN_UPDATES = 96
SYMBOLS_PER_WINDOW = 8192

_EPSILON = 1e-4
# Tree nodes per chunk, sized so that their states and weights fit in the CPU cache.
_FORKS_PER_PASS = 4096


def init_weights(
    frequencies: np.ndarray,
    hidden: int,
    seed: int,
    digit_rows: int = 0,
    fork_rows: int = 0,
) -> Weights:
    """Initialize the model to predict the unigram ``frequencies``, indexed by class and member."""
    rng = np.random.default_rng(seed)
    num_classes, class_size = frequencies.shape
    bias = np.zeros((3 * hidden, 1), np.float32)
    # Initialize update gates with time scales ranging from two steps to over a hundred.
    bias[hidden : 2 * hidden, 0] = np.linspace(0, -5, hidden)
    embedding = init_weight_matrix(rng, num_classes * class_size, hidden, inputs=hidden)
    node_weights = (
        {"fork": np.zeros((fork_rows, hidden), np.float32)} if fork_rows else {}
    )
    return node_weights | {
        "embedding": np.pad(embedding, ((0, digit_rows), (0, 0))),
        "input": init_weight_matrix(rng, 3 * hidden, hidden, inputs=hidden),
        "recurrent": init_weight_matrix(rng, 3 * hidden, hidden, inputs=4 * hidden),
        "bias": bias,
        "class": np.zeros((num_classes, hidden), np.float32),
        "class_bias": np.log(
            frequencies.sum(axis=1, keepdims=True) / frequencies.sum()
        ).astype(np.float32),
        "member": np.zeros((num_classes, class_size, hidden), np.float32),
        "member_bias": np.log(frequencies / frequencies.sum(axis=1, keepdims=True))[
            ..., None
        ].astype(np.float32),
    }


class _ForwardPass(NamedTuple):
    """Activations for one window. ``gates`` holds the reset gate, update gate and candidate."""

    parts: np.ndarray
    embedded: np.ndarray
    carried: np.ndarray
    previous: np.ndarray
    recalled: np.ndarray
    gates: np.ndarray
    states: np.ndarray

    def state_rows(self) -> np.ndarray:
        return self.states.transpose(0, 2, 1).reshape(-1, self.states.shape[1])


def _unroll(
    weights: Weights, inputs: np.ndarray, state: np.ndarray, codes: WordCodes | None
) -> _ForwardPass:
    size = len(state)
    embedding_ids = codes.parts.take(inputs, axis=1) if codes else inputs[None]
    embedded = weights["embedding"].take(embedding_ids, axis=0).sum(axis=0)
    state_masks = (inputs != END).astype(state.dtype)
    gates = weights["input"] @ embedded.transpose(0, 2, 1)
    gates += weights["bias"]
    hidden_projs = np.empty_like(gates)
    prev_states, states = np.empty((2, len(inputs), *state.shape), state.dtype)
    for mask, prev_state, hidden_proj, gate, next_state in zip(
        state_masks, prev_states, hidden_projs, gates, states
    ):
        np.multiply(state, mask, out=prev_state)
        np.matmul(weights["recurrent"], prev_state, out=hidden_proj)
        sigmoid_gates = gate[: 2 * size]
        candidate = gate[2 * size :]
        sigmoid_gates += hidden_proj[: 2 * size]
        sigmoid_gates *= 0.5
        np.tanh(sigmoid_gates, out=sigmoid_gates)
        sigmoid_gates *= 0.5
        sigmoid_gates += 0.5
        candidate += sigmoid_gates[:size] * hidden_proj[2 * size :]
        np.tanh(candidate, out=candidate)
        state = np.add(
            prev_state, sigmoid_gates[size:] * (candidate - prev_state), out=next_state
        )
    return _ForwardPass(
        embedding_ids, embedded, state_masks, prev_states, hidden_projs, gates, states
    )


class _Prediction:
    """The class and member softmaxes for one window, with targets sorted by class."""

    def __init__(
        self, weights: Weights, states: np.ndarray, targets: np.ndarray
    ) -> None:
        num_classes, class_size, _ = weights["member"].shape
        self._weights = weights
        self._order = np.argsort(targets, kind="stable")
        self._states, self._places = states.take(
            self._order, axis=0
        ), _invert_permutation(self._order)
        target_ids = np.divmod(targets[self._order].astype(np.intp), class_size)
        bounds = pairwise(
            np.searchsorted(target_ids[0], np.arange(num_classes + 1)).tolist()
        )
        self._classes = [
            (n, slice(*span)) for n, span in enumerate(bounds) if span[0] < span[1]
        ]

        class_logits = weights["class"] @ self._states.T
        class_logits += weights["class_bias"]
        member_logits = np.empty((class_size, len(targets)), states.dtype)
        for class_id, rows in self._classes:
            np.add(
                weights["member"][class_id] @ self._states[rows].T,
                weights["member_bias"][class_id],
                out=member_logits[:, rows],
            )
        self._odds = (class_logits, member_logits)
        self._totals = []
        self._cells = [
            row * len(targets) + np.arange(len(targets)) for row in target_ids
        ]
        sorted_log_probs = np.zeros(len(targets))
        for logits, target_indices in zip(self._odds, self._cells):
            logits -= logits.max(axis=0)
            target_logits = logits.take(target_indices)
            self._totals.append(np.exp(logits, out=logits).sum(axis=0))
            sorted_log_probs += target_logits - np.log(self._totals[-1])
        self.log_probabilities = sorted_log_probs[self._places]

    def backward(self, loss_weights: np.ndarray) -> tuple[Weights, np.ndarray]:
        """Return gradients of the weighted negative log-likelihood for the weights and states."""
        loss_weights = loss_weights[self._order]
        for scores, normalizer, target_indices in zip(
            self._odds, self._totals, self._cells
        ):
            scores *= loss_weights / normalizer
            scores.put(target_indices, scores.take(target_indices) - loss_weights)
        grad_class, grad_member = self._odds
        gradients = {
            "class": grad_class @ self._states,
            "class_bias": grad_class.sum(axis=1, keepdims=True),
            "member": np.zeros_like(self._weights["member"]),
            "member_bias": np.zeros_like(self._weights["member_bias"]),
        }
        grad_states = grad_class.T @ self._weights["class"]
        for class_id, rows in self._classes:
            grad_logits = grad_member[:, rows]
            gradients["member"][class_id] = grad_logits @ self._states[rows]
            gradients["member_bias"][class_id, :, 0] = grad_logits.sum(axis=1)
            grad_states[rows] += grad_logits.T @ self._weights["member"][class_id]
        return gradients, grad_states.take(self._places, axis=0)


class SparseRowGradient(NamedTuple):
    """The gradient for a set of distinct matrix rows. All other rows have zero gradient."""

    rows: np.ndarray
    values: np.ndarray


class _WordPrediction(_Prediction):
    """The class and member softmaxes, plus a hierarchical softmax from symbol to word."""

    def __init__(
        self,
        weights: Weights,
        states: np.ndarray,
        targets: np.ndarray,
        codes: WordCodes,
    ) -> None:
        super().__init__(weights, states, codes.symbols[targets])
        starts = codes.bounds[targets]
        depths = codes.bounds[targets + 1] - starts
        # Sort by descending path length so that the words active at each level form a prefix.
        self._deepest = np.argsort(-depths.astype(np.int16), kind="stable")
        self._widths = len(targets) - np.cumsum(np.bincount(depths))
        self._owners = np.concatenate([self._deepest[:width] for width in self._widths])
        nodes = starts[self._owners] + np.repeat(
            np.arange(len(self._widths)), self._widths
        )

        self._rows = codes.rows.take(nodes).astype(np.intp)
        self._sides = codes.sides.take(nodes)
        self._contexts = states
        logits = codes.biases.take(nodes).astype(states.dtype, copy=False)
        for offset in range(0, len(nodes), _FORKS_PER_PASS):
            chunk = slice(offset, offset + _FORKS_PER_PASS)
            vectors = weights["fork"].take(self._rows[chunk], axis=0)
            logits[chunk] += np.einsum(
                "ij,ij->i", vectors, states.take(self._owners[chunk], axis=0)
            )
        self._margins = logits * self._sides
        branch_log_probs = np.minimum(self._margins, 0) - np.log1p(
            np.exp(-np.abs(logits))
        )
        self.log_probabilities += np.bincount(
            self._owners, branch_log_probs, len(targets)
        )

    def backward(self, loss_weights: np.ndarray) -> tuple[Weights, np.ndarray]:
        gradients, grad_states = super().backward(loss_weights)
        grad_logits = (
            -loss_weights[self._owners] * self._sides * sigmoid(-self._margins)
        )
        rows, inverse = unique_with_inverse(self._rows, len(self._weights["fork"]))
        grad_rows = np.empty((grad_states.shape[1], len(rows)), grad_states.dtype)
        for grad_feature, feature in zip(grad_rows, self._contexts.T):
            grad_feature[:] = np.bincount(
                inverse, grad_logits * feature.take(self._owners, mode="wrap")
            )
        gradients["fork"] = SparseRowGradient(rows, grad_rows.T)

        grad_from_tree = np.zeros_like(grad_states)
        for start, end in pairwise(sizes_to_offsets(self._widths).tolist()):
            vectors = self._weights["fork"].take(self._rows[start:end], axis=0)
            grad_from_tree[: end - start] += np.einsum(
                "ij,i->ij", vectors, grad_logits[start:end]
            )
        grad_states += grad_from_tree.take(_invert_permutation(self._deepest), axis=0)
        return gradients, grad_states


def unique_with_inverse(
    indices: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted unique ``indices`` and the inverse mapping. All must be below ``size``."""
    seen = np.zeros(size, bool)
    positions = np.empty(size, indices.dtype)
    seen[indices] = True
    distinct = np.flatnonzero(seen)
    positions[distinct] = np.arange(len(distinct))
    return distinct, positions[indices]


def _invert_permutation(order: np.ndarray) -> np.ndarray:
    inverse = np.empty_like(order)
    inverse[order] = np.arange(len(order))
    return inverse


def _predict(
    weights: Weights, run: _ForwardPass, targets: np.ndarray, codes: WordCodes | None
) -> _Prediction:
    if "fork" in weights:
        return _WordPrediction(weights, run.state_rows(), targets, codes)
    return _Prediction(
        weights, run.state_rows(), codes.symbols[targets] if codes else targets
    )


def compute_window_gradients(
    weights: Weights,
    inputs: np.ndarray,
    targets: np.ndarray,
    loss_weights: np.ndarray,
    state: np.ndarray,
    codes: WordCodes | None = None,
) -> tuple[float, Weights, np.ndarray]:
    """Return the weighted loss, gradients and final hidden state for one window.

    Backpropagation through time is truncated at the window's initial ``state``.
    """
    size = len(state)
    run = _unroll(weights, inputs, state, codes)
    prediction = _predict(weights, run, targets.ravel(), codes)
    gradients, grad_output = prediction.backward(loss_weights.ravel())
    grad_output = grad_output.reshape(*inputs.shape, size).transpose(0, 2, 1)

    grad_gates = np.empty_like(run.gates)
    grad_hidden_projs = np.empty_like(run.gates)
    grad_state = np.zeros_like(state)
    for step in reversed(range(len(inputs))):
        reset, update, candidate = run.gates[step].reshape(3, size, -1)
        grad_reset, grad_update, grad_candidate = grad_gates[step].reshape(3, size, -1)
        grad_state += grad_output[step]
        grad_via_update = grad_state * update
        np.multiply(grad_via_update, 1 - candidate * candidate, out=grad_candidate)
        np.multiply(
            grad_via_update * (1 - update),
            candidate - run.previous[step],
            out=grad_update,
        )
        grad_via_reset = np.multiply(
            grad_candidate, reset, out=grad_hidden_projs[step, 2 * size :]
        )
        np.multiply(
            grad_via_reset * (1 - reset), run.recalled[step, 2 * size :], out=grad_reset
        )
        grad_hidden_projs[step, : 2 * size] = grad_gates[step, : 2 * size]
        grad_state += weights["recurrent"].T @ grad_hidden_projs[step] - grad_via_update
        grad_state *= run.carried[step]

    gradients["recurrent"] = (grad_hidden_projs @ run.previous.transpose(0, 2, 1)).sum(
        axis=0
    )
    gradients["input"] = (grad_gates @ run.embedded).sum(axis=0)
    gradients["bias"] = grad_gates.sum(axis=0).sum(axis=1, keepdims=True)
    grad_embedded = (
        (weights["input"].T @ grad_gates).transpose(1, 0, 2).reshape(size, -1)
    )
    embedding_ids = run.parts.reshape(len(run.parts), -1).astype(np.intp)
    num_rows = len(weights["embedding"])
    grad_features = (grad.astype(float) for grad in grad_embedded)
    gradients["embedding"] = np.array(
        [
            sum(np.bincount(ids, grad, num_rows) for ids in embedding_ids)
            for grad in grad_features
        ],
        state.dtype,
    ).T.copy()
    return (
        -float(prediction.log_probabilities @ loss_weights.ravel()),
        gradients,
        run.states[-1],
    )


class Trainer:
    """Trains a copy of the model on successive streams of complete documents."""

    def __init__(
        self, weights: Weights, window_size: int, learning_rate: float
    ) -> None:
        self.weights = {name: values.copy() for name, values in weights.items()}
        dense_weights = {
            name: values for name, values in self.weights.items() if name != "fork"
        }
        self._adam = Adam(dense_weights, epsilon=_EPSILON)
        self._fork_squares = np.zeros(len(weights.get("fork", ())), np.float32)
        self._window = window_size
        self._rate = learning_rate

    def learn(self, symbols: np.ndarray, codes: WordCodes | None = None) -> None:
        """Train for one pass, batching the stream into sequences that keep state across windows."""
        batch_size = int(
            np.clip(len(symbols) // (self._window * MIN_UPDATES), 1, MAX_LANES)
        )
        padded = np.pad(symbols, (1, -len(symbols) % batch_size), constant_values=END)
        valid_mask = np.pad(
            np.ones(len(symbols), bool), (0, -len(symbols) % batch_size)
        )
        inputs, targets, valid_mask = (
            v.reshape(batch_size, -1).T for v in (padded[:-1], padded[1:], valid_mask)
        )
        state = np.zeros((self.weights["class"].shape[1], batch_size), np.float32)
        for offset in range(0, len(inputs), self._window):
            steps = slice(offset, offset + self._window)
            loss_weights = valid_mask[steps].astype(np.float32) / np.float32(
                batch_size * self._window
            )
            _, gradients, state = compute_window_gradients(
                self.weights, inputs[steps], targets[steps], loss_weights, state, codes
            )
            # Lower the rate for small, noisy batches, and decay it linearly to help convergence.
            learning_rate = (
                self._rate
                * (batch_size / MAX_LANES) ** 0.25
                * (1 - offset / len(inputs))
            )
            if "fork" in gradients:
                self._move_forks(*gradients.pop("fork"), learning_rate)
            self._adam.step(gradients, learning_rate)

    def _move_forks(
        self, rows: np.ndarray, gradient: np.ndarray, learning_rate: float
    ) -> None:
        """Apply a sparse, row-wise RMSProp update to the tree nodes used in a window."""
        mean_squares = 0.9 * self._fork_squares[rows] + 0.1 * (
            gradient * gradient
        ).mean(axis=1)
        self._fork_squares[rows] = mean_squares
        updated = self.weights["fork"].take(rows, axis=0)
        updated -= (gradient.T * (learning_rate / (np.sqrt(mean_squares) + _EPSILON))).T
        self.weights["fork"][rows] = updated


def log_likelihoods(
    weights: Weights,
    symbols: np.ndarray,
    lengths: np.ndarray,
    codes: WordCodes | None = None,
) -> np.ndarray:
    """Return the log-likelihood (natural log) of each document in a stream.

    Documents of similar length are batched together. Hidden state carries across windows, so
    every symbol is conditioned on all preceding symbols in its document.
    """
    totals = np.zeros(len(lengths))
    starts = sizes_to_offsets(lengths)
    inputs = np.pad(symbols, (1, 0), constant_values=END)
    by_length = np.argsort(-lengths, kind="stable")
    for docs in np.split(by_length, range(MAX_LANES, len(lengths), MAX_LANES)):
        state = np.zeros((weights["class"].shape[1], len(docs)), weights["class"].dtype)
        offset = 0
        while len(docs):
            num_steps = min(SYMBOLS_PER_WINDOW // len(docs), lengths[docs[0]] - offset)
            steps = np.arange(offset, offset + num_steps)[:, None]
            positions = starts[docs] + np.minimum(steps, lengths[docs] - 1)
            run = _unroll(weights, inputs[positions], state, codes)
            log_probs = _predict(
                weights, run, symbols[positions].ravel(), codes
            ).log_probabilities
            totals[docs] += (
                log_probs.reshape(positions.shape) * (steps < lengths[docs])
            ).sum(axis=0)
            offset += num_steps
            docs = docs[lengths[docs] > offset]
            state = run.states[-1][:, : len(docs)]
    return totals
