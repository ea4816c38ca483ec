"""A GRU language model with a class-factored softmax, operating on batches of token IDs.

A token's probability is P(class) * P(token | class), so the cost of a step scales roughly with the
square root of the vocabulary size. Hidden states have shape (hidden, batch), with one sequence per
column.
"""

from collections.abc import Iterator
from types import SimpleNamespace

import numpy as np

from travel_mart.llm.arrays import (
    mark_run_starts,
    lengths_to_offsets,
    parent_indices,
    find_runs,
)

# Out-of-vocabulary and end-of-sequence token IDs. END also starts the next sequence.
RARE, END = 0, 1
WINDOW, MAX_LANES, MIN_STEPS = 16, 1024, 48
LEARNING_RATE = 0.02
MOMENTUM = 0.9
SMOOTHING = 0.99
EPSILON = 1e-4


class Gru:
    """A GRU language model whose ``weights`` form one flat vector for averaging across tasks."""

    def __init__(self, class_sizes: np.ndarray, hidden: int):
        self.class_starts = lengths_to_offsets(class_sizes)
        self.classes = parent_indices(class_sizes).astype(np.uint16)
        self.hidden = hidden
        self.shapes = {
            "embedding": (len(self.classes), hidden),
            "from_input": (3 * hidden, hidden),
            "from_state": (3 * hidden, hidden),
            "gate_bias": (3 * hidden, 1),
            "to_class": (len(class_sizes), hidden + 1),
            "to_token": (len(self.classes), hidden + 1),
        }
        self.weights = np.zeros(sum(map(np.prod, self.shapes.values())), np.float32)

    @classmethod
    def untrained(cls, counts: np.ndarray, hidden: int, classes: int) -> "Gru":
        """Initialize a model that predicts the unigram distribution regardless of context.

        ``counts`` lists RARE, END and then the words in descending frequency. RARE and END each get
        their own class. Words are binned into classes with equal sums of square-root counts.
        """
        sqrt_counts = np.sqrt(counts[2:])
        bins = (
            (np.cumsum(sqrt_counts) - sqrt_counts)
            * classes
            // max(sqrt_counts.sum(), 1)
        )
        model = cls(np.r_[1, 1, find_runs(mark_run_starts(bins))[1]], hidden)
        weights = model.parts(model.weights)
        rng = np.random.default_rng(0)
        for matrix in (weights.embedding, weights.from_input, weights.from_state):
            matrix[:] = rng.normal(0, hidden**-0.5, matrix.shape)
        # Initialize the update gate bias for memory time scales of two to a few dozen steps.
        weights.gate_bias[:hidden, 0] = np.linspace(0, 3.5, hidden)
        token_probs = np.maximum(counts, 1) / max(counts.sum(), 1)
        class_probs = np.bincount(model.classes, token_probs)
        weights.to_class[:, -1] = np.log(class_probs)
        weights.to_token[:, -1] = np.log(token_probs / class_probs[model.classes])
        return model

    def parts(self, vector: np.ndarray) -> SimpleNamespace:
        """Return named views into a flat weight or gradient vector.

        The last column of each output layer is its bias.
        """
        chunks = np.split(
            vector, np.cumsum([np.prod(shape) for shape in self.shapes.values()])
        )
        views = map(np.reshape, chunks, self.shapes.values())
        return SimpleNamespace(**dict(zip(self.shapes, views, strict=True)))

    def log_likelihoods(self, tokens: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the natural log-likelihood of each concatenated, END-terminated sequence."""
        weights = self.parts(self.weights)
        starts = lengths_to_offsets(lengths)
        totals = np.zeros(len(lengths))
        longest_first = np.argsort(-lengths, kind="stable")
        for batch_start in range(0, len(lengths), MAX_LANES):
            batch = longest_first[batch_start : batch_start + MAX_LANES]
            state = np.zeros((self.hidden, len(batch)), self.weights.dtype)
            pos = 0
            while len(batch := batch[lengths[batch] > pos]):
                # Smaller batches use longer windows, capped at the median remaining length.
                width = min(
                    WINDOW * MAX_LANES // len(batch),
                    lengths[batch[len(batch) // 2]] - pos,
                )
                steps = pos + np.arange(width)[:, None]
                idx = starts[batch] + steps
                mask = steps < lengths[batch]
                inputs = tokens.take(idx - 1, mode="wrap")
                targets = tokens.take(idx, mode="wrap")
                states, _ = self._forward(weights, inputs, state[:, : len(batch)])
                log_probs, _ = self._predict(weights, states, targets)
                totals[batch] += (log_probs * mask).sum(axis=0, dtype=float)
                state, pos = states[-1], pos + width
        return totals

    def train(self, streams: Iterator[np.ndarray]) -> int:
        """Train for one epoch with Adam and return the number of tokens processed.

        Each stream holds whole texts and is reshaped into a batch of sequences. Backpropagation
        through time is truncated to one window, and the hidden state carries over to the next.
        """
        exp_avg = np.zeros_like(self.weights)
        exp_avg_sq = np.zeros_like(self.weights)
        n_tokens = step = 0
        for tokens in streams:
            batch_size = int(np.clip(len(tokens) // (WINDOW * MIN_STEPS), 1, MAX_LANES))
            # Pad the last sequence by wrapping around to the start of the stream.
            shape = batch_size, -(-len(tokens) // batch_size)
            inputs = np.resize(np.roll(tokens, 1), shape).T
            targets = np.resize(tokens, shape).T
            state = np.zeros((self.hidden, batch_size), self.weights.dtype)
            for start in range(0, len(inputs), WINDOW):
                window = slice(start, start + WINDOW)
                _, gradient, state = self.loss_and_gradient(
                    inputs[window], targets[window], state
                )
                step += 1
                exp_avg += (1 - MOMENTUM) * (gradient - exp_avg)
                exp_avg_sq += (1 - SMOOTHING) * (gradient * gradient - exp_avg_sq)
                scale = np.sqrt(exp_avg_sq / (1 - SMOOTHING**step)) + EPSILON
                self.weights -= LEARNING_RATE / (1 - MOMENTUM**step) * exp_avg / scale
            n_tokens += len(tokens)
        return n_tokens

    def loss_and_gradient(
        self, inputs: np.ndarray, targets: np.ndarray, state: np.ndarray
    ) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the mean loss, its gradient and the final state for a (steps, batch) window."""
        gradient = np.zeros_like(self.weights)
        weights = self.parts(self.weights)
        grads = self.parts(gradient)
        hidden = self.hidden
        states, cache = self._forward(weights, inputs, state)
        log_probs, d_states = self._predict(weights, states, targets, grads)

        d_state = np.zeros_like(state)
        d_embedded = np.empty((*inputs.shape, hidden), state.dtype)
        d_gates = np.empty((3 * hidden, state.shape[1]), state.dtype)
        for step in reversed(range(len(inputs))):
            embedded, mask, prev_state, gates, h_proj, candidate = cache[step]
            d_state += d_states[step].T
            d_prev_state = d_state * gates[:hidden]
            d_gates[2 * hidden :] = (d_state - d_prev_state) * (
                1 - candidate * candidate
            )
            d_gates[:hidden] = d_state * (prev_state - candidate)
            d_gates[hidden : 2 * hidden] = d_gates[2 * hidden :] * h_proj
            d_gates[: 2 * hidden] *= gates * (1 - gates)
            grads.gate_bias[:, 0] += d_gates.sum(axis=1)
            grads.from_input += d_gates @ embedded
            d_embedded[step] = d_gates.T @ weights.from_input
            d_gates[2 * hidden :] *= gates[hidden:]
            grads.from_state += d_gates @ prev_state.T
            d_state = (d_prev_state + weights.from_state.T @ d_gates) * mask
        flat_idx = inputs.astype(np.intp)[..., None] * hidden + np.arange(hidden)
        np.add.at(grads.embedding.ravel(), flat_idx.ravel(), d_embedded.ravel())
        return -float(log_probs.mean()), gradient / inputs.size, states[-1]

    def _forward(
        self, weights: SimpleNamespace, inputs: np.ndarray, state: np.ndarray
    ) -> tuple[list[np.ndarray], list[tuple]]:
        """Return each step's state and a cache for the backward pass. END resets the state."""
        hidden, states, cache = self.hidden, [], []
        state_masks = (inputs != END).astype(state.dtype)
        for embedded, mask in zip(
            weights.embedding.take(inputs, axis=0), state_masks, strict=True
        ):
            prev_state = state * mask
            x_proj = weights.from_input @ embedded.T + weights.gate_bias
            h_proj = weights.from_state @ prev_state
            gates = 0.5 + 0.5 * np.tanh(
                0.5 * (x_proj[: 2 * hidden] + h_proj[: 2 * hidden])
            )
            candidate = np.tanh(
                x_proj[2 * hidden :] + gates[hidden:] * h_proj[2 * hidden :]
            )
            state = candidate + gates[:hidden] * (prev_state - candidate)
            states.append(state)
            cache.append(
                (embedded, mask, prev_state, gates, h_proj[2 * hidden :], candidate)
            )
        return states, cache

    def _predict(
        self,
        weights: SimpleNamespace,
        states: list[np.ndarray],
        targets: np.ndarray,
        grads: SimpleNamespace | None = None,
    ) -> tuple[np.ndarray, np.ndarray | None]:
        """Return the target log probabilities and, if ``grads`` is given, the state gradients.

        Output layer gradients are accumulated into ``grads`` in place.
        """
        features = np.ones((*targets.shape, self.hidden + 1), self.weights.dtype)
        for step, state in enumerate(states):
            features[step, :, :-1] = state.T
        order = np.argsort(self.classes.take(targets).ravel(), kind="stable")
        tokens = targets.take(order)
        classes = self.classes[tokens]
        features = features.reshape(len(order), -1).take(order, 0)

        grad = grads and grads.to_class
        log_probs, d_features = _softmax(weights.to_class, features, classes, grad)
        for start, count in zip(*find_runs(mark_run_starts(classes)), strict=True):
            low, high = self.class_starts[classes[start] : classes[start] + 2]
            if high - low > 1:
                layer = weights.to_token[low:high]
                grad = grads and grads.to_token[low:high]
                rows = slice(start, start + count)
                token_log_probs, d_rows = _softmax(
                    layer, features[rows], tokens[rows] - low, grad
                )
                log_probs[rows] += token_log_probs
                if grads:
                    d_features[rows] += d_rows
        inverse_order = np.empty_like(order)
        inverse_order[order] = np.arange(len(order))
        inverse_order = inverse_order.reshape(targets.shape)
        return (
            log_probs[inverse_order],
            grads and d_features.take(inverse_order, axis=0)[..., :-1],
        )


def _softmax(
    weights: np.ndarray,
    features: np.ndarray,
    targets: np.ndarray,
    grad: np.ndarray | None,
) -> tuple[np.ndarray, np.ndarray | None]:
    """Return the target log probabilities and, if ``grad`` is given, the feature gradients.

    The weight gradient is accumulated into ``grad`` in place.
    """
    logits = weights @ features.T
    logits -= logits.max(axis=0)
    flat_idx = targets.astype(np.intp) * len(targets) + np.arange(len(targets))
    target_logits = logits.take(flat_idx)
    probs = np.exp(logits, out=logits)
    normalizers = probs.sum(axis=0)
    if grad is None:
        return target_logits - np.log(normalizers), None
    probs *= 1 / normalizers
    probs.ravel()[flat_idx] -= 1
    grad += probs @ features
    return target_logits - np.log(normalizers), probs.T @ weights
