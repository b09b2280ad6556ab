"""A GRU language model with a class-factored softmax, for use within a single task.

The cell follows Cho et al. (2014). The output layer, which predicts a frequency class and then a
token within it, follows Mikolov et al., "Extensions of recurrent neural network language model"
(2011). Token streams are processed as a batch, with one stream per array column.
"""

import heapq
from collections.abc import Iterator
from itertools import pairwise

import numpy as np

from tillhouse.llm.arrays import lengths_to_offsets, concat_ranges, row_sums

# End-of-document token. As an input, it resets the hidden state and starts the next document.
END = 0
# Minimum training steps per chunk of text. The batch size scales with the length of the chunk.
_MIN_STEPS = 96
_MAX_LANES = 512
_SCORED_AT_ONCE = 1 << 14


class Network:
    """GRU forward and backward passes, with all weights stored as views of one flat vector."""

    def __init__(
        self, class_bounds: np.ndarray, width: int, vector: np.ndarray | None = None
    ):
        vocab_size = class_bounds[-1]
        n_classes = len(class_bounds) - 1
        # The last column of each output layer is its bias.
        shapes = [
            (vocab_size, width),
            (3 * width, width),
            (3 * width, width),
            (3 * width, 1),
        ]
        shapes += [(n_classes, width + 1), (vocab_size, width + 1)]
        offsets = lengths_to_offsets([rows * columns for rows, columns in shapes])
        self.class_bounds = class_bounds
        self.width = width
        self.class_of = np.repeat(
            np.arange(n_classes, dtype=np.uint16), np.diff(class_bounds)
        )
        self.vector = np.zeros(offsets[-1], np.float32) if vector is None else vector
        views = map(np.reshape, np.split(self.vector, offsets[1:-1]), shapes)
        (
            self.embedding,
            self.inward,
            self.recurrent,
            self.bias,
            self.to_class,
            self.to_token,
        ) = views

    @classmethod
    def of_unigrams(
        cls, counts: np.ndarray, width: int, classes: int, seed: int
    ) -> "Network":
        """Initialize a network to predict the unigram distribution. Counts must be positive."""
        mass = np.cumsum(np.sqrt(counts))
        splits = np.searchsorted(mass, mass[-1] * np.arange(1, classes) / classes) + 1
        network = cls(np.unique([0, *splits, len(counts)]), width)
        rng = np.random.default_rng(seed)
        network.embedding[:] = rng.normal(0, 0.5, network.embedding.shape)
        network.inward[:] = rng.normal(0, 2 / np.sqrt(width), network.inward.shape)
        network.recurrent[:] = rng.normal(
            0, 0.5 / np.sqrt(width), network.recurrent.shape
        )
        # Bias the update gates towards 0 by varying amounts so the hidden state retains history.
        network.bias[:width, 0] = np.linspace(0, -4, width)
        class_counts = row_sums(counts, network.class_bounds)
        network.to_class[:, -1] = np.log(class_counts / counts.sum())
        network.to_token[:, -1] = np.log(counts / class_counts[network.class_of])
        return network

    def with_vector(self, vector: np.ndarray) -> "Network":
        return Network(self.class_bounds, self.width, vector)

    def __reduce__(self) -> tuple:
        return Network, (self.class_bounds, self.width, self.vector)

    def log_likelihoods(self, tokens: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the natural log probability of each document, which must end with ``END``.

        Each document is packed into a single stream, and the hidden state carries across windows.
        """
        lengths = np.diff(offsets)
        batch_size, n_steps, starts = _plan_batch_layout(lengths)
        positions = concat_ranges(starts, lengths)
        batch = np.full(batch_size * n_steps, END, np.int32)
        batch[positions] = tokens
        log_probs = np.empty((n_steps, batch_size), self.vector.dtype)
        state = np.zeros((self.width, batch_size), self.vector.dtype)
        window = max(_SCORED_AT_ONCE // batch_size, 1)
        for i, (inputs, targets) in enumerate(
            _bptt_windows(batch.reshape(batch_size, n_steps), window)
        ):
            states = self._run(inputs, state)[0]
            state = states[-1]
            log_probs[i * window :][:window] = self._predict(states, targets)[0]
        return row_sums(log_probs.T.ravel()[positions], offsets)

    def gradient(
        self, inputs: np.ndarray, targets: np.ndarray, state: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the truncated BPTT gradient of one window's summed loss, and the final state."""
        width = self.width
        grads = self.with_vector(np.zeros_like(self.vector))
        states, prev_states, gates, hidden_projs = self._run(inputs, state)
        d_outputs = self._predict(states, targets, grads)[1]
        update, reset, candidate = np.split(gates, 3, axis=1)
        # These start as local derivatives of each state; the loop turns them into loss gradients.
        d_candidate = update * (1 - candidate * candidate)
        d_update = (candidate - prev_states) * update * (1 - update)
        d_reset = d_candidate * hidden_projs[:, 2 * width :] * reset * (1 - reset)
        d_hidden_projs = np.stack([d_update, d_reset, d_candidate * reset], axis=1)
        carry = 1 - update
        state_masks = (inputs != END).astype(state.dtype)
        d_state = np.zeros_like(state)
        for step in reversed(range(len(inputs))):
            d_state += d_outputs[step]
            d_hidden_projs[step] *= d_state
            d_candidate[step] *= d_state
            d_state *= carry[step]
            d_state += self.recurrent.T @ d_hidden_projs[step].reshape(3 * width, -1)
            d_state *= state_masks[step]
        d_gates = d_hidden_projs.reshape(gates.shape)
        grads.recurrent[:] = (d_gates @ prev_states.transpose(0, 2, 1)).sum(axis=0)
        d_gates[:, 2 * width :] = d_candidate
        grads.inward[:] = (d_gates @ self.embedding.take(inputs, axis=0)).sum(axis=0)
        grads.bias[:, 0] = d_gates.sum(axis=0).sum(axis=1)
        d_inputs = self.inward.T @ d_gates
        token_ids = inputs.ravel().astype(np.int64)
        for unit, column in enumerate(grads.embedding.T):
            column[:] = np.bincount(token_ids, d_inputs[:, unit].ravel(), len(column))
        return grads.vector, states[-1]

    def _run(self, inputs: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return each forward step's new state, previous state, gates and hidden projection."""
        width = self.width
        gates = self.inward @ self.embedding.take(inputs, axis=0).transpose(0, 2, 1)
        gates += self.bias
        hidden_projs = np.empty_like(gates)
        states, prev_states = np.empty((2, len(inputs), *state.shape), state.dtype)
        state_masks = (inputs != END).astype(state.dtype)
        for gate, proj, old, new, mask in zip(
            gates, hidden_projs, prev_states, states, state_masks
        ):
            np.multiply(state, mask, out=old)
            np.dot(self.recurrent, old, out=proj)
            update_reset = gate[: 2 * width]
            candidate = gate[2 * width :]
            update_reset += proj[: 2 * width]
            _sigmoid_in_place(update_reset)
            candidate += update_reset[width:] * proj[2 * width :]
            np.tanh(candidate, out=candidate)
            state = np.subtract(candidate, old, out=new)
            state *= update_reset[:width]
            state += old
        return states, prev_states, gates, hidden_projs

    def _predict(
        self, states: np.ndarray, targets: np.ndarray, grads: "Network | None" = None
    ) -> tuple[np.ndarray, np.ndarray | None]:
        """Return the targets' log probabilities and, given ``grads``, the hidden state gradients.

        The output layer gradients are written to ``grads`` in place.
        """
        tokens = targets.ravel()
        order = np.argsort(self.class_of[tokens], kind="stable")
        inverse_order = np.empty_like(order)
        inverse_order[order] = np.arange(len(order))
        tokens = tokens[order]
        classes = self.class_of[tokens]
        features = np.ones((*targets.shape, self.width + 1), states.dtype)
        features[..., :-1] = states.transpose(0, 2, 1)
        features = features.reshape(len(tokens), -1).take(order, axis=0)

        log_probs = np.zeros(len(tokens), states.dtype)
        d_features = np.zeros_like(features) if grads else None
        softmax_groups = [("to_class", slice(0, None), slice(None), classes)]
        offsets = np.searchsorted(classes, np.arange(len(self.class_bounds))).tolist()
        for (low, high), (start, stop) in zip(
            pairwise(self.class_bounds), pairwise(offsets)
        ):
            if stop > start and high > low + 1:
                rows = slice(start, stop)
                softmax_groups.append(
                    ("to_token", slice(low, high), rows, tokens[rows] - low)
                )
        for layer, output_slice, rows, labels in softmax_groups:
            weights = getattr(self, layer)[output_slice]
            logits = weights @ features[rows].T
            logits -= logits.max(axis=0)
            label_indices = labels * np.int64(len(labels)) + np.arange(len(labels))
            log_probs[rows] += logits.take(label_indices)
            probs = np.exp(logits, out=logits)
            normalizer = probs.sum(axis=0)
            log_probs[rows] -= np.log(normalizer)
            if grads:
                probs /= normalizer
                probs.ravel()[label_indices] -= 1
                getattr(grads, layer)[output_slice] = probs @ features[rows]
                d_features[rows] += probs.T @ weights
        if grads:
            d_features = d_features.take(inverse_order, axis=0).reshape(
                *targets.shape, -1
            )
            d_features = np.ascontiguousarray(d_features[..., :-1].transpose(0, 2, 1))
        return log_probs[inverse_order].reshape(targets.shape), d_features


class Trainer:
    """Trains a copy of a network with RMSProp and truncated backpropagation through time (BPTT)."""

    def __init__(self, network: Network, window: int, learning_rate: float):
        self.network = network.with_vector(network.vector.copy())
        self._window, self._rate = window, learning_rate
        self._mean_square = np.zeros_like(network.vector)
        self._steps = 0

    def learn(self, tokens: np.ndarray) -> None:
        """Train for one pass over concatenated documents, batched as streams of equal length."""
        batch_size = int(
            np.clip(len(tokens) // (self._window * _MIN_STEPS), 1, _MAX_LANES)
        )
        batch = np.resize(tokens, (batch_size, -(-len(tokens) // batch_size)))
        state = np.zeros((self.network.width, batch_size), self.network.vector.dtype)
        for inputs, targets in _bptt_windows(batch, self._window):
            gradient, state = self.network.gradient(inputs, targets, state)
            self._steps += 1
            self._mean_square += (gradient * gradient - self._mean_square) / min(
                self._steps, 20
            )
            # The large epsilon stops one occurrence of a rare token from causing a full-size step.
            gradient /= np.sqrt(self._mean_square + 0.25)
            self.network.vector -= self._rate * gradient


def _sigmoid_in_place(values: np.ndarray) -> None:
    values *= 0.5
    np.tanh(values, out=values)
    values *= 0.5
    values += 0.5


def _bptt_windows(
    batch: np.ndarray, n_steps: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield inputs and targets, shaped (steps, batch size), for each window of ``batch``."""
    streams = np.vstack([np.full(len(batch), END, batch.dtype), batch.T]).copy(
        order="C"
    )
    for start in range(0, batch.shape[1], n_steps):
        window = streams[start : start + n_steps + 1]
        yield window[:-1], window[1:]


def _plan_batch_layout(lengths: np.ndarray) -> tuple[int, int, np.ndarray]:
    """Pack documents with little padding; return the batch size, step count and start offsets."""
    batch_size = int(np.clip(lengths.sum() // lengths.max(), 1, _MAX_LANES))
    heap = [(0, stream) for stream in range(batch_size)]
    positions = np.empty((len(lengths), 2), np.int64)
    for doc_index in np.argsort(-lengths).tolist():
        step, stream = positions[doc_index] = heap[0]
        heapq.heapreplace(heap, (step + int(lengths[doc_index]), stream))
    n_steps = max(heap)[0]
    return batch_size, n_steps, positions[:, 1] * n_steps + positions[:, 0]
