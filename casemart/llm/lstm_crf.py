"""A bidirectional LSTM with a linear-chain CRF layer (Huang, Xu and Yu, 2015), in NumPy.

Arrays are time-major with the batch of windows on the last axis, so each recurrent step is a few
operations on contiguous memory. Both directions are computed together at each step.
"""

from dataclasses import astuple, dataclass

import numpy as np

EMBEDDING_DIM = 8
HIDDEN_DIM = 10
BATCH_SIZE = 64
LEARNING_RATE = 0.04
MAX_GRADIENT_NORM = 5.0


@dataclass(frozen=True)
class LstmCrf:
    """A BiLSTM-CRF. `gates` stacks each direction's input, forget, output and candidate weights."""

    embeddings: np.ndarray
    gates: np.ndarray
    outputs: np.ndarray
    transitions: np.ndarray

    @classmethod
    def untrained(
        cls, n_symbols: int, n_tags: int, dtype: type = np.float32
    ) -> "LstmCrf":
        rng = np.random.default_rng(0)
        gates = rng.normal(0, 0.15, (2, 4, HIDDEN_DIM, HIDDEN_DIM + EMBEDDING_DIM + 1))
        gates[:, 1, :, -1] = 0.8
        params = (
            rng.normal(0, 0.3, (EMBEDDING_DIM, n_symbols)),
            gates.reshape(2, 4 * HIDDEN_DIM, -1),
            rng.normal(0, 0.1, (2, n_tags, HIDDEN_DIM)),
            np.zeros((n_tags, n_tags)),
        )
        return cls(*(param.astype(dtype) for param in params))

    def decode(self, symbols: np.ndarray) -> np.ndarray:
        """Return the most likely tag sequence for each column of symbols."""
        return viterbi_decode(self.emissions(self._run(symbols)), self.transitions)

    def emissions(self, states: np.ndarray) -> np.ndarray:
        hidden = states[1:, :, :HIDDEN_DIM]
        scores = self.outputs[0] @ hidden[:, 0]
        scores += self.outputs[1] @ hidden[::-1, 1]
        return scores

    def loss_and_gradient(
        self, symbols: np.ndarray, tags: np.ndarray
    ) -> tuple[float, "LstmCrf"]:
        """Return the mean negative log-likelihood of the tags per window, and its gradient."""
        cache = []
        states = self._run(symbols, cache)
        loss, d_scores, d_transitions = _crf_loss(
            self.emissions(states), self.transitions, tags
        )
        d_scores = np.stack([d_scores, d_scores[::-1]], axis=1)
        d_outputs = (d_scores @ states[1:, :, :HIDDEN_DIM].swapaxes(2, 3)).sum(axis=0)

        d_hidden = self.outputs.swapaxes(1, 2) @ d_scores
        d_preactivations = self._back_through_time(d_hidden, cache)
        d_gates = (d_preactivations @ states[:-1].swapaxes(2, 3)).sum(axis=0)
        d_inputs = self.gates[:, :, HIDDEN_DIM:-1].swapaxes(1, 2) @ d_preactivations
        d_inputs = (
            (d_inputs[:, 0] + d_inputs[::-1, 1])
            .swapaxes(0, 1)
            .reshape(EMBEDDING_DIM, -1)
        )
        n_symbols = self.embeddings.shape[1]
        d_embeddings = np.array(
            [np.bincount(symbols.ravel(), row, n_symbols) for row in d_inputs]
        )
        return loss, LstmCrf(d_embeddings, d_gates, d_outputs, d_transitions)

    def _run(self, symbols: np.ndarray, cache: list | None = None) -> np.ndarray:
        """Run the forward pass. Return [previous hidden state, input, 1] per step and direction."""
        seq_len, batch_size = symbols.shape
        states = np.empty(
            (seq_len + 1, 2, HIDDEN_DIM + EMBEDDING_DIM + 1, batch_size),
            self.gates.dtype,
        )
        states[0, :, :HIDDEN_DIM], states[:, :, -1] = 0, 1
        cell = np.zeros((2, HIDDEN_DIM, batch_size), states.dtype)
        for t in range(seq_len):
            for direction, position in enumerate((t, -1 - t)):
                self.embeddings.take(
                    symbols[position], 1, states[t, direction, HIDDEN_DIM:-1], "clip"
                )
            activations = self.gates @ states[t]
            np.tanh(activations, out=activations)
            # Gates use sigmoid(2x), which is cheaper to compute as (tanh(x) + 1) / 2.
            activations[:, : 3 * HIDDEN_DIM] += 1
            activations[:, : 3 * HIDDEN_DIM] *= 0.5
            input_gate, forget_gate, output_gate, candidate = activations.reshape(
                2, 4, HIDDEN_DIM, batch_size
            ).swapaxes(0, 1)
            prev_cell, cell = cell, forget_gate * cell
            cell += input_gate * candidate
            tanh_cell = np.tanh(cell)
            np.multiply(output_gate, tanh_cell, out=states[t + 1, :, :HIDDEN_DIM])
            if cache is not None:
                cache.append(
                    (
                        input_gate,
                        forget_gate,
                        output_gate,
                        candidate,
                        prev_cell,
                        tanh_cell,
                    )
                )
        return states

    def _back_through_time(self, d_hidden: np.ndarray, cache: list) -> np.ndarray:
        """Backpropagate through time and return the gate pre-activation gradients at each step."""
        seq_len, _, _, batch_size = d_hidden.shape
        d_preactivations = np.empty(
            (seq_len, 2, 4, HIDDEN_DIM, batch_size), d_hidden.dtype
        )
        recurrent_weights = np.ascontiguousarray(
            self.gates[:, :, :HIDDEN_DIM].swapaxes(1, 2)
        )
        d_hidden_next, d_cell = 0, 0
        for t in range(seq_len - 1, -1, -1):
            input_gate, forget_gate, output_gate, candidate, prev_cell, tanh_cell = (
                cache[t]
            )
            d_tanh_cell = (d_hidden[t] + d_hidden_next) * output_gate
            d_cell = d_cell + d_tanh_cell * (1 - tanh_cell * tanh_cell)
            d_candidate = d_cell * input_gate
            d_cell = d_cell * forget_gate
            d_preactivations[t, :, 0] = d_candidate * candidate * (2 - 2 * input_gate)
            d_preactivations[t, :, 1] = d_cell * prev_cell * (2 - 2 * forget_gate)
            d_preactivations[t, :, 2] = d_tanh_cell * tanh_cell * (2 - 2 * output_gate)
            d_preactivations[t, :, 3] = d_candidate * (1 - candidate * candidate)
            d_hidden_next = recurrent_weights @ d_preactivations[t].reshape(
                2, -1, batch_size
            )
        return d_preactivations.reshape(seq_len, 2, -1, batch_size)


def train_lstm_crf(
    symbols: np.ndarray, tags: np.ndarray, n_symbols: int, n_tags: int, steps: int
) -> LstmCrf:
    """Train on windows (one per column) with Adam, decaying the learning rate to 0 over `steps`."""
    model = LstmCrf.untrained(n_symbols, n_tags)
    rng = np.random.default_rng(0)
    params = list(vars(model).values())
    first_moments, second_moments = (
        [np.zeros_like(param) for param in params] for _ in range(2)
    )
    for step in range(1, steps + 1):
        batch = rng.integers(symbols.shape[1], size=BATCH_SIZE)
        gradients = astuple(
            model.loss_and_gradient(symbols[:, batch], tags[:, batch])[1]
        )
        norm = np.sqrt(sum((gradient**2).sum() for gradient in gradients))
        lr = LEARNING_RATE * min(1, 2 - 2 * step / steps)
        for param, m, v, gradient in zip(
            params, first_moments, second_moments, gradients
        ):
            gradient *= MAX_GRADIENT_NORM / max(norm, MAX_GRADIENT_NORM)
            m += 0.1 * (gradient - m)
            v += 0.01 * (gradient**2 - v)
            param -= lr * m / (1 - 0.9**step) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    return model


def viterbi_decode(scores: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Return the highest-scoring tag sequences using the Viterbi algorithm.

    Sequences where tag 0 always leads by more than any transition gain skip decoding and get tag 0.
    """
    relative_transitions = transitions - transitions[0, 0]
    max_gains = np.maximum(relative_transitions.max(axis=0), 0) + np.maximum(
        relative_transitions[:, 0], 0
    )
    upper_bounds = (scores[:, 1:] + max_gains[1:, None]).max(axis=1)
    to_decode = np.flatnonzero((upper_bounds >= scores[:, 0]).any(axis=0))

    path_scores = scores.take(to_decode, axis=2)
    tags = np.zeros(upper_bounds.shape, np.int8)
    for t in range(1, len(path_scores)):
        path_scores[t] += (path_scores[t - 1][:, None] + transitions[:, :, None]).max(
            axis=0
        )
    next_transitions = 0
    for t in range(len(path_scores) - 1, -1, -1):
        tags[t, to_decode] = best_tags = (path_scores[t] + next_transitions).argmax(
            axis=0
        )
        next_transitions = transitions[:, best_tags]
    return tags


def _crf_loss(
    scores: np.ndarray, transitions: np.ndarray, tags: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the mean loss and the score and transition gradients via scaled forward-backward."""
    seq_len, n_tags, batch_size = scores.shape
    scores = scores - scores.max(axis=1, keepdims=True)
    exp_scores = np.exp(scores)
    exp_transitions = np.exp(transitions)
    forward = exp_scores.copy()
    backward = np.ones_like(exp_scores)
    scales = np.empty((seq_len, 1, batch_size), scores.dtype)
    for t in range(seq_len):
        if t:
            forward[t] *= exp_transitions.T @ forward[t - 1]
        scales[t] = forward[t].sum(axis=0)
        forward[t] /= scales[t]
    exp_scores /= scales
    for t in range(seq_len - 1, 0, -1):
        backward[t - 1] = exp_transitions @ (exp_scores[t] * backward[t])

    one_hot_tags = (tags[:, None] == np.arange(n_tags)[:, None]).astype(scores.dtype)
    observed_counts = (one_hot_tags[:-1] @ one_hot_tags[1:].swapaxes(1, 2)).sum(axis=0)
    expected_counts = exp_transitions * (
        forward[:-1] @ (exp_scores * backward)[1:].swapaxes(1, 2)
    ).sum(axis=0)
    loss = (
        np.log(scales).sum()
        - (one_hot_tags * scores).sum()
        - (observed_counts * transitions).sum()
    )
    return (
        loss / batch_size,
        (forward * backward - one_hot_tags) / batch_size,
        (expected_counts - observed_counts) / batch_size,
    )
