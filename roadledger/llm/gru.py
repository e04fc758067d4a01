"""A bidirectional GRU that labels every position of a symbol sequence.

The cell follows Cho et al. (2014). Computation is vectorised over both directions and over a batch
of sequences, each as an extra array axis. Gates are ordered update, reset, new (candidate state).
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np


class _TimeStep(NamedTuple):
    """One step's three ``gates``, their recurrent projections (``recalled``) and new ``state``."""

    gates: np.ndarray
    recalled: np.ndarray
    state: np.ndarray


class BiGru(NamedTuple):
    """Bidirectional GRU weights, with the following axes.

    * ``inputs``: gate, symbol (forward direction, then backward), hidden unit
    * ``recurrent``: gate, direction, previous hidden unit, next hidden unit
    * ``readout``: direction, label, hidden unit
    * ``bias``: label, and a singleton axis that broadcasts over the batch
    """

    inputs: np.ndarray
    recurrent: np.ndarray
    readout: np.ndarray
    bias: np.ndarray

    @classmethod
    def untrained(
        cls, vocab_size: int, units: int, num_labels: int, rng: np.random.Generator
    ) -> "BiGru":
        """Initialise small random weights, biasing the update gates to a range of time scales."""
        inputs = rng.normal(0, 0.3, (3, 2 * vocab_size, units))
        inputs[0] += np.linspace(-0.5, 1.5, units)
        recurrent = rng.normal(0, 0.5 / units**0.5, (3, 2, units, units))
        readout = rng.normal(0, 0.5 / units**0.5, (2, num_labels, units))
        weights = inputs, recurrent, readout, np.zeros((num_labels, 1))
        return cls(*(array.astype(np.float32) for array in weights))

    def probabilities(self, symbols: np.ndarray) -> np.ndarray:
        """Map ``symbols`` of shape (position, batch) to probabilities (position, label, batch)."""
        steps = self._steps(self._both_ways(symbols))
        return self._softmax(np.array([self.readout @ step.state.mT for step in steps]))

    def gradients(
        self, symbols: np.ndarray, labels: np.ndarray, weights: np.ndarray
    ) -> "BiGru":
        """Compute the gradient of the cross-entropy loss by backpropagation through time.

        ``labels`` has shape (batch,) and ``weights`` has shape (position, batch).
        """
        input_ids = self._both_ways(symbols)
        gates, hidden_proj, states = map(np.array, zip(*self._steps(input_ids)))
        prev_states = np.concatenate([np.zeros_like(states[:1]), states[:-1]])

        d_logits = self._softmax(self.readout @ states.mT)
        d_logits[:, labels, np.arange(len(labels))] -= 1
        d_logits *= weights[:, None]
        d_direction_logits = np.stack([d_logits, d_logits[::-1]], axis=1)
        d_outputs = d_direction_logits.mT @ self.readout

        # Derivatives of the new state with respect to each gate's input and recurrent projections.
        update, reset, candidate = gates.swapaxes(0, 1)
        d_candidate = (1 - update) * (1 - candidate * candidate)
        d_update = (prev_states - candidate) * 2 * update * (1 - update)
        d_reset = d_candidate * hidden_proj[:, 2] * 2 * reset * (1 - reset)
        d_inputs = np.stack([d_update, d_reset, d_candidate], axis=1)
        d_hidden_proj = np.stack([d_update, d_reset, d_candidate * reset], axis=1)
        d_state = np.zeros_like(states[0])
        for t in reversed(range(len(input_ids))):
            d_state += d_outputs[t]
            d_inputs[t] *= d_state
            d_hidden_proj[t] *= d_state
            d_state = d_state * update[t] + (d_hidden_proj[t] @ self.recurrent.mT).sum(
                axis=0
            )

        flat_indices = (
            np.arange(self.inputs.size)
            .reshape(self.inputs.shape)[:, input_ids]
            .swapaxes(0, 1)
        )
        d_input_weights = np.bincount(
            flat_indices.ravel(), d_inputs.ravel(), self.inputs.size
        )
        return BiGru(
            d_input_weights.reshape(self.inputs.shape),
            (prev_states[:, None].mT @ d_hidden_proj).sum(axis=0),
            (d_direction_logits @ states).sum(axis=0),
            d_logits.sum(axis=(0, 2))[:, None],
        )

    def _both_ways(self, symbols: np.ndarray) -> np.ndarray:
        """Return each direction's row indices into ``inputs``, shaped (step, direction, batch)."""
        symbols = symbols.astype(np.intp, order="C")
        return np.stack([symbols, symbols[::-1] + self.inputs.shape[1] // 2], axis=1)

    def _steps(self, input_ids: np.ndarray) -> Iterator[_TimeStep]:
        state = np.zeros(
            (*input_ids.shape[1:], self.inputs.shape[2]), self.inputs.dtype
        )
        for step_ids in input_ids:
            gates = self.inputs.take(step_ids, axis=1)
            hidden_proj = state @ self.recurrent
            sigmoid_gates, (update, reset, candidate) = gates[:2], gates
            # (1 + tanh x) / 2 is the logistic function of 2x, and much quicker to compute.
            sigmoid_gates += hidden_proj[:2]
            np.tanh(sigmoid_gates, out=sigmoid_gates)
            sigmoid_gates *= 0.5
            sigmoid_gates += 0.5
            candidate += reset * hidden_proj[2]
            np.tanh(candidate, out=candidate)
            state = state - candidate
            state *= update
            state += candidate
            yield _TimeStep(gates, hidden_proj, state)

    def _softmax(self, direction_logits: np.ndarray) -> np.ndarray:
        """Combine logits of shape (step, direction, label, batch) into label probabilities."""
        scores = direction_logits[:, 0] + direction_logits[::-1, 1] + self.bias
        scores -= scores.max(axis=1, keepdims=True)
        np.exp(scores, out=scores)
        scores /= scores.sum(axis=1, keepdims=True)
        return scores
