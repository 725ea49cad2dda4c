"""A bidirectional LSTM in NumPy that outputs one logit per sequence element."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

from flightlens.llm.batches import lengths_to_offsets

_DIRECTIONS = np.arange(2)[:, None]


class _TimeStep(NamedTuple):
    """Activations for one time step, covering both directions of all active sequences."""

    items: tuple[np.ndarray, np.ndarray]
    hidden_before: np.ndarray
    cell_before: np.ndarray
    gates: np.ndarray
    squashed_cell: np.ndarray
    hidden: np.ndarray


class BiLstm(NamedTuple):
    """Model weights. Input sequences are concatenated, so no padding is needed."""

    input_weights: np.ndarray
    recurrent_weights: np.ndarray
    gate_bias: np.ndarray
    output_weights: np.ndarray

    @classmethod
    def untrained(
        cls,
        input_size: int,
        units: int,
        rng: np.random.Generator,
        dtype: type = np.float32,
    ) -> "BiLstm":
        """Initialize a network with random gate weights and zero output weights, so every logit is 0."""
        weights = [
            rng.normal(0, size**-0.5, (2, size, 4 * units))
            for size in (input_size, units)
        ]
        return cls(
            *(
                param.astype(dtype)
                for param in (
                    *weights,
                    np.zeros((2, 1, 4 * units)),
                    np.zeros((2, units, 1)),
                )
            )
        )

    def logits(self, inputs: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Compute a logit for each element from its full left and right context in the sequence."""
        return self._read_out(self._steps(inputs, lengths), len(inputs))

    def gradients(
        self, inputs: np.ndarray, lengths: np.ndarray, labels: np.ndarray
    ) -> "BiLstm":
        """Compute mean log loss gradients by backpropagation through time. NaN labels contribute no loss."""
        steps = list(self._steps(inputs, lengths))
        d_logits = np.nan_to_num(
            _sigmoid(self._read_out(steps, len(inputs))) - labels
        ).astype(inputs.dtype) / len(inputs)
        d_projected = np.zeros((2, len(inputs), self.gate_bias.shape[2]), inputs.dtype)
        d_recurrent = np.zeros_like(self.recurrent_weights)
        d_output = np.zeros_like(self.output_weights)
        d_hidden_next, d_cell_next = np.zeros(
            (2, 2, len(lengths), d_output.shape[1]), inputs.dtype
        )
        for step in reversed(steps):
            num_active = step.hidden.shape[1]
            d_logit = d_logits[step.items[1]][..., None]
            input_gate, forget_gate, output_gate, candidate = np.split(
                step.gates, 4, axis=2
            )
            d_hidden = d_logit * self.output_weights.mT + d_hidden_next[:, :num_active]
            d_cell = (
                d_hidden * output_gate * (1 - step.squashed_cell**2)
                + d_cell_next[:, :num_active]
            )
            gate_grads = [
                d_cell * candidate * input_gate * (1 - input_gate),
                d_cell * step.cell_before * forget_gate * (1 - forget_gate),
                d_hidden * step.squashed_cell * output_gate * (1 - output_gate),
                d_cell * input_gate * (1 - candidate**2),
            ]
            d_projected[step.items] = d_gates = np.concatenate(gate_grads, axis=2)
            d_recurrent += step.hidden_before.mT @ d_gates
            d_output += step.hidden.mT @ d_logit
            d_hidden_next[:, :num_active], d_cell_next[:, :num_active] = (
                d_gates @ self.recurrent_weights.mT,
                d_cell * forget_gate,
            )
        return BiLstm(
            inputs.T @ d_projected,
            d_recurrent,
            d_projected.sum(axis=1, keepdims=True),
            d_output,
        )

    def fit(
        self,
        batches: Iterable[tuple[np.ndarray, np.ndarray, np.ndarray]],
        rate: float = 0.01,
    ) -> None:
        """Update the weights in place with one Adam step per ``(inputs, lengths, labels)`` batch."""
        first_moments, second_moments = (
            [np.zeros_like(param) for param in self] for _ in range(2)
        )
        for step, batch in enumerate(batches, start=1):
            for param, gradient, m, v in zip(
                self, self.gradients(*batch), first_moments, second_moments
            ):
                m += 0.1 * (gradient - m)
                v += 0.01 * (gradient**2 - v)
                param -= (
                    rate * m / (1 - 0.9**step) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
                )

    def _steps(self, inputs: np.ndarray, lengths: np.ndarray) -> Iterator[_TimeStep]:
        units = self.output_weights.shape[1]
        longest_first = np.argsort(-lengths)
        starts = lengths_to_offsets(lengths)[longest_first]
        lengths = lengths[longest_first]
        projected = inputs @ self.input_weights + self.gate_bias
        hidden = cell = np.zeros((2, len(lengths), units), inputs.dtype)
        for t in range(lengths.max(initial=0)):
            num_active = np.count_nonzero(lengths > t)
            index = _DIRECTIONS, np.stack(
                [
                    starts[:num_active] + t,
                    starts[:num_active] + lengths[:num_active] - 1 - t,
                ]
            )
            hidden_before = hidden[:, :num_active]
            cell_before = cell[:, :num_active]
            gates = projected[index] + hidden_before @ self.recurrent_weights
            gates = np.concatenate(
                [_sigmoid(gates[..., :-units]), np.tanh(gates[..., -units:])], axis=2
            )
            input_gate, forget_gate, output_gate, candidate = np.split(gates, 4, axis=2)
            cell = forget_gate * cell_before + input_gate * candidate
            tanh_cell = np.tanh(cell)
            hidden = output_gate * tanh_cell
            yield _TimeStep(index, hidden_before, cell_before, gates, tanh_cell, hidden)

    def _read_out(self, steps: Iterable[_TimeStep], num_inputs: int) -> np.ndarray:
        logits_by_direction = np.zeros((2, num_inputs), self.output_weights.dtype)
        for step in steps:
            logits_by_direction[step.items] = (step.hidden @ self.output_weights)[
                ..., 0
            ]
        return logits_by_direction.sum(axis=0)


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2
