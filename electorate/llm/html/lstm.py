"""A NumPy bidirectional LSTM for binary sequence labelling.

Sequences are concatenated into one matrix. Timestep ``t`` processes all sequences longer than ``t``
as a batch, so there is no padding or truncation and memory scales with the total number of items.
"""

from collections.abc import Iterator, Sequence
from itertools import batched

import numpy as np

_DIRECTIONS = ("forward", "backward")


class SequenceLabeller:
    """A dense layer, forward and backward LSTMs, and a logistic output layer over all three."""

    def __init__(self, num_features: int, size: int = 24, seed: int = 0) -> None:
        rng = np.random.default_rng(seed)
        shapes = {"input": (num_features, size), "output": (3 * size, 1)}
        shapes |= dict.fromkeys(_DIRECTIONS, (2 * size, 4 * size))
        self.size = size
        self.weights: dict[str, np.ndarray] = {}
        for layer, shape in shapes.items():
            self.weights[layer] = rng.normal(0, shape[0] ** -0.5, shape).astype(
                np.float32
            )
            self.weights[f"{layer}_bias"] = np.zeros(shape[1], np.float32)

    def label(self, sequences: Sequence[np.ndarray]) -> list[np.ndarray]:
        """Predict a boolean label for each row of each sequence."""
        lengths = np.array([len(sequence) for sequence in sequences])
        logits, _ = self._forward(np.concatenate(sequences), lengths, None)
        return np.split(logits > 0, np.cumsum(lengths)[:-1])

    def fit(
        self,
        examples: Sequence[tuple[np.ndarray, np.ndarray]],
        epochs: int = 5,
        batch_size: int = 32,
        learning_rate: float = 0.02,
    ) -> None:
        """Train on ``(sequence, labels)`` pairs using Adam with linear learning rate decay."""
        rng = np.random.default_rng(0)
        order = np.concatenate([rng.permutation(len(examples)) for _ in range(epochs)])
        batches = list(batched(order, batch_size))
        moment1 = dict.fromkeys(self.weights, 0)
        moment2 = dict.fromkeys(self.weights, 0)
        for step, batch in enumerate(batches, 1):
            _, grads = self.gradients([examples[index] for index in batch])
            bias_correction = (1 - 0.99**step) ** 0.5 / (1 - 0.9**step)
            step_size = (
                learning_rate * (1 - step / (len(batches) + 1)) * bias_correction
            )
            for name, grad in grads.items():
                moment1[name] = 0.9 * moment1[name] + 0.1 * grad
                moment2[name] = 0.99 * moment2[name] + 0.01 * grad**2
                self.weights[name] -= (
                    step_size * moment1[name] / (np.sqrt(moment2[name]) + 1e-6)
                )

    def gradients(
        self, examples: Sequence[tuple[np.ndarray, np.ndarray]]
    ) -> tuple[float, dict[str, np.ndarray]]:
        """Return the mean log loss and its gradients. Labels are 0, 1, or NaN if unknown."""
        inputs, labels = (
            np.concatenate(arrays) for arrays in zip(*examples, strict=True)
        )
        lengths = np.array([len(sequence) for sequence, _ in examples])
        tapes = {direction: [] for direction in _DIRECTIONS}
        logits, states = self._forward(inputs, lengths, tapes)
        is_labelled = ~np.isnan(labels)
        targets = np.nan_to_num(labels)
        loss_weights = (is_labelled / max(is_labelled.sum(), 1)).astype(logits.dtype)
        loss = float(loss_weights @ (np.logaddexp(0, logits) - targets * logits))

        grads: dict[str, np.ndarray] = {}
        d_logits = (loss_weights * (_sigmoid(logits) - targets))[:, None].astype(
            logits.dtype
        )
        grads["output"], grads["output_bias"] = states.T @ d_logits, d_logits.sum(
            axis=0
        )
        d_dense, *d_outputs = np.split(d_logits @ self.weights["output"].T, 3, axis=1)
        for direction, d_output in zip(_DIRECTIONS, d_outputs, strict=True):
            gate_input, d_preact = self._unroll(
                direction, tapes[direction], d_output, d_dense
            )
            grads[direction], grads[f"{direction}_bias"] = (
                gate_input.T @ d_preact,
                d_preact.sum(axis=0),
            )
        d_dense *= 1 - states[:, : self.size] ** 2
        grads["input"], grads["input_bias"] = inputs.T @ d_dense, d_dense.sum(axis=0)
        return loss, grads

    def _forward(
        self, inputs: np.ndarray, lengths: np.ndarray, tapes: dict[str, list] | None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the logits and output layer inputs. Record activations in ``tapes`` if given."""
        size = self.size
        dense = np.tanh(self._layer("input", inputs))
        states = [dense]
        for direction in _DIRECTIONS:
            states.append(np.empty_like(dense))
            hidden = cell = np.zeros((len(lengths), size), dense.dtype)
            for rows in _iter_timestep_indices(lengths, direction):
                gate_input = np.hstack([dense[rows], hidden[: len(rows)]])
                prev_cell = cell[: len(rows)]
                preact = self._layer(direction, gate_input)
                candidate = np.tanh(preact[:, :size])
                gates = _sigmoid(preact[:, size:])
                cell = gates[:, :size] * candidate + gates[:, size:-size] * prev_cell
                tanh_cell = np.tanh(cell)
                states[-1][rows] = hidden = gates[:, -size:] * tanh_cell
                if tapes:
                    tapes[direction].append(
                        (rows, gate_input, prev_cell, candidate, gates, tanh_cell)
                    )
        concat_states = np.hstack(states)
        return self._layer("output", concat_states)[:, 0], concat_states

    def _unroll(
        self, direction: str, tape: list, d_output: np.ndarray, d_dense: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Backpropagate through time and return the gate inputs and pre-activation gradients.

        Gradients for the dense layer's output are accumulated into ``d_dense`` in place.
        """
        size, gate_inputs, d_preacts = self.size, [], []
        d_hidden_next, d_cell_next = np.zeros(
            (2, len(tape[0][0]), size), d_output.dtype
        )
        for rows, gate_input, prev_cell, candidate, gates, tanh_cell in reversed(tape):
            num_active = len(rows)
            d_hidden = d_output[rows] + d_hidden_next[:num_active]
            d_cell = (
                d_hidden * gates[:, -size:] * (1 - tanh_cell**2)
                + d_cell_next[:num_active]
            )
            d_gates = np.hstack(
                [d_cell * candidate, d_cell * prev_cell, d_hidden * tanh_cell]
            )
            d_candidate = d_cell * gates[:, :size] * (1 - candidate**2)
            d_preact = np.hstack([d_candidate, d_gates * gates * (1 - gates)])
            d_gate_input = d_preact @ self.weights[direction].T
            d_dense[rows] += d_gate_input[:, :size]
            d_hidden_next[:num_active] = d_gate_input[:, size:]
            d_cell_next[:num_active] = d_cell * gates[:, size:-size]
            gate_inputs.append(gate_input)
            d_preacts.append(d_preact)
        return np.concatenate(gate_inputs), np.concatenate(d_preacts)

    def _layer(self, name: str, inputs: np.ndarray) -> np.ndarray:
        return inputs @ self.weights[name] + self.weights[f"{name}_bias"]


def _iter_timestep_indices(lengths: np.ndarray, direction: str) -> Iterator[np.ndarray]:
    """Yield row indices per timestep, longest sequence first so finished ones drop off the end."""
    order = np.argsort(-lengths, kind="stable")
    ends = np.cumsum(lengths)[order]
    lengths = lengths[order]
    starts, stride = (ends - lengths, 1) if direction == "forward" else (ends - 1, -1)
    for step, num_active in enumerate(
        np.searchsorted(-lengths, -np.arange(lengths[0]))
    ):
        yield starts[:num_active] + stride * step


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)
