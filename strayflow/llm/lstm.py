"""A small bidirectional LSTM that gives each item of a sequence a yes-or-no label, in NumPy."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from strayflow.llm.vectorized import lengths_to_offsets, lengths_to_segment_ids, ranges

Parameters = dict[str, np.ndarray]
_DIRECTIONS = ("forward", "backward")
_BATCH_SEQUENCES = 32
_LEARNING_RATE, _WEIGHT_DECAY = 0.01, 0.1
_ADAM_BETAS = 0.9, 0.99


def init_parameters(
    inputs: int, embedding: int, hidden: int, random: np.random.Generator
) -> Parameters:
    """Each matrix has its bias as a last row."""
    shapes = {
        "embed": (inputs + 1, embedding),
        "output": (embedding + 2 * hidden + 1, 1),
    }
    for direction in _DIRECTIONS:
        shapes |= {
            f"{direction}_input": (embedding + 1, 4 * hidden),
            f"{direction}_state": (hidden, 4 * hidden),
        }
    return {
        name: random.normal(0, shape[0] ** -0.5, shape).astype(np.float32)
        for name, shape in shapes.items()
    }


class BiLstmPass:
    """One run over sequences of the given ``lengths``, whose items are the consecutive rows of ``features``."""

    def __init__(
        self, parameters: Parameters, features: np.ndarray, lengths: np.ndarray
    ) -> None:
        self._parameters = parameters
        self._features = features
        self._embedded = np.tanh(_affine(features, parameters["embed"]))
        self._sweeps = {
            direction: _DirectionalPass(
                _affine(self._embedded, parameters[f"{direction}_input"]),
                parameters[f"{direction}_state"],
                lengths,
                backward=direction == "backward",
            )
            for direction in _DIRECTIONS
        }
        self._context = np.hstack(
            [self._embedded, *(sweep.outputs for sweep in self._sweeps.values())]
        )
        self.logits = _affine(self._context, parameters["output"])[:, 0]

    def gradients(self, labels: np.ndarray) -> Parameters:
        """Of the mean cross-entropy."""
        on_logits = ((_sigmoid(self.logits) - labels) / len(labels))[:, None]
        found = {"output": _affine_gradient(self._context, on_logits)}
        on_context = on_logits @ self._parameters["output"][:-1].T
        on_embedded, on_states = np.hsplit(on_context, [self._embedded.shape[1]])
        for (direction, sweep), on_outputs in zip(
            self._sweeps.items(), np.hsplit(on_states, 2)
        ):
            on_gates, found[f"{direction}_state"] = sweep.backpropagate(on_outputs)
            found[f"{direction}_input"] = _affine_gradient(self._embedded, on_gates)
            on_embedded = (
                on_embedded + on_gates @ self._parameters[f"{direction}_input"][:-1].T
            )
        return found | {
            "embed": _affine_gradient(
                self._features, on_embedded * (1 - self._embedded**2)
            )
        }


class _DirectionalPass:
    """One direction. Rows are arranged by time step, longest sequence first, so that no step needs padding."""

    def __init__(
        self,
        inputs: np.ndarray,
        recurrent: np.ndarray,
        lengths: np.ndarray,
        backward: bool,
    ) -> None:
        length = lengths[lengths_to_segment_ids(lengths)]
        time = ranges(0, lengths)
        time = length - 1 - time if backward else time
        self._order = np.lexsort((-length, time))
        self._recurrent = recurrent
        self._original = np.argsort(self._order)
        bounds = lengths_to_offsets(np.bincount(time)).tolist()
        self._steps = [slice(start, stop) for start, stop in zip(bounds, bounds[1:])]

        size = len(recurrent)
        self._gates = inputs[self._order]
        self._cells, self._states = np.zeros((2, len(inputs), size), inputs.dtype)
        for now, before in self._with_previous():
            gates = self._gates[now]
            if before:
                gates += self._states[before] @ recurrent
            gates[:, :-size], gates[:, -size:] = _sigmoid(gates[:, :-size]), np.tanh(
                gates[:, -size:]
            )
            admit, keep, emit, proposal = self._split(gates)
            self._cells[now] = admit * proposal + (
                keep * self._cells[before] if before else 0
            )
            self._states[now] = emit * np.tanh(self._cells[now])
        self.outputs = self._states[self._original]

    def _with_previous(self) -> list[tuple[slice, slice | None]]:
        """Each step's rows, and those of the same sequences one step earlier."""
        pairs = zip(self._steps, [None, *self._steps])
        return [
            (now, before and slice(before.start, before.start + now.stop - now.start))
            for now, before in pairs
        ]

    def _split(self, gates: np.ndarray) -> np.ndarray:
        return gates.reshape(len(gates), 4, -1).swapaxes(0, 1)

    def backpropagate(self, on_outputs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The gradients on the inputs and on the recurrent weights."""
        on_states = on_outputs[self._order]
        on_cells = np.zeros_like(self._cells)
        on_gates = np.zeros_like(self._gates)
        on_recurrent = np.zeros_like(self._recurrent)
        for now, before in reversed(self._with_previous()):
            admit, keep, emit, proposal = self._split(self._gates[now])
            on_admit, on_keep, on_emit, on_proposal = self._split(on_gates[now])
            squashed = np.tanh(self._cells[now])
            on_cell = on_cells[now] + on_states[now] * emit * (1 - squashed**2)
            on_admit[:] = on_cell * proposal * admit * (1 - admit)
            on_emit[:] = on_states[now] * squashed * emit * (1 - emit)
            on_proposal[:] = on_cell * admit * (1 - proposal**2)
            if before:
                on_keep[:] = on_cell * self._cells[before] * keep * (1 - keep)
                on_cells[before] = on_cell * keep
                on_states[before] += on_gates[now] @ self._recurrent.T
                on_recurrent += self._states[before].T @ on_gates[now]
        return on_gates[self._original], on_recurrent


def train(
    examples: Sequence[tuple[np.ndarray, np.ndarray]],
    epochs: int,
    seed: int,
    embedding: int = 32,
    hidden: int = 16,
) -> Parameters:
    """Fit to ``(features, labels)`` sequences by Adam, with a learning rate that falls to nothing."""
    random = np.random.default_rng(seed)
    parameters = init_parameters(examples[0][0].shape[1], embedding, hidden, random)
    parts = -(-len(examples) // _BATCH_SEQUENCES)
    batches = [
        batch
        for _ in range(epochs)
        for batch in np.array_split(random.permutation(len(examples)), parts)
    ]
    moments = {
        name: np.zeros((2, *values.shape), np.float32)
        for name, values in parameters.items()
    }
    for step, batch in enumerate(batches, start=1):
        features, labels = zip(*(examples[number] for number in batch))
        run = BiLstmPass(
            parameters,
            np.concatenate(features, dtype=np.float32),
            np.array([len(each) for each in labels]),
        )
        rate = _LEARNING_RATE * (1 - (step - 1) / len(batches))
        for name, gradient in run.gradients(np.concatenate(labels)).items():
            for moment, memory, power in zip(
                moments[name], _ADAM_BETAS, (gradient, gradient**2)
            ):
                moment += (power - moment) * ((1 - memory) / (1 - memory**step))
            mean, square = moments[name]
            parameters[name] -= rate * (
                mean / (np.sqrt(square) + 1e-6) + _WEIGHT_DECAY * parameters[name]
            )
    return parameters


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def _affine(rows: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    return rows @ matrix[:-1] + matrix[-1]


def _affine_gradient(rows: np.ndarray, on_results: np.ndarray) -> np.ndarray:
    return np.vstack([rows.T @ on_results, on_results.sum(axis=0)])
