"""A bidirectional LSTM in NumPy that predicts a probability for each element of a sequence.

Sequences are concatenated without padding and processed together, sorted by descending length. Each
time step is one matrix product over the sequences still active, batched across both directions.
"""

from collections.abc import Iterator

import numpy as np

from velolake.llm.learning import sigmoid

Weights = dict[str, np.ndarray]

_DIRECTION_INDICES = np.array([[0], [1]])


def init_weights(
    input_size: int, hidden_size: int, rng: np.random.Generator
) -> Weights:
    def sample_normal(scale: float, *shape: int) -> np.ndarray:
        return rng.normal(0, scale, shape).astype(np.float32)

    # Gate order is input, forget, output, candidate. A bias of 1 starts the forget gate open.
    gate_bias = np.tile(np.repeat(np.float32([0, 1, 0, 0]), hidden_size), (2, 1, 1))
    return {
        "embed": sample_normal(0.05, input_size, hidden_size),
        "from_input": sample_normal(hidden_size**-0.5, 2, hidden_size, 4 * hidden_size),
        "from_state": sample_normal(hidden_size**-0.5, 2, hidden_size, 4 * hidden_size),
        "gate_bias": gate_bias,
        "read_states": sample_normal(hidden_size**-0.5, 2, hidden_size, 1),
        "read_input": sample_normal(hidden_size**-0.5, hidden_size),
    }


def _time_steps(bounds: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the input indices for each time step, as a forward row and a backward row."""
    lengths = np.diff(bounds)
    longest_first = np.argsort(-lengths, kind="stable")
    endpoints = np.stack([bounds[:-1], bounds[1:] - 1])[:, longest_first]
    active_counts = np.searchsorted(
        -lengths[longest_first], -np.arange(lengths.max(initial=0))
    )
    for step, count in enumerate(active_counts):
        yield endpoints[:, :count] + [[step], [-step]]


def _forward(
    weights: Weights, inputs: np.ndarray, bounds: np.ndarray, tape: list | None = None
):
    embedded = np.tanh(inputs @ weights["embed"])
    hidden_size = embedded.shape[1]
    states = np.empty((2, *embedded.shape), embedded.dtype)
    state = cell = np.zeros((2, len(bounds) - 1, hidden_size), embedded.dtype)
    for rows in _time_steps(bounds):
        prev_state = state[:, : rows.shape[1]]
        prev_cell = cell[:, : rows.shape[1]]
        preacts = (
            embedded[rows] @ weights["from_input"] + prev_state @ weights["from_state"]
        )
        preacts += weights["gate_bias"]
        gates = sigmoid(preacts[..., :-hidden_size])
        candidate = np.tanh(preacts[..., -hidden_size:])
        cell = (
            gates[..., :hidden_size] * candidate
            + gates[..., hidden_size:-hidden_size] * prev_cell
        )
        cell_tanh = np.tanh(cell)
        state = states[_DIRECTION_INDICES, rows] = gates[..., -hidden_size:] * cell_tanh
        if tape is not None:
            tape.append((rows, prev_state, prev_cell, gates, candidate, cell_tanh))
    logits = (states @ weights["read_states"]).sum(axis=(0, 2)) + embedded @ weights[
        "read_input"
    ]
    return sigmoid(logits), embedded, states


def predict(weights: Weights, inputs: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Predict a probability for each row of `inputs`, using its whole sequence as context."""
    return _forward(weights, inputs, bounds)[0]


def compute_gradients(
    weights: Weights, inputs: np.ndarray, bounds: np.ndarray, labels: np.ndarray
) -> Weights:
    """Compute the gradients of the mean log loss using backpropagation through time."""
    tape = []
    predicted, embedded, states = _forward(weights, inputs, bounds, tape)
    hidden_size = embedded.shape[1]
    d_logits = ((predicted - labels) / len(labels)).astype(embedded.dtype)[:, None]
    d_states = d_logits * weights["read_states"].mT
    d_preacts = np.empty((2, len(inputs), 4 * hidden_size), embedded.dtype)
    prev_states = np.empty_like(states)
    d_state_next, d_cell_next = np.zeros(
        (2, 2, len(bounds) - 1, hidden_size), embedded.dtype
    )
    for rows, prev_state, prev_cell, gates, candidate, cell_tanh in reversed(tape):
        active = slice(None), slice(rows.shape[1])
        d_state = d_states[_DIRECTION_INDICES, rows] + d_state_next[active]
        d_cell = (
            d_state * gates[..., -hidden_size:] * (1 - cell_tanh**2)
            + d_cell_next[active]
        )
        d_gates = np.dstack(
            [d_cell * candidate, d_cell * prev_cell, d_state * cell_tanh]
        )
        d_candidate = d_cell * gates[..., :hidden_size] * (1 - candidate**2)
        d_step_preacts = np.dstack([d_gates * gates * (1 - gates), d_candidate])
        d_preacts[_DIRECTION_INDICES, rows], prev_states[_DIRECTION_INDICES, rows] = (
            d_step_preacts,
            prev_state,
        )
        d_state_next[active] = d_step_preacts @ weights["from_state"].mT
        d_cell_next[active] = d_cell * gates[..., hidden_size:-hidden_size]
    d_embedded = (d_preacts @ weights["from_input"].mT).sum(
        axis=0
    ) + d_logits * weights["read_input"]
    return {
        "embed": inputs.T @ (d_embedded * (1 - embedded**2)),
        "from_input": embedded.T @ d_preacts,
        "from_state": prev_states.mT @ d_preacts,
        "gate_bias": d_preacts.sum(axis=1, keepdims=True),
        "read_states": states.mT @ d_logits,
        "read_input": embedded.T @ d_logits[:, 0],
    }
