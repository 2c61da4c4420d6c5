"""A bidirectional LSTM that computes per-tag scores for every character in a window.

Arrays are laid out as [time, direction, unit, window], so that each step is one small matrix
product and a few passes over contiguous memory. The gate order is input, forget, output, candidate.
"""

from collections.abc import Callable

import numpy as np

Weights = dict[str, np.ndarray]

# Keep gates above zero, or cell states would decay into subnormal floats, which are much slower.
_LEAK = 1e-6


def initial_weights(
    num_symbols: int,
    num_tags: int,
    embedding_size: int,
    hidden_size: int,
    rng: np.random.Generator,
) -> Weights:
    input_size = hidden_size + embedding_size + 1
    gate_weights = rng.normal(0, input_size**-0.5, (2, 4 * hidden_size, input_size))
    # Initialise the forget gate biases for memory timescales of 2 to 20 characters.
    gate_weights[:, hidden_size : 2 * hidden_size, -1] = np.linspace(0, 3, hidden_size)
    weights = {
        "embedding": rng.normal(0, 1, (num_symbols, embedding_size)),
        "gates": gate_weights,
        "output": rng.normal(0, hidden_size**-0.5, (2, num_tags, hidden_size)),
        "bias": np.zeros((num_tags, 1)),
    }
    return {name: values.astype(np.float32) for name, values in weights.items()}


def compute_scores(weights: Weights, symbols: np.ndarray) -> np.ndarray:
    """Return scores [time, tag, window] for symbols [time, window], storing only the current state."""
    hidden_size, (seq_len, num_windows) = weights["output"].shape[2], symbols.shape
    embedded = weights["embedding"].take(symbols, axis=0)
    scores = np.tile(weights["bias"], (seq_len, 1, num_windows))
    for direction, timesteps in enumerate((range(seq_len), reversed(range(seq_len)))):
        gate_weights = _scale_gates_for_tanh(weights["gates"][direction])
        output_weights = weights["output"][direction]
        inputs = np.zeros((gate_weights.shape[1], num_windows), np.float32)
        inputs[-1] = 1
        hidden_state = inputs[:hidden_size]
        cell_state = np.zeros((hidden_size, num_windows), np.float32)
        for t in timesteps:
            inputs[hidden_size:-1] = embedded[t].T
            _forward_step(gate_weights @ inputs, cell_state, hidden_state)
            scores[t] += output_weights @ hidden_state
    return scores


def compute_scores_with_gradient(
    weights: Weights, symbols: np.ndarray
) -> tuple[np.ndarray, Callable[[np.ndarray], Weights]]:
    """Return the scores and a backward function that maps score gradients to weight gradients."""
    hidden_size, (seq_len, num_windows) = weights["output"].shape[2], symbols.shape
    bidirectional_symbols = np.stack([symbols, symbols[::-1]], axis=1)
    gate_weights = _scale_gates_for_tanh(weights["gates"])
    inputs = np.zeros(
        (seq_len + 1, 2, gate_weights.shape[2], num_windows), gate_weights.dtype
    )
    inputs[:-1, :, hidden_size:-1] = weights["embedding"][
        bidirectional_symbols
    ].swapaxes(2, 3)
    inputs[:, :, -1] = 1
    activations = np.empty(
        (seq_len, 2, 4 * hidden_size, num_windows), gate_weights.dtype
    )
    cell_states = np.zeros(
        (seq_len + 1, 2, hidden_size, num_windows), gate_weights.dtype
    )
    hidden_states = inputs[1:, :, :hidden_size]
    for t in range(seq_len):
        cell_states[t + 1] = cell_states[t]
        _forward_step(
            np.matmul(gate_weights, inputs[t], out=activations[t]),
            cell_states[t + 1],
            hidden_states[t],
        )
    outputs = weights["output"] @ hidden_states

    def backward(grad_scores: np.ndarray) -> Weights:
        grad_outputs = np.stack([grad_scores, grad_scores[::-1]], axis=1)
        grad_states = weights["output"].mT @ grad_outputs
        grad_gates = _backprop_through_time(
            weights["gates"][:, :, :hidden_size], activations, cell_states, grad_states
        )
        grad_embedded = (
            weights["gates"][:, :, hidden_size:-1].mT @ grad_gates
        ).transpose(2, 0, 1, 3)
        num_symbols = len(weights["embedding"])
        grad_per_symbol = [
            np.bincount(bidirectional_symbols.ravel(), grad.ravel(), num_symbols)
            for grad in grad_embedded
        ]
        return {
            "embedding": np.stack(grad_per_symbol, axis=1),
            "gates": (grad_gates @ inputs[:-1].mT).sum(axis=0),
            "output": (grad_outputs @ hidden_states.mT).sum(axis=0),
            "bias": grad_scores.sum(axis=(0, 2))[:, None],
        }

    return outputs[:, 0] + outputs[::-1, 1] + weights["bias"], backward


def _scale_gates_for_tanh(gate_weights: np.ndarray) -> np.ndarray:
    """Halve the weights of the three sigmoid gates, so that one tanh call activates all four."""
    scaled = gate_weights.copy()
    scaled[..., : 3 * gate_weights.shape[-2] // 4, :] /= 2
    return scaled


def _forward_step(
    gates: np.ndarray, cell_state: np.ndarray, hidden_state: np.ndarray
) -> None:
    """Run one LSTM step in place: activate the gates, then update the cell and hidden states."""
    hidden_size = cell_state.shape[-2]
    np.tanh(gates, out=gates)
    sigmoid_gates = gates[..., : 3 * hidden_size, :]
    sigmoid_gates *= 0.5 - _LEAK
    sigmoid_gates += 0.5
    input_gate, forget_gate, output_gate, candidate = (
        gates[..., i * hidden_size : (i + 1) * hidden_size, :] for i in range(4)
    )
    cell_state *= forget_gate
    cell_state += np.multiply(input_gate, candidate, out=hidden_state)
    np.tanh(cell_state, out=hidden_state)
    hidden_state *= output_gate


def _backprop_through_time(
    recurrent_weights: np.ndarray,
    activations: np.ndarray,
    cell_states: np.ndarray,
    grad_states: np.ndarray,
) -> np.ndarray:
    """Return the gradient with respect to each gate's pre-activation at each timestep."""
    input_gate, forget_gate, output_gate, candidate = np.split(activations, 4, axis=2)
    cell_tanh = np.tanh(cell_states[1:])
    dstate_dcell = output_gate * (1 - cell_tanh**2)
    local_derivatives = [
        candidate * input_gate * (1 - input_gate),
        cell_states[:-1] * forget_gate * (1 - forget_gate),
        cell_tanh * output_gate * (1 - output_gate),
        input_gate * (1 - candidate**2),
    ]
    grad_gates = np.concatenate(local_derivatives, axis=2)
    grad_recurrent = grad_cell = np.zeros_like(cell_states[0])
    for t in reversed(range(len(activations))):
        grad_state = grad_states[t] + grad_recurrent
        grad_cell = grad_cell + grad_state * dstate_dcell[t]
        grad_gates[t] *= np.concatenate(
            [grad_cell, grad_cell, grad_state, grad_cell], axis=1
        )
        grad_recurrent = recurrent_weights.mT @ grad_gates[t]
        grad_cell = grad_cell * forget_gate[t]
    return grad_gates
