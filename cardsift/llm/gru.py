"""A bidirectional GRU that classifies each byte of a window, and its training loop.

Windows are the columns of a (time, window) byte array. Both directions are computed in the same vectorized
operations. The axis order is (gate, direction, window, unit), and the gate order is update, reset, candidate.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

_REVERSE_DIRECTION_OFFSET = np.int16(256)
_MAX_GRADIENT_NORM = 1.0
_ADAM_DECAY = 0.9
_ADAM_SQUARE_DECAY = 0.99
_ADAM_EPSILON = 1e-8


class Network(NamedTuple):
    """GRU weights. Bytes are one-hot, so input weights and gate biases are folded into one table row per byte."""

    inputs: np.ndarray
    recurrent: np.ndarray
    readout: np.ndarray
    bias: np.ndarray


def init_network(n_units: int, n_labels: int, rng: np.random.Generator) -> Network:
    """Initialize the weights, biasing the update gates toward the previous state to retain long-range context."""
    inputs = rng.normal(0, 0.3, (3, 2 * 256, n_units))
    inputs[0] += 1.5
    recurrent = rng.normal(0, n_units**-0.5, (3, 2, n_units, n_units))
    readout = rng.normal(0, n_units**-0.5, (2, n_labels, n_units))
    return Network(
        *(
            param.astype(np.float32)
            for param in (inputs, recurrent, readout, np.zeros((n_labels, 1)))
        )
    )


def _input_table_indices(windows: np.ndarray) -> np.ndarray:
    """Return the input table row index for each time step and direction."""
    return np.stack(
        [windows, windows[::-1].astype(np.int16) + _REVERSE_DIRECTION_OFFSET], axis=1
    )


def _step(
    network: Network, indices: np.ndarray, state: np.ndarray, out: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Write the next hidden state to ``out``; return the gate activations and the candidate's recurrent input."""
    gates = network.inputs.take(indices, axis=1)
    hidden_proj = state @ network.recurrent
    update, reset, candidate = gates
    # Compute the sigmoid as (1 + tanh(x / 2)) / 2 to avoid overflow; the inner 1/2 is folded into the weights.
    sigmoid_gates = gates[:2]
    sigmoid_gates += hidden_proj[:2]
    np.tanh(sigmoid_gates, out=sigmoid_gates)
    sigmoid_gates *= 0.5
    sigmoid_gates += 0.5
    candidate += np.multiply(reset, hidden_proj[2], out=out)
    np.tanh(candidate, out=candidate)
    np.subtract(state, candidate, out=out)
    out *= update
    out += candidate
    return gates, hidden_proj[2]


def _init_hidden_states(network: Network, windows: np.ndarray) -> np.ndarray:
    n_steps, n_windows = windows.shape
    states = np.empty(
        (n_steps + 1, 2, n_windows, network.inputs.shape[-1]), network.inputs.dtype
    )
    states[0] = 0
    return states


def _softmax_readout(network: Network, states: np.ndarray) -> np.ndarray:
    direction_logits = network.readout @ states[1:].swapaxes(2, 3)
    logits = direction_logits[:, 0] + direction_logits[::-1, 1] + network.bias
    logits -= logits.max(axis=1, keepdims=True)
    np.exp(logits, out=logits)
    logits /= logits.sum(axis=1, keepdims=True)
    return logits


def predict_position_probabilities(network: Network, windows: np.ndarray) -> np.ndarray:
    """Return per-byte label probabilities as a (time, label, window) array."""
    states = _init_hidden_states(network, windows)
    for t, indices in enumerate(_input_table_indices(windows)):
        _step(network, indices, states[t], states[t + 1])
    return _softmax_readout(network, states)


def loss_and_gradient(
    network: Network, windows: np.ndarray, text_mask: np.ndarray, labels: np.ndarray
) -> tuple[float, Network]:
    """Compute mean cross-entropy over ``text_mask`` positions, and its gradient by backpropagation through time."""
    indices = _input_table_indices(windows)
    states = _init_hidden_states(network, windows)
    activations = [
        _step(network, indices[t], states[t], states[t + 1])
        for t in range(len(indices))
    ]
    errors = _softmax_readout(network, states)
    loss_weights = (text_mask / text_mask.sum()).astype(errors.dtype)
    columns = np.arange(len(labels))
    loss = -float((loss_weights * np.log(errors[:, labels, columns] + 1e-30)).sum())
    errors[:, labels, columns] -= 1
    errors *= loss_weights[:, None]

    d_direction_logits = np.stack([errors, errors[::-1]], axis=1)
    d_outputs = d_direction_logits.swapaxes(2, 3) @ network.readout
    d_gates = np.empty((len(indices), 3, *states.shape[1:]), errors.dtype)
    d_recurrent = np.zeros_like(network.recurrent)
    d_state = np.zeros_like(states[0])
    transposed = np.ascontiguousarray(network.recurrent.swapaxes(2, 3))
    for t in reversed(range(len(indices))):
        (update, reset, candidate), hidden_proj = activations[t]
        d_state += d_outputs[t]
        d_candidate = d_state * (1 - update)
        d_gates[t, 2] = d_candidate * (1 - candidate * candidate)
        d_gates[t, 1] = 2 * d_gates[t, 2] * hidden_proj * reset * (1 - reset)
        d_gates[t, 0] = 2 * d_candidate * update * (states[t] - candidate)
        d_hidden_proj = d_gates[t].copy()
        d_hidden_proj[2] *= reset
        d_recurrent += states[t].swapaxes(1, 2) @ d_hidden_proj
        d_state = d_state * update + (d_hidden_proj @ transposed).sum(axis=0)

    _, n_rows, n_units = network.inputs.shape
    flat_indices = (
        indices[..., None].astype(np.intp) * n_units + np.arange(n_units)
    ).ravel()
    d_inputs = np.stack(
        [
            np.bincount(flat_indices, d_gates[:, gate].ravel(), n_rows * n_units)
            for gate in range(3)
        ]
    )
    d_inputs = d_inputs.reshape(network.inputs.shape).astype(errors.dtype)
    return loss, Network(
        d_inputs,
        d_recurrent,
        (d_direction_logits @ states[1:]).sum(axis=0),
        errors.sum(axis=(0, 2))[:, None],
    )


def train(
    network: Network,
    windows: np.ndarray,
    text_mask: np.ndarray,
    labels: np.ndarray,
    rng: np.random.Generator,
    n_updates: int,
    batch_size: int = 128,
    learning_rate: float = 0.05,
) -> Network:
    """Train with Adam on random mini-batches, using gradient clipping and linear learning rate decay."""
    network = Network(*(param.copy() for param in network))
    first_moments, second_moments = (
        [np.zeros_like(param) for param in network] for _ in range(2)
    )
    for step in range(1, n_updates + 1):
        batch = rng.integers(len(labels), size=batch_size)
        _, grads = loss_and_gradient(
            network, windows[:, batch], text_mask[:, batch], labels[batch]
        )
        grad_norm = sum(float(np.square(grad).sum()) for grad in grads) ** 0.5
        clip_scale = _MAX_GRADIENT_NORM / max(grad_norm, _MAX_GRADIENT_NORM)
        bias_correction = (1 - _ADAM_SQUARE_DECAY**step) ** 0.5 / (
            1 - _ADAM_DECAY**step
        )
        step_size = learning_rate * bias_correction * (1 - (step - 1) / n_updates)
        for param, grad, first_moment, second_moment in zip(
            network, grads, first_moments, second_moments
        ):
            first_moment += (1 - _ADAM_DECAY) * (clip_scale * grad - first_moment)
            second_moment += (1 - _ADAM_SQUARE_DECAY) * (
                np.square(clip_scale * grad) - second_moment
            )
            param -= step_size * first_moment / (np.sqrt(second_moment) + _ADAM_EPSILON)
    return network
