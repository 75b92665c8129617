"""A bidirectional GRU with attention pooling: forward pass, backpropagation and optimiser.

Inputs have the shape (step, feature, window), so that each gate of each step is one contiguous
block over all windows. `mask` (step, window) is 0 where a short window is padded.
"""

from collections.abc import Callable

import numpy as np

Weights = dict[str, np.ndarray]

_DIRECTIONS = {"ahead": slice(None), "back": slice(None, None, -1)}


def initial_weights(
    input_size: int, hidden_size: int, rng: np.random.Generator
) -> Weights:
    def uniform(*shape: int) -> np.ndarray:
        return (rng.uniform(-1, 1, shape) / np.sqrt(shape[-1])).astype(np.float32)

    weights = {
        "attention": uniform(2 * hidden_size),
        "output": uniform(2 * hidden_size),
    }
    weights["offset"] = np.zeros(1, np.float32)
    for name in _DIRECTIONS:
        weights[f"{name}.input"] = uniform(3 * hidden_size, input_size)
        weights[f"{name}.state"] = uniform(3 * hidden_size, hidden_size)
        weights[f"{name}.bias"] = np.zeros((3 * hidden_size, 1), np.float32)
    return weights


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def logits(weights: Weights, inputs: np.ndarray, mask: np.ndarray) -> np.ndarray:
    """Run the forward pass and return one logit per window."""
    states = _bidirectional_forward(weights, inputs, mask, tapes={})
    return _attention_pool(weights, states, mask)[0] + weights["offset"]


def gradients(
    weights: Weights,
    inputs: np.ndarray,
    mask: np.ndarray,
    loss_grad_fn: Callable[[np.ndarray], np.ndarray],
) -> tuple[Weights, np.ndarray]:
    """Return weight and input gradients. `loss_grad_fn` maps logits to their loss gradients."""
    tapes = {name: [] for name in _DIRECTIONS}
    states = _bidirectional_forward(weights, inputs, mask, tapes)
    pooled, attention, step_logits = _attention_pool(weights, states, mask)
    grad_logits = loss_grad_fn(pooled + weights["offset"])

    grad_step_logits = attention * grad_logits
    grad_energy = grad_step_logits * (step_logits - pooled)
    grads = {
        "offset": grad_logits.sum(keepdims=True),
        "output": np.einsum("thw,tw->h", states, grad_step_logits),
        "attention": np.einsum("thw,tw->h", states, grad_energy),
    }
    grad_states = weights["output"][:, None] * grad_step_logits[:, None]
    grad_states += weights["attention"][:, None] * grad_energy[:, None]
    grad_inputs = np.zeros_like(inputs)
    for (name, order), grad_direction in zip(
        _DIRECTIONS.items(), np.split(grad_states, 2, axis=1)
    ):
        grad_input_proj, grad_recurrent = _backprop_through_time(
            weights[f"{name}.state"], tapes[name], grad_direction[order]
        )
        grad_input_proj = grad_input_proj[order]
        grads[f"{name}.state"] = grad_recurrent
        grads[f"{name}.input"] = (grad_input_proj @ inputs.transpose(0, 2, 1)).sum(
            axis=0
        )
        grads[f"{name}.bias"] = grad_input_proj.sum(axis=(0, 2))[:, None]
        grad_inputs += weights[f"{name}.input"].T @ grad_input_proj
    return grads, grad_inputs


def _bidirectional_forward(
    weights: Weights, inputs: np.ndarray, mask: np.ndarray, tapes: dict[str, list]
) -> np.ndarray:
    """Return all hidden states of both directions, recording activations for those in `tapes`."""
    hidden_size = len(weights["output"]) // 2
    num_steps, _, num_windows = inputs.shape
    states = np.empty((num_steps, 2 * hidden_size, num_windows), inputs.dtype)
    for (name, order), direction_states in zip(
        _DIRECTIONS.items(), np.split(states, 2, axis=1)
    ):
        state = np.zeros((hidden_size, num_windows), inputs.dtype)
        for step in range(num_steps)[order]:
            input_proj = (
                weights[f"{name}.input"] @ inputs[step] + weights[f"{name}.bias"]
            )
            hidden_proj = weights[f"{name}.state"] @ state
            gates = sigmoid(input_proj[hidden_size:] + hidden_proj[hidden_size:])
            update = gates[:hidden_size] * mask[step]
            reset = gates[hidden_size:]
            candidate = np.tanh(
                input_proj[:hidden_size] + reset * hidden_proj[:hidden_size]
            )
            if name in tapes:
                tapes[name].append(
                    (state, hidden_proj[:hidden_size], update, reset, candidate)
                )
            direction_states[step] = state = state + update * (candidate - state)
    return states


def _attention_pool(
    weights: Weights, states: np.ndarray, mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the pooled logits, attention weights and per-step logits, without the output bias.

    The output layer is linear, so it can be applied per step before the attention-weighted mean.
    """
    energy = np.where(mask > 0, weights["attention"] @ states, -1e9)
    attention = np.exp(energy - energy.max(axis=0))
    attention /= attention.sum(axis=0)
    step_logits = weights["output"] @ states
    return (attention * step_logits).sum(axis=0), attention, step_logits


def _backprop_through_time(
    recurrent_weights: np.ndarray, tape: list, grad_states: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the gradients for each step's input projection and for the recurrent weights."""
    grad_input_proj = []
    grad_recurrent = np.zeros_like(recurrent_weights)
    grad_from_next = 0.0
    for (prev_state, hidden_proj, update, reset, candidate), grad_output in zip(
        tape[::-1], grad_states[::-1]
    ):
        grad_total = grad_output + grad_from_next
        grad_candidate = grad_total * update * (1 - candidate**2)
        grad_update = grad_total * (candidate - prev_state) * update * (1 - update)
        grad_reset = grad_candidate * hidden_proj * reset * (1 - reset)
        grad_hidden_proj = np.concatenate(
            [grad_candidate * reset, grad_update, grad_reset]
        )
        grad_input_proj.append(
            np.concatenate([grad_candidate, grad_update, grad_reset])
        )
        grad_recurrent += grad_hidden_proj @ prev_state.T
        grad_from_next = (
            grad_total * (1 - update) + recurrent_weights.T @ grad_hidden_proj
        )
    return np.stack(grad_input_proj[::-1]), grad_recurrent


class Adam:
    """The Adam optimiser (Kingma and Ba), with the paper's default decay rates."""

    def __init__(self, weights: Weights) -> None:
        self._weights, self._steps = weights, 0
        self._means = {name: np.zeros_like(values) for name, values in weights.items()}
        self._squares = {
            name: np.zeros_like(values) for name, values in weights.items()
        }

    def step(self, grads: Weights, lr: float) -> None:
        self._steps += 1
        lr *= (1 - 0.999**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        for name, grad in grads.items():
            self._means[name] += 0.1 * (grad - self._means[name])
            self._squares[name] += 0.001 * (grad**2 - self._squares[name])
            self._weights[name] -= (
                lr * self._means[name] / (np.sqrt(self._squares[name]) + 1e-8)
            )
