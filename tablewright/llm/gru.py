"""A NumPy gated recurrent unit (GRU) language model with a class-factored softmax.

Symbol 0 ends a text and resets the hidden state to zero. Texts are packed end to end into *lanes*
(the batch dimension), which are processed in parallel, one *window* of time steps at a time. The
hidden state carries over between windows, but backpropagation is truncated at each window's start.
"""

from __future__ import annotations

import heapq
import math
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np

from tablewright.llm.arrays import (
    lengths_to_offsets,
    lengths_to_row_indices,
    concat_ranges,
    find_run_offsets,
)

END = 0

_MAX_LANES = 512
_SYMBOLS_PER_WINDOW = 16_384
_MIN_UPDATES = 48
_MOMENTUM, _SMOOTHING = 0.9, 0.99
# For logits up to this magnitude, both exp(x) and exp(-x) fit in a float32.
_MAX_SAFE_LOGIT = 80


class Layers(NamedTuple):
    """Per-layer views of a flat weight vector. The last column of each output layer is its bias."""

    embedding: np.ndarray
    entry: np.ndarray
    """Input weights from the embedding to the update gate, reset gate and candidate state."""
    bias: np.ndarray
    recurrent: np.ndarray
    class_output: np.ndarray
    symbol_output: np.ndarray


class _ForwardCache(NamedTuple):
    """A window's forward activations, cached for the backward pass by step, unit and lane."""

    carries_on: np.ndarray
    reads: np.ndarray
    """Cell inputs: the embedding, a constant 1 for the bias, and the previous hidden state."""
    gates: np.ndarray
    """The update gate, reset gate, candidate state, and hidden projection the reset gate scales."""
    states: np.ndarray
    """The hidden state after each step, and a constant 1 for the bias."""


@dataclass(frozen=True)
class Network:
    """GRU weights and class boundaries. Class ``c`` spans symbols ``classes[c]:classes[c + 1]``."""

    weights: np.ndarray
    units: int
    classes: np.ndarray

    @classmethod
    def from_counts(cls, counts: np.ndarray, units: int, classes: int) -> Network:
        """Initialize a network that predicts the unigram distribution, regardless of context.

        Each class gets an equal share of the counts' square roots. This keeps classes of frequent
        symbols small and minimizes the expected cost per prediction.
        """
        sqrt_counts = np.sqrt(counts)
        bounds = find_run_offsets(
            (
                (np.cumsum(sqrt_counts) - sqrt_counts) / sqrt_counts.sum() * classes
            ).astype(int)
        )
        num_weights = sum(map(math.prod, _weight_shapes(units, bounds)))
        network = cls(np.zeros(num_weights, np.float32), units, bounds)
        layers = network.layers()
        rng = np.random.default_rng(0)
        for layer in (layers.embedding, layers.entry, layers.recurrent):
            layer[:] = rng.normal(0, units**-0.5, layer.shape)
        # Spread the update gate biases so that units retain state over different timescales.
        layers.bias[:units, 0] = np.linspace(-3, 2, units)
        class_counts = np.add.reduceat(counts, bounds[:-1])
        layers.class_output[:, -1] = np.log(class_counts / counts.sum())
        layers.symbol_output[:, -1] = np.log(
            counts / np.repeat(class_counts, np.diff(bounds))
        )
        return network

    def layers(self, vector: np.ndarray | None = None) -> Layers:
        """Split the weights, or another vector of the same size, into per-layer views."""
        shapes = _weight_shapes(self.units, self.classes)
        offsets = np.cumsum([math.prod(shape) for shape in shapes])
        parts = np.split(self.weights if vector is None else vector, offsets[:-1])
        return Layers(*map(np.reshape, parts, shapes))

    def log_likelihoods(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the natural log probability of each text. Every text must end with :data:`END`."""
        lane, start = _assign_lanes(lengths)
        num_lanes = int(lane.max()) + 1
        num_steps = int((start + lengths).max())
        positions = concat_ranges(start * num_lanes + lane, lengths, num_lanes)
        packed = np.full((num_steps + 1, num_lanes), END, symbols.dtype)
        packed[1:].reshape(-1)[positions] = symbols

        layers = self.layers()
        window = _SYMBOLS_PER_WINDOW // num_lanes
        state = np.zeros((self.units, num_lanes), self.weights.dtype)
        log_probs = np.empty((num_steps, num_lanes), self.weights.dtype)
        for offset in range(0, num_steps, window):
            batch = packed[offset : offset + window + 1]
            states = self._forward(layers, batch[:-1], state, kept_steps=1).states
            log_probs[offset : offset + window] = self._predict(
                layers, states, batch[1:]
            )[0]
            state = states[-1, :-1]
        return np.add.reduceat(
            log_probs.reshape(-1)[positions],
            lengths_to_offsets(lengths)[:-1],
            dtype=float,
        )

    def trained(self, symbols: np.ndarray, window: int, rate: float) -> Network:
        """Return a copy trained for one epoch with Adam, truncating gradients every ``window`` steps.

        Small inputs use fewer lanes so that they still produce enough weight updates.
        """
        num_lanes = min(max(len(symbols) // (window * _MIN_UPDATES), 1), _MAX_LANES)
        num_steps = -(-len(symbols) // num_lanes)
        # Pad the last lane by wrapping around to the first symbols.
        stream = np.append(END, np.resize(symbols, num_lanes * num_steps)).astype(
            symbols.dtype
        )
        packed = np.vstack(
            [stream[:-1:num_steps], stream[1:].reshape(num_lanes, num_steps).T]
        )

        network = replace(self, weights=self.weights.copy())
        weights = network.weights
        state = np.zeros((self.units, num_lanes), self.weights.dtype)
        first_moment = np.zeros_like(weights)
        second_moment = np.zeros_like(weights)
        for iteration, offset in enumerate(range(0, num_steps, window), start=1):
            gradient, state = network.gradient(
                packed[offset : offset + window + 1], state
            )
            # The epsilons keep the moments of unused weights from decaying into slow subnormals.
            first_moment += (1 - _MOMENTUM) * (gradient + 1e-12 - first_moment)
            second_moment += (1 - _SMOOTHING) * (
                gradient * gradient + 1e-12 - second_moment
            )
            denominator = np.sqrt(second_moment / (1 - _SMOOTHING**iteration)) + 1
            weights -= rate / (1 - _MOMENTUM**iteration) * first_moment / denominator
        return network

    def gradient(
        self, batch: np.ndarray, state: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the gradient of a window's negative log-likelihood and the final hidden state.

        ``batch`` holds the symbols by step and lane. Its first step is input only, not a target.
        """
        gradient = np.zeros_like(self.weights)
        layers = self.layers()
        grads = self.layers(gradient)
        cache = self._forward(layers, batch[:-1], state, kept_steps=len(batch) - 1)
        _, errors = self._predict(layers, cache.states, batch[1:], grads)
        self._backward(layers, batch[:-1], cache, errors, grads)
        return gradient, cache.states[-1, :-1]

    def _cell(self, layers: Layers) -> np.ndarray:
        """Fuse the input, bias and recurrent weights so that one matmul computes all gates."""
        units = self.units
        cell = np.zeros((4 * units, 2 * units + 1), self.weights.dtype)
        cell[: 3 * units, :units], cell[: 3 * units, units] = (
            layers.entry,
            layers.bias[:, 0],
        )
        cell[: 2 * units, -units:] = layers.recurrent[: 2 * units]
        cell[-units:, -units:] = layers.recurrent[-units:]
        return cell

    def _forward(
        self, layers: Layers, inputs: np.ndarray, state: np.ndarray, kept_steps: int
    ) -> _ForwardCache:
        """Run the forward pass. Steps past ``kept_steps`` reuse buffers, keeping them in CPU cache."""
        (units, num_lanes), cell = state.shape, self._cell(layers)
        # sigmoid(x) = (1 + tanh(x / 2)) / 2
        cell[: 2 * units] *= 0.5
        carry_mask = (inputs != END).astype(cell.dtype)
        cell_inputs = np.empty((kept_steps, 2 * units + 1, num_lanes), cell.dtype)
        gates = np.empty((kept_steps, 4, units, num_lanes), cell.dtype)
        states = np.empty((len(inputs), units + 1, num_lanes), cell.dtype)
        cell_inputs[:, units] = states[:, units] = 1
        for step, symbols in enumerate(inputs):
            cell_input = cell_inputs[step % kept_steps]
            step_gates = gates[step % kept_steps]
            cell_input[:units] = layers.embedding.take(symbols, axis=0).T
            prev_state = np.multiply(state, carry_mask[step], out=cell_input[-units:])
            update, reset, candidate, hidden_proj = np.matmul(
                cell.reshape(4, units, -1), cell_input, out=step_gates
            )
            sigmoid_gates = np.tanh(step_gates[:2], out=step_gates[:2])
            sigmoid_gates += 1
            sigmoid_gates *= 0.5
            candidate += reset * hidden_proj
            np.tanh(candidate, out=candidate)
            state = np.subtract(candidate, prev_state, out=states[step, :-1])
            state *= update
            state += prev_state
        return _ForwardCache(carry_mask, cell_inputs, gates, states)

    def _predict(
        self,
        layers: Layers,
        states: np.ndarray,
        targets: np.ndarray,
        grads: Layers | None = None,
    ) -> tuple[np.ndarray, np.ndarray | None]:
        """Return each target's log probability, log P(class) + log P(symbol | class).

        If ``grads`` is given, also fill in the output layers' gradients and return the errors
        (the gradients with respect to the hidden states).
        """
        class_ids = (
            lengths_to_row_indices(np.diff(self.classes))
            .astype(np.uint16)
            .take(targets)
        )
        log_probs, errors = self._predict_in_class(
            layers, states, targets, class_ids.ravel(), grads
        )
        (num_steps, num_lanes), output = targets.shape, layers.class_output
        target_indices = (
            np.arange(num_steps)[:, None] * len(output) + class_ids
        ) * num_lanes + np.arange(num_lanes)
        class_log_probs, d_logits = _softmax(
            output @ states, target_indices, _may_overflow(output), bool(grads)
        )
        if grads:
            grads.class_output[:] = (d_logits @ states.mT).sum(0)
            errors += output[:, :-1].T @ d_logits
        return log_probs + class_log_probs, errors

    def _predict_in_class(
        self,
        layers: Layers,
        states: np.ndarray,
        targets: np.ndarray,
        class_ids: np.ndarray,
        grads: Layers | None,
    ) -> tuple[np.ndarray, np.ndarray | None]:
        """Compute the within-class term of :meth:`_predict`, batching targets by class."""
        order = np.argsort(class_ids, kind="stable")
        features = states.mT.reshape(targets.size, -1).take(order, axis=0)
        sizes = np.bincount(class_ids, minlength=len(self.classes) - 1)
        local_targets = targets.take(order) - np.repeat(self.classes[:-1], sizes)
        target_indices = local_targets * np.repeat(sizes, sizes) + concat_ranges(
            0, sizes
        )

        log_probs = np.empty(len(order), states.dtype)
        subtract_max = _may_overflow(layers.symbol_output)
        errors = np.empty((len(order), self.units), states.dtype)
        row_offsets = lengths_to_offsets(sizes).tolist()
        bounds = self.classes.tolist()
        for class_id in np.flatnonzero(sizes).tolist():
            rows = slice(*row_offsets[class_id : class_id + 2])
            symbols = slice(*bounds[class_id : class_id + 2])
            output = layers.symbol_output[symbols]
            logits = output @ features[rows].T
            log_probs[rows], d_logits = _softmax(
                logits, target_indices[rows], subtract_max, bool(grads)
            )
            if grads:
                np.matmul(d_logits, features[rows], out=grads.symbol_output[symbols])
                np.matmul(d_logits.T, output[:, :-1], out=errors[rows])
        inverse_order = np.empty_like(order)
        inverse_order[order] = np.arange(len(order))
        inverse_order = inverse_order.reshape(targets.shape)
        return (
            log_probs[inverse_order],
            grads and errors.take(inverse_order, axis=0).mT.copy(),
        )

    def _backward(
        self,
        layers: Layers,
        inputs: np.ndarray,
        cache: _ForwardCache,
        errors: np.ndarray,
        grads: Layers,
    ) -> None:
        units = self.units
        cell = self._cell(layers)
        d_carry = 0
        d_update, d_reset, d_candidate, d_hidden_proj = d_gates = np.empty_like(
            cache.gates[0]
        )
        d_gates_flat = d_gates.reshape(4 * units, -1)
        d_cell = np.zeros_like(cell)
        d_embedding = np.empty((units, *inputs.shape), cell.dtype)
        input_weights_t = layers.entry.T.copy()
        recurrent_weights_t = cell[:, -units:].T.copy()
        for step in reversed(range(len(inputs))):
            (update, reset, candidate, hidden_proj), cell_input = (
                cache.gates[step],
                cache.reads[step],
            )
            d_state = errors[step] + d_carry
            d_gated = d_state * update
            d_state -= d_gated
            np.multiply(
                d_state, cache.states[step, :-1] - cell_input[-units:], out=d_update
            )
            np.multiply(d_gated, 1 - candidate * candidate, out=d_candidate)
            np.multiply(d_candidate, reset, out=d_hidden_proj)
            np.multiply(d_hidden_proj * (1 - reset), hidden_proj, out=d_reset)
            d_cell += (d_gates @ cell_input.T).reshape(cell.shape)
            np.matmul(
                input_weights_t, d_gates_flat[: 3 * units], out=d_embedding[:, step]
            )
            d_carry = recurrent_weights_t @ d_gates_flat
            d_carry += d_state
            d_carry *= cache.carries_on[step]
        grads.entry[:], grads.bias[:, 0] = (
            d_cell[:-units, :units],
            d_cell[:-units, units],
        )
        grads.recurrent[: 2 * units] = d_cell[: 2 * units, -units:]
        grads.recurrent[-units:] = d_cell[-units:, -units:]
        symbols = inputs.ravel().astype(np.intp)
        for d_unit, column in zip(d_embedding, grads.embedding.T):
            column[:] = np.bincount(symbols, d_unit.ravel(), len(column))


def _weight_shapes(units: int, classes: np.ndarray) -> list[tuple[int, int]]:
    vocab_size = int(classes[-1])
    gate_size = 3 * units
    output_shapes = [(len(classes) - 1, units + 1), (vocab_size, units + 1)]
    return [
        (vocab_size, units),
        (gate_size, units),
        (gate_size, 1),
        (gate_size, units),
        *output_shapes,
    ]


def _may_overflow(layer: np.ndarray) -> bool:
    """Check whether exp(logits) can overflow. States lie in [-1, 1], so the weights bound the logits."""
    return np.abs(layer).sum(1).max() > _MAX_SAFE_LOGIT


def _softmax(
    logits: np.ndarray, target_indices: np.ndarray, subtract_max: bool, with_grad: bool
) -> tuple[np.ndarray, np.ndarray | None]:
    """Return each column's log probability at its flat target index, and optional logit gradients."""
    if subtract_max:
        logits -= logits.max(-2, keepdims=True)
    log_probs = logits.take(target_indices)
    probs = np.exp(logits, out=logits)
    totals = np.add.reduce(probs, -2)
    log_probs -= np.log(totals)
    if not with_grad:
        return log_probs, None
    probs /= totals[..., None, :]
    probs.reshape(-1)[target_indices] -= 1
    return log_probs, probs


def _assign_lanes(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's lane and start step, greedily packing longest first into the shortest lane."""
    num_lanes = min(-(-int(lengths.sum()) // int(lengths.max())), _MAX_LANES)
    lane_heap = [(0, lane) for lane in range(num_lanes)]
    lanes, starts = np.empty((2, len(lengths)), np.int64)
    for index in np.argsort(-lengths, kind="stable").tolist():
        starts[index], lanes[index] = start, lane = lane_heap[0]
        heapq.heapreplace(lane_heap, (start + int(lengths[index]), lane))
    return lanes, starts
