"""A bidirectional GRU that classifies every byte in a batch of byte sequences.

Batches are time-major, with shape (time, batch). Gates and candidate states use softsign,
x / (1 + |x|), which costs a quarter as much as tanh in numpy.

For inference, a long stream is split into contiguous lanes that are processed as one batch. Each
lane starts from a guessed hidden state and is then recomputed from the previous lane's final state
until it converges to its earlier states. The result matches processing the stream sequentially.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

# UTF-8 never uses this byte. It pads short sequences and separates texts by resetting the state.
PADDING = 0xFF

_UPDATE, _RESET, _CANDIDATE = range(3)
_DIRECTIONS = (slice(None), slice(None, None, -1))
_STATE_RESET_BIAS = np.array([[1e9], [-1e9], [0]])

_LANE_BYTES = 1024
_SEGMENT_BYTES = 16
_BLOCK_NUMBERS = 1 << 24
_STATE_TOLERANCE = 1e-4

_FIRST_RATE, _LAST_RATE = 0.04, 0.004
# Decay the learning rate unless an epoch reduces the loss by this many nats per byte.
_MIN_IMPROVEMENT = 0.02


@dataclass(frozen=True)
class BidirectionalRNN:
    """GRU model weights. Axes are direction, gate (where applicable), input and output."""

    embedding: np.ndarray
    recurrence: np.ndarray
    readout: np.ndarray
    bias: np.ndarray

    @classmethod
    def random(
        cls, hidden_size: int, n_classes: int, rng: np.random.Generator
    ) -> BidirectionalRNN:
        """Create a randomly initialized network with `hidden_size` units per direction."""
        shapes = (
            (2, 3, 256, hidden_size),
            (2, 3, hidden_size, hidden_size),
            (2, hidden_size, n_classes),
        )
        embedding, recurrence, readout = (
            rng.normal(0, hidden_size**-0.5, shape).astype(np.float32)
            for shape in shapes
        )
        embedding[:, :, PADDING] = _STATE_RESET_BIAS
        return cls(embedding, recurrence, readout, np.zeros(n_classes, np.float32))

    @property
    def weights(self) -> tuple[np.ndarray, ...]:
        """The trainable parameters, which are updated in place."""
        return self.embedding, self.recurrence, self.readout, self.bias

    def label(self, stream: np.ndarray) -> Iterator[np.ndarray]:
        """Yield per-byte class probabilities for a stream of any length, one block at a time."""
        _, hidden_size, n_classes = self.readout.shape
        block_size = (
            -(-_BLOCK_NUMBERS // (hidden_size + 2 * n_classes) // _LANE_BYTES)
            * _LANE_BYTES
        )
        blocks = np.split(stream, range(block_size, len(stream), block_size))
        forward_state = np.zeros(hidden_size)
        backward_states = [np.zeros(hidden_size)]
        for block in blocks[:0:-1]:
            first_text = (
                block[: block.argmax() + 1] if block.max() == PADDING else block
            )
            lanes = _to_lanes(first_text)[::-1, ::-1]
            backward_states.append(self._lane_scores(1, lanes, backward_states[-1])[1])
        for block in blocks:
            lanes = _to_lanes(block)
            logits, forward_state = self._lane_scores(0, lanes, forward_state)
            logits += self._lane_scores(1, lanes[::-1, ::-1], backward_states.pop())[0][
                ::-1, :, ::-1
            ]
            yield self._chances(logits).transpose(1, 2, 0).reshape(n_classes, -1)[
                :, : len(block)
            ]

    def gradients(
        self, sequences: np.ndarray, labels: np.ndarray
    ) -> tuple[float, BidirectionalRNN]:
        """Return the mean cross-entropy loss over non-padding bytes and its gradients."""
        tapes: tuple[list, list] = [], []
        initial_state = np.zeros(
            (sequences.shape[1], self.readout.shape[1]), self.readout.dtype
        )
        states = [
            self._states(direction, sequences[order], initial_state, tapes[direction])[
                order
            ]
            for direction, order in enumerate(_DIRECTIONS)
        ]
        errors = self._chances(self._scores(0, states[0]) + self._scores(1, states[1]))
        time_idx, batch_idx = np.indices(sequences.shape)
        loss_weights = (sequences != PADDING) / np.count_nonzero(sequences != PADDING)
        loss = -float(
            (np.log(errors[time_idx, labels, batch_idx] + 1e-30) * loss_weights).sum()
        )
        errors[time_idx, labels, batch_idx] -= 1
        errors *= loss_weights[:, None, :]

        grads = BidirectionalRNN(*map(np.zeros_like, self.weights))
        grads.bias[:] = errors.sum(axis=(0, 2))
        for direction, order in enumerate(_DIRECTIONS):
            grads.readout[direction] = (errors @ states[direction]).sum(axis=0).T
            d_output = errors.transpose(0, 2, 1) @ self.readout[direction].T
            self._back_through_time(
                direction, sequences[order], d_output[order], tapes[direction], grads
            )
        return loss, grads

    def _lane_scores(
        self, direction: int, lanes: np.ndarray, initial_state: np.ndarray
    ) -> tuple:
        """Return the logits for consecutive lanes and the last lane's final hidden state.

        States are stored only at segment boundaries so that the working set fits in the CPU cache.
        """
        segments = lanes.reshape(-1, _SEGMENT_BYTES, lanes.shape[1])
        max_lanes = lanes.shape[1]
        checkpoints = np.full(
            (len(segments) + 1, max_lanes, len(initial_state)),
            np.inf,
            self.readout.dtype,
        )
        checkpoints[0, 0], checkpoints[0, 1:] = initial_state, 0
        logits = np.empty(
            (len(segments), _SEGMENT_BYTES, len(self.bias), max_lanes),
            self.readout.dtype,
        )
        pending = np.arange(max_lanes)
        while len(pending):
            for i, (state_in, state_out) in enumerate(pairwise(checkpoints)):
                active = slice(None) if len(pending) == lanes.shape[1] else pending
                states = self._states(
                    direction, segments[i][:, active], state_in[active]
                )
                logits[i][..., active] = self._scores(direction, states)
                pending, state_out[active] = (
                    pending[_states_differ(states[-1], state_out[active])],
                    states[-1],
                )
                if not len(pending):
                    break
            # Halve the speculative lane limit each pass to avoid quadratic cost on long dependencies.
            pending = (
                1
                + np.flatnonzero(
                    _states_differ(checkpoints[0, 1:], checkpoints[-1, :-1])
                )[:max_lanes]
            )
            checkpoints[0, pending], max_lanes = checkpoints[-1, pending - 1], max(
                max_lanes // 2, 1
            )
        return logits.reshape(len(lanes), *logits.shape[2:]), checkpoints[-1, -1].copy()

    def _states(
        self,
        direction: int,
        sequences: np.ndarray,
        state: np.ndarray,
        tape: list | None = None,
    ) -> np.ndarray:
        """Return one direction's hidden states. `tape` records activations for backpropagation."""
        embedding = self.embedding[direction]
        recurrence = self.recurrence[direction]
        states = np.empty((len(sequences), *state.shape), state.dtype)
        activations, hidden_proj = np.empty((2, 3, *state.shape), state.dtype)
        gates = activations[:_CANDIDATE]
        candidate = activations[_CANDIDATE]
        for input_ids, next_state in zip(sequences.astype(np.intp), states):
            embedding.take(input_ids, axis=1, out=activations, mode="wrap")
            np.matmul(state, recurrence, out=hidden_proj)
            gates += hidden_proj[:_CANDIDATE]
            _softsign_inplace(gates, spare=hidden_proj[:_CANDIDATE])
            gates *= 0.5
            gates += 0.5
            candidate += np.multiply(
                gates[_RESET], hidden_proj[_CANDIDATE], out=hidden_proj[_RESET]
            )
            _softsign_inplace(candidate, spare=hidden_proj[_RESET])
            if tape is not None:
                tape.append((state, activations.copy(), hidden_proj[_CANDIDATE].copy()))
            candidate -= state
            candidate *= gates[_UPDATE]
            state = np.add(state, candidate, out=next_state)
        return states

    def _scores(self, direction: int, states: np.ndarray) -> np.ndarray:
        return self.readout[direction].T @ states.transpose(0, 2, 1)

    def _chances(self, logits: np.ndarray) -> np.ndarray:
        logits += self.bias[:, None]
        logits -= logits.max(axis=1, keepdims=True)
        np.exp(logits, out=logits)
        logits /= logits.sum(axis=1, keepdims=True)
        return logits

    def _back_through_time(
        self,
        direction: int,
        sequences: np.ndarray,
        d_output: np.ndarray,
        tape: list,
        grads: BidirectionalRNN,
    ) -> None:
        recurrence_t = self.recurrence[direction].transpose(0, 2, 1)
        d_inputs = np.empty((3, *d_output.shape), d_output.dtype)
        d_state = np.zeros_like(d_output[0])
        for step in reversed(range(len(tape))):
            prev_state, (update, reset, candidate), hidden_proj = tape[step]
            d_state += d_output[step]
            d_candidate = d_state * update * (1 - abs(candidate)) ** 2
            d_update = d_state * (candidate - prev_state) * _gate_derivative(update)
            d_reset = d_candidate * hidden_proj * _gate_derivative(reset)
            d_inputs[:, step] = d_update, d_reset, d_candidate
            d_hidden_proj = np.stack([d_update, d_reset, d_candidate * reset])
            grads.recurrence[direction] += prev_state.T @ d_hidden_proj
            d_state = d_state * (1 - update) + (d_hidden_proj @ recurrence_t).sum(
                axis=0
            )
        input_ids = sequences.ravel().astype(np.intp)
        for gate, unit in np.ndindex(3, d_output.shape[-1]):
            step_grads = d_inputs[gate, :, :, unit].ravel()
            grads.embedding[direction, gate, :, unit] = np.bincount(
                input_ids, step_grads, minlength=256
            )


def train(
    network: BidirectionalRNN,
    sample_batch: Callable[[], tuple[np.ndarray, np.ndarray]],
    steps_per_epoch: int,
) -> None:
    """Train `network` in place with Adam until the loss plateaus at the lowest learning rate."""
    moments = [
        (np.zeros_like(weights), np.zeros_like(weights)) for weights in network.weights
    ]
    learning_rate = _FIRST_RATE
    step = 0
    best_loss = np.inf
    while learning_rate >= _LAST_RATE:
        mean_loss = 0.0
        for step in range(step + 1, step + 1 + steps_per_epoch):
            loss, grads = network.gradients(*sample_batch())
            mean_loss += loss / steps_per_epoch
            grads.embedding[:, :, PADDING] = 0
            for weights, grad, (exp_avg, exp_avg_sq) in zip(
                network.weights, grads.weights, moments
            ):
                exp_avg += 0.1 * (grad - exp_avg)
                exp_avg_sq += 0.01 * (grad**2 - exp_avg_sq)
                denom = np.sqrt(exp_avg_sq / (1 - 0.99**step)) + 1e-8
                weights -= learning_rate * exp_avg / (1 - 0.9**step) / denom
        if not mean_loss < best_loss - _MIN_IMPROVEMENT:
            learning_rate /= 3
        best_loss = min(best_loss, mean_loss)


def _to_lanes(block: np.ndarray) -> np.ndarray:
    padded = np.full(
        max(-(-len(block) // _LANE_BYTES), 1) * _LANE_BYTES, PADDING, np.uint8
    )
    padded[: len(block)] = block
    return np.ascontiguousarray(padded.reshape(-1, _LANE_BYTES).T)


def _states_differ(states: np.ndarray, other_states: np.ndarray) -> np.ndarray:
    return (np.abs(states - other_states) > _STATE_TOLERANCE).any(axis=-1)


def _softsign_inplace(values: np.ndarray, spare: np.ndarray) -> None:
    scale = np.abs(values, out=spare)
    scale += 1
    values /= scale


def _gate_derivative(gate: np.ndarray) -> np.ndarray:
    return 2 * np.minimum(gate, 1 - gate) ** 2
