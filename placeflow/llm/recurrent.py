"""A gated recurrent layer in numpy, with its gradient through time.

Arrays are laid out as [time, feature, sequence], so that every elementwise step
runs over long rows. Inputs arrive already projected to the three gates (update,
reset, candidate). An input whose update gate is wide open (``PAD``) leaves the
state as it is; sequences are padded with it at either end.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

PAD = 30.0


def _sigmoid(x: np.ndarray) -> np.ndarray:
    x *= 0.5
    np.tanh(x, out=x)
    x += 1
    x *= 0.5
    return x


def states(recurrent: np.ndarray, gates: Callable[[int], np.ndarray], steps: int, width: int) -> np.ndarray:
    """State after each step, [steps, hidden, width]; ``gates(t)`` gives the projected inputs of step t."""
    hidden = recurrent.shape[1]
    out = np.empty((steps, hidden, width), np.float32)
    state = np.zeros((hidden, width), np.float32)
    for t in range(steps):
        given = gates(t)
        own = recurrent @ state
        both = _sigmoid(own[:2 * hidden] + given[:2 * hidden])
        new = own[2 * hidden:]
        new *= both[hidden:]
        new += given[2 * hidden:]
        np.tanh(new, out=new)
        state = state - new
        state *= both[:hidden]
        state += new
        out[t] = state
    return out


class Layer:
    """One direction of the layer while it is trained."""

    def __init__(self, hidden: int, random: np.random.Generator):
        self.recurrent = (random.standard_normal((3 * hidden, hidden)) / np.sqrt(hidden)).astype(np.float32)

    def forward(self, given: np.ndarray) -> np.ndarray:
        hidden = self.recurrent.shape[1]
        self.given, self.steps = given, []
        state = np.zeros((hidden, given.shape[2]), np.float32)
        out = np.empty((len(given), *state.shape), np.float32)
        for t, x in enumerate(given):
            own = self.recurrent @ state
            both = _sigmoid(own[:2 * hidden] + x[:2 * hidden])
            update, reset = both[:hidden], both[hidden:]
            new = np.tanh(x[2 * hidden:] + reset * own[2 * hidden:])
            self.steps.append((state, own[2 * hidden:], update, reset, new))
            state = new + update * (state - new)
            out[t] = state
        return out

    def backward(self, slope: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Gradients of the projected inputs and of the recurrent weights, given those of the states."""
        inputs, weights = np.empty_like(self.given), np.zeros_like(self.recurrent)
        after = np.zeros_like(slope[0])
        for t in range(len(slope) - 1, -1, -1):
            state, own, update, reset, new = self.steps[t]
            after = after + slope[t]
            candidate = after * (1 - update) * (1 - new * new)
            gate = np.concatenate([after * (state - new) * update * (1 - update), candidate * own * reset * (1 - reset)])
            inputs[t] = np.concatenate([gate, candidate])
            through = np.concatenate([gate, candidate * reset])
            weights += through @ state.T
            after = after * update + self.recurrent.T @ through
        return inputs, weights


class Adam:
    """Adam over a dictionary of arrays, changed in place."""

    def __init__(self, values: dict[str, np.ndarray], rate: float):
        self.values, self.rate, self.count = values, rate, 0
        self.mean = {k: np.zeros_like(v) for k, v in values.items()}
        self.square = {k: np.zeros_like(v) for k, v in values.items()}

    def step(self, slopes: dict[str, np.ndarray]) -> None:
        self.count += 1
        size = np.sqrt(sum(float((g * g).sum()) for g in slopes.values()))
        scale = min(1.0, 5.0 / (size + 1e-9))
        rate = self.rate * np.sqrt(1 - 0.999**self.count) / (1 - 0.9**self.count)
        for k, slope in slopes.items():
            slope = slope * np.float32(scale)
            self.mean[k] += 0.1 * (slope - self.mean[k])
            self.square[k] += 0.001 * (slope * slope - self.square[k])
            self.values[k] -= np.float32(rate) * self.mean[k] / (np.sqrt(self.square[k]) + 1e-7)
