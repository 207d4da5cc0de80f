"""A small gated recurrent language model in numpy.

The output softmax is factored: first the word's class, then the word among the
``CLASS_WORDS`` of its class. One more class stands for all rarer words.
Many documents run side by side, in lanes; a lane works through its documents
one after another, in windows of a few steps. The state is carried from window
to window and cleared where a document begins, so a document's likelihood takes
in its whole text; in training, gradients stop at the window's edge.
"""

from __future__ import annotations

import heapq
import math

import numpy as np

CLASSES = 32
CLASS_WORDS = 64
COMMON = CLASSES * CLASS_WORDS
RARE, START = COMMON, COMMON + 1
HIDDEN = 16
STEPS = 32
MAX_LANES = 512

SHAPES = {
    "inputs": (COMMON + 2, 3 * HIDDEN),
    "state": (HIDDEN, 3 * HIDDEN),
    "classes": (HIDDEN + 1, CLASSES + 1),
    "words": (CLASSES, HIDDEN + 1, CLASS_WORDS),
}
SIZE = sum(int(np.prod(s)) for s in SHAPES.values())


def views(flat: np.ndarray) -> dict[str, np.ndarray]:
    """The model's arrays as views of one vector."""
    out, at = {}, 0
    for name, shape in SHAPES.items():
        n = int(np.prod(shape))
        out[name] = flat[at : at + n].reshape(shape)
        at += n
    return out


def initial(counts: np.ndarray, rare: float) -> np.ndarray:
    """Weights that predict every word by its frequency, whatever came before."""
    flat = np.random.Generator(np.random.PCG64(3)).normal(0, 0.1, SIZE).astype(np.float32)
    w = views(flat)
    seen = counts.reshape(CLASSES, CLASS_WORDS) + 0.1
    w["classes"][:-1] *= 0.1
    w["words"][:, :-1] *= 0.1
    w["classes"][-1] = np.log(np.append(seen.sum(axis=1), rare + 0.1) / (seen.sum() + rare + 0.1))
    w["words"][:, -1] = np.log(seen / seen.sum(axis=1, keepdims=True))
    return flat


class Lanes:
    """Documents dealt to lanes of about equal length, the longest lane first."""

    def __init__(self, tokens: np.ndarray, offsets: np.ndarray, lanes: int):
        lengths = np.diff(offsets)
        ends = [(0, k) for k in range(min(lanes, max(len(lengths), 1)))]
        self.lane, self.at = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
        for d in np.argsort(-lengths, kind="stable").tolist():
            size, k = ends[0]
            self.lane[d], self.at[d] = k, size
            heapq.heapreplace(ends, (size + int(lengths[d]), k))
        sizes = np.zeros(len(ends), np.int64)
        for size, k in ends:
            sizes[k] = size
        order = np.argsort(-sizes, kind="stable")
        self.sizes = sizes[order]
        self.lane = np.argsort(order)[self.lane]
        row = np.repeat(self.lane, lengths)
        column = np.arange(len(tokens)) - np.repeat(offsets[:-1] - self.at, lengths)
        # Steps first, so that one step of all lanes lies together; -1 where a lane has ended.
        self.targets = np.full((int(self.sizes.max(initial=0)), len(ends)), -1, np.int16)
        self.inputs = np.full(self.targets.shape, START, np.int16)
        self.targets[column, row] = tokens
        self.inputs[1:] = self.targets[:-1]
        self.inputs[self.at[lengths > 0], self.lane[lengths > 0]] = START
        self.row, self.column = row, column

    def windows(self, steps: int = STEPS):
        """(first step, inputs, targets) of each window, with only the lanes that reach it."""
        for at in range(0, len(self.targets), steps):
            active = int((self.sizes > at).sum())
            yield at, self.inputs[at : at + steps, :active], self.targets[at : at + steps, :active]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


def _run(w: dict, inputs: np.ndarray, h: np.ndarray, keep: bool = False) -> tuple[np.ndarray, list]:
    """States after each step, and what the gradients need if that is to be kept."""
    given = w["inputs"][inputs]
    fresh = inputs == START
    states, kept = np.empty((*inputs.shape, HIDDEN), np.float32), []
    for t in range(len(inputs)):
        h = np.where(fresh[t][:, None], np.float32(0), h)
        own = h @ w["state"]
        gates = _sigmoid(given[t, :, : 2 * HIDDEN] + own[:, : 2 * HIDDEN])
        z, r = gates[:, :HIDDEN], gates[:, HIDDEN:]
        new = np.tanh(given[t, :, 2 * HIDDEN :] + r * own[:, 2 * HIDDEN :])
        if keep:
            kept.append((h, z, r, new, own[:, 2 * HIDDEN :]))
        h = new + z * (h - new)
        states[t] = h
    return states, kept


def _softmax(logits: np.ndarray, target: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log-probability of each row's target, and all probabilities."""
    # Logits stay near log-frequencies; the bound only keeps the exponential finite.
    np.minimum(logits, np.float32(80), out=logits)
    found = logits[np.arange(len(target)), target]
    p = np.exp(logits, out=logits)
    total = p @ np.ones(p.shape[1], p.dtype)
    p /= total[:, None]
    return found - np.log(total), p


def _predict(w: dict, states: np.ndarray, targets: np.ndarray, grads: dict | None = None) -> tuple[np.ndarray, np.ndarray | None]:
    """Log-probabilities of the targets (-1: zero), and the gradient on the states if ``grads`` is to be filled."""
    goal = targets.reshape(-1)
    # By word, so that those of a class lie together; lanes that have ended come first and are left out.
    order = np.argsort(goal, kind="stable")
    order = order[np.searchsorted(goal[order], 0) :]
    goal, flat = goal[order], states.reshape(-1, HIDDEN)[order]
    kind = goal // CLASS_WORDS
    found, p = _softmax(flat @ w["classes"][:-1] + w["classes"][-1], kind)
    back = None
    if grads is not None:
        p[np.arange(len(kind)), kind] -= 1
        grads["classes"][:-1] += flat.T @ p
        grads["classes"][-1] += p.sum(axis=0)
        back = p @ w["classes"][:-1].T
    edges = np.searchsorted(kind, np.arange(CLASSES + 1))
    for c in np.flatnonzero(np.diff(edges)).tolist():
        rows = slice(edges[c], edges[c + 1])
        word = goal[rows] - c * CLASS_WORDS
        inside, p = _softmax(flat[rows] @ w["words"][c, :-1] + w["words"][c, -1], word)
        found[rows] += inside
        if grads is not None:
            p[np.arange(len(word)), word] -= 1
            grads["words"][c, :-1] += flat[rows].T @ p
            grads["words"][c, -1] += p.sum(axis=0)
            back[rows] += p @ w["words"][c, :-1].T
    scores = np.zeros(targets.size, np.float32)
    scores[order] = found
    if grads is None:
        return scores.reshape(targets.shape), None
    full = np.zeros((targets.size, HIDDEN), np.float32)
    full[order] = back
    return scores.reshape(targets.shape), full.reshape(states.shape)


def score(flat: np.ndarray, tokens: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Natural log-likelihood of each document."""
    w, lanes = views(flat), Lanes(tokens, offsets, MAX_LANES)
    h = np.zeros((len(lanes.sizes), HIDDEN), np.float32)
    found = np.zeros(lanes.targets.shape, np.float32)
    for at, inputs, targets in lanes.windows(4 * STEPS):
        states, _ = _run(w, inputs, h[: inputs.shape[1]])
        h = states[-1]
        found[at : at + len(inputs), : inputs.shape[1]] = _predict(w, states, targets)[0]
    total = np.concatenate([[0], np.cumsum(found[lanes.column, lanes.row], dtype=np.float64)])
    return total[offsets[1:]] - total[offsets[:-1]]


class Trainer:
    """Truncated backpropagation through time with the Adam rule."""

    def __init__(self, flat: np.ndarray, rate: float):
        self.flat, self.rate = flat.copy(), rate
        self.mean, self.square, self.updates = np.zeros_like(flat), np.zeros_like(flat), 0

    def learn(self, tokens: np.ndarray, offsets: np.ndarray) -> None:
        """One pass over the documents; few documents use few lanes, so that they still give many updates."""
        lanes = Lanes(tokens, offsets, int(np.clip(len(tokens) // (STEPS * 128), 8, MAX_LANES)))
        h = np.zeros((len(lanes.sizes), HIDDEN), np.float32)
        for _, inputs, targets in lanes.windows():
            h = self._update(inputs, targets, h[: inputs.shape[1]])

    def _update(self, inputs: np.ndarray, targets: np.ndarray, h: np.ndarray) -> np.ndarray:
        w = views(self.flat)
        slope = np.zeros_like(self.flat)
        grads = views(slope)
        states, kept = _run(w, inputs, h, keep=True)
        _, back = _predict(w, states, targets, grads)
        given = np.empty((*inputs.shape, 3 * HIDDEN), np.float32)
        later = np.zeros_like(h)
        for t in range(len(inputs) - 1, -1, -1):
            before, z, r, new, own = kept[t]
            d = back[t] + later
            d_new = d * (1 - z) * (1 - new * new)
            d_own = np.concatenate([d * (before - new) * z * (1 - z), d_new * own * r * (1 - r), d_new * r], axis=1)
            given[t] = d_own
            given[t, :, 2 * HIDDEN :] = d_new
            grads["state"] += before.T @ d_own
            later = (d * z + d_own @ w["state"].T) * (inputs[t] != START)[:, None]
        order = np.argsort(inputs, axis=None, kind="stable")
        word = inputs.reshape(-1)[order]
        begins = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
        grads["inputs"][word[begins]] += np.add.reduceat(given.reshape(-1, 3 * HIDDEN)[order], begins, axis=0)
        slope /= max(int((targets >= 0).sum()), 1)
        self.updates += 1
        self.mean += 0.1 * (slope - self.mean)
        self.square += 0.01 * (slope * slope - self.square)
        size = self.rate * math.sqrt(1 - 0.99**self.updates) / (1 - 0.9**self.updates)
        self.flat -= size * self.mean / (np.sqrt(self.square) + 1e-6)
        return states[-1]
