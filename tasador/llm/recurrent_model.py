"""A small gated recurrent language model in numpy.

The model reads one unit per word: a frequent word, or the group of all other words
with the same ending.  It predicts the next word in two steps, its class and then
the word within the class.  Frequent words form classes of equal weight, so that
neither step looks at many alternatives; each group of endings is a class of its own,
in which words have fixed chances.  Training cuts backpropagation at windows; the
state runs on from window to window.  Many texts run side by side in lanes; in scoring
each keeps to one lane, so that its state runs on from its first word to its end.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass

import numpy as np

Weights = dict[str, np.ndarray]

#: The unit of a text's end.  It also stands before the first word of every text.
END = 0


@dataclass(frozen=True)
class Layout:
    """``words`` frequent words in classes that begin at ``starts``; then ``groups`` of others."""

    words: int
    starts: tuple[int, ...]
    groups: int
    inputs: int = 16
    hidden: int = 24
    window: int = 12
    lanes: int = 384

    @property
    def classes(self) -> int:
        return len(self.starts) + self.groups

    def class_of(self) -> np.ndarray:
        """The class of every unit."""
        frequent = np.searchsorted(self.starts, np.arange(self.words), side="right") - 1
        return np.concatenate([frequent, len(self.starts) + np.arange(self.groups)]).astype(np.int64)


def equal_classes(counts: np.ndarray, classes: int) -> tuple[int, ...]:
    """Where classes of about equal weight begin in words sorted by falling count."""
    reached = np.cumsum(counts) - counts
    steps = np.floor(reached * classes / max(1, counts.sum())).astype(int)
    return tuple(np.flatnonzero(np.diff(steps, prepend=-1)).tolist())


def first_weights(layout: Layout, counts: np.ndarray, seed: int = 1) -> Weights:
    """Small random weights; the biases already give each unit its share of ``counts``."""
    random = np.random.default_rng(seed)
    make = lambda *size: (random.standard_normal(size) / np.sqrt(size[0])).astype(np.float32)
    h, units = layout.hidden, layout.words + layout.groups
    by_class = np.bincount(layout.class_of(), counts, layout.classes)
    shares = lambda n: np.log((n + 0.5) / (counts.sum() + 1)).astype(np.float32)
    return {"embed": make(units, layout.inputs) * np.float32(np.sqrt(units) / 4), "in": make(layout.inputs, 3, h).transpose(1, 0, 2).copy(),
            "gates": make(h, 2, h).transpose(1, 0, 2).copy(), "state": make(h, h), "bias": np.zeros((3, 1, h), np.float32),
            "class": make(h, layout.classes) * np.float32(0.1), "class_bias": shares(by_class),
            "word": make(h, layout.words) * np.float32(0.1),
            "word_bias": shares(counts[:layout.words])}


def drives(w: Weights) -> np.ndarray:
    """What each unit adds to the reset gate, the update gate and the fresh state."""
    return w["embed"] @ w["in"] + w["bias"]


def run(w: Weights, drive: np.ndarray, inputs: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, Weights]:
    """All states of a window after ``state``, and what the way back needs.

    Each column is a lane of texts; the state starts anew where a text begins,
    that is, after the end of another.
    """
    steps, lanes = inputs.shape
    shape = steps, lanes, state.shape[1]
    push = np.take(drive, inputs, axis=1)
    goes_on = (inputs != END)[:, :, None].astype(np.float32)
    before, states, fresh = (np.empty(shape, np.float32) for _ in range(3))
    gates = np.empty((2, *shape), np.float32)
    for t in range(steps):
        np.multiply(state, goes_on[t], out=before[t])
        gate = before[t] @ w["gates"]
        gate += push[:2, t]
        gates[:, t] = gate = sigmoid(gate)
        made = (gate[0] * before[t]) @ w["state"]
        made += push[2, t]
        np.tanh(made, out=fresh[t])
        state = states[t] = before[t] + gate[1] * (fresh[t] - before[t])
    return states, {"before": before, "reset": gates[0], "update": gates[1], "fresh": fresh, "goes_on": goes_on}


def sigmoid(x: np.ndarray) -> np.ndarray:
    x *= 0.5
    np.tanh(x, out=x)
    x *= 0.5
    x += 0.5
    return x


def choose(states: np.ndarray, weights: np.ndarray, bias: np.ndarray, wanted: np.ndarray,
           learning: bool) -> tuple[np.ndarray, tuple[np.ndarray, np.ndarray, np.ndarray] | None]:
    """Log chances of the ``wanted`` columns by softmax; and the slopes of states, weights and bias.

    States lie between -1 and 1, so that the exponentials stay finite without a shift.
    """
    scores = states @ weights
    scores += bias
    place = np.arange(len(wanted)), wanted
    logs = scores[place]
    np.exp(scores, out=scores)
    total = scores @ np.ones(scores.shape[1], np.float32)
    logs -= np.log(total)
    if not learning:
        return logs, None
    # Dividing the narrow sides by the totals spares a pass over the wide one.
    scores[place] -= total
    share = (1 / total)[:, None]
    return logs, ((scores @ weights.T) * share, (states * share).T @ scores, share[:, 0] @ scores)


def sorting(numbers: np.ndarray, limit: int) -> np.ndarray:
    """The order that sorts ``numbers`` below ``limit``; short integers sort much faster."""
    return np.argsort(numbers.astype(np.min_scalar_type(limit)), kind="stable")


def predict(w: Weights, layout: Layout, class_of: np.ndarray, states: np.ndarray, units: np.ndarray,
            slopes: Weights | None = None) -> tuple[np.ndarray, np.ndarray | None]:
    """The natural log chance of each unit; with ``slopes``, also what to change in the states."""
    wanted, learning = class_of[units], slopes is not None
    logs, found = choose(states, w["class"], w["class_bias"], wanted, learning)
    back = None
    if learning:
        back, slopes["class"], slopes["class_bias"] = found
        slopes["word"], slopes["word_bias"] = np.zeros_like(w["word"]), np.zeros_like(w["word_bias"])
    order = sorting(wanted, layout.classes)
    edges = np.searchsorted(wanted[order], np.arange(len(layout.starts) + 1))
    for number, begin in enumerate(layout.starts):
        mine = order[edges[number]:edges[number + 1]]
        end = layout.starts[number + 1] if number + 1 < len(layout.starts) else layout.words
        if not len(mine) or end - begin == 1:
            continue
        near, found = choose(states[mine], w["word"][:, begin:end], w["word_bias"][begin:end], units[mine] - begin, learning)
        logs[mine] += near
        if learning:
            change, slopes["word"][:, begin:end], slopes["word_bias"][begin:end] = found
            back[mine] += change
    return logs, back


def go_back(w: Weights, inputs: np.ndarray, kept: Weights, back: np.ndarray, slopes: Weights) -> None:
    """Carry the changes wanted in a window's states back to all weights below them."""
    before, reset, update, fresh = (kept[name] for name in ("before", "reset", "update", "fresh"))
    steps, lanes, h = fresh.shape
    push = np.empty((3, steps, lanes, h), np.float32)
    # How far each push moves what comes after it.
    to_reset, stays = before * reset * (1 - reset), 1 - update
    to_update, to_fresh = (fresh - before) * update * stays, update * (1 - fresh * fresh)
    gates, made = w["gates"].transpose(0, 2, 1).copy(), w["state"].T.copy()
    later = np.zeros((lanes, h), np.float32)
    for t in range(steps - 1, -1, -1):
        later += back[t]
        np.multiply(later, to_fresh[t], out=push[2, t])
        np.multiply(later, to_update[t], out=push[1, t])
        through = push[2, t] @ made
        np.multiply(through, to_reset[t], out=push[0, t])
        later *= stays[t]
        through *= reset[t]
        later += through
        later += push[0, t] @ gates[0]
        later += push[1, t] @ gates[1]
        later *= kept["goes_on"][t]
    flat, past = push.reshape(3, -1, h), before.reshape(-1, h).T
    slopes["gates"] = past @ flat[:2]
    slopes["state"] = (reset * before).reshape(-1, h).T @ flat[2]
    slopes["bias"] = flat.sum(axis=1, keepdims=True)
    units = inputs.ravel()
    slopes["in"] = w["embed"][units].T @ flat
    order = sorting(units, len(w["embed"]))
    found, first = np.unique(units[order], return_index=True)
    moved = sum(flat[k] @ w["in"][k].T for k in range(3))
    slopes["embed"] = np.zeros_like(w["embed"])
    slopes["embed"][found] = np.add.reduceat(moved[order], first)


class Learner:
    """Adam steps on a copy of the weights."""

    def __init__(self, weights: Weights, layout: Layout, rate: float):
        self.w = {k: v.copy() for k, v in weights.items()}
        self.layout, self.rate, self.class_of, self.steps = layout, rate, layout.class_of(), 0
        self.mean = {k: np.zeros_like(v) for k, v in weights.items()}
        self.square = {k: np.zeros_like(v) for k, v in weights.items()}

    def learn(self, units: np.ndarray) -> None:
        """One pass over texts that follow each other in ``units``, each closed by its end.

        The row is cut into lanes of equal length, so that every step learns from
        about as many words, however long single texts are.
        """
        window = self.layout.window
        lanes = max(1, min(self.layout.lanes, len(units) // window))
        height = -(-len(units) // lanes)
        grid = np.full((2, lanes * height), END, np.int32)
        grid[0, 1:len(units)], grid[1, :len(units)] = units[:-1], units
        inputs, targets = (row.reshape(lanes, height).T for row in grid)
        real = (np.arange(lanes * height) < len(units)).reshape(lanes, height).T
        state = np.zeros((lanes, self.layout.hidden), np.float32)
        for begin in range(0, height, window):
            now, mask = slice(begin, begin + window), real[begin:begin + window]
            slopes: Weights = {}
            states, kept = run(self.w, drives(self.w), inputs[now], state)
            _, changes = predict(self.w, self.layout, self.class_of, states[mask], targets[now][mask], slopes)
            back = np.zeros_like(states)
            back[mask] = changes
            go_back(self.w, inputs[now], kept, back, slopes)
            self.step(slopes, int(mask.sum()))
            state = states[-1]

    def step(self, slopes: Weights, tokens: int) -> None:
        self.steps += 1
        rate = self.rate * np.sqrt(1 - 0.99**self.steps) / (1 - 0.9**self.steps)
        for name, slope in slopes.items():
            slope /= tokens
            mean, square = self.mean[name], self.square[name]
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope * slope - square)
            self.w[name] -= np.float32(rate) * mean / (np.sqrt(square) + np.float32(1e-6))


def places(lengths: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Lane and first step of each text, so that up to ``most`` lanes are about equally long."""
    lanes = int(max(1, min(most, lengths.sum() // max(1, lengths.max()))))
    lane, first = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    filled = [(0, k) for k in range(lanes)]
    for text in np.argsort(-lengths, kind="stable"):
        first[text], lane[text] = filled[0]
        heapq.heapreplace(filled, (int(first[text] + lengths[text]), int(lane[text])))
    return lane, first


def log_chances(w: Weights, layout: Layout, units: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The natural log chance of each whole text; the texts follow each other in ``units``."""
    if not len(units):
        return np.zeros(len(lengths))
    begins = np.cumsum(lengths) - lengths
    lane, first = places(lengths, layout.lanes)
    shape = int((first + lengths).max()), int(lane.max()) + 1
    # Where each word stands in the grid of steps and lanes, row after row.
    at = np.arange(0, len(units) * shape[1], shape[1])
    at += np.repeat((first - begins) * shape[1] + lane, lengths)
    inputs, targets = np.full(shape, END, np.int32), np.full(shape, -1, np.int32)
    inputs.ravel()[at[1:]], targets.ravel()[at] = units[:-1], units
    inputs.ravel()[at[begins[lengths > 0]]] = END
    logs, class_of, drive = np.zeros(shape, np.float32), layout.class_of(), drives(w)
    state = np.zeros((shape[1], layout.hidden), np.float32)
    # Fewer lanes take longer windows, which cost the same.
    window = layout.window * max(1, layout.lanes // shape[1])
    for begin in range(0, shape[0], window):
        now, mask = slice(begin, begin + window), targets[begin:begin + window] >= 0
        states, _ = run(w, drive, inputs[now], state)
        logs[now][mask] = predict(w, layout, class_of, states[mask], targets[now][mask])[0]
        state = states[-1]
    return np.bincount(np.repeat(np.arange(len(lengths)), lengths), logs.ravel()[at], len(lengths))
