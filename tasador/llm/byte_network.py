"""A small convolutional network over bytes, in numpy.

Every byte becomes a short vector.  Filters of several widths slide over a window of
bytes, each passes on its strongest answer, and a softmax layer turns these into the
chances of the labels.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

Weights = dict[str, np.ndarray]

#: Fills up windows that a text does not fill.
PADDING = 0


@dataclass(frozen=True)
class Shape:
    window: int = 128
    widths: tuple[int, ...] = (2, 3, 4, 5)
    filters: int = 16
    inputs: int = 8


def first_weights(shape: Shape, labels: int, seed: int = 1) -> Weights:
    random = np.random.default_rng(seed)
    make = lambda *size: random.standard_normal(size).astype(np.float32)
    weights = {"bytes": make(256, shape.inputs) / 2}
    for width in shape.widths:
        size = width * shape.inputs
        weights[f"filter {width}"] = make(size, shape.filters) / np.float32(np.sqrt(size))
        weights[f"bias {width}"] = np.zeros(shape.filters, np.float32)
    weights["labels"] = make(len(shape.widths) * shape.filters, labels) * np.float32(0.1)
    weights["label bias"] = np.zeros(labels, np.float32)
    return weights


def neighbourhoods(vectors: np.ndarray, width: int) -> np.ndarray:
    """The vectors of every ``width`` neighbouring bytes side by side."""
    windows, length, size = vectors.shape
    count = length - width + 1
    side_by_side = np.empty((windows, count, width, size), np.float32)
    for k in range(width):
        side_by_side[:, :, k] = vectors[:, k:k + count]
    return side_by_side.reshape(windows, count, width * size)


def answers(w: Weights, shape: Shape, windows: np.ndarray) -> tuple[np.ndarray, list[tuple]]:
    """The strongest answer of each filter in each window, and where it was given."""
    vectors, strongest, kept = w["bytes"][windows], [], []
    for width in shape.widths:
        near = neighbourhoods(vectors, width)
        heard = near @ w[f"filter {width}"]
        place = heard.argmax(axis=1)
        best = np.take_along_axis(heard, place[:, None], axis=1)[:, 0] + w[f"bias {width}"]
        strongest.append(np.maximum(best, 0))
        kept.append((near, place, best > 0))
    return np.concatenate(strongest, axis=1), kept


def log_chances(w: Weights, strongest: np.ndarray) -> np.ndarray:
    """Natural log chances of the labels."""
    scores = strongest @ w["labels"] + w["label bias"]
    scores -= scores.max(axis=1, keepdims=True)
    return scores - np.log(np.exp(scores).sum(axis=1, keepdims=True))


def slopes(w: Weights, shape: Shape, windows: np.ndarray, wanted: np.ndarray) -> Weights:
    """How the mean log loss of the ``wanted`` labels changes with each weight."""
    strongest, kept = answers(w, shape, windows)
    change = np.exp(log_chances(w, strongest))
    change[np.arange(len(wanted)), wanted] -= 1
    change /= len(wanted)
    found = {"labels": strongest.T @ change, "label bias": change.sum(axis=0), "bytes": np.zeros_like(w["bytes"])}
    back = np.split(change @ w["labels"].T, len(shape.widths), axis=1)
    rows = np.arange(len(windows))[:, None]
    for width, part, (near, place, active) in zip(shape.widths, back, kept):
        part = part * active
        found[f"bias {width}"] = part.sum(axis=0)
        found[f"filter {width}"] = np.einsum("bfd,bf->df", near[rows, place], part)
        # Only the bytes under a filter's strongest answer are moved.
        moved = (part[:, :, None] * w[f"filter {width}"].T).reshape(*part.shape, width, shape.inputs)
        for k in range(width):
            np.add.at(found["bytes"], windows[rows, place + k], moved[:, :, k])
    return found


def trained(windows: np.ndarray, wanted: np.ndarray, labels: int, shape: Shape,
            passes: int = 4, batch: int = 128, rate: float = 0.005, seed: int = 1) -> Weights:
    """Weights after ``passes`` over the windows (bytes) and their label numbers, by Adam steps."""
    w, random, step = first_weights(shape, labels, seed), np.random.default_rng(seed), 0
    mean = {k: np.zeros_like(v) for k, v in w.items()}
    square = {k: np.zeros_like(v) for k, v in w.items()}
    for turn in range(passes):
        order = random.permutation(len(windows))
        for begin in range(0, len(order), batch):
            chosen, step = order[begin:begin + batch], step + 1
            pace = rate / (1 + turn) * np.sqrt(1 - 0.999**step) / (1 - 0.9**step)
            for name, slope in slopes(w, shape, windows[chosen], wanted[chosen]).items():
                mean[name] += 0.1 * (slope - mean[name])
                square[name] += 0.001 * (slope * slope - square[name])
                w[name] -= (pace * mean[name] / (np.sqrt(square[name]) + 1e-7)).astype(np.float32)
    return w
