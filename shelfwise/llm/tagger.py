"""A character tagger: a bidirectional LSTM whose tags are joined by a linear-chain CRF, in NumPy.

A tag is the kind of the span that a character lies in, or 0 outside all.
Characters are told apart by class (digit, hexadecimal letter, other letter, each
mark), which is what the form of a number, key or address depends on.

Training runs on labelled windows of one length.  Tagging cuts texts of any length
into overlapping windows; of each window only the tags away from its edges count,
so every character is judged with text on both sides.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

WINDOW = 512
MARGIN = 32
#: Windows tagged at once.
BATCH = 1024
HIDDEN = 16

_SIGNS = "\n \"#$%&'()*+,-./:;<=>?@[]_{|}"
#: Classes: 0 any other character, then digits, letters by case and whether hexadecimal, and each sign.
CLASSES = np.zeros(129, np.uint8)
for _class, _chars in enumerate(["0123456789", "abcdef", "ghijklmnopqrstuvwxyz", "ABCDEF", "GHIJKLMNOPQRSTUVWXYZ", *_SIGNS], 1):
    CLASSES[[ord(c) for c in _chars]] = _class
CLASSES[128] = 3  # beyond ASCII: mostly letters
N_CLASSES = int(CLASSES.max()) + 1


def classes(text: str) -> np.ndarray:
    """The class of each code point."""
    return CLASSES[np.minimum(np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32), 128)]


@dataclass
class Tagger:
    """Weights for both directions (first axis) and four gates: input, forget, output and candidate."""

    inputs: np.ndarray  # 2, 4, classes, hidden
    hidden: np.ndarray  # 2, 4, hidden, hidden
    emit: np.ndarray  # 2, hidden, tags
    bias: np.ndarray  # tags
    step: np.ndarray  # tags, tags: from, to

    def arrays(self) -> list[np.ndarray]:
        return [self.inputs, self.hidden, self.emit, self.bias, self.step]


def untrained(tags: int, seed: int, hidden: int = HIDDEN) -> Tagger:
    rng = np.random.default_rng(seed)
    draw = lambda *shape: rng.normal(0, shape[-2] ** -0.5, shape).astype(np.float32)
    inputs = draw(2, 4, N_CLASSES, hidden)
    inputs[:, 1] += 1  # remember by default
    return Tagger(inputs, draw(2, 4, hidden, hidden), draw(2, hidden, tags), np.zeros(tags, np.float32), np.zeros((tags, tags), np.float32))


def _log_sum(values: np.ndarray, axis: int) -> np.ndarray:
    top = values.max(axis, keepdims=True)
    return (np.log(np.exp(values - top).sum(axis, keepdims=True)) + top).squeeze(axis)


def gradients(model: Tagger, codes: np.ndarray, tags: np.ndarray) -> tuple[float, list[np.ndarray]]:
    """Mean loss a character, and its gradient for each of the model's arrays; ``codes`` and ``tags`` are steps x windows."""
    steps, n = codes.shape
    size = model.hidden.shape[-1]
    both = np.stack([codes, codes[::-1]], 1)  # the second direction reads backwards
    h, c = np.zeros((steps + 1, 2, n, size), np.float32), np.zeros((steps + 1, 2, n, size), np.float32)
    gates, out = np.zeros((steps, 2, 4, n, size), np.float32), np.zeros((steps, 2, n, size), np.float32)
    for t in range(steps):
        z = np.matmul(h[t][:, None], model.hidden)
        z += np.stack([np.take(model.inputs[d], both[t, d], 1) for d in (0, 1)])
        gates[t, :, :3] = 0.5 * np.tanh(0.5 * z[:, :3]) + 0.5
        gates[t, :, 3] = np.tanh(z[:, 3])
        i, f, o, g = gates[t].swapaxes(0, 1)
        c[t + 1] = f * c[t] + i * g
        out[t] = np.tanh(c[t + 1])
        h[t + 1] = o * out[t]
    seen = np.stack([h[1:, 0], h[:0:-1, 1]], 1)
    score = np.matmul(seen, model.emit).sum(1) + model.bias
    # Chain: log-sums of all paths up to each step, and from it on.
    ahead, back = np.empty_like(score), np.zeros_like(score)
    ahead[0] = score[0]
    for t in range(1, steps):
        ahead[t] = _log_sum(ahead[t - 1][:, :, None] + model.step, 1) + score[t]
        back[-t - 1] = _log_sum(model.step + (score[-t] + back[-t])[:, None, :], 2)
    total = _log_sum(ahead[-1], 1)
    truth = np.eye(len(model.bias), dtype=np.float32)[tags]
    path = (score * truth).sum((0, 2)) + model.step[tags[:-1], tags[1:]].sum(0)
    d_score = (np.exp(ahead + back - total[:, None]) - truth) / (steps * n)
    pair = np.exp(ahead[:-1, :, :, None] + model.step + (score[1:] + back[1:])[:, :, None, :] - total[:, None, None])
    k = len(model.bias)
    d_step = (pair.sum((0, 1)) - truth[:-1].reshape(-1, k).T @ truth[1:].reshape(-1, k)) / (steps * n)
    d_emit = np.stack([seen[:, d].reshape(-1, size).T @ d_score.reshape(-1, k) for d in (0, 1)])
    d_seen = np.matmul(d_score[:, None], model.emit.swapaxes(1, 2))
    d_h_all = np.stack([d_seen[:, 0], d_seen[::-1, 1]], 1)
    d_inputs, d_hidden = np.zeros_like(model.inputs), np.zeros_like(model.hidden)
    d_h, d_c = np.zeros((2, n, size), np.float32), np.zeros((2, n, size), np.float32)
    d_z = np.empty((steps, 2, 4, n, size), np.float32)
    turned = model.hidden.swapaxes(2, 3)
    for t in reversed(range(steps)):
        i, f, o, g = gates[t].swapaxes(0, 1)
        d_h += d_h_all[t]
        d_c += d_h * o * (1 - out[t] ** 2)
        now = d_z[t]
        now[:, 0], now[:, 1] = d_c * g * i * (1 - i), d_c * c[t] * f * (1 - f)
        now[:, 2], now[:, 3] = d_h * out[t] * o * (1 - o), d_c * i * (1 - g**2)
        d_c *= f
        d_h = np.matmul(now, turned).sum(1)
    for d in (0, 1):
        one_hot = np.eye(N_CLASSES, dtype=np.float32)[both[:, d].ravel()]
        before = h[:-1, d].reshape(-1, size)
        for gate in range(4):
            flat = d_z[:, d, gate].reshape(-1, size)
            d_inputs[d, gate], d_hidden[d, gate] = one_hot.T @ flat, before.T @ flat
    return float((total - path).mean() / steps), [d_inputs, d_hidden, d_emit, d_score.sum((0, 1)), d_step]


def train(batches: Iterator[tuple[np.ndarray, np.ndarray]], tags: int, seed: int = 7, rate: float = 0.02, steps: int = 300) -> Tagger:
    """A tagger fitted with Adam to (codes, tags) batches, windows x characters each."""
    model = untrained(tags, seed)
    first, second = ([np.zeros_like(a) for a in model.arrays()] for _ in range(2))
    for k, (codes, truth) in enumerate(batches, 1):
        _, found = gradients(model, codes.T, truth.T)
        norm = max(1.0, float(np.sqrt(sum((g**2).sum() for g in found))) / 0.5)
        now = rate * min(1.0, 2 * (1 - (k - 1) / steps))
        for weight, m, v, g in zip(model.arrays(), first, second, found):
            g = g / norm
            m += 0.1 * (g - m)
            v += 0.01 * (g**2 - v)
            weight -= now * (m / (1 - 0.9**k)) / (np.sqrt(v / (1 - 0.99**k)) + 1e-6)
    return model


def _add_emissions(model: Tagger, direction: int, codes: np.ndarray, live: np.ndarray, score: np.ndarray) -> None:
    """Add one direction's tag scores (steps x tags x windows); at step t the first ``live[t]`` windows have text."""
    steps, n = codes.shape
    # A sigmoid is half of one more than the tanh of half its argument.  The outer halves are left out of the
    # state, which so is twice as large, and put into the weights that it meets.
    half = np.array([0.5, 0.5, 0.5, 1], np.float32)[:, None, None]
    table, hidden = model.inputs[direction] * half, model.hidden[direction] * half / 2
    h, c = (np.zeros((n, hidden.shape[-1]), np.float32) for _ in range(2))
    emit = np.ascontiguousarray(model.emit[direction].T) / 2
    # Backwards, a shorter window joins in, with an empty state, where its text begins.
    for t in reversed(range(steps)) if direction else range(steps):
        k = live[t]
        z = np.take(table, codes[t, :k], 1)
        z += np.matmul(h[:k], hidden)
        np.tanh(z, out=z)
        z[:3] += 1
        c[:k] *= z[1]
        z[0] *= z[3]
        c[:k] += z[0]
        c[:k] *= 0.5
        np.tanh(c[:k], out=h[:k])
        h[:k] *= z[2]
        score[t, :, :k] += np.matmul(emit, h[:k].T)


def _best_tags(model: Tagger, codes: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The tags of the best path through each window (windows x characters), longest windows first."""
    n, steps = codes.shape
    live = np.searchsorted(-size, -np.arange(steps), side="left")  # windows longer than t
    score = np.empty((steps, len(model.bias), n), np.float32)
    score[:] = model.bias[:, None]
    for direction in (0, 1):
        _add_emissions(model, direction, np.ascontiguousarray(codes.T), live, score)
    # The best path through each tag is the best one up to it and the best one from it on.
    into, onto = model.step.T[:, :, None], model.step[:, :, None]
    ahead, back = score.copy(), np.zeros_like(score)
    for t in range(1, steps):
        k = live[t]
        ahead[t, :, :k] += (ahead[t - 1, :, :k] + into).max(1)
    for t in range(steps - 2, -1, -1):
        k = live[t + 1]
        back[t, :, :k] = ((score[t + 1, :, :k] + back[t + 1, :, :k]) + onto).max(1)
    ahead += back
    return ahead.argmax(1).T.astype(np.uint8)


def tag(model: Tagger, texts: list[np.ndarray]) -> list[np.ndarray]:
    """Each text's tags, from its character classes; a text's tags don't depend on the others."""
    stride = WINDOW - 2 * MARGIN
    out = [np.zeros(len(t), np.uint8) for t in texts]
    windows = [(i, at) for i, t in enumerate(texts) for at in range(0, max(len(t) - 2 * MARGIN, min(len(t), 1)), stride)]
    length = np.array([min(WINDOW, len(texts[i]) - at) for i, at in windows], int)
    order = np.argsort(-length, kind="stable")
    for start in range(0, len(order), BATCH):
        chosen = order[start : start + BATCH]
        size = length[chosen]
        codes = np.zeros((len(chosen), size[0]), np.uint8)
        for row, w in enumerate(chosen):
            i, at = windows[w]
            codes[row, : size[row]] = texts[i][at : at + size[row]]
        found = _best_tags(model, codes, size)
        for row, w in enumerate(chosen):
            i, at = windows[w]
            lo = MARGIN if at else 0
            hi = size[row] if at + size[row] == len(texts[i]) else size[row] - MARGIN
            out[i][at + lo : at + hi] = found[row, lo:hi]
    return out
