"""A character tagger: a bidirectional LSTM whose outputs a CRF decodes, in numpy.

Windows are arrays of character classes, one row per window.  All steps run on
a whole batch of windows at once.
"""

from __future__ import annotations

import numpy as np

CLASSES = 131  # ASCII, letters beyond it, other characters, padding
PADDING = 130


def character_classes(codes: np.ndarray) -> np.ndarray:
    """The class of each code point."""
    return np.where(codes < 128, codes, np.where(codes >= 0xC0, 128, 129)).astype(np.int16)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


def _logsumexp(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis, keepdims=True)
    return np.squeeze(top, axis) + np.log(np.exp(x - top).sum(axis))


class SpanTagger:
    """Tags each character with 0 (nothing) or the number of a kind of span."""

    def __init__(self, tags: int, hidden: int = 16, seed: int = 0):
        rng = np.random.default_rng(seed)
        self.tags, self.hidden = tags, hidden

        def normal(*shape: int, scale: float) -> np.ndarray:
            return rng.normal(0, scale, shape).astype(np.float32)

        self.p = {"out": normal(2 * hidden, tags, scale=0.2), "bias": np.zeros(tags, np.float32),
                  "step": np.zeros((tags, tags), np.float32)}
        for side in "fb":
            # Gates in the order input, forget, output, value; a character's row is its share of them.
            self.p["in_" + side] = normal(CLASSES, 4 * hidden, scale=0.3)
            self.p["in_" + side][:, hidden:2 * hidden] += 1
            self.p["rec_" + side] = normal(hidden, 4 * hidden, scale=hidden ** -0.5)

    def _lstm(self, x: np.ndarray, side: str, keep: list | None = None) -> np.ndarray:
        """Hidden states by window and position; ``side`` b runs from the end."""
        n, length = x.shape
        size, table, rec = self.hidden, self.p["in_" + side], self.p["rec_" + side]
        h, c = np.zeros((n, size), np.float32), np.zeros((n, size), np.float32)
        out = np.empty((n, length, size), np.float32)
        for t in range(length) if side == "f" else reversed(range(length)):
            z = table[x[:, t]] + h @ rec
            gates, value = _sigmoid(z[:, :3 * size]), np.tanh(z[:, 3 * size:])
            before = (h, c)
            c = gates[:, size:2 * size] * c + gates[:, :size] * value
            squashed = np.tanh(c)
            h = gates[:, 2 * size:] * squashed
            out[:, t] = h
            if keep is not None:
                keep.append((t, gates, value, before, squashed))
        return out

    def _lstm_gradient(self, x: np.ndarray, side: str, steps: list, d_out: np.ndarray, grads: dict) -> None:
        size, rec = self.hidden, self.p["rec_" + side]
        table, d_rec = np.zeros_like(self.p["in_" + side]), np.zeros_like(rec)
        dh = dc = np.zeros((len(x), size), np.float32)
        for t, gates, value, (h, c), squashed in reversed(steps):
            i, f, o = gates[:, :size], gates[:, size:2 * size], gates[:, 2 * size:]
            dh = dh + d_out[:, t]
            dc = dc + dh * o * (1 - squashed ** 2)
            dz = np.concatenate([dc * value, dc * c, dh * squashed, dc * i], 1)
            dz[:, :3 * size] *= gates * (1 - gates)
            dz[:, 3 * size:] *= 1 - value ** 2
            np.add.at(table, x[:, t], dz)
            d_rec += h.T @ dz
            dh, dc = dz @ rec.T, dc * f
        grads["in_" + side], grads["rec_" + side] = table, d_rec

    def _gradients(self, x: np.ndarray, y: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean negative log-likelihood of the tags ``y``."""
        (n, length), step = x.shape, self.p["step"]
        kept: dict[str, list] = {"f": [], "b": []}
        states = np.concatenate([self._lstm(x, side, kept[side]) for side in "fb"], 2)
        scores = states @ self.p["out"] + self.p["bias"]
        ahead, back = np.empty_like(scores), np.zeros_like(scores)
        ahead[:, 0] = scores[:, 0]
        for t in range(1, length):
            ahead[:, t] = scores[:, t] + _logsumexp(ahead[:, t - 1, :, None] + step, 1)
        for t in reversed(range(length - 1)):
            back[:, t] = _logsumexp((scores[:, t + 1] + back[:, t + 1])[:, None] + step, 2)
        total = _logsumexp(ahead[:, -1], 1)[:, None, None]
        d_scores = np.exp(ahead + back - total)
        pairs = np.exp(ahead[:, :-1, :, None] + step + (scores + back)[:, 1:, None] - total[..., None]).sum((0, 1))
        np.subtract.at(pairs, (y[:, :-1].ravel(), y[:, 1:].ravel()), 1)
        d_scores[np.arange(n)[:, None], np.arange(length), y] -= 1
        d_scores /= n
        grads = {"step": pairs / n, "bias": d_scores.sum((0, 1)), "out": np.einsum("nth,ntk->hk", states, d_scores)}
        d_states = d_scores @ self.p["out"].T
        for side, part in zip("fb", np.split(d_states, 2, 2)):
            self._lstm_gradient(x, side, kept[side], part, grads)
        return grads

    def fit(self, x: np.ndarray, y: np.ndarray, epochs: int = 12, batch: int = 64, rate: float = 0.01, seed: int = 0) -> None:
        """Train by Adam on windows ``x`` with tags ``y``."""
        rng = np.random.default_rng(seed)
        mean, square = ({k: np.zeros_like(v) for k, v in self.p.items()} for _ in range(2))
        done = 0
        for _ in range(epochs):
            order = rng.permutation(len(x))
            for at in range(0, len(x), batch):
                done += 1
                for k, g in self._gradients(x[order[at:at + batch]], y[order[at:at + batch]]).items():
                    g = np.clip(g, -5, 5)
                    mean[k] += 0.1 * (g - mean[k])
                    square[k] += 0.001 * (g * g - square[k])
                    self.p[k] -= rate * (mean[k] / (1 - 0.9 ** done) / (np.sqrt(square[k] / (1 - 0.999 ** done)) + 1e-8)).astype(np.float32)

    def decode(self, x: np.ndarray) -> np.ndarray:
        """The most likely tags of each window as a whole."""
        if not len(x):
            return np.zeros(x.shape, np.int8)
        scores = np.concatenate([self._lstm(x, side) for side in "fb"], 2) @ self.p["out"] + self.p["bias"]
        best, came = scores[:, 0], []
        for t in range(1, x.shape[1]):
            paths = best[:, :, None] + self.p["step"]
            came.append(paths.argmax(1))
            best = paths.max(1) + scores[:, t]
        tags = np.empty(x.shape, np.int8)
        tags[:, -1] = best.argmax(1)
        rows = np.arange(len(x))
        for t in reversed(range(x.shape[1] - 1)):
            tags[:, t] = came[t][rows, tags[:, t + 1]]
        return tags
