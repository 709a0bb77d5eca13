"""A small causal self-attention model over token classes, trained and applied in numpy."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np

# Class ids with a fixed meaning: nothing (before a text), and the start and end of a text.
PAD, EDGE = 0, 1
# Bound of all weights but the last class's own; no exponent then leaves the range of 32-bit floats.
LARGEST = 1.5


class Attention:
    """One head of causal self-attention over a window, plus the last class itself.

    ``context`` is the window's length; only its last ``stride`` places are
    predicted, so each of them sees at least ``context - stride`` places before it.
    Queries, keys and values are sums of a class part and a place part.
    """

    def __init__(self, classes: int, context: int = 32, stride: int = 16, width: int = 16, seed: int = 5):
        rng = np.random.default_rng(seed)
        self.classes, self.context, self.stride, self.width = classes, context, stride, width
        shapes = {"query": (classes, width), "query_at": (stride, width), "key": (classes, width), "key_at": (context, width),
                  "value": (classes, width), "out": (width, classes), "next": (classes, classes)}
        self.weights = {k: rng.normal(0, 0.3, s).astype(np.float32) for k, s in shapes.items()}
        self.weights["next"][:] = 0
        places = np.arange(context)
        self.future = np.where(places[None, :] > places[context - stride:, None], -1e9, 0).astype(np.float32)

    def _forward(self, x: np.ndarray) -> dict[str, np.ndarray]:
        w, late = self.weights, x[:, self.context - self.stride:]
        query = w["query"][late] + w["query_at"]
        key = w["key"][x] + w["key_at"]
        value = w["value"][x]
        hidden = np.where(x == PAD, np.float32(-1e9), np.float32(0))[:, None, :]
        score = query @ key.transpose(0, 2, 1)
        score *= np.float32(self.width**-0.5)
        score += self.future
        score += hidden
        np.exp(score, out=score)
        score /= score @ np.ones((self.context, 1), np.float32)
        seen = (score @ value).reshape(-1, self.width)
        logit = seen @ w["out"]
        logit += w["next"][late.ravel()]
        return {"query": query, "key": key, "value": value, "share": score, "seen": seen, "logit": logit, "late": late}

    def log_probabilities(self, x: np.ndarray, target: np.ndarray) -> np.ndarray:
        """Natural log probability of ``target`` (windows, stride) after the windows ``x`` (windows, context).

        The same numbers as in training with fewer passes: hidden places and the
        sums of both softmaxes come out of the matrix products, as extra columns.
        """
        w, late = self.weights, x[:, self.context - self.stride:]
        scale = np.float32(self.width**-0.5)
        hidden = np.where(np.arange(self.classes) == PAD, np.float32(-1e9), np.float32(0))[:, None]
        query = np.hstack([w["query"] * scale, np.ones_like(hidden)])[late]
        query[:, :, :-1] += w["query_at"] * scale
        key = np.hstack([w["key"], hidden])[x]
        key[:, :, :-1] += w["key_at"]
        share = query @ key.transpose(0, 2, 1)
        np.exp(share, out=share)
        share *= self.future == 0
        seen = share @ np.hstack([w["value"], np.ones_like(hidden)])[x]
        logit = (seen[:, :, :-1] / seen[:, :, -1:]).reshape(-1, self.width) @ w["out"]
        logit += w["next"][late.ravel()]
        hit = logit[np.arange(len(logit)), target.ravel()]
        np.exp(logit, out=logit)
        return (hit - np.log(logit @ np.ones(self.classes, np.float32))).reshape(target.shape)

    def _sums(self, classes: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """The sum of the rows of each class."""
        counts = np.bincount(classes, minlength=self.classes)
        used = counts > 0
        sums = np.zeros((self.classes, rows.shape[1]), rows.dtype)
        sums[used] = np.add.reduceat(rows[np.argsort(classes, kind="stable")], (np.cumsum(counts) - counts)[used], axis=0)
        return sums

    def loss_and_gradients(self, x: np.ndarray, target: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean negative log probability of targets that are not PAD, and its gradient for every weight."""
        f, w = self._forward(x), self.weights
        wanted, counted = target.ravel(), target.ravel() != PAD
        p, places = f["logit"], np.arange(len(wanted))
        np.exp(p, out=p)
        total = p @ np.ones(self.classes, np.float32)
        loss = -np.log(np.maximum((p[places, wanted] / total)[counted], 1e-30)).mean()
        weight = (counted / max(1, counted.sum())).astype(p.dtype)
        p *= (weight / total)[:, None]
        p[places, wanted] -= weight
        seen = (p @ w["out"].T).reshape(f["query"].shape)
        share = seen @ f["value"].transpose(0, 2, 1)
        share -= (share * f["share"]).sum(axis=2, keepdims=True)
        share *= f["share"]
        share *= np.float32(self.width**-0.5)
        query, key, value = share @ f["key"], share.transpose(0, 2, 1) @ f["query"], f["share"].transpose(0, 2, 1) @ seen
        late, keys_values = f["late"].ravel(), self._sums(x.ravel(), np.concatenate([key, value], axis=2).reshape(-1, 2 * self.width))
        return float(loss), {
            "query": self._sums(late, query.reshape(-1, self.width)), "query_at": query.sum(axis=0),
            "key": keys_values[:, :self.width], "key_at": key.sum(axis=0), "value": keys_values[:, self.width:],
            "out": f["seen"].T @ p, "next": np.eye(self.classes, dtype=p.dtype)[late].T @ p}

    def start_from(self, pairs: np.ndarray) -> None:
        """Predict from the last class alone, by how often each class (column) follows each class (row)."""
        pairs = pairs + 5 * (pairs.sum(axis=0) + 1) / (pairs.sum() + self.classes)
        self.weights["next"] = np.log(pairs / pairs.sum(axis=1, keepdims=True)).astype(np.float32)

    def fit(self, batches: Iterable[tuple[float, np.ndarray, np.ndarray]]) -> None:
        """Take one step of Adam for each (rate, windows, targets)."""
        mean, square = ({k: np.zeros(v.shape, np.float32) for k, v in self.weights.items()} for _ in range(2))
        for step, (rate, x, target) in enumerate(batches, 1):
            _, grads = self.loss_and_gradients(x, target)
            for k, g in grads.items():
                mean[k] = 0.9 * mean[k] + 0.1 * g
                square[k] = 0.99 * square[k] + 0.01 * g * g
                move = mean[k] / (1 - 0.9**step) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-8)
                moved = self.weights[k] - rate * move
                self.weights[k] = (moved if k == "next" else moved.clip(-LARGEST, LARGEST)).astype(np.float32)

    def train(self, x: np.ndarray, target: np.ndarray, steps: int = 500, batch: int = 128, rate: float = 0.02, seed: int = 6) -> None:
        """Fit the weights to windows drawn at random, in ever smaller steps."""
        if not len(x):
            return
        rng = np.random.default_rng(seed)
        draws = (rng.integers(0, len(x), min(batch, len(x))) for _ in range(steps))
        self.fit((rate * (1 - step / (steps + 1)), x[chosen], target[chosen]) for step, chosen in enumerate(draws, 1))

    def windows(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Overlapping windows over texts of class ids, each place of a text predicted in exactly one.

        Returns the windows, their targets (PAD after a text's end) and the number
        of windows of each text. What is predicted is each text's classes, then EDGE.
        """
        lead, edge = bytes([PAD]) * (self.context - self.stride), bytes([EDGE])
        counts = np.array([-(-(len(t) + 1) // self.stride) for t in texts], np.int64)
        padded = [lead + edge + t + edge + bytes([PAD]) * (n * self.stride - len(t) - 1) for t, n in zip(texts, counts.tolist())]
        stream = np.frombuffer(b"".join(padded), np.uint8)
        begins = np.concatenate([[0], np.cumsum([len(p) for p in padded])[:-1]]) if texts else np.zeros(0, np.int64)
        within = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        starts = np.repeat(begins, counts) + within * self.stride
        places = starts[:, None] + np.arange(self.context + 1)
        both = stream[places] if len(places) else np.zeros((0, self.context + 1), np.uint8)
        return both[:, :-1], both[:, self.context - self.stride + 1:], counts

    def score(self, texts: list[bytes], at_once: int = 256) -> np.ndarray:
        """Natural log probability of each text of class ids and its end."""
        x, target, counts = self.windows(texts)
        sums = np.zeros(len(x))
        for start in range(0, len(x), at_once):
            part = slice(start, start + at_once)
            sums[part] = np.where(target[part] == PAD, 0, self.log_probabilities(x[part], target[part])).sum(axis=1, dtype=float)
        return np.add.reduceat(sums, np.cumsum(counts) - counts) if len(texts) else np.zeros(0)
