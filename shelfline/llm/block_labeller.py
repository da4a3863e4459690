"""A bidirectional LSTM in numpy that labels every block of a page as main text or not."""

from __future__ import annotations

import numpy as np

HIDDEN = 16
STEP = 0.01


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def positions(lengths: np.ndarray, backward: bool) -> np.ndarray:
    """``[step, page]``: the row that each page reads at each step; past its end, the row after the last."""
    steps, starts = np.arange(lengths.max())[:, None], np.cumsum(lengths) - lengths
    rows = starts + (lengths - 1 - steps if backward else steps)
    return np.where(steps < lengths, rows, lengths.sum())


class Direction:
    """One LSTM over the blocks of many pages at once, read forwards or backwards."""

    def __init__(self, inputs: int, backward: bool, rnd: np.random.Generator):
        self.backward = backward
        scale = 1 / np.sqrt(HIDDEN)
        self.weights = {
            "input": rnd.uniform(-scale, scale, (inputs, 4 * HIDDEN)).astype(np.float32),
            "state": rnd.uniform(-scale, scale, (HIDDEN, 4 * HIDDEN)).astype(np.float32),
        }

    def forward(self, rows: np.ndarray, lengths: np.ndarray, remember: bool = False) -> np.ndarray:
        """The hidden state at every row."""
        where = positions(lengths, self.backward)
        gates = np.vstack([rows @ self.weights["input"], np.zeros((1, 4 * HIDDEN), np.float32)])
        out = np.zeros((len(rows) + 1, HIDDEN), dtype=np.float32)
        state = cell = np.zeros((len(lengths), HIDDEN), dtype=np.float32)
        self.trace = []
        for at in where:
            total = gates[at] + state @ self.weights["state"]
            opened = sigmoid(total[:, : 3 * HIDDEN])
            let_in, keep, let_out = np.split(opened, 3, axis=1)
            new = np.tanh(total[:, 3 * HIDDEN :])
            before, cell_before = state, cell
            cell = keep * cell + let_in * new
            squashed = np.tanh(cell)
            state = let_out * squashed
            out[at] = state
            if remember:
                self.trace.append((at, let_in, keep, let_out, new, squashed, before, cell_before))
        return out[:-1]

    def gradients(self, rows: np.ndarray, slopes: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the weights, given the loss's slope at every hidden state."""
        slopes = np.vstack([slopes, np.zeros((1, HIDDEN), np.float32)])
        by_gate = np.zeros((len(rows) + 1, 4 * HIDDEN), dtype=np.float32)
        by_state = np.zeros_like(self.weights["state"])
        from_state = from_cell = np.float32(0)
        for at, let_in, keep, let_out, new, squashed, before, cell_before in reversed(self.trace):
            real = (at < len(rows))[:, None]
            slope = slopes[at] + from_state
            cell = slope * let_out * (1 - squashed**2) + from_cell
            parts = [
                cell * new * let_in * (1 - let_in),
                cell * cell_before * keep * (1 - keep),
                slope * squashed * let_out * (1 - let_out),
                cell * let_in * (1 - new**2),
            ]
            total = np.hstack(parts) * real
            by_gate[at] = total
            by_state += before.T @ total
            from_state, from_cell = total @ self.weights["state"].T, cell * keep * real
        return {"input": rows.T @ by_gate[:-1], "state": by_state}


class BlockLabeller:
    """Reads a page's blocks in both directions, so each label depends on the whole page."""

    def __init__(self, inputs: int, seed: int = 0):
        rnd = np.random.default_rng(seed)
        self.directions = [Direction(inputs, backward, rnd) for backward in (False, True)]
        self.top = {"top": rnd.normal(0, 0.1, 2 * HIDDEN + 1).astype(np.float32)}

    def scores(self, rows: np.ndarray, lengths: np.ndarray, remember: bool = False) -> np.ndarray:
        """The probability of being main text, for each block of pages with ``lengths`` blocks."""
        states = [d.forward(rows, lengths, remember) for d in self.directions]
        self.states = np.hstack([*states, np.ones((len(rows), 1), np.float32)])
        return sigmoid(self.states @ self.top["top"])

    def fit(self, pages: list[tuple[np.ndarray, np.ndarray]], epochs: int = 8, batch: int = 32, seed: int = 0) -> None:
        """Learn from ``(features, labels)`` of labelled pages, by gradient descent with momentum (Adam)."""
        rnd, turn = np.random.default_rng(seed), 0
        groups = [*(d.weights for d in self.directions), self.top]
        moments = [{k: [np.zeros_like(w), np.zeros_like(w)] for k, w in g.items()} for g in groups]
        for _ in range(epochs):
            order = rnd.permutation(len(pages))
            for chosen in np.array_split(order, max(1, len(pages) // batch)):
                rows = np.vstack([pages[i][0] for i in chosen])
                truth = np.concatenate([pages[i][1] for i in chosen]).astype(np.float32)
                error = self.scores(rows, np.array([len(pages[i][0]) for i in chosen]), remember=True) - truth
                error = (error / len(error)).astype(np.float32)
                slopes = np.split(np.outer(error, self.top["top"][:-1]), 2, axis=1)
                found = [d.gradients(rows, s) for d, s in zip(self.directions, slopes, strict=True)]
                turn += 1
                for group, moment, slope in zip(groups, moments, [*found, {"top": self.states.T @ error}], strict=True):
                    for name, weight in group.items():
                        first, second = moment[name]
                        first += 0.1 * (slope[name] - first)
                        second += 0.01 * (slope[name] ** 2 - second)
                        weight -= STEP * (first / (1 - 0.9**turn)) / (np.sqrt(second / (1 - 0.99**turn)) + 1e-7)
        for direction in self.directions:
            direction.trace = []
        self.states = None
