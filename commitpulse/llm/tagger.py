"""A small character tagger in numpy: bidirectional LSTM with CRF transitions."""

from __future__ import annotations

import numpy as np

HIDDEN = 16
SYMBOLS = 98  # printable ASCII, line breaks and tabs as one, other characters as one, padding


def encode(text: str, width: int) -> np.ndarray:
    """Symbol of each character, padded to ``width``."""
    codes = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.int64)[:width]
    symbols = np.where((codes >= 32) & (codes < 127), codes - 32, np.where(codes < 32, 95, 96))
    return np.concatenate([symbols, np.full(width - len(symbols), 97)])


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


class Tagger:
    """Tags each character with one of ``tags`` labels. Texts come as arrays (texts, characters)."""

    def __init__(self, tags: int, seed: int = 0) -> None:
        rng = np.random.default_rng(seed)
        draw = lambda *shape: rng.normal(0, 0.2, shape)
        self.p = {}
        for way in "fb":
            self.p |= {f"in_{way}": draw(SYMBOLS, 4 * HIDDEN), f"re_{way}": draw(HIDDEN, 4 * HIDDEN)}
            self.p[f"in_{way}"][:, :HIDDEN] += 1.0  # remember by default
        self.p |= {"out": draw(2 * HIDDEN, tags), "bias": np.zeros(tags), "move": np.zeros((tags, tags))}

    def _run(self, x: np.ndarray, way: str) -> tuple[np.ndarray, list]:
        """Hidden states of one direction (time first), and what the gradient needs."""
        h = c = np.zeros((x.shape[1], HIDDEN))
        states, saved = np.empty((*x.shape, HIDDEN)), []
        for t in range(len(x)):
            gates = self.p[f"in_{way}"][x[t]] + h @ self.p[f"re_{way}"]
            f, i, o = (_sigmoid(gates[:, k * HIDDEN:(k + 1) * HIDDEN]) for k in range(3))
            g = np.tanh(gates[:, 3 * HIDDEN:])
            saved.append((h, c, f, i, o, g))
            c = f * c + i * g
            h = states[t] = o * np.tanh(c)
            saved[-1] += (np.tanh(c),)
        return states, saved

    def _emissions(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray, list, list]:
        ahead, saved_f = self._run(x, "f")
        back, saved_b = self._run(x[::-1], "b")
        both = np.concatenate([ahead, back[::-1]], axis=2)
        return both @ self.p["out"] + self.p["bias"], both, saved_f, saved_b

    def decode(self, texts: np.ndarray) -> np.ndarray:
        """Best tag sequence of each text."""
        scores = self._emissions(texts.T)[0]
        best, came = scores[0], []
        for t in range(1, len(scores)):
            ways = best[:, :, None] + self.p["move"]
            came.append(ways.argmax(axis=1))
            best = ways.max(axis=1) + scores[t]
        path = [best.argmax(axis=1)]
        for back in reversed(came):
            path.append(back[np.arange(len(back)), path[-1]])
        return np.stack(path[::-1], axis=1)

    def _gradient(self, texts: np.ndarray, tags: np.ndarray) -> dict[str, np.ndarray]:
        """Gradient of the mean negative log-likelihood."""
        x, y, move = texts.T, tags.T, self.p["move"]
        scores, both, saved_f, saved_b = self._emissions(x)
        steps, n, rows = len(x), x.shape[1], np.arange(x.shape[1])
        fore, rear = np.empty_like(scores), np.zeros_like(scores)
        total = lambda a, axis: (m := a.max(axis=axis, keepdims=True)).squeeze(axis) + np.log(np.exp(a - m).sum(axis=axis))
        fore[0] = scores[0]
        for t in range(1, steps):
            fore[t] = total(fore[t - 1][:, :, None] + move, 1) + scores[t]
        for t in range(steps - 2, -1, -1):
            rear[t] = total(move + (scores[t + 1] + rear[t + 1])[:, None, :], 2)
        whole = total(fore[-1], 1)
        d_scores = np.exp(fore + rear - whole[:, None])
        d_scores[np.arange(steps)[:, None], rows, y] -= 1
        pairs = np.exp(fore[:-1, :, :, None] + move + (scores + rear)[1:, :, None, :] - whole[:, None, None]).sum(axis=(0, 1))
        np.subtract.at(pairs, (y[:-1].ravel(), y[1:].ravel()), 1)
        d_both = d_scores @ self.p["out"].T
        grad = {"out": np.einsum("tnh,tnk->hk", both, d_scores), "bias": d_scores.sum(axis=(0, 1)), "move": pairs}
        for way, order, saved, d_h_all in (("f", x, saved_f, d_both[:, :, :HIDDEN]), ("b", x[::-1], saved_b, d_both[::-1, :, HIDDEN:])):
            d_in, d_re = np.zeros_like(self.p[f"in_{way}"]), np.zeros_like(self.p[f"re_{way}"])
            d_h = d_c = np.zeros((n, HIDDEN))
            for t in range(steps - 1, -1, -1):
                h, c, f, i, o, g, tanh_c = saved[t]
                d_h = d_h + d_h_all[t]
                d_c = d_c + d_h * o * (1 - tanh_c ** 2)
                gates = np.concatenate([d_c * c * f * (1 - f), d_c * g * i * (1 - i), d_h * tanh_c * o * (1 - o), d_c * i * (1 - g * g)], axis=1)
                np.add.at(d_in, order[t], gates)
                d_re += h.T @ gates
                d_h, d_c = gates @ self.p[f"re_{way}"].T, d_c * f
            grad |= {f"in_{way}": d_in, f"re_{way}": d_re}
        return {k: v / n for k, v in grad.items()}

    def fit(self, texts: np.ndarray, tags: np.ndarray, steps: int = 300, batch: int = 64, rate: float = 0.02, seed: int = 0) -> Tagger:
        """Adam over random batches."""
        rng = np.random.default_rng(seed)
        first, second = ({k: np.zeros_like(v) for k, v in self.p.items()} for _ in range(2))
        for step in range(1, steps + 1):
            pick = rng.integers(0, len(texts), batch)
            pace = rate * min(1.0, 2 * (1 - step / (steps + 1)))
            for k, g in self._gradient(texts[pick], tags[pick]).items():
                first[k] = 0.9 * first[k] + 0.1 * g
                second[k] = 0.99 * second[k] + 0.01 * g * g
                self.p[k] -= pace * (first[k] / (1 - 0.9 ** step)) / (np.sqrt(second[k] / (1 - 0.99 ** step)) + 1e-8)
        return self
