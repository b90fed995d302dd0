"""A character tagger in numpy: bidirectional LSTM emissions under CRF transitions."""

from __future__ import annotations

import numpy as np

#: Codes: 0 pads, 1 to 95 are printable ASCII, 96 other letters, 97 anything else.
N_CODES = 98


def char_codes(text: str) -> np.ndarray:
    """The code of each character of ``text``."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    codes = np.where((points >= 32) & (points < 127), points - 31, np.where(points >= 170, 96, 97))
    return codes.astype(np.int16)


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.squeeze(top, axis) + np.log(np.exp(x - top).sum(axis=axis))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


class CharTagger:
    """Tags windows of character codes; all windows of a batch have one length."""

    def __init__(self, n_tags: int, hidden: int = 16, seed: int = 3):
        rng = np.random.default_rng(seed)
        self.n_tags, self.hidden = n_tags, hidden
        self.p = {}
        for side in "fb":
            self.p |= {f"x{side}": rng.normal(0, 0.3, (N_CODES, 4 * hidden)),
                       f"u{side}": rng.normal(0, 1 / np.sqrt(hidden), (hidden, 4 * hidden))}
            self.p[f"x{side}"][:, hidden:2 * hidden] += 1.0  # begin by remembering
        self.p |= {"out": rng.normal(0, 1 / np.sqrt(hidden), (2 * hidden, n_tags)), "bias": np.zeros(n_tags),
                   "step": np.zeros((n_tags, n_tags)), "start": np.zeros(n_tags)}

    def _run(self, codes: np.ndarray, side: str) -> tuple[np.ndarray, list]:
        h_n, (n, t) = self.hidden, codes.shape
        h, c, out, kept = np.zeros((n, h_n)), np.zeros((n, h_n)), np.zeros((n, t, h_n)), []
        for k in range(t) if side == "f" else range(t - 1, -1, -1):
            a = self.p["x" + side][codes[:, k]] + h @ self.p["u" + side]
            gates, g = _sigmoid(a[:, :3 * h_n]), np.tanh(a[:, 3 * h_n:])
            i, f, o = gates[:, :h_n], gates[:, h_n:2 * h_n], gates[:, 2 * h_n:]
            before = (h, c)
            c = f * c + i * g
            squashed = np.tanh(c)
            h = o * squashed
            out[:, k] = h
            kept.append((k, before, i, f, o, g, squashed))
        return out, kept

    def _unrun(self, codes: np.ndarray, side: str, kept: list, d_out: np.ndarray, grads: dict) -> None:
        d_h, d_c = np.zeros_like(d_out[:, 0]), np.zeros_like(d_out[:, 0])
        d_x, d_u, u = np.zeros_like(self.p["x" + side]), np.zeros_like(self.p["u" + side]), self.p["u" + side]
        for k, (h, c), i, f, o, g, squashed in reversed(kept):
            d_h = d_h + d_out[:, k]
            d_c = d_c + d_h * o * (1 - squashed ** 2)
            d_a = np.hstack([d_c * g * i * (1 - i), d_c * c * f * (1 - f), d_h * squashed * o * (1 - o), d_c * i * (1 - g ** 2)])
            np.add.at(d_x, codes[:, k], d_a)
            d_u += h.T @ d_a
            d_h, d_c = d_a @ u.T, d_c * f
        grads["x" + side], grads["u" + side] = d_x, d_u

    def emissions(self, codes: np.ndarray) -> np.ndarray:
        both = np.concatenate([self._run(codes, "f")[0], self._run(codes, "b")[0]], axis=2)
        return both @ self.p["out"] + self.p["bias"]

    def decode(self, codes: np.ndarray) -> np.ndarray:
        """The likeliest tags of each window, by the Viterbi recursion over the transitions."""
        e = self.emissions(codes)
        score, back = self.p["start"] + e[:, 0], []
        for k in range(1, e.shape[1]):
            ways = score[:, :, None] + self.p["step"]
            back.append(ways.argmax(1))
            score = ways.max(1) + e[:, k]
        tags = [score.argmax(1)]
        for came in reversed(back):
            tags.append(came[np.arange(len(codes)), tags[-1]])
        return np.stack(tags[::-1], axis=1)

    def gradients(self, codes: np.ndarray, tags: np.ndarray) -> tuple[float, dict]:
        """Mean negative log likelihood per window of ``tags``, and its gradients."""
        n, t = codes.shape
        fwd, kept_f = self._run(codes, "f")
        bwd, kept_b = self._run(codes, "b")
        both = np.concatenate([fwd, bwd], axis=2)
        e, step, rows = both @ self.p["out"] + self.p["bias"], self.p["step"], np.arange(n)
        ahead, behind = [self.p["start"] + e[:, 0]], [np.zeros((n, self.n_tags))]
        for k in range(1, t):
            ahead.append(_log_sum(ahead[-1][:, :, None] + step, 1) + e[:, k])
            behind.append(_log_sum(step + (e[:, t - k] + behind[-1])[:, None, :], 2))
        behind.reverse()
        total = _log_sum(ahead[-1], 1)
        right = self.p["start"][tags[:, 0]] + e[rows[:, None], np.arange(t), tags].sum(1) + step[tags[:, :-1], tags[:, 1:]].sum(1)
        d_e = np.exp(np.stack(ahead, 1) + np.stack(behind, 1) - total[:, None, None])
        d_start = d_e[:, 0].sum(0) - np.bincount(tags[:, 0], minlength=self.n_tags)
        d_step = -np.bincount((tags[:, :-1] * self.n_tags + tags[:, 1:]).ravel(), minlength=self.n_tags ** 2).reshape(step.shape).astype(float)
        for k in range(1, t):
            d_step += np.exp(ahead[k - 1][:, :, None] + step + (e[:, k] + behind[k] - total[:, None])[:, None, :]).sum(0)
        d_e[rows[:, None], np.arange(t), tags] -= 1
        grads = {"out": np.einsum("nth,ntk->hk", both, d_e), "bias": d_e.sum((0, 1)), "step": d_step, "start": d_start}
        d_both = d_e @ self.p["out"].T
        self._unrun(codes, "f", kept_f, d_both[:, :, :self.hidden], grads)
        self._unrun(codes, "b", kept_b, d_both[:, :, self.hidden:], grads)
        return float((total - right).mean()), {k: g / n for k, g in grads.items()}

    def fit(self, codes: np.ndarray, tags: np.ndarray, epochs: int = 12, batch: int = 32, rate: float = 0.02) -> list[float]:
        """Learn ``tags`` with Adam in a fixed order and return the loss of each epoch."""
        rng, losses, t = np.random.default_rng(7), [], 0
        m, v = ({k: np.zeros_like(a) for k, a in self.p.items()} for _ in range(2))
        for _ in range(epochs):
            order, loss = rng.permutation(len(codes)), []
            for i in range(0, len(codes), batch):
                found, grads = self.gradients(codes[order[i:i + batch]], tags[order[i:i + batch]])
                loss.append(found)
                t += 1
                for k, g in grads.items():
                    g = np.clip(g, -5, 5)
                    m[k] += 0.1 * (g - m[k])
                    v[k] += 0.01 * (g * g - v[k])
                    self.p[k] -= rate * (m[k] / (1 - 0.9 ** t)) / (np.sqrt(v[k] / (1 - 0.99 ** t)) + 1e-8)
            losses.append(float(np.mean(loss)))
        return losses
