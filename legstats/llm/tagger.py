"""A character tagger: a bidirectional LSTM whose scores a CRF turns into spans.

Texts are read through windows of fixed length.  Kinds of spans are numbered from 1;
a span's first character is tagged ``2 * kind - 1`` and its others ``2 * kind``.
"""

from __future__ import annotations

import string

import numpy as np

#: Characters in one window, and between the starts of neighbouring windows.  A span of
#: up to half a window lies whole in at least one.
WINDOW = 96
STEP = WINDOW // 2

_SIGNS = string.ascii_lowercase + string.punctuation + " \n"
_PADDING, _DIGIT, _LETTER, _OTHER = range(4)
SYMBOLS = 4 + len(_SIGNS)
_FORBIDDEN = -1e4

_ASCII = np.full(128, _OTHER)
_ASCII[[ord(sign) for sign in _SIGNS]] = range(4, SYMBOLS)
_ASCII[[ord(letter) for letter in string.ascii_uppercase]] = _ASCII[[ord(letter) for letter in string.ascii_lowercase]]
_ASCII[[ord(digit) for digit in string.digits]] = _DIGIT


def symbols(text: str) -> np.ndarray:
    """``WINDOW`` symbols for a window's text: digits are alike, and so are all letters
    outside ASCII and the two cases of a letter."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
    found = np.where(codes < 128, _ASCII[np.minimum(codes, 127)], _LETTER)
    return np.pad(found, (0, WINDOW - len(found)), constant_values=_PADDING)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (np.tanh(0.5 * x) + 1)


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return (np.log(np.exp(x - top).sum(axis=axis, keepdims=True)) + top).squeeze(axis)


class Tagger:
    """``weights``: per direction the gates' inputs from each symbol (``symbol``) and from
    the state before (``state``); tag scores from both states (``tag``, ``bias``); and the
    CRF's scores for one tag after another (``follow``)."""

    def __init__(self, kinds: int, hidden: int = 24, seed: int = 1) -> None:
        draw, tags = np.random.default_rng(seed), 2 * kinds + 1
        self.hidden = hidden
        self.weights = {
            "symbol": draw.normal(0, 0.2, (2, SYMBOLS, 4 * hidden)),
            "state": draw.normal(0, hidden**-0.5, (2, hidden, 4 * hidden)),
            "tag": draw.normal(0, hidden**-0.5, (2 * hidden, tags)),
            "bias": np.zeros(tags),
            "follow": np.zeros((tags, tags)),
        }
        self.weights["symbol"][:, :, hidden : 2 * hidden] += 1  # remember at first
        self.weights = {name: w.astype(np.float32) for name, w in self.weights.items()}
        inner = np.arange(tags) // 2 * 2 * (np.arange(tags) % 2 == 0)  # a span's later tags
        same_kind = (np.arange(tags)[:, None] + 1) // 2 == (np.arange(tags)[None, :] + 1) // 2
        self.allowed = (inner == 0)[None, :] | same_kind

    def _states(self, inputs: np.ndarray, keep: bool) -> tuple[np.ndarray, list]:
        """Both directions' states ``[place, window, 2 * hidden]``, and what learning needs."""
        windows, places = inputs.shape
        size, w = self.hidden, self.weights
        both = np.stack([inputs.T, inputs.T[::-1]])
        state, cell = np.zeros((2, 2, windows, size), w["state"].dtype)
        states, trace = np.empty((2, places, windows, size), w["state"].dtype), []
        for at in range(places):
            gates = state @ w["state"]
            gates[0] += w["symbol"][0][both[0, at]]
            gates[1] += w["symbol"][1][both[1, at]]
            opened = _sigmoid(gates[..., : 3 * size])
            new = np.tanh(gates[..., 3 * size :])
            before, cell = cell, opened[..., size : 2 * size] * cell + opened[..., :size] * new
            shown = np.tanh(cell)
            if keep:
                trace.append((state, before, opened, new, shown))
            state = opened[..., 2 * size :] * shown
            states[:, at] = state
        return np.concatenate([states[0], states[1, ::-1]], axis=2), trace

    def _follow(self) -> np.ndarray:
        return np.where(self.allowed, self.weights["follow"], _FORBIDDEN)

    def loss(self, inputs: np.ndarray, tags: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean negative log-likelihood of ``tags`` for the windows, and its gradients."""
        w, size, (windows, places) = self.weights, self.hidden, inputs.shape
        states, trace = self._states(inputs, keep=True)
        scores, follow, tags = states @ w["tag"] + w["bias"], self._follow(), tags.T
        forward, backward = np.empty_like(scores), np.zeros_like(scores)
        forward[0] = scores[0]
        for at in range(1, places):
            forward[at] = scores[at] + _log_sum(forward[at - 1][:, :, None] + follow, axis=1)
        for at in range(places - 2, -1, -1):
            backward[at] = _log_sum(follow + (scores[at + 1] + backward[at + 1])[:, None, :], axis=2)
        total = _log_sum(forward[-1], axis=1)
        row = np.arange(windows)
        told = scores[np.arange(places)[:, None], row, tags].sum() + follow[tags[:-1], tags[1:]].sum()

        d_scores = np.exp(forward + backward - total[:, None])
        d_scores[np.arange(places)[:, None], row, tags] -= 1
        pairs = forward[:-1, :, :, None] + follow + (scores + backward)[1:, :, None, :] - total[:, None, None]
        d_follow = np.exp(pairs).sum(axis=(0, 1))
        np.add.at(d_follow, (tags[:-1], tags[1:]), -1)
        d_states = d_scores @ w["tag"].T
        d_both = np.stack([d_states[:, :, :size], d_states[::-1, :, size:]])
        d_gates = np.empty((2, places, windows, 4 * size), states.dtype)
        d_state, d_cell = np.zeros((2, 2, windows, size), states.dtype)
        for at in range(places - 1, -1, -1):
            _, before, opened, new, shown = trace[at]
            enter, stay, leave = (opened[..., i * size : (i + 1) * size] for i in range(3))
            d_state = d_state + d_both[:, at]
            d_cell = d_cell + d_state * leave * (1 - shown**2)
            gates = d_gates[:, at]
            gates[..., :size] = d_cell * new * enter * (1 - enter)
            gates[..., size : 2 * size] = d_cell * before * stay * (1 - stay)
            gates[..., 2 * size : 3 * size] = d_state * shown * leave * (1 - leave)
            gates[..., 3 * size :] = d_cell * enter * (1 - new**2)
            d_state, d_cell = gates @ w["state"].transpose(0, 2, 1), d_cell * stay
        flat = d_gates.reshape(2, -1, 4 * size)
        before = np.stack([step[0] for step in trace], axis=1).reshape(2, -1, size)
        both = np.stack([inputs.T, inputs.T[::-1]]).reshape(2, 1, -1)
        gradients = {
            "symbol": (both == np.arange(SYMBOLS)[:, None]).astype(flat.dtype) @ flat,
            "state": before.transpose(0, 2, 1) @ flat,
            "tag": states.reshape(-1, 2 * size).T @ d_scores.reshape(-1, d_scores.shape[2]),
            "bias": d_scores.sum(axis=(0, 1)),
            "follow": np.where(self.allowed, d_follow, 0),
        }
        return float(total.sum() - told) / windows, {name: g / windows for name, g in gradients.items()}

    def train(self, inputs: np.ndarray, tags: np.ndarray, steps: int = 400, batch: int = 32, rate: float = 0.01) -> Tagger:
        """Learns from tagged windows with Adam; the same windows give the same tagger."""
        draw = np.random.default_rng(0)
        mean = {name: np.zeros_like(w) for name, w in self.weights.items()}
        spread = {name: np.zeros_like(w) for name, w in self.weights.items()}
        for step in range(1, steps + 1):
            chosen = draw.integers(0, len(inputs), batch)
            _, gradients = self.loss(inputs[chosen], tags[chosen])
            norm = sum(float((g**2).sum()) for g in gradients.values()) ** 0.5
            for name, gradient in gradients.items():
                gradient = gradient * min(1, 5 / norm)
                mean[name] = 0.9 * mean[name] + 0.1 * gradient
                spread[name] = 0.99 * spread[name] + 0.01 * gradient**2
                adapted = mean[name] / (1 - 0.9**step) / (np.sqrt(spread[name] / (1 - 0.99**step)) + 1e-8)
                self.weights[name] -= (rate * (1 - step / (steps + 1)) * adapted).astype(np.float32)
        return self

    def decode(self, inputs: np.ndarray) -> np.ndarray:
        """The likeliest tags of every window."""
        states, _ = self._states(inputs, keep=False)
        scores, follow = states @ self.weights["tag"] + self.weights["bias"], self._follow()
        came = np.empty(scores.shape, np.int8)
        best = scores[0]
        for at in range(1, len(scores)):
            reached = best[:, :, None] + follow
            came[at] = reached.argmax(axis=1)
            best = reached.max(axis=1) + scores[at]
        tags = np.empty(inputs.shape, np.int8)
        tags[:, -1] = best.argmax(axis=1)
        for at in range(len(scores) - 1, 0, -1):
            tags[:, at - 1] = came[at][np.arange(len(inputs)), tags[:, at]]
        return tags


def tags_of(spans: list[tuple[int, int, int]]) -> np.ndarray:
    """The tags of one window for its ``(kind, start, end)``, which can reach over its edges."""
    tags = np.zeros(WINDOW, np.int8)
    for kind, start, end in spans:
        tags[max(start, 0) : max(end, 0)] = 2 * kind
        if 0 <= start < WINDOW:
            tags[start] = 2 * kind - 1
    return tags


def spans_of(tags: np.ndarray) -> list[tuple[int, int, int, int]]:
    """``(window, kind, start, end)`` of all spans in windows' tags."""
    before = np.pad(tags, ((0, 0), (1, 0)))[:, :-1]
    row, start = np.nonzero((tags % 2 == 1) | ((tags > 0) & (before != tags) & (before != tags - 1)))
    found = []
    for window, at in zip(row.tolist(), start.tolist(), strict=True):
        kind = (int(tags[window, at]) + 1) // 2
        after = np.flatnonzero(tags[window, at + 1 :] != 2 * kind)
        found.append((window, kind, at, at + 1 + (int(after[0]) if len(after) else tags.shape[1] - at - 1)))
    return found
