"""A bidirectional LSTM that labels every block of a page, in numpy."""

from __future__ import annotations

import numpy as np

HIDDEN = 20

Weights = dict[str, np.ndarray]


def new_weights(size: int, seed: int = 5) -> Weights:
    """Random weights for blocks with `size` features."""
    random = np.random.default_rng(seed)
    weights = {}
    for side in ("forth", "back"):
        weights[side] = random.normal(0, 0.15, (size + HIDDEN + 1, 4 * HIDDEN)).astype(np.float32)
        weights[side][-1, HIDDEN : 2 * HIDDEN] = 1
    weights["out"] = random.normal(0, 0.15, (size + 2 * HIDDEN + 1,)).astype(np.float32)
    return weights


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _pass(x: np.ndarray, mask: np.ndarray, w: np.ndarray) -> tuple[np.ndarray, list]:
    """States for pages x blocks x features, in the order of the blocks; what the way back needs."""
    n, length, size = x.shape
    ahead = x @ w[:size] + w[-1]
    h, c = np.zeros((n, HIDDEN), np.float32), np.zeros((n, HIDDEN), np.float32)
    states, steps = np.zeros((n, length, HIDDEN), np.float32), []
    for t in range(length):
        z = ahead[:, t] + h @ w[size:-1]
        gates = _sigmoid(z[:, : 3 * HIDDEN])
        i, f, o = gates[:, :HIDDEN], gates[:, HIDDEN : 2 * HIDDEN], gates[:, 2 * HIDDEN :]
        g = np.tanh(z[:, 3 * HIDDEN :])
        on = mask[:, t, None]
        new_c = on * (f * c + i * g)
        new_h = on * (o * np.tanh(new_c))
        steps.append((h, c, i, f, o, g, new_c))
        h, c = new_h, new_c
        states[:, t] = h
    return states, steps


def _gradient(x: np.ndarray, mask: np.ndarray, w: np.ndarray, steps: list, wanted: np.ndarray) -> np.ndarray:
    """The gradient of the weights of one direction, given that of its states."""
    n, length, size = x.shape
    out = np.zeros_like(w)
    dh, dc = np.zeros((n, HIDDEN), np.float32), np.zeros((n, HIDDEN), np.float32)
    for t in reversed(range(length)):
        h, c, i, f, o, g, new_c = steps[t]
        on, bent = mask[:, t, None], np.tanh(new_c)
        dh = (dh + wanted[:, t]) * on
        dc = (dc + dh * o * (1 - bent**2)) * on
        dz = np.concatenate([dc * g * i * (1 - i), dc * c * f * (1 - f), dh * bent * o * (1 - o), dc * i * (1 - g**2)], axis=1)
        out[:size] += x[:, t].T @ dz
        out[size:-1] += h.T @ dz
        out[-1] += dz.sum(axis=0)
        dh, dc = dz @ w[size:-1].T, dc * f
    return out


def _padded(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    length = max(len(p) for p in pages)
    x = np.zeros((len(pages), length, pages[0].shape[1]), np.float32)
    mask = np.zeros((len(pages), length), np.float32)
    for k, page in enumerate(pages):
        x[k, : len(page)], mask[k, : len(page)] = page, 1
    return x, mask


def _forward(weights: Weights, x: np.ndarray, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray, list, list]:
    forth, steps = _pass(x, mask, weights["forth"])
    back, back_steps = _pass(x[:, ::-1], mask[:, ::-1], weights["back"])
    seen = np.concatenate([x, forth, back[:, ::-1]], axis=2)
    return _sigmoid(seen @ weights["out"][:-1] + weights["out"][-1]), seen, steps, back_steps


def predict(weights: Weights, pages: list[np.ndarray]) -> list[np.ndarray]:
    """The chance of each block to be main text, for pages given as their blocks' features."""
    out: list[np.ndarray] = [np.zeros(0)] * len(pages)
    order = sorted((k for k in range(len(pages)) if len(pages[k])), key=lambda k: len(pages[k]))
    for at in range(0, len(order), 64):
        part = order[at : at + 64]
        chance = _forward(weights, *_padded([pages[k] for k in part]))[0]
        for k, row in zip(part, chance, strict=True):
            out[k] = row[: len(pages[k])]
    return out


def train(pages: list[np.ndarray], labels: list[np.ndarray], rounds: int = 16, rate: float = 0.015) -> Weights:
    """Weights that tell labelled blocks apart, by Adam on the cross-entropy."""
    weights = new_weights(pages[0].shape[1])
    mean = {k: np.zeros_like(v) for k, v in weights.items()}
    square = {k: np.zeros_like(v) for k, v in weights.items()}
    random, step = np.random.default_rng(3), 0
    # Pages of like length go together, so that little is padded.
    order = sorted(range(len(pages)), key=lambda k: len(pages[k]))
    parts = [order[at : at + 32] for at in range(0, len(order), 32)]
    for turn in range(rounds):
        pace = rate * (1 - turn / rounds)
        for part in (parts[k] for k in random.permutation(len(parts))):
            x, mask = _padded([pages[k] for k in part])
            wanted, _ = _padded([labels[k][:, None] for k in part])
            chance, seen, steps, back_steps = _forward(weights, x, mask)
            error = (chance - wanted[:, :, 0]) * mask / mask.sum()
            spread = error[:, :, None] * weights["out"][:-1]
            size = x.shape[2]
            slopes = {
                "out": np.append((seen * error[:, :, None]).sum(axis=(0, 1)), error.sum()),
                "forth": _gradient(x, mask, weights["forth"], steps, spread[:, :, size : size + HIDDEN]),
                "back": _gradient(x[:, ::-1], mask[:, ::-1], weights["back"], back_steps, spread[:, ::-1, size + HIDDEN :]),
            }
            step += 1
            for k, slope in slopes.items():
                mean[k] = 0.9 * mean[k] + 0.1 * slope
                square[k] = 0.99 * square[k] + 0.01 * slope**2
                weights[k] = (weights[k] - pace * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-7)).astype(np.float32)
    return weights
