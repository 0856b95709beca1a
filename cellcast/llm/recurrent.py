"""A gated recurrent word model in NumPy, with a class-factored softmax.

A symbol's probability is that of its class times that of the symbol within the class, so a
step costs two small softmaxes instead of one over all symbols.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

HIDDEN = 12
CLASSES, MEMBERS = 40, 40
SYMBOLS = CLASSES * MEMBERS
WINDOW = 20
GROUP = 512
PARTS = {"x": (SYMBOLS, 3 * HIDDEN), "u": (HIDDEN, 3 * HIDDEN), "wc": (HIDDEN, CLASSES), "bc": (CLASSES,), "wm": (CLASSES, HIDDEN, MEMBERS), "bm": (CLASSES, MEMBERS)}
Params = dict[str, np.ndarray]


def initial(counts: np.ndarray) -> Params:
    """Small random weights; the biases alone give each symbol its share of ``counts``."""
    rng = np.random.default_rng(0)
    p = {k: (rng.standard_normal(s) * 0.1).astype(np.float32) for k, s in PARTS.items()}
    share = (counts + 0.5).reshape(CLASSES, MEMBERS)
    p["bc"] = np.log(share.sum(1) / share.sum()).astype(np.float32)
    p["bm"] = np.log(share / share.sum(1, keepdims=True)).astype(np.float32)
    return p


def _sigmoid(x: np.ndarray) -> np.ndarray:
    """In place: new arrays of this size cost more than the arithmetic."""
    np.negative(x, out=x)
    np.exp(x, out=x)
    x += 1
    return np.reciprocal(x, out=x)


def _choose(logits: np.ndarray, picked: np.ndarray, learning: bool) -> tuple[np.ndarray, np.ndarray | None]:
    """Log-probability of the picked column of each row, and the slope by the logits.

    Logits stay small here, so exponents need no shift; the product with ones is the row sum.
    """
    at = np.arange(len(picked))
    out = logits[at, picked]
    weight = np.exp(logits, out=logits)
    total = weight @ np.ones(logits.shape[1], np.float32)
    out -= np.log(total)
    if not learning:
        return out, None
    weight /= total[:, None]
    weight[at, picked] -= 1
    return out, weight


def _predict(p: Params, states: np.ndarray, symbols: np.ndarray, grad: Params | None) -> tuple[np.ndarray, np.ndarray | None]:
    """Log-probability of each symbol after its state, and the slope by the state if learning."""
    kind, member = np.divmod(symbols, MEMBERS)
    order = np.argsort(kind.astype(np.uint8), kind="stable")
    cuts = np.searchsorted(kind[order], np.arange(CLASSES + 1))
    states, kind, member = states.take(order, 0), kind[order], member[order]
    logits = states @ p["wc"]
    logits += p["bc"]
    out, d = _choose(logits, kind, grad is not None)
    if grad is not None:
        grad["wc"] += states.T @ d
        grad["bc"] += d.sum(0)
        slope = d @ p["wc"].T
    for c, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)):
        if a == b:
            continue
        logits = states[a:b] @ p["wm"][c]
        logits += p["bm"][c]
        logs, d = _choose(logits, member[a:b], grad is not None)
        out[a:b] += logs
        if grad is not None:
            grad["wm"][c] += states[a:b].T @ d
            grad["bm"][c] += d.sum(0)
            slope[a:b] += d @ p["wm"][c].T
    back = np.empty_like(order)
    back[order] = np.arange(len(order))
    return out[back], None if grad is None else slope[back]


def _window(p: Params, h: np.ndarray, ids: np.ndarray, live: np.ndarray, grad: Params | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Run one window of steps from the states ``h``; return the log-probabilities of the live
    symbols, in step order, and the new states. With ``grad``, add the slopes of the loss,
    carried back through the steps of this window alone."""
    steps, n = ids.shape
    states = np.empty((steps, n, HIDDEN), np.float32)
    kept = []
    for t in range(steps):
        states[t] = h
        x, a = p["x"].take(ids[t], 0), h @ p["u"]
        gates = _sigmoid(x[:, : 2 * HIDDEN] + a[:, : 2 * HIDDEN])
        z, r = gates[:, :HIDDEN], gates[:, HIDDEN:]
        new = r * a[:, 2 * HIDDEN :]
        new += x[:, 2 * HIDDEN :]
        new *= 2
        new = _sigmoid(new) * 2 - 1  # the hyperbolic tangent
        h = new + z * (h - new)
        if grad is not None:
            kept.append((z, r, new, a[:, 2 * HIDDEN :]))
    logs, slope = _predict(p, states[live], ids[live], grad)
    if grad is not None:
        by_state = np.zeros_like(states)
        by_state[live] = slope
        dx = np.empty((steps, n, 3 * HIDDEN), np.float32)
        dh = np.zeros_like(h)
        for t in reversed(range(steps)):
            z, r, new, a = kept[t]
            d_new = dh * (1 - z) * (1 - new * new)
            d_z = dh * (states[t] - new) * z * (1 - z)
            d_r = d_new * a * r * (1 - r)
            dx[t] = np.concatenate([d_z, d_r, d_new], axis=1)
            da = np.concatenate([d_z, d_r, d_new * r], axis=1)
            grad["u"] += states[t].T @ da
            dh = dh * z + da @ p["u"].T + by_state[t]
        flat = ids.ravel()
        order = np.argsort(flat, kind="stable")
        first = np.flatnonzero(np.r_[True, np.diff(flat[order]) != 0])
        grad["x"][flat[order][first]] += np.add.reduceat(dx.reshape(-1, 3 * HIDDEN)[order], first)
    return logs, h


def _windows(symbols: np.ndarray, bounds: np.ndarray, group: int) -> Iterator[tuple[np.ndarray, bool, np.ndarray, np.ndarray]]:
    """Cut texts of similar length into windows side by side: (texts, is first, ids, live)."""
    length = np.diff(bounds)
    order = np.argsort(-length, kind="stable")
    for at in range(0, len(order), group):
        mine = order[at : at + group]
        for start in range(0, int(length[mine[0]]), WINDOW):
            mine = mine[length[mine] > start]
            steps = start + np.arange(min(WINDOW, int(length[mine[0]]) - start))
            live = steps[:, None] < length[mine]
            yield mine, start == 0, symbols[np.where(live, bounds[mine] + steps[:, None], 0)], live


def learn(p: Params, squares: Params, symbols: np.ndarray, bounds: np.ndarray, rate: float = 0.3, group: int = 128) -> None:
    """One pass over the texts: truncated backpropagation with per-weight step sizes (Adagrad)."""
    h = np.zeros((0, HIDDEN), np.float32)
    for mine, first, ids, live in _windows(symbols, bounds, group):
        h = np.zeros((len(mine), HIDDEN), np.float32) if first else h[: len(mine)]
        grad = {k: np.zeros(s, np.float32) for k, s in PARTS.items()}
        _, h = _window(p, h, ids, live, grad)
        scale = 1 / np.count_nonzero(live)
        for k, g in grad.items():
            g *= scale
            squares[k] += g * g
            p[k] -= rate * g / (np.sqrt(squares[k]) + 1e-6)


def log_likelihood(p: Params, symbols: np.ndarray, bounds: np.ndarray, group: int = GROUP) -> np.ndarray:
    """Natural log-probability of each whole text; the state passes from window to window."""
    total = np.zeros(len(bounds) - 1)
    h = np.zeros((0, HIDDEN), np.float32)
    for mine, first, ids, live in _windows(symbols, bounds, group):
        h = np.zeros((len(mine), HIDDEN), np.float32) if first else h[: len(mine)]
        logs, h = _window(p, h, ids, live)
        total[mine] += np.bincount(np.nonzero(live)[1], logs, len(mine))
    return total
