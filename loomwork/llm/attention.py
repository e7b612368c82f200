"""A small causal self-attention model in numpy.

One attention layer over subword ids predicts the class of the next id, and
then which id of that class it is. Classes hold ids of like frequency, and only
the next id's own class is looked at, so no step runs over the whole vocabulary.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

WIDTH, CONTEXT, OVERLAP, CLASSES = 16, 32, 8, 128
MATRICES = ("query", "key", "value", "mix")


class Classes(NamedTuple):
    """``of[id]`` is an id's class and ``rank[id]`` its place among all ids by
    class; class k has the places from ``bounds[k]`` to ``bounds[k + 1]``, and
    ``share`` is the natural logarithm of each place's part of its class."""
    of: np.ndarray
    rank: np.ndarray
    bounds: np.ndarray
    share: np.ndarray


def frequency_classes(counts: np.ndarray) -> Classes:
    """Classes of neighbours in order of frequency.

    Equal sums of square roots of counts make the class that an average next id
    is in as small as so many classes allow.
    """
    counts = counts + 1.0
    order = np.argsort(-counts, kind="stable")
    roots = np.sqrt(counts[order])
    _, sorted_of = np.unique(np.minimum((np.cumsum(roots) - roots) * CLASSES // roots.sum(), CLASSES - 1), return_inverse=True)
    of, rank = np.empty(len(counts), np.int64), np.empty(len(counts), np.int64)
    of[order], rank[order] = sorted_of, np.arange(len(counts))
    share = np.log(counts[order] / np.bincount(sorted_of, counts[order])[sorted_of])
    return Classes(of, rank, np.searchsorted(sorted_of, np.arange(CLASSES + 1)), share.astype(np.float32))


def initial(classes: Classes, seed: int = 0) -> dict[str, np.ndarray]:
    """An untrained model; classes without ids get no chance, and ids their share of the class."""
    rng, vocabulary = np.random.default_rng(seed), len(classes.of)
    model = {m: rng.normal(0, WIDTH ** -0.5, (WIDTH, WIDTH)) for m in MATRICES}
    model |= {"ids": rng.normal(0, 0.3, (vocabulary, WIDTH)), "places": rng.normal(0, 0.1, (CONTEXT, WIDTH)),
              "out": rng.normal(0, 0.1, (WIDTH, CLASSES)), "bias": np.where(np.arange(CLASSES) > classes.of.max(), -40.0, 0.0),
              "own": np.zeros((vocabulary, WIDTH)), "lean": classes.share}
    return {k: v.astype(np.float32) for k, v in model.items()}


def _row_sums(x: np.ndarray) -> np.ndarray:
    """Sums over the last axis, kept as one column; a product is faster on short rows."""
    return (x.reshape(-1, x.shape[-1]) @ np.ones((x.shape[-1], 1), x.dtype)).reshape(*x.shape[:-1], 1)


def _turned(x: np.ndarray) -> np.ndarray:
    """Each matrix transposed; small products are faster on whole rows."""
    return np.ascontiguousarray(x.transpose(0, 2, 1))


def _attend(model: dict, ids: np.ndarray):
    """Hidden states for windows of ids, with what the gradient needs."""
    x = model["ids"][ids] + model["places"]
    flat = x.reshape(-1, WIDTH)
    q, k, v = ((flat @ model[m]).reshape(x.shape) for m in MATRICES[:3])
    weights = q @ _turned(k)
    weights *= WIDTH ** -0.5
    np.clip(weights, -40, 40, out=weights)  # keeps the exponential finite
    np.exp(weights, out=weights)
    weights *= np.tri(CONTEXT, dtype=np.float32)  # nothing later counts
    weights /= _row_sums(weights)
    seen = weights @ v
    return x, q, k, v, weights, seen, flat + seen.reshape(-1, WIDTH) @ model["mix"]


def _class_odds(model: dict, hidden: np.ndarray) -> np.ndarray:
    odds = hidden @ model["out"] + model["bias"]
    np.clip(odds, -60, 60, out=odds)
    np.exp(odds, out=odds)
    return odds


def _own_odds(model: dict, hidden: np.ndarray, targets: np.ndarray, classes: Classes) -> Iterator[tuple[np.ndarray, slice, np.ndarray, np.ndarray]]:
    """Odds of all ids in the class of each target, one class at a time.

    Yields the rows whose targets are in a class, the class's places, the odds
    and each target's column.
    """
    kinds = classes.of[targets]
    order = np.argsort(kinds.astype(np.uint8), kind="stable")
    ends = np.cumsum(np.bincount(kinds, minlength=CLASSES))
    sorted_hidden, ranks = hidden[order], classes.rank[targets[order]]
    for k in np.unique(kinds):
        part, own = slice(ends[k - 1] if k else 0, ends[k]), slice(classes.bounds[k], classes.bounds[k + 1])
        odds = sorted_hidden[part] @ model["own"][own].T
        odds += model["lean"][own]
        np.clip(odds, -60, 60, out=odds)
        yield order[part], own, np.exp(odds, out=odds), ranks[part] - own.start


def gradient(model: dict, windows: np.ndarray, sizes: np.ndarray, classes: Classes) -> tuple[dict, np.ndarray, float]:
    """Gradient of the mean loss over windows of ``CONTEXT + 1`` ids, ``sizes`` of them real.

    Returns the gradient, the input ids (their rows of the gradient ``ids``
    follow the same order) and the loss.
    """
    ids, following = windows[:, :-1], windows[:, 1:].ravel()
    target = classes.of[following]
    x, q, k, v, weights, seen, hidden = _attend(model, ids)
    odds = _class_odds(model, hidden)
    odds /= _row_sums(odds)
    real = (np.arange(1, CONTEXT + 1) < sizes[:, None]).ravel()
    rows, n = np.arange(len(target)), max(real.sum(), 1)
    loss = -np.log(odds[rows, target] + 1e-30)[real].mean() if real.any() else 0.0
    odds[rows, target] -= 1
    odds *= (real / n).astype(np.float32)[:, None]
    back = odds @ model["out"].T
    found = {"out": hidden.T @ odds, "bias": odds.sum(axis=0), "own": np.zeros_like(model["own"]), "lean": np.zeros_like(model["lean"])}
    there = np.flatnonzero(real)
    for places, own, chance, column in _own_odds(model, hidden[there], following[there], classes):
        places, each = there[places], np.arange(len(places))
        chance /= _row_sums(chance)
        loss -= np.log(chance[each, column] + 1e-30).sum() / n
        chance[each, column] -= 1
        chance *= np.float32(1 / n)
        found["own"][own], found["lean"][own] = chance.T @ hidden[places], chance.sum(axis=0)
        back[places] += chance @ model["own"][own]
    found["mix"] = seen.reshape(-1, WIDTH).T @ back
    d_seen = (back @ model["mix"].T).reshape(x.shape)
    d_weights = d_seen @ _turned(v)
    d_weights = weights * (d_weights - _row_sums(d_weights * weights)) * np.float32(WIDTH ** -0.5)
    parts = {"query": d_weights @ k, "key": _turned(d_weights) @ q, "value": _turned(weights) @ d_seen}
    flat, d_x = x.reshape(-1, WIDTH), back
    for m, d in parts.items():
        d = d.reshape(-1, WIDTH)
        found[m] = flat.T @ d
        d_x = d_x + d @ model[m].T
    return found | {"ids": d_x, "places": d_x.reshape(x.shape).sum(axis=0)}, ids.ravel(), float(loss)


def train(model: dict, windows: np.ndarray, sizes: np.ndarray, classes: Classes, batch: int = 128, rate: float = 0.1,
          past: dict | None = None) -> dict:
    """One pass of Adagrad over the windows; returns a new model.

    ``past`` takes the squared slopes from one call to the next; it starts empty.
    """
    model, past = {k: v.copy() for k, v in model.items()}, {} if past is None else past
    for k, v in model.items():
        past.setdefault(k, np.full_like(v, 1e-8 if k != "ids" else 1e-10))
    for at in range(0, len(windows), batch):
        slopes, ids, _ = gradient(model, windows[at:at + batch], sizes[at:at + batch], classes)
        used, place = np.unique(ids, return_inverse=True)
        rows = np.stack([np.bincount(place, slopes["ids"][:, j], len(used)) for j in range(WIDTH)], axis=1).astype(np.float32)
        past["ids"][used] += rows ** 2
        model["ids"][used] -= rate * rows / np.sqrt(past["ids"][used])
        for k in model.keys() - {"ids"}:
            step = slopes[k] * slopes[k]
            past[k] += step
            np.sqrt(past[k], out=step)
            np.divide(slopes[k], step, out=step)
            step *= rate
            model[k] -= step
    return model


def cut(ids: np.ndarray, step: int) -> tuple[np.ndarray, np.ndarray]:
    """Windows of ``CONTEXT + 1`` ids that start every ``step``, the last one padded, and their real sizes."""
    n = 1 + max(0, -(-(len(ids) - CONTEXT - 1) // step))
    padded = np.zeros((n - 1) * step + CONTEXT + 1, ids.dtype)
    padded[:len(ids)] = ids
    windows = np.lib.stride_tricks.sliding_window_view(padded, CONTEXT + 1)[::step]
    return windows, np.minimum(len(ids) - np.arange(n) * step, CONTEXT + 1)


def log_probabilities(model: dict, texts: list[np.ndarray], classes: Classes, batch: int = 256) -> np.ndarray:
    """Log10 probability of each text after its first id.

    Windows overlap, and an id is scored in the first window that has it, so
    each counts once and all but a text's first ids see at least ``OVERLAP``
    ids before them.
    """
    cuts = [cut(t, CONTEXT - OVERLAP) for t in texts]
    windows, sizes = np.concatenate([w for w, _ in cuts]), np.concatenate([s for _, s in cuts])
    owner = np.repeat(np.arange(len(texts)), [len(w) for w, _ in cuts])
    fresh = np.full(len(windows), OVERLAP + 1)  # from this place on, ids are new
    fresh[np.searchsorted(owner, np.arange(len(texts)))] = 1
    total, place = np.zeros(len(windows)), np.arange(1, CONTEXT + 1)
    for at in range(0, len(windows), batch):
        part = slice(at, at + batch)
        counted = (place >= fresh[part, None]) & (place < sizes[part, None])
        hidden, target = _attend(model, windows[part, :-1])[-1][counted.ravel()], windows[part, 1:][counted]
        odds = _class_odds(model, hidden)
        chance = odds[np.arange(len(odds)), classes.of[target]] / _row_sums(odds)[:, 0]
        for rows, _, own, column in _own_odds(model, hidden, target, classes):
            chance[rows] *= own[np.arange(len(rows)), column] / _row_sums(own)[:, 0]
        total[part] = np.bincount(np.nonzero(counted)[0], np.log10(chance + np.float32(1e-30)), len(counted))
    return np.bincount(owner, total, len(texts))
