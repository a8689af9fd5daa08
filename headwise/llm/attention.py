"""A small causal self-attention model over subword ids, in numpy.

The probability of an id is that of its class, given the ids before it, times
its share of the class after the previous id.  Corpus counts give the shares
and each class's probability after the previous id; attention over the last
ids corrects the latter.  Ids are of one alphabet: END starts and ends a text.
"""

from __future__ import annotations

from dataclasses import InitVar, dataclass, field

import numpy as np

#: The id that stands for the start and the end of a text.
END = 50256
#: The id that fills places without an id.
PAD = END + 1
#: Ids with weights of their own; all others share one row.
OWN = 4096
CLASSES = 96
#: A window holds STRIDE scored ids and as many before them as context.
STRIDE, WIDTH, HIDDEN = 16, 16, 32


def frequency_classes(ids: np.ndarray) -> np.ndarray:
    """Each id's class, given how often ids occur; classes are about equally frequent."""
    order = np.argsort(-ids, kind="stable")
    share = (ids[order] + 0.1) / (ids + 0.1).sum()
    kind = np.empty(len(ids), np.int32)
    kind[order] = np.minimum(CLASSES - 1, (np.cumsum(share) - share) * CLASSES)
    return kind


@dataclass
class Counts:
    """What a corpus says about ids and pairs of neighbouring ids.

    ``classes`` and ``followers`` cover all pairs; ``pairs`` may leave out rare
    ones, which then count as unseen until :meth:`gains` is added.
    """

    ids: np.ndarray  # how often each id occurs
    pairs: np.ndarray  # sorted keys: previous id << 16 | id
    seen: np.ndarray  # how often each of these pairs occurs
    classes: InitVar[np.ndarray]  # by previous id: how often each class follows
    followers: InitVar[np.ndarray]  # by previous id: how many ids follow
    row: np.ndarray = field(init=False)

    def __post_init__(self, classes, followers):
        share = self.ids + 0.1
        self.share = share / share.sum()
        order = np.argsort(-self.ids, kind="stable")
        self.row = np.full(PAD + 1, OWN, np.int32)  # the row that rarer ids share
        self.row[order[:OWN]] = np.arange(min(OWN, len(order)))
        self.row[PAD] = OWN + 1
        self.kind = frequency_classes(self.ids)
        self.total = classes.sum(axis=1)
        self.spare = followers + 1.0  # weight of the ids' own shares
        table = classes + self.spare[:, None] * np.bincount(self.kind, self.share, CLASSES)
        table /= (self.total + self.spare)[:, None]
        self.prior = np.zeros((PAD + 1, CLASSES), np.float32)
        self.prior[:PAD] = np.log(np.maximum(table, 1e-12))

    def _find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where each key would be among the pairs, and whether it is there."""
        at = np.minimum(np.searchsorted(self.pairs, keys), max(0, len(self.pairs) - 1))
        return at, self.pairs[at] == keys if len(self.pairs) else np.zeros(len(keys), bool)

    def shares(self, before: np.ndarray, after: np.ndarray) -> np.ndarray:
        """Natural logarithm of each id's share of its class after another id."""
        at, known = self._find(before << 16 | after)
        whole = self.spare[before] * self.share[after]
        whole[known] += self.seen[at[known]]
        return np.log(whole / (self.total[before] + self.spare[before])) - self.prior[before, self.kind[after]]

    def others(self, text: np.ndarray) -> np.ndarray:
        """Keys of a text's pairs that are not among ``pairs``."""
        line = np.concatenate(([END], text, [END])).astype(np.int64)
        keys = line[:-1] << 16 | line[1:]
        return keys[~self._find(keys)[1]]

    def gains(self, keys: np.ndarray, seen: np.ndarray) -> np.ndarray:
        """What log10 of a text gains for each of these pairs, once it no longer counts as unseen."""
        return np.log10(1 + seen / (self.spare[keys >> 16] * self.share[keys & 0xFFFF]))


#: The weights, which lie one after the other in one array.
SHAPES = {"query": (OWN + 2, WIDTH), "key": (OWN + 2, WIDTH), "value": (OWN + 2, WIDTH), "own": (OWN + 2, HIDDEN),
          "mix": (WIDTH, HIDDEN), "out": (HIDDEN, CLASSES), "place": (STRIDE, 2 * STRIDE)}
SIZE = sum(rows * columns for rows, columns in SHAPES.values())


def _named(flat: np.ndarray) -> dict[str, np.ndarray]:
    """Each weight's part of an array of SIZE numbers, as a view."""
    ends = np.cumsum([rows * columns for rows, columns in SHAPES.values()])
    return {name: part.reshape(shape) for (name, shape), part in zip(SHAPES.items(), np.split(flat, ends[:-1]))}


def first_weights(seed: int = 5) -> np.ndarray:
    """Weights to start from; with them the counts alone decide."""
    flat = (np.random.default_rng(seed).standard_normal(SIZE) * 0.1).astype(np.float32)
    named = _named(flat)
    named["out"][:] = named["place"][:] = 0
    return flat


class Adam:
    """Steps of gradient descent, each weight at a pace of its own."""

    def __init__(self):
        self.first, self.second, self.steps = 0.0, 0.0, 0

    def step(self, weights: np.ndarray, slope: np.ndarray, rate: float) -> np.ndarray:
        self.steps += 1
        self.first, self.second = 0.9 * self.first + 0.1 * slope, 0.99 * self.second + 0.01 * slope ** 2
        pace = np.sqrt(self.second / (1 - 0.99 ** self.steps)) + 1e-6
        return (weights - rate * self.first / (1 - 0.9 ** self.steps) / pace).astype(np.float32)


class AttentionModel:
    """Gradients and scores under given weights; one head over the last 17 to 32 ids."""

    def __init__(self, counts: Counts, weights: np.ndarray):
        self.counts, self.weights = counts, _named(weights)
        self.mask = np.where(np.arange(2 * STRIDE) <= np.arange(STRIDE)[:, None] + STRIDE, 0, -1e9).astype(np.float32)

    def _forward(self, ids: np.ndarray) -> tuple:
        """``ids``: (windows, 2 * STRIDE), each the id before a place."""
        w, rows = self.weights, self.counts.row[ids]
        asked = rows[:, STRIDE:]
        query, key, value = w["query"].take(asked, axis=0), w["key"].take(rows, axis=0), w["value"].take(rows, axis=0)
        focus = query @ key.transpose(0, 2, 1)
        focus += w["place"] + self.mask
        focus += np.where(rows == OWN + 1, np.float32(-1e9), np.float32(0))[:, None, :]
        np.exp(np.minimum(focus, 60, out=focus), out=focus)
        focus /= focus @ np.ones((2 * STRIDE, 1), np.float32)  # a product sums short rows faster
        heard = focus @ value
        hidden = np.maximum(w["own"].take(asked, axis=0) + heard @ w["mix"], 0)
        logits = hidden @ w["out"]
        logits += self.counts.prior.take(ids[:, STRIDE:], axis=0)
        np.minimum(logits, 60, out=logits)
        return query, key, value, focus, heard, hidden, logits

    def slopes(self, texts: list[np.ndarray], block: int = 256) -> np.ndarray:
        """Gradient of the log loss, summed over every id and end of the texts."""
        _, _, place, ids, kinds = self._strides(texts)
        real = np.zeros(kinds.shape, np.float32)
        real.ravel()[place] = 1
        flat = np.zeros(SIZE)
        scored = np.flatnonzero(ids[:, 0] != PAD)
        for start in range(0, len(scored), block):
            part = scored[start:start + block]
            self._add_slopes(_named(flat), np.concatenate((ids[part - 1], ids[part]), axis=1), kinds[part], real[part])
        return flat

    def _add_slopes(self, total: dict[str, np.ndarray], ids: np.ndarray, target: np.ndarray, real: np.ndarray) -> None:
        """Add the gradient over the windows' ids that ``real`` marks with 1."""
        w, rows = self.weights, self.counts.row[ids]
        asked = rows[:, STRIDE:]
        query, key, value, focus, heard, hidden, error = self._forward(ids)
        np.exp(error, out=error)
        error *= (real / (error @ np.ones((CLASSES, 1), np.float32))[..., 0])[..., None]
        error.reshape(-1, CLASSES)[np.arange(target.size), target.ravel()] -= real.ravel()
        inner = (error @ w["out"].T) * (hidden > 0)
        to_heard = inner @ w["mix"].T
        to_focus = to_heard @ value.transpose(0, 2, 1)
        to_focus -= np.einsum("ntw,ntw->nt", to_heard, heard)[..., None]
        to_focus *= focus
        total["out"] += hidden.reshape(-1, HIDDEN).T @ error.reshape(-1, CLASSES)
        total["mix"] += heard.reshape(-1, WIDTH).T @ inner.reshape(-1, HIDDEN)
        total["place"] += to_focus.sum(axis=0)
        for names, at, slope in ((("own", "query"), asked, (inner, to_focus @ key)),
                                 (("key", "value"), rows, (to_focus.transpose(0, 2, 1) @ query, focus.transpose(0, 2, 1) @ to_heard))):
            order = np.argsort(at.astype(np.uint16).ravel(), kind="stable")  # short numbers are sorted by radix
            line = at.ravel()[order]
            first = np.flatnonzero(np.diff(line, prepend=-1))
            found = line[first]
            for name, part in zip(names, slope):
                total[name][found] += np.add.reduceat(part.reshape(len(order), -1).take(order, axis=0), first)

    def _strides(self, texts: list[np.ndarray]) -> tuple[np.ndarray, ...]:
        """Lay texts out in strides, one of padding before each text.

        Gives, for each id and end, the id before it, itself and its place in
        the strides; and for the strides, the ids before and classes.
        """
        sizes = np.array([len(text) + 1 for text in texts])
        strides = -(-sizes // STRIDE) + 1
        first = (np.cumsum(strides) - strides) * STRIDE + STRIDE
        place = np.arange(sizes.sum()) + np.repeat(first - (np.cumsum(sizes) - sizes), sizes)
        after = np.concatenate([np.append(text, END) for text in texts]).astype(np.int64)
        before = np.roll(after, 1)
        before[np.cumsum(sizes) - sizes] = END
        ids, kinds = np.full(strides.sum() * STRIDE, PAD, np.int32), np.zeros(strides.sum() * STRIDE, np.int32)
        ids[place], kinds[place] = before, self.counts.kind[after]
        return before, after, place, ids.reshape(-1, STRIDE), kinds.reshape(-1, STRIDE)

    def log10(self, texts: list[np.ndarray], block: int = 256) -> np.ndarray:
        """log10 probability of each text, given as ids without END.

        Each stride is scored once, with the stride before it as further context.
        """
        before, after, place, ids, kinds = self._strides(texts)
        scores = np.zeros(kinds.shape, np.float32)
        scored = np.flatnonzero(ids[:, 0] != PAD)
        for start in range(0, len(scored), block):
            part = scored[start:start + block]
            logits = self._forward(np.concatenate((ids[part - 1], ids[part]), axis=1))[-1]
            wanted = np.take_along_axis(logits, kinds[part][..., None], 2)[..., 0]
            np.exp(logits, out=logits)
            scores[part] = wanted - np.log((logits @ np.ones((CLASSES, 1), np.float32))[..., 0])
        total = scores.ravel()[place] + self.counts.shares(before, after)
        sizes = np.array([len(text) + 1 for text in texts])
        return np.add.reduceat(total, np.cumsum(sizes) - sizes) / np.log(10)
