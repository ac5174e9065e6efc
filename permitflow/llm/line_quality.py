"""Document quality from a linear-chain conditional random field over lines.

Every line is good or bad. What a line looks like, what its neighbours look
like and the label of the line before decide together; forward and backward
sums give each line's chance to be good. A document's quality is the mean
chance, weighted by line length.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from permitflow.llm.scoring import calibrate, chunks, sigmoid

# Signs whose share of a line is a feature.
_SIGNS = [b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"#*$%&", b"|", b"!", b"0123456789", b" ", b".,;:", b"<>{}[]()/\\=_@", bytes(range(128, 256))]
_KIND = np.full(256, len(_SIGNS), np.uint8)
for _k, _s in enumerate(_SIGNS):
    _KIND[list(_s)] = _k
_OWN = len(_SIGNS) + 3


def line_features(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features and length of every non-empty line, and the number of such lines of each text."""
    lines = [[line for line in t.split(b"\n") if line.strip()] for t in texts]
    counts = np.array([len(x) for x in lines], np.int64)
    flat = [line for x in lines for line in x]
    lengths = np.array([len(x) for x in flat], np.int64)
    if not flat:
        return np.zeros((0, 3 * _OWN + 1)), lengths, counts
    data = np.frombuffer(b"\n".join(flat) + b"\n", np.uint8)
    starts = np.cumsum(lengths + 1) - lengths - 1
    kind = _KIND[data]
    own = np.zeros((len(flat), _OWN))
    for k in range(len(_SIGNS)):
        own[:, k] = np.add.reduceat(kind == k, starts, dtype=np.int64) / lengths
    # Words that repeat the word before them in the same text, by a hash of all their bytes.
    gap = (data == 32) | (data == 10)
    first = np.flatnonzero(~gap & np.concatenate([[True], gap[:-1]]))
    size = np.flatnonzero(gap & ~np.concatenate([[True], gap[:-1]])) - first
    inside = np.flatnonzero(~gap)
    powers = np.cumprod(np.full(size.max(initial=0) + 1, 0x9E3779B97F4A7C15, np.uint64))
    codes = (data[inside].astype(np.uint64) + np.uint64(1)) * powers[inside - np.repeat(first, size)]
    mark = np.add.reduceat(codes, np.cumsum(size) - size) if len(first) else codes
    text = np.repeat(np.arange(len(texts)), counts)
    owner = text[np.searchsorted(starts, first, "right") - 1]
    again = np.zeros(len(data) + 1)
    again[first[1:]] = (mark[1:] == mark[:-1]) & (owner[1:] == owner[:-1])
    words = np.zeros(len(data) + 1)
    words[first] = 1
    n_words = np.maximum(np.add.reduceat(words[:-1], starts), 1)
    own[:, -3] = np.add.reduceat(again[:-1], starts) / n_words
    own[:, -2] = np.minimum(lengths / n_words / 10, 3)
    own[:, -1] = np.log1p(lengths) / 5
    before, after = np.zeros_like(own), np.zeros_like(own)
    same = (text[1:] == text[:-1])[:, None]
    before[1:], after[:-1] = own[:-1] * same, own[1:] * same
    return np.hstack([own, before, after, np.ones((len(flat), 1))]), lengths, counts


def _marginals(odds: np.ndarray, counts: np.ndarray, link: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Chance of each line to be good, and the summed chances of neighbouring label pairs.

    All texts advance together, line by line; the longest come first, so those
    still running are always the leading ones.
    """
    order = np.argsort(-counts, kind="stable")
    start, n = (np.cumsum(counts) - counts)[order], counts[order]
    local = np.stack([1 - sigmoid(odds), sigmoid(odds)], 1) + 1e-30
    ahead, behind, pairs = local.copy(), np.ones_like(local), np.zeros((2, 2))
    steps = np.exp(link)
    running = np.searchsorted(-n, -np.arange(1, (n[0] if len(n) else 0) + 1), "right")
    for t, k in enumerate(running[1:], 1):
        at = start[:k] + t
        ahead[at] = (ahead[at - 1] @ steps) * local[at]
        ahead[at] /= ahead[at].sum(1, keepdims=True)
    for t in range(len(running) - 1, 0, -1):
        at = start[:running[t]] + t
        coming = local[at] * behind[at]
        both = ahead[at - 1][:, :, None] * steps * coming[:, None, :]
        pairs += (both / both.sum((1, 2), keepdims=True)).sum(0)
        behind[at - 1] = coming @ steps.T
        behind[at - 1] /= behind[at - 1].sum(1, keepdims=True)
    chance = ahead * behind
    return chance[:, 1] / chance.sum(1), pairs


@dataclass
class LineModel:
    weights: np.ndarray
    link: np.ndarray
    slope: float = 1.0
    offset: float = 0.0

    def quality(self, texts: list[bytes]) -> np.ndarray:
        """Length-weighted mean chance of a text's lines to be good; 0 without lines."""
        features, lengths, counts = line_features(texts)
        good, _ = _marginals(features @ self.weights, counts, self.link)
        text = np.repeat(np.arange(len(texts)), counts)
        total = np.bincount(text, lengths, len(texts))
        return np.bincount(text, good * lengths, len(texts)) / np.maximum(total, 1)

    def __call__(self, texts: list[bytes]) -> np.ndarray:
        """Chance that each text is of good quality."""
        return sigmoid(self.slope * self.quality(texts) + self.offset)


def fit(texts: list[bytes], labels: np.ndarray, steps: int = 150) -> LineModel:
    """Fit the field by gradient ascent; each line takes its document's label.

    Both labels count the same number of documents, evenly picked from the more frequent one.
    """
    few = min((labels == 0).sum(), (labels == 1).sum()) or len(labels)
    even = np.sort(np.concatenate([own[np.linspace(0, len(own) - 1, min(few, len(own))).astype(int)]
                                   for own in (np.flatnonzero(labels == 0), np.flatnonzero(labels == 1))]))
    parts = [line_features(run) for run in chunks([texts[k] for k in even])]
    model = LineModel(np.zeros(3 * _OWN + 1), np.zeros((2, 2)))
    if parts:
        features, counts = np.vstack([p[0] for p in parts]), np.concatenate([p[2] for p in parts])
        own = labels[even]
        label = np.repeat(own, counts)
        same = np.array([[(np.maximum(counts - 1, 0) * (own == 0)).sum(), 0], [0, (np.maximum(counts - 1, 0) * (own == 1)).sum()]])
        size = np.zeros(model.weights.size + 4)
        for step in range(steps):
            good, pairs = _marginals(features @ model.weights, counts, model.link)
            slope = np.concatenate([features.T @ (label - good), (same - pairs).ravel()]) / max(len(label), 1)
            slope -= 1e-3 * np.concatenate([model.weights, model.link.ravel()])
            size += slope**2
            move = 0.5 * slope / np.sqrt(size + 1e-12)
            model.weights, model.link = model.weights + move[:-4], np.clip(model.link + move[-4:].reshape(2, 2), -3, 3)
    model.slope, model.offset = calibrate(np.concatenate([np.zeros(0), *(model.quality(run) for run in chunks(texts))]), labels)
    return model
