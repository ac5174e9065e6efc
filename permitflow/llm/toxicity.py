"""Toxicity from subword vectors averaged over the text.

Every character n-gram of a word has a vector. A text is the average of the
vectors of all its n-grams, and a linear softmax turns that average into the
chance that the text is toxic. Vectors and softmax are trained together, so a
misspelling never seen before scores like the words it shares n-grams with.
Averaging over the whole text lets a tone spread thinly over it count as well
as a few insults, in any language.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from permitflow.llm.scoring import sigmoid

_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
_BUCKETS = 1 << 17
_GRAMS = (3, 4, 5, 6)
_SMOOTH = 20  # words added to every text's length, so that one word says little about a very short text
_SURE = 6.0  # standard errors by which an n-gram must be commoner in toxic texts to get a weight
_KEPT = 0.5  # part of its n-grams that a misspelt word keeps
_WIDTH = 8  # numbers in a vector
_STEPS = 200
_RATE = 0.02
_DECAY = 0.01


def _joined(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Letters of all texts with spaces between words, and where each text starts."""
    parts = [b" " + t.translate(_LETTERS) + b" " for t in texts]
    return np.frombuffer(b"".join(parts), np.uint8), np.cumsum([0, *map(len, parts)])


def _grams(data: np.ndarray):
    """For each n-gram length: the bucket at every position and whether the n-gram lies in one word, ends marked by spaces."""
    spaces = np.concatenate([[0], np.cumsum(data == 32, dtype=np.int32)])
    code = data.astype(np.uint32)
    for n in range(2, _GRAMS[-1] + 1):
        code = code[:-1] * np.uint32(1000003) + data[n - 1:]
        if n in _GRAMS:
            inside = spaces[n - 1:len(code) + n - 1] == spaces[1:len(code) + 1]
            yield (code * np.uint32(2654435769)) >> np.uint32(15), inside


def _lengths(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Smoothed number of words of every text."""
    first = np.append(False, (data[1:] != 32) & (data[:-1] == 32))
    return np.add.reduceat(first, starts[:-1], dtype=np.int64) + _SMOOTH


def _shares(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams of a text and how often each occurs per word."""
    data, starts = _joined([text])
    found, count = np.unique(np.concatenate([bucket[inside] for bucket, inside in _grams(data)]), return_counts=True)
    return found, count / _lengths(data, starts)


@dataclass
class ToxicityModel:
    """Vectors and softmax in the form that scores fastest.

    Averages and the layer above them are linear, so each vector can pass
    through the layer once, ahead of all texts.
    """

    weight: np.ndarray  # what an n-gram's vector adds to the log odds if it occurs once per word
    offset: float

    def __call__(self, texts: list[bytes]) -> np.ndarray:
        """Chance that each text is toxic."""
        if not texts:
            return np.zeros(0)
        data, starts = _joined(texts)
        total = np.zeros(len(data))
        for bucket, inside in _grams(data):
            total[:len(bucket)] += np.where(inside, self.weight[bucket], 0)
        return sigmoid(np.add.reduceat(total, starts[:-1]) / _lengths(data, starts) + self.offset)


def train(shares: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Vectors, softmax weights and softmax offsets that best tell the labels (0 or 1) apart.

    ``shares`` has a row per text and a column per n-gram. All three are
    trained together by Adam steps over all rows, with weight decay on the
    first two; the fixed seed makes reruns agree.
    """
    rng = np.random.default_rng(0)
    rows, grams = shares.shape
    wanted = np.stack([labels == 0, labels == 1], 1).astype(float)
    params = [rng.normal(0, 0.01, (grams, _WIDTH)) / np.sqrt(grams + 1), rng.normal(0, 1, (_WIDTH, 2)) / np.sqrt(_WIDTH),
              np.log((wanted.sum(0) + 1) / (rows + 2))]
    means, squares = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params]
    for step in range(1, _STEPS + 1):
        vectors, layer, offsets = params
        average = shares @ vectors
        odds = average @ layer + offsets
        chance = np.exp(odds - odds.max(1, keepdims=True))
        error = (chance / chance.sum(1, keepdims=True) - wanted) / rows
        slopes = [shares.T @ (error @ layer.T) + _DECAY * vectors, average.T @ error + _DECAY * layer, error.sum(0)]
        rate = _RATE * min(1.0, 2 - 2 * step / (_STEPS + 1))
        for param, slope, mean, square in zip(params, slopes, means, squares):
            mean += 0.1 * (slope - mean)
            square += 0.001 * (slope**2 - square)
            param -= rate * mean / (1 - 0.9**step) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return tuple(params)


def fit(texts: list[bytes], labels: np.ndarray) -> ToxicityModel:
    """Train on labelled texts (1: toxic).

    N-grams that are not commoner in toxic texts by more than chance keep a
    zero vector; they would only teach the names and topics of the sample.
    Every toxic text is shown twice, the second time as if its words were misspelt.
    """
    weight = np.zeros(_BUCKETS)
    if not len(texts):
        return ToxicityModel(weight, 0.0)
    shares = [_shares(text) for text in texts]
    sums, squares = np.zeros((2, _BUCKETS)), np.zeros(_BUCKETS)
    for (found, share), own in zip(shares, labels.astype(int)):
        sums[own, found] += share
        squares[found] += share**2
    sizes = np.maximum([(labels == 0).sum(), (labels == 1).sum()], 1)
    clean, toxic = sums / sizes[:, None]
    spread = squares / len(texts) - (sums.sum(0) / len(texts))**2
    used = np.flatnonzero(toxic - clean > _SURE * np.sqrt(np.maximum(spread, 0) * (1 / sizes).sum() + 1e-12))
    column = np.full(_BUCKETS, -1)
    column[used] = np.arange(len(used))
    x = np.zeros((len(texts), len(used)))
    for row, (found, share) in zip(x, shares):
        row[column[found[column[found] >= 0]]] = share[column[found] >= 0]
    middle, scale = x.mean(0), x.std(0) + 1e-9
    misspelt = x[labels == 1] * _KEPT
    vectors, layer, offsets = train((np.concatenate([x, misspelt]) - middle) / scale, np.append(labels, np.ones(len(misspelt))))
    weight[used] = vectors @ (layer[:, 1] - layer[:, 0]) / scale
    return ToxicityModel(weight, float(offsets[1] - offsets[0] - middle @ weight[used]))
