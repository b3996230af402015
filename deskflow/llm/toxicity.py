"""Toxicity scores of whole texts from a small recurrent network.

The network reads a text in overlapping windows of words, forwards and
backwards, with gated recurrent units; attention pools the states of a
window into its score, and a text is as toxic as its worst window.  Each word
enters as two kinds of evidence learned from labelled texts: that of the
word itself and that of the character sequences in it, so that unseen
spellings of a known stem still count.  Everything is trained in numpy on a
bounded sample of labelled documents.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW, STRIDE = 32, 16
UNITS = 8
THRESHOLD = 0.3
# Labelled documents to learn from, and the longest of them in characters:
# together they bound what is collected for training.
TRAINING_DOCUMENTS, TRAINING_CHARS = 6000, 50_000
# Lengths of the character sequences looked at, with a mark at the word's start.
SEQUENCES = (4, 5)
# Standard deviations above chance from which a word or sequence is evidence.
EVIDENCE = 5.5
REMEMBERED = 200_000
# Windows that run through the network together.
BATCH = 512
# Longer runs without a space are read as pieces of this length that overlap by so many
# characters, and as the words that signs join in them.
LONGEST, OVERLAP = 64, 16
JOINED = re.compile(r"[^\W_]+")
MARKS = ".,;:!?\"'()[]{}<>|*_#$%&-"


def split_words(text: str) -> list[str]:
    """The words of ``text`` in lower case, long runs in pieces."""
    words = text.lower().split()
    if max(map(len, words), default=0) <= LONGEST:
        return words
    return [piece for word in words for piece in ([word] if len(word) <= LONGEST else _pieces(word.strip(MARKS)))]


def _pieces(run: str) -> list[str]:
    pieces = [run[k:k + LONGEST] for k in range(0, max(1, len(run) - OVERLAP), LONGEST - OVERLAP)]
    return pieces + [word for word in JOINED.findall(run) if len(word) <= LONGEST and word != run]


def sequences(word: str) -> Iterator[str]:
    marked = f"^{word}"
    return (marked[k:k + n] for n in SEQUENCES for k in range(len(marked) - n + 1))


def evidence(texts: Iterable[set[str]], toxic: np.ndarray) -> dict[str, float]:
    """Log-odds of items that occur in toxic texts more, or less, than chance
    allows.  One text's items are held at a time."""
    everywhere, bad = Counter(), Counter()
    for items, is_toxic in zip(texts, toxic):
        everywhere.update(items)
        if is_toxic:
            bad.update(items)
    share, n, n_bad = toxic.mean(), len(toxic), toxic.sum()
    found = {}
    for item, count in everywhere.items():
        if count > 3 and abs(bad[item] - count * share) >= EVIDENCE * math.sqrt(count * share * (1 - share)):
            odds = (bad[item] + 0.5) / (n_bad + 1) * (n - n_bad + 1) / (count - bad[item] + 0.5)
            found[item] = round(max(-4.0, min(4.0, math.log(odds)))) / 2
    return found


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


class Network:
    """Bidirectional gated recurrent units with attention pooling."""

    def __init__(self, inputs: int, units: int = UNITS, seed: int = 3):
        draw = np.random.default_rng(seed).standard_normal
        self.units = units
        self.weights = {"attend": draw(2 * units) * 0.1, "out": draw(2 * units) * 0.3, "bias": np.zeros(1)}
        for side in "fb":
            self.weights |= {f"{side}_in": draw((inputs, 3 * units)) * 0.4, f"{side}_own": draw((units, 3 * units)) * 0.3,
                             f"{side}_bias": np.zeros(3 * units)}

    def _run(self, x: np.ndarray, side: str) -> tuple[np.ndarray, list]:
        """States after each step of ``x`` (steps first), and what the backward pass needs."""
        w, u = self.weights, self.units
        entering = x @ w[f"{side}_in"] + w[f"{side}_bias"]
        h, states, kept = np.zeros((x.shape[1], u)), [], []
        for step in entering:
            own = h @ w[f"{side}_own"]
            keep, reset = np.split(sigmoid(step[:, :2 * u] + own[:, :2 * u]), 2, axis=1)
            new = np.tanh(step[:, 2 * u:] + reset * own[:, 2 * u:])
            kept.append((h, keep, reset, new, own[:, 2 * u:]))
            h = keep * h + (1 - keep) * new
            states.append(h)
        return np.stack(states), kept

    def forward(self, windows: np.ndarray) -> tuple[np.ndarray, tuple]:
        """Logits of ``windows`` (windows, words, inputs)."""
        x = windows.transpose(1, 0, 2)
        ahead, kept_ahead = self._run(x, "f")
        back, kept_back = self._run(x[::-1], "b")
        states = np.concatenate([ahead, back[::-1]], axis=2)
        squashed = np.tanh(states)
        attention = np.exp(squashed @ self.weights["attend"])
        attention /= attention.sum(axis=0)
        pooled = (attention[:, :, None] * states).sum(axis=0)
        return pooled @ self.weights["out"] + self.weights["bias"], (x, states, squashed, attention, pooled, kept_ahead, kept_back)

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean logistic loss."""
        logits, (x, states, squashed, attention, pooled, *kept) = self.forward(windows)
        w, u = self.weights, self.units
        d_logit = (sigmoid(logits) - labels) / len(labels)
        d_pooled = d_logit[:, None] * w["out"]
        d_attention = (states * d_pooled).sum(axis=2)
        d_raw = attention * (d_attention - (attention * d_attention).sum(axis=0))
        d_states = attention[:, :, None] * d_pooled + d_raw[:, :, None] * w["attend"] * (1 - squashed ** 2)
        grads = {"out": d_logit @ pooled, "bias": d_logit.sum(keepdims=True), "attend": (d_raw[:, :, None] * squashed).sum(axis=(0, 1))}
        for side, steps, d_side, entering in (("f", kept[0], d_states[:, :, :u], x), ("b", kept[1], d_states[::-1, :, u:], x[::-1])):
            d_in, d_own, d_h = np.zeros((len(steps), len(labels), 3 * u)), 0, 0
            for t in reversed(range(len(steps))):
                h, keep, reset, new, own = steps[t]
                d_h = d_h + d_side[t]
                d_new = d_h * (1 - keep) * (1 - new ** 2)
                d_keep = d_h * (h - new) * keep * (1 - keep)
                d_reset = d_new * own * reset * (1 - reset)
                d_in[t] = np.concatenate([d_keep, d_reset, d_new], axis=1)
                through = np.concatenate([d_keep, d_reset, d_new * reset], axis=1)
                d_own = d_own + h.T @ through
                d_h = d_h * keep + through @ w[f"{side}_own"].T
            grads |= {f"{side}_in": np.einsum("tbi,tbo->io", entering, d_in), f"{side}_own": d_own, f"{side}_bias": d_in.sum(axis=(0, 1))}
        return grads

    def train(self, windows: np.ndarray, labels: np.ndarray, rounds: int = 8, batch: int = 256, rate: float = 0.02) -> None:
        draw = np.random.default_rng(4)
        mean = {k: np.zeros_like(v) for k, v in self.weights.items()}
        square = {k: np.zeros_like(v) for k, v in self.weights.items()}
        step = 0
        for _ in range(rounds):
            order = draw.permutation(len(labels))
            for k in range(0, len(order), batch):
                step += 1
                for name, g in self.gradients(windows[order[k:k + batch]], labels[order[k:k + batch]]).items():
                    mean[name] = 0.9 * mean[name] + 0.1 * g
                    square[name] = 0.99 * square[name] + 0.01 * g * g
                    self.weights[name] = self.weights[name] - rate * (mean[name] / (1 - 0.9 ** step)) / (
                        np.sqrt(square[name] / (1 - 0.99 ** step)) + 1e-8)


@dataclass
class ToxicityModel:
    """Scores texts; ``network`` is missing if the labels held one class only."""

    prior: float = 0.0
    words: dict[str, float] = field(default_factory=dict)
    parts: dict[str, float] = field(default_factory=dict)
    network: Network | None = None
    scale: tuple[float, float] = (1.0, 0.0)

    def __post_init__(self):
        # Words with the same evidence are the same input; number 0 has none.
        self.inputs: list[tuple[float, ...]] = [(0.0, 0.0, 0.0)]
        self.number: dict[tuple[float, ...], int] = {self.inputs[0]: 0}
        self.known: dict[str, int] = {}

    def read(self, text: str) -> np.ndarray:
        """A number of ``inputs`` for every word of the text."""
        words = split_words(text)
        numbers = np.fromiter(map(self.known.get, words, repeat(-1)), np.int32, len(words))
        for k in np.flatnonzero(numbers < 0):
            numbers[k] = self._learn(words[k])
        return numbers

    def _learn(self, raw: str) -> int:
        word = raw.strip(MARKS)
        parts = [self.parts[s] for s in sequences(word) if s in self.parts] if self.parts else []
        entry = (self.words.get(word, 0.0), max(parts, default=0.0), min(parts, default=0.0))
        if entry not in self.number:
            self.number[entry] = len(self.inputs)
            self.inputs.append(entry)
        if len(self.known) > REMEMBERED:
            self.known.clear()
        self.known[raw] = self.number[entry]
        return self.known[raw]

    def windows(self, text: str) -> np.ndarray:
        """All overlapping windows; the last one is filled up with neutral words."""
        numbers = self.read(text)
        count = 1 + max(0, -(-(len(numbers) - WINDOW) // STRIDE))
        filled = np.zeros(WINDOW + (count - 1) * STRIDE, np.int32)
        filled[:len(numbers)] = numbers
        return np.lib.stride_tricks.sliding_window_view(filled, WINDOW)[::STRIDE]

    def logits(self, texts: Sequence[str]) -> np.ndarray:
        """The highest window logit of each text.  Windows of neutral words
        only are all equal and are computed once."""
        worst = np.full(len(texts), float(self.network.forward(np.zeros((1, WINDOW, 3)))[0][0]))
        held, owners, size = [], [], 0
        for k, text in enumerate(texts):
            own = self.windows(text)
            telling = own.any(axis=1)
            if len(own) and telling.all():
                worst[k] = -np.inf
            if telling.any():
                held.append(own[telling])
                owners.append(np.full(telling.sum(), k))
                size += len(held[-1])
            if held and (size >= BATCH or k == len(texts) - 1):
                self._settle(worst, held, owners)
                held, owners, size = [], [], 0
        if held:
            self._settle(worst, held, owners)
        return worst

    def _settle(self, worst: np.ndarray, held: list[np.ndarray], owners: list[np.ndarray]) -> None:
        numbers, owner, inputs = np.concatenate(held), np.concatenate(owners), np.array(self.inputs)
        for k in range(0, len(numbers), BATCH):
            np.maximum.at(worst, owner[k:k + BATCH], self.network.forward(inputs[numbers[k:k + BATCH]])[0])

    def scores(self, texts: Sequence[str]) -> np.ndarray:
        if self.network is None:
            return np.full(len(texts), self.prior)
        return sigmoid(self.scale[0] * self.logits(texts) + self.scale[1])


def train_model(texts: Sequence[str], toxic: Sequence[int]) -> ToxicityModel:
    """Learns evidence from one half of the texts, the network and its
    calibration from the other, so that chance finds don't mislead it."""
    labels = np.asarray(toxic, float)
    model = ToxicityModel(prior=float(labels.mean()) if len(labels) else 0.0)
    first, second = np.arange(len(labels)) % 2 == 0, np.arange(len(labels)) % 2 == 1
    if not all(0 < labels[half].sum() < half.sum() for half in (first, second)):
        return model
    words = lambda: ({w.strip(MARKS) for w in split_words(texts[k])} for k in np.flatnonzero(first))
    model.words = evidence(words(), labels[first])
    model.parts = evidence(({s for w in found for s in sequences(w)} for found in words()), labels[first])
    # A toxic text is learned from its most telling window, a clean one from that and some others.
    chosen, targets = [], []
    draw = np.random.default_rng(2)
    for k in np.flatnonzero(second):
        windows = model.windows(texts[k])
        weight = np.array(model.inputs)[windows].sum(axis=(1, 2))
        picked = {int(weight.argmax())} | (set() if labels[k] else {int(draw.integers(len(windows)))})
        chosen += [windows[p] for p in picked]
        targets += [labels[k]] * len(picked)
    model.network = Network(3)
    model.network.train(np.array(model.inputs)[np.array(chosen)], np.array(targets))
    model.scale = _calibrate(model.logits([texts[k] for k in np.flatnonzero(second)]), labels[second])
    model.known.clear()  # workers remember their own words
    return model


def _calibrate(logits: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic curve through the labels, by Newton's
    method with a little weight on small slopes."""
    x, w = np.column_stack([logits, np.ones(len(logits))]), np.array([1.0, 0.0])
    for _ in range(25):
        p = sigmoid(x @ w)
        gradient = x.T @ (p - labels) + [0.1 * w[0], 0]
        w = w - np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag([0.1, 1e-3]), gradient).clip(-2, 2)
    return max(float(w[0]), 1e-3), float(w[1])


def held_out(key: Column) -> Column:
    """A fixed quarter of the ids, never learned from."""
    return F.coalesce(F.pmod(F.crc32(key.cast("string").cast("binary")), F.lit(4)) == 2, F.lit(False))


def fit_toxicity(docs: DataFrame, labels: DataFrame, documents: int = TRAINING_DOCUMENTS, chars: int = TRAINING_CHARS,
                 text: str = "text", key: str = "doc_id") -> ToxicityModel:
    """Train on at most ``documents`` labelled documents of at most ``chars``
    characters each, picked by a hash of the id outside the held-out quarter."""
    picked = labels.filter(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id"))).select(
        F.col("doc_id").alias("__labelled"), "toxic").orderBy(F.xxhash64("__labelled"), "__labelled").limit(documents)
    rows = docs.filter(F.length(text) <= chars).join(F.broadcast(picked), F.col(key) == F.col("__labelled")).select(
        "__labelled", F.col(text).alias("__text"), "toxic").orderBy(F.xxhash64("__labelled"), "__labelled").limit(documents).collect()
    return train_model([r[1] for r in rows], [r[2] for r in rows])


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """The score of ``text``, 0 to 1; null counts as empty."""
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(model.scores([t or "" for t in texts]), dtype="float64")

    return F.pandas_udf(score, "double")(text)


def score_toxicity(docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD,
                   text: str = "text", key: str = "doc_id") -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every row of ``docs``."""
    scored = docs.select(F.col(key).alias("doc_id"), held_out(F.col(key)).alias("held_out"), toxicity(F.col(text), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def without_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD, text: str = "text") -> DataFrame:
    """``docs`` without the documents that the model calls toxic."""
    return docs.filter(toxicity(F.col(text), model) < threshold)
