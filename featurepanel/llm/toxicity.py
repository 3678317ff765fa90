"""Score texts for toxicity with a small convolutional network.

A word is embedded as the sum of the hashed vectors of itself and of its
beginnings, so that inflected forms share what was learned.  Filters of
several widths slide over the words, each keeps its largest response anywhere
in the text, and a logistic unit turns these into a score.  The network is
trained in numpy on a bounded sample of labelled texts; scoring runs on all
texts in the tasks that read them.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field
from hashlib import blake2b
from itertools import count, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = re.compile(r"\w+")
# Thai, Lao, Burmese, Khmer, kana and Chinese characters: written without blanks
# between words, so each counts as a word and the filters see their sequence.
UNSPACED = "\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff"
HAS_UNSPACED = re.compile(f"[{UNSPACED}]")
WORD_OR_CHARACTER = re.compile(rf"[{UNSPACED}]|[^\W{UNSPACED}]+")
BUCKETS = 1 << 17
# Lengths in bytes of the beginnings that are hashed beside the whole word, and
# the length beyond which words are hashed one by one.
STEMS = range(4, 11)
LONGEST = 24
WIDTHS = (1, 2, 3)
FILTERS = 6
DIMENSIONS = 8
# A piece found in this many texts counts for half of its log-odds at first.
RARE = 8.0


def pieces(words: Sequence[str]) -> np.ndarray:
    """Hash buckets of each word (one row): the word itself and its longer
    beginnings.  Bucket 0 stands for beginnings that a short word lacks."""
    encoded = [w.encode() for w in words]
    letters = np.array([w[:LONGEST] for w in encoded], dtype=f"S{LONGEST}").view(np.uint8).reshape(len(words), LONGEST)
    found = np.zeros((len(words), len(STEMS) + 1), dtype=np.int32)
    rolling = np.full(len(words), 14695981039346656037, dtype=np.uint64)
    for at in range(LONGEST):
        rolling = (rolling ^ letters[:, at]) * np.uint64(1099511628211)
        if at + 1 in STEMS:
            found[:, STEMS.index(at + 1) + 1] = np.where(letters[:, at] > 0, _bucket(rolling), 0)
    for row, word in enumerate(encoded):
        if len(word) > LONGEST:
            rolling[row] ^= np.uint64(int.from_bytes(blake2b(word, digest_size=8).digest(), "little"))
    found[:, 0] = np.where(letters[:, 0] > 0, _bucket(~rolling), 0)
    return found


def _bucket(hashes: np.ndarray) -> np.ndarray:
    return ((hashes ^ (hashes >> np.uint64(29))) % np.uint64(BUCKETS - 1) + np.uint64(1)).astype(np.int64)


def word_vectors(embedding: np.ndarray, buckets: np.ndarray) -> np.ndarray:
    """The sum of the vectors of each word's pieces, one piece at a time to keep
    memory low."""
    total = embedding[buckets[:, 0]]
    for k in range(1, buckets.shape[1]):
        total += embedding[buckets[:, k]]
    return total


class Vocabulary:
    """Numbers words in the order in which they first appear; 0 is a blank."""

    def __init__(self) -> None:
        self.numbers: defaultdict[str, int] = defaultdict(count().__next__)
        self.numbers[""]

    def encode(self, text: str | None) -> np.ndarray:
        """Word numbers of a text, with blanks so that the widest filter fits
        and an empty text has a place to look at."""
        text = (text or "").lower()
        spaced = text.isascii() or not HAS_UNSPACED.search(text)
        words = (WORD if spaced else WORD_OR_CHARACTER).findall(text)
        return np.array([*map(self.numbers.__getitem__, words), *[0] * max(WIDTHS)], dtype=np.int32)

    def pieces(self, since: int = 0) -> np.ndarray:
        return pieces(list(islice(self.numbers, since, None)))


@dataclass
class Network:
    """``filters[width]`` has the shape (width, dimensions, filters)."""

    embedding: np.ndarray
    filters: dict[int, np.ndarray]
    shifts: dict[int, np.ndarray]
    weights: np.ndarray
    bias: float
    thresholds: dict[str, float] = field(default_factory=dict)

    def responses(self, vectors: np.ndarray) -> dict[tuple[int, int], np.ndarray]:
        """What each word adds to the filters at each of their places, so that
        sliding a filter over a text only looks up and adds."""
        return {(width, k): vectors @ kernel[k] for width, kernel in self.filters.items() for k in range(width)}

    def pooled(self, responses: dict[tuple[int, int], np.ndarray], texts: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """The largest response of each filter in each text, and its place."""
        best, where = np.empty((2, len(texts), len(self.filters), FILTERS))
        for row, text in enumerate(texts):
            for column, width in enumerate(self.filters):
                n = len(text) - width + 1
                response = responses[width, 0][text[:n]]
                for k in range(1, width):
                    response += responses[width, k][text[k : k + n]]
                at = where[row, column] = response.argmax(axis=0)
                best[row, column] = response[at, range(FILTERS)] + self.shifts[width]
        return best.reshape(len(texts), -1), where.reshape(len(texts), -1).astype(np.int64)

    def logits(self, best: np.ndarray) -> np.ndarray:
        return np.maximum(best, 0) @ self.weights + self.bias


class Scorer:
    """Scores texts and remembers the words of earlier ones, up to ``most``."""

    def __init__(self, network: Network, most: int = 400_000) -> None:
        self.network, self.most = network, most
        self._forget()

    def _forget(self) -> None:
        self.vocabulary = Vocabulary()
        self.known: dict[tuple[int, int], np.ndarray] = {}

    def score(self, texts: Sequence[str | None]) -> np.ndarray:
        if len(self.vocabulary.numbers) > self.most:
            self._forget()
        since = len(next(iter(self.known.values()), ()))
        encoded = [self.vocabulary.encode(text) for text in texts]
        if len(self.vocabulary.numbers) > since:
            new = self.network.responses(word_vectors(self.network.embedding, self.vocabulary.pieces(since)))
            self.known = {k: np.concatenate([self.known[k], v]) if since else v for k, v in new.items()}
        return _logistic(self.network.logits(self.network.pooled(self.known, encoded)[0]))


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def train(texts: Sequence[str | None], toxic: Sequence[int], langs: Sequence[str | None] | None = None, epochs: int = 12, rate: float = 0.015, seed: int = 7) -> Network:
    """Fit the network by Adam on whole texts.

    Filters start from the smoothed log-odds of each hashed piece (how many
    toxic and other texts hold it), which the gradient then refines; words
    seen in few texts start near zero.  A fifth of the rows is kept out of the
    gradient and sets the thresholds by language.  Without both classes the
    network scores every text with the share of toxic rows.
    """
    rng = np.random.default_rng(seed)
    labels = np.asarray(toxic, dtype=np.float64)
    vocabulary = Vocabulary()
    encoded = [vocabulary.encode(text) for text in texts]
    buckets = vocabulary.pieces()
    del vocabulary
    kept = np.arange(len(encoded)) % 5 != 4
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    embedding = rng.normal(0, 0.01, (BUCKETS, DIMENSIONS)).astype(np.float32)
    filters = {w: rng.normal(0, 0.1, (w, DIMENSIONS, FILTERS)).astype(np.float32) for w in WIDTHS}
    net = Network(embedding, filters, {w: np.zeros(FILTERS) for w in WIDTHS}, np.zeros(FILTERS * len(WIDTHS)), float(np.log(share / (1 - share))))
    if len(set(labels[kept])) < 2:
        return net

    embedding[:, 0] = _log_odds((np.unique(buckets[np.unique(encoded[i])]) for i in np.flatnonzero(kept)), labels[kept]) / 4
    embedding[0] = 0
    for kernel in filters.values():
        kernel[:, 0] = rng.uniform(0.5, 1.0, FILTERS)
    net.weights += 1.0
    bias = np.array([net.bias - 2])
    values = {"embedding": embedding, "weights": net.weights, "bias": bias}
    values |= {("filter", w): k for w, k in filters.items()} | {("shift", w): k for w, k in net.shifts.items()}
    adam = Adam(values, rate)
    rows = np.flatnonzero(kept)
    for _ in range(max(epochs, epochs * 1000 // len(rows))):
        rng.shuffle(rows)
        vectors = word_vectors(embedding, buckets)
        responses = net.responses(vectors)
        for batch in np.array_split(rows, max(1, len(rows) // 128)):
            chosen = [encoded[i] for i in batch]
            best, where = net.pooled(responses, chosen)
            net.bias = float(bias[0])
            error = (_logistic(net.logits(best)) - labels[batch]) / len(batch)
            back = np.where(best > 0, error[:, None] * net.weights, 0).astype(np.float32)
            slopes = {"weights": np.maximum(best, 0).T @ error + 1e-4 * net.weights, "bias": error.sum(keepdims=True)}
            slopes |= {("filter", w): np.zeros_like(k) for w, k in filters.items()}
            winners, pulls = [], []
            for column, (width, f) in enumerate((w, f) for w in WIDTHS for f in range(FILTERS)):
                for k in range(width):
                    words = np.array([text[at + k] for text, at in zip(chosen, where[:, column], strict=True)])
                    slopes["filter", width][k, :, f] = back[:, column] @ vectors[words]
                    winners.append(words)
                    pulls.append(back[:, column, None] * filters[width][k, :, f])
            slopes |= {("shift", w): back[:, n * FILTERS : (n + 1) * FILTERS].sum(axis=0) for n, w in enumerate(WIDTHS)}
            adam.step(slopes)
            # Only the pieces of words that won a place in a filter move.
            touched, at = np.unique(buckets[np.concatenate(winners)], return_inverse=True)
            slope = np.zeros((len(touched), DIMENSIONS), dtype=np.float32)
            np.add.at(slope, at.ravel(), np.repeat(np.concatenate(pulls), buckets.shape[1], axis=0))
            adam.step({"embedding": slope}, touched, 0.3)
            embedding[0] = 0
        # Tables over all words are large: drop them before the next are made.
        del vectors, responses

    rest = np.flatnonzero(~kept)
    best, _ = net.pooled(net.responses(word_vectors(embedding, buckets)), [encoded[i] for i in rest])
    net.bias = float(bias[0])
    slope, shift = _calibration(net.logits(best), labels[rest])
    net.weights, net.bias = net.weights * slope, net.bias * slope + shift
    net.thresholds = _thresholds(_logistic(net.logits(best)), labels[rest], [langs[i] if langs else None for i in rest])
    return net


class Adam:
    """Adaptive steps for named arrays, changed in place."""

    def __init__(self, values: dict, rate: float) -> None:
        self.values, self.rate, self.steps = values, rate, 0
        self.mean = {k: np.zeros_like(v) for k, v in values.items()}
        self.square = {k: np.zeros_like(v) for k, v in values.items()}

    def step(self, slopes: dict, rows=slice(None), share: float = 1.0) -> None:
        self.steps += 1
        for name, slope in slopes.items():
            self.mean[name][rows] = mean = 0.9 * self.mean[name][rows] + 0.1 * slope
            self.square[name][rows] = square = 0.99 * self.square[name][rows] + 0.01 * slope**2
            size = self.rate * share * np.sqrt(1 - 0.99**self.steps) / (1 - 0.9**self.steps)
            self.values[name][rows] -= size * mean / (np.sqrt(square) + 1e-6)


def _log_odds(held: Iterable[np.ndarray], labels: np.ndarray, prior: float = 2.0) -> np.ndarray:
    """Smoothed log-odds of a toxic text for each piece, from the pieces that
    each text holds."""
    found = np.zeros((2, BUCKETS))
    for pieces_held, label in zip(held, labels, strict=True):
        found[int(label), pieces_held] += 1
    share = labels.mean()
    odds = np.log((found[1] + prior * share) / (found[0] + prior * (1 - share)) * (1 - share) / share)
    total = found.sum(axis=0)
    return np.clip(odds * total / (total + RARE), -2, 4)


def _calibration(logits: np.ndarray, labels: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Slope and shift that turn logits into probabilities on rows that the
    gradient has not seen (Newton steps, held near slope 1)."""
    x = np.column_stack([logits, np.ones(len(logits))])
    at = np.array([1.0, 0.0])
    for _ in range(steps):
        p = _logistic(x @ at)
        slope = x.T @ (p - labels) + (at - [1.0, 0.0])
        at = at - np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.eye(2), slope) * 0.5
    return max(float(at[0]), 0.05), float(at[1])


def _thresholds(scores: np.ndarray, labels: np.ndarray, langs: Sequence[str | None], least: int = 20) -> dict[str, float]:
    """For each language the score that gives the best F1; languages with
    fewer than ``least`` toxic rows take that of all rows (key '')."""

    def best(chosen: np.ndarray) -> float:
        s, y = scores[chosen], labels[chosen]
        cuts = np.linspace(0.1, 0.9, 33)
        f1 = [2 * (y[s >= c].sum()) / max(1, (s >= c).sum() + y.sum()) for c in cuts]
        good = cuts[np.isclose(f1, max(f1))]
        return float(good[len(good) // 2])

    everything = np.ones(len(labels), dtype=bool)
    found = {"": best(everything) if labels.any() else 0.5}
    for lang in {x for x in langs if x}:
        chosen = np.array([x == lang for x in langs])
        if labels[chosen].sum() >= least:
            found[lang] = best(chosen)
    return found


def fit_toxicity(docs: DataFrame, labels: DataFrame, most: int = 8_000, text: str = "text", lang: str = "lang", key: str = "doc_id") -> Network:
    """Train on the documents of at most ``most`` labelled ids.

    ``labels`` has the key and ``toxic`` (0 or 1).  Ids are chosen by their hash,
    so the choice does not depend on order or partitioning, and only then joined
    with the texts.  Null ids, labels and texts are left out; an id with several
    labels is toxic if one of them says so.
    """
    known = labels.where(F.col(key).isNotNull() & F.col("toxic").isNotNull())
    known = known.groupBy(F.col(key).alias("_id")).agg(F.max("toxic").alias("_toxic"))
    chosen = F.broadcast(known.orderBy(F.xxhash64("_id"), "_id").limit(most))
    texts = docs.where(F.col(text).isNotNull()).join(chosen, F.col(key) == F.col("_id"))
    sample = texts.select(F.xxhash64("_id").alias("at"), F.col(text).alias("text"), F.col(lang).alias("lang"), F.col("_toxic").alias("toxic")).toPandas()
    sample = sample.sort_values(["at", "text"])
    return train(sample["text"].tolist(), sample["toxic"].tolist(), sample["lang"].tolist())


def toxicity_score(text: Column, network: Network) -> Column:
    """The score (0 to 1) of each whole text; null and empty texts get that of
    a text in which no filter responds."""
    scorer = Scorer(network)

    @F.arrow_udf(returnType="double")
    def score(texts: pa.Array) -> pa.Array:
        parts = [scorer.score(texts[at : at + 1000].to_pylist()) for at in range(0, len(texts), 1000)]
        return pa.array(np.concatenate([np.zeros(0), *parts]), pa.float64())

    return score(text)


def is_toxic(score: Column, lang: Column, network: Network) -> Column:
    """Whether a score reaches the threshold of the text's language."""
    rule = F.lit(network.thresholds.get("", 0.5))
    for name, cut in network.thresholds.items():
        if name:
            rule = F.when(lang == name, cut).otherwise(rule)
    return score >= rule
