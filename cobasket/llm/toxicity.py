"""Scores documents for toxicity with subword-bag embeddings.

Words are bags of hashed character n-grams, so a misspelt or inflected insult shares most
vectors with the forms seen in training. The vectors of every few neighbouring words are averaged
and go into a linear softmax; embeddings and softmax are trained jointly. A document is as toxic
as its worst few words, so an insult counts alike in a short and in a very long text.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cobasket.llm.common import held_out, utf8

BUCKETS = 1 << 16
DIMENSIONS = 8
BAG_WORDS = 3
NGRAMS = (3, 4, 5)
PUNCTUATION = b".,;:!?\"'()[]{}<>*#$%&|-_"
# The most labelled documents of each class that training takes.
SAMPLE_PER_CLASS = 1200
EPOCHS = 60
LEARNING_RATE = 0.05
# Rounds before the worst bags are picked anew.
SETTLED = 20
MIN_DOCUMENTS = 4
DECAY = 1e-4
CACHED_WORDS = 200_000


def _bucket(values: np.ndarray) -> np.ndarray:
    return (values * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(48)).astype(np.int64) % BUCKETS


def subwords(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of lower-cased words, as (place of the word, bucket): the word itself and its character n-grams.

    Line ends, which no word holds, mark the edges of words and take part in the n-grams.
    """
    text = b"\n" + b"\n".join([w.strip(PUNCTUATION) for w in words]) + b"\n"
    codes = np.frombuffer(text.decode("utf-8", "replace").lower().encode("utf-32-le"), dtype=np.uint32).astype(np.uint64)
    edge = codes == 10
    starts, word = np.flatnonzero(edge), np.cumsum(edge) - 1
    place = np.arange(len(codes)) - starts[word]
    whole = np.add.reduceat(_mixed(codes + (place.astype(np.uint64) << np.uint64(21))), starts[:-1])
    places, buckets = [np.arange(len(words))], [_bucket(whole)]
    rolling, open_ = codes[:-1] * np.uint64(1_000_003) + codes[1:], np.ones(len(codes) - 1, dtype=bool)
    for n in range(3, NGRAMS[-1] + 1):
        # An edge inside an n-gram would join two words.
        open_ = open_[:-1] & ~edge[n - 2 : -1]
        rolling = rolling[:-1] * np.uint64(1_000_003) + codes[n - 1 :]
        if n in NGRAMS:
            at = np.flatnonzero(open_)
            places.append(word[at])
            buckets.append(_bucket(_mixed(rolling[at])))
    return np.concatenate(places), np.concatenate(buckets)


def _mixed(values: np.ndarray) -> np.ndarray:
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(31))


@dataclass
class ToxicityModel:
    """``weights``: what each bucket adds to the log-odds, its vector times the softmax's difference.

    ``slope`` and ``offset`` turn a document's worst bag into its log-odds.
    """

    weights: np.ndarray
    slope: float
    offset: float

    def __post_init__(self) -> None:
        self._words: dict[bytes, float] = {}

    def _learn(self, words: list[bytes]) -> None:
        places, buckets = subwords(words)
        values = np.bincount(places, self.weights[buckets]) / np.bincount(places)
        self._words.update(zip(words, values.tolist()))

    def worst_bag(self, text: bytes) -> float:
        words = text.split()
        if not words:
            return 0.0
        if len(self._words) > CACHED_WORDS:
            self._words.clear()
        if new := [w for w in dict.fromkeys(words) if w not in self._words]:
            self._learn(new)
        values = np.array(list(map(self._words.__getitem__, words)))
        size = min(BAG_WORDS, len(values))
        sums = np.cumsum(np.r_[0.0, values])
        return float((sums[size:] - sums[:-size]).max() / size)

    def score(self, text: bytes) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.slope * self.worst_bag(text) + self.offset, -500, 500))))


def _ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The places start, start + 1, ... of every stretch, one stretch after the other."""
    before = np.cumsum(lengths) - lengths
    return np.arange(lengths.sum()) - np.repeat(before - starts, lengths)


def fit(texts: list[bytes], toxic: np.ndarray, seed: int = 1) -> ToxicityModel:
    """Train on whole texts. Each round picks the worst bag of every document and one at random,
    if it is clean; a toxic document says only that some bag of it is toxic."""
    rng = np.random.default_rng(seed)
    places: dict[bytes, int] = {}
    docs = [np.array([places.setdefault(w, len(places)) for w in t.split() or [b""]]) for t in texts]
    word, grams = subwords(list(places))
    grams, gram_count = grams[np.argsort(word, kind="stable")], np.bincount(word)
    gram_start = np.cumsum(gram_count) - gram_count
    words = np.concatenate(docs)
    doc_start = np.cumsum([0, *map(len, docs)])
    # Every run of BAG_WORDS words is a bag; a shorter text is one bag.
    bags_of = np.maximum(np.diff(doc_start) - BAG_WORDS + 1, 1)
    first_bag = np.cumsum(bags_of) - bags_of
    bag_doc = np.repeat(np.arange(len(docs)), bags_of)
    bag_start = _ragged(doc_start[:-1], bags_of)
    bag_size = np.minimum(np.diff(doc_start), BAG_WORDS)[bag_doc]

    def bag_values(weights: np.ndarray) -> np.ndarray:
        word_values = np.add.reduceat(weights[grams], gram_start) / gram_count
        sums = np.cumsum(np.r_[0.0, word_values[words]])
        return (sums[bag_start + bag_size] - sums[bag_start]) / bag_size

    def worst(values: np.ndarray) -> np.ndarray:
        found = np.flatnonzero(values == np.repeat(np.maximum.reduceat(values, first_bag), bags_of))
        return found[np.searchsorted(bag_doc[found], np.arange(len(docs)))]

    trained = np.arange(len(docs)) % 5 != 0
    # Start from the bags with the n-grams that set toxic documents apart most surely.
    seen = np.zeros((2, BUCKETS))
    for i in np.flatnonzero(trained):
        own = np.unique(words[doc_start[i] : doc_start[i + 1]])
        seen[int(toxic[i]), np.unique(grams[_ragged(gram_start[own], gram_count[own])])] += 1
    size = np.array([(trained & ~toxic).sum(), (trained & toxic).sum()]) + 1.0
    pooled = (seen.sum(axis=0) + 1) / size.sum()
    surprise = (seen[1] / size[1] - seen[0] / size[0]) / np.sqrt(pooled * (1 / size).sum())
    chosen = worst(bag_values(surprise**3))

    # Rare n-grams would only learn single documents by heart; they stay neutral, like unseen ones.
    common = seen.sum(axis=0) >= MIN_DOCUMENTS
    vectors = rng.uniform(-1, 1, (BUCKETS, DIMENSIONS)) / DIMENSIONS * common[:, None]
    softmax = rng.uniform(-1, 1, (DIMENSIONS, 2))
    bias = np.zeros(2)
    state = [[np.zeros_like(p), np.zeros_like(p)] for p in (vectors, softmax, bias)]
    for epoch in range(1, EPOCHS + 1):
        if epoch > SETTLED:
            chosen = worst(bag_values(vectors @ (softmax[:, 1] - softmax[:, 0])))
        clean = np.flatnonzero(trained & ~toxic)
        picked = np.r_[chosen[trained], first_bag[clean] + rng.integers(0, bags_of[clean])]
        own = words[_ragged(bag_start[picked], bag_size[picked])]
        row = np.repeat(np.repeat(np.arange(len(picked)), bag_size[picked]), gram_count[own])
        share = np.repeat(1 / (np.repeat(bag_size[picked], bag_size[picked]) * gram_count[own]), gram_count[own])
        at = grams[_ragged(gram_start[own], gram_count[own])]
        edges = np.searchsorted(row, np.arange(len(picked)))
        bag = np.add.reduceat(vectors[at] * share[:, None], edges)
        logits = bag @ softmax + bias
        logits -= logits.max(axis=1, keepdims=True)
        error = np.exp(logits) / np.exp(logits).sum(axis=1, keepdims=True)
        error[np.arange(len(picked)), toxic[bag_doc[picked]].astype(int)] -= 1
        error /= len(picked)
        back = (error @ softmax.T)[row] * share[:, None]
        slopes = np.stack([np.bincount(at, back[:, k], BUCKETS) for k in range(DIMENSIONS)], axis=1)
        slopes = slopes * common[:, None] + DECAY * vectors
        for value, slope, (mean, square) in zip(
            (vectors, softmax, bias), (slopes, bag.T @ error, error.sum(axis=0)), state
        ):
            mean += 0.1 * (slope - mean)
            square += 0.001 * (slope**2 - square)
            value -= LEARNING_RATE * (mean / (1 - 0.9**epoch)) / (np.sqrt(square / (1 - 0.999**epoch)) + 1e-8)

    weights = vectors @ (softmax[:, 1] - softmax[:, 0])
    values = bag_values(weights)[worst(bag_values(weights))]
    return ToxicityModel(weights, *_calibrated(values[~trained], toxic[~trained], values, toxic))


def _calibrated(
    values: np.ndarray, toxic: np.ndarray, all_values: np.ndarray, all_toxic: np.ndarray
) -> tuple[float, float]:
    """Slope and offset of a logistic curve over documents that training didn't see."""
    if toxic.all() or not toxic.any():
        values, toxic = all_values, all_toxic
    middle, scale = values.mean(), values.std() or 1.0
    x, weight = (values - middle) / scale, 1 / len(values)
    a, b = 1.0, 0.0
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(a * x + b, -30, 30)))
        slope = np.array([(weight * (p - toxic) * x).sum() + 1e-3 * a, (weight * (p - toxic)).sum()])
        curve = weight * p * (1 - p)
        matrix = np.array([[(curve * x * x).sum() + 1e-3, (curve * x).sum()], [(curve * x).sum(), curve.sum() + 1e-6]])
        a, b = np.array([a, b]) - np.clip(np.linalg.solve(matrix, slope), -2, 2)
    return float(a / scale), float(b - a * middle / scale)


def train(docs: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS) -> ToxicityModel | None:
    """Fit on at most ``per_class`` documents of each class, taken by a hash of their ids.

    ``labels`` has doc_id and toxic (0 or 1). Documents held out for evaluation are never taken.
    None, if a class has no document.
    """
    known = labels.where(~held_out()).select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    order = F.xxhash64("doc_id")
    picked = [known.where(F.col("toxic") == c).orderBy(order, "doc_id").limit(per_class) for c in (0, 1)]
    # At most 2 * per_class ids and labels.
    sample = F.broadcast(picked[0].union(picked[1]).distinct())
    rows = docs.select("doc_id", utf8().alias("text")).join(sample, "doc_id").collect()
    rows.sort(key=lambda r: (crc32(str(r["doc_id"]).encode()), r["text"]))
    toxic = np.array([r["toxic"] == 1 for r in rows], dtype=bool)
    if not toxic.any() or toxic.all():
        return None
    return fit([bytes(r["text"]) for r in rows], toxic)


@lru_cache(maxsize=1)
def _loaded(weights: bytes, slope: float, offset: float) -> ToxicityModel:
    return ToxicityModel(np.frombuffer(weights, dtype=np.float64), slope, offset)


def toxicity_score(docs: DataFrame, model: ToxicityModel | None, text: str = "text") -> Column:
    """Column of scores from 0 to 1 for whole texts of ``docs``; 0 without a model.

    Null and empty texts have no words, and score what a text of neutral words does.
    """
    if model is None:
        return F.lit(0.0)
    shared = docs.sparkSession.sparkContext.broadcast((model.weights.tobytes(), model.slope, model.offset))

    @F.pandas_udf("double")
    def scores(texts: pd.Series) -> pd.Series:
        own = _loaded(*shared.value)
        return pd.Series([own.score(t) for t in texts], dtype="float64")

    return scores(utf8(text))


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` with held_out, score and predicted (1 from a score of 0.5 on), by a model trained on ``labels``.

    Columns of these names are replaced. Every row gets its own score, repeated rows the same.
    """
    scored = docs.withColumns({"held_out": held_out(), "score": toxicity_score(docs, train(docs, labels))})
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
