"""Scores documents for quality by regularised quadratic discriminant analysis.

Each class is a normal distribution over transformed statistics of a text, with its own
covariance, shrunk towards its diagonal. The score is the probability of the good class, from the
difference of the two log densities.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cobasket.llm.common import held_out, utf8
from cobasket.runtime import stage

SHRINKAGE = 0.1
RIDGE = 1e-3
LOWER = bytes(range(97, 123))
UPPER = bytes(range(65, 91))
SYMBOLS = b"#*$%&|<>"
STATISTICS = (
    "words", "word_length", "distinct", "repeated_next", "commonest", "upper", "symbols", "marks", "stops", "line_words",
)


def statistics(text: bytes) -> list[float]:
    """Logs and square roots of a text's counts and shares, in the order of STATISTICS."""
    words = text.split()
    if not words:
        return [0.0] * len(STATISTICS)
    count, letters = len(words), len(text)
    share = lambda chars, of: (letters - len(text.translate(None, chars))) / of
    seen = Counter(words)
    again = sum(a == b for a, b in zip(words, words[1:]))
    return [
        float(np.log1p(count)),
        float(np.log(sum(map(len, words)) / count)),
        float(np.log(len(seen)) / np.log(count)) if count > 1 else 1.0,
        (again / count) ** 0.5,
        (max(seen.values()) / count) ** 0.5 if count > 20 else 0.2,
        share(UPPER, letters) ** 0.5,
        share(SYMBOLS, count) ** 0.5,
        share(b"!", count) ** 0.5,
        share(b".,", count) ** 0.5,
        float(np.log1p(count / (text.count(b"\n") + 1))),
    ]


@F.pandas_udf(T.ArrayType(T.DoubleType()))
def _statistics(texts: pd.Series) -> pd.Series:
    return pd.Series([statistics(t) for t in texts], dtype=object)


@dataclass
class Discriminant:
    """Class means, inverted Cholesky factors of the covariances, and log of prior over root determinant."""

    means: list[np.ndarray]
    factors: list[np.ndarray]
    offsets: list[float]

    def probability(self, rows: np.ndarray) -> np.ndarray:
        """Probability of class 1: from squared Mahalanobis distances, the lengths of whitened rows."""
        logs = [o - 0.5 * (((rows - m) @ f.T) ** 2).sum(axis=1) for m, f, o in zip(self.means, self.factors, self.offsets)]
        return 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -500, 500)))


def fit(moments: dict[int, tuple[int, np.ndarray, np.ndarray]]) -> Discriminant | None:
    """From each class's count, sums and sums of products. None, if a class has no document."""
    if not all(moments.get(c, (0,))[0] for c in (0, 1)):
        return None
    total, model = sum(m[0] for m in moments.values()), Discriminant([], [], [])
    for label in (0, 1):
        count, sums, products = moments[label]
        mean = sums / count
        spread = products / count - np.outer(mean, mean)
        # Few documents say little about how statistics go together.
        shrink = max(SHRINKAGE, len(mean) / (len(mean) + count))
        spread = (1 - shrink) * spread + shrink * np.diag(np.diag(spread)) + RIDGE * np.eye(len(mean))
        factor = np.linalg.cholesky(spread)
        model.means.append(mean)
        model.factors.append(np.linalg.inv(factor))
        model.offsets.append(float(np.log(count / total) - np.log(np.diag(factor)).sum()))
    return model


def score_quality(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """doc_id, held_out, statistics, score and predicted for each row of ``docs``.

    ``labels`` has doc_id and quality (0 or 1, 1 is good); the model learns from all labelled documents
    that are not held out. Null and empty texts have all statistics 0 and are scored like others.
    If a class has no document, every score is 1: nothing is known against a document.
    """
    rows = stage(docs.select("doc_id", held_out().alias("held_out"), _statistics(utf8()).alias("statistics")), "quality")
    known = labels.where("quality in (0, 1)").select("doc_id", F.col("quality").cast("int").alias("quality"))
    places = range(len(STATISTICS))
    at = lambda i: F.get("statistics", F.lit(i))
    sums = [F.sum(at(i)) for i in places] + [F.sum(at(i) * at(j)) for i in places for j in places if i <= j]
    moments = {}
    for row in rows.where(~F.col("held_out")).join(known, "doc_id").groupBy("quality").agg(F.count("*"), *sums).collect():
        products = np.zeros((len(places), len(places)))
        products[np.triu_indices(len(places))] = row[2 + len(places) :]
        moments[row[0]] = (row[1], np.array(row[2 : 2 + len(places)]), products + np.triu(products, 1).T)
    model = fit(moments)

    @F.pandas_udf("double")
    def probability(values: pd.Series) -> pd.Series:
        return pd.Series(model.probability(np.stack(values.to_numpy())) if len(values) else [], dtype="float64")

    scored = rows.withColumn("score", probability("statistics") if model else F.lit(1.0))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
