"""A quality classifier: naive Bayes log-count ratios as feature weights of a linear support vector machine.

A document's features are the distinct byte n-grams (two and three bytes) of
its whole text.  Each is scaled by the log of how much likelier documents of
the good class hold it than others.  A hinge-loss model is fit on these by dual
coordinate descent, and a logistic curve, fit on rows that the model did not
learn from, turns its margins into scores.

Learning takes at most ``max_rows`` labelled documents, chosen by a hash of their
ids, so it needs the same memory and time at any corpus size.  Scoring is one
pass over all texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PAIR_FEATURES = 1 << 16
FEATURES = PAIR_FEATURES + (1 << 18)
_CHUNK = 1 << 20


def ngram_features(text: bytes) -> np.ndarray:
    """The distinct features of a UTF-8 text, ascending; three bytes share 2**18 numbers by a hash."""
    present = np.zeros(FEATURES, bool)
    data = np.frombuffer(text, np.uint8)
    for a in range(0, len(data), _CHUNK):
        part = data[a:a + _CHUNK + 2].astype(np.uint32)
        pairs = part[:-1] << 8 | part[1:]
        present[pairs] = True
        triples = (pairs[:-1] << 8 | part[2:]) * np.uint32(0x9E3779B1) >> np.uint32(14)
        present[triples + PAIR_FEATURES] = True
    return np.flatnonzero(present).astype(np.int32)


@dataclass
class QualityModel:
    """``weights`` by feature, already scaled by the ratios; ``slope`` and ``shift`` of the logistic curve."""

    weights: np.ndarray
    bias: float
    slope: float = 1.0
    shift: float = 0.0

    def margin(self, features: np.ndarray) -> float:
        return float(self.weights[features].sum()) / np.sqrt(max(len(features), 1)) + self.bias

    def score(self, text: bytes) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.slope * self.margin(ngram_features(text)) + self.shift, -50, 50))))


def log_count_ratios(rows: list[np.ndarray], good: np.ndarray) -> np.ndarray:
    """How much likelier, as a logarithm, a good document holds each feature; one is added to every count."""
    counts = np.ones((2, FEATURES))
    for features, label in zip(rows, good, strict=True):
        counts[int(label), features] += 1
    share = counts / (np.bincount(good.astype(np.int64), minlength=2) + 2)[:, None]
    return np.log(share[1] / share[0])


def fit_margins(rows: list[np.ndarray], good: np.ndarray, cost: float, epochs: int) -> QualityModel:
    """A hinge-loss model by dual coordinate descent; both classes weigh the same in total."""
    ratios = log_count_ratios(rows, good)
    sign = np.where(good, 1.0, -1.0)
    bound = cost * len(good) / (2 * np.where(good, good.sum(), (~good).sum()))
    weights, bias, alpha = np.zeros(FEATURES), 0.0, np.zeros(len(rows))
    scales = [ratios[f] / np.sqrt(max(len(f), 1)) for f in rows]
    norms = [float(x @ x) + 1 for x in scales]
    rng = np.random.Generator(np.random.PCG64(3))
    for _ in range(epochs):
        for i in rng.permutation(len(rows)):
            features, x = rows[i], scales[i]
            gradient = sign[i] * (weights[features] @ x + bias) - 1
            new = min(max(alpha[i] - gradient / norms[i], 0), bound[i])
            if new != alpha[i]:
                step = (new - alpha[i]) * sign[i]
                weights[features] += step * x
                bias += step
                alpha[i] = new
    return QualityModel(weights * ratios, bias)


def fit_quality_model(rows: list[np.ndarray], good: np.ndarray, cost: float = 1.0, epochs: int = 10) -> QualityModel:
    """Fit margins on four fifths of the rows and the logistic curve on the rest.

    With one class only, or no rows, every text scores that class's share (0.5 without rows).
    """
    if len(rows) < 10 or good.all() or not good.any():
        share = (good.sum() + 1) / (len(good) + 2)
        return QualityModel(np.zeros(FEATURES), 0.0, 1.0, float(np.log(share / (1 - share))))
    apart = np.arange(len(rows)) % 5 == 4
    model = fit_margins([r for r, a in zip(rows, apart, strict=True) if not a], good[~apart], cost, epochs)
    x = np.array([model.margin(r) for r, a in zip(rows, apart, strict=True) if a])
    y = good[apart].astype(float)
    slope, shift = 1.0, 0.0
    for _ in range(30):  # Newton's method; the small ridge keeps it finite if the classes separate
        p = 1 / (1 + np.exp(-np.clip(slope * x + shift, -50, 50)))
        w = p * (1 - p)
        gradient = np.array([(p - y) @ x + 0.01 * slope, (p - y).sum() + 0.01 * shift])
        curvature = np.array([[w @ x**2 + 0.01, w @ x], [w @ x, w.sum() + 0.01]])
        slope, shift = (slope, shift) - np.linalg.solve(curvature, gradient)
    model.slope, model.shift = float(slope), float(shift)
    return model


def learn_quality(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000) -> QualityModel:
    """Learn from ``labels`` (``doc_id``, ``quality`` 1 or 0) and the texts of ``docs`` (``doc_id``, ``text``).

    At most ``max_rows`` labels are used, those whose ids hash lowest; labels
    without an id or a quality are not.  Of documents that share an id, the one
    with the smallest features counts, so however often ids repeat, at most
    ``max_rows`` feature lists, about a thousand numbers each, are fit in one place.
    """
    chosen = labels.filter("doc_id is not null and quality is not null").select("doc_id", "quality").distinct()
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "quality").limit(max_rows)

    @F.arrow_udf("binary")
    def features(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([ngram_features(t.as_py().encode()).tobytes() for t in texts], pa.binary())

    # The broadcast side holds at most max_rows ids, so no text is shuffled.
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "quality", F.coalesce("text", F.lit("")).alias("text"))
    found = texts.select("doc_id", "quality", features("text").alias("features"))
    rows = found.groupBy("doc_id", "quality").agg(F.min("features").alias("features")).toArrow().to_pylist()
    rows.sort(key=lambda r: (r["doc_id"], r["quality"]))
    order = np.random.Generator(np.random.PCG64(5)).permutation(len(rows))
    good = np.array([rows[i]["quality"] == 1 for i in order], bool)
    return fit_quality_model([np.frombuffer(rows[i]["features"], np.int32) for i in order], good)


def score_quality(docs: DataFrame, model: QualityModel, text: str = "text", threshold: float = 0.7) -> DataFrame:
    """Add ``score`` (0 to 1, higher is better) and ``predicted`` (1 from ``threshold`` on) to documents.

    A null text scores as an empty one.  Columns with these names are replaced, all others stay.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([shared.value.score(t.as_py().encode()) for t in texts], pa.float64())

    scored = docs.withColumn("score", score(F.coalesce(F.col(text), F.lit(""))))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
