"""Toxicity scores from character n-grams weighted by naive Bayes log-count ratios."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pollumetry.llm.ngrams import hashed, letters

GRAM_SIZES = (4, 5)
HASH_BITS = 18
# Labelled documents the classifier is fitted on, per label: a bounded sample taken by hashed id.
FIT_TOXIC, FIT_CLEAN = 1000, 2000
LEAST_DOCUMENTS = 3
STEPS, STEP, SHRINK = 40, 0.5, 1e-3
TOXIC_FROM = 0.3


def present(text: str) -> np.ndarray:
    """The distinct n-grams of a text; found without sorting, by who wrote last."""
    grams = hashed(letters(text), GRAM_SIZES, HASH_BITS)
    last = np.empty(1 << HASH_BITS, np.int32)
    order = np.arange(len(grams), dtype=np.int32)
    last[grams] = order
    return grams[last[grams] == order]


@dataclass
class ToxicityModel:
    """One weight per hashed n-gram and a constant; ``score`` is the probability of the toxic label."""

    weights: np.ndarray
    constant: float

    def score(self, text: str) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.constant + self.weights[present(text)].sum(), -60, 60))))


def fit(texts: list[str], toxic: list[int]) -> ToxicityModel:
    """Fit a logistic model on presence of n-grams, each scaled by its log-count ratio between the labels."""
    label = np.array(toxic, float)
    size = 1 << HASH_BITS
    if not len(label) or label.min() == label.max():
        share = (label.sum() + 0.5) / (len(label) + 1) if len(label) else 0.0
        return ToxicityModel(np.zeros(size, np.float32), float(np.log(share / (1 - share))) if share else -60.0)
    grams = [present(text) for text in texts]
    rows, flat = np.repeat(np.arange(len(grams)), [len(g) for g in grams]), np.concatenate(grams)
    in_toxic, in_clean = (np.bincount(flat, label[rows] == y, size) for y in (1, 0))
    ratio = np.log((in_toxic + 1) / (in_toxic + 1).sum()) - np.log((in_clean + 1) / (in_clean + 1).sum())
    ratio[in_toxic + in_clean < LEAST_DOCUMENTS] = 0
    kept = ratio[flat] != 0
    rows, flat = rows[kept], flat[kept]
    scaled = ratio[flat]
    weight, constant, speed, moved = np.zeros(size), np.log(label.mean() / (1 - label.mean())), np.zeros(size), 0.0
    for _ in range(STEPS):
        margin = constant + np.bincount(rows, weight[flat] * scaled, len(label))
        error = (1 / (1 + np.exp(-np.clip(margin, -60, 60))) - label) / (np.where(label == 1, label.mean(), 1 - label.mean()) * 2 * len(label))
        speed = 0.9 * speed - (np.bincount(flat, error[rows] * scaled, size) + SHRINK * weight)
        moved = 0.9 * moved - error.sum()
        weight += STEP * speed
        constant += STEP * moved
    return ToxicityModel((weight * ratio).astype(np.float32), float(constant))


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit on at most ``FIT_TOXIC`` and ``FIT_CLEAN`` labelled documents, those with the smallest hashed ids.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and ``toxic``; rows with nulls are left out.
    """
    chosen = None
    for toxic, most in ((1, FIT_TOXIC), (0, FIT_CLEAN)):
        some = labels.where(F.col("toxic") == toxic).select("doc_id", F.lit(toxic).alias("label")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
        chosen = some if chosen is None else chosen.union(some)
    rows = docs.select("doc_id", "text").dropna().join(F.broadcast(chosen), "doc_id").orderBy("doc_id").select("text", "label").toPandas()
    return fit(rows["text"].tolist(), rows["label"].tolist())


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score`` (probability of the toxic label) and ``toxic`` to every document.

    Null counts as empty text, which scores the model's constant. Columns of
    those names that ``docs`` may already have are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    docs = docs.drop("score", "toxic")

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = np.array([shared.value.score(text.as_py() or "") for text in batch["text"]], float)
            yield pa.record_batch([*batch.columns, pa.array(scores), pa.array(scores >= TOXIC_FROM)], [*batch.schema.names, "score", "toxic"])

    return docs.mapInArrow(scored, docs.select("*", F.lit(0.0).alias("score"), F.lit(True).alias("toxic")).schema)
