"""Language identification by the nearest of several centroids per language."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pollumetry.llm.ngrams import hashed, letters

GRAM_SIZES = (2, 3)
HASH_BITS = 12
# Documents per language that the centroids are fitted on: a bounded sample taken by hashed id.
FIT_DOCUMENTS = 400
CLUSTERS = 4
ROUNDS = 8
# A text is rejected when its cosine with every centroid is below this share of the least one in the sample.
REJECT_SHARE = 0.4
UNDETERMINED = "und"


def term_counts(text: str) -> np.ndarray | None:
    """Dampened n-gram counts of a text, or None if it has no letter."""
    if not any(map(str.isalpha, text)):
        return None
    return np.log1p(np.bincount(hashed(letters(text), GRAM_SIZES, HASH_BITS), minlength=1 << HASH_BITS)).astype(np.float32)


def unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=-1, keepdims=True), 1e-12)


@dataclass
class LanguageModel:
    """Inverse document frequencies, unit centroids with their languages, and the cosine below which texts are rejected."""

    rarity: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    least: float

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """Language, cosine and whether the text is too far from every centroid."""
        counts = term_counts(text or "")
        if counts is None or not self.languages:
            return UNDETERMINED, 0.0, False
        near = self.centroids @ unit(counts * self.rarity)
        best = int(near.argmax())
        return self.languages[best], float(np.clip(near[best], 0, 1)), bool(near[best] < self.least)


def clustered(rows: np.ndarray, clusters: int) -> np.ndarray:
    """Spherical k-means; starts from the row farthest from the centroids chosen so far."""
    centroids = unit(rows.mean(axis=0, keepdims=True))
    while len(centroids) < min(clusters, len(rows)):
        centroids = np.vstack([centroids, rows[(rows @ centroids.T).max(axis=1).argmin()]])
    for _ in range(ROUNDS):
        nearest = (rows @ centroids.T).argmax(axis=1)
        centroids = np.vstack([unit(rows[nearest == k].mean(axis=0)) for k in np.unique(nearest)])
    return centroids


def fit(texts: list[str], languages: list[str]) -> LanguageModel:
    """Cluster each language's normalised TF-IDF vectors into centroids."""
    pairs = [(counts, lang) for text, lang in zip(texts, languages) if (counts := term_counts(text)) is not None]
    if not pairs:
        return LanguageModel(np.ones(1 << HASH_BITS, np.float32), np.zeros((0, 1 << HASH_BITS), np.float32), [], 0.0)
    counts, names = np.stack([c for c, _ in pairs]), np.array([n for _, n in pairs])
    rarity = (np.log((1 + len(counts)) / (1 + (counts > 0).sum(axis=0))) + 0.1).astype(np.float32)
    rows = unit(counts * rarity)
    groups = [(lang, clustered(rows[names == lang], CLUSTERS)) for lang in sorted(set(names))]
    centroids = np.vstack([c for _, c in groups])
    least = REJECT_SHARE * float((rows @ centroids.T).max(axis=1).min())
    return LanguageModel(rarity, centroids.astype(np.float32), [str(lang) for lang, c in groups for _ in c], least)


def fit_languages(docs: DataFrame) -> LanguageModel:
    """Fit on at most ``FIT_DOCUMENTS`` documents (``doc_id``, ``text``, ``lang``) per language; rows with nulls are left out."""
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    known = docs.select("doc_id", "lang").dropna().withColumn("place", F.row_number().over(order)).where(F.col("place") <= FIT_DOCUMENTS)
    rows = docs.select("doc_id", "text").dropna().join(F.broadcast(known), "doc_id").orderBy("doc_id").select("text", "lang").toPandas()
    return fit(rows["text"].tolist(), rows["lang"].tolist())


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, ``score`` (cosine with the nearest centroid) and ``rejected`` to every document.

    Null texts and texts without a letter are ``und`` with score 0 and are not
    rejected. Columns of those names that ``docs`` may already have are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    docs = docs.drop("lang_pred", "score", "rejected")

    def identified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shared.value.predict(text.as_py()) for text in batch["text"]]
            added = [pa.array([row[i] for row in found], kind) for i, kind in enumerate((pa.string(), pa.float64(), pa.bool_()))]
            yield pa.record_batch([*batch.columns, *added], [*batch.schema.names, "lang_pred", "score", "rejected"])

    return docs.mapInArrow(identified, docs.select("*", F.lit("").alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(True).alias("rejected")).schema)
