"""Text quality by the votes of the nearest labelled documents in a latent-semantic space."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from apnlens.llm.words import slices

#: Terms are pairs of neighbouring bytes, hashed to so many columns.
TERMS = 2048
#: What the two columns on a text's shape weigh beside its terms.
SHAPE_WEIGHT = 0.25


@dataclass(frozen=True)
class Votes:
    """Labelled documents as unit vectors, and how texts are brought into their space."""

    mean: np.ndarray
    scale: np.ndarray
    directions: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    neighbours: int


def term_table(texts: list[str]) -> np.ndarray:
    """One row for each text: square roots of its term shares, then how far a few terms make up
    the text, and its length on a logarithmic scale. Whole texts count."""
    rows = np.zeros((len(texts), TERMS + 2), np.float32)
    for row, text in zip(rows, texts):
        data = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
        counts = np.zeros(TERMS, np.int64)
        for start in range(0, len(data), 1 << 22):
            part = data[start:start + (1 << 22) + 1].astype(np.uint32)
            term = (part[:-1] * np.uint32(65599) + part[1:]) * np.uint32(2654435761) >> np.uint32(21)
            counts += np.bincount(term, minlength=TERMS)
        share = counts / max(1, counts.sum())
        row[:TERMS] = np.sqrt(share)
        row[TERMS:] = np.sqrt(np.square(share).sum()), np.log1p(len(data)) / 10
    return rows


def unit_vectors(table: np.ndarray, mean: np.ndarray, scale: np.ndarray, directions: np.ndarray) -> np.ndarray:
    """Rows of ``term_table`` in the latent space, brought to length one."""
    vectors = ((table - mean) * scale) @ directions
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def learn(table: np.ndarray, labels: np.ndarray, dimensions: int, neighbours: int) -> Votes:
    """Find the latent directions of labelled texts: the largest of a singular value decomposition
    of their rows of ``term_table``."""
    mean, spread = table.mean(axis=0), table.std(axis=0)
    scale = 1 / (spread + 1e-2)
    terms = (table[:, :TERMS] - mean[:TERMS]) * scale[:TERMS]
    scale[:TERMS] /= np.sqrt(np.square(terms).sum(axis=1).mean()) + 1e-9
    scale[TERMS:] = SHAPE_WEIGHT / (spread[TERMS:] + 1e-9)
    centred = (table - mean) * scale
    _, directions = np.linalg.eigh((centred.T @ centred).astype(np.float64))
    directions = directions[:, ::-1][:, :dimensions].astype(np.float32)
    return Votes(mean, scale, directions, unit_vectors(table, mean, scale, directions),
                 labels.astype(np.float32), min(neighbours, len(table)))


def fit_quality(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality",
                most: int = 4096, dimensions: int = 32, neighbours: int = 15) -> Votes | None:
    """Learn from at most ``most`` labelled documents; None if no document has a label.

    ``labels`` holds the rows to learn from: ``key`` and ``label`` (0 or 1; others are ignored).
    Those taken have the smallest hashes of their keys, the same ones in every run. The bound
    keeps the labelled vectors, which every task gets, under two megabytes.
    """
    chosen = labels.where(F.col(label).isin(0, 1) & F.col(key).isNotNull()) \
        .groupBy(F.col(key).alias("key")).agg(F.max(label).alias("label")) \
        .orderBy(F.xxhash64("key"), "key").limit(most)
    @F.arrow_udf("binary")
    def terms(texts: pa.Array) -> pa.Array:
        return pa.array([term_table([t or ""]).tobytes() for t in texts.to_pylist()], pa.binary())

    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).join(F.broadcast(chosen), "key") \
        .select("key", "label", terms(F.col("text")).alias("terms")) \
        .groupBy("key", "label").agg(F.min("terms").alias("terms")).orderBy("key").collect()
    if not rows:
        return None
    table = np.stack([np.frombuffer(row["terms"], np.float32) for row in rows])
    return learn(table, np.array([row["label"] for row in rows]), dimensions, neighbours)


def vote(texts: pa.Array, votes: Votes) -> np.ndarray:
    """The share of label 1 among each text's nearest labelled documents by cosine, each weighted
    by the fourth power of its similarity. Every text is compared with all of them, in blocks."""
    scores = []
    for run in map(pa.Array.to_pylist, slices(texts)):
        for start in range(0, len(run), 512):
            own = unit_vectors(term_table(run[start:start + 512]), votes.mean, votes.scale, votes.directions)
            cosine = own @ votes.vectors.T
            nearest = np.argpartition(-cosine, votes.neighbours - 1, axis=1)[:, :votes.neighbours]
            weight = np.maximum(np.take_along_axis(cosine, nearest, axis=1), 0).astype(np.float64) ** 4 + 1e-9
            scores.append((weight * votes.labels[nearest]).sum(axis=1) / weight.sum(axis=1))
    return np.clip(np.concatenate(scores), 0, 1) if scores else np.zeros(0)


def quality_score(text: Column, votes: Votes | None) -> Column:
    """How likely each text has label 1, from 0 to 1. Null counts as empty, and an empty text is
    scored like any other. Without labelled documents every score is 0.5."""
    if votes is None:
        return F.lit(0.5)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(vote(texts, votes), pa.float64())
    return score(text)
