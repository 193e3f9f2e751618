"""Text quality by the votes of the most similar labelled texts.

A text becomes a latent-semantic vector: shares of character-class pairs and of
repeated words, weighted by how rare they are and projected on the main directions
of a labelled sample. Each text is compared with every labelled vector, block by
block, and its nearest neighbours vote with their similarity as weight.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordlake.llm.tables import hand_over_few_texts, labelled_texts

NEIGHBOURS = 15
LATENT = 48
BLOCK = 256  # texts compared with all labelled vectors at a time
REPEATS = 2  # features after the character-class pairs
REPEAT_WEIGHT = 1.0


def byte_classes() -> np.ndarray:
    """Class of each UTF-8 byte: lower-case letters and punctuation apart, the rest in groups."""
    classes = np.zeros(256, dtype=np.int64)
    for number, members in enumerate([*string.ascii_lowercase, *string.punctuation, string.ascii_uppercase, string.digits, " \t", "\r\n"], 1):
        classes[[ord(c) for c in members]] = number
    classes[128:192], classes[192:] = 0, 63
    return classes


CLASSES = byte_classes()
PAIRS = 64 * 64


def features(text: str | None) -> np.ndarray:
    """Square roots of the shares of character-class pairs and of repeated words; zeros for no text."""
    found = np.zeros(PAIRS + REPEATS, dtype=np.float32)
    data = (text or "").encode("utf-8", "surrogatepass")
    if len(data) < 2:
        return found
    kind = CLASSES[np.frombuffer(data, dtype=np.uint8)]
    found[:PAIRS] = np.bincount(kind[:-1] * 64 + kind[1:], minlength=PAIRS) / (len(data) - 1)
    words = data.split()
    if len(words) > 1:
        found[PAIRS] = sum(map(bytes.__eq__, words, words[1:])) / (len(words) - 1)
        found[PAIRS + 1] = max(0.0, 1 - len(set(words)) / len(words) ** 0.9)
    return np.sqrt(found)


@dataclass(frozen=True)
class Voters:
    """Labelled texts as unit vectors, and how texts are projected to such vectors."""

    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    def project(self, rows: np.ndarray) -> np.ndarray:
        latent = rows @ self.projection
        return latent / np.maximum(np.linalg.norm(latent, axis=1, keepdims=True), 1e-9)

    def scores(self, texts: list[str | None]) -> np.ndarray:
        """Similarity-weighted share of label 1 among each text's nearest labelled texts."""
        result = np.zeros(len(texts))
        for start in range(0, len(texts), BLOCK):
            block = texts[start : start + BLOCK]
            cosine = self.project(np.stack([features(text) for text in block])) @ self.vectors.T
            k = min(NEIGHBOURS, cosine.shape[1])
            nearest = np.argpartition(-cosine, k - 1, axis=1)[:, :k]
            weight = np.clip(np.take_along_axis(cosine, nearest, axis=1), 1e-6, 1)
            result[start : start + BLOCK] = (weight * self.labels[nearest]).sum(axis=1) / weight.sum(axis=1)
        return np.clip(result, 0, 1)


def main_directions(rows: np.ndarray, count: int) -> np.ndarray:
    """Leading right singular vectors of ``rows``, by subspace iteration."""
    basis = np.random.default_rng(0).standard_normal((rows.shape[1], count), dtype=np.float32)
    for _ in range(8):
        basis, _ = np.linalg.qr(rows.T @ (rows @ basis))
    return basis


def fit_voters(texts: list[str | None], labels: np.ndarray) -> Voters:
    """Latent-semantic vectors of the labelled texts; without any, one neutral voter."""
    rows = np.zeros((max(1, len(texts)), PAIRS + REPEATS), dtype=np.float32)
    for i, text in enumerate(texts):
        rows[i] = features(text)
    labels = np.asarray(labels, dtype=np.float32) if len(texts) else np.array([0.5], np.float32)
    rarity = (1 + np.log((1 + len(rows)) / (1 + np.count_nonzero(rows, axis=0)))).astype(np.float32)
    rarity[PAIRS:] = REPEAT_WEIGHT
    rows *= rarity
    directions = main_directions(rows, LATENT)
    vectors = Voters(directions, directions, labels).project(rows)
    return Voters(rarity[:, None] * directions, vectors, labels)


def learn_quality(docs: DataFrame, labelled: DataFrame, most_labelled: int = 6000) -> Callable[[str], Column]:
    """A function that scores a text column from 0 to 1; higher means that label 1 is likelier.

    ``labelled`` (doc_id, quality) names the rows of ``docs`` to learn from, of which at most
    ``most_labelled`` are taken. Null and empty texts are scored like any other; equal texts
    score alike; without labels every score is 0.5. The score depends on the text alone.
    """
    hand_over_few_texts(docs.sparkSession)
    sample = labelled_texts(docs, labelled, ["quality"], most_labelled)
    voters = fit_voters(sample["text"].tolist(), sample["quality"].to_numpy())
    shared = docs.sparkSession.sparkContext.broadcast(voters)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series(shared.value.scores(batch.tolist()), dtype="float64")

    return score
