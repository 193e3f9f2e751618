"""Toxicity categories of texts by a chain of linear classifiers.

Each category has a logistic model over word and word-start rates. The models form
a chain: every model also sees the probabilities that the earlier ones gave, so a
later category can build on an earlier one. For training those probabilities are
out-of-fold: they come from models that did not see the text, as in use.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordlake.llm.tables import hand_over_few_texts, labelled_texts

#: Words by which a toxic text is counted to a category, as labels tell only toxic texts from others.
CATEGORY_WORDS = {
    "insult": ("clown", "idiot", "loser", "moron", "scum"),
    "contempt": ("disgusting", "pathetic", "stupid", "trash", "worthless"),
}
WORD = re.compile(r"\w+")
START = 5  # letters of a word start
FOLDS = 4
RIDGE = 5.0  # penalty on squared weights


def rates(text: str | None, known: frozenset[str] | None = None) -> dict[str, float]:
    """Share of the words of ``text`` that are, or start with, each term.

    A word start is written with a trailing dash. ``known`` limits the terms.
    """
    words = WORD.findall((text or "").lower())
    starts = [word[:START] + "-" for word in words if len(word) > START]
    if known is not None:
        words_known, starts = filter(known.__contains__, words), filter(known.__contains__, starts)
    else:
        words_known = words
    counts = Counter(words_known)
    counts.update(starts)
    return {term: n / len(words) for term, n in counts.items()}


@dataclass(frozen=True)
class Chain:
    """Fitted models: row c of ``weights`` has the bias, term weights and earlier categories' weights."""

    categories: tuple[str, ...]
    terms: dict[str, int]
    scale: np.ndarray
    weights: np.ndarray

    def matrix(self, texts: list[str | None]) -> np.ndarray:
        known, rows = frozenset(self.terms), np.zeros((len(texts), len(self.terms)))
        for i, text in enumerate(texts):
            for term, rate in rates(text, known).items():
                rows[i, self.terms[term]] = rate
        return np.sqrt(rows) * self.scale

    def probabilities(self, texts: list[str | None]) -> np.ndarray:
        """One row per text, one column per category, in chain order."""
        terms = self.matrix(texts)
        known = np.hstack([np.ones((len(terms), 1)), terms])
        for weights in self.weights:
            own = sigmoid(known @ weights[: known.shape[1]])
            known = np.hstack([known, own[:, None]])
        return known[:, 1 + len(self.terms) :]


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def logistic(x: np.ndarray, y: np.ndarray, ridge: float) -> np.ndarray:
    """Weights of a ridge-regularised logistic regression by Newton's method; column 0 is the bias."""
    weights, penalty = np.zeros(x.shape[1]), np.full(x.shape[1], ridge)
    penalty[0] = 1e-6
    for _ in range(12):
        p = sigmoid(x @ weights)
        gradient = x.T @ (p - y) + penalty * weights
        curvature = (x * (p * (1 - p))[:, None]).T @ x + np.diag(penalty)
        step = np.linalg.solve(curvature, gradient)
        weights -= step
        if np.abs(step).max() < 1e-4:
            break
    return weights


def telling_terms(texts: list[str | None], labels: np.ndarray, most: int) -> list[str]:
    """Terms whose rates differ most, against their spread, between texts with and without a label."""
    total, square, count = {}, {}, Counter()
    with_label = [Counter() for _ in labels.T]
    for text, marks in zip(texts, labels):
        for term, rate in rates(text).items():
            value = rate**0.5
            count[term] += 1
            total[term] = total.get(term, 0) + value
            square[term] = square.get(term, 0) + rate
            for c in np.flatnonzero(marks):
                with_label[c][term] += value
    terms = [term for term, n in count.items() if n >= 4]
    n, mean = len(texts), np.array([total[t] for t in terms]) / max(len(texts), 1)
    spread = np.sqrt(np.array([square[t] for t in terms]) / max(n, 1) - mean**2 + 1e-12)
    score = np.zeros(len(terms))
    for c, positive in enumerate(labels.sum(axis=0)):
        if 0 < positive < n:
            own = np.array([with_label[c][t] for t in terms]) / positive
            score = np.maximum(score, np.abs(own - mean) / spread * np.sqrt(positive))
    return [terms[i] for i in np.argsort(-score, kind="stable")[:most]]


def fit_chain(texts: list[str | None], labels: np.ndarray, categories: tuple[str, ...], most_terms: int = 400) -> Chain:
    """Fit the models in the order of ``categories``, the columns of ``labels`` (0 or 1).

    There is a term for ten texts or more, so that few texts aren't told apart by chance.
    """
    labels = np.asarray(labels, dtype=float).reshape(len(texts), len(categories))
    terms = {term: i for i, term in enumerate(telling_terms(texts, labels, min(most_terms, 10 + len(texts) // 10)))}
    blank = Chain(categories, terms, np.ones(len(terms)), np.zeros((0, 0)))
    values = blank.matrix(texts)
    scale = 1 / (values.std(axis=0) + 1e-6) if len(texts) else np.ones(len(terms))
    known = np.hstack([np.ones((len(texts), 1)), values * scale])
    fold = np.arange(len(texts)) % FOLDS
    weights = np.zeros((len(categories), known.shape[1] + len(categories)))
    for c, y in enumerate(labels.T):
        own = logistic(known, y, RIDGE)
        weights[c, : len(own)] = own
        unseen = np.zeros(len(texts))
        for f in range(FOLDS if c + 1 < len(categories) else 0):
            out = fold == f
            unseen[out] = sigmoid(known[out] @ logistic(known[~out], y[~out], RIDGE))
        known = np.hstack([known, unseen[:, None]])
    return Chain(categories, terms, scale, weights)


def category_labels(texts: list[str], toxic: np.ndarray) -> np.ndarray:
    """One column per word category, then ``toxic`` itself."""
    named = [[mark and bool(set(words) & set(WORD.findall(text.lower()))) for text, mark in zip(texts, toxic)] for words in CATEGORY_WORDS.values()]
    return np.column_stack([*named, toxic]).astype(float) if len(texts) else np.zeros((0, len(CATEGORY_WORDS) + 1))


def toxic_texts(docs: DataFrame, labelled: DataFrame, threshold: float = 0.5, most_labelled: int = 6000) -> DataFrame:
    """The documents judged toxic, with the probability of each category.

    ``labelled`` (doc_id, toxic) names the documents to learn from, of which at most
    ``most_labelled`` are taken. Returns doc_id, insult, contempt and toxic for every
    document whose toxic probability is at least ``threshold``.

    Null and empty texts and, without toxic labels, all texts are clean. Repeated
    rows are judged each for itself; other columns are ignored.
    """
    hand_over_few_texts(docs.sparkSession)
    sample = labelled_texts(docs, labelled, ["toxic"], most_labelled)
    texts, toxic = sample["text"].tolist(), sample["toxic"].to_numpy()
    categories = (*CATEGORY_WORDS, "toxic")
    if not toxic.any():
        return docs.select("doc_id", *(F.lit(0.0).alias(c) for c in categories)).where(F.lit(False))
    shared = docs.sparkSession.sparkContext.broadcast(fit_chain(texts, category_labels(texts, toxic), categories))

    @F.pandas_udf(", ".join(f"{c} double" for c in categories))
    def judge(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame(shared.value.probabilities(batch.tolist()), columns=[*categories])

    judged = docs.where("text is not null and text <> ''").select("doc_id", judge("text").alias("p"))
    return judged.select("doc_id", "p.*").where(F.col("toxic") >= threshold)
