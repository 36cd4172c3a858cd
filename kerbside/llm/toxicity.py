"""Toxicity by a chain of linear classifiers.

The categories are predicted one after another. Each model sees the words of a text
and the probabilities that the models before it gave, so that later categories can
build on earlier ones. A model never trains on probabilities of a model that knew the
answer: for training they come from models fitted on other folds.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.llm.shingles import NO_LETTERS, hashed_words

#: Categories in the order of the chain, as conditions on a row of labels. The last one is the verdict.
CATEGORIES = {
    "toxic_prose": "toxic = 1 and quality = 1",
    "toxic_junk": "toxic = 1 and quality = 0",
    "toxic": "toxic = 1",
}

#: Labelled documents the chain is fitted on, at most; which ones depends on their ids alone.
SAMPLE = 10_000

#: Words the models look at: those that tell a category best.
WORDS = 250

FOLDS = 4


@dataclass(frozen=True)
class Chain:
    """Fitted models: hashes of their words, and for each category the weights and the constant."""

    categories: tuple[str, ...]
    words: np.ndarray
    models: tuple[tuple[np.ndarray, float], ...]

    def probabilities(self, seen: np.ndarray) -> np.ndarray:
        """One column per category, from 0/1 columns of the words seen."""
        given = np.zeros((len(seen), 0), np.float32)
        for weights, constant in self.models:
            given = np.column_stack([given, _logistic(np.column_stack([seen, given]) @ weights + constant)])
        return given


def _logistic(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


def _fit(x: np.ndarray, y: np.ndarray, penalty: float = 2e-4, steps: int = 12) -> tuple[np.ndarray, float]:
    """Logistic regression by Newton's method."""
    if not len(y) or y.min() == y.max():
        return np.zeros(x.shape[1], np.float32), 20.0 if len(y) and y[0] else -20.0
    x = np.column_stack([x, np.ones(len(x), np.float32)])
    keep = np.append(np.full(x.shape[1] - 1, penalty), 1e-6)
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = _logistic(x @ w.astype(np.float32))
        slope = x.T @ (p - y) / len(y) + keep * w
        curvature = (x * (np.maximum(p * (1 - p), 1e-4) / len(y))[:, None]).T @ x
        w -= np.linalg.solve(curvature + np.diag(keep), slope)
    return w[:-1].astype(np.float32), float(w[-1])


def _telling_words(words: np.ndarray, docs: np.ndarray, y: np.ndarray, count: int) -> np.ndarray:
    """The words whose presence differs most between documents in and outside a category (chi-squared)."""
    distinct, place, total = np.unique(words, return_inverse=True, return_counts=True)
    score = np.zeros(len(distinct))
    for column in y.T:
        expected = total * column.mean()
        inside = np.bincount(place, weights=column[docs], minlength=len(distinct))
        score = np.maximum(score, (np.abs(inside - expected) ** 2 / np.maximum(expected * (1 - column.mean()), 1e-9)))
    score[total < 4] = 0
    return np.sort(distinct[np.argsort(-score, kind="stable")[:count]])


def fit_chain(
    docs: DataFrame, labels: DataFrame, categories: dict[str, str] = CATEGORIES, sample: int = SAMPLE, words: int = WORDS
) -> Chain:
    """Fit the chain on at most ``sample`` labelled documents.

    ``docs`` has doc_id and text; ``labels`` has doc_id and the columns that the
    conditions in ``categories`` name. Rows for which a condition is null are left out. Without labels,
    or for a category that none or all belong to, the model is a constant.
    """
    known = labels.select(F.col("doc_id").cast("long"), *(F.expr(condition).alias(name) for name, condition in categories.items()))
    known = known.dropna().orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)

    def run(batches):
        for batch in batches:
            own = []
            for found, bounds in hashed_words(batch.column("text"), NO_LETTERS):
                own += [np.unique(found[a:b]).view(np.int64) for a, b in zip(bounds[:-1], bounds[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(own, pa.list_(pa.int64())), *(batch.column(name) for name in categories)],
                ["doc_id", "words", *categories],
            )

    schema = "doc_id long, words array<long>, " + ", ".join(f"{name} boolean" for name in categories)
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).join(F.broadcast(known), "doc_id")
    rows = texts.mapInArrow(run, schema).toArrow().sort_by("doc_id")  # so that folds don't depend on the order of rows
    y = np.column_stack([rows.column(name).to_numpy().astype(np.float32) for name in categories])
    lists = rows.column("words").combine_chunks()
    lengths = np.asarray(lists.value_lengths(), np.int64) if len(rows) else np.zeros(0, np.int64)
    found = np.asarray(lists.flatten(), np.int64).view(np.uint64)
    owner = np.repeat(np.arange(len(y)), lengths)
    vocabulary = _telling_words(found, owner, y, words) if len(found) else np.zeros(0, np.uint64)
    seen = _seen(found, owner, len(y), vocabulary)

    fold = np.arange(len(y)) % FOLDS
    given, models = np.zeros((len(y), 0), np.float32), []
    for column in y.T:
        x, unseen = np.column_stack([seen, given]), np.zeros(len(y), np.float32)
        for k in range(FOLDS):
            weights, constant = _fit(x[fold != k], column[fold != k])
            unseen[fold == k] = _logistic(x[fold == k] @ weights + constant)
        models.append(_fit(x, column))
        given = np.column_stack([given, unseen])
    return Chain(tuple(categories), vocabulary, tuple(models))


def _seen(words: np.ndarray, owner: np.ndarray, docs: int, vocabulary: np.ndarray) -> np.ndarray:
    """A 0/1 row per document over the vocabulary."""
    seen = np.zeros((docs, len(vocabulary)), np.float32)
    if len(vocabulary):
        place = np.minimum(np.searchsorted(vocabulary, words), len(vocabulary) - 1)
        hit = vocabulary[place] == words
        seen[owner[hit], place[hit]] = 1
    return seen


def _scored(texts: pa.Array, chain: Chain) -> np.ndarray:
    """Probabilities of a batch of texts; 0 for texts without words."""
    parts = [np.zeros((0, len(chain.categories)), np.float32)]
    for words, bounds in hashed_words(texts, NO_LETTERS):
        counts = np.diff(bounds)
        seen = _seen(words, np.repeat(np.arange(len(counts)), counts), len(counts), chain.words)
        parts.append(np.where(counts[:, None] > 0, chain.probabilities(seen), 0))
    return np.concatenate(parts)


def toxicity(docs: DataFrame, chain: Chain, threshold: float = 0.5) -> DataFrame:
    """doc_id, the probability of every category, and is_toxic: whether the last one reaches ``threshold``.

    Whole texts are read. A null or empty text has probabilities of 0. Other columns are ignored.
    """

    def run(batches):
        for batch in batches:
            scores = _scored(batch.column(1), chain).astype(np.float64)
            columns = [*scores.T, scores[:, -1] >= threshold]
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, columns)], ["doc_id", *names, "is_toxic"])

    names = [f"p_{name}" for name in chain.categories]
    schema = "doc_id long, " + ", ".join(f"{name} double" for name in names) + ", is_toxic boolean"
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, schema)


def keep_clean(docs: DataFrame, chain: Chain, threshold: float = 0.5) -> DataFrame:
    """The documents that aren't toxic, with all their columns."""
    at = docs.columns.index("text")

    def run(batches):
        for batch in batches:
            yield batch.filter(pa.array(_scored(batch.column(at), chain)[:, -1] < threshold))

    return docs.mapInArrow(run, docs.schema)
