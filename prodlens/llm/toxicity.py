"""Toxicity by a chain of classifiers.

The label table names several categories per document.  A linear model per category
is fitted in order, and each later one also sees the probabilities that the earlier
ones give.  For its training rows those probabilities come from models that did not
see the row (out-of-fold), so that a later model learns how far an earlier one can be
trusted.

Models are fitted on at most ``MOST_LABELLED`` labelled documents, chosen by a hash of
the id, and applied to every document as a whole; of labelled copies one is used.
Features are the words (runs of letters, A-Z lower-cased) that occur in the document.
An L1 penalty picks the few that matter, and a second fit on those alone gives them
their full weight.  That makes the models small enough to travel with the job.

A null or empty text has no words and gets what the models say of an empty document.
Rows with a null label do not train that category.  Without labelled documents nothing
is known and every probability is 0.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from prodlens.llm.tables import carry, read_corpus, small_batches, uncarry
from prodlens.llm.words import LETTERS, lists, parts, split_words

CATEGORIES = ("quality", "toxic")
MOST_LABELLED = 12_000
LEAST_DOCUMENTS = 5
FOLDS = 3
PENALTY = 0.15
STEPS = 200
LIMIT = 0.5


def _distinct_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Text number and hash of each word, once per text, in text order."""
    words = split_words(texts, LETTERS)
    order = np.lexsort((words.hashes, words.text))
    text, hashes = words.text[order], words.hashes[order]
    new = np.ones(len(text), bool)
    new[1:] = (text[1:] != text[:-1]) | (hashes[1:] != hashes[:-1])
    return text[new], hashes[new]


def _word_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in parts(batches):
        text, hashes = _distinct_words(batch.column("text"))
        words = lists(hashes.view(np.int64), np.bincount(text, minlength=batch.num_rows))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), words], ["doc_id", "words"])


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit_linear(row: np.ndarray, feature: np.ndarray, n_features: int, dense: np.ndarray, label: np.ndarray,
               strength: float = PENALTY) -> np.ndarray:
    """Weights of a logistic model with an L1 penalty, by accelerated proximal steps.

    ``row`` and ``feature`` list the ones of a 0/1 matrix; ``dense`` has further columns.
    The result holds the weights of the features, of ``dense`` and the intercept.
    """
    n = len(label)
    dense = np.column_stack([dense, np.ones(n)])
    size = n_features + dense.shape[1]
    penalty = np.full(size, strength / np.sqrt(max(n, 1)))
    penalty[n_features:] = 0
    # Each weight has its own step, short enough for all to move together: rows with many common words bound it.
    spread = np.sqrt(np.concatenate([np.bincount(feature, minlength=n_features) / n, (dense ** 2).mean(0)]) + 1e-12)
    reach = np.bincount(row, spread[feature], n) + np.abs(dense) @ spread[n_features:]
    curve = np.concatenate([np.bincount(feature, reach[row], n_features), reach @ np.abs(dense)]) / (4 * n * spread)
    rate = 1 / np.maximum(curve, 1e-9)
    w = np.zeros(size)
    ahead, t = w, 1.0
    for _ in range(STEPS):
        score = np.bincount(row, ahead[feature], n) + dense @ ahead[n_features:]
        miss = (sigmoid(score) - label) / n
        slope = np.concatenate([np.bincount(feature, miss[row], n_features), miss @ dense])
        step = ahead - rate * slope
        new = np.sign(step) * np.maximum(np.abs(step) - rate * penalty, 0)
        t, before = (1 + np.sqrt(1 + 4 * t * t)) / 2, t
        ahead, w = new + (before - 1) / t * (new - w), new
    return w


def fit_selected(row: np.ndarray, feature: np.ndarray, n_features: int, dense: np.ndarray, label: np.ndarray) -> np.ndarray:
    """Select features under the penalty, then fit those with a tenth of it."""
    w = fit_linear(row, feature, n_features, dense, label)
    chosen = w[:n_features] != 0
    number, inside = np.cumsum(chosen) - 1, chosen[feature]
    again = fit_linear(row[inside], number[feature[inside]], int(chosen.sum()), dense, label, PENALTY / 10)
    w[:n_features][chosen], w[n_features:] = again[:chosen.sum()], again[chosen.sum():]
    return w


class ClassifierChain:
    """Linear models for ``categories``, each fed with the earlier ones' probabilities."""

    def __init__(self, categories: Sequence[str] = CATEGORIES, most_labelled: int = MOST_LABELLED, folds: int = FOLDS):
        self.categories, self.most_labelled, self.folds = list(categories), most_labelled, folds
        self.models: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

    def fit(self, docs: DataFrame, labels: DataFrame) -> ClassifierChain:
        labels = labels.select("doc_id", *self.categories).dropDuplicates(["doc_id"])
        chosen = labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(self.most_labelled)
        small_batches(docs.sparkSession)
        texts = docs.select("doc_id", "text").join(chosen.select("doc_id"), "doc_id", "left_semi")
        rows = texts.mapInArrow(_word_lists, "doc_id bigint, words array<bigint>").join(chosen, "doc_id")

        def fit(rows: pd.DataFrame) -> pd.DataFrame:  # one task, most_labelled rows at most
            self._fit_rows(rows.sort_values("doc_id"))
            return pd.DataFrame({"models": [pickle.dumps(self.models)]})

        for found in rows.withColumn("all", F.lit(0)).groupBy("all").applyInPandas(fit, "models binary").collect():
            self.models = pickle.loads(found.models)
        return self

    def _fit_rows(self, rows: pd.DataFrame) -> None:
        rows = rows[~rows.words.map(lambda w: hash(np.asarray(w, np.int64).tobytes())).duplicated()]
        n = len(rows)
        row = np.repeat(np.arange(n), rows.words.map(len))
        hashes = np.concatenate(rows.words.to_list()).astype(np.int64).view(np.uint64)
        known, feature, seen = np.unique(hashes, return_inverse=True, return_counts=True)
        often = seen >= LEAST_DOCUMENTS
        number = np.cumsum(often) - 1
        row, feature, known = row[often[feature]], number[feature[often[feature]]], known[often]
        fold = np.arange(n) % self.folds
        earlier = np.zeros((n, 0))
        for category in self.categories:
            label = rows[category].to_numpy(float, na_value=np.nan)

            def fit(use: np.ndarray) -> np.ndarray:
                use = use & ~np.isnan(label)
                number, inside = np.cumsum(use) - 1, use[row]
                if not use.any():
                    return np.concatenate([np.zeros(len(known) + earlier.shape[1]), [-30.0]])
                return fit_selected(number[row[inside]], feature[inside], len(known), earlier[use], label[use])

            w = fit(np.ones(n, bool))
            self.models.append((known[w[:len(known)] != 0], w[:len(known)][w[:len(known)] != 0], w[len(known):]))
            out_of_fold = np.zeros(n)
            for k in range(self.folds) if category != self.categories[-1] else ():
                part = fit(fold != k)
                score = np.bincount(row, part[feature], n) + earlier @ part[len(known):-1] + part[-1]
                out_of_fold[fold == k] = sigmoid(score)[fold == k]
            earlier = np.column_stack([earlier, out_of_fold])

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """One row per text, one column per category."""
        found = np.zeros((len(texts), len(self.categories)))
        text, hashes = _distinct_words(texts)
        for n, (known, weights, rest) in enumerate(self.models):
            score = found[:, :n] @ rest[:-1] + rest[-1]
            if len(known):
                at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
                hit = known[at] == hashes
                score += np.bincount(text[hit], weights[at[hit]], len(texts))
            found[:, n] = sigmoid(score)
        return found

    def transform(self, docs: DataFrame) -> DataFrame:
        """``docs`` with ``p_<category>`` for each category."""
        small_batches(docs.sparkSession)
        names = [f"p_{c}" for c in self.categories]
        schema = StructType(docs.schema.fields + [StructField(c, DoubleType()) for c in names])

        def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in parts(batches):
                found = self.probabilities(batch.column("text"))
                yield pa.RecordBatch.from_arrays([*batch.columns, *map(pa.array, found.T)], [*batch.schema.names, *names])

        return docs.mapInArrow(score, schema)


def judged(docs: DataFrame, labelled: DataFrame, labels: DataFrame, limit: float = LIMIT) -> DataFrame:
    """Every document with its probabilities and whether it is toxic."""
    chain = ClassifierChain().fit(labelled, labels)
    return chain.transform(docs).withColumn("toxic", F.col("p_toxic") >= limit)


def clean_documents(docs: DataFrame, labels: DataFrame, limit: float = LIMIT) -> DataFrame:
    """The documents that are not toxic, with all their columns."""
    rows = judged(carry(docs, "doc_id", "text"), docs, labels, limit)
    return uncarry(rows.where(~F.col("toxic")), docs, "doc_id", "text")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability of each category, and the verdict, for every document."""
    docs = read_corpus(spark, tables_dir, "documents").select("doc_id", "text")
    rows = judged(docs, docs, read_corpus(spark, tables_dir, "labels"))
    return rows.select("doc_id", F.col("p_quality").alias("quality_probability"),
                       F.col("p_toxic").alias("toxic_probability"), "toxic")
