"""Score text quality with a model learned from positive and unlabelled rows.

Trusted good texts are the positives; a sample of web text, good and bad alike,
is the unlabelled side. With the share of good texts in it (the class prior) the
classification risk can be written without any trusted negatives:

    prior * E_pos[loss(+)] + max(0, E_unl[loss(-)] - prior * E_pos[loss(-)])

The second term estimates the risk on bad texts. It can't be negative in truth,
so when it falls below zero the fit steps back instead of overfitting. The prior is
estimated from the same two sides: among the texts that score highest, nearly all
unlabelled ones are good, so their share there, held against that of the positives,
gives the share of good texts overall. Features describe the shape of a text (characters, repetition, lengths), not its topic.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.tables import id_and_text, read_table

# Characters that share a class; letters by kind, then groups of signs. Class 0 is everything else.
CLASSES = ["aeiou", "bcdfghjklmnpqrstvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " ", "\n\r", ".", ",;:",
           "!?", "'\"", "()[]{}<>", "#$%&*@^~=+", "|\\/_", "-"]
BEYOND_ASCII = len(CLASSES) + 1
N_CLASSES = 16
FEATURES = N_CLASSES * N_CLASSES + 6
LENGTH_AT = FEATURES - 3

_CLASS_OF = np.zeros(256, np.int32)
for _number, _members in enumerate(CLASSES, 1):
    _CLASS_OF[list(_members.encode())] = _number
_CLASS_OF[128:] = BEYOND_ASCII


def text_features(text: str) -> np.ndarray:
    """How often each pair of character classes follows each other, repetition of words, and lengths."""
    kinds = _CLASS_OF[np.frombuffer(text.encode(), np.uint8)]
    pairs = np.bincount(kinds[:-1] * N_CLASSES + kinds[1:], minlength=N_CLASSES * N_CLASSES)
    words = text.split()
    n = max(len(words), 1)
    rest = [sum(map(eq, words, words[1:])) / n, (len(set(words)) / n) ** 0.5, min(len(text) / n, 50) / 10,
            np.log1p(len(text)) / 10, (text.count("\n") / n) ** 0.5, float(not words)]
    return np.concatenate([np.sqrt(pairs / max(len(kinds), 1)), rest]).astype(np.float32)


@dataclass
class QualityModel:
    """Logistic scores over standardised features; without weights every text scores 1."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray | None
    bias: float = 0.0

    def standardised(self, features: np.ndarray) -> np.ndarray:
        """Features by their distance from the average text; a short text says little and stays close to it."""
        length = np.expm1(10 * features[:, LENGTH_AT])[:, None]
        return (np.clip((features - self.mean) / self.scale, -8, 8) * (length / (length + 40))).astype(np.float32)

    def scores(self, features: np.ndarray) -> np.ndarray:
        if self.weights is None:
            return np.ones(len(features))
        margin = self.standardised(features) @ self.weights + self.bias
        return 1 / (1 + np.exp(-np.clip(margin, -30, 30)))


def fit_positive_unlabelled(positive: np.ndarray, unlabelled: np.ndarray, prior: float, epochs: int = 400,
                            rate: float = 0.05, decay: float = 1e-4) -> QualityModel:
    """Minimise the non-negative risk of a linear model with logistic loss by full-batch descent.

    The weights are the mean of the second half of all steps, as the last ones may lie on a step back.
    """
    everything = unlabelled if len(unlabelled) else np.zeros((1, FEATURES), np.float32)
    model = QualityModel(everything.mean(0), everything.std(0) + 1e-2, None)
    if not len(positive):
        return model
    pos, unl = (np.hstack([model.standardised(x), np.ones((len(x), 1), np.float32)]) for x in (positive, unlabelled))
    w = np.zeros(pos.shape[1], np.float32)
    first, second, late = np.zeros_like(w), np.zeros_like(w), np.zeros_like(w)
    for step in range(1, epochs + 1):
        at_pos, at_unl = np.clip(pos @ w, -30, 30), np.clip(unl @ w, -30, 30)
        p_pos, p_unl = 1 / (1 + np.exp(-at_pos)), 1 / (1 + np.exp(-at_unl))
        as_good = -prior * (pos.T @ (1 - p_pos)) / len(pos)
        as_bad = unl.T @ p_unl / len(unl) - prior * (pos.T @ p_pos) / len(pos)
        bad_risk = np.logaddexp(0, at_unl).mean() - prior * np.logaddexp(0, at_pos).mean()
        gradient = (as_good + as_bad if bad_risk >= 0 else -as_bad) + decay * np.append(w[:-1], 0).astype(np.float32)
        first = 0.9 * first + 0.1 * gradient
        second = 0.999 * second + 0.001 * gradient ** 2
        w -= rate * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-8)
        if step > epochs // 2:
            late += w / (epochs - epochs // 2)
    model.weights, model.bias = late[:-1], float(late[-1])
    return model


def estimate_prior(positive: np.ndarray, unlabelled: np.ndarray) -> float:
    """Share of positives among unlabelled rows, by their scores: the least ratio of tail shares that is well measured."""
    if not len(positive) or not len(unlabelled):
        return 1.0
    cuts = np.unique(positive)
    of_positive = 1 - np.searchsorted(np.sort(positive), cuts) / len(positive)
    of_unlabelled = 1 - np.searchsorted(np.sort(unlabelled), cuts) / len(unlabelled)
    # How far the tail shares may be off, by Hoeffding's inequality; it keeps chance dips among few rows from being chosen.
    slack = np.sqrt(np.log(40) / 2 / len(positive)) + np.sqrt(np.log(40) / 2 / len(unlabelled))
    best = np.argmin((of_unlabelled + slack) / of_positive)
    return float(min(of_unlabelled[best] / of_positive[best], 1.0))


def fit_with_estimated_prior(positive: np.ndarray, unlabelled: np.ndarray) -> QualityModel:
    """Each half of the rows is scored by a first model of the other half, to estimate the prior of the final fit."""
    halves = [(positive[n::2], unlabelled[n::2]) for n in (0, 1)]
    scores = [[first.scores(rows) for rows in scored]
              for first, scored in ((fit_positive_unlabelled(*halves[0], prior=0.5), halves[1]),
                                    (fit_positive_unlabelled(*halves[1], prior=0.5), halves[0]))]
    prior = estimate_prior(*(np.concatenate(side) for side in zip(*scores)))
    return fit_positive_unlabelled(positive, unlabelled, prior)


def is_held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept for testing: a fixed quarter of all ids."""
    return F.coalesce(F.crc32(doc_id.cast("long").cast("string").cast("binary")) % 4 == 2, F.lit(False))


def fit_quality_model(docs: DataFrame, labels: DataFrame, sample_rows: int = 10_000) -> QualityModel:
    """Learn from at most ``sample_rows`` trusted texts and as many unlabelled ones, none of them held out.

    Documents with ``quality`` 1 are trusted; other labels are never read. The
    unlabelled side is drawn from all documents by a hash of their ids. Labels
    that are missing or belong to no document are ignored. Repeated labels and
    ids count as often as they occur.
    """

    def drawn(ids: DataFrame, good: int) -> DataFrame:
        ids = ids.select(F.col("doc_id").cast("long").alias("drawn_id")).filter("drawn_id is not null")
        return (ids.filter(~is_held_out(F.col("drawn_id"))).orderBy(F.xxhash64("drawn_id")).limit(sample_rows)
                .withColumn("good", F.lit(good)))

    sample = drawn(labels.filter(F.col("quality").cast("int") == 1), 1).unionByName(drawn(docs, 0))

    def features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [text_features(text).tobytes() for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("good"), pa.array(rows, pa.binary())], ["good", "features"])

    rows = (id_and_text(docs).join(F.broadcast(sample), F.col("doc_id") == F.col("drawn_id"))
            .select("good", "text").mapInArrow(features, "good int, features binary").toArrow())
    values = np.frombuffer(b"".join(rows.column("features").to_pylist()), np.float32).reshape(-1, FEATURES)
    good = rows.column("good").to_numpy() == 1
    return fit_with_estimated_prior(values[good], values[~good])


def score_documents(docs: DataFrame, model: QualityModel) -> DataFrame:
    """The rows of ``docs`` with only ``doc_id`` and ``score`` (0 to 1, higher is better); a missing text is empty."""

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = [text_features(text) for text in batch.column("text").to_pylist()]
            scores = model.scores(np.array(features, np.float32).reshape(-1, FEATURES))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores, pa.float64())],
                                             ["doc_id", "score"])

    return id_and_text(docs).mapInArrow(score, "doc_id long, score double")


def keep_good_documents(docs: DataFrame, model: QualityModel, threshold: float = 0.7) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose text scores at least ``threshold``."""

    @F.pandas_udf("double")
    def score(texts):
        features = [text_features(text or "") for text in texts]
        return texts.__class__(model.scores(np.array(features, np.float32).reshape(-1, FEATURES)))

    return docs.filter(score(F.col("text").cast("string")) >= threshold)


def quality_report(spark: SparkSession, data_dir: str, threshold: float = 0.7) -> DataFrame:
    """Quality score of every document, with the quarter whose labels were held out marked."""
    docs = read_table(spark, data_dir, "documents")
    scored = score_documents(docs, fit_quality_model(docs, read_table(spark, data_dir, "labels")))
    return scored.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= threshold).cast("int").alias("predicted"))
