"""Score the quality of texts with naive Bayes support vectors.

A text is a set of n-grams, of characters and of word shapes (case, last
character, and how long ago the same word came). Each n-gram counts by the log
ratio of its frequencies in good and bad texts, and a linear classifier over
these scaled indicators is fitted with hinge loss by dual coordinate descent.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstar.llm.learning import calibration, fold, sigmoid, training_rows
from tripstar.llm.text import map_texts, read_documents

BUCKETS = 1 << 17
MOST_ROWS = 6000
THRESHOLD = 0.3


def _hashed(grams: np.ndarray, salt: int) -> np.ndarray:
    grams = (grams + np.uint32(salt)) * np.uint32(0x9E3779B1)
    return ((grams ^ (grams >> np.uint32(15))) * np.uint32(0x846CA68B) >> np.uint32(15)).astype(np.int32)


class TextFeatures:
    """Sorted n-gram buckets of single texts; keeps the shapes of words it has seen."""

    def __init__(self, most_words: int = 400_000):
        self.shapes: dict[bytes, int] = {}
        self.most_words = most_words

    def shape(self, word: bytes) -> int:
        if len(self.shapes) > self.most_words:
            self.shapes.clear()
        case = 0 if word.islower() else 1 if word.isupper() and len(word) > 1 else 2 if word[:1].isupper() else 3
        end = word[-1:]
        kind = 0 if end.isalpha() or end >= b"\x80" else 1 if end in b".,;:?" else 2 if end.isdigit() else 3
        value = self.shapes[word] = case * 4 + kind
        return value

    def of(self, text: str | None) -> np.ndarray:
        data = (text or "").encode()
        chars = np.frombuffer(data, np.uint8).astype(np.uint32)
        seen = np.zeros(BUCKETS, bool)
        seen[0] = True
        if len(chars) > 2:
            grams = chars[:-2] | chars[1:-1] << np.uint32(8) | chars[2:] << np.uint32(16)
            seen[_hashed(grams, 1)] = True
        words = data.split()
        if words:
            ids: dict[bytes, int] = {}
            code = np.fromiter((ids.setdefault(w, len(ids)) for w in words), np.int64, len(words))
            known = self.shapes
            shapes = np.array([known[w] if w in known else self.shape(w) for w in ids], np.uint32)[code]
            order = np.argsort(code, kind="stable")
            gap = np.zeros(len(words), np.int64)
            same = code[order][1:] == code[order][:-1]
            gap[order[1:][same]] = (order[1:] - order[:-1])[same]
            shapes = shapes * np.uint32(8) + np.searchsorted([1, 2, 9, 40], gap, side="right").astype(np.uint32)
            grams = np.zeros(len(words), np.uint32)
            for n in range(min(4, len(words))):
                grams = grams[: len(words) - n] * np.uint32(131) + shapes[n:] + np.uint32(1)
                seen[_hashed(grams, 77 + n)] = True
        return np.flatnonzero(seen).astype(np.int32)


@dataclass(frozen=True)
class QualityModel:
    """One weight for each bucket, and how margins become scores."""

    weights: np.ndarray
    slope: float
    offset: float

    @classmethod
    def fit(cls, rows: list[np.ndarray], good: np.ndarray, cost: float = 0.5, rounds: int = 12) -> QualityModel:
        """Train on four fifths of the rows and turn margins into scores with the rest."""
        test = np.arange(len(rows)) % 5 == 0 if len(rows) >= 50 else np.zeros(len(rows), bool)
        seen = [np.ones(BUCKETS), np.ones(BUCKETS)]
        for row, label, later in zip(rows, good, test, strict=True):
            if not later:
                seen[int(label)][row] += 1
        ratio = np.log(seen[1] / seen[1].sum()) - np.log(seen[0] / seen[0].sum())
        weights, scaled = np.zeros(BUCKETS), [ratio[r] / np.sqrt(len(r)) for r in rows]
        norms, signs = [float(x @ x) + 1e-9 for x in scaled], np.where(good, 1.0, -1.0)
        share = {1.0: len(rows) / max(1, 2 * good.sum()), -1.0: len(rows) / max(1, 2 * (~good).sum())}
        dual, rng = np.zeros(len(rows)), np.random.default_rng(5)
        for _ in range(rounds):
            for i in rng.permutation(np.flatnonzero(~test)).tolist():
                slope = signs[i] * float(weights[rows[i]] @ scaled[i]) - 1
                new = min(max(dual[i] - slope / norms[i], 0.0), cost * share[signs[i]])
                weights[rows[i]] += (new - dual[i]) * signs[i] * scaled[i]
                dual[i] = new
        weights *= ratio
        use = np.flatnonzero(test) if len(set(good[test].tolist())) == 2 else np.arange(len(rows))
        margins = np.array([weights[rows[i]].sum() / np.sqrt(len(rows[i])) for i in use])
        return cls(weights, *calibration(margins, good[use]))

    def score(self, row: np.ndarray) -> float:
        return float(sigmoid(self.slope * self.weights[row].sum() / np.sqrt(len(row)) + self.offset))


def learn_quality(docs: DataFrame, training: DataFrame, most_rows: int = MOST_ROWS) -> QualityModel:
    """Fit on at most about ``most_rows`` rows of ``training`` (doc_id, label 0 or 1), evenly from both labels."""
    def features():
        made = TextFeatures()
        return lambda texts: [made.of(t).tobytes() for t in texts]

    rows, labels = training_rows(docs, training, most_rows, features)
    if len(set(labels.tolist())) < 2:
        return QualityModel(np.zeros(BUCKETS), 1.0, 0.0)
    return QualityModel.fit([np.frombuffer(r, np.int32) for r in rows], labels == 1)


def score_quality(docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` with score and predicted (1 from the threshold on); columns with these names are replaced.

    Null and empty texts get the score of a text without n-grams. With only one
    label, or none, to learn from, every score is 0.5.
    """
    def start():
        made = TextFeatures()
        return lambda texts: [[model.score(made.of(t)) for t in texts]]

    scored = map_texts(docs, ["text"], "score double", start, [c for c in docs.columns if c != "predicted"])
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document; folds other than 0 of 5 teach the model."""
    docs, labels = read_documents(spark, data_dir), spark.read.parquet(f"{data_dir}/labels.parquet")
    model = learn_quality(docs, labels.where(fold(5) != 0).select("doc_id", F.col("quality").alias("label")))
    return score_quality(docs.select("doc_id", "text"), model).select(
        "doc_id", F.coalesce(fold(5) == 0, F.lit(False)).alias("held_out"), "score", "predicted")
