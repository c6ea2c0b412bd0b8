"""Tell the language of texts with error-correcting output codes.

Each language has a codeword of bits, and one linear classifier over hashed
character n-grams predicts each bit. A text gets the language whose codeword
costs least, each bit's loss being weighted by how well that bit is known for
the language. Wrong bits are outvoted by the others; texts whose two best
codewords cost nearly the same are flagged as ambiguous.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstar.llm.learning import fold, sigmoid, training_rows
from tripstar.llm.text import map_texts, read_documents

BUCKETS = 4096
UNKNOWN = "und"
MOST_ROWS = 4000


def character_profile(text: str | None) -> np.ndarray:
    """Square roots of the shares of hashed runs of one to three characters, in lower case."""
    codes = np.frombuffer((text or "").lower().encode("utf-32-le"), np.uint32)
    counts, grams = np.zeros(BUCKETS), np.zeros(len(codes), np.uint32)
    for n in range(min(3, len(codes))):
        grams = grams[: len(codes) - n] * np.uint32(0x01000193) + codes[n:] + np.uint32(n + 1)
        hashed = (grams ^ (grams >> np.uint32(15))) * np.uint32(0x9E3779B1) >> np.uint32(20)
        counts += np.bincount(hashed, minlength=BUCKETS)
    return np.sqrt(counts / max(1.0, counts.sum())).astype(np.float32)


def codewords(languages: int) -> np.ndarray:
    """One row of +1 and -1 for each language: all ways to halve a few languages, the best random ones of many."""
    if languages <= 6:
        splits = np.arange(max(1, 2 ** (languages - 1) - 1))
        return np.array([np.ones(len(splits))] + [np.where(splits >> i & 1, 1, -1) for i in range(languages - 1)])
    bits, rng = int(np.ceil(10 * np.log2(languages))), np.random.default_rng(7)
    draws = (rng.choice([-1, 1], (languages, bits)) for _ in range(50))
    return max(draws, key=lambda c: -(c @ c.T - 2 * bits * np.eye(languages)).max())


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray
    trust: np.ndarray

    @classmethod
    def fit(cls, profiles: np.ndarray, names: np.ndarray, steps: int = 150) -> LanguageModel:
        languages = sorted(set(names.tolist()))
        codes = codewords(len(languages))
        own = np.searchsorted(languages, names)
        x = np.c_[profiles, np.ones(len(profiles), np.float32)]
        target, weights = codes[own].astype(np.float32), np.zeros((x.shape[1], codes.shape[1]), np.float32)
        speed = np.zeros_like(weights)
        for _ in range(steps):
            ahead = weights + 0.9 * speed
            slope = -target * sigmoid(-target * (x @ ahead))
            speed = 0.9 * speed - 4.0 * (x.T @ slope / len(x) + 1e-5 * ahead)
            weights = weights + speed
        right = (x @ weights) * target > 0
        trust = np.array([right[own == i].mean(axis=0) for i in range(len(languages))]) + 1e-3
        return cls(languages, codes, weights, trust / trust.sum(axis=1, keepdims=True))

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """Language, score (0 to 1) and whether the runner-up is nearly as good."""
        if not text or not self.languages or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0, True
        bits = character_profile(text) @ self.weights[:-1] + self.weights[-1]
        loss = (self.trust * np.logaddexp(0, -self.codes * bits)).sum(axis=1)
        likely = np.exp(4 * (loss.min() - loss))
        best = int(loss.argmin())
        score = float(likely[best] / likely.sum())
        return self.languages[best], score, len(loss) > 1 and float(np.sort(likely)[-2]) > 0.8


def learn_languages(docs: DataFrame, training: DataFrame, most_rows: int = MOST_ROWS) -> LanguageModel:
    """Fit on at most about ``most_rows`` rows of ``training`` (doc_id, label), evenly from all languages."""
    features, names = training_rows(docs, training, most_rows,
                                    lambda: lambda texts: [character_profile(t).astype(np.float16).tobytes() for t in texts])
    if not features:
        return LanguageModel([], np.zeros((0, 0)), np.zeros((0, 0)), np.zeros((0, 0)))
    return LanguageModel.fit(np.array([np.frombuffer(f, np.float16) for f in features]), names)


def label_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with lang_pred, score and ambiguous; columns of docs with these names are replaced.

    A null text or one without letters is "und" with score 0, as is every text
    when there was nothing to learn from. Each row is judged by its text alone.
    """
    def start():
        return lambda texts: list(zip(*map(model.predict, texts), strict=True))

    return map_texts(docs, ["text"], "lang_pred string, score double, ambiguous boolean", start, docs.columns)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; folds other than 2 of 4 teach the model."""
    docs = read_documents(spark, data_dir)
    model = learn_languages(docs, docs.where(fold(4) != 2).select("doc_id", F.col("lang").alias("label")))
    labelled = label_languages(docs.select("doc_id", "text"), model)
    return labelled.select("doc_id", F.coalesce(fold(4) == 2, F.lit(False)).alias("held_out"),
                           "lang_pred", "score", "ambiguous")
