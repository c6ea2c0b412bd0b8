"""Score the toxicity of texts with a small convolutional network, trained in numpy.

A word's vector is the sum of hashed embeddings of the word and of its first
letters, so that inflected forms share what is learned. Filters one, two and
three words wide slide over the text, each keeps its highest response, and a
logistic layer weighs these. Scores depend on the text alone. The verdict also
asks the threshold of the document's language, set where training texts of
that language are told apart best.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstar.llm.learning import calibration, fold, sigmoid, training_rows
from tripstar.llm.text import map_texts, read_documents

BUCKETS = 1 << 17
SIZE = 8
WIDTHS = (1, 2, 3)
FILTERS = 8
MOST_ROWS = 4000
THRESHOLD = 0.7


class WordBuckets(dict):
    """Number of a word in ``rows``, which has the embedding rows of the word and its first four and five characters.

    Punctuation around the word is left out. Forgets everything when it gets full.
    """

    most = 400_000

    def __init__(self):
        super().__init__()
        self.rows = np.zeros((self.most, 3), np.int32)

    def __missing__(self, word: str) -> int:
        bare = word.strip(".,;:!?\"'()[]*$%&#|") or word
        self.rows[len(self)] = [xxhash.xxh64_intdigest(part, seed) % BUCKETS
                                for seed, part in enumerate((bare, bare[:4], bare[:5]))]
        value = self[word] = len(self)
        return value

    def of(self, text: str | None) -> np.ndarray:
        words, parts = (text or "").lower().split(), [np.zeros((0, 3), np.int32)]
        for i in range(0, len(words), self.most // 4):
            if len(self) > self.most * 3 // 4:
                self.clear()
            part = words[i : i + self.most // 4]
            parts.append(self.rows[np.fromiter(map(self.__getitem__, part), np.int64, len(part))])
        return np.concatenate(parts)


@dataclass
class ToxicityModel:
    """Embeddings, filters and output layer; thresholds by language, "" for any other."""

    table: np.ndarray
    filters: list[np.ndarray]
    output: np.ndarray
    slope: float = 1.0
    offset: float = 0.0
    thresholds: dict[str, float] = field(default_factory=dict)

    @classmethod
    def new(cls, seed: int = 11) -> ToxicityModel:
        rng = np.random.default_rng(seed)
        return cls(rng.normal(0, 0.05, (BUCKETS, SIZE)).astype(np.float32),
                   [rng.normal(0, 0.3, (w * SIZE, FILTERS)).astype(np.float32) for w in WIDTHS],
                   np.r_[np.full(len(WIDTHS) * FILTERS, 0.3), -1.0].astype(np.float32))

    def pooled(self, words: np.ndarray) -> tuple[np.ndarray, list[np.ndarray], np.ndarray]:
        """Highest response of each filter (0 at least), where it was, and the padded word vectors."""
        vectors = np.zeros((max(1, len(words)) + max(WIDTHS) - 1, SIZE), np.float32)
        if len(words):
            vectors[: len(words)] = self.table[words[:, 0]] + self.table[words[:, 1]] + self.table[words[:, 2]]
        most, places = [], []
        for width, weights in zip(WIDTHS, self.filters, strict=True):
            last = max(1, len(words))
            response = vectors[:last] @ weights[:SIZE]
            for k in range(1, width):
                response += vectors[k : last + k] @ weights[k * SIZE : (k + 1) * SIZE]
            places.append(response.argmax(axis=0))
            most.append(response[places[-1], np.arange(FILTERS)])
        return np.maximum(np.concatenate(most), 0), places, vectors

    def margin(self, words: np.ndarray) -> float:
        return float(self.pooled(words)[0] @ self.output[:-1] + self.output[-1])

    def score(self, words: np.ndarray) -> float:
        return float(sigmoid(self.slope * self.margin(words) + self.offset))

    def train(self, rows: list[np.ndarray], toxic: np.ndarray, rate: float = 0.1) -> None:
        """Stochastic gradient steps with Adagrad; only the words that win a filter's maximum move.

        Fewer rows are gone through more often, 10 to 60 times.
        """
        rng = np.random.default_rng(3)
        seen = [np.full(x.shape, 1e-2, np.float32) for x in (self.table, *self.filters, self.output)]

        def move(part: np.ndarray, total: np.ndarray, at, slope: np.ndarray) -> None:
            total[at] += slope * slope
            part[at] -= rate * slope / np.sqrt(total[at])

        for _ in range(min(60, max(10, 30_000 // max(1, len(rows))))):
            for i in rng.permutation(len(rows)).tolist():
                words = rows[i]
                most, places, vectors = self.pooled(words)
                error = float(sigmoid(most @ self.output[:-1] + self.output[-1])) - float(toxic[i])
                if abs(error) < 0.02:
                    continue
                back = error * self.output[:-1] * (most > 0)
                move(self.output, seen[-1], slice(None), error * np.append(most, 1).astype(np.float32))
                for f, (width, weights) in enumerate(zip(WIDTHS, self.filters, strict=True)):
                    own = back[f * FILTERS : (f + 1) * FILTERS]
                    for k in range(width):
                        at, part = places[f] + k, slice(k * SIZE, (k + 1) * SIZE)
                        to_words = own[:, None] * weights[part].T
                        move(weights, seen[1 + f], part, (vectors[at] * own[:, None]).T)
                        for place, slope in zip(at.tolist(), to_words, strict=True):
                            if place < len(words) and slope.any():
                                for row in words[place].tolist():
                                    move(self.table, seen[0], row, slope)

    def calibrate(self, rows: list[np.ndarray], toxic: np.ndarray, languages: np.ndarray) -> None:
        """Turn margins into scores so that the best common threshold is THRESHOLD; set one for each language."""
        margins = np.array([self.margin(r) for r in rows])
        self.slope, _ = calibration(margins, toxic)
        self.offset = float(np.log(THRESHOLD / (1 - THRESHOLD))) - self.slope * best_cut(margins, toxic)
        scores = sigmoid(self.slope * margins + self.offset)
        self.thresholds = {"": THRESHOLD} | {
            name: best_cut(scores[languages == name], toxic[languages == name])
            for name in set(languages.tolist()) if 10 <= toxic[languages == name].sum() <= (languages == name).sum() - 10}


def best_cut(scores: np.ndarray, positive: np.ndarray) -> float:
    """The cut with the fewest mistakes, as shares of either class, in the middle of the gap it lies in.

    Training rows are drawn evenly from both labels as far as there are enough,
    so how many there are of each says nothing about what a mistake costs.
    """
    order = np.argsort(scores)
    ranked = scores[order]
    missed, alarms = np.r_[0, np.cumsum(positive[order])], np.r_[np.cumsum(~positive[order][::-1])[::-1], 0]
    mistakes = missed / max(1, missed[-1]) + alarms / max(1, alarms[0])
    edges = np.r_[ranked[0] - 1e-3, (ranked[1:] + ranked[:-1]) / 2, ranked[-1] + 1e-3]
    return float(edges[int(mistakes.argmin())])


def learn_toxicity(docs: DataFrame, training: DataFrame, most_rows: int = MOST_ROWS) -> ToxicityModel:
    """Fit on at most about ``most_rows`` rows of ``training`` (doc_id, label 0 or 1), evenly from both labels.

    A quarter of them sets the thresholds. Languages come from docs.lang.
    """
    def features():
        buckets = WordBuckets()
        return lambda texts: [buckets.of(t).tobytes() for t in texts]

    known = training.join(docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("lang")), "doc_id")
    labels = known.where("label IS NOT NULL").select("doc_id", F.concat_ws(" ", "label", "lang").alias("label"))
    found, names = training_rows(docs, labels, most_rows, features)
    rows = [np.frombuffer(r, np.int32).reshape(-1, 3) for r in found]
    toxic = np.array([n.split(" ")[0] == "1" for n in names.tolist()], bool)
    languages = np.array([n.split(" ", 1)[1] if " " in n else "" for n in names.tolist()])
    model = ToxicityModel.new()
    if 0 < toxic.sum() < len(toxic):
        test = np.arange(len(rows)) % 4 == 0 if len(rows) >= 40 else np.zeros(len(rows), bool)
        model.train([r for r, t in zip(rows, test, strict=True) if not t], toxic[~test])
        use = test if 0 < toxic[test].sum() < test.sum() else np.ones(len(rows), bool)
        model.calibrate([r for r, u in zip(rows, use, strict=True) if u], toxic[use], languages[use])
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with score, predicted (1 from 0.7 on) and toxic, the verdict at the threshold of docs.lang.

    Columns of docs with these names are replaced. Null and empty texts get the
    score of a text without words. A language without a threshold of its own,
    or none, takes the common one.
    """
    def start():
        buckets = WordBuckets()

        def work(texts: list[str | None], languages: list[str | None]) -> list[list]:
            scores = [model.score(buckets.of(t)) for t in texts]
            cuts = [model.thresholds.get(x or "", THRESHOLD) for x in languages]
            return [scores, [int(s >= THRESHOLD) for s in scores], [s >= c for s, c in zip(scores, cuts, strict=True)]]
        return work

    return map_texts(docs, ["text", "lang"], "score double, predicted int, toxic boolean", start, docs.columns)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document; folds other than 1 of 3 teach the model."""
    docs, labels = read_documents(spark, data_dir), spark.read.parquet(f"{data_dir}/labels.parquet")
    model = learn_toxicity(docs, labels.where(fold(3) != 1).select("doc_id", F.col("toxic").alias("label")))
    return score_toxicity(docs.select("doc_id", "text", "lang"), model).select(
        "doc_id", F.coalesce(fold(3) == 1, F.lit(False)).alias("held_out"), "score", "predicted", "toxic")
