"""Rank documents for short texts by the words that they share, straight from the texts.

All words of the items go into one automaton that finds them in a single pass
over a text, however many there are. Each word is guarded by a blank on both
sides, so it only matches as a whole. Two scans answer everything: the first
counts the documents that hold each word, the second scores every document and
keeps the best of each task. No index of the documents is built or stored.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from operator import itemgetter

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripstar.llm.text import ROWS_AT_ONCE, read_documents

# Items that share an automaton, so that neither it nor a table of scores outgrows a task. More items take more scans.
ITEMS_PER_SCAN = 2_000
BYTES_PER_SCAN = 8_000_000

# Letters A-Z in lower case, digits and everything beyond ASCII stay; any other character separates words.
TO_WORDS = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()
NO_ID = -(2**63)


def guarded(text: str | None) -> bytes:
    """The text's words, each with a blank before and behind it."""
    return b" " + (text or "").encode().translate(TO_WORDS) + b" "


@dataclass
class ItemTerms:
    """Words of a set of items, which items hold each word, and the automaton that finds them.

    Word t belongs to the items ``items[starts[t]:starts[t + 1]]``, each with its number of ``repeats``.
    """

    automaton: ahocorasick.Automaton
    starts: np.ndarray
    items: np.ndarray
    repeats: np.ndarray
    n_items: int

    @classmethod
    def of(cls, texts: list[str | None]) -> ItemTerms:
        held: dict[bytes, list[tuple[int, int]]] = {}
        for i, text in enumerate(texts):
            for word, times in Counter(guarded(text).split()).items():
                held.setdefault(word, []).append((i, times))
        automaton = ahocorasick.Automaton()
        for t, word in enumerate(held):
            automaton.add_word(f" {word.decode('latin-1')} ", t)
        automaton.make_automaton()
        pairs = np.array([p for found in held.values() for p in found], np.int64).reshape(-1, 2)
        return cls(automaton, np.cumsum([0, *map(len, held.values())]), pairs[:, 0], pairs[:, 1], len(texts))

    @property
    def n_terms(self) -> int:
        return len(self.starts) - 1

    def scan(self, text: str | None) -> tuple[int, np.ndarray, np.ndarray]:
        """Number of words in a text, and the items' words among them with their counts."""
        words = guarded(text)
        found = np.fromiter(map(itemgetter(1), self.automaton.iter(words.decode("latin-1"))), np.int64)
        return len(words.split()), *np.unique(found, return_counts=True)


@dataclass
class Corpus:
    """What scores need to know of all documents: those with words, their words, and each term's weight."""

    documents: int
    words: int
    weights: np.ndarray

    @classmethod
    def count(cls, docs: DataFrame, terms) -> Corpus:
        """Scan all documents. ``terms`` is a broadcast ``ItemTerms``; each task sends one row per term at most."""
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            held, documents, words = np.zeros(terms.value.n_terms, np.int64), 0, 0
            for batch in batches:
                for text in batch.column(0):
                    n, found, _ = terms.value.scan(text.as_py())
                    held[found] += 1
                    documents, words = documents + (n > 0), words + n
            some = np.flatnonzero(held)
            yield pa.RecordBatch.from_arrays([pa.array(np.append(some, [-1, -2])),
                                              pa.array(np.append(held[some], [documents, words]))], names=["term", "n"])

        found = dict(docs.select("text").mapInArrow(run, "term long, n long").groupBy("term").agg(F.sum("n")).collect())
        documents = found.get(-1, 0)
        weights = [math.floor(1000 * math.log((2 * documents + 2) / (2 * found.get(t, 0) + 1)))
                   for t in range(terms.value.n_terms)]
        return cls(documents, found.get(-2, 0), np.array(weights, np.int64))


class BestDocuments:
    """The ``most`` best-scored documents of each item so far."""

    def __init__(self, terms: ItemTerms, corpus: Corpus, most: int):
        self.terms, self.corpus, self.most = terms, corpus, most
        self.best = np.zeros((3, 0), np.int64)  # item, score, doc_id
        self.least = np.ones(terms.n_items, np.int64)  # score that a document needs to get in

    def scores(self, texts: list[str | None]) -> np.ndarray:
        """Score of each text for each item."""
        found = np.zeros((len(texts), self.terms.n_items), np.int64)
        for row, text in zip(found, texts):
            n, terms, times = self.terms.scan(text)
            if n:
                length = 75 + 25 * n * self.corpus.documents // self.corpus.words
                gains = self.corpus.weights[terms] * (1_000_000_000 * times // (1000 * times + 12 * length))
                sizes = self.terms.starts[terms + 1] - self.terms.starts[terms]
                ends = np.cumsum(sizes)
                at = np.repeat(self.terms.starts[terms] - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)
                np.add.at(row, self.terms.items[at], np.repeat(gains, sizes) * self.terms.repeats[at])
        return found

    def add(self, doc_ids: np.ndarray, texts: list[str | None]) -> None:
        scores = self.scores(texts)
        rows, items = np.nonzero(scores >= self.least)
        pool = np.concatenate([self.best, [items, scores[rows, items], doc_ids[rows]]], axis=1)
        pool = pool[:, np.lexsort((pool[2], -pool[1], pool[0]))]
        place = np.arange(pool.shape[1]) - np.searchsorted(pool[0], pool[0])
        self.best = pool[:, place < self.most]
        last = pool[:, place == self.most - 1]
        self.least[last[0]] = last[1]


def _rank_block(docs: DataFrame, texts: list[str | None], most: int) -> DataFrame:
    """Each task's best documents for these items: item (place in the list), score and doc_id."""
    terms = docs.sparkSession.sparkContext.broadcast(ItemTerms.of(texts))
    corpus = Corpus.count(docs, terms)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = BestDocuments(terms.value, corpus, most)
        for whole in batches:
            for start in range(0, whole.num_rows, ROWS_AT_ONCE):
                batch = whole.slice(start, ROWS_AT_ONCE)
                best.add(batch.column(0).to_numpy(), batch.column(1).to_pylist())
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in best.best], names=["item", "score", "doc_id"])

    return docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)), "text").mapInArrow(
        run, "item long, score long, doc_id long")


def rank_documents(docs: DataFrame, items: DataFrame, most: int = 20) -> DataFrame:
    """The ``most`` best documents for each item: item_id, rank, doc_id and score.

    A word is a run of ASCII letters and digits and of any characters beyond
    ASCII; only A-Z are lower-cased. Rare words and short documents count
    more, and each repetition in a document less than the one before. Equal
    scores are ranked by doc_id, one that is null first. Documents that share
    no word with an item, or only words that all documents have, are not
    listed for it; null and empty texts never are. Repeated documents are
    listed each; repeated items once, and an id with two texts gets two lists.
    """
    spark = docs.sparkSession
    items = items.select("item_id", "text").distinct()
    count, size = items.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    blocks = 1 + max(count // ITEMS_PER_SCAN, size // BYTES_PER_SCAN)
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    ranked = spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    for number in range(blocks):
        rows = [r for r in items.where(block == number).collect() if guarded(r["text"]).split()]
        if not rows:
            continue
        found = _rank_block(docs, [r["text"] for r in rows], most)
        order = (F.col("score").desc(), "doc_id")
        # Every task sends its best, so their number grows with the tasks: thin them out in parts first.
        part = F.pmod(F.xxhash64("doc_id"), F.lit(64))
        for keys in (["item", part], ["item"]):
            found = found.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))).where(
                F.col("rank") <= most)
        names = spark.createDataFrame([(i, r["item_id"]) for i, r in enumerate(rows)], "item long, item_id long")
        ranked = ranked.union(found.join(F.broadcast(names), "item").select(
            "item_id", "rank", F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), "score"))
    return ranked


def ranked_benchmark_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    return rank_documents(read_documents(spark, data_dir), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
