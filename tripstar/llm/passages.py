"""Remove passages that also occur elsewhere, in the same document or in another.

Repeats are found from seeds. Of every stretch as long as the shortest repeat,
winnowing picks one run of words as its anchor, by content alone, so two equal
stretches always have the same anchor at the same place. Documents meet on
anchors that occur more than once. From there matches are extended to both
sides:

- Around each anchor lies a context, all words of the stretches that it was
  picked for. Where two contexts are equal, everything in them is repeated, and
  a group of copies is settled by one comparison, however large it is.
- A context of its own can still share a part with others, at the edges of
  repeats. There, each way to extend the anchor to the full length is compared.

Overlapping stretches join to the longest repeats.
"""

from __future__ import annotations

from typing import Any

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstar.llm.text import map_texts, mix, read_documents, stored, word_hashes

ANCHOR_WORDS = 12
_FACTOR = 0x9E3779B97F4A7C15


def run_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` words, put together from runs of 1, 2, 4, ... words."""
    done, total, step, part = 0, None, 1, hashes
    n = len(hashes) - size + 1
    if n <= 0:
        return hashes[:0]
    while True:
        if size & step:
            piece = part[done : done + n]
            total = piece if total is None else total * np.uint64(pow(_FACTOR, step, 2**64)) + piece
            done += step
        if done == size:
            return mix(total + np.uint64(size))
        part = part[: len(part) - step] * np.uint64(pow(_FACTOR, step, 2**64)) + part[step:]
        step *= 2


class Seeds:
    """Anchors of a text's stretches: for each anchor the stretches ``first`` to ``last`` that it was picked for."""

    def __init__(self, hashes: np.ndarray, length: int):
        size = min(ANCHOR_WORDS, length)
        runs = run_hashes(hashes, size)
        self.stretches = run_hashes(hashes, length)
        choices = length - size + 1
        if not len(self.stretches):
            self.place = self.first = self.last = np.zeros(0, np.int64)
            self.anchor = runs[:0]
            return
        # The last of the lowest hashes, so that repeated words inside a stretch leave no doubt.
        view = np.lib.stride_tricks.sliding_window_view(runs, choices)[:, ::-1]
        picked = np.arange(len(view)) + choices - 1 - view.argmin(axis=1)
        self.first = np.flatnonzero(np.diff(picked, prepend=-1))
        self.last = np.append(self.first[1:], len(picked)) - 1
        self.place = picked[self.first]
        self.anchor = runs[self.place]

    def contexts(self) -> np.ndarray:
        """Hash of all words of an anchor's stretches and of its place among them."""
        shape = (self.last - self.first).astype(np.uint64) << np.uint64(32) | (self.place - self.first).astype(np.uint64)
        return mix(mix(self.stretches[self.first] + shape) * np.uint64(_FACTOR) + self.stretches[self.last])


def words_as_written(text: str | None) -> list[bytes]:
    return text.encode().split() if text else []


def find_anchors(docs: DataFrame, length: int) -> DataFrame:
    """All anchors with their contexts: doc_id, _row, first, last, anchor and context."""
    def start():
        def work(texts: list[str | None]) -> list[list[Any]]:
            out: list[list[Any]] = [[], [], [], []]
            for text in texts:
                seeds = Seeds(word_hashes(words_as_written(text)), length)
                for column, found in zip(out, (seeds.first, seeds.last, seeds.anchor.view(np.int64),
                                               seeds.contexts().view(np.int64) if len(seeds.anchor) else seeds.first)):
                    column.append(found)
            return out
        return work

    found = map_texts(docs, ["text"], "first array<int>, last array<int>, anchor array<long>, context array<long>",
                      start, ["doc_id", "_row"])
    return found.select("doc_id", "_row", F.inline(F.arrays_zip("first", "last", "anchor", "context")))


def _text_key(left: DataFrame, right: DataFrame):
    return left["doc_id"].eqNullSafe(right["doc_id"]) & (left["_row"] == right["_row"])


def extend_anchors(contexts: DataFrame, docs: DataFrame, length: int) -> DataFrame:
    """Every stretch of some contexts (doc_id, _row, first, last, anchor, lone): doc_id, _row, anchor, lone, start, key."""
    places = contexts.groupBy("doc_id", "_row").agg(F.collect_list(F.struct("first", "last", "anchor", "lone")).alias("places"))
    texts = docs.join(places.hint("merge"), _text_key(docs, places)).select(docs["*"], "places")

    def start():
        def work(texts: list[str], places: list[list[dict[str, Any]]]) -> list[list[Any]]:
            out: list[list[Any]] = [[], [], [], []]
            for text, found in zip(texts, places):
                stretches = run_hashes(word_hashes(words_as_written(text)), length).view(np.int64)
                starts = np.concatenate([np.arange(p["first"], p["last"] + 1) for p in found])
                sizes = [p["last"] - p["first"] + 1 for p in found]
                for column, values in zip(out, (np.repeat([p["anchor"] for p in found], sizes),
                                                np.repeat([p["lone"] for p in found], sizes), starts, stretches[starts])):
                    column.append(values)
            return out
        return work

    found = map_texts(texts, ["text", "places"], "anchor array<long>, lone array<boolean>, start array<int>, key array<long>",
                      start, ["doc_id", "_row"])
    return found.select("doc_id", "_row", F.inline(F.arrays_zip("anchor", "lone", "start", "key")))


def find_repeats(docs: DataFrame, length: int) -> DataFrame:
    """Places where ``length`` or more words occur that also occur elsewhere: doc_id, _row, first and last.

    Every stretch of ``length`` words that starts at word ``first`` to ``last``
    (from 0) occurs at another place too. ``docs`` has doc_id, _row and text.
    """
    anchors = stored(find_anchors(docs, length), "anchors")
    # Written first, so that the join can split the rows of an anchor that very many documents have.
    met = stored(anchors.groupBy("anchor").agg(F.count(F.lit(1)).alias("n"), (F.min("context") < F.max("context")).alias("differ"))
                 .where("n > 1").drop("n"), "repeated-anchors")
    hits = stored(anchors.join(met, "anchor"), "anchor-hits")

    # Equal contexts are repeated as a whole. Those of their own meet each other, and one of each group of equal ones.
    contexts = stored(hits.where("differ").groupBy("anchor", "context").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct("doc_id", "_row", "first", "last")).alias("place")), "anchor-contexts")
    equal = hits.where("differ").join(contexts.where("n > 1"), ["anchor", "context"], "leftsemi")
    whole = hits.where("NOT differ").unionByName(equal).select("doc_id", "_row", "first", "last")
    stretches = stored(extend_anchors(contexts.select("place.*", "anchor", (F.col("n") == 1).alias("lone")), docs, length),
                       "extended-anchors")
    place = F.xxhash64("doc_id", "_row", "start")
    again = stretches.groupBy("anchor", "key").agg(F.min(place).alias("a"), F.max(place).alias("b")).where("a <> b")
    part = stretches.where("lone").join(again, ["anchor", "key"], "leftsemi")
    return whole.unionByName(part.select("doc_id", "_row", F.col("start").alias("first"), F.col("start").alias("last")))


def remove_repeats(docs: DataFrame, length: int = 35) -> DataFrame:
    """``docs`` with every word taken out that belongs to ``length`` words in a row found at another place too.

    Words lie between ASCII white space and are compared as written. All places
    lose a repeat, the first one included, and repeats are judged before
    anything is removed. The remaining words are joined by one blank; n_words
    counts the words before and n_removed those taken out. Texts that are null,
    empty or shorter than ``length`` words lose nothing, a null text becomes an
    empty one. Repeated rows are repeats of each other. Other columns stay,
    unless they have the new names.
    """
    keyed = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("_row"), "text")
    repeats = find_repeats(keyed, length).groupBy("doc_id", "_row").agg(F.collect_list(F.struct("first", "last")).alias("_repeats"))
    rest = [c for c in docs.columns if c not in ("doc_id", "text", "n_words", "n_removed")]
    rows = keyed.withColumn("_rest", F.lit(None)) if not rest else docs.select(
        "doc_id", F.xxhash64("doc_id", "text").alias("_row"), "text", F.struct(*rest).alias("_rest"))
    marked = rows.join(repeats.hint("merge"), _text_key(rows, repeats), "left").select(rows["*"], "_repeats")

    def start():
        def work(texts: list[str | None], repeats: list[list[dict[str, int]] | None]) -> list[list[Any]]:
            out: list[list[Any]] = [[], [], []]
            for text, found in zip(texts, repeats):
                words, gone = words_as_written(text), 0
                total = len(words)
                if found:
                    change = np.zeros(total + 1, np.int64)
                    np.add.at(change, [r["first"] for r in found], 1)
                    np.add.at(change, [r["last"] + length for r in found], -1)
                    left = np.flatnonzero(np.cumsum(change[:-1]) == 0)
                    gone, words = total - len(left), [words[i] for i in left.tolist()]
                for column, value in zip(out, (b" ".join(words).decode(), total, gone)):
                    column.append(value)
            return out
        return work

    done = map_texts(marked, ["text", "_repeats"], "text string, n_words long, n_removed long", start, ["doc_id", "_rest"])
    return done.select("doc_id", "text", *(F.col("_rest").getField(c).alias(c) for c in rest), "n_words", "n_removed")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts of all documents and a digest of what is left without passages of 35 words found elsewhere."""
    left = remove_repeats(read_documents(spark, data_dir).select("doc_id", "text"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
