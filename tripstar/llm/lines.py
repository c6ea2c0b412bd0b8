"""Remove lines that recur across documents, with an index that can forget documents again.

The index has two parts. Reference counts say exactly in how many documents
each line occurs. Cuckoo filters, one for each shard of the line keys, hold
short fingerprints of the lines that are frequent enough to go. Adding or
deleting documents changes the counts, and the lines that cross the limit are
put into or taken out of their shard's filter. Cleaning sends each line past
its shard's filter; only lines that the filter reports are looked up in the
counts.

A line's key is the line without blanks at both ends and with A-Z in lower
case. Every row counts as a document of its own, also when ids repeat or are
null. A null or empty text is one empty line; empty keys never go.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstar.llm.text import map_behind_leads, map_texts, read_documents, stored

BLANKS = b" \t\n\x0b\x0c\r"
KEYS_PER_SHARD = 16_384


class CuckooFilter:
    """Set of 16-bit fingerprints in buckets of four; reports every member and few others.

    A filter without slots has overflowed and reports everything.
    """

    def __init__(self, slots: np.ndarray):
        self.slots = slots

    @classmethod
    def for_keys(cls, keys: int) -> CuckooFilter:
        buckets = 1 << max(4, int(np.ceil(np.log2(max(1, keys) / 4 / 0.8))))
        return cls(np.zeros((buckets, 4), np.uint16))

    @classmethod
    def loads(cls, data: bytes) -> CuckooFilter:
        return cls(np.frombuffer(data, np.uint16).reshape(-1, 4).copy())

    def dumps(self) -> bytes:
        return self.slots.tobytes()

    def places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Fingerprint, first and second bucket of each 64-bit key."""
        print_ = (keys >> np.uint64(48)).astype(np.uint16) | np.uint16(1)
        first = (keys & np.uint64(len(self.slots) - 1)).astype(np.int64)
        return print_, first, first ^ self.hop(print_)

    def hop(self, print_: np.ndarray) -> np.ndarray:
        return (print_.astype(np.int64) * 0x5BD1E995 >> 7) & (len(self.slots) - 1)

    def has(self, keys: np.ndarray) -> np.ndarray:
        if not len(self.slots):
            return np.ones(len(keys), bool)
        print_, first, second = self.places(keys)
        return ((self.slots[first] == print_[:, None]) | (self.slots[second] == print_[:, None])).any(axis=1)

    def add(self, keys: np.ndarray) -> None:
        for print_, *buckets in zip(*(x.tolist() for x in self.places(keys)), strict=True) if len(self.slots) else ():
            bucket = buckets[0] if (self.slots[buckets[0]] == 0).any() else buckets[1]
            for kick in range(500):
                free = np.flatnonzero(self.slots[bucket] == 0)
                if len(free):
                    self.slots[bucket, free[0]] = print_
                    break
                slot = (kick + print_) & 3
                print_, self.slots[bucket, slot] = int(self.slots[bucket, slot]), print_
                bucket ^= int(self.hop(np.array(print_)))
            else:
                self.slots = self.slots[:0]
                return

    def remove(self, keys: np.ndarray) -> None:
        for print_, *buckets in zip(*(x.tolist() for x in self.places(keys)), strict=True) if len(self.slots) else ():
            for bucket in buckets:
                held = np.flatnonzero(self.slots[bucket] == print_)
                if len(held):
                    self.slots[bucket, held[0]] = 0
                    break


def _short(keys: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(keys), np.uint64)[::2]


def _key(line: bytes) -> bytes:
    return xxhash.xxh3_128_digest(line) if line else b""


def line_keys(docs: DataFrame) -> DataFrame:
    """Each row's distinct non-empty line keys as 128-bit hashes: _row (a hash of doc_id and text), key."""
    def start():
        return lambda texts: [[list({_key(x) for x in map(_strip, t.encode().lower().split(b"\n")) if x})
                               if t else [] for t in texts]]

    hashed = map_texts(docs.select(F.xxhash64("doc_id", "text").alias("_row"), "text"),
                       ["text"], "keys array<binary>", start, ["_row"])
    return hashed.select("_row", F.explode("keys").alias("key"))


def _strip(line: bytes) -> bytes:
    return line.strip(BLANKS)


@dataclass(frozen=True)
class LineIndex:
    """Counts of documents per line key, and filters of the keys in at least ``min_docs`` documents."""

    counts: DataFrame
    filters: DataFrame
    shards: int
    min_docs: int

    @classmethod
    def build(cls, docs: DataFrame, min_docs: int = 10) -> LineIndex:
        counts = stored(line_keys(docs).groupBy("key").agg(F.count(F.lit(1)).alias("n_docs")), "line-counts")
        return cls.over(counts, min_docs)

    @classmethod
    def over(cls, counts: DataFrame, min_docs: int) -> LineIndex:
        """New filters for given counts, with as many shards as the frequent keys need."""
        frequent = counts.where(F.col("n_docs") >= min_docs)
        shards = 1 + frequent.count() // KEYS_PER_SHARD
        empty = counts.sparkSession.range(shards).select(
            F.col("id").alias("shard"), F.lit(CuckooFilter.for_keys(2 * KEYS_PER_SHARD).dumps()).alias("lead"))
        changes = frequent.select(_shard(shards), "key", F.lit(True).alias("enters"))
        return cls(counts, stored(_changed(empty, changes), "line-filters"), shards, min_docs)

    def insert(self, docs: DataFrame) -> LineIndex:
        return self._moved(docs, 1)

    def delete(self, docs: DataFrame) -> LineIndex:
        """Forget documents that were inserted before, as if they had never been there."""
        return self._moved(docs, -1)

    def _moved(self, docs: DataFrame, by: int) -> LineIndex:
        moved = self.counts.withColumn("step", F.lit(0).cast("long")).unionByName(
            line_keys(docs).groupBy("key").agg((by * F.count(F.lit(1))).alias("step"))
            .withColumn("n_docs", F.lit(0).cast("long")))
        moved = stored(moved.groupBy("key").agg(F.sum("n_docs").alias("before"),
                                                F.sum(F.col("n_docs") + F.col("step")).alias("n_docs")), "line-moves")
        counts = stored(moved.where("n_docs > 0").select("key", "n_docs"), "line-counts")
        was, is_ = F.col("before") >= self.min_docs, F.col("n_docs") >= self.min_docs
        if moved.where(is_).count() > 2 * self.shards * KEYS_PER_SHARD:
            return self.over(counts, self.min_docs)
        changes = moved.where(was != is_).select(_shard(self.shards), "key", is_.alias("enters"))
        return replace(self, counts=counts, filters=stored(_changed(self.filters, changes), "line-filters"))

    def frequent_lines(self, docs: DataFrame) -> DataFrame:
        """The keys that go, per row of ``docs``: _row, keys. Rows that lose nothing are absent."""
        def start():
            def reported(lead: bytes, rows: list[int], keys: list[bytes]) -> list[list]:
                hit = np.flatnonzero(CuckooFilter.loads(lead).has(_short(keys))).tolist()
                return [[rows[i] for i in hit], [keys[i] for i in hit]]
            return reported

        lines = line_keys(docs).select(_shard(self.shards), "_row", "key")
        reported = map_behind_leads(self.filters, lines, "shard", "_row long, key binary", start)
        frequent = self.counts.where(F.col("n_docs") >= self.min_docs).select("key")
        return reported.join(frequent, "key").groupBy("_row").agg(F.collect_set("key").alias("_keys"))

    def clean(self, docs: DataFrame, most_lost: float = 1.0) -> DataFrame:
        """``docs`` with their frequent lines taken out of text, and n_lines (before) and n_dropped.

        A document that would lose more than the share ``most_lost`` of its
        characters may be a copy of whole documents. It loses only the lines
        that at least ``min_docs`` documents within that share lose too.
        Columns of docs with the new names are replaced.
        """
        def start():
            def kept(texts: list[str | None], keys: list[list[bytes] | None]) -> list[list]:
                out: list[list] = [[], [], []]
                for text, gone in zip(texts, keys, strict=True):
                    n_lines, left = (text or "").count("\n") + 1, _without(text or "", gone)
                    for column, value in zip(out, ("\n".join(left), n_lines, n_lines - len(left)), strict=True):
                        column.append(value)
                return out
            return kept

        gone = self.frequent_lines(docs)
        if most_lost < 1:
            gone = self._spare_copies(docs, gone, most_lost)
        rest = [c for c in docs.columns if c != "text"]
        rows = docs.select("text", F.struct(*rest).alias("_rest"), F.xxhash64("doc_id", "text").alias("_row"))
        cleaned = map_texts(rows.join(gone, "_row", "left"), ["text", "_keys"], "text string, n_lines long, n_dropped long",
                            start, ["_rest"])
        return cleaned.select(*(F.col("text") if c == "text" else F.col("_rest").getField(c).alias(c)
                                for c in docs.columns if c not in ("n_lines", "n_dropped")), "n_lines", "n_dropped")

    def _spare_copies(self, docs: DataFrame, gone: DataFrame, most_lost: float) -> DataFrame:
        """``gone`` without the lines that too few documents lose within the share ``most_lost``, where more would go."""
        def start():
            return lambda texts, keys: [[len(t) - len("\n".join(_without(t, k))) > most_lost * len(t)
                                         for t, k in zip(texts, keys, strict=True)]]

        rows = docs.select(F.xxhash64("doc_id", "text").alias("_row"), "text").join(gone, "_row")
        losses = stored(map_texts(rows, ["text", "_keys"], "over boolean", start, ["_row", "_keys"]), "line-losses")
        lines = losses.select("_row", "over", F.explode("_keys").alias("key"))
        known = lines.where("NOT over").groupBy("key").agg(F.count(F.lit(1)).alias("n")).where(
            F.col("n") >= self.min_docs).select("key", F.lit(True).alias("known"))
        return lines.join(known, "key", "left").where("NOT over OR known").groupBy("_row").agg(
            F.collect_set("key").alias("_keys"))


def _without(text: str, gone: list[bytes] | None) -> list[str]:
    """The lines of a text whose keys are not in ``gone``."""
    lines, gone = text.split("\n"), set(gone or ())
    return [x for x in lines if _key(_strip(x.encode().lower())) not in gone] if gone else lines


def _shard(shards: int) -> F.Column:
    return F.pmod(F.xxhash64("key"), F.lit(shards)).alias("shard")


def _changed(filters: DataFrame, changes: DataFrame) -> DataFrame:
    """Filters after keys entered or left them. A shard has a bounded number of keys."""
    def apply(shard: tuple, held, moved):
        held = held.copy()
        filter_ = CuckooFilter.loads(held["lead"].iloc[0])
        for enters, change in ((False, filter_.remove), (True, filter_.add)):
            keys = moved.loc[moved["enters"] == enters, "key"].tolist()
            if keys:
                change(_short(keys))
        held["lead"] = [filter_.dumps()]
        return held

    return filters.groupBy("shard").cogroup(changes.groupBy("shard")).applyInPandas(apply, "shard long, lead binary")


def clean_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without the lines that occur in ten or more of them: line counts and the kept text's digest."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    cleaned = LineIndex.build(docs).clean(docs)
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
