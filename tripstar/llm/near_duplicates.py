"""Group documents whose texts are nearly the same.

Texts are compared as sets of word shingles. Circulant MinHash signs each set:
one permutation scatters the shingles over a ring, a second one ranks them,
shifted by one place for each coordinate, so two permutations give the whole
signature. Texts that agree in a band of coordinates are candidates, and every
link is confirmed on the full sets.

Equal sets are one class from the start, however many documents share them.
Inside a bucket of near copies, all pairs would grow with the square of its
size. First each member is compared with the most central one of its bucket,
and of the finer buckets that closer texts share; that connects almost all there
is to connect. Then only pairs that are still in different groups are compared, and
only if the shingles that they have in common with anything allow a link.
"""

from __future__ import annotations

import math

import numpy as np
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstar.llm.components import connected_components
from tripstar.llm.text import (
    map_behind_leads, map_texts, mix, read_documents, shingles, stored, word_hashes, words_of,
)

ROWS = 5
MISSED = 1e-5


def bands_for(similarity: float, rows: int = ROWS, missed: float = MISSED) -> int:
    """Bands needed so that a pair of this similarity shares none with at most the given probability."""
    return math.ceil(math.log(missed) / math.log(1 - similarity**rows)) if similarity < 1 else 1


class CirculantMinHash:
    """Band keys of shingle sets from two permutations of 32-bit places."""

    def __init__(self, bands: int, rows: int = ROWS):
        self.bands, self.rows = bands, rows
        self.shifts = np.arange(bands * rows, dtype=np.uint32)

    def signature(self, shingle_set: np.ndarray) -> np.ndarray:
        places = _permute((shingle_set >> np.uint64(32)).astype(np.uint32) ^ np.uint32(0x5BD1E995))
        lowest = [_permute(places[i : i + 1024, None] + self.shifts).min(axis=0) for i in range(0, len(places), 1024)]
        return np.min(lowest, axis=0)

    def keys(self, shingle_set: np.ndarray) -> np.ndarray:
        key = np.arange(self.bands, dtype=np.uint64)
        for part in self.signature(shingle_set).reshape(self.bands, self.rows).T.astype(np.uint64):
            key = mix(key * np.uint64(0x9E3779B97F4A7C15) + part)
        return key.view(np.int64)


def _permute(x: np.ndarray) -> np.ndarray:
    """One-to-one scrambling of 32-bit numbers."""
    x = (x ^ (x >> np.uint32(16))) * np.uint32(0x7FEB352D)
    x = (x ^ (x >> np.uint32(15))) * np.uint32(0x846CA68B)
    return x ^ (x >> np.uint32(16))


def sign(docs: DataFrame, similarity: float, shingle_words: int) -> DataFrame:
    """Per row: doc_id, _row, n_shingles, the set's fingerprint and its band keys (no keys for an empty set)."""
    bands = bands_for(similarity)

    def start():
        signer = CirculantMinHash(bands)

        def work(texts: list[str | None]) -> list[list]:
            out: list[list] = [[], [], []]
            for text in texts:
                found = shingles(word_hashes(words_of(text)), shingle_words)
                out[0].append(len(found))
                out[1].append(xxhash.xxh3_128_digest(found.tobytes()) if len(found) else None)
                out[2].append(signer.keys(found) if len(found) else None)
            return out
        return work

    rows = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("_row"), "text")
    return map_texts(rows, ["text"], "n_shingles long, print binary, bands array<long>", start, ["doc_id", "_row"])


def confirm(pairs: DataFrame, texts: DataFrame, similarity: float, shingle_words: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are similar enough. texts: node, text."""
    percent = round(100 * similarity)

    def start():
        def work(lead: str, a: list[int], b: list[int], others: list[str]) -> list[list]:
            own, out = shingles(word_hashes(words_of(lead)), shingle_words), []
            for i, text in enumerate(others):
                found = shingles(word_hashes(words_of(text)), shingle_words)
                both = len(np.intersect1d(own, found, assume_unique=True))
                if 100 * both >= percent * (len(own) + len(found) - both):
                    out.append(i)
            return [[a[i] for i in out], [b[i] for i in out]]
        return work

    leads = pairs.select("a").distinct().join(texts, F.col("a") == F.col("node")).select(
        F.col("a").alias("_lead"), F.col("text").alias("lead"))
    rows = pairs.join(texts, F.col("b") == F.col("node")).select(F.col("a").alias("_lead"), "a", "b", "text")
    return map_behind_leads(leads, rows, "_lead", "a long, b long", start, rows_per_block=2_000,
                            counted=pairs.select(F.col("a").alias("_lead")))


def _stars(keys: DataFrame) -> DataFrame:
    """Each node of a bucket (key, node, share) with the bucket's most central one.

    That is the node with the largest share of shingles that others have too,
    in a group of edited copies the original or the copy closest to it.
    """
    central = keys.groupBy("key").agg(F.max(F.struct("share", -F.col("node"))).alias("c"),
                                      F.count(F.lit(1)).alias("n")).where("n > 1")
    return keys.join(central.select("key", (-F.col("c.col2")).alias("a")), "key").where("node <> a").select(
        "a", F.col("node").alias("b"))


def common_shingles(texts: DataFrame, shingle_words: int) -> DataFrame:
    """Per node of texts (node, text), how many of its shingles any other node has too: node, n_common."""
    def start():
        return lambda texts: [[shingles(word_hashes(words_of(t)), shingle_words).view(np.int64) for t in texts]]

    each = map_texts(texts, ["text"], "found array<long>", start, ["node"])
    alone = (each.select("node", F.explode("found").alias("shingle"))
             .groupBy("shingle").agg(F.count(F.lit(1)).alias("n"), F.min("node").alias("node"))
             .where("n = 1").groupBy("node").agg(F.count(F.lit(1)).alias("alone")))
    return each.select("node", F.size("found").alias("size")).join(alone, "node", "left").select(
        "node", (F.col("size") - F.coalesce("alone", F.lit(0))).alias("n_common"))


def _open_pairs(members: DataFrame, bands: DataFrame, similarity: float) -> DataFrame:
    """Pairs of a bucket's members (key, node, n_shingles, n_common, label) that may still join two groups.

    Their labels differ, and they could reach the similarity if they shared
    all shingles that either has in common with anything. Copies close to each
    other meet in many buckets; by their ``bands`` (node, bands), a pair comes
    from the first of these only, and once.
    """
    groups = members.groupBy("key", "label").agg(F.count(F.lit(1)).alias("n"))
    main = groups.groupBy("key").agg(F.max(F.struct("n", "label")).alias("main"), F.count(F.lit(1)).alias("labels"))
    mixed = (members.join(main.where("labels > 1").select("key", F.col("main.label").alias("main")), "key")
             .join(bands, "node"))
    few = mixed.where("label <> main").select("key", F.col("node").alias("x"), F.col("label").alias("xl"),
                                              F.col("n_shingles").alias("xn"), F.col("n_common").alias("xc"),
                                              F.col("bands").alias("xb"))
    shared = F.least("xc", "n_common")
    return few.join(mixed, "key").where(
        (F.col("xl") != F.col("label")) & ((F.col("label") == F.col("main")) | (F.col("x") < F.col("node")))
        & (100 * shared >= round(100 * similarity) * (F.col("xn") + F.col("n_shingles") - shared))
        & (F.element_at(F.array_intersect("xb", "bands"), 1) == F.col("key"))
    ).select(F.least("x", "node").alias("a"), F.greatest("x", "node").alias("b"))


def near_duplicate_groups(docs: DataFrame, similarity: float = 0.8, shingle_words: int = 5) -> DataFrame:
    """Per row of ``docs``: doc_id, _row, n_shingles, component_id and kept.

    Rows are linked when their sets of ``shingle_words``-word shingles have at
    least this Jaccard similarity; a text with fewer words is one shingle.
    component_id is the smallest doc_id that can be reached over links, and
    kept marks one row that has it. Texts without words are linked with nothing
    and kept. A row without doc_id belongs to its group but is kept only if
    nothing in the group has an id. _row is a hash of doc_id and text, so rows
    that agree in both are kept or not together.
    """
    signed = stored(sign(docs, similarity, shingle_words), "signatures")
    nodes = stored(signed.where("n_shingles > 0").groupBy("print").agg(
        F.min(F.struct(F.col("_row").alias("node"), "n_shingles", "bands")).alias("c")).select("c.*"), "classes")

    keys = nodes.select("node", F.explode("bands").alias("key"))
    shared = stored(keys.join(keys.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1"), "key"), "buckets")
    # The ids grow with the documents, so the texts meet them in a shuffle at every size.
    texts = stored(docs.select(F.xxhash64("doc_id", "text").alias("node"), "text").hint("merge")
                   .join(shared.select("node").distinct(), "node", "leftsemi"), "candidate-texts")
    crowded = shared.where("n > 2").select("node").distinct()
    common = common_shingles(texts.join(crowded, "node", "leftsemi"), shingle_words)
    sizes = stored(nodes.join(common, "node")
                   .where(100 * F.col("n_common") >= round(100 * similarity) * F.col("n_shingles"))
                   .withColumn("share", F.col("n_common") / F.col("n_shingles")), "set-sizes")

    # Buckets of two give one pair each. In larger ones only nodes that could reach the similarity go on.
    single = shared.where("n = 2").withColumn("share", F.lit(0.0))
    members = shared.where("n > 2").join(sizes.select("node", "n_shingles", "n_common", "share"), "node")
    steps = [F.transform("bands", lambda b, i: F.xxhash64(*(
        F.element_at("bands", ((i + k) % F.size("bands") + 1).cast("int")) for k in range(width)))) for width in (2, 4)]
    finer = sizes.select("node", "share", F.explode(F.concat(*steps)).alias("key"))
    stars = _stars(single.select("key", "node", "share")).union(_stars(members.select("key", "node", "share")))
    pairs = stored(stars.union(_stars(finer)).distinct(), "pairs")
    links = stored(confirm(pairs, texts, similarity, shingle_words), "links")
    labels = connected_components(links)

    label = F.coalesce("label", "node").alias("label")
    left = _open_pairs(members.join(labels, "node", "left")
                       .select("key", "node", "n_shingles", "n_common", label), sizes.select("node", "bands"), similarity)
    done = pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    left = stored(left.join(done, ["a", "b"], "leftanti"), "pairs")
    more = stored(confirm(left, texts, similarity, shingle_words), "links")
    if not more.isEmpty():
        labels = connected_components(links.unionByName(more))

    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.col("_row").alias("keeper"))
    prints = signed.groupBy("print").agg(F.min("_row").alias("node"), F.min(order).alias("first"))
    found = prints.where("print IS NOT NULL").join(labels, "node", "left").select("print", "first", label)
    firsts = found.groupBy("label").agg(F.min("first").alias("first"))
    groups = found.select("print", "label").join(firsts, "label").select("print", "first")
    alone = F.col("print").isNull()
    return signed.join(groups, "print", "left").select(
        "doc_id", "_row", "n_shingles", F.when(alone, F.col("doc_id")).otherwise(F.col("first.doc_id"))
        .alias("component_id"), (alone | (F.col("_row") == F.col("first.keeper"))).alias("kept"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their five-word shingles."""
    groups = near_duplicate_groups(read_documents(spark, data_dir), similarity=0.85)
    return groups.select("doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept"))
