"""Find benchmark passages inside documents, even if some of their words were replaced.

Windows of words are hashed under fixed masks that ignore some positions, so a
replaced word at an ignored position changes nothing. The hashes of the
benchmark's windows form a table; document windows that meet it are hits. Around
each hit the passage is laid beside the document word by word, and a stretch
with enough equal words confirms the overlap. Passages of a few words leave no
room for replaced ones and are hashed as a whole. All of it runs as DataFrame
operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstar.llm.text import read_documents, stored

# Positions of a window that count, after the first one. However the replaced words lie in a stretch that
# still counts as an overlap, at least one mask finds a place there without any of them.
MASKS = ((1, 2, 4), (3, 4, 5), (1, 3, 6))
SHORTEST = 8
STRETCH = 12
SHARE = 0.75
MOST_BROADCAST = 2_000_000

# Scripts written without blanks between words: Thai, Lao, Burmese, Khmer, Japanese kana and Chinese characters.
UNBROKEN = r"[\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u4DBF\u4E00-\u9FFF\uF900-\uFAFF\x{20000}-\x{3FFFF}]"


def word_hashes(text: Column) -> Column:
    """Hashes of the words of letters and digits, in lower case; in unbroken scripts each character is a word."""
    lower = F.lower(F.coalesce(text, F.lit("")))
    spaced = F.when(lower.rlike(UNBROKEN), F.regexp_replace(lower, f"({UNBROKEN})", " $1 ")).otherwise(lower)
    words = F.split(spaced, r"[^\p{L}\p{N}]+")
    return F.transform(F.filter(words, lambda w: w != ""), lambda w: F.xxhash64(w))


def windows(words: str, masks: list[tuple[int, ...]]) -> Column:
    """For each start of a window in an array column, its hashes under all masks; null where a mask passes the end."""
    def hashes(first: Column, i: Column) -> Column:
        return F.array(*(F.when(i + mask[-1] < F.size(words),
                                F.xxhash64(F.lit(sum(1 << k for k in mask)), first, *(F.get(F.col(words), i + k) for k in mask)))
                         for mask in masks))

    shortest = min(mask[-1] for mask in masks)
    return F.transform(F.slice(words, 1, F.greatest(F.size(words) - shortest, F.lit(0))), hashes)


def hashed_windows(table: DataFrame, key: str, masks: list[tuple[int, ...]]) -> DataFrame:
    """All masked windows of the array column words: key, place, hash."""
    return table.select(key, F.posexplode(windows("words", masks)).alias("place", "hashes")).select(
        key, "place", F.explode("hashes").alias("hash")).where("hash IS NOT NULL")


def find_overlaps(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Benchmark items found in documents: _row, doc_id, item_id, start_word, n_equal and n_item_words.

    An overlap is a stretch of 12 words, or the whole item if that is shorter,
    of which three quarters are the same words at the same places. Items under
    8 words count only where all their words follow each other. One row is
    returned for each item in a row of ``docs``, at its best place; _row is a
    hash of doc_id and text. Letter case, punctuation and white space don't
    matter. Null texts and those without letters or digits are never found;
    repeated items and rows are all reported; empty tables give no overlaps.
    """
    items = stored(items.select("item_id", word_hashes(F.col("text")).alias("words"))
                   .where(F.size("words") > 0)
                   .select(F.monotonically_increasing_id().alias("_item"), "*"), "benchmark-words")
    sizes = [r["n"] for r in items.select(F.size("words").alias("n")).where(F.col("n") < SHORTEST).distinct().collect()]
    whole = {n: tuple(range(n)) for n in sorted(sizes)}
    seeds = hashed_windows(items.where(F.size("words") >= SHORTEST), "_item", list(MASKS))
    for n, mask in whole.items():
        seeds = seeds.unionByName(hashed_windows(items.where(F.size("words") == n), "_item", [mask]))
    seeds = stored(seeds.join(items.select("_item", F.size("words").alias("n")), "_item").select(
        "_item", "hash", F.col("place").alias("item_place"), (F.col("n") < SHORTEST).alias("short")), "benchmark-windows")
    if seeds.count() <= MOST_BROADCAST:  # 40 MB at most; a larger table is joined as Spark sees fit
        seeds = F.broadcast(seeds)
    rows = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("_row"), word_hashes(F.col("text")).alias("words"))
    shift = F.col("place") - F.col("item_place")
    # The first place of a short item says it all; common phrases would otherwise meet their texts many times.
    hits = stored(hashed_windows(rows, "_row", [*MASKS, *whole.values()]).join(seeds, "hash").groupBy(
        "_row", "_item", F.when(~F.col("short"), shift).alias("_each")).agg(F.min(shift).alias("shift")).drop("_each"),
        "benchmark-hits")

    near = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("_row"), "text").join(hits, "_row").select(
        "_row", "doc_id", "_item", "shift", word_hashes(F.col("text")).alias("words"))
    begin, item_begin = F.greatest("shift", F.lit(0)), F.greatest(-F.col("shift"), F.lit(0))
    beside = near.join(items.select("_item", "item_id", F.col("words").alias("item")), "_item").select(
        "_row", "doc_id", "_item", "item_id", begin.alias("start_word"), F.size("item").alias("n_item_words"),
        F.zip_with(F.slice("words", begin + 1, F.size("item")),
                   F.slice("item", item_begin + 1, F.least(F.size("item"), F.size("words") - begin)),
                   lambda a, b: F.coalesce(a == b, F.lit(False)).cast("int")).alias("equal"))
    stretch = F.least(F.lit(STRETCH), F.col("n_item_words"))
    best = F.array_max(F.transform(
        F.sequence(F.lit(1), F.greatest(F.size("equal") - stretch + 1, F.lit(1))),
        lambda i: F.aggregate(F.slice("equal", i, stretch), F.lit(0), lambda total, e: total + e)))
    enough = F.when(F.col("n_item_words") < SHORTEST, stretch).otherwise(F.ceil(stretch * SHARE))
    sure = beside.where(best >= enough).withColumn(
        "n_equal", F.aggregate("equal", F.lit(0), lambda total, e: total + e))
    return sure.groupBy("_row", "_item").agg(F.max(F.struct(
        "n_equal", -F.col("start_word"), "doc_id", "item_id", "start_word", "n_item_words")).alias("o")).select(
        "_row", "o.doc_id", "o.item_id", "o.start_word", "o.n_equal", "o.n_item_words")


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds a passage of the benchmark, with the items found and where."""
    items = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    return find_overlaps(read_documents(spark, data_dir), items).drop("_row")
