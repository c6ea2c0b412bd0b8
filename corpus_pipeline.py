"""Turn raw documents into packed training sequences.

Five stages follow each other: language identification, line deduplication,
near-duplicate removal, benchmark decontamination and packing. Each works on
everything that the one before kept. All but the last return the columns of the
documents table; n_chars follows the text where the table has it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstar.llm.contamination import find_overlaps
from tripstar.llm.language import UNKNOWN, label_languages, learn_languages
from tripstar.llm.lines import LineIndex
from tripstar.llm.near_duplicates import near_duplicate_groups
from tripstar.llm.packing import cut_documents, pack
from tripstar.llm.text import read_documents, stored


# Shorter benchmark items are everyday phrases; to hold one doesn't make a document a copy of the benchmark.
SHORTEST_PASSAGE = 5


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop texts without a recognisable language. Without any labelled language, nothing is dropped."""
    model = learn_languages(docs, docs.select("doc_id", F.col("lang").alias("label")))
    if not model.languages:
        return docs
    rest = [c for c in docs.columns if c != "text"]
    labelled = label_languages(docs.select("text", F.struct(*rest).alias("_rest")), model)
    return labelled.where(F.col("lang_pred") != UNKNOWN).select("text", "_rest.*").select(*docs.columns)


def drop_frequent_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take out lines that ten or more documents share; where they are most of a text, only those known from other texts."""
    others = F.struct(*(c for c in docs.columns if c != "text")).alias("_doc")
    cleaned = LineIndex.build(docs).clean(docs.select("doc_id", "text", others), most_lost=0.5).select("text", "_doc.*")
    if "n_chars" in docs.columns:
        cleaned = cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cleaned.select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group whose texts share 80 % of their five-word shingles."""
    kept = near_duplicate_groups(docs, similarity=0.8).where("kept").select("doc_id", "_row").distinct()
    rows = _known_rows(docs).dropDuplicates(["_id", "_row"])
    return _met(rows, kept, "leftsemi").select("_doc.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark passage of five words or more."""
    overlaps = find_overlaps(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    found = overlaps.where(F.col("n_item_words") >= SHORTEST_PASSAGE).select("doc_id", "_row").distinct()
    return _met(_known_rows(docs), found, "leftanti").select("_doc.*")


def _known_rows(docs: DataFrame) -> DataFrame:
    """Whole rows, known by doc_id and a hash of id and text."""
    return docs.select(F.struct(*docs.columns).alias("_doc"), F.col("doc_id").alias("_id"), F.xxhash64("doc_id", "text").alias("_row"))


def _met(rows: DataFrame, found: DataFrame, how: str) -> DataFrame:
    return rows.join(found, rows["_id"].eqNullSafe(found["doc_id"]) & (rows["_row"] == found["_row"]), how)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token pieces of the remaining documents with their places in sequences of 2,048 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack(stored(cut_documents(docs, tokenizer), "token-pieces"))


STAGES = [
    ("language identification", keep_known_languages),
    ("line deduplication", drop_frequent_lines),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table, writing each result before the next stage reads it."""
    docs = read_documents(spark, data_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
