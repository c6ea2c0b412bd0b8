"""Shared pieces of the text operators: reading documents, mapping texts in Arrow batches, word hashes."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Hashable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tripstar.session import fresh_folder

# Texts that a Python worker holds as strings at once; long ones would otherwise fill its memory.
ROWS_AT_ONCE = 512

BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = "4m"

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_MIX_A = np.uint64(0xFF51AFD7ED558CCD)
_MIX_B = np.uint64(0xC4CEB9FE1A85EC53)
_SHIFT = np.uint64(33)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write a table to the session's shared folder and read it back.

    Later steps start from the files, so a lost executor costs no earlier work
    and Spark knows the table's size when it picks joins.
    """
    spark = df.sparkSession
    folder = fresh_folder(spark, label)
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def bound_batches(spark: SparkSession) -> None:
    """Let Spark hand texts to Python a few megabytes at a time, unless the session sets another limit.

    A batch is held several times, on both sides and in between, and would
    otherwise have up to 64 MB.
    """
    if not spark.conf.get(BATCH_BYTES_CONF, None):
        spark.conf.set(BATCH_BYTES_CONF, BATCH_BYTES)


_HELPERS: dict[Hashable, Any] = {}
_LEFT: dict[Hashable, Any] = {}


def kept_helper(key: Hashable, make: Callable[[], Any]) -> Any:
    """What ``make`` returns, kept in the Python worker for its next tasks until one comes that doesn't ask for it."""
    if key not in _HELPERS:
        _HELPERS[key] = _LEFT.pop(key) if key in _LEFT else make()
    return _HELPERS[key]


def begin_task(start: Callable[[], Any]) -> Any:
    """What ``start`` returns, after which the worker gives back the memory that earlier tasks left.

    Workers live as long as the session. Each would otherwise hold on to the
    most that any of its tasks ever needed.
    """
    _LEFT.update(_HELPERS)
    _HELPERS.clear()
    work = start()
    _LEFT.clear()
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)
    return work


def map_texts(df: DataFrame, inputs: list[str], schema: str, start: Callable[[], Callable[..., list[Any]]],
              keep: list[str]) -> DataFrame:
    """Add columns that a Python function computes from ``inputs``, a few hundred rows at a time.

    ``start`` runs once per task and returns the function; it gets each input
    as a Python list and returns one list or array per column of ``schema``.
    The columns in ``keep`` pass through untouched, unless ``schema`` has one
    of the same name.
    """
    bound_batches(df.sparkSession)
    new = df.sparkSession.createDataFrame([], schema).schema
    keep = [c for c in keep if c not in new.names]
    target = StructType([df.schema[c] for c in keep] + new.fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work, types = begin_task(start), to_arrow_schema(new).types
        for whole in batches:
            for i in range(0, whole.num_rows, ROWS_AT_ONCE):
                batch = whole.slice(i, ROWS_AT_ONCE)
                made = work(*(batch.column(c).to_pylist() for c in inputs))
                made = [pa.array(c, type=t) for c, t in zip(made, types, strict=True)]
                yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in keep), *made], names=target.names)

    return df.select(*dict.fromkeys([*keep, *inputs])).mapInArrow(run, target)


def map_behind_leads(leads: DataFrame, rows: DataFrame, key: str, schema: str,
                     start: Callable[[], Callable[..., list[Any]]], rows_per_block: int = 20_000,
                     counted: DataFrame | None = None) -> DataFrame:
    """Process the rows of each key next to that key's one lead value, however many rows a key has.

    ``leads`` has the columns key and lead. The rows of a key are dealt over
    blocks of about ``rows_per_block``; every block gets a copy of the lead in
    front of its rows and streams through a task, so neither a hot key nor a
    large group has to fit into memory. The function from ``start`` gets the
    lead and the columns of ``rows`` as lists, once for each run of rows with
    the same lead, and returns the columns of ``schema``. ``counted`` may give
    the same keys as often as ``rows`` does, if it is cheaper to count.
    """
    bound_batches(leads.sparkSession)
    payload = [c for c in rows.columns if c != key]
    sizes = (rows if counted is None else counted).groupBy(key).agg(F.ceil(F.count(F.lit(1)) / rows_per_block).alias("_blocks"))
    dealt = rows.join(sizes, key).select(
        key, F.pmod(F.xxhash64(*payload), "_blocks").alias("_block"), F.lit(1).alias("_role"),
        F.lit(None).cast(leads.schema["lead"].dataType).alias("lead"), *payload)
    copies = leads.join(sizes, key).select(
        key, F.explode(F.sequence(F.lit(0).cast("long"), F.col("_blocks") - 1)).alias("_block"),
        F.lit(0).alias("_role"), "lead", *(F.lit(None).cast(rows.schema[c].dataType).alias(c) for c in payload))
    target = leads.sparkSession.createDataFrame([], schema).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work, types, lead = begin_task(start), to_arrow_schema(target).types, None
        for batch in batches:
            roles = batch.column("_role").to_numpy()
            cuts = [*np.flatnonzero(roles == 0).tolist(), len(roles)]
            for begin, end in zip([-1, *cuts[:-1]], cuts, strict=True):
                if begin >= 0:
                    lead = batch.column("lead")[begin].as_py()
                if end - begin > 1:
                    part = batch.slice(begin + 1, end - begin - 1)
                    made = work(lead, *(part.column(c).to_pylist() for c in payload))
                    made = [pa.array(c, type=t) for c, t in zip(made, types, strict=True)]
                    yield pa.RecordBatch.from_arrays(made, names=target.names)

    return (copies.unionByName(dealt).repartition(key, "_block")
            .sortWithinPartitions(key, "_block", "_role").mapInArrow(run, target))


def word_hashes(words: list[bytes]) -> np.ndarray:
    """The 64-bit hash of each word. Hashing is cheaper than looking words up, and needs no memory of them."""
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


def words_of(text: str | None) -> list[bytes]:
    """Words between ASCII white space, with A-Z lower-cased and other letters as they are."""
    return text.encode().lower().split() if text else []


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one."""
    x = (x ^ (x >> _SHIFT)) * _MIX_A
    x = (x ^ (x >> _SHIFT)) * _MIX_B
    return x ^ (x >> _SHIFT)


def shingles(hashes: np.ndarray, size: int) -> np.ndarray:
    """Distinct hashes of all runs of ``size`` words, sorted; a shorter text is one run."""
    if not len(hashes):
        return hashes
    size = min(size, len(hashes))
    runs = np.zeros(len(hashes) - size + 1, np.uint64)
    for i in range(size):
        runs = runs * _MULTIPLIER + hashes[i : i + len(runs)]
    return np.unique(mix(runs + np.uint64(size)))
