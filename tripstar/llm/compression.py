"""Reject repetitive or incompressible texts by how far zstandard shrinks them.

Prose of one length shrinks by about the same factor, so each length has a
band of accepted ratios (compressed by original bytes). Copied lines and
repeated words fall below it, random strings rise above it. Fixed chunks are
held against the band of their own length, which finds a bad stretch inside a
long good text. Word and line rules come first.
"""

from __future__ import annotations

from bisect import bisect_right

import numpy as np
import zstandard
from pyspark.sql import DataFrame, SparkSession

from tripstar.llm.text import map_texts, read_documents

# From how many bytes on which ratios are accepted at compression level 3. Short texts have no band.
BANDS = ((0, 0.0, 9.0), (120, 0.42, 1.05), (200, 0.46, 0.95), (400, 0.47, 0.85), (800, 0.44, 0.78),
         (1600, 0.415, 0.72), (3200, 0.395, 0.68), (6400, 0.38, 0.65), (12800, 0.355, 0.62))
CHUNK_BYTES = 2048
SYMBOLS = b"#*$%&|<>"
BAND_STARTS = [b[0] for b in BANDS]


def outside_band(size: int, ratio: float) -> bool:
    _, low, high = BANDS[bisect_right(BAND_STARTS, size) - 1]
    return not low <= ratio <= high


class TextRules:
    """Word counts and compression verdict of single texts."""

    def __init__(self, chunk_bytes: int = CHUNK_BYTES, most_bad_chunks: float = 0.25, window: int = 8):
        self.chunk_bytes, self.most_bad_chunks, self.window = chunk_bytes, most_bad_chunks, window
        self.compressor = zstandard.ZstdCompressor(level=3)

    def repeated(self, words: list[bytes]) -> int:
        """Words inside windows that occur at least twice in the text, compared exactly."""
        if len(words) <= self.window:
            return 0
        ids: dict[bytes, int] = {}
        code = np.fromiter((ids.setdefault(w, len(ids)) for w in words), np.int64, len(words))
        size = 1
        while size < self.window:  # number the runs of 2, 4 and 8 words by the numbers of their halves
            _, code = np.unique(code[:-size] * len(words) + code[size:], return_inverse=True)
            size *= 2
        twice = np.flatnonzero(np.bincount(code)[code] > 1)
        cover = np.zeros(len(words) + 1, np.int64)
        np.add.at(cover, twice, 1)
        np.add.at(cover, twice + self.window, -1)
        return int((np.cumsum(cover) > 0).sum())

    def ratio(self, data: bytes) -> float:
        return len(self.compressor.compress(data)) / len(data)

    def judge(self, text: str | None) -> tuple:
        data = (text or "").encode()
        words = data.split()
        lines = [x for x in data.split(b"\n") if x.strip()]
        chars = sum(len(w) for w in words) if data.isascii() else sum(map(len, b" ".join(words).decode().split(" ")))
        repeated = self.repeated(words)
        failed = len(words) < 20 or 100 * repeated > 30 * len(words)
        whole = self.ratio(data) if data else 0.0
        chunks = [data[i : i + self.chunk_bytes] for i in range(0, len(data), self.chunk_bytes)]
        bad = sum(outside_band(len(c), self.ratio(c)) for c in chunks) if len(chunks) > 1 else 0
        share = bad / max(1, len(chunks))
        fine = bool(data) and not outside_band(len(data), whole) and share <= self.most_bad_chunks
        return (len(words), chars, len(data) - len(data.translate(None, SYMBOLS)), len(lines) - len(set(lines)),
                repeated, failed, fine and not failed, whole, share)


def judge_texts(docs: DataFrame) -> DataFrame:
    """Counts and verdict for every row of ``docs``; other columns than doc_id and text are not read.

    n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed
    (under 20 words, or over 30 % of them in repeated eight-word windows),
    kept, and the ratio and share of bad chunks behind it. A null or empty text
    has no words and is not kept. Repeated rows get the same verdict.
    """
    def start():
        rules = TextRules()
        return lambda texts: list(zip(*map(rules.judge, texts), strict=True))

    return map_texts(docs.select("doc_id", "text"), ["text"],
                     "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
                     "base_failed boolean, kept boolean, ratio double, bad_chunks double", start, ["doc_id"])


def document_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compression verdicts of all documents."""
    return judge_texts(read_documents(spark, data_dir))
