"""Count the tokens of texts under a SentencePiece byte-pair vocabulary.

Texts are split into pre-tokens, runs of blanks with the word behind them;
no piece crosses such a border, so each distinct pre-token is counted once per
worker. New pre-tokens are merged together as ragged numpy arrays: in every
step each sequence joins its lowest-ranked pair, and the symbols that survive
are its tokens. Sequences also end between two characters that no piece has
side by side, so very long runs without blanks fall into short ones.
"""

from __future__ import annotations

import hashlib
import os
import re

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstar.llm.text import map_texts, read_documents

BLANK = "▁"
PRE_TOKEN = re.compile(r" *[^ \n]+| +|\n")
NO_PAIR = np.iinfo(np.int32).max


class PieceVocabulary:
    """Merge tables of a SentencePiece BPE model, as plain arrays that travel to the tasks."""

    def __init__(self, model_file: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=model_file)
        special = {i for i in range(model.vocab_size())
                   if model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i)}
        order = sorted((i for i in range(model.vocab_size()) if i not in special),
                       key=lambda i: (-model.get_score(i), i))
        pieces = [model.id_to_piece(i) for i in order]
        rank = {piece: i for i, piece in enumerate(pieces)}
        if any(BLANK in piece.lstrip(BLANK) or "\n" in piece for piece in pieces):
            raise ValueError("pieces of this vocabulary cross the borders of words")
        self.size = len(pieces)
        self.chars = {ord(p): i for p, i in rank.items() if len(p) == 1}
        pairs = {rank[p[:k]] * self.size + rank[p[k:]]: i for p, i in rank.items()
                 for k in range(1, len(p)) if p[:k] in rank and p[k:] in rank}
        self.keys = np.array(sorted(pairs), np.int64)
        self.merged = np.array([pairs[k] for k in self.keys.tolist()], np.int32)
        self.beside = np.array(sorted({rank[a] * self.size + rank[b] for p in pieces for a, b in zip(p, p[1:])
                                       if a in rank and b in rank}), np.int64)
        # A joined piece is calm if no pair with it ranks before it: then all its places can be joined in one step.
        self.calm = np.ones(self.size, bool)
        for part in (self.keys // self.size, self.keys % self.size):
            self.calm[part[self.merged < part]] = False
        self.name = hashlib.sha256(b"".join(x.tobytes() for x in (self.keys, self.merged, self.beside))).hexdigest()


class TokenCounter:
    """Counts tokens per text; ``known`` holds the counts of pre-tokens seen so far."""

    def __init__(self, vocabulary: PieceVocabulary, most_known: int = 700_000):
        self.v, self.most_known = vocabulary, most_known
        self.known: dict[str, int] = {}
        self.symbols = np.full(0x110000, -1, np.int32)
        self.symbols[list(vocabulary.chars)] = list(vocabulary.chars.values())

    def counts(self, texts: list[str | None]) -> list[int]:
        split = [PRE_TOKEN.findall(" " + t.replace(BLANK, " ")) if t else [] for t in texts]
        if len(self.known) > self.most_known:
            self.known.clear()
        new = list({w for words in split for w in words if w not in self.known})
        for i in range(0, len(new), 50_000):
            part = new[i : i + 50_000]
            self.known.update(zip(part, self.merge(part).tolist(), strict=True))
        return [sum(map(self.known.__getitem__, words)) for words in split]

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair of symbols, which is also the symbol it becomes; NO_PAIR if it never joins."""
        key = left.astype(np.int64) * self.v.size + right
        at = np.minimum(np.searchsorted(self.v.keys, key), len(self.v.keys) - 1)
        return np.where((self.v.keys[at] == key) & (left >= 0) & (right >= 0), self.v.merged[at], NO_PAIR)

    def merge(self, words: list[str]) -> np.ndarray:
        """Number of tokens of each pre-token."""
        sizes = np.array([len(w) for w in words], np.int64)
        codes = np.frombuffer("".join(words).replace(" ", BLANK).encode("utf-32-le"), np.uint32)
        symbol, row = self.symbols[codes], np.repeat(np.arange(len(words)), sizes)
        # A character outside the vocabulary becomes one token for each of its UTF-8 bytes.
        extra = (symbol < 0) * ((codes > 0x7F) * 1 + (codes > 0x7FF) + (codes > 0xFFFF))
        total = np.bincount(row, extra, len(words)).astype(np.int64)
        word, meets = row, np.zeros(len(symbol), bool)
        key = symbol[:-1].astype(np.int64) * self.v.size + symbol[1:]
        near = np.minimum(np.searchsorted(self.v.beside, key), len(self.v.beside) - 1)
        meets[1:] = (self.v.beside[near] == key) & (symbol[:-1] >= 0) & (symbol[1:] >= 0) & (row[:-1] == row[1:])
        row, word = np.cumsum(~meets) - 1, word[~meets]
        joins = np.full(len(symbol), NO_PAIR, np.int32)
        inside = np.flatnonzero(row[:-1] == row[1:])
        joins[inside] = self.ranks(symbol[inside], symbol[inside + 1])
        while len(symbol):
            starts = np.flatnonzero(np.r_[True, row[1:] != row[:-1]])
            lengths = np.diff(np.r_[starts, len(row)])
            lowest = np.minimum.reduceat(joins, starts)
            done = lowest == NO_PAIR
            np.add.at(total, word[row[starts[done]]], lengths[done])
            at = np.flatnonzero((joins == np.repeat(lowest, lengths)) & (joins != NO_PAIR))
            at = self.apart(at, row[at], self.v.calm[joins[at]]) if len(at) else at
            symbol[at] = joins[at]
            stays = np.repeat(~done, lengths)
            stays[at + 1] = False
            place = np.cumsum(stays) - 1
            symbol, row, joins, at = symbol[stays], row[stays], joins[stays], place[at]
            near = np.r_[at, at[at > 0] - 1]
            joins[near] = NO_PAIR
            near = near[near < len(row) - 1]
            joins[near] = np.where(row[near] == row[near + 1], self.ranks(symbol[near], symbol[near + 1]), NO_PAIR)
        return total

    @staticmethod
    def apart(at: np.ndarray, row: np.ndarray, calm: np.ndarray) -> np.ndarray:
        """The places that can be joined in one step: from the left, every second of those that overlap."""
        first = np.r_[True, row[1:] != row[:-1]]
        run = np.r_[True, (at[1:] != at[:-1] + 1) | first[1:]]
        number = np.arange(len(at)) - np.flatnonzero(run)[np.cumsum(run) - 1]
        return at[first | (calm & (number % 2 == 0))]


def count_tokens(docs: DataFrame, model_file: str, limit: int = 4096) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_bytes (UTF-8), n_tokens and over_limit (n_tokens > limit).

    Only doc_id and text are read. A null or empty text has 0 bytes and 0
    tokens; repeated rows are counted each; an empty table gives no rows.
    """
    vocabulary = PieceVocabulary(model_file)

    def start():
        counter = _counter(vocabulary)
        return lambda texts: [[len((t or "").encode()) for t in texts], counter.counts(texts)]

    counted = map_texts(docs.select("doc_id", "text"), ["text"], "n_bytes long, n_tokens long", start, ["doc_id"])
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


_COUNTERS: dict[str, TokenCounter] = {}


def _counter(vocabulary: PieceVocabulary) -> TokenCounter:
    """The worker's counter for a vocabulary, so tasks that share a worker share its pre-tokens."""
    if vocabulary.name not in _COUNTERS:
        _COUNTERS.clear()
        _COUNTERS[vocabulary.name] = TokenCounter(vocabulary)
    return _COUNTERS[vocabulary.name]


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of every document under the 32,000-piece vocabulary."""
    return count_tokens(read_documents(spark, data_dir),
                        os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
