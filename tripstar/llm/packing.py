"""Pack documents into training sequences of a fixed number of tokens, using as few as possible.

How full sequences get depends on the lengths of the pieces alone, and there
are at most ``max_tokens`` different lengths. So Spark counts the pieces of
each length, bin completion plans the sequences over these counts, and every
piece takes the place that belongs to its number within its length. The plan
is as small for a petabyte as for a megabyte.
"""

from __future__ import annotations

import os
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripstar.llm.text import kept_helper, map_texts, read_documents, stored

ROWS_PER_GROUP = 50_000

MARKS = ".,;:!?"

# Characters that the tokenizer treats alike alone and in context, so that words can be encoded one by one.
OTHER_CHARACTERS = regex.compile(r"[^\t\n\r\x20-\x7E¡-ɏ‐-‧]|<\|")


class _Places(dict):
    """A number for every word, given in the order in which words are first asked for."""

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self)
        return number


class WordEncoder:
    """Token ids of whole texts from the ids of their words.

    The first ``most_words`` different words stay known, which soon are the
    frequent ones; later ones are forgotten after their batch.
    """

    def __init__(self, definition: str, end_id: int, most_words: int = 300_000):
        # Spark already uses every core; threads inside a task would only compete.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer, normalizers, pre_tokenizers

        self.tokenizer, self.end_id, self.most_words = Tokenizer.from_str(definition), end_id, most_words
        # Words of lower-case letters need no normalising and no splitting but at blanks, so many go through at once.
        self.letters = Tokenizer.from_str(definition)
        self.letters.normalizer = normalizers.Sequence([])
        self.letters.pre_tokenizer = pre_tokenizers.Sequence([
            pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self.places = _Places()
        self.starts = self.sizes = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def learn(self) -> None:
        """Encode the words that have a place but no ids; a word with a mark behind it is put together from both."""
        known = len(self.sizes)
        new = list(islice(reversed(self.places), len(self.places) - known))[::-1]
        marked = [w for w in new if w[-1] in MARKS and w[:-1].isalpha()]
        parts = np.array([(self.places[w[:-1]], self.places[w[-1]]) for w in marked], np.int64).reshape(-1, 2)
        new += islice(reversed(self.places), len(self.places) - known - len(new))  # their order doesn't matter from here on
        letters = list(filter(str.isalpha, new))
        others = list(set(new).difference(letters, marked))

        ids = np.array(self.letters.encode_batch_fast([" ".join(letters)], add_special_tokens=False)[0].ids, np.uint32)
        ends = np.flatnonzero(self.ends_word[ids]) + 1
        found = [x.ids for x in self.tokenizer.encode_batch_fast(others, add_special_tokens=False)]
        sizes = np.concatenate([np.diff(ends, prepend=0), np.fromiter(map(len, found), np.int64, len(found))])
        self._add([*letters, *others], sizes, np.concatenate([ids, np.fromiter(chain.from_iterable(found), np.uint32)]))
        self._add(marked, self.sizes[parts].sum(axis=1), self.joined(parts.ravel()))

    def _add(self, words: list[str], sizes: np.ndarray, ids: np.ndarray) -> None:
        at = np.fromiter(map(self.places.__getitem__, words), np.int64, len(words))
        more = len(self.places) - len(self.sizes)
        self.starts, self.sizes = (np.append(x, np.zeros(more, np.int64)) for x in (self.starts, self.sizes))
        self.starts[at], self.sizes[at] = len(self.ids) + np.cumsum(sizes) - sizes, sizes
        self.ids = np.concatenate([self.ids, ids])

    def joined(self, at: np.ndarray) -> np.ndarray:
        """The ids of the words at these places, one after the other."""
        sizes = self.sizes[at]
        ends = np.cumsum(sizes)
        return self.ids[np.repeat(self.starts[at] - ends + sizes, sizes) + np.arange(ends[-1] if len(at) else 0)]

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Each text's ids and the end id, as little-endian unsigned 32-bit numbers."""
        known, used = len(self.sizes), len(self.ids)
        places = []
        for text in texts:
            words = None if OTHER_CHARACTERS.search(text or "") else (text or "").lower().split()
            places.append(None if words is None else np.fromiter(map(self.places.__getitem__, words), np.int64, len(words)))
        if len(self.places) > known:
            self.learn()
        out = []
        for text, at in zip(texts, places, strict=True):
            ids = self.joined(at) if at is not None else np.array(
                self.tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)
            out.append(np.append(ids, np.uint32(self.end_id)).astype("<u4").tobytes())
        if len(self.sizes) > self.most_words and known:
            for word in list(islice(reversed(self.places), len(self.places) - known)):
                del self.places[word]
            self.starts, self.sizes, self.ids = self.starts[:known], self.sizes[:known], self.ids[:used]
        return out


def cut_documents(docs: DataFrame, tokenizer_file: str, max_tokens: int = 2048, end_id: int = 0) -> DataFrame:
    """Token pieces of documents: doc_id, piece, start, length and tokens (unsigned 32-bit little-endian).

    Every document ends with ``end_id``, so a null or empty text is one piece
    of one token. Only documents beyond ``max_tokens`` are cut, into pieces of
    that length and a shorter last one. Repeated rows give repeated pieces.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()

    def start():
        encoder = kept_helper((WordEncoder, hash(definition), end_id), lambda: WordEncoder(definition, end_id))
        return lambda texts: [encoder.encode(texts)]

    whole = map_texts(docs.select("doc_id", "text"), ["text"], "ids binary", start, ["doc_id"])
    size = (F.octet_length("ids") / 4).cast("long")
    pieces = whole.select("doc_id", "ids", size.alias("size"), F.explode(
        F.sequence(F.lit(0), ((size - 1) / max_tokens).cast("int"))).alias("piece"))
    begin = F.col("piece").cast("long") * max_tokens
    return pieces.select("doc_id", "piece", begin.alias("start"), F.least(F.lit(max_tokens), F.col("size") - begin)
                         .cast("long").alias("length"), F.substring("ids", (begin * 4 + 1).cast("int"),
                                                                    F.lit(max_tokens * 4)).alias("tokens"))


@dataclass(frozen=True)
class Filling:
    """Lengths that share a sequence, largest first, and how many sequences are filled so."""

    lengths: tuple[int, ...]
    times: int


def fillings(counts: np.ndarray, room: int) -> Iterator[tuple[int, ...]]:
    """All ways to fill ``room`` from lengths with these counts, least waste first, then longest pieces first.

    They are made one at a time, when asked for. A set of sums is one integer,
    whose bit s says that s can be reached, so no step leads into a dead end.
    """
    lengths = np.flatnonzero(counts[: room + 1]).tolist()
    numbers = [int(counts[x]) for x in lengths]
    sums, inside = [1], (1 << room + 1) - 1  # sums[i]: what the i shortest lengths can add up to
    for length, number in zip(lengths, numbers, strict=True):
        reached, left, step = sums[-1], min(number, room // length), 1
        while left:
            step = min(step, left)
            reached |= reached << length * step & inside
            left, step = left - step, 2 * step
        sums.append(reached)

    def made(total: int, i: int) -> Iterator[tuple[int, ...]]:
        if not total:
            yield ()
        for j in range(min(i, bisect_right(lengths, total)) - 1, -1, -1):
            if not sums[j + 1] >> total & 1:
                break
            for times in range(min(numbers[j], total // lengths[j]), 0, -1):
                rest = total - times * lengths[j]
                if sums[j] >> rest & 1:
                    yield from ((lengths[j],) * times + way for way in made(rest, j))

    for total in range(room, -1, -1):
        if sums[-1] >> total & 1:
            yield from made(total, len(lengths))


def is_dominated(way: tuple[int, ...], counts: np.ndarray, room: int) -> bool:
    """Whether a piece left out could take the place of some pieces in ``way`` that are no longer than it together.

    The pieces put out then fit wherever that piece would have gone, so the
    other way is never worse. Two pieces of one length are no such exchange.
    """
    one, more = 0, 0  # sums of single pieces and of several
    for length in way:
        more |= (more | one) << length
        one |= 1 << length
    waste, used = room - sum(way), Counter(way)
    every = 1 | one | more
    return any(more >> x & 1 or every >> max(x - waste, 0) & (1 << min(waste, x)) - 1
               for x in np.flatnonzero(counts[: room + 1]).tolist() if counts[x] > used[x])


def least_sequences(counts: np.ndarray) -> int:
    """Sequences that no plan can do without.

    Pieces over half a sequence never share one. For each k, those that leave
    less than k have no room for the pieces of k and more; these need
    sequences of their own as far as the other long pieces leave no room.
    """
    size = len(counts) - 1
    half, k = size // 2, np.arange(size // 2 + 1)
    number, tokens = np.cumsum(counts), np.cumsum(counts * np.arange(size + 1))
    spare = (number[size - k] - number[half]) * size - (tokens[size - k] - tokens[half])
    short = tokens[half] - np.append(0, tokens)[k]
    return int(number[-1] - number[half] + max(0, (-((spare - short) // size)).max()))


@dataclass
class _Level:
    """One choice of the search: what goes around the largest length left, and how often."""

    largest: int
    beside: np.ndarray
    ways: Iterator[tuple[int, ...]]
    tried: tuple[int, ...] | None
    waste: int
    filling: tuple[int, ...] = ()
    times: int = 0


def plan_sequences(lengths: dict[int, int], max_tokens: int, most_steps: int = 20_000) -> list[Filling]:
    """Bin completion: fill up around the largest length left, look back while waste allows a better plan.

    The first descent takes the best fit each time and gives the first
    incumbent. Looking back tries every other undominated filling, and each as
    often as possible or less often, while the waste so far still allows fewer
    sequences than the incumbent has. The plan is the best there is if the
    search runs out or reaches the least number possible. The problem is
    NP-hard, so after ``most_steps`` fillings the incumbent is taken as it is.
    """
    counts = np.zeros(max_tokens + 1, np.int64)
    for length, times in lengths.items():
        counts[length] = times
    total, least = int((counts * np.arange(max_tokens + 1)).sum()), least_sequences(counts)
    best: list[Filling] = []
    most, steps, waste = None, 0, 0
    levels: list[_Level] = []

    def use(level: _Level, times: int) -> None:
        for x in level.filling:
            counts[x] -= times

    while True:
        left = np.flatnonzero(counts)
        if len(left):
            largest, beside = int(left[-1]), counts.copy()
            beside[largest] -= 1
            # The same filling once more is the same as using it more often on the level before.
            tried = levels[-1].filling if levels and levels[-1].largest == largest else None
            levels.append(_Level(largest, beside, fillings(beside, max_tokens - largest), tried, waste))
        else:
            best = [Filling(level.filling, level.times) for level in levels]
            most = sum(f.times for f in best)
        while levels:
            if most is not None and (most <= least or steps >= most_steps):
                return best
            level, steps = levels[-1], steps + 1
            use(level, -level.times)
            if level.times > 1:
                level.times -= 1
            else:
                level.times, way = 0, next(level.ways, None)
                if way is not None:
                    level.filling = (level.largest, *way)
                    if level.filling == level.tried or is_dominated(way, level.beside, max_tokens - level.largest):
                        continue
                    level.times = min(int(counts[x]) // n for x, n in Counter(level.filling).items())
            lost = max_tokens - sum(level.filling)
            if most is not None and level.times:
                room = (most - 1) * max_tokens - total - level.waste
                level.times = 0 if room < 0 else min(level.times, room // lost) if lost else level.times
            if level.times:
                use(level, level.times)
                waste = level.waste + level.times * lost
                break
            levels.pop()
        else:
            return best


def pack(pieces: DataFrame, max_tokens: int = 2048) -> DataFrame:
    """``pieces`` with the sequence each belongs to and its offset there: sequence_id, offset.

    ``pieces`` has doc_id, piece, start and length, and any other columns,
    which are kept unless they have the new names. Offsets run without gaps.
    It should come from files: it is read twice. Pieces that agree in all
    columns used for the order may swap places. An empty table stays empty.
    """
    spark = pieces.sparkSession
    kept = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    lengths = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    # Each filling uses up a length or was a choice of the bounded search: the plan's size doesn't depend on the data.
    slots, sequence, used = [], 0, Counter()
    for filling in plan_sequences(lengths, max_tokens):
        offset = 0
        for length in filling.lengths:
            slots.append((length, used[length], used[length] + filling.times, sequence - used[length], offset))
            used[length] += filling.times
            offset += length
        sequence += filling.times
    names = ["length", "_from", "_to", "_shift", "offset"]
    plan = spark.createDataFrame(pa.Table.from_pylist(
        [dict(zip(names, slot)) for slot in slots], pa.schema([(name, pa.int64()) for name in names])))

    # Number the pieces of each length: within groups of bounded size, then with the sizes of the groups before.
    groups = 1 + sum(lengths.values()) // ROWS_PER_GROUP
    dealt = pieces.select(*kept, F.pmod(F.xxhash64("doc_id", "piece", "start"), F.lit(groups)).alias("_group"))
    before = (dealt.groupBy("length", "_group").agg(F.count(F.lit(1)).alias("_n"))
              .withColumn("_before", F.sum("_n").over(Window.partitionBy("length").orderBy("_group")) - F.col("_n"))
              .drop("_n"))
    order = [c for c in ("doc_id", "piece", "start", "ids_crc32") if c in kept]
    numbered = dealt.withColumn("_number", F.row_number().over(
        Window.partitionBy("length", "_group").orderBy(*order)) - 1).join(before, ["length", "_group"])
    number = F.col("_number") + F.col("_before")
    placed = numbered.withColumn("_number", number).join(F.broadcast(plan), "length").where(
        "_number >= _from AND _number < _to")
    return placed.select(*kept, (F.col("_number") + F.col("_shift")).alias("sequence_id"), "offset")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 2,048 tokens, with a checksum for each piece's tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = cut_documents(read_documents(spark, data_dir), tokenizer).withColumn("ids_crc32", F.crc32("tokens"))
    return pack(stored(pieces.drop("tokens"), "token-pieces")).select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
