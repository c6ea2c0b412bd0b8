"""Removal of repeated passages against a plain comparison of all stretches of words."""

import random
from collections import Counter

import numpy as np
import pytest

from tripstar.llm import passages

DOCS = "doc_id long, text string, _rest string, n_words string, first string"


def plainly_removed(texts, length):
    """Kept text, words and removed words of each text."""
    words = [(t or "").encode().split() for t in texts]
    seen = Counter(tuple(w[i : i + length]) for w in words for i in range(len(w) - length + 1))
    out = []
    for w in words:
        gone = {k for i in range(len(w) - length + 1) if seen[tuple(w[i : i + length])] > 1 for k in range(i, i + length)}
        out.append((b" ".join(x for i, x in enumerate(w) if i not in gone).decode(), len(w), len(gone)))
    return out


def made_up(rng: random.Random, words: int, letters: str) -> str:
    return " ".join(rng.choices(letters, k=words))


@pytest.mark.parametrize("length", [35, 14, 5])
def test_repeats_match_a_plain_search(spark, length):
    rng = random.Random(length)
    letters = "abcdefghijklmnopqrstuvwxyzéß漢"
    common = [made_up(rng, rng.randint(length - 2, 4 * length), letters) for _ in range(8)]
    texts = [None, "", " \n", "a", "A a" * 50, "a " * 300, "a b " * 200]
    for _ in range(120):
        parts = [rng.choice([made_up(rng, rng.randint(0, 60), letters), rng.choice(common)]) for _ in range(rng.randint(1, 6))]
        texts.append(rng.choice([" ", "\n", "\t "]).join(parts))
    for text in rng.choices(texts[7:], k=30):  # near copies
        words = text.split()
        words[rng.randrange(len(words)) if words else 0 :][:1] = ["x"]
        texts += [" ".join(words), text]
    table = spark.createDataFrame([(i, t, f"r{i}", "n", "f") for i, t in enumerate(texts)], DOCS).repartition(6)
    found = passages.remove_repeats(table, length).collect()
    want = plainly_removed(texts, length)
    assert {r["doc_id"]: (r["text"], r["n_words"], r["n_removed"]) for r in found} == dict(enumerate(want))
    assert all(r["_rest"] == f"r{r['doc_id']}" and r["first"] == "f" for r in found)


def test_edges_of_repeats_with_different_surroundings(spark):
    rng = random.Random(2)
    passage = [f"p{i}" for i in range(60)]
    texts = [" ".join([*(f"{k}b{i}" for i in range(rng.randint(0, 40))), *passage[rng.randint(0, 20) : rng.randint(40, 60)],
                       *(f"{k}e{i}" for i in range(rng.randint(0, 40)))]) for k in range(60)]
    table = spark.createDataFrame([(i, t, "", "", "") for i, t in enumerate(texts)], DOCS)
    found = {r["doc_id"]: (r["text"], r["n_words"], r["n_removed"]) for r in passages.remove_repeats(table).collect()}
    assert found == dict(enumerate(plainly_removed(texts, 35)))


def test_repeated_rows_and_empty_tables(spark):
    text = " ".join(f"w{i}" for i in range(50))
    rows = [(None, text), (1, "own " + text[3:]), (2, "z" * 100_000), (3, "solo " * 34), (4, "q " + " ".join(f"v{i}" for i in range(40)))]
    table = spark.createDataFrame([(*r, "", "", "") for r in [*rows, rows[4]]], DOCS)
    found = sorted(((r["doc_id"] or 0, r["n_words"], r["n_removed"]) for r in passages.remove_repeats(table).collect()))
    assert found == [(0, 50, 49), (1, 50, 49), (2, 1, 0), (3, 34, 0), (4, 41, 41), (4, 41, 41)]
    assert passages.remove_repeats(table.limit(0)).count() == 0


def test_run_hashes_depend_on_words_alone():
    words = np.random.default_rng(1).integers(0, 4, 400).astype(np.uint64)
    for size in (1, 2, 5, 12, 35):
        hashes = passages.run_hashes(words, size)
        runs = [tuple(words[i : i + size]) for i in range(len(words) - size + 1)]
        assert len(set(hashes.tolist())) == len(set(runs)) and len(hashes) == len(runs)
        assert len(set(zip(runs, hashes.tolist()))) == len(set(runs))
