"""Ranked word search against a plain computation of every score."""

import math
import random
import re

from tripstar.llm import search

WORD = re.compile("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
DOCS = "doc_id long, text string, item_id string, score string, rank string"
CAPITALS = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words(text):
    return WORD.findall((text or "").translate(CAPITALS))


def best_of_all(docs, items, most):
    """Item id to its documents as (rank, doc_id, score)."""
    held = [(i, words(t)) for i, t in docs]
    documents, total = sum(bool(w) for _, w in held), sum(len(w) for _, w in held)
    ranked = {}
    for item, text in items:
        scores = []
        for doc, found in held:
            length = 100 - 25 + (25 * len(found) * documents) // max(total, 1)
            score = 0
            for term in words(text):
                df, tf = sum(term in w for _, w in held), found.count(term)
                weight = math.floor(1000 * math.log((2 * documents + 2) / (2 * df + 1)))
                score += weight * ((1000000000 * tf) // (1000 * tf + 12 * length))
            scores.append((-score, doc))
        scores.sort()
        ranked[item] = [(k + 1, doc, -s) for k, (s, doc) in enumerate(scores[:most]) if s]
    return ranked


def test_ranks_match_all_scores(spark, monkeypatch):
    rng = random.Random(9)
    some = ["the", "THE", "tree", "trees", "é", "É", "x1", "1", "漢字", "of", "ou", "\x85a", "zebra"]
    docs = [(i, "".join(rng.choice(some) + rng.choice([" ", "\n", "--", "_", ".", "\x00"]) for _ in range(rng.randint(0, 60))))
            for i in range(150)]
    docs += [(200, None), (201, ""), (202, " .. "), (203, "zebra " * 9000), (204, docs[3][1]), (205, docs[3][1])]
    items = [(1, "The tree, the Tree!"), (2, "zebra é"), (3, ""), (4, None), (5, "unseen"), (6, "ou 漢字 x1 \x85A"), (7, "tre hetre")]
    table = spark.createDataFrame([(*d, "a", "b", "c") for d in docs], DOCS).repartition(5)
    asked = spark.createDataFrame(items, "item_id long, text string")
    want = best_of_all(docs, items, 20)
    for per_scan in (2000, 3):
        monkeypatch.setattr(search, "ITEMS_PER_SCAN", per_scan)
        found = {}
        for r in search.rank_documents(table, asked).orderBy("item_id", "rank").collect():
            found.setdefault(r["item_id"], []).append((r["rank"], r["doc_id"], r["score"]))
        assert found == {i: rows for i, rows in want.items() if rows}


def test_empty_tables_and_repeated_rows(spark):
    docs = spark.createDataFrame([(None, "a b", "", "", ""), (7, "a b", "", "", ""), (7, "a b", "", "", ""), (8, "c", "", "", "")], DOCS)
    items = spark.createDataFrame([(1, "a"), (1, "a")], "item_id long, text string")
    found = search.rank_documents(docs, items).orderBy("rank").collect()
    assert [(r["rank"], r["doc_id"]) for r in found] == [(1, None), (2, 7), (3, 7)]
    assert search.rank_documents(docs.limit(0), items).count() == search.rank_documents(docs, items.limit(0)).count() == 0
