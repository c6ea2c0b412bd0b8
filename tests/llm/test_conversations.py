"""Conversation repair against a plain search over all edits. All chat turns here are made up for the tests."""

import hashlib
import heapq
import random
import re

import pytest

from tripstar.llm import conversations as repair

SCHEMA = "conv_id long, turn long, role string, text string, audit string, cost string"
WHITE = " \t\n\x0b\f\r"


def searched(turns: str) -> tuple[int, str]:
    """Cheapest edits by taking the cheapest unfinished repair again and again, whatever roles it gives so far."""
    heap, done = [(0, "", 0, "")], set()
    while True:
        cost, edits, at, roles = heapq.heappop(heap)
        state = roles if roles in ("", "s") else roles[-1]
        if (at, state) in done:
            continue
        done.add((at, state))
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, edits
        ways = [("I", 3, 0, r) for r in "ua"]
        if at < len(turns):
            turn, extra = turns[at], 3 * turns[at].isupper()
            ways.append(("D", 4, 1, ""))
            if turn != "-":
                ways += [("K", extra, 1, turn.lower()), *(("R", 3 + extra, 1, r) for r in "ua")]
        for edit, more, read, role in ways:
            if re.fullmatch("s?(ua)*u?", roles + role):
                heapq.heappush(heap, (cost + more, edits + edit, at + read, roles + role))


@pytest.mark.parametrize("block", [1, 3, 24])
def test_repairs_are_the_cheapest_and_first(monkeypatch, block):
    monkeypatch.setattr(repair, "TURNS_PER_BLOCK", block)
    rng = random.Random(block)
    for _ in range(400):
        turns = "".join(rng.choices("suaSUAx-X", [1, 4, 4, 1, 1, 1, 1, 1, 1], k=rng.randint(0, 12)))
        assert repair.cheapest_repair(turns) == searched(turns), turns


def test_very_long_conversations_take_time_in_proportion():
    cost, edits = repair.cheapest_repair("ua-Ua" * 20_000)
    assert len(edits) >= 100_000 and cost == repair.cheapest_repair("ua-Ua" * 10_000)[0] * 2


def report_of(rows: list[tuple]) -> tuple:
    """Faults, edits and digest of one conversation's turns (turn, role, text) in plain Python."""
    rows = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    counts, seen, codes = dict.fromkeys(("blank", "duplicate", "truncated"), 0), set(), ""
    for _, role, text in rows:
        code, end = role[:1] if role[:1] in "sua" else "x", text.rstrip(WHITE)
        fault = ("blank" if not end else "duplicate" if (role, text) in seen
                 else "truncated" if end[-1] not in ".!?" else None)
        if fault:
            counts[fault] += 1
            code = code.upper() if fault == "truncated" else "-"
        seen.add((role, text))
        codes += code
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    numbers = {r[0] for r in rows if r[0] is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    cost, audit = searched(codes)
    left, result = iter(rows), []
    for edit in audit:
        _, role, text = next(left) if edit != "I" else (0, "", "")
        if edit in "RI":
            role = "assistant" if result and result[-1][0] == "u" else "user"
        if edit != "D":
            result.append(f"{role}:{text}")
    return gaps, *counts.values(), illegal, cost, audit, hashlib.sha256("\n".join(result).encode()).hexdigest()


def test_reports_match_plain_python_with_odd_turns(spark):
    rng, turns = random.Random(5), {}
    for conv in [None, *range(60)]:
        turns[conv] = [(rng.choice([None, *range(12)]), rng.choice(["user", "assistant", "system", "tool", " "]),
                        rng.choice(["Yes.", "No!", "cut", " ", "", "Why?\n", "a.\x0b", "é" * rng.randint(1, 3000)]))
                       for _ in range(rng.randint(1, 14))]
    rows = [(c, t, None if role == " " else role, None if text == " " else text, "x", "y")
            for c, group in turns.items() for t, role, text in group]
    rng.shuffle(rows)
    docs = spark.createDataFrame(rows, SCHEMA)
    found = {r["conv_id"]: tuple(r)[1:] for r in repair.repair_report(docs).collect()}
    assert found == {c: report_of(group) for c, group in turns.items()}
    assert repair.repair_report(docs.limit(0)).count() == 0


def test_repaired_turns_keep_texts_and_alternate(spark):
    rows = [(1, 0, "system", "Be kind."), (1, 1, "assistant", "Hello."), (1, 2, "user", ""), (2, 5, "user", "Hi.")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = [tuple(r) for r in repair.repaired_turns(turns, repair.plan_repairs(turns)).orderBy("conv_id", "place").collect()]
    assert found == [(1, 1, "system", "Be kind.", "K"), (1, 2, "user", "", "I"), (1, 3, "assistant", "Hello.", "K"),
                     (2, 1, "user", "Hi.", "K"), (2, 2, "assistant", "", "I")]
