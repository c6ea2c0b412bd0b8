"""Find credentials in texts with regular expressions behind a trigram index.

From each rule's expression a Boolean query over trigrams is derived that every
match must satisfy. The index lists, for each trigram that any rule asks for,
the documents that contain it. Intersecting these lists leaves few candidates,
and only they meet the expression. Rules without mandatory trigrams are matched
against every text. All of it runs as DataFrame operations.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstar.llm.text import read_documents, stored


@dataclass(frozen=True)
class Rule:
    """A kind of secret: matches of ``pattern`` whose group ``group`` has at least ``shortest`` characters."""

    kind: str
    pattern: str
    group: int
    shortest: int


# Base rules first, then formats that issuers of credentials document.
RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    Rule("access", r"AKIA[A-Z0-9]{12,}", 0, 16),
    Rule("hex", r"[0-9a-f]{32,}", 0, 32),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----", 0, 1),
    Rule("repository_token", r"(ghp|gho|ghu|ghs|ghr)_[A-Za-z0-9]+", 0, 40),
    Rule("chat_token", r"xox[abprs]-[A-Za-z0-9-]+", 0, 15),
    Rule("maps_key", r"AIza[0-9A-Za-z_-]+", 0, 39),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", 0, 30),
)
BASE = 3
MOST_STRINGS = 64

Query = list[list[frozenset[str]]]  # all of: any of: all of these trigrams


def trigram_query(pattern: str) -> Query:
    """Trigrams, in lower case, that any match of a regular expression must contain.

    The answer reads "all of (any of (all of these trigrams))". Literals,
    alternatives, groups, optional and repeated parts are understood; whatever
    else an expression has only ends a literal. An empty answer asks for nothing.
    """
    query: Query = []

    def flush(strings: set[str]) -> None:
        if strings and all(len(s) > 2 for s in strings):
            ways = {frozenset(s[i : i + 3] for i in range(len(s) - 2)) for s in strings}
            query.append(sorted((w for w in ways if not any(o < w for o in ways)), key=sorted))

    strings = {""}
    for part in _parts(re.sub(r"^\(\?i\)", "", pattern)):
        joined = {a + b for a, b in product(strings, part)} if part else set()
        if part is None or len(joined) > MOST_STRINGS:
            flush(strings)
            strings = {""} if part is None else set(part)
        else:
            strings = joined
    flush(strings)
    return query


ATOM = re.compile(r"\((?P<group>[^()]*)\)|\[(?:\\.|[^\]\\])+\]|\\x(?P<hex>[0-9a-fA-F]{2})|\\(?P<escaped>\W)|\\.|(?P<char>.)")
REPEAT = re.compile(r"[*+?]|\{\d+(,\d*)?\}")


def _parts(pattern: str) -> list[set[str] | None]:
    """For each part of a sequence the few strings it can be, or None if they are many."""
    found: list[set[str] | None] = []
    at = 0
    while at < len(pattern):
        atom = ATOM.match(pattern, at)
        at = atom.end()
        if atom["group"] is not None:
            ways = [_parts(way) for way in atom["group"].removeprefix("?:").split("|")]
            part = ({"".join(s) for way in ways for s in product(*way)}
                    if all(p is not None for way in ways for p in way) else None)
        elif atom["hex"]:
            part = {chr(int(atom["hex"], 16)).lower()}
        else:
            literal = atom["escaped"] or atom["char"]
            part = {literal.lower()} if literal and literal not in ("." if atom["char"] else "") + "^$" else None
        repeat = REPEAT.match(pattern, at)
        if repeat:
            at = repeat.end()
            part = part | {""} if part and repeat[0] == "?" else None
        found.append(part)
    return found


def trigram_postings(docs: DataFrame, trigrams: list[str]) -> DataFrame:
    """The index's lists for these trigrams: trigram, _row (a hash of doc_id and text); letter case is ignored."""
    lower = F.lower("text")
    present = F.filter(F.array(*(F.when(F.contains("low", F.lit(t)), F.lit(t)) for t in trigrams)), F.isnotnull)
    return docs.select("_row", lower.alias("low")).select("_row", F.explode(present).alias("trigram")).distinct()


def candidates(postings: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """Rows that satisfy some rule's trigram query: _row, _rules (the kinds)."""
    held = postings.groupBy("_row").agg(F.collect_set("trigram").alias("held"))

    def satisfied(rule: Rule) -> Column:
        met = F.lit(True)
        for ways in trigram_query(rule.pattern):
            some = F.lit(False)
            for way in ways:
                some |= F.size(F.array_except(F.array(*map(F.lit, sorted(way))), "held")) == 0
            met &= some
        return met

    kinds = F.filter(F.array(*(F.when(satisfied(r), F.lit(r.kind)) for r in rules)), F.isnotnull)
    return held.select("_row", kinds.alias("_rules")).where(F.size("_rules") > 0)


def spans(text: Column, rule: Rule, order: int) -> Column:
    """All matches of a rule as structs start, order, kind, end, in code points; end is exclusive.

    The texts between the matches give their places. Matches that are too
    short are dropped after matching, so they still use up their characters.
    """
    whole = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))
    tested = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group)) if rule.group else whole
    between = F.split(text, rule.pattern, -1)
    both = F.arrays_zip(whole.alias("whole"), tested.alias("tested"), F.slice(between, 1, F.size(whole)).alias("gap"))
    none = F.array().cast("array<struct<start:bigint,order:int,kind:string,end:bigint>>")
    walked = F.aggregate(
        both, F.struct(F.lit(0).cast("long").alias("at"), none.alias("found")),
        lambda state, m: F.struct(
            (state.at + F.length(m.gap) + F.length(m.whole)).cast("long").alias("at"),
            F.when(F.length(m.tested) >= rule.shortest, F.concat(state.found, F.array(F.struct(
                (state.at + F.length(m.gap)).cast("long").alias("start"), F.lit(order).alias("order"),
                F.lit(rule.kind).alias("kind"),
                (state.at + F.length(m.gap) + F.length(m.whole)).cast("long").alias("end")))))
            .otherwise(state.found).alias("found")), lambda state: state.found)
    return F.when(F.regexp_like(text, F.lit(rule.pattern)), walked).otherwise(none)


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Per row of ``docs``: doc_id and found, an array of (start, order, kind, end) by start, then rule.

    Only doc_id and text are read. A null or empty text has no secrets; repeated
    rows are searched each. Spans of different kinds may overlap.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"),
                       F.xxhash64("doc_id", "text").alias("_row"))
    indexed = tuple(r for r in rules if trigram_query(r.pattern))
    trigrams = sorted({t for r in indexed for ways in trigram_query(r.pattern) for way in ways for t in way})
    picked = (candidates(stored(trigram_postings(docs, trigrams), "trigram-postings"), indexed) if indexed
              else docs.sparkSession.createDataFrame([], "_row long, _rules array<string>"))
    none = F.array().cast("array<struct<start:bigint,order:int,kind:string,end:bigint>>")
    found = [F.when(F.array_contains("_rules", r.kind), spans(F.col("text"), r, i)).otherwise(none)
             if r in indexed else spans(F.col("text"), r, i) for i, r in enumerate(rules)]
    return docs.join(picked, "_row", "left").select("doc_id", F.sort_array(F.concat(*found)).alias("found"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts and a digest of the base kinds, and all spans."""
    def listed(found: Column) -> Column:
        return F.array_join(F.transform(found, lambda s: F.concat_ws(
            ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    found = find_secrets(read_documents(spark, data_dir))
    counts = [count(r.kind) for r in RULES[:BASE]]
    base = F.filter("found", lambda s: s["order"] < BASE)
    return found.select("doc_id", *counts, F.sha2(listed(base), 256).alias("base_sha256"),
                        listed(F.col("found")).alias("spans"))
