"""Finding credentials in texts with the help of a trigram index.

From each rule's expression follow the three-letter runs that every match must
hold, as alternatives of runs that occur together.  An index lists for each
such run the texts that hold it.  Intersecting these lists leaves few
candidates, and only those are searched with the expression itself.  A rule
without any certain run is searched in all texts.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MARK, _INNER = "\x01", "\x02"
SPANS_IN_BLOCK = 256


@dataclass(frozen=True)
class Rule:
    """A match is `head` followed by `value`; it counts if the value has `least` characters or more."""

    kind: str
    head: str
    value: str
    least: int = 1


BASE_RULES = (
    Rule("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?""", r"[A-Za-z0-9+/_.=-]+", 6),
    Rule("access", "AKIA", "[A-Z0-9]+", 16),
    Rule("hex", "", "[0-9a-f]{24,}", 24),
)
MORE_RULES = (
    Rule("private_key", "-----BEGIN ", "[A-Z ]*PRIVATE KEY-----"),
    Rule("source_host", "gh[pousr]_", "[A-Za-z0-9]+", 36),
    Rule("chat_app", "xox[abprs]-", "[A-Za-z0-9-]+", 10),
    Rule("payment", "sk_live_", "[A-Za-z0-9]+", 16),
    Rule("web_token", "eyJ[A-Za-z0-9_-]+[.]eyJ", "[A-Za-z0-9_.-]+", 16),
)


def required_trigrams(pattern: str) -> list[set[str]] | None:
    """Alternatives of lower-case trigrams, one of which every match holds in full; None if nothing is certain."""
    texts = _sequence(re._parser.parse(pattern))
    found = [{run[k : k + 3] for run in text.lower().split("\0") for k in range(len(run) - 2)} for text in texts]
    return [a for k, a in enumerate(found) if a not in found[:k] and not any(b < a for b in found)] if all(found) else None


def _literals(kind: str, value) -> list[str]:
    """What one part of a parsed expression can match; \\0 stands for anything."""
    if kind == "LITERAL":
        return [chr(value)]
    if kind == "SUBPATTERN":
        return _sequence(value[-1])
    if kind == "BRANCH":
        return [text for branch in value[1] for text in _sequence(branch)]
    if kind == "MAX_REPEAT" and value[:2] == (0, 1):
        return ["", *_sequence(value[2])]
    if kind == "IN" and len(value) <= 5 and all(str(k) == "LITERAL" for k, _ in value):
        return [chr(v) for _, v in value]
    return ["\0"]


def _sequence(parts) -> list[str]:
    texts = [""]
    for kind, value in parts:
        texts = [a + b for a in texts for b in _literals(str(kind), value)]
    return texts


def _text_key(docs: DataFrame) -> list[Column]:
    return [F.xxhash64(docs["text"]).alias("key_a"), F.hash(docs["text"]).alias("key_b")]


def find_candidates(docs: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """Return (key_a, key_b, kinds): which rules each text may match, by its trigrams."""
    clauses = [
        (rule.kind, number, sorted(clause))
        for rule in rules
        for number, clause in enumerate(required_trigrams(rule.head + rule.value) or [])
    ]
    wanted = F.array(*(F.lit(t) for t in sorted({t for _, _, clause in clauses for t in clause})))
    lowered = docs.where("text is not null").select(*_text_key(docs), F.lower("text").alias("lowered"))
    index = lowered.select("key_a", "key_b", F.explode(F.filter(wanted, lambda t: F.contains("lowered", t))).alias("trigram"))
    # Every trigram has its bit in each clause that needs it; a text that fills a clause is a candidate.
    needs = docs.sparkSession.createDataFrame(
        [(t, kind, number, 1 << bit, (1 << len(clause)) - 1) for kind, number, clause in clauses for bit, t in enumerate(clause)],
        "trigram string, kind string, clause int, bit long, full long",
    )
    filled = index.join(F.broadcast(needs), "trigram").groupBy("key_a", "key_b", "kind", "clause", "full").agg(F.bit_or("bit").alias("bits"))
    return filled.where("bits = full").groupBy("key_a", "key_b").agg(F.collect_set("kind").alias("kinds"))


def rule_spans(text: Column, rule: Rule) -> Column:
    """All spans (start, end) of a rule's matches in code points, leftmost first, without overlap."""
    plain = F.translate(text, _MARK + _INNER, "\x03\x03")
    marked = F.regexp_replace(plain, f"({rule.head})({rule.value})", f"{_MARK}$1{_INNER}$2{_MARK}")

    none = F.array().cast("array<struct<start:int,end:int>>")

    def step(done: Column, part: Column) -> Column:
        end = done["at"] + F.length(part) - F.when(done["inside"], 1).otherwise(0)
        counts = done["inside"] & (F.length(F.substring_index(part, _INNER, -1)) >= rule.least)
        # Adding to an array copies it, so full ones are set aside.
        full = F.size(done["spans"]) >= SPANS_IN_BLOCK
        blocks = F.when(full, F.concat(done["blocks"], F.array(done["spans"]))).otherwise(done["blocks"])
        spans = F.when(full, none).otherwise(done["spans"])
        spans = F.when(counts, F.concat(spans, F.array(F.struct(done["at"].alias("start"), end.alias("end"))))).otherwise(spans)
        return F.struct(end.alias("at"), (~done["inside"]).alias("inside"), spans.alias("spans"), blocks.alias("blocks"))

    no_blocks = F.array().cast("array<array<struct<start:int,end:int>>>").alias("blocks")
    begin = F.struct(F.lit(0).alias("at"), F.lit(False).alias("inside"), none.alias("spans"), no_blocks)
    return F.aggregate(F.split(marked, _MARK), begin, step, lambda done: F.flatten(F.concat(done["blocks"], F.array(done["spans"]))))


def _named_spans(spans: Column, rank: int, kind: str) -> Column:
    return F.transform(spans, lambda s: F.struct(s["start"], F.lit(rank).alias("rank"), s["end"], F.lit(kind).alias("kind")))


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = BASE_RULES + MORE_RULES) -> DataFrame:
    """Return doc_id and `spans` (start, rank, end, kind) of every row, by start, then by the rules' order.

    A null or empty text has no spans.  Repeated rows are searched alike.
    """
    docs = docs.select("doc_id", "text")
    candidates = find_candidates(docs, rules)
    key_a, key_b = _text_key(docs)
    joined = docs.join(candidates, (key_a == candidates["key_a"]) & (key_b == candidates["key_b"]), "left")
    none = F.array().cast("array<struct<start:int,rank:int,end:int,kind:string>>")
    found = []
    for rank, rule in enumerate(rules):
        spans = _named_spans(rule_spans(docs["text"], rule), rank, rule.kind)
        possible = F.array_contains("kinds", rule.kind) if required_trigrams(rule.head + rule.value) else docs["text"].rlike(rule.head + rule.value)
        found.append(F.when(possible, spans).otherwise(none))
    return joined.select(docs["doc_id"], F.array_sort(F.concat(*found)).alias("spans"))
