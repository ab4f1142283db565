"""Finding personal identifiers: known formats, and others that appear where those do.

E-mail and IP addresses, card and phone numbers have formats of their own.
Each such entity found is a seed.  The two words before it are a lexical
pattern; other identifier-like strings after the same words are candidates.
Spark scores patterns and candidates in turn: a pattern by how many of its
distinct strings are believed, a string by its patterns.  Strings that follow
trusted patterns are reported too.
"""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultline.llm.scratch import Scratch

KINDS = ("email", "ip", "card", "phone")
LEARNT = "context"

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
# A run of digits that fails from its start fails from inside too, so only starts are tried.
_IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_CANDIDATE = re.compile(r"[A-Za-z0-9@._+-]{6,}")
_DIGIT = re.compile(r"[0-9]")
_WORD = re.compile(r"[^\W\d_]+")


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def passes_luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    done, at = 0, text.find("@")
    while at >= 0:
        before = text[done:at]
        start = done + len(before.rstrip(_LOCAL))
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
        done = domain.end() if domain else at + 1
        at = text.find("@", done)


def known_entities(text: str) -> list[tuple[int, int, int]]:
    """Return (kind number, start, end) of all entities with a known format, by kind and start."""
    found = [(0, a, b) for a, b in _emails(text)]
    found += [(1, *m.span()) for m in _IP.finditer(text) if all(len(p) <= 3 and int(p or 0) <= 255 for p in (part.lstrip("0") for part in m[0].split(".")))]
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 13 and 13 <= len(digits := _digits(m[0])) <= 19 and passes_luhn(digits):
            found.append((2, *m.span()))
    if "+" in text:
        found += [(3, *m.span()) for m in _PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    return found


def _identifier_like(text: str, taken: list[tuple[int, int]]) -> Iterator[tuple[int, int]]:
    """Strings of 6 to 64 letters, digits and marks with a digit in them, none of which touches a taken span."""
    next_taken, reached = 0, 0
    for m in _CANDIDATE.finditer(text):
        start, end = m.start(), m.start() + len(m[0].rstrip("@._+-"))
        if not 6 <= end - start <= 64 or not _DIGIT.search(text, start, end - 1):
            continue
        while next_taken < len(taken) and taken[next_taken][0] < end:
            reached = max(reached, taken[next_taken][1])
            next_taken += 1
        if reached <= start:
            yield start, end


def _contexts(text: str, starts: list[int]) -> Iterator[str | None]:
    """The two words before each of the rising places, in lower case; None where there are fewer."""
    words = _WORD.finditer(text)
    following = next(words, None)
    last: deque[str] = deque(maxlen=2)
    for start in starts:
        while following and following.end() <= start:
            last.append(following[0].lower())
            following = next(words, None)
        yield " ".join(last) if len(last) == 2 else None


def _scan(text: str) -> tuple[list[dict], list[dict]]:
    entities = known_entities(text)
    taken = sorted((a, b) for _, a, b in entities)
    places = sorted([(a, b, True) for a, b in taken] + [(a, b, False) for a, b in _identifier_like(text, taken)])
    contexts = _contexts(text, [a for a, _, _ in places])
    strings = [{"start": a, "end": b, "context": c, "value": text[a:b], "seed": seed} for (a, b, seed), c in zip(places, contexts) if c]
    return [{"kind": k, "start": a, "end": b} for k, a, b in entities], strings


def scan_texts(docs: DataFrame) -> DataFrame:
    """Return doc_id, `entities` (kind, start, end) and `strings`: identifier-like strings with the words before them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_scan(t) for t in batch.column(1).to_pylist()]
            columns = [batch.column(0), *(pa.array(part, kind) for part, kind in zip(zip(*found), kinds))]
            if found:
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "entities", "strings"])

    place = [("start", pa.int32()), ("end", pa.int32())]
    kinds = (
        pa.list_(pa.struct([("kind", pa.int32()), *place])),
        pa.list_(pa.struct([*place, ("context", pa.string()), ("value", pa.string()), ("seed", pa.bool_())])),
    )
    schema = (
        "doc_id long, entities array<struct<kind:int,start:int,end:int>>, "
        "strings array<struct<start:int,end:int,context:string,value:string,seed:boolean>>"
    )
    return docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")).mapInArrow(run, schema)


def trusted_contexts(strings: DataFrame, scratch: Scratch, least_values: int = 3, least_score: float = 0.5) -> DataFrame:
    """Return the contexts (column `context`) whose strings are mostly believed to be identifiers.

    `strings` has context, value and seed.  Copies of a text add nothing: each
    value counts once per context.  Seeds are believed from the start.  Belief
    only grows, and scoring ends when no further context comes to be trusted.
    """
    graph = scratch.write(strings.groupBy("context", "value").agg(F.max("seed").cast("double").alias("seed")))
    belief = graph.select("context", "value", F.col("seed").alias("belief"))
    trusted = -1
    while True:
        contexts = (
            belief.groupBy("context")
            .agg(F.sum("belief").alias("believed"), (F.sum("belief") / F.count("*")).alias("score"))
            .where((F.col("believed") >= least_values) & (F.col("score") >= least_score))
        )
        contexts = scratch.write(contexts)
        if (count := contexts.count()) == trusted:
            return contexts.select("context")
        trusted = count
        doubt = graph.join(contexts, "context").groupBy("value").agg(F.exp(F.sum(F.log1p(-0.9 * F.col("score")))).alias("doubt"))
        belief = graph.join(doubt, "value", "left").select(
            "context", "value", F.greatest("seed", 1 - F.coalesce("doubt", F.lit(1.0))).alias("belief")
        )


def find_identifiers(docs: DataFrame) -> DataFrame:
    """Return doc_id and `spans` (rank, start, end, kind) of every row, by kind as in KINDS, then by start.

    Spans learnt from context have the kind LEARNT and come last.  A null or
    empty text has no spans.  Rows that share a doc_id are kept apart.
    """
    scratch = Scratch(docs.sparkSession, "identifiers")
    scanned = scratch.write(scan_texts(docs).withColumn("row", F.monotonically_increasing_id()))
    strings = scanned.select("row", F.explode("strings").alias("s")).select("row", "s.*")
    trusted = trusted_contexts(strings, scratch)
    span = F.struct(F.lit(len(KINDS)).alias("rank"), "start", "end", F.lit(LEARNT).alias("kind"))
    learnt = strings.where("not seed").join(trusted, "context", "left_semi").groupBy("row").agg(F.collect_list(span).alias("learnt"))
    names = F.array(*map(F.lit, KINDS))
    known = F.transform("entities", lambda e: F.struct(e["kind"].alias("rank"), e["start"], e["end"], F.get(names, e["kind"]).alias("kind")))
    spans = F.array_sort(F.concat(known, F.coalesce("learnt", F.array().cast("array<struct<rank:int,start:int,end:int,kind:string>>"))))
    return scanned.join(learnt, "row", "left").select("doc_id", spans.alias("spans"))
