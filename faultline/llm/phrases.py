"""Mining phrases whose words occur together more often than their parts do.

Few phrases are frequent, so a first part finds out which may be: size by size,
Spark adds up the counts of phrase hashes, and a filter of fixed size keeps
those that reach the least frequency.  A phrase is only looked at if the two
phrases that are one word shorter passed.  Then the phrases themselves are
counted: each task fills tries of bounded size and hands over whole subtrees, one
for each first word, as sorted runs; Spark deals the runs out by that word and
merges them there.  Filters let some rare phrases through and stop no frequent one, so all
counts are exact.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faultline.llm.bit_filter import filter_bits, in_filter
from faultline.llm.phrase_trie import BURST, WORD_BITS, PhraseTrie
from faultline.llm.scratch import Scratch
from faultline.llm.words import LOWER_CASE, hash_ngrams, hash_words, separators, text_bytes

PIECE_END = separators((0x0A, 0x0D), *((b, b) for b in b".,;:!?"))
BREAKS = PIECE_END | separators((0x20, 0x20), (0x09, 0x09))
UNKNOWN_LANGUAGE = "und"

#: Phrases in one task's memory, about 100 bytes each.
MOST_ENTRIES = 1_500_000
#: Words handled at a time, so that they never outgrow the word numbers.
MOST_WORDS = 1 << (WORD_BITS - 3)
#: Hashes in one task's memory before they are counted and handed over.
MOST_HASHES = 4_000_000
#: So many bits of a hash are left out where hashes are counted.
CUT_BITS = 24
#: A subtree with more than BURST phrases is handed over in so many parts.
PARTS = 16
#: Phrases of a language are first ranked in so many groups.
RANK_GROUPS = 64

_RUN = "lang string, head binary, part int, tails binary, counts array<long>"


def _read_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The hash, first byte, text and piece of every word; phrases don't go beyond a piece."""
    hashes, start, bounds = hash_words(data, offsets, BREAKS)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(bounds))
    return hashes, start, text, np.cumsum(PIECE_END[data])[start] + text if len(start) else text


def _grams(hashes: np.ndarray, size: int) -> np.ndarray:
    return hash_ngrams(hashes, hashes, size)


def _extended(places: np.ndarray, piece: np.ndarray, size: int) -> np.ndarray:
    """Where a phrase of `size` words begins whose two parts of one word less are at `places`."""
    if size == 1:
        return places
    longer = np.zeros(len(places), bool)
    count = max(0, len(places) - size + 1)
    longer[:count] = places[:count] & places[1 : count + 1] & (piece[:count] == piece[size - 1 :])
    return longer


def _frequent_places(hashes: np.ndarray, piece: np.ndarray, filters: list[np.ndarray]) -> list[np.ndarray]:
    """For each size with a filter, flags of the words at which a phrase begins that may be frequent."""
    found = [np.ones(len(hashes), bool)]
    for size, bits in enumerate(filters, 1):
        found.append(_extended(found[-1], piece, size) & in_filter(bits, _grams(hashes, size)))
    return found[1:]


def frequent_filter(docs: DataFrame, filters: list[np.ndarray], least: int) -> np.ndarray:
    """The filter of phrases that are one word longer than those of the last of `filters`."""
    size = len(filters) + 1
    shorter = docs.sparkSession.sparkContext.broadcast(filters)

    def counted(codes: list[np.ndarray]) -> pa.RecordBatch:
        code, count = np.unique(np.concatenate(codes), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(code.astype(np.int64)), pa.array(count)], ["code", "count"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, waiting = [np.zeros(0, np.uint64)], 0
        for batch in batches:
            for _, data, offsets in text_bytes(batch.column(0)):
                hashes, _, _, piece = _read_words(data, offsets)
                places = [np.ones(len(hashes), bool), *_frequent_places(hashes, piece, shorter.value)][-1]
                codes.append(_grams(hashes, size)[_extended(places, piece, size)] >> np.uint64(CUT_BITS))
                waiting += len(codes[-1])
                if waiting > MOST_HASHES:
                    yield counted(codes)
                    codes, waiting = codes[:1], 0
        yield counted(codes)

    codes = docs.select(F.col("text").cast("binary").alias("text")).mapInArrow(run, "code long, count long")
    frequent = codes.repartition("code").groupBy("code").agg(F.sum("count").alias("count")).where(F.col("count") >= least)
    return filter_bits(frequent.select(F.shiftleft("code", CUT_BITS).alias("hash")), "hash")


class _PhraseCounter:
    """The phrases of one task that may be frequent, and the words they are made of."""

    def __init__(self, filters: list[np.ndarray]) -> None:
        self._filters = filters
        self._forget()

    def _forget(self) -> None:
        self._tries = [PhraseTrie(max(1, size - 1)) for size in range(1, len(self._filters) + 1)]
        self._words: dict[bytes, int] = {}
        self._parts: list[int] = []
        self._langs: dict[str, int] = {}
        self._totals: Counter[str] = Counter()

    def count(self, langs: list[str], data: np.ndarray, offsets: np.ndarray) -> Iterator[pa.RecordBatch]:
        """Count the phrases of some texts, handing over runs when memory is full."""
        hashes, start, text, piece = _read_words(data, offsets)
        for lang, words in zip(langs, np.bincount(text, minlength=len(langs)).tolist()):
            self._totals[lang] += words
        places = _frequent_places(hashes, piece, self._filters)
        for first in range(0, len(start), MOST_WORDS):
            last = first + MOST_WORDS
            here = first + np.flatnonzero(places[0][first : last + len(places) - 1])
            number = np.zeros(last + len(places) - first, np.int64)
            number[here - first] = self._numbers(data, start[here], offsets[text[here] + 1])
            lang_of = np.array([self._langs.setdefault(name, len(self._langs)) for name in langs], np.int64)
            for size, (trie, flags) in enumerate(zip(self._tries, places), 1):
                at = np.flatnonzero(flags[first:last])
                head = (lang_of[text[first + at]] << WORD_BITS) + number[at]
                rest = number[at + size - 1] if size > 1 else np.zeros(len(at), np.int64)
                for k in range(2, size):
                    rest = rest + (number[at + size - k] << (WORD_BITS * (k - 1)))
                trie.add(head, rest)
            yield from self.runs()

    def _numbers(self, data: np.ndarray, start: np.ndarray, text_end: np.ndarray) -> np.ndarray:
        """The number of each word, equal for words that are equal in lower case."""
        breaks = np.append(np.flatnonzero(BREAKS[data]), len(data))
        length = np.minimum(breaks[np.searchsorted(breaks, start)], text_end) - start
        ends = np.concatenate([[0], np.cumsum(length)])
        letters = LOWER_CASE[data[np.repeat(start - ends[:-1], length) + np.arange(ends[-1])]]
        buffers = [None, pa.py_buffer(ends), pa.py_buffer(letters)]
        coded = pa.Array.from_buffers(pa.large_binary(), len(start), buffers).dictionary_encode()
        words, known = coded.dictionary.to_pylist(), len(self._words)
        own = np.array([self._words.setdefault(w, len(self._words)) for w in words], np.int64)
        self._parts += [crc32(w) % PARTS for w, k in zip(words, own.tolist()) if k >= known]
        return own[coded.indices.to_numpy()]

    def runs(self, everything: bool = False) -> Iterator[pa.RecordBatch]:
        """Hand over the largest subtrees as sorted runs if memory is full, or all of them."""
        everything = everything or len(self._words) > (1 << WORD_BITS) // 2
        if not everything and sum(t.entries for t in self._tries) <= MOST_ENTRIES:
            return
        letters = pa.array(list(self._words), pa.binary())
        parts = []
        for size, trie in enumerate(self._tries, 1):
            heads, rests, counts = trie.take_largest(0 if everything else trie.entries // 2)
            if len(heads):
                parts.append((heads, *self._tails(size, letters, rests), counts))
        if parts:
            yield self._run(letters, parts)
        if everything:
            yield self._all_words()
            self._forget()

    def _tails(self, size: int, letters: pa.Array, rests: np.ndarray) -> tuple[np.ndarray, pa.Array]:
        """The part that each phrase's second word leads to, and all words after the first."""
        if size == 1:
            return np.zeros(len(rests), np.int64), pa.array([b""]).take(pa.array(np.zeros(len(rests), np.int64)))
        words = [(rests >> (WORD_BITS * k)) & ((1 << WORD_BITS) - 1) for k in reversed(range(size - 1))]
        return np.array(self._parts)[words[0]], pc.binary_join_element_wise(*(letters.take(pa.array(w)) for w in words), b" ")

    def _run(self, letters: pa.Array, parts: list[tuple]) -> pa.RecordBatch:
        """One row for each subtree, or for each part of a large one, with its phrases in order, a line each."""
        heads, part, counts = (np.concatenate([p[k] for p in parts]) for k in (0, 1, 3))
        _, code, sizes = np.unique(heads, return_inverse=True, return_counts=True)
        part[sizes[code] <= BURST] = 0
        table = pa.table({"head": heads, "part": part, "tail": pa.chunked_array([p[2] for p in parts]), "count": counts})
        table = table.take(pc.sort_indices(table, [("head", "ascending"), ("part", "ascending"), ("tail", "ascending")])).combine_chunks()
        heads, part = table["head"].to_numpy(), table["part"].to_numpy()
        starts = np.flatnonzero((np.diff(heads, prepend=-1) != 0) | (np.diff(part, prepend=-1) != 0))
        offsets = pa.array(np.append(starts, len(heads)), pa.int32())
        columns = [
            pa.array(list(self._langs)).take(pa.array(heads[starts] >> WORD_BITS)),
            letters.take(pa.array(heads[starts] & ((1 << WORD_BITS) - 1))),
            pa.array(part[starts], pa.int32()),
            pc.binary_join(pa.ListArray.from_arrays(offsets, table["tail"].combine_chunks()), b"\n"),
            pa.ListArray.from_arrays(offsets, table["count"].combine_chunks()),
        ]
        return pa.RecordBatch.from_arrays(columns, _NAMES)

    def _all_words(self) -> pa.RecordBatch:
        """How many words each language has, as the count of the phrase of no words."""
        totals = [[n] for n in self._totals.values()]
        columns = [list(self._totals), [b""] * len(totals), [0] * len(totals), [b""] * len(totals), totals]
        kinds = [pa.string(), pa.binary(), pa.int32(), pa.binary(), pa.list_(pa.int64())]
        return pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, kinds)], _NAMES)


_NAMES = [c.split()[0] for c in _RUN.split(", ")]


def count_phrases(docs: DataFrame, filters: list[np.ndarray]) -> DataFrame:
    """Return (lang, size, phrase, count) of all phrases that pass the filter of their size.

    The phrase of size 0 counts all words of a language.
    """
    known = docs.sparkSession.sparkContext.broadcast(filters)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _PhraseCounter(known.value)
        for batch in batches:
            langs = batch.column(0).to_pylist()
            for first, data, offsets in text_bytes(batch.column(1)):
                yield from counter.count(langs[first : first + len(offsets) - 1], data, offsets)
        yield from counter.runs(everything=True)

    texts = docs.select(F.coalesce("lang", F.lit(UNKNOWN_LANGUAGE)).alias("lang"), F.col("text").cast("binary").alias("text"))
    runs = texts.mapInArrow(run, _RUN).repartition("lang", "head", "part")
    phrases = F.arrays_zip(F.split(F.col("tails").cast("string"), "\n").alias("tail"), F.col("counts").alias("count"))
    spread = runs.select("lang", "head", "part", F.inline(phrases).alias("tail", "count"))
    merged = spread.groupBy("lang", "head", "part", "tail").agg(F.sum("count").alias("count"))
    # What is a large subtree in one task may be a small one in another.
    merged = merged.groupBy("lang", "head", "tail").agg(F.sum("count").alias("count"))
    head, tail = F.col("head").cast("string"), F.col("tail")
    size = F.when(head == "", 0).when(tail == "", 1).otherwise(1 + F.size(F.split(tail, " ")))
    phrase = F.when(tail == "", head).otherwise(F.concat_ws(" ", head, tail))
    return merged.select("lang", size.alias("size"), phrase.alias("phrase"), "count")


def _words(phrase: str, start: Column, size: Column) -> Column:
    return F.array_join(F.slice(F.split(phrase, " "), start, size), " ")


def uncovered_phrases(counts: DataFrame, percent: int) -> DataFrame:
    """The phrases of two words or more, but for those of which `percent` or more stand inside one longer phrase.

    `counts` holds (lang, size, phrase, count) of all frequent phrases.
    """
    size = F.explode(F.sequence(F.lit(2), F.col("size") - 1)).alias("inner")
    inner = counts.where("size > 2").select("lang", "phrase", "size", "count", size)
    inner = inner.withColumn("start", F.explode(F.sequence(F.lit(1), F.col("size") - F.col("inner") + 1)))
    held = inner.select("lang", _words("phrase", F.col("start"), F.col("inner")).alias("phrase"), "count")
    longer = held.groupBy("lang", "phrase").agg(F.max("count").alias("longer"))
    joined = counts.where("size > 1").join(longer, ["lang", "phrase"], "left")
    return joined.where(F.col("longer").isNull() | (F.col("longer") * 100 < F.col("count") * percent)).select("lang", "size", "phrase", "count")


def score_phrases(phrases: DataFrame, counts: DataFrame) -> DataFrame:
    """Return (lang, phrase, a, l, r, score) of phrases at their weakest cut; `counts` has all their parts."""
    parts = counts.where("size > 0")
    head = parts.select("lang", F.col("phrase").alias("head"), F.col("count").alias("l"))
    tail = parts.select("lang", F.col("phrase").alias("tail"), F.col("count").alias("r"))
    cut = F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("cut")
    cuts = phrases.select("lang", "phrase", F.col("count").alias("a"), cut).withColumn("head", _words("phrase", F.lit(1), F.col("cut")))
    # What follows the cut is only worked out after the first join, which then has less to move.
    halves = cuts.join(head, ["lang", "head"]).withColumn("tail", F.expr("substring(phrase, length(head) + 2)")).drop("head")
    # Decimals, for the product may pass 64 bits.
    score = F.expr("cast(cast(2000000 as decimal(7,0)) * cast(a as decimal(20,0)) div (l + r) as long)")
    scored = halves.join(tail, ["lang", "tail"]).withColumn("score", score)
    weakest = F.min(F.struct("score", "cut", "l", "r")).alias("w")
    return scored.groupBy("lang", "phrase", "a").agg(weakest).select("lang", "phrase", "a", "w.l", "w.r", "w.score")


def mine_phrases(docs: DataFrame, longest: int = 4, least: int = 30, covered_percent: int = 80, top: int = 2000) -> DataFrame:
    """Return the `top` phrases of each language: lang, rank, phrase, a, l, r, n and score.

    `docs` has lang and text.  A phrase has 2 to `longest` (at most 4) words in one
    piece of a text and occurs at least `least` times (a).  Its score compares
    that with the counts of its two parts (l, r) at the cut where it is lowest.
    Phrases that mostly occur inside a longer one are left out.  n counts all
    words of the language.  Rows without a language form one of their own,
    `und`; null and empty texts add nothing; repeated rows count each time.
    """
    scratch = Scratch(docs.sparkSession, "phrases")
    filters: list[np.ndarray] = []
    while len(filters) < longest:
        filters.append(frequent_filter(docs, filters, least))
    counts = scratch.write(count_phrases(docs, filters).where((F.col("count") >= least) | (F.col("size") == 0)))
    scored = score_phrases(uncovered_phrases(counts, covered_percent), counts)
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # The best of each group first, so that no task ranks a whole language.
    group = F.pmod(F.xxhash64("phrase"), F.lit(RANK_GROUPS))
    near = scored.withColumn("group", group).withColumn("place", F.row_number().over(Window.partitionBy("lang", "group").orderBy(*order))).where(F.col("place") <= top)
    ranked = near.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= top)
    totals = counts.where("size = 0").select("lang", F.col("count").alias("n"))
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")
