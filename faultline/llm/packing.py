"""Packing tokenized documents into as few fixed-length training sequences as possible.

Documents are tokenized in parallel and ended with one end token; longer ones
are cut into whole sequences, with the short piece first.  Pieces longer than
a third of a sequence meet at most two to a sequence: the longest takes the
longest partner that fits.  Shorter pieces then go, longest first, into the
smallest gap that holds them.

Which lengths share a sequence depends only on how many pieces of each length
there are: a table with one row per possible length, however large the corpus
is.  The driver plans on those counts; Spark numbers the pieces of each length
and looks up every piece's place.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultline.llm.ranks import number_rows
from faultline.llm.scratch import Scratch
from faultline.llm.tokens import text_encoder

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def cut_points(length: int, capacity: int) -> list[int]:
    """Where a document of `length` tokens is cut: all pieces but the first are whole sequences."""
    return [0, *range(length % capacity or capacity, length + 1, capacity)]


def tokenize(docs: DataFrame, vocabulary: str, end_id: int, capacity: int, keep_ids: bool = False) -> DataFrame:
    """Return the pieces of every document: doc_id, piece, start, length, ids_crc32 and, if asked for, `ids`.

    `vocabulary` is the content of a tokenizer's JSON file.  A null text
    counts as empty, and an empty text is one piece that holds the end token.
    """
    schema = PIECES + (", ids array<int>" if keep_ids else "")
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(shared.value)
        for batch in batches:
            rows = []
            for doc_id, ids in zip(batch.column(0).to_pylist(), encoder.encode(batch.column(1).to_pylist())):
                ids = np.append(ids, np.uint32(end_id)).astype("<u4")
                cuts = cut_points(len(ids), capacity)
                for k, (start, stop) in enumerate(zip(cuts, cuts[1:])):
                    piece = ids[start:stop]
                    rows.append((doc_id, k, start, stop - start, zlib.crc32(piece.tobytes()), *([piece.view("<i4")] if keep_ids else [])))
            if rows:
                columns = [pa.array(c, t) for c, t in zip(zip(*rows), kinds)]
                yield pa.RecordBatch.from_arrays(columns, names)

    names = [c.split()[0] for c in schema.split(", ")]
    kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int32())]
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInArrow(pieces, schema)


def plan_sequences(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Plan which lengths share sequences.

    A row (length, rank, count, sequence, offset) sends `count` pieces of
    that length, from number `rank` on, to as many sequences from `sequence`
    on, one to each, at that offset.
    """
    left = {n: c for n, c in counts.items() if c}
    rank: dict[int, int] = defaultdict(int)
    gaps: dict[int, list[tuple[int, int]]] = defaultdict(list)  # by free tokens: (first sequence, how many)
    sizes: list[int] = []  # the gaps that exist, rising
    plan: list[tuple[int, int, int, int, int]] = []
    sequences = 0

    def place(length: int, count: int, sequence: int, free: int) -> int:
        plan.append((length, rank[length], count, sequence, capacity - free))
        rank[length] += count
        return free - length

    def leave(free: int, sequence: int, count: int) -> None:
        if free and count:
            if not gaps[free]:
                insort(sizes, free)
            gaps[free].append((sequence, count))

    large = sorted(n for n in left if 3 * n > capacity)
    while large:
        longest = large[-1]
        fitting = [n for n in large[: bisect_left(large, capacity - longest + 1)] if n != longest or left[n] > 1]
        partner = fitting[-1] if fitting else 0
        if partner == longest:
            count = left[longest] // 2
        else:
            count = min(left[longest], left[partner]) if partner else left[longest]
        free = place(longest, count, sequences, capacity)
        if partner:
            free = place(partner, count, sequences, free)
        leave(free, sequences, count)
        sequences += count
        for n in (longest, partner):
            if n:
                left[n] -= count
        large = [n for n in large if left[n]]

    for length in sorted((n for n in left if 3 * n <= capacity), reverse=True):
        while left[length]:
            fit = bisect_left(sizes, length)
            if fit == len(sizes):
                opened = -(-left[length] // (capacity // length))
                leave(capacity, sequences, opened)
                sequences += opened
                continue
            free = sizes[fit]
            sequence, there = gaps[free].pop()
            if not gaps[free]:
                sizes.pop(fit)
            count = min(left[length], there)
            leave(free, sequence + count, there - count)
            leave(place(length, count, sequence, free), sequence, count)
            left[length] -= count
    return np.array(plan, np.int64).reshape(-1, 5)


def place_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add `sequence_id` and `offset` to pieces that have a doc_id, piece, length and ids_crc32.

    The pieces are read several times: write them first.
    """
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # at most `capacity` rows
    plan = plan_sequences(counts, capacity)
    plan = plan[np.lexsort((plan[:, 1], plan[:, 0]))]
    shared = pieces.sparkSession.sparkContext.broadcast(plan)

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        length, rank, _, sequence, offset = shared.value.T
        for batch in batches:
            own, number = (batch.column(batch.schema.get_field_index(c)).to_numpy() for c in ("length", "__number"))
            row = np.empty(len(own), np.int64)
            for n in np.unique(own):
                these = own == n
                low, high = np.searchsorted(length, (n, n + 1))
                row[these] = low + np.searchsorted(rank[low:high], number[these], "right") - 1
            columns = [*batch.columns[:-1], pa.array(sequence[row] + number - rank[row]), pa.array(offset[row])]
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names[:-1], "sequence_id", "offset"])

    schema = ", ".join(f"`{name}` {kind}" for name, kind in pieces.dtypes)
    numbered = number_rows(pieces, ["length"], ["doc_id", "piece", "ids_crc32"], "__number")
    return numbered.mapInArrow(places, f"{schema}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, vocabulary: str, end_id: int, capacity: int = 1024, keep_ids: bool = False) -> DataFrame:
    """Pack all documents: one row per piece with its sequence and its offset there.

    Documents that share an id are packed separately.  An empty table gives no
    rows.
    """
    pieces = Scratch(docs.sparkSession, "pieces").write(tokenize(docs, vocabulary, end_id, capacity, keep_ids))
    return place_pieces(pieces, capacity)
