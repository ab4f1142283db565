"""Finding benchmark passages in documents by winnowed fingerprints.

Both sides are cut into k-word grams.  Of every `width` neighbouring grams the
one with the smallest hash is a fingerprint, so any shared run of
k + width - 1 words holds a common fingerprint.  Documents that share one are
examined further: their full windows are looked up among the items' windows,
and every word of a window found counts as hit.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultline.llm.bit_filter import filter_bits, in_filter
from faultline.llm.scratch import Scratch
from faultline.llm.words import NOT_ALPHANUMERIC, hash_ngrams, hash_words, text_bytes

GRAM = 5


def winnow(grams: np.ndarray, width: int) -> np.ndarray:
    """The positions of the smallest gram of every `width` neighbours; the last one on ties."""
    if len(grams) <= width:
        return np.array([len(grams) - 1 - int(np.argmin(grams[::-1]))] if len(grams) else [], np.int64)
    windows = np.lib.stride_tricks.sliding_window_view(grams[::-1], width)
    return np.unique(len(grams) - 1 - (np.argmin(windows, axis=1) + np.arange(len(windows))))


def item_windows(items: DataFrame, window: int) -> DataFrame:
    """Return (item_id, size, hash, fingerprint): every window of an item, and its winnowed fingerprints.

    An item of fewer words is one window.  Items without words have none.
    """

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in text_bytes(batch.column(1)):
                words, _, bounds = hash_words(data, offsets, NOT_ALPHANUMERIC)
                for k, (start, stop) in enumerate(zip(bounds[:-1], bounds[1:])):
                    own, size = words[start:stop], min(window, int(stop - start))
                    if not size:
                        continue
                    full = hash_ngrams(own, bounds, size)[: len(own) - size + 1]
                    grams = hash_ngrams(own, bounds, GRAM)[: len(own) - GRAM + 1] if size == window else own[:0]
                    prints = grams[winnow(grams, window - GRAM + 1)]
                    item = [batch.column(0)[first + k].as_py()] * (len(full) + len(prints))
                    none = pa.nulls(len(prints), pa.int64())
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(item, pa.int64()),
                            pa.array(np.full(len(item), size, np.int32)),
                            pa.concat_arrays([pa.array(full.view(np.int64)), none]),
                            pa.concat_arrays([pa.nulls(len(full), pa.int64()), pa.array(prints.view(np.int64))]),
                        ],
                        ["item_id", "size", "hash", "fingerprint"],
                    )

    texts = items.select(F.col("item_id").cast("long"), F.col("text").cast("binary").alias("text"))
    return texts.mapInArrow(windows, "item_id long, size int, hash long, fingerprint long")


def document_windows(docs: DataFrame, windows: DataFrame, window: int) -> DataFrame:
    """Return (row, n_words, size, hash, start): a row for each document, and one for each window that an item may have.

    `hash` and the columns after it are null in the document's own row.
    """
    sizes = sorted(r["size"] for r in windows.select("size").distinct().collect())  # at most `window` rows
    tables = docs.sparkSession.sparkContext.broadcast((filter_bits(windows, "fingerprint"), filter_bits(windows, "hash")))

    def found(words: np.ndarray, bounds: np.ndarray, size: int, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Of the given places those where a window fits and its hash passes the filter."""
        grams = hash_ngrams(words, bounds, size)
        text = np.searchsorted(bounds, at, "right") - 1
        at = at[at + size <= bounds[text + 1]]
        at = at[in_filter(tables.value[1], grams[at])]
        return at, grams[at]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in text_bytes(batch.column(1)):
                words, _, bounds = hash_words(data, offsets, NOT_ALPHANUMERIC)
                count = np.diff(bounds)
                places, hashes, lengths = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)], [np.zeros(0, np.int32)]
                for size in sizes:
                    at = np.arange(len(words))
                    if size == window:
                        at = _near_fingerprints(words, bounds, window, tables.value[0])
                    at, grams = found(words, bounds, size, at)
                    places.append(at)
                    hashes.append(grams)
                    lengths.append(np.full(len(at), size, np.int32))
                at, texts = np.concatenate(places), len(count)
                row = np.concatenate([np.arange(texts), np.searchsorted(bounds, at, "right") - 1])
                empty = pa.nulls(texts, pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).take(pa.array(first + row)),
                        pa.array(count[row].astype(np.int64)),
                        pa.concat_arrays([pa.nulls(texts, pa.int32()), pa.array(np.concatenate(lengths))]),
                        pa.concat_arrays([empty, pa.array(np.concatenate(hashes).view(np.int64))]),
                        pa.concat_arrays([empty, pa.array(at - bounds[row[texts:]])]),
                    ],
                    ["doc_id", "n_words", "size", "hash", "start"],
                )

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
    return texts.mapInArrow(scan, "doc_id long, n_words long, size int, hash long, start long")


def _near_fingerprints(words: np.ndarray, bounds: np.ndarray, window: int, table: np.ndarray) -> np.ndarray:
    """The starts of all windows that hold a fingerprint known from the items."""
    width = window - GRAM + 1
    grams = hash_ngrams(words, bounds, GRAM)
    if not len(grams):
        return np.zeros(0, np.int64)
    # The smallest gram of each window; grams across the end of a text do no harm, for they only add candidates.
    padded = np.concatenate([grams, np.full(width - 1, np.iinfo(np.uint64).max)])
    least = grams.copy()
    for step in range(1, width):
        np.minimum(least, padded[step : step + len(grams)], out=least)
    return np.flatnonzero(in_filter(table, least))


def find_contamination(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """Return doc_id, n_words, n_hit and item_ids (sorted as strings) of every document.

    A word is hit if it lies in an occurrence of `window` consecutive words
    of an item, or of all words of a shorter item.  Case of A-Z, punctuation
    and spacing do not count.  Null and empty texts have no words.  Every row
    is returned with its own word count; rows that share a doc_id share their
    hits.  Items without an id are left out.
    """
    windows = item_windows(items.where("item_id is not null"), window)
    seen = Scratch(docs.sparkSession, "windows").write(document_windows(docs, windows, window))
    known = windows.where("hash is not null").select("item_id", "size", "hash").distinct()
    hits = seen.where("hash is not null").join(known, ["size", "hash"])
    spans = F.array_sort(F.collect_set(F.struct("start", (F.col("start") + F.col("size")).alias("stop"))))
    # Windows in order: each adds the words that the ones before it have not reached.
    covered = F.aggregate(
        spans,
        F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("reach")),
        lambda done, s: F.struct(
            (done["n"] + F.greatest(F.lit(0), s["stop"] - F.greatest(s["start"], done["reach"]))).alias("n"),
            F.greatest(done["reach"], s["stop"]).alias("reach"),
        ),
    )["n"]
    found = hits.groupBy(F.col("doc_id").alias("found_in")).agg(covered.alias("n_hit"), F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("item_ids"))
    counted = seen.where("hash is null").select("doc_id", "n_words")
    return counted.join(found, F.col("doc_id").eqNullSafe(F.col("found_in")), "left").select(
        "doc_id",
        "n_words",
        F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
    )
