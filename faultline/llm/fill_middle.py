"""Rearranging documents so that a model learns to fill in a missing middle.

A document is cut at two random boundaries of its words (or characters) into
prefix, middle and suffix, and written with the middle last.  The boundaries
of a text form a set that is asked by rank, so both cuts are found without
going through the text again.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultline.llm.boundaries import BoundarySet
from faultline.llm.words import SPACES, text_bytes

#: These stand before the prefix, the suffix and the middle.
PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
PLAIN, PREFIX_FIRST, SUFFIX_FIRST = "plain", "psm", "spm"

_SCHEMA = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output binary"


def unit_ends(data: np.ndarray, offsets: np.ndarray, unit: str = "word") -> np.ndarray:
    """The end of every unit of all texts, rising.

    A word takes the white space before it; white space at a text's end is a
    unit of its own.
    """
    ends = np.zeros(len(data) + 1, bool)
    if unit == "word":
        inside = ~SPACES[data]
        ends[1:-1] = inside[:-1] & ~inside[1:]
    elif unit == "character":
        ends[1:-1] = data[1:] & 0xC0 != 0x80
    else:
        raise ValueError("a unit is a word or a character")
    ends[offsets[1:][offsets[1:] > offsets[:-1]]] = True
    return np.flatnonzero(ends)


def rearrange(docs: DataFrame, seed: int = 42, percent: int = 50, percent_suffix_first: int = 80, unit: str = "word") -> DataFrame:
    """Return doc_id, n (units), form, prefix_chars, middle_chars and `output` of every row.

    `percent` of the texts are rearranged, of these `percent_suffix_first` with
    the suffix before the prefix.  The draws depend on seed and doc_id alone;
    rows without an id share theirs.  Empty and null texts and those that hold
    a marker stay plain, with null lengths.  Repeated rows are treated alike.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_pylist()
            for first, data, offsets in text_bytes(batch.column(1)):
                ends = unit_ends(data, offsets, unit)
                bounds = np.searchsorted(ends, offsets, "right").tolist()
                lead = data & 0xC0 != 0x80
                rows = []
                for k, (start, stop) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist())):
                    text, n = data[start:stop].tobytes(), bounds[k + 1] - bounds[k]
                    doc_id = ids[first + k]
                    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
                    one, other, chosen, order = (int.from_bytes(digest[i : i + 4], "big") for i in (0, 4, 8, 12))
                    if not text or chosen % 100 >= percent or any(m in text for m in (PREFIX, SUFFIX, MIDDLE)):
                        rows.append((doc_id, n, PLAIN, None, None, text))
                        continue
                    boundaries = BoundarySet(ends[bounds[k] : bounds[k + 1]] - start)
                    units = sorted((one % (n + 1), other % (n + 1)))
                    low, high = (boundaries.select(u - 1) if u else 0 for u in units)
                    prefix, middle, suffix = text[:low], text[low:high], text[high:]
                    chars = [int(np.count_nonzero(lead[start + a : start + b])) for a, b in ((0, low), (low, high))]
                    if order % 100 < percent_suffix_first:
                        rows.append((doc_id, n, SUFFIX_FIRST, *chars, b"".join((SUFFIX, suffix, PREFIX, prefix, MIDDLE, middle))))
                    else:
                        rows.append((doc_id, n, PREFIX_FIRST, *chars, b"".join((PREFIX, prefix, SUFFIX, suffix, MIDDLE, middle))))
                yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(zip(*rows), kinds)], names)

    names = [c.split()[0] for c in _SCHEMA.split(", ")]
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.binary()]
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
    return texts.mapInArrow(run, _SCHEMA).withColumn("output", F.col("output").cast("string"))


def restore(output: Column, form: Column) -> Column:
    """The text as it was before `rearrange`."""
    part = F.split(output, "<[PSM]>", -1)
    return (
        F.when(form == PREFIX_FIRST, F.concat(F.get(part, 1), F.get(part, 3), F.get(part, 2)))
        .when(form == SUFFIX_FIRST, F.concat(F.get(part, 2), F.get(part, 3), F.get(part, 1)))
        .otherwise(output)
    )
