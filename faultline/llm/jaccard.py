"""Linking documents whose word shingle sets have a high Jaccard similarity.

One minus the similarity is a distance that obeys the triangle inequality.

Regions.  Whole texts lie at a distance near 1 from almost every other text,
where no distance window separates them, so single shingles serve as the first
pivots: a document's nearest pivot, with ties broken by a random order of all
shingles, is its smallest shingle in that order.  The nearest pivots in ORDERS
orders together name a region, and each document is replicated to REGIONS
independent regions.  Documents that meet in some region form a family.  Two
documents at similarity 0.8 miss each other in all regions with a chance of
5e-9, at 0.85 with 3e-12.

Families.  The pivot of a family is the set of shingles that most members
have.  Two members whose distances to it are small enough together are linked
without a look at each other, which settles most of a group of copies at once;
the members left over are compared exactly with the whole family.  A family
too large for one task is cut into blocks, and every pair of blocks is joined
in a task of its own.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultline.llm.components import connected_components
from faultline.llm.scratch import Scratch
from faultline.llm.words import mix, shingle_sets

ORDERS = 4
REGIONS = 36
#: A task holds at most two blocks of about so many shingles (8 bytes each).
BLOCK_SHINGLES = 4_000_000
_MULTIPLIERS = np.random.default_rng(4).integers(0, 2**32, size=(REGIONS * ORDERS, 1), dtype=np.uint32) | np.uint32(1)


def _regions(shingles: np.ndarray) -> np.ndarray:
    nearest = (_MULTIPLIERS * (shingles >> np.uint64(32)).astype(np.uint32)).min(axis=1).astype(np.uint64)
    name = np.arange(1, REGIONS + 1, dtype=np.uint64)
    for order in range(ORDERS):
        name = mix(name ^ (nearest[order::ORDERS] + np.uint64(order)))
    return name.view(np.int64)


def sketch(docs: DataFrame, words: int) -> DataFrame:
    """Return (doc_id, n_shingles, set_key, regions); equal sets have equal keys, a document without words has none."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, keys, regions = [], [], []
            for shingles in shingle_sets(batch.column(1), words):
                sizes.append(len(shingles))
                keys.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest() if len(shingles) else None)
                regions.append(_regions(shingles) if len(shingles) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()), pa.array(regions, pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "set_key", "regions"],
            )

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
    return texts.mapInArrow(rows, "doc_id long, n_shingles long, set_key binary, regions array<long>")


def link_family(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Return for each set the number of the first set that links lead to.

    Sets x and y are linked if 100 * |x & y| >= percent * |x | y|.  The sets
    are sorted and not empty.
    """
    count = len(sets)
    size = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(count), size)
    _, code, holders = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = 2 * holders > count
    column = np.cumsum(common) - 1
    has = np.zeros((count, int(common.sum())), np.float32)
    has[owner[common[code]], column[code[common[code]]]] = 1
    # With d = |x ^ pivot|, |x ^ y| <= d(x) + d(y), and x, y are linked if (100 + percent) |x ^ y| <= (100 - percent) (|x| + |y|).
    differing = size + has.shape[1] - 2 * has.sum(axis=1).astype(np.int64)
    slack = (100 - percent) * size - (100 + percent) * differing
    first = np.arange(count)
    hub = int(np.argmax(slack))
    near = slack + slack[hub] >= 0
    if near[hub]:
        first[near] = np.flatnonzero(near)[0]
    rest = np.flatnonzero(~near if near[hub] else np.ones(count, bool))
    # Shingles that few members have: who holds them, and which each member holds.
    rare = ~common[code] & (holders[code] > 1)
    rare_code, rare_owner = code[rare], owner[rare]
    order = np.argsort(rare_code, kind="stable")
    by_code, codes = rare_owner[order], rare_code[order]
    bounds = np.searchsorted(rare_owner, np.arange(count + 1))
    for start in range(0, len(rest), 256):
        chunk = rest[start : start + 256]
        both = (has[chunk] @ has.T).astype(np.int64)
        for x, shared in zip(chunk, both):
            own = rare_code[bounds[x] : bounds[x + 1]]
            lows, highs = np.searchsorted(codes, own), np.searchsorted(codes, own, "right")
            if len(own):
                shared = shared + np.bincount(np.concatenate([by_code[a:b] for a, b in zip(lows, highs)]), minlength=count)
            linked = np.unique(first[100 * shared >= percent * (size[x] + size - shared)])
            if len(linked) > 1:
                first[np.isin(first, linked)] = linked[0]
    return first


def link_documents(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Return (doc_id, n_shingles, component_id) for every row.

    Two documents are linked if 100 * shared >= percent * all of their
    distinct `words`-word shingles; a component is what links connect, named
    after its smallest doc_id.  A text of fewer words is one shingle.  Null and
    empty texts, and texts of white space, have no shingles and stay alone.
    Rows that share a doc_id count as one document with several texts.
    """
    scratch = Scratch(docs.sparkSession, "links")
    sketches = scratch.write(sketch(docs, words))
    # Documents with equal sets are one class, known by its smallest doc_id.
    classes = scratch.write(
        sketches.where("set_key is not null and doc_id is not null")
        .groupBy("set_key")
        .agg(F.min("doc_id").alias("doc"), F.min_by("regions", "doc_id").alias("regions"), F.first("n_shingles").alias("size"))
    )
    members = classes.select(F.explode("regions").alias("region"), "doc")
    # Written, so that the join can split a region with very many members.
    shared = scratch.write(members.groupBy("region").agg(F.min("doc").alias("b"), F.max("doc").alias("last")).where("b < last"))
    met = connected_components(members.join(shared, "region").select(F.col("doc").alias("a"), "b").distinct(), scratch)
    links = scratch.write(_family_links(docs, classes, met, words, percent))
    components = connected_components(links, scratch).withColumnRenamed("node", "doc")
    named = classes.select("set_key", "doc").join(components, "doc", "left").select("set_key", F.coalesce("component", "doc").alias("component"))
    return sketches.join(named, "set_key", "left").select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))


def _family_links(docs: DataFrame, classes: DataFrame, met: DataFrame, words: int, percent: int) -> DataFrame:
    """Links (a, b) that connect what belongs together in each family of `met` (node, component)."""
    heads = met.select(F.col("component").alias("node"), "component").distinct()
    member = met.unionByName(heads).join(classes.select(F.col("doc").alias("node"), "size"), "node")
    blocks = member.groupBy("component").agg(F.ceil(F.sum("size") / BLOCK_SHINGLES).alias("blocks"))
    block = F.pmod(F.xxhash64("node"), F.col("blocks"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    placed = (
        member.join(blocks, "component")
        .select("node", "component", block.alias("own"), other.alias("other"))
        .select("node", "component", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
    )
    texts = docs.select(F.col("doc_id").cast("long").alias("node"), F.col("text").cast("binary").alias("text"))

    def resolve(table: pa.Table) -> pa.Table:
        ids, text = (table[name].combine_chunks() for name in ("node", "text"))
        found = [(i, s) for i, s in zip(ids.to_pylist(), shingle_sets(text, words)) if len(s)]
        if not found:
            return pa.table({"a": pa.array([], pa.int64()), "b": pa.array([], pa.int64())})
        own = np.array([i for i, _ in found])
        first = link_family([s for _, s in found], percent)
        moved = first != np.arange(len(first))
        return pa.table({"a": own[moved], "b": own[first[moved]]})

    return texts.join(placed, "node").groupBy("component", "low", "high").applyInArrow(resolve, "a long, b long")
