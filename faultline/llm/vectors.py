"""Finding near-duplicate vectors with a neighbour graph refined by NN-descent.

Equal vectors are first replaced by one of them, which counts for all.  The
graph starts from groups of vectors that fall on the same side of random
planes.  Then neighbours of neighbours are compared until that finds no new
link: all neighbours of a vector meet at that vector, and each keeps its best
partners.  Lists that are full of near-duplicates are not cut: what meets in a
group is also linked to the smallest member it is connected with.  Vectors
drawn from different components are compared with the whole table to measure
which share of their true links the graph connects; more planes are added until
that share is reached.  Every vector is at last compared exactly with all
others of its component.
"""

from __future__ import annotations

import itertools
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faultline.llm.components import connected_components
from faultline.llm.scratch import Scratch

#: The planes of a set grow with the table, so that about CORNER vectors share a corner.
CORNER = 1024
#: Sets of random planes per round, at least.
TREES = 6
#: Partners that a vector keeps from each group and in all, and the least cosine of a partner worth keeping.
LIST = 8
PARTNERS = 48
PROMISING = 0.9
#: Vectors in one task, at most about twice as many.
BLOCK = 4096
AUDITED = 2048
#: The audit leaves out cosines that reach the threshold only by rounding.
ROUNDING = 1e-9


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy().reshape(len(column), -1) if len(column) else np.zeros((0, 0))


def _units(table: DataFrame) -> DataFrame:
    """Return (vec_id, unit, label): vectors at length one, without rows that lack an id, a label or a finite direction."""
    wide = F.col("embedding").cast("array<double>")
    finite = F.forall(wide, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    usable = table.where(finite & F.exists(wide, lambda x: x != 0) & F.col("label").isNotNull() & F.col("vec_id").isNotNull())

    def run(batches):
        for batch in batches:
            if len(batch):
                scaled = _matrix(batch.column(1))
                scaled = scaled / np.abs(scaled).max(axis=1, keepdims=True)
                unit = scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
                bounds = pa.array(np.arange(len(unit) + 1) * unit.shape[1], pa.int32())
                lists = pa.ListArray.from_arrays(bounds, pa.array(unit.reshape(-1)))
                yield pa.RecordBatch.from_arrays([batch.column(0), lists, batch.column(2)], ["vec_id", "unit", "label"])

    columns = F.col("vec_id").cast("long"), wide.alias("embedding"), F.col("label").cast("long").alias("label")
    return usable.select(*columns).mapInArrow(run, "vec_id long, unit array<double>, label long")


def _links_in(vectors: np.ndarray, ids: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Links from each member to the smallest id it is connected with (cosine given as 1), and to its best promising partners."""
    order = np.argsort(ids)
    ids, vectors = ids[order], vectors[order]
    first = np.arange(len(ids))
    a, b, worth = [], [], []
    for start in range(0, len(ids), 512):
        cosine = vectors[start : start + 512] @ vectors.T
        for row, own in enumerate(cosine, start):
            own[row] = -1
            linked = np.unique(first[np.append(np.flatnonzero(own >= threshold), row)])
            if len(linked) > 1:
                first[np.isin(first, linked)] = linked[0]
        count = min(LIST, len(ids) - 1)
        best = np.argpartition(-cosine, count - 1, axis=1)[:, :count] if count else np.zeros((len(cosine), 0), np.int64)
        value = np.take_along_axis(cosine, best, axis=1)
        row, place = np.nonzero((value >= PROMISING) & (value < threshold))
        a.append(row + start)
        b.append(best[row, place])
        worth.append(value[row, place])
    moved = np.flatnonzero(first != np.arange(len(ids)))
    a, b, worth = np.concatenate([*a, moved]), np.concatenate([*b, first[moved]]), np.concatenate([*worth, np.ones(len(moved))])
    return ids[a], ids[b], worth


def _compare(members: DataFrame, threshold: float, seed: int, least: int = 2) -> DataFrame:
    """Compare the vectors of each group (group, vec_id, unit): links (a, b, cosine), `near` if they connect near-duplicates.

    Groups of fewer than `least` vectors are left out.  Groups larger than
    BLOCK are cut by a hash that differs from group to group and from seed to
    seed, so that vectors parted in one group meet in another.
    """
    parts = members.groupBy("group").count().where(F.col("count") >= least).select("group", F.ceil(F.col("count") / BLOCK).alias("parts"))
    placed = members.join(parts, "group").withColumn("part", F.pmod(F.xxhash64("vec_id", "group", F.lit(seed)), F.col("parts")))

    def run(table: pa.Table) -> pa.Table:
        a, b, cosine = _links_in(_matrix(table["unit"]), table["vec_id"].to_numpy(), threshold)
        return pa.table({"a": a, "b": b, "cosine": cosine})

    # One column for both, or the parts of a group would stay in the task that the join sent the group to.
    cells = placed.select(F.struct("group", "part").alias("cell"), "vec_id", "unit")
    found = cells.groupBy("cell").applyInArrow(run, "a long, b long, cosine double")
    return _best(found.withColumn("near", F.col("cosine") >= threshold))


def _best(links: DataFrame) -> DataFrame:
    """Each link once: all that are near, and of the others the PARTNERS best of every vector."""
    once = links.groupBy("a", "b", "near").agg(F.max("cosine").alias("cosine"))
    place = F.row_number().over(Window.partitionBy("a").orderBy(F.desc("cosine"), "b"))
    return once.where("near").unionByName(once.where("not near").withColumn("place", place).where(F.col("place") <= PARTNERS).drop("place"))


def _plane_sets(planes: int, threshold: float, least_recall: float) -> int:
    """So many sets of planes that two vectors right at the threshold share a corner with a chance of `least_recall`."""
    together = (1 - math.acos(min(1.0, threshold)) / math.pi) ** planes
    return TREES if together == 1 else max(TREES, math.ceil(math.log(1 - least_recall) / math.log(1 - together)))


def _plane_groups(vectors: DataFrame, size: int, planes: int, sets: int, seed: int) -> DataFrame:
    """Every vector once for each set of random planes, with the name of the corner it lies in."""
    normals = np.random.default_rng(seed).normal(size=(size, sets * planes))

    def run(batches):
        for batch in batches:
            sides = (_matrix(batch.column(1)) @ normals > 0).reshape(len(batch), sets, planes)
            corner = sides @ (1 << np.arange(planes)) + (np.arange(sets) << planes)
            kind = pa.list_(pa.int64())
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(batch) + 1) * sets, pa.int32()), pa.array(corner.reshape(-1)), type=kind)
            yield pa.RecordBatch.from_arrays([*batch.columns, lists], ["vec_id", "unit", "label", "corners"])

    named = vectors.select("vec_id", "unit", "label").mapInArrow(run, "vec_id long, unit array<double>, label long, corners array<long>")
    return named.select("vec_id", "unit", F.explode("corners").alias("corner"), "label").select("vec_id", "unit", F.xxhash64("label", "corner").alias("group"))


def _neighbour_groups(links: DataFrame, vectors: DataFrame) -> DataFrame:
    """All neighbours of a vector, and itself, in a group named after it."""
    both = links.select("a", "b").union(links.select("b", "a")).union(links.select("a", "a")).union(links.select("b", "b")).distinct()
    return both.join(vectors, F.col("b") == F.col("vec_id")).select(F.col("a").alias("group"), "vec_id", "unit")


def _refine(links: DataFrame, vectors: DataFrame, threshold: float, seed: int, scratch: Scratch) -> DataFrame:
    """Compare neighbours of neighbours until that finds no new link; only vectors with new neighbours are asked again."""
    new = links
    while not new.isEmpty():
        asked = new.select(F.col("a").alias("group")).union(new.select(F.col("b").alias("group"))).distinct()
        groups = _neighbour_groups(links, vectors).join(asked, "group", "left_semi")
        # Two vectors alone are a link already known.
        found = _compare(groups, threshold, seed, least=3)
        better = scratch.write(_best(links.unionByName(found)))
        new = scratch.write(better.join(links, ["a", "b", "near"], "left_anti"))
        links = better
    return links


def _recall(vectors: DataFrame, components: DataFrame, threshold: float, seed: int) -> float:
    """The share of a vector's true links that lie in its component, averaged over audited vectors that have links.

    One vector is drawn from each of AUDITED components, so that a large group
    counts no more than a pair, or than a vector whose links were all missed.
    """
    named = vectors.select("vec_id").join(components.withColumnRenamed("node", "vec_id"), "vec_id", "left")
    named = named.select("vec_id", F.coalesce("component", "vec_id").alias("component"))
    drawn = named.groupBy("component").agg(F.min_by("vec_id", F.xxhash64("vec_id", F.lit(seed))).alias("vec_id"))
    drawn = drawn.orderBy(F.xxhash64("component", F.lit(seed))).limit(AUDITED)
    asked = vectors.join(F.broadcast(drawn), "vec_id").select("vec_id", "label", "unit", "component").collect()
    if not asked:
        return 1.0
    ids, labels, units = (np.array([r[c] for r in asked]) for c in ("vec_id", "label", "unit"))

    def run(batches):
        for batch in batches:
            for part in (batch.slice(start, 1024) for start in range(0, len(batch), 1024)):
                found = (_matrix(part.column(1)) @ units.T >= threshold + ROUNDING) & (part.column(2).to_numpy()[:, None] == labels)
                row, query = np.nonzero(found)
                yield pa.RecordBatch.from_arrays([part.column(0).take(pa.array(row)), pa.array(ids[query])], ["vec_id", "asked"])

    true = vectors.select("vec_id", "unit", "label").mapInArrow(run, "vec_id long, asked long").where("vec_id <> asked")
    own = drawn.select(F.col("vec_id").alias("asked"), F.col("component").alias("own"))
    shares = true.join(named, "vec_id").join(F.broadcast(own), "asked").groupBy("asked").agg(F.avg((F.col("component") == F.col("own")).cast("double")).alias("share"))
    share = shares.agg(F.avg("share")).first()[0]
    return 1.0 if share is None else share


def _count_links(vectors: DataFrame, components: DataFrame, threshold: float) -> DataFrame:
    """Return (vec_id, n): exact counts of links to other vectors and their copies within components, in pairs of blocks."""
    heads = components.select(F.col("component").alias("node"), "component").distinct()
    members = components.unionByName(heads).join(vectors.select(F.col("vec_id").alias("node"), "unit", "copies"), "node")
    blocks = members.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("other")
    placed = members.join(blocks, "component").select("node", "unit", "copies", "component", F.pmod(F.xxhash64("node"), F.col("blocks")).alias("own"), other)

    def run(table: pa.Table) -> pa.Table:
        units, ids, own, copies = _matrix(table["unit"]), table["node"].to_numpy(), table["own"].to_numpy(), table["copies"].to_numpy()
        count = np.zeros(len(ids), np.int64)
        for start in range(0, len(ids), 512):
            near = units[start : start + 512] @ units.T >= threshold
            if table["low"][0] == table["high"][0]:
                near[np.arange(len(near)), np.arange(start, start + len(near))] = False
            else:
                near &= own[start : start + 512, None] != own
            count[start : start + 512] = near @ copies
        return pa.table({"vec_id": ids, "n": count})

    low, high = F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")
    # One column again, so that the block pairs of a component are dealt out.
    cells = placed.select("node", "unit", "copies", "own", low, high, F.struct("component", low, high).alias("cell"))
    return cells.groupBy("cell").applyInArrow(run, "vec_id long, n long").groupBy("vec_id").agg(F.sum("n").alias("n"))


def link_vectors(table: DataFrame, threshold: float = 0.98, least_recall: float = 0.999) -> DataFrame:
    """Return vec_id, n_links, component_id and kept (vec_id = component_id) of every row.

    `table` has vec_id (unique), embedding and label.  Vectors with equal
    labels are linked if their cosine reaches the threshold.  Null or zero
    vectors, vectors with a null or non-finite component and vectors without a
    label are linked with nothing.  All vectors must have one size.  Planes are
    added for as long as the audit finds less than `least_recall` (below 1).
    """
    scratch = Scratch(table.sparkSession, "vectors")
    known = scratch.write(_units(table))
    vectors = scratch.write(known.groupBy("label", "unit").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")))
    rows = table.select(F.col("vec_id").cast("long"))
    first = vectors.select(F.size("unit")).first()
    if not first:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.when(F.col("vec_id").isNotNull(), True).alias("kept"))
    planes = max(4, math.ceil(math.log2(vectors.count() / CORNER + 1)))
    sets = _plane_sets(planes, threshold, least_recall)
    links = None
    for seed in itertools.count():
        found = scratch.write(_compare(_plane_groups(vectors, first[0], planes, sets, seed), threshold, seed))
        links = _refine(found if links is None else scratch.write(_best(links.unionByName(found))), vectors, threshold, seed, scratch)
        components = connected_components(links.where("near"), scratch)
        if _recall(vectors, components, threshold, seed) >= least_recall:
            break
    copied = vectors.where("copies > 1").select("label", "unit", F.col("vec_id").alias("first"))
    copies = known.join(copied, ["label", "unit"]).select("vec_id", "first")
    counted = vectors.select("vec_id", "copies").join(_count_links(vectors, components, threshold), "vec_id", "left")
    counted = counted.join(components.withColumnRenamed("node", "vec_id"), "vec_id", "left").select(
        F.col("vec_id").alias("first"), (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "vec_id").alias("component")
    )
    rows = rows.join(copies, "vec_id", "left").withColumn("first", F.coalesce("first", "vec_id")).join(counted, "first", "left")
    component = F.coalesce("component", "vec_id")
    return rows.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), (F.col("vec_id") == component).alias("kept"))
