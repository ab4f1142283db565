"""Placing documents on shards by a hierarchical weighted hash tree.

Shards sit in racks and racks in regions.  At every level a document draws
among the children of its node: child c with weight w gets -ln(u) / w, where
u is a hash of the document id and the child's name, and the smallest draw
wins.  A document's place depends on its id and the tree alone.  When a
weight changes, only documents that move into or out of the changed subtrees
get another shard; the draws inside every other subtree stay the same.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Shard:
    region: str
    rack: str
    number: int
    weight: float = 1.0


Tree = tuple[Shard, ...]


def even_tree(regions: int, racks: int, shards: int) -> Tree:
    """A tree of equal shards, numbered from 0."""
    places = ((r, k) for r in range(regions) for k in range(racks) for _ in range(shards))
    return tuple(Shard(f"region-{r}", f"region-{r}/rack-{k}", n) for n, (r, k) in enumerate(places))


def with_new_region(tree: Tree, weight: float = 1.0) -> Tree:
    """Add one shard in a region of its own: documents move only to the new shard."""
    number = max((s.number for s in tree), default=-1) + 1
    region = f"region-of-{number}"
    return (*tree, Shard(region, f"{region}/rack-0", number, weight))


def _children(tree: Tree) -> dict[str, dict[str, float]]:
    """The weight of every child, by parent; a node weighs as much as its shards together."""
    children: dict[str, dict[str, float]] = {}
    for s in tree:
        for parent, child in (("", s.region), (s.region, s.rack), (s.rack, str(s.number))):
            below = children.setdefault(parent, {})
            below[child] = below.get(child, 0.0) + s.weight
    return children


def shard_of(key: Column, tree: Tree) -> Column:
    """The shard number of a document id (int).  A null id draws like any other value."""
    if not tree or any(s.weight <= 0 for s in tree):
        raise ValueError("a tree needs at least one shard, and every shard a positive weight")
    below = _children(tree)
    position = {parent: k for k, parent in enumerate(below)}
    # One array of children for each inner node; `next` is the child's own position.
    levels = F.array(*(
        F.array(*(
            F.struct(F.lit(child).alias("child"), F.lit(weight).alias("weight"), F.lit(position.get(child, 0)).alias("next"))
            for child, weight in children.items()
        ))
        for children in below.values()
    ))

    def draw(node: Column) -> Column:
        # 52 bits of the hash, moved off 0 and 1, make the uniform number
        uniform = (F.shiftrightunsigned(F.xxhash64(key, node["child"]), 12) + 0.5) / float(2**52)
        return F.struct((-F.log(uniform) / node["weight"]).alias("draw"), node["child"].alias("child"), node["next"].alias("next"))

    def winner(parent: Column) -> Column:
        return F.array_min(F.transform(F.get(levels, parent), draw))

    return winner(winner(winner(F.lit(0))["next"])["next"])["child"].cast("int")


def assign_shards(docs: DataFrame, tree: Tree, grown: Tree | None = None) -> DataFrame:
    """Return every row with its `shard` and, if a grown tree is given, its `grown_shard`.

    Columns of the input named like these are replaced.  Repeated rows and
    rows that share an id go to the same shard.
    """
    placed = docs.withColumn("shard", shard_of(F.col("doc_id"), tree))
    return placed.withColumn("grown_shard", shard_of(F.col("doc_id"), grown)) if grown else placed
