"""Stratified cross-validation folds, fold splits and class weights.

Folds: each ID gets a seeded hash, and the IDs of a label are cut in order of
their hashes into k folds whose sizes differ by at most one.  Only the few
hashes at which folds begin have to be found; a row's fold then follows from
its own ID and label, without a join.  Rows are counted per slice of the hash
range, and only the slices in which a fold begins are ordered, so no task
holds a whole class.

Copies of a reading count once and share its fold.  The assignment depends
only on the seed, k and the (ID, label) pairs, never on row order or
partitioning.
"""

from __future__ import annotations

import math
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Target number of IDs per slice of the hash range.
IDS_PER_BUCKET = 100_000


def _hash(id_col: str, seed: int) -> Column:
    return F.xxhash64(F.lit(int(seed)).cast("bigint"), F.col(id_col))


def fold_starts(df: DataFrame, k: int, seed: int, id_col: str, label_col: str, ids_per_bucket: int) -> dict[int, list[int]]:
    """Per label, the hashes at which its folds 1 .. k-1 begin."""
    bits = max(1, math.ceil(math.log2(max(1.0, df.count() / ids_per_bucket))))
    slice_of = F.shiftright("_h", 64 - bits)
    ids = df.select(F.col(label_col).alias("_label"), _hash(id_col, seed).alias("_h")).where("_label IS NOT NULL").distinct()
    sizes: dict[int, list[tuple[int, int]]] = {}
    for label, at, n in ids.groupBy("_label", slice_of.alias("_slice")).count().orderBy("_label", "_slice").collect():
        sizes.setdefault(label, []).append((at, n))

    wanted = []  # (label, slice, rank in the slice) of the first ID of each fold
    for label, slices in sizes.items():
        total = sum(n for _, n in slices)
        for first in (total * fold // k for fold in range(1, k)):
            for at, n in slices:
                if first < n:
                    wanted.append((label, at, first + 1))
                    break
                first -= n
    if not wanted:
        return {label: [] for label in sizes}
    held = reduce(or_, [(F.col("_label") == label) & (slice_of == at) for label, at in {w[:2] for w in wanted}])
    rank = F.row_number().over(Window.partitionBy("_label", "_slice").orderBy("_h"))
    ranked = ids.where(held).withColumn("_slice", slice_of).withColumn("_rank", rank)
    first_ids = ranked.where(F.col("_rank").isin(sorted({w[2] for w in wanted})))
    found = {(r["_label"], r["_slice"], r["_rank"]): r["_h"] for r in first_ids.collect()}
    return {label: [found[w] for w in wanted if w[0] == label] for label in sizes}


def assign_folds(
    df: DataFrame,
    k: int = 5,
    seed: int = 42,
    id_col: str = "ID",
    label_col: str = "label",
    fold_col: str = "fold",
    ids_per_bucket: int = IDS_PER_BUCKET,
) -> DataFrame:
    """Adds a stratified fold 0..k-1 to every row; rows with equal ID share it."""
    fold = F.lit(None).cast("int")
    for label, starts in fold_starts(df, k, seed, id_col, label_col, ids_per_bucket).items():
        passed = sum(((_hash(id_col, seed) >= F.lit(start)).cast("int") for start in starts), F.lit(0))
        fold = F.when(F.col(label_col) == label, passed).otherwise(fold)
    return df.withColumn(fold_col, fold)


def stratified_folds(labelled: DataFrame, k: int = 5, seed: int = 42, id_col: str = "ID", label_col: str = "label") -> DataFrame:
    """One row per distinct ID: (ID, label, fold)."""
    return assign_folds(labelled.select(id_col, label_col), k, seed, id_col, label_col).distinct()


def fold_split(with_fold: DataFrame, k: int, fold_col: str = "fold", label_col: str = "label") -> DataFrame:
    """Per fold: rows and positives on the training side and on the held-out side."""
    spark = with_fold.sparkSession
    per_fold = with_fold.groupBy(F.col(fold_col).cast("int").alias("fold")).agg(
        F.count(F.lit(1)).alias("h_n"), F.count_if(F.col(label_col) == 1).alias("h_pos")
    )
    folds = spark.range(k).select(F.col("id").cast("int").alias("fold"))
    everything = Window.partitionBy()
    # k rows: a window over the whole small table gives the totals.
    table = (
        folds.join(per_fold, "fold", "left")
        .fillna(0, ["h_n", "h_pos"])
        .withColumn("t_n", F.sum("h_n").over(everything) - F.col("h_n"))
        .withColumn("t_pos", F.sum("h_pos").over(everything) - F.col("h_pos"))
    )
    rows = F.array(
        F.struct(F.lit("train").alias("role"), F.col("t_n").alias("n"), F.col("t_pos").alias("positives")),
        F.struct(F.lit("holdout").alias("role"), F.col("h_n").alias("n"), F.col("h_pos").alias("positives")),
    )
    return table.select("fold", F.inline(rows))


def class_weights(labelled: DataFrame, positive_weight: float | None = 115.0, label_col: str = "label", weight_col: str = "weight") -> DataFrame:
    """Adds a training weight: positive_weight for label 1, 1.0 for label 0.

    positive_weight=None derives it as negatives / positives (one aggregate).
    """
    if positive_weight is None:
        row = labelled.agg(F.count_if(F.col(label_col) == 0).alias("neg"), F.count_if(F.col(label_col) == 1).alias("pos")).first()
        positive_weight = row["neg"] / row["pos"] if row["pos"] else 1.0
    return labelled.withColumn(
        weight_col, F.when(F.col(label_col) == 1, F.lit(float(positive_weight))).otherwise(F.lit(1.0))
    )
