"""Class-weighted boosted trees on Spark: presets, folds, scoring.

Every model of a job (the fold models, the refits, the members of a blend)
is fitted in a Spark task of its own, all side by side, from labelled rows
that Spark collapses, bounds and sends there.  Scoring and held-out losses
run where the rows are.

A fit sees about MAX_FIT_ROWS different labelled rows at most, chosen by a
seeded hash of their content before features are computed; copies travel as
a count.  Below that bound it sees all of them.  Fits are shared by the jobs
of a Spark application.
"""

from __future__ import annotations

import pickle
import time
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline.functions.columns import SENSORS
from faultline.operators.boosting import BoostedTrees, FittedTrees, LeafTables, fit, sigmoid
from faultline.session import materialise, remember

# Different labelled rows one fit may see: about half a gigabyte at 57 features.
MAX_FIT_ROWS = 1_000_000

# Single-model preset: 600 rounds, depth 8, 20 rows per leaf.
V1 = BoostedTrees("V1", rounds=600, learning_rate=0.05, max_depth=8, min_rows_per_leaf=20)
# Ensemble member A: 500 rounds, depth 9, 20 rows per leaf.
A = BoostedTrees("A", rounds=500, learning_rate=0.05, max_depth=9, min_rows_per_leaf=20, max_leaves=127)
# Ensemble member B: 500 rounds, depth 8, 10 rows per leaf, 80% row subsample, no leaf cap beyond the depth.
B = BoostedTrees("B", rounds=500, learning_rate=0.05, max_depth=8, min_rows_per_leaf=10, max_leaves=256, subsample=0.8)


# Column with a hash of the reading that a row's features follow from.
READING = "reading"


def with_reading(readings: DataFrame, by_day: bool = False) -> DataFrame:
    """Adds a hash of date and sensors, by which fits choose rows without computing their features.

    by_day: readings that differ in their time of day alone have the same features.
    """
    return readings.withColumn(READING, F.xxhash64(F.to_date("Date") if by_day else F.col("Date"), *SENSORS))


def feature_array(feature_cols: Sequence[str]) -> Column:
    return F.array(*[F.col(c).cast("double") for c in feature_cols]).alias("features")


def training_frame(matrix: DataFrame, feature_cols: Sequence[str], keep: Sequence[str] = ("ID",)) -> DataFrame:
    """Kept columns, label, fold and reading where present, and the features as one array.

    Nothing is stored: features that follow from a reading are cheaper to
    compute at every pass than to write and read.  Build the matrix on stored
    rows where folds or joins went before.
    """
    extra = [c for c in ("label", "fold", READING) if c in matrix.columns and c not in keep]
    return matrix.select(*keep, *extra, feature_array(feature_cols))


def spread(frame: DataFrame) -> DataFrame:
    """Spreads a stored table of fewer files than cores over the cores; leaves larger ones alone."""
    cores = frame.sparkSession.sparkContext.defaultParallelism
    return frame.repartition(cores) if len(frame.inputFiles()) < cores else frame


def feature_matrix(column: pa.Array) -> np.ndarray:
    """Feature arrays as a matrix with a row each."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def fit_models(
    frame: DataFrame, jobs: Sequence[tuple[BoostedTrees, int | None]], max_rows: int = MAX_FIT_ROWS
) -> list[FittedTrees]:
    """Fit each (preset, held-out fold or None) to the rows of `frame` outside that fold."""
    spark = frame.sparkSession
    source = (frame.semanticHash(), *frame.inputFiles(), max_rows)
    fitted = remember(spark, ("models", source), dict)
    todo = [job for job in dict.fromkeys(jobs) if job not in fitted]
    if todo:
        fitted.update(_fit_in_tasks(frame, todo, max_rows))
    return [fitted[job] for job in jobs]


def timed_fit(frame: DataFrame, preset: BoostedTrees, max_rows: int = MAX_FIT_ROWS) -> tuple[FittedTrees, float]:
    """Fit a preset to all rows of a stored frame anew; the model and the seconds it took."""
    start = time.perf_counter()
    fitted = _fit_in_tasks(frame, [(preset, None)], max_rows)
    return fitted[preset, None], time.perf_counter() - start


def bounded(frame: DataFrame, max_rows: int) -> DataFrame:
    """The rows a fit sees: all, or about `max_rows` different ones (with their copies) where there are more."""
    draw = F.xxhash64(F.lit(42), "label", "fold", READING if READING in frame.columns else "features")
    different = frame.agg(F.approx_count_distinct(draw)).first()[0]
    if different <= max_rows:
        return frame
    return frame.where(F.pmod(draw, F.lit(1_000_000)) < int(1_000_000 * max_rows / different))


def _fit_in_tasks(frame: DataFrame, jobs: list[tuple[BoostedTrees, int | None]], max_rows: int) -> dict:
    fold = F.col("fold") if "fold" in frame.columns else F.lit(None).cast("int").alias("fold")
    rows = bounded(frame.withColumn("fold", fold), max_rows).select("label", "fold", "features")
    rows = rows.withColumn("draw", F.xxhash64(F.lit(42), "label", "fold", "features"))
    rows = rows.groupBy("draw", "label", "fold", "features").agg(F.count(F.lit(1)).alias("copies"))
    wanted = [F.lit(i) if held is None else F.when(~F.col("fold").eqNullSafe(held), i) for i, (_, held) in enumerate(jobs)]
    per_job = rows.select(F.explode(F.array_compact(F.array(*wanted))).alias("job"), "draw", "label", "copies", "features")

    def fit_one(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        received = list(batches)
        if not received:
            return
        # One order whatever the shuffle delivered, so that a repeated task fits the same trees.
        table = pa.Table.from_batches(received).sort_by("draw").combine_chunks()
        job = table["job"][0].as_py()
        label, copies = (table[c].to_numpy().astype(float) for c in ("label", "copies"))
        model = fit(jobs[job][0], feature_matrix(table["features"].chunk(0)), label, copies)
        yield pa.RecordBatch.from_pydict({"job": pa.array([job], pa.int32()), "model": [pickle.dumps(model)]})

    # Partition i holds exactly the rows of fit i; only the fitted trees reach the driver.
    models = per_job.repartitionById(len(jobs), F.col("job")).mapInArrow(fit_one, "job int, model binary").collect()
    if len(models) < len(jobs):
        raise ValueError("a fit has no labelled rows outside its held-out fold")
    return {jobs[row["job"]]: pickle.loads(row["model"]) for row in models}


def first_rounds(model: FittedTrees, rounds: int) -> FittedTrees:
    """The model as it was after so many rounds."""
    return replace(model, roots=model.roots[:rounds])


def mean_probability(models: Sequence[FittedTrees], df: DataFrame, out_col: str = "score") -> DataFrame:
    """Adds the mean class-1 probability of several models, in one pass over the rows."""

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tables = [LeafTables(model) for model in models]
        for features in batches:
            x = feature_matrix(features)
            total = np.zeros(len(x))
            for table in tables:
                for margin in table.margins(x):
                    pass
                total += sigmoid(margin)
            yield pa.array(total / len(models))

    return df.withColumn(out_col, score("features"))


def probability(model: FittedTrees, df: DataFrame, out_col: str = "probability") -> DataFrame:
    """Adds the class-1 probability of a fitted model."""
    return mean_probability([model], df, out_col)


@dataclass
class CrossValidated:
    """The fold models of a blend of presets and, once asked for, its out-of-fold scores."""

    frame: DataFrame
    presets: tuple[BoostedTrees, ...]
    fold_models: list[list[FittedTrees]]  # [fold][member]
    k: int

    @property
    def scores(self) -> DataFrame:
        """Kept columns, fold, label and score of every row; stored by the first use."""

        def score() -> DataFrame:
            parts = [mean_probability(models, self.frame.where(F.col("fold") == f)) for f, models in enumerate(self.fold_models)]
            return materialise(reduce(DataFrame.unionByName, [part.drop("features", READING) for part in parts]))

        key = ("scores", self.frame.semanticHash(), *self.frame.inputFiles(), *self.presets, self.k)
        return remember(self.frame.sparkSession, key, score)


def cross_validate(
    frame: DataFrame, presets: Sequence[BoostedTrees], k: int, refit: bool = True
) -> tuple[CrossValidated, list[FittedTrees]]:
    """Fit every (fold, member) model and, unless `refit` is false, the full refits together.

    `frame` is a training frame with a fold column.  Each held-out fold is
    scored only by models trained without it, by the mean of the members'
    probabilities.
    """
    jobs = [(p, f) for f in range(k) for p in presets] + [(p, None) for p in presets if refit]
    models = fit_models(frame, jobs)
    per_fold = [models[f * len(presets) : (f + 1) * len(presets)] for f in range(k)]
    return CrossValidated(frame, tuple(presets), per_fold, k), models[k * len(presets) :]


def member_scores(frame: DataFrame, fold_models: Sequence[Sequence[FittedTrees]], names: Sequence[str]) -> DataFrame:
    """Out-of-fold probability of every member of a blend, in a column of its own."""
    parts = []
    for fold, models in enumerate(fold_models):
        part = frame.where(F.col("fold") == fold)
        for name, model in zip(names, models):
            part = probability(model, part, name)
        parts.append(part.drop("features", READING))
    return reduce(DataFrame.unionByName, parts)


def logloss_curve(model: FittedTrees, holdout: DataFrame) -> list[float]:
    """Unweighted held-out log loss after each boosting round (no early stopping)."""

    def losses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = LeafTables(model)
        for batch in batches:
            sign = 1.0 - 2.0 * batch["label"].to_numpy()
            sums = [float(np.logaddexp(0.0, sign * margin).sum()) for margin in tables.margins(feature_matrix(batch["features"]))]
            yield pa.RecordBatch.from_pydict(
                {"round": pa.array(range(len(sums)), pa.int32()), "loss": sums, "n": pa.array([len(sign)] * len(sums), pa.int64())}
            )

    per_batch = holdout.select("label", "features").mapInArrow(losses, "round int, loss double, n bigint")
    curve = per_batch.groupBy("round").agg((F.sum("loss") / F.sum("n")).alias("loss")).orderBy("round")
    return [row["loss"] for row in curve.collect()]


def split_counts(model: FittedTrees, feature_names: Sequence[str]) -> list[tuple[str, int]]:
    """Number of internal nodes splitting on each feature, over all trees."""
    return list(zip(feature_names, model.split_counts(len(feature_names))))


NODE_SCHEMA = (
    "tree int, node int, left_node int, right_node int, feature string, threshold double, "
    "rows bigint, grad double, hess double, value double, base double"
)


def node_table(spark: SparkSession, model: FittedTrees, feature_names: Sequence[str]) -> DataFrame:
    """A fitted model as one row per tree node, numbered from its tree's root (0).

    Rows with feature <= threshold go to left_node.  rows, grad and hess sum up
    the stored rows that reached the node while it was fitted, their gradients
    and curvatures.  A row's log odds are base and the values of its leaves.
    """
    last = np.append(model.roots[1:], len(model.value))
    rows = []
    for tree, (root, end) in enumerate(zip(model.roots.tolist(), last.tolist()), 1):
        for at in range(root, end):
            left, right = model.child[at].tolist()
            gradient, curvature, count = model.sums[at].tolist()
            split = (left - root, right - root, feature_names[model.feature[at]], float(model.cut[at]), None)
            links = split if left != at else (None, None, None, None, float(model.value[at]))
            rows.append((tree, at - root, *links[:4], round(count), gradient, curvature, links[4], model.base))
    return spark.createDataFrame(rows, NODE_SCHEMA)
