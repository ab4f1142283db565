"""Thresholds, confusion counts, F1 and threshold tuning over (label, score) tables.

Every function takes any DataFrame with a 0/1 label column and a score
column, so it serves model scores and rule scores alike.  The threshold
sweep reads the scores once: scores are bucketed against the union of the
grid points, counted per bucket (partial aggregation, so a hot bucket is no
problem) and turned into true and false positives for every grid point with
running sums over the small bucket table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# The two tuning grids: step 0.01 (0.01..0.89) and step 0.005 (0.01..0.895).
GRID_START = 0.01
GRID_STOP = 0.90
GRID_STEPS = (0.01, 0.005)
FALLBACK_THRESHOLD = 0.5


def threshold_grid(step: float, start: float = GRID_START, stop: float = GRID_STOP) -> list[float]:
    """Grid points start + i * ((start + step) - start) for every point below stop.

    The spacing is computed as (start + step) - start, in doubles, so the
    points are bit-identical to those of a half-open numeric range.
    """
    delta = (start + step) - start
    n = int(-(-(stop - start) // step))
    points = [start + i * delta for i in range(n)]
    return [p for p in points if p < stop]


def predict_at(score: str | Column, threshold: float | Column) -> Column:
    """1 when score >= threshold (a score equal to the threshold is positive)."""
    s = F.col(score) if isinstance(score, str) else score
    t = threshold if isinstance(threshold, Column) else F.lit(float(threshold))
    return F.when(s >= t, F.lit(1)).otherwise(F.lit(0))


def apply_threshold(df: DataFrame, threshold: float, score_col: str = "score", pred_col: str = "pred") -> DataFrame:
    return df.withColumn(pred_col, predict_at(score_col, threshold))


def _f1(tp: Column, fp: Column, fn: Column) -> Column:
    return F.coalesce(F.try_divide((2 * tp).cast("double"), (2 * tp + fp + fn).cast("double")), F.lit(0.0))


def _ratio0(num: Column, den: Column) -> Column:
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def confusion_counts(pred_label: DataFrame, label_col: str = "label", pred_col: str = "pred", by: Sequence[str] = ()) -> DataFrame:
    """tp, fp, fn, tn (per group in `by`) from 0/1 label and prediction columns."""
    y, p = F.col(label_col), F.col(pred_col)
    return pred_label.groupBy(*by).agg(
        F.count_if((y == 1) & (p == 1)).alias("tp"),
        F.count_if((y == 0) & (p == 1)).alias("fp"),
        F.count_if((y == 1) & (p == 0)).alias("fn"),
        F.count_if((y == 0) & (p == 0)).alias("tn"),
    )


def f1_at_threshold(scored: DataFrame, threshold: float, label_col: str = "label", score_col: str = "score") -> DataFrame:
    """One row: confusion counts, precision, recall and binary F1 of class 1."""
    counts = confusion_counts(scored.withColumn("_pred", predict_at(score_col, threshold)), label_col, "_pred")
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    return counts.select(
        F.lit(float(threshold)).alias("threshold"),
        "tp", "fp", "fn", "tn",
        _ratio0(tp, tp + fp).alias("precision"),
        _ratio0(tp, tp + fn).alias("recall"),
        _f1(tp, fp, fn).alias("f1"),
    )


def fold_f1(scored: DataFrame, threshold: float = 0.5, fold_col: str = "fold", label_col: str = "label", score_col: str = "score") -> DataFrame:
    """Binary F1 at a threshold within each fold's held-out rows."""
    counts = confusion_counts(scored.withColumn("_pred", predict_at(score_col, threshold)), label_col, "_pred", by=[fold_col])
    return counts.select(
        F.col(fold_col).cast("int").alias("fold"),
        (F.col("tp") + F.col("fp") + F.col("fn") + F.col("tn")).alias("n"),
        "tp", "fp", "fn",
        _f1(F.col("tp"), F.col("fp"), F.col("fn")).alias("f1"),
    )


def cv_summary(per_fold: DataFrame, f1_col: str = "f1") -> DataFrame:
    """Number of folds, mean and population std of per-fold F1."""
    return per_fold.agg(
        F.count(f1_col).cast("int").alias("folds"),
        F.avg(f1_col).alias("mean_f1"),
        F.stddev_pop(f1_col).alias("std_f1"),
    )


def threshold_sweep(
    scored: DataFrame,
    steps: Sequence[float] = GRID_STEPS,
    label_col: str = "label",
    score_col: str = "score",
) -> DataFrame:
    """F1 at every point of each grid: (step, i, threshold, tp, fp, fn, f1).

    One pass over the scores whatever the number of grid points.  A score
    is >= a grid point exactly when its bucket lies above the point's.
    """
    spark = scored.sparkSession
    grids = {float(s): threshold_grid(s) for s in steps}
    points = sorted({p for g in grids.values() for p in g})
    splits = [float("-inf"), *points, float("inf")]
    bucketed = Bucketizer(splits=splits, inputCol="_s", outputCol="_b", handleInvalid="keep").transform(
        scored.select(F.col(score_col).cast("double").alias("_s"), F.col(label_col).alias("_y"))
    )
    per_bucket = bucketed.groupBy(F.col("_b").cast("int").alias("b")).agg(
        F.count_if(F.col("_y") == 1).alias("pos"),
        F.count_if(F.col("_y") == 0).alias("neg"),
    )
    all_buckets = spark.range(len(splits)).select(F.col("id").cast("int").alias("b"))
    tail = Window.orderBy(F.desc("b")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = (
        all_buckets.join(per_bucket, "b", "left")
        .fillna(0, ["pos", "neg"])
        .select(
            "b",
            F.sum("pos").over(tail).alias("tp"),
            F.sum("neg").over(tail).alias("fp"),
            F.sum("pos").over(Window.orderBy("b").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("pos_total"),
        )
    )
    index = {p: j for j, p in enumerate(points)}
    grid_rows = [(step, i, t, index[t] + 1) for step, g in grids.items() for i, t in enumerate(g)]
    grid = spark.createDataFrame(grid_rows, "step double, i int, threshold double, b int")
    tp, fp = F.col("tp"), F.col("fp")
    fn = F.col("pos_total") - tp
    return (
        grid.join(F.broadcast(cum), "b", "left")
        .select("step", "i", "threshold", "tp", "fp", fn.alias("fn"), _f1(tp, fp, fn).alias("f1"))
        .orderBy(F.desc("step"), "i")
    )


def best_threshold(sweep: DataFrame, fallback: float = FALLBACK_THRESHOLD) -> DataFrame:
    """Per grid step: the threshold with the highest F1, lowest on ties.

    When no point has F1 above 0 the threshold is the fallback and F1 is 0.
    """
    w = Window.partitionBy("step").orderBy(F.desc("f1"), F.asc("threshold"))
    top = sweep.withColumn("_r", F.row_number().over(w)).where("_r = 1")
    positive = F.col("f1") > 0
    return top.select(
        "step",
        F.when(positive, F.col("threshold")).otherwise(F.lit(float(fallback))).alias("threshold"),
        F.when(positive, F.col("f1")).otherwise(F.lit(0.0)).alias("f1"),
    ).orderBy(F.desc("step"))


def tune_threshold(scored: DataFrame, step: float = 0.01, label_col: str = "label", score_col: str = "score") -> tuple[float, float]:
    """(threshold, F1) of the best grid point for one step; a single small row reaches the driver."""
    row = best_threshold(threshold_sweep(scored, [step], label_col, score_col)).first()
    return float(row["threshold"]), float(row["f1"])


def classification_report(pred_label: DataFrame, label_col: str = "label", pred_col: str = "pred") -> DataFrame:
    """Per-class precision, recall, F1 and support, with accuracy and macro / weighted averages."""
    c = confusion_counts(pred_label, label_col, pred_col)
    tp, fp, fn, tn = (F.col(x) for x in ("tp", "fp", "fn", "tn"))
    total = tp + fp + fn + tn
    # Class 1 ("Anomaly") and class 0 ("Normal"), seen from each class.
    p1, r1, f1_1, s1 = _ratio0(tp, tp + fp), _ratio0(tp, tp + fn), _f1(tp, fp, fn), tp + fn
    p0, r0, f1_0, s0 = _ratio0(tn, tn + fn), _ratio0(tn, tn + fp), _f1(tn, fn, fp), tn + fp
    acc = _ratio0(tp + tn, total)

    def wavg(a: Column, b: Column) -> Column:
        return _ratio0(a * s0 + b * s1, total)

    rows = F.array(
        F.struct(F.lit("Normal").alias("row"), p0.alias("precision"), r0.alias("recall"), f1_0.alias("f1"), s0.alias("support")),
        F.struct(F.lit("Anomaly").alias("row"), p1.alias("precision"), r1.alias("recall"), f1_1.alias("f1"), s1.alias("support")),
        F.struct(F.lit("accuracy").alias("row"), F.lit(None).cast("double").alias("precision"), F.lit(None).cast("double").alias("recall"), acc.alias("f1"), total.alias("support")),
        F.struct(F.lit("macro avg").alias("row"), ((p0 + p1) / 2).alias("precision"), ((r0 + r1) / 2).alias("recall"), ((f1_0 + f1_1) / 2).alias("f1"), total.alias("support")),
        F.struct(F.lit("weighted avg").alias("row"), wavg(p0, p1).alias("precision"), wavg(r0, r1).alias("recall"), wavg(f1_0, f1_1).alias("f1"), total.alias("support")),
    )
    return c.select(F.inline(rows)).select(
        "row", "precision", "recall", "f1", F.col("support").cast("bigint").alias("support")
    )


def prediction_summary(pred: DataFrame, pred_col: str = "pred") -> DataFrame:
    """Rows, rows predicted 1 and their share."""
    return pred.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col(pred_col) == 1).alias("predicted"),
    ).withColumn("share", _ratio0(F.col("predicted"), F.col("rows")))


def blend_scores(df: DataFrame, score_cols: Sequence[str], weights: Sequence[float] | None = None, out_col: str = "blend") -> DataFrame:
    """Weighted sum of score columns; weights default to equal and must sum to 1."""
    if weights is None:
        weights = [1.0 / len(score_cols)] * len(score_cols)
    if len(weights) != len(score_cols) or abs(sum(weights) - 1.0) > 1e-9:
        raise ValueError("one weight per score column, summing to 1")
    expr = None
    for c, w in zip(score_cols, weights):
        term = F.lit(float(w)) * F.col(c)
        expr = term if expr is None else expr + term
    return df.withColumn(out_col, expr)


def blend_sweep(scored: DataFrame, tenths: Sequence[int], step: float = 0.005, first: str = "a", second: str = "b", label_col: str = "label") -> DataFrame:
    """The best threshold of every blend weight in one pass: (tenth, f1, threshold), weights without positive F1 left out.

    A blend is weight x first + (1 - weight) x second, with weight = tenth / 10.
    Scores are counted per weight and bucket between grid points first.
    """
    points = threshold_grid(step)
    blends = [F.struct(F.lit(t).alias("tenth"), (F.lit(t / 10) * F.col(first) + F.lit(1 - t / 10) * F.col(second)).alias("_s")) for t in tenths]
    rows = scored.select(F.col(label_col).alias("_y"), F.inline(F.array(*blends)))
    bucketed = Bucketizer(splits=[float("-inf"), *points, float("inf")], inputCol="_s", outputCol="_b").transform(rows)
    counts = bucketed.groupBy("tenth", F.col("_b").cast("int").alias("b")).agg(
        F.count_if(F.col("_y") == 1).alias("pos"), F.count_if(F.col("_y") == 0).alias("neg")
    )
    # Bucket b holds the scores that reach the first b grid points.
    reached = counts.where("b > 0").select("tenth", "pos", "neg", F.explode(F.sequence(F.lit(0), F.col("b") - 1)).alias("i"))
    sums = reached.groupBy("tenth", "i").agg(F.sum("pos").alias("tp"), F.sum("neg").alias("fp"))
    positives = counts.groupBy("tenth").agg(F.sum("pos").alias("positives"))
    f1 = _f1(F.col("tp"), F.col("fp"), F.col("positives") - F.col("tp"))
    graded = sums.join(positives, "tenth").select("tenth", F.struct(f1.alias("f1"), (-F.col("i")).alias("i")).alias("graded"))
    best = graded.groupBy("tenth").agg(F.max("graded").alias("best")).where("best.f1 > 0")
    return best.select("tenth", "best.f1", F.get(F.array(*map(F.lit, points)), -F.col("best.i")).alias("threshold"))


def log_loss(scored: DataFrame, score_col: str = "score", label_col: str = "label") -> float:
    """Mean log loss of probabilities, which are kept 1e-15 away from 0 and 1."""
    p = F.least(F.greatest(F.col(score_col), F.lit(1e-15)), F.lit(1 - 1e-15))
    return scored.agg(F.avg(-F.ln(F.when(F.col(label_col) == 1, p).otherwise(1 - p)))).first()[0]


def flip_same_date(scored: DataFrame, threshold: float, margin: float = 0.5, date_col: str = "Date", score_col: str = "probability") -> DataFrame:
    """Predictions with borderline negatives flipped on dates whose other readings are all positive.

    A reading is borderline when its score lies in [threshold x (1 - margin),
    threshold).  It becomes 1 when every reading of its date that is not
    borderline is predicted 1, and there is at least one such reading.  Per-date counts are a grouped aggregate
    joined back, so a hot date is counted with partial aggregation rather
    than gathered in one window partition.  Adds pred, flipped and target.
    """
    pred = scored.withColumn("pred", predict_at(score_col, threshold))
    borderline = (F.col("pred") == 0) & (F.col(score_col) >= F.lit(threshold * (1.0 - margin)))
    per_date = pred.where(F.col(date_col).isNotNull()).groupBy(date_col).agg(
        F.count_if(~F.coalesce(borderline, F.lit(False))).alias("_n"), F.sum("pred").alias("_pos")
    )
    joined = pred.join(per_date, date_col, "left")
    others_positive = (F.col("_n") >= 1) & (F.col("_pos") == F.col("_n"))
    flipped = F.coalesce(borderline & others_positive, F.lit(False))
    return joined.withColumn("flipped", flipped).withColumn(
        "target", F.when(flipped, F.lit("1")).otherwise(F.col("pred").cast("string"))
    ).drop("_n", "_pos")
