"""Model jobs over a folder of sensor tables.

Every job reads train_readings and test_readings from the folder, builds
the features of its preset, fits boosted trees on Spark and returns a
DataFrame.  Fits are shared across jobs within a session (see
faultline.operators.training), so running several of these jobs in one
session pays for each distinct fit once.
"""

from __future__ import annotations

import datetime as dt
import logging
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline.functions.columns import epoch_ms_to_ts
from faultline.operators import isolation, metrics
from faultline.operators.calibration import calibration_table, fit_calibration
from faultline.operators.daily import pool_readings
from faultline.operators.features import LOGS, SINGLE_MODEL_FEATURES, sensor_logs
from faultline.operators.grading import grade_submission
from faultline.operators.trailing_spread import trailing_reading_std
from faultline.operators.training import (
    NODE_SCHEMA,
    READING,
    V1,
    BoostedTrees,
    cross_validate,
    fit_models,
    logloss_curve,
    mean_probability,
    member_scores,
    node_table,
    probability,
    spread,
    timed_fit,
    training_frame,
    with_reading,
)
from faultline.plans import scoring
from faultline.plans.matrices import single_matrix
from faultline.session import materialise, output_dir, stable_path
from faultline.sources.readings import HOLDOUT, TEST, TRAIN, all_train_rows, load_test, load_train, read_table
from faultline.sources.submission import read_csv

log = logging.getLogger(__name__)

ADDED_SPREAD = ["std7_X3", "std7_X4"]


def _raw(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, base_dir, TRAIN), read_table(spark, base_dir, TEST)


def _single(spark: SparkSession, base_dir: str, refit: bool = True):
    train, test = _raw(spark, base_dir)
    data = scoring.single_training_set(train, test, scoring.SINGLE.folds, scoring.SINGLE.seed)
    cv, refits = scoring.cross_validated(scoring.SINGLE, data, refit)
    return data, cv, refits


def _ensemble(spark: SparkSession, base_dir: str, refit: bool = True):
    train, test = _raw(spark, base_dir)
    data = scoring.ensemble_training_set(train, test, scoring.ENSEMBLE.folds, scoring.ENSEMBLE.seed)
    cv, refits = scoring.cross_validated(scoring.ENSEMBLE, data, refit)
    return data, cv, refits


def _refit_member(spark: SparkSession, base_dir: str, member: int):
    """The ensemble's rows and one of its members fitted to all labelled readings."""
    train, test = _raw(spark, base_dir)
    data = scoring.ensemble_training_set(train, test, scoring.ENSEMBLE.folds, scoring.ENSEMBLE.seed)
    return data, fit_models(data.train, [(scoring.ENSEMBLE.members[member], None)])[0]


def single_model_parts(spark: SparkSession, base_dir: str):
    """The refit single-model preset and its out-of-fold threshold (for scoring elsewhere)."""
    _, cv, refits = _single(spark, base_dir)
    threshold, _ = metrics.tune_threshold(cv.scores, scoring.SINGLE.step)
    return refits[0], threshold


def single_model_scoring(spark: SparkSession, base_dir: str) -> DataFrame:
    """Submission of the single-model job, also written as CSV under the checkpoint folder."""
    train, test = _raw(spark, base_dir)
    out = output_dir(spark, "single_model_scoring", base_dir)
    return scoring.run(spark, train, test, scoring.SINGLE, output_path=out).predictions


def ensemble_scoring(spark: SparkSession, base_dir: str) -> DataFrame:
    """Submission of the two-member ensemble job, also written as CSV."""
    train, test = _raw(spark, base_dir)
    out = output_dir(spark, "ensemble_scoring", base_dir)
    return scoring.run(spark, train, test, scoring.ENSEMBLE, output_path=out).predictions


def out_of_fold_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """One held-out probability per distinct labelled ID, from the model not trained on its fold."""
    _, cv, _ = _single(spark, base_dir, refit=False)
    return cv.scores.select("ID", F.col("fold").cast("int"), F.col("label").cast("int"), "score").dropDuplicates(["ID"])


def calibrated_scoring(spark: SparkSession, base_dir: str) -> DataFrame:
    """Anomaly probability of each test reading, corrected for the class weight that inflates scores.

    The correction is learnt from out-of-fold scores.  Its table of steps is
    written under the checkpoint folder, and the log loss before and after is logged.
    """
    data, _, refits = _single(spark, base_dir)
    scores = materialise(out_of_fold_scores(spark, base_dir))
    calibration = fit_calibration(scores)
    calibrated = calibration.apply(scores)
    calibration_table(calibrated).write.mode("overwrite").parquet(f"{output_dir(spark, 'calibrated_scoring', base_dir)}/calibration")
    log.info("out-of-fold log loss: %.5f, calibrated %.5f", metrics.log_loss(scores), metrics.log_loss(calibrated, "probability"))
    return calibration.apply(probability(refits[0], data.test, "score")).select("ID", "score", "probability")


def submission_f1(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score held-out readings with the single model, write the submission, and grade the file as read back.

    Their labels are read for grading only.
    """
    labelled = read_table(spark, base_dir, HOLDOUT)
    out = output_dir(spark, "submission_f1", base_dir)
    scoring.run(spark, read_table(spark, base_dir, TRAIN), labelled.drop("target"), scoring.SINGLE, output_path=out)
    return grade_submission(read_csv(spark, out), labelled)


def boosted_tree_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """The single model fitted to all labelled readings as a table of tree nodes, also written under the checkpoint folder.

    Each tree's root counts the labelled rows, or those of the sample where a
    fit has more different rows than it may see.
    """
    data = scoring.single_training_set(read_table(spark, base_dir, TRAIN), None, scoring.SINGLE.folds, scoring.SINGLE.seed)
    model = fit_models(data.train, [(scoring.SINGLE.members[0], None)])[0]
    path = f"{output_dir(spark, 'boosted_tree_export', base_dir)}/nodes"
    node_table(spark, model, data.features).write.mode("overwrite").parquet(path)
    return spark.read.schema(NODE_SCHEMA).parquet(path)


def extra_feature_gain(spark: SparkSession, base_dir: str) -> DataFrame:
    """Out-of-fold F1 of the single model without and with the isolation score and the seven-day sensor spread.

    Both feature sets use the same folds; added_splits counts the splits that
    the five fold models make on added features.
    """
    plan = scoring.SINGLE
    data, base, _ = _single(spark, base_dir, refit=False)
    pooled = pool_readings(all_train_rows(spark, base_dir), load_test(spark, base_dir))
    by_day = materialise(trailing_reading_std(pooled).select("day", *ADDED_SPREAD))
    scored = isolation.score(sensor_logs(data.folded), isolation.fit(pooled, LOGS)).drop(*LOGS)
    joined = scored.withColumn("day", F.to_date("Date")).join(by_day, "day", "left").fillna(0, subset=ADDED_SPREAD)
    added = ["iso_score", *ADDED_SPREAD]
    features = [*SINGLE_MODEL_FEATURES, *added]
    frame = training_frame(single_matrix(with_reading(materialise(joined), by_day=True), extra=("fold", READING, *added)), features)
    extended, _ = cross_validate(frame, plan.members, plan.folds, refit=False)

    rows = []
    for name, cv, width in (("base", base, len(SINGLE_MODEL_FEATURES)), ("extended", extended, len(features))):
        threshold, f1 = metrics.tune_threshold(cv.scores, plan.step)
        splits = sum(sum(model.split_counts(width)[len(SINGLE_MODEL_FEATURES) :]) for (model,) in cv.fold_models)
        rows.append((name, width, threshold, f1, splits))
    return spark.createDataFrame(rows, "feature_set string, features int, threshold double, f1 double, added_splits bigint")


def blend_weight_tuning(spark: SparkSession, base_dir: str) -> DataFrame:
    """Best threshold and out-of-fold F1 for each weight of member A in the blend; the best weight is marked.

    On equal F1 the weight nearest one half is chosen, then the lower one.
    """
    data, cv, _ = _ensemble(spark, base_dir, refit=False)
    scores = member_scores(data.train, cv.fold_models, ["a", "b"])
    best = {r["tenth"]: (r["threshold"], r["f1"]) for r in metrics.blend_sweep(scores, range(11), scoring.ENSEMBLE.step).collect()}
    found = [(tenth, *best.get(tenth, (metrics.FALLBACK_THRESHOLD, 0.0))) for tenth in range(11)]
    chosen = min(found, key=lambda r: (-r[2], abs(r[0] - 5), r[0]))
    rows = [(tenth / 10, threshold, f1, tenth == chosen[0]) for tenth, threshold, f1 in found]
    return spark.createDataFrame(rows, "weight double, threshold double, f1 double, chosen boolean")


def model_fit_timings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Seconds and rounds per second of one fresh fit of each preset to all labelled readings.

    The rows are added to a table under the checkpoint folder that keeps the
    timings of earlier runs and of other tables.
    """
    train, test = _raw(spark, base_dir)
    single = scoring.single_training_set(train, test, scoring.SINGLE.folds, scoring.SINGLE.seed)
    ensemble = scoring.ensemble_training_set(train, test, scoring.ENSEMBLE.folds, scoring.ENSEMBLE.seed)
    # The clock starts at finished features.
    single, ensemble = (replace(data, train=spread(materialise(data.train.drop("ID")))) for data in (single, ensemble))

    def measure(data: scoring.TrainingSet, preset: BoostedTrees) -> tuple:
        train = data.train
        labelled = train.count()
        _, seconds = timed_fit(train, preset)
        return preset.name, labelled, len(data.features), preset.rounds, seconds, preset.rounds / seconds

    # Side by side, since a fit keeps one core busy.
    fits = [(ensemble, member) for member in scoring.ENSEMBLE.members] + [(single, scoring.SINGLE.members[0])]
    with ThreadPoolExecutor(len(fits)) as pool:
        rows = list(pool.map(measure, *zip(*fits)))
    timings = spark.createDataFrame(rows, "preset string, rows bigint, features int, rounds int, seconds double, rounds_per_second double")
    kept = timings.withColumns({"tables": F.lit(base_dir), "measured_at": F.current_timestamp()})
    kept.write.mode("append").parquet(stable_path(spark, "outputs", "model_fit_timings"))
    return timings


def fold_averaged_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean probability of the five fold models on each test reading."""
    data, cv, _ = _single(spark, base_dir, refit=False)
    models = [m[0] for m in cv.fold_models]
    return mean_probability(models, data.test).select("ID", "score", F.lit(len(models)).alias("n_models"))


def refit_and_score(spark: SparkSession, base_dir: str) -> DataFrame:
    """Refit probabilities of test readings with the out-of-fold threshold applied."""
    data, cv, refits = _single(spark, base_dir)
    threshold, _ = metrics.tune_threshold(cv.scores, 0.01)
    probs = probability(refits[0], data.test).select("ID", "probability")
    return probs.select(
        "ID", "probability", F.lit(threshold).alias("threshold"), metrics.predict_at("probability", threshold).alias("pred")
    )


def oof_threshold_sweep(spark: SparkSession, base_dir: str) -> DataFrame:
    """F1, TP, FP and FN of the single-model out-of-fold scores at every point of both grids.

    The trade-off behind the tuned threshold: how fast precision is lost as
    the threshold falls, from the same fits as the scoring job.
    """
    _, cv, _ = _single(spark, base_dir, refit=False)
    return metrics.threshold_sweep(cv.scores)


def validation_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    """Held-out log loss after every boosting round of each fold model."""
    data, cv, _ = _single(spark, base_dir, refit=False)
    rows = []
    for fold, members in enumerate(cv.fold_models):
        losses = logloss_curve(members[0], data.train.where(F.col("fold") == fold))
        rows += [(fold, r + 1, float(v)) for r, v in enumerate(losses)]
    return spark.createDataFrame(rows, "fold int, round int, logloss double")


def primary_model_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Probability of each test reading from member A refit on all labelled readings."""
    data, model = _refit_member(spark, base_dir, 0)
    return probability(model, data.test).select("ID", "probability")


def secondary_model_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Probability of each test reading from member B refit on all labelled readings."""
    data, model = _refit_member(spark, base_dir, 1)
    return probability(model, data.test).select("ID", "probability")


def feature_importance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Split counts of member A refit on all labelled readings, ranked, top 15 marked."""
    data, model = _refit_member(spark, base_dir, 0)
    return scoring.importance_table(spark, model, data.features, scoring.ENSEMBLE.top_features)


def oof_threshold_tuning(spark: SparkSession, base_dir: str) -> DataFrame:
    """Chosen threshold of the blend with its pooled out-of-fold F1 and per-fold F1 summary."""
    _, cv, _ = _ensemble(spark, base_dir, refit=False)
    oof = cv.scores
    threshold, f1 = metrics.tune_threshold(oof, scoring.ENSEMBLE.step)
    summary = metrics.cv_summary(metrics.fold_f1(oof, 0.5))
    return summary.select(F.lit(threshold).alias("threshold"), F.lit(f1).alias("oof_f1"), "mean_f1", "std_f1")


def time_based_validation(spark: SparkSession, base_dir: str, holdout_days: int = 91) -> DataFrame:
    """Train preset V1 on readings up to a cutoff day, validate on the last three months."""
    labelled = load_train(spark, base_dir).rows.where(F.col("Date").isNotNull())
    last_day = labelled.agg(F.max(F.to_date("Date"))).first()[0]
    cutoff: dt.date = last_day - dt.timedelta(days=holdout_days)
    split = labelled.withColumn("fold", (F.to_date("Date") > F.lit(cutoff)).cast("int"))
    frame = training_frame(single_matrix(with_reading(spread(split), by_day=True), extra=("fold", READING)), SINGLE_MODEL_FEATURES)
    model = fit_models(frame, [(V1, 1)])[0]
    scored = materialise(probability(model, frame.where("fold = 1"), "score"))
    threshold, f1 = metrics.tune_threshold(scored, 0.01)
    counts = frame.groupBy().agg(F.count_if(F.col("fold") == 0).alias("n_train"), F.count_if(F.col("fold") == 1).alias("n_valid"))
    return counts.select(F.lit(cutoff).alias("cutoff"), "n_train", "n_valid", F.lit(threshold).alias("threshold"), F.lit(f1).alias("f1"))


def same_date_flip(spark: SparkSession, base_dir: str, margin: float = 0.5) -> DataFrame:
    """Single-model predictions with borderline negatives flipped on dates scored all positive.

    A test reading is flipped to 1 when its probability lies within
    `margin` x threshold below the threshold and every other reading of its
    date is predicted 1.  Per-date counts come from a grouped aggregate
    joined back, so a hot date is counted with partial aggregation instead
    of being gathered in one window partition.
    """
    data, cv, refits = _single(spark, base_dir)
    threshold, _ = metrics.tune_threshold(cv.scores, 0.01)
    test_rows = read_table(spark, base_dir, TEST).select("ID", epoch_ms_to_ts("Date").alias("Date"))
    probs = materialise(probability(refits[0], data.test).select("ID", "probability")).join(test_rows, "ID")
    return metrics.flip_same_date(probs, threshold, margin).select(
        "ID", "Date", "probability", "pred", "flipped", "target"
    )


def _isolation_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    pooled = pool_readings(all_train_rows(spark, base_dir), load_test(spark, base_dir))
    logs = [f"log_X{i}" for i in range(1, 6)]
    forest = isolation.fit(pooled, logs)
    return isolation.score(pooled.select("source", "ID", "Date", *logs), forest)


def isolation_score_feature(spark: SparkSession, base_dir: str) -> DataFrame:
    """Isolation-forest score over the five sensor logs for every train and test reading."""
    return _isolation_scores(spark, base_dir).select("source", "ID", "iso_score")


def daily_isolation_rate(spark: SparkSession, base_dir: str, cutoff: float = 0.6) -> DataFrame:
    """Per date: readings, share with an isolation score above `cutoff`, and the labelled anomaly rate.

    Puts the unsupervised score beside the labels: dates where many readings
    are easy to isolate should be the dates where faults cluster.
    """
    scores = _isolation_scores(spark, base_dir).where(F.col("Date").isNotNull())
    labels = all_train_rows(spark, base_dir).select("ID", "label").where(F.col("label").isNotNull())
    joined = scores.join(labels.dropDuplicates(["ID"]), "ID", "left")
    return joined.groupBy("Date").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg((F.col("iso_score") > F.lit(cutoff)).cast("double")).alias("isolated_share"),
        F.count("label").alias("labelled"),
        F.avg(F.col("label").cast("double")).alias("anomaly_rate"),
    )
