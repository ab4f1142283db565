"""End-to-end scoring jobs: features, cross-validation, tuned threshold, refit, submission.

Two presets:

* single model: 25 row features, preset V1, 5 stratified folds, grid step
  0.01, top 10 features of the last fold model;
* ensemble: 57 row / daily / trailing features, equal blend of presets A
  and B, 3 folds, grid step 0.005, top 15 features of the refit member A.

Each job quarantines rows with an invalid label, fits the fold models and
the refits concurrently, tunes the threshold on pooled out-of-fold scores,
scores the test rows with the refit models and can write the submission.
The report holds every figure the job prints.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline.operators import metrics
from faultline.operators.features import SINGLE_MODEL_FEATURES
from faultline.operators.folds import assign_folds
from faultline.operators.training import (
    A,
    B,
    READING,
    V1,
    BoostedTrees,
    CrossValidated,
    cross_validate,
    mean_probability,
    split_counts,
    spread,
    training_frame,
    with_reading,
)
from faultline.plans.matrices import ENSEMBLE_FEATURES, daily_table, ensemble_features, single_matrix, single_matrix_unlabelled
from faultline.session import materialise, remember
from faultline.sources.readings import Ingested, clean_readings, ingest_labelled, ingest_unlabelled
from faultline.sources.submission import prediction_table, write_csv

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ScoringPlan:
    """Which features, members, folds and grid a scoring job uses."""

    name: str
    members: tuple[BoostedTrees, ...]
    folds: int
    step: float
    top_features: int
    importance_from: str  # "last_fold" or "refit"
    seed: int = 42


SINGLE = ScoringPlan("single", (V1,), folds=5, step=0.01, top_features=10, importance_from="last_fold")
ENSEMBLE = ScoringPlan("ensemble", (A, B), folds=3, step=0.005, top_features=15, importance_from="refit")


@dataclass
class TrainingSet:
    """Training rows (with folds) and the rows to score, whose features are computed as they are read."""

    train: DataFrame
    test: DataFrame
    features: list[str]
    ingested: Ingested
    folded: DataFrame  # the stored labelled readings and their folds, without features


@dataclass
class ScoringReport:
    predictions: DataFrame  # ID, target
    probabilities: DataFrame  # ID, probability
    threshold: float
    oof_f1: float
    oof_scores: DataFrame  # ID, fold, label, score
    fold_f1: DataFrame
    cv_summary: DataFrame
    classification: DataFrame
    importance: DataFrame
    summary: DataFrame
    quarantined: DataFrame


def file_versions(df: DataFrame) -> tuple:
    """(path, length, modification time) of every file a table reads."""
    spark = df.sparkSession
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    out = []
    for f in sorted(df.inputFiles()):
        path = jvm.org.apache.hadoop.fs.Path(f)
        status = path.getFileSystem(conf).getFileStatus(path)
        out.append((f, status.getLen(), status.getModificationTime()))
    return tuple(out)


def rows_key(name: str, train_raw: DataFrame, test_raw: DataFrame | None, k: int, seed: int) -> tuple:
    """What a training set is built from: the job, its input files (with size and time), folds and seed."""
    test_files = file_versions(test_raw) if test_raw is not None else ()
    return (name, file_versions(train_raw), test_files, k, seed)


def single_training_set(train_raw: DataFrame, test_raw: DataFrame | None, k: int = 5, seed: int = 42) -> TrainingSet:
    """25-feature training rows with folds and, if given, the rows to score.

    The labelled readings are stored with their folds once per input, so that
    jobs that score other rows share the fits.
    """

    def build() -> tuple[Ingested, DataFrame]:
        ing = ingest_labelled(train_raw)
        return ing, spread(materialise(assign_folds(ing.rows, k=k, seed=seed)))

    ing, folded = remember(train_raw.sparkSession, rows_key("single", train_raw, None, k, seed), build)
    train = training_frame(single_matrix(with_reading(folded, by_day=True), extra=("fold", READING)), SINGLE_MODEL_FEATURES)
    test = None
    if test_raw is not None:
        test = training_frame(single_matrix_unlabelled(spread(ingest_unlabelled(test_raw))), SINGLE_MODEL_FEATURES)
    return TrainingSet(train, test, list(SINGLE_MODEL_FEATURES), ing, folded)


def ensemble_training_set(train_raw: DataFrame, test_raw: DataFrame, k: int = 3, seed: int = 42) -> TrainingSet:
    """57-feature training rows with folds and the test rows to score.

    The labelled readings with their folds and the daily table are stored once per input.
    """

    def build() -> TrainingSet:
        ing, test = ingest_labelled(train_raw), ingest_unlabelled(test_raw)
        folded = spread(materialise(assign_folds(ing.rows, k=k, seed=seed)))
        daily = daily_table(clean_readings(train_raw, labelled=True), test)
        train = training_frame(ensemble_features(with_reading(folded), daily, ("ID", "label", "fold", READING)), ENSEMBLE_FEATURES)
        to_score = training_frame(ensemble_features(spread(test), daily, ("ID",)), ENSEMBLE_FEATURES)
        return TrainingSet(train, to_score, list(ENSEMBLE_FEATURES), ing, folded)

    return remember(train_raw.sparkSession, rows_key("ensemble", train_raw, test_raw, k, seed), build)


def training_set(plan: ScoringPlan, train_raw: DataFrame, test_raw: DataFrame) -> TrainingSet:
    if plan.name == "ensemble":
        return ensemble_training_set(train_raw, test_raw, plan.folds, plan.seed)
    return single_training_set(train_raw, test_raw, plan.folds, plan.seed)


def importance_table(spark: SparkSession, model, features: Sequence[str], top: int) -> DataFrame:
    """(feature, splits, rank, top): split counts of a fitted model, ranked."""
    rows = split_counts(model, features)
    ranked = sorted(rows, key=lambda r: (-r[1], r[0]))
    data = [(f, int(n), i + 1, i < top) for i, (f, n) in enumerate(ranked)]
    return spark.createDataFrame(data, "feature string, splits bigint, rank int, top boolean")


def run(
    spark: SparkSession,
    train_raw: DataFrame,
    test_raw: DataFrame,
    plan: ScoringPlan = SINGLE,
    output_path: str | None = None,
    single_file: bool = False,
) -> ScoringReport:
    """Run a scoring job end to end and optionally write its files.

    With an output path, the submission goes there as CSV and the train rows
    whose target is not 0 or 1 go to `<output_path>_quarantine` as Parquet.
    """
    data = training_set(plan, train_raw, test_raw)
    cv, refits = cross_validate(data.train, plan.members, plan.folds)
    oof = cv.scores

    per_fold = metrics.fold_f1(oof, 0.5)
    summary_cv = metrics.cv_summary(per_fold)
    threshold, oof_f1 = metrics.tune_threshold(oof, plan.step)
    classification = metrics.classification_report(metrics.apply_threshold(oof, threshold))

    # Stored, so that the files, the summary and the caller don't score every row again.
    probs = materialise(mean_probability(refits, data.test, "probability").select("ID", "probability"))
    predictions = prediction_table(probs, threshold)
    importance_model = cv.fold_models[-1][0] if plan.importance_from == "last_fold" else refits[0]
    importance = importance_table(spark, importance_model, data.features, plan.top_features)
    summary = metrics.prediction_summary(predictions.withColumn("pred", F.col("target").cast("int")))

    if output_path:
        data.ingested.quarantine.write.mode("overwrite").parquet(f"{output_path.rstrip('/')}_quarantine")
        write_csv(predictions, output_path, single_file=single_file)
    report = ScoringReport(
        predictions=predictions,
        probabilities=probs,
        threshold=threshold,
        oof_f1=oof_f1,
        oof_scores=oof,
        fold_f1=per_fold,
        cv_summary=summary_cv,
        classification=classification,
        importance=importance,
        summary=summary,
        quarantined=data.ingested.quarantine,
    )
    log_report(report, plan)
    return report


def log_report(report: ScoringReport, plan: ScoringPlan) -> None:
    """Print the job's figures (small tables only)."""
    log.info("%s: per-fold F1 at 0.5: %s", plan.name, [tuple(r) for r in report.fold_f1.orderBy("fold").collect()])
    log.info("%s: CV summary: %s", plan.name, report.cv_summary.first().asDict())
    log.info("%s: threshold %.3f, out-of-fold F1 %.4f", plan.name, report.threshold, report.oof_f1)
    log.info("%s: per class at the threshold: %s", plan.name, [tuple(r) for r in report.classification.collect()])
    log.info("%s: prediction summary: %s", plan.name, report.summary.first().asDict())
    log.info("%s: top features: %s", plan.name, [r["feature"] for r in report.importance.where("top").orderBy("rank").collect()])


def cross_validated(plan: ScoringPlan, data: TrainingSet, refit: bool = True) -> tuple[CrossValidated, list]:
    return cross_validate(data.train, plan.members, plan.folds, refit=refit)
