"""Grading a written submission against labels that the model never saw."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultline.functions.columns import label_from_target
from faultline.operators.features import sensor_logs
from faultline.operators.metrics import f1_at_threshold
from faultline.operators.profiles import rule_flag


class SubmissionError(ValueError):
    """Raised when a submission doesn't hold every expected ID exactly once, or holds other targets than 0 and 1."""


def check_submission(submission: DataFrame, expected: DataFrame) -> int:
    """The number of submitted rows; raises SubmissionError on missing, extra or repeated IDs and on unusable targets."""
    usable = F.count_if(label_from_target("target").isNotNull())
    given = submission.groupBy("ID").agg(F.count(F.lit(1)).alias("given"), usable.alias("usable"))
    wanted = expected.select(F.col("ID").alias("wanted")).distinct()
    joined = given.join(wanted, F.col("ID").eqNullSafe(F.col("wanted")), "full")
    found = joined.agg(
        F.coalesce(F.sum("given"), F.lit(0)).alias("rows"),
        F.count_if(F.col("given").isNull()).alias("missing"),
        F.count_if(F.col("wanted").isNull()).alias("extra"),
        F.count_if(F.col("given") > 1).alias("repeated"),
        F.count_if(F.col("usable") < F.col("given")).alias("unusable"),
    ).first()
    faults = {name: found[name] for name in ("missing", "extra", "repeated", "unusable") if found[name]}
    if faults:
        raise SubmissionError("IDs of the submission: " + ", ".join(f"{count} {name}" for name, count in faults.items()))
    return found["rows"]


def grade_submission(submission: DataFrame, labelled: DataFrame) -> DataFrame:
    """One row: submitted and graded rows, confusion counts, precision, recall and F1, and the F1 of the model-free rule.

    `labelled` has one row per ID with X1..X5 and a stored target; rows whose
    target is not 0 or 1 must be submitted but aren't graded.
    """
    submitted = check_submission(submission, labelled)
    logs = sensor_logs(labelled)
    truth = logs.select("ID", label_from_target("target").alias("label"), rule_flag(logs).cast("int").alias("rule"))
    graded = truth.where(F.col("label").isNotNull()).join(submission.select("ID", F.col("target").cast("int").alias("score")), "ID")
    rule = f1_at_threshold(graded, 0.5, score_col="rule").select(F.col("f1").alias("rule_f1"))
    counts = f1_at_threshold(graded, 0.5)
    return counts.select(
        F.lit(submitted).cast("bigint").alias("submitted"),
        (F.col("tp") + F.col("fp") + F.col("fn") + F.col("tn")).alias("graded"),
        (F.col("tp") + F.col("fn")).alias("positives"),
        "tp", "fp", "fn", "precision", "recall", "f1",
        rule.scalar().alias("rule_f1"),
    )
