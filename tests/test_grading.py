"""A submission is checked for its IDs before it is graded."""

import pytest

from faultline.operators.grading import SubmissionError, grade_submission

HIGH = 3e4  # above the cut-off of the model-free rule


def labelled(spark):
    rows = [(1, HIGH, "1"), (2, 1.0, "1"), (3, HIGH, "0"), (4, 1.0, "0"), (5, None, "1"), (6, float("nan"), None)]
    return spark.createDataFrame([(i, 1.0, 1.0, x, 1.0, 1.0, t) for i, x, t in rows], "ID bigint, X1 double, X2 double, X3 double, X4 double, X5 double, target string")


def submission(spark, rows):
    return spark.createDataFrame(rows, "ID bigint, target string")


def test_counts_worked_out_by_hand(spark):
    given = submission(spark, [(1, "1"), (2, "1"), (3, "0"), (4, "1"), (5, "0"), (6, "1")])
    row = grade_submission(given, labelled(spark)).first().asDict()
    assert {k: row[k] for k in ("submitted", "graded", "positives", "tp", "fp", "fn")} == dict(submitted=6, graded=5, positives=3, tp=2, fp=1, fn=1)
    assert row["f1"] == row["precision"] == row["recall"] == pytest.approx(2 / 3)
    assert row["rule_f1"] == pytest.approx(2 / 5)


@pytest.mark.parametrize(
    "change, fault",
    [({6: None}, "1 missing"), ({7: ["1"]}, "1 extra"), ({2: ["1", "1"]}, "1 repeated"), ({3: ["yes"]}, "1 unusable")],
)
def test_faulty_submissions_are_rejected(spark, change, fault):
    targets = {i: ["0"] for i in range(1, 7)} | change
    rows = [(i, t) for i, given in targets.items() for t in given or []]
    with pytest.raises(SubmissionError, match=fault):
        grade_submission(submission(spark, rows), labelled(spark))
