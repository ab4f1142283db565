"""Physical plans of the table jobs: no Python UDF, no cartesian product, pushed-down scans."""

import pytest

from faultline.plans import jobs
from tests.conftest import sf_dir

TABLE_JOBS = [
    "daily_feature_table", "daily_deviation", "feature_matrix_ensemble", "feature_matrix_single",
    "stratified_folds", "worst_days", "x4_value_frequencies", "submission_alignment", "fault_day_runs",
    "approx_daily_quantiles", "approx_frequent_dates", "repeated_readings", "sensor_summary",
]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", TABLE_JOBS)
def test_plan_stays_in_the_jvm(spark, name):
    text = plan_text(getattr(jobs, name)(spark, sf_dir("sf0.001")))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert marker not in text, f"{name}: {marker}"


def test_scan_reads_only_needed_columns(spark):
    text = plan_text(jobs.extremity_scores(spark, sf_dir("sf0.001")))
    assert "ReadSchema: struct<ID:bigint,X3:double,X4:double>" in text


def test_daily_windows_run_on_the_daily_table(spark):
    text = plan_text(jobs.daily_feature_table(spark, sf_dir("sf0.001")))
    window_at = text.index("Window")
    aggregate_at = text.index("HashAggregate")
    # The window sits above (is printed before) the aggregation that makes one row per date.
    assert window_at < aggregate_at
