"""Jobs over labelled readings write the rows whose label they can't use."""

import pytest

from faultline.plans import jobs
from faultline.session import output_dir
from faultline.sources.readings import LabelError
from tests.conftest import sf_dir


def test_label_and_matrix_jobs_write_their_quarantine(spark):
    base = sf_dir("odd")
    invalid = spark.read.parquet(f"{base}/train_readings.parquet").where("target IS NULL OR target NOT IN ('0', '1')").count()
    assert invalid > 0
    for name in ("label_cast", "feature_matrix_single", "feature_matrix_ensemble"):
        getattr(jobs, name)(spark, base)
        assert spark.read.parquet(f"{output_dir(spark, name, base)}/quarantine").count() == invalid
    with pytest.raises(LabelError):
        jobs.label_cast(spark, base, on_invalid="fail")
