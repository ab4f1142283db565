"""Streaming jobs end with the rows their SQL states, and a rerun adds nothing."""

import pytest
from faultline.streaming import jobs as stream_jobs
from tests.compare import assert_same_rows
from tests.conftest import sf_dir

NAMES = ["stream_row_features", "stream_extreme_alerts", "stream_labelled_ingest", "stream_anomaly_counts", "stream_daily_stats"]


def test_stream_scoring_equals_batch_scoring(spark, monkeypatch):
    from faultline.operators.training import BoostedTrees, probability
    from faultline.plans import model_jobs, scoring
    from faultline.operators.metrics import predict_at

    small = BoostedTrees("stream-small", rounds=4, learning_rate=0.3, max_depth=3, min_rows_per_leaf=5)
    monkeypatch.setattr(scoring, "SINGLE", scoring.ScoringPlan("single", (small,), 3, 0.01, 10, "last_fold"))
    base = sf_dir("sf0.001")
    streamed = stream_jobs.stream_scoring(spark, base)
    data, cv, refits = model_jobs._single(spark, base)
    model, threshold = model_jobs.single_model_parts(spark, base)
    batch = probability(model, data.test).select(
        "ID", "probability", predict_at("probability", threshold).cast("string").alias("target")
    )
    assert streamed.count() == batch.count() == data.test.count()
    assert_same_rows(streamed.collect(), batch.collect(), streamed.columns, rel=1e-12)
