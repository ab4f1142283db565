"""Boosted-tree machinery with a small preset: fold scoring, curves, importance, scoring job."""

import math

import pytest
from pyspark.sql import functions as F

from faultline.operators import isolation
from faultline.operators.features import SINGLE_MODEL_FEATURES
from faultline.operators.training import BoostedTrees, cross_validate, logloss_curve, probability, split_counts
from faultline.plans import scoring
from faultline.plans.scoring import ScoringPlan, single_training_set
from tests.conftest import sf_dir

SMALL = BoostedTrees("small", rounds=6, learning_rate=0.3, max_depth=3, min_rows_per_leaf=5)


@pytest.fixture(scope="module")
def fitted(spark):
    base = sf_dir("sf0.001")
    train = spark.read.parquet(f"{base}/train_readings.parquet")
    test = spark.read.parquet(f"{base}/test_readings.parquet")
    data = single_training_set(train, test, k=3, seed=42)
    cv, refits = cross_validate(data.train, [SMALL], 3)
    return data, cv, refits


def test_each_labelled_row_scored_once_by_a_model_not_trained_on_it(fitted):
    data, cv, _ = fitted
    scores = cv.scores
    assert scores.count() == data.train.count()
    assert scores.where((F.col("score") < 0) | (F.col("score") > 1) | F.col("score").isNull()).count() == 0
    for fold, members in enumerate(cv.fold_models):
        held = data.train.where(F.col("fold") == fold)
        expected = probability(members[0], held, "p").select("ID", "p")
        got = scores.where(F.col("fold") == fold).select("ID", "score")
        diff = expected.join(got, "ID").where(F.abs(F.col("p") - F.col("score")) > 1e-12).count()
        assert diff == 0


def test_fits_are_reused_within_the_session(fitted):
    data, cv, refits = fitted
    again, refits2 = cross_validate(data.train, [SMALL], 3)
    assert refits2[0] is refits[0]
    assert again.fold_models[0][0] is cv.fold_models[0][0]


def test_logloss_curve_matches_probabilities(fitted):
    data, cv, _ = fitted
    model = cv.fold_models[0][0]
    held = data.train.where(F.col("fold") == 0)
    curve = logloss_curve(model, held)
    assert len(curve) == SMALL.rounds and all(math.isfinite(v) and v > 0 for v in curve)
    p = probability(model, held, "p").select("label", F.least(F.greatest("p", F.lit(1e-15)), F.lit(1 - 1e-15)).alias("p"))
    direct = p.agg(F.avg(-(F.col("label") * F.ln("p") + (1 - F.col("label")) * F.ln(1 - F.col("p"))))).first()[0]
    assert curve[-1] == pytest.approx(direct, rel=1e-6)


def test_split_counts_cover_every_feature(fitted):
    _, _, refits = fitted
    counts = dict(split_counts(refits[0], SINGLE_MODEL_FEATURES))
    assert set(counts) == set(SINGLE_MODEL_FEATURES)
    # A forest of t binary trees with n nodes in all has (n - t) / 2 internal (splitting) nodes.
    assert sum(counts.values()) == (len(refits[0].value) - SMALL.rounds) // 2 > 0


def test_isolation_scores_rank_extremes_higher(spark):
    rows = [(i, 0.0, 0.0, float(i % 3), float(i % 2)) for i in range(600)] + [(1000 + i, 80.0, 70.0, 5.0, 5.0) for i in range(5)]
    df = spark.createDataFrame(rows, "ID bigint, a double, b double, c double, d double")
    forest = isolation.fit(df, ["a", "b", "c", "d"], trees=30, subsample=64, seed=1)
    scored = isolation.score(df, forest).select("ID", "iso_score")
    normal = scored.where("ID < 1000").agg(F.max("iso_score")).first()[0]
    extreme = scored.where("ID >= 1000").agg(F.min("iso_score")).first()[0]
    assert extreme > normal


def test_daily_isolation_rate_bounds(spark):
    from faultline.plans import model_jobs

    base = sf_dir("sf0.001")
    rows = model_jobs.daily_isolation_rate(spark, base).collect()
    dates = spark.read.parquet(f"{base}/train_readings.parquet").select("Date").unionByName(
        spark.read.parquet(f"{base}/test_readings.parquet").select("Date")
    ).where("Date IS NOT NULL").distinct().count()
    assert len(rows) == dates
    assert all(0.0 <= r["isolated_share"] <= 1.0 and r["labelled"] <= r["n"] for r in rows)


def test_oof_threshold_sweep_matches_the_tuned_threshold(spark, monkeypatch):
    from faultline.operators import metrics
    from faultline.plans import model_jobs

    monkeypatch.setattr(scoring, "SINGLE", ScoringPlan("single", (SMALL,), 3, 0.01, 10, "last_fold"))
    base = sf_dir("sf0.001")
    sweep = model_jobs.oof_threshold_sweep(spark, base)
    assert sweep.count() == 89 + 178
    best = metrics.best_threshold(sweep).where("step = 0.01").first()
    _, cv, _ = model_jobs._single(spark, base)
    assert (best["threshold"], best["f1"]) == metrics.tune_threshold(cv.scores, 0.01)
