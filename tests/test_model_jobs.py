"""The model jobs with small members, checked against each other and by their laws."""

import dataclasses

import numpy as np
import pytest
from pyspark.sql import functions as F

from faultline.operators import metrics
from faultline.operators.features import SINGLE_MODEL_FEATURES
from faultline.operators.training import V1, A, B, probability
from faultline.plans import matrices, model_jobs, scoring
from faultline.session import output_dir, stable_path
from tests.conftest import sf_dir

BASE = sf_dir("sf0.001")
V1_SMALL, A_SMALL, B_SMALL = (dataclasses.replace(p, rounds=8, learning_rate=0.3, max_leaves=15) for p in (V1, A, B))


@pytest.fixture(autouse=True)
def small_members(monkeypatch):
    monkeypatch.setattr(scoring, "SINGLE", dataclasses.replace(scoring.SINGLE, members=(V1_SMALL,)))
    monkeypatch.setattr(scoring, "ENSEMBLE", dataclasses.replace(scoring.ENSEMBLE, members=(A_SMALL, B_SMALL)))


def by_id(df, column):
    return {r["ID"]: r[column] for r in df.collect()}


def test_ensemble_columns_stand_in_their_order():
    trailing = [f"r{n}_{s}_{a}" for n in (3, 7, 14) for a in ("max", "mean") for s in ("X3", "X4")]
    assert matrices.ENSEMBLE_FEATURES[35:47] == trailing and len(matrices.ENSEMBLE_FEATURES) == 57


def test_fold_averages_are_the_mean_of_the_fold_models(spark):
    data, cv, _ = model_jobs._single(spark, BASE)
    each = [by_id(probability(models[0], data.test), "probability") for models in cv.fold_models]
    averaged = by_id(model_jobs.fold_averaged_scores(spark, BASE), "score")
    assert len(each) == 5 and averaged.keys() == each[0].keys()
    assert all(averaged[i] == pytest.approx(np.mean([scores[i] for scores in each])) for i in averaged)


def test_the_ensemble_blends_its_members_evenly(spark):
    report = scoring.run(spark, *model_jobs._raw(spark, BASE), scoring.ENSEMBLE)
    blended = by_id(report.probabilities, "probability")
    first, second = (by_id(job(spark, BASE), "probability") for job in (model_jobs.primary_model_scores, model_jobs.secondary_model_scores))
    assert all(blended[i] == pytest.approx((first[i] + second[i]) / 2) for i in blended)
    predicted = by_id(model_jobs.ensemble_scoring(spark, BASE), "target")
    assert predicted == {i: str(int(p >= report.threshold)) for i, p in blended.items()}


def test_blend_weights(spark):
    rows = {r["weight"]: r for r in model_jobs.blend_weight_tuning(spark, BASE).collect()}
    assert sorted(rows) == [k / 10 for k in range(11)] and sum(r["chosen"] for r in rows.values()) == 1
    tuned = model_jobs.oof_threshold_tuning(spark, BASE).first()
    assert (rows[0.5]["threshold"], rows[0.5]["f1"]) == (tuned["threshold"], tuned["oof_f1"])
    assert max(rows.values(), key=lambda r: r["f1"])["f1"] == next(r["f1"] for r in rows.values() if r["chosen"])


def test_a_blend_sweep_equals_one_sweep_per_weight(spark):
    rng = np.random.default_rng(5)
    scores = spark.createDataFrame([(int(y), *map(float, s)) for y, s in zip(rng.integers(0, 2, 300), rng.random((300, 2)))], "label int, a double, b double")
    found = {r["tenth"]: (r["threshold"], r["f1"]) for r in metrics.blend_sweep(scores, [0, 3, 10]).collect()}
    for tenth in (0, 3, 10):
        blend = scores.withColumn("score", F.lit(tenth / 10) * F.col("a") + F.lit(1 - tenth / 10) * F.col("b"))
        assert found[tenth] == metrics.tune_threshold(blend, 0.005)


def test_exported_trees_give_the_model_its_probabilities(spark):
    nodes = model_jobs.boosted_tree_export(spark, BASE).collect()
    trees = {}
    for n in nodes:
        trees.setdefault(n["tree"], {})[n["node"]] = n
    data = model_jobs.scoring.single_training_set(*model_jobs._raw(spark, BASE))
    labelled = data.train.count()
    assert sorted(trees) == list(range(1, V1_SMALL.rounds + 1)) and {t[0]["rows"] for t in trees.values()} == {labelled}
    for n in nodes:
        if n["feature"]:
            children = [trees[n["tree"]][n[side]] for side in ("left_node", "right_node")]
            assert n["value"] is None and n["rows"] == sum(c["rows"] for c in children)
            assert all(n[c] == pytest.approx(sum(k[c] for k in children), abs=1e-6) for c in ("grad", "hess"))
        else:
            shrunk = np.sign(n["grad"]) * max(abs(n["grad"]) - 0.1, 0)
            assert n["value"] == pytest.approx(-V1_SMALL.learning_rate * shrunk / (n["hess"] + 1), abs=1e-9) and n["rows"] >= 20
    known = by_id(model_jobs.refit_and_score(spark, BASE), "probability")
    for row in data.test.limit(50).collect():
        x, margin = dict(zip(SINGLE_MODEL_FEATURES, row["features"])), nodes[0]["base"]
        for tree in trees.values():
            n = tree[0]
            while n["feature"]:
                n = tree[n["left_node"] if x[n["feature"]] <= n["threshold"] else n["right_node"]]
            margin += n["value"]
        assert 1 / (1 + np.exp(-margin)) == pytest.approx(known[row["ID"]])


def test_calibrated_probabilities_rise_with_the_score(spark):
    rows = sorted((r["score"], r["probability"]) for r in model_jobs.calibrated_scoring(spark, BASE).collect())
    assert len(rows) == spark.read.parquet(f"{BASE}/test_readings.parquet").count()
    assert all(0 <= p <= 1 for _, p in rows) and [p for _, p in rows] == sorted(p for _, p in rows)
    table = spark.read.parquet(f"{output_dir(spark, 'calibrated_scoring', BASE)}/calibration")
    assert table.agg(F.sum("rows")).first()[0] == model_jobs.out_of_fold_scores(spark, BASE).count()


def test_added_features_are_used(spark):
    rows = {r["feature_set"]: r for r in model_jobs.extra_feature_gain(spark, BASE).collect()}
    assert {k: r["features"] for k, r in rows.items()} == {"base": 25, "extended": 28}
    assert rows["base"]["added_splits"] == 0 < rows["extended"]["added_splits"]
    _, cv, _ = model_jobs._single(spark, BASE)
    assert (rows["base"]["threshold"], rows["base"]["f1"]) == metrics.tune_threshold(cv.scores, 0.01)


def test_a_submission_for_held_out_readings_is_graded(spark):
    row = model_jobs.submission_f1(spark, BASE).first()
    held_out = spark.read.parquet(f"{BASE}/holdout_readings.parquet")
    assert row["submitted"] == held_out.count() and row["graded"] == held_out.where("target in ('0', '1')").count()
    assert row["tp"] + row["fn"] == row["positives"] == held_out.where("target = '1'").count()


def test_timings_are_measured_anew_and_kept(spark):
    for _ in range(2):
        rows = {r["preset"]: r for r in model_jobs.model_fit_timings(spark, BASE).collect()}
        assert set(rows) == {"V1", "A", "B"} and all(r["seconds"] > 0 and r["rounds"] == 8 for r in rows.values())
    assert spark.read.parquet(stable_path(spark, "outputs", "model_fit_timings")).count() == 6
