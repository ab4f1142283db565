"""Jobs fit and score no more than they ask for."""

import dataclasses

from faultline.operators import training
from faultline.operators.training import V1
from faultline.plans import model_jobs, scoring
from tests.conftest import sf_dir


def test_fold_averages_need_no_refit_and_no_held_out_scores(spark, monkeypatch):
    small = dataclasses.replace(V1, name="averaged", rounds=2)
    monkeypatch.setattr(scoring, "SINGLE", dataclasses.replace(scoring.SINGLE, members=(small,)))
    asked, stored = [], []
    fit_models, materialise = training.fit_models, training.materialise
    monkeypatch.setattr(training, "fit_models", lambda frame, jobs: asked.extend(jobs) or fit_models(frame, jobs))
    monkeypatch.setattr(training, "materialise", lambda df: stored.append(df) or materialise(df))
    assert model_jobs.fold_averaged_scores(spark, sf_dir("sf0.001")).count() > 0
    assert asked == [(small, fold) for fold in range(5)] and not stored
