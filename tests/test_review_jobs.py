"""Jobs that question and compare the models, with small members."""

import dataclasses

import numpy as np
import pytest

from faultline.operators.boosting import fit
from faultline.operators.training import V1, first_rounds
from tests.conftest import sf_dir
from tests.test_model_jobs import small_members  # a fixture that applies here too

BASE = sf_dir("sf0.001")


def test_fewer_rounds_are_the_first_trees_of_a_longer_fit():
    rng = np.random.default_rng(2)
    x = rng.normal(size=(300, 5))
    y, copies = (x[:, 0] > 0.3).astype(float), np.ones(300)
    long, short = (fit(dataclasses.replace(V1, rounds=n), x, y, copies) for n in (9, 4))
    for a, b in zip(first_rounds(long, 4).margins(x), short.margins(x), strict=True):
        np.testing.assert_array_equal(a, b)
