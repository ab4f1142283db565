"""Model input tables of the two presets.

* Single-model preset: 25 row features of each labelled reading.
* Ensemble preset: 57 row, daily, trailing and deviation features of each
  labelled reading and each test reading.  The daily table pools every
  stored train row (invalid labels and copies included) with the test
  rows, so a reading's daily features are the same whichever table it is
  scored from.

Missing values become 0 in both matrices (tree learners here take no
nulls); integer columns stay integers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultline.functions.columns import SENSORS
from faultline.operators.daily import attach_daily, daily_feature_table, pool_readings
from faultline.operators.features import BASIC, EXTENDED, EXTENDED_ROW_FEATURES, SINGLE_MODEL_FEATURES, row_features
from faultline.session import materialise

DAILY_MODEL_COLUMNS = [
    "d_X3_max", "d_X4_max", "d_X3_mean", "d_X4_mean",
    "d_X3_std", "d_X4_std", "d_X1_std", "d_X2_std",
    *[f"r{n}_{s}_{a}" for n in (3, 7, 14) for a in ("max", "mean") for s in ("X3", "X4")],
    "r3_X3_std", "r3_X4_std", "r7_X3_std", "r7_X4_std",
    "X3_spike_ratio", "X4_spike_ratio",
    "X3_dev_from_daily_mean", "X4_dev_from_daily_mean",
    "X3_dev_from_daily_max", "X4_dev_from_daily_max",
]

# The 57 model inputs of the ensemble preset, in order.
ENSEMBLE_FEATURES = [*SENSORS, *EXTENDED_ROW_FEATURES, *DAILY_MODEL_COLUMNS]


def single_matrix(labelled: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """(ID, label, 25 features) of clean labelled readings, nulls as 0; `extra` columns pass through."""
    feats = row_features(labelled, BASIC).select("ID", "label", *extra, *SINGLE_MODEL_FEATURES)
    return feats.fillna(0, subset=SINGLE_MODEL_FEATURES)


def single_matrix_unlabelled(readings: DataFrame) -> DataFrame:
    """(ID, 25 features) of readings to score, nulls as 0."""
    feats = row_features(readings, BASIC).select("ID", *SINGLE_MODEL_FEATURES)
    return feats.fillna(0, subset=SINGLE_MODEL_FEATURES)


def daily_table(all_train: DataFrame, test: DataFrame) -> DataFrame:
    """The pooled daily feature table, written once for every consumer."""
    return materialise(daily_feature_table(pool_readings(all_train, test)))


def ensemble_matrix(labelled: DataFrame, test: DataFrame, all_train: DataFrame, daily: DataFrame | None = None) -> DataFrame:
    """(ID, label, split, 57 features) of labelled train rows and all test rows, nulls as 0.

    labelled: clean rows with a valid label; test: clean test rows;
    all_train: every stored train row, cleaned (pooled into the daily table).
    """
    if daily is None:
        daily = daily_table(all_train, test)
    rows = labelled.select("ID", "label", F.lit("train").alias("split"), "Date", *SENSORS).unionByName(
        test.select("ID", F.lit(None).cast("int").alias("label"), F.lit("test").alias("split"), "Date", *SENSORS)
    )
    return ensemble_features(rows, daily, ("ID", "label", "split"))


def ensemble_features(readings: DataFrame, daily: DataFrame, keep: Sequence[str]) -> DataFrame:
    """The kept columns and the 57 features of clean readings, nulls as 0."""
    enriched = attach_daily(row_features(readings, EXTENDED), daily)
    return enriched.select(*keep, *ENSEMBLE_FEATURES).fillna(0, subset=ENSEMBLE_FEATURES)
