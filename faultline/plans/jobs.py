"""Feature, profile and sketch jobs over a folder of sensor tables.

Each job takes a SparkSession and the folder holding train_readings,
test_readings and sample_submission (Parquet) and returns a DataFrame; the
caller decides whether to show, write or collect it.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline.functions.columns import SENSORS, valid_target
from faultline.operators import daily as daily_ops
from faultline.operators import features as feat
from faultline.operators import drift, profiles, sketches, trailing_spread
from faultline.operators.folds import class_weights as add_class_weights
from faultline.operators.folds import stratified_folds as assign_stratified_folds
from faultline.plans import matrices
from faultline.session import materialise, output_dir
from faultline.sources.readings import (
    TEMPLATE,
    TEST,
    TRAIN,
    all_train_rows,
    ingest_unlabelled,
    load_test,
    load_train,
    read_table,
)


log = logging.getLogger(__name__)


def _pooled(spark: SparkSession, base_dir: str) -> DataFrame:
    return daily_ops.pool_readings(all_train_rows(spark, base_dir), load_test(spark, base_dir))


def _labelled(spark: SparkSession, base_dir: str) -> DataFrame:
    return load_train(spark, base_dir).rows


# ---- ingestion -------------------------------------------------------------


def _quarantined(spark: SparkSession, job: str, base_dir: str, on_invalid: str = "quarantine") -> tuple[DataFrame, str]:
    """Clean labelled readings, and where the rows with an invalid label were written."""
    ing = load_train(spark, base_dir, on_invalid=on_invalid)
    path = f"{output_dir(spark, job, base_dir)}/quarantine"
    ing.quarantine.write.mode("overwrite").parquet(path)
    return ing.rows, path


def labelled_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean labelled readings; rows with an invalid label are written to a quarantine table.

    Logs the stored table's shape and how many rows were set aside.
    """
    raw = read_table(spark, base_dir, TRAIN)
    rows, quarantine_path = _quarantined(spark, "labelled_ingest", base_dir)
    shape = raw.agg(F.count(F.lit(1)).alias("rows"), F.count_if(valid_target("target")).alias("valid")).first()
    log.info(
        "train_readings: %d rows x %d columns; %d labelled, %d quarantined to %s",
        shape["rows"], len(raw.columns), shape["valid"], shape["rows"] - shape["valid"], quarantine_path,
    )
    return rows


def unlabelled_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean test readings (schema checked, NaN as null, dates as timestamps); logs the shape."""
    raw = read_table(spark, base_dir, TEST)
    log.info("test_readings: %d rows x %d columns", raw.count(), len(raw.columns))
    return ingest_unlabelled(raw)


def union_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Train and test readings stacked with their sensor logs, every row kept (the input of the daily statistics)."""
    return _pooled(spark, base_dir)


# ---- row features ----------------------------------------------------------


def clipped_logs(spark: SparkSession, base_dir: str) -> DataFrame:
    """ln(max(Xi, 1e-9)) of each sensor of every test reading; missing readings stay missing."""
    return feat.sensor_logs(load_test(spark, base_dir)).select("ID", *feat.LOGS)


def extremity_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Strict fault-range flags on the sensor logs and their any-extreme combination."""
    df = feat.extremity_flags(feat.sensor_logs(load_test(spark, base_dir)), feat.EXTENDED)
    return df.select("ID", "X3_extreme", "X4_extreme", "X3_very_extreme", "X4_very_extreme", "X1_extreme", "any_extreme")


def normal_value_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    """X4 exactly on a baseline value and X3 exactly one, per test reading."""
    return feat.normal_value_flags(load_test(spark, base_dir), feat.EXTENDED).select("ID", "X4_is_normal", "X3_is_one")


def extremity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sum and larger of the X3 and X4 logs, the combined fault magnitude."""
    df = feat.extremity_scores(feat.sensor_logs(load_test(spark, base_dir)))
    return df.select("ID", "total_log_extremity", "max_log_extremity")


def sensor_log_contrasts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Differences and product of sensor logs, exposing sensors that disagree."""
    df = feat.log_contrasts(feat.sensor_logs(load_test(spark, base_dir)))
    return df.select("ID", "log_X4_minus_X3", "log_X1_minus_X2", "log_X3_times_X4")


def calendar_parts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reading dates as UTC timestamps with year, month, day of year and day of week (Monday 0)."""
    df = feat.calendar_parts(load_test(spark, base_dir).withColumnRenamed("Date", "ts"), "ts")
    return df.select("ID", "ts", "year", "month", "dayofyear", "dayofweek")


def row_features_basic(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 row features of the single-model preset, with the raw sensors."""
    df = feat.row_features(load_test(spark, base_dir), feat.BASIC)
    return df.select("ID", *SENSORS, *feat.BASIC_ROW_FEATURES)


def row_features_extended(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 22 row features of the ensemble preset."""
    df = feat.row_features(load_test(spark, base_dir), feat.EXTENDED)
    return df.select("ID", *feat.EXTENDED_ROW_FEATURES)


# ---- daily and trailing ----------------------------------------------------


def daily_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per exact date: max, mean and sample std of the pooled sensor logs and the X3 count."""
    return daily_ops.daily_stats(_pooled(spark, base_dir))


def daily_stats_day_grain(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily statistics grouped by UTC calendar day, so readings with a time of day join their day."""
    return daily_ops.daily_stats(_pooled(spark, base_dir), grain="day")


def daily_feature_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per date: daily statistics, trailing 3/7/14-date statistics and spike ratios."""
    return daily_ops.daily_feature_table(_pooled(spark, base_dir))


def _trailing(spark: SparkSession, base_dir: str) -> DataFrame:
    return daily_ops.trailing_features(daily_ops.daily_stats(_pooled(spark, base_dir)))


def daily_lag(spark: SparkSession, base_dir: str) -> DataFrame:
    """The previous observed date with its X3/X4 daily maxima and means."""
    return daily_ops.daily_lag(daily_ops.daily_stats(_pooled(spark, base_dir)))


def trailing_max(spark: SparkSession, base_dir: str) -> DataFrame:
    """Largest daily maximum over the previous 3, 7 and 14 observed dates."""
    cols = [f"r{n}_{s}_max" for n in daily_ops.TRAILING_WINDOWS for s in ("X3", "X4")]
    return _trailing(spark, base_dir).select("Date", *cols)


def trailing_mean(spark: SparkSession, base_dir: str) -> DataFrame:
    """Plain mean of daily means over the previous 3, 7 and 14 observed dates."""
    cols = [f"r{n}_{s}_mean" for n in daily_ops.TRAILING_WINDOWS for s in ("X3", "X4")]
    return _trailing(spark, base_dir).select("Date", *cols)


def trailing_volatility(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean of daily standard deviations over the previous 3, 7 and 14 observed dates."""
    cols = [f"r{n}_{s}_std" for n in daily_ops.TRAILING_WINDOWS for s in ("X3", "X4")]
    return _trailing(spark, base_dir).select("Date", *cols)


def spike_ratio(spark: SparkSession, base_dir: str) -> DataFrame:
    """Previous date's maximum over the mean of daily means of the seven dates before it."""
    return _trailing(spark, base_dir).select("Date", "X3_spike_ratio", "X4_spike_ratio")


def daily_deviation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each test reading with its date's X3/X4 statistics and its deviations from them."""
    pooled = _pooled(spark, base_dir)
    daily = materialise(daily_ops.daily_stats(pooled).select("Date", "d_X3_mean", "d_X4_mean", "d_X3_max", "d_X4_max"))
    test = feat.sensor_logs(load_test(spark, base_dir))
    return daily_ops.attach_daily(test, daily).select(
        "ID", "d_X3_mean", "d_X4_mean", "d_X3_max", "d_X4_max",
        "X3_dev_from_daily_mean", "X4_dev_from_daily_mean", "X3_dev_from_daily_max", "X4_dev_from_daily_max",
    )


def date_sequence(spark: SparkSession, base_dir: str) -> DataFrame:
    """Observed dates numbered in order with whole days since the previous one and rows per date."""
    return daily_ops.date_sequence(_pooled(spark, base_dir))


def trailing_reading_std(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per day: readings with an X3 (X4) value in the seven calendar days before, and the deviation of their logs."""
    return trailing_spread.trailing_reading_std(_pooled(spark, base_dir))


# ---- profiles --------------------------------------------------------------


def label_cast(spark: SparkSession, base_dir: str, on_invalid: str = "quarantine") -> DataFrame:
    """Each stored target value with its integer label, validity and row count.

    Rows with an invalid label are written to a quarantine table, or fail the
    job when on_invalid is "fail".
    """
    _quarantined(spark, "label_cast", base_dir, on_invalid)
    return profiles.label_cast(read_table(spark, base_dir, TRAIN))


def class_balance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Labelled rows, positives, anomaly rate, imbalance ratio and invalid rows."""
    return profiles.class_balance(read_table(spark, base_dir, TRAIN))


def table_shape(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row and column counts of the three input tables."""
    return profiles.table_shape({n: read_table(spark, base_dir, n) for n in (TRAIN, TEST, TEMPLATE)})


def sensor_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per table and sensor: nulls, NaNs, non-positive values, range and mean."""
    return profiles.sensor_summary({n: read_table(spark, base_dir, n) for n in (TRAIN, TEST)})


def repeated_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """IDs stored more than once, whether the copies agree and how many labels they carry."""
    return profiles.repeated_readings(read_table(spark, base_dir, TRAIN))


def x4_value_frequencies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows, anomalies and share of rows per distinct raw X4 value."""
    return profiles.x4_value_frequencies(_labelled(spark, base_dir))


def daily_anomaly_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Labelled rows, anomalies and anomaly rate per date, showing how faults cluster."""
    return profiles.daily_anomaly_rate(_labelled(spark, base_dir))


def worst_days(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 dates with the highest anomaly rate."""
    return profiles.worst_days(_labelled(spark, base_dir), top=20)


def monthly_anomaly_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows, anomalies, rate and days with readings per calendar month."""
    return profiles.monthly_anomaly_rate(_labelled(spark, base_dir))


def extremity_band_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Anomaly rate per band of the larger X3/X4 log, the evidence behind the cut-offs."""
    return profiles.extremity_band_rates(_labelled(spark, base_dir))


def rule_baseline_f1(spark: SparkSession, base_dir: str) -> DataFrame:
    """Confusion counts and F1 of the rule log_X3 > 10 or log_X4 > 10, the floor for any model."""
    return profiles.rule_baseline_f1(_labelled(spark, base_dir))


def sensor_log_correlations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pearson correlation of each pair of sensor logs within each class."""
    return profiles.sensor_log_correlations(_labelled(spark, base_dir))


def daily_rule_agreement(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per date: rows flagged by the extremity rule, anomalies and rows that are both."""
    return profiles.daily_rule_agreement(_labelled(spark, base_dir))


def fault_day_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Runs of consecutive calendar days on which at least a tenth of readings are anomalies."""
    return profiles.fault_day_runs(_labelled(spark, base_dir))


def submission_alignment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether the submission template lists exactly the test IDs, and unusable template targets."""
    return profiles.submission_alignment(read_table(spark, base_dir, TEST), read_table(spark, base_dir, TEMPLATE))


def sensor_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per sensor and for the date: how far test readings are distributed unlike training readings."""
    return drift.compare_distributions(read_table(spark, base_dir, TRAIN), read_table(spark, base_dir, TEST), [*SENSORS, "Date"])


# ---- sketches --------------------------------------------------------------


def approx_sensor_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate 1%, 50%, 99% and 99.9% quantiles of each pooled sensor log."""
    return sketches.sensor_quantiles(_pooled(spark, base_dir))


def approx_daily_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate per-date median and 99th percentile of the X3 and X4 logs."""
    return sketches.daily_quantiles(_pooled(spark, base_dir))


def approx_distinct_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """HyperLogLog++ count of distinct values of each raw sensor."""
    pooled = read_table(spark, base_dir, TRAIN).select(*SENSORS).unionByName(read_table(spark, base_dir, TEST).select(*SENSORS))
    return sketches.distinct_values(pooled)


def approx_frequent_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dates holding at least 2% of all readings, the skew that sizes daily work."""
    return sketches.frequent_dates(_pooled(spark, base_dir).select("Date"))


# ---- model inputs ----------------------------------------------------------


def feature_matrix_single(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 25-feature training table of the single-model preset (nulls as 0); invalid labels are quarantined."""
    rows, _ = _quarantined(spark, "feature_matrix_single", base_dir)
    return matrices.single_matrix(rows)


def feature_matrix_ensemble(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 57-feature table of labelled train rows and all test rows (nulls as 0); invalid labels are quarantined."""
    rows, _ = _quarantined(spark, "feature_matrix_ensemble", base_dir)
    return matrices.ensemble_matrix(rows, load_test(spark, base_dir), all_train_rows(spark, base_dir))


def stratified_folds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Five seeded folds per distinct labelled ID, balanced within each class."""
    return assign_stratified_folds(_labelled(spark, base_dir), k=5, seed=42)


def class_weights(spark: SparkSession, base_dir: str) -> DataFrame:
    """Training weight per labelled reading: 115 for anomalies, 1 otherwise."""
    return add_class_weights(_labelled(spark, base_dir), 115.0).select("ID", "label", "weight")
