"""Structured Streaming jobs over a folder of sensor tables.

Each job reads its table(s) as a file stream, applies the same operators
as the batch jobs, runs over everything available (trigger availableNow)
into a table under spark.checkpoint.dir and returns that table.  No
watermark is set: late readings must never be dropped, so aggregate state
is kept per date (a bounded key), and resent readings are merged by ID where
the table is read.
"""

from __future__ import annotations

import hashlib
import pickle

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline.functions.columns import label_from_target
from faultline.operators import features as feat
from faultline.operators.daily import pool_readings
from faultline.operators.metrics import predict_at
from faultline.operators.features import SINGLE_MODEL_FEATURES
from faultline.operators.training import feature_array, probability
from faultline.plans.matrices import single_matrix_unlabelled
from faultline.plans.model_jobs import single_model_parts
from faultline.sources.readings import TEST, TRAIN, clean_readings
from faultline.streaming.sinks import append_to, merge_new_to, read_appended, read_merged, read_upserted, stream_location, table_stream, upsert_to

ROW_FEATURE_COLUMNS = [
    "ID", "log_X3", "log_X4", "X3_extreme", "X4_extreme", "X3_very_extreme", "X4_very_extreme", "X1_extreme",
    "any_extreme", "max_log_extremity", "X4_is_normal", "X3_is_one", "year", "month", "dayofyear", "dayofweek",
]


def stream_row_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Extended row features of each arriving test reading, appended once per reading."""
    rows = feat.row_features(clean_readings(table_stream(spark, base_dir, TEST), labelled=False), feat.EXTENDED)
    out = rows.select(*ROW_FEATURE_COLUMNS)
    path = stream_location(spark, "row_features", base_dir, out.schema.json())
    append_to(out, path, "row_features")
    return read_appended(spark, path, out.schema)


def extreme_alerts(readings: DataFrame) -> DataFrame:
    logs = feat.sensor_logs(readings)
    very = F.coalesce((F.col("log_X3") > feat.X3_VERY_EXTREME_LOG) | (F.col("log_X4") > feat.X4_VERY_EXTREME_LOG), F.lit(False))
    extreme = F.coalesce((F.col("log_X3") > feat.EXTREME_LOG) | (F.col("log_X4") > feat.EXTREME_LOG), F.lit(False))
    return logs.where(extreme).select(
        "ID",
        F.col("Date").alias("ts"),
        F.greatest("log_X3", "log_X4").alias("max_log_extremity"),
        F.when(very, F.lit("very")).otherwise(F.lit("extreme")).alias("severity"),
    )


def stream_extreme_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """One alert per arriving test reading whose X3 or X4 log is in the fault range."""
    out = extreme_alerts(clean_readings(table_stream(spark, base_dir, TEST), labelled=False))
    path = stream_location(spark, "extreme_alerts", base_dir, out.schema.json())
    append_to(out, path, "extreme_alerts")
    return read_appended(spark, path, out.schema)


def stream_labelled_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean labelled readings, one per ID however late a resent copy arrives; bad labels quarantined."""
    raw = table_stream(spark, base_dir, TRAIN)
    valid = label_from_target("target").isNotNull()
    clean = clean_readings(raw.where(valid), labelled=True)
    path = stream_location(spark, "labelled_ingest", base_dir, f"merged|{clean.schema.json()}")
    append_to(raw.where(~valid), f"{path}/quarantine", "labelled_quarantine")
    merge_new_to(clean, path, "labelled_ingest", "ID")
    return read_merged(spark, path, "ID", clean.schema)


ANOMALY_COLUMNS = ["Date", "n", "anomalies", "rate"]


def stream_anomaly_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-date labelled rows and anomalies, updated as readings (late ones too) arrive."""
    path = stream_location(spark, "anomaly_counts", base_dir, ",".join(ANOMALY_COLUMNS))
    rows = clean_readings(table_stream(spark, base_dir, TRAIN).where(label_from_target("target").isNotNull()), labelled=True)
    counts = (
        rows.where(F.col("Date").isNotNull())
        .groupBy("Date")
        .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("label") == 1).alias("anomalies"))
        .withColumn("rate", F.col("anomalies") / F.col("n"))
    )
    upsert_to(counts, path, "anomaly_counts")
    return read_upserted(spark, path, ["Date"], ANOMALY_COLUMNS, "Date timestamp_ntz, n bigint, anomalies bigint, rate double")


DAILY_COLUMNS = ["Date", "d_X3_max", "d_X4_max", "d_X3_mean", "d_X4_mean", "d_X3_std", "d_X4_std", "d_n"]


def stream_daily_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-date sensor statistics over both tables, updated as late readings arrive."""
    path = stream_location(spark, "daily_stats", base_dir, ",".join(DAILY_COLUMNS))
    train = clean_readings(table_stream(spark, base_dir, TRAIN), labelled=True)
    test = clean_readings(table_stream(spark, base_dir, TEST), labelled=False)
    pooled = pool_readings(train, test)
    daily = (
        pooled.where(F.col("Date").isNotNull())
        .groupBy("Date")
        .agg(
            F.max("log_X3").alias("d_X3_max"),
            F.max("log_X4").alias("d_X4_max"),
            F.avg("log_X3").alias("d_X3_mean"),
            F.avg("log_X4").alias("d_X4_mean"),
            F.coalesce(F.stddev_samp("log_X3"), F.lit(0.0)).alias("d_X3_std"),
            F.coalesce(F.stddev_samp("log_X4"), F.lit(0.0)).alias("d_X4_std"),
            F.count("log_X3").alias("d_n"),
        )
    )
    upsert_to(daily, path, "daily_stats")
    schema = "Date timestamp_ntz, d_X3_max double, d_X4_max double, d_X3_mean double, d_X4_mean double, d_X3_std double, d_X4_std double, d_n bigint"
    return read_upserted(spark, path, ["Date"], DAILY_COLUMNS, schema)


def stream_scoring(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score arriving test readings with the fitted single-model preset and its tuned threshold."""
    model, threshold = single_model_parts(spark, base_dir)
    variant = f"{hashlib.sha1(pickle.dumps(model)).hexdigest()}|{threshold!r}"
    path = stream_location(spark, "scoring", base_dir, variant)
    readings = clean_readings(table_stream(spark, base_dir, TEST), labelled=False)
    matrix = single_matrix_unlabelled(readings)
    scored = probability(model, matrix.select("ID", feature_array(SINGLE_MODEL_FEATURES)))
    out = scored.select("ID", "probability", predict_at("probability", threshold).cast("string").alias("target"))
    append_to(out, path, "scoring")
    return read_appended(spark, path, out.schema)
