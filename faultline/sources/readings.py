"""Reading the sensor tables: schema checks, NaN to null, epoch dates, labels.

`train_readings` holds labelled readings (ID, Date, X1..X5, target),
`test_readings` the readings to score (ID, Date, X1..X5) and
`sample_submission` the template of the output (ID, target); `holdout_readings`
are labelled like the first, for grading only.  Dates are
stored as epoch milliseconds; a Date already stored as a timestamp is
accepted too, and so is an integer target.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline.functions.columns import SENSORS, as_timestamp_ntz, label_from_target, nan_to_null, valid_target

TRAIN = "train_readings"
TEST = "test_readings"
TEMPLATE = "sample_submission"
HOLDOUT = "holdout_readings"

_NUMERIC_ID = {"bigint", "int", "smallint", "tinyint"}
_DATE_TYPES = {"bigint", "int", "timestamp", "timestamp_ntz"}
_SENSOR_TYPES = {"double", "float"}
_TARGET_TYPES = {"string", "int", "bigint", "smallint", "tinyint"}


class SchemaError(ValueError):
    """Raised when a table lacks a column or stores it with an unusable type."""


class LabelError(ValueError):
    """Raised when labels are invalid and the caller asked to fail on them."""


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


def check_columns(df: DataFrame, expected: dict[str, set[str]]) -> dict[str, str]:
    """Check that every expected column is present with an accepted type."""
    types = dict(df.dtypes)
    missing = [c for c in expected if c not in types]
    if missing:
        raise SchemaError(f"missing columns {missing}; found {sorted(types)}")
    bad = {c: types[c] for c, ok in expected.items() if types[c] not in ok}
    if bad:
        raise SchemaError(f"unexpected column types {bad}")
    return types


def _readings_schema(labelled: bool) -> dict[str, set[str]]:
    schema = {"ID": _NUMERIC_ID, "Date": _DATE_TYPES}
    schema.update({s: _SENSOR_TYPES for s in SENSORS})
    if labelled:
        schema["target"] = _TARGET_TYPES
    return schema


def clean_readings(df: DataFrame, labelled: bool) -> DataFrame:
    """Normalised columns: ID bigint, Date timestamp_ntz, X1..X5 with NaN as null."""
    types = check_columns(df, _readings_schema(labelled))
    cols = [
        F.col("ID").cast("bigint").alias("ID"),
        as_timestamp_ntz("Date", types["Date"]).alias("Date"),
        *[nan_to_null(F.col(s).cast("double")).alias(s) for s in SENSORS],
    ]
    if labelled:
        cols.append(label_from_target("target").alias("label"))
    return df.select(*cols)


@dataclass
class Ingested:
    """Clean labelled rows, the rows set aside for an invalid label, and shapes."""

    rows: DataFrame
    quarantine: DataFrame
    n_columns: int


def ingest_labelled(df: DataFrame, on_invalid: str = "quarantine") -> Ingested:
    """Split labelled readings into clean rows and a quarantine of invalid labels.

    A label is valid only when the stored target is exactly "0" or "1" (or the
    integer 0 / 1); null, "", " 1" or "1.0" are invalid.  Invalid rows leave
    unchanged for the quarantine output, so clean plus quarantined rows equal
    the input.  With on_invalid="fail", any invalid label raises LabelError
    (this costs one extra pass to count them).
    """
    if on_invalid not in ("quarantine", "fail"):
        raise ValueError("on_invalid must be 'quarantine' or 'fail'")
    check_columns(df, _readings_schema(True))
    valid = valid_target("target")
    quarantine = df.where(~F.coalesce(valid, F.lit(False)))
    if on_invalid == "fail":
        bad = quarantine.limit(1).count()
        if bad:
            raise LabelError("labelled readings hold targets other than '0' and '1'")
    rows = clean_readings(df.where(valid), labelled=True)
    return Ingested(rows=rows, quarantine=quarantine, n_columns=len(df.columns))


def ingest_unlabelled(df: DataFrame) -> DataFrame:
    """Clean readings to score; no row is dropped or added."""
    return clean_readings(df, labelled=False)


def load_train(spark: SparkSession, base_dir: str, on_invalid: str = "quarantine") -> Ingested:
    return ingest_labelled(read_table(spark, base_dir, TRAIN), on_invalid=on_invalid)


def load_test(spark: SparkSession, base_dir: str) -> DataFrame:
    return ingest_unlabelled(read_table(spark, base_dir, TEST))


def all_train_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every stored train row, cleaned, invalid labels kept as a null label."""
    return clean_readings(read_table(spark, base_dir, TRAIN), labelled=True)
