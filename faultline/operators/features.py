"""Row-level features: sensor logs, fault flags, extremities, calendar parts.

Every feature is a narrow projection of one reading, so a table of any size
is processed in a single pass with no shuffle.  Two presets exist: the
basic set of the single-model job (20 columns) and the extended set of the
ensemble job (22 columns, three flags renamed).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultline.functions.columns import SENSORS, X4_BASELINE_VALUES, clipped_log, flag, weekday_monday0

# Strict cut-offs on the sensor logs that mark the fault range.
EXTREME_LOG = 10.0
X3_VERY_EXTREME_LOG = 30.0
X4_VERY_EXTREME_LOG = 50.0
X1_EXTREME_LOG = 1.25


@dataclass(frozen=True)
class RowFeatureNames:
    x3_very: str
    x4_very: str
    x4_normal: str
    extended: bool


BASIC = RowFeatureNames("X3_very_ext", "X4_very_ext", "X4_is_normal_val", extended=False)
EXTENDED = RowFeatureNames("X3_very_extreme", "X4_very_extreme", "X4_is_normal", extended=True)


def sensor_logs(df: DataFrame) -> DataFrame:
    """Adds log_X1..log_X5 = ln(max(Xi, 1e-9)), null for a missing reading."""
    return df.withColumns({f"log_{s}": clipped_log(s) for s in SENSORS})


def extremity_flags(df: DataFrame, names: RowFeatureNames = EXTENDED) -> DataFrame:
    """Strict fault flags on existing log columns (0 when the log is null)."""
    cols = {
        "X3_extreme": flag(F.col("log_X3") > EXTREME_LOG),
        "X4_extreme": flag(F.col("log_X4") > EXTREME_LOG),
        names.x3_very: flag(F.col("log_X3") > X3_VERY_EXTREME_LOG),
        names.x4_very: flag(F.col("log_X4") > X4_VERY_EXTREME_LOG),
        "X1_extreme": flag(F.col("log_X1") > X1_EXTREME_LOG),
    }
    if names.extended:
        cols["any_extreme"] = flag((F.col("log_X3") > EXTREME_LOG) | (F.col("log_X4") > EXTREME_LOG))
    return df.withColumns(cols)


def extremity_scores(df: DataFrame) -> DataFrame:
    """Sum (null if either is null) and larger (skipping a null) of the X3 and X4 logs."""
    return df.withColumns(
        {
            "total_log_extremity": F.col("log_X3") + F.col("log_X4"),
            "max_log_extremity": F.greatest("log_X3", "log_X4"),
        }
    )


def normal_value_flags(df: DataFrame, names: RowFeatureNames = EXTENDED) -> DataFrame:
    """X4 exactly on a baseline value; X3 exactly one.  Null and NaN give 0."""
    return df.withColumns(
        {
            names.x4_normal: flag(F.col("X4").isin(*[F.lit(v) for v in X4_BASELINE_VALUES])),
            "X3_is_one": flag(F.col("X3") == F.lit(1.0)),
        }
    )


def calendar_parts(df: DataFrame, ts_col: str = "Date") -> DataFrame:
    """year, month, day of year and day of week (Monday 0) of a timestamp."""
    ts = F.col(ts_col)
    return df.withColumns(
        {
            "year": F.year(ts),
            "month": F.month(ts),
            "dayofyear": F.dayofyear(ts),
            "dayofweek": weekday_monday0(ts),
        }
    )


def log_contrasts(df: DataFrame, with_product: bool = True) -> DataFrame:
    cols = {
        "log_X4_minus_X3": F.col("log_X4") - F.col("log_X3"),
        "log_X1_minus_X2": F.col("log_X1") - F.col("log_X2"),
    }
    if with_product:
        cols["log_X3_times_X4"] = F.col("log_X3") * F.col("log_X4")
    return df.withColumns(cols)


def row_features(df: DataFrame, names: RowFeatureNames = BASIC, ts_col: str = "Date") -> DataFrame:
    """All row features of a preset, appended to the input columns.

    Expects clean readings (X1..X5 with NaN as null, a timestamp column).
    """
    out = sensor_logs(df)
    out = extremity_flags(out, names)
    out = extremity_scores(out)
    out = normal_value_flags(out, names)
    out = calendar_parts(out, ts_col)
    return log_contrasts(out, with_product=names.extended)


LOGS = [f"log_{s}" for s in SENSORS]

BASIC_ROW_FEATURES = [
    *LOGS,
    "X3_extreme", "X4_extreme", "X3_very_ext", "X4_very_ext", "X1_extreme",
    "total_log_extremity", "max_log_extremity",
    "X4_is_normal_val", "X3_is_one",
    "year", "month", "dayofyear", "dayofweek",
    "log_X4_minus_X3", "log_X1_minus_X2",
]

EXTENDED_ROW_FEATURES = [
    *LOGS,
    "X3_extreme", "X4_extreme", "X3_very_extreme", "X4_very_extreme", "X1_extreme",
    "total_log_extremity", "max_log_extremity", "any_extreme",
    "X4_is_normal", "X3_is_one",
    "log_X4_minus_X3", "log_X1_minus_X2", "log_X3_times_X4",
    "year", "month", "dayofyear", "dayofweek",
]

# The 25 model inputs of the single-model preset, in order.
SINGLE_MODEL_FEATURES = [*SENSORS, *BASIC_ROW_FEATURES]
