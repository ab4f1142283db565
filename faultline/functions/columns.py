"""Column expressions shared by every job.

All of them are built-in Spark SQL expressions, so they stay inside
whole-stage code generation; none needs a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SENSORS = ("X1", "X2", "X3", "X4", "X5")

# Lower clip applied before taking the natural log of a sensor value.
LOG_FLOOR = 1e-9

# Baseline values of X4 (e^0, e^1 and e^2 as stored doubles). Membership is
# bit-exact, so the literals are written out rather than computed with exp().
X4_BASELINE_VALUES = (1.0, 2.718281828459045, 7.38905609893065)


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """NaN means a missing reading; Spark aggregates would not skip it."""
    c = col_of(c)
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def clipped_log(c: str | Column, floor: float = LOG_FLOOR) -> Column:
    """ln(max(x, floor)); null or NaN stays null instead of becoming ln(floor)."""
    c = col_of(c)
    return F.when(c.isNull() | F.isnan(c), F.lit(None).cast("double")).otherwise(
        F.ln(F.greatest(c, F.lit(floor)))
    )


def flag(condition: Column) -> Column:
    """1 when the condition holds, else 0; a null condition gives 0."""
    return F.when(condition, F.lit(1)).otherwise(F.lit(0))


def epoch_ms_to_ts(c: str | Column) -> Column:
    """Epoch milliseconds to a zone-less timestamp (UTC wall clock).

    Adds the milliseconds to the zone-less epoch, so the result does not
    depend on the session time zone.
    """
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_add("MILLISECOND", col_of(c).cast("bigint"), epoch)


def as_timestamp_ntz(c: str | Column, dtype: str) -> Column:
    """Normalise a stored date column (epoch ms or timestamp) to timestamp_ntz."""
    c = col_of(c)
    if dtype in ("bigint", "int", "smallint", "tinyint"):
        return epoch_ms_to_ts(c.cast("bigint"))
    if dtype == "timestamp_ntz":
        return c
    if dtype == "timestamp":
        # An instant: take its UTC wall clock, whatever the session time zone.
        epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
        return F.timestamp_add("MICROSECOND", F.unix_micros(c), epoch)
    raise TypeError(f"Date column must hold epoch milliseconds or a timestamp, not {dtype}")


def weekday_monday0(ts: str | Column) -> Column:
    """Day of week with Monday 0 and Sunday 6 (Spark's dayofweek starts on Sunday 1)."""
    return F.weekday(col_of(ts))


def safe_ratio(num: Column, den: Column, default: float | None = 0.0) -> Column:
    """num / den, or the default when den is 0 (ANSI mode raises on x / 0)."""
    r = F.try_divide(num.cast("double"), den.cast("double"))
    return r if default is None else F.coalesce(r, F.lit(float(default)))


def valid_target(c: str | Column) -> Column:
    """True when the stored target is exactly "0" or "1" (an IN filter the Parquet scan can use)."""
    return col_of(c).cast("string").isin("0", "1")


def label_from_target(c: str | Column) -> Column:
    """0 or 1 for a target stored exactly as "0" / "1" (or integer 0 / 1), else null."""
    c = col_of(c).cast("string")
    return F.when(c == "0", F.lit(0)).when(c == "1", F.lit(1)).otherwise(F.lit(None).cast("int"))
