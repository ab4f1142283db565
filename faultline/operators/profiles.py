"""Profiles of the sensor tables: labels, class balance, skew, clusters, rules.

These are the checks a team runs before and after training: how labels are
stored, how rare anomalies are, on which dates they cluster, which sensor
values carry the signal and how well the model-free extremity rule does.
All are aggregations whose partial phase runs before the shuffle, so hot
dates and the dominant normal class cost no more than other groups.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faultline.functions.columns import SENSORS, label_from_target, nan_to_null, safe_ratio
from faultline.operators.features import EXTREME_LOG, sensor_logs


def with_scalars(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Attach the columns of a one-row aggregate to every row as scalar subqueries (computed once)."""
    return df.withColumns({c: one_row.select(c).scalar() for c in one_row.columns})


def rule_flag(df: DataFrame) -> Column:
    """The model-free rule: log_X3 > 10 or log_X4 > 10 (a null log never flags)."""
    return F.coalesce((F.col("log_X3") > EXTREME_LOG) | (F.col("log_X4") > EXTREME_LOG), F.lit(False))


def label_cast(raw_train: DataFrame, target_col: str = "target") -> DataFrame:
    """One row per stored target value (null included): its label, validity and count."""
    t = F.col(target_col)
    return raw_train.groupBy(t.cast("string").alias("value")).agg(F.count(F.lit(1)).alias("n")).select(
        "value",
        label_from_target("value").alias("label"),
        label_from_target("value").isNotNull().alias("valid"),
        "n",
    )


def class_balance(raw_train: DataFrame, target_col: str = "target") -> DataFrame:
    """Labelled rows, positives, anomaly rate, imbalance (1 - rate) / rate and invalid rows."""
    label = label_from_target(target_col)
    counts = raw_train.agg(
        F.count(label).alias("total"),
        F.count_if(label == 1).alias("positives"),
        F.count_if(label.isNull()).alias("invalid"),
    )
    rate = F.try_divide(F.col("positives").cast("double"), F.col("total").cast("double"))
    return counts.select(
        "total",
        "positives",
        rate.alias("rate"),
        F.when(F.col("positives") > 0, (F.lit(1.0) - rate) / rate).alias("imbalance"),
        "invalid",
    )


def table_shape(tables: dict[str, DataFrame]) -> DataFrame:
    """Row and column counts of each named table."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(name).alias("table"), "n_rows", F.lit(len(df.columns)).alias("n_columns")
        )
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def sensor_summary(tables: dict[str, DataFrame], sensors=SENSORS) -> DataFrame:
    """Per (table, sensor): rows, nulls, NaNs, non-positive values, min, max, mean.

    min, max and mean skip nulls and NaNs.  Each table is read once.
    """
    parts = []
    for name, df in tables.items():
        aggs = []
        for s in sensors:
            c = F.col(s)
            clean = nan_to_null(c)
            aggs += [
                F.count_if(c.isNull()).alias(f"{s}__nulls"),
                F.count_if(F.isnan(c)).alias(f"{s}__nans"),
                F.count_if(clean <= 0).alias(f"{s}__nonpositive"),
                F.min(clean).alias(f"{s}__min"),
                F.max(clean).alias(f"{s}__max"),
                F.avg(clean).alias(f"{s}__mean"),
            ]
        wide = df.agg(F.count(F.lit(1)).alias("n"), *aggs)
        rows = F.array(
            *[
                F.struct(
                    F.lit(s).alias("sensor"),
                    F.col(f"{s}__nulls").alias("nulls"),
                    F.col(f"{s}__nans").alias("nans"),
                    F.col(f"{s}__nonpositive").alias("nonpositive"),
                    F.col(f"{s}__min").alias("min_value"),
                    F.col(f"{s}__max").alias("max_value"),
                    F.col(f"{s}__mean").alias("mean_value"),
                )
                for s in sensors
            ]
        )
        parts.append(
            wide.select(F.lit(name).alias("table"), "n", F.inline(rows)).select(
                "table", "sensor", "n", "nulls", "nans", "nonpositive", "min_value", "max_value", "mean_value"
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def repeated_readings(raw_train: DataFrame, id_col: str = "ID", target_col: str = "target") -> DataFrame:
    """IDs stored more than once: copies, whether all copies agree, distinct labels.

    IDs are counted first, so that whole rows are only compared where an ID
    comes again.  Those rows are grouped on every column (partial aggregation
    collapses exact copies before the shuffle, nulls and NaNs grouping as
    equal), then the distinct variants are grouped per ID.  An ID copied into
    a large share of the table reaches the last step as a single row.
    """
    repeated = raw_train.groupBy(F.col(id_col).alias("_id")).agg(F.count(F.lit(1)).alias("_rows")).where("_rows > 1")
    rows = raw_train.join(repeated, F.col(id_col).eqNullSafe(F.col("_id")), "left_semi")
    variants = rows.groupBy(*raw_train.columns).agg(F.count(F.lit(1)).alias("_n"))
    return (
        variants.groupBy(id_col)
        .agg(
            F.sum("_n").alias("copies"),
            F.count(F.lit(1)).alias("_variants"),
            F.count_distinct(F.col(target_col)).alias("labels"),
        )
        .select(id_col, "copies", (F.col("_variants") == 1).alias("identical"), "labels")
    )


def x4_value_frequencies(labelled: DataFrame) -> DataFrame:
    """Rows and anomalies per distinct X4 value (null and NaN together), with the share of rows."""
    counts = labelled.groupBy(nan_to_null("X4").alias("X4")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("label") == 1).alias("anomalies")
    )
    total = labelled.agg(F.count(F.lit(1)).alias("_total"))
    return with_scalars(counts, total).select(
        "X4", "n", "anomalies", (F.col("n") / F.col("_total")).alias("share")
    )


def daily_anomaly_rate(labelled: DataFrame, key: str = "Date") -> DataFrame:
    """Per date: labelled rows, anomalies and the anomaly rate."""
    return (
        labelled.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("label") == 1).alias("anomalies"))
        .withColumn("rate", F.col("anomalies") / F.col("n"))
    )


def worst_days(labelled: DataFrame, top: int = 20) -> DataFrame:
    """The `top` dates by anomaly rate, then anomalies, then earliest date."""
    per_date = daily_anomaly_rate(labelled)
    w = Window.orderBy(F.desc("rate"), F.desc("anomalies"), F.asc("Date"))
    return (
        per_date.orderBy(F.desc("rate"), F.desc("anomalies"), F.asc("Date"))
        .limit(top)
        .select(F.row_number().over(w).alias("rank"), "Date", "n", "anomalies", "rate")
    )


def monthly_anomaly_rate(labelled: DataFrame) -> DataFrame:
    """Per calendar month: rows, anomalies, rate and days with a reading."""
    ts = F.col("Date")
    return (
        labelled.where(ts.isNotNull())
        .groupBy(F.year(ts).alias("year"), F.month(ts).alias("month"))
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.count_if(F.col("label") == 1).alias("anomalies"),
            F.count_distinct(F.to_date(ts)).alias("days"),
        )
        .withColumn("rate", F.col("anomalies") / F.col("n"))
        .select("year", "month", "n", "anomalies", "rate", "days")
    )


EXTREMITY_BANDS = (("le10", 10.0), ("10to30", 30.0), ("30to50", 50.0))


def extremity_band_rates(labelled: DataFrame) -> DataFrame:
    """Anomaly rate by band of the larger X3/X4 log: none, le10, 10to30, 30to50, gt50."""
    m = F.greatest("log_X3", "log_X4")
    band = F.when(m.isNull(), F.lit("none"))
    for name, upper in EXTREMITY_BANDS:
        band = band.when(m <= upper, F.lit(name))
    band = band.otherwise(F.lit("gt50"))
    return (
        sensor_logs(labelled)
        .groupBy(band.alias("band"))
        .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("label") == 1).alias("anomalies"))
        .withColumn("rate", F.col("anomalies") / F.col("n"))
    )


def rule_baseline_f1(labelled: DataFrame) -> DataFrame:
    """Confusion counts and F1 of the extremity rule, and F1 of predicting all positive."""
    df = sensor_logs(labelled)
    flagged, y = rule_flag(df), F.col("label")
    c = df.agg(
        F.count_if(flagged & (y == 1)).alias("tp"),
        F.count_if(flagged & (y == 0)).alias("fp"),
        F.count_if(~flagged & (y == 1)).alias("fn"),
        F.count_if(~flagged & (y == 0)).alias("tn"),
    )
    tp, fp, fn, tn = (F.col(x) for x in ("tp", "fp", "fn", "tn"))
    return c.select(
        "tp", "fp", "fn", "tn",
        safe_ratio(2 * tp, 2 * tp + fp + fn).alias("f1"),
        safe_ratio(2 * (tp + fn), 2 * (tp + fn) + (fp + tn)).alias("all_positive_f1"),
    )


def daily_rule_agreement(labelled: DataFrame) -> DataFrame:
    """Per date: rows, rows the rule flags, anomalies, and rows both flagged and anomalous."""
    df = sensor_logs(labelled.where(F.col("Date").isNotNull()))
    flagged, anomaly = rule_flag(df), F.col("label") == 1
    return df.groupBy("Date").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(flagged).alias("flagged"),
        F.count_if(anomaly).alias("anomalies"),
        F.count_if(flagged & anomaly).alias("both"),
    )


def fault_day_runs(labelled: DataFrame, hot_share: float = 0.1) -> DataFrame:
    """Runs of consecutive calendar days on which anomalies >= hot_share of rows.

    Gaps and islands: among hot days ordered by day, day minus its rank is
    constant within a run.  The window sees one row per hot day.
    """
    per_day = (
        labelled.where(F.col("Date").isNotNull())
        .groupBy(F.to_date("Date").alias("day"))
        .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("label") == 1).alias("anomalies"))
    )
    hot = per_day.where(F.col("anomalies") >= F.lit(hot_share) * F.col("n"))
    keyed = hot.withColumn("_run", F.date_sub("day", F.row_number().over(Window.orderBy("day"))))
    return keyed.groupBy("_run").agg(
        F.min("day").alias("start_day"),
        F.max("day").alias("end_day"),
        F.sum("n").alias("n"),
        F.sum("anomalies").alias("anomalies"),
    ).select(
        "start_day", "end_day", (F.datediff("end_day", "start_day") + 1).alias("days"), "n", "anomalies"
    )


def submission_alignment(test: DataFrame, template: DataFrame, id_col: str = "ID", target_col: str = "target") -> DataFrame:
    """Whether the template lists exactly the test IDs, and how many template targets are unusable."""
    t_ids = test.select(id_col).distinct().withColumn("_t", F.lit(1))
    s_ids = template.select(id_col).distinct().withColumn("_s", F.lit(1))
    ids = t_ids.join(s_ids, id_col, "full_outer").agg(
        F.count_if(F.col("_t").isNotNull()).alias("test_ids"),
        F.count_if(F.col("_s").isNotNull()).alias("template_ids"),
        F.count_if(F.col("_t").isNotNull() & F.col("_s").isNotNull()).alias("matched"),
        F.count_if(F.col("_t").isNotNull() & F.col("_s").isNull()).alias("only_test"),
        F.count_if(F.col("_t").isNull() & F.col("_s").isNotNull()).alias("only_template"),
    )
    rows = template.agg(
        F.count(F.lit(1)).alias("template_rows"),
        F.count_if(label_from_target(target_col).isNull()).alias("bad_targets"),
    )
    return with_scalars(ids, rows)


def sensor_log_correlations(labelled: DataFrame) -> DataFrame:
    """Pearson correlation of every pair of sensor logs within each class, in one pass.

    Shows which sensors move together in normal operation and during faults;
    null when a pair has fewer than two complete readings or no spread.
    """
    logs = sensor_logs(labelled)
    pairs = [(a, b) for i, a in enumerate(SENSORS) for b in SENSORS[i + 1 :]]

    def correlation(a: str, b: str) -> Column:
        x, y = (F.when(F.col(other).isNotNull(), F.col(own)) for own, other in ((a, b), (b, a)))
        return F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))

    wide = logs.groupBy("label").agg(
        *[correlation(f"log_{a}", f"log_{b}").alias(f"{a}__{b}") for a, b in pairs],
        *[
            F.count_if(F.col(f"log_{a}").isNotNull() & F.col(f"log_{b}").isNotNull()).alias(f"{a}__{b}__n")
            for a, b in pairs
        ],
    )
    rows = F.array(
        *[
            F.struct(
                F.lit(a).alias("sensor_a"),
                F.lit(b).alias("sensor_b"),
                F.col(f"{a}__{b}").alias("correlation"),
                F.col(f"{a}__{b}__n").alias("n"),
            )
            for a, b in pairs
        ]
    )
    return wide.select("label", F.inline(rows))
