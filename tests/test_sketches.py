"""Sketch jobs stay within their error bounds against exact DuckDB answers."""

import bisect

from faultline.plans import jobs
from tests.conftest import duck_for, sf_dir

LOG = "CASE WHEN {c} IS NULL OR isnan({c}) THEN NULL ELSE ln(greatest({c}, 1e-9)) END"


def pooled_logs(con, sensor):
    expr = LOG.format(c=sensor)
    sql = f"SELECT {expr} AS v FROM train_readings UNION ALL SELECT {expr} FROM test_readings"
    return sorted(v for (v,) in con.sql(sql).fetchall() if v is not None)


def rank_range(values, v):
    return bisect.bisect_left(values, v) + 1, bisect.bisect_right(values, v)


def test_sensor_quantiles_rank_error(spark):
    base = sf_dir("sf0.01")
    con = duck_for(base)
    rows = jobs.approx_sensor_quantiles(spark, base).collect()
    cache = {}
    for r in rows:
        values = cache.setdefault(r["sensor"], pooled_logs(con, r["sensor"]))
        n = len(values)
        assert r["n"] == n
        lo, hi = rank_range(values, r["value"])
        target = r["q"] * n
        assert lo - 0.001 * n - 1 <= target <= hi + 0.001 * n + 1, (r, lo, hi, target)


def test_daily_quantiles_rank_error(spark):
    base = sf_dir("odd")
    con = duck_for(base)
    per_date = {}
    for d, v in con.sql(
        f"SELECT epoch_ms(Date), {LOG.format(c='X3')} FROM train_readings WHERE Date IS NOT NULL "
        f"UNION ALL SELECT epoch_ms(Date), {LOG.format(c='X3')} FROM test_readings WHERE Date IS NOT NULL"
    ).fetchall():
        per_date.setdefault(d, [])
        if v is not None:
            per_date[d].append(v)
    for r in jobs.approx_daily_quantiles(spark, base).collect():
        values = sorted(per_date[r["Date"]])
        m = len(values)
        assert r["n_X3"] == m
        if m == 0:
            assert r["p50_X3"] is None
            continue
        for q, v in ((0.5, r["p50_X3"]), (0.99, r["p99_X3"])):
            lo, hi = rank_range(values, v)
            assert lo - (0.01 * m + 1) <= q * m <= hi + (0.01 * m + 1)


def test_distinct_values_within_five_percent(spark):
    base = sf_dir("sf0.01")
    con = duck_for(base)
    for r in jobs.approx_distinct_values(spark, base).collect():
        s = r["sensor"]
        exact = con.sql(
            f"SELECT count(DISTINCT v) FROM (SELECT {s} AS v FROM train_readings UNION ALL SELECT {s} FROM test_readings) "
            "WHERE v IS NOT NULL AND NOT isnan(v)"
        ).fetchall()[0][0]
        assert abs(r["approx_distinct"] - exact) <= 0.05 * exact, (s, r["approx_distinct"], exact)


def test_frequent_dates_support(spark):
    base = sf_dir("sf0.01")
    con = duck_for(base)
    counts = dict(
        con.sql(
            "SELECT epoch_ms(Date), count(*) FROM (SELECT Date FROM train_readings UNION ALL SELECT Date FROM test_readings) "
            "WHERE Date IS NOT NULL GROUP BY 1"
        ).fetchall()
    )
    total = con.sql("SELECT (SELECT count(*) FROM train_readings) + (SELECT count(*) FROM test_readings)").fetchall()[0][0]
    got = {r["Date"]: r["approx_rows"] for r in jobs.approx_frequent_dates(spark, base).collect()}
    must = {d for d, c in counts.items() if c >= 0.02 * total}
    assert must <= set(got)
    for d, c in got.items():
        assert counts[d] >= 0.01 * total and abs(c - counts[d]) <= 0.001 * total
