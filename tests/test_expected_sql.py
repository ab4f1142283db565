"""Every job that has expected SQL returns the same rows as DuckDB running it."""

import pytest

from faultline.plans import jobs, expected_sql, expected_sql_names
from tests.compare import assert_same_rows
from tests.conftest import duck_for, sf_dir

NAMES = [n for n in expected_sql_names() if hasattr(jobs, n)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_job_matches_expected_sql(spark, name, folder):
    base = sf_dir(folder) if folder != "odd" else sf_dir("odd")
    df = getattr(jobs, name)(spark, base)
    con = duck_for(base)
    rel = con.sql(expected_sql(name))
    assert [c.lower() for c in df.columns] == [c.lower() for c in rel.columns], (df.columns, rel.columns)
    assert_same_rows(df.collect(), rel.fetchall(), df.columns, rel=1e-9)
