import os
import tempfile

import duckdb
import pytest

from faultline.session import local_session

DATA_DIR = os.environ["TEST_DATA_DIR"]
TABLES = ("train_readings", "test_readings", "sample_submission")


def sf_dir(sf: str) -> str:
    return os.path.join(DATA_DIR, sf)


@pytest.fixture(scope="session")
def spark():
    session = local_session("faultline-tests", shuffle_partitions=8)
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="faultline-test-ckpt-"))
    yield session


def duck_for(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con
