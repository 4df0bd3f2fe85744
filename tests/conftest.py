import os
import tempfile

import duckdb
import pytest

from salesmart.session import get_session
from salesmart.sources.tables import SOURCE_NAMES


def data_dir(sf: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


@pytest.fixture(scope="session")
def spark():
    session = get_session("local[4]", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None) \
            and not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="salesmart-test-"))
    yield session


@pytest.fixture(scope="session")
def duck():
    def connect(sf: str):
        con = duckdb.connect()
        for name in (*SOURCE_NAMES, "correcciones"):
            path = os.path.join(data_dir(sf), f"{name}.parquet")
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{path}'")
        return con
    return connect
