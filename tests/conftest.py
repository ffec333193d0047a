import os
import sys
from pathlib import Path

import duckdb
import pytest

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))
build_session = __import__("tractshift.session", fromlist=["build_session"]).build_session

TABLES = ["acs_estimates", "decennial_counts", "tract_crosswalk", "county_metro",
          "variable_catalog", "price_index", "tract_exclusions", "tract_boundaries"]


def data_root() -> Path:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return Path(root)


@pytest.fixture(scope="session")
def spark():
    s = build_session("local[4]", shuffle_partitions=4, app_name="tractshift-tests")
    yield s
    s.stop()


@pytest.fixture(scope="session")
def root() -> Path:
    return data_root()


def duck_for(directory: str):
    con = duckdb.connect()
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{directory}/{t}.parquet'")
    return con
