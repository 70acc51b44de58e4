import os
from pathlib import Path

import pytest

from opslake import tables
from opslake.plans.estate import TABLES
from opslake.session import build_session
from opslake.sources.store import Store
from tests.helpers import make_df


@pytest.fixture(scope="session")
def spark():
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        # Far from UTC, so that any dependence on the session time zone makes a test fail.
        "spark.sql.session.timeZone": "Pacific/Chatham",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_feeds(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def feeds(data_root) -> str:
    """Return the dataset path for full-result tests. Set TEST_DATA_SET to use another dataset."""
    return str(data_root / os.environ.get("TEST_DATA_SET", "sf0.01"))


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def folder(tmp_path) -> str:
    """Create an empty landing folder."""
    path = tmp_path / "landing"
    path.mkdir()
    return str(path)


@pytest.fixture(scope="session")
def estate(spark):
    """Return a factory that builds a source from records per table. Omitted tables are empty."""
    empty_dfs = {table: make_df(spark, table, []) for table in TABLES}

    def build_source(**records):
        rows_by_table = {
            getattr(tables, name.upper()): rows for name, rows in records.items()
        }
        return empty_dfs | {
            table: make_df(spark, table, rows) for table, rows in rows_by_table.items()
        }

    return build_source
