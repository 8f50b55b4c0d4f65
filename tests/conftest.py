from __future__ import annotations

import os
import tempfile

import pytest

from aerostar.session import build_session


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="aerostar-tests-")
    session = build_session("local[*]", 8, **{"spark.checkpoint.dir": scratch,
                                               "spark.sql.warehouse.dir": scratch + "/warehouse"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture()
def scratch_dir(tmp_path) -> str:
    return str(tmp_path)
