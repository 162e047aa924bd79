import os
import tempfile

import pytest
from chairtime.session import build_session


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", extra={"spark.driver.memory": "6g"})
    session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="chairtime-test-"))
    yield session
