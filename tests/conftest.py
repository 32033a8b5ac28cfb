import os
import tempfile

import pytest

from gridcast.session import build_session


@pytest.fixture(scope="session")
def spark():
    # Tests run on one machine, where no shared checkpoint folder is named;
    # a fresh scratch folder stands in for it.
    scratch = tempfile.mkdtemp(prefix="gridcast-test-", dir="/tmp")
    s = build_session("local[*]", 8, extra={"spark.checkpoint.dir": scratch})
    yield s


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]
