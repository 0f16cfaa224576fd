import os
import sys
import tempfile
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))

from vigil.session import build_session

# Keys and secret of the made-up API whose request log the test tables hold.
os.environ.setdefault("VIGIL_API_KEYS", "kx-ops-7731,kx-dash-2208")
os.environ.setdefault("VIGIL_SIGNING_SECRET", "sx-91c4e0d2b7f3")


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "vigil-tests",
        master="local[4]",
        conf={"spark.sql.shuffle.partitions": "4", "spark.default.parallelism": "4"},
    )
    session.sparkContext.setLogLevel("ERROR")
    if not (session.conf.get("spark.checkpoint.dir", None) or session.sparkContext.getCheckpointDir()):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="vigil-tests-"))
    yield session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture()
def scratch(tmp_path) -> str:
    return str(tmp_path)
