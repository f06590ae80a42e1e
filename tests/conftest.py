import os
import tempfile

import pytest

from wardflow.jobs.study import forget_studies
from wardflow.session import local_session


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="wardflow-test-ckpt-")
    session = local_session("wardflow-tests", cores="*", shuffle_partitions=8,
                            extra={"spark.checkpoint.dir": ckpt})
    session.sparkContext.setCheckpointDir(ckpt)
    yield session
    forget_studies()


@pytest.fixture()
def tmp_dir():
    return tempfile.mkdtemp(prefix="wardflow-test-")
