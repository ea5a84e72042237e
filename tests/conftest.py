import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))


@pytest.fixture(scope="session")
def spark():
    from spamsift.session import local_session
    folder = tempfile.mkdtemp(prefix="spamsift-test-")
    s = local_session(4, shuffle_partitions=4, checkpoint_dir=folder)
    from spamsift.session import ship_package
    ship_package(s)
    yield s
    s.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def stop_words(spark, data_root):
    from spamsift.sources.landed import read_stop_words
    return read_stop_words(spark, os.path.join(data_root, "sf0.001", "stop_words.parquet"))
