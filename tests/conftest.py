import os
from collections import Counter

import pytest

from lakeway.session import build_session
from tests import brute_force as brute


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.master": "local[*]",
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("lakeway-tests", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def data_dir(data_root):
    """Return the test dataset directory. Set TEST_DATA_SET to use another subdirectory of ``data_root``."""
    return os.path.join(data_root, os.environ.get("TEST_DATA_SET", "sf0.01"))


@pytest.fixture(scope="session")
def small_cells(data_dir):
    """Return an edges-per-cell limit that partitions the map's largest connected component into three cells."""
    network = brute.whole_map(data_dir)
    components = brute.strongly_connected_components(
        network.vertices, [(*edge[:2], 1, 1) for edge in network.links()]
    )
    return (
        max(Counter(components[edge[0]] for edge in network.links()).values()) // 3 + 1
    )
