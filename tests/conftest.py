import os

import pytest

from areapulse.session import build_session
from areapulse.sources.warehouse import Warehouse


def pytest_addoption(parser):
    parser.addoption(
        "--sample",
        default="sf0.01",
        help="the folder within TEST_DATA_DIR that sample tests read",
    )
    parser.addoption(
        "--odd-rows",
        type=int,
        default=900,
        help="the size of the generated tables of odd rows",
    )
    parser.addoption(
        "--odd-seed",
        type=int,
        default=0,
        help="the seed of the generated tables of odd rows",
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        # Test jobs are too short to benefit from the optimising JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "4",
        # Use a zone with daylight saving time to check that results do not depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[4]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir(request):
    return os.path.join(
        os.environ["TEST_DATA_DIR"], request.config.getoption("--sample")
    )


@pytest.fixture
def inbox(tmp_path):
    """Return the path of a temporary input directory for the test to populate."""
    return str(tmp_path / "inbox")


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))
