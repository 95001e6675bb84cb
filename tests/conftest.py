import os
from pathlib import Path

import pytest

from fitmill.session import build_session
from tests.tables import write_awkward_tables, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a session in a DST time zone, to check that results are time zone independent."""
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("fitmill-tests", "local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Override Spark SQL configs for one test. Teardown unsets them, so they must start at default."""
    overridden_keys = []

    def set_conf(name, value):
        overridden_keys.append(f"spark.sql.{name}")
        spark.conf.set(overridden_keys[-1], value)

    yield set_conf
    for key in overridden_keys:
        spark.conf.unset(key)


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_awkward_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))
