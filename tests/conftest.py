import os
from contextlib import chdir
from pathlib import Path

import pytest

from stridelake import start_session
from tests.odd_rows import write_tables_with_edge_cases

pytest.register_assert_rewrite("tests.compare")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    config = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        # Use a zone with daylight saving time to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    # Start from a temp directory so that Python workers cannot import the library, as on a cluster.
    with chdir(tmp_path_factory.mktemp("workers")):
        session = start_session("local[*]", config)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the generated tables for each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_tables(data_root, tmp_path_factory) -> str:
    """Return a directory containing the smallest generated tables plus handwritten edge-case rows."""
    output_dir = tmp_path_factory.mktemp("odd_tables")
    write_tables_with_edge_cases(data_root / "sf0.001", output_dir)
    return str(output_dir)
