import os
import threading
from pathlib import Path

import pytest

from regionfeed.limits import HOT_GROUP_ROWS
from regionfeed.session import build_session
from regionfeed.storage import Storage
from tests.odd_tables import write_edge_case_tables
from tests.support import settings

FAILURE_INTERVAL_SECONDS = 0.5
MAX_INJECTED_FAILURES = 30


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "regionfeed-tests",
        master="local[*]",
        settings={
            "spark.sql.shuffle.partitions": "4",
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
            "spark.stage.maxConsecutiveAttempts": "50",
            # Use a zone with daylight saving time: results must not depend on the session zone.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Directory of realistic landing tables with about 10,000 alerts."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    """Directory of small landing tables that consist mostly of edge cases."""
    data_dir = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(data_dir, seed=1)
    return str(data_dir)


@pytest.fixture
def small_groups_are_hot(spark):
    """Lower the hot group threshold so that even tiny groups take the skew-handling path."""
    with settings(spark, {HOT_GROUP_ROWS.setting: "2"}):
        yield


@pytest.fixture
def storage(spark, tmp_path) -> Storage:
    return Storage(spark, str(tmp_path / "output"))


@pytest.fixture
def losing_shuffle_output(spark):
    spark_env = spark.sparkContext._jsc.sc().env()
    tracker = spark_env.mapOutputTracker()
    executor_id = spark_env.executorId()
    stop_event = threading.Event()

    def inject_shuffle_failures() -> None:
        for _ in range(MAX_INJECTED_FAILURES):
            if stop_event.wait(FAILURE_INTERVAL_SECONDS):
                return
            tracker.removeOutputsOnExecutor(executor_id)

    injector_thread = threading.Thread(target=inject_shuffle_failures)
    injector_thread.start()
    yield
    stop_event.set()
    injector_thread.join()
