import os
from pathlib import Path

import pytest

from rankweave.operators import joins
from rankweave.session import build_session
from tests import datasets


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "rankweave-tests",
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
            "spark.ui.showConsoleProgress": "false",
            # Use a half-hour UTC offset to expose results that depend on the session time zone.
            "spark.sql.session.timeZone": "Asia/Kolkata",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


def sample_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return sample_folder("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return sample_folder("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory) -> str:
    return datasets.write_tables(
        tmp_path_factory.mktemp("odd"), **datasets.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    return datasets.write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["small_dir", "odd_dir", "empty_dir"])
def any_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(params=["small_dir", "odd_dir"])
def filled_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def out(tmp_path) -> str:
    return str(tmp_path / "out")


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(name: str, value) -> None:
        original_conf.setdefault(name, spark.conf.get(name))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.fixture
def as_if_huge(monkeypatch, configure):
    """Force the large-input code paths: salt keys at ten rows and disable broadcast joins."""
    monkeypatch.setattr(joins, "ONE_TASK_BYTES", 0)
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 10)
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
