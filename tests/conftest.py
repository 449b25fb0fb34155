"""Shared fixtures for the Spark session, sample datasets and large-input settings."""

from __future__ import annotations

import os

import pytest

from swapbars.session import (
    MAX_BROADCAST_BYTES,
    MAX_LIST_ROWS,
    MAX_WINDOW_ROWS,
    build_session,
    temporary_defaults,
)

pytest.register_assert_rewrite("tests.comparing")

# These settings force even tiny inputs through the code paths for very large groups and tables.
LARGE_INPUT_SETTINGS = {
    MAX_LIST_ROWS.key: "2",
    MAX_WINDOW_ROWS.key: "2",
    MAX_BROADCAST_BYTES.key: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.ui.showConsoleProgress": "false",
            # Use an unusual offset to verify that no result depends on the session time zone.
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


def get_dataset_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return f"{os.environ['TEST_DATA_DIR']}/{name}"


@pytest.fixture(scope="session")
def small_tables() -> str:
    return get_dataset_path("sf0.001")


@pytest.fixture(scope="session")
def sample_tables() -> str:
    return get_dataset_path("sf0.01")


@pytest.fixture(scope="session")
def large_tables() -> str:
    return get_dataset_path("sf0.1")


@pytest.fixture
def as_if_huge(spark):
    with temporary_defaults(spark, LARGE_INPUT_SETTINGS):
        yield


@pytest.fixture(params=["ordinary", "huge"])
def either_strategy(request):
    """Run a test once with the default thresholds and once with the large-input code paths forced."""
    if request.param == "huge":
        request.getfixturevalue("as_if_huge")
