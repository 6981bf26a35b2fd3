from __future__ import annotations

import os

import pytest

from tailwater.session import CHECKPOINT_DIR, Setting, build_session
from tests.awkward_tables import write_edge_case_tables, write_tables

# The tests run thousands of tiny jobs, which need neither a large heap nor the slow C2 JIT compiler.
JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC -Xmn384m"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "tailwater tests",
        "local[4]",
        {
            CHECKPOINT_DIR: str(tmp_path_factory.mktemp("shared")),
            "spark.sql.shuffle.partitions": "4",
            # Results must not depend on the session time zone, so use one with an unusual offset.
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.buffer.pageSize": "1m",
            "spark.driver.memory": "3g",
            "spark.driver.extraJavaOptions": JVM_OPTIONS,
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def tune(spark):
    """Yield a function that overrides a library setting for the duration of the test."""
    overridden_settings = []

    def override_setting(setting: Setting, value: int) -> None:
        overridden_settings.append(setting)
        spark.conf.set(setting.key, str(value))

    yield override_setting
    for setting in overridden_settings:
        spark.conf.unset(setting.key)


@pytest.fixture(scope="session")
def small_tables() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def medium_tables() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def large_tables() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.1"


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))
