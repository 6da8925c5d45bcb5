"""Shared fixtures for the local Spark session and input data directories."""

import pytest

from rxveil.operators import joins
from rxveil.session import build_session
from tests.awkward import build_tables
from tests.support import CLUSTER_LIKE_SETTINGS, session_settings, write_tables


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="module")
def cluster_like(spark):
    """Force a module's small tables through the large-table code paths, including hot-key splitting."""
    with session_settings(
        spark, CLUSTER_LIKE_SETTINGS
    ), pytest.MonkeyPatch.context() as patch:
        patch.setattr(joins, "SAMPLE_FRACTION", 1.0)
        yield


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), build_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), {})
