"""Fixtures shared by the tests."""

import pytest

from tests.odd_tables import generate_edge_case_tables
from tests.support import append_tables, sample_dir
from tickbook.session import build_session


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def odd_rows():
    return generate_edge_case_tables(seed=7)


@pytest.fixture(scope="session")
def odd_dir(odd_rows, tmp_path_factory):
    return append_tables(tmp_path_factory.mktemp("odd"), **odd_rows)


@pytest.fixture(params=["odd", "sample"])
def data_dir(request, odd_dir):
    return odd_dir if request.param == "odd" else sample_dir("sf0.01")
