"""Shared fixtures. Jobs are tested on a small synthetic dataset of edge cases and on sample tables.

Pass `--tables sf0.01 odd` to run the job tests on other folders of TEST_DATA_DIR instead.
"""

import os
from pathlib import Path

import pytest

from districtlens import limits
from districtlens.session import build_session
from tests.support.tables import InputTables
from tests.support.world import build_synthetic_tables

SYNTHETIC_DATASET = "built"


def pytest_addoption(parser):
    parser.addoption(
        "--tables", nargs="+", help="folders of TEST_DATA_DIR to run the jobs on"
    )


def pytest_generate_tests(metafunc):
    if "tables" in metafunc.fixturenames:
        default_datasets = getattr(metafunc.module, "TABLES", [SYNTHETIC_DATASET])
        datasets = metafunc.config.getoption("tables") or default_datasets
        metafunc.parametrize("tables", datasets, indirect=True)


@pytest.fixture(scope="session")
def spark():
    return build_session(local_cores=4, settings={"spark.log.level": "FATAL"})


@pytest.fixture(scope="session")
def world(tmp_path_factory):
    return InputTables.write(tmp_path_factory.mktemp("world"), build_synthetic_tables())


@pytest.fixture
def tables(request, world):
    if request.param == SYNTHETIC_DATASET:
        return world
    return InputTables(str(Path(os.environ["TEST_DATA_DIR"], request.param)))


@pytest.fixture
def out(tmp_path):
    return str(tmp_path / "out")


@pytest.fixture
def configure(spark):
    """Override Spark session config for one test and restore it afterwards."""
    original_conf = {}

    def set_conf(name, value):
        original_conf.setdefault(name, spark.conf.get(name))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.fixture
def tiny_limits(monkeypatch):
    """Lower the size thresholds so that small inputs exercise the large-input code paths."""
    monkeypatch.setattr(limits, "BROADCAST_ROWS", 2)
    monkeypatch.setattr(limits, "TASK_ROWS", 60)
    monkeypatch.setattr(limits, "TASK_VALUES", 10)
    monkeypatch.setattr(limits, "JOIN_POINTS", 400)
    monkeypatch.setattr(limits, "MAP_POINTS", 400)
    monkeypatch.setattr(limits, "SHAPEFILE_BLOCK_BYTES", 500)


@pytest.fixture(params=["small", "large"])
def either_size(request):
    """Parametrize a test over the small-input and large-input code paths."""
    if request.param == "large":
        request.getfixturevalue("tiny_limits")
