import itertools
import os

import pytest

from closebook.runtime import build_session
from tests.awkward_data import write_edge_case_dataset, write_dataset
from tests.support import Stopped


@pytest.fixture(scope="session")
def spark():
    """Create a SparkSession in a time zone with DST. Results must not depend on the time zone."""
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.sql.codegen.cache.maxEntries": "5000",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root():
    """The folder that holds the data sets sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1."
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def configure(spark):
    """Override Spark session config for one test."""
    original_conf = {}

    def set_conf(settings):
        for key, value in settings.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, str(value))

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    dataset_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_dataset(dataset_dir)
    return str(dataset_dir)


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    dataset_dir = tmp_path_factory.mktemp("empty")
    write_dataset(dataset_dir, {}, files=1)
    return str(dataset_dir)


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request, data_root, awkward_dir):
    return awkward_dir if request.param == "awkward" else f"{data_root}/sf0.01"


@pytest.fixture
def stop_once(monkeypatch):
    """Patch a method to raise ``Stopped`` on the nth call, before or after it runs."""

    def inject_crash(target, name, call=1, after=False):
        original = getattr(target, name)
        call_counter = itertools.count(1)

        def wrapper(*args, **kwargs):
            if next(call_counter) != call:
                return original(*args, **kwargs)
            if after:
                original(*args, **kwargs)
            raise Stopped("stopped for the test")

        monkeypatch.setattr(target, name, wrapper)

    return inject_crash
