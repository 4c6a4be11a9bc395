"""Shared Spark session and input table fixtures, plus hooks to run independent tests concurrently.

A small Spark job leaves most cores idle. Tests that need only the session, the tables and their own
temporary directory therefore run in a thread pool, and finish before any other test starts.
"""

import inspect
import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from ebbwatch.session import get_or_create_session
from tests import odd_tables

pytest.register_assert_rewrite("tests.compare")

TEST_THREADS = 6
SHARED_FIXTURES = {"spark", "small_dir", "medium_dir", "odd_dir", "empty_dir", "tables"}


def get_test_parameters(test):
    """Return the test's arguments from ``parametrize`` marks, excluding fixture parameters."""
    mark_argnames = (mark.args[0] for mark in test.iter_markers("parametrize"))
    names = (
        name
        for argnames in mark_argnames
        for name in ([argnames] if isinstance(argnames, str) else argnames)
    )
    return {name: test.callspec.params[name] for name in names}


def get_fixture_names(test):
    return (
        inspect.signature(test.obj).parameters.keys() - get_test_parameters(test).keys()
    )


def is_independent(test):
    if not test.path.is_relative_to(os.path.dirname(__file__)):
        return False
    has_serial_marker = any(map(test.get_closest_marker, ["exclusive", "usefixtures"]))
    fixture_names = get_fixture_names(test)
    return (
        not has_serial_marker
        and "spark" in fixture_names
        and fixture_names <= {*SHARED_FIXTURES, "tmp_path"}
    )


def pytest_collection_modifyitems(items):
    """Order independent tests first, starting with the long-running, class-based ones."""
    items.sort(key=lambda test: (not is_independent(test), test.cls is None))
    for test in filter(is_independent, items):
        test.fixturenames.append("started_tests")


def pytest_pyfunc_call(pyfuncitem):
    if not is_independent(pyfuncitem):
        return None
    pyfuncitem.funcargs["started_tests"][pyfuncitem].result()
    return True


@pytest.fixture(scope="session")
def started_tests(request, tmp_path_factory):
    def resolve_fixture(name):
        is_tmp_path = name == "tmp_path"
        return (
            tmp_path_factory.mktemp("test")
            if is_tmp_path
            else request.getfixturevalue(name)
        )

    pool = ThreadPoolExecutor(TEST_THREADS)
    futures = {}
    for test in filter(is_independent, request.session.items):
        fixture_values = {
            name: resolve_fixture(name) for name in get_fixture_names(test)
        }
        futures[test] = pool.submit(
            test.obj, **fixture_values, **get_test_parameters(test)
        )
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = get_or_create_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.shuffle.partitions": "8",
            # AQE would otherwise coalesce small inputs into one partition, hiding boundary bugs.
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "2k",
            # The suite runs thousands of tiny queries, so codegen dominates the run time.
            "spark.sql.codegen.cache.maxEntries": "5000",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_dir():
    """Dataset with a few hundred customers."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    """Dataset with a few thousand customers, enough to measure model quality."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    """Synthetic dataset consisting mostly of edge cases."""
    return odd_tables.write(tmp_path_factory.mktemp("odd"), odd_tables.build())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Dataset in which every table is empty."""
    return odd_tables.write(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def tables(odd_dir, small_dir, medium_dir, empty_dir):
    """Dataset directories by name, for tests that run on several datasets."""
    return {
        "odd": odd_dir,
        "small": small_dir,
        "medium": medium_dir,
        "empty": empty_dir,
    }
