import inspect
import os
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from functools import partial

import pytest
from pyspark.sql import SparkSession

from farelake.operators import sizes
from farelake.session import build_session
from farelake.storage import files, tables
from tests.builders import InputTables
from tests.interruptions import WriteFailureInjector
from tests.odd_tables import generate_edge_case_tables

_OUTCOME = pytest.StashKey[Future]()


def pytest_pyfunc_call(pyfuncitem: pytest.Function) -> bool | None:
    """Run a module's `concurrent` tests in a thread pool, since one test leaves most cores idle.

    The tests share the first test's fixtures, but each gets its own `tmp_path`, which is also
    rebound in fixtures that return a `partial`. Tests that use `monkeypatch` run concurrently
    only with their own parametrized cases.
    """
    if not pyfuncitem.get_closest_marker("concurrent"):
        return None
    if _OUTCOME not in pyfuncitem.stash:
        cases = [
            item
            for item in pyfuncitem.session.items
            if _get_concurrency_group(item) is _get_concurrency_group(pyfuncitem)
        ]
        with ThreadPoolExecutor(6) as pool:
            for index, case in enumerate(cases):
                arguments = _resolve_test_arguments(
                    case, pyfuncitem._request, str(index)
                )
                case.stash[_OUTCOME] = pool.submit(case.function, **arguments)
    pyfuncitem.stash[_OUTCOME].result()
    return True


def _get_concurrency_group(item: pytest.Function) -> object:
    if not item.get_closest_marker("concurrent"):
        return item
    return item.function if "monkeypatch" in item.fixturenames else item.module


def _resolve_test_arguments(
    case: pytest.Function, request: pytest.FixtureRequest, folder: str
) -> dict:
    overrides = {"tmp_path": request.getfixturevalue("tmp_path") / folder}
    case_args = overrides | (case.callspec.params if hasattr(case, "callspec") else {})

    def resolve_fixture(name: str) -> object:
        value = request.getfixturevalue(name)
        return partial(value, **overrides) if isinstance(value, partial) else value

    param_names = inspect.signature(case.function).parameters
    return {
        name: case_args[name] if name in case_args else resolve_fixture(name)
        for name in param_names
    }


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    spark_conf = {
        # Retry a failed task once, to mimic task retries on a cluster.
        "spark.master": "local[8, 2]",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # A time zone with DST and a half-hour offset exposes anything not computed in UTC.
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.ui.retainedExecutions": "10",
        "spark.driver.memory": "6g",
        # Test inputs are too small to benefit from the JVM's optimising JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    session = build_session(8, spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def large_dir() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.1"


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return generate_edge_case_tables().write(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return InputTables().write(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def nothing_is_small(spark, monkeypatch) -> Iterator[None]:
    """Force the code paths for tables too large to fit in memory or in a single task."""
    monkeypatch.setattr(sizes, "SMALL_BYTES", -1)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture
def interrupter(monkeypatch) -> WriteFailureInjector:
    injector = WriteFailureInjector()
    monkeypatch.setattr(files, "create_text", injector.guarding(files.create_text))
    monkeypatch.setattr(tables, "overwrite", injector.guarding(tables.overwrite))
    return injector
