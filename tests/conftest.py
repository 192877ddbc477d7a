"""Shared Spark session and input table fixtures, plus concurrent execution of slow tests."""

import os
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from inspect import signature

import pytest
from pyspark import cloudpickle

import tests
from pricepanel.session import build_session
from pricepanel.sources.storage import Location
from tests import awkward

# On inputs this small, full JIT compilation costs more time than it saves.
_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)

_STARTUP_FUTURE_KEY = pytest.StashKey[Future]()

cloudpickle.register_pickle_by_value(tests)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # As on a cluster, tasks can't import the package from the working directory.
            "spark.executorEnv.PYTHONSAFEPATH": "1",
            # Keep shuffle files: tests run concurrently, and some read a result twice.
            "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "false",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": _JVM_OPTIONS,
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_folder():
    """Root directory of the sample tables at several scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1", 4
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sample_folder(data_folder):
    """Directory of realistic tables covering a few areas."""
    return os.path.join(data_folder, "sf0.01")


@pytest.fixture(scope="session")
def small_folder(data_folder):
    """Directory of tables small enough for brute-force pairwise comparison."""
    return os.path.join(data_folder, "sf0.001")


@pytest.fixture(scope="session")
def awkward_folder(tmp_path_factory):
    """Directory of small tables in which nearly every row is an edge case."""
    folder = tmp_path_factory.mktemp("awkward")
    awkward.write(folder, awkward.tables())
    return str(folder)


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory):
    """Directory containing every input table with zero rows."""
    folder = tmp_path_factory.mktemp("empty")
    awkward.write(folder, {name: [] for name in awkward.tables()})
    return str(folder)


@pytest.fixture(scope="session")
def shuffling_spark(spark):
    """Session that mimics large inputs by disabling auto-broadcast and partition coalescing."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "3")
    return session


@pytest.fixture(scope="session")
def splitting_spark(spark):
    """Session that reads files in 2 KB input splits."""
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "2048")
    session.conf.set("spark.sql.files.openCostInBytes", "1")
    return session


@pytest.fixture(scope="session")
def stopped_before_commit():
    """Context manager that fails the job after a given table is written but before its commit."""
    failing_uris = set()
    original_move_to = Location.move_to

    def move_or_fail(source, target):
        if {
            target.uri(),
            target.parent().uri().removesuffix("/_journal"),
        } & failing_uris:
            raise InterruptedError("stopped on purpose")
        original_move_to(source, target)

    @contextmanager
    def inject_commit_failure(path):
        failing_uris.add(f"file:{path}")
        with pytest.raises(Exception, match="stopped on purpose"):
            yield
        failing_uris.remove(f"file:{path}")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Location, "move_to", move_or_fail)
        yield inject_commit_failure


@pytest.fixture(scope="session", autouse=True)
def started_together(request, tmp_path_factory):
    """Submit tests marked ``together`` to a thread pool at the start of the session.

    Small Spark jobs mostly wait on planning and scheduling, so they benefit from concurrency.
    Marked tests may use parametrized arguments, ``tmp_path`` and session-scoped fixtures.
    """

    def resolve_argument(item, name):
        if hasattr(item, "callspec") and name in item.callspec.params:
            return item.callspec.params[name]
        if name == "tmp_path":
            return tmp_path_factory.mktemp("together")
        return request.getfixturevalue(name)

    marked_items = [
        item for item in request.session.items if item.get_closest_marker("together")
    ]
    test_kwargs = [
        {n: resolve_argument(item, n) for n in signature(item.obj).parameters}
        for item in marked_items
    ]
    pool = ThreadPoolExecutor(min(6, os.cpu_count()))
    for item, kwargs in zip(marked_items, test_kwargs):
        item.stash[_STARTUP_FUTURE_KEY] = pool.submit(item.obj, **kwargs)
    yield
    pool.shutdown(cancel_futures=True)


def pytest_pyfunc_call(pyfuncitem):
    """Wait for the result of an already submitted test instead of running it again."""
    if _STARTUP_FUTURE_KEY not in pyfuncitem.stash:
        return None
    pyfuncitem.stash[_STARTUP_FUTURE_KEY].result()
    return True
