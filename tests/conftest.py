from concurrent.futures import ThreadPoolExecutor
from functools import partial

import pytest

from tests.support import data_dir, connect_duckdb, write_dirty_copy
from tillwise.cli import ANALYSES
from tillwise.session import build_session
from tillwise.sources.files import small_table


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]", {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "6g"}
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def table(spark):
    """Return a factory that builds a DataFrame from tuples and a schema."""
    return partial(small_table, spark)


@pytest.fixture
def many_partitions(spark):
    """Disable AQE partition coalescing so that groups span partition boundaries even in tiny tables."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.fixture(scope="session")
def untidy_dir(tmp_path_factory) -> str:
    output_dir = tmp_path_factory.mktemp("untidy")
    write_dirty_copy(data_dir("sf0.01"), output_dir)
    return str(output_dir)


@pytest.fixture(scope="module")
def running_analyses(request, spark, untidy_dir):
    """Submit the analyses that the selected tests need. They mostly wait on short stages, so they run concurrently."""
    markers = (
        item.get_closest_marker("analysis")
        for item in request.session.items
        if item.module is request.module
    )
    names = dict.fromkeys(marker.args[0] for marker in markers if marker)
    pool = ThreadPoolExecutor(5)
    yield {
        name: pool.submit(
            lambda analysis: analysis(spark, untidy_dir).toArrow(), ANALYSES[name]
        )
        for name in names
    }
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def db(request, running_analyses, untidy_dir):
    """Yield a DuckDB connection to the tables, with the marked analysis's output registered as the `result` view."""
    (name,) = request.node.get_closest_marker("analysis").args
    with connect_duckdb(untidy_dir) as connection:
        yield connection.register("result", running_analyses[name].result())
