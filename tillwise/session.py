"""Spark session configuration, partition sizing and concurrent job submission."""

import math
import os
import tempfile
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Training loops reuse a few hundred generated classes; the default cache holds only 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}
_SMALL_FIT_SHARDS = 8
_MAX_SOCKET_DIR_LENGTH = 60


def _local_settings() -> dict[str, str]:
    """Use Unix sockets for Python workers, roughly halving the latency of the short jobs that dominate local mode."""
    socket_dir = tempfile.gettempdir()
    if os.name != "posix" or len(socket_dir) > _MAX_SOCKET_DIR_LENGTH:
        return {}
    return {
        "spark.python.unix.domain.socket.enabled": "true",
        "spark.python.unix.domain.socket.dir": socket_dir,
    }


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library's default settings; `settings` overrides them."""
    local = _local_settings() if master and master.startswith("local") else {}
    builder = SparkSession.builder.appName("tillwise").config(
        map={**DEFAULT_SETTINGS, **local, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def parallelism(spark: SparkSession) -> int:
    """Return the partition count for a CPU-bound stage that adaptive query execution must not coalesce."""
    cores = spark.sparkContext.defaultParallelism
    if spark.sparkContext.master.startswith("local"):
        return cores
    # A cluster may still be scaling up, so its current core count is only a lower bound.
    return max(cores, int(spark.conf.get("spark.sql.shuffle.partitions")))


def shard_count(
    spark: SparkSession, num_rows: int, fewest_rows: int, most_rows: int
) -> int:
    """Return the hash shard count: one per core if each gets `fewest_rows`, or more to stay within `most_rows`."""
    preferred_shards = min(parallelism(spark), num_rows // fewest_rows)
    return max(1, preferred_shards, math.ceil(num_rows / most_rows))


def training_shards(num_rows: int, fewest_rows: int, most_rows: int) -> int:
    """Like `shard_count`, but independent of cluster size, for models whose fitted result depends on the sharding."""
    return max(
        1,
        min(_SMALL_FIT_SHARDS, num_rows // fewest_rows),
        math.ceil(num_rows / most_rows),
    )


def run_concurrently(
    spark: SparkSession, func: Callable, items: Iterable, threads: int = 6
) -> list:
    """Submit independent Spark jobs concurrently, so short stages don't leave executors idle."""
    with ThreadPoolExecutor(threads) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]


def together(spark: SparkSession, *steps: Callable) -> list:
    """Run independent callables concurrently and return their results in order."""
    return run_concurrently(spark, lambda step: step(), steps)
