"""Shared storage utilities for truncating lineage safely and publishing outputs as immutable versions.

Paths are Hadoop URIs. Nothing here deletes or overwrites data: a rerun adds a version and readers use
the latest complete one, so a failed or concurrent run never exposes a partially written table.
"""

import gc
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

SUCCESS_MARKER = "_SUCCESS"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by spark.checkpoint.dir. Only a single-machine session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="tillwise-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{spark.sparkContext.applicationId}/{prefix}-{uuid.uuid4().hex[:12]}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to shared storage, so the data survives executor loss."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def stage(df: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Materialize the DataFrame as Parquet and read it back.

    Unlike `checkpoint`, this gives downstream joins accurate size statistics and column pruning.
    With `partition_by`, filters on that column also benefit from partition pruning.
    """
    path = new_temp_path(df.sparkSession, "stage")
    df.write.parquet(path, partitionBy=partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stage_bucketed(df: DataFrame, key: str, num_buckets: int) -> DataFrame:
    """Stage the DataFrame as one sorted file per bucket, so joins and aggregations on `key` do not shuffle it."""
    spark = df.sparkSession
    table_name = f"tillwise_{uuid.uuid4().hex}"
    writer = (
        df.repartition(num_buckets, key).write.bucketBy(num_buckets, key).sortBy(key)
    )
    writer.saveAsTable(table_name, "parquet", path=new_temp_path(spark, "buckets"))
    bucketed_df = spark.table(table_name)
    # The plan already holds the file location and bucket spec. Dropping the external table keeps its files.
    spark.sql(f"DROP TABLE {table_name}")
    return bucketed_df


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete each query's shuffle files when the query ends, rather than at a later garbage collection.

    Executor disk usage for a chain of staged steps is then bounded by the largest step, not the sum of all steps.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def trigger_cleanup(spark: SparkSession) -> None:
    """Trigger Spark's ContextCleaner to remove unreferenced shuffle files and, if enabled, checkpoints.

    The cleaner only detects them after a driver garbage collection, which may never happen while the driver idles in a
    long loop. Unlike `releasing_shuffles`, this changes no session config, so it is safe for concurrent model fits.
    """
    gc.collect()
    spark._jvm.System.gc()


def _get_filesystem_and_path(spark: SparkSession, uri: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(uri)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def write_text(spark: SparkSession, uri: str, text: str) -> None:
    """Create a small text file, such as model metadata."""
    filesystem, path = _get_filesystem_and_path(spark, uri)
    with closing(filesystem.create(path, False)) as stream:
        stream.write(text.encode())


def read_text(spark: SparkSession, uri: str) -> str:
    filesystem, path = _get_filesystem_and_path(spark, uri)
    with closing(filesystem.open(path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def new_version_path(base_dir: str, label: str | None = None) -> str:
    """Return a unique path under `base_dir` that sorts by `label`, which defaults to the current UTC timestamp."""
    label = label or datetime.now(UTC).strftime("%Y%m%dT%H%M%S%f")
    return f"{base_dir}/{label}-{uuid.uuid4().hex[:6]}"


def mark_complete(spark: SparkSession, version_path: str) -> None:
    filesystem, marker = _get_filesystem_and_path(
        spark, f"{version_path}/{SUCCESS_MARKER}"
    )
    filesystem.createNewFile(marker)


def list_complete_versions(spark: SparkSession, base_dir: str) -> list[str]:
    """Return the paths of the fully written versions under `base_dir`, oldest first."""
    filesystem, pattern = _get_filesystem_and_path(
        spark, f"{base_dir}/*/{SUCCESS_MARKER}"
    )
    markers = filesystem.globStatus(pattern) or []
    return sorted(
        f"{base_dir}/{marker.getPath().getParent().getName()}" for marker in markers
    )


def get_latest_partitions(spark: SparkSession, base_dir: str) -> dict[str, str]:
    """Map each partition value to its latest complete path, where each version holds some of a table's partitions."""
    filesystem, pattern = _get_filesystem_and_path(spark, f"{base_dir}/*/*=*")
    complete_versions = set(list_complete_versions(spark, base_dir))
    version_partitions = sorted(
        status.getPath().toString().rsplit("/", 2)[1:]
        for status in filesystem.globStatus(pattern) or []
    )
    return {
        partition.partition("=")[2]: f"{base_dir}/{version}/{partition}"
        for version, partition in version_partitions
        if f"{base_dir}/{version}" in complete_versions
    }


def get_latest_version(
    spark: SparkSession, base_dir: str, description: str = "table"
) -> str:
    versions = list_complete_versions(spark, base_dir)
    if not versions:
        raise FileNotFoundError(f"no {description} has been saved under {base_dir}")
    return versions[-1]
