"""Helpers for running Arrow and NumPy batch functions inside Spark tasks with bounded memory."""

import ctypes
import gzip
import io
import pickle
import sys
import threading
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    explode,
    lit,
    make_valid_utf8,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillwise.functions.columns import Col
from tillwise.llm import ragged
from tillwise.operators.relational import unique_column_name

BatchFunction = Callable[..., Sequence[pa.Array | np.ndarray]]
_MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_IDLE_TIMEOUT_SECONDS = 5.0


def release_unused_memory() -> None:
    """Return freed memory to the OS, which the Arrow and NumPy allocators would otherwise hold until process exit."""
    pa.default_memory_pool().release_unused()
    # NumPy allocates from the C heap, which is not trimmed by releasing Arrow's system pool.
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(ctypes.c_size_t(0))


def sanitize_text(column: Col) -> Column:
    """Replace null with an empty string, and invalid UTF-8 bytes with the Unicode replacement character."""
    return coalesce(make_valid_utf8(column), lit(""))


def with_arrow_columns(
    df: DataFrame,
    batch_fn: BatchFunction,
    schema: str,
    *inputs: Col,
    chunk: int = 1 << 20,
) -> DataFrame:
    """Add the columns in `schema` by applying `batch_fn` to Arrow arrays of `inputs`, without a shuffle.

    Only the input columns are serialized to Python. Each call receives whole rows totalling at most `chunk` bytes or
    list elements of the first input, or a single oversized row. Existing columns with the same names are overwritten.

    Spark's default 64 MB Arrow batch is copied several times in both the JVM and Python, and stays allocated in a
    reused worker, so this sets the session's batch size to 8 MB unless it is already configured.
    """
    conf = df.sparkSession.conf
    conf.set(_MAX_BATCH_BYTES_KEY, conf.get(_MAX_BATCH_BYTES_KEY, None) or "8MB")
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_chunk(columns: Sequence[pa.Array]) -> pa.StructArray:
        return (
            pa.record_batch(list(batch_fn(*columns)), names=arrow_schema.names)
            .cast(arrow_schema)
            .to_struct_array()
        )

    @arrow_udf(spark_schema)
    def process_batch(*columns: pa.Array) -> pa.Array:
        row_slices = ragged.iter_chunks(
            ragged.counts_to_offsets(ragged.lengths(columns[0])), chunk
        )
        batch = pa.concat_arrays(
            [
                process_chunk([column[row_slice] for column in columns])
                for row_slice in row_slices
            ]
        )
        release_unused_memory()
        return batch

    # The explode blocks predicate pushdown, so filtering on the result doesn't evaluate the UDF twice.
    result_col = unique_column_name(df, "_result")
    computed = df.withColumn(result_col, explode(array(process_batch(*inputs))))
    return computed.withColumns(
        {name: col(result_col)[name] for name in spark_schema.names}
    ).drop(result_col)


class _PickleWithClasses:
    """Wrapper that serializes a value and the library classes it uses with cloudpickle, and unpickles to that value."""

    def __init__(self, value):
        self._value = value

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self._value),)


def share(spark: SparkSession, model) -> Broadcast:
    """Broadcast a model of bounded size. Each Python worker loads it once and reuses it across tasks."""
    return spark.sparkContext.broadcast(_PickleWithClasses(model))


class CompressedModel:
    """Context manager that holds a compressed model for `share` and loads it on demand in the worker.

    Python workers outlive their stage. If one kept a large model loaded, the executor would need memory for it on top
    of the next stage's full heap, so the decompressed model is evicted after `idle_seconds` of inactivity.
    """

    def __init__(self, model, idle_seconds: float = _IDLE_TIMEOUT_SECONDS):
        buffer = io.BytesIO()
        with gzip.GzipFile(fileobj=buffer, mode="wb", compresslevel=1) as stream:
            cloudpickle.dump(model, stream)
        self._data = buffer.getvalue()
        self._idle_seconds = idle_seconds
        self._model = self._closing = None

    def __enter__(self):
        if self._closing:
            self._closing.cancel()
            self._closing.join()
        if self._model is None:
            self._model = pickle.loads(gzip.decompress(self._data))
        return self._model

    def __exit__(self, *exc_info) -> None:
        self._closing = threading.Timer(self._idle_seconds, self._close)
        self._closing.daemon = True
        self._closing.start()

    def _close(self) -> None:
        self._model = None
        release_unused_memory()
