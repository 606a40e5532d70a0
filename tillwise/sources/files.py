"""Readers and writers for delimited text, JSON records, word-vector files and versioned outputs."""

import json
import logging
from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    lit,
    raise_error,
    size,
    split,
    trim,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillwise.sources.storage import (
    get_latest_version,
    mark_complete,
    new_version_path,
    write_text,
)

log = logging.getLogger(__name__)

# Quotes are escaped by doubling, as in RFC 4180, and leading and trailing whitespace is preserved.
CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Use a null sentinel that never occurs in text, to distinguish a quoted empty string from a missing value.
_READ_OPTIONS = {"csv": {**CSV_DIALECT, "nullValue": "\0", "multiLine": True}}
_MICROSECONDS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
_WRITE_OPTIONS = {
    "csv": {**CSV_DIALECT, **_MICROSECONDS},
    "json": {"ignoreNullFields": False, **_MICROSECONDS},
}


def read_delimited(
    spark: SparkSession,
    uri: str,
    schema: str,
    sep: str = ",",
    drop_bad: bool = False,
    multiline: bool = False,
) -> DataFrame:
    """Read CSV or TSV files whose header must match the declared schema.

    A malformed line fails the job; with `drop_bad` it is dropped, as is any row containing a null.
    `multiline` allows line breaks inside quotes, but limits parallelism to one task per file.
    """
    reader = spark.read.options(
        **{
            **_READ_OPTIONS["csv"],
            "sep": sep,
            "multiLine": multiline,
            "enforceSchema": False,
        }
    )
    if not drop_bad:
        return reader.csv(uri, schema=schema, mode="FAILFAST")
    return reader.csv(uri, schema=schema, mode="DROPMALFORMED").dropna()


def read_json_records(
    spark: SparkSession, uri: str, schema: str, multiline: bool = False
) -> DataFrame:
    """Read JSON Lines or, with `multiline`, files that each contain one array of records."""
    return spark.read.json(uri, schema=schema, mode="FAILFAST", multiLine=multiline)


def read_word_vectors(spark: SparkSession, uri: str, dimension: int = 50) -> DataFrame:
    """Read lines of a token followed by its vector as (token, vec). A dimension mismatch fails the job."""
    lines = spark.read.text(uri).where(trim("value") != "")
    fields = lines.select(split(trim("value"), " +").alias("fields"))
    token = col("fields")[0]
    vector = when(
        size("fields") == dimension + 1,
        F.slice("fields", 2, dimension).cast("array<double>"),
    )
    dimension_error = raise_error(
        concat(lit(f"expected {dimension} numbers after the token "), token)
    )
    return fields.select(
        token.alias("token"), vector.otherwise(dimension_error).alias("vec")
    )


def write_word_vectors(vectors: DataFrame, uri: str) -> None:
    vectors.select(
        concat_ws(" ", "token", col("vec").cast("array<string>"))
    ).write.text(uri)


def write_table(
    df: DataFrame, uri: str, file_format: str = "parquet", **options
) -> None:
    """Write Parquet, CSV or JSON Lines to a path that must not already exist."""
    df.write.format(file_format).options(
        **{**_WRITE_OPTIONS.get(file_format, {}), **options}
    ).save(uri)


def write_versioned_table(
    df: DataFrame, base_path: str, file_format: str = "parquet"
) -> DataFrame:
    """Write the table as a new timestamped version under `base_path` and return the written rows."""
    spark = df.sparkSession
    version_path = new_version_path(base_path)
    write_table(df, version_path, file_format)
    mark_complete(spark, version_path)
    log.info("wrote %s", version_path)
    return spark.read.load(
        version_path, file_format, df.schema, **_READ_OPTIONS.get(file_format, {})
    )


def read_latest_version(
    spark: SparkSession,
    base_path: str,
    file_format: str = "parquet",
    schema: str | None = None,
    what: str = "table",
) -> DataFrame:
    """Read the latest version under `base_path`. If there is none, raise FileNotFoundError mentioning `what`."""
    version_path = get_latest_version(spark, base_path, what)
    return spark.read.load(
        version_path, file_format, schema, **_READ_OPTIONS.get(file_format, {})
    )


def publish_metrics(
    spark: SparkSession, metrics: Sequence[Mapping], base_path: str
) -> None:
    """Log a job's summary metrics and publish them as JSON Lines."""
    lines = [
        json.dumps(dict(record), default=str, ensure_ascii=False) for record in metrics
    ]
    version_path = new_version_path(base_path)
    for line in lines:
        log.info("%s: %s", base_path.rsplit("/", 1)[-1], line)
    write_text(
        spark, f"{version_path}/report.json", "".join(f"{line}\n" for line in lines)
    )
    mark_complete(spark, version_path)


def small_table(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a local relation from a few rows, such as a model's nodes, so that reading it needs no Spark job."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
