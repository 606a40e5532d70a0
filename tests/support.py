"""Shared test helpers for locating test data, querying it with DuckDB, and comparing results."""

import math
import os
from collections.abc import Callable
from pathlib import Path
from typing import NamedTuple

import duckdb
from pyspark.sql import DataFrame, SparkSession

# Per table: (columns to null out at random, whether to add duplicate rows, column to skew).
# The skewed column gets a hot key covering a third of the rows.
_DIRTY_TABLE_SPECS = {
    "shoppers": (["age", "gender", "location_name"], False, None),
    "campaigns": ([], True, None),
    "receipts": (["store_id", "purchase_amt", "purchase_sum", "discount"], True, None),
    "sku_transactions": (["user_id", "price", "action_id", "bought"], True, "user_id"),
    "flats": (["sub_area", "full_sq", "life_sq", "build_year", "price"], False, None),
    "titles": (["description", "rating_value", "genre", "keywords"], False, None),
    "friendships": ([], True, "uid"),
    "question_pairs": (["text_left", "id_right"], True, None),
    "judged_docs": (["served_score"], False, None),
    "embeddings": (["embedding"], False, "embedding"),
    "documents": (["text", "lang"], False, None),
    "pages": (["url", "html"], False, None),
    "lineitem": (["l_quantity", "l_extendedprice", "l_suppkey"], True, "l_partkey"),
    "part": (["p_type", "p_brand"], False, None),
}


def data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def connect_duckdb(directory: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each Parquet file in `directory`."""
    connection = duckdb.connect()
    for path in Path(directory).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
    return connection


def measure_shuffle_bytes(spark: SparkSession, action: Callable) -> tuple[object, int]:
    """Run `action` and return its result and the shuffle bytes written while it ran."""
    sc = spark.sparkContext._jsc.sc()

    def get_total_shuffle_bytes() -> int:
        sc.listenerBus().waitUntilEmpty()
        return sc.statusStore().executorSummary("driver").totalShuffleWrite()

    bytes_before = get_total_shuffle_bytes()
    return action(), get_total_shuffle_bytes() - bytes_before


def write_dirty_copy(source_dir: str, target_dir: Path) -> None:
    """Copy the tables, injecting synthetic nulls, duplicate rows and hot keys."""
    connection = connect_duckdb(source_dir)
    for path in Path(source_dir).glob("*.parquet"):
        nullable_cols, add_duplicates, skew_col = _DIRTY_TABLE_SPECS.get(
            path.stem, ([], False, None)
        )
        column_exprs = {name: name for name in nullable_cols}
        if skew_col:
            column_exprs[skew_col] = (
                f"if(hash(t) % 3 = 0, (SELECT min({skew_col}) FROM {path.stem}), {skew_col})"
            )
        for name in nullable_cols:
            column_exprs[name] = (
                f"if(hash(t::varchar || '{name}') % 50 = 0, NULL, {column_exprs[name]})"
            )
        replacements = ", ".join(
            f"{expr} AS {name}" for name, expr in column_exprs.items()
        )
        query = f"SELECT * {f'REPLACE ({replacements})' if replacements else ''} FROM {path.stem} t"
        if add_duplicates:
            query = f"WITH once AS ({query}) FROM once UNION ALL FROM once o WHERE hash(o) % 30 = 0"
        connection.execute(f"COPY ({query}) TO '{target_dir / path.name}'")


def value(db: duckdb.DuckDBPyConnection, sql: str):
    """Run a single-row query and return the row, or a scalar if it has only one column."""
    (row,) = db.execute(sql).fetchall()
    return row[0] if len(row) == 1 else row


def all_rows_satisfy(
    db: duckdb.DuckDBPyConnection, condition: str, source: str = "result"
) -> bool:
    """Return whether `source` is non-empty and `condition` holds for every row. Null counts as false."""
    return (
        value(db, f"SELECT bool_and(coalesce({condition}, false)) FROM {source}")
        is True
    )


def _sort_key(row: tuple):
    null_flags = [field is None for field in row]
    exact_values = [
        field
        for field in row
        if isinstance(field, (int, str)) or hasattr(field, "isoformat")
    ]
    return (
        null_flags,
        exact_values,
        [round(field, 5) for field in row if isinstance(field, float)],
    )


class ShuffleMetrics(NamedTuple):
    rows: int
    bytes: int


def measure_shuffle(spark, action) -> ShuffleMetrics:
    """Run `action` and return the shuffle rows and bytes written by the stages it triggers."""
    sc = spark.sparkContext._jsc.sc()
    first_stage_id = sc.dagScheduler().nextStageId()
    action()
    sc.listenerBus().waitUntilEmpty()
    stage_ids = range(first_stage_id, sc.dagScheduler().nextStageId())
    stages = [sc.statusStore().lastStageAttempt(stage_id) for stage_id in stage_ids]
    return ShuffleMetrics(
        sum(stage.shuffleWriteRecords() for stage in stages),
        sum(stage.shuffleWriteBytes() for stage in stages),
    )


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, with rows containing nulls last."""
    return sorted(
        map(tuple, (df.select(*columns) if columns else df).collect()), key=_sort_key
    )


def close(left, right, tolerance: float = 1e-9) -> bool:
    if isinstance(left, (list, tuple)) and isinstance(right, (list, tuple)):
        return len(left) == len(right) and all(
            close(a, b, tolerance) for a, b in zip(left, right)
        )
    if isinstance(left, float) and right is not None:
        return math.isclose(left, right, rel_tol=100 * tolerance, abs_tol=tolerance)
    return left == right


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that the rows match, ignoring order. `actual` may be a DataFrame."""
    actual = sorted(
        map(tuple, actual.collect() if isinstance(actual, DataFrame) else actual),
        key=_sort_key,
    )
    expected = sorted(map(tuple, expected), key=_sort_key)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        assert close(
            actual_row, expected_row, tolerance
        ), f"{actual_row} instead of {expected_row}"


def assert_result_matches(db: duckdb.DuckDBPyConnection, sql: str) -> None:
    assert db.sql(sql).columns == db.sql("FROM result").columns
    assert_same_rows(db.execute("FROM result").fetchall(), db.execute(sql).fetchall())
