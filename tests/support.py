"""Helpers for building small inputs and comparing results."""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator
from contextlib import contextmanager, redirect_stdout
from io import StringIO
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rowsieve.operators import joins, ordering
from rowsieve.sources.tables import SCHEMAS


@contextmanager
def setting(spark: SparkSession, key: str, value: object) -> Iterator[None]:
    """Temporarily override a Spark session config value."""
    original_value = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, original_value)


@contextmanager
def paths_for_large_data(spark: SparkSession) -> Iterator[None]:
    """Force large-data code paths: no broadcasts, split skewed keys and many range partitions."""
    with (
        patch.multiple(joins, MAX_BROADCAST_BYTES=0, ROWS_PER_SLICE=5),
        patch.object(ordering, "ROWS_PER_BLOCK", 4),
        setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1),
        setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", False),
    ):
        yield


def create_arrow_table(rows: Iterable[tuple], schema: str) -> pa.Table:
    """Create an Arrow table from rows; ``schema`` is a DDL string or a known table name."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def create_df(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a DataFrame from rows; ``schema`` is a DDL string or a known table name."""
    return spark.createDataFrame(
        create_arrow_table(rows, schema), SCHEMAS.get(schema, schema)
    )


def append_rows(
    data_dir: Path, table: str, rows: Iterable[tuple], schema: str | None = None
) -> None:
    """Append rows to a table in ``data_dir`` as a new Parquet file."""
    table_dir = data_dir / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    file_name = f"part-{len(list(table_dir.iterdir()))}.parquet"
    # Write to a hidden file, then rename it so a running stream never reads a partial file.
    pq.write_table(
        create_arrow_table(rows, schema or table), table_dir / f"_{file_name}"
    )
    (table_dir / f"_{file_name}").rename(table_dir / file_name)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as a sorted list of tuples, converting arrays and structs to tuples too."""
    return sort_rows((df.select(*columns) if columns else df).collect())


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan printed by ``explain``."""
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def iter_operators_after_scans(df: DataFrame, column: str) -> Iterator[list[str]]:
    """Yield the downstream operators for each file scan of ``column`` in the physical plan."""
    with redirect_stdout(StringIO()) as output:
        df.explain()
    ancestors: list[tuple[int, str]] = []
    for match in re.finditer(r"^([ :+-]*)(\w+)(.*)", output.getvalue(), re.MULTILINE):
        depth, name = len(match[1]), match[2]
        ancestors = [ancestor for ancestor in ancestors if ancestor[0] < depth]
        if name == "FileScan" and f"{column}#" in match[3]:
            yield [operator for _, operator in reversed(ancestors)]
        ancestors.append((depth, name))


def sort_rows(rows: Iterable) -> list[tuple]:
    """Convert rows to plain tuples and sort them with nulls first."""
    return sorted(map(_to_nested_tuples, rows), key=_sort_key)


def run_sql(data_dir: Path | str, query: str) -> pa.Table:
    """Run a DuckDB query with the tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            file_pattern = (
                table_path / "*.parquet" if table_path.is_dir() else table_path
            )
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS FROM '{file_pattern}'"
            )
        return pa.table(connection.sql(query))


def assert_matches_sql(df: DataFrame, data_dir: Path | str, query: str) -> int:
    """Assert that column names, types and rows match a DuckDB query; return the row count."""
    actual = df.toArrow()
    expected = run_sql(data_dir, query)
    assert _column_types(actual) == _column_types(expected)
    actual_rows = sort_rows(actual.to_pylist())
    expected_rows = sort_rows(expected.to_pylist())
    for row, expected_row in zip(actual_rows, expected_rows):
        assert row == expected_row or all(
            map(_close, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual_rows) == len(expected_rows)
    return len(actual_rows)


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    def format_type(data_type: pa.DataType) -> str:
        if pa.types.is_list(data_type):
            return f"[{format_type(data_type.value_type)}]"
        if pa.types.is_struct(data_type):
            return str({field.name: format_type(field.type) for field in data_type})
        return str(data_type)

    return [(field.name, format_type(field.type)) for field in table.schema]


def _to_nested_tuples(value):
    if isinstance(value, float) and math.isnan(value):
        return math.inf  # Unlike NaN, infinity equals itself and can be sorted.
    if isinstance(value, dict):
        value = list(value.values())
    return (
        tuple(map(_to_nested_tuples, value))
        if isinstance(value, (list, tuple))
        else value
    )


def _sort_key(value):
    if isinstance(value, tuple):
        return (1, tuple(map(_sort_key, value)))
    return (0, 0) if value is None else (1, value)


def _close(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
