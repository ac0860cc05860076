"""Run Python and NumPy code inside Spark tasks, on chunks of bounded size."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import islice
from pathlib import Path
from threading import Lock
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rowsieve.sources.filesystem import Location
from rowsieve.sources.scratch import scratch_folder

CHUNK_BYTES = 1024 * 1024

_ROWS_PER_BATCH = 1_000
_ROW_OVERHEAD_BYTES = 64
_ARCHIVE_NAME = "rowsieve-tasks.zip"
_SHIP_LOCK = Lock()
_VARIABLE_WIDTH_TYPES = (pa.string(), pa.large_string(), pa.binary(), pa.large_binary())
_NUMPY_COMPATIBLE_TYPES = (
    pa.bool_(),
    pa.int32(),
    pa.int64(),
    pa.binary(),
    pa.large_binary(),
)


def map_chunks(
    rows: DataFrame,
    function: Callable[..., Sequence[Any]],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``function`` to each chunk's Arrow columns; it must return the columns of ``schema``.

    Rows are never split, so a chunk may exceed ``chunk_bytes`` by less than one row.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _iter_chunks(batches, chunk_bytes):
            yield _to_record_batch(function(*chunk.columns), arrow_schema)

    ship_library(rows.sparkSession)
    return rows.mapInArrow(process_batches, schema)


def map_rows(
    rows: DataFrame, function: Callable[..., Iterable[tuple]], schema: str
) -> DataFrame:
    """Apply ``function`` to each row's values; it may yield any number of rows of ``schema``."""
    return map_partitions(
        rows,
        lambda partition: (result for row in partition for result in function(*row)),
        schema,
    )


def map_partitions(
    rows: DataFrame, function: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Stream each partition through ``function`` as tuples. Arrays are passed as NumPy arrays."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = _iter_chunks(batches, CHUNK_BYTES)
        results = iter(
            function(
                row for chunk in chunks for row in zip(*map(_column_values, chunk))
            )
        )
        while batch_rows := list(islice(results, _ROWS_PER_BATCH)):
            yield _to_record_batch(list(zip(*batch_rows)), arrow_schema)

    ship_library(rows.sparkSession)
    return rows.mapInArrow(process_batches, schema)


def ship_library(spark: SparkSession) -> None:
    """Distribute this library so that executors can import it without having it installed."""
    context = spark.sparkContext
    package_dir = Path(__file__).resolve().parents[1]
    with _SHIP_LOCK:
        # If the package is not a directory, it came from an archive that spark-submit has shipped.
        if package_dir.is_dir() and not any(
            name.endswith(_ARCHIVE_NAME) for name in context.listFiles
        ):
            target = Location(spark, f"{scratch_folder(spark, 'code')}/{_ARCHIVE_NAME}")
            target.write_bytes(_zip_package(package_dir))
            context.addPyFile(str(target))


def _zip_package(package_dir: Path) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    return buffer.getvalue()


def _iter_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        row_sizes = np.full(batch.num_rows, _ROW_OVERHEAD_BYTES)
        for column in batch.columns:
            if column.type in _VARIABLE_WIDTH_TYPES:
                row_sizes += pc.binary_length(column).fill_null(0).to_numpy()
        chunk_ids = (np.cumsum(row_sizes) - row_sizes) // chunk_bytes
        _, starts, counts = np.unique(chunk_ids, return_index=True, return_counts=True)
        yield from map(batch.slice, starts, counts)


def _column_values(column: pa.Array) -> Sequence:
    if pa.types.is_list(column.type):
        return column.to_numpy(zero_copy_only=False)
    if column.type in _NUMPY_COMPATIBLE_TYPES and not column.null_count:
        return column.to_numpy(zero_copy_only=False).tolist()
    return column.to_pylist()


def _to_record_batch(columns: Sequence[Any], arrow_schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        (
            column.cast(data_type)
            if isinstance(column, pa.Array)
            else pa.array(column, data_type)
        )
        for column, data_type in zip(columns, arrow_schema.types, strict=True)
    ]
    return pa.record_batch(arrays, schema=arrow_schema)
