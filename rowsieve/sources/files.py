"""Read CSV and JSON Lines input files, and write CSV exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rowsieve.functions.columns import quoted_column_names, compute_once
from rowsieve.functions.csv_fields import split_fields, strip_byte_order_mark
from rowsieve.functions.inference import compatible_types_mask, narrowest_type
from rowsieve.functions.text import is_blank
from rowsieve.operators.joins import checkpoint_with_size, join_lookup
from rowsieve.sources.scratch import scratch_table

# The column that Spark's JSON reader adds to the schema when a file has malformed records.
CORRUPT_FIELD = "_corrupt_record"

_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    infer_types: bool = False,
    multiline: bool = False,
) -> DataFrame:
    """Read CSV files with headers.

    Each line is one row, in the field format described in ``functions.csv_fields``. Lines end in LF
    or CRLF, blank lines are skipped, and the first non-blank line is the header. Empty and missing
    fields are null, and extra fields are dropped. The files are parsed once, into a scratch table.

    Args:
        path: A file, folder or glob pattern.
        schema: Applied by position, ignoring header names; values that cannot be cast become null.
            If omitted, column names come from the first file's header and all columns are strings.
        infer_types: Cast each string column to the narrowest type that fits all its values. This
            takes an extra pass and drops leading zeros before any rule is evaluated.
        multiline: Read the files with ``read_csv_export``, allowing values to span lines.
    """
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    rows = (read_csv_export if multiline else _read_csv_by_line)(spark, path, schema)
    return (
        _with_inferred_types(rows)
        if infer_types and not schema and rows.columns
        else rows
    )


def write_csv(rows: DataFrame, path: str) -> None:
    """Write CSV with headers to a new folder, preserving outer whitespace and microseconds."""
    rows.write.options(
        header=True,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        timestampFormat=f"{_TIME_FORMAT}XXX",
        timestampNTZFormat=_TIME_FORMAT,
    ).csv(path)


def read_csv_export(
    spark: SparkSession, path: str, schema: StructType | str | None
) -> DataFrame:
    """Read ``write_csv`` output, including multiline values. Files are not split across tasks.

    Strings round-trip unchanged, except that the empty string becomes null.
    """
    return spark.read.csv(
        path, schema=schema, header=True, multiLine=True, lineSep="\n"
    )


def read_json(spark: SparkSession, path: str) -> DataFrame:
    """Read JSON Lines files, inferring the nested schema in one pass over all of them.

    Malformed lines are skipped. A single value of a conflicting type widens its field to string
    across all files; use ``json_lines.read_records`` to read with an explicit schema instead.
    """
    records = spark.read.json(path, columnNameOfCorruptRecord=CORRUPT_FIELD)
    if CORRUPT_FIELD not in records.columns:
        return records
    return records.filter(F.col(CORRUPT_FIELD).isNull()).drop(CORRUPT_FIELD)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as ``file_id`` (the file's path), ``block_start`` and ``line_text``.

    Large files are split into blocks across tasks; ``block_start`` is the block's byte offset.
    """
    line = F.col("value")
    line_without_cr = F.when(
        line.endswith("\r"), F.left(line, F.length(line) - 1)
    ).otherwise(line)
    return spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file_id"),
        F.col("_metadata.file_block_start").alias("block_start"),
        line_without_cr.alias("line_text"),
    )


def _read_csv_by_line(
    spark: SparkSession, path: str, schema: StructType | None
) -> DataFrame:
    text = F.col("line_text")
    fields_without_bom = split_fields(strip_byte_order_mark(text))
    lines = scratch_table(
        read_lines(spark, path)
        .filter(~is_blank(text))
        .select(
            "file_id",
            "block_start",
            F.monotonically_increasing_id().alias("line_id"),
            compute_once(split_fields(text)).alias("fields"),
            F.when(text.startswith("\ufeff"), fields_without_bom).alias("unmarked"),
        )
    )
    block_starts = lines.groupBy("file_id", "block_start").agg(
        F.min("line_id").alias("line_id")
    )
    headers = checkpoint_with_size(
        block_starts.groupBy("file_id").agg(
            F.min_by("line_id", "block_start").alias("line_id")
        )
    )
    if schema:
        columns = [(field.name, field.dataType) for field in schema]
    else:
        first_header = (
            join_lookup(lines, headers, ["line_id"], "semi").orderBy("file_id").first()
        )
        names = (first_header.unmarked or first_header.fields) if first_header else []
        columns = [(name or f"_c{i}", "string") for i, name in enumerate(names)]
    values = [
        F.get("fields", i).try_cast(dtype).alias(name)
        for i, (name, dtype) in enumerate(columns)
    ]
    return join_lookup(lines, headers, ["line_id"], "anti").select(*values)


def _with_inferred_types(rows: DataFrame) -> DataFrame:
    string_cols = [F.col(name) for name in quoted_column_names(rows)]
    masks = [
        F.bit_and(F.when(col.isNotNull(), compatible_types_mask(col)))
        for col in string_cols
    ]
    inferred_types = rows.agg(*map(narrowest_type, masks)).first()
    typed_cols = [
        col.try_cast(dtype) for col, dtype in zip(string_cols, inferred_types)
    ]
    return rows.select(*typed_cols).toDF(*rows.columns)
