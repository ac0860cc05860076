"""Parse and validate CSV files stored as raw lines: ``file_id``, ``line_no`` and ``line_text``.

The first non-blank line of a file is its header, and the remaining non-blank lines are data lines.
Files are never collected onto a single node, so they can be of any size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowsieve.functions.columns import compute_once
from rowsieve.functions.csv_fields import (
    has_open_quote,
    split_fields,
    strip_byte_order_mark,
)
from rowsieve.functions.inference import compatible_types_mask, narrowest_type
from rowsieve.functions.text import ascii_lower, is_blank, parse_integer
from rowsieve.operators.joins import checkpoint_with_size, join_lookup

# Reasons a data line can be malformed, in order of precedence.
MALFORMED_REASONS = ("repeated_headers", "open_quotes", "too_few", "too_many")


def describe_files(lines: DataFrame) -> DataFrame:
    """Return ``header_no``, ``header_text``, ``n_lines`` and ``blank_lines`` for each file.

    The header columns are null if the file has no header.
    """
    is_blank_line = is_blank(F.col("line_text"))
    non_blank_line_no = F.when(~is_blank_line, F.col("line_no"))
    return lines.groupBy("file_id").agg(
        F.min(non_blank_line_no).alias("header_no"),
        strip_byte_order_mark(F.min_by("line_text", non_blank_line_no)).alias(
            "header_text"
        ),
        F.count("*").alias("n_lines"),
        F.count_if(is_blank_line).alias("blank_lines"),
    )


def data_lines(lines: DataFrame, files: DataFrame | None = None) -> DataFrame:
    """Return the data lines joined to ``files``, a subset of the ``describe_files`` output."""
    headers = (
        describe_files(lines).select("file_id", "header_no") if files is None else files
    )
    non_blank_lines = lines.filter(~is_blank(F.col("line_text")))
    joined = join_lookup(
        non_blank_lines, checkpoint_with_size(headers), ["file_id"], "inner"
    )
    return joined.filter(F.col("line_no") > F.col("header_no"))


def read_rows(lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse data lines into string columns by position. Missing fields are null."""
    parsed = _with_fields(data_lines(lines))
    return parsed.select(
        *[F.get("_fields", i).alias(name) for i, name in enumerate(columns)]
    )


def read_rows_by_header(lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse data lines into columns by header name, keeping ``file_id`` and ``line_no``.

    Matching is ASCII case-insensitive. A column missing from a header is null for that file.
    """
    header_names = split_fields(ascii_lower(F.col("header_text")))
    indices = F.array(
        *[
            F.array_position(header_names, ascii_lower(F.lit(name))) - 1
            for name in columns
        ]
    )
    headers = describe_files(lines).select(
        "file_id", "header_no", indices.cast("array<int>").alias("_places")
    )
    values = [
        F.get("_fields", F.col("_places")[i]).alias(name)
        for i, name in enumerate(columns)
    ]
    return _with_fields(data_lines(lines, headers)).select(
        "file_id", "line_no", *values
    )


def malformed_lines(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Return malformed data lines, each with a ``reason`` from ``MALFORMED_REASONS``.

    ``files`` is the output of ``describe_files``.
    """
    text = F.col("line_text")
    header_width = F.size(split_fields(F.col("header_text"))).alias("header_width")
    headers = files.select("file_id", "header_no", "header_text", header_width)
    width_diff = F.size(split_fields(text)) - F.col("header_width")
    checks = (
        text == F.col("header_text"),
        has_open_quote(text),
        width_diff < 0,
        width_diff > 0,
    )
    reason = F.coalesce(
        *[F.when(check, label) for check, label in zip(checks, MALFORMED_REASONS)]
    )
    return (
        data_lines(lines, headers)
        .select("file_id", "line_no", "line_text", compute_once(reason).alias("reason"))
        .filter(F.col("reason").isNotNull())
    )


def infer_column_types(lines: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all values of each header field, per file.

    Returns ``column_no``, ``column_name``, ``inferred_type`` and the ``non_null`` count.
    """
    files = describe_files(lines)
    values = data_lines(lines).select(
        "file_id",
        F.posexplode(split_fields(F.col("line_text"))).alias("index", "value"),
    )
    type_mask = compatible_types_mask(F.col("value"), basic=True)
    column_stats = (
        values.filter(F.col("value").isNotNull())
        .groupBy("file_id", "index")
        .agg(F.bit_and(type_mask).alias("fits"), F.count("*").alias("n"))
    )
    header_names = files.select(
        "file_id",
        F.posexplode(split_fields(F.col("header_text"))).alias("index", "column_name"),
    )
    return header_names.join(column_stats, ["file_id", "index"], "left").select(
        "file_id",
        (F.col("index") + 1).alias("column_no"),
        "column_name",
        narrowest_type(F.col("fits")).alias("inferred_type"),
        F.coalesce("n", F.lit(0)).alias("non_null"),
    )


def values_changed_by_inference(lines: DataFrame, column_no: int) -> DataFrame:
    """Find values that lose leading zeros or a sign when a file's column is inferred as integer.

    Returns ``file_id``, ``line_no``, the raw ``text`` and the parsed ``number``.
    """
    text, number = F.col("text"), F.col("number")
    field = F.get(split_fields(F.col("line_text")), column_no - 1)
    values = (
        lines.filter(~is_blank(F.col("line_text")))
        .select("file_id", "line_no", compute_once(field).alias("text"))
        .withColumn("number", parse_integer(text))
    )
    non_numeric_line_no = F.when(text.isNotNull() & number.isNull(), F.col("line_no"))
    numeric_files = (
        values.groupBy("file_id")
        .agg(
            F.min("line_no").alias("header_no"),
            F.max(non_numeric_line_no).alias("last_text_no"),
        )
        .filter("last_text_no IS NULL OR last_text_no = header_no")
    )
    changed_values = values.filter(text != number.cast("string"))
    return (
        join_lookup(
            changed_values, checkpoint_with_size(numeric_files), ["file_id"], "inner"
        )
        .filter("line_no > header_no")
        .select("file_id", "line_no", "text", "number")
    )


def _with_fields(lines: DataFrame) -> DataFrame:
    return lines.withColumn("_fields", compute_once(split_fields(F.col("line_text"))))
