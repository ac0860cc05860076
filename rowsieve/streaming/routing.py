"""Streaming jobs that validate incoming rows and route them by status."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rowsieve.operators.json_lines import UNPARSABLE, parse_lines
from rowsieve.operators.nested import Nesting, validate_per_record
from rowsieve.operators.split import annotate
from rowsieve.rules import RuleSet
from rowsieve.sources.tables import LINEAGE_COLUMNS
from rowsieve.streaming.runner import StreamJob, deduplicate_stream, write_by_status


def route_rows(df: DataFrame, rules: RuleSet, folder: str) -> StreamJob:
    """Route each row by status exactly once, deduplicating loader retries however late they arrive.

    The lineage keys of routed rows are kept in an on-disk state store. Each micro-batch looks up
    its own keys there and never reads earlier output.
    """
    validated_df = annotate(
        deduplicate_stream(df, LINEAGE_COLUMNS), rules, "failed_rules", "status"
    )
    return replace(write_by_status(validated_df, folder), large_state=True)


def route_json_lines(
    lines: DataFrame, schema: StructType, nesting: Nesting, folder: str
) -> StreamJob:
    """Parse nested records and route each by validating its own children. The query is stateless.

    Lines that cannot be parsed as records get status ``unparsable`` and keep their ``line_text``.
    """
    is_unparsable = F.col("record").isNull()
    records = parse_lines(lines, schema, "record").select(
        *LINEAGE_COLUMNS,
        "record.*",
        F.when(is_unparsable, F.col("line_text")).alias("line_text"),
    )
    status = F.when(F.col("line_text").isNotNull(), UNPARSABLE).otherwise(
        F.col("status")
    )
    return write_by_status(
        validate_per_record(records, nesting).withColumn("status", status), folder
    )
