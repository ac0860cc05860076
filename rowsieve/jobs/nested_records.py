"""Jobs that load and validate nested records and quarantine their invalid children."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rowsieve.functions.columns import quoted_column_names, require_no_column_conflicts
from rowsieve.operators.joins import checkpoint_with_size, join_lookup, join_aggregate
from rowsieve.operators.json_lines import LOADED, parse_lines, read_records
from rowsieve.operators.json_schemas import infer_fields
from rowsieve.operators.nested import (
    Nesting,
    as_child_table,
    judge_records,
    prune_children,
    roll_up_errors,
)
from rowsieve.operators.schemas import validate_schemas
from rowsieve.operators.split import StatusCounts, status_counts
from rowsieve.rules import INVALID, VALID
from rowsieve.sources.files import CORRUPT_FIELD, read_json, read_lines
from rowsieve.sources.filesystem import Location
from rowsieve.sources.outputs import Output, write_output
from rowsieve.sources.scratch import checkpoint, checkpoint_observed, scratch_table
from rowsieve.sources.tables import LINEAGE_COLUMNS

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class NestedSplitResult:
    """The records written by ``split_records``, with status counts for children and headers."""

    records: DataFrame
    children: StatusCounts
    headers: StatusCounts

    @property
    def valid(self) -> DataFrame:
        """The records without an error."""
        return self.records.filter(F.col("status") == VALID)

    @property
    def invalid(self) -> DataFrame:
        """The records with an error in their header or in any child with their parent key."""
        return self.records.filter(F.col("status") == INVALID)


def validate_json_files(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    nesting: Nesting,
    schema: StructType | None = None,
) -> NestedSplitResult:
    """Read nested JSON Lines files and split their records with ``split_records``.

    With a ``schema``, values of the wrong type are read as null and lines that are not JSON records
    are skipped. Otherwise, a single schema is inferred across all files.
    """
    Location(spark, output_path).require_absent()
    if schema is None:
        records = read_json(spark, input_path)
    else:
        records = read_records(read_lines(spark, input_path), schema)
    return split_records(scratch_table(records), nesting, output_path)


def split_records(
    records: DataFrame, nesting: Nesting, output_path: str
) -> NestedSplitResult:
    """Validate nested records and write them to the ``records`` table, partitioned by status.

    A record's ``error`` is its header's error, a space, and the distinct errors of all children
    with its parent key. Identical records are deduplicated. A record is dropped if its header
    status is unknown, or if its parent key has no child with a non-null key and a known status.
    Use ``judge_records`` to keep those records.
    """
    Location(records.sparkSession, output_path).require_absent()
    require_no_column_conflicts(
        records.columns, ["count", "n_valid", "n_invalid", "error", "status"]
    )

    parent_key = nesting.parent_key
    children, child_spec = as_child_table(records, nesting)
    errors = roll_up_errors(children.dropna(subset=child_spec.keys), child_spec)
    errors = errors.withColumnRenamed(child_spec.parent_key, parent_key)
    parent_stats, child_counts = checkpoint_observed(
        records.groupBy(parent_key).count().join(errors, parent_key, "left"),
        n_valid=F.zeroifnull(F.sum("n_valid")),
        n_invalid=F.zeroifnull(F.sum("n_invalid")),
        n_unknown=F.zeroifnull(F.sum(F.expr("n_children - n_valid - n_invalid"))),
    )

    header_rules = nesting.header_rules
    header_counts = Observation()
    deduplicated_df = records.groupBy(*quoted_column_names(records)).agg(
        F.count("*").alias("_copies")
    )
    joined_df = join_aggregate(
        deduplicated_df, parent_stats.drop("n_children"), [parent_key], "count"
    ).observe(
        header_counts, *status_counts(header_rules.status(), weight=F.col("_copies"))
    )
    known_status_df = joined_df.filter(
        header_rules.all_true().isNotNull() & F.expr("n_valid + n_invalid > 0")
    )
    is_valid = header_rules.all_true() & (F.col("n_invalid") == 0)
    validated_df = known_status_df.select(
        *quoted_column_names(records),
        F.concat(header_rules.error_text(), F.lit(" "), "error").alias("error"),
        F.when(is_valid, VALID).otherwise(INVALID).alias("status"),
    )

    output = write_output(
        output_path, {"records": validated_df}, partition_by={"records": "status"}
    )
    result = NestedSplitResult(
        output["records"],
        StatusCounts(**child_counts),
        StatusCounts(**header_counts.get),
    )
    log.info("Children: %s. Headers: %s", result.children, result.headers)
    return result


def check_json_file_schemas(lines: DataFrame, expected_schema: StructType) -> DataFrame:
    """Infer each JSON file's schema from all its lines and check it with ``validate_schemas``."""
    fields = infer_fields(lines, CORRUPT_FIELD).filter(~F.col("in_nested_array"))
    return validate_schemas(lines, fields, expected_schema)


def load_json_lines(lines: DataFrame, schema: StructType, output_path: str) -> Output:
    """Write lines that conform to the schema to ``records`` and the rest to ``quarantine``."""
    is_loaded = F.col("outcome") == LOADED
    parsed_df = checkpoint(
        parse_lines(lines, schema, "record", "outcome").withColumn(
            "line_text", F.when(~is_loaded, F.col("line_text"))
        )
    )
    tables = {
        "records": parsed_df.filter(is_loaded).select(*LINEAGE_COLUMNS, "record.*"),
        "quarantine": parsed_df.filter(~is_loaded).select(
            *LINEAGE_COLUMNS, "line_text", "outcome"
        ),
    }
    return write_output(output_path, tables)


def ingest_with_schema_check(
    lines: DataFrame, schema: StructType, nesting: Nesting, output_path: str
) -> DataFrame:
    """Validate records from files that match the schema exactly, and quarantine the other files.

    Writes ``held`` (all raw lines of the failing files), ``accepted`` (valid records) and
    ``rejected`` (the other records with their errors, partitioned by status). Returns one row per
    file with ``passed`` and its counts by status.
    """
    Location(lines.sparkSession, output_path).require_absent()
    parsed_df = scratch_table(
        parse_lines(lines, schema, "record", "conforms").select(
            *LINEAGE_COLUMNS, "conforms", "record.*"
        )
    )
    failed_files = checkpoint_with_size(
        parsed_df.filter(~F.col("conforms")).select("file_id").distinct()
    )

    conforming_df = join_lookup(
        parsed_df.drop("conforms"), failed_files, ["file_id"], "anti"
    )
    validated_df = checkpoint(judge_records(conforming_df, nesting, LINEAGE_COLUMNS))
    is_valid = F.col("status") == VALID
    tables = {
        "held": join_lookup(lines, failed_files, ["file_id"], "semi"),
        "accepted": validated_df.filter(is_valid).select(
            *quoted_column_names(conforming_df)
        ),
        "rejected": validated_df.filter(~is_valid).select(
            *quoted_column_names(conforming_df), "error", "status"
        ),
    }
    write_output(output_path, tables, partition_by={"rejected": "status"})

    file_statuses = (
        validated_df.select("file_id", "status")
        .union(failed_files.rows.select("file_id", F.lit("held")))
        .union(lines.select("file_id", F.lit("seen")))
    )
    return file_statuses.groupBy("file_id").agg(
        F.bool_and(F.col("status") != "held").alias("passed"),
        *status_counts(F.col("status")),
    )


def quarantine_invalid_children(
    records: DataFrame, nesting: Nesting, output_path: str
) -> Output:
    """Write deduplicated records without their invalid children, which go to ``quarantine``."""
    pruned_df = checkpoint(prune_children(records.distinct(), nesting))
    quarantine_df = pruned_df.select(
        *LINEAGE_COLUMNS, nesting.parent_key, F.inline("removed")
    )
    cleaned_df = pruned_df.withColumn(
        "n_removed", F.zeroifnull(F.array_size("removed"))
    ).drop("removed")
    return write_output(
        output_path, {"records": cleaned_df, "quarantine": quarantine_df}
    )
