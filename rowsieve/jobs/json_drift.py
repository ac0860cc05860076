"""Load JSON with schema drift, either by repairing the records or by evolving the table schema."""

from __future__ import annotations

from collections.abc import Iterator, Mapping

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructType

from rowsieve.operators.json_lines import LOADED, parse_lines
from rowsieve.operators.json_repair import repair_lines
from rowsieve.operators.json_schemas import infer_fields
from rowsieve.sources.filesystem import Location
from rowsieve.sources.outputs import Output, write_output
from rowsieve.sources.scratch import checkpoint, scratch_folder
from rowsieve.sources.tables import LINEAGE_COLUMNS, literal_table

# Exceeding this limit means data values are used as JSON keys, which cannot be stored as columns.
MAX_FIELDS = 100_000


def load_repaired(
    lines: DataFrame, schema: StructType, aliases: Mapping[str, str], output_path: str
) -> Output:
    """Apply ``repair_lines``; write conforming lines to ``records`` and the rest to ``quarantine``."""
    is_loaded = F.col("record").isNotNull()
    raw_text = F.when(~is_loaded, F.col("line_text"))
    repaired_df = checkpoint(
        repair_lines(lines, schema, aliases).withColumn("line_text", raw_text)
    )
    tables = {
        "records": repaired_df.filter(is_loaded).select(
            *LINEAGE_COLUMNS, "outcome", "repairs", "record.*"
        ),
        "quarantine": repaired_df.filter(~is_loaded).select(
            *LINEAGE_COLUMNS, "line_text", "outcome"
        ),
    }
    return write_output(output_path, tables)


def load_with_schema_evolution(
    lines: DataFrame, expected_schema: StructType, output_path: str
) -> Output:
    """Load records using the union of all their fields, including unexpected ones.

    Writes ``records``, with lineage columns and a ``record`` struct; ``quarantine``, the lines that
    are not JSON records or have a type mismatch with ``expected_schema``; and ``fields``, the
    inferred schema with each field's ``n_values`` and ``n_files``. Field names preserve case, so
    reading ``records`` may require a ``case_sensitive_session``.
    """
    spark = lines.sparkSession
    Location(spark, output_path).require_absent()
    staging_dir = scratch_folder(spark, "json-records")
    is_loaded = F.col("outcome") == LOADED
    parsed_df = checkpoint(parse_lines(lines, expected_schema, "outcome"))

    # Stage as files because Spark's file reader preserves the raw values of mixed-type fields.
    lineage = F.struct(*LINEAGE_COLUMNS).alias("origin")
    record_json = F.format_string(
        '{"origin":%s,"record":%s}', F.to_json(lineage), "line_text"
    )
    rejected_json = F.to_json(F.struct(lineage, "line_text"))
    staging_df = parsed_df.select(
        F.when(is_loaded, record_json).otherwise(rejected_json), "outcome"
    )
    staging_df.write.partitionBy("outcome").text(staging_dir)

    single_file_df = parsed_df.filter(is_loaded).withColumn("file_id", F.lit(0))
    fields = infer_fields(single_file_df).orderBy("sort_key").take(MAX_FIELDS + 1)
    if len(fields) > MAX_FIELDS:
        raise ValueError(f"the records have more than {MAX_FIELDS} different fields")

    schema = parsed_df.select(lineage, "line_text", "outcome").schema
    schema.add("record", _build_nested_type(fields[::-1], depth=1))
    loaded_df = case_sensitive_session(spark).read.json(
        staging_dir, schema, lineSep="\n"
    )
    records = loaded_df.filter(is_loaded).select("origin.*", "record")
    tables = {
        "records": records,
        "quarantine": loaded_df.filter(~is_loaded).select(
            "origin.*", "line_text", "outcome"
        ),
        "fields": _count_values(records, fields),
    }
    return Output.open(spark, write_output(output_path, tables).folder)


def case_sensitive_session(spark: SparkSession) -> SparkSession:
    """Return a new session with the same config and case-sensitive column resolution."""
    session = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if session.conf.isModifiable(key):
            session.conf.set(key, value)
    session.conf.set("spark.sql.caseSensitive", True)
    return session


def _build_nested_type(field_stack: list[Row], depth: int) -> DataType:
    """Pop one object's fields off the stack to build a struct type, or string if it has none."""
    struct = StructType()
    while field_stack and field_stack[-1].depth == depth:
        field = field_stack.pop()
        type_name = field.field_type.replace("array<", "").rstrip(">")
        data_type = (
            _build_nested_type(field_stack, depth + 1)
            if type_name == "struct"
            else DataType.fromDDL(type_name)
        )
        for _ in range(field.field_type.count("<")):
            data_type = ArrayType(data_type)
        struct.add(field.field_name, data_type)
    return struct if struct.fields else StringType()


def _count_values(records: DataFrame, fields: list[Row]) -> DataFrame:
    counts = F.array(
        *_non_null_counts(F.array("record"), records.schema["record"].dataType)
    )
    counts = counts.cast("array<int>")
    field_counts = (
        records.select("file_id", F.posexplode(counts).alias("index", "n_values"))
        .filter("n_values > 0")
        .groupBy((F.col("index") + 1).alias("field_no"))
        .agg(
            F.sum("n_values").alias("n_values"),
            F.countDistinct("file_id").alias("n_files"),
        )
    )
    fields_df = literal_table(
        records.sparkSession,
        [
            {"field_no": field_no, **field.asDict()}
            for field_no, field in enumerate(fields, 1)
        ],
        "field_no int, field_path string, field_type string",
    )
    return fields_df.join(field_counts, "field_no", "left").fillna(0)


def _non_null_counts(values: Column, data_type: DataType) -> Iterator[Column]:
    """Yield a non-null count for each nested field in the ``values`` array, depth-first."""
    while isinstance(data_type, ArrayType):
        values = F.flatten(F.array_compact(values))
        data_type = data_type.elementType
    if isinstance(data_type, StructType):
        for field in data_type:
            yield F.size(F.array_compact(values[field.name]))
            yield from _non_null_counts(values[field.name], field.dataType)
