"""Atomic writes of multi-table Parquet outputs.

Tables are written to a hidden staging folder that is then renamed, so the file system must support
atomic folder renames, as streaming checkpoints also require. Existing data is never overwritten.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import partial
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rowsieve.sources.filesystem import Location

_MANIFEST = "_tables.json"

_Result = TypeVar("_Result")

OutputMetadata = Mapping[str, Any] | Callable[[], Mapping[str, Any]]


@dataclass(frozen=True)
class Output:
    """A folder with one Parquet table per subfolder; ``output[name]`` reads a table."""

    spark: SparkSession
    folder: str
    label: str
    schemas: Mapping[str, StructType]
    notes: Mapping[str, Any]

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> Output:
        """Open an output written by ``write_output``."""
        manifest = json.loads(Location(spark, f"{folder}/{_MANIFEST}").read_text())
        schemas = {
            name: StructType.fromJson(schema)
            for name, schema in manifest["tables"].items()
        }
        return cls(spark, folder, manifest["label"], schemas, manifest["notes"])

    def __contains__(self, name: str) -> bool:
        return name in self.schemas

    def __getitem__(self, name: str) -> DataFrame:
        return self.spark.read.schema(self.schemas[name]).parquet(self.path(name))

    def path(self, name: str) -> str:
        """Return the path of the named table."""
        return f"{self.folder}/{name}"

    def manifest(self) -> str:
        """Serialize the label, schemas and metadata as the JSON manifest read by ``open``."""
        tables = {name: schema.jsonValue() for name, schema in self.schemas.items()}
        return json.dumps(
            {"label": self.label, "tables": tables, "notes": dict(self.notes)}
        )


def write_output(
    folder: str,
    tables: Mapping[str, DataFrame],
    partition_by: Mapping[str, str] | None = None,
    label: str = "",
    notes: OutputMetadata | None = None,
) -> Output:
    """Write all tables and publish them to ``folder`` atomically.

    Args:
        folder: The destination folder; it must not exist.
        tables: DataFrames keyed by table name.
        partition_by: The partition column for each partitioned table.
        label: A name for the output.
        notes: JSON-serializable metadata to store with the output, or a callable that returns it
            after the tables are written.
    """
    spark = next(iter(tables.values())).sparkSession
    target = Location(spark, folder)
    target.require_absent()
    staging = make_staging_folder(target)

    def write_table(name: str) -> None:
        tables[name].write.parquet(
            f"{staging}/{name}", partitionBy=(partition_by or {}).get(name)
        )

    run_concurrently(spark, [partial(write_table, name) for name in tables])
    schemas = {name: table.schema for name, table in tables.items()}
    output = Output(
        spark, folder, label, schemas, notes() if callable(notes) else notes or {}
    )
    Location(spark, f"{staging}/{_MANIFEST}").write_text(output.manifest())
    Location(spark, staging).rename_to(target)
    return output


def make_staging_folder(target: Location) -> str:
    """Return a unique hidden staging path next to the target, so it can be renamed into place."""
    return f"{str(target).rpartition('/')[0]}/_unfinished-{uuid.uuid4().hex}"


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], _Result]]
) -> list[_Result]:
    """Run independent Spark actions concurrently, so straggler tasks do not leave cores idle."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
