"""Checkpoints and scratch tables for intermediate results that must survive executor loss.

All data is written to the shared folder configured in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import tempfile
import uuid
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from rowsieve.functions.columns import alias_columns

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="rowsieve-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame, truncating its lineage."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_observed(
    rows: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint the DataFrame and compute aggregates over it in the same pass."""
    observation = Observation()
    return (
        checkpoint(rows.observe(observation, *alias_columns(aggregates))),
        observation.get,
    )


def scratch_table(rows: DataFrame, *partition_by: str) -> DataFrame:
    """Materialize the DataFrame as Parquet, so later reads can prune columns and partitions."""
    spark = rows.sparkSession
    folder = scratch_folder(spark, "table")
    rows.write.partitionBy(*partition_by).parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)
