"""Constants and helpers shared by the reports."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from rowsieve.feeds import EMPLOYEE_NESTING
from rowsieve.sources.tables import read_table

# The default as-of date for contract validation, and the start of the preceding month, which
# model-training and incremental reports treat as new data.
REPORTING_DAY = date(2025, 7, 1)
LAST_MONTH = date(2025, 6, 1)

# The child array column has a different name in the loaded employee table than in the JSON files.
RECORD_NESTING = replace(EMPLOYEE_NESTING, children="key_list")


def read_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``sender`` of each registered ``file_id``."""
    return read_table(spark, data_dir, "feed_files").select("file_id", "sender")
