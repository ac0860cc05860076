"""Validate any table in a single pass and write one output partitioned by validation status."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowsieve.operators.split import StatusCounts, annotate, observe_counts
from rowsieve.rules import RuleSet
from rowsieve.sources.outputs import write_output

log = logging.getLogger(__name__)


def write_by_status(
    df: DataFrame, rules: RuleSet, output_path: str
) -> tuple[DataFrame, StatusCounts]:
    """Write every row with its ``failed_rules`` to the ``rows`` table, partitioned by ``status``.

    Returns the written table and its counts by status.
    """
    validated_df = annotate(df, rules, "failed_rules", "status")
    observed_df, observation = observe_counts(validated_df, F.col("status"))
    output = write_output(
        output_path, {"rows": observed_df}, partition_by={"rows": "status"}
    )
    counts = StatusCounts(**observation.get)
    log.info("Rows: %s", counts)
    return output["rows"], counts
