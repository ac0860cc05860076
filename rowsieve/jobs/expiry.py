"""Maintain a valid and an invalid table, moving rows to the invalid table as they expire.

Valid rows are partitioned by expiry period: monthly through the current year, and yearly after it.
An expiry run reads and replaces only the partitions whose period has started, and commits the
remaining and expired rows atomically, so a retried or interrupted run never loses or duplicates rows.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowsieve.operators.split import split
from rowsieve.rules import RuleSet
from rowsieve.sources.store import StepStore, read_across_steps
from rowsieve.sources.tables import LINEAGE_COLUMNS

EXPIRED = "expired"

_PARTITION_BY_PERIOD = {"valid": "expiry_period"}


def load_rows(
    store: StepStore, df: DataFrame, rules: RuleSet, expiry: Column, as_of: date
) -> None:
    """Validate rows not yet in the store on ``as_of``, and append them to the valid or invalid table.

    ``expiry`` is the last day on which a valid row stays valid.
    """
    new_df = df.distinct()
    if store.steps:
        existing_keys = (
            read_valid_rows(store)
            .select(*LINEAGE_COLUMNS)
            .union(read_invalid_rows(store).select(*LINEAGE_COLUMNS))
        )
        new_df = new_df.join(existing_keys, list(LINEAGE_COLUMNS), "anti")
    split_result = split(new_df, rules)
    expires_on = F.coalesce(expiry, F.lit(date.max))
    tables = {
        "valid": _with_period(
            split_result.valid.withColumn("expires_on", expires_on), as_of
        ),
        "invalid": split_result.invalid.withColumn("invalid_since", F.lit(as_of)),
    }
    store.commit(f"load {as_of}", tables, _PARTITION_BY_PERIOD)


def expire_rows(store: StepStore, as_of: date) -> None:
    """Move any valid rows that expired before ``as_of`` to the invalid table."""
    last_period = max(as_of.year * 100 + as_of.month, _get_last_expiry_run(store)[1])
    candidates_df = read_valid_rows(store).filter(F.col("expiry_period") <= last_period)
    has_expired = F.col("expires_on") < F.lit(as_of)
    expired_df = candidates_df.filter(has_expired).drop("expires_on", "expiry_period")
    if expired_df.isEmpty():
        return
    tables = {
        "valid": _with_period(candidates_df.filter(~has_expired), as_of),
        "invalid": expired_df.withColumns(
            {"error": F.lit(EXPIRED), "invalid_since": F.lit(as_of)}
        ),
    }
    store.commit(
        f"sweep {as_of}",
        tables,
        _PARTITION_BY_PERIOD,
        notes={"last_period": last_period},
    )


def read_valid_rows(store: StepStore) -> DataFrame:
    """Read valid rows from the last expiry run onward, plus older partitions it did not replace."""
    step_no, last_period = _get_last_expiry_run(store)
    recent_df = read_across_steps(store.steps[step_no:], "valid")
    if not step_no:
        return recent_df
    earlier_df = read_across_steps(store.steps[:step_no], "valid")
    return recent_df.unionByName(
        earlier_df.filter(F.col("expiry_period") > last_period)
    )


def read_invalid_rows(store: StepStore) -> DataFrame:
    """Read the invalid table, including each row's ``error`` and ``invalid_since`` date."""
    return store.accumulated("invalid")


def _get_last_expiry_run(store: StepStore) -> tuple[int, int]:
    """Return the step number of the latest expiry run and the last period it replaced."""
    for step_no in reversed(range(len(store.steps))):
        if metadata := store.steps[step_no].notes:
            return step_no, metadata["last_period"]
    return 0, 0


def _with_period(df: DataFrame, as_of: date) -> DataFrame:
    """Add ``expiry_period``, the first month of each row's period as an integer such as 202507."""
    year = F.year("expires_on")
    month = F.when(year <= as_of.year, F.month("expires_on")).otherwise(1)
    return df.withColumn("expiry_period", year * 100 + month)
