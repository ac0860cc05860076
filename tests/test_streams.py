"""Streaming results match batch results regardless of micro-batch boundaries or restarts."""

from datetime import datetime, timedelta
from itertools import pairwise
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameReader

from rowsieve.plans.index import REPORTS
from rowsieve.plans.sql import load_statements
from rowsieve.sources.store import StepStore
from rowsieve.sources.tables import stream_table
from rowsieve.streaming.monitors import monitor_bursts, monitor_duplicates
from rowsieve.streaming.runner import StreamJob
from tests.odd_tables import generate_edge_case_partitions
from tests.samples import RULES, make_contract_row, make_employee_row
from tests.support import append_rows, assert_matches_sql, collect_sorted_rows

STREAMED_TABLES = {
    "stream_contract_split": "contract_rows",
    "stream_daily_compliance": "contract_rows",
    "stream_failure_bursts": "contract_rows",
    "stream_duplicate_employees": "employee_records",
    "stream_nested_validation": "employee_json_lines",
}


def delete_last_commit(output_dir):
    """Delete the last checkpoint commit to simulate a crash between a batch's write and commit."""
    commits_dir = output_dir / "checkpoint" / "commits"
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    (commits_dir / str(last_batch_id)).unlink()
    for checksum in commits_dir.glob(f"*{last_batch_id}.crc*"):
        checksum.unlink()


@pytest.mark.parametrize(("name", "table"), STREAMED_TABLES.items())
def test_restarts_and_replays_are_idempotent(spark, tmp_path, name, table):
    first_batch, *remaining_batches = generate_edge_case_partitions(table)

    def run_stream():
        return REPORTS[name](spark, str(tmp_path), output=f"{tmp_path}/out")

    append_rows(tmp_path, table, first_batch)
    run_stream()
    for batch in remaining_batches:
        delete_last_commit(tmp_path / "out")
        append_rows(tmp_path, table, batch)
        run_stream()
    assert_matches_sql(run_stream(), tmp_path, load_statements()[name])


@pytest.mark.parametrize(("name", "table"), STREAMED_TABLES.items())
def test_result_is_empty_without_input_files(spark, tmp_path, name, table):
    (tmp_path / f"{table}.parquet").mkdir()
    assert collect_sorted_rows(REPORTS[name](spark, str(tmp_path))) == []


def test_retried_rows_are_deduplicated_across_batches(spark, tmp_path):
    valid_row = make_contract_row(5, 1)
    invalid_row = make_contract_row(9, 1, empname=None)
    for batch in [
        [valid_row],
        [],
        [invalid_row],
        [valid_row, make_contract_row(4, 1, empno=None)],
        [invalid_row],
    ]:
        append_rows(tmp_path, "contract_rows", batch)
        result_df = REPORTS["stream_contract_split"](
            spark, str(tmp_path), output=f"{tmp_path}/out"
        )
    assert collect_sorted_rows(result_df, "file_id", "status") == [
        (4, "unknown"),
        (5, "valid"),
        (9, "invalid"),
    ]


@pytest.mark.parametrize("name", ["stream_contract_split", "stream_failure_bursts"])
def test_batch_cost_with_late_retry_does_not_grow_with_history(
    spark, tmp_path, monkeypatch, name
):
    def fail_on_read(*_):
        raise AssertionError("a batch has read earlier output")

    monkeypatch.setattr(DataFrameReader, "parquet", fail_on_read)
    monkeypatch.setattr(
        StreamJob, "catch_up", lambda job: job.start().awaitTermination() or Mock()
    )

    def make_invalid_row(file_id, line_no):
        return make_contract_row(
            file_id, line_no, datetime(2025, 6, file_id, line_no), empname=None
        )

    output_row_counts = []
    for file_id in range(1, 5):
        new_rows = [make_invalid_row(file_id, line_no) for line_no in range(9)]
        append_rows(tmp_path, "contract_rows", [make_invalid_row(1, 0), *new_rows])
        REPORTS[name](spark, str(tmp_path), output=f"{tmp_path}/out")
        files = (tmp_path / "out").rglob("*.parquet")
        output_row_counts.append(sum(pq.read_metadata(file).num_rows for file in files))
    assert len({after - before for before, after in pairwise(output_row_counts)}) == 1


def test_duplicate_is_reported_in_its_arrival_batch(spark, tmp_path):
    batches = [
        [make_employee_row(1, 7, [])],
        [make_employee_row(1, 7, [])],
        [make_employee_row(2, 7, [])],
    ]
    for batch in batches:
        append_rows(tmp_path, "employee_records", batch)
        stream_df = stream_table(spark, str(tmp_path), "employee_records")
        monitor_duplicates(stream_df, "empid", f"{tmp_path}/out").catch_up()
    steps = StepStore(spark, f"{tmp_path}/out").steps
    duplicates_per_batch = [
        collect_sorted_rows(step["duplicates"], "empid", "n_records") for step in steps
    ]
    assert duplicates_per_batch == [[], [], [(7, 2)]]


def test_late_row_merges_two_bursts_in_running_stream(spark, tmp_path):
    noon = datetime(2025, 6, 1, 12)

    def append_failures(*minute_offsets):
        failures = [
            make_contract_row(1, m, noon + timedelta(minutes=m), empname=None)
            for m in minute_offsets
        ]
        append_rows(tmp_path, "contract_rows", failures)

    append_failures(0, 1, 61, 62, 93)
    stream_df = stream_table(spark, str(tmp_path), "contract_rows")
    job = monitor_bursts(stream_df, RULES, "id", f"{tmp_path}/out")
    query = job.start("100 milliseconds")
    try:
        query.processAllAvailable()
        assert collect_sorted_rows(job.result()) == []
        append_failures(31)
        query.processAllAvailable()
        assert collect_sorted_rows(job.result()) == [
            ("ABC", noon, noon + timedelta(minutes=62), 5)
        ]
    finally:
        query.stop()
