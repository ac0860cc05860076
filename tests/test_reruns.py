"""Stateful jobs neither lose nor duplicate rows when they are rerun or interrupted."""

from contextlib import contextmanager
from datetime import date, datetime
from itertools import count

import pytest

from rowsieve.feeds import RECENCY_COLUMNS
from rowsieve.jobs.publishing import read_published_rows, read_quarantined_rows
from rowsieve.jobs.upsert import UpsertTable
from rowsieve.plans import lifecycle
from rowsieve.sources.filesystem import Location
from rowsieve.sources.store import StepStore
from rowsieve.sources.tables import LINEAGE_COLUMNS
from tests.samples import RULES, make_contract_row, make_feed_file_row
from tests.support import append_rows, create_df, sort_rows, collect_sorted_rows

APRIL, MAY, JUNE = (datetime(2025, month, 15) for month in (4, 5, 6))


@pytest.fixture
def run(spark, tmp_path):
    return lambda report: report(spark, str(tmp_path), output=f"{tmp_path}/store")


@pytest.fixture
def open_store(spark, tmp_path):
    return lambda: StepStore(spark, f"{tmp_path}/store")


@contextmanager
def stopped_after(n_steps):
    """Interrupt the job after `n_steps` steps, with the next step written but not committed."""
    original_rename = Location.rename_to
    step_counter = count()

    def rename_or_interrupt(location, target):
        if next(step_counter) == n_steps:
            raise InterruptedError
        original_rename(location, target)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Location, "rename_to", rename_or_interrupt)
        yield


def test_publishing_is_per_file_and_handles_replacement_files(
    tmp_path, run, open_store
):
    mostly_valid_rows = [
        make_contract_row(1, line_no) for line_no in (1, 2, 3, 4, 4)
    ] + [make_contract_row(1, 5, empname=None)]
    half_valid_rows = [make_contract_row(2, 1), make_contract_row(2, 2, empno=None)]
    append_rows(tmp_path, "contract_rows", mostly_valid_rows + half_valid_rows)
    append_rows(tmp_path, "feed_files", [make_feed_file_row(1, APRIL, replaces=1)])
    for _ in range(2):
        decisions = collect_sorted_rows(run(lifecycle.file_publish_gate))
        assert decisions == [(1, 5, 4, "published", 4), (2, 2, 1, "held", 0)]
    assert len(open_store().steps) == 1
    assert collect_sorted_rows(
        read_quarantined_rows(open_store()), *LINEAGE_COLUMNS
    ) == [(1, 5), (2, 1), (2, 2)]

    append_rows(tmp_path, "contract_rows", [make_contract_row(3, 1)])
    append_rows(tmp_path, "feed_files", [make_feed_file_row(3, MAY, replaces=1)])
    with stopped_after(0):
        run(lifecycle.file_publish_gate)
    assert read_published_rows(open_store()).count() == 4

    run(lifecycle.file_publish_gate)
    assert collect_sorted_rows(read_published_rows(open_store()), *LINEAGE_COLUMNS) == [
        (3, 1)
    ]
    assert collect_sorted_rows(
        read_quarantined_rows(open_store()), *LINEAGE_COLUMNS
    ) == [(2, 1), (2, 2)]


def test_upsert_resumes_and_keeps_latest_record(tmp_path, run, open_store):
    append_rows(
        tmp_path,
        "feed_files",
        [
            make_feed_file_row(1, APRIL),
            make_feed_file_row(2, MAY),
            make_feed_file_row(3, JUNE),
        ],
    )
    first_file_rows = [
        make_contract_row(1, 1, MAY),
        make_contract_row(1, 2, JUNE, empname=None),
    ]
    append_rows(
        tmp_path,
        "contract_rows",
        [
            *first_file_rows,
            *first_file_rows,
            make_contract_row(2, 1, None, empno="654321"),
        ],
    )
    with stopped_after(1):
        run(lifecycle.valid_contract_upsert)
    assert collect_sorted_rows(
        run(lifecycle.valid_contract_upsert), *LINEAGE_COLUMNS
    ) == [(1, 1), (2, 1)]

    late_row = make_contract_row(3, 1, APRIL)
    newer_row = make_contract_row(3, 2, APRIL, empno="654321")
    append_rows(tmp_path, "contract_rows", [late_row, newer_row])
    for _ in range(2):
        assert collect_sorted_rows(
            run(lifecycle.valid_contract_upsert), *LINEAGE_COLUMNS
        ) == [(1, 1), (3, 2)]
    assert [step.label for step in open_store().steps] == [
        "2025-04",
        "2025-05",
        "2025-06",
    ]
    assert collect_sorted_rows(
        open_store().accumulated("quarantine"), *LINEAGE_COLUMNS
    ) == [(1, 2)]


@pytest.mark.parametrize("keeps_first_part", [True, False])
def test_upsert_merges_all_rows_of_file_split_across_runs(
    spark, tmp_path, open_store, keeps_first_part
):
    first_part = [
        make_contract_row(1, 1, empno="111111"),
        make_contract_row(1, 2, empname=None),
    ]
    second_part = [
        make_contract_row(1, 3, empno="222222"),
        make_contract_row(1, 4, empno=None),
    ]
    for run_no, rows in enumerate(
        [first_part, first_part * keeps_first_part + second_part]
    ):
        data_dir = tmp_path / str(run_no)
        append_rows(data_dir, "feed_files", [make_feed_file_row(1, APRIL)])
        append_rows(data_dir, "contract_rows", rows)
        current_df = lifecycle.valid_contract_upsert(
            spark, str(data_dir), output=f"{tmp_path}/store"
        )
    assert collect_sorted_rows(current_df, "empno") == [("111111",), ("222222",)]
    assert collect_sorted_rows(
        open_store().accumulated("quarantine"), *LINEAGE_COLUMNS
    ) == [(1, 2), (1, 4)]


def test_small_batches_upsert_without_full_table_rewrite(spark, open_store):
    def make_row(file_id, employee_no, sent_at):
        return make_contract_row(
            file_id, employee_no, sent_at, empno=f"{employee_no:06}"
        )

    batches = [
        [make_row(1, employee_no, MAY) for employee_no in range(16)],
        [make_row(2, 0, JUNE), make_row(2, 1, APRIL)],
        [make_row(3, 16, APRIL)],
        [make_row(4, 2, JUNE)],
        [make_row(5, 0, MAY)],
    ]
    upserted_file_ids = []
    for batch in batches:
        table = UpsertTable(open_store(), ["empno"], RECENCY_COLUMNS)
        table.merge(
            "batch", create_df(spark, batch, "contract_rows"), len(batch), RULES
        )
        upserted_file_ids.append(
            [
                file_id
                for file_id, _ in collect_sorted_rows(table.read(), *LINEAGE_COLUMNS)
                if file_id > 1
            ]
        )
    assert upserted_file_ids == [[], [2], [2, 3], [2, 3, 4], [2, 3, 4]]
    assert table.read().count() == 17
    assert ["current" in step for step in table.store.steps] == [
        True,
        False,
        False,
        True,
        False,
    ]


def test_reviews_move_each_row_out_of_quarantine_once(tmp_path, run, open_store):
    def make_review(review_id, line_no, decision, field=None, value=None):
        return (review_id, 1, line_no, MAY, decision, field, value)

    null_name_rows = [
        make_contract_row(1, line_no, empname=None) for line_no in (1, 1, 2, 3)
    ]
    append_rows(
        tmp_path,
        "contract_rows",
        [*null_name_rows, make_contract_row(1, 4, empname=None, empno="1")],
    )
    name_fixes = [
        make_review(line_no, line_no, "fix", "empname", "Ivo Brandt")
        for line_no in (1, 4)
    ]
    append_rows(
        tmp_path,
        "row_reviews",
        [*name_fixes, make_review(2, 2, "waive"), make_review(3, 3, "reject")],
    )
    for _ in range(2):
        outcomes = collect_sorted_rows(
            run(lifecycle.quarantine_fix_revalidation), "line_no", "outcome"
        )
        assert outcomes == [
            (1, "released"),
            (2, "waived"),
            (3, "rejected"),
            (4, "held"),
        ]
    assert collect_sorted_rows(open_store().latest("quarantine"), "line_no") == [(4,)]

    append_rows(tmp_path, "row_reviews", [make_review(5, 4, "fix", "empno", "123456")])
    with stopped_after(0):
        run(lifecycle.quarantine_fix_revalidation)
    run(lifecycle.quarantine_fix_revalidation)
    assert collect_sorted_rows(open_store().accumulated("accepted"), "line_no") == [
        (1,),
        (2,),
        (4,),
    ]
    assert collect_sorted_rows(open_store().latest("quarantine")) == []


def test_incremental_compliance_scores_each_file_once(tmp_path, run, open_store):
    append_rows(
        tmp_path,
        "feed_files",
        [
            make_feed_file_row(1, MAY),
            make_feed_file_row(2, JUNE),
            make_feed_file_row(3, APRIL),
        ],
    )
    append_rows(
        tmp_path,
        "contract_rows",
        [make_contract_row(1, 1), make_contract_row(2, 1, empname=None)],
    )
    with stopped_after(1):
        run(lifecycle.incremental_compliance)

    append_rows(
        tmp_path, "contract_rows", [make_contract_row(3, 1), make_contract_row(3, 2)]
    )
    for _ in range(2):
        assert collect_sorted_rows(
            run(lifecycle.incremental_compliance).filter("rule_no = 1")
        ) == [
            (APRIL.date(), 1, 2, 2, 1.0),
            (MAY.date(), 1, 1, 1, 1.0),
            (JUNE.date(), 1, 1, 0, 0.75),
        ]
    assert collect_sorted_rows(open_store().accumulated("files"), "file_id") == [
        (1,),
        (2,),
        (3,),
    ]
    assert len(open_store().steps) == 3


def test_sweeps_move_each_expired_row_once(spark, tmp_path):
    expiry_dates = [
        "2025-06-30",
        "2025-07-31",
        "2025-08-01",
        "2026-12-31",
        "2027-02-01",
        "2030-01-01",
    ]
    rows = [
        make_contract_row(1, line_no, contractexpdate=expiry)
        for line_no, expiry in enumerate(expiry_dates)
    ]
    append_rows(tmp_path, "contract_rows", rows * 2)
    sweep_days = [date(2025, 8, 1), date(2027, 2, 1)]

    def run_sweep():
        return lifecycle.expired_contract_sweep(
            spark, str(tmp_path), sweep_days=sweep_days, output=f"{tmp_path}/store"
        )

    with stopped_after(2):
        run_sweep()
    invalid_since = [
        date(2025, 7, 1),
        sweep_days[0],
        sweep_days[1],
        sweep_days[1],
        None,
        None,
    ]
    for _ in range(2):
        assert collect_sorted_rows(
            run_sweep(), "contractexpdate", "invalid_since"
        ) == list(zip(expiry_dates, invalid_since))

    append_rows(tmp_path, "contract_rows", [(2, *row[1:]) for row in rows])
    assert collect_sorted_rows(
        run_sweep(), "contractexpdate", "invalid_since"
    ) == sort_rows([*zip(expiry_dates, invalid_since)] * 2)


def test_sweep_rewrites_only_affected_month(spark, tmp_path, open_store):
    expiry_dates = ["2025-08-01", "2025-08-20", "2025-09-01", "2026-01-01"]
    rows = [
        make_contract_row(1, line_no, contractexpdate=expiry)
        for line_no, expiry in enumerate(expiry_dates)
    ]
    append_rows(tmp_path, "contract_rows", rows)
    sweep_days = [date(2025, 8, 10)]
    store_path = f"{tmp_path}/store"
    result_df = lifecycle.expired_contract_sweep(
        spark, str(tmp_path), sweep_days=sweep_days, output=store_path
    )
    assert collect_sorted_rows(result_df.filter("status = 'valid'"), "line_no") == [
        (1,),
        (2,),
        (3,),
    ]
    assert collect_sorted_rows(open_store().latest("valid"), "line_no") == [(1,)]
