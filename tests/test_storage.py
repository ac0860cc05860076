"""Outputs are written atomically and intermediate results go to the checkpoint directory."""

from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame

from rowsieve.sources.filesystem import Location
from rowsieve.sources.outputs import Output, write_output
from rowsieve.sources.scratch import checkpoint, scratch_table, shared_folder
from rowsieve.sources.store import StepStore
from tests.support import collect_sorted_rows


def test_write_output_is_atomic_across_tables(spark, tmp_path):
    valid_df = spark.range(3)
    with pytest.raises(PySparkException):
        write_output(
            f"{tmp_path}/out",
            {"good": valid_df, "bad": valid_df.selectExpr("1 / id AS x")},
        )
    assert not (tmp_path / "out").exists()

    write_output(f"{tmp_path}/out", {"good": valid_df})
    assert collect_sorted_rows(
        Output.open(spark, f"{tmp_path}/out")["good"]
    ) == collect_sorted_rows(valid_df)


def test_store_reads_latest_or_accumulated_steps(spark, tmp_path):
    StepStore(spark, str(tmp_path)).commit("first", {"numbers": spark.range(0, 1)})
    StepStore(spark, str(tmp_path)).commit("second", {"numbers": spark.range(1, 2)})
    store = StepStore(spark, str(tmp_path))
    assert collect_sorted_rows(store.latest("numbers")) == [(1,)]
    assert collect_sorted_rows(store.accumulated("numbers")) == [(0,), (1,)]
    assert store.has_step("first")
    with pytest.raises(KeyError):
        store.latest("letters")


def test_appended_steps_are_compacted_to_reduce_reads(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("rowsieve.sources.store.STEPS_PER_MERGE", 3)
    for step_no in range(13):
        store = StepStore(spark, str(tmp_path))
        store.append("step", "ids", spark.range(step_no + 1), DataFrame.distinct)

    open_spy = Mock(wraps=Output.open)
    monkeypatch.setattr(Output, "open", open_spy)
    ids = collect_sorted_rows(StepStore(spark, str(tmp_path)).accumulated("ids"))
    assert ids == sorted(zip([*range(9), *range(12), *range(13)]))
    assert len({call.args[1] for call in open_spy.call_args_list}) == 3


@pytest.mark.parametrize("sees_winner", [True, False])
def test_conflicting_commit_fails_and_leaves_store_unchanged(
    spark, tmp_path, monkeypatch, sees_winner
):
    if not sees_winner:
        monkeypatch.setattr(Location, "require_absent", lambda location: None)
    first_writer = StepStore(spark, str(tmp_path))
    second_writer = StepStore(spark, str(tmp_path))
    first_writer.commit("step", {"numbers": spark.range(1)})
    with pytest.raises(FileExistsError):
        second_writer.commit("step", {"numbers": spark.range(5)})
    assert collect_sorted_rows(
        StepStore(spark, str(tmp_path)).accumulated("numbers")
    ) == [(0,)]


@pytest.mark.parametrize("save", [checkpoint, scratch_table])
def test_intermediate_results_are_written_to_checkpoint_dir(spark, save):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_files = set(checkpoint_dir.rglob("part-*"))
    saved_df = save(spark.range(3))
    assert set(checkpoint_dir.rglob("part-*")) - existing_files
    assert saved_df.count() == 3


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    session = Mock()
    session.conf.get.return_value = None
    session.sparkContext.getCheckpointDir.return_value = None
    session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(session)
