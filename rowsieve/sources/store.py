"""Versioned tables that a job updates incrementally across runs."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from rowsieve.sources.filesystem import Location
from rowsieve.sources.outputs import OutputMetadata, Output, write_output

# Compaction fan-in: ``append`` merges this many steps, or compacted steps of one tier, into one.
STEPS_PER_MERGE = 16


class StepStore:
    """A folder of numbered outputs, one for each step that a job has committed.

    Each step commits its tables atomically, so an interrupted job resumes from the last commit.
    A job either replaces a table in a step and reads it with ``latest``, or appends to it and reads
    it with ``accumulated``. If two runs race for a step number, the second fails and changes
    nothing. Steps are loaded lazily, so opening a store reads none of them.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder
        self.steps = _LazySteps(spark, folder)

    def __contains__(self, table: str) -> bool:
        return any(self._steps_with(table))

    def has_step(self, label: str) -> bool:
        """Return whether a step with this label has been committed."""
        return any(step.label == label for step in reversed(self.steps))

    def commit(
        self,
        label: str,
        tables: Mapping[str, DataFrame],
        partition_by: Mapping[str, str] | None = None,
        notes: OutputMetadata | None = None,
    ) -> None:
        """Atomically write the tables as the next step."""
        write_output(
            self.steps.path(len(self.steps)), tables, partition_by, label, notes
        )
        self.steps.n_finished += 1

    def append(
        self,
        label: str,
        table: str,
        df: DataFrame,
        compact: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Append rows to a single-table store with frequent commits, such as a streaming sink.

        Earlier steps are periodically merged into the new one, using ``compact`` to drop superseded
        rows. After n steps, a reader opens O(log n) steps and each row is rewritten O(log n) times.
        """
        n_covered = 1
        while (len(self.steps) + 1) % (n_covered * STEPS_PER_MERGE) == 0:
            n_covered *= STEPS_PER_MERGE
        if steps_to_compact := list(
            self._steps_with(table, len(self.steps) + 1 - n_covered)
        ):
            df = compact(df.unionByName(read_across_steps(steps_to_compact, table)))
        self.commit(label, {table: df}, notes={"n_steps_covered": n_covered})

    def latest(self, table: str) -> DataFrame:
        """Read the table from the most recent step that wrote it."""
        self._require(table)
        return next(self._steps_with(table))[table]

    def accumulated(self, table: str) -> DataFrame:
        """Read the rows appended to the table across all steps."""
        self._require(table)
        return read_across_steps(list(self._steps_with(table))[::-1], table)

    def _require(self, table: str) -> None:
        if table not in self:
            raise KeyError(f"{self.folder} holds no table named {table!r}")

    def _steps_with(self, table: str, start: int = 0) -> Iterator[Output]:
        """Yield the table's steps from newest back to ``start``, skipping those compacted away."""
        step_no = len(self.steps) - 1
        while step_no >= start:
            step = self.steps[step_no]
            if table in step:
                yield step
            step_no -= step.notes.get("n_steps_covered", 1)


def read_across_steps(steps: Sequence[Output], table: str) -> DataFrame:
    """Read a table from multiple steps in a single scan."""
    reader = steps[-1].spark.read.schema(steps[-1].schemas[table])
    # Without this option, Spark rejects partition folders that have different base paths.
    reader = reader.option("ignoreInvalidPartitionPaths", True)
    return reader.parquet(*[step.path(table) for step in steps])


class _LazySteps(Sequence[Output]):
    """The committed steps of a store, each loaded on access."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark, self._folder = spark, folder
        # Step numbers are contiguous, so exponential search finds the last without a full listing.
        self.n_finished, stride = 0, 1
        while stride:
            if Location(spark, self.path(self.n_finished + stride - 1)).exists():
                self.n_finished = self.n_finished + stride
                stride = stride * 2
            else:
                stride //= 2

    def __len__(self) -> int:
        return self.n_finished

    def __getitem__(self, index: int | slice) -> Output | list[Output]:
        selection = range(self.n_finished)[index]
        if isinstance(selection, range):
            return [self[step_no] for step_no in selection]
        return Output.open(self._spark, self.path(selection))

    def path(self, step_no: int) -> str:
        return f"{self._folder}/step-{step_no:08d}"
