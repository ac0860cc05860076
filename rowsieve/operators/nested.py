"""Validation of parent records based on their child records.

Children are stored either as an array of structs in the parent or as a separate table. In addition
to the row-level rules, there is always a rule on how often a child key occurs per parent key. A
null array element is treated as a child whose fields are all null.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowsieve.functions.columns import (
    three_valued_and,
    quoted_column_names,
    compute_once,
    keys_not_null,
    let,
    quoted,
    require_no_column_conflicts,
)
from rowsieve.operators.joins import checkpoint_with_size, join_lookup
from rowsieve.operators.keys import with_key_count
from rowsieve.operators.split import annotate
from rowsieve.rules import Rule, RuleSet


@dataclass(frozen=True)
class Nesting:
    """A parent-child relationship and the validation rules for both levels.

    Attributes:
        parent_key: The column that identifies a parent.
        child_key: The field that identifies a child within its parent.
        row_rules: Rules on the fields of a single child.
        children: The parent's array column; unused when children are in a separate table.
        count_rule: The last child rule; it can only use ``count``, the children sharing both keys.
        header_rules: Rules on the parent's columns and on ``count``, the parents sharing its key.
    """

    parent_key: str
    child_key: str
    row_rules: RuleSet
    children: str = "children"
    count_rule: Rule = Rule("count = 1")
    header_rules: RuleSet = RuleSet([Rule("count = 1")])

    @classmethod
    def from_config(cls, config: Mapping[str, Any]) -> Nesting:
        """Build a nesting from parsed JSON or YAML; see ``RuleSet.from_config`` for rule syntax."""
        fields = dict(config)
        for name in fields.keys() & {"row_rules", "header_rules"}:
            fields[name] = RuleSet.from_config(fields[name])
        if "count_rule" in fields:
            (fields["count_rule"],) = RuleSet.from_config([fields["count_rule"]])
        try:
            return cls(**fields)
        except TypeError as error:
            raise ValueError(f"malformed nesting: {error}") from error

    @property
    def keys(self) -> list[str]:
        """The composite key that should uniquely identify a child across the table."""
        return [self.parent_key, self.child_key]

    @property
    def child_rules(self) -> RuleSet:
        """All child rules, in rule number order."""
        return RuleSet([*self.row_rules, self.count_rule])

    def with_messages(self, messages: Sequence[str]) -> Nesting:
        """Return a copy with the error messages of the child rules replaced."""
        *row_rules, count_rule = self.child_rules.with_messages(messages)
        return replace(self, row_rules=RuleSet(row_rules), count_rule=count_rule)


def explode_children(
    df: DataFrame, children_col: str, keep_cols: Sequence[str]
) -> DataFrame:
    """Return one row per child: the parent's ``keep_cols``, 1-based ``child_no`` and its fields."""
    exploded_df = df.select(
        *keep_cols, F.posexplode(children_col).alias("_index", "_child")
    )
    return exploded_df.select(
        *keep_cols, (F.col("_index") + 1).alias("child_no"), "_child.*"
    )


def as_child_table(
    df: DataFrame, nesting: Nesting, *keep_cols: str
) -> tuple[DataFrame, Nesting]:
    """Explode the children into a separate table and return it with the matching nesting.

    A child field shadows a parent key of the same name, so the key is also exposed as ``_parent``.
    """
    is_shadowed = nesting.parent_key.lower() in map(
        str.lower, _child_fields(df, nesting)
    )
    keys = ["_parent"] if is_shadowed else ["_parent", nesting.parent_key]
    keyed_df = df.withColumn("_parent", F.col(nesting.parent_key))
    children_df = explode_children(keyed_df, nesting.children, [*keys, *keep_cols])
    return children_df, replace(nesting, parent_key="_parent")


def validate_children(children_df: DataFrame, nesting: Nesting) -> DataFrame:
    """Add ``count``, ``status`` and ``failed_rules`` to each row of a child table."""
    counted_df = with_key_count(children_df, nesting.keys)
    return annotate(counted_df, nesting.child_rules, "status", "failed_rules")


def roll_up_verdicts(children_df: DataFrame, nesting: Nesting) -> DataFrame:
    """Aggregate child validation results into one row per parent key.

    Returns ``status``, ``failed_rules`` and the counts ``n_children``, ``n_valid`` and
    ``n_invalid``. Uses two aggregations, without joining or collecting child rows.
    """
    rules = nesting.child_rules
    row_rules = nesting.row_rules
    row_outcomes = [
        three_valued_and(F.col(name)).alias(name) for name in row_rules.outcome_names()
    ]
    per_parent_df = (
        _aggregate_by_child_key(children_df, nesting, *row_outcomes)
        .groupBy(nesting.parent_key)
        .agg(
            *[
                F.sum(count).alias(name)
                for name, count in _child_counts(nesting).items()
            ],
            *[
                three_valued_and(F.col(name)).alias(name)
                for name in rules.outcome_names()
            ],
        )
    )
    recorded = rules.recorded()
    result_cols = {
        "status": recorded.status(),
        "failed_rules": recorded.failed_numbers(),
    }
    return per_parent_df.withColumns(result_cols).drop(*rules.outcome_names())


def roll_up_errors(children_df: DataFrame, nesting: Nesting) -> DataFrame:
    """Return one row per parent key with its sorted, distinct child errors as ``error``.

    Also returns ``n_children``, ``n_valid`` and ``n_invalid``. The size of a parent's error set is
    bounded by the possible combinations of failed rules, regardless of how many children it has.
    """
    row_errors = F.collect_set(nesting.row_rules.recorded().error_text()).alias(
        "_errors"
    )
    errors_df = _aggregate_by_child_key(children_df, nesting, row_errors).select(
        "*", F.posexplode("_errors").alias("_index", "_row_error")
    )
    count_error = F.when(~nesting.count_rule.outcome(), nesting.count_rule.message)
    error = F.concat_ws(",", F.nullif("_row_error", F.lit("")), count_error)
    distinct_errors = F.sort_array(F.collect_set(F.nullif(error, F.lit(""))))
    is_first_row = F.col("_index") == 0
    return errors_df.groupBy(nesting.parent_key).agg(
        *[
            F.sum(F.when(is_first_row, n)).alias(name)
            for name, n in _child_counts(nesting).items()
        ],
        F.array_join(distinct_errors, ", ").alias("error"),
    )


def undecided_parents(df: DataFrame, nesting: Nesting) -> DataFrame:
    """Return the non-null parent keys where no child has both a key and a known validation result.

    The ``reason`` is ``no_children``, ``null_child_ids`` or ``undecided_children``.
    """
    exploded_df = df.filter(keys_not_null([nesting.parent_key])).select(
        F.col(nesting.parent_key).alias("_parent"),
        F.posexplode_outer(nesting.children).alias("_index", "_child"),
    )
    children_df = exploded_df.select("_parent", "_index", "_child.*")
    flat_nesting = replace(nesting, parent_key="_parent")
    counts = _child_counts(flat_nesting)
    has_keys = keys_not_null(flat_nesting.keys)
    has_result = has_keys & (counts["n_valid"] + counts["n_invalid"] > 0)
    reason = (
        F.when(F.sum("_n_real") == 0, "no_children")
        .when(~F.bool_or(has_keys), "null_child_ids")
        .when(~F.bool_or(has_result), "undecided_children")
    )
    return (
        _aggregate_by_child_key(
            children_df, flat_nesting, F.count("_index").alias("_n_real")
        )
        .groupBy(F.col("_parent").alias(nesting.parent_key))
        .agg(reason.alias("reason"))
        .filter(F.col("reason").isNotNull())
    )


def judge_records(df: DataFrame, nesting: Nesting, id_cols: Sequence[str]) -> DataFrame:
    """Validate each record's header and its own children, preserving all input rows.

    Keys are counted across the whole table. Rows with equal ``id_cols`` must be exact duplicates.
    Adds ``header_ok``, ``failed_rules`` (child rules only), ``status`` and ``error`` (header and
    child messages, separated by a space). Records without children use the header rules only.
    """
    require_no_column_conflicts(
        df.columns, ["header_ok", "failed_rules", "status", "error"]
    )
    rules = nesting.child_rules
    names = rules.outcome_names()
    # Wrap the ID columns in a struct to make the join null-safe.
    keyed_df = df.withColumn("_record", F.struct(*id_cols))
    children_df, flat_nesting = as_child_table(keyed_df, nesting, "_record")
    non_passing_df = (
        with_key_count(children_df, flat_nesting.keys)
        .filter(rules.not_valid())
        .groupBy("_record")
        .agg(
            *[
                three_valued_and(rule.outcome()).alias(name)
                for rule, name in zip(rules, names)
            ]
        )
        .select("_record", F.struct(*names).alias("_trouble"))
    )
    joined_df = join_lookup(keyed_df, checkpoint_with_size(non_passing_df), ["_record"])
    child_outcomes = F.col("_trouble")
    outcomes_df = with_key_count(joined_df, [nesting.parent_key], among=df).withColumns(
        {name: child_outcomes.isNull() | child_outcomes[name] for name in names}
    )

    header_rules = nesting.header_rules
    recorded = rules.recorded()
    errors = [
        F.nullif(rule_set.error_text(), F.lit(""))
        for rule_set in (header_rules, recorded)
    ]
    return outcomes_df.select(
        *quoted_column_names(df),
        header_rules.all_true().alias("header_ok"),
        recorded.failed_numbers().alias("failed_rules"),
        (header_rules + recorded).status().alias("status"),
        F.concat_ws(" ", *errors).alias("error"),
    )


def validate_per_record(df: DataFrame, nesting: Nesting) -> DataFrame:
    """Add ``status`` and ``failed_rules`` from each record's children, counting keys per array.

    Records are validated independently, so this requires no shuffle or streaming state.
    """
    require_no_column_conflicts(df.columns, ["status", "failed_rules"])
    rules = nesting.child_rules
    outcomes = F.col("_outcomes")
    outcomes_df = _with_child_outcomes(df, nesting).withColumns(
        {
            name: outcomes.isNull() | F.forall(outcomes[name], lambda outcome: outcome)
            for name in rules.outcome_names()
        }
    )
    return outcomes_df.select(
        *quoted_column_names(df),
        rules.recorded().status().alias("status"),
        rules.recorded().failed_numbers().alias("failed_rules"),
    )


def prune_children(df: DataFrame, nesting: Nesting) -> DataFrame:
    """Move children that fail a rule into a new array column, ``removed``.

    Keys are counted within each array. Each element of ``removed`` contains ``child_no``, the
    ``child`` itself and its ``failed_rules``. The remaining children keep their order.
    """
    names = nesting.child_rules.outcome_names()

    def annotate_child(child: Column, index: Column) -> Column:
        outcomes = F.col("_outcomes")[index]
        failed = [
            F.when(~outcomes[name], str(i)) for i, name in enumerate(names, start=1)
        ]
        return F.struct(
            (index + 1).alias("child_no"),
            child.alias("child"),
            F.concat_ws(",", *failed).alias("failed_rules"),
        )

    entries = compute_once(F.transform(nesting.children, annotate_child)).alias(
        "_described"
    )
    annotated_df = _with_child_outcomes(df, nesting).select(
        *quoted_column_names(df), entries
    )
    retained = F.filter("_described", lambda entry: entry["failed_rules"] == "")
    removed = F.filter("_described", lambda entry: entry["failed_rules"] != "")
    result_cols = {nesting.children: retained["child"], "removed": removed}
    return annotated_df.withColumns(result_cols).drop("_described")


def _aggregate_by_child_key(
    children_df: DataFrame, nesting: Nesting, *aggs: Column
) -> DataFrame:
    """Aggregate by parent and child key, producing the ``count`` that the count rule needs."""
    is_valid = nesting.row_rules.recorded().all_true()
    per_key_df = (
        nesting.row_rules.record(children_df)
        .groupBy(*nesting.keys)
        .agg(
            F.count("*").alias("_n_all"),
            F.count_if(is_valid).alias("_n_true"),
            F.count_if(~is_valid).alias("_n_false"),
            *aggs,
        )
    )
    counted_df = per_key_df.withColumn(
        "count", F.when(keys_not_null(nesting.keys), F.col("_n_all"))
    )
    return counted_df.withColumn(
        nesting.child_rules.outcome_names()[-1], nesting.count_rule.outcome()
    )


def _child_fields(df: DataFrame, nesting: Nesting) -> list[str]:
    return df.select(F.inline(nesting.children)).columns


def _child_counts(nesting: Nesting) -> dict[str, Column]:
    """Return expressions for per-key child counts by status, after applying the count rule."""
    count_ok = nesting.count_rule.outcome()
    return {
        "n_children": F.col("_n_all"),
        "n_valid": F.when(count_ok, F.col("_n_true")).otherwise(0),
        "n_invalid": F.when(~count_ok, F.col("_n_all")).otherwise(F.col("_n_false")),
    }


def _with_child_outcomes(df: DataFrame, nesting: Nesting) -> DataFrame:
    """Add ``_outcomes``, an array with one struct of rule outcomes per child."""
    rules = nesting.child_rules
    rule_exprs = [
        f"{rule.sql()} AS {name}" for rule, name in zip(rules, rules.outcome_names())
    ]
    child_sql = f"struct({', '.join(rule_exprs)})"

    # Rules use unqualified names. Bind each in a lambda, shadowing any parent column of that name.
    fields = _child_fields(df, nesting)
    require_no_column_conflicts(fields, ["count"])
    bindings = {quoted(field): f"_child.{quoted(field)}" for field in fields}
    for name, value in {**bindings, "count": "_counts[_index]"}.items():
        child_sql = f"transform(array({value}), {name} -> {child_sql})[0]"

    counts = _count_occurrences(F.col(nesting.children)[nesting.child_key])
    outcomes = F.expr(
        f"transform({quoted(nesting.children)}, (_child, _index) -> {child_sql})"
    )
    counted_df = df.withColumn("_counts", compute_once(counts))
    return counted_df.withColumn("_outcomes", compute_once(outcomes))


def _count_occurrences(values: Column) -> Column:
    """Count the occurrences of each element in its array; null elements get a null count.

    Uses run lengths in the sorted array to avoid quadratic comparisons on large arrays. Most
    arrays have no duplicates and skip the sort.
    """

    def count_sorted(sorted_items: Column) -> Column:
        def is_boundary(index: Column) -> Column:
            previous, current = (
                F.get(sorted_items, i)["value"] for i in (index - 1, index)
            )
            return F.coalesce(previous != current, F.lit(True))

        def get_run_lengths(boundaries: Column) -> Column:
            ends = F.slice(boundaries, 2, F.size(boundaries))
            run_lengths = F.transform(ends, lambda end, i: end - boundaries[i])
            return F.flatten(F.transform(run_lengths, lambda n: F.array_repeat(n, n)))

        lengths = let(
            F.filter(F.sequence(F.lit(0), F.size(sorted_items)), is_boundary),
            get_run_lengths,
        )
        indexed_counts = F.zip_with(
            sorted_items, lengths, lambda x, n: F.struct(x["index"], n.alias("n"))
        )
        return F.sort_array(indexed_counts)["n"]

    indexed = F.transform(
        values, lambda value, i: F.struct(value.alias("value"), i.alias("index"))
    )
    counts = F.when(
        F.size(F.array_distinct(values)) < F.size(values),
        let(F.sort_array(indexed), count_sorted),
    ).otherwise(F.array_repeat(F.lit(1), F.size(values)))
    return F.zip_with(values, counts, lambda value, n: F.when(value.isNotNull(), n))
