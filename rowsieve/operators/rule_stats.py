"""Statistics that show how a rule set behaves on a table."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowsieve.functions.columns import (
    typed_literal,
    count_per_condition,
    alias_columns,
    quoted,
    weighted_count_if,
    sql_array,
    stack,
)
from rowsieve.rules import Rule, RuleSet
from rowsieve.sources.scratch import checkpoint

# SQLSTATE class for data exceptions, such as a failed cast or division by zero.
_DATA_ERROR_CLASS = "22"


@dataclass(frozen=True)
class DryRunResult:
    """Outcome counts for a draft rule, or the error (``problem``) that prevented it from running.

    ``newly_rejected`` counts the currently valid rows for which the draft rule is false.
    """

    n_false: int | None = None
    n_unknown: int | None = None
    newly_rejected: int | None = None
    problem: str | None = None


def count_outcomes(df: DataFrame, rules: RuleSet) -> DataFrame:
    """Return one row per ``rule_no`` with ``n_true``, ``n_false`` and ``n_unknown``.

    ``only_obstacle`` counts the rows that pass every rule except this one. ``still_valid`` counts
    the rows that pass this rule and all preceding rules.
    """
    names = rules.outcome_names()
    n_non_passing_sql = " + ".join(
        ["0", *[f"int({name} IS NOT TRUE)" for name in names]]
    )
    return _count_per_rule(
        rules.record(df).withColumn("_one_off", F.expr(f"{n_non_passing_sql} = 1")),
        n_true=names,
        n_false=[f"NOT {name}" for name in names],
        n_unknown=[f"{name} IS NULL" for name in names],
        only_obstacle=[f"_one_off AND {name} IS NOT TRUE" for name in names],
        still_valid=[" AND ".join(names[:rule_no]) for rule_no, _ in rules.numbered()],
    )


def find_overlaps(df: DataFrame, rules: RuleSet) -> DataFrame:
    """Measure the overlap with other rules for each ``rule_no`` that is false for at least one row.

    ``n_false`` counts the rows it rejects and ``n_alone`` those that no other rule rejects.
    ``covered_by`` lists the numbers of the other rules that reject every row it does. Rows are
    pre-aggregated by failure pattern, so rules are compared on a few patterns instead of all rows.
    """
    # Pack 64 outcomes per bigint to keep patterns small and aggregates few with thousands of rules.
    bits = [
        f"shiftleft(bigint({rule.sql()} IS FALSE), {i % 64})"
        for i, rule in enumerate(rules)
    ]
    bitmasks = [" | ".join(bits[i : i + 64]) for i in range(0, len(bits), 64)]
    failure_bitmap = sql_array(bitmasks, "bigint")
    common_failures = sql_array(
        [f"bit_and(is_false[{i}])" for i in range(len(bitmasks))], "bigint"
    )
    rule_numbers = typed_literal(
        [rule_no for rule_no, _ in rules.numbered()], "array<int>"
    )

    def decode_bitmap(bitmap_col: str) -> Column:
        def is_bit_set(_: Column, index: Column) -> Column:
            return F.getbit(F.get(bitmap_col, F.shiftright(index, 6)), index % 64) == 1

        return F.filter(rule_numbers, is_bit_set)

    failed_rules = decode_bitmap("is_false")
    return (
        df.groupBy(failure_bitmap.alias("is_false"))
        .count()
        .withColumn("n_broken", F.size(failed_rules))
        .withColumn("rule_no", F.explode(failed_rules))
        .groupBy("rule_no")
        .agg(
            F.sum("count").alias("n_false"),
            weighted_count_if(F.col("n_broken") == 1).alias("n_alone"),
            common_failures.alias("always_false"),
        )
        .withColumn(
            "covered_by",
            F.array_remove(decode_bitmap("always_false"), F.col("rule_no")),
        )
        .drop("always_false")
    )


def dry_run_rules(
    df: DataFrame, drafts: Sequence[Rule], current_rules: RuleSet
) -> list[DryRunResult]:
    """Eagerly evaluate draft rules, hundreds per scan as long as none raises an error.

    On a data error, the list is bisected to isolate the rule; the others are still evaluated.
    """
    if not drafts:
        return []
    rules, *other_chunks = RuleSet(drafts).chunks()
    if other_chunks:
        return [
            result
            for chunk in (rules, *other_chunks)
            for result in dry_run_rules(df, list(chunk), current_rules)
        ]
    names = rules.outcome_names()
    counts_df = _count_per_rule(
        rules.record(df).withColumn("_valid_today", current_rules.all_true()),
        n_false=[f"NOT {name}" for name in names],
        n_unknown=[f"{name} IS NULL" for name in names],
        newly_rejected=[f"_valid_today AND NOT {name}" for name in names],
    )
    try:
        return [DryRunResult(*values) for _, *values in sorted(counts_df.collect())]
    except PySparkException as error:
        if not (error.getSqlState() or "").startswith(_DATA_ERROR_CLASS):
            raise
        if len(drafts) == 1:
            return [DryRunResult(problem=str(error).strip().splitlines()[0])]
    mid = len(drafts) // 2
    return dry_run_rules(df, drafts[:mid], current_rules) + dry_run_rules(
        df, drafts[mid:], current_rules
    )


def forecast_expiry(
    df: DataFrame, expiry: Column, other_rules: RuleSet, dates: Sequence[date]
) -> DataFrame:
    """Return status counts as of each of ``dates``, requiring ``expiry`` on or after that date.

    ``newly_invalid`` counts the invalid rows that were valid on the previous date in the list. The
    table is scanned once and aggregated by expiry date, regardless of the number of dates.
    """
    histogram_df = df.groupBy(
        expiry.alias("expiry"), other_rules.all_true().alias("others")
    ).count()
    # A zero-count row ensures that every date is returned even for an empty table.
    zero_count_df = df.sparkSession.sql("SELECT 0L AS count")
    date_pairs = [
        {"as_of": str(as_of), "previous": previous and str(previous)}
        for previous, as_of in zip([None, *dates], dates)
    ]

    def is_valid_on(date_col: str) -> Column:
        return F.col("others") & (F.col("expiry") >= F.col(date_col))

    conditions = {
        "n_valid": is_valid_on("as_of"),
        "n_invalid": ~is_valid_on("as_of"),
        "n_unknown": is_valid_on("as_of").isNull(),
        "newly_invalid": is_valid_on("previous") & ~is_valid_on("as_of"),
    }
    return (
        histogram_df.unionByName(zero_count_df, allowMissingColumns=True)
        .select(
            "*",
            F.inline(
                typed_literal(date_pairs, "array<struct<as_of:date, previous:date>>")
            ),
        )
        .groupBy("as_of")
        .agg(
            *[
                weighted_count_if(condition).alias(name)
                for name, condition in conditions.items()
            ]
        )
    )


def frequent_failures(df: DataFrame, rules: RuleSet, min_share: float) -> DataFrame:
    """Find the column values that account for at least ``min_share`` of a rule's non-passing rows.

    Returns ``rule_no``, ``bad_value``, its exact ``n_rows`` and the rule's ``failing_rows``. Null
    counts as a value. Rules without an associated column are skipped.
    """
    column_rules = [
        (rule_no, rule) for rule_no, rule in rules.numbered() if rule.column
    ]
    entries = stack(
        {
            "rule_no": F.lit(rule_no),
            "bad_value": F.col(quoted(rule.column)).cast("string"),
            "passed": rule.outcome().eqNullSafe(True),
        }
        for rule_no, rule in column_rules
    )
    counts_df = checkpoint(
        df.select(entries)
        .filter(~F.col("passed"))
        .groupBy("rule_no", "bad_value")
        .agg(F.count("*").alias("n_rows"))
    )
    totals_df = counts_df.groupBy("rule_no").agg(F.sum("n_rows").alias("failing_rows"))
    return counts_df.join(F.broadcast(totals_df), "rule_no").filter(
        F.col("n_rows") / F.col("failing_rows") >= min_share
    )


def sample_by_key(
    df: DataFrame, keys: Sequence[str], fraction: float, seed: int = 0
) -> DataFrame:
    """Sample deterministically by key hash; rows with the same key are kept or dropped together."""
    normalized_hash = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *keys), 11) / float(
        2**53
    )
    return df.filter(normalized_hash < fraction)


def _count_per_rule(df: DataFrame, **conditions: Sequence[str]) -> DataFrame:
    """Count rows per ``rule_no``. Each keyword maps an output column to one condition per rule."""
    counts_df = df.agg(
        *alias_columns(
            {name: count_per_condition(exprs) for name, exprs in conditions.items()}
        )
    )
    exploded_df = counts_df.select(
        F.posexplode(F.arrays_zip(*conditions)).alias("index", "counts")
    )
    return exploded_df.selectExpr("index + 1 AS rule_no", "counts.*")
