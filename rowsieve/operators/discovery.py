"""Discover approximate constraints between pairs of columns.

Counts cover the full dataset, and only a few aggregates per column pair are collected to the
driver. Value-level data, such as a rule's exceptions, stays in a lookup table of any size.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass
from functools import partial, reduce
from itertools import chain, combinations, permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowsieve.functions.columns import (
    count_per_condition,
    let,
    quoted,
    require_no_column_conflicts,
    sql_string_literal,
    stack,
)
from rowsieve.operators.joins import checkpoint_with_size, join_lookup
from rowsieve.rules import RuleSet
from rowsieve.sources.outputs import run_concurrently
from rowsieve.sources.scratch import checkpoint, checkpoint_observed
from rowsieve.sources.tables import literal_table

# Rules with more exceptions than this use a lookup instead of inlining them in SQL.
MAX_INLINE_EXCEPTIONS = 20

# Maximum number of rows per value to collect in a single task.
MAX_GATHERED_ROWS = 10_000

_PAIR_KEYS = ["first", "second"]
_PROPOSAL_SCHEMA = """kind string, column_a string, column_b string, rule_sql string,
    n_rows bigint, n_following bigint, n_exceptions bigint, lookup string"""
_LOOKUP_SCHEMA = "lookup string, value string, allowed array<string>"

# The bound in ``_candidate_dependency_pairs`` holds for any penalty. This value prunes unrelated
# columns.
_ROW_EXEMPTION_PENALTY = 0.3


@dataclass(frozen=True)
class Thresholds:
    """Thresholds a rule must meet to be proposed.

    Attributes:
        confidence: Minimum fraction of applicable rows that must satisfy the rule.
        support: Minimum number of rows supporting a rule or an exception.
        exception_share: A mismatched value pair is an allowed exception if it covers at least this
            fraction of each value's rows. Data errors are rare relative to the value they corrupt.
    """

    confidence: float = 0.9
    support: int = 10
    exception_share: float = 0.1

    def are_met(self, n_passing: int, n_rows: int) -> bool:
        """Return whether the counts meet the support and confidence thresholds."""
        return n_rows >= max(self.support, 1) and n_passing / n_rows >= self.confidence


@dataclass(frozen=True)
class DiscoveryResult:
    """Proposed rules and the lookups they depend on.

    Attributes:
        proposals: One row per rule; see ``discover_rules`` for the schema.
        lookups: The ``allowed`` values of a rule's ``column_b`` for each ``lookup`` name and
            ``value`` of its ``column_a``, all as strings.
    """

    proposals: DataFrame
    lookups: DataFrame

    def rules(self) -> RuleSet:
        """Return the proposals as a rule set to evaluate on the output of ``with_lookups``."""
        return RuleSet.from_sql(row.rule_sql for row in self.proposals.collect())

    def with_lookups(self, rows: DataFrame) -> DataFrame:
        """Add a column for each lookup that a rule refers to."""
        for name, column in (
            self.proposals.select("lookup", "column_a").dropna().collect()
        ):
            require_no_column_conflicts(rows.columns, [name, "_value"])
            entries = self.lookups.filter(F.col("lookup") == name).drop("lookup")
            keyed_df = rows.withColumn("_value", _cast_to_string(column))
            rows = join_lookup(keyed_df, entries.toDF("_value", name), ["_value"]).drop(
                "_value"
            )
        return rows


@dataclass(frozen=True)
class _Proposal:
    kind: str
    column_a: str
    column_b: str
    rule_sql: str
    n_rows: int
    n_following: int
    n_exceptions: int = 0
    lookup: str | None = None


@dataclass(frozen=True)
class _PairCounts:
    first_null: int
    both_null: int
    both_filled: int
    equal: int


_CountsByPair = dict[tuple[str, str], _PairCounts]
_Findings = Iterator[tuple[list[_Proposal], DataFrame]]


def discover_rules(
    rows: DataFrame, columns: Sequence[str], limits: Thresholds = Thresholds()
) -> DiscoveryResult:
    """Propose row-level SQL predicates that nearly all rows satisfy.

    Each proposal has ``column_a``, ``column_b``, ``rule_sql``, ``n_rows`` (rows evaluated),
    ``n_following`` (rows passing), ``confidence`` (pass rate), ``n_exceptions``, the name of the
    required ``lookup`` column, if any, and a ``kind``:

    * ``equality``: the columns are equal where both are non-null, apart from frequent exceptions.
    * ``presence``: if ``column_a`` is null, ``column_b`` is also null.
    * ``dependency``: ``column_b`` equals its mode for the value of ``column_a``. The first row of
      each value gives no evidence and is not counted. Catch-all values, which have no dominant
      mode, are the exceptions; like values seen fewer than twice, they are unconstrained.
    """
    if len(columns) < 2:
        raise ValueError("rules between columns need at least two of them")
    table, counts = _checkpoint_with_pair_counts(rows.select(*map(quoted, columns)))
    values = _summarize_repeated_values(table)

    proposals = list(_propose_null_rules(counts, limits))
    lookups = [literal_table(rows.sparkSession, [], _LOOKUP_SCHEMA)]
    searches = [
        propose(table, values, counts, limits)
        for propose in (_propose_equality_rules, _propose_dependency_rules)
    ]
    results = run_concurrently(
        rows.sparkSession, [partial(list, search) for search in searches]
    )
    for new_proposals, entries in chain.from_iterable(results):
        proposals += new_proposals
        lookups.append(entries)
    proposals_df = literal_table(
        rows.sparkSession, map(asdict, proposals), _PROPOSAL_SCHEMA
    )
    confidence = F.col("n_following") / F.col("n_rows")
    return DiscoveryResult(
        proposals_df.withColumn("confidence", confidence),
        reduce(DataFrame.union, lookups),
    )


def _cast_to_string(column: str) -> Column:
    return F.col(quoted(column)).cast("string")


def _checkpoint_with_pair_counts(rows: DataFrame) -> tuple[DataFrame, _CountsByPair]:
    """Checkpoint the rows and compute counts for every ordered column pair in the same pass."""
    pairs = list(permutations(rows.columns, 2))
    dtypes = dict(rows.dtypes)
    metrics = {}
    for pair_idx, (first, second) in enumerate(pairs):
        a, b = quoted(first), quoted(second)
        null_checks = [f"{a} IS NULL", f"{a} IS NULL AND {b} IS NULL"]
        is_equal = f"{a} = {b}" if dtypes[first] == dtypes[second] else "false"
        counts = count_per_condition(
            [*null_checks, f"{a} IS NOT NULL AND {b} IS NOT NULL", is_equal]
        )
        metrics |= {f"{pair_idx} {i}": counts[i] for i in range(4)}
    table, observed = checkpoint_observed(rows, **metrics)
    return table, {
        pair: _PairCounts(*(observed[f"{pair_idx} {i}"] for i in range(4)))
        for pair_idx, pair in enumerate(pairs)
    }


def _summarize_repeated_values(table: DataFrame) -> DataFrame:
    """Summarize each ``second`` column for every repeated ``value`` of a ``first`` column.

    The shuffle has one row per distinct value and holds only counts, which avoids a sort-based
    aggregation. Returns ``n_rows`` and ``most_usual``, an upper bound on the mode's frequency. The
    bound holds because equal values share the sign bit of their hash.
    """
    string_cols = list(map(_cast_to_string, table.columns))
    bit_names = [f"is_odd_{i}" for i in range(len(string_cols))]
    unpivoted = stack(
        {"first_no": F.lit(i), "value": col} for i, col in enumerate(string_cols)
    )
    sign_bits = [F.when(col.isNotNull(), F.xxhash64(col) < 0) for col in string_cols]
    summaries = [
        F.struct(F.count(name).alias("n_rows"), F.count_if(name).alias("n_odd"))
        for name in bit_names
    ]
    value_stats = checkpoint(
        table.select(
            unpivoted, *(bit.alias(name) for bit, name in zip(sign_bits, bit_names))
        )
        .filter("value IS NOT NULL")
        .groupBy("first_no", "value")
        .agg(F.count("*").alias("count"), F.array(*summaries).alias("summaries"))
        .filter("count > 1")
    )
    return _explode_summaries(value_stats, table.columns).selectExpr(
        *_PAIR_KEYS, "value", "n_rows", "greatest(n_odd, n_rows - n_odd) AS most_usual"
    )


def _explode_summaries(value_stats: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Explode ``summaries`` into one row per value and other column where ``n_rows > 1``."""
    names = F.array(*map(F.lit, columns))
    pair_cols = [names[F.col(f"{side}_no")].alias(side) for side in _PAIR_KEYS]
    return (
        value_stats.select(
            "first_no", "value", F.posexplode("summaries").alias("second_no", "of")
        )
        .filter("first_no != second_no AND of.n_rows > 1")
        .select(*pair_cols, "value", "of.*")
    )


def _propose_null_rules(
    counts: _CountsByPair, limits: Thresholds
) -> Iterator[_Proposal]:
    for (a, b), stats in counts.items():
        if limits.are_met(stats.both_null, stats.first_null):
            condition = f"{quoted(a)} IS NOT NULL OR {quoted(b)} IS NULL"
            yield _Proposal(
                "presence", a, b, condition, stats.first_null, stats.both_null
            )


def _propose_equality_rules(
    table: DataFrame, values: DataFrame, counts: _CountsByPair, limits: Thresholds
) -> _Findings:
    for a, b in combinations(table.columns, 2):
        n_rows = counts[a, b].both_filled
        n_equal = counts[a, b].equal
        if n_equal * 2 <= n_rows:
            continue
        exceptions, observed = checkpoint_observed(
            _frequent_exceptions(table, values, a, b, limits),
            n_pairs=F.count("*"),
            n_rows=F.zeroifnull(F.sum("count")),
        )
        n_passing = n_equal + observed["n_rows"]
        if not limits.are_met(n_passing, n_rows):
            continue

        name, left, right = f"{b}_allowed_for_{a}", quoted(a), quoted(b)
        if observed["n_pairs"] <= MAX_INLINE_EXCEPTIONS:
            inline_pairs = sorted(exceptions.select("a", "b").collect())
            clauses = [
                f"({left} = {sql_string_literal(x)} AND {right} = {sql_string_literal(y)})"
                for x, y in inline_pairs
            ]
            lookup = None
        else:
            clauses = [f"{_allowed_value_sql(name, b)} IS TRUE"]
            lookup = name
        condition = " OR ".join([f"{left} = {right}", *clauses])
        proposal = _Proposal(
            "equality", a, b, condition, n_rows, n_passing, observed["n_pairs"], lookup
        )
        yield [proposal], exceptions.groupBy(F.lit(name), "a").agg(F.collect_list("b"))


def _frequent_exceptions(
    table: DataFrame, values: DataFrame, first: str, second: str, limits: Thresholds
) -> DataFrame:
    """Return ``a``, ``b`` and ``count`` for mismatched pairs that are frequent for both values."""
    mismatches = (
        table.select(_cast_to_string(first), _cast_to_string(second))
        .toDF("a", "b")
        .filter("a != b")
    )
    pairs = (
        mismatches.groupBy("a", "b").count().filter(F.col("count") >= limits.support)
    )
    for side, pair in (("a", (first, second)), ("b", (second, first))):
        totals = values.filter(_is_in_pairs([pair])).select(
            F.col("value").alias(side), "n_rows"
        )
        is_frequent = F.col("count") >= F.zeroifnull("n_rows") * limits.exception_share
        pairs = pairs.join(totals, side, "left").filter(is_frequent).drop("n_rows")
    return pairs


def _propose_dependency_rules(
    table: DataFrame, values: DataFrame, counts: _CountsByPair, limits: Thresholds
) -> _Findings:
    pairs = _candidate_dependency_pairs(values, counts, limits)
    if not pairs:
        return
    values = _with_modes(table, values, pairs)
    is_catch_all = F.col("n_rows") >= F.col("n_usual") * limits.support

    def sum_if(condition: Column, expr: str) -> Column:
        return F.zeroifnull(F.sum(F.when(condition, F.expr(expr))))

    totals = values.groupBy(*_PAIR_KEYS).agg(
        sum_if(~is_catch_all, "n_rows - 1"),
        sum_if(~is_catch_all, "n_usual - 1"),
        sum_if(is_catch_all, "n_rows"),
        sum_if(is_catch_all, "1"),
    )
    proposals = {}
    for a, b, n_rows, n_passing, n_exempt, n_catch_alls in sorted(totals.collect()):
        if n_exempt * 2 < counts[a, b].both_filled and limits.are_met(
            n_passing, n_rows
        ):
            name = f"{b}_usual_for_{a}"
            condition = f"{_allowed_value_sql(name, b)} IS NOT FALSE"
            proposals[a, b] = _Proposal(
                "dependency", a, b, condition, n_rows, n_passing, n_catch_alls, name
            )
    entries = values.filter(_is_in_pairs(list(proposals)) & ~is_catch_all)
    name = F.concat("second", F.lit("_usual_for_"), "first")
    yield list(proposals.values()), entries.select(name, "value", F.array("usual"))


def _candidate_dependency_pairs(
    values: DataFrame, counts: _CountsByPair, limits: Thresholds
) -> list[tuple[str, str]]:
    """Return the column pairs that may have a functional dependency, pruning with exact bounds.

    A dependency needs a non-negative margin of passing rows over the confidence threshold, after
    exempting values that cover less than half the rows. A Lagrangian relaxation bounds this margin
    from above: credit a penalty for half the rows, then allow any value to be exempted at that
    penalty per row.
    """
    n_rows = F.col("n_rows")
    penalty = _ROW_EXEMPTION_PENALTY
    margin = F.col("most_usual") - 1 - limits.confidence * (n_rows - 1)
    upper_bound = F.greatest(
        margin, F.when(n_rows >= limits.support, -penalty * n_rows)
    )
    totals = (
        values.groupBy(*_PAIR_KEYS).agg(F.sum(upper_bound), F.max(n_rows)).collect()
    )
    mode_counts = {(a, b): mode_count for a, b, _, mode_count in totals}
    return [
        (a, b)
        for a, b, max_margin, _ in sorted(totals)
        if max_margin + penalty * counts[a, b].both_filled / 2 >= 0
        # Skip near-constant columns, which trivially depend on every other column.
        and mode_counts.get((b, a), 1) < limits.confidence * counts[a, b].both_filled
    ]


def _with_modes(
    table: DataFrame, values: DataFrame, pairs: Sequence[tuple[str, str]]
) -> DataFrame:
    """Return ``n_rows``, the mode (``usual``) and ``n_usual`` per column pair and repeated value.

    Each row is shuffled once per determinant column, regardless of the number of dependent columns.
    Hot keys use map-side aggregation instead, to avoid skew.
    """
    columns = table.columns
    keys = ["first_no", "value"]
    dependent_cols = [f"other_{i}" for i in range(len(columns))]

    def build_projection(first: str) -> dict[str, Column]:
        string_cols = [
            _cast_to_string(b) if (first, b) in pairs else F.expr("string(NULL)")
            for b in columns
        ]
        return dict(
            zip(
                [*keys, *dependent_cols],
                [F.lit(columns.index(first)), _cast_to_string(first), *string_cols],
            )
        )

    names = F.array(*map(F.lit, columns))
    first_no = (F.array_position(names, F.col("first")) - 1).cast("int")
    hot_keys = checkpoint_with_size(
        values.filter(_is_in_pairs(pairs) & (F.col("n_rows") > MAX_GATHERED_ROWS))
        .select(first_no.alias("first_no"), "value")
        .distinct()
    )
    unpivoted_df = table.select(stack(map(build_projection, dict(pairs)))).filter(
        "value IS NOT NULL"
    )
    summaries = [
        let(F.sort_array(F.collect_list(col)), _mode_with_count)
        for col in dependent_cols
    ]
    value_stats = checkpoint(
        join_lookup(
            unpivoted_df.dropna(how="all", subset=dependent_cols),
            hot_keys,
            keys,
            "anti",
        )
        .repartition(*keys)
        .groupBy(*keys)
        .agg(F.count("*").alias("count"), F.array(*summaries).alias("summaries"))
        .filter("count > 1")
    )
    if not hot_keys.n_rows:
        return _explode_summaries(value_stats, columns)
    hot_key_modes = checkpoint(
        join_lookup(unpivoted_df, hot_keys, keys, "semi")
        .select(
            *keys, F.posexplode(F.array(*dependent_cols)).alias("second_no", "other")
        )
        .filter("other IS NOT NULL")
        .groupBy(*keys, "second_no", "other")
        .count()
        .groupBy(
            *(names[F.col(f"{side}_no")].alias(side) for side in _PAIR_KEYS), "value"
        )
        .agg(
            F.sum("count"),
            F.min_by("other", F.struct(-F.col("count"), "other")),
            F.max("count"),
        )
    )
    return _explode_summaries(value_stats, columns).union(hot_key_modes)


def _mode_with_count(texts: Column) -> Column:
    """Return a sorted array's size (``n_rows``), mode (``usual``) and mode count (``n_usual``).

    Ties resolve to the first value in sort order.
    """
    n_texts = F.size(texts)

    def build_summary(start: Column, mode_count: Column) -> Column:
        n_rows = n_texts.cast("long").alias("n_rows")
        mode = F.get(texts, start).alias("usual")
        return F.struct(n_rows, mode, mode_count.cast("long").alias("n_usual"))

    def update_longest_run(run: Column, i: Column) -> Column:
        is_longer = F.get(texts, i) == F.get(texts, i - run[1])
        return F.when(is_longer, F.array(i - run[1], run[1] + 1)).otherwise(run)

    indices = F.sequence(F.lit(0), n_texts - 1)
    empty_run = F.array(F.lit(0), F.lit(0))
    summary = F.aggregate(
        indices,
        empty_run,
        update_longest_run,
        lambda run: build_summary(run[0], run[1]),
    )
    has_multiple_values = F.get(texts, 0) != F.get(texts, n_texts - 1)
    return F.when(has_multiple_values, summary).otherwise(
        build_summary(F.lit(0), n_texts)
    )


def _is_in_pairs(pairs: Sequence[tuple[str, str]]) -> Column:
    predicates = [
        f"first = {sql_string_literal(a)} AND second = {sql_string_literal(b)}"
        for a, b in pairs
    ]
    return F.expr(" OR ".join(["false", *predicates]))


def _allowed_value_sql(lookup: str, column: str) -> str:
    return f"array_contains({quoted(lookup)}, string({quoted(column)}))"
