"""Allow or block URLs by rule, falling back to a language model when no rule matches.

Edge cases: a null URL, or one without ``://``, has an empty host and path, matches no rule, and is
scored by the model as is. URLs are not truncated, and each row is classified independently,
including duplicates. Ties between rules of equal length go to the longer host, then to the block
rule. Input columns named like result columns are overwritten; all others are passed through.
"""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsieve.llm.url_model import UrlModel, with_boundary_markers, train_url_model
from rowsieve.operators.joins import checkpoint_with_size, join_lookup
from rowsieve.sources.tables import literal_table

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_RESULT_COLUMNS = ("host", "path", "rule", "verdict", "score", "reject_probability")


class UrlRule(NamedTuple):
    """Matches URLs on ``host`` or any of its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"


def create_rule_table(spark: SparkSession, rules: Iterable[UrlRule]) -> DataFrame:
    """Create a small rule table. Large ones can be read from any source with the same schema."""
    schema = "verdict string, host string, path string"
    return literal_table(spark, (rule._asdict() for rule in rules), schema)


def filter_urls(
    pages: DataFrame,
    rules: DataFrame,
    model: UrlModel | None = None,
    max_probability: float = 0.5,
) -> DataFrame:
    """Classify the ``url`` of each row as allowed or blocked.

    Adds ``host`` (lowercased), ``path``, ``rule`` (the host and path of the longest matching rule,
    or null), ``verdict``, and the model's ``score`` and ``reject_probability``.

    Args:
        pages: Input rows with a ``url`` column.
        rules: A table of any size with the fields of ``UrlRule``. Rules with a null are skipped.
        model: Scoring model. By default, one is trained on the URLs that match a rule.
        max_probability: URLs that match no rule are blocked above this ``reject_probability``.
    """
    with_rules = _with_matching_rule(
        pages.drop(*_RESULT_COLUMNS).select(F.struct("*").alias("page")), rules
    )
    url, verdict = F.col("page.url"), F.col("verdict")
    model = model or train_url_model(
        with_rules.select(url, (verdict == BLOCK).alias("rejected"))
    )
    prediction = F.when(F.col("reject_probability") > max_probability, BLOCK).otherwise(
        ALLOW
    )
    scored = model.with_score(with_rules, with_boundary_markers(url))
    return scored.withColumn("verdict", F.coalesce(verdict, prediction)).select(
        "page.*", *_RESULT_COLUMNS
    )


def _with_matching_rule(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Look up the rules once per distinct host, then select the best match for each path."""

    def extract_part(group: int) -> Column:
        return F.coalesce(
            F.regexp_extract("page.url", _HOST_AND_PATH_PATTERN, group), F.lit("")
        )

    pages = pages.withColumns(
        {"host": _lower_ascii(extract_part(1)), "path": extract_part(2)}
    )
    host_rules = _rules_per_host(
        pages.select("host").filter("host != ''").distinct(), rules
    )
    matching_rules = F.filter(
        "rules", lambda rule: F.startswith("path", rule["prefix"])
    )
    return (
        join_lookup(pages, checkpoint_with_size(host_rules), ["host"])
        .withColumn("best", F.array_max(matching_rules))
        .withColumn("rule", F.concat("best.domain", "best.prefix"))
        .select("page", "host", "path", "rule", "best.verdict")
    )


def _rules_per_host(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    rules = rules.select(_lower_ascii(F.col("host")), "path", "verdict")
    rules = checkpoint_with_size(rules.toDF("domain", "prefix", "verdict").dropna())
    max_labels = (
        rules.rows.select(F.max(F.size(F.split("domain", r"\.")))).first()[0] or 1
    )
    domains = F.expr(
        f"transform(sequence(1, {max_labels}), n -> substring_index(host, '.', -n))"
    )
    sort_keys = F.length(F.concat("domain", "prefix")), F.length("domain")
    candidates = hosts.withColumn("domain", F.explode(F.array_distinct(domains)))
    return (
        join_lookup(candidates, rules, ["domain"], "inner")
        .groupBy("host")
        .agg(
            F.collect_set(F.struct(*sort_keys, "verdict", "domain", "prefix")).alias(
                "rules"
            )
        )
    )


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())
