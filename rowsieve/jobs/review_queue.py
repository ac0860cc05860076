"""Prioritize the review queue by predicting rejection of quarantined contracts from past reviews."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowsieve.feeds import contract_cleaning_exprs, build_contract_rules
from rowsieve.functions.columns import alias_columns
from rowsieve.functions.dates import ISO_DATE, parse_strict_date
from rowsieve.functions.text import is_blank
from rowsieve.operators.joins import join_lookup
from rowsieve.operators.scoring import fit_categorical_model
from rowsieve.sources.scratch import checkpoint
from rowsieve.sources.tables import LINEAGE_COLUMNS

# Inclusive upper bounds of the buckets for days since a contract expired.
_DAYS_EXPIRED_BUCKETS = (0, 30, 60, 90, 180, 365)
_SENDER_BUCKETS = 256


def score_quarantine(
    df: DataFrame, reviews: DataFrame, file_registry: DataFrame, as_of: date
) -> DataFrame:
    """Train on ``reviews`` and predict a ``reject_score`` for each contract row that is not valid.

    The features encode the type and severity of each field's error, and the row's sender.
    """
    quarantine_df = df.filter(build_contract_rules(as_of).not_valid()).distinct()
    features = _build_features(as_of)
    with_sender_df = join_lookup(
        quarantine_df, file_registry.select("file_id", "sender"), ["file_id"]
    )
    features_df = checkpoint(
        with_sender_df.select(*LINEAGE_COLUMNS, *alias_columns(features))
    )

    labels_df = reviews.groupBy(
        *LINEAGE_COLUMNS, (F.col("decision") == "reject").alias("rejected")
    ).count()
    training_df = features_df.join(labels_df, list(LINEAGE_COLUMNS))
    model = fit_categorical_model(
        training_df, list(features), label="rejected", weight="count"
    )
    return features_df.select(*LINEAGE_COLUMNS, model.chance().alias("reject_score"))


def _build_features(as_of: date) -> dict[str, Column]:
    return {
        "name_trait": _name_feature(F.col("empname")),
        "date_trait": _date_feature(F.col("contractexpdate"), as_of),
        "number_trait": _number_feature(F.col("empno")),
        "unit_trait": _unit_feature(F.col("id"), F.col("code")),
        "sender_trait": F.pmod(F.xxhash64("sender"), F.lit(_SENDER_BUCKETS)).cast(
            "string"
        ),
    }


def _name_feature(name: Column) -> Column:
    return (
        F.when(name.isNull(), "missing")
        .when(is_blank(name), "blank")
        .when(name != F.trim(name), "padded")
        .when(~name.contains(" "), "one word")
        .otherwise("plain")
    )


def _date_feature(date_str: Column, as_of: date) -> Column:
    days_expired = F.datediff(F.lit(as_of), parse_strict_date(date_str))
    expiry_bucket = sum(
        (days_expired > upper_bound).cast("int")
        for upper_bound in _DAYS_EXPIRED_BUCKETS
    )
    return (
        F.when(date_str.isNull(), "missing")
        .when(days_expired.isNotNull(), expiry_bucket.cast("string"))
        .when(date_str.rlike(ISO_DATE), "impossible")
        .when(
            parse_strict_date(contract_cleaning_exprs()["contractexpdate"]).isNotNull(),
            "other layout",
        )
        .otherwise("unreadable")
    )


def _number_feature(number: Column) -> Column:
    return (
        F.when(number.isNull(), "missing")
        .when(F.length(number) < 6, "short")
        .when(number.rlike("[^0-9]"), "not digits")
        .when(number.startswith("0"), "zero-led")
        .when(F.length(number) > 8, "long")
        .otherwise("plain")
    )


def _unit_feature(unit: Column, code: Column) -> Column:
    cleaning_exprs = contract_cleaning_exprs()
    return (
        F.when(unit.isNull() & code.isNull(), "both missing")
        .when(unit.isNull() | code.isNull(), "one missing")
        .when((unit == code) & (F.length(unit) == 3), "plain")
        .when(unit == code, "wrong length")
        .when(cleaning_exprs["id"] == cleaning_exprs["code"], "case or padding")
        .otherwise("different")
    )
