"""Detect licences by sentence matching (German, Manabe and Inoue, 2010).

Text is split into sentences, each of which is normalised and mapped to the IDs of the licence
patterns it matches. Ordered rules then match sequences of IDs. Detection therefore ignores line
wrapping, comment markers, case and punctuation, but is sensitive to missing or added clauses.

Edge cases: null and empty texts have no licence. Texts are scanned in full. Rows are processed
independently, including duplicates and rows with a null ``doc_id``. If two rules match the same
sentence, the earlier rule takes precedence. Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowsieve.functions.columns import compute_once
from rowsieve.llm import license_rules
from rowsieve.llm.documents import wrap_documents
from rowsieve.llm.license_rules import LicenseRule

UNLICENSED = "none"

# Licence text is wrapped arbitrarily, so only a full stop or a blank line ends a sentence.
_SENTENCE_END = r"\.(?<!\bv\.)[\"')]?\s|\n[ \t\r#*/;-]*+\n"
_PUNCTUATION = r"[^a-z0-9.+]|\.(?!\d)|(?<!\d)\."
_OTHER = "other"
_UNRECOGNISED = "unrecognised"


def scan_licenses(
    docs: DataFrame, rules: Sequence[LicenseRule] = license_rules.RULES
) -> DataFrame:
    """Return each row's ``doc_id``, ``licenses``, strictest ``terms`` and ``sentence_ids``.

    Licences use SPDX identifiers where the text specifies the version. A grant that matches no
    rule is ``Unknown``, and a rights reservation not followed by a licence is
    ``All-Rights-Reserved``. ``terms`` is a key of ``license_rules.TERMS`` or ``none``.
    ``sentence_ids`` lists the matched sentences in order.
    """
    return _with_license_columns(docs, rules).drop("doc")


def keep_licensed(
    docs: DataFrame, allowed_terms: Collection[str] = ("permissive", UNLICENSED)
) -> DataFrame:
    """Keep documents whose strictest terms are in ``allowed_terms``, preserving all columns."""
    return (
        _with_license_columns(docs, license_rules.RULES)
        .filter(F.col("terms").isin(*allowed_terms))
        .select("doc.*")
    )


def _with_license_columns(docs: DataFrame, rules: Sequence[LicenseRule]) -> DataFrame:
    segments = F.when(
        _has_license_keyword(F.col("lowered")), F.split("lowered", _SENTENCE_END)
    )
    # Drop list numbers and separator lines so they do not break up consecutive clauses.
    sentences = F.filter(segments, lambda sentence: sentence.rlike(r"\p{L}{2}"))
    normalised = F.transform(
        sentences, lambda s: F.when(_has_license_keyword(s), _normalise_sentence(s))
    )
    id_sequence = F.array_join(F.transform(normalised, _match_sentence_ids), " ")
    sentence_ids = F.array_remove(F.split("trail", " "), _OTHER)
    return (
        wrap_documents(docs)
        .withColumn("lowered", compute_once(F.lower("doc.text")))
        .withColumn("trail", compute_once(id_sequence))
        .withColumn(
            "licenses", compute_once(F.coalesce(_apply_license_rules(rules), F.array()))
        )
        .select(
            "doc_id",
            "licenses",
            _strictest_terms().alias("terms"),
            F.coalesce(sentence_ids, F.array()).alias("sentence_ids"),
            "doc",
        )
    )


def _has_license_keyword(text: Column) -> Column:
    return reduce(or_, map(text.contains, license_rules.LICENSE_KEYWORDS))


def _normalise_sentence(sentence: Column) -> Column:
    sentence = F.regexp_replace(
        F.regexp_replace(sentence, _PUNCTUATION, " "), "  +", " "
    )
    for pattern, replacement in (
        *license_rules.NORMALISATIONS,
        (license_rules.NEGATION, ""),
    ):
        sentence = F.regexp_replace(sentence, pattern, replacement)
    return F.trim(sentence)


def _match_sentence_ids(sentence: Column) -> Column:
    """Return space-separated IDs for a normalised sentence, with captured values after a colon."""

    def match_pattern(id_template: str, pattern: str) -> Column:
        base_id, colon, suffix_template = id_template.partition(":")
        suffix = F.regexp_replace(
            F.regexp_extract(sentence, pattern, 0), pattern, suffix_template
        )
        full_id = F.concat(
            F.lit(base_id + colon), F.upper(F.translate(suffix, " ", "-"))
        )
        return F.when(
            sentence.rlike(pattern), full_id if suffix_template else F.lit(base_id)
        )

    matched_ids = F.concat_ws(
        " ", *(match_pattern(*item) for item in license_rules.SENTENCE_PATTERNS.items())
    )
    fallback_id = F.when(
        sentence.rlike(license_rules.UNRECOGNISED), _UNRECOGNISED
    ).otherwise(_OTHER)
    return F.regexp_replace(matched_ids, F.lit("^$"), fallback_id)


def _apply_license_rules(rules: Sequence[LicenseRule]) -> Column:
    """Replace rule matches in ``trail`` with ``<licence>`` and return the sorted distinct names."""
    id_sequence = F.concat(F.lit(" "), "trail", F.lit(" "))
    separator = f" (?:{_OTHER} )?"
    for name, sentence_ids in rules:
        id_sequence = F.regexp_replace(
            id_sequence, f"(?<= ){separator.join(sentence_ids)}(?= )", f"<{name}>"
        )
    # Licence texts often start with "all rights reserved", which the following grant overrides.
    id_sequence = F.regexp_replace(
        id_sequence, f"rights-reserved(?!{separator}<)", "<All-Rights-Reserved>"
    )
    id_sequence = F.regexp_replace(
        id_sequence, rf"(?<= )(?:{_UNRECOGNISED}|\S+-grant)(?= )", "<Unknown>"
    )
    return F.sort_array(
        F.array_distinct(F.regexp_extract_all(id_sequence, F.lit("<([^>]+)>")))
    )


def _strictest_terms() -> Column:
    def has_matching_license(pattern: str) -> Column:
        return F.exists("licenses", lambda name: name.rlike(pattern))

    matched_terms = [
        F.when(has_matching_license(pattern), terms)
        for terms, pattern in license_rules.TERMS.items()
    ]
    return F.coalesce(*matched_terms, F.lit(UNLICENSED))
