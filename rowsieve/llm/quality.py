"""Document quality filtering based on distance from per-language reference profiles.

Two histograms of each document, one of character classes and one of common words, are compared
with the profile for its language by Jensen-Shannon distance. Symbol noise, all-caps text and
keyword lists each skew at least one of them. Only Spark built-in functions are used.

Words are delimited by ASCII whitespace.

Edge cases: null text is treated as empty and fails the base rules. Text is never truncated, and
each row is evaluated independently, even if it is a duplicate or has no ``doc_id``. If ``lang`` is
null or has no profile, the document is compared with the global character class distribution and
the common word check is skipped. Distance thresholds are inclusive. Other columns are ignored.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowsieve.functions.columns import (
    compute_once,
    typed_literal,
    alias_columns,
    sql_array,
)
from rowsieve.llm.documents import wrap_documents
from rowsieve.operators.joins import SizedDataFrame, checkpoint_with_size, join_lookup
from rowsieve.sources.scratch import checkpoint

CHARACTER_CLASSES = ("space", "letter", "capital", "number", "stop", "mark", "symbol")
N_COMMON_WORDS = 20
REPEAT_WINDOW = 5

# Function words are short, whereas frequent long words are topic-specific.
_MAX_COMMON_WORD_CHARS = 6
# Words in longer documents are downweighted. Weights are integers so that sums are exact.
_FULL_WEIGHT_WORDS = 300
_FULL_WEIGHT = 10_000
# Guiraud's index, distinct words / sqrt(total words), is well above this for any prose.
_MIN_VARIETY = 2.5

_LETTERS_AND_SPACES = r"[\sa-z\p{Ll}\p{Lm}\p{Lo}\p{M}]+"
_RARER_CLASSES = {
    "capital": r"[\p{Lu}\p{Lt}]",
    "digit": r"\p{N}",
    "stop": r"[.,、。，،।]",
    "mark": r"""[!?:;'"()¡¿\p{Pd}\p{Pi}\p{Pf}]""",
}
_SYMBOLS = "[#*$%&|<>]"
_BASE_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds a document must meet to pass the quality filter.

    The distance thresholds apply as given to very long documents. For shorter ones they are
    relaxed to allow for sampling noise.

    Attributes:
        min_words: Base rule: minimum word count.
        max_repeat_percent: Base rule: maximum percentage of words in repeated n-grams.
        max_char_distance: Maximum distance for the character class distribution.
        max_word_distance: Maximum distance for the common word distribution.
        min_chars_to_compare: Shorter texts skip the character class check as it is unreliable.
        min_words_to_compare: Shorter texts skip the common word check as it is unreliable.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    max_char_distance: float = 0.17
    max_word_distance: float = 0.27
    min_chars_to_compare: int = 50
    min_words_to_compare: int = 30


@dataclass(frozen=True)
class ReferenceProfiles:
    """Character class and common word distributions of typical text.

    Attributes:
        languages: One row per ``lang`` with ``char_shares`` (character class proportions),
            ``common_words``, and ``word_shares`` (their proportions, then that of all other words).
        char_shares: Character class proportions across all languages.
    """

    languages: SizedDataFrame
    char_shares: list[float] | None


def fit_references(docs: DataFrame, min_words: int = 2_000) -> ReferenceProfiles:
    """Fit reference profiles on all of ``docs``, which may be a trusted set or the corpus itself.

    The fit is robust to low-quality input: class proportions are medians, each document's weight is
    capped at a few hundred words, and highly repetitive documents get no weight. A language needs a
    weighted word count of ``min_words`` to get a profile. Frequency ties break lexicographically.
    """
    texts = docs.select(F.col("lang").cast("string"), "text").filter("text != ''")
    class_counts = _with_class_counts(_with_words(texts))
    # Rounding limits the exact median to about a thousand distinct values at any corpus size.
    medians = [
        F.median(F.round(F.col("class_counts")[index] / F.col("n_classed"), 3))
        for index in range(len(CHARACTER_CLASSES))
    ]
    char_profiles = checkpoint(
        class_counts.rollup("lang").agg(
            F.array(*medians).alias("char_shares"), F.grouping("lang").alias("is_total")
        )
    )
    total_rows = char_profiles.filter("is_total = 1").select("char_shares").collect()
    languages = _find_common_words(texts, min_words).join(
        char_profiles.drop("is_total"), "lang"
    )
    return ReferenceProfiles(
        checkpoint_with_size(languages),
        total_rows[0].char_shares if total_rows else None,
    )


def evaluate_quality(
    docs: DataFrame,
    references: ReferenceProfiles | None = None,
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Compute quality metrics and a pass flag per row. References are fitted on ``docs`` if omitted.

    Returns ``doc_id``; ``n_words``; ``word_chars`` (code points in words); ``n_symbols``
    (characters in ``#*$%&|<>``); ``n_dup_lines`` (non-blank lines that duplicate an earlier line);
    ``n_repeat_words`` (words covered by repeated 5-grams); ``base_failed``; ``kept``; and
    ``char_distance`` and ``word_distance``, which are null when their check is skipped.
    """
    return _compute_quality_metrics(docs, references, thresholds).drop("doc")


def drop_low_quality(
    docs: DataFrame,
    references: ReferenceProfiles | None = None,
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return the documents that pass ``evaluate_quality``, with all their original columns."""
    return (
        _compute_quality_metrics(docs, references, thresholds)
        .filter("kept")
        .select("doc.*")
    )


def jensen_shannon_distance(distribution: Column, reference: Column) -> Column:
    """Return the distance between two probability arrays: 0 if equal, 1 if disjoint."""

    def kl_term(p: Column, q: Column) -> Column:
        return F.when(p > 0, p * F.log2(2 * p / (p + q))).otherwise(0.0)

    terms = F.zip_with(
        distribution, reference, lambda p, q: kl_term(p, q) + kl_term(q, p)
    )
    return F.sqrt(
        F.abs(F.aggregate(terms, F.lit(0.0), lambda acc, term: acc + term) / 2)
    )


def _compute_quality_metrics(
    docs: DataFrame, references: ReferenceProfiles | None, thresholds: QualityThresholds
) -> DataFrame:
    references = references or fit_references(docs)
    texts = wrap_documents(docs).withColumn("lang", F.col("doc.lang").cast("string"))
    rows = join_lookup(texts, references.languages, ["lang"])
    rows = _with_words(rows.withColumn("text", F.coalesce("doc.text", F.lit(""))))
    rows = _with_word_and_line_counts(_with_repeats(_with_class_counts(rows)))

    n_chars = F.col("n_classed")
    n_words = F.col("n_words")
    char_shares = F.coalesce(
        "char_shares", typed_literal(references.char_shares, "array<double>")
    )
    rows = _with_columns_computed_once(
        rows,
        base_failed=(n_words < thresholds.min_words)
        | (100 * F.col("n_repeat_words") > thresholds.max_repeat_percent * n_words),
        char_distance=_distance_to_reference(
            "class_counts", n_chars, char_shares, thresholds.min_chars_to_compare
        ),
        word_distance=_distance_to_reference(
            "word_counts",
            n_words,
            F.col("word_shares"),
            thresholds.min_words_to_compare,
        ),
    )
    passes_checks = (
        ~F.col("base_failed")
        & _is_within_threshold(
            "char_distance",
            thresholds.max_char_distance,
            len(CHARACTER_CLASSES),
            n_chars,
        )
        & _is_within_threshold(
            "word_distance", thresholds.max_word_distance, N_COMMON_WORDS + 1, n_words
        )
    )
    return _with_columns_computed_once(rows, kept=passes_checks).select(
        "doc_id",
        *(F.col(name).cast("long") for name in _BASE_COUNTS),
        *("base_failed", "kept", "char_distance", "word_distance", "doc"),
    )


def _distance_to_reference(
    counts_col: str, total: Column, reference: Column, min_total: int
) -> Column:
    distribution = F.transform(counts_col, lambda count: count / total)
    return F.when(
        total >= max(min_total, 1), jensen_shannon_distance(distribution, reference)
    )


def _is_within_threshold(
    distance_col: str, threshold: float, n_bins: int, sample_size: Column
) -> Column:
    """Check whether the distance is within the threshold, allowing for sampling noise.

    For a sample drawn from the reference, the squared distance times ``8 n ln 2`` is approximately
    chi-squared distributed. The tolerance is its mean plus three standard deviations.
    """
    chi_squared = n_bins - 1 + 3 * math.sqrt(2 * (n_bins - 1))
    tolerance = F.try_divide(F.lit(chi_squared / (8 * math.log(2))), sample_size)
    return F.coalesce(F.col(distance_col) ** 2 <= threshold**2 + tolerance, F.lit(True))


def _find_common_words(texts: DataFrame, min_words: int) -> DataFrame:
    """Return each language's common words, null-padded to a fixed length, and their proportions."""
    word = F.col("word")
    n_words = F.size("words")
    is_lexically_diverse = F.size(F.array_distinct("words")) >= _MIN_VARIETY * F.sqrt(
        n_words
    )
    weight = F.ceil(_FULL_WEIGHT / F.greatest(n_words / _FULL_WEIGHT_WORDS, F.lit(1)))
    tokenized = _with_columns_computed_once(
        texts.dropna(), words=F.array_remove(_split_on_whitespace(), "")
    )
    counts = checkpoint(
        _with_columns_computed_once(
            tokenized.filter(is_lexically_diverse), weight=weight
        )
        .select("lang", "weight", F.explode("words").alias("word"))
        .groupBy(
            "lang", F.when(F.length(word) <= _MAX_COMMON_WORD_CHARS, word).alias("word")
        )
        .agg(F.sum("weight").alias("count"))
    )
    totals = counts.groupBy("lang").agg(F.sum("count").alias("total"))
    rank = F.row_number().over(
        Window.partitionBy("lang").orderBy(F.desc("count"), word)
    )
    top_words = (
        counts.filter(word.rlike(r"^[\p{L}\p{M}]+$"))
        .withColumn("rank", rank)
        .filter(F.col("rank") <= N_COMMON_WORDS)
        .groupBy("lang")
        .agg(
            F.sort_array(F.collect_list(F.struct("rank", word, "count"))).alias("top"),
            F.sum("count").alias("n_common"),
        )
    )
    ranks = f"sequence(0, {N_COMMON_WORDS - 1})"
    shares = f"transform({ranks}, rank -> coalesce(get(top, rank).count, 0) / total)"
    return top_words.join(
        totals.filter(F.col("total") >= min_words * _FULL_WEIGHT), "lang"
    ).selectExpr(
        "lang",
        f"transform({ranks}, rank -> get(top, rank).word) AS common_words",
        f"array_append({shares}, 1 - n_common / total) AS word_shares",
    )


def _with_columns_computed_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are computed once per row, however often they are referenced downstream."""
    return rows.select(
        "*",
        *alias_columns({name: compute_once(expr) for name, expr in columns.items()}),
    )


def _split_on_whitespace() -> Column:
    """Split ``text`` on each whitespace character. A single literal delimiter is by far fastest."""
    return F.split(F.regexp_replace("text", r"[\t-\r]", " "), " ")


def _with_words(rows: DataFrame) -> DataFrame:
    rows = _with_columns_computed_once(
        rows, parts=_split_on_whitespace(), n_chars=F.length("text")
    )
    rows = rows.withColumn("word_chars", F.col("n_chars") - F.size("parts") + 1)
    hashes = F.transform(F.array_remove("parts", ""), lambda word: F.xxhash64(word))
    return _with_columns_computed_once(rows, words=hashes).withColumn(
        "n_words", F.size("words").cast("long")
    )


def _with_class_counts(rows: DataFrame) -> DataFrame:
    """Count character classes. Strip non-capital letters and whitespace once, then scan the rest."""
    rows = _with_columns_computed_once(
        rows, rare=F.regexp_replace("text", _LETTERS_AND_SPACES, "")
    )
    n_rare = F.length("rare")

    def count_chars(pattern: str) -> Column:
        return n_rare - F.length(F.regexp_replace("rare", f"{pattern}+", ""))

    counts = {name: count_chars(pattern) for name, pattern in _RARER_CLASSES.items()}
    rows = _with_columns_computed_once(
        rows, n_symbols=count_chars(_SYMBOLS), **counts
    ).withColumns(
        {
            "space": F.col("n_chars") - F.col("word_chars"),
            "letter": F.col("word_chars") - n_rare,
            # Count digit runs so that a phone or account number counts once, not once per digit.
            "number": F.regexp_count("rare", F.lit(r"\p{N}+")),
            "symbol": n_rare - sum(map(F.col, _RARER_CLASSES)),
        }
    )
    n_classed = sum(map(F.col, CHARACTER_CLASSES))
    return _with_columns_computed_once(
        rows, class_counts=F.array(*CHARACTER_CLASSES), n_classed=n_classed
    )


def _with_word_and_line_counts(rows: DataFrame) -> DataFrame:
    count_exprs = [
        f"n_words - size(array_remove(words, xxhash64(common_words[{rank}])))"
        for rank in range(N_COMMON_WORDS)
    ]
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(r"\S"))
    # The lambda in this check prevents whole-stage codegen, so the counting loops are compiled
    # separately. Fused with the rest of the stage, the method would be too large for the JVM to compile.
    has_reference = F.exists("common_words", lambda word: word.isNotNull())
    common_counts = F.when(has_reference, sql_array(count_exprs, "bigint"))
    rows = _with_columns_computed_once(rows, common_counts=common_counts, lines=lines)
    n_other = F.aggregate(
        "common_counts", F.col("n_words"), lambda acc, count: acc - count
    )
    return _with_columns_computed_once(
        rows,
        word_counts=F.array_append("common_counts", n_other),
        n_dup_lines=F.size("lines") - F.size(F.array_distinct("lines")),
    )


def _with_repeats(rows: DataFrame) -> DataFrame:
    """Add ``n_repeat_words``. A text's n-grams are sorted only if they contain duplicates."""
    n_ngrams = f"greatest(size(words) - {REPEAT_WINDOW - 1}, 0)"
    next_words = ", ".join(
        f"words[at + {offset}]" for offset in range(1, REPEAT_WINDOW)
    )
    ngram_hashes = f"transform(slice(words, 1, {n_ngrams}), (word, at) -> xxhash64(word, {next_words}))"
    sorted_ngrams = """if(size(array_distinct(windows)) < size(windows),
        sort_array(transform(windows, (content, at) -> struct(content, at))), array())"""
    repeat_offsets = """sort_array(filter(by_content, (each, rank) -> each.content IN
        (get(by_content, rank - 1).content, get(by_content, rank + 1).content)).at)"""
    n_repeat_words = f"""aggregate(
        transform(repeated, (at, rank) -> least(get(repeated, rank + 1) - at, {REPEAT_WINDOW})),
        0L, (total, n_new) -> total + n_new)"""

    rows = _with_columns_computed_once(rows, windows=F.expr(ngram_hashes))
    rows = _with_columns_computed_once(rows, by_content=F.expr(sorted_ngrams))
    rows = _with_columns_computed_once(rows, repeated=F.expr(repeat_offsets))
    return _with_columns_computed_once(rows, n_repeat_words=F.expr(n_repeat_words))
