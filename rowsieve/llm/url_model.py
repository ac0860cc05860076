"""Classify URLs as accepted or rejected using two character-level language models.

One variable-order Markov model is trained on accepted URLs and one on rejected URLs. A URL's score
is its per-character log-likelihood ratio, which is calibrated to a probability by isotonic
regression on a holdout set.

The n-gram counts grow with the input, so they are stored in a DataFrame. Small models are
broadcast, and larger ones are applied with joins. Both strategies produce the same scores.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass, replace
from functools import cached_property, lru_cache
from itertools import pairwise
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowsieve.functions.columns import typed_literal
from rowsieve.llm.tasks import ship_library
from rowsieve.operators.joins import SizedDataFrame, checkpoint_with_size, join_lookup
from rowsieve.sources.scratch import checkpoint, checkpoint_observed
from rowsieve.sources.tables import literal_table

# Boundary markers let the model learn how URLs start and end.
_START, _END = "\x02", "\x03"
_ALPHABET_SIZE = 96
_HOLDOUT_MODULUS = 5
_SCORE_DECIMALS = 2
_COUNTS_SCHEMA = "rejected boolean, gram string, count long"


class MarkovModel:
    """Variable-order character Markov model with Witten-Bell smoothing."""

    def __init__(self, counts: Mapping[str, int]) -> None:
        """Build from frequent n-gram ``counts``; the empty key holds the total character count."""
        self._counts = counts
        self._n_followers = Counter()
        self._n_followed = Counter()
        for gram, count in counts.items():
            if gram and not gram.endswith(_START):
                self._n_followers[gram[:-1]] += 1
                self._n_followed[gram[:-1]] += count

    def probability(self, gram: str) -> float:
        """Return the probability of the last character given the preceding characters."""
        probability = 1 / _ALPHABET_SIZE
        for start in reversed(range(len(gram))):
            context = gram[start:-1]
            context_count = self._counts.get(context)
            n_followers = self._n_followers[context]
            if not context_count or not n_followers:
                break
            # Pruned continuations contribute their counts to the lower-order model's weight.
            backoff_weight = n_followers + context_count - self._n_followed[context]
            gram_count = self._counts.get(gram[start:], 0)
            probability = (gram_count + backoff_weight * probability) / (
                context_count + n_followers
            )
        return probability


class Calibration(NamedTuple):
    """Increasing step function from score to probability, with breakpoints at ``bounds``."""

    bounds: tuple[float, ...] = ()
    probabilities: tuple[float, ...] = (0.5,)

    def of(self, score: Column) -> Column:
        """Return the holdout rejection rate of the bin that contains ``score``."""
        exceeded = F.filter(
            typed_literal(list(self.bounds), "array<double>"),
            lambda bound: score > bound,
        )
        return typed_literal(list(self.probabilities), "array<double>")[
            F.size(exceeded)
        ]


class _IsotonicBlock(NamedTuple):
    lowest: float
    highest: float
    n_rejected: int
    n_urls: int


@dataclass(frozen=True)
class _LoadedModels:
    """In-memory language models for accepted and rejected URLs."""

    order: int
    accepted: MarkovModel
    rejected: MarkovModel

    def scorer(self) -> Callable[[str], float]:
        """Return a scorer for URLs with boundary markers. Positive scores favor rejection."""

        @lru_cache(maxsize=200_000)
        def log_ratio(gram: str) -> float:
            return math.log(
                self.rejected.probability(gram) / self.accepted.probability(gram)
            )

        def score_url(url: str) -> float:
            grams = (url[max(i - self.order, 0) : i + 1] for i in range(1, len(url)))
            return sum(map(log_ratio, grams)) / (len(url) - 1)

        return score_url


@dataclass(frozen=True)
class UrlModel:
    """URL classifier combining both language models with a score calibration.

    ``counts`` holds the ``count`` of each ``gram`` per class label (``rejected``).
    """

    order: int
    counts: SizedDataFrame
    calibration: Calibration = Calibration()

    @cached_property
    def accepted(self) -> MarkovModel:
        """The model of accepted URLs, collected to the driver."""
        return self._load(~F.col("rejected"))

    @cached_property
    def rejected(self) -> MarkovModel:
        """The model of rejected URLs, collected to the driver."""
        return self._load(F.col("rejected"))

    def with_score(self, df: DataFrame, marked_url: Column) -> DataFrame:
        """Add ``score`` and calibrated ``reject_probability`` for URLs with boundary markers."""
        score_fn = (
            self._score_in_memory if self.counts.is_small else self._score_by_joins
        )
        probability = self.calibration.of(F.col("score"))
        return score_fn(df, marked_url).withColumn("reject_probability", probability)

    def _load(self, class_filter: Column) -> MarkovModel:
        counts = self.counts.rows.filter(class_filter).select("gram", "count")
        return MarkovModel(dict(counts.collect()))

    def _score_in_memory(self, df: DataFrame, marked_url: Column) -> DataFrame:
        ship_library(df.sparkSession)
        models = _LoadedModels(self.order, self.accepted, self.rejected)
        broadcast_models = df.sparkSession.sparkContext.broadcast(models)

        @F.arrow_udf("double")
        def score_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            score_url = broadcast_models.value.scorer()
            return (
                pa.array(map(score_url, urls.to_pylist()), pa.float64())
                for urls in batches
            )

        return df.withColumn("score", score_udf(marked_url))

    def _score_by_joins(self, df: DataFrame, marked_url: Column) -> DataFrame:
        df = df.withColumn("_url", marked_url).drop("score")
        size_sql = f"least(at, {self.order + 1})"
        # Key by digest to avoid shuffling the full URL once per character.
        digest = F.unhex(F.sha2("_url", 256))
        grams = (
            checkpoint(df.select("_url").distinct())
            .select(digest.alias("_digest"), F.col("_url").cast("binary").alias("url"))
            .selectExpr("*", "explode(sequence(2, length(url))) AS at")
            .selectExpr(
                "_digest",
                f"string(substr(url, at - {size_sql} + 1, {size_sql})) AS gram",
            )
        )
        ratios = checkpoint_with_size(
            _log_ratios(grams.select("gram").distinct(), self.counts.rows)
        )
        # Sum as decimals so the result does not depend on row order.
        total = F.sum(F.col("log_ratio").cast("decimal(28, 20)")).cast("double")
        scores = (
            join_lookup(grams, ratios, ["gram"], "inner")
            .groupBy("_digest")
            .agg((total / F.count("*")).alias("score"))
        )
        df = df.withColumn("_digest", digest).drop("_url")
        return join_lookup(df, checkpoint_with_size(scores), ["_digest"]).drop(
            "_digest"
        )


def with_boundary_markers(url: Column) -> Column:
    """Normalize a URL to lowercase ASCII and add boundary markers. Null is treated as empty."""
    normalized = F.regexp_replace(F.lower(F.coalesce(url, F.lit(""))), "[^ -~]", "~")
    return F.concat(F.lit(_START), normalized, F.lit(_END))


def train_url_model(
    labeled_df: DataFrame, order: int = 4, min_count: int = 5
) -> UrlModel:
    """Train on ``url`` and a boolean ``rejected`` label, skipping rows where either is null.

    Examples are deduplicated, and 20% of the URLs are held out for calibration. If either class
    has no training examples, the model predicts 0.5 for every URL.

    Args:
        labeled_df: Labeled examples.
        order: Maximum context length, in characters.
        min_count: Minimum n-gram count. Rarer n-grams are pruned to avoid overfitting.
    """
    urls = labeled_df.dropna(subset=["url", "rejected"])
    urls = urls.select(
        with_boundary_markers(F.col("url")).alias("url"), "rejected"
    ).distinct()
    is_holdout = F.pmod(F.xxhash64("url"), F.lit(_HOLDOUT_MODULUS)) == 0
    rejected = F.col("rejected")
    n_train_chars = F.when(~is_holdout, F.length("url") - 1)
    urls, char_counts = checkpoint_observed(
        urls,
        accepted=F.sum(F.when(~rejected, n_train_chars)),
        rejected=F.sum(F.when(rejected, n_train_chars)),
    )
    spark = labeled_df.sparkSession
    if not char_counts.get("accepted") or not char_counts.get("rejected"):
        return UrlModel(
            order, SizedDataFrame(literal_table(spark, [], _COUNTS_SCHEMA), 0, 0)
        )

    totals = [
        {"rejected": label == "rejected", "gram": "", "count": count}
        for label, count in char_counts.items()
    ]
    frequent_grams = _count_ngrams(urls.filter(~is_holdout), order).filter(
        F.col("count") >= min_count
    )
    counts = frequent_grams.unionByName(literal_table(spark, totals, _COUNTS_SCHEMA))
    model = UrlModel(order, checkpoint_with_size(counts))

    # Scores are bounded, so rounding limits the number of rows collected to the driver.
    score_counts = (
        model.with_score(urls.filter(is_holdout), F.col("url"))
        .groupBy(F.round("score", _SCORE_DECIMALS))
        .agg(F.count_if(rejected), F.count("*"))
    )
    return replace(model, calibration=_calibrate(score_counts.collect()))


def _count_ngrams(urls: DataFrame, order: int) -> DataFrame:
    """Count the longest n-gram at each position, then roll the counts up to its prefixes."""
    # Normalized URLs are ASCII, so slice them as bytes to avoid scanning to each offset.
    longest_grams = (
        urls.selectExpr(
            "rejected", "binary(url) AS url", "explode(sequence(1, length(url))) AS at"
        )
        .groupBy("rejected", F.expr(f"string(substr(url, at, {order + 1})) AS gram"))
        .count()
    )
    return (
        longest_grams.selectExpr("*", "explode(sequence(1, length(gram))) AS size")
        .groupBy("rejected", F.expr("left(gram, size) AS gram"))
        .agg(F.sum("count").alias("count"))
    )


def _log_ratios(grams: DataFrame, counts: DataFrame) -> DataFrame:
    """Compute the rejected/accepted ``log_ratio`` of ``MarkovModel.probability`` per ``gram``."""
    gram, count = F.col("gram"), F.col("count")
    continuations = counts.filter((gram != "") & ~gram.endswith(_START)).select(
        "rejected",
        F.left(gram, F.length(gram) - 1).alias("gram"),
        count.alias("followed"),
    )

    def aggregate_counts(class_filter: Column) -> Column:
        continuation_count = F.when(class_filter, F.col("followed"))
        return F.struct(
            F.zeroifnull(F.sum(F.when(class_filter, count))).alias("n_seen"),
            F.count(continuation_count).alias("n_followers"),
            F.sum(continuation_count).alias("n_followed"),
        )

    gram_stats = checkpoint_with_size(
        counts.unionByName(continuations, allowMissingColumns=True)
        .groupBy(gram.alias("part"))
        .agg(
            aggregate_counts(~F.col("rejected")).alias("accepted"),
            aggregate_counts(F.col("rejected")).alias("rejected"),
        )
    )
    suffixes = F.transform(
        F.sequence(F.lit(1), F.length(gram)), lambda size: F.right(gram, size)
    )

    def get_context(suffix: Column) -> Column:
        return F.left(suffix, F.length(suffix) - 1)

    def probability(label: str) -> Column:
        def interpolate(backoff_prob: Column, suffix: Column) -> Column:
            context = F.try_element_at("parts", get_context(suffix))[label]
            gram_count = F.zeroifnull(
                F.try_element_at("parts", suffix)[label]["n_seen"]
            )
            context_count = context["n_seen"]
            n_followers = context["n_followers"]
            backoff_weight = n_followers + context_count - context["n_followed"]
            smoothed = (gram_count + backoff_weight * backoff_prob) / (
                context_count + n_followers
            )
            return F.when((context_count > 0) & (n_followers > 0), smoothed).otherwise(
                backoff_prob
            )

        return F.aggregate(suffixes, F.lit(1 / _ALPHABET_SIZE), interpolate)

    parts = F.explode(F.array_union(suffixes, F.transform(suffixes, get_context)))
    entry = F.struct("part", F.struct("accepted", "rejected"))
    return (
        join_lookup(grams.withColumn("part", parts), gram_stats, ["part"])
        .groupBy("gram")
        .agg(F.map_from_entries(F.collect_list(entry)).alias("parts"))
        .select(
            "gram",
            F.log(probability("rejected") / probability("accepted")).alias("log_ratio"),
        )
    )


def _calibrate(score_counts: Iterable[tuple[float, int, int]]) -> Calibration:
    """Fit isotonic regression to ``(score, n_rejected, n_urls)`` by pooling adjacent violators."""
    blocks: list[_IsotonicBlock] = []
    for score, n_rejected, n_urls in sorted(score_counts):
        block = _IsotonicBlock(score, score, n_rejected, n_urls)
        while (
            blocks
            and blocks[-1].n_rejected * block.n_urls
            >= block.n_rejected * blocks[-1].n_urls
        ):
            min_score, _, prev_rejected, prev_urls = blocks.pop()
            block = _IsotonicBlock(
                min_score,
                score,
                block.n_rejected + prev_rejected,
                block.n_urls + prev_urls,
            )
        blocks.append(block)
    if not blocks:
        return Calibration()
    bounds = tuple(
        (lower.highest + upper.lowest) / 2 for lower, upper in pairwise(blocks)
    )
    return Calibration(
        bounds, tuple(block.n_rejected / block.n_urls for block in blocks)
    )
