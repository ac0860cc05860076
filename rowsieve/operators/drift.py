"""Month-over-month drift in column distributions."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowsieve.functions.columns import stack
from rowsieve.operators.joins import checkpoint_with_size, join_lookup
from rowsieve.sources.scratch import checkpoint


def monthly_drift(
    df: DataFrame,
    by: str,
    month: str,
    categories: Mapping[str, Column],
    dates: Mapping[str, Column],
) -> DataFrame:
    """Measure drift per group between consecutive calendar months that both have values.

    Returns the two grouping columns, ``column_name``, ``n_values``, ``n_previous`` and a
    ``distance`` from 0 to 1, computed without binning or sampling.

    Args:
        df: Input DataFrame.
        by: Grouping column. Nulls form their own group.
        month: Column holding the first day of each row's month.
        categories: Categorical columns by name; null counts as a category. Compared by total
            variation distance: half the sum of absolute differences in relative frequency.
        dates: Date columns by name; nulls are ignored. Compared by the Kolmogorov-Smirnov
            statistic: the maximum absolute difference between the empirical CDFs.
    """
    null_string = F.lit(None).cast("string")
    null_date = F.lit(None).cast("date")
    unpivoted = stack(
        {
            "column_name": F.lit(name),
            "category": categories.get(name, null_string).cast("string"),
            "day": dates.get(name, null_date),
        }
        for name in [*categories, *dates]
    )
    count = F.col("count")
    zero = F.lit(0).cast("long")
    shifted_counts = stack(
        {
            "case": F.struct(
                by, F.add_months(month, offset).alias(month), "column_name"
            ),
            "now": current,
            "before": previous,
        }
        for offset, current, previous in ((0, count, zero), (1, zero, count))
    )
    paired_counts = checkpoint(
        df.select(by, month, unpivoted)
        .filter(F.col("column_name").isin(*categories) | F.col("day").isNotNull())
        .groupBy(by, month, "column_name", "category", "day")
        .count()
        .select("category", "day", shifted_counts)
        .groupBy("case", "category", "day")
        .agg(F.sum("now").alias("now"), F.sum("before").alias("before"))
    )
    totals = paired_counts.groupBy("case").agg(F.sum("now"), F.sum("before"))
    totals = totals.toDF("case", "n_values", "n_previous").filter(
        "n_values > 0 AND n_previous > 0"
    )
    counts_df = join_lookup(
        paired_counts, checkpoint_with_size(totals), ["case"], "inner"
    )

    def frequency_diff(current: Column, previous: Column) -> Column:
        return F.abs(current / F.col("n_values") - previous / F.col("n_previous"))

    def agg_distance(input_df: DataFrame, agg_expr: Column) -> DataFrame:
        return input_df.groupBy(*totals.columns).agg(
            F.least(agg_expr, F.lit(1.0)).alias("distance")
        )

    # Window partitions hold one row per distinct date, so their size is bounded.
    running_window = Window.partitionBy("case").orderBy("day")
    cdf_diff = frequency_diff(
        F.sum("now").over(running_window), F.sum("before").over(running_window)
    )
    dates_df = counts_df.filter("day IS NOT NULL").withColumn("gap", cdf_diff)
    total_variation = F.sum(frequency_diff(F.col("now"), F.col("before"))) / 2
    drift_df = agg_distance(counts_df.filter("day IS NULL"), total_variation).union(
        agg_distance(dates_df, F.max("gap"))
    )
    return drift_df.select("case.*", "n_values", "n_previous", "distance")
