"""Summary statistics, quantiles and histograms of the ``value`` column per group."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    coalesce,
    col,
    explode,
    floor,
    least,
    lit,
    percentile_approx,
    sequence,
    stddev_samp,
    try_divide,
    when,
)

from tickframe.columns import COPIES
from tickframe.functions.numbers import finite_or_null
from tickframe.functions.projections import alias_columns
from tickframe.operators.lookup import Lookup

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}
SKETCH_ACCURACY = 2000
Z_SCORE_95 = 1.96


def unpivot_metrics(
    df: DataFrame, metrics: Sequence[str], keys: Sequence[str], label: str = "metric"
) -> DataFrame:
    """Unpivot to long format, with one row per input row and metric. ``value`` is null for non-finite metrics."""
    long_df = df.unpivot(list(keys), list(metrics), label, "value")
    return long_df.withColumn("value", finite_or_null(col("value")))


def _count_and_range_aggregates() -> list[Column]:
    return [
        F.count("value").alias("value_count"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    ]


def describe_approx(
    df: DataFrame,
    group_keys: Sequence[str],
    quantiles: Mapping[str, float] = QUARTILES,
    accuracy: int = SKETCH_ACCURACY,
) -> DataFrame:
    """Compute the exact count, min and max, plus approximate quantiles, in a single pass.

    The rank error of each quantile is at most ``count / accuracy``.
    """
    approx_quantiles = percentile_approx("value", list(quantiles.values()), accuracy)
    quantile_cols = (
        approx_quantiles[i].alias(name) for i, name in enumerate(quantiles)
    )
    return df.groupBy(*group_keys).agg(*_count_and_range_aggregates(), *quantile_cols)


def describe(
    df: DataFrame,
    group_keys: Sequence[str],
    quantiles: Mapping[str, float] = QUARTILES,
    accuracy: int = SKETCH_ACCURACY,
) -> DataFrame:
    """Compute the count, mean, sample standard deviation, min, max and exact, linearly interpolated quantiles.

    Spark's exact percentile holds a whole group in memory. To avoid that, a first pass uses approximate percentiles
    to bracket each quantile. A second pass ranks only the values inside the brackets, a fraction of the group on
    the order of ``1 / accuracy``.
    """
    margin = 2 / accuracy
    probabilities = [
        min(max(q + sign * margin, 0.0), 1.0)
        for q in sorted(quantiles.values())
        for sign in (-1, 1)
    ]
    summary = Lookup.of(
        df.groupBy(*group_keys).agg(
            *_count_and_range_aggregates(),
            avg("value").alias("mean"),
            stddev_samp("value").alias("std_dev"),
            percentile_approx("value", probabilities, accuracy).alias("brackets"),
        )
    )
    cells_df = _build_ranked_cells(
        summary.attach(df.dropna(subset="value"), group_keys),
        group_keys,
        len(quantiles),
    )
    quantiles_df = cells_df.groupBy(*group_keys).agg(
        (F.sum("residual") / F.sum("size")).alias("correction"),
        *(_interpolate_quantile(q).alias(name) for name, q in quantiles.items()),
    )
    stats_df = summary.table.join(quantiles_df, list(group_keys), "left")
    return stats_df.withColumn("mean", col("mean") + col("correction")).drop(
        "brackets", "correction"
    )


def _build_ranked_cells(
    df: DataFrame, group_keys: Sequence[str], num_brackets: int
) -> DataFrame:
    """Return one cell per distinct value inside a bracket and per interval outside them, with its rank range."""
    value = col("value")
    in_bracket, interval = lit(False), lit(0)
    for i in range(num_brackets):
        low = col("brackets")[2 * i]
        high = col("brackets")[2 * i + 1]
        in_bracket = in_bracket | value.between(low, high)
        interval = interval + (value > high).cast("int")
    cells_df = df.groupBy(
        *group_keys,
        "value_count",
        interval.alias("stretch"),
        when(in_bracket, value).alias("exact"),
    ).agg(
        F.count("*").alias("size"),
        F.min(value).alias("least"),
        F.max(value).alias("greatest"),
        F.sum(value - col("mean")).alias("residual"),
    )
    running_count = F.sum("size").over(
        Window.partitionBy(*group_keys)
        .orderBy("least")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return cells_df.withColumns(
        {"first_rank": running_count - col("size"), "last_rank": running_count - 1}
    )


def _interpolate_quantile(probability: float) -> Column:
    """Linearly interpolate a quantile from the ranked cells.

    A target rank lies inside a bracket or, in a small group, at the boundary of an adjacent interval.
    """

    def get_value_at_rank(rank: Column) -> Column:
        boundary_value = when(rank == col("first_rank"), col("least")).otherwise(
            col("greatest")
        )
        return F.max(
            when(rank.between(col("first_rank"), col("last_rank")), boundary_value)
        )

    position = (col("value_count") - 1) * probability
    lower = get_value_at_rank(floor(position))
    upper = get_value_at_rank(ceil(position))
    return lower + (upper - lower) * F.max(position - floor(position))


def compute_histogram(
    df: DataFrame,
    group_keys: Sequence[str],
    bins: int = 100,
    statistics: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Compute an equal-width histogram between each group's minimum and maximum, including empty bins.

    The maximum falls in the last bin, and a constant group gets a range of width 1. A ``copies`` column, if present,
    weights the rows. ``statistics`` are additional per-group aggregates, repeated on each of the group's rows.
    """
    statistics = statistics or {}
    non_null_df = df.dropna(subset="value")
    padding = when(F.min("value") == F.max("value"), 0.5).otherwise(0.0)
    ranges = Lookup.of(
        non_null_df.groupBy(*group_keys).agg(
            (F.min("value") - padding).alias("low"),
            (F.max("value") + padding).alias("high"),
            *alias_columns(statistics),
        )
    )
    low = col("low")
    range_width = col("high") - col("low")
    bin_index = least(
        floor(try_divide(bins * (col("value") - low), range_width)), lit(bins - 1)
    ).cast("int")
    row_count = F.sum(COPIES) if COPIES in df.columns else F.count("*")
    counts_df = (
        ranges.attach(non_null_df, group_keys)
        .groupBy(*group_keys, bin_index.alias("bin"))
        .agg(row_count.alias("size"))
    )
    all_bins_df = ranges.table.withColumn(
        "bin", explode(sequence(lit(0), lit(bins - 1)))
    )
    return all_bins_df.join(counts_df, [*group_keys, "bin"], "left").select(
        *group_keys,
        "bin",
        (low + col("bin") * range_width / bins).alias("left_edge"),
        coalesce("size", lit(0)).alias("value_count"),
        *statistics,
    )


def compute_histogram_with_outliers(
    df: DataFrame, group_keys: Sequence[str], bins: int = 100
) -> DataFrame:
    """Compute a histogram with ``is_outlier`` flagging bins that start outside the 95% interval of a fitted normal."""
    std_dev = when(F.min("value") < F.max("value"), stddev_samp("value"))
    histogram_df = compute_histogram(
        df, group_keys, bins, {"mean": avg("value"), "spread": std_dev}
    )
    is_outlier = F.abs(col("left_edge") - col("mean")) > Z_SCORE_95 * col("spread")
    return histogram_df.withColumn("is_outlier", is_outlier.eqNullSafe(True)).drop(
        "mean", "spread"
    )


def with_frequencies(histogram_df: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Add each bin's raw and boosted relative frequency. Boosting adds 1 to counts of 0 and 1 to smooth sparse tails."""
    group_window = Window.partitionBy(*group_keys)
    count = col("value_count")
    boosted = when(count < 2, count + 1).otherwise(count)
    return histogram_df.withColumns(
        {
            "frequency": count / F.sum(count).over(group_window),
            "boosted_frequency": boosted / F.sum(boosted).over(group_window),
        }
    )
