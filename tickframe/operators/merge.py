"""Merge the partial metric sets that multiple producers report for the same series and window."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    bool_or,
    col,
    collect_list,
    count,
    count_distinct,
    explode_outer,
    inline,
    lit,
    sort_array,
    struct,
    when,
)

from tickframe.functions import entries
from tickframe.operators.nested import IS_FILL, LOWER_BOUND, NESTED_KEYS, UPPER_BOUND
from tickframe.storage import materialize, save

GROUP_KEYS = (LOWER_BOUND, *NESTED_KEYS)
BASE_BAR_METRIC = "DATA_POINT_COUNT"


class MergeConflictError(ValueError):
    """Raised when a strict merge finds conflicting data from producers."""


@dataclass(frozen=True)
class MergeResult:
    bars: DataFrame
    in_conflict: DataFrame


def merge_metric_sets(
    partials_df: DataFrame, report_path: str, strict: bool = False
) -> MergeResult:
    """Merge nested bars and write the windows excluded due to conflicts to ``report_path``."""
    merged_df = materialize(_group_partials(partials_df), "merged")
    conflicts_df = save(
        merged_df.filter("in_conflict").select(*NESTED_KEYS, LOWER_BOUND), report_path
    )
    if strict and (first_conflict := conflicts_df.first()):
        raise MergeConflictError(
            f"producers disagree on {first_conflict.asDict()}; {report_path} lists all such windows"
        )
    return MergeResult(_filter_valid_bars(merged_df), conflicts_df)


def merge_bars(partials_df: DataFrame) -> DataFrame:
    """Return one nested bar with deduplicated metrics per series and window that has a base bar and no conflict.

    A bar is a gap fill if any producer flags it as one. Rolling metrics for a window without a base bar are dropped.
    """
    return _filter_valid_bars(_group_partials(partials_df))


def find_conflicts(partials_df: DataFrame) -> DataFrame:
    """Find conflicts between producers in a window's ``bounds`` or a metric's ``type`` or ``value``."""
    bounds_df = partials_df.groupBy(*GROUP_KEYS).agg(
        lit("").alias("metric"),
        lit("bounds").alias("conflict"),
        count_distinct(UPPER_BOUND).alias("variant_count"),
    )
    distinct_entries_df = (
        partials_df.select(*GROUP_KEYS, inline("entries"))
        .dropna(subset="metric")
        .distinct()
    )
    populated_fields = entries.populated_field_names(struct(*entries.VALUE_FIELDS))
    metrics_df = distinct_entries_df.groupBy(*GROUP_KEYS, "metric").agg(
        when(F.min(populated_fields) == F.max(populated_fields), "value")
        .otherwise("type")
        .alias("conflict"),
        count("*").alias("variant_count"),
    )
    conflicts_df = bounds_df.unionByName(metrics_df).filter("variant_count > 1")
    return conflicts_df.select(
        *NESTED_KEYS, LOWER_BOUND, "metric", "conflict", "variant_count"
    )


def _group_partials(partials_df: DataFrame) -> DataFrame:
    """Aggregate partial metric sets by series and window, and flag conflicts.

    Each metric is reduced to one entry before ``collect_list``, so arrays do not grow with duplicates or conflicts.
    """
    exploded_df = partials_df.select(
        *GROUP_KEYS, UPPER_BOUND, IS_FILL, explode_outer("entries").alias("entry")
    )
    metrics_df = exploded_df.groupBy(*GROUP_KEYS, "entry.metric").agg(
        F.min("entry").alias("entry"),
        (F.min("entry") != F.max("entry")).alias("disputed"),
        F.min(UPPER_BOUND).alias("least_upper"),
        F.max(UPPER_BOUND).alias(UPPER_BOUND),
        bool_or(IS_FILL).alias(IS_FILL),
    )
    has_metric = col("metric").isNotNull()
    return metrics_df.groupBy(*GROUP_KEYS).agg(
        F.max(UPPER_BOUND).alias(UPPER_BOUND),
        bool_or(IS_FILL).alias(IS_FILL),
        sort_array(collect_list(when(has_metric, col("entry")))).alias("entries"),
        (
            bool_or(has_metric & col("disputed"))
            | (F.min("least_upper") != F.max(UPPER_BOUND))
        ).alias("in_conflict"),
    )


def _filter_valid_bars(merged_df: DataFrame) -> DataFrame:
    is_valid = ~col("in_conflict") & array_contains("entries.metric", BASE_BAR_METRIC)
    return merged_df.filter(is_valid).select(
        *NESTED_KEYS, LOWER_BOUND, UPPER_BOUND, IS_FILL, "entries"
    )
