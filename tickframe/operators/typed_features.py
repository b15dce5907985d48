"""Build model examples from nested bars, with per-step and span-level features and no loss of integer precision."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    concat,
    concat_ws,
    flatten,
    forall,
    get,
    lit,
    sort_array,
    struct,
    transform,
    unix_millis,
    when,
)
from pyspark.sql.types import BooleanType, IntegralType

from tickframe.functions import entries
from tickframe.functions.projections import evaluate_once
from tickframe.operators.features import SPAN_MS_COLUMNS
from tickframe.operators.nested import NESTED_KEYS

INSTRUMENT, PROPERTY = NESTED_KEYS


def build_typed_examples(
    sequences: DataFrame,
    span_values: Mapping[str, Column] | None = None,
    entity_in_name: bool = False,
) -> DataFrame:
    """Build one example per instrument and span from sequences of nested bars that all have the same metrics.

    Each metric that is numeric in every bar becomes a feature: ``INT64`` if all values are integers, else
    ``FLOAT``. Each expression in ``span_values`` is evaluated per sequence and becomes a single-value feature
    typed according to the expression. Features are named ``property-METRIC``. With ``entity_in_name``, names are
    prefixed with the instrument and the instrument column is dropped.
    """
    populated_entries = transform(
        "bars", lambda bar: sort_array(F.filter(bar["entries"], entries.has_value))
    )
    steps = sequences.withColumn("steps", evaluate_once(populated_entries))

    def build_feature(
        metric: Column,
        is_span_level: bool,
        is_integer: Column,
        int_values: Column,
        float_values: Column,
    ) -> Column:
        return struct(
            col(PROPERTY),
            concat_ws(
                "-", *(NESTED_KEYS if entity_in_name else [PROPERTY]), metric
            ).alias("feature"),
            lit(is_span_level).alias("is_span_level"),
            when(is_integer, "INT64").otherwise("FLOAT").alias("feature_type"),
            when(is_integer, int_values).alias("int_values"),
            when(~is_integer, float_values).alias("float_values"),
        )

    def build_step_feature(metric_entries: Column) -> Column:
        is_integer = forall(
            metric_entries, lambda entry: entries.floating_point_value(entry).isNull()
        )
        values = transform(metric_entries, entries.whole), transform(
            metric_entries, entries.number
        )
        return build_feature(metric_entries[0]["metric"], False, is_integer, *values)

    def build_span_feature(name: str, value: Column) -> Column:
        is_integer = isinstance(
            sequences.select(value).schema[0].dataType, (IntegralType, BooleanType)
        )
        return build_feature(
            lit(name),
            True,
            lit(is_integer),
            array(value.cast("bigint")),
            array(value.cast("double")),
        )

    by_metric = transform(
        get("steps", 0), lambda _, index: transform("steps", lambda step: step[index])
    )
    numeric_metrics = F.filter(
        by_metric,
        lambda metric_entries: forall(
            metric_entries, lambda entry: entries.number(entry).isNotNull()
        ),
    )
    span_features = (
        array(build_span_feature(name, value))
        for name, value in (span_values or {}).items()
    )
    series = steps.select(
        INSTRUMENT,
        unix_millis("span_start").alias("span_start_ms"),
        unix_millis("span_end").alias("span_end_ms"),
        col("bar_count").alias("timesteps"),
        concat(transform(numeric_metrics, build_step_feature), *span_features).alias(
            "features"
        ),
    )
    merged_features = sort_array(flatten(collect_list("features"))).alias("features")
    examples = series.groupBy(INSTRUMENT, *SPAN_MS_COLUMNS, "timesteps").agg(
        merged_features
    )
    return examples.drop(INSTRUMENT) if entity_in_name else examples
