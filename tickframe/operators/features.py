"""Model examples: sequences transposed into one named array per metric.

An example covers every series that is complete in a span. It is stored as one row per series, so row size does
not grow with the number of instruments. ``merge_examples_by_span`` and the message writer combine the rows when
one record per example is needed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    collect_set,
    concat_ws,
    explode,
    flatten,
    lit,
    map_entries,
    map_from_arrays,
    size,
    sort_array,
    struct,
    transform,
    unix_millis,
)

from tickframe.columns import SERIES_KEYS, SPAN_COLUMNS, published_name
from tickframe.functions import entries
from tickframe.operators.nested import NESTED_KEYS

SPAN_MS_COLUMNS = ("span_start_ms", "span_end_ms")
EXAMPLE_SCHEMA = (
    "span_start_ms bigint, span_end_ms bigint, timesteps int, major_key string, minor_key string, "
    "features map<string,array<double>>"
)


def feature_name(metric: Column, entity_in_name: bool = True) -> Column:
    """Build the name ``major-minor-METRIC``, or ``minor-METRIC`` when the instrument is stored in a separate field."""
    return concat_ws("-", *(SERIES_KEYS if entity_in_name else ["minor_key"]), metric)


def with_span_millis(df: DataFrame) -> DataFrame:
    """Add the span bounds in epoch milliseconds if those columns are missing."""
    missing_cols = {
        name: unix_millis(bound)
        for name, bound in zip(SPAN_MS_COLUMNS, SPAN_COLUMNS)
        if name not in df.columns
    }
    return df.withColumns(missing_cols)


def build_series_features(
    sequences_df: DataFrame,
    metrics: Sequence[str],
    entity_in_name: bool = True,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return one row per sequence, with ``features`` mapping each feature name to its values, oldest first."""
    names = transform(
        lit(list(map(published_name, metrics))),
        lambda name: feature_name(name, entity_in_name),
    )
    values = array(*(col("bars")[metric].cast("array<double>") for metric in metrics))
    return with_span_millis(sequences_df).select(
        *SPAN_MS_COLUMNS,
        col("bar_count").alias("timesteps"),
        *SERIES_KEYS,
        map_from_arrays(names, values).alias("features"),
        *keep,
    )


def explode_features(examples_df: DataFrame) -> DataFrame:
    """Explode the ``features`` map into one row per feature."""
    return examples_df.select(
        "*", explode("features").alias("feature", "feature_values")
    ).drop("features")


def merge_examples_by_span(examples_df: DataFrame) -> DataFrame:
    """Merge the per-instrument examples of each span into one row, prefixing each feature name with its instrument."""
    feature_structs = transform(
        map_entries("features"),
        lambda feature: struct(
            "major_key", feature["key"].alias("name"), feature["value"].alias("values")
        ),
    )
    spans_df = examples_df.groupBy(*SPAN_MS_COLUMNS).agg(
        size(collect_set("major_key")).alias("entity_count"),
        sort_array(flatten(collect_list(feature_structs))).alias("features"),
    )
    names = transform(
        "features",
        lambda feature: concat_ws("-", feature["major_key"], feature["name"]),
    )
    return spans_df.select(
        *SPAN_MS_COLUMNS,
        "entity_count",
        names.alias("feature_names"),
        col("features.values").alias("feature_values"),
    )


def build_feature_catalog(nested_df: DataFrame) -> DataFrame:
    """List the distinct feature names available in nested bars, with their types: ``FLOAT``, ``INT64`` or ``BYTE``."""
    entry = col("entry")
    feature_type = entries.select_by_value_type(
        entry, lit("FLOAT"), lit("INT64"), lit("BYTE")
    )
    exploded_df = nested_df.select(*NESTED_KEYS, explode("entries").alias("entry"))
    valid_df = exploded_df.filter(
        entry["metric"].isNotNull() & entries.has_value(entry)
    )
    name = concat_ws("-", *NESTED_KEYS, entry["metric"])
    return valid_df.select(
        name.alias("name"), feature_type.alias("feature_type")
    ).distinct()
