"""Multi-series queries: baskets, composites, snapshots and examples."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_millis, try_divide

from tickframe.columns import BAR_METRICS, MODEL_FEATURES, RSI, SERIES_KEYS
from tickframe.functions.times import MINUTE, SECOND
from tickframe.operators import composite, indicators
from tickframe.operators.bars import bars, build_single_point_bars
from tickframe.operators.blend import Baskets, compute_member_prices
from tickframe.operators.composite import VolumeWeightedPrice, property_column
from tickframe.operators.features import (
    merge_examples_by_span,
    explode_features,
    build_series_features,
)
from tickframe.operators.gap_fill import Exclusions, FillPolicy
from tickframe.operators.metrics import MetricSettings
from tickframe.operators.rolling import Frame, with_rolling_metrics
from tickframe.operators.sequences import build_full_sequences
from tickframe.operators.snapshots import build_snapshots
from tickframe.plans.instruments import InstrumentSettings, append_instrument_metrics
from tickframe.queries import inputs
from tickframe.sources.tables import read_table
from tickframe.storage import work_folder

SNAPSHOT_METRICS = ("data_point_count", "bar_min", "bar_max", "bar_last")
FEATURE_METRICS = ("data_point_count", "bar_min", "bar_max", "bar_first", "bar_last")
MEMBER_FILL_POLICY = FillPolicy(limit=MINUTE)


def align_streams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align the prices of each basket's members to five-second windows."""
    baskets = Baskets.of(read_table(spark, data_dir, "index_weights"))
    return baskets.align(
        compute_member_prices(
            inputs.ticks(spark, data_dir), baskets, 5 * SECOND, MEMBER_FILL_POLICY
        )
    )


def blended_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weighted indices for each second in which all members have a price. Write rejected indices to Parquet."""
    baskets = Baskets.of(read_table(spark, data_dir, "index_weights"))
    baskets.rejected().write.parquet(work_folder(spark, "rejected-indices"))
    return baskets.blend(
        compute_member_prices(
            inputs.ticks(spark, data_dir), baskets, SECOND, MEMBER_FILL_POLICY
        )
    )


def blended_index_until(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-minute indices to the end of the archive, forward-filling member prices with no gap limit."""
    baskets = Baskets.of(read_table(spark, data_dir, "index_weights"))
    fill_policy = FillPolicy(until=inputs.TICKS_STOP)
    return baskets.blend(
        compute_member_prices(
            inputs.ticks(spark, data_dir), baskets, MINUTE, fill_policy
        )
    )


def blended_index_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round each index to eight decimals, then compute its moving average, standard deviation and RSI."""
    index_df = blended_index(spark, data_dir).select(
        "index_name", "ts", F.round("index_value", 8).alias("value")
    )
    metrics = [
        indicators.simple_moving_average,
        indicators.standard_deviation,
        indicators.relative_strength,
    ]
    rolling_df = with_rolling_metrics(
        build_single_point_bars(index_df, SECOND, ["index_name"]),
        SECOND,
        5 * MINUTE,
        metrics,
        ["index_name"],
    )
    return rolling_df.select(
        "index_name",
        timestamp_millis("last_timestamp").alias("ts"),
        col("bar_last").alias("index_value"),
        "simple_moving_average",
        "standard_deviation",
        RSI,
    )


def composite_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine one-second price and quantity bars into one row per instrument and window."""
    properties = VolumeWeightedPrice().properties
    composite_df = composite.build_composite_bars(
        inputs.points(spark, data_dir), SECOND, properties
    ).drop("window_end")
    minor_key = lit(composite.composite_key(properties)).alias("minor_key")
    return composite_df.select(
        "major_key", "window_start", minor_key, *composite_df.columns[2:]
    )


def vwap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each instrument's volume-weighted average price (VWAP) over a rolling five-minute window."""
    metric = VolumeWeightedPrice()
    composite_df = composite.build_composite_bars(
        inputs.points(spark, data_dir), SECOND, metric.properties
    )
    rolling_df = with_rolling_metrics(
        composite_df, SECOND, 5 * MINUTE, [metric], ["major_key"]
    )
    return rolling_df.select("major_key", "window_start", "volume", "vwap")


def load_instrument_settings(spark: SparkSession, data_dir: str) -> InstrumentSettings:
    exclusions = Exclusions.of(read_table(spark, data_dir, "fill_exclusions"))
    return InstrumentSettings(
        MetricSettings(fill=FillPolicy(limit=MINUTE, exclusions=exclusions))
    )


def instrument_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each gap-filled series' indicators and each instrument's VWAP to one table and read it back."""
    records_df = read_table(spark, data_dir, "data_points")
    output_dir = work_folder(spark, "instruments")
    return append_instrument_metrics(
        records_df, output_dir, load_instrument_settings(spark, data_dir)
    ).select(
        *(
            *SERIES_KEYS,
            "is_composite",
            "window_start",
            "is_all_gap_fill",
            *BAR_METRICS[:6],
        ),
        *("sum_movement_count", RSI, *MODEL_FEATURES, "volume", "vwap"),
    )


def order_book_pressure(frame: Frame) -> dict[str, Column]:
    """Compute the mean bid-ask spread and the volume imbalance, which ranges from -1 (all ask) to 1 (all bid)."""
    bid_volume = frame.sum(property_column("BID_VOLUME", "sum"))
    ask_volume = frame.sum(property_column("ASK_VOLUME", "sum"))
    return {
        "mean_spread": frame.mean(
            property_column("ASK", "last") - property_column("BID", "last")
        ),
        "volume_imbalance": try_divide(
            bid_volume - ask_volume, bid_volume + ask_volume
        ),
    }


def custom_composite_metric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean spread and volume imbalance per ticker as a custom metric over four quote properties."""
    properties = ["ASK", "BID", "ASK_VOLUME", "BID_VOLUME"]
    composite_df = composite.build_composite_bars(
        inputs.read_quote_points(spark, data_dir), MINUTE, properties
    )
    rolling_df = with_rolling_metrics(
        composite_df, MINUTE, 10 * MINUTE, [order_book_pressure], ["major_key"]
    )
    return rolling_df.select(
        "major_key", "window_start", "mean_spread", "volume_imbalance"
    )


def window_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the five-second bars of all series into one market-wide row per window."""
    return build_snapshots(
        bars(inputs.points(spark, data_dir), 5 * SECOND),
        ["window_start"],
        [*SERIES_KEYS, *SNAPSHOT_METRICS],
    )


def entity_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the five-second bars of all properties into one row per instrument and window."""
    bars_df = bars(inputs.points(spark, data_dir), 5 * SECOND)
    return build_snapshots(
        bars_df, ["major_key", "window_start"], ["minor_key", *SNAPSHOT_METRICS]
    )


def _build_entity_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    bars_df = bars(inputs.points(spark, data_dir), 5 * SECOND)
    sequences_df = build_full_sequences(
        bars_df, 5 * SECOND, 15 * SECOND, FEATURE_METRICS
    )
    return build_series_features(sequences_df, FEATURE_METRICS, entity_in_name=False)


def entity_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one example per instrument and three-bar span, exploded to one row per feature."""
    features_df = explode_features(_build_entity_examples(spark, data_dir))
    return features_df.select(
        "major_key",
        "span_start_ms",
        "feature",
        "span_end_ms",
        "timesteps",
        "feature_values",
    )


def coalesce_span_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge per-instrument examples into one wide example per span."""
    return merge_examples_by_span(_build_entity_examples(spark, data_dir))
