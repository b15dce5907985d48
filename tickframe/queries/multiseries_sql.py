"""DuckDB SQL for the queries in ``multiseries``."""

from tickframe.queries import inputs_sql as shared
from tickframe.queries.bars_sql import POINTS_FILLED_WITH_EXCLUSIONS
from tickframe.queries.inputs_sql import (
    POINTS,
    SERIES_COLUMNS,
    TICKS,
    bars,
    with_gap_fills,
    window_frame_clause,
    start,
)

_MEMBERS = "SELECT *, count(*) OVER (PARTITION BY index_name) AS member_count FROM index_weights"


def index_values(
    ticks_sql: str, bar_seconds: int = 1, last_fill_bucket: str = "b + 60"
) -> str:
    member_ticks_sql = f"FROM ({ticks_sql}) SEMI JOIN index_weights USING (symbol)"
    prices_sql = bars(
        with_gap_fills(member_ticks_sql, "symbol", bar_seconds, last_fill_bucket),
        "symbol",
        bar_seconds,
    )
    return f"""
        SELECT index_name, {start(bar_seconds, "b + 1")} - INTERVAL 1 MILLISECOND AS ts,
               fsum(weight * bar_last) AS index_value
        FROM ({prices_sql}) JOIN ({_MEMBERS}) USING (symbol)
        WHERE isfinite(weight) GROUP BY index_name, b HAVING count(*) = max(member_count)"""


ALIGNED_BASKETS = f"""
    SELECT index_name, {start(5)} AS window_start, list(symbol ORDER BY symbol) AS symbols,
           list(bar_last ORDER BY symbol) AS closes, count_if(has_gap_fill)::INT AS filled_count,
           count(*) = max(member_count) AS is_complete
    FROM ({bars(with_gap_fills(TICKS, "symbol", 5, "b + 12"), "symbol", 5)}) JOIN ({_MEMBERS}) USING (symbol)
    GROUP BY index_name, b"""

INDEX_VALUES = index_values(TICKS)
INDEX_VALUES_UNTIL_STOP = index_values(
    TICKS, 60, f"{shared.bucket(60, shared.epoch_micros('2024-03-08'))} - 1"
)

_INDEX_POINTS = f"""
    SELECT index_name, epoch_us(ts) AS us, round(index_value, 8) AS value, false AS is_gap_fill FROM ({INDEX_VALUES})"""

INDEX_INDICATORS = f"""
    SELECT index_name, make_timestamp(last_timestamp * 1000) AS ts, bar_last AS index_value, simple_moving_average,
           standard_deviation, relative_strength_indicator
    FROM ({shared.metrics(bars(_INDEX_POINTS, "index_name", 1), "index_name", 300)})"""


def _property_bars(points_sql: str, minor_key: str) -> str:
    prefix = minor_key.lower()
    metric_columns = ", ".join(
        f"bar_{metric} AS {prefix}_{metric}"
        for metric in ("sum", "min", "max", "first", "last")
    )
    return f"""
        SELECT major_key, b, data_point_count AS {prefix}_count, {metric_columns}, is_all_gap_fill::INT AS {prefix}_hb
        FROM ({bars(points_sql, SERIES_COLUMNS, 1)}) WHERE minor_key = '{minor_key}'"""


def _join_price_and_quantity(points_sql: str) -> str:
    return f"FROM ({_property_bars(points_sql, 'Price')}) FULL JOIN ({_property_bars(points_sql, 'QTY')}) USING (major_key, b)"


def _volume_weighted_prices(points_sql: str) -> str:
    return f"""
        SELECT major_key, {start(1)} AS window_start, coalesce(sum(quantity) OVER frame, 0) AS volume,
               sum(quantity * (price_min + price_max + price_last) / 3) OVER frame / nullif(volume, 0) AS vwap
        FROM (SELECT *, if(price_hb = 0 AND qty_hb = 0, qty_sum, NULL) AS quantity FROM ({_join_price_and_quantity(points_sql)}))
        {window_frame_clause("major_key", 300)}"""


COMPOSITE_BARS = f"""
    SELECT major_key, {start(1)} AS window_start, 'Price-QTY' AS minor_key, * EXCLUDE (major_key, b)
    FROM ({_join_price_and_quantity(POINTS)})"""

VOLUME_WEIGHTED_PRICES = _volume_weighted_prices(POINTS)

SERIES_AND_COMPOSITE_METRICS = f"""
    WITH dense AS MATERIALIZED (SELECT *, epoch_us(ts) AS us FROM ({POINTS_FILLED_WITH_EXCLUSIONS}))
    SELECT major_key, minor_key, false AS is_composite, {start(1)} AS window_start, is_all_gap_fill, data_point_count,
           bar_sum, bar_min, bar_max, bar_first, bar_last, sum_movement_count, relative_strength_indicator,
           {shared.FEATURE_COLUMNS}
    FROM ({shared.metrics(bars("FROM dense", SERIES_COLUMNS, 1), SERIES_COLUMNS, 300)})
    UNION ALL BY NAME
    SELECT *, 'Price-QTY' AS minor_key, true AS is_composite FROM ({_volume_weighted_prices("FROM dense")})"""

SPREAD_AND_IMBALANCE = f"""
    SELECT major_key, {start(60)} AS window_start, avg(spread) OVER frame AS mean_spread,
           sum(bid - ask) OVER frame / nullif(sum(bid + ask) OVER frame, 0) AS volume_imbalance
    FROM (SELECT major_key, b,
                 max(bar_last) FILTER (minor_key = 'ASK') - max(bar_last) FILTER (minor_key = 'BID') AS spread,
                 coalesce(max(bar_sum) FILTER (minor_key = 'BID_VOLUME'), 0) AS bid,
                 coalesce(max(bar_sum) FILTER (minor_key = 'ASK_VOLUME'), 0) AS ask
          FROM ({bars(shared.QUOTE_POINTS, SERIES_COLUMNS, 60)}) GROUP BY major_key, b)
    {window_frame_clause("major_key", 10)}"""

_FIVE_SECOND_BARS = bars(POINTS, SERIES_COLUMNS, 5)

MARKET_SNAPSHOTS = f"""
    SELECT {start(5)} AS window_start, count(*)::INT AS series_count,
           list(struct_pack(major_key, minor_key, data_point_count, bar_min, bar_max, bar_last)
                ORDER BY major_key, minor_key) AS members
    FROM ({_FIVE_SECOND_BARS}) GROUP BY b"""

INSTRUMENT_SNAPSHOTS = f"""
    SELECT major_key, {start(5)} AS window_start, count(*)::INT AS series_count,
           list(struct_pack(minor_key, data_point_count, bar_min, bar_max, bar_last) ORDER BY minor_key) AS members
    FROM ({_FIVE_SECOND_BARS}) GROUP BY major_key, b"""

INSTRUMENT_FEATURES = f"""
    SELECT major_key, (b - 2) * 5000 AS span_start_ms, feature, (b + 1) * 5000 AS span_end_ms, 3 AS timesteps,
           list(x) OVER frame AS feature_values
    FROM (SELECT major_key, b,
                 minor_key || '-' || unnest(['DATA_POINT_COUNT', 'MIN', 'MAX', 'FIRST', 'LAST']) AS feature,
                 unnest([data_point_count::DOUBLE, bar_min, bar_max, bar_first, bar_last]) AS x
          FROM ({_FIVE_SECOND_BARS}))
    {window_frame_clause("major_key, feature", 3)} QUALIFY count(*) OVER frame = 3"""

WIDE_EXAMPLES = f"""
    SELECT span_start_ms, span_end_ms, count(DISTINCT major_key)::INT AS entity_count,
           list(major_key || '-' || feature ORDER BY major_key, feature) AS feature_names,
           list(feature_values ORDER BY major_key, feature) AS feature_values
    FROM ({INSTRUMENT_FEATURES}) GROUP BY span_start_ms, span_end_ms"""
