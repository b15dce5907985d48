"""DuckDB SQL for the queries in ``nested``."""

from tickframe.queries.inputs_sql import TICKS, bars, bucket, start

_KEYS = "timeseries_key, timeseries_minor_key"
_VALUES = "str_data, dbl_data, int_data, flt_data, lng_data"
_NUMERIC_VALUE = (
    "coalesce(dbl_data, flt_data::DOUBLE, lng_data::DOUBLE, int_data::DOUBLE)"
)
_HAS_VALUE = f"({_NUMERIC_VALUE} IS NOT NULL OR str_data IS NOT NULL)"
_LOWER_BOUND = "make_timestamp(us) AS lower_window_boundary"
_UPPER_BOUND = "make_timestamp(upper_us) AS upper_window_boundary"

_ROWS = f"""
    SELECT accum_id, {_KEYS}, epoch_us(lower_window_boundary) AS us, epoch_us(upper_window_boundary) AS upper_us,
           is_gap_fill_value, entries
    FROM accum_rows"""

_ENTRIES = f"""
    SELECT * EXCLUDE (entries, entry), entry.*
    FROM (SELECT *, unnest(entries) AS entry, generate_subscripts(entries, 1)::INT - 1 AS entry_index FROM ({_ROWS}))
    WHERE entry.metric IS NOT NULL"""

_CONFLICTS = f"""
    SELECT {_KEYS}, us, '' AS metric, 'bounds' AS conflict, count(DISTINCT upper_us) AS variant_count
    FROM ({_ROWS}) GROUP BY {_KEYS}, us HAVING variant_count > 1
    UNION ALL
    SELECT {_KEYS}, us, metric,
           if(count(DISTINCT [str_data IS NULL, dbl_data IS NULL, int_data IS NULL, flt_data IS NULL,
                              lng_data IS NULL]) > 1, 'type', 'value'),
           count(*)
    FROM (SELECT DISTINCT {_KEYS}, us, metric, {_VALUES} FROM ({_ENTRIES}))
    GROUP BY {_KEYS}, us, metric HAVING count(*) > 1"""

_MERGED = f"""
    FROM (SELECT DISTINCT {_KEYS}, us, metric, {_VALUES} FROM ({_ENTRIES}))
    JOIN (SELECT {_KEYS}, us, max(upper_us) AS upper_us, bool_or(is_gap_fill_value) AS is_gap_fill_value
          FROM ({_ROWS}) GROUP BY ALL) USING ({_KEYS}, us)
    SEMI JOIN (FROM ({_ENTRIES}) WHERE metric = 'DATA_POINT_COUNT') USING ({_KEYS}, us)
    ANTI JOIN ({_CONFLICTS}) USING ({_KEYS}, us)"""

CONFLICTS = f"SELECT {_KEYS}, {_LOWER_BOUND}, metric, conflict, variant_count FROM ({_CONFLICTS})"

MERGED_METRICS = f"SELECT {_KEYS}, {_LOWER_BOUND}, metric, {_UPPER_BOUND}, is_gap_fill_value, {_VALUES} FROM ({_MERGED})"

COMPLETE_SEQUENCES = f"""
    SELECT {_KEYS}, {start(1, "first_b")} AS span_start, {start(1, "first_b + 5")} AS span_end,
           any_value(names) AS metric_names, count_if(is_gap_fill_value)::INT AS filled_count
    FROM (SELECT *, {bucket(1)} - unnest(range(5)) AS first_b
          FROM (SELECT {_KEYS}, us, is_gap_fill_value,
                       coalesce(list(metric ORDER BY metric) FILTER {_HAS_VALUE}, []) AS names
                FROM ({_MERGED}) GROUP BY {_KEYS}, us, is_gap_fill_value))
    GROUP BY {_KEYS}, first_b HAVING count(*) = 5 AND count(DISTINCT names) = 1"""

TYPED_FEATURES = f"""
    WITH spans AS MATERIALIZED ({COMPLETE_SEQUENCES}),
    steps AS (SELECT *, {start(1, f"{bucket(1)} - unnest(range(5))")} AS span_start FROM ({_MERGED})),
    features AS (
        SELECT {_KEYS}, span_start, metric, false AS is_span_level, count(dbl_data) + count(flt_data) = 0 AS is_whole,
               list(coalesce(lng_data, int_data) ORDER BY us) AS wholes, list({_NUMERIC_VALUE} ORDER BY us) AS fractions
        FROM spans JOIN steps USING ({_KEYS}, span_start)
        GROUP BY {_KEYS}, span_start, metric HAVING count({_NUMERIC_VALUE}) = 5
        UNION ALL SELECT {_KEYS}, span_start, 'FILLED_COUNT', true, true, [filled_count], NULL FROM spans
        UNION ALL SELECT {_KEYS}, span_start, 'FILLED_SHARE', true, false, NULL, [filled_count / 5] FROM spans)
    SELECT {_KEYS}, epoch_ms(span_start) AS span_start_ms, timeseries_minor_key || '-' || metric AS feature,
           is_span_level, span_start_ms + 5000 AS span_end_ms, 5 AS timesteps,
           if(is_whole, 'INT64', 'FLOAT') AS feature_type, if(is_whole, wholes, NULL) AS int_values,
           if(is_whole, NULL, fractions) AS float_values
    FROM features"""

LATEST_METRICS_PER_SPAN = f"""
    SELECT timeseries_key AS symbol, timeseries_minor_key AS minor_key, ({bucket(5)} + 1) * 5 AS end_timestamp, metric,
           if(isfinite({_NUMERIC_VALUE}), {_NUMERIC_VALUE}, NULL) AS num_value, if({_NUMERIC_VALUE} IS NULL, str_data, NULL) AS text_value
    FROM ({_MERGED})
    QUALIFY us = max(us) OVER (PARTITION BY {_KEYS}, end_timestamp, metric)"""

MINUTE_BAR_ENTRIES = f"""
    SELECT symbol AS timeseries_key, 'Spot' AS timeseries_minor_key, {start(60)} AS lower_window_boundary,
           {start(60, "b + 1")} AS upper_window_boundary, false AS is_gap_fill_value,
           unnest(['SUM', 'MIN', 'MAX', 'FIRST', 'LAST', 'DATA_POINT_COUNT', 'FIRST_TIMESTAMP', 'LAST_TIMESTAMP'])
               AS metric,
           NULL::VARCHAR AS str_data, unnest([bar_sum, bar_min, bar_max, bar_first, bar_last]) AS dbl_data,
           NULL::INT AS int_data, NULL::FLOAT AS flt_data,
           unnest([NULL, NULL, NULL, NULL, NULL, data_point_count, first_timestamp, last_timestamp]) AS lng_data
    FROM ({bars(TICKS, "symbol", 60)})"""

UNNESTED_METRICS = f"""
    SELECT accum_id, entry_index, {_KEYS}, {_LOWER_BOUND}, {_UPPER_BOUND}, is_gap_fill_value, metric,
           if(metric LIKE '%TIMESTAMP', NULL, {_NUMERIC_VALUE}) AS num_value,
           CASE WHEN metric LIKE '%TIMESTAMP' AND lng_data >= epoch_ms(TIMESTAMP '0001-01-01')
                     AND lng_data < epoch_ms(TIMESTAMP '10000-01-01')
                THEN make_timestamp(lng_data * 1000) END AS time_value
    FROM ({_ENTRIES}) WHERE metric IN ('FIRST', 'LAST', 'DATA_POINT_COUNT', 'FIRST_TIMESTAMP', 'LAST_TIMESTAMP')"""

FEATURE_CATALOG = f"""
    SELECT DISTINCT concat_ws('-', {_KEYS}, metric) AS name,
           CASE WHEN dbl_data IS NOT NULL OR flt_data IS NOT NULL THEN 'FLOAT'
                WHEN lng_data IS NOT NULL OR int_data IS NOT NULL THEN 'INT64' ELSE 'BYTE' END AS feature_type
    FROM ({_ENTRIES}) WHERE {_HAS_VALUE}"""
