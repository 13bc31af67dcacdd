"""DuckDB SQL equivalents of the queries in `series`."""

from landfall.queries.shared_sql import (
    CURRENT_FRAMES,
    SIGNAL,
    TIMED_READINGS,
    qualify_latest,
)

_FIRST = "TIMESTAMPTZ '2024-11-03'"
_LAST = "TIMESTAMPTZ '2024-11-05'"

_FRAME_TAGS = f"""(
    SELECT frame_webid, webid AS tag_webid, start_time, end_time
    FROM {CURRENT_FRAMES} JOIN plant_assets ON parent_webid = primary_webid AND asset_kind = 'point')"""
_SEGMENTS = f"""(
    SELECT *, lead(reading_time) OVER later AS next_time,
           coalesce((lead(value) OVER later - value) / (epoch_us(next_time) - epoch_us(reading_time)), 0)
           AS slope
    FROM {SIGNAL} WINDOW later AS (PARTITION BY tag_webid ORDER BY reading_time))"""


def _interpolate_at(time_col: str) -> str:
    return f"(s.value + slope * (epoch_us({time_col}) - epoch_us(reading_time)))"


def _asof_join_segments(probes: str, time_col: str) -> str:
    return f"""{probes} p ASOF LEFT JOIN {_SEGMENTS} s
               ON p.tag_webid = s.tag_webid AND p.{time_col} >= s.reading_time WHERE p.{time_col} IS NOT NULL"""


SERIES_RECORDED = f"""
SELECT tag_webid, reading_time, asset_name, value, good
FROM {TIMED_READINGS} JOIN plant_assets ON webid = tag_webid AND asset_kind = 'point'
WHERE (asset_name ILIKE '%.temperature.%' OR asset_name ILIKE '%.speed.%')
  AND reading_time BETWEEN TIMESTAMPTZ '2024-11-03 06:00:00' AND TIMESTAMPTZ '2024-11-04 18:00:00'
{qualify_latest("tag_webid, reading_time", "sync_run", "value", "good")}"""

_GRID = f"""(
    SELECT tag_webid, unnest(generate_series({_FIRST}, {_LAST}, INTERVAL 1 MINUTE)) AS grid_time
    FROM (SELECT DISTINCT tag_webid FROM {SIGNAL}))"""
SERIES_INTERPOLATE = f"""
SELECT p.tag_webid, grid_time, {_interpolate_at("grid_time")} AS value
FROM {_asof_join_segments(_GRID, "grid_time")}"""

SERIES_VALUE_AT = f"""
SELECT frame_webid, p.tag_webid, start_time AS probe_time, {_interpolate_at("start_time")} AS linear_value,
       s.value AS step_value
FROM {_asof_join_segments(_FRAME_TAGS, "start_time")}"""

JOIN_ASOF = f"""
SELECT frame_webid, p.tag_webid, end_time AS query_time, reading_time, value
FROM {_asof_join_segments(_FRAME_TAGS, "end_time")}"""

SERIES_PLOT = f"""
SELECT tag_webid, reading_time,
       ((epoch_us(reading_time) - epoch_us({_FIRST})) // 576000000)::INT AS interval_no, value
FROM {SIGNAL} WHERE reading_time >= {_FIRST} AND reading_time < {_LAST}
WINDOW w AS (PARTITION BY tag_webid, interval_no)
QUALIFY 1 IN (row_number() OVER (w ORDER BY reading_time),
              row_number() OVER (w ORDER BY reading_time DESC),
              row_number() OVER (w ORDER BY value, reading_time),
              row_number() OVER (w ORDER BY value DESC, reading_time))"""

SERIES_SUMMARY = f"""
SELECT tag_webid, unnest(['Total', 'Average', 'Minimum', 'Maximum', 'Count']) AS summary_type,
       unnest(figures) AS value, unnest([NULL, NULL, lowest_at, highest_at, NULL]) AS value_time
FROM (SELECT tag_webid, [sum(value), avg(value), min(value), max(value), count(*)] AS figures,
             first(reading_time ORDER BY value, reading_time) AS lowest_at,
             first(reading_time ORDER BY value DESC, reading_time) AS highest_at
      FROM {SIGNAL} GROUP BY tag_webid)"""

SERIES_TIME_WEIGHTED = f"""
WITH parts AS (
    SELECT *, greatest(reading_time, period_start) AS a,
           least(next_time, period_start + INTERVAL 1 HOUR) AS b
    FROM {_SEGMENTS} JOIN range({_FIRST}, {_LAST}, INTERVAL 1 HOUR) hours(period_start)
    ON reading_time < period_start + INTERVAL 1 HOUR AND coalesce(next_time, {_LAST}) > period_start)
SELECT tag_webid, period_start, sum(epoch_us(b) - epoch_us(a)) / 1e6 AS covered_seconds,
       sum(({_interpolate_at("a")} + {_interpolate_at("b")}) / 2 * (epoch_us(b) - epoch_us(a))) / 1e6 AS total,
       total / covered_seconds AS average
FROM parts s GROUP BY tag_webid, period_start"""

SERIES_CALCULATED = f"""
SELECT tag_webid, date_trunc('minute', reading_time) AS interval_start, count(*) AS reading_count,
       avg(value) AS average
FROM {SIGNAL} GROUP BY ALL"""

SERIES_LATEST = f"""
SELECT tag_webid, reading_time, value, good FROM {TIMED_READINGS}
{qualify_latest("tag_webid", "reading_time", "sync_run", "value", "good")}"""

FRAME_READING_STATS = f"""
SELECT frame_webid, tag_webid, count(*) AS reading_count, min(value) AS min_value,
       max(value) AS max_value, avg(value) AS mean_value
FROM {_FRAME_TAGS} JOIN {SIGNAL} USING (tag_webid)
WHERE reading_time >= start_time AND (end_time IS NULL OR reading_time < end_time) GROUP BY ALL"""


def _resample(predicate: str, start: str, end: str) -> str:
    """Compute per-minute values and hourly totals in [`start`, `end`) from readings matching `predicate`."""
    return f"""(
        WITH sensor_readings AS (FROM main.sensor_readings WHERE {predicate})
        FROM (SELECT 'interpolated' AS table_name, tag_webid, grid_time AS period_start, value
              FROM ({SERIES_INTERPOLATE}) WHERE value IS NOT NULL
              UNION ALL SELECT 'summary', tag_webid, period_start, total FROM ({SERIES_TIME_WEIGHTED}))
        WHERE period_start >= {start} AND period_start < {end})"""


_FIRST_VALUES = " UNION ALL ".join(
    _resample(
        f"sync_run <= {n} OR {n} = 6",
        *(f"{_FIRST} + INTERVAL {8 * k} HOUR" for k in (n - 1, n)),
    )
    for n in range(1, 7)
)
HISTORIAN_RESAMPLED_SYNC = f"""
SELECT final.*, earlier.value AS first_value
FROM {_resample("true", _FIRST, _LAST)} final
LEFT JOIN ({_FIRST_VALUES}) earlier USING (table_name, tag_webid, period_start)"""
