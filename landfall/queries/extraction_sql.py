"""DuckDB SQL equivalents of the queries in `extraction`. Queries that read ZIP files have none."""

from landfall.queries.quality_sql import FAILED_REQUESTS
from landfall.queries.shared_sql import (
    LOCALIZED_GRID_LOAD,
    MAIL_VERSIONS,
    qualify_latest,
    mail_history_entries,
    records,
    json_timestamp,
)

FILTER_OPTIONS = """
WITH tested AS (
    SELECT webid, asset_name, asset_kind = 'point' AS "equals",
           engineering_units IN ('bar', 'rpm', 'kW') AS in_list, asset_name ILIKE '%.p_' AS wildcard,
           list_contains(category_names, 'Critical') AS "label",
           "equals" AND in_list AND wildcard AND "label" AS "all"
    FROM plant_assets)
SELECT option_name, webid, asset_name
FROM tested UNPIVOT (is_met FOR option_name IN ("equals", in_list, wildcard, "label", "all"))
WHERE is_met"""

FILTER_TIME_RANGE = """
WITH ranges (range_name, since, until) AS (VALUES
    ('default', '2024-11-04 23:00:00', '2024-11-05 00:00:00'),
    ('minutes', '2024-11-04 22:30:00', '2024-11-05 00:00:00'),
    ('hours', '2024-11-04 10:00:00', '2024-11-04 22:00:00'),
    ('days', '2024-11-03 00:00:00', '2024-11-05 00:00:00'),
    ('checkpoint', '2024-11-04 18:00:00', '2024-11-05 00:00:00'))
SELECT range_name, tag_webid, since::TIMESTAMPTZ AS range_start, until::TIMESTAMPTZ AS range_end,
       count(*) AS row_count, min(reading_time) AS first_time, max(reading_time) AS last_time
FROM sensor_readings JOIN ranges ON reading_time BETWEEN since::TIMESTAMPTZ AND until::TIMESTAMPTZ
GROUP BY ALL"""

INCREMENTAL_SINCE = """
SELECT 'strict' AS rule_name, delivery_id, object_type, record_id, updated_at FROM crm_records
WHERE updated_at > TIMESTAMPTZ '2024-10-15' AND updated_at <= TIMESTAMPTZ '2024-10-29'
UNION ALL SELECT 'inclusive', delivery_id, object_type, record_id, updated_at FROM crm_records
WHERE updated_at >= TIMESTAMPTZ '2024-10-15' OR updated_at IS NULL"""

INCREMENTAL_LOOKBACK = f"""
SELECT response_id, delivery_id, date_modified, response_status,
       CASE WHEN sync_run <= 3 THEN 'loaded' WHEN date_modified <= mark THEN 'overlap' ELSE 'new' END
       AS origin
FROM (SELECT *, max(date_modified) FILTER (sync_run <= 3) OVER () AS mark FROM poll_responses)
WHERE date_modified IS NOT NULL
  AND (sync_run <= 3 OR mark IS NULL OR date_modified >= mark - INTERVAL 300 SECOND)
{qualify_latest("response_id", "date_modified", "delivery_id")}"""

CURSOR_ADVANCE = """
SELECT *, CASE WHEN max_seen IS NULL THEN old_cursor
               ELSE greatest(old_cursor, least(max_seen, TIMESTAMPTZ '2024-11-01')) END AS new_cursor,
       new_cursor IS DISTINCT FROM old_cursor AS advanced
FROM (SELECT survey_id, max(date_modified) FILTER (sync_run <= 3) AS old_cursor,
             count(*) FILTER (sync_run > 3) AS rows_seen,
             max(date_modified) FILTER (sync_run > 3) AS max_seen
      FROM poll_responses GROUP BY ALL)"""

CURSOR_SAFE_RESUME = """
WITH ends AS (
    SELECT sync_run, tag_webid, max(reading_time) AS last_time FROM sensor_readings
    WHERE reading_time IS NOT NULL GROUP BY ALL),
points AS (
    SELECT sync_run, count(*) AS tag_count, min(last_time) AS resume_after,
           first(tag_webid ORDER BY last_time, tag_webid) AS slowest_tag
    FROM ends GROUP BY ALL)
SELECT points.*, count(*) FILTER (reading_time > resume_after) AS rows_reread
FROM points JOIN sensor_readings USING (sync_run) GROUP BY ALL"""

SLICE_TIME_WINDOWS = f"""
WITH hours AS (
    SELECT row_number() OVER (ORDER BY t)::INT AS window_no, t AS window_start,
           least(t + INTERVAL 1 HOUR, TIMESTAMPTZ '2024-11-05') AS window_end
    FROM range(TIMESTAMPTZ '2024-09-30 23:20:00', TIMESTAMPTZ '2024-11-05', INTERVAL 1 HOUR) r(t)),
chunks AS (
    SELECT row_number() OVER (ORDER BY t)::INT AS window_no, t AS window_start,
           least(t + INTERVAL 59 DAY, TIMESTAMPTZ '2024-11-04') AS window_end
    FROM range(TIMESTAMPTZ '2024-09-01', TIMESTAMPTZ '2024-11-05', INTERVAL 60 DAY) r(t))
SELECT 'seconds' AS scheme, hours.*, count(updated_at) AS row_count
FROM hours LEFT JOIN crm_records ON updated_at > window_start AND updated_at <= window_end
GROUP BY ALL
UNION ALL SELECT 'days', chunks.*, count(local_date)
FROM chunks LEFT JOIN {LOCALIZED_GRID_LOAD} ON local_date BETWEEN window_start::DATE AND window_end::DATE
GROUP BY ALL"""

LIMIT_BATCH = """
SELECT *, max(updated_at) OVER (PARTITION BY object_type) AS next_cursor
FROM (SELECT delivery_id, object_type, record_id, updated_at FROM crm_records
      WHERE updated_at > TIMESTAMPTZ '2024-10-08'
      QUALIFY rank() OVER (PARTITION BY object_type ORDER BY updated_at) <= 200)"""

JOIN_CHANGED_KEYS = f"""
SELECT account, message_id, thread_id, history_id, snippet
FROM {MAIL_VERSIONS}
SEMI JOIN (FROM {mail_history_entries("messagesAdded")} WHERE sync_run > 3) USING (account, message_id)
{qualify_latest("account, message_id", "history_id", "page_id")}"""

EXTRACTION_WINDOWS = f"""
WITH held AS (
    SELECT account, min(sync_run) AS held_by_run FROM ({FAILED_REQUESTS})
    WHERE endpoint = 'code/commits' GROUP BY account),
cursors AS (
    SELECT account, held_by_run,
           max({json_timestamp("commit.committer.date")}) FILTER ((sync_run >= held_by_run) IS NOT TRUE) AS cursor,
           coalesce(range(cursor, TIMESTAMPTZ '2024-11-05', INTERVAL 7 DAY), [NULL]) AS starts
    FROM {records("code/commits")} FULL JOIN held USING (account) GROUP BY account, held_by_run)
SELECT *, least(window_start + INTERVAL 7 DAY, TIMESTAMPTZ '2024-11-05') AS window_end
FROM (SELECT account, cursor, held_by_run, generate_subscripts(starts, 1) AS window_no,
             unnest(starts) AS window_start
      FROM cursors)"""
