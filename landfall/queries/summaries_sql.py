"""DuckDB SQL equivalents of the queries in `summaries`."""

from landfall.queries.relations_sql import JOIN_LOOKUP
from landfall.queries.shared_sql import (
    CURRENT_ANSWERS,
    ACTIVE_CHAT_MESSAGES,
    LOCALIZED_GRID_LOAD,
    qualify_latest,
    number,
)

_VALID_GRID_LOAD = f"""(
    SELECT bidding_zone, coalesce(supply_type, 'Unknown') AS kind, local_date, load_time,
           {number("load_mw")} AS exact, {number("load_mw", "DECIMAL(18, 3)")} AS mw
    FROM {LOCALIZED_GRID_LOAD} WHERE bidding_zone IS NOT NULL AND load_time IS NOT NULL AND exact IS NOT NULL
    {qualify_latest("bidding_zone, kind, local_time, date_offset", "sync_run", "exact")})"""

PEAK_VALLEY = f"""
WITH loads AS {_VALID_GRID_LOAD},
extremes AS (
    SELECT bidding_zone, local_date, max(mw) AS peak_mw,
           first(load_time ORDER BY mw DESC, load_time) AS peak_at, min(mw) AS valley_mw,
           first(load_time ORDER BY mw, load_time) AS valley_at
    FROM (SELECT bidding_zone, local_date, load_time, sum(mw)::DECIMAL(18, 3) AS mw
          FROM loads GROUP BY ALL)
    GROUP BY ALL)
SELECT bidding_zone, local_date, kind AS supply_type, peak_mw, peak_at, valley_mw, valley_at,
       (sum(mw) FILTER (load_time = peak_at))::DECIMAL(18, 3) AS type_peak_mw,
       (sum(mw) FILTER (load_time = valley_at))::DECIMAL(18, 3) AS type_valley_mw
FROM loads JOIN extremes USING (bidding_zone, local_date) GROUP BY ALL"""

PERIOD_TOTALS = f"""
WITH months AS (
    SELECT bidding_zone, kind AS supply_type, date_trunc('month', local_date)::DATE AS month_start,
           count(*) AS hours, sum(exact) / 1000 AS energy_gwh
    FROM {_VALID_GRID_LOAD} GROUP BY ALL),
years AS (
    SELECT *, sum(energy_gwh) OVER same_year AS year_gwh, avg(energy_gwh) OVER same_year AS mean
    FROM months WINDOW same_year AS (PARTITION BY bidding_zone, supply_type, year(month_start)))
SELECT * EXCLUDE (mean), 100 * energy_gwh / nullif(
           first(mean) OVER (PARTITION BY bidding_zone, supply_type ORDER BY month_start), 0)
       AS monthly_index
FROM years"""

SURVEY_ROLLUP = f"""
WITH picks AS (FROM {CURRENT_ANSWERS} WHERE question_id IS NOT NULL AND choice_id IS NOT NULL)
SELECT *, 100 * choice_count / answered AS percentage
FROM (SELECT survey_id, question_id, choice_id, count(DISTINCT response_id) AS choice_count
      FROM picks GROUP BY ALL)
JOIN (SELECT survey_id, question_id, count(DISTINCT response_id) AS answered
      FROM picks GROUP BY ALL) USING (survey_id, question_id)"""

SURVEY_ROLLUP_NUMBERS = f"""
SELECT survey_id, question_id, count(*) AS answer_count, min(v) AS min_value, max(v) AS max_value,
       avg(v) AS mean_value, median(v) AS median_value
FROM (SELECT *, {number("answer_text")} AS v FROM {CURRENT_ANSWERS})
WHERE question_id IS NOT NULL AND v IS NOT NULL GROUP BY ALL"""

CHANNEL_ACTIVITY = f"""
SELECT row_number() OVER (
           ORDER BY message_count DESC, team_name NULLS LAST, channel_name NULLS LAST)::INT AS rank_no, *
FROM (SELECT team_name, channel_name, count(*) AS message_count, min(created_at) AS oldest_message,
             max(modified_at) AS latest_message
      FROM {ACTIVE_CHAT_MESSAGES} JOIN ({JOIN_LOOKUP}) USING (message_id)
      WHERE reply_to_id IS NULL GROUP BY ALL)
QUALIFY rank_no <= 20"""

THREAD_ACTIVITY = f"""
SELECT row_number() OVER (ORDER BY reply_count DESC, latest_reply DESC, message_id)::INT AS rank_no, *
FROM (SELECT m.message_id, m.subject, left(m.body.content, 80) AS message_content, m.created_at,
             count(*) AS reply_count, max(reply.modified_at) AS latest_reply
      FROM {ACTIVE_CHAT_MESSAGES} m JOIN {ACTIVE_CHAT_MESSAGES} reply ON reply.reply_to_id = m.message_id
      WHERE m.reply_to_id IS NULL GROUP BY ALL)
QUALIFY rank_no <= 10"""

TOP_RECENT = f"""
SELECT table_name,
       row_number() OVER (PARTITION BY table_name ORDER BY modified_at DESC, message_id)::INT AS rank_no,
       message_id, channel_id, modified_at, left(body.content, 100) AS content_preview
FROM {ACTIVE_CHAT_MESSAGES} QUALIFY rank_no <= 10"""
